"""Removing passages that stand more than once in a corpus, word for word.

A passage counts as repeated if it is a run of ``size`` words that also starts anywhere else, in the same
document or another.

1. Seeds: from every such run the shorter run inside it with the smallest hash. Equal runs have equal
   seeds, and neighbouring runs mostly share theirs, so there is one seed for a dozen words. Seeds
   found at two places are marked in a bitmap of fixed size.
2. Runs whose seed is marked are counted by their hashes. This confirms the recurring passages; a seed
   that is marked by chance only adds a run to count.
3. Documents are dealt out in shards. The passages confirmed for a shard are compiled into an
   Aho-Corasick automaton, over words instead of characters, and its documents are streamed through
   it. Every occurrence found, and compared by its hash, is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.llm.text_arrays import Words, mix, slices, windows

#: Bits of the bitmap of seeds: 8 MB.
CELLS = 1 << 26


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``size`` neighbours."""
    width = 1
    while 2 * width <= size:
        values, width = pick(values[:-width], values[width:]), 2 * width
    rest = size - width
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


class Runs:
    """The runs of ``size`` words in some texts: ``starts`` (word numbers), hashes and seeds."""

    def __init__(self, column: pa.Array, size: int):
        self.words = Words.of(column)
        self.size = size
        self.hashes_of_words = self.words.hashes()
        self.text_of = self.words.text_of()
        short = max(1, size // 3)
        self.all = windows(self.hashes_of_words, size)
        self.short = windows(self.hashes_of_words, short)
        self.inside = self.text_of[: len(self.all)] == self.text_of[size - 1 :] if len(self.all) else np.zeros(0, bool)
        self.choices = size - short + 1
        self.seeds = _slide(self.short, self.choices, np.minimum) if len(self.all) else self.all

    def chosen_seeds(self) -> np.ndarray:
        """The seed at each place where a short run is the seed of some run."""
        if not self.inside.any():
            return np.zeros(0, np.uint64)
        edge = np.zeros(self.choices - 1, np.uint64)
        around = np.concatenate([edge, np.where(self.inside, self.seeds, np.uint64(0)), edge])
        return self.short[_slide(around, self.choices, np.maximum) == self.short]


def marked_seeds(docs: DataFrame, size: int) -> np.ndarray:
    """A bitmap with the seeds that stand at two places or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Runs(part.column("text"), size).chosen_seeds() for part in slices(batch, "text")]
            seeds, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seeds.view(np.int64)), pa.array(counts)], names=["seed", "n"])

    again = docs.select("text").mapInArrow(run, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).where("n > 1")
    cell = F.pmod("seed", F.lit(CELLS)) + 1
    parts = again.groupBy(F.bitmap_bucket_number(cell).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    out = np.zeros((CELLS // 32768, 4096), np.uint8)
    for row in parts.collect():
        out[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def repeated_starts(docs: DataFrame, size: int) -> DataFrame:
    """``of, starts``: for each ``doc_id`` with repeated runs of ``size`` words, the numbers of their first words."""
    marked = marked_seeds(docs, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                runs = Runs(part.column("text"), size)
                cell = (runs.seeds % np.uint64(CELLS)).astype(np.int64)
                at = np.flatnonzero(runs.inside & ((marked[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1).astype(bool))
                text = runs.text_of[at]
                ids = part.column("doc_id").take(pa.array(text))
                starts = (at - runs.words.first[text]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([ids, pa.array(runs.all[at].view(np.int64)), pa.array(starts)], names=["of", "run", "start"])

    runs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "of long, run long, start int")
    again = runs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select(F.col("run").alias("again"))
    found = runs.join(again, F.col("run") == F.col("again"))
    return found.groupBy("of").agg(F.sort_array(F.collect_set("start")).alias("starts"))


def _symbols(words: np.ndarray) -> str:
    """A character for each word, from its hash."""
    codes = (mix(words) % np.uint64(0x10F000 - 0x800)).astype(np.uint32) + 0x100
    return (codes + (codes >= 0xD800) * np.uint32(0x800)).astype("<u4").tobytes().decode("utf-32-le")


def cut_passages(column: pa.Array, starts: list[list[int] | None], size: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Kept text, number of words and of removed words of each text in one shard."""
    runs = Runs(column, size)
    first = runs.words.first
    symbols = _symbols(runs.hashes_of_words)
    automaton = ahocorasick.Automaton()
    for text, own in enumerate(starts):
        if own:
            own = np.array(own)
            # Enough runs to cover each stretch of neighbouring ones: every size-th and the last.
            new = np.flatnonzero(np.diff(own, prepend=-9) != 1)
            begins, lengths = np.repeat(new, np.diff(np.append(new, len(own)))), np.arange(len(own))
            last = np.append(np.diff(own) != 1, True)
            for at in (own[((lengths - begins) % size == 0) | last] + first[text]).tolist():
                automaton.add_word(symbols[at : at + size], int(runs.all[at]))
    removed = np.zeros(len(symbols) + 1, np.int64)
    if len(automaton):
        automaton.make_automaton()
        for text in range(len(column)):
            for end, run in automaton.iter(symbols[first[text] : first[text + 1]]):
                at = first[text] + end - size + 1
                if int(runs.all[at]) == run:
                    removed[at] += 1
                    removed[at + size] -= 1
    gone = np.cumsum(removed[:-1]) > 0
    counts = np.diff(np.concatenate([[0], np.cumsum(gone)])[first])
    raw, edges = runs.words.data.tobytes(), runs.words.texts
    kept = [
        b" ".join(compress(raw[edges[i] : edges[i + 1]].split(), ~gone[first[i] : first[i + 1]])).decode() if counts[i] < first[i + 1] - first[i] else ""
        for i in range(len(column))
    ]
    return kept, np.diff(first), counts


def without_repeats(docs: DataFrame, size: int = 35) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept``.

    Words in runs of ``size`` that also start elsewhere are removed, at every place; ``kept`` has the others,
    joined by single spaces. Runs are judged on the input. All copies of a document with ``size`` words
    or more lose everything. A NULL text counts as empty. Rows that repeat a document are copies of each
    other. An empty table gives an empty result. Other columns aren't read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = repeated_starts(rows, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                kept, words, removed = cut_passages(part.column("text"), part.column("starts").to_pylist(), size)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words), pa.array(removed), pa.array(kept, pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept"],
                )

    joined = rows.join(found, F.col("doc_id").eqNullSafe(F.col("of")), "left").select("doc_id", "text", "starts")
    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")
