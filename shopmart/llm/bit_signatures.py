"""SimHash near-duplicates: 64-bit fingerprints that differ in few bits, found through signatures with one gap.

A fingerprint is cut into half as many segments as its allowed differences need at most one each. Two linked
fingerprints then have a segment in which at most one bit differs. Every segment is indexed once for each of its
bits, with that bit left out, so that such segments meet under one key. Pairs are checked on all 64 bits.

A group of near copies can put many fingerprints under one key. Those are compared in blocks of bounded
size within a task, which reports only as many links as connect them; pairs are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.llm.components import components
from shopmart.llm.storage import stored
from shopmart.llm.text_arrays import SPACES, slices, text_bytes

RUN = 3
SEED = 42
#: Up to so many differing bits link two fingerprints: one segment of two has one at most.
MOST_BITS = 3
HALF = 32
#: Runs of words whose bits are counted at once.
COUNTED = 1 << 16
#: Fingerprints under one key that are compared in one block.
BLOCK = 2048


def _bits_set(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, lowest first."""
    return np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)


def fingerprint(data: bytes) -> int:
    """The fingerprint of a text of words that are joined by single spaces. Runs of three words vote on each bit."""
    if not data:
        return 0
    ends = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) == 32), len(data))
    starts = np.append(0, ends[:-1] + 1)
    last = min(RUN, len(ends)) - 1
    starts, ends = starts[: len(ends) - last], ends[last:]
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), COUNTED):
        spans = zip(starts[at : at + COUNTED].tolist(), ends[at : at + COUNTED].tolist(), strict=True)
        counts += _bits_set(np.array([digest(data[a:b], SEED) for a, b in spans], np.uint64))
    return sum(1 << bit for bit in np.flatnonzero(2 * counts > len(starts)).tolist())


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, bits`` (the fingerprint as a long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, texts = text_bytes(part.column("text"))
                small = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
                space = SPACES[small]
                small[space] = 32
                # Of white space between two words of one text one character stays, and none at its edges.
                keep = ~space
                keep[1:] |= ~space[:-1]
                left = np.concatenate([[0], np.cumsum(keep)])[texts]
                joined = small[keep].tobytes()
                found = [fingerprint(joined[a:b].strip()) for a, b in zip(left[:-1].tolist(), left[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, bits long")


def _variants(bits: Column) -> Column:
    """Keys of a fingerprint: each half without one of its bits, with the numbers of the half and the bit."""
    mask = (1 << HALF) - 1
    keys = []
    for number, half in enumerate((bits.bitwiseAND(F.lit(mask)), F.shiftrightunsigned(bits, HALF))):
        for gap in range(HALF):
            place = (number * HALF + gap) << HALF
            keys.append(half.bitwiseAND(F.lit(mask ^ (1 << gap))).bitwiseOR(F.lit(place)))
    return F.array(*keys)


def _linked(one: Column, other: Column) -> Column:
    return F.bit_count(one.bitwiseXOR(other)) <= MOST_BITS


def connecting_links(bits: np.ndarray, half: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all fingerprints that are near each other, directly or through others. ``half`` is -1
    where all are compared; else only those of different halves are."""
    group, links = np.arange(len(bits)), []
    for i in range(len(bits) - 1):
        rest = np.flatnonzero((group[i + 1 :] != group[i]) & ((half[i + 1 :] != half[i]) | (half[i] < 0))) + i + 1
        near = rest[np.bitwise_count(bits[rest] ^ bits[i]) <= MOST_BITS]
        for j in near[np.unique(group[near], return_index=True)[1]]:
            links.append((int(bits[i]), int(bits[j])))
            group[group == group[j]] = group[i]
    return links


def near_links(found: DataFrame) -> DataFrame:
    """``a, b``: links that connect all near fingerprints of ``found`` (``bits``, each once)."""
    # Each row becomes 64, so a small table is dealt to all tasks first.
    found = found.repartition(int(found.sparkSession.conf.get("spark.sql.shuffle.partitions")), "bits")
    index = found.select("bits", F.explode(_variants(F.col("bits"))).alias("key"))
    keys = stored(index.groupBy("key").agg(F.min("bits").alias("a"), F.max("bits").alias("b"), F.count("*").alias("n")).where("n > 1"))
    pairs = keys.where((F.col("n") == 2) & _linked(F.col("a"), F.col("b"))).select("a", "b").distinct()
    crowded = keys.where("n > 2").select(F.col("key").alias("of"), F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    cells = (
        index.join(crowded, F.col("key") == F.col("of"))
        .select("key", "bits", "blocks", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("yours"))
        .groupBy("key", F.least("mine", "yours").alias("i"), F.greatest("mine", "yours").alias("j"))
        .agg(F.array_sort(F.collect_list(F.struct("bits", F.when(F.col("mine") == F.col("yours"), -1).otherwise(F.col("mine")).alias("half")))).alias("cell"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = set()
            for cell in batch.column("cell"):
                links.update(connecting_links(*(pc.struct_field(cell.values, i).to_numpy() for i in (0, 1))))
            columns = [pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b"])

    # The same fingerprints often meet under many keys: each set of them is compared once.
    return pairs.unionByName(cells.select("cell").distinct().mapInArrow(run, "a long, b long"))


def linked_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hexadecimal digits) ``, component_id``.

    Words are runs of characters other than white space, with A to Z in small letters. A text with fewer than
    three words votes as a whole; one without words, or NULL, has fingerprint zero. Documents are linked if their
    fingerprints differ in three bits or fewer, and ``component_id`` is the smallest id that links lead to. A NULL
    id counts only if there is no other. Repeated rows are copies. An empty table gives an empty result.
    """
    rows = stored(fingerprints(docs))
    found = stored(rows.groupBy("bits").agg(F.min("doc_id").alias("first")))
    near = components(near_links(found.select("bits")))
    classes = found.join(near, F.col("bits") == F.col("node"), "left").select("bits", "first", F.coalesce("least", "bits").alias("class"))
    firsts = classes.groupBy("class").agg(F.min("first").alias("component_id"))
    classes = classes.join(firsts, "class").select(F.col("bits").alias("of"), "component_id")
    return rows.join(classes, F.col("bits") == F.col("of")).select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
