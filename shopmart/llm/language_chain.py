"""Language of each word and document, by a linear-chain conditional random field.

Texts may change language midway. Each word has features (itself, its beginnings and endings, and its
runs of three bytes) that speak for the languages, and learned transitions say how readily one word's
language follows another's. The forward-backward algorithm gives each word's language probabilities;
a document has the language that its words have most of. All lines of a slice of texts go through the
algorithm side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmart.llm.storage import stored
from shopmart.llm.text_arrays import Words, hash_spans, mix, slices

FEATURE_BITS = 17


def word_features(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the chosen words, and which of them (by position in ``chosen``) each is of."""
    starts, ends = words.starts[chosen], words.ends[chosen]
    spans = [(starts, ends)]
    spans += [(starts, np.minimum(starts + size, ends)) for size in (2, 3, 4)]
    spans += [(np.maximum(ends - size, starts), ends) for size in (2, 3, 4)]
    own = np.arange(len(chosen))
    keys, of = [], []
    for kind, (a, b) in enumerate(spans):
        keys.append(hash_spans(words.data, a, b) + np.uint64(kind))
        of.append(own)
    runs = np.maximum(ends - starts - 2, 0)
    first = np.cumsum(runs) - runs
    at = np.repeat(starts - first, runs) + np.arange(runs.sum())
    three = words.data[at].astype(np.uint64) | words.data[at + 1].astype(np.uint64) << np.uint64(8) | words.data[at + 2].astype(np.uint64) << np.uint64(16)
    keys.append(three + np.uint64(1 << 40))
    of.append(np.repeat(own, runs))
    return (mix(np.concatenate(keys)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(of)


class Lines:
    """The words of all lines, so that the lines' first words, second words and so on stand together."""

    def __init__(self, words: Words):
        breaks = np.flatnonzero((words.data == 10))
        line = np.searchsorted(breaks, words.starts) + words.text_of()
        new = np.ones(len(line), bool)
        new[1:] = line[1:] != line[:-1]
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(line)))
        order = np.argsort(-sizes, kind="stable")
        self.starts, sizes = starts[order], sizes[order]
        #: For each step, how many lines have that many words.
        self.open = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0) + 1), side="right")


@dataclass
class Chain:
    """Weights of features and transitions for some languages."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def shares(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """For each distinct word the factor for each language, and the distinct word of each word."""
        _, chosen, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        features, of = word_features(words, chosen)
        sums = np.column_stack([np.bincount(of, w[features], len(chosen)) for w in self.weights.T]) if len(chosen) else np.zeros((0, len(self.languages)))
        return np.exp(sums - sums.max(1, keepdims=True, initial=-1e9)), which

    def probabilities(self, factors: np.ndarray, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Each word's language probabilities, and the expected transitions between languages."""
        k = len(self.languages)
        moves = np.exp(self.moves)
        ahead, back = np.empty((len(factors), k)), np.ones((len(factors), k))
        now = np.full((len(lines.starts), k), 1.0 / k)
        for t, n in enumerate(lines.open):
            at = lines.starts[:n] + t
            now = (now[:n] @ moves if t else now[:n]) * factors[at]
            now /= now.sum(1, keepdims=True)
            ahead[at] = now
        pairs = np.zeros((k, k))
        for t in range(len(lines.open) - 1, 0, -1):
            at = lines.starts[: lines.open[t]] + t
            later = factors[at] * back[at]
            both = later @ moves.T
            total = (ahead[at - 1] * both).sum(1, keepdims=True)
            pairs += (ahead[at - 1] / total).T @ later * moves
            back[at - 1] = both / both.sum(1, keepdims=True)
        out = ahead * back
        return out / out.sum(1, keepdims=True), pairs

    def of_texts(self, column: pa.Array) -> np.ndarray:
        """For each text, the share of its words in each language (0 throughout without words)."""
        words = Words.of_letters(column)
        factors, which = self.shares(words)
        found, _ = self.probabilities(factors[which], Lines(words))
        sums = np.vstack([np.zeros(len(self.languages)), np.cumsum(found, 0)])[words.first]
        return np.diff(sums, axis=0) / np.maximum(words.counts, 1)[:, None]


def fit(texts: list[str], languages: list[str], rounds: int = 40, decay: float = 1e-4) -> Chain:
    """Learns from whole texts, taking each word to be in its text's language."""
    names = sorted(set(languages))
    words = Words.of_letters(pa.array(texts, pa.string()))
    label = np.repeat([names.index(x) for x in languages], words.counts)
    chain = Chain(names, np.zeros((1 << FEATURE_BITS, len(names))), np.zeros((len(names),) * 2))
    if not len(label):
        return chain
    _, chosen, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
    features, of = word_features(words, chosen)
    lines, k = Lines(words), len(names)
    truth = np.bincount(which * k + label, minlength=len(chosen) * k).reshape(-1, k)
    same = np.zeros((k, k))
    for t, n in enumerate(lines.open[1:]):
        at = lines.starts[:n] + t
        np.add.at(same, (label[at], label[at + 1]), 1)
    squares, square = np.full_like(chain.weights, 1e-8), np.full((k, k), 1e-8)
    for _ in range(rounds):
        factors = np.column_stack([np.bincount(of, w[features], len(chosen)) for w in chain.weights.T])
        factors = np.exp(factors - factors.max(1, keepdims=True))
        found, pairs = chain.probabilities(factors[which], lines)
        miss = truth - np.column_stack([np.bincount(which, p, len(chosen)) for p in found.T])
        slope = np.column_stack([np.bincount(features, m[of], 1 << FEATURE_BITS) for m in miss.T]) / len(label) - decay * chain.weights
        move = (same - pairs) / len(label) - decay * chain.moves
        squares += slope**2
        square += move**2
        chain.weights += 0.3 * slope / np.sqrt(squares)
        chain.moves += 0.3 * move / np.sqrt(square)
    chain.weights = chain.weights.astype(np.float32)
    return chain


def examples(docs: DataFrame, most: int, longest: int = 100_000) -> DataFrame:
    """``text, lang`` of at most about ``most`` documents of up to ``longest`` characters, as many of each language where
    there are enough. They are chosen by a hash of their ids."""
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") <= longest))
    counts = known.groupBy("lang").agg(F.count("*").alias("n"))
    share = most / F.count("*").over(Window.partitionBy(F.lit(1))) / F.col("n")
    # One row for each language. As a file its size is known, so Spark broadcasts it if it is small, and texts stay put.
    counts = stored(counts.select(F.col("lang").alias("of"), share.alias("share")))
    chance = (F.xxhash64("doc_id", "text") % 1_000_000 + 1_000_000) % 1_000_000 / 1_000_000
    return known.join(counts, F.col("lang") == F.col("of")).where(chance < F.col("share")).select("text", "lang")


def identified(docs: DataFrame, learn_from: Column | None = None, most_examples: int = 1_000) -> DataFrame:
    """One row per document: ``doc_id, language, score, shares`` (the share of words in each language).

    The model learns from ``text`` and ``lang`` of about ``most_examples`` documents with both, among those
    that ``learn_from`` allows. A NULL text, or one without a letter, is ``und`` with score 0; so is every text
    if there is nothing to learn from. Repeated rows get the same result. An empty table gives an empty one.
    """
    rows = docs.select("doc_id", "text", "lang")
    known = examples(rows if learn_from is None else rows.where(learn_from), most_examples).collect()
    known = sorted((row["text"], row["lang"]) for row in known)
    chain = fit([text for text, _ in known], [lang for _, lang in known])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shares = chain.of_texts(part.column("text")) if chain.languages else np.zeros((part.num_rows, 1))
                best = shares.argmax(1)
                found = (shares.sum(1) > 0) & part.column("letters").to_numpy(zero_copy_only=False)
                names = [chain.languages[i] if ok else "und" for i, ok in zip(best, found, strict=True)]
                score = np.where(found, np.clip(shares[np.arange(len(best)), best], 0, 1), 0)
                lists = pa.ListArray.from_arrays(np.arange(0, shares.size + 1, shares.shape[1], dtype=np.int32), shares.ravel())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(score), lists], names=["doc_id", "language", "score", "shares"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    typed = docs.select(F.col("doc_id").cast("long"), F.col("text"), letters.alias("letters"))
    return typed.mapInArrow(run, "doc_id long, language string, score double, shares array<double>")
