"""Toxicity by weak supervision: many small voters, a label model over their votes, a linear classifier.

Voters are terms: a few insults that are known beforehand, and words and word beginnings that toxic examples
have much more often than clean ones. A voter speaks up if a document has its term and is silent
otherwise. The label model is generative: each document is toxic or not, and each voter speaks with its
own rate in either case. Its rates are estimated from the votes alone. Voters that speak together more than
that explains count as one in part. The probabilities that it gives the examples are then the targets of a
logistic regression over all terms found, which scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.llm.text_arrays import Words, hash_spans, slices

#: Common English insults, which vote from the start.
INSULTS = ["idiot", "idiots", "moron", "stupid", "dumb", "scum", "trash", "loser", "pathetic", "worthless", "disgusting", "garbage", "filthy", "vermin"]
#: A term is a whole word or the first so many bytes of one.
BEGINNINGS = (4, 5, 6, 7, 8)


def terms(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of the chosen words, and which of them each is of."""
    starts, ends = words.starts[chosen], words.ends[chosen]
    keys, of = [hash_spans(words.data, starts, ends)], [np.arange(len(chosen))]
    for size in BEGINNINGS:
        long = np.flatnonzero(ends - starts >= size)
        keys.append(hash_spans(words.data, starts[long], starts[long] + size) + np.uint64(size))
        of.append(long)
    return np.concatenate(keys).view(np.int64), np.concatenate(of)


def found_terms(column: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text, term) without repeats. With ``wanted``, a sorted table of terms, only those, as
    positions in the table."""
    words = Words.of_letters(column)
    _, chosen, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
    keys, of = terms(words, chosen)
    if wanted is not None:
        at = np.minimum(np.searchsorted(wanted, keys), max(len(wanted) - 1, 0))
        hit = np.flatnonzero(wanted[at] == keys) if len(wanted) else np.zeros(0, int)
        keys, of = at[hit], of[hit]
    # From terms of distinct words to terms of texts.
    order = np.argsort(of, kind="stable")
    keys, sizes = keys[order], np.bincount(of, minlength=len(chosen))
    first = np.cumsum(sizes) - sizes
    if len(which):
        speaking = np.flatnonzero(sizes[which])
        pairs = np.unique(np.column_stack([words.text_of()[speaking], which[speaking]]), axis=0) if len(speaking) else np.zeros((0, 2), int)
    else:
        pairs = np.zeros((0, 2), int)
    n = sizes[pairs[:, 1]]
    at = np.repeat(first[pairs[:, 1]] - np.cumsum(n) + n, n) + np.arange(n.sum())
    texts, keys = np.repeat(pairs[:, 0], n), keys[at]
    order = np.lexsort((keys, texts))
    texts, keys = texts[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (keys[1:] != keys[:-1])
    return texts[new], keys[new]


@dataclass
class LabelModel:
    """How often each voter speaks on toxic and on clean documents, and how much of a vote it has."""

    toxic: np.ndarray
    clean: np.ndarray
    share: np.ndarray
    prior: float

    @classmethod
    def fit(cls, votes: np.ndarray, prior: float, rounds: int = 30) -> LabelModel:
        """From a 0/1 table of documents and voters, by expectation maximisation."""
        believed = np.where(votes.any(1), 0.9, 0.01)
        share = np.ones(votes.shape[1])
        for turn in range(rounds):
            weight = np.stack([1 - believed, believed])
            clean, toxic = (weight @ votes + 0.1) / (weight.sum(1)[:, None] + 10)
            model = cls(toxic, clean, share, prior)
            believed = model.believe(votes)
            if turn % 10 == 9:  # votes beyond what the label explains
                rest = votes - np.outer(believed, toxic) - np.outer(1 - believed, clean)
                spread = np.sqrt(np.square(rest).mean(0)) + 1e-9
                linked = np.square(rest.T @ rest / len(rest) / np.outer(spread, spread))
                share = 1 / np.sqrt(np.maximum(linked.sum(1), 1))
        return model

    def believe(self, votes: np.ndarray) -> np.ndarray:
        """Probability that each document is toxic. Silence tells nothing: a voter knows one language."""
        toxic, clean = (np.clip(x, 1e-6, 1 - 1e-6) for x in (self.toxic, self.clean))
        total = votes @ (self.share * np.log(toxic / clean)) + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


@dataclass
class Classifier:
    """A logistic regression over the terms in a sorted table."""

    table: np.ndarray
    weights: np.ndarray
    start: float

    def score(self, column: pa.Array) -> np.ndarray:
        texts, at = found_terms(column, self.table)
        total = np.bincount(texts, self.weights[at], len(column)) + self.start
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))

    @classmethod
    def fit(cls, table: np.ndarray, rows: np.ndarray, at: np.ndarray, targets: np.ndarray, rounds: int = 300) -> Classifier:
        """From pairs (row, term) and a probability for each row."""
        weights, start = np.zeros(len(table)), 0.0
        squares, square = np.full(len(table), 1e-8), 1e-8
        for _ in range(rounds):
            miss = targets - 1 / (1 + np.exp(-np.clip(np.bincount(rows, weights[at], len(targets)) + start, -500, 500)))
            slope = np.bincount(at, miss[rows], len(table)) / len(targets) - 1e-5 * weights
            squares, square = squares + slope**2, square + miss.mean() ** 2
            weights += 0.3 * slope / np.sqrt(squares)
            start += 0.3 * miss.mean() / np.sqrt(square)
        return cls(table, weights, float(start))


def term_counts(examples: DataFrame) -> DataFrame:
    """``term, toxic, clean``: in how many toxic and clean examples (text, label) each term stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, keys = found_terms(part.column("text"))
                toxic = part.column("label").to_numpy()[texts]
                unique, which = np.unique(keys, return_inverse=True)
                both = [np.bincount(which, side, len(unique)).astype(np.int64) for side in (toxic, 1 - toxic)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (unique, *both)], names=["term", "toxic", "clean"])

    counted = examples.mapInArrow(run, "term long, toxic long, clean long")
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit(examples: DataFrame, most_terms: int = 4_000, most_voters: int = 200) -> Classifier:
    """Learns from ``examples`` (text, label). The driver gets the ``most_terms`` terms that set toxic
    examples apart best, and which examples have them."""
    insults = Words.of_letters(pa.array(INSULTS))
    known = {int(x) for x in insults.hashes().view(np.int64)}
    total = examples.agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).first()
    n_toxic, n_clean = total["toxic"] or 0, total["n"] - (total["toxic"] or 0)
    telling = (F.col("toxic") / max(n_toxic, 1)) / ((F.col("clean") + 0.5) / max(n_clean, 1))
    picked = (
        term_counts(examples)
        .where((F.col("toxic") >= 3) & (telling > 8))
        .orderBy((F.col("toxic") / max(n_toxic, 1) - F.col("clean") / max(n_clean, 1)).desc(), "term")
        .limit(most_terms).collect()
    )
    ranked = [row["term"] for row in picked]
    voters = np.array(sorted(known | set(ranked[:most_voters])), np.int64)
    table = np.array(sorted(known | set(ranked)), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, at = found_terms(part.column("text"), table)
                ends = np.searchsorted(texts, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, at.astype(np.int32))], names=["at"])

    found = [np.array(row["at"], int) for row in examples.select("text").mapInArrow(run, "at array<int>").collect()]
    if not found:
        return Classifier(table, np.ones(len(table)), -1.0)
    rows, at = np.repeat(np.arange(len(found)), [len(x) for x in found]), np.concatenate(found)
    votes = np.zeros((len(found), len(table)), np.float32)
    votes[rows, at] = 1
    votes = votes[:, np.searchsorted(table, voters)]
    model = LabelModel.fit(votes, prior=(n_toxic + 1) / (total["n"] + 2))
    return Classifier.fit(table, rows, at, model.believe(votes))


def scored(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, most_examples: int = 10_000) -> DataFrame:
    """One row per document: ``doc_id, score`` (0 to 1; higher: toxic is likelier).

    ``labels`` (doc_id, toxic) marks some documents 1 or 0; ``learn_from`` says by ``doc_id`` which of them may
    be learned from (all, if left out). About ``most_examples`` of these, chosen by a hash of the id, are
    used. Labels that are NULL aren't. NULL and empty texts have no terms and get the lowest score. Repeated
    rows are scored alike. An empty table gives an empty result.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & (F.lit(True) if learn_from is None else learn_from))
    known = known.select(F.col("doc_id").cast("long").alias("of"), F.col("toxic").cast("long").alias("label")).distinct()
    chance = F.pmod(F.xxhash64("of"), F.lit(1_000_000)) / 1_000_000
    known = known.where(chance < most_examples / max(known.count(), 1))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    examples = texts.join(known, F.col("doc_id") == F.col("of")).select("text", "label").checkpoint()
    model = fit(examples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(part.column("text")))], names=["doc_id", "score"])

    return texts.mapInArrow(run, "doc_id long, score double")
