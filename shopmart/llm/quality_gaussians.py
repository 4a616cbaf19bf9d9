"""Quality classifier: a regularised quadratic discriminant over statistics of a document's text.

Each document becomes a few numbers: its length, shares of kinds of characters, and how much it repeats
itself, transformed so that each is roughly bell-shaped. Good and bad documents get a normal
distribution each, with a covariance shrunk towards the common one. The score is the probability that
follows from the difference of the two log densities, by Mahalanobis distances from Cholesky factors
that are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.llm.text_arrays import Words, slices, windows


def _kind(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


UPPER = _kind("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LOWER = _kind("abcdefghijklmnopqrstuvwxyz")
KINDS = [UPPER, _kind("0123456789"), _kind("#$%&*<>=+~^@\\{}[]_"), _kind("|"), _kind("!?"), _kind(".,;:")]
N_STATISTICS = len(KINDS) + 6


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Log odds of a share, smoothed: a short text says little."""
    return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 20.0))


def statistics(column: pa.Array) -> np.ndarray:
    """A row of numbers for each text; NULL counts as empty."""
    words = Words.of(column)
    n, texts = words.counts.astype(float), words.texts
    size = np.diff(texts).astype(float)

    def per_text(marks: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[edges]).astype(float)

    letters = per_text((UPPER | LOWER)[words.data], texts)
    hashes, text_of = words.hashes(), words.text_of()

    def repeated(width: int) -> np.ndarray:
        """How many runs of so many words a text has had before."""
        runs = windows(hashes, width)
        of = text_of[: len(runs)]
        inside = of == text_of[width - 1 :]
        key = np.sort((of[inside].astype(np.uint64) << np.uint64(44)) | (runs[inside] >> np.uint64(20)))
        again = (key[1:] == key[:-1]).nonzero()[0]
        return np.bincount((key[again] >> np.uint64(44)).astype(int), minlength=len(n)).astype(float)

    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])
    columns = [_share(per_text(kind[words.data], texts), letters if kind is UPPER else size) for kind in KINDS]
    columns += [
        np.log1p(n),
        np.log((size + 5) / (n + 1)),
        _share(per_text(same, words.first), n),
        _share(repeated(1), n),
        _share(repeated(4), n),
        _share(per_text(words.data == 10, texts), n),
    ]
    return np.column_stack(columns)


@dataclass
class Discriminant:
    """A normal distribution for each of two classes."""

    means: np.ndarray
    factors: np.ndarray  # inverses of the Cholesky factors
    logs: np.ndarray  # log of the prior, less half the log determinant

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrink: float) -> Discriminant:
        """From each class's number of rows, sums, and sums of products."""
        counts = np.maximum(counts, 1e-9)
        means = sums / counts[:, None]
        spread = products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        common = np.tensordot(counts / counts.sum(), spread, 1)
        weight = shrink + (1 - shrink) * sums.shape[1] / (sums.shape[1] + counts)  # small classes lean on the common one
        spread = (1 - weight)[:, None, None] * spread + weight[:, None, None] * common
        spread += (1e-3 * np.trace(common) / len(common) + 1e-6) * np.eye(len(common))
        factors = np.linalg.cholesky(spread)
        logs = np.log((counts + 1) / (counts.sum() + 2)) - np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(1)
        return cls(means, np.linalg.inv(factors), logs)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the second class."""
        density = [log - 0.5 * np.square((rows - mean) @ factor.T).sum(1) for mean, factor, log in zip(self.means, self.factors, self.logs, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                flat = statistics(rows.column("text")).ravel()
                lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, N_STATISTICS, dtype=np.int32), flat)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists], names=["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, statistics array<double>")


def fit(examples: DataFrame, shrink: float = 0.1) -> Discriminant:
    """The discriminant for ``examples`` (statistics, label 0 or 1), from sums over all of them. Only the
    sums reach the driver. Without any example every score is 0.5."""
    size = N_STATISTICS
    cells = F.concat(
        F.array(F.lit(1.0)),
        "statistics",
        F.flatten(F.transform("statistics", lambda x: F.transform("statistics", lambda y: x * y))),
    )
    rows = (
        examples.select("label", F.posexplode(cells).alias("cell", "value"))
        .groupBy("label", "cell").agg(F.sum("value").alias("value")).collect()
    )
    sums = np.zeros((2, 1 + size + size * size))
    for row in rows:
        sums[row["label"], row["cell"]] = row["value"]
    return Discriminant.fit(sums[:, 0], sums[:, 1 : 1 + size], sums[:, 1 + size :].reshape(2, size, size), shrink)


def learned(rows: DataFrame, labels: DataFrame, learn_from: Column | None, shrink: float = 0.1) -> Discriminant:
    """The discriminant for those of ``rows`` (doc_id, statistics) with a label that may be used."""
    known = labels.where(F.col("quality").isin(0, 1) & (F.lit(True) if learn_from is None else learn_from))
    known = known.select(F.col("doc_id").cast("long").alias("of"), F.col("quality").cast("int").alias("label")).distinct()
    return fit(rows.join(known, F.col("doc_id") == F.col("of")).select("statistics", "label"), shrink)


def scored(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """One row per document: ``doc_id, score`` (0 to 1; higher: good quality is likelier).

    ``labels`` (doc_id, quality) marks some documents 1 or 0; ``learn_from`` says by ``doc_id`` which of
    them may be learned from (all, if left out). Labels that are NULL aren't used. NULL and empty texts get
    a score from the same statistics. Repeated rows are scored alike. An empty table gives an empty result.
    """
    rows = with_statistics(docs).checkpoint()
    model = learned(rows, labels, learn_from)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch.column("statistics").flatten().to_numpy().reshape(-1, N_STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(table))], names=["doc_id", "score"])

    return rows.mapInArrow(run, "doc_id long, score double")


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.3, learn_from: Column | None = None) -> DataFrame:
    """The rows of ``docs`` with a score of ``least`` or more, with all their columns. Labels as in ``scored``."""
    model = learned(with_statistics(docs), labels, learn_from)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                yield rows.filter(pa.array(model.score(statistics(rows.column("text"))) >= least))

    return docs.mapInArrow(run, docs.schema)
