"""I-Match fingerprints: hashes of a document's middling-frequent terms under many random lexicons.

Terms that nearly every document has say nothing, and terms that hardly any has may be slips. The
lexicon holds the terms in a band between, by inverse document frequency. A document's distinct terms in
the lexicon are sorted, and each of several random subsets of the lexicon gives one hash of those that
it keeps. The subsets keep different shares, so that for short and long documents alike some keep just
a few terms. Such hashes outlast an edit elsewhere in the text, and two fingerprints are as alike as the
share of hashes that they have in common. In front stands a hash of all terms in the lexicon, which any change of them
changes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmart.llm.text_arrays import Words, mix, slices

#: Random subsets of the lexicon: for each share that they keep, so many. The smallest keep a term or two of
#: texts with a hundred thousand different ones.
SHARES = [1 / 2**k for k in range(17)]
SUBSETS_EACH = 8
#: A subset that keeps more terms of a text than this has no hash for it: any edit would change it.
MOST_KEPT = 2
N_HASHES = len(SHARES) * SUBSETS_EACH
#: Digits of the hash of all terms, which stands in front.
WHOLE = 16


def distinct_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (text, number of a term), sorted and without repeats, and the terms by number."""
    words = Words.of(column)
    coded = pa.array(words.hashes()).dictionary_encode()
    terms = coded.dictionary.to_numpy()
    pairs = np.unique(words.text_of() * len(terms) + coded.indices.to_numpy())
    texts, numbers = np.divmod(pairs, max(len(terms), 1))
    return texts, numbers, terms


def lexicon(docs: DataFrame, least: float = 2e-4, most: float = 0.05) -> np.ndarray:
    """The terms, as sorted hashes, that between ``least`` and ``most`` of all documents have, and two at
    least. As a document has some hundred different words, there can be at most a few hundred
    thousand such terms, however many documents there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, counts, documents = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], names=["term", "documents"])

        for batch in batches:
            documents += batch.num_rows
            found = [distinct_terms(part.column("text"))[1:] for part in slices(batch, "text")]
            all_terms = np.concatenate([terms, *(own for _, own in found)])
            weights = np.concatenate([counts, *(np.bincount(numbers, minlength=len(own)) for numbers, own in found)])
            terms, which = np.unique(all_terms, return_inverse=True)
            counts = np.bincount(which, weights, len(terms)).astype(np.int64)
            if len(terms) > 1_000_000:
                yield out()
                terms, counts = terms[:0], counts[:0]
        yield out()

    total = docs.count()
    counted = docs.select("text").mapInArrow(run, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("n"))
    band = counted.where((F.col("n") >= max(2, least * total)) & (F.col("n") <= max(2, most * total)))
    return np.sort(band.select("term").toPandas()["term"].to_numpy(np.int64).view(np.uint64))


def fingerprints(column: pa.Array, terms: np.ndarray) -> list[str]:
    """For each text the hash of all its terms in the lexicon, then four hexadecimal digits per subset, or dots where it keeps none or too many terms.
    A text without a term of the lexicon is taken by all its words. Only texts without a word have nothing
    but dots: should no subset suit a text, all its terms give the first hash."""
    texts, numbers, own = distinct_terms(column)
    at = np.minimum(np.searchsorted(terms, own), max(len(terms) - 1, 0))
    inside = (terms[at] == own if len(terms) else np.zeros(len(own), bool))[numbers]
    bare = np.bincount(texts[inside], minlength=len(column)) == 0
    used = inside | bare[texts]
    texts, numbers = texts[used], numbers[used]
    out = np.full((len(column), N_HASHES), "....", "<U4")

    def put(subset: int, drawn: np.ndarray, pairs: np.ndarray) -> None:
        # Terms are distinct, so the sum of their hashes stands for the sorted list.
        total = np.zeros(len(column), np.uint64)
        np.add.at(total, texts[pairs], mix(drawn[numbers[pairs]]))
        rows = np.unique(texts[pairs])
        out[rows, subset] = [f"{x:04x}" for x in (total[rows] >> np.uint64(48)).tolist()]

    without = np.bincount(texts, minlength=len(column)) > 0
    for subset in range(N_HASHES):
        drawn = mix(own + np.uint64((subset + 1) * 0xD6E8FEB86659FD93 % 2**64))
        kept = drawn <= np.uint64(SHARES[subset // SUBSETS_EACH] * (2**64 - 2048))
        pairs = np.flatnonzero(kept[numbers])
        few = np.bincount(texts[pairs], minlength=len(column)) <= MOST_KEPT
        pairs = pairs[few[texts[pairs]]]
        put(subset, drawn, pairs)
        without[texts[pairs]] = False
    if without.any():
        put(0, mix(own), np.flatnonzero(without[texts]))
    total = np.zeros(len(column), np.uint64)
    np.add.at(total, texts, mix(mix(own)[numbers]))
    filled = np.bincount(texts, minlength=len(column)) > 0
    return [(f"{x:016x}" if some else "." * WHOLE) + "".join(row) for x, some, row in zip(total.tolist(), filled.tolist(), out.tolist(), strict=True)]


def with_fingerprints(rows: DataFrame, terms: np.ndarray, columns: Mapping[str, str]) -> DataFrame:
    """``rows`` with each text column named in ``columns`` replaced by its fingerprint under the name given.

    Equal texts have equal fingerprints. A NULL text counts as empty and has dots only. Other columns and
    repeated rows stay; an empty table gives an empty result.
    """
    others = [field for field in rows.schema.fields if field.name not in columns and field.name not in columns.values()]
    schema = T.StructType([*others, *(T.StructField(name, T.StringType()) for name in columns.values())])
    first = next(iter(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, first):
                made = [pa.array(fingerprints(part.column(name), terms), pa.string()) for name in columns]
                yield pa.RecordBatch.from_arrays([*(part.column(x.name) for x in others), *made], names=schema.names)

    return rows.select(*(x.name for x in others), *columns).mapInArrow(run, schema)


def likeness(one: Column, other: Column) -> Column:
    """Share of the subsets' hashes that two fingerprints have in common, of those that either has: 0 to 1."""
    places = F.sequence(F.lit(WHOLE + 1), F.lit(WHOLE + 4 * N_HASHES), F.lit(4))
    # In bytes a place is found at once, in characters only by counting from the start.
    a, b, none = one.cast("binary"), other.cast("binary"), F.lit(b"....")
    pairs = F.transform(places, lambda i: F.struct(F.substr(a, i, F.lit(4)).alias("a"), F.substr(b, i, F.lit(4)).alias("b")))
    pairs = F.filter(pairs, lambda pair: (pair["a"] != none) | (pair["b"] != none))
    same = F.size(F.filter(pairs, lambda pair: pair["a"] == pair["b"]))
    return F.when(one == other, 1.0).otherwise(same / F.greatest(F.size(pairs), F.lit(1)))


def with_next_text(docs: DataFrame, each: int = 2_000) -> DataFrame:
    """``doc_id, text, next_text``: each document with the text of the next by ascending ``doc_id``; the first
    follows the last. Equal ids follow each other by text.

    Ids are cut into ranges of about ``each`` documents, and every range also gets
    the first document of the range behind it, so no task sees more than its own range.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = rows.count() // each + 1
    edges = rows.select(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], F.lit(max(100_000, 10 * ranges)))).first()[0]
    splits = [-float("inf"), *sorted({float(x) for x in edges or [0]}), float("inf")]
    cut = Bucketizer(splits=splits, inputCol="place", outputCol="range", handleInvalid="keep")
    rows = cut.transform(rows.withColumn("place", F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300)))).drop("place")
    around = Window.partitionBy(F.lit(1)).orderBy("range")
    everything = Window.partitionBy(F.lit(1))
    heads = rows.groupBy("range").agg(F.min(F.struct("doc_id", "text")).alias("head"))
    heads = heads.select(
        F.col("head.doc_id").alias("doc_id"),
        F.col("head.text").alias("text"),
        F.coalesce(F.lag("range").over(around), F.max("range").over(everything)).alias("range"),
        F.lit(True).alias("borrowed"),
    )
    in_range = Window.partitionBy("range").orderBy("borrowed", "doc_id", "text")
    return (
        rows.withColumn("borrowed", F.lit(False)).unionByName(heads)
        .withColumn("next_text", F.lead("text").over(in_range))
        .where(~F.col("borrowed"))
        .select("doc_id", "text", "next_text")
    )
