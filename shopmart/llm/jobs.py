"""Ready-to-run jobs: each reads the tables of a folder and applies one operator to all documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.llm import bit_signatures, language_chain, lexicon_fingerprints, line_frequency, near_duplicates, near_lines, piece_tokens, quality_gaussians, repeated_passages, source_mix, toxicity_votes
from shopmart.llm.storage import small_batches
from shopmart.session import checkpoint_root


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a training mix takes from each document, with sources weighing 1, 2, 3 in turn."""
    return source_mix.words_taken(documents(spark, folder))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per document, and whether it has enough content beside its host's repeated lines."""
    return line_frequency.judged_documents(documents(spark, folder))


def held_out(parts: int, part: int):
    """Whether a document is kept back from learning: by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def piece_round_trip(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = documents(spark, folder).select("doc_id", "text")
    return piece_tokens.encoded(texts, model_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; a fifth of the labels is kept back to test on."""
    checkpoint_root(spark)
    out = held_out(5, 0)
    scores = quality_gaussians.scored(documents(spark, folder), labels(spark, folder), ~out)
    return scores.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the labels is kept back to test on."""
    checkpoint_root(spark)
    out = held_out(4, 2)
    scores = toxicity_votes.scored(documents(spark, folder), labels(spark, folder), ~out)
    return scores.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document; a fifth of the documents is kept back to test on."""
    out = held_out(5, 0)
    found = language_chain.identified(documents(spark, folder), ~out)
    return found.select("doc_id", out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def fingerprint_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, in which the next document's beginning takes
    the place of the last quarter, and how alike they are."""
    docs = documents(spark, folder)
    terms = lexicon_fingerprints.lexicon(docs)
    size, changed = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), size - changed), F.substr("next_text", F.lit(1), changed))
    rows = lexicon_fingerprints.with_next_text(docs).select(
        "doc_id", size.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"), "text", edited.alias("edited"), "next_text"
    )
    names = {"text": "fingerprint", "edited": "edited_fingerprint", "next_text": "next_fingerprint"}
    own = F.col("fingerprint")
    return lexicon_fingerprints.with_fingerprints(rows, terms, names).select(
        *("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint"),
        lexicon_fingerprints.likeness(own, F.col("edited_fingerprint")).alias("near_edited"),
        lexicon_fingerprints.likeness(own, F.col("next_fingerprint")).alias("near_next"),
    )


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that stand elsewhere too."""
    return repeated_passages.without_repeats(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of exact and near copies that each document belongs to."""
    checkpoint_root(spark)
    return near_duplicates.near_classes(documents(spark, folder))


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand earlier in the corpus, exactly or, from 12 characters on, within
    two edits."""
    small_batches(spark)
    checkpoint_root(spark)
    rows = near_lines.without_repeated_lines(documents(spark, folder))
    return rows.select("doc_id", "text", "removed_lines", "near_lines")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and the component of near copies that it belongs to."""
    checkpoint_root(spark)
    return bit_signatures.linked_documents(documents(spark, folder))
