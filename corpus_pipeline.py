"""From raw documents to token ids: filter, remove copies, mix sources, encode.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. ``run`` writes each result as Parquet to the
shared work folder and reads it again for the next stage, so a lost executor never costs more than the
stage at hand.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.llm import jobs, near_duplicates, near_lines, piece_tokens, quality_gaussians, source_mix
from shopmart.llm.storage import small_batches
from shopmart.session import checkpoint_root


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labels in ``folder``, doesn't reject. Repeated rows share
    their verdict; NULL and empty texts are judged like all others."""
    small_batches(spark)
    return quality_gaussians.good_documents(docs, jobs.labels(spark, folder), learn_from=~jobs.held_out(5, 0))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that stand earlier. One that has nothing but such lines goes."""
    small_batches(spark)
    checkpoint_root(spark)
    rows = near_lines.without_repeated_lines(docs)
    rows = rows.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies. NULL and empty texts are copies of each other."""
    small_batches(spark)
    checkpoint_root(spark)
    return near_duplicates.one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them. Those without a word are left out."""
    return source_mix.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids, and the text that these decode to."""
    small_batches(spark)
    return piece_tokens.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``. An empty table gives an empty result."""
    root = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = jobs.documents(spark, folder)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
