"""Intermediate tables in the shared work folder, and the size of batches for Python."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopmart.session import checkpoint_root


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written as Parquet to the folder in ``spark.checkpoint.dir`` and read again. Like a checkpoint it
    survives lost executors; for many narrow rows it takes a fraction of the space."""
    spark = rows.sparkSession
    path = f"{checkpoint_root(spark)}/stored-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Lets rows go to Python in batches of 4 MB instead of Spark's standard 64, which executors hold twice outside their
    heap. Texts are handled in slices of 2 MB, so larger batches gain nothing. A size that the session has set stays."""
    if spark.conf.get(BATCH_BYTES) in ("67108864b", "64MB"):
        spark.conf.set(BATCH_BYTES, "4m")
