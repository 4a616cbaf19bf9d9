"""A live list of orders whose time to pay ran out, from a stream of order headers and one of payments.

Both streams are put under each other and folded by order: the header, the earliest successful payment, and nothing
else is kept for each order. These don't depend on the order of arrival, nor on repeats. Spark keeps them in the
stream's state, without a watermark, since a payment counts however late it lands. Each batch writes the orders
that changed; the latest entry of an order holds, so one that was listed and then turns out to be paid in time is
withdrawn.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopmart.functions.dates import timestamp_lit
from shopmart.operators.basic import latest_per_key

CHANGES = "order_id bigint, user_id bigint, total_amount decimal(16,2), expire_time timestamp_ntz, paid_time timestamp_ntz, batch_id bigint"


def order_states(headers: DataFrame, payments: DataFrame) -> DataFrame:
    """``order_id, header, paid_time``: the latest known of each order, for tables or streams."""
    header = F.struct("user_id", "total_amount", "expire_time")
    events = headers.select(F.col("id").alias("order_id"), header.alias("header"), F.lit(None).cast("timestamp_ntz").alias("paid_time"))
    paid = payments.where(F.col("callback_time").isNotNull()).select("order_id", F.col("callback_time").alias("paid_time"))
    both = events.unionByName(paid, allowMissingColumns=True)
    return both.groupBy("order_id").agg(F.max("header").alias("header"), F.min("paid_time").alias("paid_time"))


def keep_unpaid_orders(
    headers: DataFrame, payments: DataFrame, path: str, checkpoint: str, available_now: bool = True, processing_time: str = "1 minute"
) -> StreamingQuery:
    """Writes each batch's changed orders under ``path``; read the list with :func:`read_unpaid_orders`.

    A batch that is repeated after a stop replaces what it wrote before.
    """

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        changed = batch.where(F.col("header").isNotNull()).select("order_id", "header.*", "paid_time", F.lit(batch_id).alias("batch_id"))
        writer = changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch_id").parquet(path)

    writer = order_states(headers, payments).writeStream.outputMode("update").foreachBatch(add_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_unpaid_orders(spark: SparkSession, path: str, now: dt.datetime | None = None) -> DataFrame:
    """Orders without a successful payment up to their ``expire_time``, which has passed by ``now`` (local time; without
    it every order counts as expired). ``paid_time`` is set if a payment came too late."""
    latest = latest_per_key(spark.read.schema(CHANGES).parquet(path), ["order_id"], ["batch_id"]).drop("batch_id")
    unpaid = latest.where(F.col("paid_time").isNull() | (F.col("paid_time") > F.col("expire_time")))
    return unpaid if now is None else unpaid.where(F.col("expire_time") <= timestamp_lit(now))
