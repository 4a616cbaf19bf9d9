"""A live traffic board: page views and distinct devices per channel in ten-minute windows.

Lines arrive in any order and at any delay, and all of them count. So the stream keeps its state in a table instead of
dropping it behind a watermark: for each window and channel the views of each device, added batch by batch and
partitioned by day. Every batch then works out the windows of the days it touched anew and replaces those days
of the board. A late line thus corrects windows that were published long ago, and other days aren't read.

Both tables are written under the batch's number or day, so a batch that is repeated after a stop replaces what it
wrote before. The state of later batches is left out while an earlier one is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopmart.functions.dates import local_time
from shopmart.streaming.log_stream import new_lines, parse_lines

WINDOW_MINUTES = 10
STATE = "window_start timestamp_ntz, channel string, device string, views bigint, day date, batch_id bigint"
BOARD = "window_start timestamp_ntz, channel string, view_count bigint, device_count bigint, day date"


def window_start(epoch_ms: Column) -> Column:
    """Local time at which the window that holds a moment begins."""
    step = WINDOW_MINUTES * 60_000
    return local_time(epoch_ms - F.pmod(epoch_ms, F.lit(step)))


def device_views(records: DataFrame) -> DataFrame:
    """Page views per window, channel and device."""
    views = records.where(F.col("page").isNotNull()).select(
        window_start(F.col("ts")).alias("window_start"), F.col("common.ch").alias("channel"), F.col("common.mid").alias("device")
    )
    counted = views.groupBy("window_start", "channel", "device").agg(F.count("*").alias("views"))
    return counted.withColumn("day", F.to_date("window_start"))


def board(state: DataFrame) -> DataFrame:
    """Views and distinct devices per window and channel. A NULL device isn't counted, its views are."""
    devices = state.groupBy("day", "window_start", "channel", "device").agg(F.sum("views").alias("views"))
    return devices.groupBy("window_start", "channel", "day").agg(
        F.sum("views").alias("view_count"), F.count("device").alias("device_count")
    )


def _replace(rows: DataFrame, path: str, *partitions: str) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partitions).parquet(path)


def keep_traffic_board(
    lines: DataFrame, path: str, checkpoint: str, available_now: bool = True, processing_time: str = "1 minute"
) -> StreamingQuery:
    """Keeps the board under ``path`` up to date from a stream of log lines; read it with :func:`read_board`.

    Bad lines and lines delivered again don't count. After a stop, a new call with the same paths goes on where the
    last one ended.
    """
    state_path = f"{path}/state"

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        added = device_views(parse_lines(new_lines(batch, f"{checkpoint}/marks", batch_id)))
        written = added.withColumn("batch_id", F.lit(batch_id).cast("long"))
        _replace(written.hint("rebalance", F.col("day")), state_path, "day", "batch_id")
        state = spark.read.schema(STATE).parquet(state_path).where(F.col("batch_id") <= batch_id)
        # One row for each day in the batch, so that only those partitions are read.
        days = [row["day"] for row in state.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
        _replace(board(state.where(F.col("day").isin(days))), f"{path}/board", "day")

    writer = lines.writeStream.foreachBatch(add_batch).option("checkpointLocation", f"{checkpoint}/stream")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_board(spark: SparkSession, path: str) -> DataFrame:
    """The windows published so far."""
    return spark.read.schema(BOARD).parquet(f"{path}/board").drop("day")
