"""The shop's raw input tables.

Business tables arrive as daily increments partitioned by ``ds`` (the load day), two catalogues and
the cart as full snapshots, and the app click log as nested records whose ``ds`` is text in either
``yyyy-MM-dd`` or ``yyyyMMdd`` spelling. Redelivered rows are whole copies, so increments are made
distinct by ``id``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.dates import date_lit, in_log_partitions, log_day

INCREMENT_TABLES = (
    "user_info",
    "order_info",
    "order_detail",
    "payment_info",
    "order_status_log",
    "coupon_use",
    "favor_info",
)
SNAPSHOT_TABLES = ("sku_info", "coupon_info", "cart_info")
LOG_TABLES = ("app_log", "log_lines")
ALL_TABLES = INCREMENT_TABLES + SNAPSHOT_TABLES + LOG_TABLES + ("pages",)


class RawTables:
    """Reads raw tables from one folder, one Parquet dataset per table.

    ``layout`` names a table's path; a dataset may be a single file or a folder of ``ds=...``
    partitions, and partition filters on ``ds`` reach the scan either way.
    """

    def __init__(self, spark: SparkSession, root: str, layout: str = "{root}/{name}.parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout

    def path(self, name: str) -> str:
        return self.layout.format(root=self.root, name=name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """A table as a stream of its files, those that are added later included."""
        reader = self.spark.readStream.schema(self.read(name).schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(self.stream_path(name))

    def stream_path(self, name: str) -> str:
        """A table's path for a stream, which takes a single file only by a pattern. The pattern also fits a folder."""
        path = self.path(name)
        return f"{path[:-1]}[{path[-1]}]"

    # Increments -----------------------------------------------------------------------------

    def increment(
        self,
        name: str,
        upto: dt.date | None = None,
        days: Iterable[dt.date] | None = None,
        distinct: bool = True,
        since: dt.date | None = None,
    ) -> DataFrame:
        """Rows of an increment loaded from ``since`` up to ``upto`` (either bound optional) or on
        the given ``days``; redelivered copies once.

        The load-day filters are applied before the copies are dropped so that they reach the
        scan (the de-duplication would otherwise hide them from partition pruning).
        """
        df = self.read(name)
        if upto is not None:
            df = df.where(F.col("ds") <= date_lit(upto))
        if since is not None:
            df = df.where(F.col("ds") >= date_lit(since))
        if days is not None:
            df = df.where(F.col("ds").isin([d for d in days]))
        return df.dropDuplicates(["id"]) if distinct else df

    # Click log ------------------------------------------------------------------------------

    def app_log(
        self,
        days: Iterable[dt.date] | None = None,
        start: dt.date | None = None,
        end: dt.date | None = None,
    ) -> DataFrame:
        """Click-log records of the given load days, or of the days from ``start`` to ``end``
        (either bound optional), whichever ``ds`` spelling they were written with."""
        df = self.read("app_log")
        if days is not None:
            df = df.where(in_log_partitions("ds", days))
        if start is not None:
            df = df.where(log_day("ds") >= date_lit(start))
        if end is not None:
            df = df.where(log_day("ds") <= date_lit(end))
        return df
