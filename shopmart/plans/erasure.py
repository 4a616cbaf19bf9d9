"""Erasing the personal data of customers who ask for it from stored tables."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.dates import log_day
from shopmart.sources import files

USER_FIELDS = ("name", "phone_num", "email", "birthday", "gender")
DEVICE_FIELDS = ("uid", "mid")
#: The folder, beside the tables, in which changed partitions wait until they are all written.
WAITING = "_erasure"


def erase_user_data(spark: SparkSession, root: str, user_ids: Collection[int]) -> DataFrame:
    """Erases the personal data of these users from ``user_info``, ``order_info`` and ``app_log`` under ``root``, each
    partitioned by ``ds``, and returns how many rows changed per table and day.

    Names, contacts, birthday and gender go, as do comments on orders, and the user and device of every record of a
    session in which the user was ever signed in. Partitions without such rows are not touched.

    All changed partitions are written aside before the first one is replaced. If the job stops before that, nothing has
    changed; if it stops later, the next call first puts the waiting partitions in place and counts them in its result.
    So call it again after a stop before anything else is loaded.
    """
    counts = _finish_earlier(spark, root)
    work = f"{root}/{WAITING}/{uuid.uuid4().hex}"
    counts += _set_aside(spark, root, work, {int(i) for i in user_ids})
    _put_in_place(spark, root, work)
    fs, place = files.file_system(spark, work)
    fs.delete(place, True)
    changes = spark.createDataFrame(counts, "table_name string, ds string, changed_count long")
    return changes.groupBy("table_name", log_day("ds").alias("ds")).agg(F.sum("changed_count").alias("changed_count"))


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table with ``ds`` as text, as its folders spell it."""
    path = f"{root}/{name}"
    schema = spark.read.parquet(path).drop("ds").schema.add("ds", "string")
    return spark.read.schema(schema).parquet(path)


def _any_filled(*names: str) -> Column:
    return F.coalesce(*(F.col(name).cast("string") for name in names)).isNotNull()


def _set_aside(spark: SparkSession, root: str, work: str, ids: set[int]) -> list[tuple]:
    """Writes the partitions that change to ``work`` and returns their tables, days and numbers of changed rows."""
    users, orders, log = (_stored(spark, root, name) for name in ("user_info", "order_info", "app_log"))
    asked = F.col("common.uid").isin([str(i) for i in ids])
    log.where(asked & F.col("common.sid").isNotNull()).select(F.col("common.sid").alias("asked_sid")).distinct().write.parquet(f"{work}/sessions")
    # Read from files, the sessions have a known size: Spark broadcasts them only if they are few.
    log = log.join(spark.read.parquet(f"{work}/sessions"), F.col("common.sid") == F.col("asked_sid"), "left")
    without_device = F.col("common")
    for field in DEVICE_FIELDS:
        without_device = without_device.withField(field, F.lit(None).cast("string"))
    erased = {
        "user_info": (users, F.col("id").isin(ids) & _any_filled(*USER_FIELDS), {name: F.lit(None) for name in USER_FIELDS}),
        "order_info": (orders, F.col("user_id").isin(ids) & _any_filled("order_comment"), {"order_comment": F.lit(None)}),
        "app_log": (log, (F.col("asked_sid").isNotNull() | asked) & _any_filled("common.uid", "common.mid"), {"common": without_device}),
    }
    counts = []
    for name, (rows, changes, values) in erased.items():
        days = [(name, *row) for row in rows.where(changes).groupBy("ds").count().collect()]
        if days:
            changed = rows.where(F.col("ds").isin([day for _, day, _ in days]))
            changed = changed.withColumns({column: F.when(changes, value).otherwise(F.col(column)) for column, value in values.items()})
            files.write_parquet(changed.drop("asked_sid"), f"{work}/{name}", ["ds"])
        counts += days
    spark.createDataFrame(counts, "table_name string, ds string, changed_count long").write.parquet(f"{work}/counts")
    _mark(spark, f"{work}/complete")
    return counts


def _put_in_place(spark: SparkSession, root: str, work: str) -> None:
    for name in ("user_info", "order_info", "app_log"):
        if files.path_exists(spark, f"{work}/{name}"):
            files.overwrite_dynamic(_stored(spark, work, name), f"{root}/{name}")
    _mark(spark, f"{work}/in_place")


def _finish_earlier(spark: SparkSession, root: str) -> list[tuple]:
    """Puts partitions in place that a stopped call has left waiting, and returns their counts."""
    fs, place = files.file_system(spark, f"{root}/{WAITING}")
    counts = []
    for status in fs.listStatus(place) if fs.exists(place) else []:
        work = status.getPath().toString()
        if files.path_exists(spark, f"{work}/complete") and not files.path_exists(spark, f"{work}/in_place"):
            _put_in_place(spark, root, work)
            counts += [tuple(row) for row in spark.read.parquet(f"{work}/counts").collect()]
    return counts


def _mark(spark: SparkSession, path: str) -> None:
    fs, place = files.file_system(spark, path)
    fs.create(place, True).close()
