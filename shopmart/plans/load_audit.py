"""Audit of the raw tables, load by load, before the warehouse is built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.functions.dates import local_date, log_day

#: The time that a row of each table speaks of: the first of these columns that is filled.
OWN_TIME = {
    "user_info": ("operate_time", "create_time"),
    "order_info": ("create_time",),
    "order_detail": ("create_time",),
    "payment_info": ("callback_time", "create_time"),
    "order_status_log": ("operate_time",),
    "coupon_use": ("used_time", "using_time", "get_time"),
    "favor_info": ("create_time",),
    "app_log": ("ts",),
}


def row_digest(rows: DataFrame) -> Column:
    """A digest of all columns of a row, nested ones included. NULL differs from an empty text and from a struct of NULLs."""
    options = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.unhex(F.sha2(F.to_json(F.struct(*rows.columns), options), 256))


def raw_data_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and load day: all rows, repeated ones, and of the distinct ones those that came late or name an order not
    loaded by then.

    ``tables`` holds the tables of :data:`OWN_TIME`. Only digests of rows are shuffled. Rows are counted by order before the
    orders are looked up, so the many without an order are one row by then.
    """
    parts = []
    for name, times in OWN_TIME.items():
        rows = tables[name]
        own_day = F.to_date(F.coalesce(*times))
        if name == "app_log":
            rows, own_day = rows.withColumn("ds", log_day("ds")), local_date(*times)
        has_order = "order_id" in rows.columns
        parts.append(
            rows.select(
                F.lit(name).alias("table_name"),
                "ds",
                row_digest(rows).alias("digest"),
                F.coalesce(own_day < F.col("ds"), F.lit(False)).alias("late"),
                (F.col("order_id") if has_order else F.lit(None)).cast("long").alias("order_id"),
                F.lit(has_order).alias("has_order"),
            )
        )
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    keys = ["table_name", "ds", "has_order", "order_id"]
    by_order = (
        rows.groupBy(*keys, "late", "digest")
        .agg(F.count("*").alias("copies"))
        .groupBy(*keys)
        .agg(F.sum("copies").alias("all"), F.count("*").alias("distinct"), F.count_if("late").alias("late"))
    )
    loaded = tables["order_info"].groupBy(F.col("id").alias("order_id")).agg(F.min("ds").alias("first_ds"))
    orphan = F.col("order_id").isNotNull() & F.coalesce(F.col("first_ds") > F.col("ds"), F.lit(True))
    return (
        by_order.join(loaded, "order_id", "left")
        .groupBy("table_name", "ds", "has_order")
        .agg(
            F.sum("all").alias("row_count"),
            (F.sum("all") - F.sum("distinct")).alias("repeated_count"),
            F.sum("late").alias("late_count"),
            F.sum(F.when(orphan, F.col("distinct")).otherwise(0)).alias("orphans"),
        )
        .select("table_name", "ds", "row_count", "repeated_count", "late_count", F.when(F.col("has_order"), F.col("orphans")).alias("orphan_count"))
    )
