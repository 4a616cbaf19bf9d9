"""Orders put together from their tables: documents for search and customer service, and checks for finance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.constants import MONEY, MONEY_SUM
from shopmart.functions.dates import date_lit
from shopmart.operators.relational import agg_collect_structs
from shopmart.plans.summaries import dws_trade_user_order_1d

LINE_FIELDS = ("id", "sku_id", "sku_name", "sku_num", "order_price", "split_total_amount")
PAYMENT_FIELDS = ("id", "payment_type", "payment_status", "total_amount", "callback_time")
STATUS_FIELDS = ("id", "order_status", "operate_time")


def order_documents(headers: DataFrame, lines: DataFrame, payments: DataFrame, statuses: DataFrame) -> DataFrame:
    """One document per order: its header with arrays of its lines, payments and status changes, by id.

    Repeated rows count once. An order without rows of a kind has NULL there. Rows without a header are left out.
    Each table is folded by order before it is joined, so nothing multiplies.
    """
    docs = headers.select(F.col("id").alias("order_id"), "user_id", "province_id", "create_time", "total_amount")
    for rows, fields, name in (
        (lines, LINE_FIELDS, "lines"),
        (payments, PAYMENT_FIELDS, "payments"),
        (statuses, STATUS_FIELDS, "statuses"),
    ):
        docs = docs.join(agg_collect_structs(rows, ["order_id"], fields, name), "order_id", "left")
    return docs


def trade_reconciliation(headers: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose header, lines and successful payments don't agree.

    Inputs may hold repeated rows. Instead of joining three tables on the order twice, their amounts are put under each
    other and dealt by order once; dropping copies and adding up both happen there.
    """
    amounts = (
        headers.select(F.col("id").alias("order_id"), F.lit("header").alias("part"), "id", F.col("total_amount").alias("amount"))
        .unionByName(lines.select("order_id", F.lit("line").alias("part"), "id", F.col("split_total_amount").alias("amount")))
        .unionByName(
            payments.where(F.col("callback_time").isNotNull()).select(
                "order_id", F.lit("payment").alias("part"), "id", F.col("total_amount").alias("amount")
            )
        )
    )
    distinct = amounts.repartition("order_id").dropDuplicates(["order_id", "part", "id"])

    def of(part: str):
        return F.when(F.col("part") == part, F.col("amount"))

    orders = distinct.groupBy("order_id").agg(
        F.max(of("header")).cast(MONEY).alias("header_amount"),
        F.sum(of("line")).cast(MONEY_SUM).alias("line_amount"),
        F.sum(of("payment")).cast(MONEY_SUM).alias("paid_amount"),
        (F.count_if(F.col("part") == "header") == 0).alias("missing_header"),
        (F.count_if(F.col("part") == "line") == 0).alias("missing_lines"),
    )

    def differs(one: str, other: str):
        return F.coalesce(F.col(one) != F.col(other), F.lit(False))

    return (
        orders.withColumn("line_difference", differs("header_amount", "line_amount"))
        .withColumn("payment_difference", differs("header_amount", "paid_amount"))
        .where("missing_header or missing_lines or line_difference or payment_difference")
    )


MEASURES = {
    "order_count_1d": "order_count_change",
    "order_num_1d": "order_num_change",
    "order_original_amount_1d": "order_original_amount_change",
    "activity_reduce_amount_1d": "activity_reduce_amount_change",
    "coupon_reduce_amount_1d": "coupon_reduce_amount_change",
    "order_total_amount_1d": "order_total_amount_change",
}


def late_order_corrections(known_lines: DataFrame, published: DataFrame, start: dt.date) -> DataFrame:
    """What late rows change in the daily summaries per user that were already reported.

    ``published`` has each day's summary as its own load saw it, ``known_lines`` the order lines as known now. The result
    is known minus published, per day and user with a difference. A NULL user is one of its own. Both sides are
    put under each other, one with its sign turned, and added up.
    """
    known = dws_trade_user_order_1d(known_lines)
    sides = [
        rows.where(F.col("ds") >= date_lit(start)).select("ds", "user_id", *((sign * F.col(old)).alias(new) for old, new in MEASURES.items()))
        for rows, sign in ((known, 1), (published, -1))
    ]
    changes = sides[0].unionByName(sides[1]).groupBy("ds", "user_id")
    counts = ("order_count_change", "order_num_change")
    added = changes.agg(*(F.sum(c).cast("long" if c in counts else MONEY_SUM).alias(c) for c in MEASURES.values()))
    changed = F.lit(False)
    for c in MEASURES.values():
        changed = changed | (F.col(c) != 0)
    return added.where(changed)
