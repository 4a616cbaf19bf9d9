"""Fact tables: order lines, paid lines, the accumulating order flow, coupon use, favourites, carts,
page views, logins and registrations.

Inputs are raw increments already made distinct by id (see :class:`shopmart.sources.raw.RawTables`).
Facts dated by an event time are written to the partition of that date; a row may land in the raw
tables a day after its event, so "the fact as known at the end of day X" (what a daily load sees)
is the backfill through X. The ``*_as_of_own_day`` variants give, for many days at once, each row
of day X exactly as the daily load of X saw it; daily summaries over a range are built from them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmart.constants import CART_NOT_ORDERED, MONEY, OPEN_DATE, ORDER_FINISHED_STATUS
from shopmart.functions.dates import date_lit, local_time, log_day
from shopmart.operators.basic import distinct_records, earliest_per_key



def _zero() -> Column:
    """0.00 as money."""
    return F.lit(0).cast(MONEY)


# Order lines -------------------------------------------------------------------------------


def _header_columns(headers: DataFrame) -> DataFrame:
    return headers.select(
        F.col("id").alias("order_id"), "user_id", "province_id", F.col("ds").alias("__header_ds")
    )


def _line_columns(joined: DataFrame, ds: Column | None = None) -> DataFrame:
    date_id = F.to_date("create_time")
    return joined.select(
        "id",
        "order_id",
        "user_id",
        "sku_id",
        "province_id",
        "activity_id",
        "activity_rule_id",
        "coupon_id",
        date_id.alias("date_id"),
        "create_time",
        "sku_num",
        (F.col("sku_num") * F.col("order_price")).cast(MONEY).alias("split_original_amount"),
        F.coalesce(F.col("split_activity_amount"), _zero()).cast(MONEY).alias("split_activity_amount"),
        F.coalesce(F.col("split_coupon_amount"), _zero()).cast(MONEY).alias("split_coupon_amount"),
        F.col("split_total_amount").cast(MONEY).alias("split_total_amount"),
        (ds if ds is not None else date_id).alias("ds"),
    )


def _drop_copies(lines: DataFrame) -> DataFrame:
    """Drops redelivered copies of a line after the join on ``order_id``: copies are identical,
    and de-duplicating on ``(order_id, id)`` reuses the join's partitioning, so the line table is
    shuffled once instead of once by line id and again by order id."""
    return lines.dropDuplicates(["order_id", "id"])


def dwd_trade_order_detail_inc(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per order line, with user and province from its header (NULL when none is loaded).

    The original amount is quantity times price, missing discounts are 0.00 and the total passes
    through; ``date_id = ds`` is the date of the line's ``create_time``. ``lines`` may hold
    redelivered copies; ``headers`` must be distinct by id.
    """
    return _drop_copies(_line_columns(lines.join(_header_columns(headers), "order_id", "left")))


def order_lines_as_of_own_day(
    lines: DataFrame, headers: DataFrame, start: dt.date | None, end: dt.date
) -> DataFrame:
    """Order lines created on ``[start, end]`` (no lower bound if ``start`` is None), each as
    known at the end of its own day.

    A line counts only if it was loaded by then, and takes its header only if the header was too.
    """
    date_id = F.to_date("create_time")
    keep = (date_id <= date_lit(end)) & (F.col("ds") <= date_id)
    if start is not None:
        # A row is never loaded before its own date, and lines share their header's time, so
        # both sides can be pruned to partitions from ``start`` on.
        keep = keep & (F.col("ds") >= date_lit(start)) & (date_id >= date_lit(start))
        headers = headers.where(F.col("ds") >= date_lit(start))
    day_lines = lines.where(keep).withColumn("__line_day", date_id)
    h = _header_columns(headers).withColumnRenamed("order_id", "__order_id")
    joined = day_lines.join(
        h,
        (day_lines["order_id"] == h["__order_id"]) & (h["__header_ds"] <= day_lines["__line_day"]),
        "left",
    )
    return _drop_copies(_line_columns(joined))


# Payments ----------------------------------------------------------------------------------


def first_successful_payments(payments: DataFrame) -> DataFrame:
    """Per order, the successful payment (``callback_time`` set) with the earliest callback, ties
    to the smallest payment id."""
    ok = payments.where(F.col("callback_time").isNotNull()).select(
        "order_id", "callback_time", "id", "user_id", "payment_type", "total_amount", "ds"
    )
    return earliest_per_key(ok, ["order_id"], ["callback_time", "id"])


def _paid_line_columns(joined: DataFrame, ds: Column | None = None) -> DataFrame:
    date_id = F.to_date("callback_time")
    return joined.select(
        "id",
        "order_id",
        F.col("__payment_user").alias("user_id"),
        "sku_id",
        "province_id",
        "activity_id",
        "activity_rule_id",
        "coupon_id",
        F.col("payment_type").alias("payment_type_code"),
        date_id.alias("date_id"),
        "callback_time",
        "sku_num",
        (F.col("sku_num") * F.col("order_price")).cast(MONEY).alias("split_original_amount"),
        F.coalesce(F.col("split_activity_amount"), _zero()).cast(MONEY).alias("split_activity_amount"),
        F.coalesce(F.col("split_coupon_amount"), _zero()).cast(MONEY).alias("split_coupon_amount"),
        F.col("split_total_amount").cast(MONEY).alias("split_payment_amount"),
        (ds if ds is not None else date_id).alias("ds"),
    )


def _payment_columns(paid: DataFrame) -> DataFrame:
    return paid.select(
        "order_id",
        F.col("user_id").alias("__payment_user"),
        "payment_type",
        "callback_time",
        F.col("ds").alias("__payment_ds"),
    )


def dwd_trade_pay_detail_suc_inc(lines: DataFrame, headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Each line of an order with a successful payment, dated by the first successful callback.

    The user comes from the payment, the province from the header; the paid amount is the line
    total. Lines of unpaid orders are dropped (inner join to the payment).
    """
    paid = _payment_columns(first_successful_payments(payments))
    h = _header_columns(headers).select("order_id", "province_id")
    return _drop_copies(_paid_line_columns(lines.join(paid, "order_id", "inner").join(h, "order_id", "left")))


def dwd_trade_pay_detail_suc_daily(
    lines: DataFrame, headers: DataFrame, day_payments: DataFrame, day: dt.date
) -> DataFrame:
    """Daily paid-line load: payments loaded on ``day`` against lines and headers loaded on the
    day before or on ``day`` (a one-day lookback for payments after midnight); ``ds = day``."""
    paid = _payment_columns(first_successful_payments(day_payments))
    h = _header_columns(headers).select("order_id", "province_id")
    joined = lines.join(paid, "order_id", "inner").join(h, "order_id", "left")
    return _drop_copies(_paid_line_columns(joined, ds=date_lit(day)))


def paid_lines_as_of_own_day(
    lines: DataFrame, headers: DataFrame, payments: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Paid lines with callback dates on ``[start, end]``, each as the daily load of its callback
    day saw it: the payment, line and header were loaded by then, and no earlier-callback payment
    of the order was."""
    chosen = _first_payments_by_day(payments, start, end)
    paid = _payment_columns(chosen).withColumn("__pay_day", F.to_date("callback_time"))
    return _paid_lines_joined(paid, lines, headers)


def _first_payments_by_day(payments: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Payments that were an order's first successful payment as seen on their callback day.

    Only the earliest payment of an order within one load day can ever be chosen, so payments
    are first reduced to one per (order, load day) by a partial aggregation; the window over an
    order then holds at most one row per day, however many attempts the order has.
    """
    ok = payments.where(F.col("callback_time").isNotNull() & (F.col("ds") <= date_lit(end)))
    per_day = earliest_per_key(
        ok.select("order_id", "ds", "callback_time", "id", "user_id", "payment_type"),
        ["order_id", "ds"],
        ["callback_time", "id"],
    )
    earlier = Window.partitionBy("order_id").orderBy("callback_time", "id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    pay_day = F.to_date("callback_time")
    return (
        per_day.withColumn("__earlier_ds", F.min("ds").over(earlier))
        .where(
            (pay_day >= date_lit(start))
            & (pay_day <= date_lit(end))
            & (F.col("ds") <= pay_day)
            & (F.col("__earlier_ds").isNull() | (F.col("__earlier_ds") > pay_day))
        )
        .drop("__earlier_ds")
    )


def _paid_lines_joined(paid: DataFrame, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines and headers loaded by each payment's day, joined to the chosen payments."""
    l = lines.withColumnRenamed("order_id", "__line_order").withColumnRenamed("ds", "__line_ds")
    joined = paid.join(
        l, (l["__line_order"] == paid["order_id"]) & (l["__line_ds"] <= paid["__pay_day"]), "inner"
    )
    h = _header_columns(headers).select(
        F.col("order_id").alias("__h_order"), "province_id", "__header_ds"
    )
    joined = joined.join(
        h, (h["__h_order"] == joined["order_id"]) & (h["__header_ds"] <= joined["__pay_day"]), "left"
    )
    return _drop_copies(_paid_line_columns(joined))


# Accumulating order flow -------------------------------------------------------------------

TRADE_FLOW_COLUMNS = (
    "order_id",
    "user_id",
    "province_id",
    "order_date_id",
    "order_time",
    "payment_date_id",
    "payment_time",
    "finish_date_id",
    "finish_time",
    "order_original_amount",
    "order_activity_amount",
    "order_coupon_amount",
    "order_total_amount",
    "payment_amount",
    "ds",
)


def _finishes(status_log: DataFrame) -> DataFrame:
    return (
        status_log.where(F.col("order_status") == ORDER_FINISHED_STATUS)
        .groupBy("order_id")
        .agg(F.min("operate_time").alias("finish_time"))
    )


def _milestone_payments(payments: DataFrame) -> DataFrame:
    return first_successful_payments(payments).select(
        "order_id",
        F.col("callback_time").alias("payment_time"),
        F.col("total_amount").alias("__paid_amount"),
    )


def _flow_columns(df: DataFrame) -> DataFrame:
    finish_date = F.to_date("finish_time")
    return df.select(
        "order_id",
        "user_id",
        "province_id",
        F.to_date("order_time").alias("order_date_id"),
        "order_time",
        F.to_date("payment_time").alias("payment_date_id"),
        "payment_time",
        finish_date.alias("finish_date_id"),
        "finish_time",
        F.col("order_original_amount").cast(MONEY).alias("order_original_amount"),
        F.col("order_activity_amount").cast(MONEY).alias("order_activity_amount"),
        F.col("order_coupon_amount").cast(MONEY).alias("order_coupon_amount"),
        F.col("order_total_amount").cast(MONEY).alias("order_total_amount"),
        F.col("payment_amount").cast(MONEY).alias("payment_amount"),
        F.coalesce(finish_date, date_lit(OPEN_DATE)).alias("ds"),
    )


def _order_milestones(headers: DataFrame) -> DataFrame:
    return headers.select(
        F.col("id").alias("order_id"),
        "user_id",
        "province_id",
        F.col("create_time").alias("order_time"),
        F.col("original_total_amount").alias("order_original_amount"),
        F.col("activity_reduce_amount").alias("order_activity_amount"),
        F.col("coupon_reduce_amount").alias("order_coupon_amount"),
        F.col("total_amount").alias("order_total_amount"),
    )


def dwd_trade_trade_flow_acc_init(headers: DataFrame, payments: DataFrame, status_log: DataFrame) -> DataFrame:
    """One row per order with its ordered, paid and finished milestones.

    Unpaid orders have amount 0.00 and NULL payment times. ``ds`` is the finish date, or
    ``OPEN_DATE`` while the order is unfinished.
    """
    joined = (
        _order_milestones(headers)
        .join(_milestone_payments(payments), "order_id", "left")
        .join(_finishes(status_log), "order_id", "left")
        .withColumn("payment_amount", F.coalesce(F.col("__paid_amount"), _zero()))
    )
    return _flow_columns(joined)


def dwd_trade_trade_flow_acc_merge(
    open_rows: DataFrame,
    day_headers: DataFrame,
    recent_payments: DataFrame,
    recent_status_log: DataFrame,
) -> DataFrame:
    """Daily merge of the accumulating snapshot.

    ``open_rows``: partition ``OPEN_DATE``; ``day_headers``: headers loaded on the day;
    ``recent_payments`` and ``recent_status_log``: rows loaded on the day and the day before (a
    header lands at most a day late, and its payment and finish come after the order). Adds the
    day's orders, fills only missing milestones, and routes finished orders to their finish date.
    """
    new_orders = _order_milestones(day_headers).select(
        "*",
        F.lit(None).cast("timestamp_ntz").alias("payment_time"),
        F.lit(None).cast("timestamp_ntz").alias("finish_time"),
        _zero().alias("payment_amount"),
    )
    keep = [c for c in new_orders.columns]
    current = open_rows.select(*keep).unionByName(new_orders)
    payments = _milestone_payments(recent_payments).withColumnRenamed("payment_time", "__new_payment_time")
    finishes = _finishes(recent_status_log).withColumnRenamed("finish_time", "__new_finish")
    joined = current.join(payments, "order_id", "left").join(finishes, "order_id", "left")
    paid_before = F.col("payment_time").isNotNull()
    filled = joined.select(
        "order_id",
        "user_id",
        "province_id",
        "order_time",
        F.coalesce(F.col("payment_time"), F.col("__new_payment_time")).alias("payment_time"),
        F.coalesce(F.col("finish_time"), F.col("__new_finish")).alias("finish_time"),
        "order_original_amount",
        "order_activity_amount",
        "order_coupon_amount",
        "order_total_amount",
        F.when(paid_before, F.col("payment_amount"))
        .otherwise(F.coalesce(F.col("__paid_amount"), _zero()))
        .alias("payment_amount"),
    )
    return _flow_columns(filled)


# Coupons, favourites and carts -------------------------------------------------------------


def dwd_tool_coupon_used_inc(coupon_use: DataFrame) -> DataFrame:
    """Coupons redeemed on paid orders, dated by the use time."""
    date_id = F.to_date("used_time")
    return coupon_use.where(F.col("used_time").isNotNull()).select(
        "id",
        "coupon_id",
        "user_id",
        "order_id",
        date_id.alias("date_id"),
        F.col("used_time").alias("payment_time"),
        date_id.alias("ds"),
    )


def dwd_interaction_favor_add_inc(favor_info: DataFrame) -> DataFrame:
    """One row per favourite, cancelled ones included, dated by creation."""
    date_id = F.to_date("create_time")
    return favor_info.select(
        "id", "user_id", "sku_id", date_id.alias("date_id"), "create_time", date_id.alias("ds")
    )


def loaded_on_own_day(raw_rows: DataFrame, event_col: str, start: dt.date, end: dt.date) -> DataFrame:
    """Raw rows whose event falls on ``[start, end]`` and that were loaded by the end of that day.

    A row is never loaded before its event's date, so these are the rows loaded on exactly that
    day, and the ``ds`` range prunes partitions at the scan.
    """
    return raw_rows.where(
        (F.col("ds") >= date_lit(start))
        & (F.col("ds") <= date_lit(end))
        & (F.to_date(event_col) == F.col("ds"))
    )


def dwd_trade_cart_add_inc(cart_info: DataFrame, day: dt.date) -> DataFrame:
    """Cart additions created on or before ``day``, dated by creation."""
    date_id = F.to_date("create_time")
    return cart_info.where(date_id <= date_lit(day)).select(
        "id", "user_id", "sku_id", date_id.alias("date_id"), "create_time", "sku_num", date_id.alias("ds")
    )


def dwd_trade_cart_full(cart_info: DataFrame, snapshot_day: dt.date) -> DataFrame:
    """Cart lines still in the cart (``is_ordered`` exactly '0') on the snapshot day."""
    return cart_info.where(F.col("is_ordered") == CART_NOT_ORDERED).select(
        "id", "user_id", "sku_id", "sku_name", "sku_num", date_lit(snapshot_day).alias("ds")
    )


# Click log ---------------------------------------------------------------------------------

PAGE_VIEW_COLUMNS = (
    "province_id",
    "brand",
    "channel",
    "is_new",
    "model",
    "mid_id",
    "operate_system",
    "user_id",
    "version_code",
    "page_item",
    "page_item_type",
    "last_page_id",
    "page_id",
    "from_pos_id",
    "from_pos_seq",
    "refer_id",
    "date_id",
    "view_time",
    "session_id",
    "during_time",
    "ds",
)

_COMMON_FIELDS = {
    "province_id": "ar",
    "brand": "ba",
    "channel": "ch",
    "is_new": "is_new",
    "model": "md",
    "mid_id": "mid",
    "operate_system": "os",
    "user_id": "uid",
    "version_code": "vc",
}
_PAGE_FIELDS = {
    "page_item": "item",
    "page_item_type": "item_type",
    "last_page_id": "last_page_id",
    "page_id": "page_id",
    "from_pos_id": "from_pos_id",
    "from_pos_seq": "from_pos_seq",
    "refer_id": "refer_id",
}
DEVICE_COLUMNS = {
    "channel": "ch",
    "province_id": "ar",
    "version_code": "vc",
    "mid_id": "mid",
    "brand": "ba",
    "model": "md",
    "operate_system": "os",
}


def dwd_traffic_page_view_inc(app_log: DataFrame, in_order: bool = False) -> DataFrame:
    """Page views of the given log records, flattened, in local time; identical records once. With ``in_order``,
    each task has a range of days and times, for writing many days.

    ``app_log`` holds the log partitions to load. ``ds`` is the partition day (either spelling in
    the source); ``date_id`` the local date of the view, which may differ from it.
    """
    records = app_log.where(F.col("page").isNotNull())
    if in_order:
        # As one text, a record's many short fields take much less room in the shuffle.
        fields = records.select("common", "page").schema
        records = records.select(F.to_json(F.struct("common", "page")).alias("record"), "ts", "ds", "start", "err")
        records = distinct_records(records, ["record", "ts", "ds"], ["start", "err"], ["ds", "ts"])
        records = records.select(F.from_json("record", fields, {"mode": "FAILFAST"}).alias("record"), "ts", "ds").select("record.*", "ts", "ds")
    else:
        records = distinct_records(records, ["common", "page", "ts", "ds"], ["start", "err"])
    view_time = local_time("ts")
    return records.select(
        *[F.col(f"common.{src}").alias(dst) for dst, src in _COMMON_FIELDS.items()],
        *[F.col(f"page.{src}").alias(dst) for dst, src in _PAGE_FIELDS.items()],
        F.to_date(view_time).alias("date_id"),
        view_time.alias("view_time"),
        F.col("common.sid").alias("session_id"),
        F.col("page.during_time").alias("during_time"),
        log_day("ds").alias("ds"),
    ).select(*PAGE_VIEW_COLUMNS)


def dwd_user_login_inc(app_log: DataFrame) -> DataFrame:
    """One login per session and log partition: its earliest signed-in page view (ties by user id,
    then device id). ``app_log`` holds the log partitions to load."""
    records = app_log.where(F.col("page").isNotNull() & F.col("common.uid").isNotNull()).select(
        log_day("ds").alias("ds"),
        F.col("common.sid").alias("session_id"),
        "ts",
        F.col("common.uid").alias("uid"),
        F.col("common.mid").alias("mid"),
        *[F.col(f"common.{src}").alias(dst) for dst, src in DEVICE_COLUMNS.items() if src != "mid"],
    )
    first = earliest_per_key(records, ["ds", "session_id"], ["ts", "uid", "mid"])
    login_time = local_time("ts")
    return first.select(
        "session_id",
        F.col("uid").alias("user_id"),
        F.to_date(login_time).alias("date_id"),
        login_time.alias("login_time"),
        "channel",
        "province_id",
        "version_code",
        F.col("mid").alias("mid_id"),
        "brand",
        "model",
        "operate_system",
        "ds",
    )


def dwd_user_register_inc(user_rows: DataFrame, app_log: DataFrame, day: dt.date) -> DataFrame:
    """Users created on ``day`` with device details from their earliest sign-up page view.

    ``user_rows``: ``user_info`` rows loaded up to ``day``; ``app_log``: log partition ``day``.
    """
    users = (
        user_rows.where(F.to_date("create_time") == date_lit(day))
        .groupBy("id")
        .agg(F.min("create_time").alias("create_time"))
    )
    signups = app_log.where(
        (F.col("page.page_id") == "register") & F.col("common.uid").isNotNull()
    ).select(
        F.col("common.uid").alias("uid"),
        "ts",
        F.col("common.mid").alias("mid"),
        *[F.col(f"common.{src}").alias(dst) for dst, src in DEVICE_COLUMNS.items() if src != "mid"],
    )
    first = earliest_per_key(signups, ["uid"], ["ts", "mid"])
    joined = users.join(first, users["id"].cast("string") == first["uid"], "left")
    return joined.select(
        F.col("id").alias("user_id"),
        date_lit(day).alias("date_id"),
        "create_time",
        "channel",
        "province_id",
        "version_code",
        F.col("mid").alias("mid_id"),
        "brand",
        "model",
        "operate_system",
        date_lit(day).alias("ds"),
    )


def registrations_by_day(user_rows: DataFrame, app_log: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """:func:`dwd_user_register_inc` for every day in ``[start, end]`` at once: users created on
    day X and loaded by X, with their earliest sign-up view in log partition X."""
    users = (
        user_rows.where(F.col("ds") <= date_lit(end))
        .groupBy("id")
        .agg(F.min("create_time").alias("create_time"), F.min("ds").alias("__known_from"))
        .withColumn("__day", F.to_date("create_time"))
        .where(
            (F.col("__day") >= date_lit(start))
            & (F.col("__day") <= date_lit(end))
            & (F.col("__known_from") <= F.col("__day"))
        )
    )
    signups = app_log.where(
        (F.col("page.page_id") == "register") & F.col("common.uid").isNotNull()
    ).select(
        F.col("common.uid").alias("uid"),
        log_day("ds").alias("__log_day"),
        "ts",
        F.col("common.mid").alias("mid"),
        *[F.col(f"common.{src}").alias(dst) for dst, src in DEVICE_COLUMNS.items() if src != "mid"],
    )
    first = earliest_per_key(signups, ["uid", "__log_day"], ["ts", "mid"])
    joined = users.join(
        first,
        (users["id"].cast("string") == first["uid"]) & (users["__day"] == first["__log_day"]),
        "left",
    )
    return joined.select(
        F.col("id").alias("user_id"),
        F.col("__day").alias("date_id"),
        "create_time",
        "channel",
        "province_id",
        "version_code",
        F.col("mid").alias("mid_id"),
        "brand",
        "model",
        "operate_system",
        F.col("__day").alias("ds"),
    )


def paid_orders_as_of_own_day(
    headers: DataFrame, payments: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Orders with their first successful payment on ``[start, end]``, as the daily load of the
    payment day saw them: ``order_time, payment_time, payment_date_id``."""
    chosen = _first_payments_by_day(payments, start, end).select(
        "order_id",
        F.col("callback_time").alias("payment_time"),
        F.to_date("callback_time").alias("payment_date_id"),
    )
    h = headers.select(F.col("id").alias("__order"), F.col("create_time").alias("order_time"), F.col("ds").alias("__h_ds"))
    return chosen.join(
        h, (h["__order"] == chosen["order_id"]) & (h["__h_ds"] <= chosen["payment_date_id"]), "inner"
    ).select("order_id", "order_time", "payment_time", "payment_date_id")
