"""Summaries: daily (``_1d``), trailing 7/30-day (``_nd``) and lifetime (``_td``) aggregates.

Daily summaries take facts for a range of days and group by the day as well, so one job serves
both a daily load (a one-day range) and a backfill of many days. Summaries with a dimension
aggregate first and join the (small, per-key) dimension afterwards.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmart.constants import MONEY_SUM
from shopmart.functions.dates import date_lit
from shopmart.operators.basic import money_sum
from shopmart.operators.merges import running_totals_merge
from shopmart.operators.periods import explode_to_days, trailing_totals
from shopmart.operators.relational import agg_conditional
from shopmart.plans.dimensions import SKU_ATTRIBUTE_COLUMNS

AMOUNTS = (
    ("order_original_amount", "split_original_amount"),
    ("activity_reduce_amount", "split_activity_amount"),
    ("coupon_reduce_amount", "split_coupon_amount"),
    ("order_total_amount", "split_total_amount"),
)
SKU_ATTRS = SKU_ATTRIBUTE_COLUMNS


# Daily, trade ------------------------------------------------------------------------------


def dws_trade_user_sku_order_1d(order_lines: DataFrame, sku_attributes: DataFrame) -> DataFrame:
    """Per day, user and SKU: order lines (not distinct orders), units and four amounts, with the
    SKU's name, category path and brand (NULL for an unknown SKU)."""
    agg = order_lines.groupBy("date_id", "user_id", "sku_id").agg(
        F.count(F.lit(1)).alias("order_count_1d"),
        F.sum("sku_num").alias("order_num_1d"),
        *[money_sum(src).alias(f"{dst}_1d") for dst, src in AMOUNTS],
    )
    return agg.join(sku_attributes, "sku_id", "left").select(
        "user_id",
        "sku_id",
        *SKU_ATTRS,
        "order_count_1d",
        "order_num_1d",
        *[f"{dst}_1d" for dst, _ in AMOUNTS],
        F.col("date_id").alias("ds"),
    )


def dws_trade_user_order_1d(order_lines: DataFrame) -> DataFrame:
    """Per day and user: distinct orders, units and four amounts."""
    return order_lines.groupBy("date_id", "user_id").agg(
        F.count_distinct("order_id").alias("order_count_1d"),
        F.sum("sku_num").alias("order_num_1d"),
        *[money_sum(src).alias(f"{dst}_1d") for dst, src in AMOUNTS],
    ).select(
        "user_id",
        "order_count_1d",
        "order_num_1d",
        *[f"{dst}_1d" for dst, _ in AMOUNTS],
        F.col("date_id").alias("ds"),
    )


def dws_trade_province_order_1d(order_lines: DataFrame) -> DataFrame:
    """Per day and province: distinct orders and four amounts."""
    return order_lines.groupBy("date_id", "province_id").agg(
        F.count_distinct("order_id").alias("order_count_1d"),
        *[money_sum(src).alias(f"{dst}_1d") for dst, src in AMOUNTS],
    ).select(
        "province_id",
        "order_count_1d",
        *[f"{dst}_1d" for dst, _ in AMOUNTS],
        F.col("date_id").alias("ds"),
    )


def dws_trade_user_cart_add_1d(cart_adds: DataFrame) -> DataFrame:
    """Per day and user: cart additions and units added."""
    return cart_adds.groupBy("date_id", "user_id").agg(
        F.count(F.lit(1)).alias("cart_add_count_1d"), F.sum("sku_num").alias("cart_add_num_1d")
    ).select("user_id", "cart_add_count_1d", "cart_add_num_1d", F.col("date_id").alias("ds"))


def dws_trade_user_payment_1d(paid_lines: DataFrame) -> DataFrame:
    """Per day and paying user: distinct paid orders, units and amount paid."""
    return paid_lines.groupBy("date_id", "user_id").agg(
        F.count_distinct("order_id").alias("payment_count_1d"),
        F.sum("sku_num").alias("payment_num_1d"),
        money_sum("split_payment_amount").alias("payment_amount_1d"),
    ).select(
        "user_id", "payment_count_1d", "payment_num_1d", "payment_amount_1d", F.col("date_id").alias("ds")
    )


def dws_tool_user_coupon_coupon_used_1d(coupon_uses: DataFrame, coupon_dim: DataFrame) -> DataFrame:
    """Per day, user and coupon: redemptions, with the coupon's name, type and benefit text."""
    agg = coupon_uses.groupBy("date_id", "user_id", "coupon_id").agg(
        F.count(F.lit(1)).alias("used_count_1d")
    )
    coupons = coupon_dim.select(
        F.col("id").alias("coupon_id"), "coupon_name", "coupon_type_code", "benefit_rule"
    )
    return agg.join(coupons, "coupon_id", "left").select(
        "user_id",
        "coupon_id",
        "coupon_name",
        "coupon_type_code",
        "benefit_rule",
        "used_count_1d",
        F.col("date_id").alias("ds"),
    )


def dws_interaction_sku_favor_add_1d(favourites: DataFrame, sku_attributes: DataFrame) -> DataFrame:
    """Per day and SKU: times favourited, with the SKU's attributes."""
    agg = favourites.groupBy("date_id", "sku_id").agg(F.count(F.lit(1)).alias("favor_add_count_1d"))
    return agg.join(sku_attributes, "sku_id", "left").select(
        "sku_id", *SKU_ATTRS, "favor_add_count_1d", F.col("date_id").alias("ds")
    )


# Daily, traffic ----------------------------------------------------------------------------

SESSION_KEYS = ("session_id", "mid_id", "brand", "model", "operate_system", "version_code", "channel")
PAGE_VISITOR_KEYS = ("mid_id", "brand", "model", "operate_system", "page_id")


def dws_traffic_session_page_view_1d(page_views: DataFrame) -> DataFrame:
    """Per log partition, session and device attributes: time spent (ms) and pages viewed."""
    return page_views.groupBy("ds", *SESSION_KEYS).agg(
        F.sum("during_time").alias("during_time_1d"), F.count(F.lit(1)).alias("page_count_1d")
    ).select(*SESSION_KEYS, "during_time_1d", "page_count_1d", "ds")


def dws_traffic_page_visitor_page_view_1d(page_views: DataFrame) -> DataFrame:
    """Per log partition, device and page: time spent (ms) and views."""
    return page_views.groupBy("ds", *PAGE_VISITOR_KEYS).agg(
        F.sum("during_time").alias("during_time_1d"), F.count(F.lit(1)).alias("view_count_1d")
    ).select(*PAGE_VISITOR_KEYS, "during_time_1d", "view_count_1d", "ds")


# Trailing windows --------------------------------------------------------------------------


def _window_sums(measures: list[tuple[str, str, str]], spans: dict[str, int]) -> list[Column]:
    """Sum of each daily measure over each window, 0 when no day of the window has a row.

    ``measures``: (output prefix, daily column, type); the daily row's age is ``__age``.
    """
    out = []
    for suffix, span in spans.items():
        for prefix, col, typ in measures:
            value = agg_conditional(F.col("__age") < span, F.col(col))
            out.append(value.cast(typ).alias(f"{prefix}_{suffix}"))
    return out


def _trailing(
    daily: DataFrame, keys: list[str], measures: list[tuple[str, str, str]], start: dt.date, end: dt.date, keep: tuple[str, ...] = ()
) -> DataFrame:
    spans = {"7d": 7, "30d": 30}
    if start < end:
        totals = trailing_totals(daily, "ds", keys, {col: f"{name}_{{n}}d" for name, col, _ in measures}, start, end, keep=keep)
        return totals.withColumns({f"{name}_{n}": F.col(f"{name}_{n}").cast(typ) for n in spans for name, _, typ in measures})
    daily = daily.select(F.col("ds").alias("__day"), *keys, *[col for _, col, _ in measures])
    expanded = explode_to_days(daily, "__day", start, end, 30)
    expanded = expanded.withColumn("__age", F.datediff("ds", "__day"))
    return expanded.groupBy("ds", *keys).agg(*_window_sums(measures, spans))


def dws_trade_user_sku_order_nd(
    user_sku_1d: DataFrame, sku_attributes: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Per user and SKU, for each day ``D`` in ``[start, end]``: 7- and 30-day totals ending on D.

    ``user_sku_1d`` must cover ``start - 29`` to ``end``. A pair seen only on days 8-30 has 0 for
    the 7-day columns. Names, categories and brand are those of ``sku_attributes``, so a SKU renamed
    within the window still gives one row per user.
    """
    measures = [("order_count", "order_count_1d", "bigint"), ("order_num", "order_num_1d", "bigint")]
    measures += [(dst, f"{dst}_1d", MONEY_SUM) for dst, _ in AMOUNTS]
    keys = ["sku_id", "user_id"]  # rows of one SKU in a row take half the room when stored
    if start < end:
        # Many days have far more totals than there are daily rows, so those get the attributes.
        daily = user_sku_1d.drop(*SKU_ATTRS).join(sku_attributes, "sku_id", "left")
        nd = _trailing(daily, keys, measures, start, end, SKU_ATTRS)
    else:
        nd = _trailing(user_sku_1d, keys, measures, start, end).join(sku_attributes, "sku_id", "left")
    cols = [f"{p}_{w}" for w in ("7d", "30d") for p, _, _ in measures]
    return nd.select("user_id", "sku_id", *SKU_ATTRS, *cols, "ds")


def buyer_totals(user_sku_1d: DataFrame, group: Sequence[str], start: dt.date, end: dt.date) -> DataFrame:
    """Order lines per user and ``group`` (a brand or category) over 7 and 30 days, for each day in ``[start, end]``."""
    return trailing_totals(user_sku_1d, "ds", ["user_id", *group], {"order_count_1d": "order_count_{n}d"}, start, end)


def dws_trade_province_order_nd(province_1d: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per province, for each day ``D`` in ``[start, end]``: 7- and 30-day orders and amounts."""
    measures = [("order_count", "order_count_1d", "bigint")]
    measures += [(dst, f"{dst}_1d", MONEY_SUM) for dst, _ in AMOUNTS]
    nd = _trailing(province_1d, ["province_id"], measures, start, end)
    cols = [f"{p}_{w}" for w in ("7d", "30d") for p, _, _ in measures]
    return nd.select("province_id", *cols, "ds")


# Lifetime totals ---------------------------------------------------------------------------

ORDER_TD_SUMS = {
    "order_count_td": "order_count_1d",
    "order_num_td": "order_num_1d",
    "original_amount_td": "order_original_amount_1d",
    "activity_reduce_amount_td": "activity_reduce_amount_1d",
    "coupon_reduce_amount_td": "coupon_reduce_amount_1d",
    "total_amount_td": "order_total_amount_1d",
}
ORDER_TD_TYPES = {
    "order_count_td": "bigint",
    "order_num_td": "bigint",
    "original_amount_td": MONEY_SUM,
    "activity_reduce_amount_td": MONEY_SUM,
    "coupon_reduce_amount_td": MONEY_SUM,
    "total_amount_td": MONEY_SUM,
}
ORDER_TD_COLUMNS = ("user_id", "order_date_first", "order_date_last", *ORDER_TD_SUMS, "ds")


def dws_trade_user_order_td_init(user_order_1d: DataFrame, day: dt.date) -> DataFrame:
    """Lifetime order totals per user through ``day``, with first and last order dates.

    ``user_order_1d``: the daily per-user summary for every day up to ``day``.
    """
    rows = user_order_1d.where(F.col("ds") <= date_lit(day))
    return rows.groupBy("user_id").agg(
        F.min("ds").alias("order_date_first"),
        F.max("ds").alias("order_date_last"),
        *[F.sum(src).cast(ORDER_TD_TYPES[dst]).alias(dst) for dst, src in ORDER_TD_SUMS.items()],
    ).select(*ORDER_TD_COLUMNS[:-1], date_lit(day).alias("ds"))


def dws_trade_user_order_td_merge(state: DataFrame, user_order_1d_day: DataFrame, day: dt.date) -> DataFrame:
    """Yesterday's lifetime totals plus the day's orders."""
    merged = running_totals_merge(
        state, user_order_1d_day, ["user_id"], ORDER_TD_SUMS, "order_date_first", "order_date_last", day,
        ORDER_TD_TYPES,
    )
    return merged.select(*ORDER_TD_COLUMNS[:-1], date_lit(day).alias("ds"))


def dws_trade_user_order_td_daily(user_order_1d: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Lifetime totals as of every day in ``[start, end]`` at once (one partition per day).

    Running sums over each user's order days (a window over at most one row per user and day),
    then each running total is copied to the days until the user's next order day.
    """
    rows = user_order_1d.where(F.col("ds") <= date_lit(end))
    w = Window.partitionBy("user_id").orderBy("ds")
    running = Window.partitionBy("user_id").orderBy("ds").rowsBetween(Window.unboundedPreceding, 0)
    acc = rows.select(
        "user_id",
        F.col("ds").alias("__day"),
        F.min("ds").over(running).alias("order_date_first"),
        F.col("ds").alias("order_date_last"),
        *[F.sum(src).over(running).cast(ORDER_TD_TYPES[dst]).alias(dst) for dst, src in ORDER_TD_SUMS.items()],
        F.lead("ds").over(w).alias("__next"),
    )
    until = F.least(F.coalesce(F.date_sub("__next", 1), date_lit(end)), date_lit(end))
    spread = acc.where(until >= date_lit(start)).withColumn(
        "ds", F.explode(F.sequence(F.greatest(F.col("__day"), date_lit(start)), until))
    )
    return spread.select(*ORDER_TD_COLUMNS)


LOGIN_TD_COLUMNS = ("user_id", "login_date_last", "login_date_first", "login_count_td", "ds")


def registered_users(user_rows: DataFrame) -> DataFrame:
    """Distinct user ids with their registration date and the first day a row of theirs loaded."""
    return user_rows.groupBy("id").agg(
        F.to_date(F.min("create_time")).alias("register_date"), F.min("ds").alias("__known_from")
    ).withColumnRenamed("id", "user_id")


def _login_user_ids(logins: DataFrame) -> DataFrame:
    return logins.select(F.col("user_id").try_cast("bigint").alias("user_id"), "ds").where(
        F.col("user_id").isNotNull()
    )


def dws_user_user_login_td_init(user_rows: DataFrame, logins: DataFrame, day: dt.date) -> DataFrame:
    """First load of per-user login totals through ``day``.

    Every user loaded up to ``day`` gets a row; the first login date is the registration date. A
    user without logins has count 1 and last login on the registration date. Logins by unknown or
    non-numeric ids are ignored.
    """
    users = registered_users(user_rows.where(F.col("ds") <= date_lit(day)))
    per_user = (
        _login_user_ids(logins.where(F.col("ds") <= date_lit(day)))
        .groupBy("user_id")
        .agg(F.max("ds").alias("__last"), F.count(F.lit(1)).alias("__count"))
    )
    return users.join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("__last"), F.col("register_date")).alias("login_date_last"),
        F.col("register_date").alias("login_date_first"),
        F.coalesce(F.col("__count"), F.lit(1)).cast("bigint").alias("login_count_td"),
        date_lit(day).alias("ds"),
    )


def dws_user_user_login_td_merge(state: DataFrame, day_logins: DataFrame, day: dt.date) -> DataFrame:
    """Yesterday's login totals plus the day's logins; a user enters once they log in."""
    delta = _login_user_ids(day_logins).groupBy("user_id").agg(F.count(F.lit(1)).alias("__count"))
    merged = running_totals_merge(
        state, delta, ["user_id"], {"login_count_td": "__count"}, "login_date_first", "login_date_last",
        day, {"login_count_td": "bigint"},
    )
    return merged.select(*LOGIN_TD_COLUMNS[:-1], date_lit(day).alias("ds"))


def dws_user_user_login_td_daily(user_rows: DataFrame, logins: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """First-load login totals as of every day in ``[start, end]`` at once.

    For each user: a row per login day with the running count, copied to the days until the next
    login day, plus a registration row covering the days before the first login. Only days on or
    after the user's first loaded row appear.
    """
    users = registered_users(user_rows.where(F.col("ds") <= date_lit(end)))
    daily = (
        _login_user_ids(logins.where(F.col("ds") <= date_lit(end)))
        .groupBy("user_id", "ds")
        .agg(F.count(F.lit(1)).alias("__n"))
        .join(users.select("user_id"), "user_id", "left_semi")
    )
    w = Window.partitionBy("user_id").orderBy("ds")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    segments = daily.select(
        "user_id",
        F.col("ds").alias("__from"),
        F.col("ds").alias("login_date_last"),
        F.sum("__n").over(running).alias("login_count_td"),
        F.coalesce(F.date_sub(F.lead("ds").over(w), 1), date_lit(end)).alias("__to"),
    )
    first_login = daily.groupBy("user_id").agg(F.min("ds").alias("__first_login"))
    before = users.join(first_login, "user_id", "left").select(
        "user_id",
        F.col("__known_from").alias("__from"),
        F.col("register_date").alias("login_date_last"),
        F.lit(1).cast("bigint").alias("login_count_td"),
        F.coalesce(F.date_sub("__first_login", 1), date_lit(end)).alias("__to"),
    )
    segs = segments.unionByName(before).join(
        users.select("user_id", "register_date", "__known_from"), "user_id", "inner"
    )
    lo = F.greatest(F.col("__from"), F.col("__known_from"), date_lit(start))
    hi = F.least(F.col("__to"), date_lit(end))
    spread = segs.where(lo <= hi).withColumn("ds", F.explode(F.sequence(lo, hi)))
    return spread.select(
        "user_id",
        "login_date_last",
        F.col("register_date").alias("login_date_first"),
        F.col("login_count_td").cast("bigint").alias("login_count_td"),
        "ds",
    )


def login_days(user_rows: DataFrame, logins: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Per user id: registration date, last login day and number of logins, from new rows and an earlier ``state``.

    Ids that log in before they are registered are kept with a NULL date, so that their logins count once they are.
    """
    users = user_rows.select(F.col("id").alias("user_id"), F.to_date("create_time").alias("register_date"))
    days = _login_user_ids(logins).select("user_id", F.col("ds").alias("login_date"), F.lit(1).cast("bigint").alias("logins"))
    rows = users.unionByName(days, allowMissingColumns=True)
    if state is not None:
        rows = rows.unionByName(state.select("user_id", "register_date", "login_date", "logins"))
    return rows.groupBy("user_id").agg(
        F.min("register_date").alias("register_date"), F.max("login_date").alias("login_date"), F.sum("logins").alias("logins")
    )


def first_load_login_totals(state: DataFrame) -> DataFrame:
    """The first-load login totals (see :func:`dws_user_user_login_td_init`) of each day in ``state``, which holds
    the rows of :func:`login_days` by ``ds``."""
    return state.where(F.col("register_date").isNotNull()).select(
        "user_id",
        F.coalesce("login_date", "register_date").alias("login_date_last"),
        F.col("register_date").alias("login_date_first"),
        F.coalesce("logins", F.lit(1)).cast("bigint").alias("login_count_td"),
        "ds",
    )


__all__ = [
    "buyer_totals",
    "first_load_login_totals",
    "login_days",
    "dws_interaction_sku_favor_add_1d",
    "dws_tool_user_coupon_coupon_used_1d",
    "dws_trade_province_order_1d",
    "dws_trade_province_order_nd",
    "dws_trade_user_cart_add_1d",
    "dws_trade_user_order_1d",
    "dws_trade_user_order_td_daily",
    "dws_trade_user_order_td_init",
    "dws_trade_user_order_td_merge",
    "dws_trade_user_payment_1d",
    "dws_trade_user_sku_order_1d",
    "dws_trade_user_sku_order_nd",
    "dws_traffic_page_visitor_page_view_1d",
    "dws_traffic_session_page_view_1d",
    "dws_user_user_login_td_daily",
    "dws_user_user_login_td_init",
    "dws_user_user_login_td_merge",
]
