"""Reports: the fifteen daily report tables.

Each report takes summaries carrying a ``ds`` column and computes the report for every ``ds``
present, so the same code serves a daily load (one day) and a backfill (many days). Reports that
always have exactly one row per day take the list of days explicitly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.constants import REPORT_WINDOWS
from shopmart.functions.dates import date_lit, whole_seconds_between
from shopmart.functions.numbers import ratio_half_up, truncate_to_long
from shopmart.operators.periods import explode_to_days, trailing_totals, unpivot_periods
from shopmart.operators.ranking import top_k_per_group
from shopmart.operators.sequences import step_transitions
from shopmart.operators.relational import (
    agg_conditional,
    agg_conditional_distinct,
    agg_two_level,
    join_scalar_metrics,
    join_snapshots,
    window_lead,
    window_row_number,
)
from shopmart.plans.dimensions import CATEGORY_COLUMNS

BRAND = ("tm_id", "tm_name")


def _days_frame(like: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """A one-column (``ds``) frame of report days: a short list of dates, not table data."""
    return like.sparkSession.createDataFrame([(d,) for d in days], "ds date")


def _windows_per_day(
    df: DataFrame, date_col: str, start: dt.date, end: dt.date, periods: Sequence[int] = REPORT_WINDOWS
) -> DataFrame:
    """Copies each row to every (report day ``ds`` in ``[start, end]``, window ``recent_days``)
    whose trailing window contains the row's date."""
    spread = explode_to_days(df, date_col, start, end, max(periods))
    age = F.datediff("ds", date_col)
    windows = F.array(*[F.lit(int(n)) for n in periods])
    return spread.withColumn("recent_days", F.explode(F.filter(windows, lambda n: age < n)))


# Orders by brand and by category -----------------------------------------------------------


def _buyers(user_sku_nd: DataFrame, group: Sequence[str]) -> DataFrame:
    """Order lines per user and brand or category from those per user and SKU."""
    totals = [F.sum(name).alias(name) for name in ("order_count_7d", "order_count_30d")]
    return user_sku_nd.groupBy("ds", "user_id", *group).agg(*totals)


def _order_stats(user_sku_1d: DataFrame, buyers: DataFrame, group: Sequence[str]) -> DataFrame:
    one_day = user_sku_1d.groupBy("ds", *group).agg(
        F.sum("order_count_1d").alias("order_count"),
        F.count_distinct("user_id").alias("order_user_count"),
    ).withColumn("recent_days", F.lit(1))
    counts = []
    for n in (7, 30):
        lines = F.col(f"order_count_{n}d")
        counts.append(F.sum(lines).alias(f"order_count_{n}d"))
        counts.append(agg_conditional((lines > 0) & F.col("user_id").isNotNull()).alias(f"order_user_count_{n}d"))
    n_days = unpivot_periods(
        buyers.groupBy("ds", *group).agg(*counts),
        ["ds", *group],
        {"order_count": "order_count_{n}d", "order_user_count": "order_user_count_{n}d"},
        (7, 30),
    )
    cols = [
        F.col("recent_days").cast("int").alias("recent_days"),
        *group,
        F.col("order_count").cast("bigint").alias("order_count"),
        F.col("order_user_count").cast("bigint").alias("order_user_count"),
        "ds",
    ]
    return one_day.select(*cols).unionByName(n_days.select(*cols))


def ads_order_stats_by_tm(user_sku_1d: DataFrame, user_sku_nd: DataFrame | None, buyers: DataFrame | None = None) -> DataFrame:
    """Per brand over 1, 7 and 30 days: order lines and distinct buyers.

    A brand sold only on days 8-30 has a zero row for 7 days and no row for 1 day. For many days,
    ``buyers`` (see :func:`~shopmart.plans.summaries.buyer_totals`) is cheaper than ``user_sku_nd``.
    """
    return _order_stats(user_sku_1d, _buyers(user_sku_nd, BRAND) if buyers is None else buyers, BRAND)


def ads_order_stats_by_cate(user_sku_1d: DataFrame, user_sku_nd: DataFrame | None, buyers: DataFrame | None = None) -> DataFrame:
    """Per full category path over 1, 7 and 30 days: order lines and distinct buyers."""
    return _order_stats(user_sku_1d, _buyers(user_sku_nd, CATEGORY_COLUMNS) if buyers is None else buyers, CATEGORY_COLUMNS)


def ads_repeat_purchase_by_tm(user_sku_nd: DataFrame | None, buyers: DataFrame | None = None) -> DataFrame:
    """Per brand over 30 days: buyers with at least two order lines among buyers with at least one.

    NULL users count as one buyer, NULL brand as one brand.
    """
    per_brand = agg_two_level(
        user_sku_nd if buyers is None else buyers,
        ["ds", *BRAND],
        "user_id",
        "order_count_30d",
        threshold=2,
        totalled=buyers is not None,
    )
    return per_brand.where(F.col("__base") > 0).select(
        F.lit(30).alias("recent_days"),
        "tm_id",
        "tm_name",
        ratio_half_up(F.col("__over"), F.col("__base")).alias("order_repeat_rate"),
        "ds",
    )


def ads_order_by_province(province_1d: DataFrame, province_nd: DataFrame) -> DataFrame:
    """Per province over 1, 7 and 30 days: orders and final amount; zero rows kept."""
    one_day = province_1d.select(
        F.lit(1).alias("recent_days"),
        "province_id",
        F.col("order_count_1d").cast("bigint").alias("order_count"),
        F.col("order_total_amount_1d").cast("decimal(38,2)").alias("order_total_amount"),
        "ds",
    )
    windows = unpivot_periods(
        province_nd,
        ["ds", "province_id"],
        {"order_count": "order_count_{n}d", "order_total_amount": "order_total_amount_{n}d"},
        (7, 30),
    ).select(
        F.col("recent_days").cast("int").alias("recent_days"),
        "province_id",
        F.col("order_count").cast("bigint").alias("order_count"),
        F.col("order_total_amount").cast("decimal(38,2)").alias("order_total_amount"),
        "ds",
    )
    return one_day.unionByName(windows)


def ads_order_continuously_user_count(user_order_1d: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Users who ordered on three consecutive days within the 7 days ending on each report day.

    A user's order days are few (at most one row per day), so the window per user is small.
    """
    start, end = min(days), max(days)
    spread = explode_to_days(
        user_order_1d.where(F.col("user_id").isNotNull()).select("user_id", F.col("ds").alias("__day")),
        "__day",
        start,
        end,
        7,
    )
    streaks = spread.withColumn("__third", window_lead("__day", 2, ["ds", "user_id"], ["__day"])).where(
        F.datediff("__third", "__day") == 2
    )
    counts = streaks.groupBy("ds").agg(F.count_distinct("user_id").alias("__n"))
    return _days_frame(user_order_1d, days).join(counts, "ds", "left").select(
        F.lit(7).alias("recent_days"),
        F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("order_continuously_user_count"),
        "ds",
    )


# Carts, favourites and coupons -------------------------------------------------------------


def ads_sku_cart_num_top3_by_cate(cart_lines: DataFrame, sku_info: DataFrame, k: int = 3) -> DataFrame:
    """Per category path, the SKUs with most units in open carts, ranked up to ``k``, ties kept.

    Unknown SKUs rank together under the NULL path.
    """
    per_sku = cart_lines.groupBy("ds", "sku_id").agg(F.sum("sku_num").alias("cart_num"))
    attrs = sku_info.select(F.col("id").alias("sku_id"), "sku_name", *CATEGORY_COLUMNS)
    ranked = top_k_per_group(per_sku.join(attrs, "sku_id", "left"), ["ds", *CATEGORY_COLUMNS], "cart_num", k)
    return ranked.select(
        *CATEGORY_COLUMNS,
        "sku_id",
        "sku_name",
        F.col("cart_num").cast("bigint").alias("cart_num"),
        F.col("rk").cast("int").alias("rk"),
        "ds",
    )


def ads_sku_favor_count_top3_by_tm(sku_favor_1d: DataFrame, k: int = 3) -> DataFrame:
    """Per brand, the SKUs favourited most on the day, ranked up to ``k`` with ties kept."""
    ranked = top_k_per_group(sku_favor_1d, ["ds", "tm_id", "tm_name"], "favor_add_count_1d", k)
    return ranked.select(
        "tm_id",
        "tm_name",
        "sku_id",
        "sku_name",
        F.col("favor_add_count_1d").alias("favor_count"),
        F.col("rk").cast("int").alias("rk"),
        "ds",
    )


def ads_coupon_stats(coupon_used_1d: DataFrame) -> DataFrame:
    """Per coupon on the day: redemptions and distinct redeeming users."""
    return coupon_used_1d.groupBy("ds", "coupon_id", "coupon_name").agg(
        F.sum("used_count_1d").cast("bigint").alias("used_count"),
        F.count_distinct("user_id").alias("used_user_count"),
    ).select("coupon_id", "coupon_name", "used_count", "used_user_count", "ds")


# Order flow --------------------------------------------------------------------------------


def ads_order_to_pay_interval_avg(paid_orders: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Mean whole seconds from order to payment for orders paid on each day, truncated toward
    zero; one NULL row for a day without payments.

    ``paid_orders``: ``order_time, payment_time, payment_date_id``, e.g. the accumulating order
    snapshot.
    """
    start, end = min(days), max(days)
    paid = paid_orders.where(
        (F.col("payment_date_id") >= date_lit(start)) & (F.col("payment_date_id") <= date_lit(end))
    )
    avg = paid.groupBy(F.col("payment_date_id").alias("ds")).agg(
        F.avg(whole_seconds_between(F.col("order_time"), F.col("payment_time"))).alias("__avg")
    )
    return _days_frame(paid_orders, days).join(avg, "ds", "left").select(
        truncate_to_long(F.col("__avg")).alias("order_to_pay_interval_avg"), "ds"
    )


# Traffic -----------------------------------------------------------------------------------


def ads_traffic_stats_by_channel(session_1d: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per channel over 1, 7 and 30 days: visitors, mean session seconds and pages (truncated),
    sessions, and the share of one-page sessions (half-up, two places)."""
    sessions = session_1d.groupBy(F.col("ds").alias("__day"), "channel").agg(
        F.sum("during_time_1d").alias("__ms"),
        F.count("during_time_1d").alias("__timed"),
        F.sum("page_count_1d").alias("__pages"),
        F.count(F.lit(1)).alias("sv_count"),
        F.count_if(F.col("page_count_1d") == 1).alias("__bounces"),
    )
    rows = _windows_per_day(sessions, "__day", start, end)
    # Devices are followed through the windows one by one, as a device counts once in each.
    device_days = session_1d.where(F.col("mid_id").isNotNull()).groupBy("ds", "channel", "mid_id").agg(F.count(F.lit(1)).alias("seen"))
    devices = trailing_totals(device_days, "ds", ["channel", "mid_id"], {"seen": "seen_{n}d"}, start, end, REPORT_WINDOWS)
    visitors = devices.groupBy("ds", "channel").agg(*[F.count_if(F.col(f"seen_{n}d") > 0).alias(f"uv_count_{n}d") for n in REPORT_WINDOWS])
    visitors = unpivot_periods(visitors, ["ds", "channel"], {"uv_count": "uv_count_{n}d"}, REPORT_WINDOWS)
    agg = rows.unionByName(visitors, allowMissingColumns=True).groupBy("ds", "recent_days", "channel").agg(
        F.coalesce(F.sum("uv_count"), F.lit(0)).alias("uv_count"),
        F.try_divide(F.sum("__ms"), F.sum("__timed")).alias("__avg_ms"),
        F.try_divide(F.sum("__pages"), F.sum("sv_count")).alias("__avg_pages"),
        F.sum("sv_count").alias("sv_count"),
        F.sum("__bounces").alias("__bounces"),
    ).where(F.col("sv_count") > 0)
    return agg.select(
        F.col("recent_days").cast("int").alias("recent_days"),
        "channel",
        "uv_count",
        truncate_to_long(F.col("__avg_ms") / 1000).alias("avg_duration_sec"),
        truncate_to_long(F.col("__avg_pages")).alias("avg_page_count"),
        "sv_count",
        ratio_half_up(F.col("__bounces"), F.col("sv_count")).alias("bounce_rate"),
        "ds",
    )


def ads_page_path(page_views: DataFrame) -> DataFrame:
    """Page-to-page transitions within each session of a log partition.

    Views are numbered by time (ties by page id) within a session; a session's last view goes to
    the text 'null'.
    """
    paths = step_transitions(page_views, ["ds", "session_id"], ["view_time", "page_id"], "page_id", keep=["ds"])
    return paths.select("source", "target", "path_count", "ds")


def ads_page_path_by_window(page_views: DataFrame) -> DataFrame:
    """:func:`ads_page_path` with plain window functions: simpler, but it holds each session in
    one task, so only for sessions known to be small."""
    keys, order = ["ds", "session_id"], ["view_time", "page_id"]
    steps = page_views.select(
        "ds",
        "session_id",
        "page_id",
        window_row_number(keys, order).alias("__n"),
        window_lead(F.struct("page_id"), 1, keys, order).alias("__next"),
    )
    source = F.concat(F.lit("step-"), F.col("__n").cast("string"), F.lit(":"), F.col("page_id"))
    target = F.when(F.col("__next").isNull(), F.lit("null")).otherwise(
        F.concat(F.lit("step-"), (F.col("__n") + 1).cast("string"), F.lit(":"), F.col("__next.page_id"))
    )
    return steps.groupBy("ds", source.alias("source"), target.alias("target")).agg(
        F.count(F.lit(1)).alias("path_count")
    ).select("source", "target", "path_count", "ds")


def ads_user_action(
    page_visitor_1d: DataFrame,
    cart_add_1d: DataFrame,
    user_order_1d: DataFrame,
    payment_1d: DataFrame,
    days: Sequence[dt.date],
) -> DataFrame:
    """Funnel stages counted independently: devices on the home and detail pages, users adding to
    cart, ordering and paying. The page counts are NULL when neither page was viewed."""
    pages = page_visitor_1d.where(F.col("page_id").isin("home", "good_detail")).groupBy("ds").agg(
        agg_conditional_distinct(F.col("page_id") == "home", F.col("mid_id")).alias("home_count"),
        agg_conditional_distinct(F.col("page_id") == "good_detail", F.col("mid_id")).alias("good_detail_count"),
    )

    def rows_per_day(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("ds").agg(F.count(F.lit(1)).alias(name))

    out = join_scalar_metrics(
        _days_frame(page_visitor_1d, days),
        [
            pages,
            rows_per_day(cart_add_1d, "cart_count"),
            rows_per_day(user_order_1d, "order_count"),
            rows_per_day(payment_1d, "payment_count"),
        ],
    )
    return out.select(
        F.col("home_count").cast("bigint").alias("home_count"),
        F.col("good_detail_count").cast("bigint").alias("good_detail_count"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("cart_count", "order_count", "payment_count")],
        "ds",
    )


# Users -------------------------------------------------------------------------------------


def ads_user_change(login_state: DataFrame, days: Sequence[dt.date], churn_days: int = 7) -> DataFrame:
    """Churned users (last login exactly ``churn_days`` ago) and returning users (logged in today
    after at least ``churn_days + 1`` days away, judged from yesterday's state).

    ``login_state``: per-user login totals for each report day and the day before it.

    A user's last login stays the same until the next one, so only the first and last day of each are compared with
    the day before, not every user's every day.
    """
    churned = login_state.groupBy("ds").agg(
        F.count_if(F.col("login_date_last") == F.date_sub("ds", churn_days)).alias("user_churn_count")
    )
    spans = login_state.groupBy("user_id", "login_date_last").agg(F.min("ds").alias("__from"), F.max("ds").alias("__to"))
    ends = spans.select("user_id", "login_date_last", F.explode(F.array_distinct(F.array("__from", "__to"))).alias("ds"))
    both = join_snapshots(ends, ["user_id"], "ds", ["login_date_last"])
    returned = both.groupBy("ds").agg(
        F.count_if(
            (F.col("login_date_last") == F.col("ds"))
            & (F.col("login_date_last_previous") <= F.date_sub("ds", churn_days + 1))
        ).alias("user_back_count"),
    )
    return (
        join_scalar_metrics(_days_frame(login_state, days), [churned, returned])
        .select(
            F.coalesce(F.col("user_churn_count"), F.lit(0)).cast("bigint").alias("user_churn_count"),
            F.coalesce(F.col("user_back_count"), F.lit(0)).cast("bigint").alias("user_back_count"),
            "ds",
        )
    )


def ads_user_retention(login_state: DataFrame, cohort_days: int = 7) -> DataFrame:
    """Retention on each report day of the cohorts first seen in the previous ``cohort_days``."""
    cohort = login_state.where(
        (F.col("login_date_first") >= F.date_sub("ds", cohort_days))
        & (F.col("login_date_first") <= F.date_sub("ds", 1))
    )
    agg = cohort.groupBy("ds", "login_date_first").agg(
        F.count(F.lit(1)).alias("new_user_count"),
        F.count_if(F.col("login_date_last") == F.col("ds")).alias("retention_count"),
    )
    return agg.select(
        F.col("login_date_first").alias("create_date"),
        F.datediff("ds", "login_date_first").cast("int").alias("retention_day"),
        "retention_count",
        "new_user_count",
        ratio_half_up(F.col("retention_count"), F.col("new_user_count"), multiplier=100).alias("retention_rate"),
        "ds",
    )


def ads_user_stats(login_state: DataFrame, periods: Sequence[int] = REPORT_WINDOWS) -> DataFrame:
    """Active users (last login in the window) and new users among them (first login in it), over
    1, 7 and 30 days; no row for a window with nobody active."""
    age = F.datediff("ds", "login_date_last")
    windows = F.array(*[F.lit(int(n)) for n in periods])
    rows = login_state.where((age >= 0) & (age < max(periods))).withColumn(
        "recent_days", F.explode(F.filter(windows, lambda n: age < n))
    )
    first_age = F.datediff("ds", "login_date_first")
    agg = rows.groupBy("ds", "recent_days").agg(
        F.count_if((first_age >= 0) & (first_age < F.col("recent_days"))).alias("new_user_count"),
        F.count(F.lit(1)).alias("active_user_count"),
    )
    return agg.select(
        F.col("recent_days").cast("int").alias("recent_days"), "new_user_count", "active_user_count", "ds"
    )
