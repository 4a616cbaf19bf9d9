"""Ready-to-run jobs: each builds one warehouse table (or report) for a business day straight
from the raw tables in ``raw_dir``, as one lazy Spark plan.

Every job is ``job(spark, raw_dir, day=None) -> DataFrame``; ``day`` defaults to
:data:`shopmart.constants.DEFAULT_DAY`. Jobs read only the partitions their table needs, so a daily
summary scans one day and a 30-day window scans thirty. Writing partitions is left to
:mod:`shopmart.plans.loads`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.constants import CART_SNAPSHOT_DAY, FIRST_LOAD_DAY, FORECAST_DAY, OPEN_DATE, as_date, days_between
from shopmart.functions.dates import date_lit, epoch_ms, log_day
from shopmart.functions.html import body_text
from shopmart.functions.text import mask_personal_data
from shopmart.operators.relational import limit_rows
from shopmart.plans import dimensions as dims
from shopmart.plans import customers, demand, erasure, facts, insights, load_audit, order_checks
from shopmart.plans import reports as rep
from shopmart.plans import loads
from shopmart.plans.shop import Shop
from shopmart.plans import summaries as sums
from shopmart.session import new_work_dir
from shopmart.sources import files, jdbc
from shopmart.sources.raw import RawTables
from shopmart.streaming import log_stream, traffic_board, unpaid_orders

_ONE = dt.timedelta(days=1)


def _day(day) -> dt.date:
    return as_date(day)


def _report(df: DataFrame) -> DataFrame:
    """A report's rows without the ``ds`` history column."""
    return df.drop("ds")


# Dimensions ----------------------------------------------------------------------------------


def dim_sku_full(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Daily SKU dimension: product, category path, brand and de-duplicated, sorted attributes."""
    return dims.dim_sku_full(Shop(spark, raw_dir).sku_info(), _day(day))


def dim_province_full(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Provinces with their region name and ISO codes."""
    return Shop(spark, raw_dir).province_dim(_day(day))


def dim_activity_full(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """One row per campaign rule with campaign details, decoded type and benefit text."""
    return Shop(spark, raw_dir).activity_dim(_day(day))


def dim_coupon_full(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Daily coupon dimension with the benefit rendered as text by coupon type."""
    return Shop(spark, raw_dir).coupon_dim(_day(day))


def dim_user_zip_init(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """First load of the type-2 user history (default first-load day 2024-01-01)."""
    return Shop(spark, raw_dir).user_zip_init(as_date(day, FIRST_LOAD_DAY))


def dim_user_zip_merge(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Daily type-2 merge of day D's user changes into the history open on D-1."""
    d = _day(day)
    shop = Shop(spark, raw_dir)
    return shop.user_zip_merge(shop.user_zip_init(d - _ONE), d)


def mask_personal_data_partial(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Every distinct user row with name, phone and email masked in the daily-load style."""
    rows = Shop(spark, raw_dir).user_rows().select("id", "operate_time", "ds", "name", "phone_num", "email")
    return rows.distinct().select(
        "id", "operate_time", "ds",
        *mask_personal_data(F.col("name"), F.col("phone_num"), F.col("email"), "partial"),
    )


# Facts ---------------------------------------------------------------------------------------


def dwd_trade_cart_add_inc(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Cart additions created on or before D, dated by creation."""
    return Shop(spark, raw_dir).cart_adds(_day(day))


def dwd_trade_cart_full(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Open cart lines of the cart snapshot (taken at the end of 2024-02-29 by default)."""
    return Shop(spark, raw_dir).cart_full(as_date(day, CART_SNAPSHOT_DAY))


def dwd_trade_order_detail_inc(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Order-line fact backfilled through D."""
    return Shop(spark, raw_dir).order_detail(_day(day))


def dwd_trade_pay_detail_suc_inc(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Paid order lines backfilled through D, dated by the first successful callback."""
    return Shop(spark, raw_dir).paid_lines(_day(day))


def dwd_trade_pay_detail_suc_daily(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Daily paid-line load: D's payments against lines loaded on D-1 or D."""
    return Shop(spark, raw_dir).paid_lines_daily(_day(day))


def dwd_trade_trade_flow_acc_init(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Accumulating order snapshot through D (finish-date partitions and the open one)."""
    return Shop(spark, raw_dir).trade_flow(_day(day))


def dwd_trade_trade_flow_acc_merge(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Daily merge of D's orders and milestones into the orders open on D-1."""
    d = _day(day)
    shop = Shop(spark, raw_dir)
    open_rows = shop.trade_flow(d - _ONE).where(F.col("ds") == date_lit(OPEN_DATE))
    return shop.trade_flow_merge(open_rows, d)


def dwd_tool_coupon_used_inc(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Coupon redemptions through D, dated by use."""
    return Shop(spark, raw_dir).coupon_used(_day(day))


def dwd_interaction_favor_add_inc(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Favourites through D, dated by creation."""
    return Shop(spark, raw_dir).favourites(_day(day))


def dwd_traffic_page_view_inc(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Page views of log partition D."""
    return Shop(spark, raw_dir).page_views([_day(day)])


def dwd_user_login_inc(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Logins (one per session) of log partition D."""
    return Shop(spark, raw_dir).logins(days=[_day(day)])


def dwd_user_register_inc(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Users created on D with their sign-up device."""
    return Shop(spark, raw_dir).registrations(_day(day))


# Summaries -----------------------------------------------------------------------------------


def dws_trade_user_sku_order_1d(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Per user and SKU on D: order lines, units and amounts."""
    d = _day(day)
    return Shop(spark, raw_dir).user_sku_1d(d, d)


def dws_trade_user_order_1d(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Per user on D: distinct orders, units and amounts."""
    d = _day(day)
    return Shop(spark, raw_dir).user_order_1d(d, d)


def dws_trade_province_order_1d(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Per province on D: distinct orders and amounts."""
    d = _day(day)
    return Shop(spark, raw_dir).province_1d(d, d)


def dws_trade_user_cart_add_1d(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Per user on D: cart additions and units."""
    d = _day(day)
    return Shop(spark, raw_dir).cart_add_1d(d, d)


def dws_trade_user_payment_1d(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Per paying user on D: distinct paid orders, units and amount."""
    d = _day(day)
    return Shop(spark, raw_dir).payment_1d(d, d)


def dws_tool_user_coupon_coupon_used_1d(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Per user and coupon on D: redemptions with coupon details."""
    d = _day(day)
    return Shop(spark, raw_dir).coupon_used_1d(d, d)


def dws_interaction_sku_favor_add_1d(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Per SKU on D: times favourited, with SKU attributes."""
    d = _day(day)
    return Shop(spark, raw_dir).sku_favor_1d(d, d)


def dws_traffic_session_page_view_1d(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Per session in log partition D: time spent and pages."""
    d = _day(day)
    return Shop(spark, raw_dir).session_1d(d, d)


def dws_traffic_page_visitor_page_view_1d(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Per device and page in log partition D: time spent and views."""
    d = _day(day)
    return Shop(spark, raw_dir).page_visitor_1d(d, d)


def dws_trade_user_sku_order_nd(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Per user and SKU: 7- and 30-day totals ending on D."""
    d = _day(day)
    return Shop(spark, raw_dir).user_sku_nd(d, d)


def dws_trade_province_order_nd(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Per province: 7- and 30-day totals ending on D."""
    d = _day(day)
    return Shop(spark, raw_dir).province_nd(d, d)


def dws_trade_user_order_td_init(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Lifetime order totals per user through D."""
    return Shop(spark, raw_dir).user_order_td(_day(day))


def dws_trade_user_order_td_merge(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Lifetime order totals on D from the totals on D-1 plus D's orders."""
    d = _day(day)
    shop = Shop(spark, raw_dir)
    return sums.dws_trade_user_order_td_merge(shop.user_order_td(d - _ONE), shop.user_order_1d(d, d), d)


def dws_user_user_login_td_init(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """First-load login totals per user through D."""
    return Shop(spark, raw_dir).login_state(_day(day))


def dws_user_user_login_td_merge(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Login totals on D from the first-load totals on D-1 plus D's logins."""
    d = _day(day)
    shop = Shop(spark, raw_dir)
    return sums.dws_user_user_login_td_merge(shop.login_state(d - _ONE), shop.logins(days=[d]), d)


# Reports -------------------------------------------------------------------------------------


def ads_order_stats_by_tm(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Per brand over 1, 7 and 30 days: order lines and distinct buyers."""
    return _report(rep.ads_order_stats_by_tm(*Shop(spark, raw_dir).user_sku_1d_and_nd(_day(day))))


def ads_order_stats_by_cate(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Per category path over 1, 7 and 30 days: order lines and distinct buyers."""
    return _report(rep.ads_order_stats_by_cate(*Shop(spark, raw_dir).user_sku_1d_and_nd(_day(day))))


def ads_repeat_purchase_by_tm(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Per brand over 30 days: share of repeat buyers."""
    d = _day(day)
    return _report(rep.ads_repeat_purchase_by_tm(Shop(spark, raw_dir).user_sku_nd(d, d)))


def ads_order_by_province(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Per province over 1, 7 and 30 days: orders and final amount."""
    return _report(rep.ads_order_by_province(*Shop(spark, raw_dir).province_1d_and_nd(_day(day))))


def ads_order_continuously_user_count(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Users who ordered on three consecutive days within the last seven."""
    d = _day(day)
    return _report(
        rep.ads_order_continuously_user_count(Shop(spark, raw_dir).user_order_1d(d - 6 * _ONE, d), [d])
    )


def ads_sku_cart_num_top3_by_cate(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Per category path, the top three SKUs by units in open carts."""
    shop = Shop(spark, raw_dir)
    return _report(rep.ads_sku_cart_num_top3_by_cate(shop.cart_full(as_date(day, CART_SNAPSHOT_DAY)), shop.sku_info()))


def ads_sku_favor_count_top3_by_tm(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Per brand, the top three SKUs by favourites on D."""
    d = _day(day)
    return _report(rep.ads_sku_favor_count_top3_by_tm(Shop(spark, raw_dir).sku_favor_1d(d, d)))


def ads_coupon_stats(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Per coupon on D: redemptions and distinct users."""
    d = _day(day)
    return _report(rep.ads_coupon_stats(Shop(spark, raw_dir).coupon_used_1d(d, d)))


def ads_order_to_pay_interval_avg(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Mean seconds from order to payment for orders paid on D."""
    d = _day(day)
    return _report(rep.ads_order_to_pay_interval_avg(Shop(spark, raw_dir).paid_orders(d), [d]))


def ads_traffic_stats_by_channel(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Per channel over 1, 7 and 30 days: visitors, session length, pages, sessions, bounce rate."""
    d = _day(day)
    return _report(rep.ads_traffic_stats_by_channel(Shop(spark, raw_dir).session_1d(d - 29 * _ONE, d), d, d))


def ads_page_path(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Page-to-page transitions within the sessions of log partition D."""
    return _report(rep.ads_page_path(Shop(spark, raw_dir).page_views([_day(day)])))


def ads_user_change(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Churned and returning users on D."""
    d = _day(day)
    return _report(rep.ads_user_change(Shop(spark, raw_dir).login_states(d - _ONE, d), [d]))


def ads_user_retention(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Retention on D of the cohorts first seen in the previous seven days."""
    return _report(rep.ads_user_retention(Shop(spark, raw_dir).login_state(_day(day))))


def ads_user_stats(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Active and new users over 1, 7 and 30 days."""
    return _report(rep.ads_user_stats(Shop(spark, raw_dir).login_state(_day(day))))


def ads_user_action(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Day-D funnel counted stage by stage."""
    d = _day(day)
    shop = Shop(spark, raw_dir)
    return _report(
        rep.ads_user_action(
            shop.page_visitor_1d(d, d), shop.cart_add_1d(d, d), shop.user_order_1d(d, d), shop.payment_1d(d, d), [d]
        )
    )


# Questions across facts ------------------------------------------------------------------------


def _recent_lines(spark: SparkSession, raw_dir: str, d: dt.date, days: int = 30) -> DataFrame:
    """Order lines created in the ``days`` days up to D, with user and province, as known on D."""
    start = d - (days - 1) * _ONE
    return Shop(spark, raw_dir).order_detail(d, since=start).where(F.col("date_id").between(date_lit(start), date_lit(d)))


def promotion_attribution(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Per promotion slot over 30 days: clicks, and the orders and revenue that they led to."""
    d = _day(day)
    start = epoch_ms(d - 29 * _ONE)
    # A device clock may be days ahead or behind, so a view can be in any partition; its time finds the row groups.
    clicks = RawTables(spark, raw_dir).app_log(end=d).where(
        F.col("page.from_pos_id").isNotNull() & F.col("ts").between(start, epoch_ms(d + _ONE) - 1)
    )
    return insights.promotion_attribution(facts.dwd_traffic_page_view_inc(clicks), _recent_lines(spark, raw_dir, d))


def order_stats_by_user_level(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Orders, buyers and revenue over 1, 7 and 30 days by the level each buyer had on the order day."""
    d = _day(day)
    versions = dims.user_history(Shop(spark, raw_dir).user_rows(upto=d), FIRST_LOAD_DAY, d)
    return insights.order_stats_by_user_level(_recent_lines(spark, raw_dir, d), versions, d)


def skus_bought_together(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """For each SKU, the three others most often bought in the same order over 30 days."""
    d = _day(day)
    created = F.to_date("create_time")
    lines = RawTables(spark, raw_dir).increment("order_detail", upto=d, since=d - 29 * _ONE, distinct=False)
    return insights.skus_bought_together(lines.where(created.between(date_lit(d - 29 * _ONE), date_lit(d))))


def channel_uv_by_device_type(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Exact distinct devices per channel and operating system over 1, 7 and 30 days."""
    d = _day(day)
    records = RawTables(spark, raw_dir).app_log(days=days_between(d - 29 * _ONE, d)).where(F.col("page").isNotNull())
    views = records.select(
        F.col("common.ch").alias("channel"), F.col("common.os").alias("operate_system"), F.col("common.mid").alias("mid_id"), log_day("ds").alias("ds")
    )
    return insights.channel_uv_by_device_type(views, d)


def order_documents(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Every order as one nested document, written as JSON lines for search and customer service, and read back."""
    d = _day(day)
    shop = Shop(spark, raw_dir)
    docs = order_checks.order_documents(
        shop.headers(d),
        shop.lines(d),
        shop.raw.increment("payment_info", upto=d, distinct=False),
        shop.raw.increment("order_status_log", upto=d, distinct=False),
    )
    path = f"{new_work_dir(spark, 'documents')}/orders"
    files.write_json_lines(docs, path)
    return files.read_json_lines(spark, path, docs.schema)


def trade_reconciliation(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Every order whose header, lines and payments don't agree by the end of D."""
    rows = [RawTables(spark, raw_dir).increment(t, upto=_day(day), distinct=False) for t in ("order_info", "order_detail", "payment_info")]
    return order_checks.trade_reconciliation(*rows)


def late_order_corrections(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """What order rows that landed late change in the daily summaries up to D. The corrections found on D are stored
    in a partition of their own; published days stay as they are."""
    d = _day(day)
    shop = Shop(spark, raw_dir)
    found = order_checks.late_order_corrections(shop.order_detail(d), shop.user_order_1d(FIRST_LOAD_DAY, d), FIRST_LOAD_DAY)
    path = f"{new_work_dir(spark, 'corrections')}/late_order_corrections"
    files.write_parquet(found, files.partition_path(path, d, "found_on"))
    return files.read_parquet(spark, path).drop("found_on")


# Pages and previews --------------------------------------------------------------------------


def html_body_text(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Visible body text of each stored web page."""
    pages = RawTables(spark, raw_dir).read("pages")
    return pages.select("page_id", body_text(F.col("html")).alias("body_text"))


def cart_first_rows(spark: SparkSession, raw_dir: str, day=None, n: int = 20) -> DataFrame:
    """A fixed-size preview: the ``n`` open cart lines with the smallest ids."""
    return limit_rows(Shop(spark, raw_dir).cart_full(CART_SNAPSHOT_DAY), n, ["id"])


def channel_uv_approx(spark: SparkSession, raw_dir: str, day=None, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per channel over 1, 7 and 30 days (HyperLogLog++).

    A sketch per (window, channel) replaces the exact distinct set, so the aggregation stays a
    fixed-size partial aggregate however many devices there are; ``rsd`` is the target relative
    standard deviation.
    """
    d = _day(day)
    days = days_between(d - 29 * _ONE, d)
    records = RawTables(spark, raw_dir).app_log(days=days).where(F.col("page").isNotNull())
    rows = records.select(
        F.datediff(date_lit(d), F.to_date(F.regexp_replace("ds", "-", ""), "yyyyMMdd")).alias("__age"),
        F.col("common.ch").alias("channel"),
        F.col("common.mid").alias("mid"),
    )
    windows = F.array(F.lit(1), F.lit(7), F.lit(30))
    spread = rows.withColumn("recent_days", F.explode(F.filter(windows, lambda n: F.col("__age") < n)))
    return spread.groupBy("recent_days", "channel").agg(
        F.approx_count_distinct("mid", rsd).cast("double").alias("uv_estimate")
    )


# Loads ---------------------------------------------------------------------------------------


def daily_load(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """The daily entry point: into a fresh warehouse holding the history up to D-1, load day D
    through every layer; returns the manifest of partitions written for D."""
    d = as_date(day, CART_SNAPSHOT_DAY)
    root = new_work_dir(spark, "warehouse")
    loads.history_backfill(spark, raw_dir, root, d - _ONE).collect()
    return loads.daily_load(spark, raw_dir, root, d, cart_day=CART_SNAPSHOT_DAY)


def history_backfill(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """First load of all history up to D into a fresh warehouse; returns the manifest."""
    d = as_date(day, CART_SNAPSHOT_DAY)
    return loads.history_backfill(spark, raw_dir, new_work_dir(spark, "warehouse"), d, cart_day=CART_SNAPSHOT_DAY)


def user_history_replay(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Type-2 user history by a first load on 2024-01-01 and one merge per day up to D."""
    return loads.user_history_replay(spark, raw_dir, new_work_dir(spark, "replay"), _day(day))


def trade_flow_replay(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Accumulating order snapshot by a first load and one merge per day up to D."""
    return loads.trade_flow_replay(spark, raw_dir, new_work_dir(spark, "replay"), _day(day))


def order_totals_replay(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Lifetime order totals for every day, by a first load and one merge per day."""
    return loads.order_totals_replay(spark, raw_dir, new_work_dir(spark, "replay"), _day(day))


def login_state_replay(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Login totals on D by a first load on 2024-01-01 and one merge per day."""
    return loads.login_state_replay(spark, raw_dir, new_work_dir(spark, "replay"), _day(day))


# Customers, restocking and care of the raw data ------------------------------------------------


def customer_profiles(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """One wide row per customer: attributes, logins, spending, favourite brand, coupons and value scores on D."""
    d = _day(day)
    shop = Shop(spark, raw_dir)
    start = d - 29 * _ONE
    return customers.customer_profiles(
        dims.user_history(shop.user_rows(upto=d), FIRST_LOAD_DAY, d),
        shop.login_state(d),
        shop.order_detail(d).where(F.col("date_id") <= date_lit(d)),
        shop.order_detail(d, since=start).where(F.col("date_id").between(date_lit(start), date_lit(d))),
        shop.sku_info(),
        shop.coupon_used(d),
    )


def sku_demand_forecast(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Expected units of each SKU in the seven days after D (2024-02-22 by default), from what is known on D."""
    d = as_date(day, FORECAST_DAY)
    raw = RawTables(spark, raw_dir)
    lines = raw.increment("order_detail", upto=d, since=d - (demand.DAYS_READ - 1) * _ONE)
    return demand.sku_demand_forecast(raw.read("sku_info"), lines, d)


def raw_data_audit(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Rows, repeated rows, late rows and rows of unknown orders per raw table and load day."""
    raw = RawTables(spark, raw_dir)
    return load_audit.raw_data_audit({name: raw.read(name) for name in load_audit.OWN_TIME})


def erase_user_data(spark: SparkSession, raw_dir: str, user_ids=(2, 3, 5)) -> DataFrame:
    """Stores users, orders and the click log by load day, erases the personal data of some users there, and returns how
    many rows changed per table and day."""
    root = new_work_dir(spark, "erasure")
    raw = RawTables(spark, raw_dir)
    for name in ("user_info", "order_info", "app_log"):
        files.write_parquet(raw.read(name), f"{root}/{name}", ["ds"])
    return erasure.erase_user_data(spark, root, user_ids)


# Storage round trips -------------------------------------------------------------------------


def io_parquet_roundtrip(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """The nested click log written as Parquet partitioned by its text ``ds``, read back."""
    log = RawTables(spark, raw_dir).read("app_log")
    path = f"{new_work_dir(spark, 'parquet')}/app_log"
    files.write_parquet(log, path, ["ds"])
    return files.read_parquet(spark, path, log.schema).select(*log.columns)


def io_orc_roundtrip(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Order headers written as ORC partitioned by ``ds``, read back."""
    orders = RawTables(spark, raw_dir).read("order_info")
    path = f"{new_work_dir(spark, 'orc')}/order_info"
    files.write_orc(orders, path, ["ds"])
    return files.read_orc(spark, path, orders.schema).select(*orders.columns)


def io_tsv_roundtrip(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """User rows written as headerless tab-delimited text with ``\\N`` for NULL, read back with
    the table's schema."""
    users = RawTables(spark, raw_dir).read("user_info")
    path = f"{new_work_dir(spark, 'tsv')}/user_info"
    files.write_tsv(users, path)
    return files.read_tsv(spark, path, users.schema)


def io_external_table(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Order lines stored as Parquet by ``ds`` under a location, declared as a catalog table
    (twice: redeclaring keeps the files) and scanned by name."""
    lines = RawTables(spark, raw_dir).read("order_detail")
    path = f"{new_work_dir(spark, 'external')}/order_detail"
    files.write_parquet(lines, path, ["ds"])
    files.declare_external_table(spark, "order_detail_ext", lines.schema, path)
    return files.declare_external_table(spark, "order_detail_ext", lines.schema, path).select(*lines.columns)


def _order_fact_table(spark: SparkSession, raw_dir: str, d: dt.date) -> str:
    path = f"{new_work_dir(spark, 'facts')}/dwd_trade_order_detail_inc"
    files.write_parquet(Shop(spark, raw_dir).order_detail(d), path, ["ds"])
    return path


def io_overwrite_partition(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """The order-line fact with partition D replaced by an empty result."""
    d = _day(day)
    path = _order_fact_table(spark, raw_dir, d)
    table = spark.read.parquet(path)
    files.overwrite_partition(table.limit(0), path, d)
    return spark.read.parquet(path)


def io_overwrite_dynamic(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """The order-line fact after a dynamic overwrite with the SKU-1 rows of D-1 and D: those two
    partitions keep only SKU 1, every other partition is untouched."""
    d = _day(day)
    path = _order_fact_table(spark, raw_dir, d)
    fresh = Shop(spark, raw_dir).order_detail(d).where(
        F.col("ds").isin([d - _ONE, d]) & (F.col("sku_id") == 1)
    )
    files.overwrite_dynamic(fresh, path)
    return spark.read.parquet(path)


def io_append_partition(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """The per-user daily order summary of D stamped with ``ds = D`` and appended twice."""
    d = _day(day)
    path = f"{new_work_dir(spark, 'append')}/dws_trade_user_order_1d"
    summary = Shop(spark, raw_dir).user_order_1d(d, d).drop("ds")
    files.append_partition(summary, path, d)
    files.append_partition(summary.select(*reversed(summary.columns)), path, d)
    return spark.read.parquet(path).select(*summary.columns, "ds")


def io_report_history(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """The active/new users report stored for D-2, D-1 and D, then D-1 rerun: one copy per day."""
    d = _day(day)
    shop = Shop(spark, raw_dir)
    wh = loads.Warehouse(spark, new_work_dir(spark, "reports"))
    for report_day in (d - 2 * _ONE, d - _ONE, d, d - _ONE):
        wh.put("ads_user_stats", rep.ads_user_stats(shop.login_state(report_day)), report_day)
    return wh.read("ads_user_stats").select("ds", "recent_days", "new_user_count", "active_user_count")


def io_jdbc_export(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Day D's reports copied over JDBC into an embedded Derby database (created under the work
    folder, in this process) and read back: per exported table, its name and row count."""
    d = _day(day)
    reports = {
        "ads_order_stats_by_tm": ads_order_stats_by_tm(spark, raw_dir, d),
        "ads_user_stats": ads_user_stats(spark, raw_dir, d),
        "ads_coupon_stats": ads_coupon_stats(spark, raw_dir, d),
        "ads_order_by_province": ads_order_by_province(spark, raw_dir, d),
        "ads_traffic_stats_by_channel": ads_traffic_stats_by_channel(spark, raw_dir, d),
    }
    url = f"jdbc:derby:{new_work_dir(spark, 'jdbc')}/reports;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    names = jdbc.export_tables(reports, url, props, max_connections=1)
    counts = None
    for name in names:
        c = jdbc.read_table(spark, url, name.upper(), props).groupBy().count().select(
            F.lit(name).alias("table_name"), F.col("count").alias("row_count")
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


# Streams ---------------------------------------------------------------------------------------


def log_line_validation(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Landed log lines that fail validation, one per (partition, offset), for the quarantine."""
    lines = RawTables(spark, raw_dir).read("log_lines")
    return log_stream.bad_lines(log_stream.distinct_lines(lines))


def stream_log_to_table(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Streams the landed log lines into the nested, dated log table (bad lines quarantined) and
    returns the table."""
    work = new_work_dir(spark, "log_stream")
    lines = log_stream.open_log_stream(spark, RawTables(spark, raw_dir).stream_path("log_lines"))
    query = log_stream.ingest_log_lines(lines, f"{work}/app_log", f"{work}/quarantine", f"{work}/_checkpoint")
    query.awaitTermination()
    return log_stream.read_log_table(spark, f"{work}/app_log").select(
        "topic_partition", "line_offset", "common", "page", "start", "err", "ts", "ds"
    )


def stream_log_landing(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Streams the log lines into rolling landing files and returns the landed lines."""
    work = new_work_dir(spark, "landing")
    lines = log_stream.open_log_stream(spark, RawTables(spark, raw_dir).stream_path("log_lines"))
    query = log_stream.land_log_lines(lines, f"{work}/lines", f"{work}/_checkpoint")
    query.awaitTermination()
    return log_stream.read_landed_lines(spark, f"{work}/lines")


def stream_traffic_board(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Streams the log lines into the live traffic board and returns it: page views and distinct devices per channel
    in ten-minute windows."""
    work = new_work_dir(spark, "traffic_board")
    lines = log_stream.open_log_stream(spark, RawTables(spark, raw_dir).stream_path("log_lines"))
    traffic_board.keep_traffic_board(lines, f"{work}/board", f"{work}/_checkpoint").awaitTermination()
    return traffic_board.read_board(spark, f"{work}/board")


def stream_unpaid_orders(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Streams order headers and payments into the live list of orders whose time to pay ran out, and returns it."""
    work = new_work_dir(spark, "unpaid_orders")
    headers, payments = (RawTables(spark, raw_dir).stream(name) for name in ("order_info", "payment_info"))
    unpaid_orders.keep_unpaid_orders(headers, payments, f"{work}/orders", f"{work}/_checkpoint").awaitTermination()
    return unpaid_orders.read_unpaid_orders(spark, f"{work}/orders")


# Calendar ------------------------------------------------------------------------------------


def dim_date(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """Calendar over the days the orders span (ISO weeks, Monday = 1), computed by Spark from the
    order headers' first and last creation dates."""
    span = RawTables(spark, raw_dir).read("order_info").agg(
        F.to_date(F.min("create_time")).alias("__first"), F.to_date(F.max("create_time")).alias("__last")
    )
    days = span.select(F.explode(F.sequence("__first", "__last")).alias("date_id"))
    return dims.calendar(days)


def io_bulk_load(spark: SparkSession, raw_dir: str, day=None) -> DataFrame:
    """The calendar written as a tab-delimited file, then bulk-loaded into a Parquet table that it
    replaces whole; returns the loaded table."""
    cal = dim_date(spark, raw_dir, day)
    work = new_work_dir(spark, "bulk_load")
    files.write_tsv(cal.coalesce(1), f"{work}/calendar_tsv")
    return files.bulk_load_tsv(spark, f"{work}/calendar_tsv", cal.schema, f"{work}/dim_date")
