"""Laws of the stateful loads on real test tables over a short span: replays equal their closed
forms, a backfill followed by a daily load equals a longer backfill, and reruns change nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopmart.constants import FIRST_LOAD_DAY
from shopmart.plans.shop import Shop
from shopmart.plans import dimensions as dims
from shopmart.plans import loads
from shopmart.plans import summaries as sums
from shopmart.sources.raw import ALL_TABLES, RawTables
from tests.compare import assert_same_rows, spark_rows

END = dt.date(2024, 1, 9)
LOOKUP_TABLES = ("base_province", "base_dic", "activity_info", "activity_rule")


def rows(df, cols=None):
    return spark_rows(df.select(*(cols or df.columns)))[1]


def test_user_history_replay_equals_closed_form(spark, sf001, tmp_path):
    replay = loads.user_history_replay(spark, sf001, str(tmp_path), END)
    closed = dims.user_history(Shop(spark, sf001).user_rows(upto=END), FIRST_LOAD_DAY, END)
    assert_same_rows(rows(replay), rows(closed, replay.columns))
    opened = replay.where(F.col("ds") == dt.date(9999, 12, 31)).groupBy("id").count()
    assert opened.where("count > 1").count() == 0


def test_user_history_replay_resumes(spark, sf001, tmp_path):
    loads.user_history_replay(spark, sf001, str(tmp_path), END - dt.timedelta(days=3))
    resumed = loads.user_history_replay(spark, sf001, str(tmp_path), END)
    once = loads.user_history_replay(spark, sf001, str(tmp_path / "once"), END)
    assert_same_rows(rows(resumed), rows(once, resumed.columns))


def test_trade_flow_replay_equals_first_load(spark, sf001, tmp_path):
    replay = loads.trade_flow_replay(spark, sf001, str(tmp_path), END)
    first = Shop(spark, sf001).trade_flow(END)
    assert_same_rows(rows(replay), rows(first, replay.columns))


def test_order_totals_replay_equals_daily_first_loads(spark, sf001, tmp_path):
    replay = loads.order_totals_replay(spark, sf001, str(tmp_path), END)
    shop = Shop(spark, sf001)
    closed = sums.dws_trade_user_order_td_daily(shop.user_order_1d(None, END), FIRST_LOAD_DAY, END)
    assert_same_rows(rows(replay), rows(closed, replay.columns))
    one_day = shop.user_order_td(END)
    assert_same_rows(rows(replay.where(F.col("ds") == END)), rows(one_day, replay.columns))


def test_login_state_replay_closed_form(spark, sf001, tmp_path):
    replay = loads.login_state_replay(spark, sf001, str(tmp_path), END)
    shop = Shop(spark, sf001)
    first = shop.login_state(FIRST_LOAD_DAY).drop("ds")
    later = (
        shop.logins(upto=END)
        .where(F.col("ds") > FIRST_LOAD_DAY)
        .select(F.col("user_id").try_cast("bigint").alias("user_id"), "ds")
        .where("user_id is not null")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max("ds").alias("last"), F.min("ds").alias("firstday"))
    )
    closed = first.join(later, "user_id", "full").select(
        "user_id",
        F.coalesce("last", "login_date_last").alias("login_date_last"),
        F.coalesce("login_date_first", "firstday").alias("login_date_first"),
        (F.coalesce("login_count_td", F.lit(0)) + F.coalesce("n", F.lit(0))).cast("bigint").alias("login_count_td"),
        F.lit(END).cast("date").alias("ds"),
    )
    assert_same_rows(rows(replay), rows(closed, replay.columns))


# Tables whose first load and daily load agree by design.
SAME_EITHER_WAY = (
    "dim_user_zip",
    "dwd_trade_trade_flow_acc",
    "dwd_trade_order_detail_inc",
    "dwd_trade_cart_full",
    "dwd_tool_coupon_used_inc",
    "dwd_interaction_favor_add_inc",
    "dwd_traffic_page_view_inc",
    "dwd_user_login_inc",
    "dwd_user_register_inc",
    "dws_trade_user_sku_order_1d",
    "dws_trade_user_order_1d",
    "dws_trade_province_order_1d",
    "dws_trade_user_payment_1d",
    "dws_tool_user_coupon_coupon_used_1d",
    "dws_interaction_sku_favor_add_1d",
    "dws_traffic_session_page_view_1d",
    "dws_trade_user_sku_order_nd",
    "dws_trade_province_order_nd",
    "dws_trade_user_order_td",
    *loads.REPORTS,
)


def test_backfill_then_daily_equals_backfill(spark, sf001, tmp_path):
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    loads.history_backfill(spark, sf001, a, END - dt.timedelta(days=1)).collect()
    first = {(r["table_name"], r["ds"]): r["row_count"] for r in loads.daily_load(spark, sf001, a, END, END).collect()}
    again = {(r["table_name"], r["ds"]): r["row_count"] for r in loads.daily_load(spark, sf001, a, END, END).collect()}
    assert first == again
    loads.history_backfill(spark, sf001, b, END, cart_day=END).collect()
    wa, wb = loads.Warehouse(spark, a), loads.Warehouse(spark, b)
    assert wb.partitions("dws_trade_user_cart_add_1d")[0] == FIRST_LOAD_DAY
    for table in SAME_EITHER_WAY:
        assert wa.partitions(table) == wb.partitions(table), table
        left, right = (wh.read(table).where(F.col("ds") <= END) for wh in (wa, wb))
        cols = sorted(right.columns)
        try:
            assert_same_rows(rows(left, cols), rows(right, cols))
        except AssertionError as e:
            raise AssertionError(f"{table}: {e}") from None


def test_corrected_days_equal_a_fresh_backfill(spark, sf0001, tmp_path):
    """Rows of D-1 that were missing at first arrive after D was loaded; then both days are loaded again."""
    before, after = str(tmp_path / "before"), str(tmp_path / "after")
    wrong, right = str(tmp_path / "wrong"), str(tmp_path / "right")
    raw = RawTables(spark, sf0001)
    start = END - dt.timedelta(days=2)
    for name in ALL_TABLES + LOOKUP_TABLES:
        table = raw.read(name)
        table.write.parquet(f"{after}/{name}.parquet")
        if name in ("user_info", "order_info", "order_detail", "payment_info", "order_status_log"):
            missing = (F.col("ds") == F.lit(END - dt.timedelta(days=1))) & (F.xxhash64("id") % 2 == 0)
            table = table.where(~missing)
        table.write.parquet(f"{before}/{name}.parquet")
    loads.history_backfill(spark, before, wrong, start).collect()
    for raw_dir in (before, after):
        for day in (END - dt.timedelta(days=1), END):
            loads.daily_load(spark, raw_dir, wrong, day).collect()
    loads.history_backfill(spark, after, right, END).collect()
    corrected, fresh = loads.Warehouse(spark, wrong), loads.Warehouse(spark, right)
    for table in ("dim_user_zip", "dwd_trade_trade_flow_acc", "dwd_trade_order_detail_inc", "dws_trade_user_order_td", "ads_user_change", "ads_user_stats"):
        columns = sorted(fresh.read(table).columns)
        assert_same_rows(rows(corrected.read(table), columns), rows(fresh.read(table), columns))


def test_a_missing_day_of_summaries_is_an_error(spark, sf0001, tmp_path):
    root = str(tmp_path)
    loads.history_backfill(spark, sf0001, root, END).collect()
    lost = tmp_path / "dws_trade_province_order_1d" / f"ds={END - dt.timedelta(days=3)}"
    lost.rename(tmp_path / "lost")
    with pytest.raises(ValueError, match="dws_trade_province_order_1d"):
        loads.daily_load(spark, sf0001, root, END + dt.timedelta(days=1))


def test_a_skipped_day_is_an_error(spark, sf0001, tmp_path):
    with pytest.raises(ValueError, match="load that day first"):
        loads.daily_load(spark, sf0001, str(tmp_path), END)
