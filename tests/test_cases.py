"""End-to-end jobs on tiny hand-built shops with answers computed by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopmart import jobs
from shopmart.constants import OPEN_DATE
from shopmart.plans import summaries as sums
from tests.minishop import D, at, build, day, log_record


@pytest.fixture()
def shop(spark, sf0001, tmp_path):
    def make(**tables):
        return build(spark, sf0001, str(tmp_path / "raw"), tables)

    return make


def header(oid, uid, created, ds=None, total="100.00"):
    return {"id": oid, "user_id": uid, "province_id": 1, "order_status": "1001", "trade_body": "x",
            "create_time": created, "expire_time": created, "original_total_amount": Decimal(total),
            "activity_reduce_amount": Decimal("0"), "coupon_reduce_amount": Decimal("0"),
            "total_amount": Decimal(total), "ds": ds or created.date()}


def line(lid, oid, sku, created, num=1, price="10.00", ds=None):
    return {"id": lid, "order_id": oid, "sku_id": sku, "sku_name": "s", "order_price": Decimal(price),
            "sku_num": num, "create_time": created, "split_total_amount": Decimal(price) * num,
            "ds": ds or created.date()}


def payment(pid, oid, uid, callback, ds=None, amount="100.00"):
    return {"id": pid, "out_trade_no": "o", "order_id": oid, "user_id": uid, "payment_type": "1101",
            "total_amount": Decimal(amount), "subject": "s", "payment_status": "1602",
            "create_time": callback, "callback_time": callback, "ds": ds or callback.date()}


def sku(sid, tm):
    return {"id": sid, "spu_id": 1, "spu_name": "p", "price": Decimal("1"), "sku_name": f"sku{sid}",
            "sku_desc": "d", "is_sale": True, "category1_id": 1, "category1_name": "c1", "category2_id": 2,
            "category2_name": "c2", "category3_id": 3, "category3_name": "c3", "tm_id": tm,
            "tm_name": f"tm{tm}", "create_time": at(-100)}


def user(uid, created, ds=None):
    return {"id": uid, "user_level": "1", "create_time": created, "ds": ds or created.date()}


def test_order_line_without_header(spark, shop):
    raw = shop(order_detail=[{**line(1, 99, 5, at(0), num=3, price="9.99")}])
    row = jobs.dwd_trade_order_detail_inc(spark, raw).collect()[0]
    assert row["split_original_amount"] == Decimal("29.97")
    assert row["split_activity_amount"] == row["split_coupon_amount"] == Decimal("0.00")
    assert row["user_id"] is None


def test_daily_payments_look_back_one_day(spark, shop):
    raw = shop(
        order_info=[header(1, 7, at(-1)), header(2, 8, at(-2))],
        order_detail=[line(10, 1, 5, at(-1)), line(20, 2, 5, at(-2))],
        payment_info=[payment(1, 1, 7, at(0, 1)), payment(2, 2, 8, at(0, 2))],
    )
    assert [r["order_id"] for r in jobs.dwd_trade_pay_detail_suc_daily(spark, raw).collect()] == [1]
    assert sorted(r["order_id"] for r in jobs.dwd_trade_pay_detail_suc_inc(spark, raw).collect()) == [1, 2]


def test_trade_flow_merge_pays_and_finishes(spark, shop):
    raw = shop(
        order_info=[header(1, 7, at(-3))],
        payment_info=[payment(1, 1, 7, at(0, 9), amount="50.00")],
        order_status_log=[{"id": 1, "order_id": 1, "order_status": "1004", "operate_time": at(0, 12), "ds": D}],
    )
    rows = jobs.dwd_trade_trade_flow_acc_merge(spark, raw).collect()
    assert len(rows) == 1
    assert rows[0]["payment_amount"] == Decimal("50.00") and rows[0]["ds"] == D
    assert all(r["ds"] != OPEN_DATE for r in rows)


def test_login_is_first_signed_in_view(spark, shop):
    raw = shop(app_log=[
        log_record("s1", "m1", None, "home", at(0, 9)),
        log_record("s1", "m1", "42", "good_detail", at(0, 9, 5)),
        log_record("s1", "m1", "42", "cart", at(0, 9, 9)),
    ])
    rows = jobs.dwd_user_login_inc(spark, raw).collect()
    assert len(rows) == 1 and rows[0]["login_time"] == at(0, 9, 5) and rows[0]["user_id"] == "42"


def test_trailing_windows_end_on_d(spark, shop):
    offsets = [1, 0, -6, -7, -29, -30]
    raw = shop(
        order_info=[header(i, 7, at(o)) for i, o in enumerate(offsets)],
        order_detail=[line(i, i, 5, at(o)) for i, o in enumerate(offsets)],
        sku_info=[sku(5, 1)],
    )
    row = jobs.dws_trade_user_sku_order_nd(spark, raw).collect()[0]
    assert (row["order_count_7d"], row["order_count_30d"]) == (2, 4)


def test_login_state_without_logins(spark, shop):
    raw = shop(user_info=[user(3, at(-3))])
    row = jobs.dws_user_user_login_td_init(spark, raw).collect()[0]
    assert (row["login_date_first"], row["login_date_last"], row["login_count_td"]) == (day(-3), day(-3), 1)


def test_traffic_stats_and_bounce_rate(spark, shop):
    raw = shop(app_log=[
        log_record("a", "m1", None, "home", at(0, 8), during=1500),
        log_record("b", "m2", None, "home", at(0, 9), during=1200),
        log_record("b", "m2", None, "cart", at(0, 9, 1), during=1200),
    ])
    rows = {r["recent_days"]: r for r in jobs.ads_traffic_stats_by_channel(spark, raw).collect()}
    r = rows[1]
    assert (r["uv_count"], r["avg_duration_sec"], r["avg_page_count"], r["sv_count"], r["bounce_rate"]) == (
        2, 1, 1, 2, Decimal("0.50"))


def test_page_path_steps(spark, shop):
    raw = shop(app_log=[log_record("s", "m", None, "home", at(0, 8)), log_record("s", "m", None, "cart", at(0, 8, 1))])
    got = sorted((r["source"], r["target"], r["path_count"]) for r in jobs.ads_page_path(spark, raw).collect())
    assert got == [("step-1:home", "step-2:cart", 1), ("step-2:cart", "null", 1)]


def _login(uid, offset, n=0):
    return log_record(f"s{uid}-{offset}-{n}", f"m{uid}", str(uid), "home", at(offset, 10))


def test_churn_and_return(spark, shop):
    users = [user(u, at(-40)) for u in (1, 2, 3, 4)]
    logs = [_login(1, -7), _login(2, -8), _login(3, -7), _login(3, 0), _login(4, -8), _login(4, 0)]
    raw = shop(user_info=users, app_log=logs)
    row = jobs.ads_user_change(spark, raw).collect()[0]
    assert (row["user_churn_count"], row["user_back_count"]) == (1, 1)


def test_retention_percentage(spark, shop):
    raw = shop(user_info=[user(u, at(-2)) for u in (1, 2, 3)], app_log=[_login(1, 0)])
    rows = jobs.ads_user_retention(spark, raw).collect()
    assert len(rows) == 1
    assert (rows[0]["retention_day"], rows[0]["retention_count"], rows[0]["new_user_count"], rows[0]["retention_rate"]) == (
        2, 1, 3, Decimal("33.33"))


def test_funnel_without_page_views(spark, shop):
    raw = shop(order_info=[header(1, 7, at(0))], order_detail=[line(1, 1, 5, at(0))])
    row = jobs.ads_user_action(spark, raw).collect()[0]
    assert tuple(row) == (None, None, 0, 1, 0)


def test_three_day_streak(spark, shop):
    offsets = {1: [-3, -2, -1, 0], 2: [-7, -6, -5]}
    hs, ls = [], []
    for u, days in offsets.items():
        for o in days:
            oid = u * 100 + o + 50
            hs.append(header(oid, u, at(o)))
            ls.append(line(oid, oid, 5, at(o)))
    raw = shop(order_info=hs, order_detail=ls)
    assert jobs.ads_order_continuously_user_count(spark, raw).collect()[0]["order_continuously_user_count"] == 1


def test_repeat_purchase_counts_lines(spark, shop):
    raw = shop(
        order_info=[header(1, 1, at(-1)), header(2, 2, at(-1))],
        order_detail=[line(1, 1, 5, at(-1)), line(2, 1, 6, at(-1)), line(3, 2, 5, at(-1))],
        sku_info=[sku(5, 9), sku(6, 9)],
    )
    row = jobs.ads_repeat_purchase_by_tm(spark, raw).collect()[0]
    assert row["order_repeat_rate"] == Decimal("0.50")


def test_brand_sold_only_ten_days_ago(spark, shop):
    raw = shop(order_info=[header(1, 1, at(-10))], order_detail=[line(1, 1, 5, at(-10))], sku_info=[sku(5, 9)])
    got = sorted((r["recent_days"], r["order_count"], r["order_user_count"]) for r in jobs.ads_order_stats_by_tm(spark, raw).collect())
    assert got == [(7, 0, 0), (30, 1, 1)]


def test_cart_top3_keeps_ties(spark, shop):
    carts = [{"id": i, "user_id": 1, "sku_id": i, "cart_price": Decimal("1"), "sku_num": n, "is_checked": "1",
              "is_ordered": "0", "create_time": at(-1)} for i, n in enumerate([9, 7, 5, 5, 1], start=1)]
    carts.append({**carts[0], "id": 99, "is_ordered": None})
    raw = shop(cart_info=carts, sku_info=[sku(i, 1) for i in range(1, 6)])
    got = sorted((r["cart_num"], r["rk"]) for r in jobs.ads_sku_cart_num_top3_by_cate(spark, raw).collect())
    assert got == [(5, 3), (5, 3), (7, 2), (9, 1)]


def test_order_to_pay_interval(spark, shop):
    raw = shop(
        order_info=[header(1, 1, at(0, 10)), header(2, 2, at(0, 11))],
        payment_info=[payment(1, 1, 1, at(0, 10, 0) + dt.timedelta(seconds=10)),
                      payment(2, 2, 2, at(0, 11, 0) + dt.timedelta(seconds=15))],
    )
    assert jobs.ads_order_to_pay_interval_avg(spark, raw).collect()[0][0] == 12
    empty = jobs.ads_order_to_pay_interval_avg(spark, raw, day(5)).collect()
    assert len(empty) == 1 and empty[0][0] is None


def test_a_renamed_sku_keeps_one_row_in_trailing_windows(spark):
    """Two daily rows of one pair, made up for the test, from before and after the SKU got its new name."""
    amounts = "order_original_amount_1d, activity_reduce_amount_1d, coupon_reduce_amount_1d, order_total_amount_1d"
    amounts = ", ".join(f"{name} decimal(16,2)" for name in amounts.split(", "))
    price = Decimal("5.00")
    daily = spark.createDataFrame(
        [(1, 2, name, 1, 1, price, price, price, price, day(-age)) for name, age in (("old", 8), ("new", 0))],
        f"user_id long, sku_id long, sku_name string, order_count_1d long, order_num_1d long, {amounts}, ds date",
    )
    names = {name: F.lit("x") for name in sums.SKU_ATTRS} | {"sku_name": F.lit("new")}
    attributes = spark.range(2, 3).select(F.col("id").alias("sku_id"), *[value.alias(name) for name, value in names.items()])
    for start in (day(0), day(-1)):
        found = sums.dws_trade_user_sku_order_nd(daily, attributes, start, day(0)).where(F.col("ds") == day(0)).collect()
        assert [(r["sku_name"], r["order_count_7d"], r["order_count_30d"]) for r in found] == [("new", 1, 2)]
