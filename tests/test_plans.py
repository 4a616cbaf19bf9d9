"""Physical plans: no Python UDF anywhere, and load-day filters reach the Parquet scans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopmart import jobs
from shopmart.plans import facts
from shopmart.plans import reports as rep
from shopmart.plans import summaries as sums
from shopmart.plans.dimensions import CATEGORY_COLUMNS
from shopmart.plans.shop import Shop
from tests.compare import assert_same_rows, spark_rows

PLAIN_JOBS = [
    "dim_sku_full", "dim_coupon_full", "dim_user_zip_init", "dim_user_zip_merge", "mask_personal_data_partial",
    "dwd_trade_cart_add_inc", "dwd_trade_cart_full", "dwd_trade_order_detail_inc", "dwd_trade_pay_detail_suc_inc",
    "dwd_trade_pay_detail_suc_daily", "dwd_trade_trade_flow_acc_init", "dwd_trade_trade_flow_acc_merge",
    "dwd_tool_coupon_used_inc", "dwd_interaction_favor_add_inc", "dwd_traffic_page_view_inc", "dwd_user_login_inc",
    "dwd_user_register_inc", "dws_trade_user_sku_order_1d", "dws_trade_user_order_1d", "dws_trade_province_order_1d",
    "dws_trade_user_cart_add_1d", "dws_trade_user_payment_1d", "dws_tool_user_coupon_coupon_used_1d",
    "dws_interaction_sku_favor_add_1d", "dws_traffic_session_page_view_1d", "dws_traffic_page_visitor_page_view_1d",
    "dws_trade_user_sku_order_nd", "dws_trade_province_order_nd", "dws_trade_user_order_td_init",
    "dws_trade_user_order_td_merge", "dws_user_user_login_td_init", "dws_user_user_login_td_merge",
    "ads_order_stats_by_tm", "ads_order_stats_by_cate", "ads_sku_cart_num_top3_by_cate",
    "ads_sku_favor_count_top3_by_tm", "ads_order_to_pay_interval_avg", "ads_order_by_province", "ads_coupon_stats",
    "ads_traffic_stats_by_channel", "ads_user_change", "ads_user_retention", "ads_user_stats",
    "ads_user_action", "ads_page_path", "ads_order_continuously_user_count", "ads_repeat_purchase_by_tm", "html_body_text",
    "cart_first_rows", "channel_uv_approx", "log_line_validation", "dim_date",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_udf(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text, f"{name}: {marker}"


def test_daily_summary_scans_one_load_day(spark, sf0001):
    text = plan(jobs.dws_trade_user_order_1d(spark, sf0001))
    assert "GreaterThanOrEqual(ds,2024-02-25)" in text and "LessThanOrEqual(ds,2024-02-25)" in text


def test_page_views_scan_one_log_partition(spark, sf0001):
    text = plan(jobs.dwd_traffic_page_view_inc(spark, sf0001))
    assert "In(ds, [20240225,2024-02-25])" in text or "In(ds, [2024-02-25,20240225])" in text


def test_trailing_window_scans_thirty_days(spark, sf0001):
    text = plan(jobs.dws_trade_user_sku_order_nd(spark, sf0001))
    assert "GreaterThanOrEqual(ds,2024-01-27)" in text


def test_trailing_totals_of_many_days_equal_those_of_each_day(spark, sf0001):
    shop = Shop(spark, sf0001)
    start, end = dt.date(2024, 1, 20), dt.date(2024, 2, 25)
    daily = shop.user_sku_1d(start - dt.timedelta(days=29), end)
    # Made-up rows for the test: no user, no amount, an unknown SKU.
    odd = daily.limit(40).withColumns({"user_id": F.lit(None).cast("bigint"), "order_total_amount_1d": F.lit(None).cast("decimal(38,2)")})
    odd = odd.groupBy("ds", "sku_id", "user_id").agg(*[F.first(c).alias(c) for c in daily.columns if c not in ("ds", "sku_id", "user_id")])
    unknown = daily.where("sku_id = 1").withColumn("sku_id", F.lit(-1).cast("bigint"))
    daily = spark.createDataFrame(daily.unionByName(odd).unionByName(unknown).collect(), daily.schema)
    many = sums.dws_trade_user_sku_order_nd(daily, shop.sku_attributes(), start, end)
    for day in (start, dt.date(2024, 2, 9), end):
        one = sums.dws_trade_user_sku_order_nd(daily, shop.sku_attributes(), day, day)
        assert_same_rows(spark_rows(many.where(F.col("ds") == day))[1], spark_rows(one)[1])
        for report, group in ((rep.ads_order_stats_by_tm, rep.BRAND), (rep.ads_order_stats_by_cate, CATEGORY_COLUMNS)):
            buyers = sums.buyer_totals(daily.drop(*sums.SKU_ATTRS).join(shop.sku_attributes(), "sku_id", "left"), group, start, end)
            got, expected = report(daily.limit(0), None, buyers.where(F.col("ds") == day)), report(daily.limit(0), one)
            assert_same_rows(spark_rows(got)[1], spark_rows(expected)[1])
    # Rows copied to many days are neither grouped nor shuffled any more.
    plan = many._jdf.queryExecution().optimizedPlan().toString()
    copied = plan[: plan.index("Generate explode(sequence")]
    assert "Aggregate" not in copied and "Repartition" not in copied and "Join" not in copied


def test_page_views_of_many_days_are_shuffled_as_one_text(spark, sf0001):
    log = Shop(spark, sf0001).raw.app_log().where("page IS NOT NULL").limit(300)
    # Texts made up for the test: quotes, line breaks, an empty one, and a page or device without any field.
    odd = [log.withColumn("page", F.col("page").withField("item", F.lit(text))) for text in ('"a\\b"\n\t{}', "", "null", "\u00e9\U0001f600\x01")]
    odd.append(log.withColumn("page", F.from_json(F.lit("{}"), log.schema["page"].dataType)))
    odd.append(log.withColumn("common", F.lit(None).cast(log.schema["common"].dataType)))
    for rows in odd:
        log = log.unionByName(rows.limit(20))
    log = spark.createDataFrame(log.collect(), log.schema)
    many = facts.dwd_traffic_page_view_inc(log.unionByName(log), in_order=True)
    assert_same_rows(spark_rows(many)[1], spark_rows(facts.dwd_traffic_page_view_inc(log))[1])
    text = many._jdf.queryExecution().optimizedPlan().toString()
    assert " AS record#" in text[text.index("RepartitionByExpression"):]


def test_user_change_compares_only_days_around_a_login(spark):
    first = dt.date(2024, 2, 1)
    days = [first + dt.timedelta(days=n) for n in range(20)]
    # Made-up users by the numbers of the days they log in on: one comes back after 8 days, one after 7, one is new.
    logins = {1: [0, 8], 2: [0, 7, 15], 3: [9]}
    state = [(user, day, days[max(n for n in on if n <= i)]) for user, on in logins.items() for i, day in enumerate(days) if i >= on[0]]
    df = spark.createDataFrame(state, "user_id bigint, ds date, login_date_last date")
    got = rep.ads_user_change(df, days[1:])
    found = {(r["ds"] - first).days: (r["user_churn_count"], r["user_back_count"]) for r in got.collect()}
    assert len(found) == 19
    assert {n: counts for n, counts in found.items() if counts != (0, 0)} == {7: (1, 0), 8: (0, 1), 14: (1, 0), 15: (1, 1), 16: (1, 0)}
    assert "Aggregate [user_id" in got._jdf.queryExecution().optimizedPlan().toString()
