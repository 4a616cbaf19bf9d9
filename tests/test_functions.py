"""Scalar expressions on small hand-built rows with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopmart.functions.dates import local_date, local_time, log_day
from shopmart.functions.html import body_text
from shopmart.functions.text import (
    ACTIVITY_BENEFIT_TEMPLATES,
    COUPON_BENEFIT_TEMPLATES,
    benefit_rule,
    mask_personal_data,
)


def test_benefit_rule_templates(spark):
    rows = [
        ("3201", Decimal("100"), None, Decimal("10"), None),
        ("3202", None, 3, None, Decimal("8.5")),
        ("3203", None, None, Decimal("5"), None),
        ("3299", Decimal("1"), 1, Decimal("1"), Decimal("1")),
        ("3201", None, None, Decimal("10"), None),
        (None, Decimal("1"), 1, Decimal("1"), Decimal("1")),
    ]
    df = spark.createDataFrame(
        rows, "code string, ca decimal(16,2), cn bigint, ba decimal(16,2), bd decimal(16,2)"
    )
    got = [
        r[0]
        for r in df.select(
            benefit_rule(F.col("code"), F.col("ca"), F.col("cn"), F.col("ba"), F.col("bd"), COUPON_BENEFIT_TEMPLATES)
        ).collect()
    ]
    assert got == ["满100.00元减10.00元", "满3件打8.50 折", "减5.00元", None, None, None]


def test_activity_benefit_rule(spark):
    df = spark.createDataFrame(
        [("3101", Decimal("100"), Decimal("10")), ("3103", None, None)], "code string, ca decimal(16,2), ba decimal(16,2)"
    )
    got = df.select(
        benefit_rule(F.col("code"), F.col("ca"), F.lit(None), F.col("ba"), F.lit(Decimal("9.5")), ACTIVITY_BENEFIT_TEMPLATES)
    ).collect()
    assert [r[0] for r in got] == ["满100.00元减10.00元", "打9.50折"]


def test_masking_styles(spark):
    # Made-up personal data for the test.
    rows = [
        ("张三", "13812345678", "a.b@example.com"),
        (" 李四", "12345", "plain_1@example.com"),
        (None, "+86 13812345678", "Tag+x@mail.example.org"),
        ("", "16212345678", "no-at-sign"),
        ("王", "16312345678", "x@y"),
    ]
    df = spark.createDataFrame(rows, "name string, phone string, email string")
    strict = df.select(*mask_personal_data(F.col("name"), F.col("phone"), F.col("email"), "strict")).collect()
    partial = df.select(*mask_personal_data(F.col("name"), F.col("phone"), F.col("email"), "partial")).collect()
    assert [tuple(r) for r in strict] == [
        ("张*", "138*", None),
        (" *", None, "*@example.com"),
        (None, None, None),
        ("*", "162*", None),
        ("王*", None, None),
    ]
    assert [tuple(r) for r in partial] == [
        ("张*", "138****5678", "***@example.com"),
        (" *", None, "***@example.com"),
        (None, None, "***@mail.example.org"),
        ("*", "162****5678", None),
        ("王*", "163****5678", None),
    ]


def test_body_text_cases(spark):
    pages = [
        (1, "<html><body> <p>a &amp; b<!-- c --><br>d "),
        (2, "<html><head><title>x</title></head></html>"),
        (3, "<BODY class='x'>q&amp;amp;r &quot;s&quot; &middot; &copy;</BODY>tail"),
        (4, "<body><script>if (a < b) { x = '<p>'; }</script><div>t</div></body>"),
        (5, "<body>\n  <!-- unclosed comment <p>gone"),
    ]
    df = spark.createDataFrame(pages, "page_id bigint, html string")
    got = dict(df.select("page_id", body_text(F.col("html"))).collect())
    assert got[1] == "a & bd"
    assert got[2] is None
    assert got[3] == 'q&amp;r "s" · ©'
    assert got[4] == "if (a < b) { x = '<p>'; }t"
    assert got[5] == ""


def test_local_time_and_log_day(spark):
    # 2024-01-27 16:00:00 UTC is midnight of 2024-01-28 in GMT+8.
    ts = int(dt.datetime(2024, 1, 27, 16, 0, 0, tzinfo=dt.timezone.utc).timestamp() * 1000) + 123
    df = spark.createDataFrame([(ts, "20240115"), (ts, "2024-01-15")], "ts bigint, ds string")
    rows = df.select(local_time("ts").alias("t"), local_date("ts").alias("d"), log_day("ds").alias("ld")).collect()
    assert rows[0]["t"] == dt.datetime(2024, 1, 28, 0, 0, 0, 123000)
    assert rows[0]["d"] == dt.date(2024, 1, 28)
    assert rows[0]["ld"] == rows[1]["ld"] == dt.date(2024, 1, 15)


def test_script_content_stays_as_it_is(spark):
    page = "<body><script>if(x<!--y){}</script><p>rest<!-- gone <b> --> of page</p></body>"
    df = spark.createDataFrame([(page,)], "html string")
    assert df.select(body_text(F.col("html"))).first()[0] == "if(x<!--y){}rest of page"
