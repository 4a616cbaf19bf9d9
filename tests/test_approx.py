"""The approximate visitor report against exact distinct counts on the same records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopmart import jobs
from shopmart.sources.raw import RawTables

D = dt.date(2024, 2, 25)


def test_channel_uv_within_five_percent(spark, sf001):
    approx = {(r["recent_days"], r["channel"]): r["uv_estimate"] for r in jobs.channel_uv_approx(spark, sf001).collect()}
    log = RawTables(spark, sf001).app_log(days=[D - dt.timedelta(days=i) for i in range(30)])
    rows = log.where(F.col("page").isNotNull()).select(
        F.datediff(F.lit(D), F.to_date(F.regexp_replace("ds", "-", ""), "yyyyMMdd")).alias("age"),
        F.col("common.ch").alias("channel"),
        F.col("common.mid").alias("mid"),
    )
    exact = {}
    for n in (1, 7, 30):
        for r in rows.where(F.col("age") < n).groupBy("channel").agg(F.count_distinct("mid").alias("uv")).collect():
            exact[(n, r["channel"])] = r["uv"]
    assert set(approx) == set(exact)
    for key, uv in exact.items():
        assert abs(approx[key] - uv) <= 0.05 * uv, (key, approx[key], uv)
