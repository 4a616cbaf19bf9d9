"""Skew-safe step transitions equal the plain window version, including a hot session over
many minutes, ties in time and NULLs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from shopmart.operators.sequences import step_transitions
from shopmart.plans.reports import ads_page_path_by_window
from tests.compare import assert_same_rows, spark_rows

D = dt.date(2024, 2, 25)


def views(spark, seed: int):
    rng = random.Random(seed)
    rows = []
    pages = ["home", "good_detail", "cart", "trade", None]
    base = dt.datetime(2024, 2, 25, 8, 0, 0)
    for s in range(40):
        for _ in range(rng.randint(1, 6)):
            rows.append((D, f"s{s:03d}", base + dt.timedelta(seconds=rng.randint(0, 50)), rng.choice(pages)))
    # One hot session with many rows and many ties in time.
    for i in range(3000):
        rows.append((D, "s_hot", base + dt.timedelta(seconds=i // 3), rng.choice(pages[:4])))
    rows.append((D - dt.timedelta(days=1), "s_hot", base, "home"))
    return spark.createDataFrame(rows, "ds date, session_id string, view_time timestamp_ntz, page_id string")


def test_transitions_match_window(spark):
    df = views(spark, 7)
    df = df.unionByName(df.limit(3).withColumn("session_id", F.lit(None).cast("string")))
    df = df.unionByName(df.limit(2).withColumn("view_time", F.lit(None).cast("timestamp_ntz")))
    df = spark.createDataFrame(df.collect(), df.schema)
    expected = ads_page_path_by_window(df).select("ds", "source", "target", "path_count")
    got = step_transitions(df, ["ds", "session_id"], ["view_time", "page_id"], "page_id", keep=["ds"])
    assert_same_rows(spark_rows(got.select("ds", "source", "target", "path_count"))[1], spark_rows(expected)[1])


def test_every_step_counts_once(spark):
    df = views(spark, 3)
    found = step_transitions(df, ["ds", "session_id"], ["view_time", "page_id"], "page_id")
    assert found.columns == ["ds", "session_id", "source", "target", "path_count"]
    assert found.agg(F.sum("path_count")).first()[0] == df.count()
