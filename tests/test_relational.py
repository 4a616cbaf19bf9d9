"""Named relational operators on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopmart.operators import relational as R

D = dt.date(2024, 2, 25)


def test_dictionary_decode_keeps_unknown_codes(spark):
    df = spark.createDataFrame([("3101",), ("3999",)], "t string")
    dic = spark.createDataFrame([("3101", "spend", "31"), ("3101", "other parent", "32")], "dic_code string, dic_name string, parent_code string")
    got = dict(R.join_dictionary(df, dic, "t", "31", "name").collect())
    assert got == {"3101": "spend", "3999": None}


def test_snapshots_and_scalar_metrics(spark):
    state = spark.createDataFrame(
        [(1, D - dt.timedelta(days=1), "a"), (1, D, "b"), (2, D, "c")], "k int, ds date, v string"
    )
    both = {(r["k"], r["ds"]): r["v_previous"] for r in R.join_snapshots(state, ["k"], "ds", ["v"]).collect()}
    assert both[(1, D)] == "a" and both[(2, D)] is None
    days = spark.createDataFrame([(D,), (D - dt.timedelta(days=1),)], "ds date")
    m1 = spark.createDataFrame([(D, 5)], "ds date, x int")
    m2 = spark.createDataFrame([(D, 6), (D - dt.timedelta(days=1), 1)], "ds date, y int")
    rows = {r["ds"]: (r["x"], r["y"]) for r in R.join_scalar_metrics(days, [m1, m2]).collect()}
    assert rows == {D: (5, 6), D - dt.timedelta(days=1): (None, 1)}


def test_aggregations(spark):
    df = spark.createDataFrame(
        [("b", 1, 1), ("b", 1, 1), ("b", 2, 1), ("c", 3, 0)], "g string, u int, n int"
    )
    agg = df.groupBy("g").agg(
        R.agg_conditional(F.col("n") > 0, F.col("n")).alias("s"),
        R.agg_conditional(F.col("n") > 0).alias("c"),
        R.agg_conditional_distinct(F.col("n") > 0, F.col("u")).alias("d"),
    )
    assert {r["g"]: (r["s"], r["c"], r["d"]) for r in agg.collect()} == {"b": (3, 3, 2), "c": (0, 0, 0)}
    two = {r["g"]: (r["__base"], r["__over"]) for r in R.agg_two_level(df, ["g"], "u", "n", 2).collect()}
    assert two == {"b": (2, 1), "c": (0, 0)}
    child = spark.createDataFrame([(1, 2, "x"), (1, 2, "x"), (1, 1, "y")], "k int, a int, b string")
    sets = R.agg_collect_structs(child, ["k"], ["a", "b"], "attrs").first()["attrs"]
    assert [tuple(s) for s in sets] == [(1, "y"), (2, "x")]


def test_limit_and_windows(spark):
    nums = spark.range(100).select(F.col("id"))
    assert [r["id"] for r in R.limit_rows(nums, 3, [F.col("id").desc()]).collect()] == [99, 98, 97]
    df = spark.createDataFrame([("s", 1, "a"), ("s", 2, "b"), ("s", 2, "c")], "k string, t int, p string")
    out = df.select(
        "p", R.window_row_number(["k"], ["t", "p"]).alias("n"), 
        R.window_lead("p", 1, ["k"], ["t", "p"], "end").alias("nx"),
    ).orderBy("n").collect()
    assert [(r["n"], r["nx"]) for r in out] == [(1, "b"), (2, "c"), (3, "end")]
