"""Shared operators on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

from shopmart.constants import OPEN_DATE
from shopmart.operators.basic import distinct_records, earliest_per_key, latest_per_key
from shopmart.operators.merges import running_totals_merge, type2_merge
from shopmart.operators.periods import explode_periods, explode_to_days, unpivot_periods
from shopmart.operators.ranking import top_k_per_group

D = dt.date(2024, 2, 25)


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("c", i, n) for i, n in enumerate([9, 7, 5, 5, 1])] + [(None, 9, 1)], "g string, sku int, n int")
    got = sorted((r["g"] or "", r["n"], r["rk"]) for r in top_k_per_group(df, ["g"], "n", 3).collect())
    assert got == [("", 1, 1), ("c", 5, 3), ("c", 5, 3), ("c", 7, 2), ("c", 9, 1)]


def test_latest_and_earliest_per_key(spark):
    df = spark.createDataFrame(
        [(1, None, 1, "a"), (1, dt.datetime(2024, 1, 2), 1, "b"), (1, dt.datetime(2024, 1, 2), 2, "c"), (2, None, 5, "d")],
        "id int, t timestamp_ntz, ds int, v string",
    )
    latest = {r["id"]: r["v"] for r in latest_per_key(df, ["id"], ["t", "ds"]).collect()}
    assert latest == {1: "c", 2: "d"}
    early = {r["id"]: r["v"] for r in earliest_per_key(df.where("t is not null"), ["id"], ["t", "ds"]).collect()}
    assert early == {1: "b"}


def test_distinct_records_uses_fingerprint(spark):
    df = spark.createDataFrame([(1, "x", "e1"), (1, "x", "e1"), (1, "x", "e2")], "k int, v string, extra string")
    assert distinct_records(df, ["k", "v"], ["extra"]).count() == 2
    assert distinct_records(df, ["k", "v"]).count() == 1


def test_explode_periods(spark):
    days = [D - dt.timedelta(days=i) for i in (-1, 0, 6, 7, 29, 30)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = sorted((r["d"], r["recent_days"]) for r in explode_periods(df, "d", D).collect())
    counts = {n: sum(1 for _, k in got if k == n) for n in (1, 7, 30)}
    assert counts == {1: 1, 7: 2, 30: 4}


def test_explode_to_days_and_unpivot(spark):
    df = spark.createDataFrame([(D - dt.timedelta(days=2), 5)], "d date, x int")
    spread = explode_to_days(df, "d", D - dt.timedelta(days=3), D, 2)
    assert sorted(r["ds"] for r in spread.collect()) == [D - dt.timedelta(days=2), D - dt.timedelta(days=1)]
    wide = spark.createDataFrame([(1, 2, 3)], "k int, a_7d int, a_30d int")
    rows = sorted(tuple(r) for r in unpivot_periods(wide, ["k"], {"a": "a_{n}d"}).collect())
    assert rows == [(1, 7, 2), (1, 30, 3)]


def test_type2_merge(spark):
    d5 = D - dt.timedelta(days=5)
    open_rows = spark.createDataFrame(
        [(1, "old1", d5, OPEN_DATE, OPEN_DATE), (2, "old2", d5, OPEN_DATE, OPEN_DATE)],
        "id int, v string, start_date date, end_date date, ds date",
    )
    changes = spark.createDataFrame([(1, "new1"), (3, "new3")], "id int, v string")
    got = sorted(tuple(r) for r in type2_merge(open_rows, changes, ["id"], D).select("id", "v", "start_date", "end_date", "ds").collect())
    prev = D - dt.timedelta(days=1)
    assert got == [
        (1, "new1", D, OPEN_DATE, OPEN_DATE),
        (1, "old1", d5, prev, prev),
        (2, "old2", d5, OPEN_DATE, OPEN_DATE),
        (3, "new3", D, OPEN_DATE, OPEN_DATE),
    ]


def test_running_totals_merge_null_key(spark):
    prev = D - dt.timedelta(days=3)
    state = spark.createDataFrame([(1, prev, prev, 2), (None, prev, prev, 5)], "u int, f date, l date, n long")
    delta = spark.createDataFrame([(None, 1), (7, 4)], "u int, dn long")
    got = sorted(
        (r["u"] or 0, r["f"], r["l"], r["n"])
        for r in running_totals_merge(state, delta, ["u"], {"n": "dn"}, "f", "l", D).collect()
    )
    assert got == [(0, prev, D, 6), (1, prev, prev, 2), (7, D, D, 4)]


def test_a_null_record_differs_from_a_record_of_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, (None, None)), (1, (None, "x")), (1, ("x", None)), (1, ("x", None))], "k int, e struct<a: string, b: string>")
    assert distinct_records(df, ["k"], ["e"]).count() == 4
