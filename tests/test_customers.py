"""Customer profiles, demand forecast, load audit and erasure equal plain Python over the same tables."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from shopmart import jobs
from shopmart.plans import erasure
from shopmart.sources import files
from tests.conftest import data_dir
from tests.test_insights import D, FIRST, START, ZERO, Tables, found


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return Tables(f"{data_dir()}/{request.param}")


def test_customer_profiles(spark, tables):
    versions = {}
    for r in tables.rows("user_info", copies=True):
        # Any row will do where several tie; the job takes the one with the largest values.
        rank = [(r[c] is not None, r[c]) for c in ("operate_time", "ds", "name", "phone_num", "email", "user_level", "birthday", "gender")]
        versions.setdefault(r["id"], []).append((max(r["ds"], FIRST), rank, r))
    logins = {r["user_id"]: r for r in jobs.dws_user_user_login_td_init(spark, tables.folder).collect()}
    brands = {r["id"]: r["tm_id"] for r in tables.rows("sku_info", None)}
    lines, units = collections.defaultdict(list), collections.defaultdict(collections.Counter)
    for line in tables.lines():
        lines[line["user_id"]].append(line)
        if START <= line["day"] <= D and line["sku_id"] in brands:
            units[line["user_id"]][brands[line["sku_id"]]] += line["sku_num"]
    coupons = collections.Counter(r["user_id"] for r in tables.rows("coupon_use") if r["used_time"])
    spent = {
        user: (max(x["day"] for x in own), len({x["order_id"] for x in own}), sum((x["split_total_amount"] for x in own), ZERO))
        for user, own in lines.items()
        if user in versions
    }
    expected = []
    for user, own in versions.items():
        latest = max(own, key=lambda x: x[:2])[2]
        scores = [None] * 3
        if user in spent:
            smaller = [sum(x[i] < spent[user][i] for x in spent.values()) for i in range(3)]
            scores = [1 + 5 * s // len(spent) for s in smaller]
        favourite = min(units[user], key=lambda tm: (-units[user][tm], tm), default=None)
        login = logins[user]
        expected.append(
            (user, latest["user_level"], latest["gender"], login["login_date_last"], login["login_count_td"])
            + spent.get(user, (None, 0, ZERO))
            + (favourite, coupons[user], *scores)
        )
    assert found(jobs.customer_profiles(spark, tables.folder)) == sorted(expected, key=repr)


def test_forecast_is_as_good_as_a_plain_mean(spark, tables):
    day = dt.date(2024, 2, 22)
    actual, plain = collections.Counter(), collections.Counter()
    for r in tables.rows("order_detail", None):
        age = (day - r["create_time"].date()).days
        if -7 <= age <= -1:
            actual[r["sku_id"]] += r["sku_num"]
        if 0 <= age < 28 and r["ds"] <= day:
            plain[r["sku_id"]] += r["sku_num"] / 4
    forecast = dict(found(jobs.sku_demand_forecast(spark, tables.folder)))
    assert forecast.keys() == {r["id"] for r in tables.rows("sku_info", None)}
    assert all(0 <= units < float("inf") for units in forecast.values())
    own, simple = (sum(abs(x[sku] - actual[sku]) for sku in forecast) for x in (forecast, plain))
    assert own <= 1.1 * simple


OWN_TIMES = {
    "user_info": ("operate_time", "create_time"),
    "order_info": ("create_time",),
    "order_detail": ("create_time",),
    "payment_info": ("callback_time", "create_time"),
    "order_status_log": ("operate_time",),
    "coupon_use": ("used_time", "using_time", "get_time"),
    "favor_info": ("create_time",),
    "app_log": ("time",),
}


def test_raw_data_audit(spark, tables):
    loaded = {}
    for r in tables.rows("order_info", None, copies=True):
        loaded[r["id"]] = min(r["ds"], loaded.get(r["id"], r["ds"]))
    expected = []
    for name, times in OWN_TIMES.items():
        days = collections.defaultdict(list)
        tables.rows(name, None, copies=True)
        for r in tables.known[name]:
            ds = dt.date.fromisoformat(r["ds"]) if name == "app_log" else r["ds"]
            days[ds].append(r | {"ds": ds})
        for ds, rows in days.items():
            distinct = {repr(r): r for r in rows}.values()
            late = orphans = 0
            for r in distinct:
                if name == "app_log":
                    r["time"] = dt.datetime(1970, 1, 1, 8) + dt.timedelta(milliseconds=r["ts"])
                late += next(r[t] for t in times if r[t]).date() < ds
                orphans += r.get("order_id") is not None and loaded.get(r["order_id"], dt.date.max) > ds
            has_order = "order_id" in rows[0]
            expected.append((name, ds, len(rows), len(rows) - len(distinct), late, orphans if has_order else None))
    assert found(jobs.raw_data_audit(spark, tables.folder)) == sorted(expected, key=repr)


def erased(name: str, row: dict, ids: set[int], sessions: set[str]) -> dict:
    if name == "user_info" and row["id"] in ids:
        return row | dict.fromkeys(("name", "phone_num", "email", "birthday", "gender"))
    if name == "order_info" and row["user_id"] in ids:
        return row | {"order_comment": None}
    if name == "app_log" and (row["common"]["sid"] in sessions or row["common"]["uid"] in map(str, ids)):
        return row | {"common": row["common"] | {"uid": None, "mid": None}}
    return row


def test_erase_user_data(spark, tables, tmp_path, monkeypatch):
    ids, names = {2, 3, 5}, ("user_info", "order_info", "app_log")
    for name in names:
        files.write_parquet(spark.read.parquet(f"{tables.folder}/{name}.parquet"), f"{tmp_path}/{name}", ["ds"])
        tables.rows(name, None, copies=True)
    sessions = {r["common"]["sid"] for r in tables.known["app_log"] if r["common"]["uid"] in map(str, ids)} - {None}
    after = {name: [erased(name, r, ids, sessions) for r in tables.known[name]] for name in names}
    changed = collections.Counter()
    for name in names:
        for old, new in zip(tables.known[name], after[name], strict=True):
            if old != new:
                changed[name, dt.date.fromisoformat(str(old["ds"]))] += 1
    expected = sorted(((*key, n) for key, n in changed.items()), key=repr)
    kept = {p: p.stat().st_mtime_ns for name in names for p in (tmp_path / name).glob("ds=*/*.parquet")}

    # The first call stops when one table is in place and the others are not.
    def stop(rows, path):
        if path.endswith("order_info"):
            raise RuntimeError("stopped")
        replace(rows, path)

    replace = files.overwrite_dynamic
    with monkeypatch.context() as patch:
        patch.setattr(files, "overwrite_dynamic", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            erasure.erase_user_data(spark, str(tmp_path), ids)
    assert found(erasure.erase_user_data(spark, str(tmp_path), ids)) == expected
    assert found(erasure.erase_user_data(spark, str(tmp_path), ids)) == []

    for name in names:
        rows = erasure._stored(spark, str(tmp_path), name).toArrow().to_pylist()
        assert collections.Counter(repr(r | {"ds": str(r["ds"])}) for r in rows) == collections.Counter(repr(r | {"ds": str(r["ds"])}) for r in after[name])
    for path, time in kept.items():
        day = dt.date.fromisoformat(path.parent.name[3:])
        assert ((path.parent.parent.name, day) in changed) != (path.exists() and path.stat().st_mtime_ns == time)
    assert expected
