"""Questions across facts and order checks equal plain Python over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from shopmart import jobs
from tests.conftest import data_dir

D = dt.date(2024, 2, 25)
START = D - dt.timedelta(days=29)
FIRST = dt.date(2024, 1, 1)
ZERO = Decimal("0.00")


class Tables:
    def __init__(self, folder: str):
        self.folder, self.known = folder, {}

    def rows(self, name: str, upto: dt.date | None = D, copies: bool = False) -> list[dict]:
        """Rows of a table, those with equal ids once."""
        if name not in self.known:
            self.known[name] = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        rows = [r for r in self.known[name] if upto is None or r["ds"] <= upto]
        return rows if copies else list({r["id"]: r for r in rows}.values())

    def lines(self, upto: dt.date = D) -> list[dict]:
        heads = {r["id"]: r for r in self.rows("order_info", upto)}
        return [r | {"user_id": heads.get(r["order_id"], {}).get("user_id"), "day": r["create_time"].date()} for r in self.rows("order_detail", upto)]

    def views(self) -> list[dict]:
        """Page views, identical ones of a partition once, with their local time and partition day."""
        found = {}
        for r in self.rows("app_log", None, copies=True):
            day = dt.date.fromisoformat(r["ds"])
            if r["page"] and day <= D:
                found[repr(r)] = r["common"] | r["page"] | {"day": day, "time": dt.datetime(1970, 1, 1, 8) + dt.timedelta(milliseconds=r["ts"])}
        return list(found.values())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return Tables(f"{data_dir()}/{request.param}")


def found(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_promotion_attribution(spark, tables):
    clicks, latest, slots = collections.Counter(), collections.defaultdict(list), collections.defaultdict(lambda: (set(), [ZERO]))
    for v in tables.views():
        if START <= v["time"].date() <= D and v["from_pos_id"] is not None:
            clicks[v["from_pos_id"]] += 1
            if v["item_type"] == "sku_id" and v["uid"] is not None:
                latest[v["uid"], v["item"]].append((v["time"], v["from_pos_id"]))
    for line in tables.lines():
        before = [c for c in latest[str(line["user_id"]), str(line["sku_id"])] if c[0] <= line["create_time"]]
        if START <= line["day"] <= D and before:
            orders, amounts = slots[min(pos for time, pos in before if time == max(before)[0])]
            orders.add(line["order_id"])
            amounts.append(line["split_total_amount"])
    expected = [(pos, n, len(slots[pos][0]), sum(slots[pos][1])) for pos, n in clicks.items()]
    assert found(jobs.promotion_attribution(spark, tables.folder)) == sorted(expected, key=repr)
    assert any(row[2] for row in expected)


def test_order_stats_by_user_level(spark, tables):
    changes = collections.defaultdict(dict)
    for r in tables.rows("user_info", copies=True):
        # Any row will do where several tie; the job takes the one with the largest values.
        rank = [(r[c] is not None, r[c]) for c in ("operate_time", "ds", "name", "phone_num", "email")]
        own = changes[r["id"]].setdefault(max(r["ds"], FIRST), [])
        own.append((rank, r["user_level"]))
    groups = collections.defaultdict(lambda: (set(), set(), [ZERO]))
    for line in tables.lines():
        days = [day for day in changes.get(line["user_id"], {}) if day <= line["day"]]
        level = max(changes[line["user_id"]][max(days)])[1] if days else None
        for n in (1, 7, 30):
            if 0 <= (D - line["day"]).days < n:
                orders, users, amounts = groups[n, level]
                orders.add(line["order_id"])
                users.add(line["user_id"])
                amounts.append(line["split_total_amount"])
    expected = [(n, level, len(orders), len(users - {None}), sum(amounts)) for (n, level), (orders, users, amounts) in groups.items()]
    assert found(jobs.order_stats_by_user_level(spark, tables.folder)) == sorted(expected, key=repr)


def test_channel_uv_by_device_type(spark, tables):
    devices = collections.defaultdict(set)
    for v in tables.views():
        for n in (1, 7, 30):
            if (D - v["day"]).days < n:
                devices[n, v["ch"], v["os"]].add(v["mid"])
    expected = [(*key, len(mids - {None})) for key, mids in devices.items()]
    assert found(jobs.channel_uv_by_device_type(spark, tables.folder)) == sorted(expected, key=repr)


def test_order_documents(spark, tables):
    children = {name: collections.defaultdict(list) for name in ("order_detail", "payment_info", "order_status_log")}
    for name, orders in children.items():
        for r in sorted(tables.rows(name), key=lambda r: r["id"]):
            orders[r["order_id"]].append(r)
    docs = jobs.order_documents(spark, tables.folder)
    got = {r["order_id"]: r.asDict(recursive=True) for r in docs.collect()}
    heads = tables.rows("order_info")
    assert docs.count() == len(got) == len(heads)
    for head in heads:
        doc = got[head["id"]]
        assert all(doc[c] == head[c] for c in ("user_id", "province_id", "create_time", "total_amount"))
        for column, name in zip(("lines", "payments", "statuses"), children, strict=True):
            own = children[name].get(head["id"])
            assert doc[column] == (own and [{c: r[c] for c in doc[column][0]} for r in own])


def test_trade_reconciliation(spark, tables):
    parts = collections.defaultdict(lambda: ([], [], []))
    for r in tables.rows("order_info"):
        parts[r["id"]][0].append(r["total_amount"])
    for r in tables.rows("order_detail"):
        parts[r["order_id"]][1].append(r["split_total_amount"])
    for r in tables.rows("payment_info"):
        if r["callback_time"]:
            parts[r["order_id"]][2].append(r["total_amount"])
    expected = []
    for order, amounts in parts.items():
        head, line, paid = (sum(x) if x else None for x in amounts)
        flags = (head is None, line is None, None not in (head, line) and head != line, None not in (head, paid) and head != paid)
        if any(flags):
            expected.append((order, head, line, paid, *flags))
    assert found(jobs.trade_reconciliation(spark, tables.folder)) == sorted(expected, key=repr)


def test_late_order_corrections(spark, tables):
    def summary(lines):
        users = collections.defaultdict(lambda: [set(), 0, ZERO, ZERO, ZERO, ZERO])
        for r in lines:
            own = users[r["day"], r["user_id"]]
            own[0].add(r["order_id"])
            own[1] += r["sku_num"]
            own[2] += r["sku_num"] * r["order_price"]
            for i, c in enumerate(("split_activity_amount", "split_coupon_amount", "split_total_amount")):
                own[3 + i] += r[c] or ZERO
        return {key: (len(x[0]), *x[1:]) for key, x in users.items()}

    known = summary(tables.lines())
    published = {}
    for n in range((D - FIRST).days + 1):
        day = FIRST + dt.timedelta(days=n)
        published |= summary(r for r in tables.lines(day) if r["day"] == day)
    none = (0, 0, ZERO, ZERO, ZERO, ZERO)
    changes = {
        key: tuple(a - b for a, b in zip(known.get(key, none), published.get(key, none), strict=True))
        for key in known.keys() | published.keys()
        if key[0] >= FIRST
    }
    expected = [(*key, *change) for key, change in changes.items() if any(change)]
    assert found(jobs.late_order_corrections(spark, tables.folder)) == sorted(expected, key=repr)
    assert expected
