"""The traffic board and the list of unpaid orders equal plain Python over all rows, in one run and with stops,
late files and repeated lines."""

from __future__ import annotations

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from shopmart.sources.raw import RawTables
from shopmart.streaming import unpaid_orders
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return f"{data_dir()}/{request.param}"


def unpaid_rows(folder):
    paid = collections.defaultdict(list)
    for r in pq.read_table(f"{folder}/payment_info.parquet").to_pylist():
        if r["callback_time"]:
            paid[r["order_id"]].append(r["callback_time"])
    found = set()
    for r in pq.read_table(f"{folder}/order_info.parquet").to_pylist():
        first = min(paid[r["id"]], default=None)
        if first is None or first > r["expire_time"]:
            found.add((r["id"], r["user_id"], r["total_amount"], r["expire_time"], first))
    return found


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_unpaid_orders_are_withdrawn_when_payments_land_late(spark, folder, tmp_path):
    tables, listed, marks = (str(tmp_path / x) for x in ("tables", "listed", "marks"))
    raw = RawTables(spark, folder)
    raw.read("order_info").repartition(2).write.parquet(f"{tables}/order_info.parquet")
    payments = raw.read("payment_info").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(2)))

    def run():
        copies = RawTables(spark, tables)
        streams = (copies.stream(name, max_files_per_trigger=1) for name in ("order_info", "payment_info"))
        unpaid_orders.keep_unpaid_orders(*streams, listed, marks).awaitTermination()
        return rows(unpaid_orders.read_unpaid_orders(spark, listed))

    payments.where("part = 0").drop("part").write.parquet(f"{tables}/payment_info.parquet")
    early = run()
    payments.drop("part").write.mode("append").parquet(f"{tables}/payment_info.parquet")
    assert run() == run() == unpaid_rows(folder)
    assert {r[0] for r in early} > {r[0] for r in unpaid_rows(folder)}
    expired = unpaid_orders.read_unpaid_orders(spark, listed, now=dt.datetime(2024, 1, 20))
    assert rows(expired) == {r for r in unpaid_rows(folder) if r[3] <= dt.datetime(2024, 1, 20)}
