"""Helpers to compare a Spark result with rows from DuckDB or Python as multisets."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb


def _norm(value):
    if isinstance(value, float):
        return ("f", f"{value:.6f}")
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, (Decimal, int)):
        return ("n", Decimal(value))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if isinstance(value, dict):
        return ("s", tuple((k, _norm(v)) for k, v in value.items()))
    return ("x", value)


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(sql: str, table_dir: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    def conv(v):
        if hasattr(v, "asDict"):
            return {k: conv(x) for k, x in v.asDict().items()}
        if isinstance(v, list):
            return [conv(x) for x in v]
        return v

    return df.columns, [tuple(conv(v) for v in row) for row in df.collect()]


def assert_same_rows(left, right, limit: int = 5) -> None:
    a, b = normalise(left), normalise(right)
    if a != b:
        only_a = list((a - b).elements())[:limit]
        only_b = list((b - a).elements())[:limit]
        raise AssertionError(
            f"rows differ: {sum((a - b).values())} only in first, {sum((b - a).values())} only in second\n"
            f"first only: {only_a}\nsecond only: {only_b}"
        )
