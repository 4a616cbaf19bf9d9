"""Builds a tiny raw-table folder for end-to-end job tests.

Schemas come from the smallest test tables; rows are given as dicts and every other column is
NULL. All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from shopmart.sources.raw import ALL_TABLES

D = dt.date(2024, 2, 25)


def day(offset: int) -> dt.date:
    return D + dt.timedelta(days=offset)


def at(offset: int, hh: int = 10, mm: int = 0, ss: int = 0) -> dt.datetime:
    d = day(offset)
    return dt.datetime(d.year, d.month, d.day, hh, mm, ss)


def epoch_ms(local: dt.datetime) -> int:
    """Epoch milliseconds of a GMT+8 wall-clock time."""
    utc = local - dt.timedelta(hours=8)
    return int(utc.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def log_record(sid: str, mid: str, uid: str | None, page_id: str | None, local: dt.datetime,
               during: int | None = 1000, ch: str = "web", ds: str | None = None) -> dict:
    return {
        "common": {"ar": "1", "ba": "B", "ch": ch, "is_new": "0", "md": "M", "mid": mid, "os": "OS",
                   "sid": sid, "uid": uid, "vc": "v1"},
        "page": None if page_id is None else {"during_time": during, "item": None, "item_type": None,
                                              "last_page_id": None, "page_id": page_id, "from_pos_id": None,
                                              "from_pos_seq": None, "refer_id": None},
        "start": None,
        "err": None,
        "ts": epoch_ms(local),
        "ds": ds or local.date().isoformat(),
    }


def build(spark, schema_dir: str, target: str, tables: dict[str, list[dict]]) -> str:
    """Writes every raw table to ``target`` (empty unless rows are given) and returns it."""
    os.makedirs(target, exist_ok=True)
    for name in ALL_TABLES:
        schema = spark.read.parquet(f"{schema_dir}/{name}.parquet").schema
        rows = tables.get(name, [])
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(f"{target}/{name}.parquet")
    return target
