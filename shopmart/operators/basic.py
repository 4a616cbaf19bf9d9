"""Row-level operators: de-duplication, latest or earliest row per key, and typed sums.

The per-key pickers aggregate ``max``/``min`` over a struct instead of numbering rows in a window.
That keeps them partial aggregations (combined map-side before the shuffle), so a hot key such as a
wholesale account never lands whole in one task, and ties resolve deterministically by the
remaining columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.constants import MONEY_SUM


def distinct_records(
    df: DataFrame, keep: Sequence[str], fingerprint: Sequence[str] = (), ranges: Sequence[str] = ()
) -> DataFrame:
    """Distinct rows of ``df[keep]``, telling apart rows that differ only in ``fingerprint`` columns.

    Identical source records count once. Columns needed downstream are kept; the others (long
    stack traces, for instance) only enter through a 64-bit hash, so the shuffle stays narrow. The hash is of their JSON form with NULLs written
    out, since a plain hash skips NULLs and would take a NULL struct for a struct of NULLs.

    With ``ranges``, tasks get ranges of these columns (some of ``keep``), so the result can be written by them without
    another shuffle.
    """
    fp = "__fingerprint"
    hashes = [F.xxhash64(F.to_json(F.struct(*fingerprint), {"ignoreNullFields": "false"})).alias(fp)] if fingerprint else []
    rows = df.select(*keep, *hashes)
    if ranges:
        rows = rows.repartitionByRange(*ranges)
    return rows.distinct().drop(fp)


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], agg) -> DataFrame:
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Columns that are ordered by are taken from there, not shuffled twice.
    places = {c: f"__o{i}" for i, c in enumerate(order) if isinstance(c, str)}
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[c.alias(f"__o{i}") for i, c in enumerate(order_cols)], *[c for c in others if c not in places])
    picked = df.groupBy(*keys).agg(agg(packed).alias("__p"))
    return picked.select(*keys, *[F.col("__p")[places.get(c, c)].alias(c) for c in others])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The row with the largest ``order`` per key; NULL order values count as oldest."""
    return _pick(df, keys, order, F.max)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The row with the smallest ``order`` per key (order values must not be NULL)."""
    return _pick(df, keys, order, F.min)


def money_sum(col: Column | str) -> Column:
    """Sum of a money column as ``decimal(38,2)``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(MONEY_SUM)


def id_ranges(df: DataFrame, column: str, most: int = 32) -> list[tuple[int, int]]:
    """At most ``most`` ranges that hold all values of a whole-number column, to push down to a scan."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None:
        return []
    width = (high - low) // most + 1
    part = F.floor((F.col(column) - low) / width)
    return sorted((row[1], row[2]) for row in df.groupBy(part).agg(F.min(column), F.max(column)).collect())
