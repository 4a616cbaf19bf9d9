"""Incremental merges of stored state with a day's delta.

Each merge is one full outer join on the key followed by column-wise rules, so it costs a single
shuffle of state and delta, however many cases it distinguishes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.constants import OPEN_DATE
from shopmart.functions.dates import date_lit


def type2_merge(
    open_rows: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    day: dt.date,
    start_col: str = "start_date",
    end_col: str = "end_date",
    part_col: str = "ds",
) -> DataFrame:
    """Type-2 (slowly changing) history merge.

    ``open_rows`` are the current versions (``end_col`` = ``OPEN_DATE``); ``changes`` holds at most
    one new version per key, without the validity columns. Output: unchanged keys keep their row;
    a changed key gets its new version valid from ``day`` to ``OPEN_DATE``, and its old version is
    closed on ``day - 1`` (``end_col`` and ``part_col`` both). New keys get only the new version.
    """
    value_cols = [c for c in changes.columns if c not in keys]
    prev = day - dt.timedelta(days=1)
    s = open_rows.select(*keys, F.struct(*value_cols, start_col).alias("__s"))
    c = changes.select(*keys, F.struct(*value_cols).alias("__c"))
    j = s.join(c, list(keys), "full")

    def version(src: str, start: Column, end: dt.date) -> Column:
        return F.struct(
            *[F.col(f"{src}.{v}").alias(v) for v in value_cols],
            start.alias(start_col),
            date_lit(end).alias(end_col),
        )

    kept = version("__s", F.col(f"__s.{start_col}"), OPEN_DATE)
    closed = version("__s", F.col(f"__s.{start_col}"), prev)
    fresh = version("__c", date_lit(day), OPEN_DATE)
    has_s, has_c = F.col("__s").isNotNull(), F.col("__c").isNotNull()
    versions = F.array(
        F.when(has_s & ~has_c, kept),
        F.when(has_c, fresh),
        F.when(has_s & has_c, closed),
    )
    return (
        j.select(*keys, F.explode(F.filter(versions, lambda v: v.isNotNull())).alias("__v"))
        .select(*keys, "__v.*")
        .withColumn(part_col, F.col(end_col))
    )


def running_totals_merge(
    state: DataFrame,
    delta: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, str],
    first_col: str,
    last_col: str,
    day: dt.date,
    sum_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Lifetime totals: yesterday's ``state`` plus today's ``delta``.

    ``sums`` maps a state column to the delta column added to it (a missing side counts 0).
    ``first_col`` stays from the state or becomes ``day`` for a new key; ``last_col`` becomes
    ``day`` for every key in the delta and otherwise stays.
    """
    sum_types = sum_types or {}
    s = state.select(*keys, F.struct(first_col, last_col, *sums.keys()).alias("__s"))
    d = delta.select(*[F.col(k).alias(f"__k_{k}") for k in keys], F.struct(*sums.values()).alias("__d"))
    # NULL keys (e.g. orders without a known user) are a group of their own, so match null-safely.
    cond = None
    for k in keys:
        eq = s[k].eqNullSafe(d[f"__k_{k}"])
        cond = eq if cond is None else cond & eq
    j = s.join(d, cond, "full")
    has_d = F.col("__d").isNotNull()
    out = [
        F.when(F.col("__s").isNotNull(), F.col(k)).otherwise(F.col(f"__k_{k}")).alias(k) for k in keys
    ]
    out.append(F.coalesce(F.col(f"__s.{first_col}"), date_lit(day)).alias(first_col))
    out.append(F.when(has_d, date_lit(day)).otherwise(F.col(f"__s.{last_col}")).alias(last_col))
    for total, add in sums.items():
        value = F.coalesce(F.col(f"__s.{total}"), F.lit(0)) + F.coalesce(F.col(f"__d.{add}"), F.lit(0))
        if total in sum_types:
            value = value.cast(sum_types[total])
        out.append(value.alias(total))
    return j.select(*out)
