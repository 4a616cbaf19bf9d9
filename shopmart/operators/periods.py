"""Trailing-window generators: copy rows into the windows that contain them, or unpivot
per-window measure columns into one row per window."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmart.constants import REPORT_WINDOWS
from shopmart.functions.dates import date_lit


def explode_periods(
    df: DataFrame,
    date_col: str,
    day: dt.date | Column,
    periods: Sequence[int] = REPORT_WINDOWS,
    name: str = "recent_days",
) -> DataFrame:
    """Copies each row into every trailing window ending on ``day`` that contains its date.

    Rows outside the widest window are dropped first, so the filter still reaches the scan; the
    generator itself would block pruning.
    """
    end = date_lit(day) if isinstance(day, dt.date) else day
    age = F.datediff(end, F.col(date_col))
    windows = F.array(*[F.lit(int(n)) for n in periods])
    return (
        df.where((age >= 0) & (age < max(periods)))
        .withColumn(name, F.explode(F.filter(windows, lambda n: age < n)))
    )


def explode_to_days(
    df: DataFrame, date_col: str, start: dt.date, end: dt.date, span: int, name: str = "ds"
) -> DataFrame:
    """Copies each row to every day ``t`` in ``[start, end]`` whose ``span``-day window ending on
    ``t`` contains the row's date; the building block of trailing windows for many days at once."""
    first = F.greatest(F.col(date_col), date_lit(start))
    last = F.least(F.date_add(F.col(date_col), span - 1), date_lit(end))
    lo = start - dt.timedelta(days=span - 1)
    return (
        df.where((F.col(date_col) >= date_lit(lo)) & (F.col(date_col) <= date_lit(end)))
        .withColumn(name, F.explode(F.sequence(first, last)))
    )


def trailing_totals(
    df: DataFrame,
    date_col: str,
    keys: Sequence[str],
    measures: Mapping[str, str],
    start: dt.date,
    end: dt.date,
    periods: Sequence[int] = (7, 30),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Per key, for each day ``ds`` in ``[start, end]``: each measure's totals over the windows ending on it.

    ``measures`` maps a column to a name template with ``{n}`` for the window. Days whose widest window has no row are
    left out. The columns in ``keep`` depend on the keys.

    A row enters all windows on its day and leaves each after its length, so running sums over these few changes give
    the totals between them. Only those are shuffled and sorted; they are copied to their days last.
    """
    day, leaves = F.col("__day"), F.col("__leaves")
    lo = start - dt.timedelta(days=max(periods) - 1)
    rows = df.where(F.col(date_col).between(date_lit(lo), date_lit(end)))
    rows = rows.select(F.col(date_col).alias("__day"), *keys, *keep, *measures).repartition(*keys)
    changes = rows.withColumn("__leaves", F.explode(F.array(*[F.lit(int(n)) for n in (0, *periods)])))
    changes = changes.withColumn("__day", F.date_add("__day", leaves)).where(day <= date_lit(end))

    in_order = Window.partitionBy(*keys).orderBy("__day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)

    def total(value: Column, n: int) -> Column:
        change = F.when(leaves == 0, value).when(leaves == n, -value)
        return F.coalesce(F.sum(change).over(so_far), F.lit(0))

    totals = [total(F.col(c), n).alias(name.format(n=n)) for n in periods for c, name in measures.items()]
    until = F.coalesce(F.date_sub(F.lead("__day").over(in_order), 1), date_lit(end))
    spans = changes.select(day, *keys, *keep, *totals, total(F.lit(1), max(periods)).alias("__rows"), until.alias("__until"))
    first = F.greatest(day, date_lit(start))
    spans = spans.where((F.col("__rows") > 0) & (first <= F.col("__until")))
    return spans.withColumn("ds", F.explode(F.sequence(first, F.col("__until")))).drop("__day", "__until", "__rows")


def unpivot_periods(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    periods: Sequence[int] = (7, 30),
    name: str = "recent_days",
) -> DataFrame:
    """Turns per-window columns into one row per window.

    ``measures`` maps an output name to a column template with ``{n}`` for the window, e.g.
    ``{"order_count": "order_count_{n}d"}``.
    """
    rows = [
        F.struct(F.lit(int(n)).alias(name), *[F.col(t.format(n=n)).alias(m) for m, t in measures.items()])
        for n in periods
    ]
    return df.select(*keys, F.inline(F.array(*rows)))
