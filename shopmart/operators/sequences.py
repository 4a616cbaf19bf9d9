"""Step numbering within very large ordered groups, without putting a group in one task.

A window over a group holds the whole group in one task. Here a group is cut into ten-minute slots: rows
are numbered within their slot, and a window over one row per group and slot gives what comes before
and after it. Most groups are short enough for one slot, so few slots are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def step_transitions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    end_marker: str = "null",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Counts of (``source``, ``target``) transitions of ordered steps within each group.

    Rows are numbered 1, 2, ... by ``order``, whose first column is a time, within ``keys``; each row
    gives ``source = 'step-<n>:<value>'`` and ``target = 'step-<n+1>:<next value>'``, or ``end_marker``
    for the group's last row. Rows equal in keys, order and value are interchangeable, so ties
    need no further order. Returns ``keep..., source, target, path_count`` where ``keep`` (by
    default all of ``keys``) are the group columns kept in the result.
    """
    keep = list(keys if keep is None else keep)
    time = F.col(order[0])
    ten_minutes = F.hour(time) * 6 + F.floor(F.minute(time) / 10).cast("int")
    slot = F.struct(F.struct(*keys).alias("group"), F.to_date(time).alias("day"), ten_minutes.alias("part"))
    rows = df.select(slot.alias("slot"), F.struct(*dict.fromkeys([*order, value])).alias("step"))

    inside = Window.partitionBy("slot").orderBy("step")
    rows = rows.select(
        "slot",
        "step",
        F.row_number().over(inside).alias("n"),
        F.lead("step").over(inside).alias("next"),
        F.first("step").over(inside).alias("first"),
    )
    along = Window.partitionBy("slot.group").orderBy("slot")
    slots = rows.where(F.col("next").isNull()).select(
        "slot",
        F.coalesce(F.sum("n").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("first").over(along).alias("following"),
    )
    rows = rows.join(slots, "slot").select(
        *[F.col(f"slot.group.{k}").alias(k) for k in keep],
        F.col(f"step.{value}").alias("value"),
        (F.col("before") + F.col("n")).alias("n"),
        F.coalesce("next", "following").alias("next"),
    )

    def step(number: Column, name: str) -> Column:
        return F.concat(F.lit("step-"), number.cast("string"), F.lit(":"), F.col(name))

    target = F.when(F.col("next").isNull(), F.lit(end_marker)).otherwise(step(F.col("n") + 1, f"next.{value}"))
    return rows.groupBy(*keep, step(F.col("n"), "value").alias("source"), target.alias("target")).agg(
        F.count(F.lit(1)).alias("path_count")
    )
