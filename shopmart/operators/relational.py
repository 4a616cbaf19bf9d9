"""Named relational building blocks used across the warehouse layers.

Each is a thin, reusable composition of DataFrame operations, so the layers read as what they do
(enrich, decode, compare two days, fold child rows) while Catalyst still sees one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Joins ---------------------------------------------------------------------------------------


def join_dictionary(df: DataFrame, dictionary: DataFrame, column: str, parent: str, name: str) -> DataFrame:
    """Decodes ``column`` through one parent's slice of a code dictionary
    (``dic_code, dic_name, parent_code``) into a ``name`` column; unknown codes give NULL."""
    codes = dictionary.where(F.col("parent_code") == parent).select(
        F.col("dic_code").alias(column), F.col("dic_name").alias(name)
    )
    return df.join(codes, column, "left")


def join_snapshots(df: DataFrame, keys: Sequence[str], day_col: str, value_cols: Sequence[str],
                   suffix: str = "_previous") -> DataFrame:
    """Puts each key's values of a day beside its values of the day before.

    ``df`` holds several daily snapshots in ``day_col``; rows of day X gain ``<col><suffix>``
    from day X-1 (NULL when the key was absent that day).
    """
    previous = df.select(
        *keys,
        F.date_add(day_col, 1).alias(day_col),
        *[F.col(c).alias(f"{c}{suffix}") for c in value_cols],
    )
    return df.join(previous, [*keys, day_col], "left")


def join_scalar_metrics(days: DataFrame, metrics: Sequence[DataFrame], key: str = "ds") -> DataFrame:
    """Puts one-row-per-day aggregates side by side, one row per day in ``days``.

    Each metric frame has ``key`` and its measure columns; a day without a row gets NULLs. The
    frames are joined on the day, never through a constant key, so nothing multiplies.
    """
    out = days
    for m in metrics:
        out = out.join(m, key, "left")
    return out


# Aggregations ---------------------------------------------------------------------------------


def agg_conditional(condition: Column, value: Column | None = None) -> Column:
    """Sum of ``value`` over rows meeting ``condition`` (0 when none), or their count."""
    if value is None:
        return F.count_if(condition)
    return F.coalesce(F.sum(F.when(condition, value).otherwise(F.lit(0))), F.lit(0))


def agg_conditional_distinct(condition: Column, key: Column) -> Column:
    """Distinct ``key`` values among the rows meeting ``condition``."""
    return F.count_distinct(F.when(condition, key))


def agg_collect_structs(df: DataFrame, keys: Sequence[str], fields: Sequence[str], name: str) -> DataFrame:
    """Folds child rows into a duplicate-free, sorted array of structs per key."""
    return df.groupBy(*keys).agg(F.sort_array(F.collect_set(F.struct(*fields))).alias(name))


def agg_two_level(df: DataFrame, group: Sequence[str], entity: str, measure: str,
                  threshold: int, base: int = 1, totalled: bool = False) -> DataFrame:
    """Totals ``measure`` per (group, entity), then per group counts entities at or above
    ``base`` and at or above ``threshold`` (columns ``__base``, ``__over``). ``totalled`` rows
    are one per (group, entity) already."""
    if totalled:
        per_entity = df.select(*group, F.col(measure).alias("__total"))
    else:
        per_entity = df.groupBy(*group, entity).agg(F.sum(measure).alias("__total"))
    return per_entity.groupBy(*group).agg(
        F.count_if(F.col("__total") >= base).alias("__base"),
        F.count_if(F.col("__total") >= threshold).alias("__over"),
    )


# Limits ---------------------------------------------------------------------------------------


def limit_rows(df: DataFrame, n: int, order: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows by ``order``: each partition keeps its own top ``n`` before a single
    small merge, so no task sees more than ``n`` rows per input partition."""
    return df.orderBy(*order).limit(n)


# Windows --------------------------------------------------------------------------------------


def window_row_number(keys: Sequence[str], order: Sequence[str | Column]) -> Column:
    """Row numbers 1, 2, ... per key in ``order``."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order))


def window_lead(column: str | Column, n: int, keys: Sequence[str], order: Sequence[str | Column],
                default=None) -> Column:
    """The value ``n`` rows ahead within the key, or ``default``."""
    return F.lead(column, n, default).over(Window.partitionBy(*keys).orderBy(*order))
