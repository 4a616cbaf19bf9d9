"""Per-group top-k with ties kept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], measure: str, k: int = 3, rank_col: str = "rk"
) -> DataFrame:
    """Rows ranked up to ``k`` by ``measure`` (largest first) within each group of ``keys``.

    The rank is 1 plus the number of rows with a larger measure, so ties share a rank and gaps
    follow. Filtering directly on the rank lets Spark plan a group limit that trims each group
    before the shuffle. NULL keys form their own group.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(measure).desc())
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)
