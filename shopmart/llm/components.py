"""Connected components of a table of links, by alternating stars.

Each step links every node's larger neighbours, then its smaller ones, to the smallest neighbour. The
links of a component thus end as a star around its smallest node. A step is two joins on the nodes, and
no component is ever in one place; the number of steps grows with the logarithm of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Links every neighbour on one side of a node to the node's smallest neighbour or itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")).withColumnRenamed("a", "of")
    around = both.join(least, F.col("a") == F.col("of"))
    if larger:
        moved = around.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = around.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("of").alias("a"), F.col("least").alias("b"))
        )
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, least``: for each node in ``links`` (a, b: long) the smallest node of its component. Links of a
    node with itself and repeated links do no harm. Without links the result is empty."""
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        now = _star(_star(now, True), False).checkpoint()
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("least"))
    return stars.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("least")).distinct())
