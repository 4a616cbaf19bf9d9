"""A manifest of a dataset as a tree of hashes: a root for all rows, and for each row the proof that it belongs.

Each row is a leaf, the hash of its columns. Leaves of one group stand in order, and every few consecutive ones
are hashed to their parent until one is left. The roots of the groups, in order, make a tree of their own.
Whoever has a row and its siblings on the way up can recompute the root, without the rest of the data.

A run of nodes is gathered into one row with their hashes, so each level has an eighth of the rows below it. The
siblings are handed down from the root by joins of each level with the one above. For a row itself they take more
room than most texts do, so they reach it in the last join, and nothing is shuffled after that. A copy to be checked
is best given to :func:`manifest`, which joins the small hashes before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmart.llm.storage import stored

#: Columns of a document that its leaf covers.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")
#: Nodes under one parent.
FAN_OUT = 8
NO_SIBLINGS = "array<struct<before:string,after:string>>"


def leaf_hash(columns: Sequence[str] = COVERED) -> Column:
    """SHA-256 of the values, each as its size in bytes, a colon and its text; a NULL is a dash."""
    values = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` (with ``group`` and the columns in ``order``) with their ``place`` in the group, from 0, and the
    group's ``size``. Rows are sorted in ranges over all tasks; the counts of the ranges give where each begins."""
    by = [F.col(c).asc_nulls_first() for c in ("group", *order)]
    ranged = stored(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    counts = ranged.groupBy("group", part.alias("part")).agg(F.min("at").alias("start"), F.count("*").alias("n"))
    group = Window.partitionBy("group")
    begins = counts.select(
        F.col("group").alias("of"),
        F.col("part").alias("in_part"),
        (F.sum("n").over(group.orderBy("part")) - F.col("n") - F.col("start")).alias("shift"),
        F.sum("n").over(group).alias("size"),
    )
    placed = ranged.join(stored(begins), F.col("group").eqNullSafe(F.col("of")) & (part == F.col("in_part")))
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("of", "in_part", "shift", "at")


def _levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The parents of nodes (group, place, size, hash), level by level from the bottom up, each with the ``hashes``
    of its run; and the root of each group (group, hash)."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    levels: list[DataFrame] = []
    roots = nodes.where("size = 1").select("group", "hash")
    while largest > 1:
        parent = [F.floor(F.col("place") / FAN_OUT).alias("place"), F.ceil(F.col("size") / FAN_OUT).alias("size")]
        runs = nodes.where("size > 1").groupBy("group", *parent).agg(F.sort_array(F.collect_list(F.struct("place", "hash"))).alias("run"))
        runs = runs.select("group", "place", "size", F.col("run.hash").alias("hashes"))
        nodes = stored(runs.withColumn("hash", F.sha2(F.array_join("hashes", ""), 256)))
        levels.append(nodes)
        roots = roots.unionByName(nodes.where("size = 1").select("group", "hash"))
        largest = -(-largest // FAN_OUT)
    return levels, roots


def _with_siblings(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``leaves`` with ``subroot, root, siblings``. ``tops`` has these for the root of each group (``of``)."""
    above = None
    for nodes in [*reversed(levels), leaves]:
        found = nodes.where("size = 1").join(tops, F.col("group").eqNullSafe(F.col("of"))).drop("of")
        if above is not None:
            run = above.select(
                F.col("group").alias("of"), F.col("place").alias("parent"), F.col("hashes").alias("run"), "subroot", "root", F.col("siblings").alias("further")
            )
            slot = (F.col("place") % FAN_OUT).cast("int")
            own = F.struct(
                F.array_join(F.slice("run", F.lit(1), slot), "").alias("before"), F.array_join(F.slice("run", slot + 2, F.lit(FAN_OUT)), "").alias("after")
            )
            under = F.col("group").eqNullSafe(F.col("of")) & (F.floor(F.col("place") / FAN_OUT) == F.col("parent"))
            lower = nodes.where("size > 1").join(run, under).withColumn("siblings", F.concat(F.array(own), "further"))
            found = found.unionByName(lower.drop("of", "parent", "run", "further"))
        above = found
    return above


def _with_now(rows: DataFrame, docs: DataFrame, columns: Sequence[str], order: str, name: str) -> DataFrame:
    """``rows`` with ``now``, the hash of the row of ``docs`` whose ``order`` column equals their column ``name``."""
    now = docs.groupBy(F.col(order).alias("now_id")).agg(F.min(leaf_hash(columns)).alias("now"))
    return rows.join(now, F.col(name).eqNullSafe(F.col("now_id")), "left").drop("now_id")


def manifest(
    docs: DataFrame, columns: Sequence[str] = COVERED, group: str = "lang", order: str = "doc_id", beside: DataFrame | None = None
) -> DataFrame:
    """One row per row of ``docs``: ``order`` column, ``leaf, subroot`` (of its group)``, root`` (of all)``, siblings``.

    ``siblings`` has an entry for each level up to the root: the joined hashes of the nodes ``before`` and
    ``after`` the row's own in their run. Rows of a group stand by ``order``, NULL first, and then by their
    hash, so repeated rows have a leaf each; groups stand by name, NULL first. Only values in ``columns``
    matter, NULL and empty texts differ. An empty table gives an empty result.

    With ``beside``, a copy of the rows that is to be checked, there is also ``now``: the hash of the row with
    the same id in the copy. It has no part in the tree.
    """
    rows = docs.select(F.col(group).cast("string").alias("group"), F.col(order).alias("id"), leaf_hash(columns).alias("hash"))
    leaves = _placed(rows, ["id", "hash"])
    levels, subroots = _levels(leaves)
    groups = _placed(subroots.select(F.lit("").alias("group"), F.col("group").alias("name"), "hash"), ["name"])
    upper, root = _levels(groups)
    top = root.select(F.col("group").alias("of"), F.lit(None).cast("string").alias("subroot"), F.col("hash").alias("root"), F.array().cast(NO_SIBLINGS).alias("siblings"))
    tops = stored(_with_siblings(groups, upper, top).select(F.col("name").alias("of"), F.col("hash").alias("subroot"), "root", "siblings"))
    if beside is not None:
        leaves = _with_now(leaves, beside, columns, order, "id")
    listed = _with_siblings(leaves, levels, tops)
    return listed.select(F.col("id").alias(order), F.col("hash").alias("leaf"), "subroot", "root", "siblings", *(["now"] if beside is not None else []))


def proof_hash(siblings: Column) -> Column:
    """SHA-256 of all siblings of a row, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda x: F.concat(x["before"], x["after"])), ""), 256)


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda below, x: F.sha2(F.concat(x["before"], below, x["after"]), 256))


def checked(listed: DataFrame, docs: DataFrame | None = None, columns: Sequence[str] = COVERED, order: str = "doc_id") -> DataFrame:
    """Rows of a manifest with ``folded_root``, from the row of ``docs`` with the same id, and ``verified``: whether
    that is the root. An id that ``docs`` lacks isn't verified. If ids repeat in ``docs``, the row with the
    smallest hash counts. Without ``docs``, the copy that the manifest was made ``beside`` is checked."""
    both = listed if docs is None else _with_now(listed.drop("now"), docs, columns, order, order)
    both = both.withColumn("folded_root", F.when(F.col("now").isNotNull(), folded(F.col("now"), F.col("siblings"))))
    return both.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("now")
