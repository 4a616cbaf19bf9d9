"""Mixing sources to target weights: how often each document enters a training mix.

Every source gets a share of the words by weight, and no source is repeated more than a given
number of times. Documents of a source are put in an order by a hash of their id. The mix takes
whole passes over the source and then, in that order, as many words as its budget still has.

The order is never sorted in one task. Hash keys are cut into equal ranges, the words of each range
are summed, and prefix sums over the ranges of a source tell in which range its budget ends. Only
the documents of that one range are then sorted. What a document gets follows from comparing its
own key with its source's cut, so texts are never shuffled and a hot source is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmart.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Hash keys of a source are cut into so many equal ranges.
RANGES = 1 << 14


def count_words(text: Column) -> Column:
    """Number of words (runs of characters that aren't white space); 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _keyed(docs: DataFrame, seed: int) -> DataFrame:
    """The rows as they are in ``row``, with source, size and a hash key of id and text."""
    return docs.select(
        F.struct(*docs.columns).alias("row"),
        F.col("source").cast("string").alias("source"),
        count_words(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
    )


def source_targets(sizes: DataFrame, weights: Sequence[float], most_passes: float) -> DataFrame:
    """``sizes`` (source, source_size) with each source's target number of words.

    Sources in the order of their names' code points (NULL last) get the weights in turn. All
    targets together have as many words as all sources. A target stops at ``most_passes`` times
    its source; what is left over goes to the others by weight. The table has one row per source.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("n") % len(weights) + 1).cast("int"))
    everything = Window.partitionBy(F.lit(1))
    by_room = everything.orderBy(F.col("room") / F.col("weight"), "n")
    return (
        sizes.withColumn("n", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", weight)
        .withColumn("room", most_passes * F.col("source_size"))
        # If the sources with the least room for their weight are full, the others get this much per
        # unit of weight. The largest such level is the one at which the full ones are really full.
        .withColumn("full", F.sum("room").over(by_room) - F.col("room"))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.sum("weight").over(by_room) + F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - F.col("full")) / F.col("open_weight"))
        .withColumn("target", F.least("room", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _cuts(keyed: DataFrame, weights: Sequence[float], most_passes: float) -> DataFrame:
    """For each source: target, whole passes, the key at which its budget ends, and how many words
    the document with that key still gets."""
    ranged = keyed.select("source", "key", "size", F.shiftright("key", 64 - RANGES.bit_length() + 1).alias("range"))
    ranges = ranged.groupBy("source", "range").agg(F.sum("size").alias("size"))
    sizes = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    budget = F.round("target").cast("long")
    plan = source_targets(sizes, weights, most_passes).select(
        "*",
        F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).alias("passes"),
        F.when(F.col("source_size") > 0, budget % F.col("source_size")).otherwise(0).alias("rest"),
    )
    plan = plan.withColumnRenamed("source", "of")
    in_order = Window.partitionBy("source").orderBy("range")
    last_range = (
        ranges.withColumn("end", F.sum("size").over(in_order))
        .join(plan.select("of", "rest"), F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("end") >= F.col("rest")) & (F.col("end") - F.col("size") < F.col("rest")))
        .select("of", F.col("range").alias("in_range"), (F.col("rest") - F.col("end") + F.col("size")).alias("rest"))
    )
    # Rows that repeat id and text share a key, and with it what the budget has left for them.
    keys = (
        ranged.join(last_range, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in_range")))
        .groupBy(F.col("source").alias("cut_of"), "rest", "key")
        .agg(F.sum("size").alias("size"), F.count("*").alias("cut_rows"))
    )
    cut = (
        keys.withColumn("end", F.sum("size").over(Window.partitionBy("cut_of").orderBy("key")))
        .where((F.col("end") >= F.col("rest")) & (F.col("end") - F.col("size") < F.col("rest")))
        .select("cut_of", F.col("key").alias("cut_key"), (F.col("rest") - F.col("end") + F.col("size")).alias("cut_part"), "cut_rows")
    )
    return plan.join(cut, F.col("of").eqNullSafe(F.col("cut_of")), "left").select(
        "of", "source_size", "target", "passes", "cut_key", "cut_part", "cut_rows"
    )


def _taken(docs: DataFrame, weights: Sequence[float], most_passes: float, seed: int) -> DataFrame:
    keyed = _keyed(docs, seed)
    # One row for each source. As a file its size is known, so Spark broadcasts it if it is small, and texts stay put.
    cuts = stored(_cuts(keyed.select("source", "key", "size"), weights, most_passes))
    rows = keyed.join(cuts, F.col("source").eqNullSafe(F.col("of")))
    turn = F.lit(1)
    if not cuts.where("cut_rows > 1").isEmpty():
        shared = F.coalesce((F.col("key") == F.col("cut_key")) & (F.col("cut_rows") > 1), F.lit(False))
        in_turn = F.row_number().over(Window.partitionBy("source", "key").orderBy(F.xxhash64("row")))
        rows = rows.where(~shared).withColumn("turn", F.lit(1)).unionByName(rows.where(shared).withColumn("turn", in_turn))
        turn = F.col("turn")
    upto = [F.floor(F.col("cut_part") * n / F.col("cut_rows")) for n in (turn, turn - 1)]
    part = F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(F.col("key") == F.col("cut_key"), upto[0] - upto[1]).otherwise(0)
    return rows.withColumn("part", part)


def words_taken(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_passes: int = 3, seed: int = 17
) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken``.

    ``taken`` is the number of the document's words that the mix takes, repeats counted. The last
    document of a budget is taken in part, so a source's words add up to its rounded target. A NULL
    text has no words and a NULL source is a source of its own. Rows that repeat id and text share
    their place in the order; if a budget ends there, they share what it has left. An empty table gives
    an empty result. Other columns aren't read.
    """
    return _taken(docs.select("doc_id", "text", "source"), weights, most_passes, seed).select(
        F.col("row.doc_id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("passes") * F.col("size") + F.col("part")).cast("long").alias("taken"),
    )


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_passes: int = 3, seed: int = 17
) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it, with all columns.

    Documents stay whole: the one at which a budget ends is taken if at least half of it fits.
    Documents without words are left out, since a mix by words has no use for them. Repeated rows are documents of
    their own, of which the mix may take some. An empty table gives an empty result.
    """
    copies = F.col("passes") + (2 * F.col("part") >= F.col("size")).cast("int")
    return (
        _taken(docs, weights, most_passes, seed)
        .where((F.col("size") > 0) & (copies > 0))
        .select("row", F.explode(F.sequence(F.lit(1), copies.cast("int"))).alias("copy"))
        .select("row.*")
    )
