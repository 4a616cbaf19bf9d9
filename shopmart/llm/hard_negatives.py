"""Hard negatives for training embeddings: rows of another label that score just below an anchor's positives.

The score is the inner product with the anchor. The search prunes by single coordinates. Rows are taken in buckets
of similar length, longest first, and each bucket keeps its rows sorted by every coordinate. An anchor that looks for
scores above some value can only find them among directions within an angle of its own, which leaves a range of
values for each coordinate. The anchor looks up these ranges for the few coordinates in which it is largest, and
only rows inside all of them are scored. The value rises as better rows are found, and a bucket whose longest
row can't reach it is left out.

Where no range is narrow, as for directions drawn at random, most of a bucket has to be scored; this is
then one matrix product for all such anchors.

Anchors and rows are dealt to blocks of bounded size, and each pair of blocks is searched in one task. The first
pass finds the positives; their scores set the limits of the second.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmart.llm.storage import stored

#: Anchors and rows in one block.
ANCHORS, ROWS = 16_384, 8_192
#: Rows in a bucket, and anchors that are compared with it at once.
BUCKET, AT_ONCE = 1_024, 1_024
#: Coordinates whose ranges an anchor looks up.
FOCUS = 4
#: An anchor's rows are scored one by one if they are less than this part of a bucket.
NARROW = 1 / 8


@dataclass
class Best:
    """The best hits so far: at most ``most`` for each anchor and range of scores."""

    low: np.ndarray  # anchors x ranges
    high: np.ndarray
    most: int

    def __post_init__(self) -> None:
        self.anchor, self.range, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.score = np.zeros(0)
        self.floor = np.where(self.low <= self.high, self.low, np.inf)

    def add(self, anchor: np.ndarray, range_: np.ndarray, score: np.ndarray, id_: np.ndarray) -> None:
        """Keeps the best of the old and new hits, and raises each full range's floor to its last one."""
        columns = [np.concatenate(x) for x in ((self.anchor, anchor), (self.range, range_), (self.score, score), (self.id, id_))]
        order = np.lexsort((columns[3], -columns[2], columns[1], columns[0]))
        anchor, range_, score, id_ = (x[order] for x in columns)
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (range_[1:] != range_[:-1])
        first = np.flatnonzero(new)
        rank = np.arange(len(anchor)) - np.repeat(first, np.diff(np.append(first, len(anchor))))
        full = rank == self.most - 1
        self.floor[anchor[full], range_[full]] = np.maximum(self.floor[anchor[full], range_[full]], score[full])
        kept = rank < self.most
        self.anchor, self.range, self.score, self.id = anchor[kept], range_[kept], score[kept], id_[kept]


def matrix(column: pa.ChunkedArray, width: int = 1, missing: float = 0) -> np.ndarray:
    """Lists of numbers as rows of a matrix; shorter ones are filled up."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.full((len(lists), max(width, sizes.max(initial=0))), float(missing))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.sqrt((vectors**2).sum(1))
    return lengths, vectors / np.where(lengths > 0, lengths, 1)[:, None]


def narrowed(least: np.ndarray, own: np.ndarray, lengths: np.ndarray, longest: float, lists: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each anchor, the coordinates in which it is largest, the range of values in each that rows scoring ``least``
    can have, and how many rows the shortest range holds."""
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(least > 0, least / (lengths * longest), -1)
    angle = np.arccos(np.clip(cosine, -1, 1))
    focus = np.argpartition(-np.abs(own), min(FOCUS, own.shape[1]) - 1, axis=1)[:, :FOCUS]
    axis = np.arccos(np.clip(np.take_along_axis(own, focus, 1), -1, 1))
    lowest = np.cos(np.minimum(axis + angle[:, None], np.pi)) - 1e-9
    highest = np.cos(np.maximum(axis - angle[:, None], 0)) + 1e-9
    held = np.zeros(focus.shape, np.int64)
    for f in np.unique(focus):
        at = focus == f
        held[at] = np.searchsorted(lists[:, f], highest[at], "right") - np.searchsorted(lists[:, f], lowest[at], "left")
    return focus, lowest, highest, np.where(cosine > 1 + 1e-9, 0, held.min(1))


def search(anchors: pa.Table, rows: pa.Table, most: int, same_label: bool) -> pa.Table:
    """The ``most`` best rows (ties: smaller ids) in each of an anchor's ranges of scores, of its label or others."""
    x = matrix(rows.column("vector"))
    q = matrix(anchors.column("vector"), x.shape[1])
    x = np.pad(x, ((0, 0), (0, q.shape[1] - x.shape[1])))
    ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
    own_ids, own_labels = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
    found = Best(*(matrix(anchors.column(c), missing=x) for c, x in (("low", np.inf), ("high", -np.inf))), most)
    lengths, unit = directions(x)
    own_lengths, own = directions(q)
    by_length = np.argsort(-lengths, kind="stable")
    for start in range(0, len(x), BUCKET):
        bucket = by_length[start : start + BUCKET]
        lists = np.sort(unit[bucket], axis=0)
        for first in range(0, len(q), AT_ONCE):
            some = np.arange(first, min(first + AT_ONCE, len(q)))
            least = found.floor[some].min(1)
            some, least = some[least < np.inf], least[least < np.inf]
            if not len(some):
                continue
            focus, lowest, highest, held = narrowed(least, own[some], own_lengths[some], lengths[bucket[0]], lists)
            wide = some[held >= NARROW * len(bucket)]
            pairs = [(np.repeat(wide, len(bucket)), np.tile(bucket, len(wide)), (q[wide] @ x[bucket].T).ravel())]
            for i in np.flatnonzero((held > 0) & (held < NARROW * len(bucket))):
                values = unit[bucket][:, focus[i]]
                inside = bucket[((values >= lowest[i]) & (values <= highest[i])).all(1)]
                pairs.append((np.full(len(inside), some[i]), inside, x[inside] @ q[some[i]]))
            anchor, row, score = (np.concatenate(p) for p in zip(*pairs, strict=True))
            reached = score >= found.floor[anchor].min(1)
            anchor, row, score = anchor[reached], row[reached], score[reached]
            fits = ((labels[row] == own_labels[anchor]) == same_label) & (ids[row] != own_ids[anchor])
            anchor, row, score = anchor[fits], row[fits], score[fits]
            hit, range_ = np.nonzero((score[:, None] >= found.floor[anchor]) & (score[:, None] <= found.high[anchor]))
            found.add(anchor[hit], range_, score[hit], ids[row[hit]])
    columns = [own_ids[found.anchor], found.range.astype(np.int32), found.id, found.score.astype(np.int64)]
    return pa.table([pa.array(c) for c in columns], names=["anchor_id", "range", "id", "score"])


def best_rows(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], most: int, same_label: bool) -> DataFrame:
    """``anchor_id, range, id, score, rank`` over all pairs of blocks."""
    across, down = (max(1, -(-n // block)) for n, block in zip(sizes, (ANCHORS, ROWS), strict=True))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(own_blocks)).alias(own)
        copies = side.select("*", block, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other))
        # A number of tasks of one's own isn't cut by size: cells are small, and the work is in their pairs.
        return copies.repartition(tasks, "i", "j").groupBy("i", "j")

    cells = dealt(anchors, "i", across, "j", down).cogroup(dealt(rows, "j", down, "i", across))
    found = cells.applyInArrow(lambda a, b: search(a, b, most, same_label), "anchor_id long, range int, id long, score long")
    best = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame, anchor: Column, vector: str = "embedding", scale: int = 256, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for ``rows`` (vec_id, label, vector).

    Components are rounded down to multiples of 1 / ``scale``, so that scores are whole numbers: exact while they stay
    below 2^53. Higher scores come first, then smaller ids. The positives of a row that meets ``anchor`` are the first
    ``positives`` others of its label. For each, the first ``negatives`` rows of other labels are returned whose
    score is between ``least`` and ``most`` per cent of the positive's. Rows without id, label or vector, or with a
    component that is NULL or not finite, take no part; of rows that repeat an id the smallest does. Missing
    components of shorter vectors count as zero. Without anchors or partners the result is empty.
    """
    values = F.transform(F.col(vector), lambda v: F.floor(v.cast("double") * scale).cast("double"))
    finite = F.forall(F.col(vector), lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col(vector).isNotNull() & finite)
    whole = whole.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), values.alias("vector"), anchor.alias("anchor"))
    whole = stored(whole.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"))
    n = whole.agg(F.count_if("anchor"), F.count("*")).first()
    anchors, everything = whole.where("anchor").drop("anchor"), whole.drop("anchor")
    any_score = [F.array(F.lit(x)).alias(name) for name, x in (("low", -float("inf")), ("high", float("inf")))]
    near = stored(best_rows(anchors.select("*", *any_score), everything, n, positives, True))
    limits = near.groupBy(F.col("anchor_id").alias("of")).agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("id").alias("positive_id"), "score"))).alias("near")
    )
    ranges = [
        F.transform("near", lambda p: F.ceil(p["score"] * least / 100).cast("double")).alias("low"),
        F.transform("near", lambda p: F.floor(p["score"] * most / 100).cast("double")).alias("high"),
    ]
    limited = anchors.join(limits, F.col("id") == F.col("of")).select("id", "label", "vector", *ranges)
    hard = best_rows(stored(limited), everything, n, negatives, False)
    partners = near.select(F.col("anchor_id").alias("of"), (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(partners, (F.col("anchor_id") == F.col("of")) & (F.col("range") == F.col("place"))).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
