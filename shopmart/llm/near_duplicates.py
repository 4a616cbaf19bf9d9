"""Near-duplicate documents by BagMinHash: weighted Jaccard similarity of runs of five words.

A document is a bag of runs of words, each as often as it stands there. The similarity of two bags is the
size of what they share over the size of what either has.

Signatures: every run of words owns Poisson processes over its weight. Weights are cut at 1, 2, 4, 8 and so
on, and each interval has a process of its own, whose points carry a time, a slot of the signature and a
place within the interval. Points above a document's weight don't count for it. The earliest time in each
slot is the signature; two documents agree in a slot with a probability of just their similarity.
Points are made in order of time, only until all slots are full.

Search: bags that are equal go together at once. For the others, bands of the signature are keys. Under each
key all are compared with the one that has the smallest number. Those that differ from it are then compared with
all others under the key, in blocks of bounded size, so that no link is missed. All links are verified on the
bags themselves, and connected documents form a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmart.llm.components import components
from shopmart.llm.storage import stored
from shopmart.llm.text_arrays import Words, mix, slices, windows

RUN = 5
BANDS, ROWS = 14, 4
SLOTS = BANDS * ROWS
#: Bags under one key are compared in blocks of about this many bytes; eight bytes are a run of words.
BLOCK_BYTES = 4 << 20


def bags(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, run and number of the repeat (from 0) for each run of words, sorted. A text with fewer words
    than a run has makes one run of them."""
    words = Words.of(column)
    hashes, text_of = words.hashes(), words.text_of()
    runs = windows(hashes, RUN)
    inside = text_of[: len(runs)] == text_of[RUN - 1 :] if len(runs) else np.zeros(0, bool)
    texts, runs = text_of[: len(runs)][inside], runs[inside]
    short = np.flatnonzero((words.counts > 0) & (words.counts < RUN))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for step in range(RUN - 1):
            more = words.counts[short] > step
            whole[more] = mix(whole[more] * np.uint64(31) + hashes[words.first[short[more]] + step])
        texts, runs = np.concatenate([texts, short]), np.concatenate([runs, whole])
    order = np.lexsort((runs, texts))
    texts, runs = texts[order], runs[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (texts[1:] != texts[:-1])
    first = np.flatnonzero(new)
    return texts, runs, np.arange(len(runs)) - np.repeat(first, np.diff(np.append(first, len(runs))))


def members(runs: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """Bags as sets: the second copy of a run is a member of its own."""
    return mix(runs + repeats.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


def signatures(texts: np.ndarray, runs: np.ndarray, repeats: np.ndarray, n: int) -> np.ndarray:
    """The earliest times in the slots of each of ``n`` texts; infinite for a text without words."""
    total = np.bincount(texts, minlength=n).astype(float)
    # The k-th copy of a run opens the interval of weights that starts at k, if k is 0 or a power of two.
    opens = (repeats & (repeats - 1)) == 0
    last = np.append(repeats[1:] == 0, True)
    weight = np.repeat(repeats[last] + 1, np.diff(np.append(-1, np.flatnonzero(last))))[opens]
    text, low = texts[opens], repeats[opens]
    width = np.maximum(low, 1).astype(float)
    state = mix(runs[opens] ^ (low.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25)))
    time, point = np.zeros(len(text)), np.zeros(len(text), np.uint64)

    def advance(at: np.ndarray) -> None:
        point[at] += np.uint64(1)
        drawn = mix(state[at] + point[at] * np.uint64(0x9E3779B97F4A7C15))
        time[at] -= np.log(((drawn >> np.uint64(11)).astype(float) + 0.5) / 2**53) / width[at]

    out = np.full(n * SLOTS, np.inf)
    until = SLOTS / np.maximum(total, 1) * (np.log(SLOTS) + 1.5)
    waiting = np.arange(len(text))
    advance(waiting)
    while len(waiting):
        live = waiting[time[waiting] <= until[text[waiting]]]
        while len(live):
            place = mix(state[live] ^ (point[live] * np.uint64(0xD1B54A32D192ED03)))
            level = low[live] + ((place >> np.uint64(32)).astype(float) / 2**32 * width[live]).astype(np.int64)
            counts = level < weight[live]
            slot = (place & np.uint64(0xFFFFFFFF)) % np.uint64(SLOTS)
            np.minimum.at(out, (text[live] * SLOTS + slot.astype(np.int64))[counts], time[live][counts])
            advance(live)
            live = live[time[live] <= until[text[live]]]
        open_ = np.isinf(out.reshape(n, SLOTS)).any(1)
        until[open_] *= 1.6
        waiting = waiting[open_[text[waiting]]]
    return out.reshape(n, SLOTS)


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, words, bag`` (equal for equal bags) ``, bands`` for documents (doc_id, words, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n = part.num_rows
                texts, runs, repeats = bags(part.column("text"))
                inside = members(runs, repeats)
                sums = np.zeros((2, n), np.uint64)
                np.add.at(sums[0], texts, inside)
                np.add.at(sums[1], texts, mix(inside))
                rows = signatures(texts, runs, repeats, n).reshape(n, BANDS, ROWS).view(np.uint64)
                keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (n, 1))
                for row in range(ROWS):
                    keys = mix(keys * np.uint64(31) + rows[:, :, row])
                lists = pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), keys.ravel().view(np.int64))
                bag = pa.array(mix(sums[0] + mix(sums[1])).view(np.int64))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("words"), bag, lists], names=["doc_id", "words", "bag", "bands"])

    return docs.mapInArrow(run, "doc_id long, words long, bag long, bands array<long>")


def stored_bags(texts: DataFrame) -> DataFrame:
    """``id, members`` for texts (id, text): each one's bag as sorted 64-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, runs, repeats = bags(part.column("text"))
                inside = members(runs, repeats)
                inside = inside[np.lexsort((inside, texts))]
                ends = np.searchsorted(texts, np.arange(part.num_rows + 1))
                made = pa.array([inside[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), made], names=["id", "members"])

    return texts.select("id", "text").mapInArrow(run, "id long, members binary")


def similar_pairs(pairs: DataFrame, least: float) -> DataFrame:
    """``a, b, linked`` for rows with two bags: whether they are as similar as asked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column("members_a"), batch.column("members_b"), strict=True):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                shared = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(shared >= least * (len(one) + len(other) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())], names=["a", "b", "linked"])

    return pairs.select("a", "b", "members_a", "members_b").mapInArrow(run, "a long, b long, linked boolean")


def links_within(table: pa.Table, least: float) -> pa.Table:
    """Links that connect the bags that are ``asked`` with all similar ones of a block, directly or through others.
    Bags that aren't ``open`` are known to be connected with each other."""
    ids, asked = table.column("id").to_numpy(), table.column("asked").to_numpy()
    bags_ = [np.frombuffer(x.as_buffer(), np.uint64) for chunk in table.column("members").chunks for x in chunk]
    sizes = np.array([len(x) for x in bags_])
    _, numbers = np.unique(np.concatenate(bags_), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    group = np.unique(ids, return_inverse=True)[1]
    group[~table.column("open").to_numpy()] = -1
    inside = np.zeros(numbers.max(initial=0) + 1, np.int64)
    links = []
    for i in np.flatnonzero(asked):
        own = numbers[starts[i] : starts[i] + sizes[i]]
        rest = np.flatnonzero(~asked & (group != group[i]) & (np.minimum(sizes, sizes[i]) >= least * np.maximum(sizes, sizes[i])))
        inside[own] = 1
        for j in rest:
            if group[j] == group[i]:
                continue
            shared = inside[numbers[starts[j] : starts[j] + sizes[j]]].sum()
            if shared >= least * (sizes[j] + sizes[i] - shared):
                links.append((ids[i], ids[j]))
                group[group == group[i]] = group[j]
        inside[own] = 0
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def near_links(texts: DataFrame, found: DataFrame, least: float) -> DataFrame:
    """``a, b``: links that connect all different bags of ``found`` (id, doc_id, words, bands) that are similar enough.
    ``texts`` has the texts by ``doc_id`` and ``words``."""
    keys = found.select("id", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").withColumnRenamed("key", "of")
    under = stored(keys.join(hubs, F.col("key") == F.col("of")).select("key", "id", "hub", "n"))
    wanted = found.join(under.select(F.col("id").alias("wanted")).distinct(), F.col("id") == F.col("wanted"), "left_semi")
    wanted = wanted.select("id", F.col("doc_id").alias("of"), F.col("words").alias("of_words"))
    held = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("words") == F.col("of_words")))
    # Repeated rows stand next to each other after the join.
    held = stored(stored_bags(held.dropDuplicates(["doc_id", "words"])))
    one = held.select(F.col("id").alias("a"), F.col("members").alias("members_a"))
    other = held.select(F.col("id").alias("b"), F.col("members").alias("members_b"))
    pairs = under.where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    judged = stored(similar_pairs(pairs.join(one, "a").join(other, "b"), least))

    # A bag that differs from the hub may still be close to a third one under the same key.
    failed = judged.where(~F.col("linked")).select(F.col("a").alias("id"), F.col("b").alias("hub"), F.lit(True).alias("open"))
    crowd = under.where("n > 2").join(failed, ["id", "hub"], "left").select("key", "id", F.coalesce("open", F.lit(False)).alias("open"))
    crowd = stored(crowd.join(held.select("id", F.length("members").alias("bytes")), "id"))
    blocks = crowd.groupBy(F.col("key").alias("of")).agg(
        F.ceil(F.sum(F.when(F.col("open"), F.col("bytes"))) / BLOCK_BYTES + 1e-9).alias("open_blocks"), F.ceil(F.sum("bytes") / BLOCK_BYTES + 1e-9).alias("blocks")
    ).where("open_blocks is not null")
    crowd = crowd.join(blocks, F.col("key") == F.col("of"))

    def dealt(rows: DataFrame, own: str, blocks: str, other: str, other_blocks: str, asked: bool) -> DataFrame:
        copies = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_blocks) - 1)).alias(other)
        return rows.select("key", "id", "open", F.pmod(F.xxhash64("id"), F.col(blocks)).alias(own), copies, F.lit(asked).alias("asked"))

    cells = dealt(crowd.where("open"), "i", "open_blocks", "j", "blocks", True).unionByName(dealt(crowd, "j", "blocks", "i", "open_blocks", False))
    more = cells.join(held, "id").groupBy("key", "i", "j").applyInArrow(lambda table: links_within(table, least), "a long, b long")
    return judged.where("linked").select("a", "b").unionByName(more)


def _named(docs: DataFrame) -> DataFrame:
    """Documents by id and a hash of the text, so that different texts without an id, or with one id, stay apart."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("words"), "text")


def _classes(docs: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """Each row's bag, and each bag's class with its first document and size."""
    texts = _named(docs)
    rows = stored(sketches(texts))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "words")).alias("first")
    found = stored(rows.groupBy("bag").agg(first, F.min("bands").alias("bands"), F.count("*").alias("copies")))
    near = components(near_links(texts, found.select(F.col("bag").alias("id"), "first.doc_id", "first.words", "bands"), least))
    classes = found.join(near, F.col("bag") == F.col("node"), "left").select("bag", "first", "copies", F.coalesce("least", "bag").alias("class"))
    firsts = classes.groupBy(F.col("class").alias("of")).agg(F.min("first").alias("leading"), F.sum("copies").alias("class_size"))
    return rows, classes.join(firsts, F.col("class") == F.col("of")).select(F.col("bag").alias("of_bag"), "class", "leading", "class_size")


def near_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id, class_id, class_size``.

    Documents are in one class if their bags of five-word runs have a weighted Jaccard similarity of ``least``
    or more, directly or through others; ``class_id`` is the smallest ``doc_id`` among them, NULL if none has one.
    White space makes no difference. NULL and empty texts are equal to each other. Different texts without a
    ``doc_id``, or with the same, count as different documents. Repeated rows are copies. An empty table gives
    an empty result.
    """
    rows, classes = _classes(docs, least)
    joined = rows.join(classes, F.col("bag") == F.col("of_bag"))
    return joined.select("doc_id", F.col("leading.doc_id").alias("class_id"), "class_size")


def one_of_each(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` with one document of each class: the one with the smallest id. Of repeated rows
    one stays."""
    _, classes = _classes(docs, least)
    first = classes.select(F.col("leading.doc_id").alias("of"), F.col("leading.words").alias("of_words")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row")).select("row", F.col("row.doc_id").cast("long").alias("id"), F.xxhash64("row.text").alias("words"))
    rows = rows.join(first, F.col("id").eqNullSafe(F.col("of")) & (F.col("words") == F.col("of_words")), "left_semi")
    in_turn = Window.partitionBy("id", "words").orderBy(F.xxhash64("row"))
    return rows.withColumn("turn", F.row_number().over(in_turn)).where("turn = 1").select("row.*")
