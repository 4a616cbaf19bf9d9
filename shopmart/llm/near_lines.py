"""Line deduplication that also finds lines within a few edits of each other.

A line is cut into ``edits + 1`` segments. If another line is at most that many edits away, at least one segment
stands in it unchanged, and close to its old place, since every edit before it moves it by one at most.
So each line looks up its pieces in an index of segments, which also holds the length of their lines.

1. All segments are counted. Two bitmaps of fixed size mark those that exist and those that two different
   lines have, so that of the many pieces that lines would look up, only those that may be found remain.
2. Pieces and segments are joined. Both sides carry parities: how often pairs of neighbouring characters
   stand in the line, odd or even. An edit changes four at most; lines with more differences leave the
   join at once.
3. The edit distance of each remaining pair is checked by bit-parallel operations within a band of
   diagonals, for all pairs of a batch side by side.

Lines of one pattern, which differ in a number for example, crowd under the keys of the segments that they share.
They aren't joined with each other: blocks of them are compared within a task, which reports only as many links as
connect them.

Lines are linked directly or through others. Of each class, and of each line that repeats, the first in
order of document and line stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.llm.components import components
from shopmart.llm.storage import stored
from shopmart.llm.text_arrays import SPACES, hash_spans, mix, slices, text_bytes

#: Characters of the shortest lines that can be near another: four for each of three segments. In shorter ones
#: two edits make another word.
SHORTEST = 12
#: More lines than this under one key aren't joined but compared in blocks of this size.
CROWD = 256
#: Pairs of such lines are compared in batches of about this many characters.
CHARACTERS = 1 << 20
#: Bits of each bitmap: 16 MB.
CELLS = 1 << 27
_POWER = 0x9E3779B97F4A7C15
#: A 64-bit number for each character of the basic plane.
SCRAMBLED = mix(np.arange(1 << 16, dtype=np.uint64))


class Lines:
    """All lines with a word in some texts, as character codes."""

    def __init__(self, column: pa.Array):
        data, texts = text_bytes(column)
        breaks = np.flatnonzero(data == 10)
        starts = np.union1d(texts[:-1], breaks + 1)
        starts = starts[starts < len(data)]
        text = np.searchsorted(texts, starts, side="right") - 1
        ends = np.minimum(texts[text + 1], np.append(breaks, len(data))[np.searchsorted(breaks, starts)])
        filled = np.concatenate([[0], np.cumsum(~SPACES[data])])
        worded = filled[ends] > filled[starts]
        self.number = np.searchsorted(breaks, starts) - np.searchsorted(breaks, texts[text])
        self.text, self.number, starts, ends = text[worded], self.number[worded], starts[worded], ends[worded]
        self.hash = hash_spans(data, starts, ends)
        self.data, self.starts, self.ends = data, starts, ends

    def unique(self, shortest: int) -> None:
        """Leaves one of each line, and none with fewer characters than ``shortest``. From here on each line
        also has its first character's number and its size, and ``codes`` the scrambled characters."""
        _, at = np.unique(self.hash, return_index=True)
        first = np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80)])
        at = at[first[self.ends[at]] - first[self.starts[at]] >= shortest]
        self.hash, self.starts, self.ends = self.hash[at], self.starts[at], self.ends[at]
        self.start, self.size = first[self.starts], first[self.ends] - first[self.starts]
        codes = np.frombuffer(self.data.tobytes().decode().encode("utf-32-le"), "<u4")
        self.codes = SCRAMBLED[codes & 0xFFFF]
        if len(codes) and codes.max() > 0xFFFF:
            self.codes = self.codes ^ (codes >> np.uint32(16)).astype(np.uint64)

    def parities(self) -> np.ndarray:
        """A bit for each of 63 kinds of neighbouring characters: whether their number is odd."""
        pairs = mix(self.codes[:-1] * np.uint64(3) + self.codes[1:])
        sums = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(np.uint64(1) << pairs % np.uint64(63))])
        return sums[self.start + self.size - 1] ^ sums[self.start]


class Pieces:
    """Hashes of any stretch of characters in constant time each."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, codes: np.ndarray):
        n = len(codes) + 1
        if len(Pieces.powers) < n:
            Pieces.powers = np.cumprod(np.append(np.uint64(1), np.full(n, _POWER, np.uint64)))
            Pieces.inverses = np.cumprod(np.append(np.uint64(1), np.full(n, pow(_POWER, -1, 1 << 64), np.uint64)))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * Pieces.powers[: n - 1])])

    def __call__(self, start: np.ndarray, size: np.ndarray, part: int, line_size: np.ndarray) -> np.ndarray:
        own = (self.sums[start + size] - self.sums[start]) * Pieces.inverses[start]
        return mix(own ^ mix(line_size.astype(np.uint64) * np.uint64(64) + np.uint64(part)))


def segment(size: np.ndarray, part: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of a segment of lines of the given sizes; the last ones may be longer by one."""
    short, longer = size // parts, size % parts
    return part * short + np.maximum(0, part - (parts - longer)), short + (part >= parts - longer)


def _own_segments(lines: Lines, pieces: Pieces, edits: int) -> list[np.ndarray]:
    out = []
    for part in range(edits + 1):
        start, size = segment(lines.size, part, edits + 1)
        out.append(pieces(lines.start + start, size, part, lines.size))
    return out


def _bitmaps(keys: DataFrame, *conditions: Column) -> list[np.ndarray]:
    """For each condition a bitmap with a mark for each ``key`` that meets it."""
    cell = F.pmod("key", F.lit(CELLS)) + 1
    place = F.bitmap_bit_position(cell)
    made = [F.bitmap_construct_agg(F.when(condition, place)).alias(f"bits{i}") for i, condition in enumerate(conditions)]
    out = np.zeros((len(conditions), CELLS // 32768, 4096), np.uint8)
    for row in keys.groupBy(F.bitmap_bucket_number(cell).alias("part")).agg(*made).collect():
        for i in range(len(conditions)):
            out[i, row["part"] - 1] = np.frombuffer(row[f"bits{i}"], np.uint8)
    return [x.ravel() for x in out]


def _marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    cell = keys & np.uint64(CELLS - 1)
    return ((bitmap[(cell >> np.uint64(3)).astype(np.int64)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)


def candidate_lookups(docs: DataFrame, edits: int, shortest: int) -> DataFrame:
    """``key, line, parity, indexed``: segments of lines (``indexed``), and the pieces of lines that may be found there."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                lines = Lines(part.column("text"))
                lines.unique(shortest)
                keys = np.concatenate(_own_segments(lines, Pieces(lines.codes), edits))
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (keys, np.tile(lines.hash, edits + 1))], names=["key", "line"])

    owned = docs.select("text").mapInArrow(segments, "key long, line long").groupBy("key")
    owned = owned.agg((F.min("line") < F.max("line")).alias("shared"))
    exists, shared = _bitmaps(owned, F.lit(True), F.col("shared"))

    def lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part_of_batch in slices(batch, "text"):
                lines = Lines(part_of_batch.column("text"))
                lines.unique(shortest)
                pieces, parity, found = Pieces(lines.codes), lines.parities(), []
                for part, keys in enumerate(_own_segments(lines, pieces, edits)):
                    found.append((keys, np.arange(len(keys)), True))
                    for less in range(edits + 1):  # the other line is shorter by this, or as long
                        other = lines.size - less
                        start, size = segment(other, part, edits + 1)
                        # Edits before the segment move it by ``part`` at most, those behind it by the rest.
                        for move in range(max(-part, less - edits + part), min(part, less + edits - part) + 1):
                            at = np.flatnonzero((other >= shortest) & (start + move >= 0) & (start + move + size <= lines.size))
                            keys = pieces(lines.start[at] + start[at] + move, size[at], part, other[at])
                            hit = _marked(exists if less or move else shared, keys)
                            found.append((keys[hit], at[hit], False))
                keys, at = (np.concatenate([x[i] for x in found]) for i in (0, 1))
                side = np.concatenate([np.full(len(x[0]), x[2]) for x in found])
                columns = [keys.view(np.int64), lines.hash[at].view(np.int64), parity[at].view(np.int64), side]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["key", "line", "parity", "indexed"])

    return stored(docs.select("text").mapInArrow(lookups, "key long, line long, parity long, indexed boolean").distinct())


def _near_parities(one: Column, other: Column, edits: int) -> Column:
    return F.bit_count(one.bitwiseXOR(other)) <= 4 * edits


def candidate_pairs(rows: DataFrame, edits: int) -> tuple[DataFrame, DataFrame]:
    """``a, b``: hashes of different lines that share a segment and nearly all parities; and ``key, blocks`` of the keys
    that are too crowded for that."""
    crowds = rows.groupBy(F.col("key").alias("crowded")).agg(F.count("*").alias("n")).where(F.col("n") > CROWD)
    crowds = stored(crowds.select("crowded", F.ceil(F.col("n") / CROWD).alias("blocks")))
    few = rows.join(crowds, F.col("key") == F.col("crowded"), "left_anti")
    asked = few.where(~F.col("indexed")).select("key", F.col("line").alias("a"), F.col("parity").alias("parity_a"))
    index = few.where("indexed").select(F.col("key").alias("of"), F.col("line").alias("b"), F.col("parity").alias("parity_b"))
    near = _near_parities(F.col("parity_a"), F.col("parity_b"), edits)
    pairs = asked.join(index, (F.col("key") == F.col("of")) & (F.col("a") != F.col("b")) & near)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), crowds


def connecting_links(lines: np.ndarray, parities: np.ndarray, half: np.ndarray, texts: list[str], edits: int) -> list[tuple[int, int]]:
    """Links that connect all lines of a block that are near each other, directly or through others. ``half`` is -1
    where all are compared; else only those of different halves are.

    The first line is compared alone, since all others may be near it. Then ever more lines are compared at once
    with those behind them, as one call for many pairs costs little more than one for a few."""
    group, links = np.unique(lines, return_inverse=True)[1], []
    sizes = np.array([len(text) for text in texts], np.int64)
    start, count = 0, 1
    while start < len(lines) - 1:
        end = min(start + count, len(lines) - 1)
        one, other = np.nonzero(np.arange(start, end)[:, None] < np.arange(len(lines)))
        one += start
        open_ = (group[one] != group[other]) & ((half[one] != half[other]) | (half[one] < 0))
        open_ &= np.bitwise_count(parities[one] ^ parities[other]) <= 4 * edits
        one, other = one[open_], other[open_]
        batch = np.cumsum(sizes[one] + sizes[other]) // CHARACTERS
        for at in np.split(np.arange(len(one)), np.flatnonzero(np.diff(batch)) + 1):
            at = at[group[one[at]] != group[other[at]]]
            near = at[within_edits([texts[i] for i in one[at]], [texts[j] for j in other[at]], edits)]
            for i, j in zip(one[near], other[near], strict=True):
                if group[i] != group[j]:
                    links.append((int(lines[i]), int(lines[j])))
                    group[group == group[j]] = group[i]
        start, count = end, 2 * count
    return links


def crowd_links(rows: DataFrame, crowds: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """``a, b``: links that connect the near lines under crowded keys. ``texts`` has each ``line``'s text."""
    under = rows.join(crowds, F.col("key") == F.col("crowded")).select("key", "line", "parity", "blocks").distinct()
    mine = F.pmod(F.xxhash64("line"), F.col("blocks"))
    cells = under.select("key", "line", "parity", mine.alias("mine"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("yours"))
    half = F.when(F.col("mine") == F.col("yours"), -1).otherwise(F.col("mine")).alias("half")
    cells = cells.select("key", "line", "parity", half, F.least("mine", "yours").alias("i"), F.greatest("mine", "yours").alias("j"))

    def run(table: pa.Table) -> pa.Table:
        columns = (table.column(c).to_numpy() for c in ("line", "parity", "half"))
        links = connecting_links(*columns, table.column("text").to_pylist(), edits)
        return pa.table([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return cells.join(texts, "line").groupBy("key", "i", "j").applyInArrow(run, "a long, b long")


def within_edits(ones: list[str], others: list[str], edits: int) -> np.ndarray:
    """Whether the two texts of each pair are at most ``edits`` (up to 31) insertions, deletions or
    replacements of characters apart.

    The table of distances is walked along its diagonal. For each pair one 64-bit number holds whether the
    distance grows from cell to cell in the current column, and another whether it falls; the highest
    bits are the band around the diagonal.
    """
    one = [np.frombuffer(x.encode("utf-32-le"), "<u4") for x in ones]
    other = [np.frombuffer(x.encode("utf-32-le"), "<u4") for x in others]
    one, other = zip(*((a, b) if len(a) >= len(b) else (b, a) for a, b in zip(one, other, strict=True)), strict=True) if one else ((), ())
    long, short = (np.array([len(x) for x in side], np.int64) for side in (one, other))
    out = np.zeros(len(one), bool)
    small = long <= edits  # such texts fit into the edits themselves
    out[small] = True
    live = np.flatnonzero(~small & (long - short <= edits))
    codes_a, codes_b = (np.concatenate([*side, np.zeros(1, np.uint32)]) for side in (one, other))
    first_a, first_b = np.cumsum(long) - long, np.cumsum(short) - short
    u = np.uint64
    grows = np.full(len(one), ((1 << (edits + 1)) - 1) << (63 - edits), np.uint64)
    falls = np.zeros(len(one), np.uint64)
    distance = np.full(len(one), edits)
    step = 0
    while len(live):
        done = short[live] <= step
        out[live[done]] = distance[live[done]] <= edits
        live = live[~done]
        if not len(live):
            break
        here = codes_b[first_b[live] + step]
        equal = np.zeros(len(live), np.uint64)
        for shift in range(-edits, edits + 1):
            row = step + shift
            if row >= 0:
                hit = (row < long[live]) & (codes_a[np.minimum(first_a[live] + row, len(codes_a) - 1)] == here)
                equal |= hit.astype(np.uint64) << u(63 - edits + shift)
        up, down = grows[live], falls[live]
        level = (((equal & up) + up) ^ up) | equal | down
        right_up, right_down = down | ~(level | up), level & up
        beyond = step - (long[live] - edits)  # from here on the last row is followed instead of the diagonal
        along = beyond < 0
        row_bit = u(1) << np.clip(62 - beyond, 0, 63).astype(np.uint64)
        change = ((right_up & row_bit) != 0).astype(int) - ((right_down & row_bit) != 0).astype(int)
        distance[live] += np.where(along, (level >> u(63)) == 0, change)
        level >>= u(1)
        grows[live], falls[live] = right_down | ~(level | right_up), level & right_up
        live = live[distance[live] <= 2 * edits + short[live] - long[live] + edits]
        step += 1
    return out


def near_line_links(docs: DataFrame, edits: int, shortest: int) -> DataFrame:
    """``a, b``: hashes of different lines that are at most ``edits`` apart."""
    rows = candidate_lookups(docs, edits, shortest)
    pairs, crowds = candidate_pairs(rows, edits)
    pairs = pairs.checkpoint()
    crowded = rows.join(crowds, F.col("key") == F.col("crowded"), "left_semi").select(F.col("line").alias("key"))
    (wanted,) = _bitmaps(pairs.select(F.explode(F.array("a", "b")).alias("key")).unionByName(crowded), F.lit(True))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                lines = Lines(part.column("text"))
                at = np.flatnonzero(_marked(wanted, lines.hash))
                found = [lines.data[a:b].tobytes().decode() for a, b in zip(lines.starts[at], lines.ends[at], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(lines.hash[at].view(np.int64)), pa.array(found, pa.string())], names=["line", "text"])

    lines = docs.select("text").mapInArrow(texts, "line long, text string").groupBy("line").agg(F.min("text").alias("text"))
    lines = stored(lines)

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2_000):
                part = batch.slice(start, 2_000)
                near = within_edits(part.column("one").to_pylist(), part.column("other").to_pylist(), edits)
                yield pa.RecordBatch.from_arrays([part.column(x).filter(pa.array(near)) for x in ("a", "b")], names=["a", "b"])

    both = pairs.join(lines.select(F.col("line").alias("a"), F.col("text").alias("one")), "a")
    both = both.join(lines.select(F.col("line").alias("b"), F.col("text").alias("other")), "b")
    linked = both.select("a", "b", "one", "other").mapInArrow(verified, "a long, b long")
    return linked.unionByName(crowd_links(rows, crowds, lines, edits))


def repeated_lines(docs: DataFrame, edits: int = 2, shortest: int = SHORTEST) -> DataFrame:
    """``of, lines``: for each ``doc_id`` with lines that stand earlier, exactly or nearly, their numbers from 0
    and whether an equal line is the earlier one."""
    near = components(near_line_links(docs, edits, shortest).checkpoint())

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                lines = Lines(part.column("text"))
                ids = part.column("doc_id").take(pa.array(lines.text))
                yield pa.RecordBatch.from_arrays([ids, pa.array(lines.number.astype(np.int32)), pa.array(lines.hash.view(np.int64))], names=["of", "number", "line"])

    spots = stored(docs.mapInArrow(places, "of long, number int, line long"))
    place = F.struct("of", "number")
    firsts = spots.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    firsts = firsts.join(near, F.col("line") == F.col("node"), "left").select("line", "first", "n", F.coalesce("least", "line").alias("class"))
    classes = firsts.where("n > 1").select("class").unionByName(near.select(F.col("least").alias("class"))).distinct()
    firsts = firsts.join(classes, "class")
    leading = firsts.groupBy("class").agg(F.min("first").alias("leading"))
    known = firsts.join(leading, "class").select(F.col("line").alias("known"), "leading", "first")
    later = spots.join(known, F.col("line") == F.col("known")).where(place != F.col("leading"))
    return later.groupBy("of").agg(F.collect_set(F.struct("number", (F.col("first") != place).alias("equal"))).alias("lines"))


def without_repeated_lines(docs: DataFrame, edits: int = 2, shortest: int = SHORTEST) -> DataFrame:
    """``docs`` with later copies of lines taken out of ``text``, and ``removed_lines`` and ``near_lines``: how many,
    and how many of them equal no earlier line but are near one.

    Lines end at line feeds. A line goes if an earlier one, by ``doc_id`` and place, is equal, or if both have
    ``shortest`` characters or more and are at most ``edits`` edits apart, directly or through other lines.
    Lines without a word stay. A NULL text stays NULL. Rows that repeat a ``doc_id`` count as one document,
    and lose the same line numbers. An empty table gives an empty result. Columns with the names of the
    two counts are replaced; all others are kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = repeated_lines(texts, edits, shortest)
    gone = F.transform("lines", lambda line: line["number"])
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("numbers", i))
    others = [c for c in docs.columns if c not in ("removed_lines", "near_lines")]
    rest = F.struct(F.lit(0).alias("text"), *(c for c in others if c != "text"))
    whole = docs.select(rest.alias("row"), "text", F.col("doc_id").cast("long").alias("id"))
    joined = whole.join(found, F.col("id").eqNullSafe(F.col("of")), "left").withColumn("numbers", gone)
    text = F.when(F.col("lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return joined.select(
        *(text.alias("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in others),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("removed_lines"),
        F.coalesce(F.size(F.filter("lines", lambda line: ~line["equal"])), F.lit(0)).cast("long").alias("near_lines"),
    )
