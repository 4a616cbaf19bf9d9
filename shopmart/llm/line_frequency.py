"""Quality rules: basic counts per document, and lines that a host repeats over many documents.

Menus, notices and banners stand in many documents of a host. Lines are normalised (lower case,
white space and digits evened out) and hashed, and for each host the different documents with a line
are counted. Lines above a share of the host's documents don't count as content. A document with too little content left
is rejected. Exact copies of a document count once, so a text isn't taken for a banner because it
was copied. All of it runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def _lines(text: Column) -> Column:
    """The lines that have a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))


def normalised(line: Column) -> Column:
    """Lower case, single spaces between words and none around them, every number as 0."""
    return F.lower(F.regexp_replace(F.trim(F.regexp_replace(line, SPACE, " ")), "[0-9]+", "0"))


def repeated_runs(words: Column, count: Column) -> Column:
    """The runs of three words as sorted numbers, and a mask of their lowest bits.

    The lowest bits of a number are the run's position, the others are from its hash, so equal runs
    are neighbours. A text of 16 million words leaves 40 bits for the hash.
    """
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(count)).cast("int")) - 1
    return F.struct(
        low.alias("low"),
        F.sort_array(
            F.transform(
                F.slice(words, 1, F.greatest(count - 2, F.lit(0)).cast("int")),
                lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))
                .bitwiseAND(F.bitwise_not(low))
                .bitwiseOR(i.cast("long")),
            )
        ).alias("runs"),
    )


def document_counts(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    ``word_chars`` counts the characters in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and ``n_repeat_words`` the words in
    runs of three that the text has at least twice. A NULL text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    steps = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.filter(F.split("text", SPACE), lambda word: word != "").alias("words"),
        _lines(F.col("text")).alias("lines"),
        F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    steps = steps.select(
        "doc_id",
        "words",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    steps = steps.withColumn("sorted", repeated_runs(F.col("words"), F.col("n_words"))).drop("words")
    low, runs = F.col("sorted.low"), F.col("sorted.runs")
    again = F.filter(
        runs,
        lambda x, i: (x.bitwiseOR(low) == F.get(runs, i - 1).bitwiseOR(low)) | (x.bitwiseOR(low) == F.get(runs, i + 1).bitwiseOR(low)),
    )
    steps = steps.withColumn("at", F.sort_array(F.transform(again, lambda x: x.bitwiseAND(low))))
    at = F.col("at")
    covered = F.transform(at, lambda p, i: F.coalesce(F.least(F.get(at, i + 1) - p, F.lit(3)), F.lit(3)))
    return steps.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, x: total + x).alias("n_repeat_words"),
    )


def host_lines(docs: DataFrame, most_documents: int, most_share: float) -> DataFrame:
    """``doc_id, host, line, chars, common``: each line with a word as a hash, its characters, and whether more
    than ``most_documents`` different documents of its host, and more than ``most_share`` of them, have it."""
    texts = docs.select("doc_id", F.col("source").alias("host"), F.xxhash64("text").alias("content"), "text")
    lines = texts.select(
        "doc_id",
        "host",
        "content",
        F.explode(
            F.transform(
                _lines(F.col("text")),
                lambda line: F.struct(F.xxhash64(normalised(line)).alias("line"), F.length(line).alias("chars")),
            )
        ).alias("one"),
    ).select("doc_id", "host", "content", "one.*")
    sizes = (
        texts.where(F.col("text").isNotNull()).groupBy("host", "content").agg(F.lit(1).alias("one"))
        .groupBy(F.col("host").alias("sized_host")).agg(F.count("*").alias("of_host"))
    )
    common = (
        lines.groupBy("host", "line", "content").agg(F.lit(1).alias("one"))
        .groupBy("host", "line").agg(F.count("*").alias("documents"))
        .where(F.col("documents") > most_documents)
        .join(sizes, F.col("host").eqNullSafe(F.col("sized_host")))
        .where(F.col("documents") > most_share * F.col("of_host"))
        .select(F.col("host").alias("common_host"), F.col("line").alias("common_line"))
    )
    found = F.col("host").eqNullSafe(F.col("common_host")) & (F.col("line") == F.col("common_line"))
    return lines.join(common, found, "left").select("doc_id", "host", "line", "chars", F.col("common_line").isNotNull().alias("common"))


def host_line_characters(docs: DataFrame, most_documents: int, most_share: float) -> DataFrame:
    """``doc_id, line_chars, host_chars``: characters in the document's lines, and in those of them that are
    common in its host."""
    return host_lines(docs, most_documents, most_share).groupBy("doc_id").agg(
        F.sum("chars").alias("line_chars"),
        F.sum(F.when(F.col("common"), F.col("chars")).otherwise(0)).alias("host_chars"),
    )


def without_common_lines(docs: DataFrame, most_documents: int = 10, most_share: float = 0.01) -> DataFrame:
    """``docs`` with the lines taken out of ``text`` that are common in the document's ``source``: those that
    ``judged_documents`` doesn't count as content. Other lines, columns and repeated rows stay, and so does a
    NULL text."""
    common = host_lines(docs, most_documents, most_share).where("common")
    common = common.groupBy(F.col("doc_id").alias("of"), "host").agg(F.collect_set("line").alias("gone"))
    rows = docs.select(F.struct("*").alias("whole"))
    own = F.col("whole.doc_id").eqNullSafe(F.col("of")) & F.col("whole.source").eqNullSafe(F.col("host"))
    left = F.filter(F.split("whole.text", "\n"), lambda line: ~F.array_contains("gone", F.xxhash64(normalised(line))))
    text = F.when(F.col("gone").isNull(), F.col("whole.text")).otherwise(F.array_join(left, "\n"))
    return rows.join(common, own, "left").select(*((text if c == "text" else F.col(f"whole.`{c}`")).alias(c) for c in docs.columns))


def judged_documents(docs: DataFrame, most_documents: int = 10, least_left: float = 0.3, most_share: float = 0.01) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated runs of three. ``kept``:
    not that, and at least ``least_left`` of the characters in its lines are left without the lines
    that more than ``most_share`` of the different documents of the same ``source`` have, and more than
    ``most_documents`` of them. NULL texts count as empty and
    fail; a NULL source is a host of its own. Rows that repeat a document's id are judged one by one
    on their counts and together on their lines. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text", "source")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.coalesce(1 - F.col("host_chars") / F.col("line_chars"), F.lit(0.0))
    lines = host_line_characters(docs, most_documents, most_share).withColumnRenamed("doc_id", "of")
    return (
        document_counts(docs)
        .join(lines, F.col("doc_id").eqNullSafe(F.col("of")), "left")
        .select(
            *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
            failed.alias("base_failed"),
            (~failed & (left >= least_left)).alias("kept"),
            left.alias("content_left"),
        )
    )
