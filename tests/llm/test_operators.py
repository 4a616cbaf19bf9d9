"""Each operator on small documents made up for the test, odd rows among them, against plain Python."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pytest
import sentencepiece

from shopmart.llm import (
    language_chain,
    lexicon_fingerprints,
    line_frequency,
    near_duplicates,
    near_lines,
    piece_tokens,
    quality_gaussians,
    repeated_passages,
    source_mix,
    toxicity_votes,
)
from shopmart.session import checkpoint_root

# Column names that operators use inside stand here as extra columns.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, row string, key string, of long, score string"


def made_up(n: int, words: str, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(words.split()) for _ in range(n))


ENGLISH = "the and house river walks green table under never morning with paper stones quick reader of was that"
FRENCH = "le une maison rivière marche verte sous jamais matin avec papier pierres rapide lecteur du était que dans"


@pytest.fixture(scope="module")
def texts():
    long = made_up(120, ENGLISH, 1) + "\n" + made_up(60, ENGLISH, 2)
    changed = long.replace(long.split()[70], "changed", 1)
    rows = [(i, made_up(40 + 7 * i, ENGLISH if i % 2 else FRENCH, 100 + i)) for i in range(24)]
    rows += [(30, long), (31, long), (32, changed), (33, None), (34, ""), (35, " \t\n "), (36, "one"), (37, "日本語 😀\r\n\n x")]
    rows += [(38, "word " * 4_000 + "\n"), (39, "A line of more than thirty characters 1\nunique seven"), (40, "A line of more than thirty characters 2\n" + made_up(9, FRENCH, 5))]
    rows += [(41, "x y " + " ".join(long.split()[20:80]) + " z"), (36, "one"), (None, "no id here")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    checkpoint_root(spark)
    rows = [(i, t, "fr" if i is not None and i < 24 and i % 2 == 0 else "en", None if i == 33 else f"s{(i or 0) % 3}", 1, 2, "r", "k", 3, "s") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark, docs):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return [w.decode() for w in (text or "").encode().split()]


def test_mix_meets_targets_and_repeats(docs, nothing):
    rows = source_mix.words_taken(docs).collect()
    assert len(rows) == docs.count()
    assert source_mix.words_taken(docs).exceptAll(source_mix.words_taken(docs)).isEmpty()
    assert all(row["taken"] <= 3 * row["size"] for row in rows)
    taken = collections.Counter()
    for row in rows:
        taken[row["source_size"], row["target"]] += row["taken"]
    assert all(abs(got - target) <= 2 for (_, target), got in taken.items())
    assert abs(sum(target for _, target in taken) - sum(row["size"] for row in rows)) < 1e-6
    assert source_mix.words_taken(nothing).count() == 0
    assert source_mix.mixed_documents(docs).columns == docs.columns


def test_document_counts(docs, texts, nothing):
    got = {(r["doc_id"], r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) for r in line_frequency.judged_documents(docs).collect()}

    def expected(text):
        own = words(text)
        runs = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        counts = collections.Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        return len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(covered)

    assert got == {(i, *expected(text)) for i, text in texts}
    assert line_frequency.judged_documents(nothing).count() == 0


def test_host_lines_do_not_count(spark):
    banner = made_up(60, FRENCH, 9)
    rows = [(i, banner + "\n" + made_up(4, ENGLISH, i), "h") for i in range(12)] + [(99, banner + " once", "h"), (100, banner, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"] for r in line_frequency.judged_documents(docs, most_documents=5).collect() if r["kept"]}
    assert kept == {99, 100}


def test_common_lines_are_a_share_of_the_host(spark):
    banner = made_up(60, FRENCH, 9)
    rows = [(i, (banner + "\n" if i < 15 else "") + f"page {chr(97 + i % 26) * (1 + i // 26)}", host) for host, n in (("small", 40), ("large", 2_000)) for i in range(n)]
    docs = spark.createDataFrame([(k, *row[1:]) for k, row in enumerate(rows)], "doc_id long, text string, source string")
    left = {r["doc_id"]: r["content_left"] for r in line_frequency.judged_documents(docs).collect()}
    assert all(left[i] < 0.1 for i in range(15)) and all(left[i] == 1 for i in range(15, 2_040))


def test_texts_without_common_lines(spark, docs, nothing):
    rows = [(i, f"Home | News {i}\n\nabout {chr(97 + i)}", "h", "x") for i in range(12)] + [(0, "Home | News 7\nelsewhere", "other", "y"), (50, None, "h", "z")]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string, gone string")
    got = sorted((r["gone"], r["doc_id"], r["text"]) for r in line_frequency.without_common_lines(pages).collect())
    assert got == [*(("x", i, f"\nabout {chr(97 + i)}") for i in range(12)), ("y", 0, "Home | News 7\nelsewhere"), ("z", 50, None)]
    assert line_frequency.without_common_lines(docs).count() == docs.count() and line_frequency.without_common_lines(nothing).count() == 0


def test_tokens_equal_the_library(docs, texts, nothing):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    for row in piece_tokens.encoded(docs, file).collect():
        ids = library.encode(row["text"] or "", add_eos=True)
        assert (row["token_ids"], row["decoded"]) == (ids, library.decode(ids))
    tool = piece_tokens.encoder(open(file, "rb").read())
    assert all(tool.merge(part) == library.encode("\n" + part.replace("▁", " "))[2:] for part in ("▁morning", "▁▁▁x", "walks.", "é😀"))
    assert piece_tokens.encoded(nothing, file).count() == 0


def test_short_and_long_parts_merge_alike():
    tool = piece_tokens.encoder(open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read())
    parts = ["▁", "▁aaaaaaa", "▁banananana", "▁" + "morning" * 6, "é😀é", "▁x9f3e-77b0", "▁internationalisation"]
    assert all(tool.merged_short(part) == tool.merged_long(part) for part in parts)
    assert all(tool.merge(part) == tool.library.encode("\n" + part.replace("▁", " "))[2:] for part in [*parts, "▁" + "morning" * 9])


def test_repeated_passages(docs, texts, nothing):
    got = sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["n_words"], r["n_removed"], r["kept"]) for r in repeated_passages.without_repeats(docs).collect())
    runs = collections.Counter(tuple(own[i : i + 35]) for own in (words(t) for _, t in texts) for i in range(len(own) - 34))
    expected = []
    for i, text in texts:
        own = words(text)
        gone = {at + k for at in range(len(own) - 34) if runs[tuple(own[at : at + 35])] > 1 for k in range(35)}
        expected.append((i if i is not None else -1, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    assert got == sorted(expected)
    assert repeated_passages.without_repeats(nothing).count() == 0


def test_near_duplicates(docs, nothing):
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_classes(docs).collect()}
    assert classes[30] == classes[31] == classes[32] == 30
    assert classes[33] == classes[34] == classes[35] == 33
    assert all(classes[i] == i for i in range(24))
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id between 30 and 36").collect()) == [30, 33, 36]
    assert near_duplicates.near_classes(nothing).count() == 0


def test_near_lines(docs, texts, nothing):
    rows = {r["doc_id"]: r for r in near_lines.without_repeated_lines(docs).collect()}
    assert rows[39]["text"] == dict(texts)[39]
    assert rows[40]["text"] == dict(texts)[40].split("\n")[1] and rows[40]["near_lines"] == 1
    assert rows[31]["text"] == "" and rows[31]["removed_lines"] == 2 and rows[31]["near_lines"] == 0
    assert rows[33]["text"] is None and rows[35]["text"] == " \t\n "
    assert near_lines.without_repeated_lines(nothing).count() == 0


def test_short_near_lines(spark):
    lines = ["See also: maps", "See also, maps.", "Read the news", "Read the new", "Call us today", "Yes.", "Yet.", "Call us to pay"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    gone = {r["doc_id"] for r in near_lines.without_repeated_lines(docs).collect() if r["near_lines"]}
    assert gone == {1, 3, 7}


def test_lines_of_one_pattern(spark, monkeypatch):
    """Lines that differ only in a number, some within two edits of another and some not, against all pairs."""
    checkpoint_root(spark)
    monkeypatch.setattr(near_lines, "CROWD", 50)
    draw = random.Random(6)
    numbers = {f"{draw.randrange(10**6):06d}" for _ in range(400)} | {f"{draw.randrange(10**9):09d}" for _ in range(200)}
    lines = [f"Order number {n} was shipped from the warehouse today" for n in sorted(numbers)]
    group = list(range(len(lines)))
    for i in range(len(lines)):
        for j in np.flatnonzero(near_lines.within_edits([lines[i]] * i, lines[:i], 2)):
            old, new = max(group[i], group[j]), min(group[i], group[j])
            if old != new:
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(4)
    kept = {r["doc_id"] for r in near_lines.without_repeated_lines(docs).collect() if r["text"]}
    assert kept == set(group) and 1 < len(kept) < len(lines)


def test_any_change_of_lexicon_terms_changes_the_fingerprint(spark):
    pool = [f"term{i}" for i in range(400)]
    draw = random.Random(1)
    texts = [" ".join(draw.sample(pool, 150)) for _ in range(60)]
    pairs = [(i, text, text.replace(text.split()[70], next(w for w in pool if w not in text.split()))) for i, text in enumerate(texts)]
    rows = spark.createDataFrame(pairs, "doc_id long, text string, other string")
    terms = lexicon_fingerprints.lexicon(rows, most=1.0)
    marks = lexicon_fingerprints.with_fingerprints(rows, terms, {"text": "a", "other": "b"}).collect()
    assert len(terms) == 400 and all(r["a"] != r["b"] for r in marks)


def test_edit_distance_in_a_band():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    draw = random.Random(4)
    pairs = [tuple("".join(draw.choice("abé") for _ in range(draw.randrange(9))) for _ in "ab") for _ in range(2_000)]
    for edits in (1, 2, 4):
        assert near_lines.within_edits([a for a, _ in pairs], [b for _, b in pairs], edits).tolist() == [distance(a, b) <= edits for a, b in pairs]


def test_fingerprints(docs, nothing):
    pairs = lexicon_fingerprints.with_next_text(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), each=5)
    rows = sorted(pairs.collect())
    assert [r["next_text"] for r in rows] == [r["text"] for r in rows[1:] + rows[:1]]
    terms = lexicon_fingerprints.lexicon(docs)
    prints = {r["doc_id"]: r["mark"] for r in lexicon_fingerprints.with_fingerprints(docs.select("doc_id", "text"), terms, {"text": "mark"}).collect()}
    assert prints[30] == prints[31] != prints[1] and prints[33] == prints[34]
    assert lexicon_fingerprints.with_next_text(nothing).count() == 0


def test_fingerprints_take_all_terms(spark):
    pairs = [(f"only{i}", "") for i in range(40)] + [(f"one{i} two{i}", f"one{i} other{i}") for i in range(40)]
    rows = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "doc_id long, text string, other string")
    terms = lexicon_fingerprints.lexicon(rows.select("text").union(rows.select("text")), most=1.0)
    assert len(terms) == 40 + 80
    marks = lexicon_fingerprints.with_fingerprints(rows, terms, {"text": "a", "other": "b"})
    assert all(r["a"] != r["b"] for r in marks.collect())


def test_fingerprints_of_very_long_texts(spark):
    long = " ".join(f"w{i}" for i in range(40_000))
    pairs = [(long, ""), (long, long.replace("w", "v")), (long, long + " end"), ("", "")]
    rows = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "doc_id long, text string, other string")
    terms = lexicon_fingerprints.lexicon(rows, most=1.0)
    marks = lexicon_fingerprints.with_fingerprints(rows, terms, {"text": "a", "other": "b"})
    near = [r[0] for r in marks.orderBy("doc_id").select(lexicon_fingerprints.likeness(marks["a"], marks["b"])).collect()]
    assert near[0] == 0 and near[1] < 0.1 and 0.8 < near[2] and near[3] == 1


def test_quality_on_held_out_rows(spark, nothing):
    good = [(i, made_up(30 + i % 50, ENGLISH, i) + ".", 1) for i in range(200)]
    bad = [(i, made_up(30 + i % 50, ENGLISH, i).upper().replace(" ", "!! $ "), 0) for i in range(200, 300)]
    docs = spark.createDataFrame([*good, *bad, (999, None, 1), (1000, "", None)], "doc_id long, text string, quality int")
    found = quality_gaussians.scored(docs.drop("quality"), docs.select("doc_id", "quality"), docs["doc_id"] % 2 == 0)
    scores = {r["doc_id"]: r["score"] for r in found.collect()}
    assert all((scores[i] >= 0.3) == bool(label) for i, _, label in [*good, *bad] if i % 2)
    assert all(0 <= score <= 1 for score in scores.values()) and len(scores) == 302
    assert quality_gaussians.scored(nothing, docs.select("doc_id", "quality")).count() == 0


def test_toxicity_on_held_out_rows(spark, nothing):
    # Made-up words of abuse begin with "grumf".
    rows = [(i, made_up(60, ENGLISH, i) + (f" grumf{'aeiou'[i % 5]}" if i % 6 == 0 else ""), int(i % 6 == 0)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (999, None, 0)], "doc_id long, text string, toxic int")
    found = toxicity_votes.scored(docs.drop("toxic"), docs.select("doc_id", "toxic"), docs["doc_id"] % 4 != 0)
    scores = {r["doc_id"]: r["score"] for r in found.collect()}
    assert all((scores[i] >= 0.3) == bool(label) for i, _, label in rows if i % 4 == 0)
    assert toxicity_votes.scored(nothing, docs.select("doc_id", "toxic")).count() == 0


def test_languages(docs, nothing):
    found = {r["doc_id"]: r["language"] for r in language_chain.identified(docs, docs["doc_id"] % 3 != 0).collect()}
    assert all(found[i] == ("en" if i % 2 else "fr") for i in range(24))
    assert found[33] == found[34] == found[35] == "und"
    assert language_chain.identified(nothing).count() == 0
