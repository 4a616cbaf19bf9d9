"""Near-duplicate classes against the similarity of all pairs, on documents made up for the test."""

from __future__ import annotations

import collections
import random

import pytest

from shopmart.llm import near_duplicates
from shopmart.session import checkpoint_root


def bag(text):
    own = (text or "").split()
    runs = collections.Counter(tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))) if own else collections.Counter()
    return runs


def similar(one, other):
    either = (one | other).total()
    return not either or (one & other).total() >= 0.8 * either


def classes(rows):
    """For each row the number of the first row of its class."""
    bags, group = [bag(text) for _, text in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if group[i] != group[j] and similar(bags[i], bags[j]):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    return group


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    base = draw.choices(words, k=120)
    texts = [" ".join(draw.choices(words, k=draw.randrange(3, 90))) for _ in range(40)]
    for _ in range(60):  # a crowd around one text, in which not all are near the first
        own = list(base)
        for _ in range(draw.randrange(4)):
            own[draw.randrange(120)] = draw.choice(words)
        texts.append(" ".join(own))
    texts += [texts[3].replace(" ", " \n"), texts[3] + " more", "a b " * 300, "a b " * 290, None, "", "  ", "one", "one two"]
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [4 << 20, 4_000])
def test_classes_equal_those_of_all_pairs(spark, rows, monkeypatch, block):
    checkpoint_root(spark)
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", block)
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    expected = classes(rows)
    sizes = collections.Counter(expected)
    got = {tuple(r) for r in near_duplicates.near_classes(table).collect()}
    assert got == {(i, group, sizes[group]) for i, group in enumerate(expected)}
    assert {r["doc_id"] for r in near_duplicates.one_of_each(table).collect()} == set(expected)


def test_different_texts_with_one_id_or_none_stay(spark):
    checkpoint_root(spark)
    texts = ["first text of some words here", "second one says other things now", "third and last of all these texts"]
    rows = [(i, text, "x") for i in (None, 7) for text in texts] + [(None, texts[0], "x"), (7, texts[1], "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, words string")
    got = sorted(r["text"] for r in near_duplicates.one_of_each(table).collect())
    assert got == sorted(texts)
    assert sorted(r["class_size"] for r in near_duplicates.near_classes(table).collect()) == [2, 2, 3, 3, 3, 3, 3, 3]
    nameless = near_duplicates.one_of_each(table.where("doc_id is null"))
    assert sorted(r["text"] for r in nameless.collect()) == sorted(texts)
