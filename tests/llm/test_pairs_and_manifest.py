"""Hard negatives, bit signatures and the manifest on rows made up for the test, against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shopmart.llm import bit_signatures, hard_negatives, merkle_manifest, storage
from shopmart.session import checkpoint_root

VECTORS = "vec_id long, label int, embedding array<float>, id long, i long, score string"
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, hash string, place long, bits string"


def negatives(rows, step):
    """The hard negatives by comparing each anchor with all rows."""
    whole = {r[0]: r for r in rows if r[1] is not None and r[2] is not None and all(v is not None and math.isfinite(v) for v in r[2])}
    ids = np.array(sorted(whole))
    labels = np.array([whole[i][1] for i in ids])
    width = max(len(whole[i][2]) for i in ids)
    x = np.array([[math.floor(256 * float(np.float32(v))) for v in whole[i][2]] + [0] * (width - len(whole[i][2])) for i in ids])
    found = set()
    for a in np.flatnonzero(ids % step == 0):
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found |= {(ids[a], ids[p], k + 1, ids[i], score[p], score[i]) for k, i in enumerate(fits[:3])}
    return found


@pytest.mark.parametrize("spread", [0.05, 3.0])
def test_hard_negatives_in_tight_and_loose_clusters(spark, monkeypatch, spread):
    checkpoint_root(spark)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 40)
    monkeypatch.setattr(hard_negatives, "ROWS", 1_500)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(40, 8))
    rows = [(i, int(draw.integers(3)), (centres[i % 40] * (1 + i % 5) + spread * draw.normal(size=8)).tolist()) for i in range(3_000)]
    rows += [(3_000 + i, i % 3, [0.5] * 8) for i in range(60)]  # copies
    rows += [(4_000, None, [1.0] * 8), (4_001, 1, None), (4_002, 1, [1.0, None]), (4_003, 1, [math.nan]), (4_004, 1, [math.inf]), (4_010, 2, [0.0] * 8), (4_020, 1, []), (4_030, 1, [2.0])]
    table = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], VECTORS)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == negatives(rows, 10)


def test_hard_negatives_of_nothing(spark):
    checkpoint_root(spark)
    table = spark.createDataFrame([], VECTORS)
    assert hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).isEmpty()


def test_narrow_ranges_leave_rows_out():
    """Vectors in tight clusters aren't all scored."""
    draw = np.random.default_rng(1)
    centres = np.repeat(draw.normal(size=(50, 16)), 20, axis=0)
    lengths, unit = hard_negatives.directions(centres + 0.02 * draw.normal(size=centres.shape))
    *_, held = hard_negatives.narrowed(0.95 * lengths * lengths.max(), unit, lengths, lengths.max(), np.sort(unit, axis=0))
    assert (held < len(unit) / 2).mean() > 0.5


def linked_classes(values):
    """For each value the smallest one that links of at most three bits lead to."""
    values, least = sorted(values), {}
    for v in values:
        if v not in least:
            waiting = [v]
            while waiting:
                now = waiting.pop()
                least[now] = v
                waiting += [w for w in values if w not in least and (w ^ now).bit_count() <= 3 and not least.update({w: v})]
    return least


def test_near_fingerprints_under_crowded_keys(spark, monkeypatch):
    checkpoint_root(spark)
    monkeypatch.setattr(bit_signatures, "BLOCK", 40)
    draw = random.Random(3)
    centre = draw.getrandbits(63)
    weak = draw.sample(range(63), 16)
    values = {draw.getrandbits(63) for _ in range(200)}
    values |= {centre ^ sum(1 << b for b in draw.sample(weak, draw.randrange(9))) for _ in range(300)}
    values |= {v ^ (1 << 3) ^ (1 << 40) ^ (1 << 41) for v in list(values)[:50]} | {0, 7, (1 << 63) - 1}
    links = bit_signatures.near_links(spark.createDataFrame([(v,) for v in values], "bits long")).collect()
    group = {v: v for v in values}

    def top(v):
        while group[v] != v:
            v = group[v]
        return v

    for a, b in links:
        assert (a ^ b).bit_count() <= 3
        a, b = sorted((top(a), top(b)))
        group[b] = a
    assert {v: top(v) for v in values} == linked_classes(values)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(9)
    words = "The river Walks under Stones and papers NEVER morning éclair 日本 x1".split()
    rows = [(i, " ".join(draw.choices(words, k=draw.randrange(1, 60))), draw.choice([None, "", "en", "fr", "é"])) for i in range(150)]
    rows += [(200 + i, rows[i][1].replace(" ", " \r\n\t", 2).upper().replace("É", "é"), "en") for i in range(20)]
    rows += [(300, None, "de"), (301, "", "de"), (302, " \x0b\x0c ", None), (303, "one", None), (304, "one two", "en"), (305, "a b c " * 50_000, "en"), (306, "a b c d", "en")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    checkpoint_root(spark)
    rows = [(i, text, lang, None if i % 7 == 0 else f"s{i % 3}", None if text is None else len(text), "h", 1, "b") for i, text, lang in texts]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5)


def test_linked_documents(docs, texts):
    def expected(text):
        small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        own = re.findall(r"[^\x20\x09-\x0D]+", small)
        runs = [" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {i: expected(text) for i, text, _ in texts}
    least = linked_classes(set(prints.values()))
    firsts = {}
    for i in sorted(prints, reverse=True):
        firsts[least[prints[i]]] = i
    got = {tuple(r) for r in bit_signatures.linked_documents(docs).collect()}
    assert got == {(i, f"{p:016x}", firsts[least[p]]) for i, p in prints.items()}
    twice = bit_signatures.linked_documents(docs.unionByName(docs))
    assert twice.count() == 2 * len(texts) and {tuple(r) for r in twice.collect()} == got
    assert bit_signatures.linked_documents(docs.limit(0)).isEmpty()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root of a list of hashes, and the siblings of each on the way up."""
    proofs = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, below in enumerate(under):
            start = i - i % 8
            for leaf in below:
                proofs[leaf].append(("".join(nodes[start:i]), "".join(nodes[i + 1 : start + 8])))
        under = [sum(under[i : i + 8], []) for i in range(0, len(under), 8)]
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def test_manifest(spark, docs):
    rows = [r.asDict() for r in docs.collect()]
    rows.append(rows[3])  # a repeated row has a leaf of its own
    groups = {}
    for row in rows:
        leaf = sha("".join("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in merkle_manifest.COVERED))
        groups.setdefault(row["lang"], []).append((row["doc_id"], leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for _, leaf in sorted(groups[g])]) for g in names]
    root, upper = tree([subroot for subroot, _ in trees])
    expected = sorted(
        (i, leaf, subroot, root, [*proof, *above])
        for g, (subroot, proofs), above in zip(names, trees, upper, strict=True)
        for (i, leaf), proof in zip(sorted(groups[g]), proofs, strict=True)
    )
    twice = docs.unionByName(docs.where(F.col("doc_id") == rows[3]["doc_id"]))
    listed = merkle_manifest.manifest(twice)
    assert sorted((r[0], r[1], r[2], r[3], [tuple(s) for s in r[4]]) for r in listed.collect()) == expected

    changed = docs.where("doc_id != 5").withColumn("n_chars", F.when(F.col("doc_id") == 7, 0).otherwise(F.col("n_chars")))
    failed = {r["doc_id"] for r in merkle_manifest.checked(listed, changed).where("not verified").collect()}
    assert failed == {5, 7}
    assert merkle_manifest.manifest(docs.limit(0)).isEmpty()
    (alone,) = merkle_manifest.manifest(docs.where("doc_id = 5")).collect()
    assert alone["leaf"] == alone["subroot"] == alone["root"] and alone["siblings"] == []


def test_manifest_beside_a_copy(spark, tmp_path, monkeypatch):
    """The copy given to the manifest is checked as one given later, and no row's siblings are stored."""
    monkeypatch.setattr(storage, "checkpoint_root", lambda _: str(tmp_path))
    lang = F.when(F.col("id") % 50 > 0, F.when(F.col("id") == 1, "alone").otherwise("many"))
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), lang.alias("lang"), *[F.lit(None).cast("string").alias(c) for c in ("source", "n_chars", "text")])
    changed = rows.where("doc_id % 3 > 0").withColumn("text", F.when(F.col("doc_id") % 5 == 0, "changed"))
    beside = {r["doc_id"]: str(r) for r in merkle_manifest.checked(merkle_manifest.manifest(rows, beside=changed)).collect()}
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 4000 * 300
    assert {i for i, r in beside.items() if "verified=True" in r} == {i for i in range(4000) if i % 3 and i % 5}
    assert beside == {r["doc_id"]: str(r) for r in merkle_manifest.checked(merkle_manifest.manifest(rows), changed).collect()}
