"""The pipeline on a small corpus made up for the test, against what plain Python expects of each stage; and the mix
and the encoder that it uses."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

import corpus_pipeline
from shopmart.llm import piece_tokens, source_mix
from shopmart.session import checkpoint_root

WORDS = "the and house river walks green table under never morning with paper stones quick reader of was that".split()
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pipeline_result(spark, tmp_path):
    draw = random.Random(2)
    good = {i: " ".join(draw.choices(WORDS, k=60)) + "." for i in range(120)}
    bad = {i: " ".join(draw.choices(WORDS, k=60)).upper().replace(" ", "!! $ ") for i in range(200, 260)}
    banner = "This very line stands at the top of several pages"
    texts = good | bad
    for i in range(10, 20):
        texts[i] = f"{banner}\n{texts[i]}"
    texts[300], texts[301] = texts[0], texts[1]  # exact copies
    near = good[2].split()
    texts[302] = "Preface\n" + " ".join([*near[:59], "other."])
    rows = [(i, text, "en", "web", len(text)) for i, text in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    marks = [(i, int(i not in bad), 0) for i in texts]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    expected = {i: text for i, text in good.items()}
    expected[10] = texts[10]  # the first page keeps the banner
    library = sentencepiece.SentencePieceProcessor(model_file=model_file())
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: r["text"] for r in got} == expected
    assert len(got) == len(expected)
    for r in got:
        assert r["n_chars"] == len(r["text"]) and r["decoded"] == r["text"]
        assert r["token_ids"] == library.encode(r["text"], add_eos=True)


def test_repeated_rows_share_what_a_budget_has_left(spark):
    checkpoint_root(spark)
    rows = [(1, "four words stand here", "a")] * 1_000 + [(i, "two words", "b") for i in range(2, 1_002)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    taken = {r["source_size"]: r for r in source_mix.words_taken(docs).groupBy("source_size").agg({"taken": "sum", "target": "max"}).collect()}
    assert all(abs(r["sum(taken)"] - r["max(target)"]) <= 1 for r in taken.values())
    assert taken[4_000]["sum(taken)"] == 2_000
    assert source_mix.words_taken(docs).exceptAll(source_mix.words_taken(docs.repartition(5))).isEmpty()


def test_a_wrong_merge_is_an_error():
    with open(model_file(), "rb") as file:
        tool = piece_tokens.PieceEncoder(file.read())
    tool.order.pop("▁the")
    with pytest.raises(ValueError, match="merged"):
        tool.encode(["under the table"])
