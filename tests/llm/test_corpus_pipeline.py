"""Every stage of the corpus pipeline on made-up rows with repeated rows, null ids and two texts under one id."""

import random

import numpy as np
import pytest

import corpus_pipeline
from changeflow.llm import jobs

SCHEMA = "doc_id long, text string, lang string, source string"


def prose(seed, size=60):
    return " ".join(random.Random(seed).choices([f"word{i}" for i in range(300)], k=size))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Good prose and labelled noise."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    noise = lambda seed: "$$$ ### %%% " * 20 + str(seed)
    rows = [(i, prose(i) if i % 2 else noise(i), "en", "s") for i in range(80)]
    rows += [(None, noise(900), "en", "s"), (None, prose(901), "en", "s"), (7, noise(902), "en", "s"), (903, prose(7), "en", "s"), (7, prose(7), "en", "s"), (905, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).coalesce(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def kept(spark, stage, rows, base=None):
    found = dict(corpus_pipeline.STAGES)[stage](spark, spark.createDataFrame(rows, SCHEMA), base)
    assert found.columns == ["doc_id", "text", "lang", "source"]
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_quality_is_judged_row_by_row(spark, base):
    docs = jobs.table(spark, base, "documents")
    rows = {(r.doc_id, r.text) for r in corpus_pipeline.keep_good(spark, docs, base).collect()}
    assert (None, prose(901)) in rows and (7, prose(7)) in rows
    assert not [r for r in rows if r[1] and "###" in r[1]]


def test_one_row_of_each_text_stays(spark):
    rows = [(1, "a b", "en", "s"), (1, "a b", "en", "s"), (None, "c", "x", "y"), (None, "c", "x", "y"), (None, "d", "x", "y"), (2, "e", "x", "y"), (2, "f", "x", "y"), (0, "ab", "x", "y")]
    assert kept(spark, "exact copies", rows) == sorted([(1, "a b"), (None, "c"), (None, "d"), (2, "e"), (2, "f")], key=str)


def test_one_row_of_each_near_group_stays(spark):
    near = prose(1).replace("word1 ", "changed ", 1)
    rows = [(4, prose(1), "en", "s"), (4, near + " end", "en", "s"), (None, prose(2), "en", "s"), (None, prose(2), "en", "s"), (6, None, "en", "s"), (6, "", "en", "s"), (9, prose(3), "en", "s")]
    got = kept(spark, "near copies", rows)
    assert [i for i, _ in got].count(4) == 1 and len(got) == 5 and (None, prose(2)) in got and (9, prose(3)) in got


def test_personal_data_is_replaced(spark):
    rows = [(1, "mail jo@example.com", "en", "s"), (1, None, None, None)]
    assert kept(spark, "personal data", rows) == [(1, "mail [email]"), (1, None)]


def test_every_kept_text_is_packed_once(spark, base):
    """Two rows hold one text under two ids, and one id has two texts."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(jobs.vocabulary("byte_bpe_50k.json").decode())
    pieces = corpus_pipeline.run(spark, base).collect()
    texts = sorted(tokenizer.decode(np.frombuffer(r.ids, "<u4")[:-1].tolist()) for r in pieces)
    assert texts.count(prose(7)) == 1 and texts.count(prose(901)) == 1 and len(set(texts)) == len(texts)
    assert {prose(i) for i in range(1, 80, 2)} <= set(texts)
