"""The stages of the corpus pipeline, one by one and in a row.  All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _frame(spark, texts: dict[int | None, str | None]):
    return spark.createDataFrame([(i, text, "en", "x", None if text is None else len(text)) for i, text in texts.items()], SCHEMA)


def _prose(draw: random.Random, words: int = 80) -> str:
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus() -> dict[int | None, str | None]:
    """Documents 0 to 99 are prose, 100 to 199 advertise in capitals and signs; then a
    copy, a near copy, a shared passage, a text that repeats itself, and odd rows."""
    draw = random.Random(5)
    texts: dict[int | None, str | None] = {i: _prose(draw) for i in range(100)}
    texts |= {i: " ".join(f"{word.upper()}!!! $$$ {draw.randint(1, 99)}" for word in _prose(draw, 30).split()) for i in range(100, 200)}
    passage = texts[2].split()[10:45]
    texts |= {200: texts[0], 201: texts[1] + " more", 202: " ".join([*_prose(draw).split(), *passage]),
              203: "round and round it goes again until " * 12, 204: None, 205: ""}
    return texts


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("corpus"))
    _frame(spark, corpus).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i in range(200)] + [(0, None, None), (None, 1, 0), (1, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def _kept(stage, spark, texts, folder) -> dict:
    docs = _frame(spark, texts)
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    return {row.doc_id: row for row in kept.collect()}


def test_bad_documents_go(spark, corpus, folder):
    kept = _kept(pipeline.drop_low_quality, spark, corpus, folder)
    assert set(range(100)) <= kept.keys() and not kept.keys() & set(range(100, 200))


def test_repetitive_and_very_short_documents_go(spark, corpus, folder):
    assert corpus.keys() - _kept(pipeline.drop_repetitive, spark, corpus, folder).keys() == {203, 204, 205}


def test_one_document_of_each_group_stays(spark, corpus, folder):
    assert corpus.keys() - _kept(pipeline.keep_one_of_each, spark, corpus, folder).keys() == {200, 201}


def test_passages_that_an_earlier_document_has_are_cut(spark, corpus, folder):
    kept = _kept(pipeline.cut_repeated_passages, spark, corpus, folder)
    assert kept[2].text == corpus[2] and 200 not in kept
    assert kept[202].text.split() == corpus[202].split()[:80] and kept[202].n_chars == len(kept[202].text)
    assert kept[204].text is None and kept[205].text == ""


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES], ids=lambda stage: stage.__name__)
def test_stages_take_odd_and_empty_tables(spark, folder, stage):
    text = _prose(random.Random(6))
    rows = [(None, text, None, None, None, 1, 2.0), (7, text, None, None, None, 1, 2.0), (7, text, None, None, None, 1, 2.0),
            (None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, n_words int, score double")
    out = stage(spark, docs, folder)
    assert stage is pipeline.pack or out.columns == docs.columns
    out.collect()
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_all_stages_in_a_row(spark, corpus, folder):
    packed = {row.doc_id for row in pipeline.run(spark, folder).collect()}
    assert packed == {*range(100), 202}
