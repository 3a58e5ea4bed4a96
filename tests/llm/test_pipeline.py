"""Stages of the corpus pipeline on small tables; all texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_texts_stay_where_no_language_is_given(spark):
    texts = ["some words", None, "12 !", "", "\u4e2d\u6587", "\u00e9"]
    docs = spark.createDataFrame([(i, t, None, "a", 1) for i, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 4, 5]


def test_different_texts_that_share_an_id_are_judged_apart(spark):
    text, other, third = (" ".join(f"{name}{i}" for i in range(60)) for name in ("word", "other", "third"))
    rows = [(1, text), (2, text), (2, other), (3, third), (3, third), (4, other), (None, text), (None, text)]
    docs = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        [(1, text), (2, other), (3, third), (0, text), (0, text)])


def test_the_predicted_language_decides(spark, monkeypatch):
    english, german = ("the cat and the dog went to their house in the morning " * 9, "der hund und die katze gingen nach hause " * 9)
    rows = [(1, english, "en"), (2, german, "de"), (3, german[20:], None), (4, "\u4e2d\u6587 \u6587\u5b57 " * 60, "en"), (5, "\u4e2d", "en")]
    docs = spark.createDataFrame([(i, t, lang, "a", 1) for i, t, lang in rows], SCHEMA)
    prototypes = corpus_pipeline.learn_prototypes(docs.filter("doc_id < 3"))
    monkeypatch.setattr(corpus_pipeline, "learn_prototypes", lambda docs: prototypes)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert {r.doc_id: r.lang for r in kept} == {1: "en", 2: "de", 3: "de", 5: "en"}


def test_personal_data_goes_and_the_rest_stays(spark):
    docs = spark.createDataFrame([(1, "write to jo@example.com", "en", "a", 5), (2, None, None, None, None)], SCHEMA)
    got = corpus_pipeline.hide_personal_data(spark, docs, "").collect()
    assert [tuple(r) for r in got] == [(1, "write to <email>", "en", "a", 16), (2, None, None, None, None)]


def test_the_whole_pipeline_on_odd_and_empty_tables(spark, odd_dir, tmp_path):
    packed = corpus_pipeline.run(spark, odd_dir)
    assert packed.count() > 0
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).filter("`sum(length)` > 4096").isEmpty()
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
