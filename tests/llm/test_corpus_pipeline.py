"""Each stage of the corpus pipeline on a few made-up documents, with odd rows and columns named like the stages' own."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from edpanel.llm import jobs

OTHERS = ["sum", "found", "toxicity", "cut", "token_ids", "contamination", "contamination_found", "row"]


def _words(seed, n, kinds=500):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(kinds)}" for _ in range(n))


TEXTS = {
    1: _words(1, 80), 2: _words(1, 80), 3: _words(1, 79) + " changed",  # copies and a near copy
    4: _words(4, 60) + " " + _words(5, 55), 5: _words(6, 40) + " " + _words(5, 55), 6: _words(5, 55),  # a shared passage
    7: _words(7, 30) + " " + _words(8, 12), 8: None, 9: "", 10: "one", 11: "one",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with the documents, benchmark and labels tables."""
    path = str(tmp_path_factory.mktemp("corpus"))
    toxic = {100 + i: _words(i, 40, 30) + " vile nasty" * 3 for i in range(20)}
    clean = {200 + i: _words(i + 50, 40, 30) for i in range(60)}
    docs = spark.createDataFrame([(k, t, "en", "made up", len(t or "")) for k, t in {**TEXTS, **toxic, **clean}.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.select("*", *(F.lit("kept").alias(name) for name in OTHERS)).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("item", _words(8, 12))], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(k, 1, int(k < 200)) for k in {**toxic, **clean}]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("name, gone", [
    ("toxicity", set(range(100, 120))),
    ("near duplicates", {2, 3, 11}),  # equal short texts are copies too
    ("repeated passages", {2, 6}),
    ("benchmark passages", {7}),
    ("byte-pair encoding", set()),
])
def test_stage_drops_what_it_should_and_keeps_other_columns(spark, folder, name, gone):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert found.columns[:len(docs.columns)] == docs.columns
    rows = {r.doc_id: r for r in found.collect()}
    before = {r.doc_id for r in docs.collect()}
    assert before - rows.keys() == gone
    assert all(r[c] == "kept" for r in rows.values() for c in OTHERS)
    assert rows[8].text is None and rows[9].text == ""
    if name == "repeated passages":
        assert rows[5].text == _words(6, 40) and rows[5].n_chars == len(rows[5].text) and rows[4].text == TEXTS[4]
    if name == "byte-pair encoding":
        assert all(r.decodes_to_text and len(r.token_ids_) == r.n_tokens for r in rows.values())


def test_run_applies_all_stages(spark, folder):
    found = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert found & TEXTS.keys() == {1, 4, 5, 8, 9, 10}


def test_jobs_return_their_columns(spark, folder):
    assert jobs.document_languages(spark, folder).columns == ["doc_id", "held_out", "lang_pred", "score", "accepted"]
    assert jobs.toxic_documents(spark, folder).columns == ["doc_id", "held_out", "score", "predicted"]
    assert jobs.near_duplicate_documents(spark, folder).columns == ["doc_id", "n_shingles", "component_id"]
    assert jobs.benchmark_contamination(spark, folder).where("contaminated").first().doc_id == 7


def test_few_texts_go_to_a_worker_at_a_time(spark):
    setting = corpus_pipeline.BATCH_SETTING
    before = spark.conf.get(setting)
    try:
        for given, kept in [("10000", "1000"), ("0", "1000"), ("200", "200")]:
            spark.conf.set(setting, given)
            corpus_pipeline.limit_batches(spark)
            assert spark.conf.get(setting) == kept
    finally:
        spark.conf.set(setting, before)
