"""Every stage of the corpus pipeline, on a small corpus made up for the test.

The documents have extra columns named like those that the operators use themselves.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import language, quality_classifier

EXTRA = ["_id", "_lang", "_lines", "_d", "_o", "_quality", "score", "row", "lines", "_key", "_n"]


def _sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("aeinrst") for _ in range(6)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(6)
    texts = {i: "\n".join(_sentence(rng, 30) for _ in range(4)) for i in range(200)}
    for i in range(100, 140):
        texts[i] = "ab " * 60
    passage, item = _sentence(rng, 60), _sentence(rng, 14)
    texts[150] += "\n" + passage
    texts[151] += "\n" + passage
    texts[160] = texts[8] + " more"
    texts[170] += "\n" + item
    texts |= {180: "the", 181: "", 182: None}
    labels = [(i, int(not 100 <= i < 140)) for i in range(200) if i not in (180, 181, 182)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "xx", "s") for i, t in texts.items()], "doc_id bigint, text string, lang string, source string")
    docs = docs.withColumn("n_chars", F.length("text").cast("long")).withColumns({c: F.lit(7) for c in EXTRA})
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, item), (2, _sentence(rng, 1)), (3, texts[3].split()[0]), (4, None)]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, texts


def _ids(df):
    return {r["doc_id"] for r in df.select("doc_id").collect()}


def test_quality_stage(spark, corpus):
    folder, docs, texts = corpus
    kept = corpus_pipeline.keep_good_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    assert kept.select("_quality").distinct().collect() == [(7,)]
    gone = _ids(docs) - _ids(kept)
    assert set(range(100, 140)) | {181, 182} <= gone <= set(range(100, 140)) | {180, 181, 182}


def test_line_stage(spark, corpus):
    folder, docs, texts = corpus
    cut = corpus_pipeline.cut_repeated_lines(spark, docs.where("doc_id >= 140"), folder)
    assert cut.columns == docs.columns
    found = {r["doc_id"]: r for r in cut.collect()}
    assert found[150]["text"] == texts[150]
    assert found[151]["text"] == texts[151].rsplit("\n", 1)[0]
    assert found[151]["n_chars"] == len(found[151]["text"]) and found[151]["_lines"] == 7


def test_copies_and_benchmark_stages(spark, corpus):
    folder, docs, _ = corpus
    good = docs.where("doc_id < 100 or doc_id >= 140")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, good, folder)
    assert kept.columns == docs.columns and _ids(good) - _ids(kept) == {160}
    clean = corpus_pipeline.drop_benchmark_passages(spark, good, folder)
    assert clean.columns == docs.columns and _ids(good) - _ids(clean) == {170}


def test_packing_stage(spark, corpus):
    folder, docs, _ = corpus
    packed = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    assert {r["doc_id"] for r in packed} == _ids(docs)
    assert max(r["offset"] + r["length"] for r in packed) <= corpus_pipeline.SEQUENCE_TOKENS


def test_models_read_no_extra_columns(spark, corpus):
    folder, docs, _ = corpus
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    assert language.identify(docs, language.fit(docs, F.lit(True))).count() == 200
    assert quality_classifier.score_quality(docs, quality_classifier.fit(docs, labels, F.lit(True))).count() == 200
