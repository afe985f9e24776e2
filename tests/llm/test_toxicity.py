"""Toxicity learnt from document labels, on sentences made up for the test: some hold an invented insult."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starloom.llm.toxicity import fit, score_toxicity

INSULTS = ["zorgface", "blarghead", "zorgnose"]


def _rows(n: int) -> list[tuple[int, str, int]]:
    rng = random.Random(4)
    plain = ["".join(rng.choice("aeioumnrst") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    rows = []
    for i in range(n):
        lines = [[rng.choice(plain) for _ in range(rng.randint(3, 12))] for _ in range(rng.randint(1, 9))]
        toxic = int(i % 4 == 0)
        if toxic:
            rng.choice(lines).insert(1, rng.choice(INSULTS))
        rows.append((i, ". ".join(" ".join(line) for line in lines) + ".", toxic))
    return rows


def _learnt(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1.0) for i, t, _ in rows], "doc_id bigint, text string, label string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id bigint, toxic int")
    return docs, fit(docs, labels, F.col("doc_id") % 3 != 1)


def test_held_out_documents_and_their_sentences(spark):
    rows = _rows(600)
    docs, model = _learnt(spark, rows)
    found = {r["doc_id"]: r for r in score_toxicity(docs.where("doc_id % 3 = 1"), model).collect()}
    text, toxic = {i: t for i, t, _ in rows}, {i: y for i, _, y in rows}
    assert sum((r["score"] >= 0.3) == (toxic[i] == 1) for i, r in found.items()) >= 0.97 * len(found)
    spans = [text[i][s["start"] : s["start"] + s["length"]] for i, r in found.items() for s in r["offending"]]
    assert sum(any(w in s for w in INSULTS) for s in spans) >= 0.97 * len(spans) > 30


def test_unseen_form_of_an_insult(spark):
    _, model = _learnt(spark, _rows(600))
    docs = spark.createDataFrame([(1, "Ein ZORGFACED man"), (2, "A plain man")], "doc_id bigint, text string")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    assert scores[1] > 0.3 > scores[2]


def test_odd_texts(spark):
    _, model = _learnt(spark, _rows(200))
    texts = [None, "", " \n ", "!!! ...", "İ" * 50 + ". zorgface", "plain " * 40_000, "again zorgface", "again zorgface"]
    rows = [(i if i else None, t) for i, t in enumerate(texts)]
    found = score_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string"), model).orderBy("doc_id").collect()
    assert [r["score"] for r in found[:4]] == [0, 0, 0, 0]
    assert all(0 <= r["score"] <= 1 for r in found)
    assert [(s["start"], s["length"]) for s in found[4]["offending"]] == [(51, 9)]
    assert found[6]["score"] == found[7]["score"] > 0.3


def test_nothing_to_learn_or_score(spark):
    docs = spark.createDataFrame([(1, "a word")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 5)], "doc_id bigint, toxic int")
    model = fit(docs, labels, F.lit(True))
    assert [r["score"] for r in score_toxicity(docs, model).collect()] == [0]
    assert score_toxicity(docs.where("false"), model).collect() == []
