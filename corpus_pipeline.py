"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns those that it
keeps, with the same columns; the last returns the pieces of all texts and their places
in sequences. ``run`` writes each stage's result before the next one reads it, so a lost
executor costs at most the stage at hand.

A document without words is rejected by the quality classifier. Extra columns pass
through. Empty tables pass through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import line_dedup, minhash, packing, phrase_index, quality_classifier
from starloom.llm.common import saved, small, words
from starloom.session import read_table

LEAST_QUALITY = 0.3
SIMILAR_PERCENT = 80
PASSAGE_WORDS = 10
SEQUENCE_TOKENS = 2048


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier, learnt from the labelled ones, scores under ``LEAST_QUALITY``."""
    learn = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 != 0
    weights = quality_classifier.fit(docs, read_table(spark, data_dir, "labels"), learn)
    score = "_".join(["quality", *docs.columns])  # longer than any column, so a new name
    scored = quality_classifier.score_quality(docs, weights, output=score)
    return scored.where(F.col(score) >= LEAST_QUALITY).select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut later copies of repeated passages; documents of which nothing is left go."""
    cut = line_dedup.drop_repeated_lines(docs)
    changed = F.col("n_dropped_lines") > 0
    left = cut.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return left.select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies."""
    found = saved(minhash.near_duplicates(docs, SIMILAR_PERCENT), "groups")
    copies = small(saved(found.where("component_id <> doc_id").select("doc_id").distinct(), "copies"))
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = saved(found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    again = F.broadcast(repeated) if repeated.count() < 100_000 else repeated
    single = kept.join(again, kept["doc_id"].eqNullSafe(again["doc_id"]), "left_anti")
    return single.union(kept.join(again, kept["doc_id"].eqNullSafe(again["doc_id"]), "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat ten or more consecutive words of a benchmark item; shorter items are no passages."""
    items = read_table(spark, data_dir, "benchmark")
    long_enough = F.size(words(F.col("text"), phrase_index.CASED_SEPARATORS)) >= PASSAGE_WORDS
    found = phrase_index.contamination(docs, items.where(long_enough))
    leaks = small(saved(found.where("n_hit > 0").select(F.col("doc_id").alias("_id"), "_key").distinct(), "leaks"))
    same = (phrase_index.document_key("doc_id", "text") == leaks["_key"]) & docs["doc_id"].eqNullSafe(leaks["_id"])
    return docs.join(leaks, same, "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize all texts and pack them into sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.pieces(docs, tokenizer, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", cut_repeated_lines),
    ("near dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
