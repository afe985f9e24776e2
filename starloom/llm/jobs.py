"""Named jobs over the documents of a data folder, one per operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    backoff_model,
    language,
    line_dedup,
    minhash,
    packing,
    phrase_index,
    quality_classifier,
    quality_rules,
    sharding,
    token_alignment,
    token_counts,
    toxicity,
)
from starloom.session import read_table


def documents_by_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word and line counts and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.quality_rules(docs)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words repeat ten-word passages of the benchmark, and whose."""
    docs, benchmark = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = phrase_index.contamination(docs, benchmark)
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-copies (similarity 0.85 over five-word shingles); one of each group is kept."""
    found = minhash.near_duplicates(read_table(spark, data_dir, "documents"), percent=85)
    return found.withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with later copies of repeated passages cut from its text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in sixteen shards of near-equal bytes; equal texts stay together."""
    placed = sharding.balanced_shards(read_table(spark, data_dir, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds 4096 tokens."""
    model = f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    counted = token_counts.count_tokens(read_table(spark, data_dir, "documents"), model)
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces and their places in training sequences of at most 2048 tokens."""
    model = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return packing.pack(packing.pieces(read_table(spark, data_dir, "documents"), model, 2048), 2048)


def _fold(doc_id: str = "doc_id") -> Column:
    """One of five parts of all documents, by id; models learn from four."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance to be of good quality, learnt from labelled ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    weights = quality_classifier.fit(docs, labels, _fold() != 0)
    scored = quality_classifier.score_quality(docs.select("doc_id", "text"), weights)
    return scored.select("doc_id", (_fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learnt from those whose language is given."""
    docs = read_table(spark, data_dir, "documents")
    found = language.identify(docs, language.fit(docs, _fold() != 0))
    return found.select("doc_id", (_fold() == 0).alias("held_out"), "lang_pred", "score")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under a word model learnt from four fifths of them."""
    held_out = _fold() == 1
    scored, model = backoff_model.score(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance to be toxic, learnt from labelled ones, and how many of its sentences offend."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    part = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4
    scored = toxicity.score_toxicity(docs, toxicity.fit(docs, labels, part != 2))
    return scored.select(
        "doc_id", (part == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        F.size("offending").cast("long").alias("n_offending"),
    )


def document_token_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary match in every document, by count and as a checksum."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents")
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = token_alignment.token_groups(docs, *files).select("doc_id", "n_a", "n_b", "n_groups", digest, "links")
    found = token_alignment.with_link_figures(aligned, *files)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
