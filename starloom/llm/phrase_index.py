"""Benchmark decontamination with a distributed positional inverted index.

The index stores, for every term that the test phrases use, its postings: which
training text holds it and at which word position. A phrase is found by
intersecting its terms' postings, each shifted by the term's offset in the
phrase, beginning with the two rarest terms, so that frequent words are looked
up only in texts where the rare ones already line up.

Everything is built-in Spark expressions. A document is known by its id and a
hash of id and text; rows alike in both are one document repeated and get the
same result. A null or empty text has no words; a null or empty item matches
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import lower_ascii, saved, small, words

#: Words are runs of ASCII letters and digits and of any non-ASCII characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CASED_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
DOCUMENT = ["doc_id", "_key"]


def document_key(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id), F.col(text))


@dataclass(frozen=True)
class PhraseIndex:
    """``phrases``: phrase_id, offset, term_id, size, rank (0 the rarest). ``postings``: document, position, term_id."""

    phrases: DataFrame
    postings: DataFrame


def _lower_word(word: Column) -> Column:
    return F.when(word.rlike("[A-Z]"), lower_ascii(word)).otherwise(word)


def phrase_windows(items: DataFrame, window: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """item_id, words: each run of ``window`` consecutive words, or all words of a shorter item."""
    found = items.select(F.col(item_id).alias("item_id"), words(lower_ascii(F.col(text)), SEPARATORS).alias("_w"))
    last = F.greatest(F.size("_w") - window, F.lit(0)) + 1
    starts = F.explode(F.sequence(F.lit(1), last))
    return (
        found.where(F.size("_w") > 0)
        .select("item_id", "_w", starts.alias("_at"))
        .select("item_id", F.slice("_w", F.col("_at"), F.lit(window)).alias("words"))
    )


def build_index(docs: DataFrame, phrases: DataFrame, doc_id: str = "doc_id", text: str = "text") -> PhraseIndex:
    """Postings of the terms in ``phrases`` (phrase_id, words) over all of ``docs``."""
    listed = phrases.select("phrase_id", F.size("words").alias("size"), F.posexplode("words").alias("offset", "term"))
    terms = saved(listed.select("term").distinct().withColumn("term_id", F.monotonically_increasing_id()), "terms")
    tokens = docs.select(
        F.col(doc_id).alias("doc_id"),
        document_key(doc_id, text).alias("_key"),
        F.posexplode(words(F.col(text), CASED_SEPARATORS)).alias("position", "_word"),
    ).withColumn("term", _lower_word(F.col("_word")))
    postings = saved(tokens.join(small(terms), "term").select(*DOCUMENT, "position", "term_id"), "postings")
    frequency = postings.groupBy("term_id").agg(F.count(F.lit(1)).alias("_f"))
    rarest_first = Window.partitionBy("phrase_id").orderBy("_f", "offset")
    ranked = (
        listed.join(terms, "term")
        .join(frequency, "term_id", "left")
        .withColumn("_f", F.coalesce("_f", F.lit(0)))
        .select("phrase_id", "offset", "term_id", "size", (F.row_number().over(rarest_first) - 1).alias("rank"))
    )
    return PhraseIndex(saved(ranked, "phrases"), postings)


def phrase_matches(index: PhraseIndex) -> DataFrame:
    """Every exact occurrence: document, phrase_id, start, size."""
    place = [*DOCUMENT, "start", "phrase_id", "size"]

    def aligned(postings: DataFrame, terms: DataFrame, *more: str) -> DataFrame:
        """Where each phrase would start, by each posting of one of its terms."""
        return postings.join(terms, "term_id").select(*DOCUMENT, (F.col("position") - F.col("offset")).alias("start"), "phrase_id", "size", *more)

    rare = small(index.phrases.where("rank < 2"))
    lined_up = aligned(index.postings, rare, "rank").groupBy(*place).agg(F.bit_or(F.col("rank") + 1).alias("_ranks"))
    found = saved(lined_up.where("_ranks = if(size = 1, 1, 3)").drop("_ranks"), "candidates")
    rest = found.join(small(index.phrases.where("rank >= 2").drop("size")), "phrase_id")
    wanted = rest.select(*place, "term_id", (F.col("start") + F.col("offset")).alias("position"))
    # Only postings of texts with a candidate take part; frequent words elsewhere stay where they are.
    holders = small(saved(found.select("_key").distinct(), "holders"))
    postings = index.postings.join(holders, "_key", "left_semi").withColumnRenamed("doc_id", "_doc")
    # A text repeated under one id has its postings repeated: count places, not rows.
    seen = postings.distinct()
    met = wanted.join(
        seen, (wanted["_key"] == seen["_key"]) & wanted["doc_id"].eqNullSafe(seen["_doc"])
        & (wanted["position"] == seen["position"]) & (wanted["term_id"] == seen["term_id"]),
    ).select(*(wanted[c] for c in place))
    full = met.groupBy(*place).agg(F.count(F.lit(1)).alias("_n")).where("_n = size - 2").drop("_n")
    return full.union(found.where("size <= 2"))


def proximity_matches(index: PhraseIndex, distance: int) -> DataFrame:
    """Occurrences of a phrase's rarest term with all its other terms at most ``distance`` words away, in any order.

    Returns document, phrase_id, position (of the rarest term).
    """
    anchor = index.postings.distinct().join(small(index.phrases.where("rank = 0").select("phrase_id", "term_id")), "term_id")
    anchor = anchor.select(*DOCUMENT, "phrase_id", F.col("position").alias("_at"))
    block = F.floor(F.col("_at") / distance)
    anchor = anchor.withColumn("_block", F.explode(F.array(block - 1, block, block + 1)))
    others = index.postings.join(small(index.phrases.select("phrase_id", "term_id").distinct()), "term_id")
    others = others.withColumn("_block", F.floor(F.col("position") / distance)).withColumnRenamed("doc_id", "_doc")
    near = anchor.join(others, ["_key", "phrase_id", "_block"]).where(
        F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.abs(F.col("position") - F.col("_at")) <= distance)
    )
    counts = near.groupBy(*DOCUMENT, "phrase_id", "_at").agg(F.countDistinct("term_id").alias("_n"))
    needed = index.phrases.groupBy("phrase_id").agg(F.countDistinct("term_id").alias("_needed"))
    return counts.join(needed, "phrase_id").where("_n = _needed").select(*DOCUMENT, "phrase_id", F.col("_at").alias("position"))


def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: n_words, n_hit (words inside a benchmark window), item_ids (sorted strings)."""
    windows = phrase_windows(benchmark, window)
    phrases = saved(windows.select("words").distinct().withColumn("phrase_id", F.monotonically_increasing_id()), "windows")
    items = windows.join(phrases, "words").select("phrase_id", F.col("item_id").cast("string").alias("item_id")).distinct()
    matches = saved(phrase_matches(build_index(docs, phrases, doc_id, text)), "matches")
    covered = F.explode(F.sequence(F.col("start"), F.col("start") + F.col("size") - 1))
    hits = matches.select(*DOCUMENT, covered.alias("_p")).distinct().groupBy(*DOCUMENT).agg(F.count(F.lit(1)).alias("n_hit"))
    held = matches.select(*DOCUMENT, "phrase_id").distinct().join(small(saved(items, "items")), "phrase_id")
    held = held.groupBy(*DOCUMENT).agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    found = hits.join(held.withColumnRenamed("doc_id", "_doc"), "_key").where(F.col("doc_id").eqNullSafe(F.col("_doc")))
    counted = docs.select(
        F.col(doc_id).alias("doc_id"), document_key(doc_id, text).alias("_key"),
        F.size(words(F.col(text), CASED_SEPARATORS)).cast("long").alias("n_words"),
    )
    found = found.select(F.col("doc_id").alias("_doc"), F.col("_key").alias("_found"), "n_hit", "item_ids")
    joined = counted.join(found, (F.col("_key") == F.col("_found")) & F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
    return joined.select(
        "doc_id", "_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
