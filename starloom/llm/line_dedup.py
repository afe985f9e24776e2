"""Repeated line runs, found with a suffix array over line ids.

A text is a sequence of lines; the suffix array orders the places of all texts by
the lines that follow. It is built by prefix doubling: round k ranks the runs of
2^k lines from the ranks of their halves, by a distributed sort. A place whose run
occurs once leaves the rounds, so that they handle repeated text only.

A run counts once it holds ``min_words`` words. The shortest such runs that start or
end at a line name intervals of the suffix array: places that share at least that many
lines, that is, whose longest common prefix is no shorter. The first place of an
interval (by doc_id, then line) stays and the lines of all later ones are deleted.
Each line of a longer repeated run lies in the shortest run from its first line, or in
the one that ends at the line itself, so whole maximal runs go, whatever their length.

Everything is built-in Spark expressions. Lines without a word are neither compared
nor deleted. A null text stays null. Documents without an id come first. Rows alike in id and text are one document and
get the same result; extra columns are returned as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import BLANK_RUN, saved, small
from starloom.operators.keys import number_by_first_appearance

MIN_WORDS = 50
#: ``_order`` holds the doc_id in a struct, which is never null itself, so that joins find documents without an id.
PLACE = ["_order", "_key", "seq"]


def _places(docs: DataFrame, doc_id: str, text: str, min_words: int) -> DataFrame:
    """A row per line with a word: place, line (its index in the text), id, length and most.

    The shortest long run from the line has ``length`` lines. Runs from it of up to ``most``
    lines are the shortest long ones that end where they do.
    """
    content = F.transform(F.split(F.col(text), "\n"), lambda x, i: F.struct(i.alias("line"), x.alias("x")))
    content = F.filter(content, lambda x: x["x"].rlike(r"[^\x20\x09-\x0D]"))
    end = F.array(F.struct(F.lit(-1).alias("line"), F.lit("").alias("x")))
    rows = docs.select(
        F.struct(F.col(doc_id).alias("id")).alias("_order"), F.xxhash64(doc_id, text).alias("_key"), F.posexplode(F.concat(content, end)).alias("seq", "_l")
    )
    counted = F.size(F.array_remove(F.split(F.col("_l.x"), BLANK_RUN), "")).cast("long")
    rows = rows.select(*PLACE, F.col("_l.line").alias("line"), F.xxhash64("_l.x").alias("id"), counted.alias("_n"))
    rows = rows.dropDuplicates(PLACE)
    document = Window.partitionBy("_order", "_key")
    before = F.sum("_n").over(document.orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")
    # The first line with min_words words before it, counted from here, ends the run.
    reached = F.min("seq").over(document.orderBy("_before").rangeBetween(min_words, Window.unboundedFollowing))
    rows = rows.withColumn("_before", before).withColumn("length", reached - F.col("seq"))
    # Longer runs hold a shorter long one with the same end once the next line starts it; if none does, they go to the text's end.
    following = F.lead("length").over(document.orderBy("seq"))
    to_end = F.max("seq").over(document) - F.col("seq")
    most = F.when(F.col("length").isNotNull(), F.greatest("length", F.coalesce(following, to_end)))
    return rows.withColumn("most", most).where("line >= 0").drop("_before", "_n")


def _ranked(rows: DataFrame, key: list[str], name: str) -> DataFrame:
    """Add ``name``: the place of ``key`` among all keys in order; only keys of two rows or more stay."""
    groups = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    groups = groups.select(*key, F.struct(*key).alias("_position"))
    numbered, _ = number_by_first_appearance(groups, "_position", name)
    return rows.join(numbered.drop("_position"), key)


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """_order (holds the id), _key, lines: the indexes of the lines that later copies of repeated runs hold."""
    document = Window.partitionBy("_order", "_key").orderBy("seq")
    places = saved(_places(docs, doc_id, text, min_words), "places")
    ranks = saved(_ranked(places, ["id"], "r0").drop("id"), "ranks")
    longest = ranks.agg(F.max("most")).first()[0] or 0
    level, k = ranks.select(*PLACE, F.col("r0").alias("_r")), 0
    while 2 ** (k + 1) <= longest:
        ahead = F.max("_r").over(document.rangeBetween(2**k, 2**k))
        halves = level.withColumn("_next", ahead).where("_next is not null")
        level = saved(_ranked(halves, ["_r", "_next"], "_up").select(*PLACE, F.col("_up").alias("_r")), "ranks")
        k += 1
        ranks = ranks.join(level.withColumnRenamed("_r", f"r{k}"), PLACE, "left")
    ranks = saved(ranks, "suffixes")
    # The interval of a run of any length: the ranks of two runs of 2^k lines that cover it.
    runs = ranks.where("length is not null").withColumn("length", F.explode(F.sequence("length", "most")))
    power = F.floor(F.log2("length")).cast("int")
    rank: Column = F.array(*(F.col(f"r{i}") for i in range(k + 1)))
    starts = runs.select(*PLACE, "length", power.alias("_k"), F.get(rank, power).alias("_head"))
    starts = starts.where("_head is not null").withColumn("_at", (F.col("seq") + F.col("length") - F.pow(F.lit(2), "_k")).cast("int"))
    tails = ranks.select(F.col("_order").alias("_o"), F.col("_key").alias("_d"), F.col("seq").alias("_at"), rank.alias("_tails"))
    met = starts.join(tails, (F.col("_key") == F.col("_d")) & (F.col("_order") == F.col("_o")) & (starts["_at"] == tails["_at"]))
    met = met.select(*PLACE, "length", "_head", F.get("_tails", F.col("_k")).alias("_tail")).where("_tail is not null")
    interval = ["length", "_head", "_tail"]
    met = saved(met, "intervals")
    first = met.groupBy(*interval).agg(F.min(F.struct(*PLACE)).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    later = met.join(first, interval).where(F.struct(*PLACE) != F.col("_first"))
    covered = later.select("_order", "_key", F.explode(F.sequence(F.col("seq"), F.col("seq") + F.col("length").cast("int") - 1)).alias("seq"))
    lines = covered.distinct().join(ranks.select(*PLACE, "line"), PLACE)
    return lines.groupBy("_order", "_key").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from the text, and ``n_dropped_lines`` (in place of a column of that name)."""
    # Few documents lose lines: while their list is small, the texts stay where they are.
    found = small(saved(repeated_lines(docs, min_words, doc_id, text), "repeated"))
    # The columns of ``docs`` travel in one, so that none can clash with those of the join.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    row = F.col("row")
    same = (F.xxhash64(row[doc_id], row[text]) == found["_key"]) & row[doc_id].eqNullSafe(found["_order.id"])
    rest = F.filter(F.split(row[text], "\n"), lambda x, i: ~F.array_contains("lines", i))
    cut = F.when(F.col("lines").isNull(), row[text]).otherwise(F.array_join(rest, "\n"))
    kept = [cut.alias(c) if c == text else row[c].alias(c) for c in docs.columns if c != "n_dropped_lines"]
    return rows.join(found, same, "left").select(*kept, F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_dropped_lines"))
