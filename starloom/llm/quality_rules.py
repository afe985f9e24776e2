"""Quality rules: robust multivariate outliers among document statistics.

Each text is reduced to counts, and the counts to a short vector of transformed
statistics. Per (lang, source) group a minimum-covariance-determinant estimate
gives the centre and covariance of the ordinary texts: start from the texts
nearest the coordinate-wise medians, then repeat concentration steps (fit mean
and covariance to the nearest ``SUPPORT`` share, keep the nearest share anew).
Texts whose Mahalanobis distance exceeds a chi-square bound are rejected.

Everything is built-in Spark expressions. Means and covariances are sums, so
they are reduced before the shuffle however many rows a group has; the fitted
table has one row per group. Nulls in lang and source form groups of their own,
a null or empty text has no words and fails the base rule, and repeated rows
are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import BLANK_RUN, let, saved, words

SYMBOL = "[#*$%&|<>]"

#: Share of a group's texts that the centre and covariance are fitted to.
SUPPORT = 0.75
CONCENTRATION_STEPS = 3
#: Smallest spread of a statistic (added variance): a group of near-constant values rejects no small deviation.
FLOOR = (0.15**2, 0.04**2, 0.05**2, 0.12**2, 0.08**2)
#: Squared distances over this reject: chi-square with 5 degrees of freedom, upper tail 1e-6.
CUTOFF = 36.7
#: Smaller groups are judged by the estimate for their language's small groups, then for all small groups.
SMALLEST_GROUP = 100

FEATURES = ("f0", "f1", "f2", "f3", "f4")


def _with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` from ``_hashes``, the hashes of a text's words in order.

    Counts the words inside three-word windows that occur twice or more, the
    first occurrence included. Window hashes are packed with their positions into
    one integer each (``_mask`` covers the position bits), so that a plain sort
    puts equal windows side by side. The steps are columns of their own because
    the sort of a plain column is compiled, inside a lambda it is not.
    """
    n = F.size("_hashes")
    bits = F.ceil(F.log2(n + F.lit(1))).cast("int")
    windows = F.transform(
        F.slice("_hashes", F.lit(1), F.greatest(n - 2, F.lit(0))),
        lambda h, i: F.xxhash64(h, F.col("_hashes")[i + 1], F.col("_hashes")[i + 2])
        .bitwiseAND(F.bitwise_not("_mask"))
        .bitwiseOR(i),
    )
    packed = F.col("_packed")
    repeated = F.filter(
        F.when(F.size(packed) > 1, F.sequence(F.lit(0), F.size(packed) - 2)).otherwise(F.array().cast("array<int>")),
        lambda i: packed[i].bitwiseXOR(packed[i + 1]).between(F.lit(0), F.col("_mask")),
    )

    def covered(pairs: Column) -> Column:
        both = F.concat(F.transform(pairs, lambda i: packed[i]), F.transform(pairs, lambda i: packed[i + 1]))
        starts = F.array_sort(F.array_distinct(F.transform(both, lambda x: x.bitwiseAND(F.col("_mask")))))
        reach = lambda at: F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return let(starts, lambda at: F.aggregate(reach(at), F.lit(0).cast("long"), lambda a, b: a + b.cast("long")))

    return (
        rows.withColumn("_mask", F.coalesce(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1, F.lit(0)))
        .withColumn("_packed", F.sort_array(windows))
        .withColumn("n_repeat_words", let(repeated, covered))
        .drop("_mask", "_packed")
    )


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its texts replaced by counts (all long, 0 for a null text).

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` and ``n_capitals`` (A-Z).
    """
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = (
        docs.withColumn("_hashes", F.transform(words(F.col(text)), lambda w: F.xxhash64(w)))
        .withColumn("n_words", F.size("_hashes").cast("long"))
        .withColumn("word_chars", F.length(F.regexp_replace(t, BLANK_RUN, "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(t, F.lit(SYMBOL)).cast("long"))
        .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
        .withColumn("n_capitals", F.regexp_count(t, F.lit("[A-Z]")).cast("long"))
    )
    return _with_repeated_words(counted).drop("_hashes", text)


def _statistics(counted: DataFrame) -> DataFrame:
    """The transformed vector: logs and square roots bring ratios to comparable, stable spreads."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return (
        counted.withColumn("f0", F.log(chars / n))
        .withColumn("f1", F.sqrt(F.col("n_symbols") / chars))
        .withColumn("f2", F.sqrt(F.col("n_capitals") / chars))
        .withColumn("f3", F.sqrt(F.col("n_repeat_words") / n))
        .withColumn("f4", F.sqrt(F.col("n_dup_lines") / n))
    )


def _fit(members: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: mean vector and the Cholesky factor of the covariance, as columns."""
    d = range(len(FEATURES))
    sums = [F.count(F.lit(1)).alias("_n")] + [F.avg(FEATURES[i]).alias(f"m{i}") for i in d]
    sums += [F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{i}{j}") for i in d for j in d if j <= i]
    fitted = members.groupBy(*keys).agg(*sums)
    for i in d:
        for j in range(i + 1):
            rest = sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            value = F.col(f"c{i}{j}") - rest
            value = F.sqrt(F.greatest(value + FLOOR[i], F.lit(FLOOR[i]))) if i == j else value / F.col(f"l{j}{j}")
            fitted = fitted.withColumn(f"l{i}{j}", value)
    return fitted.drop(*(f"c{i}{j}" for i in d for j in d if j <= i))


def _distance() -> Column:
    """Squared Mahalanobis distance by forward substitution through the Cholesky factor."""
    solved: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = sum((F.col(f"l{i}{j}") * z for j, z in enumerate(solved)), F.lit(0.0))
        solved.append((F.col(name) - F.col(f"m{i}") - rest) / F.col(f"l{i}{i}"))
    return sum((z * z for z in solved), F.lit(0.0))


def _estimate(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The minimum-covariance-determinant fit of each group."""
    medians = rows.groupBy(*keys).agg(*(F.percentile_approx(c, 0.5, 1000).alias(f"m{i}") for i, c in enumerate(FEATURES)))
    centred = sum(
        ((F.col(c) - F.col(f"m{i}")) ** 2 / F.lit(FLOOR[i]) for i, c in enumerate(FEATURES)), F.lit(0.0)
    )
    fitted, distance = medians, centred
    for _ in range(CONCENTRATION_STEPS):
        measured = rows.join(fitted, keys).select(*keys, *FEATURES, distance.alias("_d"))
        bounds = measured.groupBy(*keys).agg(F.percentile_approx("_d", SUPPORT, 1000).alias("_bound"))
        fitted = saved(_fit(measured.join(bounds, keys).where("_d <= _bound"), keys), "fitted")
        distance = _distance()
    return fitted


def quality_rules(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", id_column: str = "doc_id"
) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: under 50 words, or over half of the words in repeated
    three-word windows. ``distance`` is null where it was not needed.
    """
    named = docs.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.col(lang), F.lit("")).alias("_lang"),
        F.coalesce(F.col(source), F.lit("")).alias("_source"),
        F.col(text).alias("_text"),
    )
    counted = saved(_statistics(text_counts(named, "_text")), "statistics").withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    usable = counted.where(~F.col("base_failed"))
    # One row per group: small ones are judged with their language, small languages with all texts.
    sizes = usable.groupBy("_lang", "_source").agg(F.count(F.lit(1)).alias("_n"))
    by_lang = F.sum("_n").over(Window.partitionBy("_lang"))
    group = F.when(F.col("_n") >= SMALLEST_GROUP, F.struct("_lang", "_source")).when(
        by_lang >= SMALLEST_GROUP, F.struct("_lang", F.lit(None).cast("string").alias("_source"))
    )
    groups = sizes.select("_lang", "_source", F.coalesce(F.to_json(group), F.lit("")).alias("_group"))
    judged = counted.join(groups, ["_lang", "_source"], "left").withColumn("_group", F.coalesce("_group", F.lit("")))
    fitted = _estimate(judged.where(~F.col("base_failed")), ["_group"])
    judged = judged.join(fitted, "_group", "left")
    distance = _distance()
    distance = F.when(~F.col("base_failed"), distance)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        distance.alias("distance"),
        (~F.col("base_failed") & (F.coalesce(distance, F.lit(0.0)) <= CUTOFF)).alias("kept"),
    )
