"""Sketch-based estimates: distinct counts, heavy hitters and quantiles.

Each estimate is a mergeable summary built per task and combined after the
shuffle (HyperLogLog++ for distinct counts, a quantile summary for
percentiles), so memory per group stays fixed however many rows it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.time import delay_days

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error of about 1 / accuracy.
QUANTILE_ACCURACY = 10_000

_NULL_MARK = "\u0000null"


def tuple_token(columns: Sequence[str]) -> F.Column:
    """One string per tuple, with nulls marked, so (null, 'a') and ('a', null) differ."""
    parts = [F.coalesce(F.col(c), F.lit(_NULL_MARK)) for c in columns]
    return F.concat_ws("\u0001", *parts)


def distinct_per_group(df: DataFrame, group: str, columns: Sequence[str], name: str) -> DataFrame:
    """Estimated number of distinct ``columns`` tuples per ``group`` value (null is a group)."""
    est = F.approx_count_distinct(tuple_token(columns), DISTINCT_RSD).cast("double")
    return df.groupBy(group).agg(est.alias(name))


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Non-null ``column`` values holding at least ``min_share`` of all rows, with their share.

    Counts are exact: a grouped count reduced map-side, then a filter against
    the total row count (one scalar), so no value near the threshold is lost.
    """
    total = df.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    if not total:
        return df.sparkSession.createDataFrame([], f"{column} string, share double")
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    shares = counts.select(column, (F.col("_n") / F.lit(float(total))).alias("share"))
    return shares.where(F.col("share") >= F.lit(min_share))


def delay_quantiles(clean: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Approximate quantiles of whole days from filing to arrival (UTC), one row per quantile."""
    dated = clean.where(F.col("fecha_ingreso").isNotNull()).select(
        delay_days("fecha_ingreso", "received_at").alias("d")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    summary = dated.agg(F.percentile_approx("d", qs, QUANTILE_ACCURACY).alias("v"))
    pairs = F.arrays_zip(qs.alias("q"), F.col("v").alias("delay_days"))
    return summary.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").cast("double").alias("q"), F.col("p.delay_days").cast("double").alias("delay_days")
    )
