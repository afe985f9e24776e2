"""Reusable query operators over the star: filters, lookups, counts and rankings.

Joins to dimensions are written plainly and left to the optimizer: a dimension
is broadcast when its size, known from file statistics or measured at run time
by adaptive execution, is under the broadcast threshold, and shuffle-joined
otherwise. Rankings never sort a whole table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_if_equals(c: str, value: str) -> Column:
    """Count of rows whose ``c`` equals ``value`` exactly (case and spaces count)."""
    return F.count_if(F.col(c) == F.lit(value))


def with_dimension(fact: DataFrame, dim: DataFrame, key: str, columns: Sequence[str], how: str = "inner") -> DataFrame:
    """Attach ``columns`` of ``dim`` to each fact row through ``key``."""
    return fact.join(dim.select(key, *columns), key, how)


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Row count per key tuple; null is an ordinary group value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, by: str, k: int, tie_break: Sequence[Column]) -> DataFrame:
    """The ``k`` rows with the largest ``by``, descending, ties broken by ``tie_break``.

    Planned as a single ``TakeOrderedAndProject``: every task keeps its own
    top ``k``, so only ``k`` rows per task move.
    """
    return df.orderBy(F.col(by).desc(), *tie_break).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, place: str = "place"
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1..k as ``place``.

    The ``row_number() <= k`` filter lets Spark insert a partial window-group
    limit before the shuffle, so each task sends at most ``k`` rows per group
    however large a group is.
    """
    w = Window.partitionBy(*[F.col(g) for g in group]).orderBy(*order)
    return df.withColumn(place, F.row_number().over(w)).where(F.col(place) <= k)


def dense_rank_desc(df: DataFrame, value: str, rank: str = "dense_rank") -> DataFrame:
    """Dense rank of ``value``, 1 for the largest, without sorting all rows in one task.

    Only the distinct values are ranked. For non-negative counts summing to at
    most N there are at most about sqrt(2N) distinct values, so that small table
    is ranked in one partition and broadcast back.
    """
    distinct_values = df.select(value).distinct()
    ranked = distinct_values.withColumn(rank, F.row_number().over(Window.orderBy(F.col(value).desc())).cast("bigint"))
    return df.join(F.broadcast(ranked), value)


def against_peers(cases: DataFrame, member: str, peers: str, hit: Column) -> DataFrame:
    """Per ``member``: its rows (decided), those that are a ``hit`` (unresolved), and how many hits its peer groups suggest.

    Each row counts with the share of hits among all rows of its ``peers`` group, null being a group too. ``expected`` adds
    these shares up; ``spread`` is the standard deviation of the number of hits if each row were one by that chance.
    Rows are counted per member and group first, so that neither a large member nor a large group meets in one task.
    """
    counts = cases.groupBy(member, peers).agg(F.count(F.lit(1)).alias("_n"), F.count_if(hit).alias("_hits"))
    rates = counts.groupBy(F.col(peers).alias("_peers")).agg((F.sum("_hits") / F.sum("_n")).alias("_rate"))
    rated = counts.join(rates, F.col(peers).eqNullSafe(F.col("_peers")))
    return rated.groupBy(member).agg(
        F.sum("_n").alias("decided"), F.sum("_hits").alias("unresolved"),
        F.sum(F.col("_n") * F.col("_rate")).alias("expected"),
        F.sqrt(F.sum(F.col("_n") * F.col("_rate") * (1 - F.col("_rate")))).alias("spread"),
    )
