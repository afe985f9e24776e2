"""Versions of complaints across deliveries: copies, latest versions, merges.

A complaint (``_id``) may be re-issued in a later file with a new status, and a
file may be delivered twice, repeating every line. A line is named by
(``src_file``, ``src_line``); its copies are identical. "Latest" follows source
order (``received_at``, ``src_file``, ``src_line``).

Latest-version selection is a ``max`` over a struct that leads with the order
columns: an algebraic aggregate, reduced map-side, so a hot key never gathers
its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.spec import LINE_KEY, SOURCE_ORDER

def dedupe_lines(df: DataFrame, line_key: Sequence[str] = LINE_KEY) -> DataFrame:
    """One row per line; copies of a line are identical, so any one is kept."""
    return df.dropDuplicates(list(line_key))


def repeated_lines(df: DataFrame, line_key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Lines delivered more than once, with their number of copies."""
    return (
        df.groupBy(*line_key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def latest_per_key(df: DataFrame, key: str = "_id", order: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """For each ``key``, the row that comes last in ``order`` (all columns kept)."""
    others = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])
    latest = df.groupBy(key).agg(F.max(packed).alias("_latest"))
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in df.columns if c != key]).select(*df.columns)


def status_history(
    clean: DataFrame, key: str = "_id", status: str = "estado_procesal", order: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Per key: number of distinct lines, first and last status and arrival, and whether the status changed."""
    lines = dedupe_lines(clean.select(key, status, *order))
    pos = F.struct(*[F.col(c) for c in order], F.col(status).alias("_status"))
    agg = lines.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"), F.min(pos).alias("_first"), F.max(pos).alias("_last")
    )
    return agg.select(
        key,
        "versions",
        F.col("_first._status").alias("first_status"),
        F.col("_last._status").alias("last_status"),
        F.col("_first.received_at").alias("first_received"),
        F.col("_last.received_at").alias("last_received"),
        (~F.col("_first._status").eqNullSafe(F.col("_last._status"))).alias("changed"),
    )


def merge_latest(updates: DataFrame, table_path: str, key: str = "_id", order: Sequence[str] = SOURCE_ORDER) -> str:
    """Add the latest row per key of ``updates`` to the versions stored at ``table_path``.

    Stored files are never touched: a delivery costs its own size, not the table's.
    :func:`read_merged` picks each key's latest version, so merging the same rows again,
    or an older delivery after a newer one, leaves the merged table as it was.
    """
    latest_per_key(updates, key, order).write.mode("append").parquet(table_path)
    return table_path


def read_merged(spark: SparkSession, table_path: str, key: str = "_id", order: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """The latest version of every key stored by :func:`merge_latest`."""
    return latest_per_key(spark.read.parquet(table_path), key, order)


def compact(spark: SparkSession, table_path: str, target: str, key: str = "_id", order: Sequence[str] = SOURCE_ORDER) -> str:
    """Write the merged table alone to the new folder ``target``; run it when versions have piled up."""
    read_merged(spark, table_path, key, order).write.parquet(target)
    return target
