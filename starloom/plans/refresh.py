"""The full daily rebuild: land delivered files, clean, model, publish.

One Spark application parses every file once and cleans once. Each attempt at a run
writes all of its tables into a new folder under ``<root>/runs/``; the published names
switch to that folder only after all five star tables are written, by re-pointing the
SQL views and then adding a line to ``<root>/_published``, whose latest line counts. An
attempt that stops half-way leaves the previous set published and untouched, under
whatever ``run_id`` it ran, and running again starts from the beginning.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.clean import clean_complaints
from starloom.plans.deliveries import delivered_files
from starloom.plans.modelling import publish_star_from_clean
from starloom.session import fresh_dir
from starloom.sources import deliveries as drops_ops
from starloom.sources.csv_lines import land_files_with_rejects
from starloom.sources.warehouse import register_tables, write_table
from starloom.spec import DIMENSIONS, FACT_TABLE, LANDED_COLUMNS

REFRESH_TABLES: tuple[str, ...] = ("raw", "clean", FACT_TABLE) + tuple(d.name for d in DIMENSIONS)
PUBLISHED_MARKER = "_published"


class RefreshStopped(RuntimeError):
    """Raised by a stop hook to interrupt a refresh between writes."""


def landed_as_rows(raw: DataFrame) -> DataFrame:
    """Landed text records in the shape of landed complaint rows (integer ``_id``, ``src_file``)."""
    rows = raw.withColumn("_id", F.col("_id").cast("bigint")).withColumnRenamed("file_name", "src_file")
    return rows.select(*LANDED_COLUMNS)


def refresh(
    spark: SparkSession,
    drops: DataFrame,
    root: str,
    run_id: str,
    after_write: Callable[[str], None] | None = None,
) -> dict[str, str]:
    """Rebuild every table from ``drops`` in a new folder under ``<root>/runs`` and publish it.

    ``after_write(name)`` is called after each table is written (for progress
    reporting or to stop a run in tests). Returns the published table paths.
    """
    drops_ops.require_source(drops)
    return _refresh_after_landing(
        spark, root, run_id, lambda run_root: drops_ops.land_with_rejects(spark, drops, run_root), after_write
    )


def refresh_files(
    spark: SparkSession,
    path: str,
    root: str,
    run_id: str,
    after_write: Callable[[str], None] | None = None,
) -> dict[str, str]:
    """:func:`refresh` for the CSV files under ``path``, read in splits rather than one value per file.

    Files are cut into records from their lines (see
    :mod:`starloom.sources.csv_lines`), so a very large file is read by many
    tasks. A missing ``path`` fails before anything is written.
    """
    return _refresh_after_landing(
        spark, root, run_id, lambda run_root: land_files_with_rejects(spark, path, run_root), after_write
    )


def _refresh_after_landing(
    spark: SparkSession,
    root: str,
    run_id: str,
    land: Callable[[str], tuple[str, str]],
    after_write: Callable[[str], None] | None,
) -> dict[str, str]:
    run_root = f"{root.rstrip('/')}/runs/{run_id}-{uuid.uuid4().hex[:12]}"
    notify = after_write or (lambda name: None)

    raw_path, _ = land(run_root)
    notify("raw")
    rows = landed_as_rows(spark.read.parquet(raw_path))
    clean_path = write_table(clean_complaints(rows), f"{run_root}/clean")
    notify("clean")
    star_paths = publish_star_from_clean(spark, spark.read.parquet(clean_path), run_root, after_write=notify)
    paths = {"raw": raw_path, "clean": clean_path, **star_paths}
    publish(spark, root, run_id, paths)
    return paths


def clean_exported(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Read the CSV files under ``path`` as spreadsheet programs save them, and return their clean rows.

    A byte-order mark at the start of a file is no part of its first column's name. Invalid files are rejected whole. The
    landed records and the reject report are stored under ``root``. The rows have ``src_file``, the path of their file.
    """
    files = drops_ops.read_delivered_files(spark, path)
    raw_path, _ = drops_ops.land_with_rejects(spark, drops_ops.require_source(files), root)
    return clean_complaints(landed_as_rows(spark.read.parquet(raw_path)))


def publish(spark: SparkSession, root: str, run_id: str, paths: dict[str, str]) -> None:
    """Point the published names at one run's complete set of tables."""
    register_tables(spark, paths)
    marker = spark.createDataFrame(
        [(time.time_ns(), run_id, json.dumps(paths))], "published_at bigint, run_id string, paths string"
    )
    marker.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/{PUBLISHED_MARKER}")


def published_paths(spark: SparkSession, root: str) -> dict[str, str]:
    """The table paths of the currently published run."""
    marker = spark.read.schema("published_at bigint, paths string").json(f"{root.rstrip('/')}/{PUBLISHED_MARKER}")
    return json.loads(marker.orderBy(F.desc("published_at")).first()["paths"])


def stored_row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``table_name, row_count`` of each table as read back from storage."""
    parts = [
        spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in REFRESH_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the warehouse from the delivered files; report each table's stored row count."""
    root = fresh_dir(spark, "warehouse")
    paths = refresh(spark, delivered_files(spark, data_dir), root, "daily")
    return stored_row_counts(spark, paths)


def refresh_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh after the fact table is written, rerun it, and report the published tables.

    The first attempt is interrupted before all dimensions are written; the
    published marker still names nothing from it. The rerun starts over in a
    folder of its own and publishes the complete set.
    """
    root = fresh_dir(spark, "warehouse")
    drops = delivered_files(spark, data_dir)

    def stop_after_fact(name: str) -> None:
        if name == FACT_TABLE:
            raise RefreshStopped("stopped after writing the fact table")

    try:
        refresh(spark, drops, root, "daily", after_write=stop_after_fact)
    except RefreshStopped:
        pass
    refresh(spark, drops, root, "daily")
    return stored_row_counts(spark, published_paths(spark, root))


def storage_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of the delivered CSV files against the bytes of each Parquet table written from them.

    One row per written table plus one for the CSV source: ``table_name``,
    ``rows``, ``bytes`` and ``ratio`` (CSV bytes divided by the table's bytes).
    File sizes come from a listing of the stored files (``binaryFile``
    metadata), not from reading their contents.
    """
    drops = delivered_files(spark, data_dir)
    root = fresh_dir(spark, "warehouse")
    paths = refresh(spark, drops, root, "sizes")
    csv = drops.agg(F.sum(F.octet_length("body")).cast("bigint").alias("bytes")).first()
    csv_bytes = int(csv["bytes"] or 0)
    source = spark.range(1).select(
        F.lit("csv_source").alias("table_name"),
        F.lit(None).cast("bigint").alias("rows"),
        F.lit(csv_bytes).cast("bigint").alias("bytes"),
    )
    parts = [source]
    for name in REFRESH_TABLES:
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true")
            .load(paths[name])
            .select(F.col("length").alias("bytes"))
        )
        rows = spark.read.parquet(paths[name]).select(F.lit(1).alias("rows"))
        both = files.unionByName(rows, allowMissingColumns=True)
        parts.append(
            both.agg(F.count("rows").alias("rows"), F.sum("bytes").cast("bigint").alias("bytes")).select(
                F.lit(name).alias("table_name"), "rows", "bytes"
            )
        )
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("ratio", F.lit(float(csv_bytes)) / F.col("bytes"))
