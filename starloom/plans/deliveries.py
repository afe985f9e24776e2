"""Jobs over the delivered CSV files (``csv_drops``): inventory, parsing, validation, landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.session import fresh_dir, read_table, spread
from starloom.sources import deliveries as ops

DELIVERIES_TABLE = "csv_drops"


def delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered files, spread over the cores; fails when the location is missing or holds no file."""
    return spread(ops.require_source(read_table(spark, data_dir, DELIVERIES_TABLE)))


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered file with its size in bytes and megabytes."""
    return ops.source_manifest(delivered_files(spark, data_dir))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every delivered file as an array of fields, header included."""
    return ops.csv_scan(delivered_files(spark, data_dir))


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, the required complaint columns its header lacks."""
    return ops.require_columns(delivered_files(spark, data_dir))


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files that fail validation, with the reasons."""
    return ops.reject_report(delivered_files(spark, data_dir))


def reject_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every short or over-long data record of every delivered file, with its number and text."""
    return ops.defective_records(delivered_files(spark, data_dir))


def drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, record counts and CSV dialect defects."""
    return ops.drop_audit(delivered_files(spark, data_dir))


def ingest_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered files, land accepted records as a text table, and return it as stored.

    The files are parsed once; the same pass stores the reject report beside
    the landed records.
    """
    raw_path, _ = ops.land_with_rejects(spark, delivered_files(spark, data_dir), fresh_dir(spark, "ingest"))
    return ops.landed_part(spark.read.parquet(raw_path))


# Reference SQL (DuckDB dialect) over the deliveries table, used by the tests.

SOURCE_MANIFEST_SQL = """
SELECT file_name, CAST(strlen(body) AS BIGINT) AS bytes, strlen(body) / 1000000.0 AS size_mb FROM csv_drops
"""
