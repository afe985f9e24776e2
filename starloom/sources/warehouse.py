"""Parquet warehouse: writing tables, reading them back and naming them for SQL.

Each table is one folder of Parquet part files. Writes replace earlier output in
the same folder; nothing is appended unless asked for.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet to ``path`` (replacing it by default) and return the path."""
    df.write.mode(mode).parquet(path)
    return path


def write_tables(tables: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Write every table to ``<root>/<name>`` in the given order; return the paths."""
    return {name: write_table(df, f"{root.rstrip('/')}/{name}") for name, df in tables.items()}


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table (the schema is read, no data)."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def read_tables(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Read tables back from their folders."""
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_tables(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Name each folder as a SQL view reading the stored files in place.

    Registering again replaces the earlier definition, so it is safe to repeat.
    """
    for name, path in paths.items():
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {_quote(name)} USING parquet OPTIONS (path '{location}')"
        )


def sql_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """``table_name, row_count`` for each registered name, counted through SQL."""
    parts = [f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {_quote(n)}" for n in names]
    return spark.sql(" UNION ALL ".join(parts))
