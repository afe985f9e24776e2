"""Helpers shared by the text operators: tables kept between steps, word patterns, batch sizes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import fresh_dir

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
#: What separates words written without ASCII white space.
BLANK_RUN = r"[\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet in the shared work folder and read back.

    Cuts the lineage: later steps read the files, whichever executors are lost.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def words(text: Column, separators: str = BLANK_RUN) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def text_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Bound the rows handed to Python at once, so that batches of long texts fit in a worker."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, rows)


def small(df: DataFrame, limit: int = 32 << 20) -> DataFrame:
    """``df`` marked for broadcasting if its rows take at most ``limit`` bytes, else as it is.

    Call it on tables read back from storage: the rows are measured first.
    """
    widths = [F.octet_length(F.col(c).cast("string")) + 16 for c in df.columns]
    size = df.select(F.sum(sum((F.coalesce(w, F.lit(16)) for w in widths), F.lit(0)))).first()[0] or 0
    return F.broadcast(df) if size <= limit else df
