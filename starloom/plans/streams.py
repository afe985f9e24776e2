"""Streaming jobs over the landed complaint rows of a data folder.

Each job reads ``complaint_rows`` as a stream, runs until it has caught up with
the files present, then starts again from its checkpoint (as after a restart)
to show that nothing is lost or written twice, and returns the sink as stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.operators import timeline
from starloom.operators.history import read_merged
from starloom.plans.cleaning import CLEAN_COMPLAINTS_SQL, LANDED_TABLE
from starloom.plans.history import LATE_ARRIVALS_SQL, LATEST_CASE_STATUS_SQL
from starloom.plans.reports import published_path
from starloom.session import fresh_dir
from starloom.spec import DIMENSIONS, FACT_COLUMNS, FACT_TABLE, STAR_TABLES
from starloom.streaming import landing
from starloom.streaming.star_additions import GrowingStar, start_into_star


def _run_twice(spark: SparkSession, data_dir: str, start: Callable[[DataFrame, str, str], StreamingQuery]) -> str:
    sink = fresh_dir(spark, "stream-sink")
    checkpoint = fresh_dir(spark, "stream-state")
    # Braces make the path a pattern: a stream takes a single file only by pattern, and this one fits a folder of files too.
    landed = f"{data_dir}/{{{LANDED_TABLE}.parquet}}"
    for _ in range(2):
        rows = landing.landed_stream(spark, landed)
        start(rows, sink, checkpoint).awaitTermination()
    return sink


def stream_clean_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed rows as they arrive and append them to the clean table."""
    return spark.read.parquet(_run_twice(spark, data_dir, landing.start_clean_landing))


def stream_dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass each landed line once, dropping copies of re-delivered lines."""
    stored = spark.read.parquet(_run_twice(spark, data_dir, landing.start_dedupe_lines))
    return stored.drop(landing.BATCH_COLUMN)


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest clean version of every complaint id as rows arrive."""
    return read_merged(spark, _run_twice(spark, data_dir, landing.start_latest_status))


def stream_unresolved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of 'No Conciliada' complaints per line of business."""
    return spark.read.parquet(_run_twice(spark, data_dir, landing.start_unresolved_counts))


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery month, rows arriving over 30 days after filing, kept up to date per day as rows arrive."""
    daily = spark.read.parquet(_run_twice(spark, data_dir, landing.start_late_arrivals))
    return timeline.monthly_from_daily(daily)


def stream_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the landed rows to the published star as they arrive; return all its facts with their members' attributes."""
    star = GrowingStar({t: published_path(data_dir, t) for t in STAR_TABLES}, fresh_dir(spark, "star-additions"))
    _run_twice(spark, data_dir, lambda rows, sink, checkpoint: start_into_star(rows, star, checkpoint))
    tables = star.tables(spark)
    joined = tables[FACT_TABLE]
    for d in DIMENSIONS:
        joined = joined.join(tables[d.name], d.key, "left")
    attributes = ("razon_social", "nombre_comercial", "giro", "sector", "area_responsable", "estado", "motivo_reclamacion")
    return joined.select(*FACT_COLUMNS, *attributes)


# Reference SQL (DuckDB dialect) for the final state of each stream, used by the tests.

STREAM_CLEAN_LANDING_SQL = CLEAN_COMPLAINTS_SQL

STREAM_DEDUPE_LINES_SQL = """
SELECT _id, src_file, src_line, received_at, estado_procesal FROM complaint_rows
QUALIFY row_number() OVER (PARTITION BY src_file, src_line) = 1
"""

STREAM_LATEST_STATUS_SQL = (
    "SELECT _id, estado_procesal, src_file, src_line, received_at FROM (" + LATEST_CASE_STATUS_SQL + ") t"
)

STREAM_UNRESOLVED_COUNTS_SQL = f"""
SELECT giro, CAST(count(*) AS BIGINT) AS total_quejas FROM ({CLEAN_COMPLAINTS_SQL}) c
WHERE estado_procesal = 'No Conciliada' GROUP BY giro
"""

STREAM_LATE_ARRIVALS_SQL = LATE_ARRIVALS_SQL
