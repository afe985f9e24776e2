"""Closing times and peer comparison on small tables, with the expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.operators.analytics import against_peers
from starloom.operators.timeline import time_to_close


def _versions(spark, rows):
    """Clean versions from (id, filed, status, giro, arrived); line numbers follow the list."""
    lines = [
        (i, filed and dt.datetime.fromisoformat(filed), status, giro, f"{arrived}T12:00:00Z", "f", n)
        for n, (i, filed, status, giro, arrived) in enumerate(rows)
    ]
    made = spark.createDataFrame(
        lines, "_id long, fecha_ingreso timestamp_ntz, estado_procesal string, giro string, received_at string, src_file string, src_line long"
    )
    return made.withColumn("received_at", F.col("received_at").cast("timestamp"))


def test_open_complaints_count_as_long_as_they_were_seen(spark):
    rows = [
        (1, "2024-01-01", "en proceso", "old", "2024-01-02"),
        (1, "2024-01-03", "Conciliada", "gas", "2024-01-11"),  # closes after 10 days, in its last line of business
        (1, "2024-01-03", "Archivada", "gas", "2024-01-20"),  # closed already
        (2, "2024-01-11", "", "gas", "2024-01-12"),  # open for 20 days, until the last day
        (3, "2024-01-26", "En Proceso", "gas", "2024-01-27"),  # open for 5 days: no longer at risk after 10
        (4, "2024-01-01", "Cancelada", "gas", "2024-01-31"),  # closes after 30 days
        (5, "2024-02-10", "Cancelada", None, "2024-01-30"),  # filed after it closed: 0 days
        (6, None, "Cancelada", "gas", "2024-01-31"),  # never filed
    ]
    found = {(r["giro"], r["days"]): (r["at_risk"], r["closed"], r["open_share"]) for r in time_to_close(_versions(spark, rows)).collect()}
    assert found == {("gas", 10): (3, 1, pytest.approx(2 / 3)), ("gas", 30): (1, 1, 0.0), (None, 0): (1, 1, 0.0)}


def test_the_last_day_counts_complaints_without_a_filing_date(spark):
    rows = [(1, "2024-01-01", "En Proceso", "gas", "2024-01-01"), (2, "2024-01-01", "Cancelada", "gas", "2024-01-06"), (3, None, "Cancelada", "gas", "2024-03-01")]
    assert [tuple(r)[:4] for r in time_to_close(_versions(spark, rows)).collect()] == [("gas", 5, 2, 1)]


def test_expected_hits_follow_the_groups(spark):
    # "a": 3 of 4 are hits; null is a group of its own with 1 of 2
    rows = [(1, "a", 1), (1, "a", 1), (2, "a", 1), (2, "a", 0), (2, None, 0), (3, None, 1)]
    cases = spark.createDataFrame(rows, "who long, peers string, hit int")
    found = {r["who"]: tuple(r)[1:] for r in against_peers(cases, "who", "peers", F.col("hit") == 1).collect()}
    assert found == {
        1: (2, 2, 1.5, pytest.approx((2 * 0.75 * 0.25) ** 0.5)),
        2: (3, 1, 2.0, pytest.approx((2 * 0.75 * 0.25 + 0.25) ** 0.5)),
        3: (1, 1, 0.5, 0.5),
    }


def test_empty_tables(spark):
    assert time_to_close(_versions(spark, [])).count() == 0
    assert against_peers(spark.createDataFrame([], "who long, peers string, hit int"), "who", "peers", F.col("hit") == 1).count() == 0
