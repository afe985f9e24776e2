"""The store of cases: monthly changes, repeated months and stopped loads, on a small table worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.operators.case_changes import CaseStore

JANUARY, FEBRUARY, MARCH = (dt.date(2024, m, 1) for m in (1, 2, 3))


def _versions(spark, rows):
    """Versions from (id, status, state, arrived)."""
    made = spark.createDataFrame([(*r, "f", n) for n, r in enumerate(rows)], "_id long, status string, state string, received_at string, src_file string, src_line long")
    return made.withColumn("received_at", F.col("received_at").cast("timestamp"))


def _changes(df):
    return sorted((r["month"], r["_id"], r["change"], r["changed_columns"], r["status"], r["state"]) for r in df.collect())


ROWS = [
    (1, "open", None, "2024-01-05T00:00:00Z"),
    (2, "open", "north", "2024-01-06T00:00:00Z"),
    (2, "closed", "north", "2024-01-31T23:59:59Z"),  # overtakes the version before it within the month
    (1, "open", None, "2024-02-01T00:00:00Z"),  # nothing changed
    (2, None, "south", "2024-02-02T00:00:00Z"),
    (3, "open", None, "2024-03-02T00:00:00Z"),
    (1, "closed", None, "2024-03-03T00:00:00Z"),
]
EXPECTED = [
    (JANUARY, 1, "new", [], "open", None),
    (JANUARY, 2, "new", [], "closed", "north"),
    (FEBRUARY, 2, "changed", ["state", "status"], None, "south"),
    (MARCH, 1, "changed", ["status"], "closed", None),
    (MARCH, 3, "new", [], "open", None),
]


def test_changes_by_month_and_repeated_months(spark, scratch):
    store = CaseStore(spark, f"{scratch}/cases", ["status", "state"])
    store.record(_versions(spark, ROWS[:3]))
    store.record(_versions(spark, ROWS[3:]))
    assert _changes(store.changes()) == EXPECTED
    assert _changes(store.changes(FEBRUARY)) == EXPECTED[2:3]
    store.record(_versions(spark, ROWS[3:5]))  # February once more
    store.record(_versions(spark, []))
    assert _changes(store.changes()) == EXPECTED
    latest = sorted((r["_id"], r["status"], r["state"]) for r in store.cases().collect())
    assert latest == [(1, "closed", None), (2, None, "south"), (3, "open", None)]


def test_a_stopped_load_changes_nothing(spark, scratch, monkeypatch):
    store = CaseStore(spark, f"{scratch}/cases", ["status", "state"])
    store.record(_versions(spark, ROWS[:3]))
    with monkeypatch.context() as patched:
        patched.setattr("starloom.operators.case_changes.latest_per_key", _stopping_at(3))  # the call after the changes are written
        with pytest.raises(InterruptedError):
            store.record(_versions(spark, ROWS[3:]))
    assert _changes(store.changes()) == EXPECTED[:2]
    store.record(_versions(spark, ROWS[3:]))
    assert _changes(store.changes()) == EXPECTED


def _stopping_at(call: int):
    """``latest_per_key`` that fails when called for the ``call``-th time, counting from 1."""
    from starloom.operators.history import latest_per_key

    calls = iter(range(1, call + 1))

    def run(*args, **kwargs):
        if next(calls) == call:
            raise InterruptedError
        return latest_per_key(*args, **kwargs)

    return run
