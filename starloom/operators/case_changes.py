"""A stored table of cases and, month by month, what changed in it.

:class:`CaseStore` takes the versions received in one or more months. It stores, per month, the cases that are new at the
month's end and those whose state differs from the end of the month before, with the names of the differing columns.
Versions overtaken within their month leave no trace. Beside the changes it keeps each case's latest version.

Files are only added. A load writes its own folders first and then a short list of the months that it covers; readers take
each month from the last load that lists it. So a load that stops halfway changes nothing, and repeating a month replaces
its changes. A month's changes build on the months before it: after repeating a month with other rows, repeat the later ones.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.time import utc_month
from starloom.operators.history import latest_per_key
from starloom.sources.warehouse import table_exists
from starloom.spec import SOURCE_ORDER, TEXT_COLUMNS


def changes_between(states: DataFrame, columns: Sequence[str], key: str = "_id") -> DataFrame:
    """month, key, change, changed_columns and ``columns`` of each state (one per key and month) unlike the one before it."""
    before = F.lag(F.struct(*columns)).over(Window.partitionBy(key).orderBy("month"))
    differing = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in sorted(columns)]
    compared = states.withColumn("_before", before).withColumn("_new", F.col("_before").isNull())
    names = F.when(F.col("_new"), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differing)))
    compared = compared.withColumn("changed_columns", names).where("_new or size(changed_columns) > 0")
    return compared.select("month", key, F.when(F.col("_new"), "new").otherwise("changed").alias("change"), "changed_columns", *columns)


class CaseStore:
    """The cases and their monthly changes under ``root``. One writer at a time; any number of readers."""

    def __init__(self, spark: SparkSession, root: str, columns: Sequence[str] = TEXT_COLUMNS, order: Sequence[str] = SOURCE_ORDER) -> None:
        self.spark, self.root, self.columns, self.order = spark, root.rstrip("/"), list(columns), list(order)

    def _loads(self) -> DataFrame | None:
        """number, load, month: the finished loads and the months that they cover."""
        path = f"{self.root}/loads"
        return self.spark.read.parquet(path) if table_exists(self.spark, path) else None

    def record(self, versions: DataFrame) -> None:
        """Store the changes of the months in which ``versions`` were received, and bring the cases up to date."""
        load, loads = f"load-{uuid.uuid4().hex}", self._loads()
        by_month = versions.withColumn("month", utc_month("received_at")).withColumn("_case", F.struct("month", "_id"))
        latest_per_key(by_month, "_case", self.order).drop("_case").write.parquet(f"{self.root}/received/{load}")
        received = self.spark.read.parquet(f"{self.root}/received/{load}")
        first = received.agg(F.min("month")).first()[0]
        if first is None:
            return
        states, cases, number = received.select("month", "_id", *self.columns), received.drop("month"), 1
        if loads is not None:
            earlier = self.changes().where(F.col("month") < F.lit(first)).join(received.select("_id").distinct(), "_id", "left_semi")
            known = latest_per_key(earlier.select("month", "_id", *self.columns), "_id", ["month"])
            states = states.unionByName(known)
            cases, number = cases.unionByName(self.cases()), loads.agg(F.max("number")).first()[0] + 1
        changes = changes_between(states, self.columns).where(F.col("month") >= F.lit(first))
        # One shuffle by month, in several parts each, keeps the files of a month few.
        changes = changes.repartition("month", F.pmod(F.xxhash64("_id"), F.lit(8))).withColumn("load", F.lit(load))
        changes.write.mode("append").partitionBy("load", "month").parquet(f"{self.root}/changes")
        latest_per_key(cases, "_id", self.order).write.parquet(f"{self.root}/cases/{load}")
        covered = received.select(F.lit(number).cast("long").alias("number"), F.lit(load).alias("load"), "month").distinct()
        covered.coalesce(1).write.mode("append").parquet(f"{self.root}/loads")

    def changes(self, month: dt.date | None = None) -> DataFrame:
        """The changes of all months, or of the one that begins on ``month``; only the folders asked for are read."""
        loads = self._loads()
        if month is not None:
            loads = loads.where(F.col("month") == F.lit(month))
        last = loads.groupBy("month").agg(F.max_by("load", "number").alias("load"))
        stored = self.spark.read.parquet(f"{self.root}/changes")
        stored = stored.withColumn("month", F.col("month").cast("date"))
        return stored.join(last, ["load", "month"]).select("month", "_id", "change", "changed_columns", *self.columns)

    def cases(self) -> DataFrame:
        """The latest version of every case."""
        load = self._loads().agg(F.max_by("load", "number")).first()[0]
        return self.spark.read.parquet(f"{self.root}/cases/{load}")
