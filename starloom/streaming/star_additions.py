"""Landed complaints added to a published star as they arrive.

The published tables stay as they are; each batch of the stream adds dimension members and
facts in folders of its own attempt, and then one row to ``<root>/_commits``. Readers take
the attempts named there, members and facts alike. So they never see a fact without its
members, an attempt that stopped half-way is never read, and a batch that is replayed after
its commit adds nothing.

A tuple that a stored member holds takes that member's key (the smallest, if several hold
it). Others get the next keys above all stored ones, in order of first appearance.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators import star as star_ops
from starloom.operators.clean import clean_complaints
from starloom.session import checkpoint_dir
from starloom.sources.warehouse import table_exists
from starloom.spec import DIMENSIONS, FACT_TABLE
from starloom.streaming.landing import DEFAULT_DATE_FORMAT, _run

COMMITS = "_commits"
ATTEMPT = ["_batch", "_attempt"]


class GrowingStar:
    """A star of ``published`` tables (name to folder) and what a stream has added under ``root``."""

    def __init__(self, published: Mapping[str, str], root: str) -> None:
        self.published, self.root = dict(published), root.rstrip("/")

    def commits(self, spark: SparkSession) -> DataFrame | None:
        path = f"{self.root}/{COMMITS}"
        return spark.read.parquet(path) if table_exists(spark, path) else None

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """All five tables as readers see them now."""
        commits = self.commits(spark)
        found = {}
        for name, path in self.published.items():
            found[name] = spark.read.parquet(path)
            if commits is not None:
                added = spark.read.parquet(f"{self.root}/{name}").join(F.broadcast(commits), ATTEMPT, "left_semi")
                found[name] = found[name].unionByName(added.select(found[name].columns))
        return found

    def add(self, clean: DataFrame, batch_id: int, after_write: Callable[[str], None] | None = None) -> None:
        """Add clean rows as batch ``batch_id``, unless it is there already.

        ``after_write(name)`` is called after each table is written.
        """
        spark = clean.sparkSession
        checkpoint_dir(spark)
        commits = self.commits(spark)
        if commits is not None and not commits.where(F.col("_batch") == batch_id).isEmpty():
            return
        attempt = uuid.uuid4().hex
        notify = after_write or (lambda name: None)

        def store(name: str, df: DataFrame) -> None:
            df.write.parquet(f"{self.root}/{name}/_batch={batch_id}/_attempt={attempt}")
            notify(name)

        stored = star_ops.members_of(self.tables(spark))
        firsts = star_ops.first_positions(clean).checkpoint()
        added = star_ops.new_members(stored, clean, firsts=firsts).checkpoint()
        for d in DIMENSIONS:
            store(d.name, star_ops.dimension_from_members(added, DIMENSIONS, d))
        # Of several members with one tuple, the one with the smallest key is used.
        found = star_ops.batch_members(stored.unionByName(added), firsts)
        held = [c for c in found.columns if c != "_key"]
        batch = found.groupBy(*held).agg(F.min("_key").alias("_key")).checkpoint()
        dims = {d.name: star_ops.dimension_from_members(batch, DIMENSIONS, d) for d in DIMENSIONS}
        store(FACT_TABLE, star_ops.build_fact(clean, dims, DIMENSIONS, star_ops.member_sizes(batch), batch))
        commit = spark.range(1).select(F.lit(batch_id).cast("long").alias("_batch"), F.lit(attempt).alias("_attempt"))
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/{COMMITS}")


def start_into_star(
    rows: DataFrame,
    star: GrowingStar,
    checkpoint: str,
    date_format: str = DEFAULT_DATE_FORMAT,
    available_now: bool = True,
    after_write: Callable[[str], None] | None = None,
) -> StreamingQuery:
    """Clean every arriving row and add it to ``star``."""

    def add(batch: DataFrame, batch_id: int) -> None:
        star.add(clean_complaints(batch, date_format=date_format), batch_id, after_write)

    return _run(rows.writeStream.foreachBatch(add), checkpoint, available_now)
