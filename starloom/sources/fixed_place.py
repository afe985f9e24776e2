"""Tables replaced together at a fixed place, under names that every session can read.

Each table has two slots, ``<root>/<table>/slot=0`` and ``slot=1``. Readers are shown the
slot that ``<root>/_published`` names; a refresh writes every table's other slot and then
adds one row to ``_published``, which switches all tables at once. A refresh that stops
before that row leaves readers where they were, and the next one writes the slot anew.

The row takes effect a few seconds after it is written. A query compares that time with
its own start, which is one moment for all tables in it. So it reads one set even if the
row appears while the query is being planned.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.warehouse import table_exists

PUBLISHED = "_published"


class FixedPlace:
    """The tables under ``root``, as views in ``database``.

    ``lead_seconds`` must exceed the time that a query takes to plan, that writing one row takes, and the
    difference between the clocks of publishing and reading machines.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "default", lead_seconds: float = 10) -> None:
        self.spark, self.root, self.database, self.lead = spark, root.rstrip("/"), database, lead_seconds
        self._made: dict[int, list[str]] = {}

    def current_slot(self) -> int | None:
        """The slot published last."""
        path = f"{self.root}/{PUBLISHED}"
        if not table_exists(self.spark, path):
            return None
        return self.spark.read.parquet(path).agg(F.max_by("slot", "effective_at")).first()[0]

    def replace(self, write: Callable[[Callable[[str, DataFrame], DataFrame]], None]) -> None:
        """Replace the tables that ``write`` stores, and switch readers to them.

        ``write`` is given a function ``store(name, df)``, which writes a table and returns it as stored.
        """
        old = self.current_slot()
        slot = 0 if old is None else 1 - old
        paths: dict[str, str] = {}

        def store(name: str, df: DataFrame) -> DataFrame:
            path = f"{self.root}/{name}/slot={slot}"
            df.write.mode("overwrite").parquet(path)
            paths[name] = path
            return self.spark.read.parquet(path)

        write(store)
        self._made[slot] = list(paths.values())
        self._switch(slot)
        for name, path in paths.items():
            self._name(name, self.spark.read.parquet(path).columns)

    def _switch(self, slot: int) -> None:
        while True:
            effective = time.time() + self.lead
            row = self.spark.range(1).select(F.timestamp_micros(F.lit(int(effective * 1e6))).alias("effective_at"), F.lit(slot).alias("slot"))
            row.coalesce(1).write.mode("append").parquet(f"{self.root}/{PUBLISHED}")
            if time.time() < effective:
                time.sleep(effective - time.time())
                return
            # Written too late to take effect everywhere at once: the same slot again changes nothing.

    def _name(self, name: str, columns: list[str]) -> None:
        """A view that other sessions see, defined once and for all refreshes unless the columns change."""
        view = f"`{self.database}`.`{name}`"
        chosen = ", ".join(f"`{c}`" for c in columns)
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {view} AS SELECT {chosen} FROM parquet.`{self.root}/{name}` WHERE slot = (
                SELECT max_by(slot, effective_at) FROM parquet.`{self.root}/{PUBLISHED}` WHERE effective_at <= current_timestamp())""")

    def remove_superseded(self) -> None:
        """Remove the data that this object wrote and that readers no longer see; call it when earlier queries have ended.

        What an earlier run left in the other slot stays until the next refresh writes there, so at most two sets are stored.
        """
        current = self.current_slot()
        for slot in [s for s in self._made if s != current]:
            for path in self._made.pop(slot):
                folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
