"""The full rebuild, day after day, of one warehouse at a fixed place."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import star as star_ops
from starloom.operators.clean import clean_complaints
from starloom.plans.cleaning import CLEAN_COMPLAINTS_SQL, landed_rows
from starloom.plans.modelling import DIMENSION_SQL
from starloom.session import fresh_dir
from starloom.sources.fixed_place import FixedPlace
from starloom.spec import DIMENSIONS, FACT_TABLE

CLEAN_TABLE = "clean"
WAREHOUSE_TABLES: tuple[str, ...] = (CLEAN_TABLE, FACT_TABLE, *[d.name for d in DIMENSIONS])
FIRST_DAY_END = "2023-01-01T00:00:00Z"


def republish(place: FixedPlace, landed: DataFrame) -> None:
    """Clean and model all landed rows and put the clean table and the star in the place of the earlier ones."""

    def write(store: Callable[[str, DataFrame], DataFrame]) -> None:
        clean = store(CLEAN_TABLE, clean_complaints(landed))
        members, sizes = star_ops.numbered_members(clean)
        dims = {d.name: store(d.name, star_ops.dimension_from_members(members, DIMENSIONS, d)) for d in DIMENSIONS}
        store(FACT_TABLE, star_ops.build_fact(clean, dims, DIMENSIONS, sizes, members))

    place.replace(write)


def _rows_by_name(session: SparkSession, place: FixedPlace) -> dict[str, int]:
    """What a reader counts under each name."""
    counts = " UNION ALL ".join(f"SELECT '{t}' AS t, count(*) AS n FROM `{place.database}`.`{t}`" for t in WAREHOUSE_TABLES)
    return {r["t"]: r["n"] for r in session.sql(counts).collect()}


def republish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh twice, first with the rows received by the end of 2022, then with all; report what another session reads.

    Per table: rows under its name after the first and the second refresh, and the rows in all data still stored for it.
    """
    landed = landed_rows(spark, data_dir)
    place = FixedPlace(spark, fresh_dir(spark, "fixed-place"), lead_seconds=4)
    reader = spark.newSession()
    republish(place, landed.where(F.col("received_at") < F.lit(FIRST_DAY_END).cast("timestamp")))
    first = _rows_by_name(reader, place)
    republish(place, landed)
    place.remove_superseded()
    second = _rows_by_name(reader, place)
    stored = [
        spark.read.parquet(f"{place.root}/{t}").agg(F.count(F.lit(1)).alias("stored_rows")).select(
            F.lit(t).alias("table_name"), F.lit(first[t]).cast("long").alias("first_rows"),
            F.lit(second[t]).cast("long").alias("row_count"), "stored_rows",
        )
        for t in WAREHOUSE_TABLES
    ]
    return reduce(DataFrame.unionByName, stored)


# Reference SQL (DuckDB dialect) over the landed rows, used by the tests.


def _counts_sql(table: str, rows: str) -> str:
    first = rows.replace("complaint_rows", "(SELECT * FROM complaint_rows WHERE received_at < TIMESTAMPTZ '2023-01-01 00:00:00+00')")
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM ({first}) a) AS first_rows,
       (SELECT count(*) FROM ({rows}) b) AS row_count, (SELECT count(*) FROM ({rows}) c) AS stored_rows"""


REPUBLISH_WAREHOUSE_SQL = " UNION ALL ".join(
    [_counts_sql(t, CLEAN_COMPLAINTS_SQL) for t in (CLEAN_TABLE, FACT_TABLE)] + [_counts_sql(d, sql) for d, sql in DIMENSION_SQL.items()]
)
