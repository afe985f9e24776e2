"""Jobs that model the clean complaint rows as a star schema."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import star as star_ops
from starloom.operators.analytics import top_k
from starloom.operators.clean import clean_complaints
from starloom.plans.cleaning import CLEAN_COMPLAINTS_SQL, clean_rows, landed_rows
from starloom.plans.history import first_load
from starloom.session import checkpoint_dir, fresh_dir
from starloom.sources.warehouse import register_tables, write_table
from starloom.spec import (
    DIMENSION_BY_NAME,
    DIMENSIONS,
    FACT_TABLE,
    REQUIRED_COLUMNS,
    UNRESOLVED_STATUS,
)


def publish_star_from_clean(
    spark: SparkSession, clean: DataFrame, root: str, after_write: Callable[[str], None] | None = None
) -> dict[str, str]:
    """Build the star from ``clean`` and write the five tables under ``root``.

    The fact is written first and the dimensions after it (their keys are
    already fixed by the numbering checkpoint, so the fact joins them before
    they are stored). ``after_write(name)`` is called after each table.
    Returns the table paths.
    """
    members, sizes = star_ops.numbered_members(clean)
    dims = {d.name: star_ops.dimension_from_members(members, DIMENSIONS, d) for d in DIMENSIONS}
    notify = after_write or (lambda name: None)
    fact = star_ops.build_fact(clean, dims, DIMENSIONS, sizes, members)
    paths = {FACT_TABLE: write_table(fact, f"{root}/{FACT_TABLE}")}
    notify(FACT_TABLE)
    for name, dim in dims.items():
        paths[name] = write_table(dim, f"{root}/{name}")
        notify(name)
    return paths


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed rows, write the clean table and the five star tables, register them, return the fact."""
    root = fresh_dir(spark, "star")
    clean_path = write_table(clean_rows(spark, data_dir), f"{root}/clean")
    clean = spark.read.parquet(clean_path)
    paths = publish_star_from_clean(spark, clean, root)
    register_tables(spark, paths)
    return spark.read.parquet(paths[FACT_TABLE])


def _dimension_job(name: str):
    dim = DIMENSION_BY_NAME[name]

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return star_ops.build_dimension(clean_rows(spark, data_dir), dim)

    job.__name__ = f"{name}_build"
    job.__doc__ = f"The {name} table: distinct ({', '.join(dim.columns)}) tuples of the clean rows, keyed by first appearance."
    return job


dim_proveedor_build = _dimension_job("dim_proveedor")
dim_ubicacion_build = _dimension_job("dim_ubicacion")
dim_categoria_build = _dimension_job("dim_categoria")
dim_motivo_build = _dimension_job("dim_motivo")


def star_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the fact table and of each dimension built from the landed rows.

    The fact counted is the one built, keys looked up and all.
    """
    return star_ops.star_audit(star_ops.build_star(clean_rows(spark, data_dir)))


def star_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean rows from the star and compare them with the clean rows as multisets."""
    clean = clean_rows(spark, data_dir)
    star = star_ops.build_star(clean)
    cols = list(REQUIRED_COLUMNS)
    null_keys = F.lit(False)
    for d in DIMENSIONS:
        null_keys = null_keys | F.col(d.key).isNull()
    fact = star[FACT_TABLE]
    rebuilt = star_ops.rebuild_from_star(star).select(*cols)
    # Multiset difference: count each distinct row on both sides in one
    # grouped pass; null equals null in grouping.
    tagged = clean.select(*cols, F.lit(1).alias("_c"), F.lit(0).alias("_r")).unionByName(
        rebuilt.select(*cols, F.lit(0).alias("_c"), F.lit(1).alias("_r"))
    )
    # Nearly all rows are distinct, so counting them before the shuffle would only hold each task's whole share in memory.
    per_row = tagged.repartition(*cols).groupBy(*cols).agg(F.sum("_c").alias("c"), F.sum("_r").alias("r"))
    diff = per_row.agg(
        F.sum(F.greatest(F.col("c") - F.col("r"), F.lit(0))).cast("bigint").alias("missing_rows"),
        F.sum(F.greatest(F.col("r") - F.col("c"), F.lit(0))).cast("bigint").alias("extra_rows"),
        F.sum("c").cast("bigint").alias("clean_rows"),
    )
    facts = fact.agg(F.count(F.lit(1)).alias("fact_rows"), F.count_if(null_keys).alias("null_keys"))
    both = diff.unionByName(facts, allowMissingColumns=True)
    return both.agg(
        F.coalesce(F.max("clean_rows"), F.lit(0)).cast("bigint").alias("clean_rows"),
        F.max("fact_rows").cast("bigint").alias("fact_rows"),
        F.coalesce(F.max("missing_rows"), F.lit(0)).cast("bigint").alias("missing_rows"),
        F.coalesce(F.max("extra_rows"), F.lit(0)).cast("bigint").alias("extra_rows"),
        F.max("null_keys").cast("bigint").alias("null_keys"),
    )


def unresolved_by_giro(clean: DataFrame) -> DataFrame:
    """Unreconciled rows per clean giro (null one group, sectors merged)."""
    return (
        clean.where(F.col("estado_procesal") == UNRESOLVED_STATUS)
        .groupBy("giro")
        .agg(F.count(F.lit(1)).alias("total_quejas"))
    )


def top_unresolved_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten lines of business with most unreconciled complaints, straight from the landed rows.

    Keying categories and joining them back is a null-safe, row-preserving
    round trip, so grouping the clean rows by giro gives the same counts as
    grouping the star; the keys are not needed to answer it.
    """
    counts = unresolved_by_giro(clean_rows(spark, data_dir))
    return top_k(counts, "total_quejas", 10, [F.col("giro").asc_nulls_last()])



def extend_star(spark: SparkSession, clean: DataFrame, root: str) -> dict[str, str]:
    """Add a newer delivery's clean rows to the star stored under ``root``.

    Tuples already present keep their keys; new tuples are appended to each
    dimension with the next keys, and the new fact rows are appended with
    keys looked up in the extended dimensions. Existing rows are not rewritten.
    """
    paths = {name: f"{root}/{name}" for name in (FACT_TABLE, *[d.name for d in DIMENSIONS])}
    checkpoint_dir(spark)
    stored = {d.name: spark.read.parquet(paths[d.name]) for d in DIMENSIONS}
    existing = star_ops.members_of(stored)
    firsts = star_ops.first_positions(clean).checkpoint(eager=True)
    added = star_ops.new_members(existing, clean, firsts=firsts).checkpoint(eager=True)
    for d in DIMENSIONS:
        write_table(star_ops.dimension_from_members(added, DIMENSIONS, d), paths[d.name], mode="append")
    extended = {d.name: spark.read.parquet(paths[d.name]) for d in DIMENSIONS}
    # Only the members this batch holds are looked up, with its rows per
    # tuple, so the fact build sizes, broadcasts and splits hot tuples as a
    # full build does.
    batch = star_ops.batch_members(star_ops.members_of(extended), firsts).checkpoint(eager=True)
    sizes = star_ops.member_sizes(batch)
    tables = {d.name: star_ops.dimension_from_members(batch, DIMENSIONS, d) for d in DIMENSIONS}
    fact = star_ops.build_fact(clean, tables, DIMENSIONS, sizes, batch)
    write_table(fact, paths[FACT_TABLE], mode="append")
    return paths


def incremental_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star from the first load, extend it with the later delivery, return the provider dimension."""
    landed = landed_rows(spark, data_dir)
    cutoff = first_load()
    root = fresh_dir(spark, "star")
    publish_star_from_clean(spark, clean_complaints(landed.where(cutoff)), root)
    paths = extend_star(spark, clean_complaints(landed.where(~cutoff)), root)
    return spark.read.parquet(paths["dim_proveedor"])



def unresolved_giros_through_star(clean: DataFrame, order: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` giros with most 'No Conciliada' rows, answered through a keyed category dimension.

    The category dimension is built from ``clean`` (keys by first appearance in
    ``order``), each row gets its category key by null-safe lookup, and the
    unreconciled facts are joined back to the dimension and counted per giro,
    as a query over the published star would.
    """
    cat = DIMENSION_BY_NAME["dim_categoria"]
    members, sizes = star_ops.numbered_members(clean, [cat], order)
    dims = {cat.name: star_ops.dimension_from_members(members, [cat], cat)}
    fact = star_ops.attach_keys(clean, dims, [cat], sizes, members).select(cat.key, "estado_procesal")
    unresolved = fact.where(F.col("estado_procesal") == UNRESOLVED_STATUS)
    counts = unresolved.join(dims[cat.name].select(cat.key, "giro"), cat.key).groupBy("giro").agg(
        F.count(F.lit(1)).alias("total_quejas")
    )
    return top_k(counts, "total_quejas", k, [F.col("giro").asc_nulls_last()])


# Reference SQL (DuckDB dialect) over the landed rows, used by the tests. Keys
# follow each tuple's first row in source order; null equals null.

_POSITIONED_SQL = (
    f"SELECT *, row_number() OVER (ORDER BY received_at, src_file, src_line) AS pos FROM ({CLEAN_COMPLAINTS_SQL}) c"
)


def _dimension_sql(dim) -> str:
    cols = ", ".join(dim.columns)
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY min(pos)) AS BIGINT) AS {dim.key}, {cols} "
        f"FROM ({_POSITIONED_SQL}) p GROUP BY {cols}"
    )


DIMENSION_SQL = {d.name: _dimension_sql(d) for d in DIMENSIONS}
DIM_PROVEEDOR_BUILD_SQL = _dimension_sql(DIMENSION_BY_NAME["dim_proveedor"])
DIM_UBICACION_BUILD_SQL = _dimension_sql(DIMENSION_BY_NAME["dim_ubicacion"])
DIM_CATEGORIA_BUILD_SQL = _dimension_sql(DIMENSION_BY_NAME["dim_categoria"])
DIM_MOTIVO_BUILD_SQL = _dimension_sql(DIMENSION_BY_NAME["dim_motivo"])


def _fact_sql() -> str:
    joins = []
    for d in DIMENSIONS:
        alias = d.short_name
        cond = " AND ".join(f"c.{col} IS NOT DISTINCT FROM {alias}.{col}" for col in d.columns)
        joins.append(f"JOIN ({_dimension_sql(d)}) {alias} ON {cond}")
    keys = ", ".join(f"{d.short_name}.{d.key}" for d in DIMENSIONS)
    return (
        f"SELECT c._id, c.expediente, c.fecha_ingreso, c.anio_creacion, c.estado_procesal, {keys} "
        f"FROM ({CLEAN_COMPLAINTS_SQL}) c " + " ".join(joins)
    )


BUILD_STAR_SCHEMA_SQL = _fact_sql()

STAR_AUDIT_SQL = (
    f"SELECT 'fact_quejas' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({CLEAN_COMPLAINTS_SQL}) c"
    + "".join(
        f" UNION ALL SELECT '{d.name}', CAST(count(*) AS BIGINT) FROM ({_dimension_sql(d)}) {d.short_name}"
        for d in DIMENSIONS
    )
)

STAR_ROUNDTRIP_CHECK_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS clean_rows, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(0 AS BIGINT) AS missing_rows, CAST(0 AS BIGINT) AS extra_rows, CAST(0 AS BIGINT) AS null_keys
FROM ({CLEAN_COMPLAINTS_SQL}) c
"""

TOP_UNRESOLVED_FROM_RAW_SQL = f"""
SELECT giro, CAST(count(*) AS BIGINT) AS total_quejas FROM ({CLEAN_COMPLAINTS_SQL}) c
WHERE estado_procesal = 'No Conciliada'
GROUP BY giro ORDER BY total_quejas DESC, giro ASC NULLS LAST LIMIT 10
"""

# The extended provider dimension equals one built over all rows at once: every
# first-load row precedes every later row in source order.
INCREMENTAL_STAR_REFRESH_SQL = DIM_PROVEEDOR_BUILD_SQL
