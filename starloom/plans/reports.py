"""Reports over a published star schema (fact_quejas and its four dimensions).

The jobs read the published tables ``pub_fact_quejas`` and ``pub_dim_*`` of a
data folder. Dimension lookups are plain equi-joins on the surrogate key: the
optimizer broadcasts a dimension whose file size is under the broadcast
threshold and adaptive execution re-plans from measured sizes, so a growing
provider dimension falls back to a shuffle join instead of being broadcast
blindly. Statuses are compared exactly: case and padding count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import month_of
from starloom.operators.analytics import against_peers, count_if_equals, dense_rank_desc, top_k, top_k_per_group
from starloom.operators.timeline import against_months_before
from starloom.session import read_table
from starloom.sources.warehouse import register_tables, sql_row_counts
from starloom.spec import DIMENSIONS, FACT_TABLE, SETTLED_STATUS, UNRESOLVED_STATUS

PUBLISHED_PREFIX = "pub_"


def published_path(data_dir: str, name: str) -> str:
    """The folder of a published table."""
    return os.path.join(data_dir, f"{PUBLISHED_PREFIX}{name}.parquet")


def published(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A published table by its warehouse name (``fact_quejas``, ``dim_proveedor``, ...)."""
    return read_table(spark, data_dir, PUBLISHED_PREFIX + name)


def _fact(spark, data_dir):
    return published(spark, data_dir, FACT_TABLE)


def _unresolved() -> F.Column:
    return F.col("estado_procesal") == F.lit(UNRESOLVED_STATUS)


def top_unresolved_giros(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten lines of business with the most 'No Conciliada' complaints."""
    fact = _fact(spark, data_dir).where(_unresolved())
    cat = published(spark, data_dir, "dim_categoria").select("categoria_id", "giro")
    counts = fact.join(cat, "categoria_id").groupBy("giro").agg(F.count(F.lit(1)).alias("total_quejas"))
    return top_k(counts, "total_quejas", 10, [F.col("giro").asc_nulls_last()])


def fact_with_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row with the giro and sector of its category."""
    fact = _fact(spark, data_dir)
    cat = published(spark, data_dir, "dim_categoria").select("categoria_id", "giro", "sector")
    return fact.join(cat, "categoria_id").select(*fact.columns, "giro", "sector")


def unresolved_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose status is exactly 'No Conciliada' (pushed down to the scan)."""
    return _fact(spark, data_dir).where(_unresolved())


def complaints_per_giro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per giro, all statuses; sectors of a giro are merged."""
    cat = published(spark, data_dir, "dim_categoria").select("categoria_id", "giro")
    fact = _fact(spark, data_dir).select("categoria_id")
    return fact.join(cat, "categoria_id").groupBy("giro").agg(F.count(F.lit(1)).alias("total_quejas"))


def provider_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider: decided complaints, those left unreconciled, and how many its lines of business would suggest."""
    decided = _fact(spark, data_dir).where(F.col("estado_procesal").isin(SETTLED_STATUS, UNRESOLVED_STATUS))
    cat = published(spark, data_dir, "dim_categoria").select("categoria_id", "giro")
    compared = against_peers(decided.join(cat, "categoria_id"), "proveedor_id", "giro", _unresolved())
    names = published(spark, data_dir, "dim_proveedor").select("proveedor_id", "razon_social")
    return compared.join(names, "proveedor_id", "left").select(
        "proveedor_id", "razon_social", "decided", "unresolved", "expected", "spread"
    )


def status_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per (state, status); offices of one state merge."""
    loc = published(spark, data_dir, "dim_ubicacion").select("ubicacion_id", "estado")
    fact = _fact(spark, data_dir).select("ubicacion_id", "estado_procesal")
    return (
        fact.join(loc, "ubicacion_id")
        .groupBy("estado", "estado_procesal")
        .agg(F.count(F.lit(1)).alias("complaints"))
    )


def monthly_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints and unreconciled complaints per filing month (null month for undated rows)."""
    fact = _fact(spark, data_dir)
    month = F.trunc(F.to_date("fecha_ingreso"), "month").alias("month")
    return fact.groupBy(month).agg(
        F.count(F.lit(1)).alias("complaints"), count_if_equals("estado_procesal", UNRESOLVED_STATUS).alias("unresolved")
    )


def yearly_sector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per (creation year, sector)."""
    cat = published(spark, data_dir, "dim_categoria").select("categoria_id", "sector")
    fact = _fact(spark, data_dir).select("categoria_id", "anio_creacion")
    return (
        fact.join(cat, "categoria_id")
        .groupBy("anio_creacion", "sector")
        .agg(F.count(F.lit(1)).alias("complaints"))
    )


def conciliation_rate_by_giro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per giro: all rows, settled, unsettled, and the settled share among those two."""
    cat = published(spark, data_dir, "dim_categoria").select("categoria_id", "giro")
    fact = _fact(spark, data_dir).select("categoria_id", "estado_procesal")
    counts = fact.join(cat, "categoria_id").groupBy("giro").agg(
        F.count(F.lit(1)).alias("total"),
        count_if_equals("estado_procesal", SETTLED_STATUS).alias("conciliadas"),
        count_if_equals("estado_procesal", UNRESOLVED_STATUS).alias("no_conciliadas"),
    )
    decided = F.col("conciliadas") + F.col("no_conciliadas")
    rate = F.when(decided > 0, F.col("conciliadas").cast("double") / decided)
    return counts.withColumn("rate", rate)


def top_motives_per_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reasons with most complaints in every sector."""
    cat = published(spark, data_dir, "dim_categoria").select("categoria_id", "sector")
    mot = published(spark, data_dir, "dim_motivo").select("motivo_id", "motivo_reclamacion")
    fact = _fact(spark, data_dir).select("categoria_id", "motivo_id")
    counts = (
        fact.join(cat, "categoria_id")
        .join(mot, "motivo_id")
        .groupBy("sector", "motivo_reclamacion")
        .agg(F.count(F.lit(1)).alias("complaints"))
    )
    order = [F.col("complaints").desc(), F.col("motivo_reclamacion").asc_nulls_last()]
    top = top_k_per_group(counts, ["sector"], order, 3)
    return top.select("sector", F.col("place").cast("int"), "motivo_reclamacion", "complaints")


def top_providers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five providers with most complaints in every state."""
    loc = published(spark, data_dir, "dim_ubicacion").select("ubicacion_id", "estado")
    prov = published(spark, data_dir, "dim_proveedor").select("proveedor_id", "razon_social")
    fact = _fact(spark, data_dir).select("ubicacion_id", "proveedor_id")
    counts = fact.join(loc, "ubicacion_id").groupBy("estado", "proveedor_id").agg(
        F.count(F.lit(1)).alias("complaints")
    )
    top = top_k_per_group(counts, ["estado"], [F.col("complaints").desc(), F.col("proveedor_id").asc()], 5)
    return top.join(prov, "proveedor_id", "left").select(
        "estado", F.col("place").cast("int"), "proveedor_id", "razon_social", "complaints"
    )


def top_unresolved_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten providers with most 'No Conciliada' complaints, with their names."""
    prov = published(spark, data_dir, "dim_proveedor").select("proveedor_id", "razon_social", "nombre_comercial")
    counts = (
        _fact(spark, data_dir).where(_unresolved()).groupBy("proveedor_id").agg(F.count(F.lit(1)).alias("total_quejas"))
    )
    top = top_k(counts, "total_quejas", 10, [F.col("proveedor_id").asc()])
    named = top.join(prov, "proveedor_id", "left")
    return named.select("proveedor_id", "razon_social", "nombre_comercial", "total_quejas")


def repeated_case_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case numbers on more than one fact row, with distinct ids and providers among them."""
    fact = _fact(spark, data_dir).select("expediente", "_id", "proveedor_id")
    return (
        fact.groupBy("expediente")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("_id").alias("distinct_ids"),
            F.countDistinct("proveedor_id").alias("providers"),
        )
        .where(F.col("row_count") > 1)
    )


def provider_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints and unreconciled complaints per (provider, creation year).

    Partial aggregation before the shuffle reduces a hot provider to one row
    per task and year, so its share of all rows does not land in one task.
    """
    fact = _fact(spark, data_dir)
    return fact.groupBy("proveedor_id", "anio_creacion").agg(
        F.count(F.lit(1)).alias("complaints"), count_if_equals("estado_procesal", UNRESOLVED_STATUS).alias("unresolved")
    )


def provider_complaint_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every provider of the dimension with its complaint count (0 if none) and dense rank."""
    prov = published(spark, data_dir, "dim_proveedor").select("proveedor_id", "razon_social", "nombre_comercial")
    counts = _fact(spark, data_dir).groupBy("proveedor_id").agg(F.count(F.lit(1)).alias("complaints"))
    every = prov.join(counts, "proveedor_id", "left").withColumn(
        "complaints", F.coalesce(F.col("complaints"), F.lit(0)).cast("bigint")
    )
    ranked = dense_rank_desc(every, "complaints")
    return ranked.select("proveedor_id", "razon_social", "nombre_comercial", "complaints", "dense_rank")


def provider_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider with complaints: volume, unreconciled, first and last filing, states reached."""
    loc = published(spark, data_dir, "dim_ubicacion").select("ubicacion_id", "estado")
    prov = published(spark, data_dir, "dim_proveedor").select("proveedor_id", "razon_social")
    fact = _fact(spark, data_dir).select("proveedor_id", "ubicacion_id", "estado_procesal", "fecha_ingreso")
    stats = (
        fact.join(loc, "ubicacion_id", "left")
        .groupBy("proveedor_id")
        .agg(
            F.count(F.lit(1)).alias("complaints"),
            count_if_equals("estado_procesal", UNRESOLVED_STATUS).alias("unresolved"),
            F.min("fecha_ingreso").alias("first_filed"),
            F.max("fecha_ingreso").alias("last_filed"),
            F.countDistinct("estado").alias("states"),
        )
    )
    return stats.join(prov, "proveedor_id", "left").select(
        "proveedor_id", "razon_social", "complaints", "unresolved", "first_filed", "last_filed", "states"
    )


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension: members, duplicate keys, duplicate tuples, orphan fact rows and unused members.

    The fact is scanned once: its four keys are fanned out into (dimension,
    key) pairs and reduced to one row per distinct key with its reference
    count. The dimensions are stacked the same way, so every check is a
    grouped count or an anti-join on (dimension, key).
    """
    fact = _fact(spark, data_dir)
    names = [d.short_name for d in DIMENSIONS]
    pairs = F.explode(
        F.array(*[F.struct(F.lit(n).alias("dimension"), F.col(d.key).alias("key")) for n, d in zip(names, DIMENSIONS)])
    )
    refs = fact.select(pairs.alias("p")).select("p.*").groupBy("dimension", "key").agg(F.count(F.lit(1)).alias("refs"))
    stacked = None
    for n, d in zip(names, DIMENSIONS):
        dim = published(spark, data_dir, d.name)
        part = dim.select(
            F.lit(n).alias("dimension"),
            F.col(d.key).alias("key"),
            F.array(*[F.col(c).cast("string") for c in d.columns]).alias("tuple"),
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    members = stacked.groupBy("dimension").agg(
        F.count(F.lit(1)).alias("members"),
        (F.count(F.lit(1)) - F.countDistinct("key")).alias("duplicate_keys"),
        (F.count(F.lit(1)) - F.countDistinct("tuple")).alias("duplicate_tuples"),
    )
    known = stacked.select("dimension", "key").distinct()
    orphans = (
        refs.join(known, ["dimension", "key"], "left_anti")
        .groupBy("dimension")
        .agg(F.sum("refs").alias("orphan_facts"))
    )
    unused = (
        stacked.join(refs, ["dimension", "key"], "left_anti").groupBy("dimension").agg(F.count(F.lit(1)).alias("unused_members"))
    )
    out = members.join(orphans, "dimension", "left").join(unused, "dimension", "left")
    return out.select(
        "dimension",
        "members",
        F.col("duplicate_keys").cast("bigint"),
        F.col("duplicate_tuples").cast("bigint"),
        F.coalesce("orphan_facts", F.lit(0)).cast("bigint").alias("orphan_facts"),
        F.coalesce("unused_members", F.lit(0)).cast("bigint").alias("unused_members"),
    )


def register_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the published folders fact_quejas and dim_* for SQL and count each through SQL."""
    names = [FACT_TABLE] + [d.name for d in DIMENSIONS]
    paths = {n: os.path.join(data_dir, f"{PUBLISHED_PREFIX}{n}.parquet") for n in names}
    register_tables(spark, paths)
    return sql_row_counts(spark, names)


def complaint_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints, unreconciled ones and distinct providers by every subset of year, state and line of business."""
    levels = {"by_year": "anio_creacion", "by_state": "estado", "by_giro": "giro"}
    fact = _fact(spark, data_dir).select("ubicacion_id", "categoria_id", "proveedor_id", "anio_creacion", _unresolved().alias("open"))
    joined = fact.join(published(spark, data_dir, "dim_ubicacion").select("ubicacion_id", "estado"), "ubicacion_id").join(
        published(spark, data_dir, "dim_categoria").select("categoria_id", "giro"), "categoria_id"
    )
    # The cube repeats its input for every level, so rows are added up per provider first.
    per_provider = joined.groupBy(*levels.values(), "proveedor_id").agg(F.count(F.lit(1)).alias("n"), F.count_if("open").alias("open"))
    return per_provider.cube(*levels.values()).agg(
        *((F.grouping(c) == 0).alias(level) for level, c in levels.items()),
        F.sum("n").alias("complaints"), F.sum("open").alias("unresolved"), F.count_distinct("proveedor_id").alias("providers"),
    ).select(*levels, *levels.values(), "complaints", "unresolved", "providers")


def giro_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints of every line of business in each month against its average of the twelve months before."""
    cat = published(spark, data_dir, "dim_categoria").select("categoria_id", "giro")
    filed = _fact(spark, data_dir).where(F.col("fecha_ingreso").isNotNull()).select("categoria_id", "fecha_ingreso").join(cat, "categoria_id")
    return against_months_before(filed.select("giro", month_of("fecha_ingreso").alias("month")), "giro")


# Reference SQL (DuckDB dialect) over the published tables, used by the tests.

TOP_UNRESOLVED_GIROS_SQL = """
SELECT c.giro, CAST(count(*) AS BIGINT) AS total_quejas
FROM pub_fact_quejas f JOIN pub_dim_categoria c ON f.categoria_id = c.categoria_id
WHERE f.estado_procesal = 'No Conciliada'
GROUP BY c.giro
ORDER BY total_quejas DESC, c.giro ASC NULLS LAST
LIMIT 10
"""

FACT_WITH_CATEGORIES_SQL = """
SELECT f.*, c.giro, c.sector
FROM pub_fact_quejas f JOIN pub_dim_categoria c ON f.categoria_id = c.categoria_id
"""

UNRESOLVED_CASES_SQL = """
SELECT * FROM pub_fact_quejas WHERE estado_procesal = 'No Conciliada'
"""

COMPLAINTS_PER_GIRO_SQL = """
SELECT c.giro, CAST(count(*) AS BIGINT) AS total_quejas
FROM pub_fact_quejas f JOIN pub_dim_categoria c ON f.categoria_id = c.categoria_id
GROUP BY c.giro
"""

STATUS_BY_STATE_SQL = """
SELECT u.estado, f.estado_procesal, CAST(count(*) AS BIGINT) AS complaints
FROM pub_fact_quejas f JOIN pub_dim_ubicacion u ON f.ubicacion_id = u.ubicacion_id
GROUP BY u.estado, f.estado_procesal
"""

MONTHLY_FILINGS_SQL = """
SELECT CAST(date_trunc('month', fecha_ingreso) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS complaints,
       CAST(count(*) FILTER (WHERE estado_procesal = 'No Conciliada') AS BIGINT) AS unresolved
FROM pub_fact_quejas
GROUP BY 1
"""

YEARLY_SECTOR_COUNTS_SQL = """
SELECT f.anio_creacion, c.sector, CAST(count(*) AS BIGINT) AS complaints
FROM pub_fact_quejas f JOIN pub_dim_categoria c ON f.categoria_id = c.categoria_id
GROUP BY f.anio_creacion, c.sector
"""

CONCILIATION_RATE_BY_GIRO_SQL = """
SELECT giro, total, conciliadas, no_conciliadas,
       CASE WHEN conciliadas + no_conciliadas > 0
            THEN CAST(conciliadas AS DOUBLE) / (conciliadas + no_conciliadas) END AS rate
FROM (
  SELECT c.giro,
         CAST(count(*) AS BIGINT) AS total,
         CAST(count(*) FILTER (WHERE f.estado_procesal = 'Conciliada') AS BIGINT) AS conciliadas,
         CAST(count(*) FILTER (WHERE f.estado_procesal = 'No Conciliada') AS BIGINT) AS no_conciliadas
  FROM pub_fact_quejas f JOIN pub_dim_categoria c ON f.categoria_id = c.categoria_id
  GROUP BY c.giro
) t
"""

TOP_MOTIVES_PER_SECTOR_SQL = """
SELECT sector, CAST(place AS INTEGER) AS place, motivo_reclamacion, complaints FROM (
  SELECT sector, motivo_reclamacion, complaints,
         row_number() OVER (PARTITION BY sector ORDER BY complaints DESC, motivo_reclamacion ASC NULLS LAST) AS place
  FROM (
    SELECT c.sector, m.motivo_reclamacion, CAST(count(*) AS BIGINT) AS complaints
    FROM pub_fact_quejas f
    JOIN pub_dim_categoria c ON f.categoria_id = c.categoria_id
    JOIN pub_dim_motivo m ON f.motivo_id = m.motivo_id
    GROUP BY c.sector, m.motivo_reclamacion
  ) counts
) ranked WHERE place <= 3
"""

TOP_PROVIDERS_PER_STATE_SQL = """
SELECT r.estado, CAST(r.place AS INTEGER) AS place, r.proveedor_id, p.razon_social, r.complaints FROM (
  SELECT estado, proveedor_id, complaints,
         row_number() OVER (PARTITION BY estado ORDER BY complaints DESC, proveedor_id ASC) AS place
  FROM (
    SELECT u.estado, f.proveedor_id, CAST(count(*) AS BIGINT) AS complaints
    FROM pub_fact_quejas f JOIN pub_dim_ubicacion u ON f.ubicacion_id = u.ubicacion_id
    GROUP BY u.estado, f.proveedor_id
  ) counts
) r LEFT JOIN pub_dim_proveedor p ON r.proveedor_id = p.proveedor_id
WHERE r.place <= 5
"""

TOP_UNRESOLVED_PROVIDERS_SQL = """
SELECT t.proveedor_id, p.razon_social, p.nombre_comercial, t.total_quejas FROM (
  SELECT proveedor_id, CAST(count(*) AS BIGINT) AS total_quejas
  FROM pub_fact_quejas WHERE estado_procesal = 'No Conciliada'
  GROUP BY proveedor_id
  ORDER BY total_quejas DESC, proveedor_id ASC
  LIMIT 10
) t LEFT JOIN pub_dim_proveedor p ON t.proveedor_id = p.proveedor_id
"""

REPEATED_CASE_NUMBERS_SQL = """
SELECT expediente, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT _id) AS BIGINT) AS distinct_ids,
       CAST(count(DISTINCT proveedor_id) AS BIGINT) AS providers
FROM pub_fact_quejas GROUP BY expediente HAVING count(*) > 1
"""

PROVIDER_YEAR_COUNTS_SQL = """
SELECT proveedor_id, anio_creacion, CAST(count(*) AS BIGINT) AS complaints,
       CAST(count(*) FILTER (WHERE estado_procesal = 'No Conciliada') AS BIGINT) AS unresolved
FROM pub_fact_quejas GROUP BY proveedor_id, anio_creacion
"""

PROVIDER_COMPLAINT_RANKING_SQL = """
SELECT p.proveedor_id, p.razon_social, p.nombre_comercial,
       CAST(coalesce(c.n, 0) AS BIGINT) AS complaints,
       CAST(dense_rank() OVER (ORDER BY coalesce(c.n, 0) DESC) AS BIGINT) AS dense_rank
FROM pub_dim_proveedor p
LEFT JOIN (SELECT proveedor_id, count(*) AS n FROM pub_fact_quejas GROUP BY proveedor_id) c
  ON p.proveedor_id = c.proveedor_id
"""

PROVIDER_SUMMARY_SQL = """
SELECT s.proveedor_id, p.razon_social, s.complaints, s.unresolved, s.first_filed, s.last_filed, s.states FROM (
  SELECT f.proveedor_id, CAST(count(*) AS BIGINT) AS complaints,
         CAST(count(*) FILTER (WHERE f.estado_procesal = 'No Conciliada') AS BIGINT) AS unresolved,
         min(f.fecha_ingreso) AS first_filed, max(f.fecha_ingreso) AS last_filed,
         CAST(count(DISTINCT u.estado) AS BIGINT) AS states
  FROM pub_fact_quejas f LEFT JOIN pub_dim_ubicacion u ON f.ubicacion_id = u.ubicacion_id
  GROUP BY f.proveedor_id
) s LEFT JOIN pub_dim_proveedor p ON s.proveedor_id = p.proveedor_id
"""

STAR_INTEGRITY_CHECK_SQL = """
WITH dims AS (
  SELECT 'proveedor' AS dimension, proveedor_id AS key, [razon_social, nombre_comercial] AS tup FROM pub_dim_proveedor
  UNION ALL SELECT 'ubicacion', ubicacion_id, [estado, area_responsable] FROM pub_dim_ubicacion
  UNION ALL SELECT 'categoria', categoria_id, [giro, sector] FROM pub_dim_categoria
  UNION ALL SELECT 'motivo', motivo_id, [motivo_reclamacion] FROM pub_dim_motivo
), refs AS (
  SELECT 'proveedor' AS dimension, proveedor_id AS key FROM pub_fact_quejas
  UNION ALL SELECT 'ubicacion', ubicacion_id FROM pub_fact_quejas
  UNION ALL SELECT 'categoria', categoria_id FROM pub_fact_quejas
  UNION ALL SELECT 'motivo', motivo_id FROM pub_fact_quejas
)
SELECT d.dimension,
       CAST(count(*) AS BIGINT) AS members,
       CAST(count(*) - count(DISTINCT key) AS BIGINT) AS duplicate_keys,
       CAST(count(*) - count(DISTINCT tup) AS BIGINT) AS duplicate_tuples,
       CAST((SELECT count(*) FROM refs r WHERE r.dimension = d.dimension
             AND NOT EXISTS (SELECT 1 FROM dims x WHERE x.dimension = r.dimension AND x.key = r.key)) AS BIGINT) AS orphan_facts,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM refs r WHERE r.dimension = d.dimension AND r.key = d.key)) AS BIGINT) AS unused_members
FROM dims d GROUP BY d.dimension
"""

REGISTER_WAREHOUSE_SQL = """
SELECT 'fact_quejas' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM pub_fact_quejas
UNION ALL SELECT 'dim_proveedor', CAST(count(*) AS BIGINT) FROM pub_dim_proveedor
UNION ALL SELECT 'dim_ubicacion', CAST(count(*) AS BIGINT) FROM pub_dim_ubicacion
UNION ALL SELECT 'dim_categoria', CAST(count(*) AS BIGINT) FROM pub_dim_categoria
UNION ALL SELECT 'dim_motivo', CAST(count(*) AS BIGINT) FROM pub_dim_motivo
"""

COMPLAINT_CUBE_SQL = """
SELECT grouping(anio_creacion) = 0 AS by_year, grouping(estado) = 0 AS by_state, grouping(giro) = 0 AS by_giro,
       anio_creacion, estado, giro, CAST(count(*) AS BIGINT) AS complaints,
       CAST(count(*) FILTER (WHERE estado_procesal = 'No Conciliada') AS BIGINT) AS unresolved,
       CAST(count(DISTINCT proveedor_id) AS BIGINT) AS providers
FROM pub_fact_quejas JOIN pub_dim_ubicacion USING (ubicacion_id) JOIN pub_dim_categoria USING (categoria_id)
GROUP BY CUBE (anio_creacion, estado, giro)
"""

GIRO_TREND_SQL = """
WITH filed AS (
  SELECT giro, CAST(date_trunc('month', fecha_ingreso) AS DATE) AS month
  FROM pub_fact_quejas JOIN pub_dim_categoria USING (categoria_id) WHERE fecha_ingreso IS NOT NULL
), spans AS (
  SELECT giro, unnest(generate_series(min(month), (SELECT max(month) FROM filed), INTERVAL 1 MONTH)) AS month FROM filed GROUP BY giro
), monthly AS (
  SELECT giro, CAST(month AS DATE) AS month,
         (SELECT count(*) FROM filed f WHERE f.giro IS NOT DISTINCT FROM s.giro AND f.month = s.month) AS complaints
  FROM spans s
), based AS (
  SELECT *, CASE WHEN row_number() OVER w > 12
                 THEN avg(complaints) OVER (PARTITION BY giro ORDER BY month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) END AS baseline
  FROM monthly WINDOW w AS (PARTITION BY giro ORDER BY month)
)
SELECT giro, month, complaints, baseline, complaints / nullif(baseline, 0) AS ratio FROM based
"""

PROVIDER_PEER_COMPARISON_SQL = """
WITH decided AS (
  SELECT proveedor_id, giro, CAST(estado_procesal = 'No Conciliada' AS INTEGER) AS hit
  FROM pub_fact_quejas JOIN pub_dim_categoria USING (categoria_id) WHERE estado_procesal IN ('Conciliada', 'No Conciliada')
), rated AS (SELECT *, avg(hit) OVER (PARTITION BY giro) AS rate FROM decided)
SELECT r.proveedor_id, any_value(p.razon_social) AS razon_social, count(*) AS decided, CAST(sum(hit) AS BIGINT) AS unresolved,
       sum(rate) AS expected, sqrt(sum(rate * (1 - rate))) AS spread
FROM rated r LEFT JOIN pub_dim_proveedor p USING (proveedor_id) GROUP BY r.proveedor_id
"""
