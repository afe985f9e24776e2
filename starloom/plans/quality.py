"""Data-quality and estimate jobs over the clean complaint rows."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import parse_amount
from starloom.operators import estimates, gate, quality
from starloom.operators.history import status_history
from starloom.plans.cleaning import CLEAN_COMPLAINTS_SQL, FILING_DATE_FORMAT, TOKEN_LIST_SQL, WHITESPACE_SQL, clean_rows, landed_rows
from starloom.plans.reports import published
from starloom.session import fresh_dir
from starloom.spec import DIMENSIONS, FACT_TABLE, STATUSES


def giro_sector_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of business recorded under two or more sectors."""
    return quality.value_conflicts(clean_rows(spark, data_dir), "giro", "sector", "sectors")


def office_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handling offices recorded under two or more state spellings."""
    return quality.value_conflicts(clean_rows(spark, data_dir), "area_responsable", "estado", "states")


def provider_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal names that differ only in case, spacing, invisible characters or accent encoding."""
    return quality.name_variants(clean_rows(spark, data_dir), "razon_social")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store good and bad landed lines apart; return the bad ones with the columns that fail. The counts are logged."""
    path = fresh_dir(spark, "gate")
    counts = gate.pass_through_gate(landed_rows(spark, data_dir), gate.complaint_rules(FILING_DATE_FORMAT), path)
    logging.getLogger(__name__).info("lines tested, and failed by column: %s", counts)
    return gate.gate_side(spark.read.parquet(path), gate.QUARANTINED).select("src_file", "src_line", "failed")


def provider_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal names grouped by trade names they share, directly or through others."""
    return quality.linked_groups(clean_rows(spark, data_dir), "razon_social", "nombre_comercial")


def provider_merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published providers whose legal name folds to another member's, with the proposed merge target.

    Legal names fold as in :func:`provider_name_variants` (NFC, invisible
    characters removed, inner whitespace runs as one space, trimmed, lower
    case); members without a legal name are left out. Within a folded group the
    member with most complaints in the published fact table is the target (ties
    to the smallest key); every member of a group of two or more is listed with
    ``merge_into``, the target included.
    """
    prov = published(spark, data_dir, "dim_proveedor")
    counts = published(spark, data_dir, FACT_TABLE).groupBy("proveedor_id").agg(F.count(F.lit(1)).alias("complaints"))
    members = prov.join(counts, "proveedor_id", "left").select(
        "proveedor_id",
        "razon_social",
        "nombre_comercial",
        F.coalesce(F.col("complaints"), F.lit(0)).cast("bigint").alias("complaints"),
    )
    return quality.merge_candidates(members, "proveedor_id", ["razon_social"], "complaints")


def dimension_fold_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published dimension: members, members left after folding spellings, and the difference.

    Natural-key values fold as in :func:`provider_name_variants`; the
    difference counts members that split one real value by case, padding,
    invisible characters or accent encoding.
    """
    parts = [
        quality.fold_inflation(published(spark, data_dir, d.name), d.columns).select(
            F.lit(d.short_name).alias("dimension"), "*"
        )
        for d in DIMENSIONS
    ]
    return reduce(DataFrame.unionByName, parts)


def approx_distinct_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct (legal name, trade name) pairs per state."""
    return estimates.distinct_per_group(
        clean_rows(spark, data_dir), "estado", ["razon_social", "nombre_comercial"], "providers_estimate"
    )


def approx_top_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal names holding at least one percent of clean complaints, with their share."""
    return estimates.heavy_hitters(clean_rows(spark, data_dir), "razon_social", 0.01)


def approx_filing_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of days from filing to delivery."""
    return estimates.delay_quantiles(clean_rows(spark, data_dir), [0.5, 0.9, 0.99])



def claimed_amount_by_giro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean giro: complaints, complaints with a readable claimed amount, their total and average."""
    clean = clean_rows(spark, data_dir).withColumn("_amount", parse_amount("monto_reclamado"))
    totals = clean.groupBy("giro").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count("_amount").alias("with_amount"),
        F.sum("_amount").cast("decimal(28,2)").alias("total_claimed"),
    )
    # The average divides the exact decimal total, so it does not depend on
    # the order in which tasks add up their partial sums.
    average = F.when(F.col("with_amount") > 0, F.col("total_claimed").cast("double") / F.col("with_amount"))
    return totals.withColumn("avg_claimed", average)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How re-issued complaints moved: ids with two or more versions, counted per (first, last) status."""
    history = status_history(clean_rows(spark, data_dir))
    return (
        history.where(F.col("versions") > 1)
        .groupBy("first_status", "last_status")
        .agg(F.count(F.lit(1)).alias("cases"))
    )


# Reference SQL (DuckDB dialect) over the landed rows, used by the tests.

GIRO_SECTOR_CONFLICTS_SQL = f"""
SELECT giro, list_sort(list(DISTINCT sector) FILTER (WHERE sector IS NOT NULL)) AS sectors,
       CAST(count(*) AS BIGINT) AS row_count
FROM ({CLEAN_COMPLAINTS_SQL}) c WHERE giro IS NOT NULL
GROUP BY giro HAVING count(DISTINCT sector) >= 2
"""

OFFICE_STATE_CONFLICTS_SQL = f"""
SELECT area_responsable, list_sort(list(DISTINCT estado) FILTER (WHERE estado IS NOT NULL)) AS states,
       CAST(count(*) AS BIGINT) AS row_count
FROM ({CLEAN_COMPLAINTS_SQL}) c WHERE area_responsable IS NOT NULL
GROUP BY area_responsable HAVING count(DISTINCT estado) >= 2
"""

def _fold_sql(column: str) -> str:
    return (
        f"lower(trim(regexp_replace(replace(replace(nfc_normalize({column}), chr(8203), ''), chr(65279), ''), "
        f"'[' || {WHITESPACE_SQL} || ']+', ' ', 'g'), ' '))"
    )


PROVIDER_NAME_VARIANTS_SQL = f"""
WITH keyed AS (
  SELECT razon_social, {_fold_sql("razon_social")} AS fold_key
  FROM ({CLEAN_COMPLAINTS_SQL}) c WHERE razon_social IS NOT NULL
)
SELECT fold_key, CAST(count(DISTINCT razon_social) AS BIGINT) AS variants, CAST(count(*) AS BIGINT) AS row_count
FROM keyed GROUP BY fold_key HAVING count(DISTINCT razon_social) >= 2
"""

CLAIMED_AMOUNT_BY_GIRO_SQL = f"""
WITH a AS (
  SELECT giro,
         CASE WHEN regexp_full_match(monto_reclamado, '\\$?([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)(\\.[0-9]{{1,2}})?')
              THEN CAST(regexp_replace(monto_reclamado, '[$,]', '', 'g') AS DECIMAL(18,2)) END AS amount
  FROM ({CLEAN_COMPLAINTS_SQL}) c
)
SELECT giro, CAST(count(*) AS BIGINT) AS complaints, CAST(count(amount) AS BIGINT) AS with_amount,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_claimed,
       CASE WHEN count(amount) > 0 THEN CAST(sum(amount) AS DOUBLE) / count(amount) END AS avg_claimed
FROM a GROUP BY giro
"""

STATUS_TRANSITIONS_SQL = f"""
WITH lines AS (
  SELECT DISTINCT _id, estado_procesal, received_at, src_file, src_line FROM ({CLEAN_COMPLAINTS_SQL}) c
), h AS (
  SELECT _id, count(*) AS versions,
         arg_min(estado_procesal, (received_at, src_file, src_line)) AS first_status,
         arg_max(estado_procesal, (received_at, src_file, src_line)) AS last_status
  FROM lines GROUP BY _id
)
SELECT first_status, last_status, CAST(count(*) AS BIGINT) AS cases FROM h WHERE versions > 1
GROUP BY first_status, last_status
"""

PROVIDER_MERGE_CANDIDATES_SQL = f"""
WITH counts AS (SELECT proveedor_id, count(*) AS n FROM pub_fact_quejas GROUP BY proveedor_id),
m AS (
  SELECT d.proveedor_id, d.razon_social, d.nombre_comercial, CAST(coalesce(c.n, 0) AS BIGINT) AS complaints,
         {_fold_sql("d.razon_social")} AS f0
  FROM pub_dim_proveedor d LEFT JOIN counts c ON c.proveedor_id = d.proveedor_id
  WHERE d.razon_social IS NOT NULL
),
g AS (
  SELECT f0, count(*) AS group_size, arg_max(proveedor_id, (complaints, -proveedor_id)) AS merge_into
  FROM m GROUP BY f0 HAVING count(*) >= 2
)
SELECT m.proveedor_id, m.razon_social, m.nombre_comercial, m.complaints, g.merge_into,
       CAST(g.group_size AS BIGINT) AS group_size
FROM m JOIN g ON m.f0 = g.f0
"""

DIMENSION_FOLD_INFLATION_SQL = " UNION ALL ".join(
    f"""SELECT '{d.short_name}' AS dimension, CAST(count(*) AS BIGINT) AS members,
       CAST(count(DISTINCT ({", ".join(_fold_sql(c) for c in d.columns)},)) AS BIGINT) AS folded_members,
       CAST(count(*) - count(DISTINCT ({", ".join(_fold_sql(c) for c in d.columns)},)) AS BIGINT) AS variant_members
FROM pub_{d.name}"""
    for d in DIMENSIONS
)

QUALITY_GATE_SQL = f"""
WITH lines AS (SELECT * FROM complaint_rows QUALIFY row_number() OVER (PARTITION BY src_file, src_line) = 1),
failures AS (
  SELECT src_file, src_line, list_filter([
    CASE WHEN NOT coalesce(anio_creacion IS NULL OR anio_creacion IN ({TOKEN_LIST_SQL})
                           OR regexp_full_match(anio_creacion, '[0-9]+([.]0+)?'), false) THEN 'anio_creacion' END,
    CASE WHEN NOT coalesce(trim(estado_procesal, {WHITESPACE_SQL}) IN ({", ".join(f"'{s}'" for s in STATUSES)}), false)
         THEN 'estado_procesal' END,
    CASE WHEN expediente IS NULL OR expediente IN ({TOKEN_LIST_SQL}) THEN 'expediente' END,
    CASE WHEN NOT coalesce(regexp_full_match(fecha_ingreso, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                           AND try_strptime(fecha_ingreso, '%Y-%m-%d') IS NOT NULL, false) THEN 'fecha_ingreso' END
  ], lambda x: x IS NOT NULL) AS failed
  FROM lines
)
SELECT * FROM failures WHERE len(failed) > 0
"""
