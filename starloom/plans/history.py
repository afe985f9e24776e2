"""Jobs over versions and arrival times of the landed complaint rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import history as ops
from starloom.operators import timeline
from starloom.operators.case_changes import CaseStore
from starloom.operators.clean import clean_complaints
from starloom.plans.cleaning import CLEAN_COMPLAINTS_SQL, clean_rows, landed_rows
from starloom.session import fresh_dir
from starloom.spec import TEXT_COLUMNS

# Deliveries received before this instant (UTC) form the first load of the
# incremental jobs; the rest arrive as the later delivery.
FIRST_LOAD_BEFORE = "2023-01-01T00:00:00Z"


def first_load() -> F.Column:
    """True for rows received before the first-load cutoff instant."""
    return F.col("received_at") < F.lit(FIRST_LOAD_BEFORE).cast("timestamp")


def dedupe_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed rows with one copy of every re-delivered line."""
    return ops.dedupe_lines(landed_rows(spark, data_dir))


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines delivered more than once, with the number of copies."""
    return ops.repeated_lines(landed_rows(spark, data_dir))


def latest_case_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent clean version of every complaint id."""
    return ops.latest_per_key(clean_rows(spark, data_dir))


def case_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per complaint id: versions received and how the status moved from first to last."""
    return ops.status_history(clean_rows(spark, data_dir))


def merge_case_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a later delivery into the latest-version table built from the first load; return the table.

    Each delivery is cleaned on its own and its versions are added to a Parquet
    table; stored files stay as they are, and reading picks the latest version per id.
    """
    landed = landed_rows(spark, data_dir)
    table = fresh_dir(spark, "latest")
    ops.merge_latest(clean_complaints(landed.where(first_load())), table)
    ops.merge_latest(clean_complaints(landed.where(~first_load())), table)
    return ops.read_merged(spark, table)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery month, clean rows arriving more than 30 days after filing and the longest delay."""
    return timeline.late_arrivals(clean_rows(spark, data_dir))


def complaints_per_office_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints and unreconciled complaints per handling office and filing month."""
    return timeline.per_office_month(clean_rows(spark, data_dir))


def year_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows whose creation year differs from the filing year, counted per pair of years."""
    return timeline.year_date_mismatch(clean_rows(spark, data_dir))


def new_providers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider name pairs seen for the first time per delivery month, with the running total."""
    return timeline.new_members_by_month(clean_rows(spark, data_dir), ["razon_social", "nombre_comercial"])


def monthly_status_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints in each status at the end of every month of deliveries, as known by then."""
    return timeline.monthly_snapshots(clean_rows(spark, data_dir))


def time_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long complaints stay open in each line of business, those still open taken into account."""
    return timeline.time_to_close(clean_rows(spark, data_dir))


def monthly_case_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and changed complaints per month, with the differing columns, from a case table brought up to date in two loads."""
    clean, store = clean_rows(spark, data_dir), CaseStore(spark, fresh_dir(spark, "cases"))
    store.record(clean.where(first_load()))
    store.record(clean.where(~first_load()))
    return store.changes()


# Reference SQL (DuckDB dialect) over the landed rows, used by the tests.

DEDUPE_LANDING_SQL = """
SELECT * FROM complaint_rows QUALIFY row_number() OVER (PARTITION BY src_file, src_line) = 1
"""

DUPLICATE_ROWS_REPORT_SQL = """
SELECT src_file, src_line, CAST(count(*) AS BIGINT) AS copies FROM complaint_rows
GROUP BY src_file, src_line HAVING count(*) > 1
"""

LATEST_CASE_STATUS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY _id ORDER BY received_at DESC, src_file DESC, src_line DESC) AS rn
  FROM ({CLEAN_COMPLAINTS_SQL}) c
) t WHERE rn = 1
"""

CASE_STATUS_HISTORY_SQL = f"""
WITH lines AS (
  SELECT DISTINCT _id, estado_procesal, received_at, src_file, src_line FROM ({CLEAN_COMPLAINTS_SQL}) c
)
SELECT _id, CAST(count(*) AS BIGINT) AS versions,
       arg_min(estado_procesal, (received_at, src_file, src_line)) AS first_status,
       arg_max(estado_procesal, (received_at, src_file, src_line)) AS last_status,
       min(received_at) AS first_received, max(received_at) AS last_received,
       arg_min(estado_procesal, (received_at, src_file, src_line))
         IS DISTINCT FROM arg_max(estado_procesal, (received_at, src_file, src_line)) AS changed
FROM lines GROUP BY _id
"""

MERGE_CASE_UPDATES_SQL = LATEST_CASE_STATUS_SQL

LATE_ARRIVALS_SQL = f"""
SELECT CAST(date_trunc('month', timezone('UTC', received_at)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(fecha_ingreso) AS BIGINT) AS dated,
       CAST(count(*) FILTER (WHERE fecha_ingreso IS NOT NULL
             AND epoch_us(received_at) > epoch_us(fecha_ingreso) + 30 * 86400000000) AS BIGINT) AS late,
       CAST(max(date_diff('day', CAST(fecha_ingreso AS DATE), CAST(timezone('UTC', received_at) AS DATE))) AS INTEGER)
         AS max_delay_days
FROM ({CLEAN_COMPLAINTS_SQL}) c GROUP BY 1
"""

COMPLAINTS_PER_OFFICE_MONTH_SQL = f"""
SELECT area_responsable, CAST(date_trunc('month', fecha_ingreso) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS complaints,
       CAST(count(*) FILTER (WHERE estado_procesal = 'No Conciliada') AS BIGINT) AS unresolved
FROM ({CLEAN_COMPLAINTS_SQL}) c GROUP BY 1, 2
"""

YEAR_DATE_MISMATCH_SQL = f"""
SELECT anio_creacion, CAST(year(fecha_ingreso) AS INTEGER) AS filing_year, CAST(count(*) AS BIGINT) AS row_count
FROM ({CLEAN_COMPLAINTS_SQL}) c
WHERE anio_creacion IS NOT NULL AND fecha_ingreso IS NOT NULL AND anio_creacion <> year(fecha_ingreso)
GROUP BY 1, 2
"""

NEW_PROVIDERS_BY_MONTH_SQL = f"""
WITH firsts AS (
  SELECT razon_social, nombre_comercial, min((received_at, src_file, src_line)) AS f
  FROM ({CLEAN_COMPLAINTS_SQL}) c GROUP BY razon_social, nombre_comercial
), monthly AS (
  SELECT CAST(date_trunc('month', timezone('UTC', f[1])) AS DATE) AS month, CAST(count(*) AS BIGINT) AS new_providers
  FROM firsts GROUP BY 1
)
SELECT month, new_providers,
       CAST(sum(new_providers) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cumulative_providers
FROM monthly
"""

MONTHLY_STATUS_SNAPSHOT_SQL = f"""
WITH versions AS (
  SELECT DISTINCT _id, estado_procesal, received_at, src_file, src_line,
         CAST(date_trunc('month', timezone('UTC', received_at)) AS DATE) AS month
  FROM ({CLEAN_COMPLAINTS_SQL}) c
), months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM versions
), latest AS (
  SELECT m.month, v._id, arg_max(v.estado_procesal, (v.received_at, v.src_file, v.src_line)) AS estado_procesal
  FROM months m JOIN versions v ON v.month <= m.month GROUP BY m.month, v._id
)
SELECT month, estado_procesal, CAST(count(*) AS BIGINT) AS complaints FROM latest GROUP BY month, estado_procesal
"""

TIME_TO_CLOSE_SQL = f"""
WITH clean AS (SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS day FROM ({CLEAN_COMPLAINTS_SQL}) c
), cases AS (
  SELECT _id, CAST(min(fecha_ingreso) AS DATE) AS filed, max_by(struct_pack(giro := giro), (received_at, src_file, src_line)).giro AS giro,
         min(day) FILTER (WHERE lower(estado_procesal) NOT IN ('', 'en proceso')) AS closed_on
  FROM clean GROUP BY _id
), durations AS (
  SELECT giro, closed_on IS NOT NULL AS closed,
         greatest(0, coalesce(closed_on, (SELECT max(day) FROM clean)) - filed) AS days
  FROM cases WHERE filed IS NOT NULL
), steps AS (
  SELECT giro, CAST(days AS INTEGER) AS days, count(*) AS closed,
         (SELECT count(*) FROM durations o WHERE o.giro IS NOT DISTINCT FROM d.giro AND o.days >= d.days) AS at_risk
  FROM durations d WHERE closed GROUP BY giro, days
)
SELECT giro, days, at_risk, closed, product(1 - closed / at_risk) OVER (PARTITION BY giro ORDER BY days) AS open_share FROM steps
"""

_DIFFERING = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM before.{c} THEN '{c}' END" for c in TEXT_COLUMNS)

MONTHLY_CASE_CHANGES_SQL = f"""
WITH states AS (
  SELECT *, CAST(date_trunc('month', timezone('UTC', received_at)) AS DATE) AS month FROM ({CLEAN_COMPLAINTS_SQL}) c
  QUALIFY row_number() OVER (PARTITION BY _id, month ORDER BY received_at DESC, src_file DESC, src_line DESC) = 1
), pairs AS (
  SELECT *, lag(s) OVER (PARTITION BY _id ORDER BY month) AS before, row_number() OVER (PARTITION BY _id ORDER BY month) = 1 AS is_new
  FROM states s
), compared AS (
  SELECT *, CASE WHEN is_new THEN [] ELSE list_sort(list_distinct([{_DIFFERING}])) END AS changed_columns FROM pairs
)
SELECT month, _id, CASE WHEN is_new THEN 'new' ELSE 'changed' END AS change, changed_columns, {", ".join(TEXT_COLUMNS)}
FROM compared WHERE is_new OR len(changed_columns) > 0
"""
