"""Jobs over the landed complaint rows: null markers, filtering, typing, profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import parse_timestamp as parse_date_column
from starloom.functions.numbers import to_nullable_int as to_int_column
from starloom.operators import clean as ops
from starloom.functions.text import NULL_TOKENS, WHITESPACE_CODEPOINTS
from starloom.session import fresh_dir, read_table, spread
from starloom.spec import TEXT_COLUMNS, TRIMMED_COLUMNS
from starloom.sources.warehouse import write_table

LANDED_TABLE = "complaint_rows"

# The filing-date pattern used where a job fixes it in advance.
FILING_DATE_FORMAT = "yyyy-MM-dd"


def landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed complaint rows, spread over the cores if the table is stored coarsely."""
    return spread(read_table(spark, data_dir, LANDED_TABLE))


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table computed on the fly (not written)."""
    return ops.clean_complaints(landed_rows(spark, data_dir))


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with whole-value null markers turned into nulls."""
    return ops.apply_null_tokens(landed_rows(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows that have a case number, a filing date and a status (after null markers)."""
    return ops.drop_incomplete(ops.apply_null_tokens(landed_rows(spark, data_dir)))


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with the eight descriptive columns stripped of Unicode whitespace."""
    return ops.strip_text(landed_rows(spark, data_dir))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row's filing date parsed with the fixed pattern; failures are null."""
    rows = landed_rows(spark, data_dir)
    return rows.select("src_file", "src_line", parse_date_column("fecha_ingreso", FILING_DATE_FORMAT).alias("fecha_ingreso"))


def detect_date_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filing-date pattern chosen from the first kept value in source order."""
    kept = ops.drop_incomplete(ops.apply_null_tokens(landed_rows(spark, data_dir)))
    return ops.detect_date_format(kept)


def to_nullable_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """The creation year of every kept row as a nullable integer; fails on lossy values."""
    kept = ops.drop_incomplete(ops.apply_null_tokens(landed_rows(spark, data_dir)))
    return kept.select("src_file", "src_line", to_int_column("anio_creacion", "anio_creacion").alias("anio_creacion"))


def clean_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed rows, write the clean table, and return it as stored."""
    path = fresh_dir(spark, "clean")
    write_table(clean_rows(spark, data_dir), path)
    return spark.read.parquet(path)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, dropped and kept by cleaning, and kept rows with a null date or year or an empty status."""
    return ops.cleaning_audit(landed_rows(spark, data_dir))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored nulls, null markers, blank and padded values per landed text column."""
    return ops.column_null_profile(landed_rows(spark, data_dir))


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type a whole-file reader would pick for each landed text column."""
    return ops.infer_types(landed_rows(spark, data_dir))


def preview_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five clean rows in source order (a top-5, not a sample)."""
    clean = clean_rows(spark, data_dir)
    return clean.orderBy(*[F.col(c) for c in ("received_at", "src_file", "src_line")]).limit(5)


# Reference SQL (DuckDB dialect) over the landed rows, used by the tests. The
# filing-date pattern is the one every delivery starts with, yyyy-MM-dd.

def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


TOKEN_LIST_SQL = ", ".join(_sql_text(t) for t in NULL_TOKENS)
WHITESPACE_SQL = " || ".join(f"chr({c})" for c in WHITESPACE_CODEPOINTS)


def _token_sql(c: str) -> str:
    return f"CASE WHEN {c} IN ({TOKEN_LIST_SQL}) THEN NULL ELSE {c} END AS {c}"


NULL_TOKENS_SQL = (
    "SELECT _id, "
    + ", ".join(_token_sql(c) for c in TEXT_COLUMNS)
    + ", src_file, src_line, received_at FROM complaint_rows"
)

DROP_INCOMPLETE_SQL = (
    f"SELECT * FROM ({NULL_TOKENS_SQL}) t "
    "WHERE expediente IS NOT NULL AND fecha_ingreso IS NOT NULL AND estado_procesal IS NOT NULL"
)

_DATE_SQL = (
    "CASE WHEN regexp_full_match(fecha_ingreso, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(fecha_ingreso, '%Y-%m-%d') AS TIMESTAMP) END"
)
_YEAR_SQL = "CAST(regexp_extract(anio_creacion, '^([0-9]+)', 1) AS BIGINT)"


def _trim_sql(c: str) -> str:
    return f"trim({c}, {WHITESPACE_SQL}) AS {c}"


CLEAN_COMPLAINTS_SQL = (
    f"SELECT _id, expediente, {_DATE_SQL} AS fecha_ingreso, {_YEAR_SQL} AS anio_creacion, "
    + ", ".join(_trim_sql(c) for c in TRIMMED_COLUMNS)
    + f", monto_reclamado, src_file, src_line, received_at FROM ({DROP_INCOMPLETE_SQL}) k"
)

STRIP_TEXT_SQL = (
    "SELECT _id, expediente, fecha_ingreso, anio_creacion, "
    + ", ".join(_trim_sql(c) for c in TRIMMED_COLUMNS)
    + ", monto_reclamado, src_file, src_line, received_at FROM complaint_rows"
)

PARSE_TIMESTAMP_SQL = f"SELECT src_file, src_line, {_DATE_SQL} AS fecha_ingreso FROM complaint_rows"

TO_NULLABLE_INT_SQL = f"SELECT src_file, src_line, {_YEAR_SQL} AS anio_creacion FROM ({DROP_INCOMPLETE_SQL}) k"

CLEANING_AUDIT_SQL = f"""
SELECT CAST(r.n AS BIGINT) AS rows_read, CAST(r.n - c.n AS BIGINT) AS rows_dropped, CAST(c.n AS BIGINT) AS rows_kept,
       CAST(c.null_date AS BIGINT) AS kept_null_date, CAST(c.null_year AS BIGINT) AS kept_null_year,
       CAST(c.empty_status AS BIGINT) AS kept_empty_status
FROM (SELECT count(*) AS n FROM complaint_rows) r,
     (SELECT count(*) AS n,
             count(*) FILTER (WHERE fecha_ingreso IS NULL) AS null_date,
             count(*) FILTER (WHERE anio_creacion IS NULL) AS null_year,
             count(*) FILTER (WHERE estado_procesal = '') AS empty_status
      FROM ({CLEAN_COMPLAINTS_SQL}) x) c
"""


def _profile_sql(c: str) -> str:
    token = f"{c} IN ({TOKEN_LIST_SQL})"
    plain = f"{c} IS NOT NULL AND NOT ({token})"
    blank = f"trim({c}, {WHITESPACE_SQL}) = ''"
    return (
        f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS total, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
        f"CAST(count(*) FILTER (WHERE {token}) AS BIGINT) AS tokens, "
        f"CAST(count(*) FILTER (WHERE {plain} AND {blank}) AS BIGINT) AS blank, "
        f"CAST(count(*) FILTER (WHERE {plain} AND NOT ({blank}) AND trim({c}, {WHITESPACE_SQL}) <> {c}) AS BIGINT) AS padded "
        "FROM complaint_rows"
    )


COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(_profile_sql(c) for c in TEXT_COLUMNS)

PREVIEW_CLEAN_SQL = f"SELECT * FROM ({CLEAN_COMPLAINTS_SQL}) c ORDER BY received_at, src_file, src_line LIMIT 5"

DETECT_DATE_FORMAT_SQL = f"""
SELECT 'yyyy-MM-dd' AS pattern, fecha_ingreso AS first_value, src_file, src_line
FROM ({DROP_INCOMPLETE_SQL}) k ORDER BY received_at, src_file, src_line LIMIT 1
"""


def _infer_sql(c: str) -> str:
    v = f"(CASE WHEN {c} IN ({TOKEN_LIST_SQL}) THEN NULL ELSE {c} END)"
    not_int = f"NOT (regexp_full_match({v}, '[+-]?[0-9]+') AND try_cast({v} AS BIGINT) IS NOT NULL)"
    not_dec = f"NOT regexp_full_match({v}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
    not_bool = f"{v} NOT IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')"
    return (
        f"SELECT '{c}' AS column_name, CASE WHEN count({v}) = 0 THEN 'double' "
        f"WHEN count(*) FILTER (WHERE {v} IS NOT NULL AND {not_int}) = 0 THEN 'bigint' "
        f"WHEN count(*) FILTER (WHERE {v} IS NOT NULL AND {not_dec}) = 0 THEN 'double' "
        f"WHEN count(*) FILTER (WHERE {v} IS NOT NULL AND {not_bool}) = 0 THEN 'boolean' "
        "ELSE 'string' END AS inferred_type FROM complaint_rows"
    )


INFER_TYPES_SQL = " UNION ALL ".join(_infer_sql(c) for c in TEXT_COLUMNS)
