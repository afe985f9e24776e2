"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pytest

from starloom.plans import cleaning, deliveries, history, modelling, quality, reports, republish, streams

CASES = [
    ("null_tokens", cleaning.null_tokens, cleaning.NULL_TOKENS_SQL),
    ("drop_incomplete", cleaning.drop_incomplete, cleaning.DROP_INCOMPLETE_SQL),
    ("strip_text", cleaning.strip_text, cleaning.STRIP_TEXT_SQL),
    ("parse_timestamp", cleaning.parse_timestamp, cleaning.PARSE_TIMESTAMP_SQL),
    ("detect_date_format", cleaning.detect_date_format, cleaning.DETECT_DATE_FORMAT_SQL),
    ("to_nullable_int", cleaning.to_nullable_int, cleaning.TO_NULLABLE_INT_SQL),
    ("clean_complaints", cleaning.clean_complaints, cleaning.CLEAN_COMPLAINTS_SQL),
    ("cleaning_audit", cleaning.cleaning_audit, cleaning.CLEANING_AUDIT_SQL),
    ("column_null_profile", cleaning.column_null_profile, cleaning.COLUMN_NULL_PROFILE_SQL),
    ("preview_clean", cleaning.preview_clean, cleaning.PREVIEW_CLEAN_SQL),
    ("infer_types", cleaning.infer_types, cleaning.INFER_TYPES_SQL),
    ("source_manifest", deliveries.source_manifest, deliveries.SOURCE_MANIFEST_SQL),
    ("build_star_schema", modelling.build_star_schema, modelling.BUILD_STAR_SCHEMA_SQL),
    ("dim_proveedor_build", modelling.dim_proveedor_build, modelling.DIM_PROVEEDOR_BUILD_SQL),
    ("dim_ubicacion_build", modelling.dim_ubicacion_build, modelling.DIM_UBICACION_BUILD_SQL),
    ("dim_categoria_build", modelling.dim_categoria_build, modelling.DIM_CATEGORIA_BUILD_SQL),
    ("dim_motivo_build", modelling.dim_motivo_build, modelling.DIM_MOTIVO_BUILD_SQL),
    ("star_audit", modelling.star_audit, modelling.STAR_AUDIT_SQL),
    ("star_roundtrip_check", modelling.star_roundtrip_check, modelling.STAR_ROUNDTRIP_CHECK_SQL),
    ("top_unresolved_from_raw", modelling.top_unresolved_from_raw, modelling.TOP_UNRESOLVED_FROM_RAW_SQL),
    ("incremental_star_refresh", modelling.incremental_star_refresh, modelling.INCREMENTAL_STAR_REFRESH_SQL),
    ("dedupe_landing", history.dedupe_landing, history.DEDUPE_LANDING_SQL),
    ("duplicate_rows_report", history.duplicate_rows_report, history.DUPLICATE_ROWS_REPORT_SQL),
    ("latest_case_status", history.latest_case_status, history.LATEST_CASE_STATUS_SQL),
    ("case_status_history", history.case_status_history, history.CASE_STATUS_HISTORY_SQL),
    ("merge_case_updates", history.merge_case_updates, history.MERGE_CASE_UPDATES_SQL),
    ("late_arrivals", history.late_arrivals, history.LATE_ARRIVALS_SQL),
    ("complaints_per_office_month", history.complaints_per_office_month, history.COMPLAINTS_PER_OFFICE_MONTH_SQL),
    ("year_date_mismatch", history.year_date_mismatch, history.YEAR_DATE_MISMATCH_SQL),
    ("new_providers_by_month", history.new_providers_by_month, history.NEW_PROVIDERS_BY_MONTH_SQL),
    ("giro_sector_conflicts", quality.giro_sector_conflicts, quality.GIRO_SECTOR_CONFLICTS_SQL),
    ("office_state_conflicts", quality.office_state_conflicts, quality.OFFICE_STATE_CONFLICTS_SQL),
    ("provider_name_variants", quality.provider_name_variants, quality.PROVIDER_NAME_VARIANTS_SQL),
    ("claimed_amount_by_giro", quality.claimed_amount_by_giro, quality.CLAIMED_AMOUNT_BY_GIRO_SQL),
    ("status_transitions", quality.status_transitions, quality.STATUS_TRANSITIONS_SQL),
    ("provider_merge_candidates", quality.provider_merge_candidates, quality.PROVIDER_MERGE_CANDIDATES_SQL),
    ("dimension_fold_inflation", quality.dimension_fold_inflation, quality.DIMENSION_FOLD_INFLATION_SQL),
    ("stream_clean_landing", streams.stream_clean_landing, streams.STREAM_CLEAN_LANDING_SQL),
    ("stream_dedupe_lines", streams.stream_dedupe_lines, streams.STREAM_DEDUPE_LINES_SQL),
    ("stream_latest_status", streams.stream_latest_status, streams.STREAM_LATEST_STATUS_SQL),
    ("stream_unresolved_counts", streams.stream_unresolved_counts, streams.STREAM_UNRESOLVED_COUNTS_SQL),
    ("stream_late_arrivals", streams.stream_late_arrivals, streams.STREAM_LATE_ARRIVALS_SQL),
    ("top_unresolved_giros", reports.top_unresolved_giros, reports.TOP_UNRESOLVED_GIROS_SQL),
    ("fact_with_categories", reports.fact_with_categories, reports.FACT_WITH_CATEGORIES_SQL),
    ("unresolved_cases", reports.unresolved_cases, reports.UNRESOLVED_CASES_SQL),
    ("complaints_per_giro", reports.complaints_per_giro, reports.COMPLAINTS_PER_GIRO_SQL),
    ("status_by_state", reports.status_by_state, reports.STATUS_BY_STATE_SQL),
    ("monthly_filings", reports.monthly_filings, reports.MONTHLY_FILINGS_SQL),
    ("yearly_sector_counts", reports.yearly_sector_counts, reports.YEARLY_SECTOR_COUNTS_SQL),
    ("conciliation_rate_by_giro", reports.conciliation_rate_by_giro, reports.CONCILIATION_RATE_BY_GIRO_SQL),
    ("top_motives_per_sector", reports.top_motives_per_sector, reports.TOP_MOTIVES_PER_SECTOR_SQL),
    ("top_providers_per_state", reports.top_providers_per_state, reports.TOP_PROVIDERS_PER_STATE_SQL),
    ("top_unresolved_providers", reports.top_unresolved_providers, reports.TOP_UNRESOLVED_PROVIDERS_SQL),
    ("repeated_case_numbers", reports.repeated_case_numbers, reports.REPEATED_CASE_NUMBERS_SQL),
    ("provider_year_counts", reports.provider_year_counts, reports.PROVIDER_YEAR_COUNTS_SQL),
    ("provider_complaint_ranking", reports.provider_complaint_ranking, reports.PROVIDER_COMPLAINT_RANKING_SQL),
    ("provider_summary", reports.provider_summary, reports.PROVIDER_SUMMARY_SQL),
    ("star_integrity_check", reports.star_integrity_check, reports.STAR_INTEGRITY_CHECK_SQL),
    ("register_warehouse", reports.register_warehouse, reports.REGISTER_WAREHOUSE_SQL),
    ("complaint_cube", reports.complaint_cube, reports.COMPLAINT_CUBE_SQL),
    ("giro_trend", reports.giro_trend, reports.GIRO_TREND_SQL),
    ("monthly_status_snapshot", history.monthly_status_snapshot, history.MONTHLY_STATUS_SNAPSHOT_SQL),
    ("monthly_case_changes", history.monthly_case_changes, history.MONTHLY_CASE_CHANGES_SQL),
    ("time_to_close", history.time_to_close, history.TIME_TO_CLOSE_SQL),
    ("provider_peer_comparison", reports.provider_peer_comparison, reports.PROVIDER_PEER_COMPARISON_SQL),
    ("quality_gate", quality.quality_gate, quality.QUALITY_GATE_SQL),
    ("republish_warehouse", republish.republish_warehouse, republish.REPUBLISH_WAREHOUSE_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path, _duck(path)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    data_dir, con = folder
    df = job(spark, data_dir)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    want = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    assert df.columns == cols
    assert _sorted(got) == _sorted(want)
