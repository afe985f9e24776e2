"""Streams over a landed table that is stored as a folder of several files, as Spark writes it."""

from __future__ import annotations

import pytest

from starloom.plans import streams
from starloom.spec import DIMENSIONS, FACT_COLUMNS, FACT_TABLE

ROWS = 5
QUERIES = {
    "stream_clean_landing": ROWS,
    "stream_dedupe_lines": ROWS,
    "stream_into_warehouse": ROWS,
    "stream_late_arrivals": ROWS,
    "stream_latest_status": ROWS,
    "stream_unresolved_counts": ROWS,
}


@pytest.mark.parametrize("query", QUERIES)
def test_all_files_are_read(spark, scratch, query):
    # Made up for the test: unreconciled complaints of five lines of business, filed long before they arrived.
    text = ["'No Conciliada' AS estado_procesal", "concat('giro ', id) AS giro", "'1' AS monto_reclamado"]
    text += [f"'x' AS {c}" for d in DIMENSIONS for c in d.columns if c != "giro"]
    landed = spark.range(ROWS).selectExpr(
        "id AS _id", "'e' AS expediente", "'2024-01-05' AS fecha_ingreso", "'2024' AS anio_creacion", *text,
        "'f' AS src_file", "id AS src_line", "add_months(timestamp'2024-06-01', int(id)) + interval 0 second AS received_at",
    )
    landed.repartition(3).write.parquet(f"{scratch}/complaint_rows.parquet")
    for d in DIMENSIONS:
        members = spark.range(1).selectExpr(f"id AS {d.key}", *[f"'x' AS {c}" for c in d.columns])
        members.write.parquet(f"{scratch}/pub_{d.name}.parquet")
    kinds = {"expediente": "string", "fecha_ingreso": "timestamp_ntz", "estado_procesal": "string"}
    facts = spark.createDataFrame([], ", ".join(f"{c} {kinds.get(c, 'bigint')}" for c in FACT_COLUMNS))
    facts.write.parquet(f"{scratch}/pub_{FACT_TABLE}.parquet")
    assert getattr(streams, query)(spark, scratch).count() == QUERIES[query]
