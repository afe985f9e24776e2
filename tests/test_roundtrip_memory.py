"""The round-trip check counts rows after they are dealt out, so no task holds its whole share of the input."""

from __future__ import annotations

from starloom.plans.modelling import star_roundtrip_check
from starloom.spec import TRIMMED_COLUMNS


def test_rows_are_dealt_out_before_they_are_counted(spark, scratch):
    # Made up for the test: twenty complaints, the first of them delivered twice.
    text = [f"concat('{c} ', id % 3) AS {c}" for c in TRIMMED_COLUMNS]
    landed = spark.range(20).union(spark.range(1)).selectExpr(
        "id AS _id", "'e' AS expediente", "'2024-01-05' AS fecha_ingreso", "'2024' AS anio_creacion", *text,
        "'1' AS monto_reclamado", "'f' AS src_file", "id AS src_line", "timestamp'2024-06-01' AS received_at",
    )
    landed.write.parquet(f"{scratch}/complaint_rows.parquet")
    found = star_roundtrip_check(spark, scratch)
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    counts = [k for k, line in enumerate(plan) if "HashAggregate" in line and "partial_sum(_c" in line]
    assert counts and all("Exchange hashpartitioning" in plan[k + 1] for k in counts)
    assert [tuple(r) for r in found.collect()] == [(21, 21, 0, 0, 0)]
