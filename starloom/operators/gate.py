"""A gate between landing and publishing: lines that break a rule are set aside with the reasons.

A rule is a condition that may fail but never stops the job. One pass over the lines tests
all rules, stores good and bad lines apart and counts both.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starloom.functions.dates import parse_timestamp
from starloom.functions.text import null_if_token, strip_ws
from starloom.operators.history import dedupe_lines
from starloom.spec import STATUSES

ACCEPTED, QUARANTINED = "accepted", "quarantined"
GATE_COLUMN = "_gate"


def complaint_rules(date_format: str) -> dict[str, Column]:
    """For each tested column of a landed complaint, what must hold for its value."""
    year = null_if_token("anio_creacion")
    return {
        "expediente": null_if_token("expediente").isNotNull(),
        "fecha_ingreso": parse_timestamp(null_if_token("fecha_ingreso"), date_format).isNotNull(),
        "estado_procesal": strip_ws(null_if_token("estado_procesal")).isin(*STATUSES),
        "anio_creacion": year.isNull() | year.rlike(r"\A[0-9]+(\.0+)?\z"),
    }


def pass_through_gate(landed: DataFrame, rules: Mapping[str, Column], path: str) -> dict[str, int]:
    """Store every line of ``landed`` once, values as delivered, under ``path``; return the counts.

    Lines that pass all rules go to ``_gate=accepted``, others to ``_gate=quarantined``, with ``failed``, the sorted names of
    the rules they fail. The counts are ``tested`` and, for each rule, the lines that fail it.
    """
    broken = {name: ~F.coalesce(rule, F.lit(False)) for name, rule in sorted(rules.items())}
    failed = F.array_compact(F.array(*(F.when(bad, F.lit(name)) for name, bad in broken.items())))
    tested = dedupe_lines(landed).withColumn("failed", failed)
    counts = Observation("gate")
    observed = tested.observe(
        counts, F.count(F.lit(1)).alias("tested"), *(F.count_if(F.array_contains("failed", name)).alias(name) for name in broken)
    )
    side = F.when(F.size("failed") == 0, ACCEPTED).otherwise(QUARANTINED)
    observed.withColumn(GATE_COLUMN, side).write.partitionBy(GATE_COLUMN).parquet(path)
    return counts.get


def gate_side(stored: DataFrame, side: str) -> DataFrame:
    """The accepted or the quarantined lines of a table that the gate wrote."""
    return stored.where(F.col(GATE_COLUMN) == side).drop(GATE_COLUMN)
