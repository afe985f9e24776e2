"""Cleaning of landed complaint rows.

The clean table is made in a fixed order: null markers become nulls, rows that
lack a required field are dropped, then the filing date and creation year are
typed and the descriptive text is stripped. Filtering first matters: a row with
an unparseable date or a status of only spaces is kept.

Every step is a projection or a filter, so cleaning is one narrow stage with no
shuffle. Detecting the date format is the only extra job: a single global
minimum over the kept rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import DATE_PATTERNS, first_matching_pattern, parse_timestamp
from starloom.functions.numbers import to_nullable_int
from starloom.functions.text import (
    is_blank,
    is_null_token,
    null_if_token,
    strip_ws,
)
from starloom.spec import (
    INCOMPLETE_IF_NULL,
    SOURCE_ORDER,
    TEXT_COLUMNS,
    TRIMMED_COLUMNS,
)


def apply_null_tokens(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Replace whole-value null markers with null in ``columns``; other columns pass through."""
    return df.withColumns({c: null_if_token(c) for c in columns})


def drop_incomplete(df: DataFrame, required: Sequence[str] = INCOMPLETE_IF_NULL) -> DataFrame:
    """Keep rows whose ``required`` columns are all non-null. Nothing is trimmed or parsed."""
    return df.na.drop(how="any", subset=list(required))


def strip_text(df: DataFrame, columns: Sequence[str] = TRIMMED_COLUMNS) -> DataFrame:
    """Strip Unicode whitespace from both ends of ``columns``; nothing else changes."""
    return df.withColumns({c: strip_ws(c) for c in columns})


def first_in_order(df: DataFrame, value: str, order: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """One row: ``value`` and the order columns of the first row in ``order``.

    A single aggregate: each task keeps its own minimum, so only one row per
    task is shuffled.
    """
    first = F.min(F.struct(*[F.col(c) for c in order], F.col(value).alias("_value")))
    return df.agg(first.alias("_first")).select(
        F.col("_first._value").alias(value), *[F.col(f"_first.{c}").alias(c) for c in order]
    )


def detect_date_format(
    kept: DataFrame, column: str = "fecha_ingreso", order: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """The date pattern for the whole column, from its first kept value in ``order``.

    Returns one row ``pattern, first_value, <order columns but the first>``. The
    pattern is the first of the candidates that parses the value exactly; the
    job fails if none does.
    """
    first = first_in_order(kept.where(F.col(column).isNotNull()), column, order)
    pattern = first_matching_pattern(F.col(column))
    candidates = ", ".join(p for p, _ in DATE_PATTERNS)
    checked = F.coalesce(
        pattern,
        F.raise_error(
            F.concat(F.lit(f"no date pattern among [{candidates}] parses "), F.col(column))
        ).cast("string"),
    )
    return first.where(F.col(column).isNotNull()).select(
        checked.alias("pattern"),
        F.col(column).alias("first_value"),
        *[F.col(c) for c in order[1:]],
    )


def date_format_of(kept: DataFrame, column: str = "fecha_ingreso", order: Sequence[str] = SOURCE_ORDER) -> str:
    """Run :func:`detect_date_format` and return the pattern (one small action)."""
    row = detect_date_format(kept, column, order).select("pattern").first()
    if row is None:
        # No kept value at all: nothing will be parsed, any pattern gives nulls.
        return DATE_PATTERNS[0][0]
    return row["pattern"]


def first_date_format(landed: DataFrame, kept: DataFrame, column: str = "fecha_ingreso", order: Sequence[str] = SOURCE_ORDER) -> str:
    """:func:`date_format_of` for the usable rows ``kept`` of ``landed``, without reading all of them.

    The smallest first order column is read from that column alone. If usable rows have it, the first value is among
    them, and the scan skips all files and row groups without it; else all usable rows are searched.
    """
    lead = F.col(order[0])
    first, unordered = landed.agg(F.min(lead), F.count_if(lead.isNull())).first()
    if first is not None and not unordered:
        row = detect_date_format(kept.where(lead == F.lit(first)), column, order).select("pattern").first()
        if row is not None:
            return row["pattern"]
    return date_format_of(kept, column, order)


def typed_columns(date_format: str) -> dict[str, Column]:
    """The typing and trimming projections of the clean table."""
    cols = {
        "fecha_ingreso": parse_timestamp("fecha_ingreso", date_format),
        "anio_creacion": to_nullable_int("anio_creacion", "anio_creacion"),
    }
    cols.update({c: strip_ws(c) for c in TRIMMED_COLUMNS})
    return cols


def clean_complaints(
    landed: DataFrame, date_format: str | None = None, order: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Landed rows to the clean table.

    ``date_format`` fixes the filing-date pattern; when omitted it is detected
    from the first kept value in ``order`` (one small job). Columns keep the
    landed order; extra columns pass through unchanged.
    """
    text = [c for c in TEXT_COLUMNS if c in landed.columns]
    kept = drop_incomplete(apply_null_tokens(landed, text))
    fmt = date_format or first_date_format(landed, kept, order=order)
    return kept.withColumns(typed_columns(fmt))


def cleaning_audit(landed: DataFrame, date_format: str | None = None) -> DataFrame:
    """One row: rows read, dropped and kept, and kept rows with gaps, in a single pass."""
    tokens = apply_null_tokens(landed, INCOMPLETE_IF_NULL + ("anio_creacion",))
    kept = F.col(INCOMPLETE_IF_NULL[0]).isNotNull()
    for c in INCOMPLETE_IF_NULL[1:]:
        kept = kept & F.col(c).isNotNull()
    fmt = date_format or date_format_of(drop_incomplete(tokens))
    date = parse_timestamp("fecha_ingreso", fmt)
    status = strip_ws("estado_procesal")
    counts = tokens.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(kept).alias("rows_kept"),
        F.count_if(kept & date.isNull()).alias("kept_null_date"),
        F.count_if(kept & F.col("anio_creacion").isNull()).alias("kept_null_year"),
        F.count_if(kept & (status == "")).alias("kept_empty_status"),
    )
    return counts.select(
        "rows_read",
        (F.col("rows_read") - F.col("rows_kept")).alias("rows_dropped"),
        "rows_kept",
        "kept_null_date",
        "kept_null_year",
        "kept_empty_status",
    )


def column_null_profile(landed: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Per text column: total, stored nulls, null markers, blank and padded values.

    One aggregate pass computes all counts; the single result row is then
    turned into one row per column.
    """
    aggs = []
    for c in columns:
        col = F.col(c)
        token = is_null_token(col)
        plain = col.isNotNull() & ~token
        blank = plain & is_blank(col)
        padded = plain & ~is_blank(col) & (strip_ws(col) != col)
        aggs += [
            F.count(F.lit(1)).alias(f"{c}__total"),
            F.count_if(col.isNull()).alias(f"{c}__nulls"),
            F.count_if(token).alias(f"{c}__tokens"),
            F.count_if(blank).alias(f"{c}__blank"),
            F.count_if(padded).alias(f"{c}__padded"),
        ]
    wide = landed.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    *[F.col(f"{c}__{m}").alias(m) for m in ("total", "nulls", "tokens", "blank", "padded")],
                )
                for c in columns
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


# Value shapes used by type inference.
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_BOOLEANS = ("True", "False", "TRUE", "FALSE", "true", "false")


def infer_types(landed: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Per text column, the narrowest type all its non-null values fit, after null markers.

    bigint (sign and digits within 64 bits), else double (decimal number), else
    boolean (true/false spellings), else string; a column with no value at all
    is double. One aggregate counts, per column, the values that break each type.
    """
    df = apply_null_tokens(landed, columns)
    aggs = []
    for c in columns:
        col = F.col(c)
        present = col.isNotNull()
        not_int = present & ~(col.rlike(_INTEGER) & F.expr(f"try_cast(`{c}` AS BIGINT)").isNotNull())
        aggs += [
            F.count_if(present).alias(f"{c}__present"),
            F.count_if(not_int).alias(f"{c}__not_int"),
            F.count_if(present & ~col.rlike(_DECIMAL)).alias(f"{c}__not_dec"),
            F.count_if(present & ~col.isin(*_BOOLEANS)).alias(f"{c}__not_bool"),
        ]
    wide = df.agg(*aggs)
    structs = []
    for c in columns:
        kind = (
            F.when(F.col(f"{c}__present") == 0, "double")
            .when(F.col(f"{c}__not_int") == 0, "bigint")
            .when(F.col(f"{c}__not_dec") == 0, "double")
            .when(F.col(f"{c}__not_bool") == 0, "boolean")
            .otherwise("string")
        )
        structs.append(F.struct(F.lit(c).alias("column_name"), kind.alias("inferred_type")))
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")

