"""Scalar functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.functions.dates import first_matching_pattern, parse_timestamp
from starloom.functions.money import parse_amount
from starloom.functions.numbers import to_nullable_int
from starloom.functions.text import NULL_TOKENS, WHITESPACE, is_blank, null_if_token, strip_ws
from starloom.operators.clean import infer_types


def test_null_tokens_are_whole_untrimmed_and_case_sensitive(spark):
    values = list(NULL_TOKENS) + [" NA ", "N.A.", "-", "Null ", "  ", "na", "NONE", None, "x"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(null_if_token("v")).collect()]
    assert got[: len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert got[len(NULL_TOKENS):] == [" NA ", "N.A.", "-", "Null ", "  ", "na", "NONE", None, "x"]


def test_strip_removes_exactly_the_unicode_whitespace_set(spark):
    assert len(WHITESPACE) == 29
    inner = "a  b"
    rows = [
        (WHITESPACE + inner + WHITESPACE, inner),
        ("\u200bZeta\ufeff", "\u200bZeta\ufeff"),
        ("  ", ""),
        ("Dos\nlíneas ", "Dos\nlíneas"),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "v string, want string")
    for got, want in df.select(strip_ws("v"), "want").collect():
        assert got == want
    blanks = [r[0] for r in df.select(is_blank("v")).collect()]
    assert blanks == [False, False, True, False, None]


def test_parse_timestamp_is_exact_and_calendar_checked(spark):
    rows = ["2024-02-29", "2023-02-29", "2024-02-30", "31/01/2024", "2024-01-31 00:00:00", "2024-1-31", " 2024-01-31", "palabra", None]
    df = spark.createDataFrame([(v,) for v in rows], "v string")
    got = [r[0] for r in df.select(parse_timestamp("v", "yyyy-MM-dd")).collect()]
    assert got == [dt.datetime(2024, 2, 29), None, None, None, None, None, None, None, None]
    assert df.select(parse_timestamp("v", "yyyy-MM-dd")).schema[0].dataType.typeName() == "timestamp_ntz"


def test_first_matching_pattern_prefers_month_first(spark):
    df = spark.createDataFrame([("2024-03-01",), ("03/04/2024",), ("25/04/2024",), ("2024-03-01 10:11:12",), ("x",)], "v string")
    got = [r[0] for r in df.select(first_matching_pattern(F.col("v"))).collect()]
    assert got == ["yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy", "yyyy-MM-dd HH:mm:ss", None]


def test_to_nullable_int_accepts_whole_numbers_only(spark):
    ok = spark.createDataFrame([("2022",), ("2022.0",), ("2022.00",), (None,)], "v string")
    assert [r[0] for r in ok.select(to_nullable_int("v")).collect()] == [2022, 2022, 2022, None]
    for bad in ("2022.5", "2O21", " 2022"):
        df = spark.createDataFrame([(bad,)], "v string")
        with pytest.raises(Exception, match="not a whole number"):
            df.select(to_nullable_int("v")).collect()


def test_parse_amount_reads_plain_and_formatted_amounts(spark):
    from decimal import Decimal

    from starloom.functions.money import parse_amount

    rows = ["1520.50", "$1,520.50", "1520", "$12,345,678.9", "1,52", "12.345", "-5", " 10", "abc", None]
    df = spark.createDataFrame([(v,) for v in rows], "v string")
    got = [r[0] for r in df.select(parse_amount("v")).collect()]
    assert got == [Decimal("1520.50"), Decimal("1520.50"), Decimal("1520.00"), Decimal("12345678.90"),
                   None, None, None, None, None, None]


@pytest.mark.parametrize("end", ["\n", "\r"])
def test_a_trailing_line_break_is_not_part_of_a_value(spark, end):
    df = spark.createDataFrame([("2022" + end, "2022-01-31" + end, "15.20" + end)], "y string, d string, m string")
    with pytest.raises(Exception, match="not a whole number"):
        df.select(to_nullable_int("y")).collect()
    assert df.select(parse_timestamp("d", "yyyy-MM-dd"), parse_amount("m")).first() == (None, None)
    kinds = infer_types(df, ["y", "m"]).collect()
    assert {r["inferred_type"] for r in kinds} == {"string"}
