"""Date parsing with one format per column.

A filing-date column is parsed with a single pattern; any value that does not
match the pattern exactly, or names no real calendar date, becomes null. The
pattern is either given or detected from the first usable value in source order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Candidate patterns in the order they are tried, each with the exact shape a
# value must have to be read with it. Month-first wins over day-first.
DATE_PATTERNS: tuple[tuple[str, str], ...] = (
    ("yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}\z"),
    ("yyyy-MM-dd HH:mm:ss", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"),
    ("MM/dd/yyyy", r"^\d{2}/\d{2}/\d{4}\z"),
    ("dd/MM/yyyy", r"^\d{2}/\d{2}/\d{4}\z"),
)
_SHAPES = dict(DATE_PATTERNS)


def parse_timestamp(c: str | Column, fmt: str) -> Column:
    """Text to a ``timestamp_ntz``; values not exactly in ``fmt`` become null.

    Only date-resolution patterns are allowed (the clock part of
    ``yyyy-MM-dd HH:mm:ss`` is read as well). The result does not depend on the
    session time zone.
    """
    col = F.col(c) if isinstance(c, str) else c
    shape = _SHAPES.get(fmt)
    if shape is None:
        raise ValueError(f"unsupported date pattern {fmt!r}; use one of {list(_SHAPES)}")
    if "HH" in fmt:
        # Build the local date-time from its parts, so no zone is involved.
        part = lambda i: F.regexp_extract(col, r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z", i).cast("int")
        value = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    else:
        value = F.try_to_date(col, fmt).cast("timestamp_ntz")
    return F.when(col.rlike(shape), value)


def matches_pattern(c: str | Column, fmt: str) -> Column:
    """True when ``c`` parses exactly with ``fmt``."""
    return parse_timestamp(c, fmt).isNotNull()


def first_matching_pattern(c: str | Column) -> Column:
    """The first candidate pattern that parses ``c`` exactly, or null."""
    expr = F.lit(None).cast("string")
    for fmt, _ in reversed(DATE_PATTERNS):
        expr = F.when(matches_pattern(c, fmt), F.lit(fmt)).otherwise(expr)
    return expr
