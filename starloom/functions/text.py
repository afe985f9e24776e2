"""Column expressions for null markers and whitespace.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values the source writer uses for "missing". A field equal to one of these,
# as a whole, untrimmed and case-sensitive, is read as null.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Unicode whitespace stripped from the ends of descriptive text: U+0009-000D,
# U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F,
# U+205F and U+3000 (29 code points). U+200B and U+FEFF are not whitespace.
WHITESPACE_CODEPOINTS: tuple[int, ...] = (
    *range(0x0009, 0x000D + 1),
    *range(0x001C, 0x0020 + 1),
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200A + 1),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE: str = "".join(chr(c) for c in WHITESPACE_CODEPOINTS)

# The same set as a Java regex character class, for blank and padding tests.
WHITESPACE_CLASS: str = "[" + "".join(f"\\x{{{c:04X}}}" for c in WHITESPACE_CODEPOINTS) + "]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c: str | Column) -> Column:
    """True when the value is one of the null markers (false for real nulls)."""
    return F.coalesce(_col(c).isin(*NULL_TOKENS), F.lit(False))


def null_if_token(c: str | Column) -> Column:
    """The value, or null when it is a null marker."""
    col = _col(c)
    return F.when(col.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(col)


def strip_ws(c: str | Column) -> Column:
    """Strip the Unicode whitespace set from both ends; nothing else changes."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c: str | Column) -> Column:
    """True for a non-null value made only of whitespace (the empty string included)."""
    return _col(c).rlike("^" + WHITESPACE_CLASS + "*$")
