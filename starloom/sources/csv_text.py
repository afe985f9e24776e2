"""CSV text held in a column, parsed with Spark's own expressions.

Delivered files arrive as rows whose ``body`` column holds the whole file. The
dialect: comma-separated, records end at LF or CRLF outside quotes, a field that
starts with a double quote runs to its closing quote (a doubled quote inside is
one quote; commas and line breaks inside are literal), empty lines are not
records, spaces and tabs are kept, an empty field is null. A quote that no later quote
closes is ordinary text, so nothing behind it is lost. A byte-order mark at the start
of a file is skipped.

Records and fields are cut out with Java regular expressions
(``regexp_extract_all``) and post-processed with higher-order array functions,
so parsing runs in the JVM, file by file, with no shuffle and no Python.
Possessive quantifiers keep the expressions linear in the body length and free
of deep recursion on long quoted values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field of a record: a quoted value (and any text after its closing quote)
# or an unquoted value; possibly empty.
_QUOTED = r'"(?:[^"]++|"")*+"[^,\n]*+'
_UNQUOTED = r"[^,\n][^,\n]*+"
FIELD_PATTERN = rf"(?:{_QUOTED}|{_UNQUOTED})?+"

# One record and its line ending. Every body yields one extra empty match at
# its very end, which :func:`physical_lines` drops.
RECORD_PATTERN = rf"(?:{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)(?:\n|$)"

# A field followed by its comma, applied to a record with one comma appended,
# so that every field, empty ones included, is exactly one match.
FIELD_AND_COMMA_PATTERN = r'("(?:[^"]++|"")*+"[^,]*+|[^,][^,]*+)?+,'

BYTE_ORDER_MARK = "\ufeff"
_LINE_END = r"\r?\n$"
_BLANK_LINE = r"^\r?\n$"


def physical_lines(body: Column) -> Column:
    """The body cut into records with their line endings (blank lines included)."""
    body = F.when(body.startswith(BYTE_ORDER_MARK), F.substring(body, 2, 2**31 - 1)).otherwise(body)
    matches = F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 0)
    return F.slice(matches, 1, F.greatest(F.size(matches) - 1, F.lit(0)))


def is_blank_line(line: Column) -> Column:
    return line.rlike(_BLANK_LINE)


def records_of(body: Column) -> Column:
    """The body's records (header first), each with its line ending; blank lines removed."""
    return F.filter(physical_lines(body), lambda line: ~is_blank_line(line))


def record_text(record: Column) -> Column:
    """A record without its line ending."""
    return F.regexp_replace(record, _LINE_END, "")


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, r'(?s)^"((?:[^"]++|"")*+)"', 1)
    after = F.regexp_extract(field, r'(?s)^"(?:[^"]++|"")*+"(.*)\z', 1)
    value = F.when(field.rlike(r'^"(?:[^"]++|"")*+"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), after)).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def fields_of(record: Column) -> Column:
    """The fields of one record (given with or without its line ending); empty fields are null."""
    text = F.concat(record_text(record), F.lit(","))
    raw = F.regexp_extract_all(text, F.lit(FIELD_AND_COMMA_PATTERN), 1)
    return F.transform(raw, _unquote)


def parsed_records(body: Column) -> Column:
    """``array<struct<raw, fields>>``: every record of the body with its parsed fields."""
    return F.transform(records_of(body), lambda r: F.struct(r.alias("raw"), fields_of(r).alias("fields")))
