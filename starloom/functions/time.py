"""Calendar helpers that do not depend on the session time zone.

Arrival times are instants; their "UTC date" is computed from epoch
microseconds. Filing dates are zone-less midnights and are read as dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(instant: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(instant)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(instant: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(instant), "month")


def month_of(local: str | Column) -> Column:
    """First day of the calendar month of a zone-less timestamp or date."""
    return F.trunc(F.to_date(_col(local)), "month")


def utc_micros_of_midnight(local: str | Column) -> Column:
    """Epoch microseconds of a zone-less date read as UTC midnight."""
    return F.unix_date(F.to_date(_col(local))).cast("bigint") * F.lit(_MICROS_PER_DAY)


def delay_days(local_date: str | Column, instant: str | Column) -> Column:
    """Whole days from a filing date to the UTC date of an arrival instant."""
    return F.datediff(utc_date(instant), F.to_date(_col(local_date)))
