"""Amounts written as text: ``1520.50``, ``$1,520.50``, ``1520``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional dollar sign, digits (plain, or grouped by commas in threes) and
# at most two decimals. Anything else is not an amount.
AMOUNT_PATTERN = r"^\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?\z"


def parse_amount(c: str | Column) -> Column:
    """Text to ``decimal(18,2)``; values that are not plain amounts become null."""
    col = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_replace(col, r"[$,]", "")
    return F.when(col.rlike(AMOUNT_PATTERN), digits.cast("decimal(18,2)"))
