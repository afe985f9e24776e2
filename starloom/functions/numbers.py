"""Strict, lossless text-to-integer casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits, optionally followed by a point and zeros only ("2022", "2022.0").
WHOLE_NUMBER = r"^[0-9]+(\.0+)?\z"


def to_nullable_int(c: str | Column, name: str = "value") -> Column:
    """Text to a nullable ``bigint``, failing the job on anything lossy.

    ``2022`` and ``2022.0`` give 2022 and null stays null. A fraction such as
    ``2022.5`` or text such as ``2O21`` raises an error when the column is
    computed, rather than being rounded, truncated or nulled.
    """
    col = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_extract(col, r"^([0-9]+)", 1)
    return (
        F.when(col.isNull(), F.lit(None).cast("bigint"))
        .when(col.rlike(WHOLE_NUMBER), digits.cast("bigint"))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"{name}: not a whole number: "), col)).cast("bigint")
        )
    )
