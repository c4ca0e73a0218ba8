"""Column expressions shared by the staging, reshaping and check operators.

Every function returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from martforge.functions.names import as_column


def flag_to_boolean(col: str | Column) -> Column:
    """A 0/1 flag as a boolean: 0 is false, any other number true, NULL stays NULL."""
    return as_column(col).cast("boolean")


def tier(col: str | Column, bands: Sequence[tuple[float, str]], default: str) -> Column:
    """Label a number by the first inclusive lower bound it reaches, highest first.

    ``bands`` holds ``(lower_bound, label)`` pairs in any order. A value below
    every bound, and NULL, gets ``default``.
    """
    value = as_column(col)
    ordered = sorted(bands, key=lambda band: band[0], reverse=True)
    if not ordered:
        return F.lit(default)
    expr = None
    for bound, label in ordered:
        cond = value >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


# A plain decimal integer: optional sign, then digits only.
_PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def integer_pointer(col: str | Column) -> Column:
    """Parse a text reference to an integer key.

    Surrounding blanks (spaces and tabs) are removed; what is left must be a
    plain decimal integer that fits a long. Anything else, such as ``'none'`` or
    ``'?'``, gives NULL instead of an error.
    """
    text = F.regexp_replace(as_column(col), r"^[ \t]+|[ \t]+$", "")
    return F.when(text.rlike(_PLAIN_INTEGER), text.try_cast("bigint")).otherwise(
        F.lit(None).cast("bigint")
    )
