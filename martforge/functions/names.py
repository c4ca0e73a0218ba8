"""Small helpers for column references and generated column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: str | Column) -> Column:
    """A column reference; a name is taken literally, so reserved words such as
    ``order`` always mean the column, never a keyword or a string literal."""
    if isinstance(col, Column):
        return col
    return F.col("`" + col.replace("`", "``") + "`")


def pivot_column_name(name: str, prefix: str = "") -> str:
    """The output column for a lookup name: the prefix, then the name with every
    ``-`` replaced by ``_``; case is kept."""
    return f"{prefix}{name.replace('-', '_')}"


def pivot_column_name_expr(name: str | Column, prefix: str = "") -> Column:
    """:func:`pivot_column_name` as a column expression, for lookup tables."""
    return F.concat(F.lit(prefix), F.translate(as_column(name), "-", "_"))
