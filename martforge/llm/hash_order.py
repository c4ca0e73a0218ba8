"""Running totals in a seeded random order, without sorting a group in one task.

Every row gets a place between 0 and 1 from a hash. The unit interval is cut into
ranges; totals of whole ranges give each range its start, and only the rows inside
one range are sorted together. A group that holds most of the table is spread over
as many ranges as any other row count would be.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F


def random_place(seed: int, *keys: str | Column) -> Column:
    """A place in [0, 1) that depends on nothing but the seed and the keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(2**53))


def range_count(rows: int) -> int:
    """About as many ranges as a range has rows, so that neither grows too large."""
    return max(1, math.isqrt(rows))


def running_total(
    rows: DataFrame, groups: list[str], place: str, ties: list[str], value: Column, ranges: int, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come earlier.

    ``place`` is a column in [0, 1); ``ties`` order rows that share a place. Null
    groups are groups like any other.
    """
    cut = rows.withColumns({"_range": F.floor(F.col(place) * ranges), "_value": value})
    starts = (
        cut.groupBy(*groups, "_range")
        .agg(F.sum("_value").alias("_total"))
        .select(
            *(F.col(g).alias(f"_{g}") for g in groups),
            F.col("_range").alias("_start_range"),
            F.coalesce(
                F.sum("_total").over(
                    Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ).alias("_start"),
        )
    )
    same = F.col("_range") == F.col("_start_range")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    inside = Window.partitionBy(*groups, "_range").orderBy(place, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        cut.join(starts, same)
        .withColumn(name, F.col("_start") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .drop("_range", "_value", "_start", "_start_range", *(f"_{g}" for g in groups))
    )
