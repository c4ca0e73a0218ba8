"""Approximate distinct counts with mergeable sketches.

Each group's distinct values are summarized in a HyperLogLog sketch built per
map task and merged after the shuffle, so a key holding a large share of the
rows costs one fixed-size sketch, never a list of its values. The sketch of all
rows together is the union of the per-group sketches, so the data is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.names import as_column

# Sketch size: 2**14 registers, a relative standard error of about 0.8%.
SKETCH_LG_K = 14


def approx_distinct_by(
    df: DataFrame,
    value: str,
    group: str,
    *,
    lg_k: int = SKETCH_LG_K,
    alias: str = "approx_distinct",
) -> DataFrame:
    """Estimated distinct ``value`` count per ``group`` and over all rows.

    Returns ``group``, ``alias`` (a double) and ``n_rows``, the exact row count
    of the group with repeats counted. The row for all rows together has
    ``group`` NULL. NULL values are not counted as a distinct value.
    """
    key = as_column(group)
    per_group = df.groupBy(key.alias(group)).agg(
        F.hll_sketch_agg(as_column(value), lg_k).alias("__sketch"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    overall = per_group.agg(
        F.hll_union_agg("__sketch").alias("__sketch"), F.sum("n_rows").alias("n_rows")
    ).select(F.lit(None).cast(df.schema[group].dataType).alias(group), "__sketch", "n_rows")
    return per_group.unionByName(overall).select(
        group,
        F.hll_sketch_estimate("__sketch").cast("double").alias(alias),
        F.col("n_rows").cast("bigint"),
    )
