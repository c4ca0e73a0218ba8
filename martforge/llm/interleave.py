"""Shards that all hold the same mixture of sources.

Rows are shuffled inside each source by a seeded hash and ranked. A row's rank over
the size of its source says how far through the source it stands; sorted by that
fraction, every stretch of rows holds each source in proportion, so equal cuts give
shards with equal mixtures. Sources start at hashed offsets of less than one row, which
spreads many small ones evenly, too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from martforge.llm.hash_order import random_place, range_count, running_total


def interleave(rows: DataFrame, shards: int, seed: int = 0, source: str = "source", key: str = "doc_id") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without gaps).

    Shards differ by one row at most, and each source's share by about one row. A
    null source is a source of its own. Rows with equal keys are ordered by their
    other columns; an empty table stays empty. Columns named ``shard`` or ``slot`` are
    replaced; names that start with an underscore must be free.
    """
    rows = rows.drop("shard", "slot")
    count = rows.count()
    ranges = range_count(count)
    ties = [key, *(name for name, kind in rows.dtypes if name != key and not kind.startswith(("map", "variant")))]
    placed = rows.withColumn("_place", random_place(seed, key))
    ranked = running_total(placed, [source], "_place", ties, F.lit(1), ranges, "_rank")
    sizes = rows.groupBy(F.col(source).alias("_of")).agg(F.count("*").alias("_size"))
    offset = F.pmod(F.xxhash64(F.lit(seed), source), F.lit(1 << 20)) / (1 << 20)
    fractions = ranked.join(sizes, F.col(source).eqNullSafe(F.col("_of"))).withColumn(
        "_fraction", (F.col("_rank") + offset) / F.col("_size")
    )
    ordered = running_total(fractions, [], "_fraction", ["_place", *ties], F.lit(1), ranges, "_at")
    total = F.lit(count).cast("long")
    return (
        ordered.withColumn("shard", F.expr(f"int(_at * {shards} div {count or 1})"))
        .withColumn("slot", F.col("_at") - F.ceil(F.col("shard") * total / shards).cast("long"))
        .drop("_place", "_rank", "_of", "_size", "_fraction", "_at")
    )
