"""Mix sources to target weights, measured in words.

Each source gets a budget of words from its weight; no source is repeated more than
a set number of times, and what it cannot take goes to the others by weight. Inside
a source the documents stand in a seeded random order, and running totals of their
words show where the budget ends: whole passes first, then a last pass up to the cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from martforge.llm.hash_order import random_place, range_count, running_total

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)


def word_count(text: str) -> Column:
    """The number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, passes: float = 2.0
) -> DataFrame:
    """Add ``target`` to ``sizes`` (one row per ``source`` with its ``source_size``).

    Sources in code point order, null last, take the weights in turn. All targets
    together are ``share`` times all sizes, and none exceeds ``passes`` times its
    source's size. Sources are filled in the order in which they reach that limit,
    so one pass over them settles who is limited.
    """
    one = Window.partitionBy(F.lit(1))
    by_limit = one.orderBy("_limit", "source")
    turn = F.row_number().over(one.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    most = F.col("source_size") * F.lit(float(passes))
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_limit", most / F.col("_weight"))
        .withColumn(
            "_level",
            (F.sum("source_size").over(one) * share - F.coalesce(F.sum(most).over(before), F.lit(0.0)))
            / F.sum("_weight").over(rest),
        )
        .withColumn("_free", F.max(F.when(F.col("_level") <= F.col("_limit"), F.col("_level"))).over(one))
        .withColumn("target", F.least(most, F.coalesce(F.col("_free") * F.col("_weight"), most)))
        .drop("_weight", "_limit", "_level", "_free")
    )


def mix_sources(
    rows: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, passes: float = 2.0, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to rows that have ``source`` and ``size``.

    ``taken`` counts the words the mix takes from a row over all passes. The taken
    words of a source add up to its rounded target: the row at the cut gives only
    what is left of the budget. A null source is a source of its own; rows of size 0
    give nothing; rows with equal keys are ordered by their size. Columns that already
    have the result's names are replaced; names that start with an underscore must be free.
    """
    rows = rows.drop("source_size", "target", "taken")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, passes).withColumnRenamed("source", "_of")
    ordered = running_total(
        rows.withColumn("_place", random_place(seed, key)),
        ["source"], "_place", [key, "size"], F.col("size"), range_count(rows.count()), "_before",
    )
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - whole * F.col("source_size") - F.col("_before")
    return (
        ordered.join(targets, F.col("source").eqNullSafe(F.col("_of")))
        .withColumn("taken", (whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))).cast("long"))
        .drop("_place", "_before", "_of")
    )


def write_out(mixed: DataFrame) -> DataFrame:
    """The mixed texts themselves: a row for each pass, the last one cut where its budget ends.

    Takes rows of :func:`mix_sources` with ``text``, and drops ``size``,
    ``source_size``, ``target`` and ``taken``.
    """
    words = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    copies = F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    left = (F.col("taken") - (F.col("_pass") - 1) * F.col("size")).cast("int")
    return (
        mixed.where("taken > 0")
        .withColumn("_pass", F.explode(F.sequence(F.lit(1), copies)))
        .withColumn("text", F.when(left >= F.col("size"), F.col("text")).otherwise(F.array_join(F.slice(words, 1, left), "")))
        .drop("_pass", "size", "source_size", "target", "taken")
    )
