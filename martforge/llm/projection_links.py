"""Near copies among vectors, by counting how often two fall side by side on random lines.

Each table of the index has the vectors sorted along one random line, within cells of
vectors that lie farthest out in the same random directions. A vector looks at those in
a window around its own place; two vectors that meet in enough tables are compared. How
many tables and meetings that takes is found by trying it on random pairs that are
exactly as similar as the limit.

Groups of copies are folded first: a vector within half the limit's angle of another one
may stand behind it, as two behind the same one are certainly linked. A group enters the
index once for each cell, however many vectors it has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from martforge.llm.set_join import components
from martforge.session import checkpoint_root

#: Share of the pairs just at the limit that must be found, and meetings that a pair needs.
RECALL, MEETINGS = 0.98, 2
#: Random pairs tried to find the number of tables, and tables added at once.
TRIED_PAIRS, TABLE_STEP = 4000, 4
#: Rows of a table's cell, about, apart from groups of copies.
CELL_ROWS = 2
#: Rounds in which vectors look for one to stand behind, and directions that decide whom they meet.
FOLDS, FOLD_DIGITS = 4, 4
SLACK = 1e-9


class Lines:
    """Random directions: ``digits`` times the farthest of ``per_digit`` names a cell, one more is the line."""

    def __init__(self, dims: int, tables: int, digits: int, per_digit: int, seed: int):
        self.tables, self.digits, self.per_digit = tables, digits, per_digit
        # Each table has a generator of its own, so a table is the same however many there are.
        drawn = [np.random.default_rng((seed, t)).normal(size=(dims, digits * per_digit + 1)) for t in range(tables)]
        self.directions = np.stack(drawn)

    def places(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell and the place on the line of each vector in each table."""
        cells = np.empty((len(vectors), self.tables), dtype=np.int64)
        lines = np.empty((len(vectors), self.tables))
        for t, directions in enumerate(self.directions):
            along = vectors @ directions
            lines[:, t] = along[:, -1]
            parts = along[:, :-1].reshape(len(vectors), self.digits, self.per_digit)
            far = np.abs(parts).argmax(axis=2)
            ahead = np.take_along_axis(parts, far[:, :, None], axis=2)[:, :, 0] > 0
            cell = np.full(len(vectors), t, dtype=np.int64)
            for digit in (2 * far + ahead).T:
                cell = cell * (2 * self.per_digit) + digit
            cells[:, t] = cell
        return cells, lines


def window(least: float) -> float:
    """How far apart on a line two vectors may be to meet: twice the usual distance at the limit."""
    return 2 * math.sqrt(2 - 2 * least)


def calibrate(dims: int, rows: int, least: float) -> Lines:
    """Lines for so many rows, with enough tables that ``RECALL`` of the pairs at the limit meet ``MEETINGS`` times."""
    cells = max(2.0, rows / CELL_ROWS)
    digits = max(1, math.ceil(math.log(cells) / math.log(max(4, 2 * dims))))
    per_digit = math.ceil(cells ** (1 / digits) / 2)
    random = np.random.default_rng(7)
    one, other = random.normal(size=(2, TRIED_PAIRS, dims))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-300)
    other = least * one + math.sqrt(1 - least**2) * other
    tables = TABLE_STEP
    while True:
        lines = Lines(dims, tables, digits, per_digit, seed=1)
        (cells_a, along_a), (cells_b, along_b) = lines.places(one), lines.places(other)
        met = ((cells_a == cells_b) & (np.abs(along_a - along_b) <= window(least))).sum(axis=1)
        if (met >= MEETINGS).mean() >= RECALL:
            return lines
        tables += max(TABLE_STEP, tables // 4)


def _dot(a: str | Column, b: str | Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def unit_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``v``, of length 1, of the vectors that are not null or zero and hold finite numbers only."""
    parts = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    whole = parts.where(F.forall("v", lambda x: x.isNotNull()))
    # Squares of very large and very small entries stay in range once divided by the largest entry; NaN counts as largest.
    scaled = whole.withColumn("m", F.greatest(F.array_max("v"), -F.array_min("v"))).where((F.col("m") > 0) & (F.col("m") < float("inf")))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + (x / F.col("m")) * (x / F.col("m"))))
    return scaled.withColumn("length", length).select("id", F.transform("v", lambda x: x / F.col("m") / F.col("length")).alias("v"))


def _placed(rows: DataFrame, lines: Lines, name: str) -> DataFrame:
    """A row for each vector and table: ``name``, ``cell`` and ``at``."""
    sent = rows.sparkSession.sparkContext.broadcast(lines)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 2048):
                batch = whole.slice(start, 2048)
                matrix = batch["v"].flatten().to_numpy().reshape(batch.num_rows, -1)
                cells, along = sent.value.places(matrix)
                owner = batch[name].take(pa.array(np.repeat(np.arange(batch.num_rows), sent.value.tables)))
                yield pa.RecordBatch.from_pydict({name: owner, "cell": cells.ravel(), "at": along.ravel()})

    kind = rows.schema[name].dataType.simpleString()
    return rows.select(name, "v").mapInArrow(place, f"{name} {kind}, cell long, at double")


def fold(rows: DataFrame, dims: int, least: float) -> DataFrame:
    """``id``, ``head`` and ``angle`` of every vector: the smallest id it met within half the limit's angle, or its own.

    In each round, vectors that lie farthest out in the same directions meet, and take
    over the smallest head among them if it is near enough. Copies agree on most
    directions, so the smallest id of a group soon reaches all of it.
    """
    close = math.sqrt((1 + least) / 2) + SLACK
    heads = rows.select("id", F.col("id").alias("head"), F.lit(0.0).alias("angle")).checkpoint()
    for r in range(FOLDS):
        cells = _placed(rows, Lines(dims, 1, FOLD_DIGITS, dims, seed=100 + r), "id").select("id", "cell")
        met = cells.join(heads, "id").groupBy("cell").agg(F.min("head").alias("first"), F.max("head").alias("last")).where("first < last")
        first = met.join(rows.select(F.col("id").alias("first"), F.col("v").alias("first_v")), "first")
        seen = rows.join(cells, "id").join(first, "cell").select("id", "first", _dot("v", "first_v").alias("cosine"))
        nearer = seen.where(F.col("cosine") >= close).select("id", "first", F.acos(F.least("cosine", F.lit(1.0))).alias("new"))
        taken = F.coalesce(F.col("first") < F.col("head"), F.lit(False))
        heads = heads.join(nearer, "id", "left").select(
            "id", F.when(taken, F.col("first")).otherwise(F.col("head")).alias("head"), F.when(taken, F.col("new")).otherwise(F.col("angle")).alias("angle")
        ).checkpoint()
    return heads


def link(vectors: DataFrame, least: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors found with a cosine of ``least`` or more (never
    one below it), ``component_id`` is the smallest key that links lead to, and ``kept``
    marks the vector that has it. Keys must be unique and not null. Vectors that are null
    or zero, hold null or non-finite entries, or don't have the most frequent length are
    linked with nothing. Other columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    rows = unit_vectors(vectors, key, vector).checkpoint()
    sizes = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    dims, n = (sizes["size"], sizes["count"]) if sizes else (1, 0)
    rows = rows.where(F.size("v") == dims)

    heads = fold(rows, dims, least)
    members = heads.select("id", "head").join(rows, "id").checkpoint()
    groups = heads.groupBy("head").agg(F.count("*").alias("size"), F.min("id").alias("first"), F.max("angle").alias("reach")).checkpoint()

    lines = calibrate(dims, n, least)
    spans = _placed(members, lines, "head").groupBy("head", "cell").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    others = spans.select("cell", F.col("head").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high"))
    wide = window(least)
    meet = (F.col("head") < F.col("other")) & (F.col("other_low") <= F.col("high") + wide) & (F.col("low") <= F.col("other_high") + wide)
    often = spans.join(others, "cell").where(meet).groupBy("head", "other").count().where(F.col("count") >= MEETINGS)
    # A vector that others stand behind may itself stand behind a third one.
    chained = groups.select("head").join(heads.select(F.col("id").alias("head"), F.col("head").alias("other")), "head").where("head <> other")
    pairs = often.select("head", "other").union(chained.select(F.least("head", "other"), F.greatest("head", "other"))).distinct()

    # Two groups can hold a link only if their centres are near enough for it.
    for side in ("head", "other"):
        pairs = pairs.join(groups.select(F.col("head").alias(side), F.col("reach").alias(f"{side}_reach")), side)
        pairs = pairs.join(rows.select(F.col("id").alias(side), F.col("v").alias(f"{side}_centre")), side)
    apart = F.acos(F.greatest(F.least(_dot("head_centre", "other_centre"), F.lit(1.0)), F.lit(-1.0)))
    near = pairs.where(apart <= math.acos(least) + F.col("head_reach") + F.col("other_reach") + 1e-6).select("head", "other").checkpoint()
    both = near.union(near.select("other", "head"))
    partners = members.select(F.col("head").alias("other"), F.col("v").alias("other_v"))
    found = both.join(members, "head").join(partners, "other").where(_dot("v", "other_v") >= least)
    counted = found.groupBy("id", "head", "other").count().checkpoint()

    names = components(counted.select(F.col("head").alias("leader"), F.col("other").alias("set")).distinct()).toDF("head", "component")
    named = groups.select("head", "size", "first").join(names, "head", "left")
    smallest = named.where("component IS NOT NULL").groupBy("component").agg(F.min("first").alias("smallest"))
    named = named.join(smallest, "component", "left").select("head", "size", F.coalesce("smallest", "first").alias("component_id"))
    more = counted.groupBy("id").agg(F.sum("count").alias("more"))
    linked = heads.join(named, "head").join(more, "id", "left").select(
        F.col("id").alias(key), (F.col("size") - 1 + F.coalesce("more", F.lit(0))).alias("n_links"), "component_id"
    )
    out = vectors.select(key).join(linked, key, "left")
    component = F.coalesce("component_id", key)
    return out.select(key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col(key) == component).alias("kept"))
