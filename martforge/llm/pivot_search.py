"""Nearest vectors by largest inner product, through permutations of pivots.

A few vectors of the table serve as pivots. Every vector is described by the order
in which it sees them, nearest first: near vectors see them in nearly the same
order. For each pivot an inverted file holds the place it takes in the order of each
vector; the places of all pivots together give the footrule distance to a query.
Only the vectors with the smallest distances are compared with the query itself.

Vectors lie in blocks and queries in chunks, and every chunk meets every block in a
task of its own, so that no task holds more than one of each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

PIVOTS = 128
BLOCK_ROWS, CHUNK_ROWS = 8192, 1024


def usable(vector: str | Column) -> Column:
    """The vector has no null or non-finite component and is not zero."""
    parts = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(parts, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(parts, lambda x: x != 0), F.lit(False))


def level(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Add a component that brings all vectors to one length, so that near means a large inner product."""
    gap = np.sqrt(np.maximum(0.0, longest**2 - np.square(vectors).sum(axis=1)))
    return np.column_stack([vectors, gap])


def places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The inverted files: row p holds the place of pivot p in the order of each vector."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    out = np.empty(order.shape, dtype=np.uint8)
    np.put_along_axis(out, order, np.arange(len(pivots), dtype=np.uint8)[None, :], axis=1)
    return np.ascontiguousarray(out.T)


def footrule(files: np.ndarray, query: np.ndarray) -> np.ndarray:
    """How far the pivots' places in the query's order are from those in each vector's, summed."""
    total = np.zeros(files.shape[1], dtype=np.uint16)
    for file, place in zip(files, query, strict=True):
        total += np.maximum(file, place) - np.minimum(file, place)
    return total


def search(
    vectors: DataFrame, queries: DataFrame, nearest: int = 20, share: float = 0.3, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``nearest`` vectors found for each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` are rows of ``vectors``; a query is no candidate for itself. The
    ``share`` of each block with the smallest footrule distances (30 rows for each
    one wanted at least), all ties included, is compared exactly. Equal scores are ordered by id. Vectors that are null, zero,
    not finite, or not of the most frequent length take no part. Other columns are
    ignored.
    """
    spark = vectors.sparkSession
    sizes = vectors.where(usable(vector)).groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def clean(rows: DataFrame) -> DataFrame:
        whole = usable(vector) & (F.size(vector) == sizes["n"])
        return rows.where(whole).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))

    base, asked = clean(vectors), clean(queries)
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    longest = float(base.agg(F.max(F.sqrt(squares))).first()[0])
    chosen = base.orderBy(F.xxhash64(F.lit(11), "id"), "id").limit(PIVOTS).toPandas()
    pivots = level(np.array(chosen["v"].to_list()), longest)
    blocks = -(-sizes["count"] // BLOCK_ROWS)
    chunks = -(-asked.count() // CHUNK_ROWS) or 1

    def spread(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn(
            other, F.explode(F.expr(f"sequence(0L, {others - 1}L)"))
        )

    def compare(block: pd.DataFrame, chunk: pd.DataFrame) -> pd.DataFrame:
        if block.empty or chunk.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        block = block.sort_values("id", kind="stable")
        ids, rows = block["id"].to_numpy(), np.array(block["v"].to_list())
        files = places(level(rows, longest), pivots)
        asking = np.array(chunk["v"].to_list())
        seen = places(np.column_stack([asking, np.zeros(len(asking))]), pivots)
        count = min(len(ids), max(30 * nearest, int(share * len(ids)))) - 1
        found = []
        for i, query in enumerate(chunk["id"].to_numpy()):
            distance = footrule(files, seen[:, i])
            near = np.flatnonzero(distance <= np.partition(distance, count)[count])
            near = near[ids[near] != query]
            scores = (rows[near] * asking[i]).sum(axis=1)
            best = np.argsort(-scores, kind="stable")[:nearest]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near[best]], "score": scores[best]}))
        return pd.concat(found)

    met = (
        spread(base, "_block", blocks, "_chunk", chunks)
        .groupBy("_block", "_chunk")
        .cogroup(spread(asked, "_chunk", chunks, "_block", blocks).groupBy("_block", "_chunk"))
        .applyInPandas(compare, schema)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
