"""Whitening of vectors from exact, bit-sliced cross-products.

Vector entries are rounded to integers. A task takes the distinct vectors it holds,
shifts each dimension so that its smallest value is 0, and packs every bit of it across
the rows into machine words: one run of words for each dimension and bit. The sum of
products of two dimensions is then the number of ones that two such runs have in
common, weighted by the bits' values. All sums are integers, so they don't depend on
the order of rows or tasks, and they are centred before anything is rounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: An entry c becomes the integer floor(STEPS * c) + OFFSET.
STEPS, OFFSET = 64, 1_000_000
#: Rows packed at once: a multiple of the 64 bits of a word.
PACKED_ROWS = 8192
#: Sums leave a task in pieces of so many bits, which add up in 64 bits over two million tasks.
LIMB_BITS, LIMBS = 42, 4
#: Components with a smaller share of the variance have no direction of their own.
LEAST_SHARE = 1e-12


def integers(vector: str) -> Column:
    """The vector's entries as integers; null if one is null, not finite or beyond 64 bits."""
    scaled = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))
    near = F.forall(F.transform(vector, lambda c: c.cast("double")), lambda c: F.coalesce(F.abs(c) < 2.0**56, F.lit(False)))
    return F.when(near, F.transform(scaled, lambda c: c.cast("long") + OFFSET))


def cross_products(rows: np.ndarray) -> list[list[int]]:
    """Exact sums over the rows: entry (i, j) of the products of dimensions i and j, with a constant 1 as last dimension."""
    low = [int(v) for v in rows.min(axis=0)]
    shifted = (rows - rows.min(axis=0)).astype(np.uint64)
    bits = [int(v).bit_length() for v in shifted.max(axis=0)]
    owner = np.repeat(np.arange(len(bits)), bits)
    bit = np.concatenate([np.arange(b) for b in bits]).astype(np.int64)
    dims, n = len(bits), len(rows)
    shared = np.zeros((len(bit), len(bit)), dtype=np.int64)
    ones = np.zeros(len(bit), dtype=np.int64)
    for start in range(0, n, PACKED_ROWS):
        part = shifted[start : start + PACKED_ROWS]
        planes = (part[:, owner] >> bit.astype(np.uint64)).astype(np.uint8) & 1
        planes = np.vstack([planes, np.zeros((-len(part) % 64, len(bit)), dtype=np.uint8)])
        words = np.ascontiguousarray(np.packbits(planes, axis=0).T).view(np.uint64)
        ones += np.bitwise_count(words).sum(axis=1, dtype=np.int64)
        for p in range(len(bit)):
            shared[p, p:] += np.bitwise_count(words[p:] & words[p]).sum(axis=1, dtype=np.int64)
    products = [[0] * dims for _ in range(dims)]
    sums = [0] * dims
    for p, (i, a) in enumerate(zip(owner.tolist(), bit.tolist(), strict=True)):
        sums[i] += int(ones[p]) << a
        products[i][i] += int(shared[p, p]) << (2 * a)
        for q in range(p + 1, len(bit)):
            j = int(owner[q])
            products[i][j] += int(shared[p, q]) << (a + int(bit[q]) + (i == j))
    # Undo the shift: (x + low_i)(y + low_j) summed over all rows.
    out = [[0] * (dims + 1) for _ in range(dims + 1)]
    for i in range(dims):
        out[i][dims] = sums[i] + n * low[i]
        for j in range(i, dims):
            out[i][j] = products[i][j] + low[j] * sums[i] + low[i] * sums[j] + n * low[i] * low[j]
    out[dims][dims] = n
    return out


def _limbs(value: int) -> list[int]:
    """The value in pieces of ``LIMB_BITS`` bits, lowest first; the last one carries the sign."""
    pieces = [(value >> (k * LIMB_BITS)) & ((1 << LIMB_BITS) - 1) for k in range(LIMBS - 1)]
    return [*pieces, value >> ((LIMBS - 1) * LIMB_BITS)]


@dataclass(frozen=True)
class Whitening:
    """What was fitted: ``n`` distinct vectors, the exact ``sums`` of each dimension, and the components."""

    n: int
    sums: list[int]
    directions: np.ndarray  # one column per component
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _most_common_length(vectors: DataFrame) -> int:
    sizes = vectors.groupBy(F.size("x").alias("size")).count().where("size > 0")
    first = sizes.orderBy(F.desc("count"), "size").first()
    return first["size"] if first else 0


def fit(vectors: DataFrame, dims: int, components: int = 16) -> Whitening:
    """Fit the components on the distinct integer vectors (column ``x``, each of ``dims`` entries)."""
    cells = [(i, j) for i in range(dims + 1) for j in range(i, dims + 1)]
    rows_col, columns_col = (pa.array([c[k] for c in cells], pa.int32()) for k in (0, 1))

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = None
        for batch in batches:
            if batch.num_rows:
                part = cross_products(batch["x"].flatten().to_numpy().reshape(batch.num_rows, dims))
                found = [part[i][j] for i, j in cells]
                totals = found if totals is None else [a + b for a, b in zip(totals, found, strict=True)]
        if totals is not None:
            limbs = zip(*map(_limbs, totals), strict=True)
            yield pa.RecordBatch.from_arrays([rows_col, columns_col, *(pa.array(v, pa.int64()) for v in limbs)], ["i", "j", *names])

    names = [f"limb{k}" for k in range(LIMBS)]
    schema = "i int, j int, " + ", ".join(f"{name} long" for name in names)
    summed = vectors.select("x").distinct().mapInArrow(scatter, schema).groupBy("i", "j").agg(*(F.sum(c).alias(c) for c in names))
    total = {(r["i"], r["j"]): sum(r[c] << (k * LIMB_BITS) for k, c in enumerate(names)) for r in summed.collect()}
    n, sums = total[dims, dims], [total[i, dims] for i in range(dims)]
    covariance = np.empty((dims, dims))
    for i in range(dims):
        for j in range(i, dims):
            covariance[i, j] = covariance[j, i] = (n * total[i, j] - sums[i] * sums[j]) / (n * n)
    values, directions = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    order = [k for k in np.argsort(-values, kind="stable")[:components] if values[k] > LEAST_SHARE * trace]
    values, directions = values[order], directions[:, order]
    scaled = directions / np.sqrt(values)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(order))).max() if order else 0.0
    return Whitening(n, sums, directions, values, values / trace if order else values, float(error))


def whiten(vectors: DataFrame, components: int = 16, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Whitened coordinates of every vector, one row for each component, numbered from 1 by falling variance.

    Returns ``key``, ``component``, ``n`` (distinct vectors the components were fitted
    on), ``deviation`` (exact sum over the dimensions of ``(n * x - sum)`` squared; null
    where it passes 64 bits), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error`` (largest entry by which the whitened covariance differs from the
    identity). Vectors that are null or empty, hold null or non-finite entries, or don't
    have the most frequent length are left out. Copies count once in the fit, and each
    has its rows in the result. Components without variance are left out, so vectors
    that are all equal give no rows. Other columns are ignored.
    """
    rows = vectors.select(F.col(key).alias("key"), integers(vector).alias("x")).where("x IS NOT NULL")
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    dims = _most_common_length(rows)
    if not dims:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("x") == dims)
    fitted = fit(rows, dims, components)
    count = len(fitted.variances)
    scaled = fitted.directions / np.sqrt(fitted.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for start in range(0, rows.num_rows if count else 0, PACKED_ROWS):
                batch = rows.slice(start, PACKED_ROWS)
                x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, dims)
                reach = max(fitted.n * int(np.abs(x).max()), *map(abs, fitted.sums))
                whole_numbers = np.int64 if reach < 2**62 else object
                away = x.astype(whole_numbers) * fitted.n - np.array(fitted.sums, dtype=whole_numbers)
                wide = dims * int(np.abs(away).max()) ** 2 >= 2**63
                squares = np.square(away.astype(object) if wide else away.astype(np.int64)).sum(axis=1)
                squares = pa.array([v if v < 2**63 else None for v in squares.tolist()], pa.int64())
                places = (away.astype(np.float64) / fitted.n) @ scaled
                again = np.repeat(np.arange(batch.num_rows), count)
                total = len(again)
                yield pa.RecordBatch.from_pydict({
                    key: batch["key"].take(pa.array(again)), "component": np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows),
                    "n": np.full(total, fitted.n, dtype=np.int64), "deviation": squares.take(pa.array(again)), "whitened": places.ravel(),
                    "explained": np.tile(fitted.explained, batch.num_rows), "identity_error": np.full(total, fitted.identity_error),
                })

    return rows.select("key", "x").mapInArrow(project, schema)
