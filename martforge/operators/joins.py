"""Equi-join operators: lookups, star joins, left roll-ups and anti-joins.

Broadcasting is decided by a measured size, never assumed: :func:`fits_broadcast`
counts the rows and then the bytes of the projected side, and only a
side under both limits is broadcast. A larger lookup is hashed, part by part, in a
shuffled join (:func:`joined_side`): the rows that look things up then stream past it
unsorted, so a key that holds a large share of them takes no memory of its task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions.names import as_column

# Broadcast a side only when it is at most this many rows ...
BROADCAST_MAX_ROWS = 2_000_000
# ... and at most this many bytes (an estimate from the column values).
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def _row_bytes(df: DataFrame) -> Column:
    sizes = []
    for field in df.schema.fields:
        col = as_column(field.name)
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.octet_length(col), F.lit(0)) + F.lit(8))
        else:
            sizes.append(F.lit(8))
    if not sizes:
        return F.lit(0)
    total = sizes[0]
    for size in sizes[1:]:
        total = total + size
    return total


def _collect_per_frame(frames: Mapping[str, DataFrame], measure) -> dict[str, int]:
    """One global aggregate per frame, all in one Spark job; each task sends
    one partial row, so no rows move."""
    probes = [df.agg(measure(df).alias("m")).select(F.lit(name).alias("name"), "m") for name, df in frames.items()]
    union = probes[0]
    for probe in probes[1:]:
        union = union.unionByName(probe)
    return {row["name"]: int(row["m"] or 0) for row in union.collect()}


def fits_broadcast_many(
    frames: Mapping[str, DataFrame],
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> dict[str, bool]:
    """Whether each frame is provably small enough to broadcast.

    Pass each frame projected to the columns the join needs. Rows are counted
    first, which needs no column data; only frames within ``max_rows`` then have
    their values' sizes summed, so a large side is never scanned to learn that
    it is large.
    """
    if not frames:
        return {}
    rows = _collect_per_frame(frames, lambda df: F.count(F.lit(1)))
    few = {name: df for name, df in frames.items() if rows[name] <= max_rows}
    sizes = _collect_per_frame(few, lambda df: F.sum(_row_bytes(df))) if few else {}
    return {name: name in sizes and sizes[name] <= max_bytes for name in frames}


def fits_broadcast(
    df: DataFrame,
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> bool:
    """Whether ``df`` is provably small enough to broadcast (see :func:`fits_broadcast_many`)."""
    return fits_broadcast_many({"side": df}, max_rows, max_bytes)["side"]


def joined_side(df: DataFrame, small: bool) -> DataFrame:
    """``df``, with few rows per key, as the right side of a join: broadcast if ``small``, else hashed within each partition."""
    return F.broadcast(df) if small else df.hint("shuffle_hash")


def keyed_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """:func:`joined_side` of ``df``, broadcast when :func:`fits_broadcast` proves it small."""
    return joined_side(df, fits_broadcast(df, max_rows, max_bytes))


def sized_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` marked for broadcast when :func:`fits_broadcast` proves it small; it may have many rows per key."""
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def _key_pair(on: str | tuple[str, str]) -> tuple[str, str]:
    return (on, on) if isinstance(on, str) else on


def enrich(
    df: DataFrame,
    lookup: DataFrame,
    on: str | tuple[str, str],
    columns: Iterable[str] | Sequence[tuple[str, str]] = (),
    *,
    how: str = "inner",
    broadcast: bool | None = None,
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Many-to-one enrichment of ``df`` with ``columns`` of ``lookup``.

    ``on`` is a shared key name or a ``(df_key, lookup_key)`` pair; the output
    keeps ``df``'s key. ``columns`` are lookup column names, or
    ``(output_name, lookup_column)`` pairs. With ``how="inner"`` rows whose key is
    NULL or unmatched are dropped. The lookup side is broadcast only when its
    measured size allows; pass ``broadcast`` when that was already measured
    (see :func:`lookup_side` and :func:`fits_broadcast_many`).
    """
    left_key, right_key = _key_pair(on)
    side = lookup_side(lookup, on, columns)
    if broadcast is None:
        broadcast = fits_broadcast(side, max_rows, max_bytes)
    return df.join(joined_side(side, broadcast), on=left_key, how=how)


def lookup_side(
    lookup: DataFrame, on: str | tuple[str, str], columns: Iterable[str] | Sequence[tuple[str, str]] = ()
) -> DataFrame:
    """The projected lookup side that :func:`enrich` joins: its key, renamed to
    the fact's key, and the requested columns."""
    left_key, right_key = _key_pair(on)
    pairs = [(c, c) if isinstance(c, str) else c for c in columns]
    return lookup.select(as_column(right_key).alias(left_key), *[as_column(src).alias(out) for out, src in pairs])


def enrich_all(
    fact: DataFrame,
    dimensions: Sequence[tuple[DataFrame, str | tuple[str, str], Iterable]],
    *,
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Inner-join a long fact to several dimensions at the fact's grain.

    ``dimensions`` holds ``(lookup, on, columns)`` triples as for :func:`enrich`.
    All dimensions are measured in one probe job; each is broadcast only when
    its measured size allows.
    """
    sides = {str(i): lookup_side(lookup, on, columns) for i, (lookup, on, columns) in enumerate(dimensions)}
    small = fits_broadcast_many(sides, max_rows, max_bytes)
    out = fact
    for i, (lookup, on, columns) in enumerate(dimensions):
        out = enrich(out, lookup, on, columns, broadcast=small[str(i)])
    return out


def attach(base: DataFrame, key: str, rollups: Iterable[DataFrame]) -> DataFrame:
    """Left-join one-row-per-key roll-ups to ``base``; absent children give NULLs.

    Each roll-up must be grouped on ``key`` so the join cannot fan out. A roll-up
    produced by ``groupBy(key)`` is already hash-partitioned on ``key``, so the
    joins add no shuffle on that side.
    """
    out = base
    for rollup in rollups:
        out = out.join(rollup, on=key, how="left")
    return out


def distinct_key_side(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """The distinct non-NULL values of ``key``; a hot key collapses before the shuffle."""
    col = as_column(key)
    return df.where(col.isNotNull()).select(col.alias(alias or key)).distinct()


def missing_from(left: DataFrame, right: DataFrame, on: str | tuple[str, str]) -> DataFrame:
    """Rows of ``left`` with no match in ``right`` (a left anti-join).

    Rows whose key is NULL never match and are returned. The right side is
    reduced to its distinct keys first.
    """
    left_key, right_key = _key_pair(on)
    keys = distinct_key_side(right, right_key, "__match_key")
    return left.join(keys, as_column(left_key) == F.col("__match_key"), "left_anti")
