"""Pack token sequences of documents into fixed-length sequences with little padding.

Documents longer than a sequence are cut into pieces. Only the histogram of piece
lengths decides the packing: patterns of two or three lengths that fill a sequence
exactly are enumerated, non-negative least squares fits how often each is repeated,
and the rounded counts are laid out. What is left over is packed by best fit. The
plan has one line per pattern and length, however many documents there are; each
piece finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window, functions as F

from martforge.session import checkpoint_root

#: Where byte-level encodings of this family cut a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=2)
def encoding(ranks: bytes, added: tuple[tuple[str, int], ...] = ()) -> tiktoken.Encoding:
    """The encoding of a rank file: one token in base 64 and its id on each line.

    ``added`` are strings that have an id of their own wherever they stand in a text.
    """
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens=dict(added))


def cut(docs: DataFrame, ranks: bytes, size: int, end: int = 0, added: tuple[tuple[str, int], ...] = ()) -> DataFrame:
    """The pieces of every document: its ids and the ``end`` id, cut so that only the first piece may be shorter.

    A null text counts as empty, so its only piece is the ``end`` id.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, added))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoding(*shared.value).encode
        for batch in batches:
            row, piece, start, length, crc = (array("q") for _ in range(5))
            for i, text in enumerate(batch["text"]):
                ids = array("I", ids_of(text.as_py() or "", allowed_special="all"))
                ids.append(end)
                stops = range(len(ids) % size or size, len(ids) + 1, size) if len(ids) > size else (len(ids),)
                first = 0
                for k, stop in enumerate(stops):
                    for column, value in zip((row, piece, start, length, crc), (i, k, first, stop - first, zlib.crc32(ids[first:stop])), strict=True):
                        column.append(value)
                    first = stop
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start), "length": pa.array(length), "ids_crc32": pa.array(crc),
            })

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {key}, {PIECES}")


def patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """Rows of up to three of the given lengths (0 where there are fewer) that add up to ``size``."""
    there = np.zeros(size + 1, dtype=bool)
    there[lengths] = True
    found = [np.array([[size, 0, 0]])] if there[size] else []
    for a in lengths[lengths < size]:
        b = lengths[(lengths <= a) & (lengths <= size - a)]
        c = size - a - b
        whole = (c <= b) & (there[c] | (c == 0))
        found.append(np.column_stack([np.full(whole.sum(), a), b[whole], c[whole]]))
    return np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)


def fit_repeats(rows: np.ndarray, histogram: np.ndarray, rounds: int = 150) -> np.ndarray:
    """How often to repeat each pattern so that the squared gaps to the histogram are least.

    A gap weighs as much as its length, as long pieces are the harder ones to place.

    Coordinate descent from zero: each round moves the patterns with the steepest
    slopes that share no length, never below zero, until no step is worth a repeat.
    """
    repeats = np.zeros(len(rows))
    gap = histogram.astype(np.float64)
    gap[0] = 0.0
    a, b, c = rows.T
    weight = np.arange(len(gap), dtype=np.float64)
    same = weight[rows].sum(1) + 2 * (weight[a] * (a == b) + weight[b] * (b == c) + weight[c] * (a == c))
    for _ in range(rounds):
        step = np.maximum((weight * gap)[rows].sum(1) / same, -repeats)
        top = np.flatnonzero(np.abs(step) >= 0.5)
        if not len(top):
            break
        top = top[np.argsort(-np.abs(step[top]), kind="stable")[:6_000]]
        taken = np.zeros(len(gap), dtype=bool)
        for j in top:
            r = rows[j]
            if not (taken[r] & (r > 0)).any():
                taken[r] = True
                taken[0] = False
                repeats[j] += step[j]
                np.subtract.at(gap, r[r > 0], step[j])
    return repeats


def plan(histogram: np.ndarray, size: int, fitted: float = 0.75) -> np.ndarray:
    """Lay out all pieces: ``histogram[n]`` is the number of pieces of length n.

    Each row places a stretch of equally long pieces: length, first rank, number of
    pieces, pieces per sequence, first sequence, and offset in the sequence.
    """
    left = histogram.astype(np.int64).copy()
    groups: list[tuple[tuple[tuple[int, int], ...], int]] = []
    rows = patterns(np.flatnonzero(left), size)
    if left[size // 2 + 1 :].sum() * size >= (left * np.arange(size + 1)).sum():
        # Pieces over half a sequence alone decide how many there are; a pattern without one would only add to them.
        rows = rows[rows[:, 0] > size // 2]
    repeats = np.floor(fit_repeats(rows, left) * fitted).astype(np.int64)
    for j in np.argsort(-repeats, kind="stable"):
        if repeats[j] <= 0:
            break
        lengths, each = np.unique(rows[j][rows[j] > 0], return_counts=True)
        times = min(int(repeats[j]), int((left[lengths] // each).min()))
        if times:
            left[lengths] -= times * each
            groups.append((tuple(zip(lengths.tolist(), each.tolist(), strict=True)), times))
    groups += best_fit(left, size)
    out, rank, sequence = [], defaultdict(int), 0
    for parts, times in groups:
        offset = 0
        for length, each in parts:
            out.append((length, rank[length], times * each, each, sequence, offset))
            rank[length] += times * each
            offset += length * each
        sequence += times
    return np.array(sorted(out), dtype=np.int64).reshape(-1, 6)


def best_fit(left: np.ndarray, size: int) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Best-fit packing, longest first, of equal pieces together: sequences with the same parts are one entry."""
    open_ = defaultdict(list)  # free space -> (parts, number of sequences)
    for length in np.flatnonzero(left)[::-1].tolist():
        todo = int(left[length])
        for free in range(length, size):
            while todo and open_[free]:
                parts, times = open_[free].pop()
                each = min(free // length, max(1, todo // times))
                used = min(times, todo // each)
                if used < times:
                    open_[free].append((parts, times - used))
                open_[free - each * length].append(((*parts, (length, each)), used))
                todo -= used * each
        each = size // length
        for n, times in ((each, todo // each), (todo % each, 1)):
            if n and times:
                open_[size - n * length].append((((length, n),), times))
    return [group for groups in open_.values() for group in groups]


def pack(docs: DataFrame, ranks: bytes, size: int = 2048, end: int = 0, added: tuple[tuple[str, int], ...] = ()) -> DataFrame:
    """One row per piece of every document, with the sequence that holds it and the offset there.

    ``ranks`` is the content of a rank file, ``added`` the strings with ids beside it. Pieces fill a sequence from offset 0
    without gaps. Repeated rows are packed like any others; an empty table gives no
    sequences; columns other than ``doc_id`` and ``text`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    pieces = cut(docs, ranks, size, end, added).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = pieces.groupBy("length", "_part").agg(F.count("*").alias("_n")).checkpoint()
    histogram = np.zeros(size + 1, dtype=np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("_n")).collect():
        histogram[length] = n
    layout = docs.sparkSession.sparkContext.broadcast(plan(histogram, size))

    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    inside = Window.partitionBy("length", "_part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.join(starts, ["length", "_part"]).withColumn("_rank", F.col("_start") + F.row_number().over(inside) - 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = layout.value
        begins = lines[:, 0] << 48 | lines[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["_rank"].to_numpy()
            _, first, _, each, sequence, offset = lines[np.searchsorted(begins, length << 48 | rank, side="right") - 1].T
            columns = {name: batch[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
            columns["sequence_id"] = sequence + (rank - first) // each
            columns["offset"] = offset + (rank - first) % each * length
            yield pa.RecordBatch.from_pydict(columns)

    key = docs.schema["doc_id"].dataType.simpleString()
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "_rank").mapInArrow(
        place, f"doc_id {key}, {PIECES}, sequence_id long, offset long"
    )
