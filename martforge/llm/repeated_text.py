"""Remove every passage of a given length that occurs more than once.

The index is a family of sparse suffix arrays. Not every suffix is kept, but those
whose beginning is the smallest by hash among its neighbours: whatever stands around
a passage, both of its copies keep the same suffix. New batches of documents are
sorted by the beginnings of their suffixes, merge-scanned against the existing levels
for beginnings that both hold, and merged with levels of equal size, so that each
entry is rewritten a logarithmic number of times.

Only around suffixes with a repeated beginning the text itself is compared, as far as a
passage may reach: passages are counted by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from martforge.llm.scratch import Scratch, shuffles_freed
from martforge.llm.textblocks import TextBlock, blocks, mix, prefix_hashes, span_hashes, window_hashes
from martforge.llm.url_cascade import Bloom, ListTooLong, fill
from martforge.session import checkpoint_root

#: Bytes at the beginning of a suffix by which the arrays are sorted.
KEY_BYTES = 64
#: Texts of about so many bytes are searched at once; their hashes fit in a processor's cache.
SEARCHED_BYTES = 100_000
#: Texts around a key that more of them share aren't compared in pairs, which would take the square of their number.
MAX_COMPARED = 200
#: About so many texts are compared in one group of keys.
GROUP_ROWS = 4000
#: Passages that begin so near to each other are first looked up by what they have in common.
STEP = 16


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def suffixes(block: TextBlock, prefix: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and keys of the kept suffixes in a block: every passage of ``length`` bytes begins or holds one.

    ``prefix`` are the running hashes of the block.
    """
    if len(block.data) < length:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    keys = window_hashes(prefix, KEY_BYTES)
    width = length - KEY_BYTES + 1
    least = _slide(keys, width, np.minimum)
    for end in block.bounds[1:-1].tolist():  # what reaches into the next text is no passage
        least[max(0, end - length + 1) : end] = 0
    kept = np.flatnonzero(_slide(np.pad(least, width - 1), width, np.maximum) == keys)
    return kept, keys[kept]


def sorted_keys(docs: DataFrame, length: int) -> DataFrame:
    """The suffix array of a batch: its keys in order, with the number of suffixes that begin so."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [suffixes(block, prefix_hashes(block.data), length)[1] for block in blocks(batch["text"], SEARCHED_BYTES)]
            keys, counts = np.unique(np.concatenate([*found, np.zeros(0, dtype=np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "n": counts})

    return docs.select("text").mapInArrow(read, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


class SuffixLevels:
    """Suffix arrays of past batches; a level of rank r holds 2**r batches."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, batch: DataFrame) -> DataFrame:
        """Take in the sorted keys of a batch; returns those that it holds twice or shares with a level."""
        batch = batch.checkpoint()
        found = batch.where("n > 1").select("key")
        for _, level in self.levels:
            found = found.union(batch.join(level, "key", "left_semi").select("key"))
        found = found.distinct().checkpoint()
        rank = 0
        while self.levels and self.levels[-1][0] == rank:
            older = self.levels.pop()[1]
            batch = older.union(batch).groupBy("key").agg(F.sum("n").alias("n")).checkpoint()
            rank += 1
        self.levels.append((rank, batch))
        return found


def _surroundings(docs: DataFrame, repeated: Bloom | None, length: int) -> DataFrame:
    """The text around each suffix with a repeated key, as far as a passage that holds the key may reach.

    Equal surroundings in one document share a row. ``lead`` bytes stand before the key.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _found(batch, repeated, length, True)

    return docs.select("owner", "text").mapInArrow(read, "owner long, around_id long, places array<int>, key long, lead int, around binary")


def _places(docs: DataFrame, repeated: Bloom | None, length: int) -> DataFrame:
    """Where each document holds the surroundings of :func:`_surroundings`, without their texts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _found(batch, repeated, length, False)

    return docs.select("owner", "text").mapInArrow(read, "owner long, around_id long, places array<int>")


def _found(batch: pa.RecordBatch, repeated: Bloom | None, length: int, texts: bool) -> Iterator[pa.RecordBatch]:
    owners = batch["owner"].to_numpy()
    for block in blocks(batch["text"], SEARCHED_BYTES):
        prefix = prefix_hashes(block.data)
        at, keys = suffixes(block, prefix, length)
        if repeated is not None:
            seen = repeated.passes(keys.view(np.int64))
            at, keys = at[seen], keys[seen]
        text = np.searchsorted(block.bounds, at, side="right") - 1
        start = np.maximum(at - (length - KEY_BYTES), block.bounds[text])
        end = np.minimum(at + length, block.bounds[text + 1])
        lead = at - start
        ids = mix(span_hashes(prefix, start, end) ^ mix(lead.astype(np.uint64)))
        order = np.lexsort((at, ids, text))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(ids[order]) != 0) | (np.diff(text[order]) != 0)
        first = order[new]
        bounds = pa.array(np.append(np.flatnonzero(new), len(order)), pa.int32())
        columns = {
            "owner": owners[block.first + text[first]], "around_id": ids[first].view(np.int64),
            "places": pa.ListArray.from_arrays(bounds, pa.array((at - block.bounds[text])[order], pa.int32())),
        }
        if texts:
            whole = block.data.tobytes()
            around = [whole[a:b] for a, b in zip(start[first].tolist(), end[first].tolist(), strict=True)]
            columns |= {"key": keys[first].view(np.int64), "lead": lead[first].astype(np.int32), "around": pa.array(around, pa.binary())}
        yield pa.RecordBatch.from_pydict(columns)


def _passages(rows: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """The passages in each row of surroundings whose smallest key is the row's own.

    All copies of a passage have the same smallest key, so they are found under it.
    Returns the row of each passage, the bytes that stand before the key in it, its hash,
    and the hash of what it has in common with the others of its ``STEP``.
    """
    texts = rows["around"].to_pylist()
    sizes, lead = np.array([len(t) for t in texts]), rows["lead"].to_numpy()
    prefix = prefix_hashes(np.frombuffer(b"".join(texts), dtype=np.uint8))
    least = _slide(window_hashes(prefix, KEY_BYTES), length - KEY_BYTES + 1, np.minimum)
    counts = sizes - length + 1
    row = np.repeat(np.arange(len(texts)), counts)
    begin = np.cumsum(sizes) - sizes
    start = np.arange(len(row)) + (begin - (np.cumsum(counts) - counts))[row]
    own = least[start] == rows["key"].to_numpy().view(np.uint64)[row]
    row, start = row[own], start[own]
    key = (begin + lead)[row]
    before = key - start
    low = before // STEP * STEP
    high = np.minimum(low + STEP - 1, length - KEY_BYTES)
    # A passage that holds the key twice is found once for each, so its place is part of the hash.
    passage = span_hashes(prefix, start, start + length) ^ before.astype(np.uint64)
    return row, before, passage, span_hashes(prefix, key - low, key + length - high) ^ low.astype(np.uint64)


def _common(different: DataFrame, length: int) -> Bloom | None:
    """A filter of what passages of a step have in common, if it occurs in different surroundings."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows = batch.slice(first, 1000)
                row, _, _, common = _passages(rows, length)
                new = np.ones(len(row), dtype=bool)
                new[1:] = (row[1:] != row[:-1]) | (common[1:] != common[:-1])
                yield pa.RecordBatch.from_pydict({"key": common[new].view(np.int64), "n": rows["n"].take(pa.array(row[new]))})

    found = different.select("key", "lead", "around", "n").mapInArrow(read, "key long, n long").groupBy("key")
    shared = found.agg(F.count("*").alias("all"), F.min("n").alias("least")).where("all > 1 AND least = 1").select("key").checkpoint()
    try:
        return fill(shared, shared.count(), 8)
    except ListTooLong:
        return None


def _agreements(rows: pa.Table, length: int) -> pa.Table:
    """How far each text agrees with others around the same key, where that makes up a passage.

    Texts are laid under each other with their keys in the same place and compared byte for byte.
    """
    rows = rows.sort_by("key")
    reach = length - KEY_BYTES
    keys, lead = rows["key"].to_numpy(), rows["lead"].to_numpy()
    texts = rows["around"].to_pylist()
    lines = np.zeros((len(texts), reach + length), dtype=np.uint8)
    for line, text, at in zip(lines, texts, (reach - lead).tolist(), strict=True):
        line[at : at + len(text)] = np.frombuffer(text, dtype=np.uint8)
    room = np.array([len(t) for t in texts]) - lead
    before, after = np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=np.int64)
    for step in range(1, len(keys)):
        one = np.flatnonzero(keys[step:] == keys[:-step])
        if not len(one):
            break
        for i in np.array_split(one, len(one) // GROUP_ROWS + 1):
            j = i + step
            differ = np.ones((len(i), reach + length + 2), dtype=bool)  # a difference at both ends
            np.not_equal(lines[i], lines[j], out=differ[:, 1:-1])
            left = np.minimum(differ[:, reach::-1].argmax(axis=1), np.minimum(lead[i], lead[j]))
            right = np.minimum(differ[:, reach + 1 :].argmax(axis=1), np.minimum(room[i], room[j]))
            common = left + right >= length
            for k in (i[common], j[common]):
                before[k] = np.maximum(before[k], left[common])
                after[k] = np.maximum(after[k], right[common])
    found = (after > 0) & (rows["n"].to_numpy() == 1)
    return pa.table({"around_id": rows["around_id"].filter(pa.array(found)), "before": before[found].astype(np.int32), "after": after[found].astype(np.int32)})


def _counted(different: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """The same for keys with very many surroundings, by counting each passage, so that they need not meet in one task."""
    common = _common(different, length)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows = batch.slice(first, 1000)
                row, before, passage, shared = _passages(rows, length)
                if common is not None:
                    kept = common.passes(shared.view(np.int64))
                    row, before, passage = row[kept], before[kept], passage[kept]
                at = pa.array(row)
                yield pa.RecordBatch.from_pydict({
                    "passage": passage.view(np.int64), "n": rows["n"].take(at),
                    "around_id": rows["around_id"].take(at), "before": before.astype(np.int32),
                })

    found = different.select("key", "around_id", "lead", "around", "n").mapInArrow(read, "passage long, n long, around_id long, before int")
    passages = scratch.store("passages", found)
    repeated = passages.groupBy("passage").agg(F.sum("n").alias("all")).where("all > 1").select("passage")
    parts = passages.where("n = 1").join(repeated, "passage").groupBy("around_id")
    return parts.agg(F.max("before").alias("before"), (length - F.min("before")).alias("after"))


def _stretches(around: DataFrame, length: int) -> DataFrame:
    """How far repeated passages reach around the key, as bytes before its start and after it.

    All passages hold the key, so their union is one stretch. Surroundings that occur
    twice are repeated as a whole; others are compared with those of the same key.
    """
    scratch = Scratch(around.sparkSession, "surroundings")
    texts = around.groupBy("key", "around_id").agg(F.first("lead").alias("lead"), F.first("around").alias("around"), F.sum(F.size("places")).alias("n"))
    different = scratch.store("surroundings", texts.where(F.octet_length("around") >= length))
    frequent = scratch.store("frequent", different.groupBy("key").agg(F.count("*").alias("all")).where(F.col("all") > MAX_COMPARED).select("key"))
    groups = different.count() // GROUP_ROWS + 1
    few = different.join(frequent, "key", "left_anti").groupBy(F.pmod(F.xxhash64("key"), F.lit(groups)))
    compared = few.applyInArrow(lambda rows: _agreements(rows, length), "around_id long, before int, after int")
    counted = _counted(different.join(frequent, "key", "left_semi"), length, scratch)
    whole = different.where("n > 1").select("around_id", F.col("lead").alias("before"), (F.octet_length("around") - F.col("lead")).alias("after"))
    return whole.union(compared).union(counted)


def remove_repeats(docs: DataFrame, length: int = 200, batches: int = 4) -> DataFrame:
    """``docs`` with ``kept`` (the bytes left of each text), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere
    else, in the same document or another one; the first copy goes, too. Null texts
    count as empty; a repeated row counts as a copy. Only ``doc_id`` and the results
    are returned.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("owner"))
    with shuffles_freed(docs.sparkSession):
        levels, found = SuffixLevels(), []
        for i in range(batches):
            found.append(levels.add(sorted_keys(rows.where(F.pmod("owner", F.lit(batches)) == i), length)))
        repeated = found[0]
        for more in found[1:]:
            repeated = repeated.union(more)
        repeated = repeated.distinct()
        try:
            known = fill(repeated, repeated.count(), 7)
        except ListTooLong:
            known = None
        reach = _stretches(_surroundings(rows, known, length), length)
        places = _places(rows, known, length).distinct().join(reach, "around_id")
        spans = Scratch(docs.sparkSession, "spans").store("spans", (
            places.select("owner", F.explode("places").alias("p"), "before", "after")
            .groupBy("owner").agg(F.collect_set(F.struct((F.col("p") - F.col("before")).alias("a"), (F.col("p") + F.col("after")).alias("b"))).alias("spans"))
        ))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, runs = [], [], [], []
            for text, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist(), strict=True):
                text, parts, last, gone, n = text or b"", [], 0, 0, 0
                end = -1
                for a, b in sorted((s["a"], s["b"]) for s in spans or ()):
                    if a > end:
                        parts.append(text[last:a])
                        n += 1
                        end = a
                    if b > end:
                        gone += b - end
                        end = last = b
                parts.append(text[last:])
                kept.append(b"".join(parts))
                sizes.append(len(text))
                removed.append(gone)
                runs.append(n)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(sizes, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64()),
            })

    key = docs.schema["doc_id"].dataType.simpleString()
    return rows.join(spans, "owner", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, f"doc_id {key}, kept binary, n_bytes long, n_removed long, n_spans long"
    )
