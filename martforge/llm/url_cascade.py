"""Judge web addresses by a list of hosts and paths, without a join.

A rule names a host and the beginning of a path; it fits the host and all its
subdomains. From each address the keys that a rule could name are formed, and a
cascade of Bloom filters tells which of them are listed: the first filter holds the
listed keys, the second those keys of the corpus that pass the first by mistake, the
third the listed keys that pass the second, and so on until nobody is mistaken. For
keys of the corpus the answer is exact, and only the filters travel to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from martforge.llm.textblocks import mix
from martforge.session import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bits for each key of a filter, and places that a key marks in it.
BITS_PER_KEY, PLACES = 12, 4
#: A filter beyond this size would be too large to send to every task.
MAX_FILTER_BITS = 2**31


class ListTooLong(ValueError):
    """Raised if a list of rules needs a filter that is too large to send to every task."""


@dataclass(frozen=True)
class Bloom:
    """Words of 64 bits and the salt that sets this level's places apart from the others'."""

    words: np.ndarray
    salt: int

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The bits that each key marks, one row per key."""
        salts = np.arange(PLACES, dtype=np.uint64) + np.uint64(self.salt * PLACES + 1)
        return mix(keys.astype(np.uint64)[:, None] ^ mix(salts)[None, :]) % np.uint64(len(self.words) * 64)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        at = self.places(keys)
        return ((self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=1)


def fill(keys: DataFrame, count: int, salt: int) -> Bloom:
    """A filter of ``keys`` (one long column, ``key``); the tasks set its bits, the driver gets the words."""
    bits = max(256, BITS_PER_KEY * count)
    if bits > MAX_FILTER_BITS:
        raise ListTooLong(f"{count} keys need a filter of {bits} bits")
    empty = Bloom(np.zeros((bits + 63) // 64, dtype=np.uint64), salt)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = empty.places(batch["key"].to_numpy(zero_copy_only=False)).ravel()
            ones = np.uint64(1) << (at & np.uint64(63))
            yield pa.RecordBatch.from_pydict({"word": (at >> np.uint64(6)).astype(np.int64), "bits": ones.view(np.int64)})

    marked = keys.mapInArrow(mark, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = empty.words.copy()
    words[marked["word"].to_numpy()] = marked["bits"].to_numpy().view(np.uint64)
    return Bloom(words, salt)


def _passing(keys: DataFrame, level: Bloom) -> DataFrame:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(level.passes(batch["key"].to_numpy(zero_copy_only=False))))

    return keys.mapInArrow(keep, "key long")


def build(listed: DataFrame, universe: DataFrame, salt: int = 0) -> list[Bloom]:
    """Filters that tell listed keys from all others of ``universe``; both have one long column, ``key``."""
    checkpoint_root(listed.sparkSession)
    inside = listed.distinct().checkpoint()
    count = inside.count()
    levels: list[Bloom] = []
    outside = None
    while count:
        levels.append(fill(inside, count, salt + len(levels)))
        others = universe if outside is None else outside
        mistaken = _passing(others, levels[-1]).distinct()
        if outside is None:
            mistaken = mistaken.join(inside, "key", "left_anti")
        inside, outside = mistaken.checkpoint(), inside
        count = inside.count()
    return levels


def listed(levels: list[Bloom], keys: np.ndarray) -> np.ndarray:
    """Which keys are listed: those that first fail at a level of mistaken keys, or never at a level of listed ones."""
    found = np.zeros(len(keys), dtype=bool)
    left = np.arange(len(keys))
    for depth, level in enumerate(levels):
        passed = level.passes(keys[left])
        found[left[~passed]] = depth % 2 == 1
        left = left[passed]
    found[left] = len(levels) % 2 == 1
    return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def judge(pages: DataFrame, rules: DataFrame, key: str = "page_id", default: str = "allow") -> DataFrame:
    """The rule that decides each address, and its verdict.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block; a rule listed
    as both blocks). The longest rule that fits wins; an address that none fits gets
    a null ``rule`` and the ``default`` verdict. A null address, or one without
    ``://``, has an empty host and path. Repeated rows each get a row; columns of
    ``pages`` other than ``key`` and ``url`` are ignored.
    """
    rules = rules.select(F.col("host").alias("h"), F.col("path").alias("p"), "verdict").dropna()
    shapes = rules.select(_labels(F.col("h")), F.length("p")).distinct().collect()
    host, path = host_and_path(F.col("url"))
    parts = pages.select(key, F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    candidates = [
        F.when(
            (_labels(F.col("host")) >= labels) & (F.length("path") >= length),
            F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)),
        )
        for labels, length in sorted(map(tuple, shapes))
    ]
    if not candidates:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    by_length = F.array_sort(
        F.transform(F.array_distinct(F.array_compact(F.array(*candidates))), lambda k: F.struct(-F.length(k), k.alias("k")))
    )
    keyed = parts.withColumn("_keys", by_length.getField("k"))
    hashes = F.transform("_keys", lambda k: F.xxhash64(k))
    universe = keyed.select(F.explode(hashes).alias("key"))
    of = {
        verdict: build(rules.where(F.col("verdict") == verdict).select(F.xxhash64(F.concat("h", "p")).alias("key")), universe, salt)
        for salt, verdict in ((0, "block"), (1000, "allow"))
    }

    @F.pandas_udf("int")
    def first_listed(keys: pd.Series) -> pd.Series:
        """Twice the place (from 1) of the first listed key, plus 1 if it blocks; 0 if none is listed."""
        sizes = keys.str.len().to_numpy()
        found = np.zeros(len(keys), dtype=np.int32)
        if sizes.sum():
            flat = np.concatenate(keys.to_list()).astype(np.int64)
            block, allow = listed(of["block"], flat), listed(of["allow"], flat)
            place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
            row = np.repeat(np.arange(len(keys)), sizes)
            hit = np.flatnonzero(block | allow)[::-1]
            found[row[hit]] = 2 * place[hit] + block[hit]
        return pd.Series(found)

    place = F.shiftright("_found", 1)
    return (
        keyed.withColumn("_found", first_listed(hashes))
        .withColumn("rule", F.when(place > 0, F.get("_keys", place - 1)))
        .withColumn("verdict", F.when(place == 0, default).when(F.col("_found") % 2 == 1, "block").otherwise("allow"))
        .drop("_keys", "_found")
    )
