"""Words, lines and hashes of many texts at once, on their UTF-8 bytes.

An Arrow string column already holds its texts as one run of bytes, so a few
numpy operations find the words of a whole batch. Batches are cut into blocks of
about ``BLOCK_BYTES`` (a longer text is a block of its own), which bounds the
memory of a task whatever the number of rows in a batch.

A word is a run of bytes other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 500_000

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_PLACES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (each value keeps a result of its own)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, ``size`` of each."""
    out = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


class TextBlock:
    """Some texts of a batch: ``data`` is their bytes, text i is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int):
        self.data, self.bounds, self.first = data, bounds, first

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()

    def totals(self, marks: np.ndarray) -> np.ndarray:
        """How many of the marked bytes each text holds."""
        at = np.flatnonzero(marks)
        return np.diff(np.searchsorted(at, self.bounds))

    def words(self, data: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte and end of every word, and the number of words in each text."""
        inside = IS_WORD[self.data if data is None else data]
        before = np.zeros(len(inside), dtype=bool)
        before[1:] = inside[:-1]
        edges = self.bounds[:-1]
        before[edges[edges < len(inside)]] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.zeros(len(inside), dtype=bool)
        after[:-1] = inside[1:]
        edges = self.bounds[1:]
        after[edges[edges > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        return starts, ends, np.diff(np.searchsorted(starts, self.bounds))


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut an Arrow string array into blocks; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, side="right")) - 1)
        yield TextBlock(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i], i)
        i = j


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running hashes from which :func:`span_hashes` reads the hash of any span."""
    power, _ = _powers(_table_size(len(data)))
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans; equal spans have equal hashes wherever they stand."""
    _, inverse = _powers(_table_size(len(prefix) - 1))
    return mix((prefix[ends] - prefix[starts]) * inverse[starts])


def window_hashes(prefix: np.ndarray, width: int) -> np.ndarray:
    """What :func:`span_hashes` returns for the spans of ``width`` bytes that start at each byte, one after the other."""
    _, inverse = _powers(_table_size(len(prefix) - 1))
    sums = prefix[width:] - prefix[: max(0, len(prefix) - width)]
    sums *= inverse[: len(sums)]
    return mix(sums)


def _table_size(n: int) -> int:
    return max(BLOCK_BYTES, 1 << max(0, n - 1).bit_length() if n > BLOCK_BYTES else 0) + 1


def gram_hashes(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one text, and the place of each run's first word."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    size = len(words) - n + 1
    total = np.zeros(size, dtype=np.uint64)
    for k in range(n):
        total += words[k : k + size] * _PLACES[k]
    whole = np.ones(size, dtype=bool)
    last = np.cumsum(counts)
    for k in range(1, n):  # runs that start so near to the end of a text reach into the next one
        at = last - k
        whole[at[(at >= 0) & (at < size) & (counts >= k)]] = False
    first = np.flatnonzero(whole)
    return mix(total[first]), first
