"""Rule statistics of whole texts: lengths, symbols, repeated lines and repeated phrases."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from martforge.llm.textblocks import TextBlock, blocks, gram_hashes, mix, prefix_hashes, span_hashes

#: Characters that count as symbols.
SYMBOLS = b"#*$%&|<>"

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_chars", "n_upper", "n_digits", "n_marks", "n_distinct_words", "n_short_words",
)


def _marks(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_SYMBOL = _marks(SYMBOLS)
_UPPER = _marks(bytes(range(65, 91)))
_DIGIT = _marks(b"0123456789")
_MARK = _marks(b"!?.,;:\"'()[]{}=/\\_@+~^`-")
_FIRST_BYTE = np.ones(256, dtype=bool)
_FIRST_BYTE[0x80:0xC0] = False


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur at least twice."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def _by_text(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Keys that are equal only within one text."""
    return keys ^ mix(owner.astype(np.uint64) + np.uint64(1))


def block_counts(block: TextBlock) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text of a block."""
    data, bounds, n = block.data, block.bounds, len(block)
    starts, ends, words = block.words()
    inside = np.zeros(len(data) + 1, dtype=np.int32)
    np.cumsum(_FIRST_BYTE[data], out=inside[1:])
    lengths = inside[ends] - inside[starts]
    owner = np.repeat(np.arange(n), words)
    prefix = prefix_hashes(data)
    hashes = span_hashes(prefix, starts, ends)

    grams, first = gram_hashes(hashes, words, 3)
    again = first[_repeated(_by_text(grams, owner[first]))]
    covered = np.zeros(len(hashes), dtype=bool)
    for k in range(3):
        covered[again + k] = True

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    texts = np.searchsorted(bounds, np.concatenate([bounds[:-1], breaks]), side="right") - 1
    texts[:n] = np.arange(n)
    texts = np.sort(texts)
    line_ends = np.empty_like(line_starts)
    line_ends[:-1] = line_starts[1:] - 1
    last = np.flatnonzero(np.diff(texts, append=n))
    line_ends[last] = bounds[texts[last] + 1]
    full = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_text = texts[full]
    lines = np.bincount(line_text, minlength=n)
    keys, where = np.unique(
        _by_text(span_hashes(prefix, line_starts[full], line_ends[full]), line_text), return_index=True
    )
    vocabulary = np.unique(_by_text(hashes, owner), return_index=True)[1]
    return {
        "n_words": words,
        "word_chars": np.bincount(owner, lengths, minlength=n).astype(np.int64),
        "n_symbols": block.totals(_SYMBOL[data]),
        "n_dup_lines": lines - np.bincount(line_text[where], minlength=n),
        "n_repeat_words": np.bincount(owner[covered], minlength=n),
        "n_lines": lines,
        "n_chars": inside[bounds[1:]] - inside[bounds[:-1]],
        "n_upper": block.totals(_UPPER[data]),
        "n_digits": block.totals(_DIGIT[data]),
        "n_marks": block.totals(_MARK[data]),
        "n_distinct_words": np.bincount(owner[vocabulary], minlength=n),
        "n_short_words": np.bincount(owner[lengths <= 3], minlength=n),
    }


def batch_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text of an Arrow string array."""
    parts = [block_counts(block) for block in blocks(texts)]
    return {
        name: np.concatenate([p[name] for p in parts]).astype(np.int64) if parts else np.zeros(0, dtype=np.int64)
        for name in COUNTS
    }


def ratios(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row of size-free features for each text, from its counts."""
    words = np.maximum(counts["n_words"], 1)
    chars = np.maximum(counts["word_chars"], 1)
    return np.column_stack([
        counts["word_chars"] / words,
        counts["n_symbols"] / words,
        counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
        counts["n_repeat_words"] / words,
        counts["n_upper"] / chars,
        counts["n_digits"] / chars,
        counts["n_marks"] / words,
        counts["n_distinct_words"] / words**0.9,
        counts["n_short_words"] / words,
    ]).astype(np.float64)

