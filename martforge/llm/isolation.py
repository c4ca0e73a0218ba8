"""Isolation forest on rule statistics: reject documents that random splits set apart.

Every tree splits the span of each statistic at random places and passes a small
sample of trusted documents down. A document unlike them soon reaches a place
without any, so its path is short. The path length that best parts good from bad
labelled rows becomes the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from martforge.llm.text_stats import COUNTS, batch_counts, ratios

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Labelled documents that the forest and its threshold are fitted on, at most.
SAMPLE_ROWS = 20_000


@dataclass(frozen=True)
class Forest:
    """Trees as arrays; a negative ``feature`` marks a leaf, whose ``value`` is the path length."""

    feature: np.ndarray
    value: np.ndarray
    children: np.ndarray
    depth: int
    threshold: float = 0.0

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """The mean path length of each row over all trees."""
        if not len(rows):
            return np.zeros(0)
        total = np.zeros(len(rows))
        each = np.arange(len(rows))
        for feature, value, children in zip(self.feature, self.value, self.children, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                f = feature[node]
                inner = f >= 0
                if not inner.any():
                    break
                right = rows[each, np.maximum(f, 0)] >= value[node]
                node = np.where(inner, children[node, right.astype(np.int64)], node)
            total += value[node]
        return total / len(self.feature)


def _rest(n: int) -> float:
    """The mean path length still to go among ``n`` documents."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def grow(
    trusted: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 100, sample: int = 256, depth: int = 16, seed: int = 7
) -> Forest:
    """Grow trees over the box from ``low`` to ``high`` on samples of the trusted rows."""
    random = np.random.default_rng(seed)
    grown = []
    for _ in range(trees):
        feature, value, children = [], [], []

        def node(rows: np.ndarray, lo: np.ndarray, hi: np.ndarray, at: int, out=(feature, value, children)) -> int:
            k = len(out[0])
            for part, x in zip(out, (-1, at + _rest(len(rows)), (0, 0)), strict=True):
                part.append(x)
            wide = np.flatnonzero(hi > lo)
            if at < depth and len(rows) > 1 and len(wide):
                f = int(random.choice(wide))
                cut = float(random.uniform(lo[f], hi[f]))
                below, above = hi.copy(), lo.copy()
                below[f] = above[f] = cut
                right = rows[:, f] >= cut
                pair = node(rows[~right], lo, below, at + 1), node(rows[right], above, hi, at + 1)
                out[0][k], out[1][k], out[2][k] = f, cut, pair
            return k

        node(trusted[random.choice(len(trusted), min(sample, len(trusted)), replace=False)], low, high, 0)
        grown.append((feature, value, children))
    size = max(len(f) for f, _, _ in grown)
    fill = [(f + [-1] * (size - len(f)), v + [0.0] * (size - len(v)), c + [(0, 0)] * (size - len(c))) for f, v, c in grown]
    return Forest(*(np.array(part) for part in zip(*fill, strict=True)), depth=depth)


def calibrate(paths: np.ndarray, good: np.ndarray) -> float:
    """The path length that parts good from bad rows with the fewest errors, both kinds weighing alike."""
    if good.all() or not good.any():
        return float(paths.min()) if len(paths) else 0.0
    order = np.argsort(paths, kind="stable")
    p, g = paths[order], good[order]
    lost = np.concatenate([[0], np.cumsum(g)]) / g.sum()
    caught = np.concatenate([[0], np.cumsum(~g)]) / (~g).sum()
    ends = np.concatenate([[p[0] - 1], p, [p[-1] + 1]])
    cuts = (ends[:-1] + ends[1:]) / 2
    whole = np.concatenate([[True], p[1:] > p[:-1], [True]])
    return float(cuts[np.argmax(np.where(whole, caught - lost, -1))])


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> pa.Table:
    """Statistics and quality of at most ``rows`` labelled documents, chosen by a hash of their id."""
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(rows)
        .dropDuplicates(["doc_id"])
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch_counts(batch["text"])
            yield pa.RecordBatch.from_pydict({"quality": batch["quality"], **counts})

    schema = "quality int, " + ", ".join(f"{name} long" for name in COUNTS)
    return texts.mapInArrow(measure, schema).limit(2 * rows).toArrow()


def base_failed(counts: dict[str, np.ndarray], min_words: int = 50, max_repeat_percent: int = 50) -> np.ndarray:
    """Too few words, or too many of them in phrases that the text repeats."""
    return (counts["n_words"] < min_words) | (100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"])


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Forest | None:
    """Fit the forest and its threshold on labelled documents; None without good ones among them.

    Only documents that pass the base rules count, as the forest judges no others.
    """
    sample = labelled_sample(docs, labels, rows)
    counts = {name: sample[name].to_numpy() for name in COUNTS}
    judged = ~base_failed(counts)
    stats, good = ratios(counts)[judged], sample["quality"].to_numpy()[judged] == 1
    if not good.any():
        return None
    forest = grow(stats[good], stats.min(0), stats.max(0))
    return replace(forest, threshold=calibrate(forest.path_lengths(stats), good))


def _judge(texts: pa.Array, forest: Forest | None) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    counts = batch_counts(texts)
    failed = base_failed(counts)
    kept = ~failed
    if forest is not None:
        kept[kept] = forest.path_lengths(ratios(counts)[kept]) >= forest.threshold
    return counts, failed, kept


def verdicts(docs: DataFrame, forest: Forest | None) -> DataFrame:
    """One row per document: its base counts, whether it fails the base rules, and whether it is kept.

    A null or empty text has no words and fails. Repeated rows each get a row.
    Columns of ``docs`` other than ``doc_id`` and ``text`` are ignored. Without a
    forest the base rules decide alone.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, failed, kept = _judge(batch["text"], forest)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], **{name: counts[name] for name in BASE_COUNTS}, "base_failed": failed, "kept": kept}
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, " + ", ".join(f"{name} long" for name in BASE_COUNTS) + ", base_failed boolean, kept boolean"
    return docs.select("doc_id", "text").mapInArrow(judge, schema)


def keep_good(docs: DataFrame, forest: Forest | None) -> DataFrame:
    """The rows of ``docs`` that :func:`verdicts` keeps, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_judge(batch["text"], forest)[2]))

    return docs.mapInArrow(keep, docs.schema)
