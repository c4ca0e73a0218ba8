"""Quality scores learned from trusted documents and unlabelled text alone.

A small network is fitted by the non-negative unbiased risk of positive-unlabelled
learning: trusted documents stand for the good class, unlabelled ones for the mix
of both, and the share of good documents (the class prior) tells the two parts of
the mix apart. The part of the risk that belongs to the bad class is an estimate
that can fall below zero once the network starts to memorise; a step that finds it
there climbs back instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from martforge.llm.text_stats import batch_counts, ratios

#: Trusted and unlabelled documents to learn from, at most so many of each.
SAMPLE_ROWS = 20_000


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The inputs of the network: size-free ratios and the length on a log scale."""
    return np.column_stack([np.log1p(ratios(counts)), np.log1p(counts["n_words"]) / 5])


@dataclass(frozen=True)
class Network:
    """One hidden layer over standardised inputs."""

    centre: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, ...]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the good class for each row."""
        return 1 / (1 + np.exp(-_forward(self.weights, (rows - self.centre) / self.spread)[1]))


def _forward(weights: tuple[np.ndarray, ...], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = weights
    hidden = np.tanh(x @ w1 + b1)
    return hidden, np.clip(hidden @ w2 + b2, -30, 30)


def _slopes(weights: tuple[np.ndarray, ...], x: np.ndarray, hidden: np.ndarray, by_output: np.ndarray) -> list[np.ndarray]:
    """Gradients of all weights, given the slope of the loss by each output."""
    back = np.outer(by_output, weights[2]) * (1 - hidden**2)
    return [x.T @ back, back.sum(0), hidden.T @ by_output, by_output.sum(keepdims=True)]


def train(
    trusted: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 16, steps: int = 300, rate: float = 0.02, seed: int = 5
) -> Network:
    """Minimise the non-negative risk on trusted and unlabelled feature rows."""
    random = np.random.default_rng(seed)
    both = np.concatenate([trusted, unlabelled])
    centre, spread = both.mean(0), both.std(0) + 1e-3
    good, mixed = (trusted - centre) / spread, (unlabelled - centre) / spread
    w = [random.normal(0, 0.5, (both.shape[1], hidden)), np.zeros(hidden), random.normal(0, 0.3, hidden), np.zeros(1)]
    mean, square = [np.zeros_like(x) for x in w], [np.zeros_like(x) for x in w]
    for step in range(1, steps + 1):
        hg, og = _forward(w, good)
        hm, om = _forward(w, mixed)
        pg, pm = 1 / (1 + np.exp(-og)), 1 / (1 + np.exp(-om))
        bad_risk = np.logaddexp(0, om).mean() - prior * np.logaddexp(0, og).mean()
        by_bad = _slopes(w, mixed, hm, pm / len(pm)), _slopes(w, good, hg, -prior * pg / len(pg))
        if bad_risk >= 0:
            by_good = _slopes(w, good, hg, prior * (pg - 1) / len(pg))
            slopes = [a + b + c for a, b, c in zip(by_good, *by_bad, strict=True)]
        else:
            slopes = [-(a + b) for a, b in zip(*by_bad, strict=True)]
        for i, g in enumerate(slopes):
            g = g + 1e-4 * w[i]
            mean[i] = 0.9 * mean[i] + 0.1 * g
            square[i] = 0.99 * square[i] + 0.01 * g * g
            w[i] = w[i] - rate * (1 - step / (steps + 1)) * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)
    return Network(centre, spread, tuple(w))


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Network | None:
    """Learn from the documents that ``labels`` marks good (``quality`` 1) and from unlabelled text.

    The share of good rows among ``labels`` is the class prior. At most ``rows``
    documents of each kind are read, chosen by a hash of their id. None if no
    document is marked good.
    """
    marks = labels.where(F.col("quality").isNotNull())
    by_hash = F.xxhash64("doc_id"), "doc_id"
    trusted = marks.where("quality = 1").select("doc_id").orderBy(*by_hash).limit(rows).dropDuplicates()
    anyone = docs.select("doc_id").orderBy(*by_hash).limit(rows).dropDuplicates()
    chosen = trusted.withColumn("trusted", F.lit(True)).unionByName(anyone.withColumn("trusted", F.lit(False)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features(batch_counts(batch["text"]))
            yield pa.RecordBatch.from_pydict(
                {"trusted": batch["trusted"], "features": pa.FixedSizeListArray.from_arrays(rows.ravel(), rows.shape[1]).cast(pa.list_(pa.float64()))}
            )

    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .mapInArrow(measure, "trusted boolean, features array<double>")
        .limit(4 * rows)
        .toArrow()
    )
    good = sample["trusted"].to_numpy()
    if not good.any():
        return None
    found = np.array(sample["features"].to_pylist())
    prior = marks.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    return train(found[good], found[~good], min(float(prior), 0.99))


def score(docs: DataFrame, network: Network | None, cut: float = 0.3) -> DataFrame:
    """Each document's probability of being good, and whether it reaches ``cut``.

    Null and empty texts are scored as texts without words. Repeated rows each get
    a row; columns other than ``doc_id`` and ``text`` are ignored. Without a network
    (nothing was marked good) every score is 0.5.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = features(batch_counts(batch["text"]))
            scores = network.scores(found) if network else np.full(len(found), 0.5)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": scores, "predicted": (scores >= cut).astype(np.int32)})

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {key}, score double, predicted int")
