"""A text quality classifier learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning: no text is known to be bad. With an estimate of the share of good
texts among the unlabelled (the class prior), the risk of a score on bad texts is what remains
of the unlabelled risk once the good texts' part is taken off. That rest is kept from going
below zero, which would be overfitting.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyframe.llm.labelled import held_out, sampled
from tallyframe.llm.vectors import matrix
from tallyframe.llm.words import hash_words, in_parts
from tallyframe.sources.tables import table_path

TRAINING_ROWS = 15_000
THRESHOLD = 0.3


@dataclass(frozen=True)
class TextModel:
    """A small network over standardised text measures; ``prior`` is the estimated share of good texts."""

    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    prior: float

    def score(self, measures: np.ndarray) -> np.ndarray:
        first, bias, last, end = self.layers
        hidden = np.tanh(np.clip((measures - self.mean) / self.scale, -8, 8) @ first + bias)
        return 1 / (1 + np.exp(-np.clip(hidden @ last + end, -40, 40)))


def measure(texts: pa.Array) -> np.ndarray:
    """One row of measures per text: how often each kind of character occurs, and how words repeat and vary."""
    hashes, bounds = hash_words(texts)
    kind = np.arange(256)
    kind[(kind >= 97) & (kind <= 122)] = 97
    kind[(kind >= 65) & (kind <= 90)] = 65
    kind[(kind >= 48) & (kind <= 57)] = 48
    kind[kind >= 128] = 128
    kinds, kind = np.unique(kind, return_inverse=True)
    rows = np.zeros((len(texts), len(kinds) + 6))
    for i, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        own = hashes[bounds[i]:bounds[i + 1]]
        if not len(own):
            continue
        share = np.bincount(kind, np.bincount(np.frombuffer(text, np.uint8), minlength=256), len(kinds)) / len(text)
        counts = np.unique(own, return_counts=True)[1]
        rows[i, :len(kinds)] = np.sqrt(share)
        rows[i, len(kinds):] = (
            np.log1p(len(own)), len(text) / len(own) / 10, len(counts) / len(own), counts.max() / len(own),
            np.mean(own[1:] == own[:-1]) if len(own) > 1 else 0.0, np.log1p(text.count(b"\n")) / np.log1p(len(own)))
    return rows


def measures(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([row for part in in_parts(texts) for row in measure(part)], pa.list_(pa.float64()))

    return run(text)


def _train(good: np.ndarray, mixed: np.ndarray, prior: float, rounds: int, hidden: int = 12) -> TextModel:
    """Minimise the non-negative unbiased risk with the sigmoid loss, in batches."""
    rng = np.random.default_rng(7)
    mean, scale = mixed.mean(0), mixed.std(0) + 1e-3
    inputs = [np.clip((x - mean) / scale, -8, 8) for x in (good, mixed)]
    layers = [rng.normal(0, 0.3, (mixed.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.3, hidden), np.zeros(1)]
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in layers]
    for step in range(1, rounds + 1):
        good_x, mixed_x = (x[rng.integers(0, len(x), 4096)] for x in inputs)
        passed = [(x, np.tanh(x @ layers[0] + layers[1])) for x in (good_x, mixed_x)]
        good_p, mixed_p = (1 / (1 + np.exp(-np.clip(h @ layers[2] + layers[3], -40, 40))) for _, h in passed)
        good_d, mixed_d = (p * (1 - p) / len(p) for p in (good_p, mixed_p))
        if mixed_p.mean() - prior * good_p.mean() >= -0.01:
            slopes = -2 * prior * good_d, mixed_d
        else:  # the risk on bad texts can't be negative: undo the overfitting
            slopes = prior * good_d, -mixed_d
        grads = [1e-4 * layers[0], 0, 1e-4 * layers[2], 0]
        for (x, h), slope in zip(passed, slopes):
            back = np.outer(slope, layers[2]) * (1 - h**2)
            for i, g in enumerate((x.T @ back, back.sum(0), h.T @ slope, slope.sum(keepdims=True))):
                grads[i] = grads[i] + g
        for layer, moment, grad in zip(layers, moments, grads):
            moment[0] = 0.9 * moment[0] + 0.1 * grad
            moment[1] = 0.99 * moment[1] + 0.01 * grad**2
            layer -= 0.01 * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8)
    return TextModel(mean, scale, tuple(layers), prior)


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts in a mixed sample, from scores of both.

    Over the best-scored part, nearly all mixed texts are good, so the ratio of the two parts' sizes is
    the share. The part is chosen by the least ratio, with a margin for the chance error of small parts.
    """
    bound, share = np.inf, 1.0
    for cut in np.quantile(good, np.linspace(0.02, 0.8, 40)):
        of_good, of_mixed = np.mean(good >= cut), np.mean(mixed >= cut)
        margin = np.sqrt(np.log(20) / 2 / len(good)) + np.sqrt(np.log(20) / 2 / len(mixed))
        if of_good and (of_mixed + margin) / of_good < bound:
            bound, share = (of_mixed + margin) / of_good, of_mixed / of_good
    return float(min(share, 1.0))


def fit(good: np.ndarray, mixed: np.ndarray, rounds: int = 1000) -> TextModel:
    """Fit on measures of trusted good texts and of unlabelled texts.

    The class prior is estimated on halves that a first model has not seen. Without any good or any
    unlabelled text, every score is 0.5.
    """
    width = len(measure(pa.array([""]))[0])
    if not len(good) or not len(mixed):
        return TextModel(np.zeros(width), np.ones(width), (np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(1)), 0.5)
    first = _train(good[::2], mixed[::2], 0.5, rounds // 2)
    prior = estimate_prior(first.score(good[1::2]), first.score(mixed[1::2])) if min(len(good), len(mixed)) > 1 else 0.5
    return _train(good, mixed, min(prior, 0.98), rounds)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> TextModel:
    """Fit on at most ``rows`` documents labelled good and as many unlabelled ones, none of the held-out fold."""
    ours = docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text")
    trusted = sampled(labels.where((F.col("quality") == 1) & ~held_out(F.col("doc_id"))).select("doc_id"), rows)
    mixed = sampled(ours.select("doc_id"), rows)

    def collect(ids: DataFrame) -> np.ndarray:
        return matrix(ours.join(ids, "doc_id").select(measures(F.col("text")).alias("m")).toArrow()["m"])

    return fit(collect(trusted), collect(mixed))


def quality(text: Column, model: TextModel) -> Column:
    """Score from 0 to 1 of each whole text, higher for better texts; null, empty and blank texts share one score."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([model.score(measure(part)) for part in in_parts(texts)]))

    return run(text)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a model of the trusted ones outside the held-out fold."""
    docs = spark.read.parquet(table_path(root, "documents"))
    model = train(docs, spark.read.parquet(table_path(root, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality(F.col("text"), model).alias("score"))
    return scored.select("*", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
