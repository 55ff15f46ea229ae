"""A toxicity classifier that does not hold the mention of a group against a text.

A logistic model over the words and word stems of a text, fitted on labelled documents. Each training text that
names a group (a religion, a gender, a nationality ...) is also read with the names swapped for
others of the same kind, and the fit is penalised for any change of the score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyframe.llm.labelled import held_out, sampled
from tallyframe.llm.words import NON_LETTERS, hash_words, in_parts
from tallyframe.sources.tables import table_path

#: Names of groups, by kind and language; those of one line can stand for each other.
IDENTITY_TERMS = (
    "women men", "woman man", "girls boys", "female male", "wife husband",
    "christian muslim jewish hindu buddhist", "christians muslims jews hindus buddhists",
    "black white asian latino arab", "african european american chinese indian",
    "gay straight lesbian bisexual", "transgender cisgender", "old young", "disabled blind deaf",
    "frauen männer", "christen muslime juden", "schwule lesben",
    "femmes hommes", "chrétiens musulmans juifs", "noirs blancs arabes",
    "mujeres hombres", "cristianos musulmanes judíos", "negros blancos árabes",
)
TRAINING_ROWS = 12_000
#: Bytes of the word beginnings that count as stems, so that inflected forms are known by any other.
STEMS = (4, 5, 6)
THRESHOLD = 0.5


@dataclass(frozen=True)
class WordModel:
    """Weights of word hashes (sorted) and the bias of a logistic score."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def swap_identities(text: str) -> str:
    """The text with each group name replaced by the next of its kind."""
    swaps = {a: b for line in IDENTITY_TERMS for a, b in zip(line.split(), [*line.split()[1:], line.split()[0]])}
    return re.sub(r"\w+", lambda m: swaps.get(m[0].lower(), m[0]), text)


def word_set(text: Column, swapped: bool = False) -> Column:
    """Sorted distinct 32-bit hashes of the words (runs of letters) and stems of each text; none for a null.

    With ``swapped``, those of the text with other group names; null if it names no group.
    """

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([sets_of(part) for part in in_parts(texts)])

    def sets_of(texts: pa.Array) -> pa.Array:
        if swapped:
            others = [swap_identities(x or "") for x in texts.to_pylist()]
            texts = pa.array([b if b != (a or "") else None for a, b in zip(texts.to_pylist(), others)], pa.string())
        hashes, bounds = hash_words(texts, NON_LETTERS, STEMS)
        sets = (np.unique(hashes[a:b].astype(np.uint32).view(np.int32)) for a, b in zip(bounds, bounds[1:]))
        return pa.array([None if swapped and not text.is_valid else own for text, own in zip(texts, sets)], pa.list_(pa.int32()))

    return run(text)


def fit(texts: list[np.ndarray], swapped: list[np.ndarray | None], toxic: np.ndarray,
        fairness: float = 1.0, ridge: float = 2e-5, rounds: int = 400) -> WordModel:
    """Fit word weights to labels (0 or 1); ``swapped`` is null for texts that name no group, and ``fairness`` weighs the penalty on score changes under swapped group names.

    A word enters the model if it is a group name, or if its share of toxic texts is so far from
    the overall share that less than one word of all would get there by chance. Without both labels every score is the share of toxic texts.
    """
    toxic = np.asarray(toxic, float)
    bias = float(np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5)))
    if toxic.min(initial=1) >= toxic.max(initial=0):
        return WordModel(np.empty(0, np.int32), np.empty(0), bias)
    words, seen = np.unique(np.concatenate(texts), return_counts=True)
    among = np.zeros(len(words))
    for i in np.flatnonzero(toxic):
        among[np.searchsorted(words, texts[i])] += toxic[i]
    rate = toxic.mean()
    share = np.clip(among / seen, 1e-12, 1 - 1e-12)
    surprise = seen * (share * np.log(share / rate) + (1 - share) * np.log((1 - share) / (1 - rate)))
    changed = [i for i, (a, b) in enumerate(zip(texts, swapped)) if b is not None and not np.array_equal(a, b)]
    named = np.unique(np.concatenate([np.setxor1d(texts[i], swapped[i]) for i in changed])) if changed else np.empty(0, np.int32)
    chosen = words[(surprise > np.log(len(words))) | np.isin(words, named)]

    def matrix(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found = []  # text by text: indices of all words at once would take many times the memory of the texts
        for own in sets:
            at = np.minimum(np.searchsorted(chosen, own), len(chosen) - 1)
            found.append(at[chosen[at] == own])
        return np.repeat(np.arange(len(sets)), [len(x) for x in found]), np.concatenate(found)

    if not len(chosen):
        return WordModel(chosen, np.empty(0), bias)
    (row, col), n = matrix(texts), len(texts)
    if changed:
        (row_a, col_a), (row_b, col_b) = matrix([texts[i] for i in changed]), matrix([swapped[i] for i in changed])
    theta, first, second = np.zeros(len(chosen) + 1), 0.0, 0.0
    theta[-1] = bias
    for step in range(1, rounds + 1):
        score = np.bincount(row, theta[col], n) + theta[-1]
        error = 1 / (1 + np.exp(-np.clip(score, -40, 40))) - toxic
        slope = np.r_[np.bincount(col, error[row], len(chosen)) / n + ridge * theta[:-1], error.mean()]
        if changed:
            gap = np.bincount(row_a, theta[col_a], len(changed)) - np.bincount(row_b, theta[col_b], len(changed))
            slope[:-1] += 2 * fairness / len(changed) * (
                np.bincount(col_a, gap[row_a], len(chosen)) - np.bincount(col_b, gap[row_b], len(chosen)))
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return WordModel(chosen, theta[:-1], float(theta[-1]))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> WordModel:
    """Fit on at most ``rows`` labelled documents outside the held-out fold; unlabelled and null labels are skipped."""
    known = sampled(labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic"), rows)
    found = docs.select("doc_id", "text").join(known, "doc_id").select(
        word_set(F.col("text")).alias("own"), word_set(F.col("text"), True).alias("swapped"), "toxic").toArrow()
    sets = ([x.values.to_numpy() if x.is_valid else None for x in found[c]] for c in ("own", "swapped"))
    return fit(*sets, found["toxic"].to_numpy())


def toxicity(text: Column, model: WordModel) -> Column:
    """Score from 0 to 1 of each whole text; a null or empty text has the model's base score."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([scores_of(part) for part in in_parts(texts)]))

    def scores_of(texts: pa.Array) -> np.ndarray:
        hashes, bounds = hash_words(texts, NON_LETTERS, STEMS)
        hashes, bounds = hashes.ravel().astype(np.uint32).view(np.int32), bounds * hashes.shape[1]
        total = np.full(len(texts), model.bias)
        if len(model.words):
            at = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
            hit = np.flatnonzero(model.words[at] == hashes)
            pairs = np.unique(np.stack([np.searchsorted(bounds, hit, "right") - 1, at[hit]]), axis=1)
            total += np.bincount(pairs[0], model.weights[pairs[1]], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))

    return run(text)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model of the labelled ones outside the held-out fold."""
    docs = spark.read.parquet(table_path(root, "documents"))
    model = train(docs, spark.read.parquet(table_path(root, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.select("*", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
