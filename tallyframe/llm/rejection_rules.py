"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Rules look at the length of words, symbols, repeated lines and repeated word runs. Cutoffs are set for each
stratum (a language, say) from labelled documents. A third of the good ones propose cutoffs, from
lenient to strict. The others test them in that order with exact binomial probabilities, until one
fails. The error level is divided by the number of strata, so with probability ``1 - ERROR`` no stratum
rejects more than ``LIMIT`` of its good documents.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyframe.llm.words import in_parts
from tallyframe.sources.publish import ensure_checkpoint_dir
from tallyframe.sources.tables import table_path

#: Share of a stratum's good documents that the rules may reject, and the chance that any stratum exceeds it.
LIMIT, ERROR = 0.05, 0.05
#: Shares of the proposing documents beyond each rule's cutoff, from lenient to strict. A first step before
#: these lies as far beyond the worst document as that is from the median.
SHARES = (0.0, 0.001, 0.002, 0.004, 0.006, 0.01, 0.015, 0.02)
STEPS = 1 + len(SHARES)
#: A more lenient step is preferred while it catches this share of the bad documents that the strictest one catches.
ENOUGH = 0.98
#: Strata whose cutoffs are broadcast; more are joined by a shuffle.
BROADCAST_STRATA = 100_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _numbers(values: pa.Array) -> np.ndarray:
    """Equal strings get equal numbers."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _merged(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Numbers of the pairs (high, low), small again."""
    return np.unique(high * (low.max(initial=0) + 1) + low, return_inverse=True)[1]


def count_text(texts: pa.Array) -> list[np.ndarray]:
    """``COUNTS`` of each text. Words are runs without ASCII white space; a null text has none."""
    texts, size = pc.fill_null(texts, ""), len(texts)
    split = pc.ascii_split_whitespace(texts)
    words, doc = split.flatten(), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(words), 0)
    words, doc = words.filter(real), doc.filter(real).to_numpy()
    chars = np.bincount(doc, pc.utf8_length(words).to_numpy(), size)

    repeated = np.zeros(len(words), bool)
    starts = np.flatnonzero(doc[:-2] == doc[2:])  # three words of one text
    if len(starts):
        number = _numbers(words)
        runs = _merged(_merged(_merged(number[starts], number[starts + 1]), number[starts + 2]), doc[starts].astype(np.int64))
        again = starts[np.bincount(runs)[runs] > 1]
        for i in range(3):
            repeated[again + i] = True

    split = pc.split_pattern(texts, "\n")
    lines, line_doc = split.flatten(), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    lines, line_doc = lines.filter(real), line_doc.filter(real).to_numpy().astype(np.int64)
    number = _numbers(lines)
    width = number.max(initial=0) + 1
    n_lines = np.bincount(line_doc, minlength=size)
    distinct = np.bincount(np.unique(line_doc * width + number) // width, minlength=size)
    return [np.bincount(doc, minlength=size), chars, pc.count_substring_regex(texts, "[#*$%&|<>]").to_numpy(),
            n_lines, n_lines - distinct, np.bincount(doc, repeated, size)]


def text_counts(text: Column) -> Column:
    """``COUNTS`` as a struct column, worked out for a few megabytes of text at a time."""

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def run(texts: pa.Array) -> pa.Array:
        parts = [count_text(part) for part in in_parts(texts)] if len(texts) else [[[]] * len(COUNTS)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*parts)], COUNTS)

    return run(text)


def signs() -> Column:
    """What the rules compare with their cutoffs, higher being worse: long words, short words, symbols, repeated lines and runs."""
    words = F.greatest("n_words", F.lit(1))
    return F.array(F.col("word_chars") / words, -F.col("word_chars") / words, F.col("n_symbols") / words,
                   F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), F.col("n_repeat_words") / words)


RULES = 5


def binomial_tail(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` hits in ``n`` trials of probability ``p``, by the continued fraction of the incomplete beta function."""
    if k >= n:
        return 1.0
    a, b, x, flip = n - k, k + 1, 1 - p, False
    if x > (a + 1) / (a + b + 2):
        a, b, x, flip = b, a, p, True
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    c, d = 1.0, 1 / (1 - (a + b) * x / (a + 1))
    value, m = d, 1
    while True:
        for step in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                     -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d, c = 1 / (1 + step * d), 1 + step / c
            value *= c * d
        if abs(c * d - 1) < 1e-13:
            return 1 - front * value if flip else front * value
        m += 1


def chosen_step(lost: list[int], good: int, caught: list[int], limit: float, error: float) -> int | None:
    """The step to use, given how many good documents each step loses and how many bad ones it catches; None if no step passes."""
    passed = 0
    while passed < len(lost) and good and binomial_tail(lost[passed], good, limit) <= error:
        passed += 1
    return next((i for i in range(passed) if caught[i] >= ENOUGH * caught[passed - 1]), None)


def safe_cutoffs(labelled: DataFrame, limit: float = LIMIT, error: float = ERROR) -> DataFrame:
    """(stratum, cutoffs): one row per stratum with enough good documents to vouch for its cutoffs.

    ``labelled`` has columns id, stratum, good (boolean) and signs. All rows count; a null stratum is
    one of its own. Nulls of ``good`` are left out. Ids decide which documents propose.
    """
    rows = labelled.where("good is not null").withColumn("proposes", F.pmod(F.xxhash64("id"), F.lit(3)) == 0)
    shares = F.array(*(F.lit(1 - x) for x in SHARES), F.lit(0.5))
    proposed = rows.where("good and proposes").groupBy("stratum").agg(
        F.array(*(F.percentile_approx(F.col("signs")[i], shares) for i in range(RULES))).alias("marks"))
    proposed = proposed.select("stratum", F.transform("marks", lambda x: F.concat(
        F.array(2 * x[0] - x[len(SHARES)]), F.slice(x, 1, len(SHARES)))).alias("steps"))
    strata = max(proposed.count(), 1)

    # The first step that rejects a document is the number of steps whose cutoffs it stays within.
    def within(rule: int) -> Column:
        return F.size(F.filter(F.col("steps")[rule], lambda cut: F.col("signs")[rule] <= cut))

    tested = rows.where("not good or not proposes").join(
        proposed.withColumnRenamed("stratum", "own"), F.col("stratum").eqNullSafe(F.col("own"))).select(
        "stratum", "good", "steps", F.least(*map(within, range(RULES))).alias("first"))
    tested = tested.groupBy("stratum").agg(
        F.first("steps").alias("steps"), F.count_if("good").alias("n_good"),
        F.array(*(F.count_if(F.col("good") & (F.col("first") <= i)) for i in range(STEPS))).alias("lost"),
        F.array(*(F.count_if(~F.col("good") & (F.col("first") <= i)) for i in range(STEPS))).alias("caught"))

    @F.arrow_udf("int")
    def choose(lost: pa.Array, good: pa.Array, caught: pa.Array) -> pa.Array:
        return pa.array([chosen_step(*x, limit, error / strata) for x in zip(lost.to_pylist(), good.to_pylist(), caught.to_pylist())], pa.int32())

    picked = tested.withColumn("step", choose("lost", "n_good", "caught")).where("step is not null")
    return picked.select("stratum", F.transform("steps", lambda cuts: cuts[F.col("step")]).alias("cutoffs"))


def apply_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", limit: float = LIMIT, error: float = ERROR) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (doc_id, text and the stratum's column; others are ignored).

    A text fails the base rules (``base_failed``) with fewer than 50 words, or if over half of them lie in
    runs of three words found twice or more; so do null and empty texts. ``kept`` is false for these and for
    texts beyond a cutoff of their stratum. Strata without enough labelled good documents have no
    cutoffs. ``labels`` has columns doc_id and quality (1 is good, 0 bad; null counts as unlabelled).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counted = docs.select("doc_id", F.col(stratum).alias("stratum"), text_counts("text").alias("counts")).select("doc_id", "stratum", "counts.*")
    counted = counted.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    counted = counted.withColumn("signs", signs()).checkpoint()  # read twice; the texts only once
    marks = labels.select(F.col("doc_id"), (F.col("quality") == 1).alias("good"))
    cutoffs = safe_cutoffs(counted.where("not base_failed").join(marks, "doc_id").withColumnRenamed("doc_id", "id"), limit, error)
    cutoffs = cutoffs.withColumnRenamed("stratum", "own").checkpoint()
    if cutoffs.count() <= BROADCAST_STRATA:
        cutoffs = F.broadcast(cutoffs)
    beyond = F.exists(F.arrays_zip("signs", "cutoffs"), lambda x: x["signs"] > x["cutoffs"])
    return counted.join(cutoffs, F.col("stratum").eqNullSafe(F.col("own")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.when(F.col("cutoffs").isNull(), False).otherwise(beyond)).alias("kept"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to keep for training, by rules that spare good texts of every language."""
    return apply_rules(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "labels")))
