"""Folds and bounded samples of labelled documents, shared by the trained classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that no classifier learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def sampled(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows, picked by a hash of ``doc_id``: the same ones in every run."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
