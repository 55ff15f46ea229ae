"""What analysts' notes say about guidance: the reasons they state, and how these go with misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.numeric import safe_div
from tallyframe.functions.text import MISSED_STATUSES, norm_lower


def stated_reasons(note: str | Column) -> Column:
    """The distinct reasons of a note, in lower case; none for a null note.

    Bracketed remarks are left out. Reasons end at semicolons, line breaks and full stops, but not at points inside words or numbers.
    """
    pieces = F.split(F.regexp_replace(note, r"\([^)]*\)", ""), r"[;\r\n]|\.(?=\s|\z)")
    plain = F.transform(pieces, lambda piece: norm_lower(F.regexp_replace(piece, r"\s+", " ")))
    return F.coalesce(F.array_distinct(F.filter(plain, lambda piece: piece != "")), F.array().cast("array<string>"))


def reason_counts(log: DataFrame) -> DataFrame:
    """Per metric and reason: rows that state it, and those that missed guidance. The null reason counts all rows of a metric.

    Repeated rows count once; rows without a status are left out.
    """
    every_row = F.array(F.lit(None).cast("string"))
    rows = log.filter(F.col("status").isNotNull()).distinct().select(
        norm_lower("metric").alias("metric"), norm_lower("status").isin(*MISSED_STATUSES).alias("_missed"),
        F.explode(F.concat(every_row, stated_reasons("analyst_note"))).alias("reason"))
    return rows.groupBy("metric", "reason").agg(F.count(F.lit(1)).alias("mentions"), F.count_if("_missed").alias("missed"))


def miss_reasons(counts: DataFrame) -> DataFrame:
    """How often guidance was missed where a reason is stated, and that against the metric's usual share, from ``reason_counts``."""
    def percent(missed: str, rows: str) -> Column:
        return F.lit(100.0) * F.col(missed) / F.col(rows)

    usual = counts.filter("reason is null").select("metric", percent("missed", "mentions").alias("_usual"))
    reasons = counts.filter("reason is not null").withColumn("miss_pct", percent("missed", "mentions")).join(usual, "metric")
    return reasons.select("metric", "reason", "mentions", "missed", "miss_pct", safe_div("miss_pct", "_usual").alias("lift"))
