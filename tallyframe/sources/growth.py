"""Segment member series and yearly company financials: cleaning.

Segment codes arrive with case and white-space variants and are compared trimmed and
upper-cased. Repeated (company, segment, year) rows collapse to one: if they differ,
the one with the greatest members, then arpu, wins. Financials hold exact repeats only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.numeric import exact_sum, round_half_up
from tallyframe.functions.text import norm_upper
from tallyframe.sources.latest import latest_per_key

SERIES_KEY = ("company_id", "segment", "period")
TOTAL = "Total"


def clean_series(series: DataFrame) -> DataFrame:
    rows = series.withColumn("segment", norm_upper("segment"))
    return latest_per_key(
        rows, SERIES_KEY, [F.col("members").desc_nulls_last(), F.col("arpu").desc_nulls_last()]
    ).select(*series.columns)


def clean_financials(financials: DataFrame) -> DataFrame:
    """One row per (company_id, period); rows equal in those keys are copies."""
    return financials.dropDuplicates(["company_id", "period"])


def member_totals(series: DataFrame) -> DataFrame:
    """Per (company_id, period) with reported members: the exact member sum rounded to 1 dp."""
    return (
        series.filter(F.col("members").isNotNull())
        .groupBy("company_id", "period")
        .agg(round_half_up(exact_sum("members"), 1).alias("members"))
    )


def with_totals(series: DataFrame) -> DataFrame:
    """Segment rows with reported members plus a 'Total' segment row per company and year."""
    segments = series.filter(F.col("members").isNotNull()).select("company_id", "period", "segment", "members")
    totals = member_totals(series).select("company_id", "period", F.lit(TOTAL).alias("segment"), "members")
    return segments.unionByName(totals)
