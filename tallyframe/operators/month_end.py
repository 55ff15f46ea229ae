"""Month-end close control: completeness of entity books and the effect of restatements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.numeric import round_half_up
from tallyframe.operators.consolidation import fx_rate


def entity_months(gmv: DataFrame, fx: DataFrame, scenario: str = "base", take_rate: float = 0.12) -> DataFrame:
    """Per entity and month: the first and the current GMV submission with its rate and translated revenue.

    Currencies of both inputs are normalised. Revenue is null without a GMV or a rate.
    """
    book = F.struct("gmv", "currency")
    books = gmv.groupBy("entity_id", "month").agg(
        F.min_by(book, "reported_at").alias("first"), F.max_by(book, "reported_at").alias("current"))
    rates = fx.filter(F.col("scenario") == scenario)
    for side in ("first", "current"):
        own = rates.select(F.col("currency").alias(f"_{side}_currency"), F.col("fx_rate").alias(f"_{side}_rate"))
        books = books.join(own, F.col(f"{side}.currency") == F.col(f"_{side}_currency"), "left")

    def rate(side: str) -> Column:
        return fx_rate(F.col(f"_{side}_rate"), F.col(f"{side}.currency"))

    return books.select(
        "entity_id",
        "month",
        F.col("first.gmv").alias("first_gmv"),
        F.col("current.gmv").alias("current_gmv"),
        rate("current").alias("rate"),
        (F.col("first.gmv") * F.lit(take_rate) * rate("first")).alias("first_revenue"),
        (F.col("current.gmv") * F.lit(take_rate) * rate("current")).alias("current_revenue"),
    )


def month_end_close(books: DataFrame) -> DataFrame:
    """Per month of ``entity_months``: entities expected, missing, untranslated and restated, and group revenue.

    An entity is expected from its first month on.
    """
    has_gmv = F.col("current_gmv").isNotNull()
    months = books.groupBy("month").agg(
        F.count_if(has_gmv).alias("_reported"),
        F.count_if(has_gmv & F.col("rate").isNull()).alias("untranslated"),
        F.count_if(~F.col("first_gmv").eqNullSafe(F.col("current_gmv"))).alias("restated"),
        F.coalesce(F.sum("first_revenue"), F.lit(0.0)).alias("first_gross"),
        F.coalesce(F.sum("current_revenue"), F.lit(0.0)).alias("current_gross"),
    )
    starts = books.groupBy("entity_id").agg(F.min("month").alias("month")).groupBy("month").agg(F.count(F.lit(1)).alias("_new"))
    # One row per month by now, so the running count stays small.
    joined = months.join(starts, "month", "left").withColumn(
        "expected", F.coalesce(F.sum("_new").over(Window.orderBy("month")), F.lit(0)))
    return joined.select(
        "month",
        "expected",
        (F.col("expected") - F.col("_reported")).alias("missing"),
        "untranslated",
        "restated",
        "first_gross",
        "current_gross",
        round_half_up(F.col("current_gross") - F.col("first_gross"), 6).alias("restatement"),
    )


def open_books(books: DataFrame) -> DataFrame:
    """(month, entity_id, issue): expected entities without a GMV ('missing') or without a rate ('untranslated')."""
    calendar = books.agg(F.collect_set("month")).scalar()
    expected = books.groupBy("entity_id").agg(F.min("month").alias("_start")).withColumn("_months", calendar).select(
        "entity_id", F.explode(F.filter("_months", lambda m: m >= F.col("_start"))).alias("month"))
    has_gmv = F.col("current_gmv").isNotNull()
    missing = expected.join(books.filter(has_gmv), ["entity_id", "month"], "left_anti")
    untranslated = books.filter(has_gmv & F.col("rate").isNull())
    return missing.select("month", "entity_id", F.lit("missing").alias("issue")).unionByName(
        untranslated.select("month", "entity_id", F.lit("untranslated").alias("issue")))
