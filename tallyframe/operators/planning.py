"""Driver-based planning for the hub network: weekly plans, constrained actuals and lifecycle.

A hub's plan starts in its first live week (zero-based ``onboard_week``) at its daily
capacity × days a week × utilisation and compounds weekly; the rate is flat and the plan
ignores churn. Actuals are recomputed from plan and per-week deviations, clamped to the
capacity headroom. Each hub-week is generated inside the hub's roster row by
``explode(sequence(...))``, so the expansion is a narrow transformation with no join
over week × hub pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.numeric import compounded, exact, round_half_up, safe_div


@dataclass(frozen=True)
class PlanDrivers:
    """Plan parameters: calendar, weekly growth, flat rate and capacity use."""

    start: str = "2024-01-01"
    weeks: int = 26
    growth: float = 0.028
    rate: float = 2.85
    days: float = 6.5
    utilisation: float = 0.55
    headroom: float = 1.15
    drift: float = 0.0009


def _first_volume(d: PlanDrivers) -> Column:
    return F.col("base_daily_capacity") * F.lit(d.days) * F.lit(d.utilisation)


def capacity_cap(d: PlanDrivers) -> Column:
    """Weekly capacity with headroom (capacity × days × headroom), exact as a decimal."""
    return (
        F.col("base_daily_capacity").cast("decimal(18,0)")
        * F.lit(Decimal(str(d.days)))
        * F.lit(Decimal(str(d.headroom)))
    )


def plan_weeks(roster: DataFrame, d: PlanDrivers = PlanDrivers(), growth: DataFrame | None = None) -> DataFrame:
    """One row per hub with a capacity and each week from its onboarding to the plan horizon,
    with the unrounded planned volume (``_volume``).

    ``growth`` (week_num, growth) sets how much volume grows from the week before to a week; weeks that
    it lacks grow at the drivers' rate. A hub grows from its first week on.
    """
    hubs = roster.filter(F.col("base_daily_capacity").isNotNull())
    live = F.when(
        F.col("onboard_week") <= d.weeks - 1, F.sequence(F.col("onboard_week"), F.lit(d.weeks - 1))
    ).otherwise(F.array().cast("array<int>"))
    weeks = hubs.select("entity_id", "onboard_week", "base_daily_capacity", F.explode(live).alias("w"))
    weeks = weeks.select(
        "entity_id",
        "onboard_week",
        "base_daily_capacity",
        (F.col("w") + 1).alias("week_num"),
        F.date_add(F.to_date(F.lit(d.start)), F.col("w") * 7).alias("week_start"),
    )
    if growth is None:
        return weeks.withColumn("_volume", _first_volume(d) * F.pow(F.lit(1.0 + d.growth), F.col("week_num") - F.col("onboard_week")))
    weeks = weeks.join(growth.select("week_num", "growth"), "week_num", "left")
    so_far = compounded(F.coalesce("growth", F.lit(d.growth)), Window.partitionBy("entity_id").orderBy("week_num"))
    return weeks.withColumn("_volume", _first_volume(d) * so_far).drop("growth")


def plan_projection(roster: DataFrame, d: PlanDrivers = PlanDrivers(), growth: DataFrame | None = None) -> DataFrame:
    """The weekly driver-based plan: volume (1 dp), flat rate and cost (2 dp) from unrounded volume; ``growth`` as in ``plan_weeks``."""
    return plan_weeks(roster, d, growth).select(
        "entity_id",
        "week_num",
        "week_start",
        round_half_up("_volume", 1).alias("plan_volume"),
        F.lit(d.rate).alias("plan_rate"),
        round_half_up(F.col("_volume") * F.lit(d.rate), 2).alias("plan_cost"),
    )


def deviations(fact: DataFrame) -> DataFrame:
    """Per reported hub-week with a non-zero plan: volume and rate deviation from plan, and churn."""
    return fact.filter(F.col("plan_volume") != 0).select(
        "entity_id",
        "week_num",
        (safe_div(F.col("actual_volume"), F.col("plan_volume")) - 1).alias("volume_dev"),
        (safe_div(F.col("actual_rate"), F.col("plan_rate")) - 1).alias("rate_dev"),
        (~F.col("active")).alias("inactive"),
    )


def constrained_actuals(roster: DataFrame, devs: DataFrame, d: PlanDrivers = PlanDrivers()) -> DataFrame:
    """Actual volume, rate and cost from plan and deviations, clamped to capacity headroom."""
    # The plan has many rows per roster row, which Spark's size estimate leaves out: unhinted, it would broadcast them all.
    plan = plan_weeks(roster, d).hint("merge")
    rows = plan.join(devs, ["entity_id", "week_num"], "inner").withColumn("_cap", capacity_cap(d))
    raw = F.col("_volume") * (F.lit(1.0) + F.col("volume_dev"))
    capped = ~F.col("inactive") & (raw > F.col("_cap").cast("double"))
    rate = F.when(F.col("inactive"), F.lit(d.rate)).otherwise(
        F.lit(d.rate) * (F.lit(1.0) + F.col("rate_dev") + F.lit(d.drift) * (F.col("week_num") - 1))
    )
    # A capped volume is the exact headroom; otherwise the unrounded volume floored at zero.
    # A missing deviation stays missing instead of being clamped.
    volume = (
        F.when(F.col("inactive"), F.lit(0.0))
        .when(raw.isNull(), F.lit(None).cast("double"))
        .when(capped, round_half_up(F.col("_cap"), 1))
        .otherwise(round_half_up(F.greatest(raw, F.lit(0.0)), 1))
    )
    unrounded = (
        F.when(F.col("inactive"), F.lit(0.0))
        .when(capped, F.col("_cap").cast("double"))
        .otherwise(F.greatest(raw, F.lit(0.0)))
    )
    return rows.select(
        "entity_id",
        "week_num",
        volume.alias("actual_volume"),
        round_half_up(rate, 4).alias("actual_rate"),
        round_half_up(F.when(raw.isNotNull() | F.col("inactive"), unrounded) * rate, 2).alias("actual_cost"),
        capped.alias("capped"),
    )


def lifecycle_status(fact: DataFrame, roster: DataFrame, grace: int = 4) -> DataFrame:
    """Latched status: a hub turns inactive at its first eligible churn signal and never returns.

    A signal (a reported inactive week) is eligible once its zero-based week is past
    onboarding plus the grace period. The clean fact has one row per hub and week, so the
    window that finds a hub's first eligible week is no longer than the calendar.
    """
    rows = fact.join(roster.select("entity_id", "onboard_week"), "entity_id", "inner")
    eligible = (~F.col("active")) & ((F.col("week_num") - 1) > F.col("onboard_week") + grace)
    first = F.min(F.when(eligible, F.col("week_num"))).over(Window.partitionBy("entity_id"))
    return rows.withColumn("_latched_from", first).select(
        "entity_id",
        "week_num",
        F.col("active").alias("active_reported"),
        F.coalesce(F.col("week_num") < F.col("_latched_from"), F.lit(True)).alias("active_latched"),
    )


def capacity_check(fact: DataFrame, roster: DataFrame, d: PlanDrivers = PlanDrivers()) -> DataFrame:
    """Hub-weeks whose actual volume exceeds weekly capacity headroom by more than its rounding."""
    hubs = roster.filter(F.col("base_daily_capacity").isNotNull()).select("entity_id", "base_daily_capacity")
    rows = fact.join(hubs, "entity_id", "inner").withColumn("_cap", capacity_cap(d))
    over = exact("actual_volume") > F.col("_cap") + F.lit(Decimal("0.05"))
    return rows.filter(over).select(
        "entity_id",
        "week_num",
        "actual_volume",
        F.col("_cap").cast("double").alias("capacity_cap"),
        (exact("actual_volume") - F.col("_cap")).cast("double").alias("excess"),
    )
