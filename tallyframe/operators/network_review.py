"""Follow-up on the hub network's variance: who carries it, why, and the plan of the next cycle.

All operators take the reported clean weekly fact (see ``sources.hub``). Recent weeks are the trailing
``weeks`` up to the fact's greatest week. Hubs are summed once; regions and the network are summed
from the hubs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.numeric import as_double, exact, exact_sum, round_half_up, safe_div
from tallyframe.operators.planning import PlanDrivers


def plan_accuracy_by_region(fact: DataFrame) -> DataFrame:
    """Per region and calendar quarter: volume error weighted by plan volume, and cost bias, in percent."""
    sums = fact.groupBy("region", F.trunc("week_start", "quarter").alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("hub_weeks"),
        F.sum(F.abs(exact("actual_volume") - exact("plan_volume"))).alias("_error"),
        exact_sum("plan_volume").alias("_volume"),
        exact_sum("actual_cost").alias("_actual"),
        exact_sum("plan_cost").alias("_plan"),
    )

    def percent(part: Column, whole: str) -> Column:
        return safe_div(as_double(part) * F.lit(100.0), as_double(whole))

    return sums.select(
        "region",
        "quarter_start",
        "hub_weeks",
        percent(F.col("_error"), "_volume").alias("volume_error_pct"),
        percent(F.col("_actual") - F.col("_plan"), "_plan").alias("cost_bias_pct"),
    )


def regional_rate_concentration(fact: DataFrame, k: int = 5) -> DataFrame:
    """Per region, the ``k`` hubs carrying most of its unfavourable rate effect, with their share of it."""
    effect = F.sum((F.col("actual_rate") - F.col("plan_rate")) * F.col("plan_volume"))
    adverse = fact.groupBy("region", "entity_id").agg(effect.alias("rate_effect")).filter(F.col("rate_effect") > 0)
    totals = adverse.groupBy(F.col("region").alias("_region")).agg(F.sum("rate_effect").alias("_total"))
    order = Window.partitionBy("region").orderBy(F.col("rate_effect").desc(), "entity_id")
    top = adverse.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return top.join(totals, F.col("region").eqNullSafe(F.col("_region"))).select(
        "region", "rank", "entity_id", "rate_effect", (F.col("rate_effect") / F.col("_total")).alias("share")
    )


def recent_hub_sums(fact: DataFrame, weeks: int = 4) -> DataFrame:
    """Per hub with recent rows: its region, recent cost variance, rate effect, plan volume and worst week."""
    rows = fact.withColumn("_last", fact.agg(F.max("week_num")).scalar())
    recent = F.col("week_num") > F.col("_last") - weeks
    overspend = exact("actual_cost") - exact("plan_cost")
    return rows.groupBy("entity_id").agg(
        F.max_by("region", F.when(F.col("region").isNotNull(), F.col("week_num"))).alias("region"),
        F.sum(F.when(recent, overspend)).alias("cost_variance"),
        F.sum(F.when(recent, (F.col("actual_rate") - F.col("plan_rate")) * F.col("plan_volume"))).alias("rate_effect"),
        F.sum(F.when(recent, F.col("plan_volume"))).alias("plan_volume"),
        F.max_by("week_num", F.when(recent, F.struct(overspend, -F.col("week_num")))).alias("worst_week_num"),
        F.max("_last").alias("last_week"),
        F.max("week_num").alias("_own_last"),
    ).filter(F.col("_own_last") > F.col("last_week") - weeks).drop("_own_last")


def rate_drift(hubs: DataFrame) -> DataFrame:
    """Per region of ``recent_hub_sums``: rate effect, plan volume, drift (effect per planned unit) and rank."""
    sums = hubs.groupBy("region").agg(F.sum("rate_effect").alias("rate_effect"), F.sum("plan_volume").alias("plan_volume"))
    drift = F.coalesce(safe_div("rate_effect", "plan_volume"), F.lit(0.0))
    return sums.withColumn("drift", drift).withColumn("rank", F.rank().over(Window.orderBy(F.col("drift").desc())))


def action_plan(hubs: DataFrame, regions: DataFrame, roster: DataFrame) -> DataFrame:
    """Each hub's recent rate effect as network-wide, regional and own parts, with worst week and age.

    Takes ``recent_hub_sums``, their ``rate_drift`` and the latest roster. The own parts of a region sum to zero.
    """
    network = regions.agg(F.coalesce(safe_div(F.sum("rate_effect"), F.sum("plan_volume")), F.lit(0.0))).scalar()
    drift = regions.select(F.col("region").alias("_region"), F.col("drift").alias("_regional"))
    joined = hubs.join(drift, F.col("region").eqNullSafe(F.col("_region"))).join(
        roster.select("entity_id", "onboard_week"), "entity_id", "left").withColumn("_network", network)
    volume = F.col("plan_volume")
    return joined.select(
        "entity_id",
        "region",
        round_half_up("cost_variance", 6).alias("cost_variance"),
        round_half_up("rate_effect", 6).alias("rate_effect"),
        round_half_up(F.col("_network") * volume, 6).alias("network_part"),
        round_half_up((F.col("_regional") - F.col("_network")) * volume, 6).alias("regional_part"),
        round_half_up(F.col("rate_effect") - F.col("_regional") * volume, 6).alias("own_part"),
        "worst_week_num",
        (F.col("last_week") - F.col("onboard_week")).alias("weeks_since_onboard"),
    )


def next_cycle_plan(fact: DataFrame, roster: DataFrame, weeks: int = 4, d: PlanDrivers = PlanDrivers()) -> DataFrame:
    """Weekly volume and cost plan of every running hub and of hubs about to open, for the next ``d.weeks`` weeks.

    Running hubs start from their mean active volume and rate of the recent weeks, new ones from their
    capacity. Volumes grow weekly and stay between zero and the capacity with headroom, where it is known.
    """
    last = fact.agg(F.max("week_num")).scalar()
    rows = fact.withColumn("_last", last)
    recent = F.col("active") & (F.col("week_num") > F.col("_last") - weeks)
    hubs = rows.groupBy("entity_id").agg(
        F.max("week_num").alias("_seen"),
        F.max_by("active", "week_num").alias("_active"),
        F.avg(F.when(recent, F.col("actual_volume"))).alias("_volume"),
        F.avg(F.when(recent, F.col("actual_rate"))).alias("_rate"),
    ).join(roster.select("entity_id", "onboard_week", "base_daily_capacity"), "entity_id", "full").withColumn("_last", last)
    capacity = F.col("base_daily_capacity")
    running = F.col("_active") & (F.col("_seen") > F.col("_last") - weeks)
    opening = F.col("_seen").isNull() & (F.col("onboard_week") >= F.col("_last")) & capacity.isNotNull()
    hubs = hubs.withColumn("source", F.when(running, F.lit("run_rate")).when(opening, F.lit("new"))).filter(F.col("source").isNotNull())
    new = F.col("source") == "new"
    hubs = hubs.select(
        "entity_id",
        "source",
        F.when(new, capacity * F.lit(d.days) * F.lit(d.utilisation)).otherwise(F.col("_volume")).alias("_base"),
        F.when(new, F.lit(d.rate)).otherwise(F.col("_rate")).alias("plan_rate"),
        (capacity * F.lit(d.days) * F.lit(d.headroom)).alias("_cap"),
        (F.when(new, F.col("onboard_week")).otherwise(F.col("_last")) + 1).alias("_first"),
        (F.col("_last") + d.weeks).alias("_end"),
    ).filter(F.col("_first") <= F.col("_end"))
    planned = hubs.select("*", F.explode(F.sequence("_first", "_end")).alias("week_num"))
    grown = F.col("_base") * F.pow(F.lit(1.0 + d.growth), F.col("week_num") - F.col("_first") + 1)
    planned = planned.withColumn("plan_volume", F.least(F.greatest(grown, F.lit(0.0)), F.col("_cap")))
    return planned.select(
        "entity_id", "week_num", "source", "plan_volume", "plan_rate", (F.col("plan_volume") * F.col("plan_rate")).alias("plan_cost")
    )
