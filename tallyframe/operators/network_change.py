"""How the hub network changes: hubs that stay, open and close, and what that does to volumes and plans.

All operators take the reported clean weekly fact (see ``sources.hub``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.numeric import EXACT, as_double, exact, safe_div
from tallyframe.operators.planning import PlanDrivers, capacity_cap

COHORT_WEEKS = 13


def hub_retention(fact: DataFrame, roster: DataFrame, cohort_weeks: int = COHORT_WEEKS) -> DataFrame:
    """Per onboarding cohort and weeks since onboarding: hubs observed at that age, and those running.

    Cohort 0 holds the hubs live from the start, cohort n those of the n-th span of ``cohort_weeks`` weeks. A hub
    that comes back counts as running again; one without a reported row at an age counts in neither number.
    """
    age = F.col("week_num") - F.col("onboard_week")
    rows = fact.select("entity_id", "week_num", "active").join(roster.select("entity_id", "onboard_week"), "entity_id").filter(age >= 1)
    counts = rows.groupBy(
        F.ceil(F.col("onboard_week") / cohort_weeks).cast("int").alias("cohort"), age.alias("weeks_since_onboard")
    ).agg(F.count(F.lit(1)).alias("hubs"), F.count_if("active").alias("running"))
    return counts.withColumn("retention_pct", F.lit(100.0) * F.col("running") / F.col("hubs"))


def like_for_like_growth(fact: DataFrame) -> DataFrame:
    """Weekly volume per region and its change through continuing, opened and closed hubs, with a chained index.

    A hub belongs to the region of its latest row that names one. It continues if it is active this week and the
    week before. ``ratio`` compares the continuing hubs' volumes, and ``index`` chains the ratios from 100; weeks without a
    ratio leave it as it is. Each hub-week meets its neighbours inside the hub's own rows, so the fact is read once.
    """
    hub = Window.partitionBy("entity_id")
    weeks = hub.orderBy("week_num")
    volume = F.when(F.col("active"), exact("actual_volume"))
    region = F.max_by("region", F.when(F.col("region").isNotNull(), F.col("week_num"))).over(hub)

    def neighbour(step: int) -> Column:
        """Volume in the week before (1) or after (-1); null if the hub wasn't active then."""
        return F.when(F.lag("week_num", step).over(weeks) == F.col("week_num") - step, F.lag(volume, step).over(weeks))

    rows = fact.select(region.alias("region"), "week_num", volume.alias("now"), neighbour(1).alias("before"), neighbour(-1).alias("after"))
    zero = F.lit(0).cast(EXACT)
    stays = F.col("before").isNotNull()
    this_week = F.struct(
        F.col("week_num"), F.lit(True).alias("seen"), F.col("now").isNotNull().alias("counts"),
        F.coalesce("now", zero).alias("volume"),
        F.when(stays, F.col("now")).alias("kept"), F.when(F.col("now").isNotNull(), F.col("before")).alias("kept_before"),
        F.when(~stays, F.col("now")).alias("opened"), F.lit(None).cast(EXACT).alias("closed"))
    gone = F.struct(
        (F.col("week_num") + 1).alias("week_num"), F.lit(False).alias("seen"), F.lit(True).alias("counts"), zero.alias("volume"),
        *(F.lit(None).cast(EXACT).alias(c) for c in ("kept", "kept_before", "opened")), (-F.col("now")).cast(EXACT).alias("closed"))
    left = F.col("now").isNotNull() & F.col("after").isNull()
    events = rows.select("region", F.inline(F.when(left, F.array(this_week, gone)).otherwise(F.array(this_week))))
    sums = events.groupBy("region", "week_num").agg(
        F.max("seen").alias("_seen"), F.max("counts").alias("_counts"),
        *(F.coalesce(F.sum(c), zero).alias(c) for c in ("volume", "kept", "kept_before", "opened", "closed")))
    last = F.max(F.when(F.col("_seen"), F.col("week_num"))).over(Window.partitionBy())  # a row for each region and week
    sums = sums.withColumn("_last", last).filter(F.col("_counts") & (F.col("week_num") <= F.col("_last")))
    ratio = F.when((F.col("kept") > 0) & (F.col("kept_before") > 0), as_double("kept") / as_double("kept_before"))
    so_far = Window.partitionBy("region").orderBy("week_num")
    return sums.withColumn("ratio", ratio).select(
        "region", "week_num", as_double("volume").alias("volume"), as_double(F.col("kept") - F.col("kept_before")).alias("organic"),
        as_double("opened").alias("opened"), as_double("closed").alias("closed"), "ratio",
        (F.lit(100.0) * F.coalesce(F.product("ratio").over(so_far), F.lit(1.0))).alias("index"))


def hub_quarter_shortfall(fact: DataFrame, roster: DataFrame, d: PlanDrivers = PlanDrivers()) -> DataFrame:
    """Per hub, region and calendar quarter: planned volume, its shortfall, and the parts due to closing and capacity.

    Also keeps the quarter's last week with the state of its plan: ``closed`` if the plan runs on without the hub, ``full`` if it
    exceeds the hub's capacity, else null.
    """
    rows = fact.join(roster.select("entity_id", "base_daily_capacity"), "entity_id", "left")
    plan = exact("plan_volume")
    excess = F.when(F.col("active"), F.greatest(plan - capacity_cap(d), F.lit(0)))
    missed = plan - exact("actual_volume")
    state = F.when(~F.col("active") & (plan > 0), "closed").when(excess > 0, "full")
    return rows.groupBy("entity_id", "region", F.trunc("week_start", "quarter").alias("quarter_start")).agg(
        F.sum(plan).alias("plan_volume"), F.sum(missed).alias("shortfall"), F.sum(F.when(~F.col("active"), missed)).alias("closed_part"),
        F.sum(excess).alias("over_capacity_part"),
        F.max(F.struct("week_num", state.alias("state"), F.col("plan_volume").alias("plan_volume"))).alias("last_week"))


def plan_reset(shortfalls: DataFrame) -> DataFrame:
    """Each region's shortfall per quarter as closed hubs, plan beyond capacity and softer demand, from ``hub_quarter_shortfall``."""
    parts = ("plan_volume", "shortfall", "closed_part", "over_capacity_part")
    sums = shortfalls.groupBy("region", "quarter_start").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in parts))
    unmet = F.col("closed_part") + F.col("over_capacity_part")
    return sums.select(
        "region", "quarter_start", *(as_double(c).alias(c) for c in parts), as_double(F.col("shortfall") - unmet).alias("demand_part"),
        safe_div(F.lit(100.0) * as_double(unmet), as_double("plan_volume")).alias("reset_pct"))


def plans_to_reset(shortfalls: DataFrame) -> DataFrame:
    """Hubs whose latest plan runs on though they are closed or full, from ``hub_quarter_shortfall``."""
    latest = shortfalls.groupBy("entity_id").agg(F.max(F.struct("last_week.week_num", "last_week.state", "last_week.plan_volume", "region")).alias("l"))
    return latest.select("entity_id", "l.region", "l.week_num", "l.state", "l.plan_volume").filter("state is not null")
