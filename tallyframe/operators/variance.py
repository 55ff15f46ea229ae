"""Plan-versus-actual cost variance and the volume/rate bridge.

Variance is always actual minus plan, so a negative cost variance is favourable. The
bridge splits it per row into a volume effect (Δvolume × plan rate), a rate effect
(Δrate × plan volume) and their interaction (Δvolume × Δrate); products are taken per
row from stored values and then summed, never from pre-aggregated totals. Because each
stored value was rounded on its own, a small ``residual`` closes the bridge to the
variance of stored costs.

All operators take the reported clean weekly fact (see ``sources.hub``) and group by
``by`` columns in addition to their own keys. Grouped sums run as partial (map-side)
plus final hash aggregates, so a hot region only shrinks before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.numeric import as_double, exact, exact_sum, money_pct, pct, round_half_up, safe_div
from tallyframe.sources.hub import latest_region
from tallyframe.sources.publish import ensure_checkpoint_dir

WEEK = ("week_num", "week_start")


def _dv() -> Column:
    return F.col("actual_volume") - F.col("plan_volume")


def _dr() -> Column:
    return F.col("actual_rate") - F.col("plan_rate")


def bridge_sums() -> list[Column]:
    """Aggregate expressions of the bridge: the three effects and exact cost totals."""
    return [
        F.sum(_dv() * F.col("plan_rate")).alias("volume_effect"),
        F.sum(_dr() * F.col("plan_volume")).alias("rate_effect"),
        F.sum(_dv() * _dr()).alias("interaction_effect"),
        exact_sum("plan_cost").alias("_plan_exact"),
        exact_sum("actual_cost").alias("_actual_exact"),
    ]


def _finish_bridge(df: DataFrame, keys: Sequence[str], with_costs: bool) -> DataFrame:
    variance = F.col("_actual_exact") - F.col("_plan_exact")
    effects = F.col("volume_effect") + F.col("rate_effect") + F.col("interaction_effect")
    out = [*keys]
    if with_costs:
        out += [
            as_double("_plan_exact").alias("plan_cost"),
            as_double("_actual_exact").alias("actual_cost"),
            as_double(variance).alias("cost_variance"),
            money_pct(variance, F.col("_plan_exact")).alias("variance_pct"),
        ]
    out += ["volume_effect", "rate_effect", "interaction_effect"]
    if not with_costs:
        out.append(as_double(variance).alias("total_variance"))
    out.append((as_double(variance) - effects).alias("residual"))
    return df.select(*out)


def plan_vs_actual(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per week: exact plan and actual cost totals, variance, and variance as a percent of plan (2 dp)."""
    keys = [*by, *WEEK]
    agg = fact.groupBy(*keys).agg(
        exact_sum("plan_cost").alias("_plan_exact"), exact_sum("actual_cost").alias("_actual_exact")
    )
    variance = F.col("_actual_exact") - F.col("_plan_exact")
    return agg.select(
        *keys,
        as_double("_plan_exact").alias("plan_cost"),
        as_double("_actual_exact").alias("actual_cost"),
        as_double(variance).alias("cost_variance"),
        money_pct(variance, F.col("_plan_exact")).alias("variance_pct"),
    )


def variance_bridge(fact: DataFrame, by: Sequence[str] = (), period: Sequence[str] = WEEK) -> DataFrame:
    """Per period: volume, rate and interaction effects, total variance and the rounding residual."""
    keys = [*by, *period]
    return _finish_bridge(fact.groupBy(*keys).agg(*bridge_sums()), keys, with_costs=False)


def weekly_review(fact: DataFrame, by: Sequence[str] = (), period: Sequence[str] = WEEK) -> DataFrame:
    """Plan versus actual and the bridge per week (or other period) in one aggregate."""
    keys = [*by, *period]
    return _finish_bridge(fact.groupBy(*keys).agg(*bridge_sums()), keys, with_costs=True)


def quarter_bridge(fact: DataFrame) -> DataFrame:
    """Per hub and calendar quarter (of ``week_start``): the bridge and the number of weeks."""
    keyed = fact.withColumn("quarter_start", F.trunc("week_start", "quarter"))
    agg = keyed.groupBy("entity_id", "quarter_start").agg(
        F.count(F.lit(1)).alias("weeks"), *bridge_sums()
    )
    out = _finish_bridge(agg, ["entity_id", "quarter_start", "weeks"], with_costs=False)
    return out


def bridge_waterfall(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Whole-period walk: plan, volume, rate, interaction, residual, actual, with running level.

    One aggregate (partial per partition, final on a single row per ``by`` group), then six rows
    are produced from that single row, so nothing fact-sized reaches one task.
    """
    totals = fact.groupBy(*by).agg(*bridge_sums())
    plan = as_double("_plan_exact")
    actual = as_double("_actual_exact")
    residual = (
        as_double(F.col("_actual_exact") - F.col("_plan_exact"))
        - F.col("volume_effect")
        - F.col("rate_effect")
        - F.col("interaction_effect")
    )

    def step(order: int, name: str, amount: Column) -> Column:
        return F.struct(F.lit(order).alias("step_order"), F.lit(name).alias("step"), amount.alias("amount"))

    steps = F.array(
        step(1, "plan", plan),
        step(2, "volume", F.col("volume_effect")),
        step(3, "rate", F.col("rate_effect")),
        step(4, "interaction", F.col("interaction_effect")),
        step(5, "residual", residual),
        step(6, "actual", actual),
    )
    levels = F.array(
        plan,
        plan + F.col("volume_effect"),
        plan + F.col("volume_effect") + F.col("rate_effect"),
        plan + F.col("volume_effect") + F.col("rate_effect") + F.col("interaction_effect"),
        plan + F.col("volume_effect") + F.col("rate_effect") + F.col("interaction_effect") + residual,
        actual,
    )
    rows = totals.select(
        *by, F.posexplode(F.arrays_zip(steps.alias("s"), levels.alias("l"))).alias("_i", "_z"), plan.alias("_plan")
    )
    return rows.select(
        *by,
        F.col("_z.s.step_order").alias("step_order"),
        F.col("_z.s.step").alias("step"),
        F.col("_z.s.amount").alias("amount"),
        F.col("_z.l").alias("level"),
        safe_div(F.col("_z.s.amount") * F.lit(100.0), F.col("_plan")).alias("pct_of_plan"),
    )


_SUM = "decimal(34,6)"


def trailing_sums(fact: DataFrame, weeks: int) -> DataFrame:
    """One row per hub that reported in the trailing ``weeks`` of the fact (week_num > greatest week_num − weeks).

    Columns: region (see ``latest_region``), cost, volume and mean rate variance, and rate effect. The fact is read once: a
    hub's row keeps its own last weeks, which include the network's, and is stored. The network's last week then
    selects among them inside the row.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    week = F.struct(
        "week_num",
        (exact("actual_cost") - exact("plan_cost")).cast(_SUM).alias("cost"),
        (exact("actual_volume") - exact("plan_volume")).cast(_SUM).alias("volume"),
        (exact("actual_rate") - exact("plan_rate")).cast(_SUM).alias("rate"),
        (_dr() * F.col("plan_volume")).alias("rate_effect"),
    )
    hubs = fact.groupBy("entity_id").agg(latest_region(), F.max("week_num").alias("last"), F.collect_list(week).alias("weeks"))
    hubs = hubs.withColumn("weeks", F.filter("weeks", lambda x: x["week_num"] > F.col("last") - weeks)).checkpoint()
    network_last = hubs.agg(F.max("last")).first()[0] or 0
    hubs = hubs.withColumn("weeks", F.filter("weeks", lambda x: x["week_num"] > network_last - weeks))

    def total(name: str, kind: str) -> Column:
        return F.aggregate("weeks", F.lit(0).cast(kind), lambda sum_, x: (sum_ + x[name]).cast(kind))

    return hubs.filter(F.size("weeks") > 0).select(
        "entity_id", "region", total("cost", _SUM).alias("_cost_var"), total("volume", _SUM).alias("_vol_var"),
        (total("rate", _SUM) / F.size("weeks")).alias("_rate_var"), total("rate_effect", "double").alias("rate_effect"))


def worst_variance(fact: DataFrame, trailing_weeks: int = 4, k: int = 10, hubs: DataFrame | None = None) -> DataFrame:
    """Top ``k`` hubs by signed cost overspend over the trailing weeks, ties by entity_id.

    ``hubs`` are the fact's ``trailing_sums``, if they are at hand.
    """
    order = [F.col("_cost_var").desc(), F.col("entity_id").asc()]
    top = (hubs or trailing_sums(fact, trailing_weeks)).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "entity_id",
        "region",
        as_double("_cost_var").alias("cost_variance"),
        as_double("_vol_var").alias("volume_variance"),
        round_half_up("_rate_var", 4).alias("avg_rate_variance"),
    )


def variance_concentration(fact: DataFrame, trailing_weeks: int = 4, k: int = 5, hubs: DataFrame | None = None) -> DataFrame:
    """The ``k`` hubs carrying most of the unfavourable rate effect, with share and cumulative share; ``hubs`` as above."""
    unfavourable = (hubs or trailing_sums(fact, trailing_weeks)).filter(F.col("rate_effect") > 0)
    total = unfavourable.agg(F.sum("rate_effect")).scalar()
    order = [F.col("rate_effect").desc(), F.col("entity_id").asc()]
    w = Window.orderBy(*order)
    ranked = unfavourable.orderBy(*order).limit(k).withColumn("share", safe_div(F.col("rate_effect"), total))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "entity_id", "region", "rate_effect", "share",
        F.sum("share").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_share"),
    )


def churn_impact(fact: DataFrame) -> DataFrame:
    """Hubs with inactive weeks: last inactive and last active week, lost plan cost, inactive weeks."""
    inactive = ~F.col("active")
    per_hub = fact.groupBy("entity_id").agg(
        F.max(F.when(inactive, F.col("week_num"))).alias("last_inactive_week"),
        F.max(F.when(F.col("active"), F.col("week_num"))).alias("last_active_week"),
        F.sum(F.when(inactive, exact("plan_cost"))).alias("_lost"),
        F.count_if(inactive).alias("inactive_weeks"),
        latest_region(),
    ).filter(F.col("inactive_weeks") > 0)
    return per_hub.select(
        "entity_id",
        "region",
        "last_inactive_week",
        "last_active_week",
        as_double("_lost").alias("lost_plan_cost_opportunity"),
        "inactive_weeks",
    )


def rate_trend(fact: DataFrame, active_only: bool = False, weighted: bool = False) -> DataFrame:
    """Per region and week: mean actual and plan rate (4 dp) and the number of rows.

    By default the means are unweighted and include inactive rows, which carry the plan
    rate and so dilute drift. ``active_only`` drops them; ``weighted`` weights each rate
    by its own side's volume (a cost-per-package view instead of a per-hub view).
    """
    rows = fact.filter(F.col("active")) if active_only else fact

    def mean(rate: str, volume: str) -> Column:
        if not weighted:
            return F.avg(exact(rate))
        return safe_div(F.sum(exact(rate) * exact(volume)), F.sum(exact(volume)))

    return rows.groupBy("region", "week_num").agg(
        round_half_up(mean("actual_rate", "actual_volume"), 4).alias("avg_actual_rate"),
        round_half_up(mean("plan_rate", "plan_volume"), 4).alias("avg_plan_rate"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def ramp_performance(fact: DataFrame, roster: DataFrame) -> DataFrame:
    """Weekly actual against plan volume for hubs onboarded after the start (onboard_week > 0)."""
    late = roster.filter(F.col("onboard_week") > 0).select("entity_id", "onboard_week")
    joined = fact.join(late, "entity_id", "inner")
    return joined.select(
        "entity_id",
        "onboard_week",
        "week_num",
        (F.col("week_num") - F.col("onboard_week")).alias("weeks_since_onboard"),
        "actual_volume",
        "plan_volume",
        pct("actual_volume", "plan_volume", 1).alias("pct_of_plan"),
    )


def variance_alerts(fact: DataFrame, threshold_pct: float = 10.0) -> DataFrame:
    """Hub-weeks adverse against plan or against the same hub's prior week beyond a threshold.

    The prior week is the hub's preceding row, if that is of the week before. The clean fact
    has one row per hub and week, so a hub's window is no longer than the calendar.
    """
    hub = Window.partitionBy("entity_id").orderBy("week_num")
    follows = F.col("entity_id").isNotNull() & (F.lag("week_num").over(hub) == F.col("week_num") - 1)
    joined = fact.withColumn("prior_cost", F.when(follows, F.lag("actual_cost").over(hub)))
    budget = safe_div((F.col("actual_cost") - F.col("plan_cost")) * F.lit(100.0), F.col("plan_cost"))
    trend = safe_div((F.col("actual_cost") - F.col("prior_cost")) * F.lit(100.0), F.col("prior_cost"))
    out = joined.select(
        "entity_id",
        "week_num",
        "actual_cost",
        "plan_cost",
        budget.alias("budget_var_pct"),
        "prior_cost",
        trend.alias("trend_var_pct"),
    ).select(
        "*",
        F.coalesce(F.col("budget_var_pct") > threshold_pct, F.lit(False)).alias("budget_alert"),
        F.coalesce(F.col("trend_var_pct") > threshold_pct, F.lit(False)).alias("trend_alert"),
    )
    return out.filter(F.col("budget_alert") | F.col("trend_alert"))


def review_summary(
    bridge: DataFrame, by: Sequence[str] = (), period: Sequence[str] = WEEK, keep: Sequence[str] = ()
) -> DataFrame:
    """Per week: favourable flag, dominant and offsetting effect, under-delivery flag and a review line.

    Takes the output of ``variance_bridge`` for the same ``by`` and ``period``; ``keep`` names further columns to carry along.
    """
    week = [F.format_string("Week %d", F.col("week_num"))] if "week_num" in period else []
    subject = F.concat_ws(", ", *week, *(F.coalesce(F.col(c), F.lit(f"no {c}")) for c in by))
    names = ("volume", "rate", "interaction")
    effects = [F.col(f"{n}_effect") for n in names]
    biggest = F.greatest(*[F.abs(e) for e in effects])
    dominant = F.when(F.abs(effects[0]) == biggest, F.lit("volume")).when(
        F.abs(effects[1]) == biggest, F.lit("rate")
    ).otherwise(F.lit("interaction"))
    total = F.col("total_variance")
    opposite = [F.when(F.signum(e) == -F.signum(total), F.abs(e)) for e in effects]
    biggest_opposite = F.greatest(*opposite)
    offsetting = F.when(biggest_opposite.isNull() | (total == 0), F.lit(None).cast("string"))
    for n, o in zip(names, opposite):
        offsetting = offsetting.when(o == biggest_opposite, F.lit(n))
    dominant_value = F.when(dominant == "volume", effects[0]).when(dominant == "rate", effects[1]).otherwise(
        effects[2]
    )
    summary = F.format_string(
        "%s: cost %s plan by %s, driven mainly by the %s effect (%s).",
        F.col("_subject"),
        F.when(total > 0, F.lit("over")).when(total < 0, F.lit("under")).otherwise(F.lit("on")),
        F.format_number(F.abs(total), 2),
        F.col("dominant_effect"),
        F.format_number(F.col("_dominant_value"), 2),
    )
    return (
        bridge.select(
            *by,
            *period,
            *keep,
            subject.alias("_subject"),
            "total_variance",
            (total <= 0).alias("favourable"),
            dominant.alias("dominant_effect"),
            offsetting.alias("offsetting_effect"),
            dominant_value.alias("_dominant_value"),
            effects[0].alias("_volume"),
        )
        .withColumn(
            "under_delivery_saving",
            (total < 0) & (F.col("dominant_effect") == "volume") & (F.col("_volume") < 0),
        )
        .withColumn("summary", summary)
        .select(
            *by,
            *period,
            *keep,
            "total_variance",
            "favourable",
            "dominant_effect",
            "offsetting_effect",
            "under_delivery_saving",
            "summary",
        )
    )


def worst_variance_by_region(fact: DataFrame, trailing_weeks: int = 4, k: int = 10) -> DataFrame:
    """Top ``k`` hubs by signed cost overspend over the trailing weeks within each hub's region.

    A per-region rank filtered to the top ``k`` is planned with a partial group limit
    before the shuffle, so a large region sends only its local leaders.
    """
    w = Window.partitionBy("region").orderBy(F.col("_cost_var").desc(), F.col("entity_id").asc())
    ranked = trailing_sums(fact, trailing_weeks).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "region",
        F.col("rank").cast("int").alias("rank"),
        "entity_id",
        as_double("_cost_var").alias("cost_variance"),
        as_double("_vol_var").alias("volume_variance"),
    )


def plan_accuracy(fact: DataFrame) -> DataFrame:
    """Per hub, how well the plan forecast actuals over its reported weeks.

    ``volume_mape_pct`` is the mean absolute percentage error of planned volume (weeks with
    a zero plan are left out of it); ``cost_bias_pct`` is Σ(actual − plan cost) / Σ plan
    cost, positive when the plan runs low. Both are grouped sums, so a hub's history never
    sits in one task.
    """
    planned = F.col("plan_volume") != 0
    ape = F.when(planned, F.abs(exact("actual_volume") - exact("plan_volume")) / F.abs(exact("plan_volume")))
    per_hub = fact.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.avg(ape).alias("_mape"),
        exact_sum("plan_cost").alias("_plan"),
        exact_sum("actual_cost").alias("_actual"),
        latest_region(),
    )
    return per_hub.select(
        "entity_id",
        "region",
        "weeks",
        round_half_up(F.col("_mape") * F.lit(100), 2).alias("volume_mape_pct"),
        money_pct(F.col("_actual") - F.col("_plan"), F.col("_plan")).alias("cost_bias_pct"),
    )
