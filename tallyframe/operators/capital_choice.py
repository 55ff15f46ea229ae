"""Choosing among capital projects: which to fund within a budget, and how likely each is to lose value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.numeric import as_double, exact, exact_sum, round_half_up, safe_div
from tallyframe.operators.capital import bisect, capex, parallelism, ramp_of, schedule_npv, spread, stabilised_noi
from tallyframe.sources.publish import ensure_checkpoint_dir

VALUE_INPUTS = ("size_mw", "unit_cost", "yield_on_cost", "exit_cap_rate", "discount_rate", "hold_years")


def _npv(projects: DataFrame) -> Column:
    return schedule_npv(capex(), stabilised_noi(), F.col("exit_cap_rate"), F.col("hold_years"), F.col("discount_rate"), ramp=ramp_of(projects))


def allocate_capital(projects: DataFrame, budget_share: float = 0.25) -> DataFrame:
    """Fund the projects that earn most per dollar of capex until the budget is spent.

    The budget is ``budget_share`` of the capex of all candidates, the projects with a positive NPV. ``decision`` is ``fund``,
    ``wait`` (a candidate beyond the budget), ``reject`` (no candidate) or ``incomplete`` (no NPV), and
    ``missing`` names what an incomplete project lacks.

    Projects are sorted into ranges. Each range is numbered by itself and starts where the ranges before it end, so no task
    holds all of them.
    """
    ensure_checkpoint_dir(projects.sparkSession)
    missing = F.array_compact(F.array(*(
        F.when(F.col(c).isNull() | ((F.col(c) == 0) if c == "exit_cap_rate" else F.lit(False)), F.lit(c)) for c in VALUE_INPUTS)))
    valued = projects.select("project_id", capex().alias("capex"), _npv(projects).alias("npv"), F.array_join(missing, ",").alias("missing"))
    valued = valued.withColumn("profitability", round_half_up(safe_div("npv", "capex"), 6)).withColumn(
        "_candidate", F.coalesce((F.col("npv") > 0) & (F.col("capex") > 0), F.lit(False)))
    best_first = [F.col("_candidate").desc(), F.col("profitability").desc(), F.col("project_id")]
    ranges = valued.repartitionByRange(parallelism(valued), *best_first).withColumn("_range", F.spark_partition_id()).checkpoint()

    spent = exact("capex")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    starts = ranges.filter("_candidate").groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), exact_sum("capex").alias("_sum")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_capex_before"),
        (as_double(F.sum("_sum").over(Window.partitionBy())) * budget_share).alias("_budget"))
    in_range = Window.partitionBy("_range").orderBy(*best_first)
    numbered = ranges.withColumn("_row", F.row_number().over(in_range)).withColumn(
        "_spent", F.sum(spent).over(in_range.rowsBetween(Window.unboundedPreceding, 0))).join(starts, "_range", "left")
    total = as_double(F.col("_capex_before") + F.col("_spent"))
    decision = F.when(F.col("_candidate"), F.when(total <= F.col("_budget"), "fund").otherwise("wait")).when(
        F.col("npv").isNotNull(), "reject").otherwise("incomplete")
    return numbered.select(
        "project_id", "capex", "npv", "profitability", F.when(F.col("_candidate"), F.col("_rows_before") + F.col("_row")).alias("priority"),
        F.when(F.col("_candidate"), total).alias("cumulative_capex"), decision.alias("decision"), "missing")


def npv_risk(projects: DataFrame, yield_range: float = 0.02, exit_range: float = 0.01, bad_case: float = 0.05, steps: int = 32) -> DataFrame:
    """Chance that a project destroys value when its yield on cost and exit cap rate are both uncertain.

    Each moves evenly within its range around the stored value, independently. ``loss_probability`` is that of a negative NPV,
    ``mean_npv`` the expected NPV and ``low_npv`` the one undershot with probability ``bad_case``. Projects with
    missing inputs, without capex or with an exit cap rate below twice its range are left out.

    NPV is linear in the yield, so for one exit cap rate the chance of staying below a value is exact; it is averaged over
    ``steps`` exit cap rates inside the project's own row.
    """
    usable = (capex() > 0) & (F.col("exit_cap_rate") >= 2 * exit_range)
    for name in VALUE_INPUTS:
        usable = usable & F.col(name).isNotNull()
    rate, hold, exit_cap = F.col("discount_rate"), F.col("hold_years"), F.col("exit_cap_rate")
    at_exit = F.pow(1.0 + rate, -hold.cast("double"))
    income = schedule_npv(F.lit(0.0), F.lit(1.0), F.lit(1.0), hold, rate, ramp=ramp_of(projects)) - at_exit
    rows = spread(projects.filter(usable), "project_id").select(
        "project_id", capex().alias("capex"), "yield_on_cost", exit_cap.alias("exit_cap_rate"), _npv(projects).alias("npv"),
        income.alias("income"), at_exit.alias("at_exit"))
    rates = F.transform(F.sequence(F.lit(0), F.lit(steps - 1)), lambda i: exit_cap + exit_range * ((2 * i + 1) / steps - 1.0))
    rows = rows.withColumn("worth", F.transform(rates, lambda cap: F.col("income") + F.col("at_exit") / cap))  # of 1 a year of stabilised NOI
    lowest, highest = F.col("yield_on_cost") - yield_range, F.col("yield_on_cost") + yield_range

    def chance_below(multiple: Column) -> Column:
        """Probability that the project is worth less than this multiple of its capex."""
        share = F.aggregate("worth", F.lit(0.0), lambda total, worth: total + F.least(
            F.greatest((multiple / worth - lowest) / (2 * yield_range), F.lit(0.0)), F.lit(1.0)))
        return share / steps

    least = F.least(lowest * F.array_min("worth"), lowest * F.array_max("worth"))
    most = F.greatest(highest * F.array_min("worth"), highest * F.array_max("worth"))
    low = least + (most - least) * bisect(lambda x: chance_below(least + (most - least) * x) - bad_case, 0.0, 1.0, steps=24)
    mean_sale = F.col("at_exit") * F.log((exit_cap + exit_range) / (exit_cap - exit_range)) / (2 * exit_range)
    return rows.select(
        "project_id", "npv", chance_below(F.lit(1.0)).alias("loss_probability"),
        (F.col("capex") * (F.col("yield_on_cost") * (F.col("income") + mean_sale) - 1.0)).alias("mean_npv"),
        (F.col("capex") * (low - 1.0)).alias("low_npv"))
