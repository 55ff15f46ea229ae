"""Multi-entity, multi-currency consolidation under FX scenarios and take rates.

Net revenue of an entity is GMV × take rate, translated to the reporting currency at
the scenario's rate (1 for the reporting currency itself). The group consolidates gross
translated revenue, eliminates a share as intercompany, and charges a fixed overhead
once per group and period. An entity whose currency has no rate in a scenario is left
out of that scenario's sums and counted in ``missing_fx`` instead of poisoning them.

Scenario grids aggregate GMV by (period, currency) *before* fanning out over scenarios
and take rates, so the fan-out multiplies a small aggregate, never the entity rows.
FX rates join as a small dimension table; the planner broadcasts it when its size is
under the broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.numeric import as_double, exact_sum, round_half_up, safe_div
from tallyframe.functions.text import format_money
from tallyframe.sources.publish import ensure_checkpoint_dir

REPORTING = "USD"
ELIMINATION_RATE = 0.02
OVERHEAD = 150.0
# Take rates of the scenario grid, in percent: 8.0 to 15.0 in half-point steps.
GRID_TAKE_RATES = tuple(8.0 + 0.5 * i for i in range(15))


def fx_rate(rate: Column, currency: Column, reporting: str = REPORTING) -> Column:
    """The translation rate: 1 for the reporting currency, else the scenario's rate (null if none)."""
    return F.when(currency == F.lit(reporting), F.lit(1.0)).otherwise(rate)


def translate(
    gmv: DataFrame, fx: DataFrame, scenario: str = "base", take_rate_pct: float = 12.0, reporting: str = REPORTING
) -> DataFrame:
    """Per GMV row: net local revenue, the scenario's rate and net revenue in the reporting currency."""
    rates = fx.filter(F.col("scenario") == F.lit(scenario)).select("currency", F.col("fx_rate").alias("_rate"))
    joined = gmv.join(rates, "currency", "left")
    rate = fx_rate(F.col("_rate"), F.col("currency"), reporting)
    net_local = F.col("gmv") * F.lit(take_rate_pct) / F.lit(100.0)
    return joined.select(
        "entity_id",
        "month",
        "currency",
        "gmv",
        net_local.alias("net_local"),
        rate.alias("fx_rate"),
        (net_local * rate).alias("net_reporting"),
    )


def consolidated(gross: Column, elimination_rate: float = ELIMINATION_RATE, overhead: float = OVERHEAD):
    """(gross, elimination, net) columns from a gross column; overhead once per group and period."""
    elimination = gross * F.lit(elimination_rate)
    return gross.alias("gross"), elimination.alias("elimination"), (gross - elimination - F.lit(overhead)).alias("net")


def consolidate(translated: DataFrame, by: Sequence[str] = ("month",)) -> DataFrame:
    """Group revenue per period: entities, missing rates, completeness, gross, elimination and net."""
    has_rate = F.col("fx_rate").isNotNull()
    agg = translated.groupBy(*by).agg(
        F.count(F.lit(1)).alias("entities"),
        F.count_if(~has_rate).alias("missing_fx"),
        F.coalesce(F.sum(F.when(has_rate, F.col("net_reporting"))), F.lit(0.0)).alias("_gross"),
    )
    return agg.select(*by, "entities", "missing_fx", (F.col("missing_fx") == 0).alias("complete"),
                      *consolidated(F.col("_gross")))


def entity_contribution(translated: DataFrame) -> DataFrame:
    """Each entity's translated revenue (whole units) and its share of the period's gross.

    The period gross is a grouped aggregate joined back on the period key, so no window
    holds a whole period's entities in one task.
    """
    rated = translated.filter(F.col("fx_rate").isNotNull())
    gross = rated.groupBy("month").agg(F.sum("net_reporting").alias("_gross"))
    return rated.join(gross, "month").select(
        "entity_id",
        "month",
        "net_reporting",
        round_half_up("net_reporting", 0).alias("translated_revenue"),
        safe_div(F.col("net_reporting") * F.lit(100.0), F.col("_gross")).alias("share_pct"),
    )


def currency_totals(gmv: DataFrame) -> DataFrame:
    """GMV summed per (month, currency) with its row count: the pre-aggregate of every grid."""
    return gmv.groupBy("month", "currency").agg(F.sum("gmv").alias("gmv"), F.count(F.lit(1)).alias("rows"))


def scenario_bases(totals: DataFrame, fx: DataFrame, scenarios: Column, reporting: str = REPORTING) -> DataFrame:
    """Per (scenario, month): Σ GMV × rate over rated rows (take rate 100%), rows and rows without a rate."""
    fanned = totals.select("*", F.explode(scenarios).alias("scenario"))
    joined = fanned.join(fx.select("scenario", "currency", F.col("fx_rate").alias("_rate")),
                         ["scenario", "currency"], "left")
    rate = fx_rate(F.col("_rate"), F.col("currency"), reporting)
    return joined.groupBy("scenario", "month").agg(
        F.coalesce(F.sum(F.col("gmv") * rate), F.lit(0.0)).alias("base_gross"),
        F.sum("rows").alias("entities"),
        F.coalesce(F.sum(F.when(rate.isNull(), F.col("rows"))), F.lit(0)).alias("missing_fx"),
    )


def scenario_grid(bases: DataFrame, take_rates: Sequence[float] = GRID_TAKE_RATES) -> DataFrame:
    """Consolidated gross, elimination and net for every scenario, take rate and month."""
    rates = F.array(*[F.lit(float(r)) for r in take_rates])
    fanned = bases.select("*", F.explode(rates).alias("take_rate_pct"))
    gross = F.col("base_gross") * F.col("take_rate_pct") / F.lit(100.0)
    return fanned.select(
        "scenario",
        "take_rate_pct",
        "month",
        F.col("missing_fx").cast("bigint").alias("missing_fx"),
        (F.col("missing_fx") == 0).alias("complete"),
        *consolidated(gross),
    )


def consolidation_by_scenario(bases: DataFrame, take_rate_pct: float = 12.0) -> DataFrame:
    """Consolidated result per (scenario, month) at one take rate."""
    gross = F.col("base_gross") * F.lit(take_rate_pct) / F.lit(100.0)
    return bases.select(
        "scenario",
        "month",
        F.col("entities").cast("bigint").alias("entities"),
        F.col("missing_fx").cast("bigint").alias("missing_fx"),
        (F.col("missing_fx") == 0).alias("complete"),
        *consolidated(gross),
    )


def fx_swing(bases: DataFrame, take_rate_pct: float = 12.0, low: str = "strong", mid: str = "base",
             high: str = "weak") -> DataFrame:
    """Swing in consolidated net between the weak- and strong-dollar scenarios, relative to base."""
    net = (F.col("base_gross") * F.lit(take_rate_pct / 100.0)) * F.lit(1 - ELIMINATION_RATE) - F.lit(OVERHEAD)

    def net_of(s: str) -> Column:
        return F.max(F.when(F.col("scenario") == s, net))

    per_month = bases.groupBy("month").agg(
        net_of(low).alias("net_strong"),
        net_of(mid).alias("net_base"),
        net_of(high).alias("net_weak"),
        F.max("missing_fx").alias("_missing"),
    )
    return per_month.select(
        "month",
        "net_strong",
        "net_base",
        "net_weak",
        safe_div((F.col("net_weak") - F.col("net_strong")) * F.lit(100.0), F.col("net_base")).alias("fx_swing_pct"),
        (F.col("_missing") == 0).alias("complete"),
    )


def take_rate_sensitivity(bases: DataFrame, take_rates: Sequence[float] = GRID_TAKE_RATES[1:],
                          step: float = 0.5) -> DataFrame:
    """Change in consolidated net per point of take rate, from each rate and the one a step below."""
    rates = F.array(*[F.lit(float(r)) for r in take_rates])
    fanned = bases.select("*", F.explode(rates).alias("take_rate_pct"))

    def net_at(r: Column) -> Column:
        return F.col("base_gross") * r / F.lit(100.0) * F.lit(1 - ELIMINATION_RATE) - F.lit(OVERHEAD)

    here = net_at(F.col("take_rate_pct"))
    below = net_at(F.col("take_rate_pct") - F.lit(step))
    return fanned.select(
        "scenario", "month", "take_rate_pct", here.alias("net"), ((here - below) / F.lit(step)).alias("net_change_per_point")
    )


def intercompany_reconciliation(translated: DataFrame) -> DataFrame:
    """Entity books tied to the group: pro-rata elimination and overhead, entity net, and a
    TOTAL row per period whose tie-out is Σ entity net − group net (zero up to rounding).

    Translated rows are stored once and serve the periods' gross, the detail and the totals.
    """
    ensure_checkpoint_dir(translated.sparkSession)
    rated = translated.filter(F.col("fx_rate").isNotNull()).select(
        "entity_id", "month", F.col("net_reporting").alias("translated")
    ).checkpoint()
    gross = rated.groupBy("month").agg(F.sum("translated").alias("_gross"))
    share = safe_div(F.col("translated"), F.col("_gross"))
    entity = rated.join(gross, "month").select(
        "entity_id",
        "month",
        "translated",
        share.alias("share"),
        (F.col("_gross") * F.lit(ELIMINATION_RATE) * share).alias("elimination_alloc"),
        (F.lit(OVERHEAD) * share).alias("overhead_alloc"),
        "_gross",
    ).withColumn("entity_net", F.col("translated") - F.col("elimination_alloc") - F.col("overhead_alloc"))
    cols = ["translated", "share", "elimination_alloc", "overhead_alloc", "entity_net"]
    total = entity.groupBy("month").agg(*[F.sum(c).alias(c) for c in cols], F.first("_gross").alias("_gross"))
    group_net = F.col("_gross") * F.lit(1 - ELIMINATION_RATE) - F.lit(OVERHEAD)
    total = total.select(
        F.lit("TOTAL").alias("entity_id"), "month", *cols, (F.col("entity_net") - group_net).alias("tie_out")
    )
    return entity.select("entity_id", "month", *cols, F.lit(None).cast("double").alias("tie_out")).unionByName(total)


def fx_rate_gaps(gmv: DataFrame, fx: DataFrame, scenarios: Column, reporting: str = REPORTING) -> DataFrame:
    """Scenario-currency pairs needed by GMV rows that have no usable rate, with entity-months affected."""
    needed = (
        gmv.filter(F.col("currency") != F.lit(reporting))
        .groupBy("currency")
        .agg(F.count(F.lit(1)).alias("entity_months"))
        .select("*", F.explode(scenarios).alias("scenario"))
    )
    usable = fx.filter(F.col("fx_rate").isNotNull()).select("scenario", "currency")
    return needed.join(usable, ["scenario", "currency"], "left_anti").select("scenario", "currency", "entity_months")


def translate_all(gmv: DataFrame, fx: DataFrame, scenarios: Column, take_rate_pct: float = 12.0,
                  reporting: str = REPORTING) -> DataFrame:
    """Every GMV row translated under every scenario (the published entity table of a run)."""
    fanned = gmv.select("*", F.explode(scenarios).alias("scenario"))
    joined = fanned.join(fx.select("scenario", "currency", F.col("fx_rate").alias("_rate")),
                         ["scenario", "currency"], "left")
    rate = fx_rate(F.col("_rate"), F.col("currency"), reporting)
    net_local = F.col("gmv") * F.lit(take_rate_pct) / F.lit(100.0)
    return joined.select(
        "scenario", "entity_id", "month", "currency", "gmv", net_local.alias("net_local"), rate.alias("fx_rate"),
        (net_local * rate).alias("net_reporting"),
    )


def consolidation_statement(bases: DataFrame, take_rate_pct: float = 12.0, symbol: str = "$",
                            suffix: str = "K") -> DataFrame:
    """Group P&L lines per scenario and month (gross, elimination, overhead, net) with display text.

    Amounts are in thousands of the reporting currency; deductions show in parentheses.
    """
    gross = F.col("base_gross") * F.lit(take_rate_pct) / F.lit(100.0)
    elimination = gross * F.lit(ELIMINATION_RATE)
    lines = F.array(
        F.struct(F.lit(1).alias("line_order"), F.lit("gross").alias("line"), gross.alias("amount")),
        F.struct(F.lit(2).alias("line_order"), F.lit("elimination").alias("line"), (-elimination).alias("amount")),
        F.struct(F.lit(3).alias("line_order"), F.lit("overhead").alias("line"), F.lit(-OVERHEAD).alias("amount")),
        F.struct(
            F.lit(4).alias("line_order"), F.lit("net").alias("line"),
            (gross - elimination - F.lit(OVERHEAD)).alias("amount"),
        ),
    )
    rows = bases.select("scenario", "month", F.explode(lines).alias("l"))
    return rows.select(
        "scenario",
        "month",
        F.col("l.line_order").alias("line_order"),
        F.col("l.line").alias("line"),
        F.col("l.amount").alias("amount"),
        format_money(F.col("l.amount"), symbol, suffix).alias("display"),
    )


def fx_exposure(totals: DataFrame, fx: DataFrame, take_rate_pct: float = 12.0, low: str = "strong",
                mid: str = "base", high: str = "weak", reporting: str = REPORTING) -> DataFrame:
    """Per month and currency: translated net revenue under the mid scenario, its share of the
    month's gross, and its contribution to the weak-minus-strong swing in group net.

    Overhead is the same in every scenario, so the group swing is the sum of these
    per-currency contributions. Starts from the (month, currency) pre-aggregate.
    """

    def rate_of(s: str) -> DataFrame:
        return fx.filter(F.col("scenario") == F.lit(s)).select("currency", F.col("fx_rate").alias(f"_{s}"))

    joined = totals.join(rate_of(mid), "currency", "left").join(rate_of(low), "currency", "left").join(
        rate_of(high), "currency", "left"
    )
    take = F.lit(take_rate_pct / 100.0)
    base_rate = fx_rate(F.col(f"_{mid}"), F.col("currency"), reporting)
    net = F.col("gmv") * take * base_rate
    swing = F.col("gmv") * take * F.lit(1 - ELIMINATION_RATE) * (
        fx_rate(F.col(f"_{high}"), F.col("currency"), reporting) - fx_rate(F.col(f"_{low}"), F.col("currency"),
                                                                            reporting)
    )
    rated = joined.filter(base_rate.isNotNull()).select("month", "currency", "gmv", net.alias("net_reporting"),
                                                        swing.alias("swing_contribution"))
    gross = rated.groupBy("month").agg(F.sum("net_reporting").alias("_gross"))
    return rated.join(gross, "month").select(
        "month",
        "currency",
        "gmv",
        "net_reporting",
        safe_div(F.col("net_reporting") * F.lit(100.0), F.col("_gross")).alias("share_pct"),
        "swing_contribution",
    )


def dated_translation(gmv: DataFrame, rates: DataFrame, take_rate_pct: float = 12.0, reporting: str = REPORTING) -> DataFrame:
    """Per month and currency: net revenue in local currency and the month's rate, null where ``rates`` has none.

    ``rates`` has columns month, currency and fx_rate, one row for each pair.
    """
    totals = gmv.groupBy("month", "currency").agg((as_double(exact_sum("gmv")) * take_rate_pct / 100.0).alias("net_local"))
    priced = totals.join(rates.select("month", "currency", F.col("fx_rate").alias("_rate")), ["month", "currency"], "left")
    return priced.select("month", "currency", "net_local", fx_rate(F.col("_rate"), F.col("currency"), reporting).alias("fx_rate"))


def constant_currency_growth(translated: DataFrame) -> DataFrame:
    """Yearly revenue growth as reported and at last year's exchange rates, per month and currency, from ``dated_translation``.

    The row with a null currency is the group's, over the currencies with revenue and a rate in both years.
    """
    month = F.year("month") * 12 + F.month("month")
    year_ago = Window.partitionBy("currency").orderBy(month).rangeBetween(-12, -12)
    rated = translated.filter("fx_rate is not null").withColumn("_ago", F.first(F.struct("net_local", "fx_rate")).over(year_ago))
    amounts = rated.filter("_ago is not null").select(
        "month", "currency", (F.col("_ago.net_local") * F.col("_ago.fx_rate")).alias("prior_revenue"),
        (F.col("net_local") * F.col("fx_rate")).alias("revenue"), (F.col("net_local") * F.col("_ago.fx_rate")).alias("constant_revenue"))
    names = ("prior_revenue", "revenue", "constant_revenue")
    sums = amounts.rollup("month", "currency").agg(*(F.sum(c).alias(c) for c in names)).filter("month is not null")

    def growth(revenue: str) -> Column:
        return safe_div(F.lit(100.0) * (F.col(revenue) - F.col("prior_revenue")), F.col("prior_revenue"))

    return sums.select(
        "month", "currency", *(round_half_up(c, 6).alias(c) for c in names),
        round_half_up(F.col("revenue") - F.col("constant_revenue"), 6).alias("fx_effect"),
        growth("revenue").alias("growth_pct"), growth("constant_revenue").alias("constant_growth_pct"))
