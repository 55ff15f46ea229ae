"""Ratio-driven three-statement forecast: income statement, cash flow and balance sheet.

Per company, the latest year with revenue, operating income and net income reported is
the base. Each scenario grows revenue at its own rate; margins are the base year's;
D&A, capex and working capital are fixed shares of revenue. The opening balance sheet
is built from the base year by the same ratios (cash, PP&E, working capital, all equity
funded), and is rolled forward year by year:

- cash flow from operations = net income + D&A − increase in working capital
- free cash flow = operations − capex; cash = opening cash + cumulative free cash flow
- PP&E = opening PP&E + cumulative (capex − D&A); equity = opening equity + cumulative net income

There is no debt, so no circular interest, and assets minus equity (``balance_check``)
is zero up to floating point. Cumulative sums are windows over one company-scenario's
forecast years, a group bounded by the horizon.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Ratios:
    """Balance-sheet and cash-flow drivers as shares of revenue."""

    da_pct: float = 0.04
    capex_pct: float = 0.05
    working_capital_pct: float = 0.10
    opening_cash_pct: float = 0.10
    opening_ppe_pct: float = 0.50


# Default revenue growth per scenario: (scenario, yearly revenue growth).
DEFAULT_SCENARIOS = (("bull", 0.12), ("base", 0.07), ("bear", 0.02))


def three_statement(
    financials: DataFrame,
    scenarios: Sequence[tuple[str, float]] = DEFAULT_SCENARIOS,
    ratios: Ratios = Ratios(),
    horizon: int = 5,
) -> DataFrame:
    complete = financials.filter(
        F.col("revenue").isNotNull() & F.col("operating_income").isNotNull() & F.col("net_income").isNotNull()
        & (F.col("revenue") != 0)
    )
    base = complete.groupBy("company_id").agg(
        F.max("period").alias("base_period"),
        F.max_by("revenue", "period").alias("base_revenue"),
        F.max_by("operating_income", "period").alias("base_oi"),
        F.max_by("net_income", "period").alias("base_ni"),
    )
    cases = F.array(*[F.struct(F.lit(n).alias("scenario"), F.lit(float(g)).alias("g")) for n, g in scenarios])
    rows = (
        base.select("*", F.explode(cases).alias("c"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
        .select(
            "company_id",
            F.col("c.scenario").alias("scenario"),
            (F.col("base_period") + F.col("h")).alias("period"),
            "h",
            "base_revenue",
            (F.col("base_oi") / F.col("base_revenue")).alias("_op_margin"),
            (F.col("base_ni") / F.col("base_revenue")).alias("_net_margin"),
            (F.col("base_revenue") * F.pow(1.0 + F.col("c.g"), F.col("h"))).alias("revenue"),
            (F.col("base_revenue") * F.pow(1.0 + F.col("c.g"), F.col("h") - 1)).alias("_prior_revenue"),
        )
    )
    r = ratios
    wc_pct = F.lit(r.working_capital_pct)
    flows = rows.select(
        "company_id",
        "scenario",
        "period",
        "revenue",
        (F.col("revenue") * F.col("_op_margin")).alias("operating_income"),
        (F.col("revenue") * F.col("_net_margin")).alias("net_income"),
        (F.col("revenue") * r.da_pct).alias("depreciation"),
        (F.col("revenue") * r.capex_pct).alias("capex"),
        ((F.col("revenue") - F.col("_prior_revenue")) * wc_pct).alias("working_capital_change"),
        (F.col("base_revenue") * r.opening_cash_pct).alias("_open_cash"),
        (F.col("base_revenue") * r.opening_ppe_pct).alias("_open_ppe"),
        (F.col("base_revenue") * wc_pct).alias("_open_wc"),
    )
    cfo = F.col("net_income") + F.col("depreciation") - F.col("working_capital_change")
    flows = flows.withColumn("operating_cash_flow", cfo).withColumn(
        "free_cash_flow", F.col("operating_cash_flow") - F.col("capex")
    )
    w = Window.partitionBy("company_id", "scenario").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    opening_equity = F.col("_open_cash") + F.col("_open_ppe") + F.col("_open_wc")
    out = flows.select(
        "*",
        (F.col("_open_cash") + F.sum("free_cash_flow").over(w)).alias("cash"),
        (F.col("_open_ppe") + F.sum(F.col("capex") - F.col("depreciation")).over(w)).alias("ppe"),
        (F.col("revenue") * wc_pct).alias("working_capital"),
        (opening_equity + F.sum("net_income").over(w)).alias("equity"),
    )
    assets = F.col("cash") + F.col("ppe") + F.col("working_capital")
    return out.select(
        "company_id",
        "scenario",
        "period",
        "revenue",
        "operating_income",
        "net_income",
        "depreciation",
        "capex",
        "working_capital_change",
        "operating_cash_flow",
        "free_cash_flow",
        "cash",
        "ppe",
        "working_capital",
        assets.alias("total_assets"),
        "equity",
        (assets - F.col("equity")).alias("balance_check"),
    )
