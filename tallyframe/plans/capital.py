"""Capital underwriting jobs: sizing, phasing, coverage, cash flows, NPV, IRR and sensitivities.

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame; ``capital_underwriting`` also publishes its tables. The ``*_SQL`` constants
state the closed-form results in plain SQL for tests; IRRs are checked against an
independent root finder in the tests instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import capital as I
from tallyframe.operators import capital_choice as B
from tallyframe.sources.publish import job_path, replace_table, source_tag
from tallyframe.sources.tables import read_table

PORTFOLIO_DISCOUNT_RATE = 0.085


def _projects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "projects")


def _flows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "investment_flows")


def project_sizing(spark: SparkSession, root: str) -> DataFrame:
    """Development capex and stabilised NOI per capital project."""
    return I.project_sizing(_projects(spark, root))


def capex_phasing(spark: SparkSession, root: str) -> DataFrame:
    """Monthly construction draws per project along the 22-month S-curve, with cumulative spend."""
    return I.capex_phasing(_projects(spark, root))


def noi_ramp(spark: SparkSession, root: str) -> DataFrame:
    """Yearly NOI per project over its hold, ramping up to stabilised income."""
    return I.noi_ramp(_projects(spark, root))


def debt_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Interest-only debt sizing, yearly coverage, minimum coverage against the covenant, and leverage
    measures.
    """
    return I.debt_coverage(_projects(spark, root))


def covenant_headroom(spark: SparkSession, root: str) -> DataFrame:
    """Per project and covered year, how far NOI can fall before breaching the 1.5x covenant."""
    return I.covenant_headroom(_projects(spark, root))


def project_cash_flows(spark: SparkSession, root: str) -> DataFrame:
    """Unlevered yearly cash flows per project: capex at the start, ramped NOI, the sale at exit."""
    return I.project_cash_flows(_projects(spark, root))


def project_npv(spark: SparkSession, root: str) -> DataFrame:
    """NPV of each project's unlevered cash flows at its own discount rate."""
    return I.project_npv(_projects(spark, root))


def project_irr(spark: SparkSession, root: str) -> DataFrame:
    """Unlevered IRR per project and its spread over the project's discount rate as hurdle."""
    return I.project_irr(_projects(spark, root))


def return_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """IRR and NPV per project with yield on cost or exit cap rate moved one at a time."""
    return I.return_sensitivity(_projects(spark, root))


def lease_up_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Returns and debt coverage per project when lease-up starts late or runs at half pace."""
    return I.lease_up_sensitivity(_projects(spark, root))


def phased_build_returns(spark: SparkSession, root: str) -> DataFrame:
    """Returns per project with construction drawn month by month and income from delivery on, for two draw curves."""
    return I.phased_build_returns(_projects(spark, root))


def levered_returns(spark: SparkSession, root: str) -> DataFrame:
    """Equity IRR per project with interest-only debt drawn at the start and repaid at exit."""
    return I.levered_returns(_projects(spark, root))


def capital_underwriting(spark: SparkSession, root: str) -> DataFrame:
    """The underwriting job: quarantine projects with missing assumptions, then publish the
    per-project returns and the sensitivity table. Returns the published returns table."""
    tag = source_tag(root)
    returns, rejected = I.underwriting(_projects(spark, root))
    replace_table(rejected, job_path(spark, tag, "underwriting", "quarantine"))
    valid = I.complete_projects(_projects(spark, root))
    replace_table(I.return_sensitivity(valid), job_path(spark, tag, "underwriting", "sensitivity"))
    return replace_table(returns, job_path(spark, tag, "underwriting", "returns"))


def investment_npv(spark: SparkSession, root: str) -> DataFrame:
    """NPV of each existing investment's dated cash flows at the portfolio discount rate."""
    return I.investment_npv(_flows(spark, root), PORTFOLIO_DISCOUNT_RATE)


def investment_irr(spark: SparkSession, root: str) -> DataFrame:
    """IRR of every existing investment, with sign changes and a flag for possibly several roots."""
    return I.investment_irr(_flows(spark, root))


def capital_allocation(spark: SparkSession, root: str) -> DataFrame:
    """The capital allocation job: fund the projects that earn most per dollar of capex, within a quarter of all candidates' capex.

    Also publishes the funded projects, the totals per decision, and the incomplete projects with what they lack.
    """
    out = job_path(spark, source_tag(root), "capital_allocation")
    projects = replace_table(B.allocate_capital(_projects(spark, root)), f"{out}/projects")
    replace_table(projects.filter("decision = 'fund'").drop("missing", "decision"), f"{out}/funded")
    totals = projects.groupBy("decision").agg(F.count(F.lit(1)).alias("projects"), F.sum("capex").alias("capex"), F.sum("npv").alias("npv"))
    replace_table(totals, f"{out}/totals")
    replace_table(projects.filter("decision = 'incomplete'").select("project_id", "missing"), f"{out}/incomplete")
    return projects.drop("missing")


def npv_risk(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each project destroys value when its yield and exit cap rate are uncertain, with expected and bad-case NPV."""
    return B.npv_risk(_projects(spark, root))


# ---- the same results in SQL, for tests ---------------------------------------------

# Project schedules in SQL: one row per project and year t = 0..hold with its ramp factor.
PROJECT_YEARS_CTE = """
p AS (SELECT *, size_mw * unit_cost AS capex, size_mw * unit_cost * yield_on_cost AS stab FROM projects),
y AS (SELECT p.*, t, CASE WHEN t = 1 THEN 0.40 WHEN t = 2 THEN 0.85 ELSE 1.0 END AS factor
      FROM p, LATERAL (SELECT unnest(range(0, hold_years + 1)) AS t) r),
cf AS (SELECT project_id, t, discount_rate,
              CASE WHEN t = 0 THEN -capex WHEN t = hold_years THEN stab * factor + stab / exit_cap_rate
                   ELSE stab * factor END AS amount FROM y)"""

PROJECT_SIZING_SQL = f"WITH {PROJECT_YEARS_CTE} SELECT project_id, capex, stab AS stabilised_noi FROM p"

CAPEX_PHASING_SQL = f"""
WITH {PROJECT_YEARS_CTE},
c AS (SELECT range AS month, least(range, 24 - range) AS w FROM range(1, 23)),
cw AS (SELECT month, w, sum(w) OVER (ORDER BY month) AS cumw FROM c)
SELECT project_id, month, capex * w / 143.0 AS draw, capex * cumw / 143.0 AS cumulative_draw
FROM p, cw WHERE capex IS NOT NULL
"""

NOI_RAMP_SQL = f"""
WITH {PROJECT_YEARS_CTE}
SELECT project_id, CAST(t AS INTEGER) AS year, factor, stab * factor AS noi FROM y WHERE t >= 1
"""

DEBT_COVERAGE_SQL = f"""
WITH {PROJECT_YEARS_CTE},
d AS (SELECT project_id, CAST(t AS INTEGER) AS year, stab * factor AS noi, capex * loan_to_cost AS debt,
             capex * loan_to_cost * debt_rate AS interest,
             CASE WHEN t < hold_years THEN stab * factor / nullif(capex * loan_to_cost * debt_rate, 0) END AS dscr,
             capex * loan_to_cost / nullif(stab, 0) AS debt_to_noi, target_leverage * stab AS debt_capacity
      FROM y WHERE t >= 1)
SELECT project_id, year, noi, debt, interest, dscr, min(dscr) OVER (PARTITION BY project_id) AS min_dscr,
       min(dscr) OVER (PARTITION BY project_id) < 1.5 AS covenant_breach, debt_to_noi, debt_capacity
FROM d
"""

PROJECT_CASH_FLOWS_SQL = f"WITH {PROJECT_YEARS_CTE} SELECT project_id, CAST(t AS INTEGER) AS t, amount FROM cf"

PROJECT_NPV_SQL = f"""
WITH {PROJECT_YEARS_CTE}
SELECT project_id,
       CASE WHEN count(*) = count(amount / pow(1 + discount_rate, t)) THEN sum(amount / pow(1 + discount_rate, t)) END
         AS npv
FROM cf GROUP BY project_id
"""

INVESTMENT_NPV_SQL = """
WITH f AS (SELECT DISTINCT * FROM investment_flows)
SELECT investment_id, count(amount) AS n_flows, count(*) FILTER (WHERE amount IS NULL) AS null_amounts,
       coalesce(sum(amount / pow(1.085, t)), 0) AS npv
FROM f GROUP BY investment_id
"""

COVENANT_HEADROOM_SQL = f"""
WITH {PROJECT_YEARS_CTE}
SELECT project_id, CAST(t AS INTEGER) AS year, stab * factor AS noi, capex * loan_to_cost * debt_rate AS interest,
       stab * factor / (capex * loan_to_cost * debt_rate) AS dscr,
       stab * factor - 1.5 * (capex * loan_to_cost * debt_rate) AS headroom,
       (stab * factor - 1.5 * (capex * loan_to_cost * debt_rate)) / nullif(stab * factor, 0) AS headroom_pct
FROM y WHERE t >= 1 AND t < hold_years AND capex * loan_to_cost * debt_rate > 0
"""

CAPITAL_ALLOCATION_SQL = f"""
WITH {PROJECT_YEARS_CTE},
v AS (SELECT project_id, any_value(size_mw * unit_cost) AS capex,
             CASE WHEN count(*) = count(amount / pow(1 + discount_rate, t)) THEN sum(amount / pow(1 + discount_rate, t)) END AS npv
      FROM cf JOIN projects USING (project_id, discount_rate) GROUP BY project_id
      UNION ALL SELECT project_id, size_mw * unit_cost, NULL FROM projects WHERE discount_rate IS NULL),
r AS (SELECT *, round(npv / nullif(capex, 0), 6) AS profitability, coalesce(npv > 0 AND capex > 0, false) AS good FROM v),
c AS (SELECT project_id, row_number() OVER w AS priority, sum(capex::DECIMAL(24,6)) OVER w AS total, sum(capex::DECIMAL(24,6)) OVER () AS whole
      FROM r WHERE good WINDOW w AS (ORDER BY profitability DESC, project_id ROWS UNBOUNDED PRECEDING))
SELECT project_id, capex, npv, profitability, priority, total::DOUBLE AS cumulative_capex,
       CASE WHEN good THEN CASE WHEN total <= whole / 4 THEN 'fund' ELSE 'wait' END WHEN npv IS NOT NULL THEN 'reject' ELSE 'incomplete' END
         AS decision
FROM r LEFT JOIN c USING (project_id)
"""
