"""Monthly consolidation jobs: GMV ingest, FX translation, scenario grids and reconciliation.

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame; ``gmv_ingest`` and ``consolidation_run`` also publish their tables. The
``*_SQL`` constants state the same results in plain SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import consolidation as C
from tallyframe.sources import gmv as S
from tallyframe.sources.publish import job_path, replace_table, source_tag
from tallyframe.sources.tables import read_table

TAKE_RATE_PCT = 12.0
SWING_SCENARIOS = ("strong", "base", "weak")


def _gmv(spark: SparkSession, root: str) -> DataFrame:
    return S.reported_gmv(read_table(spark, root, "entity_gmv"))


def _fx(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fx_rates")


def _bases(spark: SparkSession, root: str, scenarios=None) -> DataFrame:
    fx = _fx(spark, root)
    return C.scenario_bases(C.currency_totals(_gmv(spark, root)), fx, scenarios if scenarios is not None
                            else S.scenarios_of(fx))


def gmv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Publish the clean GMV table and a quarantine of rows with malformed currency codes."""
    clean, rejected = S.ingest(read_table(spark, root, "entity_gmv"))
    tag = source_tag(root)
    replace_table(rejected, job_path(spark, tag, "gmv_quarantine"))
    return replace_table(clean, job_path(spark, tag, "gmv_clean"))


def fx_translate(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's monthly net revenue (GMV × 12% take rate) translated to US dollars under the base
    scenario.
    """
    return C.translate(_gmv(spark, root), _fx(spark, root), "base", TAKE_RATE_PCT)


def consolidate(spark: SparkSession, root: str) -> DataFrame:
    """Group revenue per month in US dollars under the base scenario: gross, elimination, overhead and net."""
    return C.consolidate(C.translate(_gmv(spark, root), _fx(spark, root), "base", TAKE_RATE_PCT))


def entity_contribution(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's translated revenue and its share of the month's gross group revenue."""
    return C.entity_contribution(C.translate(_gmv(spark, root), _fx(spark, root), "base", TAKE_RATE_PCT))


def scenario_grid(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated gross, elimination and net for every FX scenario and take rate from 8% to 15%, per
    month.
    """
    return C.scenario_grid(_bases(spark, root))


def fx_swing(spark: SparkSession, root: str) -> DataFrame:
    """Swing in consolidated net between the weak- and strong-dollar scenarios relative to base, per month."""
    scenarios = F.array(*[F.lit(s) for s in SWING_SCENARIOS])
    return C.fx_swing(_bases(spark, root, scenarios), TAKE_RATE_PCT, *SWING_SCENARIOS)


def take_rate_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Change in consolidated net per point of take rate, per scenario, month and half-point step."""
    return C.take_rate_sensitivity(_bases(spark, root))


def intercompany_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Entity books tied to the group: pro-rata elimination and overhead, entity net, and a tie-out row."""
    return C.intercompany_reconciliation(C.translate(_gmv(spark, root), _fx(spark, root), "base", TAKE_RATE_PCT))


def fx_rate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Scenario-currency pairs needed by GMV that lack a usable FX rate, with the entity-months affected."""
    fx = _fx(spark, root)
    return C.fx_rate_gaps(_gmv(spark, root), fx, S.scenarios_of(fx))


def fx_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per month and currency: base-scenario net revenue, share of gross, and contribution to the FX swing."""
    return C.fx_exposure(C.currency_totals(_gmv(spark, root)), _fx(spark, root), TAKE_RATE_PCT)


def consolidation_statement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly group P&L lines under every FX scenario at a 12% take rate, with display text."""
    return C.consolidation_statement(_bases(spark, root), TAKE_RATE_PCT)


def consolidation_run(spark: SparkSession, root: str) -> DataFrame:
    """The monthly consolidation job: publish the clean GMV, every entity translated under
    every scenario at a 12% take rate, the consolidated group result per scenario and month,
    and the missing-rate report. Returns the consolidated table.

    The consolidation reads the published latest submissions and aggregates them by
    (month, currency) before the scenario fan-out.
    """
    tag = source_tag(root)
    fx = _fx(spark, root)
    scenarios = S.scenarios_of(fx)
    latest = replace_table(S.latest_gmv(read_table(spark, root, "entity_gmv")), job_path(spark, tag, "run", "gmv"))
    gmv = latest.filter(F.col("gmv").isNotNull())
    replace_table(C.translate_all(gmv, fx, scenarios, TAKE_RATE_PCT), job_path(spark, tag, "run", "translated"))
    replace_table(C.fx_rate_gaps(gmv, fx, scenarios), job_path(spark, tag, "run", "fx_rate_gaps"))
    bases = C.scenario_bases(C.currency_totals(gmv), fx, scenarios)
    return replace_table(C.consolidation_by_scenario(bases, TAKE_RATE_PCT), job_path(spark, tag, "run", "consolidated"))


# ---- the same results in SQL, for tests ---------------------------------------------

# Latest GMV submission per entity and month with a value, and FX lookups in SQL.
GMV_CTE = """
g_all AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT entity_id, entity_name, upper(trim(currency)) AS currency, month, gmv, reported_at,
           row_number() OVER (PARTITION BY entity_id, month ORDER BY reported_at DESC) AS rn
    FROM entity_gmv) t
  WHERE rn = 1),
g AS (SELECT * FROM g_all WHERE gmv IS NOT NULL),
sc AS (SELECT DISTINCT scenario FROM fx_rates),
gs AS (
  SELECT g.*, sc.scenario, CASE WHEN g.currency = 'USD' THEN 1.0 ELSE f.fx_rate END AS rate
  FROM g CROSS JOIN sc LEFT JOIN fx_rates f ON f.scenario = sc.scenario AND f.currency = g.currency),
agg AS (
  SELECT scenario, month, count(*) AS entities, count(*) FILTER (WHERE rate IS NULL) AS missing_fx,
         coalesce(sum(gmv * rate) FILTER (WHERE rate IS NOT NULL), 0) AS bg
  FROM gs GROUP BY ALL)"""

GMV_INGEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT entity_id, entity_name, upper(trim(currency)) AS currency, month, gmv, reported_at,
         row_number() OVER (PARTITION BY entity_id, month ORDER BY reported_at DESC) AS rn
  FROM entity_gmv WHERE regexp_full_match(upper(trim(currency)), '[A-Z]{3}')) t
WHERE rn = 1
"""

FX_TRANSLATE_SQL = f"""
WITH {GMV_CTE}
SELECT entity_id, month, currency, gmv, gmv * 12 / 100.0 AS net_local, rate AS fx_rate,
       gmv * 12 / 100.0 * rate AS net_reporting
FROM gs WHERE scenario = 'base'
"""

CONSOLIDATE_SQL = f"""
WITH {GMV_CTE}
SELECT month, entities, missing_fx, missing_fx = 0 AS complete, bg * 0.12 AS gross, bg * 0.12 * 0.02 AS elimination,
       bg * 0.12 - bg * 0.12 * 0.02 - 150 AS net
FROM agg WHERE scenario = 'base'
"""

ENTITY_CONTRIBUTION_SQL = f"""
WITH {GMV_CTE},
r AS (SELECT entity_id, month, gmv * 0.12 * rate AS nr FROM gs WHERE scenario = 'base' AND rate IS NOT NULL)
SELECT entity_id, month, nr AS net_reporting, round(CAST(nr AS DECIMAL(38,10)), 0) AS translated_revenue,
       nr * 100 / nullif(sum(nr) OVER (PARTITION BY month), 0) AS share_pct
FROM r
"""

SCENARIO_GRID_SQL = f"""
WITH {GMV_CTE},
tr AS (SELECT 8.0 + 0.5 * range AS take_rate_pct FROM range(0, 15))
SELECT scenario, take_rate_pct, month, missing_fx, missing_fx = 0 AS complete, bg * take_rate_pct / 100 AS gross,
       bg * take_rate_pct / 100 * 0.02 AS elimination, bg * take_rate_pct / 100 * 0.98 - 150 AS net
FROM agg, tr
"""

FX_SWING_SQL = f"""
WITH {GMV_CTE},
n AS (SELECT month, max(bg * 0.12 * 0.98 - 150) FILTER (WHERE scenario = 'strong') AS net_strong,
             max(bg * 0.12 * 0.98 - 150) FILTER (WHERE scenario = 'base') AS net_base,
             max(bg * 0.12 * 0.98 - 150) FILTER (WHERE scenario = 'weak') AS net_weak,
             max(missing_fx) FILTER (WHERE scenario IN ('strong', 'base', 'weak')) AS m
      FROM agg GROUP BY month)
SELECT month, net_strong, net_base, net_weak, 100 * (net_weak - net_strong) / nullif(net_base, 0) AS fx_swing_pct,
       m = 0 AS complete
FROM n
"""

TAKE_RATE_SENSITIVITY_SQL = f"""
WITH {GMV_CTE},
tr AS (SELECT 8.5 + 0.5 * range AS r FROM range(0, 14))
SELECT scenario, month, r AS take_rate_pct, bg * r / 100 * 0.98 - 150 AS net,
       ((bg * r / 100 * 0.98 - 150) - (bg * (r - 0.5) / 100 * 0.98 - 150)) / 0.5 AS net_change_per_point
FROM agg, tr
"""

INTERCOMPANY_RECONCILIATION_SQL = f"""
WITH {GMV_CTE},
r AS (SELECT entity_id, month, gmv * 0.12 * rate AS translated FROM gs WHERE scenario = 'base' AND rate IS NOT NULL),
m AS (SELECT month, sum(translated) AS gross FROM r GROUP BY month),
e AS (SELECT entity_id, month, translated, translated / nullif(gross, 0) AS share, gross FROM r JOIN m USING (month)),
e2 AS (SELECT entity_id, month, translated, share, gross * 0.02 * share AS elimination_alloc,
              150 * share AS overhead_alloc,
              translated - gross * 0.02 * share - 150 * share AS entity_net, gross FROM e)
SELECT entity_id, month, translated, share, elimination_alloc, overhead_alloc, entity_net, NULL AS tie_out FROM e2
UNION ALL
SELECT 'TOTAL', month, sum(translated), sum(share), sum(elimination_alloc), sum(overhead_alloc), sum(entity_net),
       sum(entity_net) - (any_value(gross) * 0.98 - 150)
FROM e2 GROUP BY month
"""

FX_RATE_GAPS_SQL = f"""
WITH {GMV_CTE},
c AS (SELECT currency, count(*) AS entity_months FROM g WHERE currency <> 'USD' GROUP BY currency)
SELECT sc.scenario, c.currency, c.entity_months FROM c CROSS JOIN sc
WHERE NOT EXISTS (SELECT 1 FROM fx_rates f WHERE f.scenario = sc.scenario AND f.currency = c.currency
                  AND f.fx_rate IS NOT NULL)
"""

CONSOLIDATION_RUN_SQL = f"""
WITH {GMV_CTE}
SELECT scenario, month, entities, missing_fx, missing_fx = 0 AS complete, bg * 0.12 AS gross,
       bg * 0.12 * 0.02 AS elimination, bg * 0.12 - bg * 0.12 * 0.02 - 150 AS net
FROM agg
"""

CONSOLIDATION_STATEMENT_SQL = f"""
WITH {GMV_CTE},
l AS (
  SELECT scenario, month, 1 AS line_order, 'gross' AS line, bg * 0.12 AS amount FROM agg
  UNION ALL SELECT scenario, month, 2, 'elimination', -(bg * 0.12 * 0.02) FROM agg
  UNION ALL SELECT scenario, month, 3, 'overhead', -150.0 FROM agg
  UNION ALL SELECT scenario, month, 4, 'net', bg * 0.12 - bg * 0.12 * 0.02 - 150 FROM agg)
SELECT scenario, month, line_order, line, amount,
       CASE WHEN round(CAST(amount AS DECIMAL(38,10)), 0) < 0
            THEN '($' || format('{{:,}}', CAST(abs(round(CAST(amount AS DECIMAL(38,10)), 0)) AS BIGINT)) || 'K)'
            ELSE '$' || format('{{:,}}', CAST(round(CAST(amount AS DECIMAL(38,10)), 0) AS BIGINT)) || 'K' END AS display
FROM l
"""

FX_EXPOSURE_SQL = f"""
WITH {GMV_CTE},
t AS (SELECT month, currency, sum(gmv) AS gmv FROM g GROUP BY ALL),
r AS (
  SELECT t.month, t.currency, t.gmv,
         t.gmv * 0.12 * CASE WHEN t.currency = 'USD' THEN 1.0 ELSE b.fx_rate END AS net_reporting,
         t.gmv * 0.12 * 0.98 * (CASE WHEN t.currency = 'USD' THEN 1.0 ELSE w.fx_rate END
                                - CASE WHEN t.currency = 'USD' THEN 1.0 ELSE s.fx_rate END) AS swing_contribution
  FROM t
  LEFT JOIN fx_rates b ON b.currency = t.currency AND b.scenario = 'base'
  LEFT JOIN fx_rates s ON s.currency = t.currency AND s.scenario = 'strong'
  LEFT JOIN fx_rates w ON w.currency = t.currency AND w.scenario = 'weak')
SELECT month, currency, gmv, net_reporting,
       net_reporting * 100 / nullif(sum(net_reporting) OVER (PARTITION BY month), 0) AS share_pct, swing_contribution
FROM r WHERE net_reporting IS NOT NULL
"""
