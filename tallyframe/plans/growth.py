"""Growth dashboard jobs over segment member series and yearly company financials.

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame; ``growth_dashboard`` also publishes its tables. The ``*_SQL`` constants state
the same results in plain SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import forecast as X
from tallyframe.operators import growth as G
from tallyframe.sources import growth as S
from tallyframe.sources.publish import job_path, replace_table, source_tag
from tallyframe.sources.tables import read_table

FOCUS_SEGMENT = "NORAM"


def _series(spark: SparkSession, root: str) -> DataFrame:
    return S.clean_series(read_table(spark, root, "segment_series"))


def _financials(spark: SparkSession, root: str) -> DataFrame:
    return S.clean_financials(read_table(spark, root, "financials"))


def segment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Segment members per company and year with a rounded Total row per year."""
    return S.with_totals(_series(spark, root))


def segment_cagr(spark: SparkSession, root: str) -> DataFrame:
    """Compound annual member growth per segment and for the Total, from first to last reported year."""
    return G.segment_cagr(S.with_totals(_series(spark, root)))


def cagr_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each company's segments ranked by compound annual member growth."""
    return G.cagr_rank(_series(spark, root))


def yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year revenue growth per company; null across a missing year."""
    return G.yoy_growth(_financials(spark, root))


def net_adds(spark: SparkSession, root: str) -> DataFrame:
    """Members added per segment and for the Total versus the prior year; null across a missing year."""
    return G.net_adds(S.with_totals(_series(spark, root)))


def segment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each segment's share of its company's members per year."""
    return G.segment_mix(_series(spark, root))


def share_shift(spark: SparkSession, root: str) -> DataFrame:
    """Change in each segment's member share from its first to its last year, in points."""
    return G.share_shift(_series(spark, root))


def margin_trend(spark: SparkSession, root: str) -> DataFrame:
    """Operating margin per company and year, its change in basis points, and a 25% threshold flag."""
    return G.margin_trend(_financials(spark, root))


def cost_stack(spark: SparkSession, root: str) -> DataFrame:
    """Content and marketing cost lines stacked per company and year with running level and period total."""
    return G.cost_stack(_financials(spark, root))


def statement_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Income statement lines as rows and years 2019-2025 as columns, in a fixed line order."""
    return G.statement_pivot(_financials(spark, root))


def peer_gap(spark: SparkSession, root: str) -> DataFrame:
    """The focus segment's ARPU minus the unweighted mean ARPU of the other segments, per company and year."""
    return G.peer_gap(_series(spark, root), FOCUS_SEGMENT)


def arpu_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The focus segment's ARPU as a multiple of every other segment's, and member-weighted blended ARPU."""
    return G.arpu_comparison(_series(spark, root), FOCUS_SEGMENT)


def endpoint_change(spark: SparkSession, root: str) -> DataFrame:
    """Change in ARPU from each segment's first to last reported year, with its direction."""
    return G.endpoint_change(_series(spark, root), "arpu")


def revenue_per_member(spark: SparkSession, root: str) -> DataFrame:
    """Annual revenue per ending member per company and year."""
    return G.revenue_per_member(_financials(spark, root), S.member_totals(_series(spark, root)))


def segment_leader(spark: SparkSession, root: str) -> DataFrame:
    """The largest segment by members per company and year, and whether the lead changed."""
    return G.segment_leader(_series(spark, root))


def kpi_headline(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures per company and measure: latest value, prior-year value, growth and full-span CAGR."""
    long = G.headline_measures(_financials(spark, root), S.member_totals(_series(spark, root)))
    return G.kpi_headline(long)


def scenario_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Members, ARPU and revenue per segment compounded five years forward under bull, base and bear
    drivers.
    """
    return G.scenario_forecast(_series(spark, root))


def segment_profitability(spark: SparkSession, root: str) -> DataFrame:
    """Segment revenue, allocated operating cost, profit and margin per year, with a Total per company-
    year.
    """
    return G.segment_profitability(_series(spark, root), _financials(spark, root))


def three_statement(spark: SparkSession, root: str) -> DataFrame:
    """A ratio-driven income statement, cash flow and rolled-forward balance sheet per company,
    scenario and year.
    """
    return X.three_statement(_financials(spark, root))


def growth_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The growth dashboard job: publish members with totals, net adds, growth and mix per
    company, segment and year, and the CAGR per segment and Total. Returns the dashboard."""
    tag = source_tag(root)
    totals = replace_table(S.with_totals(_series(spark, root)), job_path(spark, tag, "growth", "segment_totals"))
    replace_table(G.segment_cagr(totals), job_path(spark, tag, "growth", "segment_cagr"))
    return replace_table(G.growth_dashboard(totals), job_path(spark, tag, "growth", "dashboard"))


# ---- the same results in SQL, for tests ---------------------------------------------

# Clean series and financials in SQL, with the rounded Total segment.
SERIES_CTE = """
ser AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT company_id, upper(trim(segment)) AS segment, period, members, arpu,
           row_number() OVER (PARTITION BY company_id, upper(trim(segment)), period
                              ORDER BY members DESC NULLS LAST, arpu DESC NULLS LAST) AS rn
    FROM segment_series) t
  WHERE rn = 1),
tot AS (SELECT company_id, period, 'Total' AS segment,
               CAST(round(sum(CAST(members AS DECIMAL(24,6))), 1) AS DOUBLE) AS members
        FROM ser WHERE members IS NOT NULL GROUP BY company_id, period),
wt AS (SELECT company_id, period, segment, members FROM ser WHERE members IS NOT NULL
       UNION ALL SELECT company_id, period, segment, members FROM tot),
fin AS (SELECT DISTINCT * FROM financials)"""

SEGMENT_TOTALS_SQL = f"WITH {SERIES_CTE} SELECT * FROM wt"

SEGMENT_CAGR_SQL = f"""
WITH {SERIES_CTE},
e AS (SELECT company_id, segment, min(period) AS fp, max(period) AS lp,
             arg_min(members, period) AS fv, arg_max(members, period) AS lv FROM wt GROUP BY ALL)
SELECT company_id, segment, fp AS first_period, lp AS last_period,
       CASE WHEN fv > 0 AND lv >= 0 AND lp > fp
            THEN round(100 * (pow(lv / fv, 1.0 / (lp - fp)) - 1), 1) END AS cagr_pct
FROM e
"""

CAGR_RANK_SQL = f"""
WITH {SERIES_CTE},
e AS (SELECT company_id, segment, min(period) AS fp, max(period) AS lp,
             arg_min(members, period) AS fv, arg_max(members, period) AS lv
      FROM ser WHERE members IS NOT NULL GROUP BY ALL),
c AS (SELECT company_id, segment,
             CASE WHEN fv > 0 AND lv >= 0 AND lp > fp
                  THEN round(100 * (pow(lv / fv, 1.0 / (lp - fp)) - 1), 1) END AS cagr_pct FROM e)
SELECT company_id, segment, cagr_pct,
       CAST(rank() OVER (PARTITION BY company_id ORDER BY cagr_pct DESC) AS INTEGER) AS rank
FROM c WHERE cagr_pct IS NOT NULL
"""

YOY_GROWTH_SQL = f"""
WITH {SERIES_CTE},
r AS (SELECT company_id, period, revenue FROM fin WHERE revenue IS NOT NULL)
SELECT r.company_id, r.period, r.revenue, p.revenue AS prior_revenue,
       round(100 * (CAST(r.revenue AS DECIMAL(24,6)) - CAST(p.revenue AS DECIMAL(24,6)))
             / nullif(CAST(p.revenue AS DECIMAL(24,6)), 0), 1) AS growth_pct
FROM r LEFT JOIN r p ON p.company_id = r.company_id AND p.period = r.period - 1
WHERE r.period > (SELECT min(period) FROM r r2 WHERE r2.company_id = r.company_id)
"""

NET_ADDS_SQL = f"""
WITH {SERIES_CTE}
SELECT a.company_id, a.segment, a.period, a.members,
       CAST(CAST(a.members AS DECIMAL(24,6)) - CAST(p.members AS DECIMAL(24,6)) AS DOUBLE) AS net_adds
FROM wt a LEFT JOIN wt p ON p.company_id = a.company_id AND p.segment = a.segment AND p.period = a.period - 1
"""

SEGMENT_MIX_SQL = f"""
WITH {SERIES_CTE}
SELECT company_id, period, segment, members,
       members * 100.0 / nullif(sum(members) OVER (PARTITION BY company_id, period), 0) AS share_pct
FROM ser WHERE members IS NOT NULL
"""

SHARE_SHIFT_SQL = f"""
WITH {SERIES_CTE},
s AS (SELECT company_id, period, segment,
             members * 100.0 / nullif(sum(members) OVER (PARTITION BY company_id, period), 0) AS share
      FROM ser WHERE members IS NOT NULL),
e AS (SELECT company_id, segment, arg_min(share, period) AS f, arg_max(share, period) AS l
      FROM s WHERE share IS NOT NULL GROUP BY ALL)
SELECT company_id, segment, f AS first_share, l AS last_share, l - f AS shift_points FROM e
"""

MARGIN_TREND_SQL = f"""
WITH {SERIES_CTE},
m AS (SELECT company_id, period,
             round(100 * CAST(operating_income AS DECIMAL(24,6)) / nullif(CAST(revenue AS DECIMAL(24,6)), 0), 1)
               AS margin_pct FROM fin)
SELECT m.company_id, m.period, m.margin_pct,
       round(100 * (m.margin_pct - p.margin_pct), 0) AS change_bps, m.margin_pct >= 25 AS meets_threshold
FROM m LEFT JOIN m p ON p.company_id = m.company_id AND p.period = m.period - 1
"""

COST_STACK_SQL = f"""
WITH {SERIES_CTE}
SELECT company_id, period, 'content_cost' AS line, 1 AS line_order, content_cost AS amount,
       content_cost AS level,
       CASE WHEN content_cost IS NULL AND marketing_cost IS NULL THEN NULL
            ELSE coalesce(content_cost, 0) + coalesce(marketing_cost, 0) END AS period_total
FROM fin
UNION ALL
SELECT company_id, period, 'marketing_cost', 2, marketing_cost,
       CASE WHEN content_cost IS NULL AND marketing_cost IS NULL THEN NULL
            ELSE coalesce(content_cost, 0) + coalesce(marketing_cost, 0) END,
       CASE WHEN content_cost IS NULL AND marketing_cost IS NULL THEN NULL
            ELSE coalesce(content_cost, 0) + coalesce(marketing_cost, 0) END
FROM fin
"""

STATEMENT_PIVOT_SQL = f"""
WITH {SERIES_CTE},
l AS (
  SELECT company_id, period, 'revenue' AS line, 1 AS line_order, revenue AS v FROM fin
  UNION ALL SELECT company_id, period, 'operating_income', 2, operating_income FROM fin
  UNION ALL SELECT company_id, period, 'net_income', 3, net_income FROM fin
  UNION ALL SELECT company_id, period, 'content_cost', 4, content_cost FROM fin
  UNION ALL SELECT company_id, period, 'marketing_cost', 5, marketing_cost FROM fin)
SELECT company_id, line, line_order,
       max(round(CAST(v AS DECIMAL(24,6)), 2)) FILTER (WHERE period = 2019) AS y2019, max(round(CAST(v AS DECIMAL(24,6)), 2)) FILTER (WHERE period = 2020) AS y2020,
       max(round(CAST(v AS DECIMAL(24,6)), 2)) FILTER (WHERE period = 2021) AS y2021, max(round(CAST(v AS DECIMAL(24,6)), 2)) FILTER (WHERE period = 2022) AS y2022,
       max(round(CAST(v AS DECIMAL(24,6)), 2)) FILTER (WHERE period = 2023) AS y2023, max(round(CAST(v AS DECIMAL(24,6)), 2)) FILTER (WHERE period = 2024) AS y2024,
       max(round(CAST(v AS DECIMAL(24,6)), 2)) FILTER (WHERE period = 2025) AS y2025
FROM l GROUP BY ALL
"""

PEER_GAP_SQL = f"""
WITH {SERIES_CTE},
a AS (SELECT company_id, period, max(arpu) FILTER (WHERE segment = 'NORAM') AS focus_arpu,
             sum(CAST(round(arpu * 1000000) AS HUGEINT)) FILTER (WHERE segment <> 'NORAM') AS s,
             count(arpu) FILTER (WHERE segment <> 'NORAM') AS n
      FROM ser GROUP BY ALL),
g AS (SELECT *, CAST(round(focus_arpu * 1000000) AS HUGEINT) * n - s AS num, n * 10000 AS den FROM a
      WHERE focus_arpu IS NOT NULL AND n > 0)
SELECT company_id, period, focus_arpu, CAST(s AS DOUBLE) / n / 1000000 AS peer_mean_arpu,
       CAST(sign(num) * ((abs(num) * 2 + den) // (2 * den)) AS DOUBLE) / 100 AS gap
FROM g
"""

ARPU_COMPARISON_SQL = f"""
WITH {SERIES_CTE},
y AS (SELECT company_id, period, max(arpu) FILTER (WHERE segment = 'NORAM') AS fa,
             sum(arpu * members) FILTER (WHERE arpu IS NOT NULL AND members IS NOT NULL)
             / nullif(sum(members) FILTER (WHERE arpu IS NOT NULL AND members IS NOT NULL), 0) AS blended_arpu
      FROM ser GROUP BY ALL)
SELECT s.company_id, s.period, s.segment, fa / s.arpu AS arpu_multiple, blended_arpu
FROM ser s JOIN y USING (company_id, period)
WHERE s.segment <> 'NORAM' AND s.arpu > 0 AND fa IS NOT NULL
"""

ENDPOINT_CHANGE_SQL = f"""
WITH {SERIES_CTE},
e AS (SELECT company_id, segment, arg_min(arpu, period) AS f, arg_max(arpu, period) AS l
      FROM ser WHERE arpu IS NOT NULL GROUP BY ALL)
SELECT company_id, segment, f AS first_arpu, l AS last_arpu,
       CAST(round(CAST(l AS DECIMAL(24,6)) - CAST(f AS DECIMAL(24,6)), 2) AS DOUBLE) AS change,
       CASE WHEN round(CAST(l AS DECIMAL(24,6)) - CAST(f AS DECIMAL(24,6)), 2) >= 0 THEN 'up' ELSE 'down' END
         AS direction
FROM e
"""

REVENUE_PER_MEMBER_SQL = f"""
WITH {SERIES_CTE}
SELECT f.company_id, f.period, f.revenue, t.members AS total_members,
       round(CAST(f.revenue AS DECIMAL(24,6)) * 1000 / CAST(t.members AS DECIMAL(24,6)), 0) AS revenue_per_member
FROM fin f JOIN tot t USING (company_id, period)
WHERE f.revenue IS NOT NULL AND t.members > 0
"""

SEGMENT_LEADER_SQL = f"""
WITH {SERIES_CTE},
l AS (SELECT company_id, period, arg_min(segment, (-members, segment)) AS leader, max(members) AS leader_members
      FROM ser WHERE members IS NOT NULL GROUP BY ALL)
SELECT company_id, period, leader, leader_members,
       coalesce(lag(leader) OVER (PARTITION BY company_id ORDER BY period) <> leader, false) AS lead_changed
FROM l
"""

KPI_HEADLINE_SQL = f"""
WITH {SERIES_CTE},
lng AS (
  SELECT company_id, 'revenue' AS measure, period, revenue AS value FROM fin
  UNION ALL SELECT company_id, 'operating_income', period, operating_income FROM fin
  UNION ALL SELECT company_id, 'net_income', period, net_income FROM fin
  UNION ALL SELECT company_id, 'members', period, members FROM tot),
v AS (SELECT * FROM lng WHERE value IS NOT NULL),
e AS (SELECT company_id, measure, min(period) AS fp, max(period) AS lp,
             arg_min(value, period) AS fv, arg_max(value, period) AS lv FROM v GROUP BY ALL)
SELECT e.company_id, e.measure, lp AS latest_period, lv AS latest_value, p.value AS prior_value,
       round(100 * (CAST(lv AS DECIMAL(24,6)) - CAST(p.value AS DECIMAL(24,6)))
             / nullif(CAST(p.value AS DECIMAL(24,6)), 0), 1) AS growth_pct,
       CASE WHEN fv > 0 AND lv >= 0 AND lp > fp THEN round(100 * (pow(lv / fv, 1.0 / (lp - fp)) - 1), 1) END
         AS cagr_pct
FROM e LEFT JOIN v p ON p.company_id = e.company_id AND p.measure = e.measure AND p.period = e.lp - 1
"""

SCENARIO_FORECAST_SQL = f"""
WITH {SERIES_CTE},
b AS (SELECT company_id, segment, max(period) AS bp, arg_max(members, period) AS bm, arg_max(arpu, period) AS ba
      FROM ser WHERE members IS NOT NULL AND arpu IS NOT NULL GROUP BY ALL),
d AS (SELECT * FROM (VALUES ('bull', 0.15, 0.04), ('base', 0.08, 0.02), ('bear', 0.01, -0.01)) t(scenario, mg, ag)),
h AS (SELECT range AS h FROM range(1, 6))
SELECT company_id, segment, scenario, bp + h AS period, bm * pow(1 + mg, h) AS members,
       ba * pow(1 + ag, h) AS arpu, bm * pow(1 + mg, h) * ba * pow(1 + ag, h) * 12 AS revenue
FROM b, d, h
"""

GROWTH_DASHBOARD_SQL = f"""
WITH {SERIES_CTE}
SELECT a.company_id, a.segment, a.period, a.members,
       CAST(CAST(a.members AS DECIMAL(24,6)) - CAST(p.members AS DECIMAL(24,6)) AS DOUBLE) AS net_adds,
       round(100 * (CAST(a.members AS DECIMAL(24,6)) - CAST(p.members AS DECIMAL(24,6)))
             / nullif(CAST(p.members AS DECIMAL(24,6)), 0), 1) AS growth_pct,
       a.members * 100.0 / nullif(t.members, 0) AS share_pct
FROM wt a LEFT JOIN wt p ON p.company_id = a.company_id AND p.segment = a.segment AND p.period = a.period - 1
LEFT JOIN tot t ON t.company_id = a.company_id AND t.period = a.period
"""
