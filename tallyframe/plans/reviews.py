"""Review and planning jobs that follow up on the variance views: regions, hubs, companies and the close.

Each function takes a session and the folder holding the tables. Jobs publish their tables under the
session's output root and return the main one. The ``*_SQL`` constants state the same results in plain
SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import norm_upper
from tallyframe.operators import company_review as C
from tallyframe.operators import month_end as M
from tallyframe.operators import network_change as R
from tallyframe.operators import network_review as N
from tallyframe.operators import variance as V
from tallyframe.plans.growth import SERIES_CTE
from tallyframe.plans.hub import CLEAN_WEEKLY_CTE
from tallyframe.plans.scorecard import KPI_CTE
from tallyframe.sources import gmv as GS
from tallyframe.sources import growth as S
from tallyframe.sources import hub as H
from tallyframe.sources import kpi as K
from tallyframe.sources.latest import latest_per_key
from tallyframe.sources.publish import job_path, replace_table, source_tag
from tallyframe.sources.tables import read_table


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return H.reported_weekly(read_table(spark, root, "hub_weekly"))


def _roster(spark: SparkSession, root: str) -> DataFrame:
    return H.latest_roster(read_table(spark, root, "hub_roster"))


def plan_accuracy_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Forecast error of the plan, weighted by volume, and its cost bias, per region and quarter."""
    return N.plan_accuracy_by_region(_fact(spark, root))


def regional_business_review(spark: SparkSession, root: str) -> DataFrame:
    """The regional review job: each region's walk from planned to actual cost, and what drove it.

    Also publishes the walk as steps, the same review by week, and the hubs behind each region's
    rate overspend. All are computed from the published clean fact.
    """
    out = job_path(spark, source_tag(root), "regional_review")
    fact = replace_table(_fact(spark, root), f"{out}/hub_weekly_reported")
    amounts = ["plan_cost", "volume_effect", "rate_effect", "interaction_effect", "residual", "actual_cost"]

    def review(period: tuple[str, ...]) -> DataFrame:
        sums = V.weekly_review(fact, by=["region"], period=period).withColumnRenamed("cost_variance", "total_variance")
        return V.review_summary(sums, by=["region"], period=period, keep=amounts)

    replace_table(V.bridge_waterfall(fact, by=["region"]), f"{out}/waterfall")
    replace_table(review(V.WEEK), f"{out}/weekly")
    replace_table(N.regional_rate_concentration(fact, k=5), f"{out}/rate_concentration")
    regions = review(()).select(
        "region", *amounts, "total_variance", "dominant_effect", "offsetting_effect", "under_delivery_saving", "summary")
    return replace_table(regions, f"{out}/regions")


def weekly_action_plan(spark: SparkSession, root: str) -> DataFrame:
    """The action-plan job: each hub's recent rate overspend as network-wide, regional and own parts.

    Also publishes the regions ranked by rate drift, for the review of rate cards, and the five hubs with the
    largest overspend, for a closer look.
    """
    out = job_path(spark, source_tag(root), "action_plan")
    hubs = replace_table(N.recent_hub_sums(_fact(spark, root)), f"{out}/hub_sums")
    regions = replace_table(N.rate_drift(hubs), f"{out}/regional_drift")
    plan = replace_table(N.action_plan(hubs, regions, _roster(spark, root)), f"{out}/hubs")
    worst = plan.filter(F.col("cost_variance") > 0).orderBy(F.col("cost_variance").desc(), "entity_id").limit(5)
    replace_table(worst, f"{out}/deep_dive")
    return plan


def next_cycle_plan(spark: SparkSession, root: str) -> DataFrame:
    """The planning job: every hub's weekly volume and cost plan for the next 26 weeks, new hubs included."""
    plan = N.next_cycle_plan(_fact(spark, root), _roster(spark, root))
    return replace_table(plan, job_path(spark, source_tag(root), "next_cycle_plan"))


def company_annual_review(spark: SparkSession, root: str) -> DataFrame:
    """The annual review job: financials, members and guidance hit rate per company and fiscal year."""
    review = C.annual_review(
        S.clean_financials(read_table(spark, root, "financials")),
        S.clean_series(read_table(spark, root, "segment_series")),
        K.clean_log(read_table(spark, root, "variance_log")),
        read_table(spark, root, "quarters"),
    )
    return replace_table(review, job_path(spark, source_tag(root), "company_annual_review"))


def peer_position(spark: SparkSession, root: str) -> DataFrame:
    """Every company's reported KPIs against its peers of the quarter: the gap to their mean and the share beaten."""
    values = K.normalized(read_table(spark, root, "kpi_values")).filter(F.col("version") == "actual")
    latest = latest_per_key(values, K.PAIR_KEY, [
        F.col("submitted_at").desc(), F.col("value").desc_nulls_last(), F.col("unit").desc_nulls_last()])
    return C.peer_position(latest, K.metric_polarity(read_table(spark, root, "kpi_metrics")))


def blended_arpu_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Each company's yearly change in blended ARPU, split into segment prices and segment mix."""
    return C.blended_arpu_bridge(S.clean_series(read_table(spark, root, "segment_series")))


def month_end_close(spark: SparkSession, root: str) -> DataFrame:
    """The close control job: missing, untranslated and restated books per month, and revenue first and now.

    Also publishes the entities behind the open items.
    """
    out = job_path(spark, source_tag(root), "month_end")
    fx = read_table(spark, root, "fx_rates").withColumn("currency", norm_upper("currency"))
    books = replace_table(M.entity_months(GS.normalized(read_table(spark, root, "entity_gmv")), fx), f"{out}/entity_months")
    replace_table(M.open_books(books), f"{out}/open_books")
    return replace_table(M.month_end_close(books), f"{out}/close")


def hub_retention(spark: SparkSession, root: str) -> DataFrame:
    """Partner retention: how many hubs of each onboarding cohort still run, by weeks since onboarding."""
    return R.hub_retention(_fact(spark, root), _roster(spark, root))


def like_for_like_growth(spark: SparkSession, root: str) -> DataFrame:
    """Weekly volume per region, split into continuing, opened and closed hubs, with a like-for-like index."""
    return R.like_for_like_growth(_fact(spark, root))


def plan_reset_review(spark: SparkSession, root: str) -> DataFrame:
    """The plan reset job: each region's volume shortfall as closed hubs, plan beyond capacity and softer demand.

    Also publishes the hubs whose latest plan runs on though they are closed or full.
    """
    out = job_path(spark, source_tag(root), "plan_reset")
    shortfalls = replace_table(R.hub_quarter_shortfall(_fact(spark, root), _roster(spark, root)), f"{out}/hub_quarters")
    replace_table(R.plans_to_reset(shortfalls), f"{out}/hubs")
    return replace_table(R.plan_reset(shortfalls), f"{out}/regions")


def operating_income_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Each company's yearly change in operating income through revenue, content, marketing and other costs."""
    return C.operating_income_bridge(S.clean_financials(read_table(spark, root, "financials")))


# ---- the same results in SQL, for tests ---------------------------------------------

PLAN_ACCURACY_BY_REGION_SQL = f"""
WITH {CLEAN_WEEKLY_CTE}
SELECT region, date_trunc('quarter', week_start)::DATE AS quarter_start, count(*) AS hub_weeks,
       100 * sum(abs(actual_volume - plan_volume)) / nullif(sum(plan_volume), 0) AS volume_error_pct,
       100 * (sum(actual_cost) - sum(plan_cost)) / nullif(sum(plan_cost), 0) AS cost_bias_pct
FROM hub_fact GROUP BY ALL
"""

# All columns but the free-text summary.
REGIONAL_BUSINESS_REVIEW_SQL = f"""
WITH {CLEAN_WEEKLY_CTE},
s AS (SELECT region, sum(plan_cost::DECIMAL(24,6)) AS p, sum(actual_cost::DECIMAL(24,6)) AS a,
             sum((actual_volume - plan_volume) * plan_rate) AS v, sum((actual_rate - plan_rate) * plan_volume) AS r,
             sum((actual_volume - plan_volume) * (actual_rate - plan_rate)) AS i
      FROM hub_fact GROUP BY region),
e AS (SELECT region, unnest(['volume', 'rate', 'interaction']) AS name, unnest([v, r, i]) AS x, unnest([1, 2, 3]) AS n,
             (a - p)::DOUBLE AS t FROM s),
d AS (SELECT region, first(name ORDER BY abs(x) DESC, n) AS dominant,
             first(name ORDER BY abs(x) DESC, n) FILTER (WHERE x * t < 0) AS offsetting FROM e GROUP BY region)
SELECT s.region, p::DOUBLE AS plan_cost, v AS volume_effect, r AS rate_effect, i AS interaction_effect,
       (a - p)::DOUBLE - v - r - i AS residual, a::DOUBLE AS actual_cost, (a - p)::DOUBLE AS total_variance,
       dominant AS dominant_effect, offsetting AS offsetting_effect,
       a < p AND dominant = 'volume' AND v < 0 AS under_delivery_saving
FROM s JOIN d ON s.region IS NOT DISTINCT FROM d.region
"""

WEEKLY_ACTION_PLAN_SQL = f"""
WITH {CLEAN_WEEKLY_CTE},
l AS (SELECT max(week_num) AS last FROM hub_fact),
h AS (SELECT entity_id, any_value(last) AS last, sum(actual_cost::DECIMAL(24,6) - plan_cost::DECIMAL(24,6)) AS cv,
             sum((actual_rate - plan_rate) * plan_volume) AS re, sum(plan_volume) AS pv,
             first(week_num ORDER BY actual_cost::DECIMAL(24,6) - plan_cost::DECIMAL(24,6) DESC, week_num) AS worst
      FROM hub_fact, l WHERE week_num > last - 4 GROUP BY entity_id),
d AS (SELECT h.*, r.region,
             coalesce(sum(re) OVER (PARTITION BY r.region) / nullif(sum(pv) OVER (PARTITION BY r.region), 0), 0) AS rd,
             coalesce(sum(re) OVER () / nullif(sum(pv) OVER (), 0), 0) AS nd
      FROM h LEFT JOIN hub_region r USING (entity_id))
SELECT entity_id, d.region, cv::DOUBLE AS cost_variance, round(re, 6) AS rate_effect, round(nd * pv, 6) AS network_part,
       round((rd - nd) * pv, 6) AS regional_part, round(re - rd * pv, 6) AS own_part, worst AS worst_week_num,
       last - onboard_week AS weeks_since_onboard
FROM d LEFT JOIN roster_latest USING (entity_id)
"""

NEXT_CYCLE_PLAN_SQL = f"""
WITH {CLEAN_WEEKLY_CTE},
l AS (SELECT max(week_num) AS last FROM hub_fact),
b AS (SELECT entity_id, any_value(last) AS last, max(week_num) AS seen, arg_max(active, week_num) AS act,
             avg(actual_volume) FILTER (WHERE active AND week_num > last - 4) AS v,
             avg(actual_rate) FILTER (WHERE active AND week_num > last - 4) AS r
      FROM hub_fact, l GROUP BY entity_id),
u AS (SELECT b.entity_id, 'run_rate' AS source, v, r, last + 1 AS start, last, base_daily_capacity AS c
      FROM b LEFT JOIN roster_latest USING (entity_id) WHERE act AND seen > last - 4
      UNION ALL
      SELECT entity_id, 'new', base_daily_capacity * 6.5 * 0.55, 2.85, onboard_week + 1, last, base_daily_capacity
      FROM roster_latest, l
      WHERE onboard_week >= last AND base_daily_capacity IS NOT NULL AND entity_id NOT IN (SELECT entity_id FROM hub_fact)),
w AS (SELECT u.*, unnest(range(start, last + 27)) AS week_num FROM u),
p AS (SELECT *, least(greatest(v * pow(1.028, week_num - start + 1), 0), coalesce(c * 6.5 * 1.15, 1e300)) AS plan_volume FROM w)
SELECT entity_id, week_num::INTEGER AS week_num, source, plan_volume, r::DOUBLE AS plan_rate, plan_volume * r AS plan_cost FROM p
"""

COMPANY_ANNUAL_REVIEW_SQL = f"""
WITH {SERIES_CTE}, {KPI_CTE},
f AS (SELECT company_id, period, revenue, operating_income, revenue::DECIMAL(24,6) AS rev FROM fin),
m AS (SELECT company_id, period, round(sum(members::DECIMAL(24,6)), 1) AS members FROM ser GROUP BY ALL),
g AS (SELECT company_id, fiscal_year AS period, count(*) AS n, count(*) FILTER (WHERE nstatus IN ('Beat', 'In-Line')) AS hits
      FROM norm_log JOIN q USING (quarter_id) GROUP BY ALL),
k AS (SELECT company_id, period FROM f UNION SELECT company_id, period FROM m UNION SELECT company_id, period FROM g)
SELECT k.company_id, k.period, f.revenue, round(100 * (f.rev - pf.rev) / nullif(pf.rev, 0), 1) AS growth_pct, f.operating_income,
       round(100 * f.operating_income::DECIMAL(24,6) / nullif(f.rev, 0), 1) AS margin_pct, m.members::DOUBLE AS members,
       (m.members - pm.members)::DOUBLE AS net_adds, round(1000 * f.rev / nullif(m.members, 0), 0) AS revenue_per_member,
       n AS log_rows, round(100.0 * hits / n, 0) AS hit_rate_pct
FROM k LEFT JOIN f ON f.company_id = k.company_id AND f.period = k.period
LEFT JOIN f pf ON pf.company_id = k.company_id AND pf.period = k.period - 1
LEFT JOIN m ON m.company_id = k.company_id AND m.period = k.period
LEFT JOIN m pm ON pm.company_id = k.company_id AND pm.period = k.period - 1
LEFT JOIN g ON g.company_id = k.company_id AND g.period = k.period
"""

PEER_POSITION_SQL = f"""
WITH {KPI_CTE},
a AS (SELECT company_id, quarter_id, metric, unit, value, higher_is_better AS up FROM (
        SELECT *, row_number() OVER (PARTITION BY company_id, quarter_id, metric
                                     ORDER BY submitted_at DESC, value DESC NULLS LAST, unit DESC) AS rn
        FROM kv WHERE version = 'actual') t JOIN pol USING (metric) WHERE rn = 1 AND value IS NOT NULL)
SELECT a.company_id, a.quarter_id, a.metric, a.unit, a.value, count(p.value) AS peers, avg(p.value) AS peer_mean,
       a.value - avg(p.value) AS gap,
       100.0 * count(*) FILTER (WHERE CASE WHEN a.up THEN p.value < a.value ELSE p.value > a.value END)
         / nullif(count(p.value), 0) AS beats_pct
FROM a LEFT JOIN a p ON p.quarter_id = a.quarter_id AND p.metric = a.metric AND p.unit = a.unit AND p.company_id <> a.company_id
GROUP BY a.company_id, a.quarter_id, a.metric, a.unit, a.value
"""

BLENDED_ARPU_BRIDGE_SQL = f"""
WITH {SERIES_CTE},
s AS (SELECT *, members / nullif(sum(members) OVER (PARTITION BY company_id, period), 0) AS share
      FROM ser WHERE members IS NOT NULL AND arpu IS NOT NULL),
b AS (SELECT company_id, period, sum(share * arpu) AS blended FROM s GROUP BY ALL HAVING sum(share * arpu) IS NOT NULL),
e AS (SELECT s.company_id, s.period, sum(s.share * (s.arpu - p.arpu)) AS price
      FROM s JOIN s p ON p.company_id = s.company_id AND p.segment = s.segment AND p.period = s.period - 1 GROUP BY ALL)
SELECT b.company_id, b.period, round(b.blended, 6) AS blended_arpu, round(p.blended, 6) AS prior_arpu,
       round(b.blended - p.blended, 6) AS change, round(coalesce(price, 0), 6) AS price_effect,
       round(b.blended - p.blended - coalesce(price, 0), 6) AS mix_effect
FROM b JOIN b p ON p.company_id = b.company_id AND p.period = b.period - 1
LEFT JOIN e ON e.company_id = b.company_id AND e.period = b.period
"""

MONTH_END_CLOSE_SQL = """
WITH s AS (
  SELECT entity_id, month, gmv, CASE WHEN upper(trim(g.currency)) = 'USD' THEN 1.0 ELSE fx_rate END AS rate,
         row_number() OVER (PARTITION BY entity_id, month ORDER BY reported_at) AS up,
         row_number() OVER (PARTITION BY entity_id, month ORDER BY reported_at DESC) AS down
  FROM entity_gmv g LEFT JOIN fx_rates x ON x.scenario = 'base' AND upper(trim(x.currency)) = upper(trim(g.currency))),
b AS (SELECT f.entity_id, f.month, f.gmv AS fg, c.gmv AS cg, c.rate, f.gmv * 0.12 * f.rate AS fr, c.gmv * 0.12 * c.rate AS cr
      FROM s f JOIN s c USING (entity_id, month) WHERE f.up = 1 AND c.down = 1),
n AS (SELECT entity_id, min(month) AS start FROM b GROUP BY entity_id),
m AS (SELECT month, count(cg) AS reported, count(*) FILTER (WHERE cg IS NOT NULL AND rate IS NULL) AS untranslated,
             count(*) FILTER (WHERE fg IS DISTINCT FROM cg) AS restated, coalesce(sum(fr), 0) AS fs, coalesce(sum(cr), 0) AS cs
      FROM b GROUP BY month),
e AS (SELECT month, count(*) AS expected FROM m JOIN n ON start <= month GROUP BY month)
SELECT month, expected, expected - reported AS missing, untranslated, restated, fs AS first_gross, cs AS current_gross,
       round(cs - fs, 6) AS restatement
FROM m JOIN e USING (month)
"""

HUB_RETENTION_SQL = f"""
WITH {CLEAN_WEEKLY_CTE}
SELECT ceil(onboard_week / 13.0)::INTEGER AS cohort, week_num - onboard_week AS weeks_since_onboard, count(*) AS hubs,
       count(*) FILTER (WHERE active) AS running, 100.0 * count(*) FILTER (WHERE active) / count(*) AS retention_pct
FROM hub_fact JOIN roster_latest USING (entity_id) WHERE week_num > onboard_week GROUP BY ALL
"""

LIKE_FOR_LIKE_GROWTH_SQL = f"""
WITH {CLEAN_WEEKLY_CTE},
a AS (SELECT f.entity_id, r.region, week_num, actual_volume::DECIMAL(24,6) AS v
      FROM hub_fact f LEFT JOIN hub_region r USING (entity_id) WHERE active),
e AS (SELECT coalesce(n.week_num, p.week_num + 1) AS week_num, CASE WHEN n.entity_id IS NULL THEN p.region ELSE n.region END AS region,
             n.v AS now, p.v AS before
      FROM a n FULL JOIN a p ON p.entity_id = n.entity_id AND p.week_num = n.week_num - 1),
s AS (SELECT region, week_num, coalesce(sum(now), 0) AS volume, sum(now) FILTER (WHERE before IS NOT NULL) AS k,
             sum(before) FILTER (WHERE now IS NOT NULL) AS kb, coalesce(sum(now) FILTER (WHERE before IS NULL), 0) AS opened,
             -coalesce(sum(before) FILTER (WHERE now IS NULL), 0) AS closed
      FROM e WHERE week_num <= (SELECT max(week_num) FROM hub_fact) GROUP BY ALL),
r AS (SELECT *, CASE WHEN k > 0 AND kb > 0 THEN k::DOUBLE / kb::DOUBLE END AS ratio FROM s)
SELECT region, week_num, volume::DOUBLE AS volume, coalesce(k - kb, 0)::DOUBLE AS organic, opened::DOUBLE AS opened, closed::DOUBLE AS closed,
       ratio, 100 * exp(coalesce(sum(ln(ratio)) OVER (PARTITION BY region ORDER BY week_num), 0)) AS index
FROM r
"""

PLAN_RESET_REVIEW_SQL = f"""
WITH {CLEAN_WEEKLY_CTE},
f AS (SELECT h.region, date_trunc('quarter', week_start)::DATE AS quarter_start, active, plan_volume::DECIMAL(24,6) AS p,
             actual_volume::DECIMAL(24,6) AS a, (base_daily_capacity * 7.475)::DECIMAL(24,6) AS ceiling
      FROM hub_fact h LEFT JOIN roster_latest USING (entity_id)),
s AS (SELECT region, quarter_start, sum(p) AS p, sum(p - a) AS short, coalesce(sum(p - a) FILTER (WHERE NOT active), 0) AS closed,
             coalesce(sum(p - ceiling) FILTER (WHERE active AND p > ceiling), 0) AS over
      FROM f GROUP BY ALL)
SELECT region, quarter_start, p::DOUBLE AS plan_volume, short::DOUBLE AS shortfall, closed::DOUBLE AS closed_part,
       over::DOUBLE AS over_capacity_part, (short - closed - over)::DOUBLE AS demand_part,
       100 * (closed + over)::DOUBLE / nullif(p::DOUBLE, 0) AS reset_pct
FROM s
"""

OPERATING_INCOME_BRIDGE_SQL = """
WITH f AS (SELECT DISTINCT company_id, period, revenue AS r, operating_income AS o, content_cost AS c, marketing_cost AS m
           FROM financials WHERE revenue > 0 AND operating_income + content_cost + marketing_cost IS NOT NULL),
e AS (SELECT n.company_id, n.period, p.o AS prior, n.o - p.o AS change, (n.r - p.r) * p.o / p.r AS re, p.c * n.r / p.r - n.c AS ce,
             p.m * n.r / p.r - n.m AS me
      FROM f n JOIN f p ON p.company_id = n.company_id AND p.period = n.period - 1),
d AS (SELECT company_id, period, round(prior, 6) AS prior_income, round(change, 6) AS change, round(re, 6) AS revenue_effect,
             round(ce, 6) AS content_effect, round(me, 6) AS marketing_effect, round(change - re - ce - me, 6) AS other_effect FROM e)
SELECT *, CASE greatest(abs(revenue_effect), abs(content_effect), abs(marketing_effect), abs(other_effect))
            WHEN abs(revenue_effect) THEN 'revenue' WHEN abs(content_effect) THEN 'content'
            WHEN abs(marketing_effect) THEN 'marketing' ELSE 'other' END AS main_driver
FROM d
"""
