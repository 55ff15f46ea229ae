"""Weekly hub network jobs: ingest, checks, variance views and the weekly business review.

Each function takes a session and the folder holding the tables, reads what it needs
with declared schemas and returns the result as a lazy DataFrame. Jobs that publish
tables write them under the session's output root (see ``sources.tables.output_root``).

The ``*_SQL`` constants state the same results in plain SQL over tables registered
under their own names; tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import planning as G
from tallyframe.operators import variance as V
from tallyframe.sources import hub as H
from tallyframe.sources.publish import job_path, read_csv, replace_table, source_tag, upsert_latest, write_csv
from tallyframe.sources.schemas import HUB_WEEKLY
from tallyframe.sources.tables import read_table
from tallyframe.streaming import hub_stream as ST


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hub_weekly")


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return H.reported_weekly(_raw(spark, root))


def _roster(spark: SparkSession, root: str) -> DataFrame:
    return H.latest_roster(read_table(spark, root, "hub_roster"))


# ---- ingest and checks -------------------------------------------------------------


def hub_weekly_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw export with its declared schema and publish the clean weekly fact."""
    clean = H.clean_weekly(_raw(spark, root))
    return replace_table(clean, job_path(spark, source_tag(root), "hub_weekly_clean"))


def hub_weekly_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Publish every rule each distinct raw weekly row breaks, to hold bad rows back."""
    rules = H.quarantine_rules(_raw(spark, root), read_table(spark, root, "hub_roster"))
    return replace_table(rules, job_path(spark, source_tag(root), "hub_weekly_quarantine"))


def hub_roster_current(spark: SparkSession, root: str) -> DataFrame:
    """Merge roster versions into the current hub master table (latest version per hub)."""
    versions = read_table(spark, root, "hub_roster")
    target = job_path(spark, source_tag(root), "hub_roster_current")
    return upsert_latest(versions, target, ["entity_id"], [F.col("updated_at").desc()])


def hub_roster_history(spark: SparkSession, root: str) -> DataFrame:
    """Publish the full roster version history with validity intervals."""
    history = H.roster_history(read_table(spark, root, "hub_roster"))
    return replace_table(history, job_path(spark, source_tag(root), "hub_roster_history"))


def hub_weekly_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the clean weekly fact as CSV with a header line; returns the files read back."""
    path = job_path(spark, source_tag(root), "hub_weekly_csv")
    write_csv(H.clean_weekly(_raw(spark, root)), path)
    return read_csv(spark, path, HUB_WEEKLY)


def hub_fact_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Publish the weekly fact as it stood at each quarter's end; returns what each snapshot holds and changed.

    ``sources.hub.fact_as_of`` reads a snapshot from the published history.
    """
    history = replace_table(H.fact_history(_raw(spark, root)), job_path(spark, source_tag(root), "hub_fact_history"))
    return H.snapshot_changes(history)


def hub_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate hub-week keys, weekly rows of hubs missing from the roster, and duplicate roster hubs,
    with row counts.
    """
    return H.key_violations(_raw(spark, root), read_table(spark, root, "hub_roster"))


def hub_weekly_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of the export: raw and clean row counts, distinct hubs, highest week, unreported
    clean rows.
    """
    return H.profile(_raw(spark, root))


def hub_weekly_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per region: exact row count and sketched distinct hubs and hub-weeks, cheap enough for
    monitoring at scale.
    """
    return H.profile_approx(_raw(spark, root))


def cost_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Clean rows whose stored cost cannot come from stored volume × rate under the export's rounding."""
    return H.cost_consistency(H.clean_weekly(_raw(spark, root)))


# ---- variance views ----------------------------------------------------------------


def plan_vs_actual_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Network plan versus actual cost per week, with variance and its percent of plan, in week order."""
    return V.plan_vs_actual(_fact(spark, root)).orderBy("week_num")


def regional_plan_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Plan versus actual cost per normalised region and week; regions sum to the network totals."""
    return V.plan_vs_actual(_fact(spark, root), by=["region"])


def variance_bridge_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Each week's network cost variance split into volume, rate and interaction effects plus the
    rounding residual.
    """
    return V.variance_bridge(_fact(spark, root)).orderBy("week_num")


def regional_variance_bridge(spark: SparkSession, root: str) -> DataFrame:
    """The volume/rate/interaction bridge per normalised region and week."""
    return V.variance_bridge(_fact(spark, root), by=["region"])


def hub_quarter_bridge(spark: SparkSession, root: str) -> DataFrame:
    """The bridge per hub and calendar quarter, for drilling into thousands of hubs."""
    return V.quarter_bridge(_fact(spark, root))


def worst_variance_hubs(spark: SparkSession, root: str) -> DataFrame:
    """The ten hubs with the largest overspend over the trailing four weeks, as action-plan candidates."""
    return V.worst_variance(_fact(spark, root), trailing_weeks=4, k=10).orderBy("rank")


def regional_worst_variance_hubs(spark: SparkSession, root: str) -> DataFrame:
    """Per region, the ten hubs with the largest trailing-four-week overspend, for regional action plans."""
    return V.worst_variance_by_region(_fact(spark, root), trailing_weeks=4, k=10).orderBy("region", "rank")


def plan_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per hub, the plan's volume forecast error (MAPE) and cost bias over its reported weeks."""
    return V.plan_accuracy(_fact(spark, root))


def churn_impact(spark: SparkSession, root: str) -> DataFrame:
    """Hubs that went inactive: last inactive and last active week, inactive weeks and the plan cost
    lost meanwhile.
    """
    return V.churn_impact(_fact(spark, root))


def regional_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean actual and plan rate per region and week, to tell regional from network-wide rate inflation."""
    return V.rate_trend(_fact(spark, root)).orderBy("region", "week_num")


def ramp_performance(spark: SparkSession, root: str) -> DataFrame:
    """Actual against plan volume for hubs onboarded after the start, by weeks since onboarding."""
    return V.ramp_performance(_fact(spark, root), _roster(spark, root)).orderBy("entity_id", "week_num")


def bridge_waterfall(spark: SparkSession, root: str) -> DataFrame:
    """The whole-period walk from total plan cost through the three effects and the residual to actual
    cost.
    """
    return V.bridge_waterfall(_fact(spark, root))


def variance_concentration(spark: SparkSession, root: str) -> DataFrame:
    """The five hubs carrying most of the unfavourable rate effect in the trailing four weeks, with shares."""
    return V.variance_concentration(_fact(spark, root), trailing_weeks=4, k=5).orderBy("rank")


def review_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per week: favourable or not, the driving and offsetting effects, under-delivery savings and a
    review line.
    """
    return V.review_summary(V.variance_bridge(_fact(spark, root))).orderBy("week_num")


def variance_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Hub-weeks more than 10% over plan or over the same hub's prior week."""
    return V.variance_alerts(_fact(spark, root), threshold_pct=10.0)


def weekly_business_review(spark: SparkSession, root: str) -> DataFrame:
    """The weekly review job: publish the clean fact, then the weekly variance and bridge,
    the whole-period waterfall, the worst ten hubs, the rate-effect concentration and one
    review line per week. Returns the published weekly variance and bridge table.

    Every output is computed from the published clean fact, so the raw export is
    deduplicated once and a lost executor re-reads files instead of recomputing.
    """
    out = job_path(spark, source_tag(root), "review")
    clean = replace_table(H.clean_weekly(_raw(spark, root)), f"{out}/hub_weekly_clean")
    fact = H.reported(clean)
    weekly = replace_table(V.weekly_review(fact), f"{out}/weekly_variance_bridge")
    replace_table(V.bridge_waterfall(fact), f"{out}/bridge_waterfall")
    hubs = V.trailing_sums(fact, 4)
    replace_table(V.worst_variance(fact, hubs=hubs), f"{out}/worst_variance_hubs")
    replace_table(V.variance_concentration(fact, hubs=hubs), f"{out}/variance_concentration")
    bridge = weekly.select(
        "week_num",
        "week_start",
        "volume_effect",
        "rate_effect",
        "interaction_effect",
        F.col("cost_variance").alias("total_variance"),
        "residual",
    )
    replace_table(V.review_summary(bridge), f"{out}/review_summary")
    return weekly.orderBy("week_num")


# ---- driver-based planning ---------------------------------------------------------


def plan_projection(spark: SparkSession, root: str) -> DataFrame:
    """The driver-based weekly plan of every roster hub from its capacity: compounding volume, flat
    rate, cost.
    """
    return G.plan_projection(_roster(spark, root))


def constrained_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Actuals recomputed from the plan and each hub-week's reported deviations, clamped to capacity
    headroom.
    """
    return G.constrained_actuals(_roster(spark, root), G.deviations(_fact(spark, root)))


def lifecycle_status(spark: SparkSession, root: str) -> DataFrame:
    """A latched active flag per hub-week: inactive from the first eligible churn signal on."""
    return G.lifecycle_status(_fact(spark, root), _roster(spark, root))


def capacity_check(spark: SparkSession, root: str) -> DataFrame:
    """Hub-weeks whose actual volume exceeds weekly capacity with 15% headroom."""
    return G.capacity_check(_fact(spark, root), _roster(spark, root))


# ---- streaming -----------------------------------------------------------------------

# The export's loads in a table folder: files or folders of part files, named like the table.
LOAD_FILES = "hub_weekly*.parquet"


def hub_weekly_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the export's loads into the upserted clean weekly fact; returns the fact."""
    base = job_path(spark, source_tag(root), "stream")
    fact_path = f"{base}/hub_weekly_clean"
    ST.run_upsert(ST.read_loads(spark, f"{root.rstrip('/')}/{LOAD_FILES}"), fact_path, f"{base}/_progress_upsert")
    return ST.read_fact(spark, fact_path)


def hub_weekly_stream_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Stream the export's loads and keep the weekly network bridge current; returns the bridge."""
    base = job_path(spark, source_tag(root), "stream_bridge")
    fact_path, bridge_path = f"{base}/hub_weekly_clean", f"{base}/weekly_bridge"
    ST.run_upsert(ST.read_loads(spark, f"{root.rstrip('/')}/{LOAD_FILES}"), fact_path, f"{base}/_progress_bridge", bridge_path)
    return ST.read_bridge(spark, bridge_path)


def weekly_flash_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the export's loads into the weekly flash report; loads more than two weeks late are kept apart."""
    base = job_path(spark, source_tag(root), "flash")
    ST.run_flash(ST.read_loads(spark, f"{root.rstrip('/')}/{LOAD_FILES}"), base, f"{base}/_progress")
    return ST.flash_report(spark, base).orderBy("week_num")


# ---- the same results in SQL, for tests ---------------------------------------------

# The clean weekly fact in SQL: latest load per hub-week, region normalised, reported rows.
CLEAN_WEEKLY_CTE = """
hub_latest AS (
  SELECT entity_id, lower(trim(region)) AS region, week_start, week_num, plan_volume, plan_rate,
         plan_cost, actual_volume, actual_rate, actual_cost, active, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY entity_id, week_num ORDER BY loaded_at DESC) AS rn
        FROM hub_weekly) t
  WHERE rn = 1
),
hub_fact AS (
  SELECT * FROM hub_latest
  WHERE plan_rate IS NOT NULL AND actual_volume IS NOT NULL AND actual_rate IS NOT NULL
    AND actual_cost IS NOT NULL AND active IS NOT NULL
),
hub_region AS (
  SELECT entity_id, arg_max(region, week_num) AS region FROM hub_fact
  WHERE region IS NOT NULL GROUP BY entity_id
),
roster_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY updated_at DESC) AS rn FROM hub_roster) t
  WHERE rn = 1
)"""

def _avg_half_up(column: str, places: int) -> str:
    """Exact mean of a column rounded half-up, in integer arithmetic on millionths."""
    units = f"sum(CAST(round({column} * 1000000) AS HUGEINT))"
    den = f"(count({column}) * {10 ** (6 - places)})"
    return (
        f"CAST(sign({units}) * ((abs({units}) * 2 + {den}) // (2 * {den})) AS DOUBLE) / {10 ** places}"
    )


_BRIDGE_SUMS = """
  sum((actual_volume - plan_volume) * plan_rate) AS volume_effect,
  sum((actual_rate - plan_rate) * plan_volume) AS rate_effect,
  sum((actual_volume - plan_volume) * (actual_rate - plan_rate)) AS interaction_effect,
  sum(CAST(actual_cost AS DECIMAL(24,6))) - sum(CAST(plan_cost AS DECIMAL(24,6))) AS tv"""

HUB_WEEKLY_INGEST_SQL = f"WITH {CLEAN_WEEKLY_CTE} SELECT * FROM hub_latest"

HUB_WEEKLY_CSV_EXPORT_SQL = HUB_WEEKLY_INGEST_SQL

HUB_WEEKLY_STREAM_UPSERT_SQL = HUB_WEEKLY_INGEST_SQL

HUB_ROSTER_CURRENT_SQL = f"WITH {CLEAN_WEEKLY_CTE} SELECT * FROM roster_latest"

HUB_ROSTER_HISTORY_SQL = """
SELECT *, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY entity_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY entity_id ORDER BY updated_at) IS NULL AS is_current
FROM (SELECT DISTINCT * FROM hub_roster) r
"""

WEEKLY_FLASH_STREAM_SQL = """
WITH loads AS (SELECT DISTINCT * FROM hub_weekly WHERE actual_cost IS NOT NULL),
final AS (SELECT * FROM loads QUALIFY row_number() OVER (PARTITION BY entity_id, week_num ORDER BY loaded_at DESC) = 1),
flash AS (
  SELECT * FROM loads WHERE loaded_at < CAST(week_start AS TIMESTAMP) + INTERVAL 14 DAY
  QUALIFY row_number() OVER (PARTITION BY entity_id, week_num ORDER BY loaded_at DESC) = 1
),
weeks AS (
  SELECT f.week_num, count(s.entity_id) AS flash_hubs, coalesce(sum(CAST(s.plan_cost AS DECIMAL(24,6))), 0) AS plan,
         coalesce(sum(CAST(s.actual_cost AS DECIMAL(24,6))), 0) AS actual, count(*) - count(s.entity_id) AS late_hubs,
         sum(CAST(f.actual_cost AS DECIMAL(24,6))) AS final
  FROM final f LEFT JOIN flash s USING (entity_id, week_num) GROUP BY 1
)
SELECT week_num, flash_hubs, CAST(plan AS DOUBLE) AS plan_cost, CAST(actual AS DOUBLE) AS actual_cost,
       100.0 * CAST(actual - plan AS DOUBLE) / nullif(CAST(plan AS DOUBLE), 0) AS variance_pct, late_hubs, CAST(final - actual AS DOUBLE) AS revision
FROM weeks ORDER BY week_num
"""

HUB_FACT_SNAPSHOTS_SQL = """
WITH loads AS (SELECT DISTINCT *, CAST(date_trunc('quarter', loaded_at) AS DATE) AS quarter FROM hub_weekly),
quarters_seen AS (
  SELECT quarter AS snapshot_quarter, lag(quarter) OVER (ORDER BY quarter) AS previous FROM (SELECT DISTINCT quarter FROM loads) t
),
snapshots AS (
  SELECT snapshot_quarter, previous, l.* FROM quarters_seen JOIN loads l ON l.quarter <= snapshot_quarter
  QUALIFY row_number() OVER (PARTITION BY snapshot_quarter, entity_id, week_num ORDER BY loaded_at DESC) = 1
)
SELECT s.snapshot_quarter, count(*) AS hub_weeks, count(*) FILTER (WHERE p.entity_id IS NULL) AS added,
       count(*) FILTER (WHERE p.loaded_at < s.loaded_at) AS replaced,
       CAST(sum(CAST(s.plan_cost AS DECIMAL(24,6))) AS DOUBLE) AS plan_cost,
       CAST(coalesce(sum(CAST(s.actual_cost AS DECIMAL(24,6))), 0) AS DOUBLE) AS actual_cost,
       CAST(coalesce(sum(CAST(coalesce(s.actual_cost, 0) AS DECIMAL(24,6)) - CAST(coalesce(p.actual_cost, 0) AS DECIMAL(24,6)))
                     FILTER (WHERE p.loaded_at < s.loaded_at), 0) AS DOUBLE) AS restated_cost
FROM snapshots s LEFT JOIN snapshots p
  ON p.snapshot_quarter = s.previous AND p.entity_id = s.entity_id AND p.week_num = s.week_num
GROUP BY 1
"""

HUB_WEEKLY_QUARANTINE_SQL = """
WITH rows AS (SELECT DISTINCT * FROM hub_weekly),
checked AS (
  SELECT r.entity_id, r.week_num, r.loaded_at, [
    CASE WHEN actual_volume IS NULL OR actual_rate IS NULL OR actual_cost IS NULL OR active IS NULL
         THEN 'missing_actuals' END,
    CASE WHEN region IS NULL OR trim(region) = '' THEN 'missing_region' END,
    CASE WHEN plan_rate IS NULL THEN 'missing_plan_rate' END,
    CASE WHEN plan_volume < 0 OR actual_volume < 0 THEN 'negative_volume' END,
    CASE WHEN week_start <> DATE '2024-01-01' + 7 * (week_num - 1) OR week_num NOT BETWEEN 1 AND 104
         THEN 'week_mismatch' END,
    CASE WHEN active = false AND actual_volume <> 0 THEN 'inactive_with_volume' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM hub_roster h WHERE h.entity_id = r.entity_id) THEN 'unknown_hub' END
  ] AS rules
  FROM rows r
)
SELECT entity_id, week_num, loaded_at, rule FROM (SELECT *, unnest(rules) AS rule FROM checked)
WHERE rule IS NOT NULL
"""

HUB_KEY_VIOLATIONS_SQL = """
WITH per_key AS (SELECT entity_id, week_num, count(*) AS n FROM hub_weekly GROUP BY ALL)
SELECT 'duplicate_key' AS "check", entity_id, week_num, n AS n_rows FROM per_key WHERE n > 1
UNION ALL
SELECT 'orphan_hub', entity_id, NULL, sum(n) FROM per_key
WHERE entity_id NOT IN (SELECT entity_id FROM hub_roster) GROUP BY entity_id
UNION ALL
SELECT 'roster_duplicate', entity_id, NULL, count(*) FROM hub_roster GROUP BY entity_id HAVING count(*) > 1
"""

HUB_WEEKLY_PROFILE_SQL = f"""
WITH {CLEAN_WEEKLY_CTE}
SELECT (SELECT count(*) FROM hub_weekly) AS raw_rows, count(*) AS fact_rows,
       count(DISTINCT entity_id) AS entities, max(week_num) AS max_week,
       count(*) FILTER (WHERE actual_cost IS NULL) AS unreported_rows
FROM hub_latest
"""

COST_CONSISTENCY_CHECK_SQL = f"""
WITH {CLEAN_WEEKLY_CTE},
sides AS (
  SELECT entity_id, week_num, 'plan' AS side, plan_volume AS v, plan_rate AS r, plan_cost AS c FROM hub_latest
  UNION ALL
  SELECT entity_id, week_num, 'actual', actual_volume, actual_rate, actual_cost FROM hub_latest
)
SELECT entity_id, week_num, side, c AS stored_cost, v * r AS implied_cost, c - v * r AS gap
FROM sides
WHERE v IS NOT NULL AND r IS NOT NULL AND c IS NOT NULL
  AND abs(CAST(c AS DECIMAL(24,6)) - CAST(v AS DECIMAL(24,6)) * CAST(r AS DECIMAL(24,6)))
      > 0.05 * abs(CAST(r AS DECIMAL(24,6))) + 0.00005 * abs(CAST(v AS DECIMAL(24,6))) + 0.005
"""

PLAN_VS_ACTUAL_WEEKLY_SQL = f"""
WITH {CLEAN_WEEKLY_CTE},
s AS (SELECT week_num, week_start, sum(CAST(plan_cost AS DECIMAL(24,6))) AS p,
             sum(CAST(actual_cost AS DECIMAL(24,6))) AS a FROM hub_fact GROUP BY ALL)
SELECT week_num, week_start, CAST(p AS DOUBLE) AS plan_cost, CAST(a AS DOUBLE) AS actual_cost,
       CAST(a - p AS DOUBLE) AS cost_variance, round(100 * (a - p) / nullif(p, 0), 2) AS variance_pct
FROM s ORDER BY week_num
"""

REGIONAL_PLAN_VS_ACTUAL_SQL = f"""
WITH {CLEAN_WEEKLY_CTE},
s AS (SELECT region, week_num, week_start, sum(CAST(plan_cost AS DECIMAL(24,6))) AS p,
             sum(CAST(actual_cost AS DECIMAL(24,6))) AS a FROM hub_fact GROUP BY ALL)
SELECT region, week_num, week_start, CAST(p AS DOUBLE) AS plan_cost, CAST(a AS DOUBLE) AS actual_cost,
       CAST(a - p AS DOUBLE) AS cost_variance, round(100 * (a - p) / nullif(p, 0), 2) AS variance_pct
FROM s
"""

VARIANCE_BRIDGE_WEEKLY_SQL = f"""
WITH {CLEAN_WEEKLY_CTE},
s AS (SELECT week_num, week_start, {_BRIDGE_SUMS} FROM hub_fact GROUP BY ALL)
SELECT week_num, week_start, volume_effect, rate_effect, interaction_effect, CAST(tv AS DOUBLE) AS total_variance,
       CAST(tv AS DOUBLE) - volume_effect - rate_effect - interaction_effect AS residual
FROM s ORDER BY week_num
"""

HUB_WEEKLY_STREAM_BRIDGE_SQL = VARIANCE_BRIDGE_WEEKLY_SQL

REGIONAL_VARIANCE_BRIDGE_SQL = f"""
WITH {CLEAN_WEEKLY_CTE},
s AS (SELECT region, week_num, week_start, {_BRIDGE_SUMS} FROM hub_fact GROUP BY ALL)
SELECT region, week_num, week_start, volume_effect, rate_effect, interaction_effect,
       CAST(tv AS DOUBLE) AS total_variance,
       CAST(tv AS DOUBLE) - volume_effect - rate_effect - interaction_effect AS residual
FROM s
"""

HUB_QUARTER_BRIDGE_SQL = f"""
WITH {CLEAN_WEEKLY_CTE},
s AS (SELECT entity_id, date_trunc('quarter', week_start)::DATE AS quarter_start, count(*) AS weeks,
             {_BRIDGE_SUMS} FROM hub_fact GROUP BY ALL)
SELECT entity_id, quarter_start, weeks, volume_effect, rate_effect, interaction_effect,
       CAST(tv AS DOUBLE) AS total_variance,
       CAST(tv AS DOUBLE) - volume_effect - rate_effect - interaction_effect AS residual
FROM s
"""

WEEKLY_BUSINESS_REVIEW_SQL = f"""
WITH {CLEAN_WEEKLY_CTE},
s AS (SELECT week_num, week_start, sum(CAST(plan_cost AS DECIMAL(24,6))) AS p,
             sum(CAST(actual_cost AS DECIMAL(24,6))) AS a, {_BRIDGE_SUMS} FROM hub_fact GROUP BY ALL)
SELECT week_num, week_start, CAST(p AS DOUBLE) AS plan_cost, CAST(a AS DOUBLE) AS actual_cost,
       CAST(a - p AS DOUBLE) AS cost_variance, round(100 * (a - p) / nullif(p, 0), 2) AS variance_pct,
       volume_effect, rate_effect, interaction_effect,
       CAST(a - p AS DOUBLE) - volume_effect - rate_effect - interaction_effect AS residual
FROM s ORDER BY week_num
"""

WORST_VARIANCE_HUBS_SQL = f"""
WITH {CLEAN_WEEKLY_CTE},
w AS (SELECT * FROM hub_fact WHERE week_num > (SELECT max(week_num) FROM hub_fact) - 4),
per_hub AS (
  SELECT entity_id,
         sum(CAST(actual_cost AS DECIMAL(24,6))) - sum(CAST(plan_cost AS DECIMAL(24,6))) AS cv,
         sum(CAST(actual_volume AS DECIMAL(24,6))) - sum(CAST(plan_volume AS DECIMAL(24,6))) AS vv,
         {_avg_half_up("(actual_rate - plan_rate)", 4)} AS rv
  FROM w GROUP BY entity_id
)
SELECT CAST(row_number() OVER (ORDER BY cv DESC, p.entity_id) AS INTEGER) AS rank, p.entity_id, r.region,
       CAST(cv AS DOUBLE) AS cost_variance, CAST(vv AS DOUBLE) AS volume_variance,
       rv AS avg_rate_variance
FROM per_hub p LEFT JOIN hub_region r USING (entity_id)
ORDER BY cv DESC, p.entity_id LIMIT 10
"""

CHURN_IMPACT_SQL = f"""
WITH {CLEAN_WEEKLY_CTE}
SELECT f.entity_id, any_value(r.region) AS region,
       max(week_num) FILTER (WHERE NOT active) AS last_inactive_week,
       max(week_num) FILTER (WHERE active) AS last_active_week,
       CAST(sum(CAST(plan_cost AS DECIMAL(24,6))) FILTER (WHERE NOT active) AS DOUBLE) AS lost_plan_cost_opportunity,
       count(*) FILTER (WHERE NOT active) AS inactive_weeks
FROM hub_fact f LEFT JOIN hub_region r USING (entity_id)
GROUP BY f.entity_id HAVING count(*) FILTER (WHERE NOT active) > 0
"""

REGIONAL_RATE_TREND_SQL = f"""
WITH {CLEAN_WEEKLY_CTE}
SELECT region, week_num, {_avg_half_up("actual_rate", 4)} AS avg_actual_rate,
       {_avg_half_up("plan_rate", 4)} AS avg_plan_rate, count(*) AS n_rows
FROM hub_fact GROUP BY ALL ORDER BY region, week_num
"""

RAMP_PERFORMANCE_SQL = f"""
WITH {CLEAN_WEEKLY_CTE}
SELECT f.entity_id, r.onboard_week, f.week_num, f.week_num - r.onboard_week AS weeks_since_onboard,
       f.actual_volume, f.plan_volume,
       round(100 * CAST(f.actual_volume AS DECIMAL(24,6)) / nullif(CAST(f.plan_volume AS DECIMAL(24,6)), 0), 1)
         AS pct_of_plan
FROM hub_fact f JOIN roster_latest r USING (entity_id)
WHERE r.onboard_week > 0
ORDER BY f.entity_id, f.week_num
"""

BRIDGE_WATERFALL_SQL = f"""
WITH {CLEAN_WEEKLY_CTE},
t AS (SELECT CAST(sum(CAST(plan_cost AS DECIMAL(24,6))) AS DOUBLE) AS p,
             CAST(sum(CAST(actual_cost AS DECIMAL(24,6))) AS DOUBLE) AS a, {_BRIDGE_SUMS} FROM hub_fact),
steps AS (
  SELECT 1 AS step_order, 'plan' AS step, p AS amount, p FROM t
  UNION ALL SELECT 2, 'volume', volume_effect, p FROM t
  UNION ALL SELECT 3, 'rate', rate_effect, p FROM t
  UNION ALL SELECT 4, 'interaction', interaction_effect, p FROM t
  UNION ALL SELECT 5, 'residual', CAST(tv AS DOUBLE) - volume_effect - rate_effect - interaction_effect, p FROM t
  UNION ALL SELECT 6, 'actual', a, p FROM t
)
SELECT step_order, step, amount,
       CASE WHEN step = 'actual' THEN amount
            ELSE sum(amount) OVER (ORDER BY step_order ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS level,
       100 * amount / nullif(p, 0) AS pct_of_plan
FROM steps ORDER BY step_order
"""

VARIANCE_CONCENTRATION_SQL = f"""
WITH {CLEAN_WEEKLY_CTE},
w AS (SELECT * FROM hub_fact WHERE week_num > (SELECT max(week_num) FROM hub_fact) - 4),
per_hub AS (SELECT entity_id, sum((actual_rate - plan_rate) * plan_volume) AS rate_effect FROM w GROUP BY entity_id),
unfav AS (SELECT * FROM per_hub WHERE rate_effect > 0),
top AS (SELECT *, row_number() OVER (ORDER BY rate_effect DESC, entity_id) AS rank FROM unfav
        ORDER BY rate_effect DESC, entity_id LIMIT 5)
SELECT CAST(rank AS INTEGER) AS rank, t.entity_id, r.region, rate_effect,
       rate_effect / (SELECT sum(rate_effect) FROM unfav) AS share,
       sum(rate_effect / (SELECT sum(rate_effect) FROM unfav)) OVER (ORDER BY rank) AS cumulative_share
FROM top t LEFT JOIN hub_region r USING (entity_id)
ORDER BY rank
"""

VARIANCE_ALERTS_SQL = f"""
WITH {CLEAN_WEEKLY_CTE},
j AS (
  SELECT f.entity_id, f.week_num, f.actual_cost, f.plan_cost,
         100 * (f.actual_cost - f.plan_cost) / nullif(f.plan_cost, 0) AS budget_var_pct,
         p.actual_cost AS prior_cost,
         100 * (f.actual_cost - p.actual_cost) / nullif(p.actual_cost, 0) AS trend_var_pct
  FROM hub_fact f LEFT JOIN hub_fact p ON p.entity_id = f.entity_id AND p.week_num = f.week_num - 1
)
SELECT *, coalesce(budget_var_pct > 10, false) AS budget_alert, coalesce(trend_var_pct > 10, false) AS trend_alert
FROM j WHERE coalesce(budget_var_pct > 10, false) OR coalesce(trend_var_pct > 10, false)
"""

# The driver-based plan in SQL: hub weeks from onboarding to week 26 with unrounded volume.
_PLAN_CTE = """
pw AS (
  SELECT entity_id, onboard_week, base_daily_capacity, w + 1 AS week_num,
         CAST(DATE '2024-01-01' + CAST(7 * w AS INTEGER) AS DATE) AS week_start,
         base_daily_capacity * 6.5 * 0.55 * pow(1.028, w + 1 - onboard_week) AS vol
  FROM roster_latest, LATERAL (SELECT unnest(range(onboard_week, 26)) AS w) r
  WHERE base_daily_capacity IS NOT NULL)"""

PLAN_PROJECTION_SQL = f"""
WITH {CLEAN_WEEKLY_CTE}, {_PLAN_CTE}
SELECT entity_id, CAST(week_num AS INTEGER) AS week_num, week_start,
       CAST(round(CAST(vol AS DECIMAL(38,10)), 1) AS DOUBLE) AS plan_volume, 2.85 AS plan_rate,
       CAST(round(CAST(vol * 2.85 AS DECIMAL(38,10)), 2) AS DOUBLE) AS plan_cost
FROM pw
"""

CONSTRAINED_ACTUALS_SQL = f"""
WITH {CLEAN_WEEKLY_CTE}, {_PLAN_CTE},
dev AS (SELECT entity_id, week_num, actual_volume / plan_volume - 1 AS vd,
               actual_rate / nullif(plan_rate, 0) - 1 AS rd, NOT active AS inactive
        FROM hub_fact WHERE plan_volume <> 0),
j AS (SELECT pw.*, vd, rd, inactive, vol * (1 + vd) AS raw,
             CAST(base_daily_capacity AS DECIMAL(18,0)) * 6.5 * 1.15 AS cap
      FROM pw JOIN dev USING (entity_id, week_num)),
c AS (SELECT *, CASE WHEN inactive THEN 0 WHEN raw > cap THEN CAST(cap AS DOUBLE) ELSE greatest(raw, 0) END AS v,
             CASE WHEN inactive THEN 0 WHEN raw > cap THEN round(cap, 1) ELSE round(CAST(greatest(raw, 0) AS DECIMAL(38,10)), 1)
             END AS vr,
             CASE WHEN inactive THEN 2.85 ELSE 2.85 * (1 + rd + 0.0009 * (week_num - 1)) END AS r FROM j)
SELECT entity_id, CAST(week_num AS INTEGER) AS week_num,
       CAST(vr AS DOUBLE) AS actual_volume,
       CAST(round(CAST(r AS DECIMAL(38,10)), 4) AS DOUBLE) AS actual_rate,
       CAST(round(CAST(v * r AS DECIMAL(38,10)), 2) AS DOUBLE) AS actual_cost,
       NOT inactive AND raw > cap AS capped
FROM c
"""

LIFECYCLE_STATUS_SQL = f"""
WITH {CLEAN_WEEKLY_CTE},
j AS (SELECT f.entity_id, f.week_num, f.active, r.onboard_week FROM hub_fact f JOIN roster_latest r USING (entity_id)),
s AS (SELECT entity_id, min(week_num) AS first FROM j WHERE NOT active AND week_num - 1 > onboard_week + 4
      GROUP BY entity_id)
SELECT entity_id, week_num, active AS active_reported, coalesce(week_num < first, true) AS active_latched
FROM j LEFT JOIN s USING (entity_id)
"""

CAPACITY_CHECK_SQL = f"""
WITH {CLEAN_WEEKLY_CTE}
SELECT f.entity_id, f.week_num, f.actual_volume, CAST(r.base_daily_capacity * 6.5 * 1.15 AS DOUBLE) AS capacity_cap,
       CAST(CAST(f.actual_volume AS DECIMAL(24,6)) - r.base_daily_capacity * 6.5 * 1.15 AS DOUBLE) AS excess
FROM hub_fact f JOIN roster_latest r USING (entity_id)
WHERE r.base_daily_capacity IS NOT NULL
  AND CAST(f.actual_volume AS DECIMAL(24,6)) > r.base_daily_capacity * 6.5 * 1.15 + 0.05
"""

REGIONAL_WORST_VARIANCE_HUBS_SQL = f"""
WITH {CLEAN_WEEKLY_CTE},
w AS (SELECT * FROM hub_fact WHERE week_num > (SELECT max(week_num) FROM hub_fact) - 4),
per_hub AS (
  SELECT entity_id,
         sum(CAST(actual_cost AS DECIMAL(24,6))) - sum(CAST(plan_cost AS DECIMAL(24,6))) AS cv,
         sum(CAST(actual_volume AS DECIMAL(24,6))) - sum(CAST(plan_volume AS DECIMAL(24,6))) AS vv
  FROM w GROUP BY entity_id),
r AS (SELECT r.region, row_number() OVER (PARTITION BY r.region ORDER BY cv DESC, p.entity_id) AS rank, p.entity_id,
             cv, vv
      FROM per_hub p LEFT JOIN hub_region r USING (entity_id))
SELECT region, CAST(rank AS INTEGER) AS rank, entity_id, CAST(cv AS DOUBLE) AS cost_variance,
       CAST(vv AS DOUBLE) AS volume_variance
FROM r WHERE rank <= 10 ORDER BY region, rank
"""

PLAN_ACCURACY_SQL = f"""
WITH {CLEAN_WEEKLY_CTE},
p AS (
  SELECT entity_id, count(*) AS weeks,
         avg(abs(CAST(actual_volume AS DECIMAL(24,6)) - CAST(plan_volume AS DECIMAL(24,6)))
             / abs(CAST(plan_volume AS DECIMAL(24,6)))) FILTER (WHERE plan_volume <> 0) AS mape,
         sum(CAST(plan_cost AS DECIMAL(24,6))) AS pc, sum(CAST(actual_cost AS DECIMAL(24,6))) AS ac
  FROM hub_fact GROUP BY entity_id)
SELECT p.entity_id, r.region, weeks, round(CAST(mape * 100 AS DECIMAL(38,10)), 2) AS volume_mape_pct,
       round(100 * (ac - pc) / nullif(pc, 0), 2) AS cost_bias_pct
FROM p LEFT JOIN hub_region r USING (entity_id)
"""
