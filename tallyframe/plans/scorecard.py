"""Quarterly guidance scorecard jobs: ingest, key checks, per-metric reports and the scorecard.

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame; ``scorecard_report`` and ``kpi_ingest`` also publish their tables. The
``*_SQL`` constants state the same results in plain SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import commentary as N
from tallyframe.operators import scorecard as K
from tallyframe.sources import kpi as S
from tallyframe.sources.publish import job_path, replace_table, source_tag
from tallyframe.sources.tables import read_table


def _values(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "kpi_values")


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return S.complete_pairs(_values(spark, root))


def _log(spark: SparkSession, root: str) -> DataFrame:
    return S.clean_log(read_table(spark, root, "variance_log"))


def _quarters(spark: SparkSession, root: str) -> DataFrame:
    return S.quarter_labels(read_table(spark, root, "quarters"))


def _polarity(spark: SparkSession, root: str) -> DataFrame:
    return S.metric_polarity(read_table(spark, root, "kpi_metrics"))


def _actuals(spark: SparkSession, root: str) -> DataFrame:
    return S.latest_values(_values(spark, root)).filter("version = 'actual'")


def kpi_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Publish the clean KPI table and a quarantine of rows with unknown metric, quarter or version."""
    clean, rejected = S.ingest(
        _values(spark, root), read_table(spark, root, "kpi_metrics"), read_table(spark, root, "quarters")
    )
    tag = source_tag(root)
    replace_table(rejected, job_path(spark, tag, "kpi_quarantine"))
    return replace_table(clean, job_path(spark, tag, "kpi_clean"))


def kpi_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate and dangling keys of the KPI values and commentary tables, with row counts."""
    return S.key_violations(
        _values(spark, root),
        read_table(spark, root, "variance_log"),
        read_table(spark, root, "kpi_metrics"),
        read_table(spark, root, "quarters"),
    )


def kpi_variance(spark: SparkSession, root: str) -> DataFrame:
    """Revenue guidance against actual per company and quarter: variance, percent and reported status."""
    return K.kpi_variance(_pairs(spark, root), _log(spark, root), _quarters(spark, root)).orderBy(
        "company_id", "quarter_id"
    )


def margin_beat(spark: SparkSession, root: str) -> DataFrame:
    """Gross margin beat or miss against guidance in percentage points and basis points, with status
    and note.
    """
    return K.margin_beat(_pairs(spark, root), _log(spark, root), _quarters(spark, root))


def variance_commentary(spark: SparkSession, root: str) -> DataFrame:
    """Operating income guidance, actual and variance with the reported status and analyst note."""
    return K.variance_commentary(_pairs(spark, root), _log(spark, root), _quarters(spark, root))


def kpi_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Every metric and quarter with guidance and actual: variance, unit and reported status when logged."""
    return K.kpi_scorecard(_pairs(spark, root), _log(spark, root), _quarters(spark, root)).orderBy(
        "company_id", "metric", "quarter_id"
    )


def beat_miss_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per company and metric: quarters that beat, met or missed guidance by reported status, and the
    hit rate.
    """
    return K.beat_miss_summary(_log(spark, root)).orderBy(
        F.col("hit_rate_pct").desc(), "company_id", "metric"
    )


def variance_detail(spark: SparkSession, root: str) -> DataFrame:
    """Per company, metric and quarter: rounded variance and percent, normalised status, note and
    favourability.
    """
    return K.variance_detail(_pairs(spark, root), _log(spark, root), _polarity(spark, root))


def variance_cards(spark: SparkSession, root: str) -> DataFrame:
    """Per company and metric: favourable quarters, mean variance, and best and worst quarter by polarity."""
    return K.variance_cards(_pairs(spark, root), _polarity(spark, root))


def scorecard_display(spark: SparkSession, root: str) -> DataFrame:
    """Display text of the scorecard: signed variance and percent, dashes for gaps, display status labels."""
    return K.scorecard_display(_pairs(spark, root), _log(spark, root))


def guidance_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per company and metric, the mean absolute and signed error of guidance against actuals."""
    return K.guidance_accuracy(_pairs(spark, root))


def unit_economics(spark: SparkSession, root: str) -> DataFrame:
    """Conversion, lifetime value, acquisition cost and their ratio per company and quarter from
    reported actuals.
    """
    return K.unit_economics(_actuals(spark, root))


def peer_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Companies side by side per metric in the latest reported quarter, ranked by polarity, with gaps
    to a focus company.
    """
    return K.peer_benchmark(_actuals(spark, root), _polarity(spark, root))


def scorecard_report(spark: SparkSession, root: str) -> DataFrame:
    """The quarterly scorecard job: publish the clean KPI table and its quarantine, then the
    scorecard, the beat/miss summary and the variance cards. Returns the published scorecard.

    The scorecard reads the published clean KPI table, so submissions are resolved once.
    """
    tag = source_tag(root)
    metrics = read_table(spark, root, "kpi_metrics")
    quarters = read_table(spark, root, "quarters")
    clean, rejected = S.ingest(_values(spark, root), metrics, quarters)
    replace_table(rejected, job_path(spark, tag, "scorecard", "kpi_quarantine"))
    clean = replace_table(clean, job_path(spark, tag, "scorecard", "kpi_clean"))
    pairs = S.complete_pairs(clean)
    log = replace_table(_log(spark, root), job_path(spark, tag, "scorecard", "commentary"))
    polarity = S.metric_polarity(metrics)
    card = replace_table(
        K.scorecard(pairs, log, polarity, quarters), job_path(spark, tag, "scorecard", "scorecard")
    )
    replace_table(K.beat_miss_summary(log), job_path(spark, tag, "scorecard", "beat_miss_summary"))
    replace_table(K.variance_cards(pairs, polarity), job_path(spark, tag, "scorecard", "variance_cards"))
    return card


def miss_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Which reasons in the analysts' notes go with missed guidance, per KPI. Also publishes the counts behind it."""
    counts = N.reason_counts(read_table(spark, root, "variance_log"))
    return N.miss_reasons(replace_table(counts, job_path(spark, source_tag(root), "reason_counts")))


# ---- the same results in SQL, for tests ---------------------------------------------

# Clean KPI inputs in SQL: latest submission per key, complete pairs, one log row per key.
KPI_CTE = """
kv AS (SELECT company_id, quarter_id, lower(trim(metric)) AS metric, version, value, unit, submitted_at
       FROM kpi_values),
kv_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id, quarter_id, metric, version
                                 ORDER BY submitted_at DESC) AS rn FROM kv) t
  WHERE rn = 1),
pairs AS (
  SELECT g.company_id, g.quarter_id, g.metric, g.value AS guidance, a.value AS actual, a.unit AS unit,
         CAST(a.value AS DECIMAL(24,6)) - CAST(g.value AS DECIMAL(24,6)) AS d
  FROM kv_latest g JOIN kv_latest a USING (company_id, quarter_id, metric)
  WHERE g.version = 'guidance' AND a.version = 'actual' AND g.value IS NOT NULL AND a.value IS NOT NULL),
log1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT company_id, quarter_id, lower(trim(metric)) AS metric, status, analyst_note,
           row_number() OVER (PARTITION BY company_id, quarter_id, lower(trim(metric))
                              ORDER BY analyst_note DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM variance_log) t
  WHERE rn = 1),
q AS (SELECT quarter_id, quarter, fiscal_year, CAST(strptime(period_end, '%b %d %Y') AS DATE) AS period_end
      FROM quarters),
pol AS (SELECT lower(trim(metric)) AS metric, higher_is_better FROM kpi_metrics),
norm_log AS (
  SELECT *, CASE WHEN lower(trim(status)) IN ('above', 'beat') THEN 'Beat'
                 WHEN lower(trim(status)) IN ('in-line', 'inline') THEN 'In-Line'
                 WHEN lower(trim(status)) IN ('below', 'missed') THEN 'Missed' END AS nstatus
  FROM log1)"""

KPI_INGEST_SQL = f"""
WITH {KPI_CTE}
SELECT company_id, quarter_id, metric, version, value, unit, submitted_at FROM kv_latest
WHERE metric IN (SELECT metric FROM pol) AND quarter_id IN (SELECT quarter_id FROM quarters)
  AND version IN ('guidance', 'actual')
"""

KPI_KEY_VIOLATIONS_SQL = f"""
WITH {KPI_CTE},
vk AS (SELECT company_id, quarter_id, metric, count(*) AS n FROM kv GROUP BY ALL),
lk AS (SELECT company_id, quarter_id, lower(trim(metric)) AS metric, count(*) AS n FROM variance_log GROUP BY ALL),
keys AS (SELECT company_id, quarter_id, metric, vk.n AS nv, lk.n AS nl FROM vk FULL JOIN lk
         USING (company_id, quarter_id, metric))
SELECT 'duplicate_value' AS "check", company_id, quarter_id, metric, version, count(*) AS n_rows
FROM kv GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT 'duplicate_log', company_id, quarter_id, metric, NULL, n FROM lk WHERE n > 1
UNION ALL SELECT 'unknown_metric', company_id, quarter_id, metric, NULL, coalesce(nv, nl) FROM keys
  WHERE metric NOT IN (SELECT metric FROM pol)
UNION ALL SELECT 'unknown_quarter', company_id, quarter_id, metric, NULL, coalesce(nv, nl) FROM keys
  WHERE quarter_id NOT IN (SELECT quarter_id FROM quarters)
UNION ALL SELECT 'log_without_values', company_id, quarter_id, metric, NULL, nl FROM keys WHERE nv IS NULL
"""

KPI_VARIANCE_SQL = f"""
WITH {KPI_CTE}
SELECT company_id, quarter_id, quarter, period_end, guidance, actual, CAST(d AS DOUBLE) AS variance,
       round(100 * d / nullif(CAST(guidance AS DECIMAL(24,6)), 0), 2) AS var_pct, status
FROM pairs JOIN log1 USING (company_id, quarter_id, metric) JOIN q USING (quarter_id)
WHERE metric = 'revenue' ORDER BY company_id, quarter_id
"""

MARGIN_BEAT_SQL = f"""
WITH {KPI_CTE}
SELECT company_id, quarter_id, quarter, guidance AS guided_pct, actual AS actual_pct,
       CAST(round(d, 1) AS DOUBLE) AS beat_points, CAST(round(100 * d, 0) AS DOUBLE) AS beat_bps, status, analyst_note
FROM pairs JOIN log1 USING (company_id, quarter_id, metric) JOIN q USING (quarter_id)
WHERE metric = 'gross_margin'
"""

VARIANCE_COMMENTARY_SQL = f"""
WITH {KPI_CTE}
SELECT company_id, quarter_id, quarter, guidance, actual, actual - guidance AS variance, status, analyst_note
FROM pairs JOIN log1 USING (company_id, quarter_id, metric) JOIN q USING (quarter_id)
WHERE metric = 'operating_income'
"""

KPI_SCORECARD_SQL = f"""
WITH {KPI_CTE}
SELECT company_id, quarter_id, quarter, metric, guidance, actual, CAST(round(d, 1) AS DOUBLE) AS variance, unit, status
FROM pairs JOIN q USING (quarter_id) LEFT JOIN log1 USING (company_id, quarter_id, metric)
ORDER BY company_id, metric, quarter_id
"""

BEAT_MISS_SUMMARY_SQL = f"""
WITH {KPI_CTE},
c AS (SELECT company_id, metric, count(*) AS total_quarters,
             count(*) FILTER (WHERE nstatus = 'Beat') AS quarters_beat,
             count(*) FILTER (WHERE nstatus = 'In-Line') AS quarters_inline,
             count(*) FILTER (WHERE nstatus = 'Missed') AS missed
      FROM norm_log GROUP BY ALL)
SELECT company_id, metric, total_quarters, quarters_beat, quarters_inline,
       quarters_beat + quarters_inline AS met_or_beat, missed,
       round(100.0 * (quarters_beat + quarters_inline) / total_quarters, 0) AS hit_rate_pct
FROM c ORDER BY hit_rate_pct DESC, company_id, metric
"""

VARIANCE_DETAIL_SQL = f"""
WITH {KPI_CTE}
SELECT company_id, quarter_id, metric, CAST(round(d, 2) AS DOUBLE) AS variance,
       round(100 * d / nullif(CAST(guidance AS DECIMAL(24,6)), 0), 1) AS variance_pct,
       nstatus AS status, analyst_note,
       CASE WHEN higher_is_better THEN round(d, 2) >= 0 WHEN NOT higher_is_better THEN round(d, 2) <= 0 END
         AS favorable
FROM pairs LEFT JOIN norm_log USING (company_id, quarter_id, metric) LEFT JOIN pol USING (metric)
"""

VARIANCE_CARDS_SQL = f"""
WITH {KPI_CTE},
r AS (SELECT company_id, quarter_id, metric, round(d, 2) AS v, higher_is_better,
             CASE WHEN higher_is_better THEN round(d, 2) ELSE -round(d, 2) END AS score
      FROM pairs JOIN pol USING (metric))
SELECT company_id, metric, count(*) AS quarters,
       count(*) FILTER (WHERE CASE WHEN higher_is_better THEN v >= 0 ELSE v <= 0 END) AS favorable_count,
       CAST(round(avg(v), 1) AS DOUBLE) AS mean_variance,
       arg_min(quarter_id, (-score, quarter_id)) AS best_quarter_id,
       arg_min(quarter_id, (score, quarter_id)) AS worst_quarter_id
FROM r GROUP BY ALL
"""

SCORECARD_REPORT_SQL = f"""
WITH {KPI_CTE}
SELECT company_id, quarter_id, metric, guidance, actual, CAST(round(d, 1) AS DOUBLE) AS variance,
       round(100 * d / nullif(CAST(guidance AS DECIMAL(24,6)), 0), 2) AS var_pct, nstatus AS status,
       CASE WHEN higher_is_better THEN round(d, 1) >= 0 ELSE round(d, 1) <= 0 END AS favorable
FROM pairs JOIN pol USING (metric) JOIN q USING (quarter_id)
LEFT JOIN norm_log USING (company_id, quarter_id, metric)
"""

SCORECARD_DISPLAY_SQL = f"""
WITH {KPI_CTE},
r AS (SELECT p.*, l.status, round(d, 1) AS v,
             round(100 * d / nullif(CAST(guidance AS DECIMAL(24,6)), 0), 1) AS pc
      FROM pairs p LEFT JOIN log1 l USING (company_id, quarter_id, metric))
SELECT company_id, quarter_id, metric,
       CASE WHEN v < 0 THEN '-' ELSE '+' END || printf('%.1f', abs(v)) AS variance_text,
       CASE WHEN pc IS NULL THEN '—' ELSE (CASE WHEN pc < 0 THEN '-' ELSE '+' END) || printf('%.1f', abs(pc)) || '%'
       END AS pct_text,
       CASE WHEN status IS NULL THEN '—' WHEN status IN ('Above', 'Beat') THEN 'Beat'
            WHEN status = 'Below' THEN 'Missed' ELSE status END AS display_status
FROM r
"""

UNIT_ECONOMICS_SQL = f"""
WITH {KPI_CTE},
w AS (
  SELECT company_id, quarter_id,
         max(value) FILTER (WHERE metric = 'paid_subscribers') AS paid,
         max(value) FILTER (WHERE metric = 'monthly_active_users') AS mau,
         max(value) FILTER (WHERE metric = 'arpu') AS arpu,
         max(value) FILTER (WHERE metric = 'gross_margin') AS gm,
         max(value) FILTER (WHERE metric = 'churn_rate') AS churn,
         max(value) FILTER (WHERE metric = 'marketing_spend') AS spend,
         max(value) FILTER (WHERE metric = 'gross_adds') AS adds
  FROM kv_latest
  WHERE version = 'actual' AND value IS NOT NULL AND metric IN ('paid_subscribers', 'monthly_active_users',
        'arpu', 'gross_margin', 'churn_rate', 'marketing_spend', 'gross_adds')
  GROUP BY ALL)
SELECT company_id, quarter_id, paid / nullif(mau, 0) AS conversion,
       arpu * (gm / 100.0) / nullif(churn / 100.0, 0) AS ltv, spend / nullif(adds, 0) AS cac,
       (arpu * (gm / 100.0) / nullif(churn / 100.0, 0)) / nullif(spend / nullif(adds, 0), 0) AS ltv_to_cac
FROM w
"""

PEER_BENCHMARK_SQL = f"""
WITH {KPI_CTE},
a AS (SELECT * FROM kv_latest WHERE version = 'actual' AND value IS NOT NULL),
lq AS (SELECT * FROM a WHERE quarter_id = (SELECT max(quarter_id) FROM a)),
f AS (SELECT metric, value AS fv FROM lq WHERE company_id = (SELECT min(company_id) FROM lq))
SELECT metric, company_id, quarter_id, value,
       CAST(rank() OVER (PARTITION BY metric ORDER BY CASE WHEN higher_is_better THEN -value ELSE value END)
            AS INTEGER) AS rank,
       value - fv AS gap_to_focus
FROM lq JOIN pol USING (metric) LEFT JOIN f USING (metric)
"""

GUIDANCE_ACCURACY_SQL = f"""
WITH {KPI_CTE},
e AS (SELECT company_id, metric, CASE WHEN guidance <> 0 THEN d / abs(CAST(guidance AS DECIMAL(24,6))) END AS err
      FROM pairs)
SELECT company_id, metric, count(*) AS quarters,
       CAST(round(CAST(avg(abs(err)) * 100 AS DECIMAL(38,10)), 2) AS DOUBLE) AS mape_pct,
       CAST(round(CAST(avg(err) * 100 AS DECIMAL(38,10)), 2) AS DOUBLE) AS bias_pct
FROM e GROUP BY ALL
"""

MISS_REASONS_SQL = r"""
WITH l AS (SELECT row_number() OVER () AS id, lower(trim(metric)) AS metric, lower(trim(status)) IN ('below', 'missed') AS missed,
                  analyst_note AS note
           FROM (SELECT DISTINCT * FROM variance_log WHERE status IS NOT NULL) t),
p AS (SELECT id, metric, missed, unnest(string_split_regex(regexp_replace(note, '\([^)]*\)', '', 'g'), ';|\n|\r|\.\s|\.$')) AS piece FROM l),
r AS (SELECT DISTINCT id, metric, missed, lower(trim(regexp_replace(piece, '\s+', ' ', 'g'))) AS reason FROM p),
u AS (SELECT metric, 100.0 * count(*) FILTER (WHERE missed) / count(*) AS usual FROM l GROUP BY metric)
SELECT metric, reason, count(*) AS mentions, count(*) FILTER (WHERE missed) AS missed,
       100.0 * count(*) FILTER (WHERE missed) / count(*) AS miss_pct,
       100.0 * count(*) FILTER (WHERE missed) / count(*) / nullif(any_value(usual), 0) AS lift
FROM r JOIN u USING (metric) WHERE reason <> '' GROUP BY metric, reason
"""
