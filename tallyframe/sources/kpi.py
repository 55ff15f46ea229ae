"""KPI guidance and actual submissions and the beat/miss commentary log: cleaning and checks.

Submissions arrive in long form, one value per company, quarter, metric and version
(``guidance`` or ``actual``), and are restated by later submissions. Metric names arrive
with case and white-space variants; they are trimmed and lower-cased before any use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import norm_lower
from tallyframe.sources.latest import latest_per_key

VERSIONS = ("guidance", "actual")
PAIR_KEY = ("company_id", "quarter_id", "metric")
VALUE_KEY = (*PAIR_KEY, "version")


def normalized(values: DataFrame) -> DataFrame:
    return values.withColumn("metric", norm_lower("metric"))


def latest_values(values: DataFrame) -> DataFrame:
    """Latest submission per (company_id, quarter_id, metric, version), metric normalised.

    A later null value hides an earlier value: the latest submission wins as it is.
    """
    return latest_per_key(normalized(values), VALUE_KEY, [F.col("submitted_at").desc()]).select(*values.columns)


def _latest_of(version: str, value: str | Column) -> Column:
    is_version = F.col("version") == F.lit(version)
    return F.max_by(F.when(is_version, value), F.when(is_version, F.col("submitted_at")))


def kpi_pairs(values: DataFrame) -> DataFrame:
    """Per (company_id, quarter_id, metric): the latest guidance and actual values and the actual's unit.

    One hash aggregate on the pair key does both the version resolution and the pivot of
    the two versions, so guidance and actual never need a join of their own.
    """
    return (
        normalized(values)
        .groupBy(*PAIR_KEY)
        .agg(
            _latest_of("guidance", F.col("value")).alias("guidance"),
            _latest_of("actual", F.col("value")).alias("actual"),
            _latest_of("actual", F.col("unit")).alias("unit"),
        )
    )


def complete_pairs(values: DataFrame) -> DataFrame:
    """Pairs that have both a guidance and an actual value."""
    return kpi_pairs(values).filter(F.col("guidance").isNotNull() & F.col("actual").isNotNull())


def clean_log(log: DataFrame) -> DataFrame:
    """One commentary row per (company_id, quarter_id, metric); if several, the greatest by
    analyst_note and then status, nulls lowest. Metric names are normalised."""
    return latest_per_key(
        log.withColumn("metric", norm_lower("metric")),
        PAIR_KEY,
        [F.col("analyst_note").desc_nulls_last(), F.col("status").desc_nulls_last()],
    )


def ingest(values: DataFrame, metrics: DataFrame, quarters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split submissions into the clean KPI table and a quarantine of rejected rows with a reason.

    Clean rows reference a known metric and quarter and carry version guidance or actual;
    per key the latest submission is kept. Rejected rows keep all their columns.
    """
    rows = normalized(values)
    known_metric = metrics.select(norm_lower("metric").alias("metric")).distinct().withColumn("_m", F.lit(True))
    known_quarter = quarters.select("quarter_id").distinct().withColumn("_q", F.lit(True))
    tagged = rows.join(known_metric, "metric", "left").join(known_quarter, "quarter_id", "left")
    reason = (
        F.when(F.col("_m").isNull(), F.lit("unknown_metric"))
        .when(F.col("_q").isNull(), F.lit("unknown_quarter"))
        .when(~F.col("version").isin(*VERSIONS) | F.col("version").isNull(), F.lit("unknown_version"))
    )
    tagged = tagged.withColumn("reason", reason)
    good = tagged.filter(F.col("reason").isNull()).select(*values.columns)
    clean = latest_per_key(good, VALUE_KEY, [F.col("submitted_at").desc()])
    rejected = tagged.filter(F.col("reason").isNotNull()).select(*values.columns, "reason")
    return clean, rejected


def key_violations(values: DataFrame, log: DataFrame, metrics: DataFrame, quarters: DataFrame) -> DataFrame:
    """Key and reference violations of the KPI tables, one row per check and key with its row count."""
    v = normalized(values)
    g = log.withColumn("metric", norm_lower("metric"))
    known_metric = metrics.select(norm_lower("metric").alias("metric")).distinct()
    known_quarter = quarters.select("quarter_id").distinct()
    null_version = F.lit(None).cast("string").alias("version")

    dup_value = (
        v.groupBy(*VALUE_KEY).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)
        .select(F.lit("duplicate_value").alias("check"), *PAIR_KEY, "version", "n_rows")
    )
    log_keys = g.groupBy(*PAIR_KEY).agg(F.count(F.lit(1)).alias("n_log"))
    value_keys = v.groupBy(*PAIR_KEY).agg(F.count(F.lit(1)).alias("n_values"))
    dup_log = log_keys.filter(F.col("n_log") > 1).select(
        F.lit("duplicate_log").alias("check"), *PAIR_KEY, null_version, F.col("n_log").alias("n_rows")
    )
    keys = value_keys.join(log_keys, list(PAIR_KEY), "full")
    behind = F.coalesce(F.col("n_values"), F.col("n_log")).alias("n_rows")
    unknown_metric = keys.join(known_metric, "metric", "left_anti").select(
        F.lit("unknown_metric").alias("check"), *PAIR_KEY, null_version, behind
    )
    unknown_quarter = keys.join(known_quarter, "quarter_id", "left_anti").select(
        F.lit("unknown_quarter").alias("check"), *PAIR_KEY, null_version, behind
    )
    log_without = keys.filter(F.col("n_values").isNull()).select(
        F.lit("log_without_values").alias("check"), *PAIR_KEY, null_version, F.col("n_log").alias("n_rows")
    )
    return (
        dup_value.unionByName(dup_log)
        .unionByName(unknown_metric)
        .unionByName(unknown_quarter)
        .unionByName(log_without)
    )


def quarter_labels(quarters: DataFrame) -> DataFrame:
    """Quarter dimension with the published period end text read as a date."""
    return quarters.select(
        "quarter_id", "quarter", "fiscal_year", F.to_date("period_end", "MMM d yyyy").alias("period_end")
    )


def metric_polarity(metrics: DataFrame) -> DataFrame:
    return metrics.select(norm_lower("metric").alias("metric"), "higher_is_better").dropDuplicates(["metric"])
