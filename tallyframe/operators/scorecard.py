"""Guidance-versus-actual scorecard operators.

Inputs are the outputs of ``sources.kpi``: complete guidance/actual pairs keyed by
(company_id, quarter_id, metric), the one-row-per-key commentary log, the quarter
dimension and metric polarity. Values of different metrics are never combined: every
aggregate groups by metric. Status is reported data and is never derived from numbers.

Pairs and the log are both keyed (and shuffled) by the pair key, so they are joined first
and stay co-partitioned; the small quarter and metric dimensions join after them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.numeric import pct, round_half_up, safe_div
from tallyframe.functions.text import display_status, normalize_status, signed_text
from tallyframe.sources.kpi import PAIR_KEY
from tallyframe.sources.publish import ensure_checkpoint_dir

KEY = list(PAIR_KEY)


def _diff() -> Column:
    # Stored values are short decimals; the difference is taken exactly before rounding.
    return F.col("actual").cast("decimal(24,6)") - F.col("guidance").cast("decimal(24,6)")


def _variance(scale: int | None = None) -> Column:
    return round_half_up(_diff(), scale) if scale is not None else _diff().cast("double")


def metric_report(pairs: DataFrame, log: DataFrame, quarters: DataFrame, metric: str) -> DataFrame:
    """One metric's pairs joined to their commentary and quarter (all inner joins)."""
    return (
        pairs.filter(F.col("metric") == F.lit(metric))
        .join(log.select(*KEY, "status", "analyst_note"), KEY, "inner")
        .join(quarters, "quarter_id", "inner")
    )


def kpi_variance(pairs: DataFrame, log: DataFrame, quarters: DataFrame, metric: str = "revenue") -> DataFrame:
    """Guidance against actual per company and quarter: variance, percent (2 dp) and status."""
    return metric_report(pairs, log, quarters, metric).select(
        "company_id",
        "quarter_id",
        "quarter",
        "period_end",
        "guidance",
        "actual",
        _variance().alias("variance"),
        pct(_diff(), "guidance", 2).alias("var_pct"),
        "status",
    )


def margin_beat(pairs: DataFrame, log: DataFrame, quarters: DataFrame, metric: str = "gross_margin") -> DataFrame:
    """A percent metric's beat or miss in percentage points (1 dp) and basis points (whole)."""
    points = _diff()
    return metric_report(pairs, log, quarters, metric).select(
        "company_id",
        "quarter_id",
        "quarter",
        F.col("guidance").alias("guided_pct"),
        F.col("actual").alias("actual_pct"),
        round_half_up(points, 1).alias("beat_points"),
        round_half_up(points * F.lit(100), 0).alias("beat_bps"),
        "status",
        "analyst_note",
    )


def variance_commentary(
    pairs: DataFrame, log: DataFrame, quarters: DataFrame, metric: str = "operating_income"
) -> DataFrame:
    """A labelled report of one metric: guidance, actual, unrounded variance, status and note."""
    return metric_report(pairs, log, quarters, metric).select(
        "company_id",
        "quarter_id",
        "quarter",
        "guidance",
        "actual",
        (F.col("actual") - F.col("guidance")).alias("variance"),
        "status",
        "analyst_note",
    )


def kpi_scorecard(pairs: DataFrame, log: DataFrame, quarters: DataFrame) -> DataFrame:
    """Every metric and quarter with guidance and actual, keeping quarters without commentary."""
    return (
        pairs.join(log.select(*KEY, "status"), KEY, "left")
        .join(quarters.select("quarter_id", "quarter"), "quarter_id", "inner")
        .select(
            "company_id",
            "quarter_id",
            "quarter",
            "metric",
            "guidance",
            "actual",
            _variance(1).alias("variance"),
            "unit",
            "status",
        )
    )


def beat_miss_summary(log: DataFrame) -> DataFrame:
    """Per company and metric: reported quarters that beat, met or missed guidance, and the hit rate."""
    s = normalize_status("status")
    counts = log.groupBy("company_id", "metric").agg(
        F.count(F.lit(1)).alias("total_quarters"),
        F.count_if(s == "Beat").alias("quarters_beat"),
        F.count_if(s == "In-Line").alias("quarters_inline"),
        F.count_if(s == "Missed").alias("missed"),
    )
    met = F.col("quarters_beat") + F.col("quarters_inline")
    return counts.select(
        "company_id",
        "metric",
        "total_quarters",
        "quarters_beat",
        "quarters_inline",
        met.alias("met_or_beat"),
        "missed",
        pct(met, "total_quarters", 0).alias("hit_rate_pct"),
    )


def favorable(variance: Column, higher_is_better: Column) -> Column:
    """Favourable given polarity: ≥ 0 when higher is better, ≤ 0 otherwise; zero either way."""
    return F.when(higher_is_better, variance >= 0).when(~higher_is_better, variance <= 0)


def variance_detail(pairs: DataFrame, log: DataFrame, polarity: DataFrame) -> DataFrame:
    """Per company, metric and quarter: rounded variance and percent, normalised status, note, favourable."""
    joined = pairs.join(log.select(*KEY, "status", "analyst_note"), KEY, "left").join(polarity, "metric", "left")
    return joined.select(
        "company_id",
        "quarter_id",
        "metric",
        _variance(2).alias("variance"),
        pct(_diff(), "guidance", 1).alias("variance_pct"),
        normalize_status("status").alias("status"),
        "analyst_note",
        favorable(_variance(2), F.col("higher_is_better")).alias("favorable"),
    )


def variance_cards(pairs: DataFrame, polarity: DataFrame) -> DataFrame:
    """Per company and metric: favourable count, mean variance and best/worst quarter by polarity.

    Best and worst are arg-min aggregates over a (score, quarter_id) struct, so ties go to
    the earliest quarter without a sort of the group.
    """
    rows = pairs.join(polarity, "metric", "inner").withColumn("v", _variance(2))
    score = F.when(F.col("higher_is_better"), F.col("v")).otherwise(-F.col("v"))
    return rows.groupBy("company_id", "metric").agg(
        F.count(F.lit(1)).alias("quarters"),
        F.count_if(favorable(F.col("v"), F.col("higher_is_better"))).alias("favorable_count"),
        round_half_up(F.avg(F.col("v").cast("decimal(24,6)")), 1).alias("mean_variance"),
        F.min_by("quarter_id", F.struct(-score, F.col("quarter_id"))).alias("best_quarter_id"),
        F.min_by("quarter_id", F.struct(score, F.col("quarter_id"))).alias("worst_quarter_id"),
    )


def scorecard(pairs: DataFrame, log: DataFrame, polarity: DataFrame, quarters: DataFrame) -> DataFrame:
    """The published scorecard: listed metrics and known quarters, variance, percent, status, favourable."""
    joined = (
        pairs.join(log.select(*KEY, "status"), KEY, "left")
        .join(polarity, "metric", "inner")
        .join(quarters.select("quarter_id"), "quarter_id", "inner")
    )
    return joined.select(
        "company_id",
        "quarter_id",
        "metric",
        "guidance",
        "actual",
        _variance(1).alias("variance"),
        pct(_diff(), "guidance", 2).alias("var_pct"),
        normalize_status("status").alias("status"),
        favorable(_variance(1), F.col("higher_is_better")).alias("favorable"),
    )


def scorecard_display(pairs: DataFrame, log: DataFrame) -> DataFrame:
    """Display text: signed variance and percent, a dash for missing values, display status labels."""
    joined = pairs.join(log.select(*KEY, "status"), KEY, "left")
    percent = pct(_diff(), "guidance", 1)
    return joined.select(
        "company_id",
        "quarter_id",
        "metric",
        signed_text(_variance(1), 1).alias("variance_text"),
        signed_text(percent, 1, "%").alias("pct_text"),
        display_status("status").alias("display_status"),
    )


# Reported metrics that feed the unit economics, by their normalised names.
UNIT_ECONOMICS_METRICS = (
    "paid_subscribers",
    "monthly_active_users",
    "arpu",
    "gross_margin",
    "churn_rate",
    "marketing_spend",
    "gross_adds",
)


def unit_economics(actuals: DataFrame) -> DataFrame:
    """Conversion, lifetime value, acquisition cost and their ratio per company and quarter.

    ``actuals`` holds the latest actual value per (company_id, quarter_id, metric).
    """
    rows = actuals.filter(F.col("metric").isin(*UNIT_ECONOMICS_METRICS) & F.col("value").isNotNull())
    wide = rows.groupBy("company_id", "quarter_id").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in UNIT_ECONOMICS_METRICS]
    )
    ltv = safe_div(F.col("arpu") * (F.col("gross_margin") / 100.0), F.col("churn_rate") / 100.0)
    cac = safe_div(F.col("marketing_spend"), F.col("gross_adds"))
    return wide.select(
        "company_id",
        "quarter_id",
        safe_div(F.col("paid_subscribers"), F.col("monthly_active_users")).alias("conversion"),
        ltv.alias("ltv"),
        cac.alias("cac"),
        safe_div(ltv, cac).alias("ltv_to_cac"),
    )


def peer_benchmark(actuals: DataFrame, polarity: DataFrame, focus: int | None = None) -> DataFrame:
    """Companies side by side per metric for the latest reported quarter, ranked by polarity,
    with the gap to the ``focus`` company (by default the smallest company_id reporting that quarter).

    Each company's last reported quarter is stored, so the values are read and cleaned once; the network's
    last quarter and the focus company are then looked up in these few rows.
    """
    ensure_checkpoint_dir(actuals.sparkSession)
    last = F.max("quarter_id").over(Window.partitionBy("company_id"))
    recent = actuals.filter(F.col("value").isNotNull()).withColumn("_last", last).filter(F.col("quarter_id") == F.col("_last")).checkpoint()
    recent = recent.filter(F.col("quarter_id") == recent.agg(F.max("quarter_id")).scalar())
    company = recent.agg(F.min("company_id")).scalar() if focus is None else F.lit(focus)
    by_metric = Window.partitionBy("metric")
    order = F.when(F.col("higher_is_better"), -F.col("value")).otherwise(F.col("value"))
    return recent.withColumn("_focus", F.col("company_id") == company).join(polarity, "metric", "inner").select(
        "metric",
        "company_id",
        "quarter_id",
        "value",
        F.rank().over(by_metric.orderBy(order)).cast("int").alias("rank"),
        (F.col("value") - F.max(F.when(F.col("_focus"), F.col("value"))).over(by_metric)).alias("gap_to_focus"),
    )


def unpack_nested(nested: DataFrame) -> DataFrame:
    """Unnest per-metric KPI objects into long guidance, actual and commentary rows.

    ``nested`` has one row per (company_id, metric) with a ``unit`` and parallel arrays
    ``quarter_ids``, ``guidance``, ``actual``, ``status`` and ``analyst_note``, aligned by
    position. Positions become natural keys: each output row carries its quarter_id.
    Output: company_id, quarter_id, metric, record ('guidance', 'actual' or 'log'),
    value, unit, status, analyst_note.
    """
    zipped = nested.select(
        "company_id",
        "metric",
        "unit",
        F.explode(
            F.arrays_zip(
                F.col("quarter_ids").alias("quarter_id"),
                F.col("guidance").alias("guidance"),
                F.col("actual").alias("actual"),
                F.col("status").alias("status"),
                F.col("analyst_note").alias("analyst_note"),
            )
        ).alias("z"),
    )
    records = F.array(
        F.struct(F.lit("guidance").alias("record"), F.col("z.guidance").alias("value")),
        F.struct(F.lit("actual").alias("record"), F.col("z.actual").alias("value")),
        F.struct(F.lit("log").alias("record"), F.lit(None).cast("double").alias("value")),
    )
    long = zipped.select("company_id", "metric", "unit", "z", F.explode(records).alias("r"))
    is_log = F.col("r.record") == "log"
    return long.filter(
        F.when(is_log, F.col("z.status").isNotNull() | F.col("z.analyst_note").isNotNull()).otherwise(
            F.col("r.value").isNotNull()
        )
    ).select(
        "company_id",
        F.col("z.quarter_id").alias("quarter_id"),
        "metric",
        F.col("r.record").alias("record"),
        F.col("r.value").alias("value"),
        F.when(~is_log, F.col("unit")).alias("unit"),
        F.when(is_log, F.col("z.status")).alias("status"),
        F.when(is_log, F.col("z.analyst_note")).alias("analyst_note"),
    )


def guidance_accuracy(pairs: DataFrame) -> DataFrame:
    """Per company and metric, how close guidance came to actuals over the guided quarters.

    ``mape_pct`` is the mean absolute error as a percent of guidance and ``bias_pct`` the
    mean signed error (positive when actuals beat guidance), both over quarters with
    non-zero guidance, 2 dp. One grouped aggregate per (company, metric).
    """
    guided = F.col("guidance") != 0
    err = F.when(guided, _diff() / F.abs(F.col("guidance").cast("decimal(24,6)")))
    return pairs.groupBy("company_id", "metric").agg(
        F.count(F.lit(1)).alias("quarters"),
        round_half_up(F.avg(F.abs(err)) * F.lit(100), 2).alias("mape_pct"),
        round_half_up(F.avg(err) * F.lit(100), 2).alias("bias_pct"),
    )
