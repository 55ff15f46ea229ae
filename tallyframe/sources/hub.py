"""The delivery-hub network's weekly plan/actual export and its roster: cleaning and checks.

The raw weekly export holds exact repeats, restatements (the same hub-week loaded again
with revised actuals), late loads and unreported weeks. The clean weekly fact keeps, per
hub and week, the row with the greatest ``loaded_at``; region spelling is normalised.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.numeric import EXACT, exact
from tallyframe.functions.text import norm_lower
from tallyframe.sources.latest import latest_per_key

HUB_KEY = ("entity_id", "week_num")
ACTUAL_COLUMNS = ("actual_volume", "actual_rate", "actual_cost", "active")
REPORTED_COLUMNS = ("plan_rate", "actual_volume", "actual_rate", "actual_cost", "active")

# Calendar of the weekly export: week 1 starts on this Monday and the span has 104 weeks.
WEEK_ONE_START = "2024-01-01"
LAST_WEEK = 104


def clean_weekly(raw: DataFrame) -> DataFrame:
    """The clean weekly fact: latest load per (entity_id, week_num), region trimmed and lower-cased.

    Unreported rows (null actuals) are kept; a later unreported load hides an earlier one.
    """
    latest = latest_per_key(raw, HUB_KEY, [F.col("loaded_at").desc()])
    return latest.withColumn("region", norm_lower("region")).select(*raw.columns)


def reported(fact: DataFrame) -> DataFrame:
    """Clean-fact rows whose plan rate, actuals and active flag are all reported."""
    cond = F.lit(True)
    for c in REPORTED_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return fact.filter(cond)


def reported_weekly(raw: DataFrame) -> DataFrame:
    """Latest load per hub-week, restricted to fully reported rows: the input of every variance view."""
    return reported(clean_weekly(raw))


def latest_roster(roster: DataFrame) -> DataFrame:
    """Current hub master data: per entity_id the version with the greatest ``updated_at``.

    Columns are copied unchanged; an older version never fills a null of the latest one.
    """
    return latest_per_key(roster, ["entity_id"], [F.col("updated_at").desc()]).select(*roster.columns)


def roster_history(roster: DataFrame) -> DataFrame:
    """All distinct roster versions with validity intervals ``[valid_from, valid_to)``."""
    versions = roster.dropDuplicates(["entity_id", "updated_at"])
    w = Window.partitionBy("entity_id").orderBy("updated_at")
    nxt = F.lead("updated_at").over(w)
    return versions.select(
        *roster.columns,
        F.col("updated_at").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def latest_region() -> Column:
    """Aggregate for a hub's rows: the region of the latest week that names one (already normalised)."""
    return F.max_by("region", F.when(F.col("region").isNotNull(), F.col("week_num"))).alias("region")


def fact_history(raw: DataFrame) -> DataFrame:
    """The weekly fact as it stood at the end of every calendar quarter in which rows were loaded.

    Each hub-week has a row for each quarter whose loads changed it, valid from that quarter until before
    ``to_quarter`` (null while it still stands), so a load is stored once however many quarters it lasts.
    ``first`` marks a hub-week's first row. Quarters are those of the stored time, in any session time zone.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int"))
    loads = Window.partitionBy(*HUB_KEY).orderBy("loaded_at")
    rows = raw.withColumn("from_quarter", F.trunc(day, "quarter"))
    rows = rows.withColumn("to_quarter", F.lead("from_quarter").over(loads)).withColumn(
        "first", F.col("from_quarter") == F.first("from_quarter").over(loads))
    return rows.filter("to_quarter is null or to_quarter > from_quarter")


def fact_as_of(history: DataFrame, quarter) -> DataFrame:
    """One snapshot: the rows of ``fact_history`` that stood at the end of the quarter that begins on the given day."""
    day = F.lit(quarter).cast("date")
    stood = (F.col("from_quarter") <= day) & (F.col("to_quarter").isNull() | (F.col("to_quarter") > day))
    return history.filter(stood).drop("from_quarter", "to_quarter", "first")


def snapshot_changes(history: DataFrame) -> DataFrame:
    """Size and cost of each quarter's snapshot and what it changed since the one before, in one pass over the history."""
    plan, actual = (F.coalesce(exact(c), F.lit(0).cast(EXACT)) for c in ("plan_cost", "actual_cost"))
    begins = F.struct(F.col("from_quarter").alias("snapshot_quarter"), F.col("first").alias("added"), F.lit(False).alias("gone"),
                      plan.alias("plan"), actual.alias("actual"), F.when(~F.col("first"), actual).alias("restated"))
    ends = F.struct(F.col("to_quarter").alias("snapshot_quarter"), F.lit(False).alias("added"), F.lit(True).alias("gone"),
                    (-plan).alias("plan"), (-actual).alias("actual"), (-actual).alias("restated"))
    changes = history.select(F.inline(F.array(begins, ends))).filter("snapshot_quarter is not null").groupBy("snapshot_quarter").agg(
        F.count_if("added").alias("added"), F.count_if("gone").alias("replaced"),
        *(F.sum(c).alias(c) for c in ("plan", "actual", "restated")))
    so_far = Window.orderBy("snapshot_quarter")  # a row for each quarter
    return changes.select(
        "snapshot_quarter", F.sum("added").over(so_far).alias("hub_weeks"), "added", "replaced",
        F.sum("plan").over(so_far).cast("double").alias("plan_cost"), F.sum("actual").over(so_far).cast("double").alias("actual_cost"),
        F.coalesce(F.col("restated").cast("double"), F.lit(0.0)).alias("restated_cost"))


def quarantine_rules(raw: DataFrame, roster: DataFrame) -> DataFrame:
    """Every validation rule each distinct raw weekly row breaks, one row per row and rule.

    Rows equal in (entity_id, week_num, loaded_at) are copies, so those three columns
    identify a distinct row.
    """
    rows = raw.dropDuplicates(["entity_id", "week_num", "loaded_at"])
    known = roster.select("entity_id").distinct().withColumn("_known", F.lit(True))
    rows = rows.join(known, "entity_id", "left")
    expected_start = F.date_add(F.to_date(F.lit(WEEK_ONE_START)), (F.col("week_num") - 1) * 7)
    missing_actuals = F.lit(False)
    for c in ACTUAL_COLUMNS:
        missing_actuals = missing_actuals | F.col(c).isNull()
    checks = [
        ("missing_actuals", missing_actuals),
        ("missing_region", F.col("region").isNull() | (norm_lower("region") == "")),
        ("missing_plan_rate", F.col("plan_rate").isNull()),
        ("negative_volume", (F.col("plan_volume") < 0) | (F.col("actual_volume") < 0)),
        (
            "week_mismatch",
            (F.col("week_start") != expected_start) | ~F.col("week_num").between(1, LAST_WEEK),
        ),
        ("inactive_with_volume", (F.col("active") == F.lit(False)) & (F.col("actual_volume") != 0)),
        ("unknown_hub", F.col("_known").isNull()),
    ]
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks]),
        lambda x: x.isNotNull(),
    )
    return rows.select("entity_id", "week_num", "loaded_at", F.explode(broken).alias("rule"))


def key_violations(raw: DataFrame, roster: DataFrame) -> DataFrame:
    """Primary- and foreign-key violations of the hub tables with their row counts."""
    per_key = raw.groupBy("entity_id", "week_num").agg(F.count(F.lit(1)).alias("n_rows"))
    duplicate = per_key.filter(F.col("n_rows") > 1).select(
        F.lit("duplicate_key").alias("check"), "entity_id", "week_num", "n_rows"
    )
    per_hub = per_key.groupBy("entity_id").agg(F.sum("n_rows").alias("n_rows"))
    orphan = per_hub.join(roster.select("entity_id"), "entity_id", "left_anti").select(
        F.lit("orphan_hub").alias("check"), "entity_id", F.lit(None).cast("int").alias("week_num"), "n_rows"
    )
    roster_dup = (
        roster.groupBy("entity_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
        .select(
            F.lit("roster_duplicate").alias("check"),
            "entity_id",
            F.lit(None).cast("int").alias("week_num"),
            "n_rows",
        )
    )
    return duplicate.unionByName(orphan).unionByName(roster_dup)


def profile(raw: DataFrame) -> DataFrame:
    """Raw and clean row counts, distinct hubs, highest week and unreported clean rows, in one pass."""
    per_key = raw.groupBy("entity_id", "week_num").agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by(F.col("actual_cost").isNull(), "loaded_at").alias("unreported"),
    )
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.countDistinct("entity_id").alias("entities"),
        F.max("week_num").alias("max_week"),
        F.count_if("unreported").alias("unreported_rows"),
    )


def profile_approx(raw: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Per normalised region: exact row count and sketched distinct hubs and hub-weeks.

    Uses mergeable HLL sketches (partial aggregation, bounded memory per group). With
    ``lg_config_k=16`` the relative standard error is about 0.4%, and small groups are
    counted exactly because the sketch keeps a coupon list until it grows large.
    """
    return (
        raw.select(
            norm_lower("region").alias("region"),
            "entity_id",
            F.xxhash64("entity_id", "week_num").alias("_hub_week"),
        )
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg("entity_id", lg_config_k)).alias("approx_hubs"),
            F.hll_sketch_estimate(F.hll_sketch_agg("_hub_week", lg_config_k)).alias("approx_hub_weeks"),
        )
    )


def cost_consistency(fact: DataFrame) -> DataFrame:
    """Clean rows whose stored cost cannot come from stored volume × rate under the export's rounding.

    Volume has 1 dp, rate 4 dp and cost 2 dp, each rounded from unrounded values, so a
    consistent row satisfies |cost − volume × rate| ≤ 0.05·|rate| + 0.00005·|volume| + 0.005.
    """
    # Both sides of a row are checked in the same pass over the fact.
    sides = F.array(
        *[
            F.struct(
                F.lit(side).alias("side"),
                F.col(f"{side}_volume").alias("v"),
                F.col(f"{side}_rate").alias("r"),
                F.col(f"{side}_cost").alias("c"),
            )
            for side in ("plan", "actual")
        ]
    )
    rows = fact.select("entity_id", "week_num", F.explode(sides).alias("s")).select("entity_id", "week_num", "s.*")
    v, r, c = F.col("v"), F.col("r"), F.col("c")
    exact_gap = exact(c) - exact(v) * exact(r)
    bound = F.lit(Decimal("0.05")) * F.abs(exact(r)) + F.lit(Decimal("0.00005")) * F.abs(exact(v)) + F.lit(
        Decimal("0.005")
    )
    broken = v.isNotNull() & r.isNotNull() & c.isNotNull() & (F.abs(exact_gap) > bound)
    return rows.filter(broken).select(
        "entity_id",
        "week_num",
        "side",
        c.alias("stored_cost"),
        (v * r).alias("implied_cost"),
        (c - v * r).alias("gap"),
    )
