"""Streaming upsert of the weekly hub export, and the weekly bridge kept current from it.

Load files arriving in a folder are read as a Structured Streaming file source. Each
micro-batch is merged into the clean weekly fact by ``foreachBatch``:

1. the batch is reduced to its latest load per (entity_id, week_num), region normalised;
2. only the week partitions the batch touches are read back from the fact;
3. batch and stored rows are merged, keeping the greatest ``loaded_at`` per hub-week,
   so a late-arriving older load never replaces a newer stored one;
4. the merged rows are written once, as new files of exactly those weeks, and the table then
   switches to them in one step. Readers never see a week missing, and a batch that is
   repeated after a stop finds the stored weeks as they were.

The merge is commutative and idempotent, so replaying a batch after a failure, feeding
loads in any order or split into any batches, all end in the same table. Progress (which
files were consumed) lives in the stream's checkpoint folder, so a restart neither loses
nor repeats loads. The bridge job then recomputes only the touched weeks' bridge rows from the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.numeric import EXACT, as_double, exact, exact_sum, safe_div
from tallyframe.operators import variance as V
from tallyframe.sources import hub as H
from tallyframe.sources.latest import latest_per_key
from tallyframe.sources.publish import read_published, replace_partitions
from tallyframe.sources.schemas import HUB_WEEKLY

FACT_COLUMNS = [f.name for f in HUB_WEEKLY.fields]
BRIDGE_COLUMNS = ["week_num", "week_start", "volume_effect", "rate_effect", "interaction_effect",
                  "total_variance", "residual"]


def read_loads(spark: SparkSession, folder: str, files_per_batch: int | None = None):
    """The load files of a folder (or of a path pattern) as a stream with the export's declared schema."""
    reader = spark.readStream.schema(HUB_WEEKLY)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The upserted fact; empty (with its schema) until a load with rows has arrived."""
    stored = read_published(spark, path)
    return spark.createDataFrame([], HUB_WEEKLY) if stored is None else stored.select(*FACT_COLUMNS)


def merge_loads(batch: DataFrame, fact_path: str) -> list[int]:
    """Merge one batch of loads into the clean weekly fact at ``fact_path``; returns the touched weeks.

    The touched weeks are a small bounded list (weeks of the calendar); they select the
    partitions to read back and to replace.
    """
    spark = batch.sparkSession
    weeks = sorted(r[0] for r in batch.select("week_num").distinct().collect())
    if weeks:
        stored = read_fact(spark, fact_path).filter(F.col("week_num").isin(weeks))
        merged = latest_per_key(stored.unionByName(H.clean_weekly(batch)), H.HUB_KEY, [F.col("loaded_at").desc()])
        # A week's rows go to one task or a few, so that it writes few files for each.
        replace_partitions(merged.hint("rebalance", "week_num"), fact_path, "week_num")
    return weeks


def refresh_bridge(spark: SparkSession, fact_path: str, bridge_path: str, weeks: list[int]) -> None:
    """Recompute the weekly bridge rows of ``weeks`` from the fact, each week as a partition of its own.

    A touched week whose loads are no longer fully reported gets an empty row instead, which readers skip.
    """
    if not weeks:
        return
    fact = H.reported(read_fact(spark, fact_path).filter(F.col("week_num").isin(weeks)))
    fresh = V.variance_bridge(fact).select(*BRIDGE_COLUMNS)
    touched = spark.createDataFrame([(w,) for w in weeks], "week_num int")
    replace_partitions(touched.join(fresh, "week_num", "left").coalesce(1), bridge_path, "week_num")


def run_upsert(loads: DataFrame, fact_path: str, progress_path: str, bridge_path: str | None = None) -> None:
    """Drain all available loads into the fact (and the bridge, when given), then stop."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        weeks = merge_loads(batch, fact_path)
        if bridge_path is not None:
            refresh_bridge(batch.sparkSession, fact_path, bridge_path, weeks)

    query = (
        loads.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", progress_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


#: Days after a week's Monday until which its loads are in time.
FLASH_DAYS = 14


def in_time() -> Column:
    """Whether a load came within ``FLASH_DAYS`` of its week's start, by the stored time in any session time zone."""
    return F.unix_micros("loaded_at") < (F.unix_date("week_start") + FLASH_DAYS).cast("long") * 86_400_000_000


def run_flash(loads: DataFrame, folder: str, progress_path: str) -> None:
    """Drain all available loads into the tables of the flash report, then stop.

    ``flash`` keeps each hub-week's latest load in time, ``final`` the latest of all, and ``late`` every load that came too
    late. Loads without an actual cost report nothing and are ignored. All three give the same rows if a
    batch is repeated.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        reported = batch.filter(F.col("actual_cost").isNotNull())
        merge_loads(reported.filter(in_time()), f"{folder}/flash")
        merge_loads(reported, f"{folder}/final")
        late = reported.filter(~in_time())
        weeks = sorted(r[0] for r in late.select("week_num").distinct().collect())
        if weeks:
            stored = read_fact(batch.sparkSession, f"{folder}/late").filter(F.col("week_num").isin(weeks))
            rows = stored.unionByName(late.select(*FACT_COLUMNS)).dropDuplicates([*H.HUB_KEY, "loaded_at"])
            replace_partitions(rows.hint("rebalance", "week_num"), f"{folder}/late", "week_num")

    loads.writeStream.foreachBatch(each_batch).option("checkpointLocation", progress_path).trigger(availableNow=True).start().awaitTermination()


def flash_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per week: cost against plan from the loads in time, the hubs that only reported late, and how far late loads moved the cost."""
    flash = read_fact(spark, f"{folder}/flash").select(*H.HUB_KEY, "plan_cost", "actual_cost", F.lit(True).alias("in_time"))
    final = read_fact(spark, f"{folder}/final").select(*H.HUB_KEY, exact("actual_cost").alias("final"))
    zero = F.lit(0).cast(EXACT)
    weeks = final.join(flash, list(H.HUB_KEY), "left").groupBy("week_num").agg(
        F.count("in_time").alias("flash_hubs"), F.coalesce(exact_sum("plan_cost"), zero).alias("plan"),
        F.coalesce(exact_sum("actual_cost"), zero).alias("actual"), F.count_if(F.col("in_time").isNull()).alias("late_hubs"), F.sum("final").alias("final"))
    plan, actual = as_double("plan"), as_double("actual")
    return weeks.select(
        "week_num", "flash_hubs", plan.alias("plan_cost"), actual.alias("actual_cost"),
        safe_div(F.lit(100.0) * as_double(F.col("actual") - F.col("plan")), plan).alias("variance_pct"), "late_hubs",
        as_double(F.col("final") - F.col("actual")).alias("revision"))


BRIDGE_SCHEMA = T.StructType(
    [T.StructField("week_num", T.IntegerType()), T.StructField("week_start", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in BRIDGE_COLUMNS[2:]]
)


def read_bridge(spark: SparkSession, path: str) -> DataFrame:
    """The weekly bridge kept by the stream; empty (with its schema) before any reported load."""
    stored = read_published(spark, path)
    if stored is None:
        return spark.createDataFrame([], BRIDGE_SCHEMA)
    return stored.filter("week_start is not null").select(*BRIDGE_COLUMNS).orderBy("week_num")
