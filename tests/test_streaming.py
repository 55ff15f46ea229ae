"""The streamed weekly fact and bridge equal their batch results, whatever the load order,
batch split, replays or restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from frames import assert_same_rows

from samples import data_dir, duck_for
from tallyframe.plans import hub as P
from tallyframe.sources import publish


def split_loads(folder: str, parts: int, seed: int) -> list:
    """The sample export's rows shuffled and cut into ``parts`` load tables."""
    table = pq.read_table(os.path.join(data_dir("odd"), "hub_weekly.parquet"))
    df = table.to_pandas().sample(frac=1.0, random_state=seed).reset_index(drop=True)
    size = -(-len(df) // parts)
    return [df.iloc[i * size:(i + 1) * size] for i in range(parts)]


def write_load(folder: str, name: str, frame, schema) -> None:
    import pyarrow as pa

    pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False), os.path.join(folder, name))


def test_stream_upsert_and_bridge_match_batch(spark):
    schema = pq.read_schema(os.path.join(data_dir("odd"), "hub_weekly.parquet"))
    folder = tempfile.mkdtemp(prefix="hub-loads-")
    parts = split_loads(folder, 4, seed=7)
    # First run sees two drops; the second run, a restart, sees the rest plus a replayed drop.
    write_load(folder, "hub_weekly_002.parquet", parts[2], schema)
    write_load(folder, "hub_weekly_000.parquet", parts[0], schema)
    P.hub_weekly_stream_upsert(spark, folder)
    P.hub_weekly_stream_bridge(spark, folder)
    write_load(folder, "hub_weekly_001.parquet", parts[1], schema)
    write_load(folder, "hub_weekly_003.parquet", parts[3], schema)
    write_load(folder, "hub_weekly_004.parquet", parts[0], schema)
    fact = P.hub_weekly_stream_upsert(spark, folder).toPandas()
    bridge = P.hub_weekly_stream_bridge(spark, folder).toPandas()

    con = duck_for(data_dir("odd"))
    assert_same_rows(fact, con.execute(P.HUB_WEEKLY_STREAM_UPSERT_SQL).df())
    assert_same_rows(bridge, con.execute(P.HUB_WEEKLY_STREAM_BRIDGE_SQL).df())


def test_older_load_arriving_later_never_wins(spark):
    import datetime as dt

    from tallyframe.sources.schemas import HUB_WEEKLY
    from tallyframe.streaming import hub_stream as ST

    folder = tempfile.mkdtemp(prefix="hub-loads-")
    out = tempfile.mkdtemp(prefix="hub-fact-")
    monday = dt.date(2024, 1, 1)

    schema = pq.read_schema(os.path.join(data_dir("odd"), "hub_weekly.parquet"))
    names = [f.name for f in HUB_WEEKLY.fields]

    def load(name, loaded_at, actual_cost, region):
        import pandas as pd

        row = ("H1", region, monday, 1, 10.0, 2.0, 20.0, 11.0, 2.0, actual_cost, True, loaded_at)
        write_load(folder, name, pd.DataFrame([row], columns=names), schema)

    load("drop_1.parquet", dt.datetime(2024, 3, 1), 22.0, " North ")  # the restated, newer load arrives first
    ST.run_upsert(ST.read_loads(spark, folder, files_per_batch=1), f"{out}/fact", f"{out}/progress")
    load("drop_2.parquet", dt.datetime(2024, 1, 9), 99.0, "north")  # the original load arrives late
    ST.run_upsert(ST.read_loads(spark, folder, files_per_batch=1), f"{out}/fact", f"{out}/progress")
    rows = ST.read_fact(spark, f"{out}/fact").collect()
    assert [(r["actual_cost"], r["region"]) for r in rows] == [(22.0, "north")]


def test_folder_tables_are_streamed_and_a_stopped_batch_leaves_the_weeks(spark, monkeypatch):
    from tallyframe.sources import hub as H
    from tallyframe.streaming import hub_stream as ST

    folder, out = tempfile.mkdtemp(prefix="hub-loads-"), tempfile.mkdtemp(prefix="hub-fact-")
    table = spark.read.parquet(os.path.join(data_dir("odd"), "hub_weekly.parquet"))
    table.repartition(3).write.parquet(f"{folder}/hub_weekly.parquet")
    whole = P.hub_weekly_stream_upsert(spark, folder)
    assert whole.count() == table.select("entity_id", "week_num").distinct().count()

    path = f"{out}/fact"
    first, second = table.filter("week_num % 2 = 0"), table.filter("week_num < 5")
    ST.merge_loads(first, path)
    before = sorted(map(str, ST.read_fact(spark, path).collect()))

    def stopped(*_):
        raise InterruptedError

    monkeypatch.setattr(publish, "_switch", stopped)
    with pytest.raises(InterruptedError):
        ST.merge_loads(second, path)
    monkeypatch.undo()
    assert sorted(map(str, ST.read_fact(spark, path).collect())) == before
    ST.merge_loads(second, path)
    expected = H.clean_weekly(table.filter("week_num % 2 = 0 or week_num < 5")).select(*ST.FACT_COLUMNS)
    assert sorted(map(str, ST.read_fact(spark, path).collect())) == sorted(map(str, expected.collect()))


def test_flash_report_in_any_order_and_late_loads(spark):
    schema = pq.read_schema(os.path.join(data_dir("odd"), "hub_weekly.parquet"))
    folder = tempfile.mkdtemp(prefix="hub-loads-")
    parts = split_loads(folder, 3, seed=11)
    for i in (2, 0):
        write_load(folder, f"hub_weekly_00{i}.parquet", parts[i], schema)
    first = {r.week_num: r for r in P.weekly_flash_stream(spark, folder).collect()}
    write_load(folder, "hub_weekly_003.parquet", parts[1], schema)
    write_load(folder, "hub_weekly_004.parquet", parts[0], schema)  # a drop that comes twice
    con = duck_for(data_dir("odd"))
    assert_same_rows(P.weekly_flash_stream(spark, folder).toPandas(), con.execute(P.WEEKLY_FLASH_STREAM_SQL).df())
    late = publish.read_published(spark, P.job_path(spark, P.source_tag(folder), "flash", "late"))
    expected = con.execute("SELECT count(*) FROM (SELECT DISTINCT * FROM hub_weekly WHERE actual_cost IS NOT NULL "
                           "AND loaded_at >= CAST(week_start AS TIMESTAMP) + INTERVAL 14 DAY) t").fetchone()[0]
    assert late.count() == expected > 0

    # Loads that come too late for a week change only its last two columns.
    raw = spark.read.parquet(f"{folder}/hub_weekly_000.parquet").filter("actual_cost is not null").limit(1)
    row = raw.selectExpr("* except (loaded_at, actual_cost)", "timestamp'2031-01-01' loaded_at", "actual_cost + 5 actual_cost")
    before = {r.week_num: r for r in P.weekly_flash_stream(spark, folder).collect()}
    row.select(*raw.columns).write.parquet(f"{folder}/hub_weekly_9.parquet")
    after = {r.week_num: r for r in P.weekly_flash_stream(spark, folder).collect()}
    changed = [w for w in after if after[w] != before[w]]
    assert first and len(changed) == 1 and after[changed[0]][:5] == before[changed[0]][:5]
