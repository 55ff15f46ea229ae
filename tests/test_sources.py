"""Readers, views, generic key checks, CSV round trips and the nested KPI unpacking."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from frames import assert_same_rows

from samples import data_dir
from tallyframe.operators.scorecard import unpack_nested
from tallyframe.sources import quality
from tallyframe.sources.publish import read_csv, write_csv
from tallyframe.sources.schemas import HUB_ROSTER
from tallyframe.sources.tables import register_views


def test_views_and_key_checks(spark):
    names = register_views(spark, data_dir("sf0.001"))
    assert "hub_weekly" in names
    n = spark.sql("SELECT count(*) FROM hub_weekly").first()[0]
    assert n > 0
    dups = quality.duplicate_keys(spark.table("hub_weekly"), ["entity_id", "week_num"])
    expected = spark.sql(
        "SELECT entity_id, week_num, count(*) AS n_rows FROM hub_weekly GROUP BY 1, 2 HAVING count(*) > 1"
    )
    assert_same_rows(dups.toPandas(), expected.toPandas())
    orphans = quality.orphan_keys(spark.table("hub_weekly"), ["entity_id"], spark.table("hub_roster"))
    expected = spark.sql(
        "SELECT entity_id, count(*) AS n_rows FROM hub_weekly WHERE entity_id NOT IN "
        "(SELECT entity_id FROM hub_roster) GROUP BY 1"
    )
    assert_same_rows(orphans.toPandas(), expected.toPandas())


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up partner names for the test: commas, quotes, a line break, accents, empty and null.
    rows = [
        ("H1", "North", 0, 10, 'Acme, "Fast" Couriers', dt.datetime(2024, 1, 1, 9, 30)),
        ("H2", "South", 3, None, "Line one\nline two", dt.datetime(2024, 2, 1)),
        ("H3", "East", 5, 7, "Éxpress Løgistik", dt.datetime(2024, 3, 1)),
        ("H4", "West", 1, 8, "", dt.datetime(2024, 4, 1)),
        ("H5", None, 2, 9, None, dt.datetime(2024, 5, 1)),
    ]
    df = spark.createDataFrame(rows, HUB_ROSTER)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "roster")
    write_csv(df.coalesce(2), path)
    back = read_csv(spark, path, HUB_ROSTER)
    assert_same_rows(back.toPandas(), df.toPandas())
    headers = [open(os.path.join(path, f)).readline().strip() for f in os.listdir(path) if f.endswith(".csv")]
    assert headers and all(h == ",".join(HUB_ROSTER.fieldNames()) for h in headers)


def test_nested_kpis_round_trip(spark):
    nested = spark.createDataFrame(
        [(1, "revenue", "EUR_M", [1, 2, 3], [100.0, None, 120.0], [101.0, 95.0, None],
          ["Beat", None, "Below"], ["fine", None, None])],
        "company_id bigint, metric string, unit string, quarter_ids array<bigint>, guidance array<double>, "
        "actual array<double>, status array<string>, analyst_note array<string>",
    )
    out = sorted((r["quarter_id"], r["record"], r["value"], r["status"]) for r in unpack_nested(nested).collect())
    assert out == [
        (1, "actual", 101.0, None), (1, "guidance", 100.0, None), (1, "log", None, "Beat"),
        (2, "actual", 95.0, None), (3, "guidance", 120.0, None), (3, "log", None, "Below"),
    ]


def test_command_line_writes_a_new_result_and_refuses_to_clobber(spark):
    import pytest

    from tallyframe.__main__ import jobs, main

    assert "weekly_business_review" in jobs() and "investment_irr" in jobs()
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "sizing")
    main(["project_sizing", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["project_sizing", data_dir("sf0.001"), "--out", out])
    main(["project_sizing", data_dir("sf0.001"), "--out", out, "--overwrite", "--format", "csv"])
    assert any(f.endswith(".csv") for f in os.listdir(out))


def test_a_stopped_write_leaves_the_published_table(spark, monkeypatch):
    import pytest

    from tallyframe.plans import hub
    from tallyframe.sources import publish

    folder = tempfile.mkdtemp(prefix="roster-")
    spark.read.parquet(data_dir("odd") + "/hub_roster.parquet").write.parquet(f"{folder}/hub_roster.parquet")
    path = publish.job_path(spark, publish.source_tag(folder), "hub_roster_current")
    assert publish.read_published(spark, path) is None
    first = hub.hub_roster_current(spark, folder)
    rows = sorted(map(str, first.collect()))

    newer = spark.createDataFrame([(first.first().entity_id, "Moved", 1, 5, "New", dt.datetime(2030, 1, 1))], HUB_ROSTER)
    newer.write.mode("append").parquet(f"{folder}/hub_roster.parquet")
    write = publish._write_part

    def stopped(*args):
        write(*args)
        raise InterruptedError

    monkeypatch.setattr(publish, "_write_part", stopped)
    with pytest.raises(InterruptedError):
        hub.hub_roster_current(spark, folder)
    monkeypatch.undo()
    assert sorted(map(str, publish.read_published(spark, path).collect())) == rows

    second = hub.hub_roster_current(spark, folder)
    assert second.filter("region = 'Moved'").count() == 1 and second.count() == len(rows)
    assert sorted(map(str, first.collect())) == rows  # readers of the older version aren't disturbed
    assert sorted(map(str, publish.read_published(spark, path, version=1).collect())) == rows
    with pytest.raises(RuntimeError):
        publish._switch(spark, path, 2, second.schema, {})


def test_partitions_are_replaced_without_copying_the_others(spark):
    from tallyframe.sources import publish

    path = tempfile.mkdtemp(prefix="parts-") + "/table"
    publish.replace_partitions(spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "week int, text string"), path, "week")
    publish.replace_partitions(spark.createDataFrame([(2, "c"), (2, "d"), (3, "e")], "week int, text string"), path, "week")
    found = publish.read_published(spark, path)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "a"), (2, "c"), (2, "d"), (3, "e"), (None, "n")]
    assert [x[1] for x in found.dtypes] == ["int", "string"]


def test_unreadable_csv_records_go_to_quarantine(spark):
    from tallyframe.sources.csv_import import RECORD, import_csv

    folder = tempfile.mkdtemp(prefix="csv-import-")
    # Made-up records: good ones with an awkward name and empty fields, then one fault of each kind.
    lines = [
        "entity_id,region,onboard_week,base_daily_capacity,partner_name,updated_at",
        'H1,North,0,10,"Acme, ""Fast""\nCouriers",2024-01-01T09:30:00.000000Z', 'H2,,3,,"",2024-02-01T00:00:00.000000Z',
        "H3,East,x,7,Name,2024-03-01T00:00:00.000000Z", "H4,East,1,7,Name,soon", 'H5,West,1,7,"Two\nlines"', "H6,West",
        "H7,West,1,7,Name,2024-03-01T00:00:00.000000Z,more",
    ]
    with open(f"{folder}/roster.csv", "w") as file:
        file.write("\n".join(lines) + "\n")
    loaded, quarantine = import_csv(spark, folder + "/*.csv", HUB_ROSTER, folder + "/imported")
    assert [tuple(r)[:5] for r in loaded.orderBy("entity_id").collect()] == [
        ("H1", "North", 0, 10, 'Acme, "Fast"\nCouriers'), ("H2", None, 3, None, "")]
    assert loaded.schema.names == HUB_ROSTER.names
    found = {r.entity_id: (r.bad_column, r.bad_text, r[RECORD]) for r in quarantine.collect()}
    assert found == {
        "H3": ("onboard_week", "x", lines[3]), "H4": ("updated_at", "soon", lines[4]), "H5": ("updated_at", None, lines[5]),
        "H6": ("onboard_week", None, lines[6]), "H7": (None, None, lines[7])}
