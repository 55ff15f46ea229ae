"""Opened, closed and continuing hubs, plans to reset, and growth at constant rates, on small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tallyframe.operators import network_change as R
from tallyframe.plans.currency import constant_currency_growth
from tallyframe.sources.publish import read_published

FACT = "entity_id string, region string, week_num int, week_start date, active boolean, plan_volume double, actual_volume double"


def fact(spark, rows):
    """Rows of (hub, region, week, active, actual volume) with a plan of 100."""
    start = dt.date(2024, 1, 1)
    return spark.createDataFrame([(h, r, w, start + dt.timedelta(weeks=w - 1), a, 100.0, v) for h, r, w, a, v in rows], FACT)


def test_growth_chains_over_openings_and_closings(spark):
    rows = [("a", "north", 1, True, 100.0), ("a", None, 2, True, 110.0), ("a", "north", 3, True, 121.0),
            ("b", "north", 1, True, 50.0), ("b", "north", 2, False, 0.0), ("b", "north", 3, True, 40.0)]
    weeks = {r["week_num"]: r for r in R.like_for_like_growth(fact(spark, rows)).collect()}
    assert sorted(weeks) == [1, 2, 3]
    assert (weeks[1]["opened"], weeks[1]["ratio"], weeks[1]["index"]) == (150.0, None, 100.0)
    assert (weeks[2]["organic"], weeks[2]["closed"], weeks[2]["volume"]) == (10.0, -50.0, 110.0)
    assert (weeks[3]["opened"], weeks[3]["organic"]) == (40.0, 11.0) and weeks[3]["index"] == pytest.approx(121.0)


def test_shortfall_names_the_plans_to_reset(spark):
    rows = [("a", "north", 1, True, 60.0), ("b", "north", 1, False, 0.0), ("c", "north", 1, True, 90.0)]
    roster = spark.createDataFrame([("a", 10), ("b", 10), ("c", None)], "entity_id string, base_daily_capacity int")
    shortfalls = R.hub_quarter_shortfall(fact(spark, rows), roster)
    region = R.plan_reset(shortfalls).first()
    assert (region["shortfall"], region["closed_part"], region["over_capacity_part"], region["demand_part"]) == (150.0, 100.0, 25.25, 24.75)
    assert {r["entity_id"]: r["state"] for r in R.plans_to_reset(shortfalls).collect()} == {"a": "full", "b": "closed"}


def test_growth_at_constant_rates(spark):
    days = [dt.date(2024, 3, 1), dt.date(2025, 3, 1)]
    now = dt.datetime(2025, 4, 1)
    gmv = spark.createDataFrame(
        [(c, c, c, d, v, now) for c, values in {"EUR": (100.0, 110.0), "USD": (50.0, 50.0), "XXX": (1.0, 2.0)}.items() for d, v in zip(days, values)],
        "entity_id string, entity_name string, currency string, month date, gmv double, reported_at timestamp")
    rates = spark.createDataFrame([(days[0], "EUR", 1.0), (days[1], "EUR", 1.2)], "month date, currency string, fx_rate double")
    out = os.path.join(tempfile.mkdtemp(prefix="constant-rates-"), "growth")
    got = {r["currency"]: r for r in constant_currency_growth(gmv, rates, out, take_rate_pct=100.0).collect()}
    assert set(got) == {"EUR", "USD", None}
    assert (got["EUR"]["growth_pct"], got["EUR"]["constant_growth_pct"]) == pytest.approx((32.0, 10.0))
    assert (got[None]["prior_revenue"], got[None]["revenue"], got[None]["fx_effect"]) == (150.0, 182.0, 22.0)
    assert got["USD"]["fx_effect"] == 0.0
    assert [r["currency"] for r in read_published(spark, f"{out}/left_out").collect()] == ["XXX"]
