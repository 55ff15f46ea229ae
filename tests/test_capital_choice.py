"""Funding within a budget and the risk of projects, against SQL and a brute-force grid."""

from __future__ import annotations

import numpy as np
import pytest
from frames import assert_same_rows

from tallyframe.operators import capital_choice as B
from tallyframe.plans import capital as P
from tallyframe.sources.publish import job_path, read_published, source_tag
from tallyframe.sources.tables import read_table

PROJECT = "project_id long, size_mw double, unit_cost double, yield_on_cost double, exit_cap_rate double, discount_rate double, hold_years int"


def test_allocation_matches_sql(spark, sample):
    folder, con = sample
    got = P.capital_allocation(spark, folder).toPandas()
    assert_same_rows(got, con.execute(P.CAPITAL_ALLOCATION_SQL).df())
    funded, waiting = (got[got["decision"] == d]["profitability"] for d in ("fund", "wait"))
    assert len(funded) and funded.min() >= waiting.max()
    totals = read_published(spark, job_path(spark, source_tag(folder), "capital_allocation", "totals")).toPandas()
    assert totals["projects"].sum() == len(got)


def test_ties_and_incomplete_projects(spark):
    good = (10.0, 8.0, 0.09, 0.05, 0.08, 10)
    rows = [(i, *good) for i in (4, 2, 3, 1)] + [
        (5, 10.0, 8.0, 0.01, 0.05, 0.08, 10), (6, None, 8.0, 0.09, 0.05, None, 10), (7, 10.0, 8.0, 0.09, 0.0, 0.08, 10), (8, 0.0, *good[1:])]
    got = {r["project_id"]: r for r in B.allocate_capital(spark.createDataFrame(rows, PROJECT), budget_share=0.5).collect()}
    assert [got[i]["priority"] for i in range(1, 9)] == [1, 2, 3, 4, None, None, None, None]
    assert [got[i]["cumulative_capex"] for i in (1, 4)] == [80.0, 320.0]
    assert [got[i]["decision"] for i in range(1, 9)] == ["fund", "fund", "wait", "wait", "reject", "incomplete", "incomplete", "reject"]
    assert got[6]["missing"] == "size_mw,discount_rate" and got[7]["missing"] == "exit_cap_rate"


def test_risk_matches_a_brute_force_grid(spark, sample):
    folder, _ = sample
    projects = {r["project_id"]: r for r in read_table(spark, folder, "projects").collect()}
    risks = P.npv_risk(spark, folder).collect()
    assert risks
    even = (np.arange(400) + 0.5) / 200 - 1
    for r in risks:
        p = projects[r["project_id"]]
        assert r["low_npv"] <= r["mean_npv"]
        if p["exit_cap_rate"] < 0.04:
            continue
        capex = p["size_mw"] * p["unit_cost"]
        yields, exits = np.meshgrid(p["yield_on_cost"] + 0.02 * even, p["exit_cap_rate"] + 0.01 * even)
        years = np.arange(1, p["hold_years"] + 1)
        factors = np.array([0.40, 0.85] + [1.0] * 20)[: len(years)]
        discounts = (1 + p["discount_rate"]) ** -years.astype(float)
        npv = capex * (yields * ((factors * discounts).sum() + discounts[-1] / exits) - 1)
        assert r["loss_probability"] == pytest.approx((npv < 0).mean(), abs=0.005)
        assert r["mean_npv"] == pytest.approx(npv.mean(), abs=0.002 * capex)
        assert r["low_npv"] == pytest.approx(np.quantile(npv, 0.05), abs=0.005 * capex)
