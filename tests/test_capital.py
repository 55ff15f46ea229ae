"""Capital jobs: closed forms against SQL, IRRs against an independent root finder, and the
figures of a worked data-centre example."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from frames import assert_same_rows

from tallyframe.operators import capital as I
from tallyframe.plans import capital as P, funding
from tallyframe.sources.publish import read_published
from tallyframe.sources.schemas import PROJECTS

CASES = [
    ("project_sizing", P.PROJECT_SIZING_SQL),
    ("capex_phasing", P.CAPEX_PHASING_SQL),
    ("noi_ramp", P.NOI_RAMP_SQL),
    ("debt_coverage", P.DEBT_COVERAGE_SQL),
    ("covenant_headroom", P.COVENANT_HEADROOM_SQL),
    ("project_cash_flows", P.PROJECT_CASH_FLOWS_SQL),
    ("project_npv", P.PROJECT_NPV_SQL),
    ("investment_npv", P.INVESTMENT_NPV_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sample, name, sql):
    folder, con = sample
    actual = getattr(P, name)(spark, folder).toPandas()
    expected = con.execute(sql).df()
    assert_same_rows(actual, expected)


def npv(times, amounts, r):
    return float(np.sum(np.asarray(amounts) / np.power(1.0 + r, np.asarray(times, dtype=float))))


def brute_irr(times, amounts, lo=-0.99, hi=10.0):
    """Independent root finder: a dense scan for the first bracket, then bisection."""
    grid = np.linspace(lo, hi, 4001)
    vals = np.array([npv(times, amounts, r) for r in grid])
    if vals[0] == 0:
        return [lo]
    if np.sign(vals[0]) == np.sign(vals[-1]):
        return None
    roots = []
    for i in np.nonzero(np.sign(vals[:-1]) != np.sign(vals[1:]))[0]:
        a, b = grid[i], grid[i + 1]
        for _ in range(80):
            m = (a + b) / 2
            if np.sign(npv(times, amounts, m)) == np.sign(npv(times, amounts, a)):
                a = m
            else:
                b = m
        roots.append((a + b) / 2)
    return roots


def test_project_irr_matches_root_finder(spark, sample):
    folder, _ = sample
    flows = P.project_cash_flows(spark, folder).toPandas()
    irr = P.project_irr(spark, folder).toPandas().set_index("project_id")
    checked = 0
    for pid, g in flows.groupby("project_id"):
        got = irr.loc[pid, "irr"]
        if g["amount"].isna().any():
            assert pd.isna(got)
            continue
        roots = brute_irr(g["t"].to_numpy(), g["amount"].to_numpy())
        if roots is None:
            assert pd.isna(got)
        else:
            assert min(abs(got - r) for r in roots) < 1e-7
            checked += 1
    assert checked > 0


def test_investment_irr_matches_root_finder(spark, sample):
    folder, con = sample
    got = P.investment_irr(spark, folder).toPandas().set_index("investment_id")
    net = con.execute(
        "SELECT investment_id, t, sum(amount) AS amount FROM (SELECT DISTINCT * FROM investment_flows) "
        "WHERE amount IS NOT NULL GROUP BY ALL ORDER BY investment_id, t"
    ).df()
    ids = con.execute("SELECT DISTINCT investment_id FROM investment_flows").df()["investment_id"]
    assert set(got.index) == set(ids)
    for inv, g in net.groupby("investment_id"):
        nz = g[g["amount"] != 0]
        signs = np.sign(nz["amount"].to_numpy())
        changes = int(np.sum(signs[1:] != signs[:-1])) if len(signs) > 1 else 0
        row = got.loc[inv]
        assert row["sign_changes"] == changes, inv
        assert bool(row["multiple_roots_possible"]) == (changes > 1)
        roots = brute_irr(g["t"].to_numpy(), g["amount"].to_numpy()) if changes > 0 else None
        if roots is None:
            assert pd.isna(row["irr"]), inv
        else:
            assert abs(npv(g["t"], g["amount"], row["irr"])) < 1e-6 * max(1.0, float(np.abs(g["amount"]).sum())) \
                or min(abs(row["irr"] - r) for r in roots) < 1e-7, inv


def test_sign_changes_span_pieces(spark, monkeypatch):
    # One investment spread over many pieces, with flips inside and across pieces.
    monkeypatch.setattr(I, "PIECE_DATES", 7)
    amounts = [(-1.0) ** (i // 3) * (i + 1) for i in range(200)]
    rows = [(1, float(i), a, "fee") for i, a in enumerate(amounts)] + [(2, 0.0, -5.0, "capex"), (2, 1.0, 7.0, "sale")]
    df = spark.createDataFrame(rows, "investment_id bigint, t double, amount double, flow_type string")
    pieces = I.flow_pieces(df)
    assert pieces.count() > 25
    out = {r["investment_id"]: r["sign_changes"] for r in I.sign_changes(pieces).collect()}
    signs = np.sign(amounts)
    assert out[1] == int(np.sum(signs[1:] != signs[:-1]))
    assert out[2] == 1


def worked_projects(spark):
    # A worked 50 MW data-centre example, plus odd rows: missing inputs, no debt, a one-year hold.
    rows = [
        (1, "Worked example campus", 50.0, 13.0, 0.119, 0.55, 0.055, 0.085, 0.065, 5.5, 6),
        (2, "No assumptions", None, 13.0, None, 0.55, 0.055, 0.085, 0.065, 5.5, 6),
        (3, "Unlevered", 50.0, 13.0, 0.119, 0.0, 0.055, 0.085, 0.065, 5.5, 6),
        (4, "Short hold", 10.0, 10.0, 0.10, 0.5, 0.05, 0.08, 0.07, 5.0, 1),
    ]
    return spark.createDataFrame(rows, PROJECTS)


def test_worked_project_figures(spark):
    projects = worked_projects(spark)
    sizing = {r["project_id"]: r for r in I.project_sizing(projects).collect()}
    assert sizing[1]["capex"] == pytest.approx(650.0)
    assert sizing[1]["stabilised_noi"] == pytest.approx(77.35)
    assert sizing[2]["capex"] is None
    flows = [r["amount"] for r in I.project_cash_flows(projects).filter("project_id = 1").orderBy("t").collect()]
    assert flows == pytest.approx([-650, 30.94, 65.7475, 77.35, 77.35, 77.35, 1267.35])
    npv_ = {r["project_id"]: r["npv"] for r in I.project_npv(projects).collect()}
    assert npv_[1] == pytest.approx(378.995, abs=1e-3)
    assert npv_[2] is None
    irr = {r["project_id"]: r for r in I.project_irr(projects).collect()}
    assert irr[1]["irr"] == pytest.approx(0.184805, abs=1e-6)
    assert irr[1]["clears_hurdle"] is True
    assert irr[2]["irr"] is None
    cov = I.debt_coverage(projects).filter("project_id = 1").orderBy("year").collect()
    assert [round(r["dscr"], 4) for r in cov[:3]] == [1.5736, 3.3438, 3.9339]
    assert cov[-1]["dscr"] is None
    assert cov[0]["debt"] == pytest.approx(357.5) and cov[0]["interest"] == pytest.approx(19.6625)
    short = I.debt_coverage(projects).filter("project_id = 4").collect()
    assert len(short) == 1 and short[0]["min_dscr"] is None
    unlevered = I.debt_coverage(projects).filter("project_id = 3").collect()
    assert all(r["dscr"] is None for r in unlevered)
    sens = I.return_sensitivity(projects).filter("project_id = 1").collect()
    by = {(r["driver"], round(r["delta"], 3)): r["irr"] for r in sens}
    assert [round(100 * by[("yield_on_cost", d)], 2) for d in (-0.02, -0.01, 0.0, 0.01, 0.02)] == [
        14.33, 16.48, 18.48, 20.37, 22.15]
    assert [round(100 * by[("exit_cap_rate", d)], 2) for d in (-0.01, -0.005, 0.0, 0.005, 0.01)] == [
        21.10, 19.72, 18.48, 17.36, 16.34]
    lev = {r["project_id"]: r for r in I.levered_returns(projects).collect()}
    assert lev[1]["levered_irr"] == pytest.approx(0.29085, abs=1e-4)
    assert lev[3]["levered_irr"] == pytest.approx(irr[3]["irr"], abs=1e-9)
    phasing = I.capex_phasing(projects).filter("project_id = 1").orderBy("month").collect()
    assert len(phasing) == 22 and phasing[-1]["cumulative_draw"] == pytest.approx(650.0)
    assert max(phasing, key=lambda r: r["draw"])["month"] == 12
    returns, rejected = I.underwriting(projects)
    assert {r["project_id"] for r in rejected.collect()} == {2}
    ret = {r["project_id"]: r for r in returns.collect()}
    assert ret[1]["min_dscr"] == pytest.approx(1.5736, abs=1e-4) and ret[1]["covenant_breach"] is False
    assert math.isclose(ret[1]["irr"], irr[1]["irr"])


def test_schedules_of_any_length_have_one_irr(spark, monkeypatch):
    monkeypatch.setattr(I, "PIECE_DATES", 64)
    flows = [(n, float(t), -100.0 if t == 0 else 20.0, "income") for n in (10, 1000) for t in range(n)]
    found = I.investment_irr(spark.createDataFrame(flows, "investment_id int, t double, amount double, flow_type string"))
    for row in found.collect():
        npv = sum(a / (1 + row["irr"]) ** t for n, t, a, _ in flows if n == row["investment_id"])
        assert row["sign_changes"] == 1 and abs(npv) < 1e-3


def test_zero_exit_cap_rate_spares_other_projects(spark):
    columns = "project_id, project_name, size_mw, unit_cost, yield_on_cost, loan_to_cost, debt_rate, discount_rate, exit_cap_rate, target_leverage, hold_years"
    rows = spark.sql(f"select * from values (1, 'a', 10d, 9d, 0.1d, 0.6d, 0.06d, 0.09d, 0d, 5d, 5), (2, 'b', 10d, 9d, 0.1d, 0.6d, 0.06d, 0.09d, 0.06d, 5d, 5) as t({columns})")
    npv = {r["project_id"]: r["npv"] for r in I.project_npv(rows).collect()}
    assert npv.get(1) is None and npv[2] is not None


def test_closed_form_npv_equals_explicit_flows(spark):
    from pyspark.sql import functions as F

    projects = worked_projects(spark).filter("size_mw IS NOT NULL")
    debt = I.capex() * F.col("loan_to_cost")
    interest = debt * F.col("debt_rate")
    stab = I.stabilised_noi()
    rows = []
    for r in (-0.5, 0.0, 1e-13, 0.085, 0.3, 4.0):
        rate = F.lit(r)
        rows.append(projects.select(
            I.npv_of(I.unlevered_flows(I.capex(), stab, F.col("exit_cap_rate"), F.col("hold_years")), rate).alias("a"),
            I.schedule_npv(I.capex(), stab, F.col("exit_cap_rate"), F.col("hold_years"), rate).alias("b"),
            I.npv_of(I.levered_flows(I.capex(), stab, F.col("exit_cap_rate"), F.col("hold_years"), debt, interest),
                     rate).alias("c"),
            I.schedule_npv(I.capex(), stab, F.col("exit_cap_rate"), F.col("hold_years"), rate, debt, interest)
            .alias("d"),
        ).collect())
    for batch in rows:
        for row in batch:
            assert row["a"] == pytest.approx(row["b"], rel=1e-9, abs=1e-7)
            assert row["c"] == pytest.approx(row["d"], rel=1e-9, abs=1e-7)


def test_covenant_headroom_of_worked_example(spark):
    rows = {(r["project_id"], r["year"]): r for r in I.covenant_headroom(worked_projects(spark)).collect()}
    first = rows[(1, 1)]
    assert first["headroom"] == pytest.approx(30.94 - 1.5 * 19.6625)
    assert first["dscr"] == pytest.approx(1.5736, abs=1e-4)
    assert sorted(y for p, y in rows if p == 1) == [1, 2, 3, 4, 5]
    assert not any(p in (2, 3) for p, _ in rows)  # missing inputs, and no debt to cover
    assert not any(p == 4 for p, _ in rows)  # a one-year hold has only its exit year


def dated_flows(p, ramp, start=0.0, draws=((0.0, 1.0),)):
    """Times and amounts of a project's flows, built one by one."""
    capex = p.size_mw * p.unit_cost
    noi = capex * p.yield_on_cost
    flows = [(t, -capex * share) for t, share in draws]
    flows += [(start + y, noi * (ramp[y - 1] if y <= len(ramp) else 1.0)) for y in range(1, int(p.hold_years) + 1)]
    flows.append((start + p.hold_years, noi / p.exit_cap_rate))
    return zip(*flows)


def check_returns(row, times, amounts, rate):
    assert row.npv == pytest.approx(npv(times, amounts, rate), rel=1e-9, abs=1e-9)
    roots = brute_irr(times, amounts)
    assert pd.isna(row.irr) if roots is None else min(abs(row.irr - r) for r in roots) < 1e-7


def test_lease_up_and_phased_returns_match_dated_flows(spark, sample):
    folder, con = sample
    projects = con.execute("SELECT * FROM projects ORDER BY project_id LIMIT 40").df().set_index("project_id")
    inputs = ["size_mw", "unit_cost", "yield_on_cost", "exit_cap_rate", "discount_rate"]
    ramps = {"base": (0.4, 0.85), "delay_1": (0, 0.4, 0.85), "delay_2": (0, 0, 0.4, 0.85), "half_pace": (0.4, 0.4, 0.85, 0.85)}
    for row in P.lease_up_sensitivity(spark, folder).toPandas().itertuples():
        if row.project_id in projects.index:
            p = projects.loc[row.project_id]
            if p[inputs].isna().any():
                assert pd.isna(row.npv)
            else:
                check_returns(row, *dated_flows(p, ramps[row.lease_up]), p.discount_rate)
    weights = {"s_curve": [min(m, 24 - m) for m in range(1, 23)], "straight": [1] * 22}
    for row in P.phased_build_returns(spark, folder).toPandas().itertuples():
        if row.project_id in projects.index and not projects.loc[row.project_id, inputs].isna().any():
            p, w = projects.loc[row.project_id], weights[row.curve]
            draws = [((i + 1) / 12, x / sum(w)) for i, x in enumerate(w)]
            check_returns(row, *dated_flows(p, (0.4, 0.85), 22 / 12, draws), p.discount_rate)


def test_later_lease_up_and_phased_building_of_the_worked_example(spark):
    projects = worked_projects(spark).filter("project_id = 1")
    cases = {r["lease_up"]: r for r in I.lease_up_sensitivity(projects).collect()}
    assert cases["delay_2"]["irr"] < cases["delay_1"]["irr"] < cases["base"]["irr"]
    assert cases["delay_1"]["min_dscr"] == 0 and cases["base"]["irr_change"] == 0
    phased = {r["curve"]: round(r["irr"], 4) for r in I.phased_build_returns(projects).collect()}
    assert phased == {"s_curve": 0.1566, "straight": 0.1554}


def test_projects_with_schedules_of_their_own(spark):
    projects = worked_projects(spark).filter("project_id in (1, 3, 4)")
    steps = [(1, "lease_up", 1, 0.5), (3, "lease_up", 1, 0.0), (3, "lease_up", 3, 0.5), (1, "build", 1, 1.0), (1, "build", 2, 3.0)]
    own = I.with_schedules(projects, spark.createDataFrame(steps, "project_id bigint, phase string, step int, share double"))

    def by_project(df, column):
        return {p: [r[column] for r in df.filter(f"project_id = {p}").orderBy(df.columns[1]).collect()] for p in (1, 3, 4)}

    assert by_project(I.noi_ramp(own), "factor") == {1: [0.5, 1, 1, 1, 1, 1], 3: [0, 1, 0.5, 1, 1, 1], 4: [0.4]}
    draws = by_project(I.capex_phasing(own), "draw")
    assert draws[1] == pytest.approx([162.5, 487.5]) and len(draws[3]) == 22 and sum(draws[3]) == pytest.approx(650)
    flows = by_project(I.project_cash_flows(own), "amount")
    assert flows[1] == pytest.approx([-650, 38.675, 77.35, 77.35, 77.35, 77.35, 1267.35])
    assert flows[3] == pytest.approx([-650, 0, 77.35, 38.675, 77.35, 77.35, 1267.35])
    npvs, irrs = ({r[0]: r[1] for r in f(own).collect()} for f in (I.project_npv, I.project_irr))
    for p in (1, 3, 4):
        assert npvs[p] == pytest.approx(npv(range(len(flows[p])), flows[p], 0.08 if p == 4 else 0.085))
        assert npv(range(len(flows[p])), flows[p], irrs[p]) == pytest.approx(0, abs=1e-5)
    coverage = I.debt_coverage(own).filter("project_id = 1 and year = 1").first()
    assert coverage["dscr"] == coverage["min_dscr"] == pytest.approx(38.675 / 19.6625)
    levered = {r["project_id"]: r["levered_irr"] for r in I.levered_returns(own).collect()}
    assert levered[3] == pytest.approx(irrs[3], abs=1e-9)


def test_funding_of_two_projects(spark, tmp_path):
    projects = worked_projects(spark).filter("project_id in (2, 4)")  # the first lacks inputs
    steps = [(4, "build", 1, 1.0), (4, "build", 2, 1.0), (4, "lease_up", 1, 0.6), (4, "start", 1, 2.0), (2, "start", 1, 1.0)]
    schedules = spark.createDataFrame(steps, "project_id bigint, phase string, step int, share double")
    months = funding.programme_funding_plan(projects, schedules, f"{tmp_path}/funding").orderBy("month").collect()
    assert [r.month for r in months] == list(range(1, 16)) and [r.building for r in months] == [0, 1, 1] + [0] * 12
    assert [r.net_cash for r in months] == pytest.approx([0, -50, -50] + [0.5] * 11 + [0.5 + 10 / 0.07])
    peak = read_published(spark, f"{tmp_path}/funding/peak_need").first()
    assert (peak.month, peak.peak_need) == (3, 100)
