"""Hand-made cases with known answers, built row by row, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyframe.operators import consolidation as C
from tallyframe.operators import growth as G
from tallyframe.operators import planning as PL
from tallyframe.operators import scorecard as K
from tallyframe.operators import variance as V
from tallyframe.sources import growth as SG
from tallyframe.sources import hub as H
from tallyframe.sources import kpi as SK
from tallyframe.sources.schemas import (
    ENTITY_GMV, FINANCIALS, FX_RATES, HUB_ROSTER, HUB_WEEKLY, KPI_METRICS, KPI_VALUES, QUARTERS, SEGMENT_SERIES,
    VARIANCE_LOG,
)

MONDAY = dt.date(2024, 1, 1)
LOAD = dt.datetime(2024, 6, 1, 8, 0)


def hub_rows():
    """Three hubs over three weeks at a plan rate of 2.00; B churns; C starts late with no plan."""
    plan = {"A": 100.0, "B": 50.0, "C": 0.0}
    cases = [
        ("A", 1, 110, 2.10, True), ("A", 2, 90, 2.20, True), ("A", 3, 100, 2.00, True),
        ("B", 1, 40, 1.90, True), ("B", 2, 0, 2.00, False), ("B", 3, 0, 2.00, False),
        ("C", 3, 10, 2.50, True),
    ]
    region = {"A": "North", "B": " north ", "C": "SOUTH"}
    rows = []
    for e, w, av, ar, active in cases:
        pv = plan[e]
        rows.append((e, region[e], MONDAY + dt.timedelta(weeks=w - 1), w, pv, 2.0, pv * 2.0, float(av), ar,
                     round(av * ar, 2), active, LOAD))
    # Odd rows: an exact repeat, an older load of A week 2 with other actuals, and an
    # unreported later load of a fourth hub.
    rows.append(rows[0])
    rows.append(("A", "North", MONDAY + dt.timedelta(weeks=1), 2, 100.0, 2.0, 200.0, 999.0, 9.0, 8991.0, True,
                 LOAD - dt.timedelta(days=30)))
    rows.append(("D", None, MONDAY, 1, 10.0, None, 20.0, None, None, None, None, LOAD))
    return rows


@pytest.fixture()
def fact(spark):
    raw = spark.createDataFrame(hub_rows(), HUB_WEEKLY)
    return H.reported_weekly(raw)


def test_weekly_plan_vs_actual_and_bridge(fact):
    pva = {r["week_num"]: r for r in V.plan_vs_actual(fact).collect()}
    assert [(pva[w]["plan_cost"], pva[w]["actual_cost"], pva[w]["cost_variance"], pva[w]["variance_pct"])
            for w in (1, 2, 3)] == [(300, 307, 7, 2.33), (300, 198, -102, -34.0), (300, 225, -75, -25.0)]
    br = {r["week_num"]: r for r in V.variance_bridge(fact).collect()}
    got = [(round(br[w]["volume_effect"], 6), round(br[w]["rate_effect"], 6), round(br[w]["interaction_effect"], 6))
           for w in (1, 2, 3)]
    assert got == [(0, 5, 2), (-120, 20, -2), (-80, 0, 5)]
    assert all(abs(br[w]["residual"]) < 1e-9 for w in br)


def test_drill_downs(spark, fact):
    worst = [(r["entity_id"], round(r["cost_variance"], 6), round(r["volume_variance"], 6), r["avg_rate_variance"])
             for r in V.worst_variance(fact, trailing_weeks=2).orderBy("rank").collect()]
    assert worst == [("C", 25, 10, 0.5), ("A", -2, -10, 0.1), ("B", -200, -100, 0.0)]
    churn = V.churn_impact(fact).collect()
    assert [(r["entity_id"], r["last_inactive_week"], r["last_active_week"], r["lost_plan_cost_opportunity"])
            for r in churn] == [("B", 3, 1, 200.0)]
    assert churn[0]["region"] == "north"
    trend = {(r["region"], r["week_num"]): r["avg_actual_rate"] for r in V.rate_trend(fact).collect()}
    assert [trend[("north", w)] for w in (1, 2, 3)] == [2.0, 2.1, 2.0] and trend[("south", 3)] == 2.5
    roster = spark.createDataFrame(
        [("A", "North", 0, 100, None, LOAD), ("B", "North", 0, 100, None, LOAD), ("C", "South", 2, 100, None, LOAD)],
        HUB_ROSTER,
    )
    ramp = V.ramp_performance(fact, roster).collect()
    assert [(r["entity_id"], r["weeks_since_onboard"], r["pct_of_plan"]) for r in ramp] == [("C", 1, None)]
    levels = [r["level"] for r in V.bridge_waterfall(fact).orderBy("step_order").collect()]
    assert [round(x, 6) for x in levels] == [900, 700, 725, 730, 730, 730]


def test_plan_projection_first_week(spark):
    roster = spark.createDataFrame([("H1", "North", 0, 100, None, LOAD), ("H2", "North", 30, 100, None, LOAD),
                                    ("H3", "North", 1, None, None, LOAD)], HUB_ROSTER)
    plan = PL.plan_projection(roster).orderBy("entity_id", "week_num").collect()
    assert len(plan) == 26 and {r["entity_id"] for r in plan} == {"H1"}
    assert (plan[0]["plan_volume"], plan[0]["plan_cost"], plan[0]["week_start"]) == (367.5, 1047.40, MONDAY)
    cap = PL.capacity_cap(PL.PlanDrivers())
    assert roster.select(cap.cast("double")).first()[0] == pytest.approx(747.5)


def kpi_frames(spark):
    """One company's quarters of a worked example, with odd rows: metric spelling, a restated actual,
    a log row for a quarter with no values and a second log row for one key."""
    metrics = {
        "Revenue": ([3600, 3800, 4000, 4100], [3642, 3810, 3988, 4241], ["In-Line", "In-Line", "In-Line", "Beat"]),
        "Gross_Margin": ([26.4, 28.1, 30.2, 31.0], [27.6, 29.2, 31.1, 32.2], ["Above"] * 4),
        "Op_Income": ([180, 250, 405, 481], [168, 266, 454, 477], ["Below", "Above", "Above", "Below"]),
        "MAU": ([618, 631, 639, 665], [615, 626, 640, 675], ["Below", "Below", "Above", "Above"]),
        "Subscribers": ([239, 245, 251, 260], [239, 246, 252, 263], ["In-Line", "Above", "Above", "Above"]),
    }
    values, log = [], []
    for m, (g, a, s) in metrics.items():
        name = f"  {m.upper()} " if m == "MAU" else m
        for q in range(4):
            values.append((1, q + 1, name, "guidance", float(g[q]), "u", LOAD))
            values.append((1, q + 1, name, "actual", float(a[q]), "u", LOAD + dt.timedelta(days=90)))
            log.append((1, q + 1, m, s[q], f"note {m} {q + 1}"))
    values.append((1, 1, "revenue", "actual", 1.0, "u", LOAD))  # an older submission, restated later
    log.append((1, 9, "revenue", "Beat", None))
    log.append((1, 2, "mau", "Missed", None))  # a second log row for one key; the noted one wins
    quarters = spark.createDataFrame([(q, f"Q{q}", 2024, d) for q, d in
                                      [(1, "Mar 31 2024"), (2, "Jun 30 2024"), (3, "Sep 30 2024"),
                                       (4, "Dec 31 2024")]], QUARTERS)
    polarity = spark.createDataFrame([(m.lower(), "u", True) for m in metrics], KPI_METRICS)
    return (spark.createDataFrame(values, KPI_VALUES), spark.createDataFrame(log, VARIANCE_LOG), quarters,
            polarity)


def test_scorecard_figures(spark):
    values, log, quarters, metrics = kpi_frames(spark)
    pairs = SK.complete_pairs(values)
    clean_log = SK.clean_log(log)
    q = SK.quarter_labels(quarters)
    card = K.kpi_scorecard(pairs, clean_log, q)
    var = {(r["metric"], r["quarter_id"]): r["variance"] for r in card.collect()}
    assert [var[("revenue", i)] for i in range(1, 5)] == [42, 10, -12, 141]
    assert [var[("op_income", i)] for i in range(1, 5)] == [-12, 16, 49, -4]
    pct = [r["var_pct"] for r in K.kpi_variance(pairs, clean_log, q).orderBy("quarter_id").collect()]
    assert pct == [1.17, 0.26, -0.30, 3.44]
    summary = {r["metric"]: r for r in K.beat_miss_summary(clean_log).collect()}
    assert (summary["revenue"]["quarters_beat"], summary["revenue"]["quarters_inline"], summary["revenue"]["missed"],
            summary["revenue"]["total_quarters"]) == (2, 3, 0, 5)
    assert summary["op_income"]["hit_rate_pct"] == 50
    assert summary["mau"]["total_quarters"] == 4 and summary["mau"]["missed"] == 2
    cards = {r["metric"]: r for r in K.variance_cards(pairs, SK.metric_polarity(metrics)).collect()}
    assert (cards["revenue"]["favorable_count"], cards["revenue"]["mean_variance"]) == (3, 45.3)
    assert (cards["revenue"]["best_quarter_id"], cards["revenue"]["worst_quarter_id"]) == (4, 3)
    assert cards["gross_margin"]["best_quarter_id"] == 1  # tied with Q4; the earliest wins
    assert (cards["mau"]["mean_variance"], cards["subscribers"]["mean_variance"]) == (0.8, 1.3)
    display = {(r["metric"], r["quarter_id"]): r for r in K.scorecard_display(pairs, clean_log).collect()}
    assert display[("revenue", 3)]["variance_text"] == "-12.0" and display[("subscribers", 1)]["variance_text"] == "+0.0"
    assert display[("revenue", 4)]["pct_text"] == "+3.4%" and display[("gross_margin", 1)]["display_status"] == "Beat"


def test_consolidation_figures(spark):
    gmv = spark.createDataFrame(
        [("us", "US books", "USD", MONDAY, 2400.0, LOAD), ("uk", "UK books", " gbp", MONDAY, 1450.0, LOAD),
         ("de", "DE books", "EUR", MONDAY, 980.0, LOAD), ("au", "AU books", "aud ", MONDAY, 620.0, LOAD),
         ("au", "AU books", "AUD", MONDAY, 1.0, LOAD - dt.timedelta(days=3))],
        ENTITY_GMV,
    )
    rates = {"strong": (1.15, 0.98, 0.60), "base": (1.27, 1.08, 0.66), "weak": (1.38, 1.18, 0.72)}
    fx = spark.createDataFrame([(s, c, r) for s, rs in rates.items() for c, r in zip(("GBP", "EUR", "AUD"), rs)],
                               FX_RATES)
    from tallyframe.sources import gmv as SGMV

    clean = SGMV.reported_gmv(gmv)
    got = {r["month"]: r for r in C.consolidate(C.translate(clean, fx, "base", 12.0)).collect()}[MONDAY]
    assert (got["gross"], got["elimination"], got["net"]) == pytest.approx((685.092, 13.70184, 521.39016))
    bases = C.scenario_bases(C.currency_totals(clean), fx, SGMV.scenarios_of(fx))
    grid = {(r["scenario"], r["take_rate_pct"]): r["net"] for r in C.scenario_grid(bases).collect()}
    assert grid[("strong", 12.0)] == pytest.approx(485.02824) and grid[("weak", 12.0)] == pytest.approx(556.04688)
    swing = C.fx_swing(bases).first()["fx_swing_pct"]
    assert round(swing, 2) == 13.62
    share = {r["entity_id"]: r["share_pct"] for r in C.entity_contribution(C.translate(clean, fx)).collect()}
    assert round(share["us"], 2) == 42.04
    sens = C.take_rate_sensitivity(bases).filter("scenario = 'base'").first()["net_change_per_point"]
    assert sens == pytest.approx(55.9492, abs=1e-4)


def test_growth_figures(spark):
    members = {
        "UCAN": [73.94, 75.22, 74.30, 80.13, 94.36], "EMEA": [51.78, 59.73, 73.53, 88.81, 99.68],
        "LATAM": [37.54, 40.28, 39.94, 42.50, 49.37], "APAC": [25.49, 32.69, 38.02, 42.43, 54.45],
    }
    arpu = {
        "UCAN": [14.16, 14.78, 15.84, 16.29, 17.29], "EMEA": [10.69, 10.63, 11.24, 10.95, 10.62],
        "LATAM": [7.26, 7.22, 8.16, 8.28, 7.21], "APAC": [9.28, 9.55, 9.67, 7.64, 8.08],
    }
    rows = [(1, f" {s.lower()}" if s == "APAC" else s, 2020 + i, members[s][i], arpu[s][i])
            for s in members for i in range(5)]
    rows.append((1, "UCAN", 2022, 1.0, 1.0))  # a smaller duplicate of one key; the greater members wins
    series = SG.clean_series(spark.createDataFrame(rows, SEGMENT_SERIES))
    totals = {r["period"]: r["members"] for r in SG.member_totals(series).collect()}
    assert [totals[y] for y in range(2020, 2025)] == [188.8, 207.9, 225.8, 253.9, 297.9]
    cagr = {r["segment"]: r["cagr_pct"] for r in G.segment_cagr(SG.with_totals(series)).collect()}
    assert (cagr["UCAN"], cagr["EMEA"], cagr["LATAM"], cagr["APAC"], cagr["Total"]) == (6.3, 17.8, 7.1, 20.9, 12.1)
    adds = {r["period"]: r["net_adds"] for r in G.net_adds(SG.with_totals(series)).filter("segment = 'Total'").collect()}
    assert adds[2020] is None and [round(adds[y], 1) for y in range(2021, 2025)] == [19.1, 17.9, 28.1, 44.0]
    gap = {r["period"]: r["gap"] for r in G.peer_gap(series, "UCAN").collect()}
    assert [gap[y] for y in range(2020, 2025)] == [5.08, 5.65, 6.15, 7.33, 8.65]
    change = {r["segment"]: r["change"] for r in G.endpoint_change(series).collect()}
    assert (change["UCAN"], change["EMEA"], change["APAC"]) == (3.13, -0.07, -1.20)
    fin = spark.createDataFrame(
        [(1, 2020 + i, rev, oi, None, None, None) for i, (rev, oi) in
         enumerate(zip([25.0, 29.7, 31.6, 33.7, 39.0], [4.59, 6.19, 5.63, 6.95, 10.42]))], FINANCIALS
    )
    margins = [r["margin_pct"] for r in G.margin_trend(fin).orderBy("period").collect()]
    assert margins == [18.4, 20.8, 17.8, 20.6, 26.7]
    rpm = [r["revenue_per_member"] for r in
           G.revenue_per_member(fin, SG.member_totals(series)).orderBy("period").collect()]
    assert rpm == [132, 143, 140, 133, 131]
    growth = [r["growth_pct"] for r in G.yoy_growth(fin).orderBy("period").collect()]
    assert growth == [18.8, 6.4, 6.6, 15.7]
    leaders = [r["leader"] for r in G.segment_leader(series).orderBy("period").collect()]
    assert leaders == ["UCAN", "UCAN", "UCAN", "EMEA", "EMEA"]
    blended = G.arpu_comparison(series, "UCAN").filter("period = 2024").first()["blended_arpu"]
    assert round(blended, 2) == 11.70


def test_rate_trend_options(fact):
    active = {(r["region"], r["week_num"]): r["avg_actual_rate"] for r in V.rate_trend(fact, active_only=True).collect()}
    assert [active[("north", w)] for w in (1, 2, 3)] == [2.0, 2.2, 2.0]
    weighted = {(r["region"], r["week_num"]): r["avg_actual_rate"] for r in V.rate_trend(fact, weighted=True).collect()}
    assert weighted[("north", 1)] == 2.0467


def test_revenue_per_average_member(spark):
    rows = [(1, "A", 2020, 100.0, 10.0), (1, "A", 2021, 120.0, 10.0), (1, "A", 2023, 150.0, 10.0)]
    series = SG.clean_series(spark.createDataFrame(rows, SEGMENT_SERIES))
    fin = spark.createDataFrame([(1, y, 33.0, None, None, None, None) for y in (2020, 2021, 2023)], FINANCIALS)
    got = {r["period"]: r["revenue_per_member"] for r in
           G.revenue_per_member(fin, SG.member_totals(series), basis="average").collect()}
    assert got == {2021: 300.0}
    ending = {r["period"]: r["revenue_per_member"] for r in G.revenue_per_member(fin, SG.member_totals(series)).collect()}
    assert ending == {2020: 330.0, 2021: 275.0, 2023: 220.0}


def test_ingest_quarantines(spark):
    from tallyframe.sources import gmv as SGMV

    values = spark.createDataFrame(
        [
            (1, 1, " Revenue ", "actual", 10.0, "u", LOAD),
            (1, 1, "revenue", "actual", None, "u", LOAD + dt.timedelta(days=1)),  # a later null hides 10.0
            (1, 1, "revenue", "forecast", 11.0, "u", LOAD),
            (1, 1, "bookings", "actual", 12.0, "u", LOAD),
            (1, 99, "revenue", "actual", 13.0, "u", LOAD),
        ],
        KPI_VALUES,
    )
    metrics = spark.createDataFrame([("revenue", "u", True)], KPI_METRICS)
    quarters = spark.createDataFrame([(1, "Q1", 2024, "Mar 31 2024")], QUARTERS)
    clean, rejected = SK.ingest(values, metrics, quarters)
    assert [(r["metric"], r["version"], r["value"]) for r in clean.collect()] == [("revenue", "actual", None)]
    assert sorted(r["reason"] for r in rejected.collect()) == ["unknown_metric", "unknown_quarter", "unknown_version"]

    gmv = spark.createDataFrame(
        [
            ("e1", "E one", " usd", MONDAY, 5.0, LOAD),
            ("e1", "E one", "US$", MONDAY, 6.0, LOAD + dt.timedelta(days=1)),  # malformed, held back
            ("e2", "E two", "eu", MONDAY, 7.0, LOAD),
        ],
        ENTITY_GMV,
    )
    clean, rejected = SGMV.ingest(gmv)
    assert [(r["entity_id"], r["currency"], r["gmv"]) for r in clean.collect()] == [("e1", "USD", 5.0)]
    assert sorted(r["currency"] for r in rejected.collect()) == ["EU", "US$"]


def test_nan_and_infinity_do_not_fail_exact_money(spark):
    from tallyframe.functions.numeric import exact, round_half_up

    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (2.675,)], "x double")
    got = [tuple(r) for r in df.select(exact("x").cast("double"), round_half_up("x", 2)).collect()]
    assert got == [(None, None), (None, None), (2.675, 2.68)]


def test_growth_that_differs_by_period(spark):
    from tallyframe.sources.schemas import HUB_ROSTER

    roster = spark.createDataFrame([("H1", "North", 0, 100, "A", None), ("H2", "North", 1, 100, "B", None)], HUB_ROSTER)
    drivers = PL.PlanDrivers(weeks=4, growth=0.5, days=1.0, utilisation=1.0)
    rates = spark.createDataFrame([(1, 0.0), (2, 0.1), (3, -0.2), (4, 0.25)], "week_num int, growth double")

    def volumes(growth):
        return {(r.entity_id, r.week_num): r.plan_volume for r in PL.plan_projection(roster, drivers, growth).collect()}

    assert volumes(rates) == {("H1", 1): 100, ("H1", 2): 110, ("H1", 3): 88, ("H1", 4): 110, ("H2", 2): 110, ("H2", 3): 88, ("H2", 4): 110}
    assert volumes(rates.limit(0)) == volumes(None) and volumes(None)["H2", 3] == 225

    series = spark.createDataFrame([(1, "S", 2025, 10.0, 5.0)], "company_id bigint, segment string, period int, members double, arpu double")
    yearly = spark.createDataFrame([("slowing", 1, 0.2, 0.0), ("slowing", 2, 0.1, 0.1), ("slowing", 3, -0.5, 0.0)],
                                   "scenario string, year int, member_growth double, arpu_growth double")
    forecast = G.scenario_forecast(series, G.growth_paths(yearly)).orderBy("period").collect()
    assert [(r.period, round(r.members, 9), round(r.arpu, 9)) for r in forecast] == [(2026, 12, 5), (2027, 13.2, 5.5), (2028, 6.6, 5.5)]


def test_benchmark_against_a_chosen_company(spark):
    values = [(1, 8, "arpu", 4.0), (2, 8, "arpu", 9.0), (3, 8, "arpu", 7.0), (3, 7, "arpu", 1.0), (4, 7, "arpu", 2.0)]
    actuals = spark.createDataFrame(values, "company_id bigint, quarter_id bigint, metric string, value double")
    polarity = spark.createDataFrame([("arpu", True)], "metric string, higher_is_better boolean")

    def gaps(**focus):
        return {r.company_id: (r["rank"], r.gap_to_focus) for r in K.peer_benchmark(actuals, polarity, **focus).collect()}

    assert gaps() == {1: (3, 0), 2: (1, 5), 3: (2, 3)}
    assert gaps(focus=2) == {1: (3, -5), 2: (1, 0), 3: (2, -2)}
    assert gaps(focus=4) == {1: (3, None), 2: (1, None), 3: (2, None)}  # it has no figures for that quarter
