"""Growth jobs against independently written SQL, and invariants of the forecast models."""

from __future__ import annotations

import pytest
from frames import assert_same_rows
from pyspark.sql import functions as F

from tallyframe.plans import growth as P

CASES = [
    ("segment_totals", P.SEGMENT_TOTALS_SQL),
    ("segment_cagr", P.SEGMENT_CAGR_SQL),
    ("cagr_rank", P.CAGR_RANK_SQL),
    ("yoy_growth", P.YOY_GROWTH_SQL),
    ("net_adds", P.NET_ADDS_SQL),
    ("segment_mix", P.SEGMENT_MIX_SQL),
    ("share_shift", P.SHARE_SHIFT_SQL),
    ("margin_trend", P.MARGIN_TREND_SQL),
    ("cost_stack", P.COST_STACK_SQL),
    ("statement_pivot", P.STATEMENT_PIVOT_SQL),
    ("peer_gap", P.PEER_GAP_SQL),
    ("arpu_comparison", P.ARPU_COMPARISON_SQL),
    ("endpoint_change", P.ENDPOINT_CHANGE_SQL),
    ("revenue_per_member", P.REVENUE_PER_MEMBER_SQL),
    ("segment_leader", P.SEGMENT_LEADER_SQL),
    ("kpi_headline", P.KPI_HEADLINE_SQL),
    ("scenario_forecast", P.SCENARIO_FORECAST_SQL),
    ("growth_dashboard", P.GROWTH_DASHBOARD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sample, name, sql):
    folder, con = sample
    actual = getattr(P, name)(spark, folder).toPandas()
    expected = con.execute(sql).df()
    assert_same_rows(actual, expected)


def test_three_statement_balances(spark, sample):
    folder, _ = sample
    out = P.three_statement(spark, folder)
    worst = out.agg(F.max(F.abs("balance_check") / F.greatest(F.abs("total_assets"), F.lit(1.0)))).first()[0]
    assert out.count() > 0
    assert worst < 1e-9
    # Five years for each of three scenarios per company with a complete base year.
    per = out.groupBy("company_id").count().agg(F.min("count"), F.max("count")).first()
    assert tuple(per) == (15, 15)


def test_segment_profitability_totals_tie_out(spark, sample):
    folder, _ = sample
    out = P.segment_profitability(spark, folder)
    seg = out.filter(F.col("segment") != "Total").groupBy("company_id", "period").agg(
        F.sum("revenue").alias("r"), F.sum("cost").alias("c")
    )
    tot = out.filter(F.col("segment") == "Total").select("company_id", "period", "revenue", "cost")
    joined = seg.join(tot, ["company_id", "period"], "full").collect()
    assert joined
    for row in joined:
        assert row["r"] == pytest.approx(row["revenue"], rel=1e-9, abs=1e-9)
        if row["cost"] is not None:
            assert row["c"] == pytest.approx(row["cost"], rel=1e-9, abs=1e-9)
