"""Hub network jobs against independently written SQL over the same sample tables."""

from __future__ import annotations

import pytest
from frames import assert_same_rows

from tallyframe.plans import hub as P
from tallyframe.sources.hub import fact_as_of
from tallyframe.sources.publish import read_published

CASES = [
    ("hub_weekly_ingest", P.HUB_WEEKLY_INGEST_SQL),
    ("hub_weekly_csv_export", P.HUB_WEEKLY_CSV_EXPORT_SQL),
    ("hub_roster_current", P.HUB_ROSTER_CURRENT_SQL),
    ("hub_roster_history", P.HUB_ROSTER_HISTORY_SQL),
    ("hub_weekly_quarantine", P.HUB_WEEKLY_QUARANTINE_SQL),
    ("hub_key_violations", P.HUB_KEY_VIOLATIONS_SQL),
    ("hub_weekly_profile", P.HUB_WEEKLY_PROFILE_SQL),
    ("cost_consistency_check", P.COST_CONSISTENCY_CHECK_SQL),
    ("plan_vs_actual_weekly", P.PLAN_VS_ACTUAL_WEEKLY_SQL),
    ("regional_plan_vs_actual", P.REGIONAL_PLAN_VS_ACTUAL_SQL),
    ("variance_bridge_weekly", P.VARIANCE_BRIDGE_WEEKLY_SQL),
    ("regional_variance_bridge", P.REGIONAL_VARIANCE_BRIDGE_SQL),
    ("hub_quarter_bridge", P.HUB_QUARTER_BRIDGE_SQL),
    ("weekly_business_review", P.WEEKLY_BUSINESS_REVIEW_SQL),
    ("worst_variance_hubs", P.WORST_VARIANCE_HUBS_SQL),
    ("churn_impact", P.CHURN_IMPACT_SQL),
    ("regional_rate_trend", P.REGIONAL_RATE_TREND_SQL),
    ("ramp_performance", P.RAMP_PERFORMANCE_SQL),
    ("bridge_waterfall", P.BRIDGE_WATERFALL_SQL),
    ("variance_concentration", P.VARIANCE_CONCENTRATION_SQL),
    ("variance_alerts", P.VARIANCE_ALERTS_SQL),
    ("plan_projection", P.PLAN_PROJECTION_SQL),
    ("constrained_actuals", P.CONSTRAINED_ACTUALS_SQL),
    ("lifecycle_status", P.LIFECYCLE_STATUS_SQL),
    ("capacity_check", P.CAPACITY_CHECK_SQL),
    ("regional_worst_variance_hubs", P.REGIONAL_WORST_VARIANCE_HUBS_SQL),
    ("plan_accuracy", P.PLAN_ACCURACY_SQL),
    ("hub_fact_snapshots", P.HUB_FACT_SNAPSHOTS_SQL),
    ("weekly_flash_stream", P.WEEKLY_FLASH_STREAM_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sample, name, sql):
    folder, con = sample
    actual = getattr(P, name)(spark, folder).toPandas()
    expected = con.execute(sql).df()
    assert_same_rows(actual, expected)


def test_profile_approx_within_bounds(spark, sample):
    folder, con = sample
    got = P.hub_weekly_profile_approx(spark, folder).toPandas()
    exact = con.execute(
        "SELECT lower(trim(region)) AS region, count(*) AS rows, count(DISTINCT entity_id) AS hubs, "
        "count(DISTINCT (entity_id, week_num)) AS hub_weeks FROM hub_weekly GROUP BY 1"
    ).df()
    merged = got.merge(exact, on="region", how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged["rows_x"] == merged["rows_y"]).all()
    for est, true in [(merged["approx_hubs"], merged["hubs"]), (merged["approx_hub_weeks"], merged["hub_weeks"])]:
        for e, t in zip(est, true):
            assert e == t if t < 100 else abs(e - t) <= 0.05 * t


def test_review_summary_flags(spark, sample):
    folder, con = sample
    got = P.review_summary(spark, folder).toPandas()
    bridge = con.execute(P.VARIANCE_BRIDGE_WEEKLY_SQL).df().set_index("week_num")
    assert len(got) == len(bridge)
    for row in got.itertuples():
        b = bridge.loc[row.week_num]
        effects = {"volume": b.volume_effect, "rate": b.rate_effect, "interaction": b.interaction_effect}
        assert row.favourable == (b.total_variance <= 0)
        assert row.dominant_effect == max(effects, key=lambda k: abs(effects[k]))
        opposite = {k: abs(v) for k, v in effects.items() if v * b.total_variance < 0}
        assert row.offsetting_effect == (max(opposite, key=opposite.get) if opposite else None)
        assert row.under_delivery_saving == (
            b.total_variance < 0 and row.dominant_effect == "volume" and b.volume_effect < 0
        )
        assert f"Week {row.week_num}" in row.summary


def test_snapshots_can_be_read_by_quarter(spark, sample):
    folder, con = sample
    sizes = {r.snapshot_quarter: r.hub_weeks for r in P.hub_fact_snapshots(spark, folder).collect()}
    history = read_published(spark, P.job_path(spark, P.source_tag(folder), "hub_fact_history"))
    quarter = sorted(sizes)[len(sizes) // 2]
    snapshot = fact_as_of(history, quarter)
    assert snapshot.count() == sizes[quarter]
    expected = con.execute(f"""
        SELECT DISTINCT * FROM hub_weekly WHERE date_trunc('quarter', loaded_at) <= DATE '{quarter}'
        QUALIFY rank() OVER (PARTITION BY entity_id, week_num ORDER BY loaded_at DESC) = 1""").df()
    assert_same_rows(snapshot.toPandas(), expected)
