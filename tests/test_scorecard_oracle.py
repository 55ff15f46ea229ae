"""Scorecard jobs against independently written SQL over the same sample tables."""

from __future__ import annotations

import pytest
from frames import assert_same_rows

from tallyframe.plans import scorecard as P

CASES = [
    ("kpi_ingest", P.KPI_INGEST_SQL),
    ("kpi_key_violations", P.KPI_KEY_VIOLATIONS_SQL),
    ("kpi_variance", P.KPI_VARIANCE_SQL),
    ("margin_beat", P.MARGIN_BEAT_SQL),
    ("variance_commentary", P.VARIANCE_COMMENTARY_SQL),
    ("kpi_scorecard", P.KPI_SCORECARD_SQL),
    ("beat_miss_summary", P.BEAT_MISS_SUMMARY_SQL),
    ("variance_detail", P.VARIANCE_DETAIL_SQL),
    ("variance_cards", P.VARIANCE_CARDS_SQL),
    ("scorecard_report", P.SCORECARD_REPORT_SQL),
    ("scorecard_display", P.SCORECARD_DISPLAY_SQL),
    ("unit_economics", P.UNIT_ECONOMICS_SQL),
    ("peer_benchmark", P.PEER_BENCHMARK_SQL),
    ("guidance_accuracy", P.GUIDANCE_ACCURACY_SQL),
    ("miss_reasons", P.MISS_REASONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sample, name, sql):
    folder, con = sample
    actual = getattr(P, name)(spark, folder).toPandas()
    expected = con.execute(sql).df()
    assert_same_rows(actual, expected)
