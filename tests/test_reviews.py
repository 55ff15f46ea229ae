"""Review and planning jobs against independently written SQL over the same sample tables."""

from __future__ import annotations

import pytest
from frames import assert_same_rows

from tallyframe.plans import reviews as P
from tallyframe.sources.publish import read_published

CASES = [
    ("plan_accuracy_by_region", P.PLAN_ACCURACY_BY_REGION_SQL),
    ("weekly_action_plan", P.WEEKLY_ACTION_PLAN_SQL),
    ("next_cycle_plan", P.NEXT_CYCLE_PLAN_SQL),
    ("company_annual_review", P.COMPANY_ANNUAL_REVIEW_SQL),
    ("peer_position", P.PEER_POSITION_SQL),
    ("blended_arpu_bridge", P.BLENDED_ARPU_BRIDGE_SQL),
    ("month_end_close", P.MONTH_END_CLOSE_SQL),
    ("hub_retention", P.HUB_RETENTION_SQL),
    ("like_for_like_growth", P.LIKE_FOR_LIKE_GROWTH_SQL),
    ("plan_reset_review", P.PLAN_RESET_REVIEW_SQL),
    ("operating_income_bridge", P.OPERATING_INCOME_BRIDGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sample, name, sql):
    folder, con = sample
    assert_same_rows(getattr(P, name)(spark, folder).toPandas(), con.execute(sql).df())


def test_regional_review_matches_sql(spark, sample):
    folder, con = sample
    got = P.regional_business_review(spark, folder).toPandas()
    assert all((row.region or "no region") in row.summary and row.dominant_effect in row.summary for row in got.itertuples())
    assert_same_rows(got.drop(columns="summary"), con.execute(P.REGIONAL_BUSINESS_REVIEW_SQL).df())


def test_open_books_match_the_close(spark, sample):
    folder, _ = sample
    close = P.month_end_close(spark, folder).toPandas()
    books = read_published(spark, P.job_path(spark, P.source_tag(folder), "month_end", "open_books")).toPandas()
    for issue in ("missing", "untranslated"):
        counts = books[books["issue"] == issue].groupby("month").size()
        assert {m: n for m, n in zip(close["month"], close[issue]) if n} == counts.to_dict()
