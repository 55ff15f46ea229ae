"""Consolidation jobs against independently written SQL over the same sample tables."""

from __future__ import annotations

import pytest
from frames import assert_same_rows
from pyspark.sql import functions as F

from tallyframe.plans import consolidation as P

CASES = [
    ("gmv_ingest", P.GMV_INGEST_SQL),
    ("fx_translate", P.FX_TRANSLATE_SQL),
    ("consolidate", P.CONSOLIDATE_SQL),
    ("entity_contribution", P.ENTITY_CONTRIBUTION_SQL),
    ("scenario_grid", P.SCENARIO_GRID_SQL),
    ("fx_swing", P.FX_SWING_SQL),
    ("take_rate_sensitivity", P.TAKE_RATE_SENSITIVITY_SQL),
    ("intercompany_reconciliation", P.INTERCOMPANY_RECONCILIATION_SQL),
    ("fx_rate_gaps", P.FX_RATE_GAPS_SQL),
    ("consolidation_run", P.CONSOLIDATION_RUN_SQL),
    ("consolidation_statement", P.CONSOLIDATION_STATEMENT_SQL),
    ("fx_exposure", P.FX_EXPOSURE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sample, name, sql):
    folder, con = sample
    actual = getattr(P, name)(spark, folder).toPandas()
    expected = con.execute(sql).df()
    assert_same_rows(actual, expected)


def test_reconciliation_ties_out(spark, sample):
    folder, _ = sample
    out = P.intercompany_reconciliation(spark, folder).filter(F.col("entity_id") == "TOTAL")
    assert out.count() > 0
    assert out.agg(F.max(F.abs("tie_out"))).first()[0] < 1e-6
    shares = out.agg(F.min("share"), F.max("share")).first()
    assert shares[0] == pytest.approx(1.0) and shares[1] == pytest.approx(1.0)


def test_fx_exposure_shares_sum_to_one_hundred(spark, sample):
    folder, _ = sample
    shares = P.fx_exposure(spark, folder).groupBy("month").agg(F.sum("share_pct").alias("shares")).collect()
    assert shares
    for r in shares:
        assert r["shares"] == pytest.approx(100.0)
