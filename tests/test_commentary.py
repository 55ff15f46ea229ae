"""Reasons in analysts' notes. The notes are made up for the tests."""

from __future__ import annotations

from tallyframe.operators import commentary as N


def test_reasons_are_split_cleaned_and_counted_once(spark):
    notes = {
        "Churn rose; churn  ROSE (see p. 4;\nnot final).\nCost of v2.5 launch": ["churn rose", "cost of v2.5 launch"],
        " ; . ": [], "": [], "Late launch.": ["late launch"], "An open (bracket; stays": ["an open (bracket", "stays"],
    }
    frame = spark.createDataFrame([(k,) for k in notes] + [(None,)], "note string")
    got = {r[0]: r[1] for r in frame.select("note", N.stated_reasons("note")).collect()}
    assert got == {**notes, None: []}


def test_lift_compares_with_all_rows_of_the_metric(spark):
    rows = [(1, " Churn", "Below", "Late launch"), (1, " Churn", "Below", "Late launch"), (2, "churn", "Beat", None),
            (3, "churn", None, "Late launch"), (4, "fees", "beat", "Late launch")]
    log = spark.createDataFrame(rows, "company_id long, metric string, status string, analyst_note string")
    got = {r["metric"]: r for r in N.miss_reasons(N.reason_counts(log)).collect()}
    assert (got["churn"]["mentions"], got["churn"]["miss_pct"], got["churn"]["lift"]) == (1, 100.0, 2.0)
    assert got["fees"]["miss_pct"] == 0.0 and got["fees"]["lift"] is None
