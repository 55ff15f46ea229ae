"""Physical plans of every job: no Python evaluation, no cross joins, filters and columns pushed."""

from __future__ import annotations

import inspect

import pytest

from samples import data_dir
from tallyframe.plans import capital, consolidation, growth, hub, reviews, scorecard

JOBS = {
    name: fn
    for mod in (hub, scorecard, growth, consolidation, capital, reviews)
    for name, fn in inspect.getmembers(mod, inspect.isfunction)
    if fn.__module__ == mod.__name__ and not name.startswith("_")
}
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_is_jvm_only_without_cross_joins(spark, name):
    plan = physical_plan(JOBS[name](spark, data_dir("sf0.001")))
    found = [node for node in FORBIDDEN if node in plan]
    assert not found, f"{name}: {found}"


def weekly_scans(df) -> int:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum("Relation" in line and "week_num" in line for line in plan.splitlines())


@pytest.mark.parametrize("name", ["churn_impact", "plan_accuracy", "variance_alerts", "lifecycle_status"])
def test_hub_views_read_the_weekly_fact_once(spark, name):
    assert weekly_scans(getattr(hub, name)(spark, data_dir("sf0.001"))) == 1


@pytest.mark.parametrize("name", ["worst_variance_hubs", "regional_worst_variance_hubs", "variance_concentration"])
def test_trailing_views_use_the_stored_hub_sums(spark, name):
    assert weekly_scans(getattr(hub, name)(spark, data_dir("sf0.001"))) == 0


def test_scans_prune_columns_and_push_filters(spark):
    plan = physical_plan(hub.variance_bridge_weekly(spark, data_dir("sf0.001")))
    assert "region" not in plan.split("ReadSchema:")[1].split("\n")[0]
    plan = physical_plan(scorecard.kpi_variance(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(quarter_id)" in plan or "PushedFilters: [IsNotNull(company_id)" in plan


def test_weekly_plan_is_not_broadcast(spark):
    """The plan has a row per hub and week, many times the roster: no task may hold it whole."""
    plan = physical_plan(hub.constrained_actuals(spark, data_dir("sf0.001")))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
