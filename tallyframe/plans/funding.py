"""The funding plan of a building programme, from tables that the caller passes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyframe.operators import capital as I
from tallyframe.sources.publish import replace_table


def programme_funding_plan(projects: DataFrame, schedules: DataFrame, out: str) -> DataFrame:
    """Publish what all projects together draw and earn each month, and the peak funding need, under ``out``.

    ``schedules`` is published with it; it holds each project's build months and lease-up years (see
    ``operators.capital.with_schedules``) and its start month, as phase ``start`` with the month as share.
    """
    schedules = replace_table(schedules, f"{out}/schedules")
    starts = schedules.filter("phase = 'start'").selectExpr("project_id", "cast(share as int) start_month")
    months = replace_table(I.monthly_funding(I.with_schedules(projects, schedules).join(starts, "project_id")), f"{out}/months")
    replace_table(months.orderBy("cumulative_cash", "month").limit(1).selectExpr("month", "-cumulative_cash as peak_need"), f"{out}/peak_need")
    return months
