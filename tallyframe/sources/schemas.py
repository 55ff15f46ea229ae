"""Declared schemas of the planning tables, as their source systems export them.

Tables are always read with these schemas, never inferred, so a changed export fails
loudly at the scan instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B, TS, DT = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
    T.DateType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


HUB_WEEKLY = _struct(
    ("entity_id", S), ("region", S), ("week_start", DT), ("week_num", I),
    ("plan_volume", D), ("plan_rate", D), ("plan_cost", D),
    ("actual_volume", D), ("actual_rate", D), ("actual_cost", D),
    ("active", B), ("loaded_at", TS),
)

HUB_ROSTER = _struct(
    ("entity_id", S), ("region", S), ("onboard_week", I), ("base_daily_capacity", I),
    ("partner_name", S), ("updated_at", TS),
)

ENTITY_GMV = _struct(
    ("entity_id", S), ("entity_name", S), ("currency", S), ("month", DT), ("gmv", D), ("reported_at", TS),
)

FX_RATES = _struct(("scenario", S), ("currency", S), ("fx_rate", D))

QUARTERS = _struct(("quarter_id", L), ("quarter", S), ("fiscal_year", I), ("period_end", S))

KPI_METRICS = _struct(("metric", S), ("unit", S), ("higher_is_better", B))

KPI_VALUES = _struct(
    ("company_id", L), ("quarter_id", L), ("metric", S), ("version", S), ("value", D), ("unit", S),
    ("submitted_at", TS),
)

VARIANCE_LOG = _struct(
    ("company_id", L), ("quarter_id", L), ("metric", S), ("status", S), ("analyst_note", S),
)

SEGMENT_SERIES = _struct(("company_id", L), ("segment", S), ("period", I), ("members", D), ("arpu", D))

FINANCIALS = _struct(
    ("company_id", L), ("period", I), ("revenue", D), ("operating_income", D), ("net_income", D),
    ("content_cost", D), ("marketing_cost", D),
)

PROJECTS = _struct(
    ("project_id", L), ("project_name", S), ("size_mw", D), ("unit_cost", D), ("yield_on_cost", D),
    ("loan_to_cost", D), ("debt_rate", D), ("discount_rate", D), ("exit_cap_rate", D),
    ("target_leverage", D), ("hold_years", I),
)

INVESTMENT_FLOWS = _struct(("investment_id", L), ("t", D), ("amount", D), ("flow_type", S))

SCHEMAS: dict[str, T.StructType] = {
    "hub_weekly": HUB_WEEKLY,
    "hub_roster": HUB_ROSTER,
    "entity_gmv": ENTITY_GMV,
    "fx_rates": FX_RATES,
    "quarters": QUARTERS,
    "kpi_metrics": KPI_METRICS,
    "kpi_values": KPI_VALUES,
    "variance_log": VARIANCE_LOG,
    "segment_series": SEGMENT_SERIES,
    "financials": FINANCIALS,
    "projects": PROJECTS,
    "investment_flows": INVESTMENT_FLOWS,
}
