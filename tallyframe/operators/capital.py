"""Capital budgeting: project sizing, NOI ramp, debt coverage, NPV and IRR.

A project's schedule is generated from its own row (``sequence(0, hold_years)``), so
per-project cash flows, NPV and IRR are expressions over a small in-row array and need
no shuffle. The IRR solver is bisection inside one ``aggregate`` expression: the plan
does not grow with the number of steps and every project in the table is solved in the
same pass.

Dated flows of existing investments arrive as rows, and one investment may hold a very
large share of them, so those are never collected per investment. Their NPV is a plain
grouped sum; for their IRR, flows are kept as arrays of bounded length, and each pass sums the
arrays' values at a grid of rates and narrows every investment's bracket to the first
sub-interval with a sign change.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.numeric import safe_div
from tallyframe.sources.publish import ensure_checkpoint_dir

# NOI ramp while the building leases up: share of stabilised NOI in years 1 and 2, then 1.
RAMP_FACTORS = (0.40, 0.85)
# Construction draw curve: months 1 to 22, weight min(month, 24 − month), peaking in month 12.
BUILD_MONTHS = 22
COVENANT_DSCR = 1.5
IRR_LOW, IRR_HIGH = -0.99, 10.0
BISECTION_STEPS = 40


#: Shares of stabilised NOI in the first years, then 1: the same for all projects, or an array column.
Ramp = Sequence[float] | Column


def with_schedules(projects: DataFrame, schedules: DataFrame) -> DataFrame:
    """Give projects schedules of their own, as array columns ``ramp`` and ``curve``, which the operators then follow.

    ``schedules`` has columns project_id, phase, step (from 1) and share. Phase ``lease_up`` holds the share of stabilised
    NOI in each of the first years, ``build`` the weight of each construction month. Missing steps count as
    1 and 0; projects without a phase keep the default.
    """

    def steps(phase: str, missing: float) -> Column:
        mine = F.when(F.col("phase") == phase, F.struct("step", "share"))
        by_step = F.map_from_entries(F.array_distinct(F.collect_list(mine)))
        last = F.max(F.when(F.col("phase") == phase, F.col("step")))
        return F.when(last >= 1, F.transform(F.sequence(F.lit(1), last), lambda i: F.coalesce(F.try_element_at(by_step, i), F.lit(missing))))

    arrays = schedules.groupBy("project_id").agg(steps("lease_up", 1.0).alias("ramp"), steps("build", 0.0).alias("curve"))
    return projects.join(arrays, "project_id", "left")


def ramp_of(projects: DataFrame) -> Ramp:
    """The projects' own ramps where they have any, else the default."""
    return F.coalesce("ramp", F.array(*map(F.lit, RAMP_FACTORS))) if "ramp" in projects.columns else RAMP_FACTORS


def ramp_factor(year: Column, ramp: Ramp = RAMP_FACTORS) -> Column:
    if isinstance(ramp, Column):
        return F.coalesce(F.get(ramp, year.cast("int") - 1), F.lit(1.0))
    f = F.lit(1.0)
    for i, v in reversed(list(enumerate(ramp, start=1))):
        f = F.when(year == i, F.lit(v)).otherwise(f)
    return f


def years_between(first: int, last: Column) -> Column:
    """Years ``first`` to ``last`` as an array; empty when ``last`` is below ``first``."""
    return F.when(last >= first, F.sequence(F.lit(first), last)).otherwise(F.array().cast("array<int>"))


def capex(p: str = "") -> Column:
    return F.col(f"{p}size_mw") * F.col(f"{p}unit_cost")


def stabilised_noi(yield_on_cost: Column | None = None) -> Column:
    return capex() * (F.col("yield_on_cost") if yield_on_cost is None else yield_on_cost)


def project_sizing(projects: DataFrame) -> DataFrame:
    return projects.select("project_id", capex().alias("capex"), stabilised_noi().alias("stabilised_noi"))


def capex_phasing(projects: DataFrame, months: int = BUILD_MONTHS) -> DataFrame:
    """Monthly and cumulative construction draws along each project's own curve, else the S-curve; the last month sums to capex."""
    weights = [min(m, months + 2 - m) for m in range(1, months + 1)]
    shares = F.array(*(
        F.struct(F.lit(m).alias("month"), F.lit(w / sum(weights)).alias("share"), F.lit(sum(weights[:m]) / sum(weights)).alias("so_far"))
        for m, w in enumerate(weights, 1)))
    if "curve" in projects.columns:
        def drawn(until: Column) -> Column:
            return F.aggregate(F.slice("curve", 1, until), F.lit(0.0), lambda total, weight: total + weight)

        total = drawn(F.size("curve"))
        shares = F.coalesce(F.transform("curve", lambda weight, i: F.struct(
            (i + 1).alias("month"), (weight / total).alias("share"), (drawn(i + 1) / total).alias("so_far"))), shares)
    rows = projects.select("project_id", capex().alias("capex"), F.explode(shares).alias("c")).filter(F.col("capex").isNotNull())
    return rows.select(
        "project_id",
        F.col("c.month").alias("month"),
        (F.col("capex") * F.col("c.share")).alias("draw"),
        (F.col("capex") * F.col("c.so_far")).alias("cumulative_draw"),
    )


def noi_ramp(projects: DataFrame) -> DataFrame:
    year = F.explode(years_between(1, F.col("hold_years"))).alias("year")
    years = projects.select("*", year).withColumn("factor", ramp_factor(F.col("year"), ramp_of(projects)))
    return years.select("project_id", "year", "factor", (stabilised_noi() * F.col("factor")).alias("noi"))


def _dscr_years(stab: Column, interest: Column, hold: Column, ramp: Ramp) -> Column:
    """Coverage ratios for years 1 to hold − 1 (the exit year has none), null when interest is 0."""
    return F.transform(
        F.sequence(F.lit(1), hold - 1), lambda y: safe_div(stab * ramp_factor(y, ramp), interest)
    )


def min_dscr(stab: Column, interest: Column, hold: Column, ramp: Ramp = RAMP_FACTORS) -> Column:
    years = _dscr_years(stab, interest, hold, ramp)
    return F.when(hold >= 2, F.array_min(F.filter(years, lambda x: x.isNotNull())))


def debt_coverage(projects: DataFrame, covenant: float = COVENANT_DSCR) -> DataFrame:
    """Interest-only debt, yearly DSCR, minimum DSCR against the covenant, and leverage measures."""
    ramp = ramp_of(projects)
    base = projects.select(
        "*",
        stabilised_noi().alias("_stab"),
        (capex() * F.col("loan_to_cost")).alias("debt"),
        (capex() * F.col("loan_to_cost") * F.col("debt_rate")).alias("interest"),
    )
    least = min_dscr(F.col("_stab"), F.col("interest"), F.col("hold_years"), ramp)
    base = base.withColumn("min_dscr", least)
    years = base.select("*", F.explode(years_between(1, F.col("hold_years"))).alias("year"))
    noi = F.col("_stab") * ramp_factor(F.col("year"), ramp)
    return years.select(
        "project_id",
        "year",
        noi.alias("noi"),
        "debt",
        "interest",
        F.when(F.col("year") < F.col("hold_years"), safe_div(noi, F.col("interest"))).alias("dscr"),
        "min_dscr",
        (F.col("min_dscr") < covenant).alias("covenant_breach"),
        safe_div(F.col("debt"), F.col("_stab")).alias("debt_to_noi"),
        (F.col("target_leverage") * F.col("_stab")).alias("debt_capacity"),
    )


def unlevered_flows(capex_: Column, stab: Column, exit_cap: Column, hold: Column, ramp: Ramp = RAMP_FACTORS) -> Column:
    """In-row cash-flow array of struct(t, amount): −capex at 0, ramped NOI, the sale at exit."""
    sale = safe_div(stab, exit_cap)

    def amount(t: Column) -> Column:
        noi = stab * ramp_factor(t, ramp)
        return F.when(t == 0, -capex_).when(t == hold, noi + sale).otherwise(noi)

    return F.transform(years_between(0, hold), lambda t: F.struct(t.alias("t"), amount(t).alias("amount")))


def levered_flows(capex_: Column, stab: Column, exit_cap: Column, hold: Column, debt: Column,
                  interest: Column) -> Column:
    """Equity flows: −capex + debt at 0, NOI − interest each year, sale − debt at exit."""
    sale = safe_div(stab, exit_cap)

    def amount(t: Column) -> Column:
        carry = stab * ramp_factor(t) - interest
        return F.when(t == 0, debt - capex_).when(t == hold, carry + sale - debt).otherwise(carry)

    return F.transform(years_between(0, hold), lambda t: F.struct(t.alias("t"), amount(t).alias("amount")))


def npv_of(flows: Column, rate: Column) -> Column:
    """Σ amount / (1 + rate)^t over an in-row flow array (t = 0 undiscounted)."""
    return F.aggregate(
        flows, F.lit(0.0), lambda acc, x: acc + x["amount"] / F.pow(F.lit(1.0) + rate, x["t"].cast("double"))
    )


def annuity(rate: Column, years: Column) -> Column:
    """Σ over y = 1..years of (1 + rate)^−y, the present value of 1 a year; ``years`` at rate 0."""
    discount = F.pow(F.lit(1.0) + rate, -years.cast("double"))
    return F.when(years < 1, F.lit(0.0)).when(F.abs(rate) < 1e-12, years.cast("double")).otherwise(
        (F.lit(1.0) - discount) / rate
    )


def schedule_npv(capex_: Column, stab: Column, exit_cap: Column, hold: Column, rate: Column,
                 debt: Column | None = None, interest: Column | None = None,
                 ramp: Ramp = RAMP_FACTORS) -> Column:
    """NPV at ``rate`` of the project schedule in closed form, O(1) per rate.

    Unlevered: −capex + stabilised NOI × (annuity − ramp shortfall of the first years)
    + sale at exit. With ``debt`` and ``interest``, the equity schedule instead: debt drawn
    at 0, interest every year, principal repaid at exit. Equal to ``npv_of`` over the
    explicit flows of ``unlevered_flows`` / ``levered_flows``.
    """
    growth = F.lit(1.0) + rate
    shortfall = F.lit(0.0)
    if isinstance(ramp, Column):
        years = F.transform(F.slice(ramp, 1, F.greatest(hold, F.lit(0))), lambda factor, i: (1.0 - factor) * F.pow(growth, -(i + 1).cast("double")))
        shortfall, ramp = F.aggregate(years, F.lit(0.0), lambda total, x: total + x), ()
    for year, factor in enumerate(ramp, start=1):
        shortfall = shortfall + F.when(hold >= year, F.lit(1.0 - factor) * F.pow(growth, F.lit(-float(year)))).otherwise(
            F.lit(0.0)
        )
    at_exit = F.when(hold >= 1, F.pow(growth, -hold.cast("double"))).otherwise(F.lit(0.0))
    value = -capex_ + stab * (annuity(rate, hold) - shortfall) + safe_div(stab, exit_cap) * at_exit
    if debt is not None:
        value = value + debt - interest * annuity(rate, hold) - debt * at_exit
    return value


def bisect(npv_at: Callable[[Column], Column], low: float = IRR_LOW, high: float = IRR_HIGH,
           steps: int = BISECTION_STEPS) -> Column:
    """The rate in [low, high] where ``npv_at(rate)`` is zero, by bisection; null without a sign change.

    The iteration is one ``aggregate`` over a fixed sequence, so the plan does not grow
    with the step count. After 40 halvings the bracket is about 1e-11 wide.
    """
    f_low = npv_at(F.lit(low))
    f_high = npv_at(F.lit(high))
    start = F.struct(F.lit(low).alias("lo"), F.lit(high).alias("hi"), f_low.alias("flo"))

    def step(s: Column, _i: Column) -> Column:
        mid = (s["lo"] + s["hi"]) / 2.0
        f_mid = npv_at(mid)
        same_side = F.signum(f_mid) == F.signum(s["flo"])
        return F.when(same_side, F.struct(mid.alias("lo"), s["hi"].alias("hi"), f_mid.alias("flo"))).otherwise(
            F.struct(s["lo"].alias("lo"), mid.alias("hi"), s["flo"].alias("flo"))
        )

    solved = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, lambda s: (s["lo"] + s["hi"]) / 2.0)
    bracketed = F.signum(f_low) * F.signum(f_high) <= 0
    return F.when(bracketed, F.when(f_low == 0, F.lit(low)).when(f_high == 0, F.lit(high)).otherwise(solved))


def _project_flows(projects: DataFrame, yield_col: Column | None = None, cap_col: Column | None = None) -> Column:
    stab = stabilised_noi(yield_col)
    return unlevered_flows(capex(), stab, F.col("exit_cap_rate") if cap_col is None else cap_col,
                           F.col("hold_years"), ramp_of(projects))


def _project_npv_at(projects: DataFrame, yield_col: Column | None = None, cap_col: Column | None = None):
    stab = stabilised_noi(yield_col)
    cap = F.col("exit_cap_rate") if cap_col is None else cap_col
    return lambda r: schedule_npv(capex(), stab, cap, F.col("hold_years"), r, ramp=ramp_of(projects))


def project_cash_flows(projects: DataFrame) -> DataFrame:
    return projects.select("project_id", F.explode(_project_flows(projects)).alias("f")).select(
        "project_id", F.col("f.t").alias("t"), F.col("f.amount").alias("amount")
    )


def project_npv(projects: DataFrame) -> DataFrame:
    return projects.select("project_id", _project_npv_at(projects)(F.col("discount_rate")).alias("npv"))


def parallelism(df: DataFrame) -> int:
    """Tasks for CPU-heavy work: the configured shuffle partitions, which follow the data's size, but at least one a core."""
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition rows over the cluster's cores before CPU-heavy per-row solving.

    Small tables arrive in one file and one task; an explicit repartition (which adaptive
    execution does not coalesce back) lets every core solve its share.
    """
    return df.repartition(parallelism(df), key)


def project_irr(projects: DataFrame) -> DataFrame:
    rows = spread(projects, "project_id")
    return rows.select("project_id", bisect(_project_npv_at(projects)).alias("irr"), "discount_rate").select(
        "project_id",
        "irr",
        (F.col("irr") - F.col("discount_rate")).alias("spread"),
        (F.col("irr") >= F.col("discount_rate")).alias("clears_hurdle"),
    )


# One driver moved at a time: (driver, delta added to that project input).
DEFAULT_SHOCKS = (
    ("yield_on_cost", -0.02), ("yield_on_cost", -0.01), ("yield_on_cost", 0.0), ("yield_on_cost", 0.01),
    ("yield_on_cost", 0.02),
    ("exit_cap_rate", -0.01), ("exit_cap_rate", -0.005), ("exit_cap_rate", 0.0), ("exit_cap_rate", 0.005),
    ("exit_cap_rate", 0.01),
)


def return_sensitivity(projects: DataFrame, shocks: Sequence[tuple[str, float]] = DEFAULT_SHOCKS) -> DataFrame:
    """IRR and NPV per project with one driver moved at a time; shocks fan out inside each row."""
    cases = F.array(*[F.struct(F.lit(d).alias("driver"), F.lit(float(v)).alias("delta")) for d, v in shocks])
    fanned = spread(projects.select("*", F.explode(cases).alias("s")), "project_id")

    def moved(name: str) -> Column:
        return F.col(name) + F.when(F.col("s.driver") == name, F.col("s.delta")).otherwise(F.lit(0.0))

    npv_at = _project_npv_at(projects, moved("yield_on_cost"), moved("exit_cap_rate"))
    return fanned.select(
        "project_id",
        F.col("s.driver").alias("driver"),
        F.col("s.delta").alias("delta"),
        bisect(npv_at).alias("irr"),
        npv_at(F.col("discount_rate")).alias("npv"),
    )


def levered_returns(projects: DataFrame) -> DataFrame:
    debt = capex() * F.col("loan_to_cost")
    interest = debt * F.col("debt_rate")

    def npv_at(r: Column) -> Column:
        return schedule_npv(capex(), stabilised_noi(), F.col("exit_cap_rate"), F.col("hold_years"), r, debt, interest,
                            ramp_of(projects))

    rows = spread(projects, "project_id")
    return rows.select("project_id", (capex() - debt).alias("equity"), bisect(npv_at).alias("levered_irr"))


# Lease-up cases: share of stabilised NOI in the first years, then 1.
LEASE_UPS = {
    "base": RAMP_FACTORS,
    "delay_1": (0.0, *RAMP_FACTORS),
    "delay_2": (0.0, 0.0, *RAMP_FACTORS),
    "half_pace": tuple(f for f in RAMP_FACTORS for _ in range(2)),
}


def lease_up_sensitivity(projects: DataFrame, cases: Mapping[str, Sequence[float]] = LEASE_UPS) -> DataFrame:
    """NPV, IRR and least debt coverage per project and lease-up case; the first case is the base of ``irr_change``."""
    interest = capex() * F.col("loan_to_cost") * F.col("debt_rate")

    def case(name: str, ramp: Sequence[float]) -> Column:
        def npv_at(r: Column) -> Column:
            return schedule_npv(capex(), stabilised_noi(), F.col("exit_cap_rate"), F.col("hold_years"), r, ramp=ramp)

        least = min_dscr(stabilised_noi(), interest, F.col("hold_years"), ramp)
        return F.struct(F.lit(name).alias("lease_up"), npv_at(F.col("discount_rate")).alias("npv"),
                        bisect(npv_at).alias("irr"), least.alias("min_dscr"))

    solved = spread(projects, "project_id").select("project_id", F.array(*(case(*c) for c in cases.items())).alias("cases"))
    return solved.select("project_id", F.col("cases")[0]["irr"].alias("_base"), F.explode("cases").alias("c")).select(
        "project_id", "c.lease_up", "c.npv", "c.irr", (F.col("c.irr") - F.col("_base")).alias("irr_change"), "c.min_dscr")


# Weights of the monthly construction draws, by curve.
DRAW_CURVES = {
    "s_curve": tuple(min(m, BUILD_MONTHS + 2 - m) for m in range(1, BUILD_MONTHS + 1)),
    "straight": (1,) * BUILD_MONTHS,
}


def phased_build_returns(projects: DataFrame, curves: Mapping[str, Sequence[float]] = DRAW_CURVES) -> DataFrame:
    """NPV and IRR per project and draw curve, with capex drawn monthly and income counted from delivery."""

    def case(name: str, weights: Sequence[float]) -> Column:
        shares = F.array(*(F.lit(w / sum(weights)) for w in weights))

        def npv_at(r: Column) -> Column:
            month = F.pow(F.lit(1.0) + r, F.lit(-1 / 12))
            start = F.struct(F.lit(0.0).alias("value"), month.alias("discount"), month.alias("month"))
            drawn = F.aggregate(shares, start, lambda s, share: F.struct(
                (s["value"] + share * s["discount"]).alias("value"), (s["discount"] * s["month"]).alias("discount"),
                s["month"].alias("month")), lambda s: s["value"])
            operating = schedule_npv(F.lit(0.0), stabilised_noi(), F.col("exit_cap_rate"), F.col("hold_years"), r)
            return operating * F.pow(F.lit(1.0) + r, F.lit(-len(weights) / 12)) - capex() * drawn

        return F.struct(F.lit(name).alias("curve"), npv_at(F.col("discount_rate")).alias("npv"), bisect(npv_at).alias("irr"))

    solved = spread(projects, "project_id").select("project_id", F.explode(F.array(*(case(*c) for c in curves.items()))).alias("c"))
    return solved.select("project_id", "c.curve", "c.npv", "c.irr")


def monthly_funding(projects: DataFrame) -> DataFrame:
    """Draws, income and sales of all projects together, month by month, with the cash position so far.

    Each project has its own ``start_month``, ``curve`` and ``ramp`` (see ``with_schedules``): construction is drawn from the start
    month on, then income follows for ``hold_years``, with the sale in the last month. Projects that lack an input are left
    out. Months without flows have a row too, up to the last flow.
    """
    income = stabilised_noi()
    sale = safe_div(income, F.col("exit_cap_rate"))
    rows = projects.filter(capex().isNotNull() & sale.isNotNull() & F.col("start_month").isNotNull()).select(
        "start_month", "hold_years", capex().alias("capex"), income.alias("income"), sale.alias("sale"),
        F.size("curve").alias("built"), "curve", ramp_of(projects).alias("ramp"),
        F.aggregate("curve", F.lit(0.0), lambda total, weight: total + weight).alias("weights"))
    n, months = F.col("n"), F.col("built") + 12 * F.col("hold_years")
    flows = rows.select("*", F.explode(F.when(months >= 1, F.sequence(F.lit(1), months))).alias("n"))
    building = n <= F.col("built")
    year = F.ceil((n - F.col("built")) / F.lit(12))
    flows = flows.select(
        (F.col("start_month") + n - 1).alias("month"), building.alias("building"),
        F.when(building, F.col("capex") * F.get("curve", n - 1) / F.col("weights")).otherwise(0.0).alias("draw"),
        F.when(~building, F.col("income") * ramp_factor(year, F.col("ramp")) / 12).otherwise(0.0).alias("noi"),
        F.when(n == months, F.col("sale")).otherwise(0.0).alias("sale"))
    by_month = flows.groupBy("month").agg(F.count_if("building").alias("building"), *(F.sum(c).alias(c) for c in ("draw", "noi", "sale")))
    whole = by_month.agg(F.max("month").alias("last")).select(F.explode(F.sequence(F.lit(1), F.col("last"))).alias("month"))
    net = F.col("noi") + F.col("sale") - F.col("draw")
    return whole.join(by_month, "month", "left").fillna(0).select(
        F.col("month").cast("int").alias("month"), "building", "draw", "noi", "sale", net.alias("net_cash"),
        F.sum(net).over(Window.orderBy("month")).alias("cumulative_cash"))  # a row for each month


UNDERWRITING_INPUTS = (
    "size_mw", "unit_cost", "yield_on_cost", "loan_to_cost", "debt_rate", "discount_rate", "exit_cap_rate",
    "hold_years",
)


def complete_projects(projects: DataFrame) -> DataFrame:
    """Projects whose underwriting assumptions are all present."""
    return projects.filter(_complete())


def _complete() -> Column:
    complete = F.lit(True)
    for c in UNDERWRITING_INPUTS:
        complete = complete & F.col(c).isNotNull()
    return complete


def underwriting(projects: DataFrame, covenant: float = COVENANT_DSCR) -> tuple[DataFrame, DataFrame]:
    """Validated projects' returns (capex, NOI, NPV, IRR, coverage, hurdle) and the quarantine."""
    complete = _complete()
    good = spread(projects.filter(complete), "project_id")
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in UNDERWRITING_INPUTS]), lambda x: x.isNotNull()
    )
    rejected = projects.filter(~complete).select(
        "*", F.lit("missing_assumptions").alias("reason"), F.array_join(missing, ",").alias("missing")
    )
    interest = capex() * F.col("loan_to_cost") * F.col("debt_rate")
    least = min_dscr(stabilised_noi(), interest, F.col("hold_years"), ramp_of(projects))
    npv_at = _project_npv_at(projects)
    out = good.select(
        "project_id",
        capex().alias("capex"),
        stabilised_noi().alias("stabilised_noi"),
        npv_at(F.col("discount_rate")).alias("npv"),
        bisect(npv_at).alias("irr"),
        least.alias("min_dscr"),
        "discount_rate",
    ).select(
        "project_id", "capex", "stabilised_noi", "npv", "irr", "min_dscr",
        (F.col("min_dscr") < covenant).alias("covenant_breach"),
        (F.col("irr") >= F.col("discount_rate")).alias("clears_hurdle"),
    )
    return out, rejected


# ---- dated flows of existing investments ---------------------------------------------


def clean_flows(flows: DataFrame) -> DataFrame:
    """Distinct flows (rows equal in investment_id, t and flow_type are copies)."""
    return flows.dropDuplicates(["investment_id", "t", "flow_type"])


def investment_npv(flows: DataFrame, rate: float = 0.085) -> DataFrame:
    """NPV at a portfolio rate per investment, with counts of used flows and null amounts."""
    distinct = clean_flows(flows)
    has = F.col("amount").isNotNull()
    return distinct.groupBy("investment_id").agg(
        F.count_if(has).alias("n_flows"),
        F.count_if(~has).alias("null_amounts"),
        F.coalesce(F.sum(F.col("amount") / F.pow(F.lit(1.0 + rate), F.col("t"))), F.lit(0.0)).alias("npv"),
    )


#: Dates that one row may hold as an array.
PIECE_DATES = 1024


def flow_pieces(netted: DataFrame) -> DataFrame:
    """Net flows as arrays sorted by time: (investment_id, piece, flows), at most ``PIECE_DATES`` in a row.

    Rows are range-partitioned, so pieces follow each other in time and a long schedule spans several tasks.
    """
    ranged = netted.repartitionByRange(parallelism(netted), "investment_id", "t").sortWithinPartitions("investment_id", "t")
    piece = F.floor(F.monotonically_increasing_id() / F.lit(PIECE_DATES))
    return ranged.withColumn("piece", piece).groupBy("investment_id", "piece").agg(_schedule())


def _schedule() -> Column:
    return F.sort_array(F.collect_list(F.struct("t", "amount"))).alias("flows")


def _signs() -> Column:
    """Signs of a row's nonzero flows in order of time."""
    return F.filter(F.transform("flows", lambda x: F.signum(x["amount"])), lambda s: s != 0)


def _flips(signs: str) -> Column:
    flips = F.zip_with(F.slice(signs, 2, PIECE_DATES), F.slice(signs, 1, F.greatest(F.size(signs) - 1, F.lit(0))), lambda now, before: now != before)
    return F.size(F.filter(flips, lambda flip: flip))


def _value(rate: Column, horizon: Column) -> Column:
    """NPV of a row's flows; below a rate of zero seen from the last date, which keeps the sign and can't overflow."""

    def seen_from(date: Column) -> Column:
        return F.aggregate("flows", F.lit(0.0), lambda total, x: total + x["amount"] * F.pow(F.lit(1.0) + rate, date - x["t"]))

    return F.when(rate < 0, seen_from(horizon)).otherwise(seen_from(F.lit(0.0)))


def sign_changes(pieces: DataFrame) -> DataFrame:
    """Sign changes of each investment's nonzero net flows: those inside its pieces and those between them."""
    ends = pieces.select("investment_id", "piece", _signs().alias("s")).filter(F.size("s") > 0)
    across = Window.partitionBy("investment_id").orderBy("piece")
    edge = F.lag(F.element_at("s", -1)).over(across) != F.col("s")[0]
    return ends.withColumn("_edge", F.coalesce(edge, F.lit(False)).cast("int")).groupBy("investment_id").agg(
        F.sum(_flips("s") + F.col("_edge")).cast("int").alias("sign_changes"))


def irr_by_grid(pieces: DataFrame, points: int = 32, passes: int = 5, low: float = IRR_LOW, high: float = IRR_HIGH) -> DataFrame:
    """IRR of schedules of several pieces by grid refinement; null without a bracket.

    Each pass values every piece inside its row at ``points + 1`` rates of the investment's bracket, sums the pieces'
    values and keeps the first cell whose ends differ in sign. Five passes of 32 narrow [−0.99, 10] to
    less than 1e-6, where the curve is straight enough to interpolate the root.
    """
    cells = F.sequence(F.lit(0), F.lit(points))
    bracket = pieces.groupBy("investment_id").agg(F.max(F.element_at("flows", -1)["t"]).alias("horizon")).select(
        "investment_id", "horizon", F.lit(low).alias("lo"), F.lit((high - low) / points).alias("width"))
    for _ in range(passes):
        values = F.transform(cells, lambda cell: _value(F.col("lo") + F.col("width") * cell, F.col("horizon")))
        curve = pieces.join(bracket, "investment_id").select("investment_id", "horizon", "lo", "width", values.alias("c"))
        curve = curve.groupBy("investment_id", "horizon", "lo", "width").agg(F.array(*(F.sum(F.col("c")[k]) for k in range(points + 1))).alias("c"))
        curve = curve.filter(F.signum(F.col("c")[0]) * F.signum(F.col("c")[points]) <= 0)
        first = F.array_position(F.zip_with(F.slice("c", 1, points), F.slice("c", 2, points), lambda x, y: F.signum(x) * F.signum(y) <= 0), True)
        found = curve.withColumn("cell", first.cast("int") - 1)
        bracket = found.select("investment_id", "horizon", (F.col("lo") + F.col("width") * F.col("cell")).alias("lo"),
                               (F.col("width") / points).alias("width"))
    ends = [F.element_at("c", F.col("cell") + i) for i in (1, 2)]
    share = F.coalesce(safe_div(ends[0], ends[0] - ends[1]), F.lit(0.0))
    return found.select("investment_id", (F.col("lo") + F.col("width") * (F.col("cell") + share)).alias("irr"))


def investment_irr(flows: DataFrame) -> DataFrame:
    """IRR of every investment, with its sign changes and a flag for possibly several roots.

    Flows are kept as arrays of bounded length, each valued inside its row. A schedule that fits one is solved there; the
    pieces of a longer one stay apart, and only their values are summed.
    """
    ensure_checkpoint_dir(flows.sparkSession)
    netted = clean_flows(flows).groupBy("investment_id", "t").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount")).checkpoint()
    sizes = netted.groupBy("investment_id").count()
    long = sizes.filter(F.col("count") > PIECE_DATES).select("investment_id").checkpoint()
    several = not long.isEmpty()

    short = netted.join(long, "investment_id", "left_anti") if several else netted
    rows = spread(short.groupBy("investment_id").agg(_schedule()), "investment_id").withColumn("s", _signs())
    solved = rows.select("investment_id", _flips("s").alias("sign_changes"),
                         bisect(lambda rate: _value(rate, F.element_at("flows", -1)["t"])).alias("irr"))
    if several:
        pieces = flow_pieces(netted.join(long, "investment_id", "left_semi")).checkpoint()
        pieced = long.join(sign_changes(pieces), "investment_id", "left").join(irr_by_grid(pieces), "investment_id", "left")
        solved = solved.unionByName(pieced.fillna(0, ["sign_changes"]))
    n = F.col("sign_changes")
    return solved.select("investment_id", n, F.when(n > 0, F.col("irr")).alias("irr"), (n > 1).alias("multiple_roots_possible"))


def covenant_headroom(projects: DataFrame, covenant: float = COVENANT_DSCR) -> DataFrame:
    """Per project and covered year: how far NOI can fall before coverage breaks the covenant.

    ``headroom`` = NOI − covenant × interest (negative when already in breach) and
    ``headroom_pct`` = headroom / NOI. Years 1 to hold − 1 are covered (the exit year is
    not); projects without interest have no coverage test and no rows.
    """
    base = projects.select(
        "project_id",
        "hold_years",
        stabilised_noi().alias("_stab"),
        (capex() * F.col("loan_to_cost") * F.col("debt_rate")).alias("interest"),
    ).filter(F.col("interest") > 0)
    years = base.select("*", F.explode(years_between(1, F.col("hold_years") - 1)).alias("year"))
    noi = F.col("_stab") * ramp_factor(F.col("year"))
    headroom = noi - F.lit(covenant) * F.col("interest")
    return years.select(
        "project_id",
        "year",
        noi.alias("noi"),
        "interest",
        (noi / F.col("interest")).alias("dscr"),
        headroom.alias("headroom"),
        safe_div(headroom, noi).alias("headroom_pct"),
    )
