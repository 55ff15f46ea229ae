"""Growth and unit-economics operators over yearly segment series and company financials.

Years are keys, not positions: the prior year is found by an equi-join on
``period − 1``, so a gap in a series gives null growth instead of comparing across the
gap. First and last values of a series are arg-min/arg-max aggregates over the period.
Shares and totals group by (company, period); nothing is summed across companies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.numeric import as_double, cagr_pct, compounded, exact, pct, round_half_up, safe_div
from tallyframe.sources.growth import TOTAL


def prior_year(df: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """Attach ``value`` of the same keys at ``period − 1`` as ``alias`` (null when that year is absent)."""
    prior = df.select(*keys, (F.col("period") + 1).alias("period"), F.col(value).alias(alias))
    return df.join(prior, [*keys, "period"], "left")


def endpoints(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per ``keys``: earliest and latest period with a non-null ``value`` and the values there."""
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.min_by(value, "period").alias("first_value"),
            F.max_by(value, "period").alias("last_value"),
        )
    )


def segment_cagr(with_totals: DataFrame) -> DataFrame:
    """Compound annual growth of members per segment (Total included) from first to last year."""
    ends = endpoints(with_totals, ["company_id", "segment"], "members")
    years = F.col("last_period") - F.col("first_period")
    return ends.select(
        "company_id",
        "segment",
        "first_period",
        "last_period",
        cagr_pct(F.col("first_value"), F.col("last_value"), years, 1).alias("cagr_pct"),
    )


def cagr_rank(series: DataFrame) -> DataFrame:
    """Segments ranked within their company by member CAGR (1 = highest; ties share a rank)."""
    cagr = segment_cagr(series.filter(F.col("members").isNotNull())).filter(F.col("cagr_pct").isNotNull())
    w = Window.partitionBy("company_id").orderBy(F.col("cagr_pct").desc())
    return cagr.select("company_id", "segment", "cagr_pct", F.rank().over(w).cast("int").alias("rank"))


def yoy_growth(financials: DataFrame, value: str = "revenue") -> DataFrame:
    """Year-over-year growth of a financial line per company; the earliest reported year is dropped."""
    rows = financials.filter(F.col(value).isNotNull()).select("company_id", "period", value)
    first = rows.groupBy("company_id").agg(F.min("period").alias("_first"))
    joined = prior_year(rows, ["company_id"], value, f"prior_{value}").join(first, "company_id")
    return joined.filter(F.col("period") > F.col("_first")).select(
        "company_id",
        "period",
        value,
        f"prior_{value}",
        pct(F.col(value).cast("decimal(24,6)") - exact(f"prior_{value}"), f"prior_{value}", 1).alias("growth_pct"),
    )


def net_adds(with_totals: DataFrame) -> DataFrame:
    """Members added versus the prior year per segment (Total included); null across a gap."""
    keys = ["company_id", "segment"]
    joined = prior_year(with_totals, keys, "members", "_prior")
    return joined.select(
        "company_id", "segment", "period", "members", as_double(exact("members") - exact("_prior")).alias("net_adds")
    )


def segment_mix(series: DataFrame) -> DataFrame:
    """Each segment's share of its company's members per year (unrounded percent)."""
    rows = series.filter(F.col("members").isNotNull())
    total = F.sum("members").over(Window.partitionBy("company_id", "period"))
    return rows.select(
        "company_id", "period", "segment", "members", safe_div(F.col("members") * 100.0, total).alias("share_pct")
    )


def share_shift(series: DataFrame) -> DataFrame:
    """Change in each segment's member share from its first to its last year, in points."""
    shares = segment_mix(series)
    ends = endpoints(shares, ["company_id", "segment"], "share_pct")
    return ends.select(
        "company_id",
        "segment",
        F.col("first_value").alias("first_share"),
        F.col("last_value").alias("last_share"),
        (F.col("last_value") - F.col("first_value")).alias("shift_points"),
    )


def margin_trend(financials: DataFrame, threshold_pct: float = 25.0) -> DataFrame:
    """Operating margin (1 dp), its change in basis points from the rounded margins, and a threshold flag."""
    margins = financials.select(
        "company_id", "period", pct("operating_income", "revenue", 1).alias("margin_pct")
    )
    joined = prior_year(margins, ["company_id"], "margin_pct", "_prior")
    return joined.select(
        "company_id",
        "period",
        "margin_pct",
        round_half_up((exact("margin_pct") - exact("_prior")) * F.lit(100), 0).alias("change_bps"),
        (F.col("margin_pct") >= threshold_pct).alias("meets_threshold"),
    )


def cost_stack(financials: DataFrame, lines: Sequence[str] = ("content_cost", "marketing_cost")) -> DataFrame:
    """Cost lines stacked per company and year: amount, running level and period total.

    Levels are running sums across the lines of one row, computed in the row itself.
    """
    amounts = [F.col(c) for c in lines]

    def running(upto: int) -> Column:
        """Sum of the reported amounts of lines 0..upto; null when none is reported."""
        parts = amounts[: upto + 1]
        total = F.lit(0.0)
        any_reported = F.lit(False)
        for p in parts:
            total = total + F.coalesce(p, F.lit(0.0))
            any_reported = any_reported | p.isNotNull()
        return F.when(any_reported, total)

    stacked = F.array(
        *[
            F.struct(
                F.lit(c).alias("line"),
                F.lit(i + 1).alias("line_order"),
                F.col(c).alias("amount"),
                running(i).alias("level"),
            )
            for i, c in enumerate(lines)
        ]
    )
    return financials.select(
        "company_id", "period", F.explode(stacked).alias("s"), running(len(lines) - 1).alias("period_total")
    ).select(
        "company_id",
        "period",
        F.col("s.line").alias("line"),
        F.col("s.line_order").alias("line_order"),
        F.col("s.amount").alias("amount"),
        F.col("s.level").alias("level"),
        "period_total",
    )


STATEMENT_LINES = ("revenue", "operating_income", "net_income", "content_cost", "marketing_cost")


def statement_pivot(
    financials: DataFrame, years: Sequence[int] = tuple(range(2019, 2026)), lines: Sequence[str] = STATEMENT_LINES
) -> DataFrame:
    """Statement lines as rows and years as columns (``y<year>``), in a fixed line order, 2 dp."""
    long = financials.select(
        "company_id",
        "period",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(line).alias("line"), F.lit(i + 1).alias("line_order"), F.col(line).alias("v"))
                    for i, line in enumerate(lines)
                ]
            )
        ).alias("s"),
    ).select("company_id", "period", "s.line", "s.line_order", round_half_up("s.v", 2).alias("v"))
    wide = long.groupBy("company_id", "line", "line_order").pivot("period", list(years)).agg(F.first("v"))
    return wide.select("company_id", "line", "line_order", *[F.col(str(y)).alias(f"y{y}") for y in years])


def peer_gap(series: DataFrame, focus: str = "NORAM") -> DataFrame:
    """Focus segment ARPU minus the unweighted mean ARPU of the other segments, per company and year."""
    is_focus = F.col("segment") == F.lit(focus)
    agg = series.groupBy("company_id", "period").agg(
        F.max(F.when(is_focus, F.col("arpu"))).alias("focus_arpu"),
        F.avg(F.when(~is_focus, exact("arpu"))).alias("_peer_mean"),
        F.count(F.when(~is_focus, F.col("arpu"))).alias("_peers"),
    )
    return agg.filter(F.col("focus_arpu").isNotNull() & (F.col("_peers") > 0)).select(
        "company_id",
        "period",
        "focus_arpu",
        as_double("_peer_mean").alias("peer_mean_arpu"),
        round_half_up(exact("focus_arpu") - F.col("_peer_mean"), 2).alias("gap"),
    )


def arpu_comparison(series: DataFrame, focus: str = "NORAM") -> DataFrame:
    """Focus ARPU as a multiple of every other segment's, with member-weighted blended ARPU."""
    is_focus = F.col("segment") == F.lit(focus)
    both = F.col("arpu").isNotNull() & F.col("members").isNotNull()
    per_year = series.groupBy("company_id", "period").agg(
        F.max(F.when(is_focus, F.col("arpu"))).alias("_focus"),
        safe_div(
            F.sum(F.when(both, F.col("arpu") * F.col("members"))), F.sum(F.when(both, F.col("members")))
        ).alias("blended_arpu"),
    ).filter(F.col("_focus").isNotNull())
    others = series.filter(~is_focus & (F.col("arpu") > 0)).select("company_id", "period", "segment", "arpu")
    return others.join(per_year, ["company_id", "period"], "inner").select(
        "company_id", "period", "segment", (F.col("_focus") / F.col("arpu")).alias("arpu_multiple"), "blended_arpu"
    )


def endpoint_change(series: DataFrame, value: str = "arpu") -> DataFrame:
    """Change from each segment's first to last reported year (2 dp), with its direction."""
    ends = endpoints(series, ["company_id", "segment"], value)
    change = round_half_up(exact("last_value") - exact("first_value"), 2)
    return ends.select(
        "company_id",
        "segment",
        F.col("first_value").alias(f"first_{value}"),
        F.col("last_value").alias(f"last_{value}"),
        change.alias("change"),
        F.when(change >= 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
    )


def revenue_per_member(financials: DataFrame, totals: DataFrame, scale: int = 1000,
                       basis: str = "ending") -> DataFrame:
    """Annual revenue per member: revenue × scale / members, whole currency units.

    ``basis="ending"`` divides by the year's ending Total members; ``basis="average"`` by
    the mean of this and the prior year's Total (null when the prior year is absent).
    """
    members = totals.select("company_id", "period", F.col("members").alias("total_members"))
    if basis == "average":
        prior = members.select("company_id", (F.col("period") + 1).alias("period"),
                               F.col("total_members").alias("_prior"))
        members = members.join(prior, ["company_id", "period"], "left").select(
            "company_id", "period", ((F.col("total_members") + F.col("_prior")) / 2.0).alias("total_members")
        )
    elif basis != "ending":
        raise ValueError(f"basis must be 'ending' or 'average', not {basis!r}")
    joined = financials.filter(F.col("revenue").isNotNull()).join(members, ["company_id", "period"])
    return joined.filter(F.col("total_members") > 0).select(
        "company_id",
        "period",
        "revenue",
        "total_members",
        round_half_up(safe_div(exact("revenue") * F.lit(scale), exact("total_members")), 0).alias(
            "revenue_per_member"
        ),
    )


def segment_leader(series: DataFrame) -> DataFrame:
    """Largest segment by members per company and year (ties to the smallest code) and lead changes."""
    leaders = (
        series.filter(F.col("members").isNotNull())
        .groupBy("company_id", "period")
        .agg(
            F.min_by("segment", F.struct(-F.col("members"), F.col("segment"))).alias("leader"),
            F.max("members").alias("leader_members"),
        )
    )
    w = Window.partitionBy("company_id").orderBy("period")
    before = F.lag("leader").over(w)
    return leaders.select(
        "company_id",
        "period",
        "leader",
        "leader_members",
        F.coalesce(before != F.col("leader"), F.lit(False)).alias("lead_changed"),
    )


def kpi_headline(long: DataFrame) -> DataFrame:
    """Per company and measure: latest value, prior-year value, growth and full-span CAGR.

    ``long`` has (company_id, measure, period, value) with non-null values.
    """
    keys = ["company_id", "measure"]
    ends = endpoints(long, keys, "value")
    prior = long.select(*keys, (F.col("period") + 1).alias("last_period"), F.col("value").alias("prior_value"))
    joined = ends.join(prior, [*keys, "last_period"], "left")
    years = F.col("last_period") - F.col("first_period")
    return joined.select(
        *keys,
        F.col("last_period").alias("latest_period"),
        F.col("last_value").alias("latest_value"),
        "prior_value",
        pct(exact("last_value") - exact("prior_value"), "prior_value", 1).alias("growth_pct"),
        cagr_pct(F.col("first_value"), F.col("last_value"), years, 1).alias("cagr_pct"),
    )


def headline_measures(financials: DataFrame, totals: DataFrame) -> DataFrame:
    """Financial lines and total members in long form (company_id, measure, period, value)."""
    lines = ("revenue", "operating_income", "net_income")
    fin = financials.select(
        "company_id",
        "period",
        F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in lines])).alias(
            "m"
        ),
    ).select("company_id", F.col("m.measure").alias("measure"), "period", F.col("m.value").alias("value"))
    members = totals.select("company_id", F.lit("members").alias("measure"), "period", F.col("members").alias("value"))
    return fin.unionByName(members).filter(F.col("value").isNotNull())


# Default bull, base and bear drivers: (scenario, yearly member growth, yearly ARPU growth).
DEFAULT_DRIVERS = (("bull", 0.15, 0.04), ("base", 0.08, 0.02), ("bear", 0.01, -0.01))


def growth_paths(rates: DataFrame) -> Column:
    """Scenarios with growth that differs by year, for ``scenario_forecast``, from (scenario, year, member_growth, arpu_growth).

    Years count from 1. Growth is compounded over the years of each scenario.
    """
    years = Window.partitionBy("scenario").orderBy("year")
    path = F.struct("scenario", F.col("year").cast("int").alias("h"), "members", "arpu")
    paths = rates.select("scenario", "year", compounded("member_growth", years).alias("members"), compounded("arpu_growth", years).alias("arpu"))
    return paths.agg(F.collect_list(path)).scalar()


def scenario_forecast(
    series: DataFrame, drivers: Sequence[tuple[str, float, float]] | Column = DEFAULT_DRIVERS, horizon: int = 5
) -> DataFrame:
    """Members, ARPU and revenue compounded forward from each segment's latest complete year.

    ``drivers`` are constant yearly rates for ``horizon`` years, or ``growth_paths``. Scenarios and years are generated
    inside each row (explode), so the forecast fans out without a join.
    """
    complete = series.filter(F.col("members").isNotNull() & F.col("arpu").isNotNull())
    base = complete.groupBy("company_id", "segment").agg(
        F.max("period").alias("base_period"),
        F.max_by("members", "period").alias("base_members"),
        F.max_by("arpu", "period").alias("base_arpu"),
    )
    if not isinstance(drivers, Column):
        drivers = F.array(*(
            F.struct(F.lit(name).alias("scenario"), F.lit(h).alias("h"), F.lit((1.0 + members) ** h).alias("members"), F.lit((1.0 + arpu) ** h).alias("arpu"))
            for name, members, arpu in drivers for h in range(1, horizon + 1)))
    fanned = base.select("*", F.explode(drivers).alias("d"))
    members, arpu = F.col("base_members") * F.col("d.members"), F.col("base_arpu") * F.col("d.arpu")
    return fanned.select(
        "company_id",
        "segment",
        F.col("d.scenario").alias("scenario"),
        (F.col("base_period") + F.col("d.h")).alias("period"),
        members.alias("members"),
        arpu.alias("arpu"),
        (members * arpu * F.lit(12.0)).alias("revenue"),
    )


def segment_profitability(series: DataFrame, financials: DataFrame) -> DataFrame:
    """Revenue, cost, profit and margin per segment and year, with a Total row per company-year.

    The company's reported revenue and operating cost (revenue − operating income) are allocated to
    segments by their share of members × ARPU, so the Total is the reported income statement. Without
    a reported revenue, members (millions) × monthly ARPU × 12 stands for it, in billions.
    Subtotals come from a rollup, so segments and totals share one aggregate.
    """
    seg = series.filter(F.col("members").isNotNull() & F.col("arpu").isNotNull()).select(
        "company_id", "period", "segment", (F.col("members") * F.col("arpu") * 12.0 / 1000.0).alias("seg_revenue")
    )
    company_rev = F.sum("seg_revenue").over(Window.partitionBy("company_id", "period"))
    costs = financials.select(
        "company_id", "period", "revenue", (F.col("revenue") - F.col("operating_income")).alias("operating_cost")
    )
    allocated = seg.join(costs, ["company_id", "period"], "left").select(
        "company_id",
        "period",
        "segment",
        F.coalesce(F.col("revenue") * safe_div(F.col("seg_revenue"), company_rev), F.col("seg_revenue")).alias("seg_revenue"),
        (F.col("operating_cost") * safe_div(F.col("seg_revenue"), company_rev)).alias("seg_cost"),
    )
    rolled = (
        allocated.rollup("company_id", "period", "segment")
        .agg(
            F.sum("seg_revenue").alias("revenue"),
            F.sum("seg_cost").alias("cost"),
            F.grouping_id().alias("_level"),
        )
        .filter(F.col("_level") <= 1)
    )
    profit = F.col("revenue") - F.col("cost")
    return rolled.select(
        "company_id",
        "period",
        F.when(F.col("_level") == 1, F.lit(TOTAL)).otherwise(F.col("segment")).alias("segment"),
        "revenue",
        "cost",
        profit.alias("profit"),
        safe_div(profit * 100.0, F.col("revenue")).alias("margin_pct"),
    )


def growth_dashboard(with_totals: DataFrame) -> DataFrame:
    """Members with totals, net adds, growth and share of the company-year Total, per segment and year."""
    keys = ["company_id", "segment"]
    joined = prior_year(with_totals, keys, "members", "_prior")
    totals = with_totals.filter(F.col("segment") == TOTAL).select(
        "company_id", "period", F.col("members").alias("_total")
    )
    joined = joined.join(totals, ["company_id", "period"], "left")
    adds = exact("members") - exact("_prior")
    return joined.select(
        "company_id",
        "segment",
        "period",
        "members",
        as_double(adds).alias("net_adds"),
        pct(adds, "_prior", 1).alias("growth_pct"),
        safe_div(F.col("members") * 100.0, F.col("_total")).alias("share_pct"),
    )
