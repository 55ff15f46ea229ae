"""Column helpers for money arithmetic: exact sums, guarded ratios and half-up rounding.

Every helper returns a Column built from built-in Spark SQL expressions, so it stays
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Stored money, volumes and rates carry at most a handful of decimals; six decimal
# places hold every one of them exactly, and 24 digits leave room for any amount.
EXACT = "decimal(24,6)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: str | Column) -> Column:
    """A stored double as an exact decimal (its shortest decimal representation).

    NaN and infinities, which have no decimal value, become null instead of failing the job.
    """
    return col_(c).try_cast(EXACT)


def exact_sum(c: str | Column) -> Column:
    """Order-independent sum of stored values, as a decimal."""
    return F.sum(exact(c))


def as_double(c: str | Column) -> Column:
    return col_(c).cast("double")


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is null or zero (never an error under ANSI mode)."""
    return F.try_divide(col_(num), col_(den))


# Computed doubles are first fixed to ten decimal places, so float noise far below a cent
# (612.9499999999999 for 612.95) cannot turn an exact tie into a round-down.
ROUNDING_GUARD = "decimal(38,10)"


def round_half_up(c: str | Column, scale: int = 0) -> Column:
    """Round half away from zero to ``scale`` decimals, as a double.

    The value is taken at ten decimal places first (see ``ROUNDING_GUARD``); decimal
    inputs that are already exact round exactly.
    """
    return F.round(col_(c).try_cast(ROUNDING_GUARD), scale).cast("double")


def money_pct(num: Column, den: Column) -> Column:
    """100 × num / den of exact money sums, rounded half-up to 2 decimals.

    As two-decimal amounts, the sums leave the quotient enough places not to be rounded twice.
    """
    return round_half_up(safe_div(num.cast("decimal(20,2)") * F.lit(100), den.cast("decimal(20,2)")), 2)


def pct(num: str | Column, den: str | Column, scale: int | None = None) -> Column:
    """100 × num / den computed in exact decimals, optionally rounded half-up."""
    ratio = safe_div(exact(num) * F.lit(100), exact(den))
    return round_half_up(ratio, scale) if scale is not None else as_double(ratio)


def compounded(rate: str | Column, window: WindowSpec) -> Column:
    """Running product of 1 + rate in the window's order, up to and including the row."""
    return F.product(F.lit(1.0) + col_(rate)).over(window.rowsBetween(Window.unboundedPreceding, 0))


def cagr_pct(first: Column, last: Column, years: Column, scale: int | None = 1) -> Column:
    """100 × ((last / first)^(1/years) − 1); null unless first > 0, last ≥ 0 and years > 0."""
    ok = (first > 0) & (last >= 0) & (years > 0)
    growth = (F.pow(last / first, F.lit(1.0) / years) - F.lit(1.0)) * F.lit(100.0)
    value = F.when(ok, growth)
    return round_half_up(value, scale) if scale is not None else value
