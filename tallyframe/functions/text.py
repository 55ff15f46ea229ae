"""Column helpers for labels: key normalisation, status vocabularies and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.numeric import col_, round_half_up

# Reported beat/miss statuses, grouped by their normalised meaning (compared trimmed, any case).
BEAT_STATUSES = ("above", "beat")
INLINE_STATUSES = ("in-line", "inline")
MISSED_STATUSES = ("below", "missed")

DASH = "—"
WHITE_SPACE = " \t\n\r\x0b\x0c\u00a0"


def strip(c: str | Column) -> Column:
    """Without leading and trailing white space of any kind."""
    return F.trim(col_(c), F.lit(WHITE_SPACE))


def norm_lower(c: str | Column) -> Column:
    """Trim surrounding white space and lower-case; null stays null."""
    return F.lower(strip(c))


def norm_upper(c: str | Column) -> Column:
    """Trim surrounding white space and upper-case; null stays null."""
    return F.upper(strip(c))


def normalize_status(c: str | Column) -> Column:
    """Map a reported status to Beat, In-Line or Missed; anything else becomes null."""
    s = norm_lower(c)
    return (
        F.when(s.isin(*BEAT_STATUSES), F.lit("Beat"))
        .when(s.isin(*INLINE_STATUSES), F.lit("In-Line"))
        .when(s.isin(*MISSED_STATUSES), F.lit("Missed"))
    )


def display_status(c: str | Column) -> Column:
    """Display label: Above or Beat show as Beat, Below as Missed, others pass through; a dash when missing."""
    s = col_(c)
    return (
        F.when(s.isNull(), F.lit(DASH))
        .when(s.isin("Above", "Beat"), F.lit("Beat"))
        .when(s == F.lit("Below"), F.lit("Missed"))
        .otherwise(s)
    )


def signed_text(c: str | Column, decimals: int = 1, suffix: str = "") -> Column:
    """Explicit sign and fixed decimals, such as '+42.0' or '-1.5%'; a dash for null.

    The value is expected to be rounded already; negative zero prints as '+0.0'.
    """
    v = col_(c)
    body = F.format_string(f"%.{decimals}f", F.abs(v))
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.when(v.isNull(), F.lit(DASH)).otherwise(F.concat(sign, body, F.lit(suffix)))


def format_money(c: str | Column, symbol: str = "$", suffix: str = "") -> Column:
    """Symbol, grouped whole digits and a scale suffix; deductions in parentheses."""
    v = round_half_up(c, 0)
    body = F.concat(F.lit(symbol), F.format_number(F.abs(v), 0), F.lit(suffix))
    return F.when(v.isNull(), F.lit(DASH)).when(v < 0, F.concat(F.lit("("), body, F.lit(")"))).otherwise(body)
