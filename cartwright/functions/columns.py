"""Scalar column functions.

All of them build JVM-side expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwright.schemas import MONEY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def clean_lower(c: Column | str) -> Column:
    """Space-trimmed, lower-cased text (full Unicode case map)."""
    return F.lower(clean_text(c))


def clean_upper(c: Column | str) -> Column:
    """Space-trimmed, upper-cased text (full Unicode case map)."""
    return F.upper(clean_text(c))


def cents_to_euros(cents: Column | str, decimal_places: int = 2) -> Column:
    """Integer cents as an exact euro decimal, rounded half up to ``decimal_places``.

    The cast to decimal comes first: dividing a long by 100 in the DataFrame
    API would give a double.
    """
    euros = _col(cents).cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)")
    return F.round(euros, decimal_places).cast(f"decimal(18,{decimal_places})")


def line_total(quantity: Column | str, cents: Column | str) -> Column:
    """quantity × cents / 100 as an exact two-place decimal; null if either is null."""
    product = _col(quantity).cast("decimal(10,0)") * _col(cents).cast("decimal(20,0)")
    return (product / F.lit(100).cast("decimal(3,0)")).cast(MONEY)


# Price tier bounds in cents: below BUDGET_BELOW is budget, below STANDARD_BELOW standard.
BUDGET_BELOW = 1500
STANDARD_BELOW = 15000


def price_tier(cents: Column | str) -> Column:
    """'budget' under 15.00 euros, 'standard' under 150.00, else 'premium' (null included)."""
    c = _col(cents)
    return (
        F.when(c < BUDGET_BELOW, F.lit("budget"))
        .when(c < STANDARD_BELOW, F.lit("standard"))
        .otherwise(F.lit("premium"))
    )


# Recency limits in days for customer segments.
ACTIVE_WITHIN_DAYS = 90
RETURNING_WITHIN_DAYS = 365


def customer_segment(has_orders: Column, days_since_last_order: Column) -> Column:
    """Recency segment: new, active, returning, churned, or unknown for undated history."""
    d = days_since_last_order
    return (
        F.when(~has_orders, F.lit("new"))
        .when(d <= ACTIVE_WITHIN_DAYS, F.lit("active"))
        .when(d <= RETURNING_WITHIN_DAYS, F.lit("returning"))
        .when(d > RETURNING_WITHIN_DAYS, F.lit("churned"))
        .otherwise(F.lit("unknown"))
    )


# Lifetime revenue limits in euros: below 100 bronze, below 500 silver, below 2000 gold.
BRONZE_BELOW = 100
SILVER_BELOW = 500
GOLD_BELOW = 2000


def lifetime_value_tier(revenue: Column) -> Column:
    """Value tier from lifetime revenue; null or zero revenue is 'no_orders'."""
    return (
        F.when(revenue.isNull() | (revenue == 0), F.lit("no_orders"))
        .when(revenue < BRONZE_BELOW, F.lit("bronze"))
        .when(revenue < SILVER_BELOW, F.lit("silver"))
        .when(revenue < GOLD_BELOW, F.lit("gold"))
        .otherwise(F.lit("platinum"))
    )


def days_between(start: Column, end: date | Column) -> Column:
    """Whole days from ``start`` to ``end`` (end minus start), null when start is null."""
    end_col = F.lit(end) if isinstance(end, date) else end
    return F.datediff(end_col, start)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def utc_timestamp_text(ts: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' of an instant in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    of_day = F.pmod(seconds, F.lit(86_400))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"),
        F.lit(" "),
        two(F.floor(of_day / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(of_day, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(of_day, F.lit(60))),
    )


def midnight_utc(d: Column | str) -> Column:
    """The instant 00:00 UTC of a date, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * 86_400)


def round_ratio_pct(current: Column, previous: Column) -> Column:
    """(current − previous) / previous × 100, exact, rounded half away from zero to 2 places.

    Both inputs are two-place decimals. The ratio is evaluated in integer
    arithmetic on hundredths of a percent so no intermediate rounding can move
    a tie; null unless previous is above 0.
    """
    cur = (current * 100).cast("decimal(38,0)")
    prev = (previous * 100).cast("decimal(38,0)")
    numer = (cur - prev) * F.lit(10_000).cast("decimal(5,0)")
    mag = F.abs(numer)
    rem = mag % prev
    quotient = ((mag - rem) / prev).cast("decimal(38,0)")
    rounded = quotient + F.when(rem * 2 >= prev, 1).otherwise(0)
    signed = F.when(numer < 0, -rounded).otherwise(rounded)
    result = (signed.cast("decimal(38,0)") / F.lit(100).cast("decimal(3,0)")).cast("decimal(38,2)")
    return F.when(previous > 0, result)
