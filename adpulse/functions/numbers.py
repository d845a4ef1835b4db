"""Rates, percentage changes and fixed-point labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rate_or_zero(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, 0 when the denominator is 0; never capped at 1."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def ratio_or_null(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def pct_change(current: Column, base: Column) -> Column:
    """(current - base) / base * 100; NULL when either is NULL or base is 0."""
    c = current.cast("double")
    b = base.cast("double")
    return F.when(b != 0, (c - b) / b * 100.0)


def _format(col: Column, pattern: str) -> Column:
    return F.call_function("format_number", col, F.lit(pattern))


def fixed(col: Column, decimals: int) -> Column:
    """Plain decimal text with exactly ``decimals`` places, rounded half to even on
    the exact binary value, without grouping or exponent; NULL stays NULL.

    Java's formatter rounds the shortest decimal form of the double, which is
    right except when that form is itself a tie (its last digit a 5 just past
    the kept places, as for 5e-05). Then the double lies slightly above or below
    the tie, and the side is decided exactly: x * 10^decimals is computed as an
    unevaluated sum p + e (Dekker's split product), and compared with the tie.
    The number is passed through an array function, so that however long its own
    expression is, the plan holds it once.
    """
    return F.element_at(F.transform(F.array(col.cast("double")), lambda x: _fixed(x, decimals)), 1)


def _fixed(x: Column, decimals: int) -> Column:
    pattern = "0." + "0" * decimals if decimals else "0"
    a = F.abs(x)
    plain = _format(x, pattern)
    shortest = _format(a, "0." + "#" * 25)
    tie_text = r"^[0-9]+\.[0-9]{%d}5\z" % decimals if decimals else r"^[0-9]+\.5\z"
    kept = F.regexp_replace(F.regexp_replace(shortest, r"\.", ""), "5$", "").cast("double")
    scale = float(10 ** decimals)
    p = a * scale
    c = a * 134217729.0
    hi = c - (c - a)
    lo = a - hi
    e = (hi * scale - p) + lo * scale
    side = (p - (kept + 0.5)) + e
    units = F.when(side > 0, kept + 1).when(side < 0, kept).otherwise(kept + kept % 2)
    exact = F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), _format(units / scale, pattern))
    return F.when(shortest.rlike(tie_text) & (a < 1e15), exact).otherwise(plain)


def pct_label(col: Column) -> Column:
    """'12.34%' with two decimals, or 'N/A' when the number is NULL."""
    return F.when(col.isNull(), F.lit("N/A")).otherwise(F.concat(fixed(col, 2), F.lit("%")))


def or_na(text: Column) -> Column:
    """The text, or 'N/A' when NULL."""
    return F.coalesce(text, F.lit("N/A"))
