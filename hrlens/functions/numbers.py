"""Exact money arithmetic and number labels.

Means and percentages are rounded from exact integer ratios (cents, 31sts of a
month) rather than from floating or pre-rounded decimal averages, so that a
value exactly halfway rounds away from zero and never ends a cent off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(money: Column) -> Column:
    """A money amount as a whole number of cents, as decimal(18,0) so sums cannot overflow."""
    return (money * F.lit(100)).cast("decimal(18,0)")


def whole_quotient(numerator: Column, divisor: Column) -> Column:
    """Integer quotient of two non-negative integers (exact, no floating rounding)."""
    exact_multiple = numerator - numerator % divisor
    return (exact_multiple.cast("decimal(38,0)") / divisor.cast("decimal(38,0)")).cast("long")


def round_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded to a whole number, halves away from zero.

    Both arguments are integers; the result is a long, NULL when the denominator
    is 0 or NULL.
    """
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    doubled = (F.abs(num) * 2 + F.abs(den)).cast("decimal(38,0)")
    divisor = F.when(den != 0, (F.abs(den) * 2).cast("decimal(38,0)"))
    return sign * whole_quotient(doubled, divisor)


def mean_money(sum_cents: Column, count: Column) -> Column:
    """Mean of money values from their cent total and count, to two places (decimal(12,2))."""
    rounded_cents = round_ratio(sum_cents, count)
    return (rounded_cents.cast("decimal(20,0)") / F.lit(100)).cast("decimal(12,2)")


def percent_change(new: Column, old: Column) -> Column:
    """(new - old) / old of two money amounts in percent, to two places, halves away from zero.

    Computed exactly in cents; 0 when either amount is NULL or ``old`` is 0.
    """
    hundredths = round_ratio((cents(new) - cents(old)) * F.lit(10000), cents(old))
    return F.coalesce(hundredths.cast("double") / F.lit(100.0), F.lit(0.0))


def money_label(value: Column) -> Column:
    """'$' and the amount rounded to whole units, halves to even, with thousands commas."""
    return F.when(value.isNotNull(), F.concat(F.lit("$"), F.format_number(value.cast("double"), 0)))


def one_decimal_text(value: Column) -> Column:
    """The value to one decimal place, halves to even on the stored double, no separators."""
    return F.regexp_replace(F.format_number(value.cast("double"), 1), ",", "")


def text_or_na(value: Column) -> Column:
    """The value as text, or 'N/A' when it is NULL."""
    return F.coalesce(value.cast("string"), F.lit("N/A"))
