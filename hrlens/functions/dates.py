"""Date arithmetic: month differences, tenure and lenient date parsing.

Month differences are kept as whole 31sts of a month (an integer), which makes
means and roundings exact: the fraction of a month is always a day difference
divided by 31, so ``months = m31 / 31``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2025, 4, 1)

# Two-digit years below this pivot are 20xx, the rest 19xx.
TWO_DIGIT_YEAR_PIVOT = 69


def as_date(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def _is_month_end(d: Column) -> Column:
    return F.dayofmonth(d) == F.dayofmonth(F.last_day(d))


def month_diff_31sts(end: Column, start: Column) -> Column:
    """Months from ``start`` to ``end`` times 31, as a long.

    Whole months when both days of month are equal or both are month ends;
    otherwise 12 per year plus the month difference plus the day difference / 31.
    NULL when either date is NULL.
    """
    whole = (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
    days = F.when(
        (F.dayofmonth(end) == F.dayofmonth(start)) | (_is_month_end(end) & _is_month_end(start)), F.lit(0)
    ).otherwise(F.dayofmonth(end) - F.dayofmonth(start))
    return (whole.cast("long") * 31 + days.cast("long")).cast("long")


def tenure_years(hire_date: Column, as_of: dt.date | str | Column = DEFAULT_AS_OF) -> Column:
    """Whole years of service: month difference / 12, cut towards zero (NULL date -> NULL)."""
    m31 = month_diff_31sts(as_of_column(as_of), hire_date)
    # 372 = 12 months x 31 days-of-a-month.
    return truncating_divide(m31, 372)


def truncating_divide(numerator: Column, divisor: int) -> Column:
    """Integer quotient cut towards zero (the remainder keeps the numerator's sign)."""
    exact_multiple = numerator - numerator % F.lit(divisor)
    return (exact_multiple / F.lit(divisor)).cast("long")


def as_of_column(as_of: dt.date | str | Column) -> Column:
    return as_date(as_of)


def parse_day_month_year(text: Column) -> Column:
    """Reads 'd-MON-yy' (one or two day digits, month abbreviation in any case).

    Years 00-68 are 2000-2068 and 69-99 are 1969-1999. Impossible days give NULL.
    The layout is checked first; Spark's parser reads two-digit years as
    2000-2099, so years from the pivot on move back a century.
    """
    parsed = F.try_to_date(text, "d-MMM-yy")
    in_this_century = F.year(parsed) < F.lit(2000 + TWO_DIGIT_YEAR_PIVOT)
    pivoted = F.when(in_this_century, parsed).otherwise(F.add_months(parsed, -1200))
    return F.when(text.rlike(r"^\d{1,2}-[A-Za-z]{3}-\d{2}\z"), pivoted)


def parse_iso_date(text: Column) -> Column:
    """Reads a four-digit-year ISO date 'YYYY-MM-DD'; anything else gives NULL."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def parse_lenient_date(text: Column) -> Column:
    """Day-month-year text first, then ISO; other layouts and impossible days give NULL."""
    return F.coalesce(parse_day_month_year(text), parse_iso_date(text))
