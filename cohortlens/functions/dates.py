"""Birth dates and age in 365-day years.

The age test counts whole days from the birth date to a fixed reference date and
compares them with ``min_age * 365``; age is taken on that date, not at diagnosis. A
birth date exists only when year, month and day form a real calendar date.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = Decimal("365.0")


def birth_text_skip_null(year: Column, month: Column, day: Column) -> Column:
    """``year-month-day`` in plain decimal, a NULL part read as empty text."""
    return F.concat_ws("", year.cast("string"), F.lit("-"), month.cast("string"), F.lit("-"),
                       day.cast("string"))


def zero_prefixed(part: Column) -> Column:
    """``'0'`` followed by the number as text; NULL propagates."""
    return F.concat(F.lit("0"), part.cast("string"))


def two_digit(part: Column) -> Column:
    """The last two characters of the zero-prefixed number: ``7 -> '07'``, ``12 -> '12'``."""
    return F.right(zero_prefixed(part), F.lit(2))


def birth_date(year: Column, month: Column, day: Column) -> Column:
    """The calendar date of the three parts; NULL when a part is NULL or the date is impossible."""
    midnight = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.to_date(midnight)


def birth_problem(year: Column, month: Column, day: Column) -> Column:
    """Why the parts form no date: ``'null part'``, ``'impossible date'``, or NULL when valid."""
    return (F.when(year.isNull() | month.isNull() | day.isNull(), F.lit("null part"))
            .when(birth_date(year, month, day).isNull(), F.lit("impossible date")))


def as_of_literal(as_of: dt.date) -> Column:
    return F.lit(as_of).cast("date")


def days_until(birth: Column, as_of: dt.date) -> Column:
    """Day boundaries crossed from ``birth`` to ``as_of``; negative for later births."""
    return F.datediff(as_of_literal(as_of), birth)


def years_decimal(days: Column) -> Column:
    """Days as 365-day years, an exact decimal(17,6) rounded half up."""
    return days.cast("decimal(10,0)") / F.lit(DAYS_PER_YEAR)


def min_age_days(min_age: float | int | Decimal) -> int:
    """Smallest whole number of days whose age in 365-day years reaches ``min_age``."""
    return math.ceil(Decimal(str(min_age)) * DAYS_PER_YEAR)


def age_at_least(birth: Column, as_of: dt.date, min_age: float | int | Decimal) -> Column:
    """Whether the age on ``as_of`` is at least ``min_age``; NULL when the birth date is."""
    return days_until(birth, as_of) >= F.lit(min_age_days(min_age))
