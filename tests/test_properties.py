"""Properties of the column functions, checked against Python's calendar.

Birth parts are drawn at random, including impossible days, months out of range and
missing parts; every batch is checked in one DataFrame.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlens.functions.dates import (
    age_at_least, birth_date, birth_problem, days_until, min_age_days, years_decimal)
from cohortlens.functions.text import norm_literal, norm_text

AS_OF = dt.date(2026, 7, 1)
part = st.one_of(st.none(), st.integers(min_value=-3, max_value=40))
year = st.one_of(st.none(), st.integers(min_value=1700, max_value=2030))


def python_birth(y, m, d):
    if y is None or m is None or d is None:
        return None
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(year, part, part), min_size=1, max_size=60))
def test_birth_date_and_age_match_python(spark, parts):
    df = spark.createDataFrame(parts, "y int, m int, d int")
    y, m, d = F.col("y"), F.col("m"), F.col("d")
    b = birth_date(y, m, d)
    out = df.select("y", "m", "d", b.alias("b"), birth_problem(y, m, d).alias("why"),
                    days_until(b, AS_OF).alias("days"),
                    years_decimal(days_until(b, AS_OF)).alias("years"),
                    age_at_least(b, AS_OF, 18).alias("adult")).collect()
    for row in out:
        want = python_birth(row.y, row.m, row.d)
        assert row.b == want
        if want is None:
            assert row.why == ("null part" if None in (row.y, row.m, row.d)
                               else "impossible date")
            assert row.days is None and row.adult is None and row.years is None
        else:
            days = (AS_OF - want).days
            assert row.why is None and row.days == days
            assert row.adult == (days >= 6570)
            exact = (Decimal(days) / Decimal(365)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
            assert row.years == exact


@settings(max_examples=20, deadline=None)
@given(st.text(alphabet="aAbZ9 -.", max_size=8))
def test_normalised_text_matches_python(spark, text):
    got = spark.createDataFrame([(text,)], "t string").select(norm_text(F.col("t"))).first()[0]
    assert got == norm_literal(text)


def test_min_age_days_is_exact():
    assert min_age_days(18) == 6570
    assert min_age_days(Decimal("17.5")) == 6388
    assert min_age_days(0) == 0
