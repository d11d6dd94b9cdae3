"""Matched controls against a plain greedy search, and the comparison of both sides.

All rows are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

from cohortlens.operators import matching
from tests.tiny import D, condition, person, table

AS_OF = D(2026, 7, 1)
COHORT = "person_id bigint, visit_occurrence_id bigint, condition_start_date date"


def greedy(people: list[dict], members: set[int]) -> set[tuple[int, int, int]]:
    """Every possible pair in order of gap and ids, kept if both persons are free."""
    born = {p["person_id"]: D(p["year_of_birth"], p["month_of_birth"], p["day_of_birth"]) for p in people}
    sex = {p["person_id"]: p["gender_concept_id"] for p in people}
    ranked = sorted((abs((born[m] - born[c]).days), m, c) for m in members for c in born.keys() - members
                    if sex[m] == sex[c])
    taken, kept = set(), set()
    for gap, member, control in ranked:
        if not taken & {member, control}:
            taken |= {member, control}
            kept.add((member, control, gap))
    return kept


@pytest.mark.parametrize("share,days,block", [(0.2, 28, 100_000), (0.5, 28, 7), (0.5, 3, 4), (0.8, 28, 10), (0.5, 20, 1)])
def test_controls_equal_a_plain_greedy_search(spark, share, days, block):
    rng = random.Random(f"{share} {days} {block}")
    people = [person(i, 1970 + rng.randrange(2), rng.randrange(1, 4), rng.randrange(1, days + 1))
              | {"gender_concept_id": rng.choice([8507, 8507, 8532])} for i in rng.sample(range(1000), 160)]
    members = {p["person_id"] for p in people if rng.random() < share}
    cohort = spark.createDataFrame([(m, None, None) for m in members for _ in range(2)], COHORT)
    got = matching.matched_controls(table(spark, "person", people), cohort, AS_OF, block_persons=block)
    assert got.count() == len(greedy(people, members))
    assert set(map(tuple, got.collect())) == greedy(people, members)


def test_controls_are_adults_of_the_same_sex(spark):
    people = [person(1, 1980), person(2, 1980) | {"gender_concept_id": 8532}, person(3, 2020), person(4, None),
              person(5, 1800), person(6, 1990), person(7, 1990) | {"gender_concept_id": 0}]
    cohort = spark.createDataFrame([(1, None, None)], COHORT)
    got = matching.matched_controls(table(spark, "person", people), cohort, AS_OF)
    assert list(map(tuple, got.collect())) == [(1, 6, 3653)]
    assert matching.matched_controls(table(spark, "person", people), cohort.limit(0), AS_OF).count() == 0
    assert matching.matched_controls(table(spark, "person", []), cohort, AS_OF).count() == 0


def test_comparison_counts_persons_before_the_members_diagnosis(spark):
    pairs = spark.createDataFrame([(1, 11, 0), (2, 12, 5), (3, 13, 9)],
                                  "person_id bigint, control_person_id bigint, gap_days int")
    cohort = spark.createDataFrame([(1, 5, D(2020, 1, 1)), (1, 5, D(2021, 1, 1)), (2, 6, D(2010, 1, 1)), (3, 7, None)], COHORT)
    conditions = table(spark, "condition_occurrence", [
        condition(1, 1, 70, D(2019, 12, 31)), condition(1, 1, 70, D(2019, 12, 31)), condition(2, 1, 71, D(2020, 1, 1)),
        condition(3, 11, 72, D(2015, 1, 1)), condition(4, 12, 72, D(2009, 1, 1)), condition(5, 12, 70, D(2015, 1, 1)),
        condition(6, 3, 70, D(2000, 1, 1)), condition(7, 1, 0, D(2001, 1, 1)), condition(8, 1, None, D(2001, 1, 1)),
        condition(9, 99, 70, D(2001, 1, 1))])
    got = matching.compare_before_diagnosis(pairs, cohort, {"condition_occurrence": conditions}).collect()
    # Half of the members and no control had 70; no member and every control had 72, so nothing varies.
    assert sorted(map(tuple, got)) == [
        ("condition", 70, 2, 1, 0, pytest.approx(0.5 / (0.25 / 2) ** 0.5)), ("condition", 72, 2, 0, 2, None)]
