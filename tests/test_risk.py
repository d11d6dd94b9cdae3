"""Relapse risks of made-up members whose one drug decides nearly everything."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortlens.operators.risk import relapse_risk
from tests.tiny import D, condition, person, table

COHORT = "person_id bigint, visit_occurrence_id bigint, condition_start_date date"
RELAPSES = "person_id bigint, relapse_date date"
AS_OF = D(2026, 7, 1)
FIRST = D(2020, 1, 1)


def drug(number: int, pid: int, concept: int, day: dt.date) -> dict:
    return {"drug_exposure_id": number, "person_id": pid, "drug_concept_id": 0, "drug_type_concept_id": 0,
            "drug_source_concept_id": concept, "drug_exposure_start_date": day}


def risks(spark, members, relapses, drugs, conditions=()) -> dict:
    tables = {"drug_exposure": table(spark, "drug_exposure", drugs),
              "condition_occurrence": table(spark, "condition_occurrence", list(conditions))}
    got = relapse_risk(table(spark, "person", [person(p) for p, _ in members]),
                       spark.createDataFrame([(p, None, day) for p, day in members], COHORT),
                       spark.createDataFrame(relapses, RELAPSES), tables, AS_OF).collect()
    assert len(got) == len({row.person_id for row in got})
    return {row.person_id: (row.relapsed, row.risk) for row in got}


def test_risk_follows_earlier_records_and_ignores_ones_own_later_ones(spark):
    members = [(p, FIRST) for p in range(80)]
    drugs = [drug(p, p, 5 if p % 2 else 6, FIRST) for p in range(80)]
    relapses = [(p, D(2020, 6, 1)) for p in range(80) if p % 2]
    before = risks(spark, members, relapses, drugs)
    assert all(relapsed == bool(p % 2) for p, (relapsed, _) in before.items())
    assert min(risk for p, (_, risk) in before.items() if p % 2) > max(risk for p, (_, risk) in before.items() if not p % 2)
    # Person 1 now has no relapse, and other records after the diagnosis.
    after = risks(spark, members, relapses[1:], drugs + [drug(900, 1, 6, D(2020, 1, 2))],
                  [condition(901, 1, 7, D(2021, 1, 1))])
    assert after[1] == (False, pytest.approx(before[1][1], abs=1e-6))


def test_outcomes_need_a_whole_year_or_a_relapse(spark):
    late = D(2025, 7, 2)
    got = risks(spark, [(1, FIRST), (2, D(2025, 7, 1)), (3, late), (4, late), (5, None), (6, FIRST), (7, FIRST)],
                [(1, FIRST), (4, D(2025, 8, 1)), (6, D(2020, 12, 31)), (7, D(2021, 1, 1)), (7, None)], [])
    # 2020 has 366 days: its last day is day 365, and the next New Year comes a day too late.
    assert {p: relapsed for p, (relapsed, _) in got.items()} == {1: False, 2: False, 3: None, 4: True, 6: True, 7: False}
    assert all(0 <= risk <= 1 for _, risk in got.values())


def test_without_known_outcomes_the_risk_is_one_half(spark):
    assert risks(spark, [(1, D(2026, 1, 1))], [], []) == {1: (None, 0.5)}
    assert risks(spark, [(1, None)], [], []) == {}
