"""Updates of a delivery: who is redone, what is refused, and what a stop leaves behind.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cohortlens.plans import update
from cohortlens.plans.config import StudyConfig
from cohortlens.plans.study import release_study, run_study
from cohortlens.session import new_run_dir
from tests.tiny import BASE_CODES, D, code, condition, person, visit, world

CONFIG = StudyConfig(care_site="SITE_A", as_of=dt.date(2018, 5, 11))
PEOPLE = [person(1, location=5), person(2), person(3)]
CONDITIONS = [condition(10, 1, 1, D(2015, 3, 10), visit=100), condition(11, 2, 1, D(2015, 3, 10), visit=200),
              condition(12, 3, 3, D(2014, 1, 1), value="C50")]
VISITS = [visit(100, 1, 9001), visit(200, 2, 9001)]


def tables(spark, conditions=CONDITIONS, codes=BASE_CODES, zip_code="12345"):
    return world(spark, person=PEOPLE, condition_occurrence=conditions, visit_occurrence=VISITS, code_list=codes,
                 address=[{"location_id": 5, "zip": zip_code}])


def changes(report):
    return {row.extract: (row.rows, row.added, row.removed) for row in report.collect() if row.added or row.removed}


def test_only_changed_patients_are_redone(spark):
    first, second, third = (new_run_dir(spark, "delivery") for _ in range(3))
    update.deliver(spark, tables(spark), CONFIG, first)
    moved = tables(spark, CONDITIONS[:1] + CONDITIONS[2:], zip_code="54321")
    assert changes(update.update_delivery(spark, first, moved, CONFIG, second)) == {
        "cohort": (1, 0, 1), "relapses": (1, 0, 1), "comorbidities": (1, 0, 1), "visits": (1, 0, 1),
        "demographics": (1, 1, 2)}
    assert {row.person_id for row in spark.read.parquet(f"{second}/_stage/changed").collect()} == {1, 2}
    listed = tables(spark, CONDITIONS[:1] + CONDITIONS[2:], BASE_CODES + [code("A", "C50", "ICD-10")], "54321")
    got = changes(update.update_delivery(spark, second, listed, CONFIG, third))
    assert got["index_codes"] == (3, 1, 0) and got["cohort"] == (2, 1, 0)


def test_a_stopped_update_is_no_delivery(spark, monkeypatch):
    first, second = new_run_dir(spark, "delivery"), new_run_dir(spark, "delivery")
    update.deliver(spark, tables(spark), CONFIG, first)

    def stopping(rows, path, name, **options):
        if path == f"{second}/visits":
            raise RuntimeError("stopped")
        return write(rows, path, name, **options)

    write = update.write_verified
    monkeypatch.setattr(update, "write_verified", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        update.update_delivery(spark, first, tables(spark, CONDITIONS[1:]), CONFIG, second)
    with pytest.raises(ValueError, match="not complete"):
        release_study(spark, second, new_run_dir(spark, "release"), "k0")
    with pytest.raises(update.NotUpdatable):
        update.update_delivery(spark, second, tables(spark), CONFIG, new_run_dir(spark, "delivery"))
    monkeypatch.setattr(update, "write_verified", write)
    finished = update.update_delivery(spark, first, tables(spark, CONDITIONS[1:]), CONFIG, second)
    assert changes(finished)["cohort"] == (1, 0, 1)


def test_a_plain_run_cannot_be_updated(spark):
    plain = new_run_dir(spark, "study")
    run_study(spark, tables(spark), CONFIG, plain)
    with pytest.raises(update.NotUpdatable):
        update.update_delivery(spark, plain, tables(spark), CONFIG, new_run_dir(spark, "delivery"))
