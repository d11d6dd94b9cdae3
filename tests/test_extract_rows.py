"""Extracts of hand-written tables come back row for row, and the plans move no event table for few members.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cohortlens.plans import queries as q
from cohortlens.plans.study import release_study, run_study
from cohortlens.session import new_run_dir
from tests.tiny import D, condition, person, visit, world

MIDNIGHT = dt.datetime(2015, 3, 10)


def address(location, zip_code):
    return {"location_id": location, "zip": zip_code}


def drug(ident, pid, visit_id, start=D(2015, 3, 11), source=7, quantity=1.5):
    return {"drug_exposure_id": ident, "person_id": pid, "visit_occurrence_id": visit_id, "drug_concept_id": 0,
            "drug_type_concept_id": 0, "drug_exposure_start_date": start, "drug_source_concept_id": source,
            "quantity": quantity}


def observation(ident, pid, day, source=6, visit_id=None):
    return {"observation_id": ident, "person_id": pid, "observation_date": day, "observation_concept_id": 0,
            "observation_type_concept_id": 3, "observation_source_concept_id": source,
            "observation_source_value": "99213", "visit_occurrence_id": visit_id}


@pytest.fixture(scope="module")
def folder(spark):
    """Person 1 is diagnosed on visit 100, person 2 on visit 200 of a type not accepted; person 3 is a minor."""
    path = new_run_dir(spark, "hand-written")
    tables = world(
        spark, person=[person(1, location=5), person(2, 1960, location=6), person(3, 2015), person(4)],
        address=[address(5, "123456789"), address(6, None)],
        condition_occurrence=[
            condition(10, 1, 1, D(2015, 3, 10), visit=100), condition(11, 1, 1, D(2016, 1, 1), visit=101),
            condition(12, 2, 2, D(2014, 5, 5), visit=200), condition(13, 3, 1, D(2020, 1, 1), visit=300),
            condition(14, 1, 3, D(2014, 12, 31), value="C50"), condition(15, 1, 3, D(2015, 3, 10), value="C50"),
            condition(16, 1, 3, None, value="C50"), condition(17, 4, 3, D(2001, 1, 1), value="C50"),
            condition(18, 2, 3, D(2014, 5, 4), value="c50"), condition(18, 2, 3, D(2014, 5, 4), value="c50")],
        visit_occurrence=[visit(100, 1, 9001), visit(100, 1, 9001), visit(101, 1, 9002, D(2016, 1, 1)),
                          visit(102, 1, 9002, D(2013, 1, 1)), visit(200, 2, 9005), visit(300, 3, 9001),
                          visit(201, 2, None)],
        drug_exposure=[drug(1, 1, 100), drug(1, 1, 100), drug(2, 1, 102), drug(3, 2, 200), drug(4, 1, None),
                       drug(5, 4, 101, None)],
        death=[{"person_id": 1, "death_date": D(2020, 1, 1)}, {"person_id": 1, "death_date": D(2020, 1, 2)},
               {"person_id": 1, "death_date": D(2020, 1, 1)}, {"person_id": 2, "death_date": None},
               {"person_id": 4, "death_date": D(2020, 1, 1)}],
        observation=[observation(1, 1, D(2015, 3, 10)), observation(1, 1, D(2015, 3, 10)),
                     observation(2, 1, D(2015, 3, 9)), observation(3, 1, None), observation(4, 2, D(2014, 6, 1), 7),
                     observation(5, 2, D(2014, 6, 1), 5), observation(6, 4, D(2022, 1, 1))],
        payer_plan_period=[{"payer_plan_period_id": 1, "person_id": 1, "payer_plan_period_start_date": D(2010, 1, 1)}])
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return path


def rows(df, *columns):
    return sorted((tuple(row) for row in (df.select(*columns) if columns else df).collect()), key=repr)


def test_visits_and_their_drugs(spark, folder):
    visits = rows(q.extract_visits(spark, folder), "person_id", "visit_occurrence_id", "visit_concept_id",
                  "visit_start_datetime", "care_site_id")
    assert visits == [(1, 100, 9001, MIDNIGHT, "SITE_A"), (1, 101, 9002, dt.datetime(2016, 1, 1), "SITE_A")]
    every = rows(q.extract_visits_by_person(spark, folder), "person_id", "visit_occurrence_id")
    assert every == [(1, 100), (1, 101), (1, 102)]
    # A drug counts by its visit alone, so that of another patient on visit 101 does too.
    assert rows(q.extract_medications(spark, folder), "drug_exposure_id", "person_id", "drug_exposure_start_date") == [
        (1, 1, D(2015, 3, 11)), (5, 4, None)]


def test_deaths_and_observations(spark, folder):
    assert rows(q.extract_deaths(spark, folder)) == rows(spark.createDataFrame(
        [(1, D(2020, 1, 1)), (1, D(2020, 1, 2)), (2, None)], "person_id bigint, death_date date"))
    got = q.treatments_observation(spark, folder)
    assert dict(got.dtypes)["quantity"] == "double"
    assert rows(got) == [(1, 1, 0, D(2015, 3, 10), 3, None, None, "99213", "CPT4", 6),
                         (4, 2, 0, D(2014, 6, 1), 3, None, None, "99213", "HCPCS", 7)]


def test_cancers_before_diagnosis_and_short_zips(spark, folder):
    assert rows(q.cancers_before_diagnosis(spark, folder), "person_id", "condition_start_date") == [
        (1, D(2014, 12, 31)), (2, D(2014, 5, 4))]
    assert rows(q.generalize_zip(spark, folder), "person_id", "zip", "payer_plan_period_id") == [
        (1, "123", 1), (2, None, None)]


COHORT_QUERIES = [
    q.extract_comorbidities, q.comorbidities_at_diagnosis, q.extract_visits, q.extract_visits_by_person,
    q.extract_medications, q.join_semi_cohort, q.join_on_or_after, q.relative_timeline]


@pytest.mark.parametrize("query", COHORT_QUERIES, ids=lambda query: query.__name__)
def test_few_members_are_broadcast_and_many_make_a_filter(spark, folder, query, monkeypatch):
    unset = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold",
             "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold")
    spark.conf.set(unset[0], "-1")
    spark.conf.set(unset[1], "-1")
    spark.conf.set(unset[2], "0")
    try:
        few = query(spark, folder)
        plan = few._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        monkeypatch.setattr(q, "keys_fit_broadcast", lambda *bounds: False)
        many = query(spark, folder)
        plan = many._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "might_contain" in plan
        assert rows(many) == rows(few)
    finally:
        for key in unset:
            spark.conf.unset(key)


def test_a_release_holds_declared_columns_only(spark, folder):
    tables = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in world(spark)}
    conditions = tables["condition_occurrence"]
    tables["condition_occurrence"] = conditions.selectExpr("*", "'MRN-1' as mrn", "17L as badge_id")
    raw, release = new_run_dir(spark, "study"), new_run_dir(spark, "release")
    run_study(spark, tables, q.REQUEST, raw)
    assert "mrn" in spark.read.parquet(f"{raw}/comorbidities").columns
    release_study(spark, raw, release, "k0")
    assert spark.read.parquet(f"{release}/comorbidities").columns == conditions.columns
    assert spark.read.parquet(f"{release}/comorbidities").count() == spark.read.parquet(f"{raw}/comorbidities").count()
