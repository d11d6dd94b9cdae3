"""Summary and survival of a small cohort, with expected rows worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.operators import analysis, extracts
from cohortlens.plans import queries as q
from tests.tiny import D, condition, person, table, visit

COHORT = "person_id bigint, visit_occurrence_id bigint, condition_start_date date"
DATED = "person_id bigint, {} date"


def test_summary_has_every_member_once(spark):
    cohort = spark.createDataFrame([
        (1, 10, D(2015, 3, 10)), (1, 11, D(2014, 3, 10)), (1, 11, D(2014, 3, 10)), (2, 12, None)], COHORT)
    people = table(spark, "person", [person(1, 1974, 3, 21), person(2), person(3)])
    got = analysis.patient_summary(
        people, cohort,
        spark.createDataFrame([(1, D(2016, 1, 2)), (1, D(2015, 3, 10)), (1, None)], DATED.format("relapse_date")),
        spark.createDataFrame([(1, D(2014, 5, 1))], DATED.format("procedure_date")),
        spark.createDataFrame([(2, D(2020, 1, 1)), (2, D(2019, 1, 1))], DATED.format("death_date")),
        spark.createDataFrame([(1,), (1,)], "person_id bigint"),
        spark.createDataFrame([(2,)], "person_id bigint")).collect()
    # Person 1 is 14,599 days old at diagnosis, one day short of 40 years of 365 days.
    assert sorted(map(tuple, got)) == [
        (1, D(2014, 3, 10), 39, D(2015, 3, 10), D(2014, 5, 1), None, True, False),
        (2, None, None, None, None, D(2019, 1, 1), False, True)]


def test_survival_steps_down_where_members_die(spark):
    start = D(2020, 1, 1)
    cohort = spark.createDataFrame([(p, None, start) for p in range(1, 7)], COHORT)
    deaths = table(spark, "death", [
        {"person_id": 1, "death_date": D(2020, 1, 11)}, {"person_id": 1, "death_date": D(2020, 2, 1)},
        {"person_id": 2, "death_date": D(2020, 1, 31)}, {"person_id": 5, "death_date": D(2019, 1, 1)}])
    visits = table(spark, "visit_occurrence", [
        visit(1, 3, 9001, D(2020, 1, 21)), visit(2, 4, 9001, D(2020, 1, 11)), visit(3, 1, 9001, D(2021, 1, 1))])
    # Day 10: persons 1 to 4 are at risk and 1 dies. Day 30: only person 2 is left, and dies.
    # Person 5 died before the start, and nothing is known of person 6.
    got = analysis.overall_survival(analysis.follow_up(cohort, deaths, visits)).collect()
    assert sorted(map(tuple, got)) == [(10, 4, 1, 0.75), (30, 1, 1, 0.0)]


def test_closest_lab_day_is_the_earlier_of_two(spark):
    cohort = spark.createDataFrame([(1, None, D(2020, 1, 10))], COHORT)
    codes = spark.createDataFrame([(5,), (5,), (None,)], "concept_id bigint")

    def lab(day, value=None, text=None, source=5):
        return {"person_id": 1, "measurement_source_concept_id": source, "measurement_date": day,
                "value_as_number": value, "value_source_value": text}

    rows = [lab(D(2020, 1, 8), 1.5), lab(D(2020, 1, 8), 1.5), lab(D(2020, 1, 8), None, "<2"),
            lab(D(2020, 1, 12), 9.0), lab(D(2020, 1, 10)), lab(None, 3.0), lab(D(2020, 1, 10), 4.0, source=6)]
    got = analysis.labs_at_diagnosis(table(spark, "measurement", rows), cohort, codes).collect()
    assert {(r.days_from_diagnosis, r.value_as_number, r.value_source_value) for r in got} == {
        (-2, 1.5, None), (-2, None, "<2")} and len(got) == 2


def test_zip_check_of_an_empty_cohort_has_all_rows(spark):
    people = table(spark, "person", [person(1)])
    cohort = spark.createDataFrame([], COHORT)
    got = analysis.zip_release_check(people, table(spark, "address", []), cohort).collect()
    assert sorted(map(tuple, got)) == [(digits, 0, 0, None, 0) for digits in range(6)]


def test_timeline_counts_days_from_the_first_diagnosis(spark):
    cohort = spark.createDataFrame([(1, None, D(2020, 1, 10)), (2, None, None)], COHORT)
    tables = {name: table(spark, name, []) for name in analysis.TIMELINE_EVENTS}
    tables["condition_occurrence"] = table(spark, "condition_occurrence", [
        condition(1, 1, 7, D(2020, 1, 10)), condition(2, 1, 7, D(2020, 1, 10)), condition(3, 1, None, None),
        condition(4, 2, 7, D(2020, 1, 10)), condition(5, 1, None, D(2020, 1, 9))])
    got = analysis.relative_timeline(tables, cohort, "k0").collect()
    assert sorted((r.event, r.concept_id or 0, r.day) for r in got) == [("condition", 0, -1), ("condition", 7, 0)]


def test_one_persons_comorbidities_are_made_in_many_tasks(spark):
    cohort = spark.range(2500).select(F.lit(1).cast("bigint").alias("person_id"))
    conditions = table(spark, "condition_occurrence", [condition(n, 1, None, None) for n in (1, 2, 3)])
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        made = extracts.extract_comorbidities(conditions, cohort).groupBy(
            "condition_occurrence_id", F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set(coalesce, before)
    assert {n: sum(r["count"] for r in made if r.condition_occurrence_id == n) for n in (1, 2, 3)} == {
        1: 2500, 2: 2500, 3: 2500}
    assert len({r.task for r in made}) > 2


def test_extracts_read_the_stored_cohort(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    for query in (q.extract_demographics, q.treatments_combined):
        assert not [file for file in query(spark, folder).inputFiles() if "condition_occurrence" in file]
