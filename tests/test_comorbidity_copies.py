"""Conditions that an extract repeats are masked and compared once, whatever their number of copies.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortlens.operators.extracts import COPIES, repeat_rows, surplus_copies
from cohortlens.operators.privacy import mask_all_ids
from cohortlens.operators.relational import hash_sum
from cohortlens.plans.config import StudyConfig
from cohortlens.plans.study import comorbidity_stage, release_study, run_study
from cohortlens.session import new_run_dir
from cohortlens.sources.sinks import read_markers
from tests.tiny import D, condition, person, world

CONFIG = StudyConfig(care_site="SITE_A", as_of=dt.date(2018, 5, 11))


def test_a_release_repeats_conditions_after_masking_them(spark):
    raw, released = new_run_dir(spark, "study"), new_run_dir(spark, "release")
    rows = [condition(10, 1, 1, D(2015, 3, 10)), condition(11, 1, 1, D(2015, 4, 10)), condition(12, 1, 3, None)]
    run_study(spark, world(spark, person=[person(1)], condition_occurrence=rows + rows[2:]), CONFIG, raw)
    stage = spark.read.parquet(comorbidity_stage(raw, read_markers(spark, raw)["comorbidities"]["fingerprint"]))
    assert sorted((row.condition_occurrence_id, row[COPIES]) for row in stage.collect()) == [
        (10, 2), (11, 2), (12, 2), (12, 2)]
    release_study(spark, raw, released, "k0")
    want = mask_all_ids(spark.read.parquet(f"{raw}/comorbidities"), "k0")
    got = spark.read.parquet(f"{released}/comorbidities")
    assert got.count() == want.count() == 8 and got.exceptAll(want).isEmpty()


def test_surplus_copies_are_those_of_the_repeated_rows(spark):
    def counted(*rows):
        return spark.createDataFrame(rows, f"condition_occurrence_id long, condition_source_value string, {COPIES} int")

    one = counted((1, "a", 1000), (1, "a", 500), (2, None, 3), (3, "c", 1), (4, "d", 2))
    other = counted((1, "a", 100), (2, None, 1), (3, "c", 1), (4, "d", 5), (5, "e", 1))
    for more, less, rows in ((one, other, 1402), (other, one, 4)):
        got, want = surplus_copies(more, less), repeat_rows(more).exceptAll(repeat_rows(less))
        assert got.count() == want.count() == rows and got.exceptAll(want).isEmpty()


def test_hash_sums_are_exact(spark):
    hashes = [2 ** 63 - 1, 2 ** 63 - 1, 2 ** 63 - 1, -2 ** 63, -1, 0, 12345678901234567]
    frame = spark.createDataFrame([(value,) for value in hashes], "hash long")
    assert int(frame.agg(hash_sum(F.col("hash"))).first()[0]) == sum(hashes)
    assert frame.limit(0).agg(hash_sum(F.col("hash"))).first()[0] is None
