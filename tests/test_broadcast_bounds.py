"""Broadcast decisions: a side is broadcast only under a row bound and a byte bound.

Every row here is made up for the test. The byte bound matters for code sets, whose
descriptions and concept names may be very long.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections import Counter

from cohortlens.operators.relational import (
    KEY_ROW_BYTES, all_fit_broadcast, fits_broadcast, keys_fit_broadcast, row_bytes)
from cohortlens.plans.config import StudyConfig
from cohortlens.plans.study import plan_extracts, resolve_study_codes
from tests.tiny import BASE_CODES, D, code, condition, person, visit, world

CONFIG = StudyConfig(care_site="SITE_A", as_of=dt.date(2018, 5, 11))


def test_row_bytes_counts_slots_and_text_in_whole_words(spark):
    df = spark.createDataFrame([(1, "abc", None), (2, "x" * 20, "é")],
                               "id bigint, a string, b string")
    # 8-byte null bitmap + 3 slots of 8 bytes, then text rounded up to 8-byte words.
    assert [r[0] for r in df.select(row_bytes(df)).collect()] == [40, 64]


def test_fits_checks_rows_and_bytes(spark):
    df = spark.createDataFrame([(i, "y" * 100) for i in range(10)], "id bigint, t string")
    per_row = 8 + 16 + 104
    assert fits_broadcast(df, max_rows=10, max_bytes=10 * per_row)
    assert not fits_broadcast(df, max_rows=9, max_bytes=10 * per_row)
    assert not fits_broadcast(df, max_rows=10, max_bytes=10 * per_row - 1)


def test_one_job_checks_every_frame_and_empty_frames_fit(spark):
    small = spark.createDataFrame([(1,)], "id bigint")
    wide = spark.createDataFrame([("z" * 1000,)], "t string")
    assert all_fit_broadcast([small, spark.range(0)], max_rows=5, max_bytes=100)
    assert not all_fit_broadcast([small, wide], max_rows=5, max_bytes=100)


def test_key_sets_fit_by_row_count():
    assert keys_fit_broadcast(1000, max_rows=1000, max_bytes=1000 * KEY_ROW_BYTES)
    assert not keys_fit_broadcast(1001, max_rows=1000, max_bytes=10 ** 9)
    assert not keys_fit_broadcast(1000, max_rows=1000, max_bytes=1000 * KEY_ROW_BYTES - 1)


def test_long_descriptions_turn_broadcast_off_without_changing_results(spark):
    long_text = "relapse " + "d" * 50_000
    codes = [dict(c, code_description=long_text) if c["list_id"] == "A" else c
             for c in BASE_CODES]
    tables = world(spark, code_list=codes,
                   person=[person(1), person(2, 2015)],
                   condition_occurrence=[condition(10, 1, 1, D(2015, 3, 10), visit=100),
                                         condition(11, 2, 1, D(2016, 1, 1), visit=101),
                                         condition(12, 1, 3, D(2014, 1, 1))],
                   visit_occurrence=[visit(100, 1, 9001), visit(101, 2, 9001)])
    tight = dataclasses.replace(CONFIG, max_broadcast_bytes=10_000)
    assert resolve_study_codes(tables, CONFIG).broadcast
    assert not resolve_study_codes(tables, tight).broadcast
    wide_out, tight_out = plan_extracts(tables, CONFIG), plan_extracts(tables, tight)
    for name, df in wide_out.items():
        assert Counter(map(tuple, df.collect())) == Counter(
            map(tuple, tight_out[name].collect())), name
    assert tight_out["relapses"].count() == 1
