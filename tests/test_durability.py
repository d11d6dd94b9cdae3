"""Reruns, stream restarts, schema checks and imports: the guarantees around writing.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortlens.plans.config import StudyConfig
from cohortlens.plans.study import EXTRACTS, StudyStopped, plan_extracts, run_study
from cohortlens.session import (
    INITIAL_PARTITIONS_KEY, ROCKSDB_STATE_STORE, STATE_STORE_SETTINGS, ensure_shuffle_partitions,
    ensure_state_store, new_run_dir)
from cohortlens.sources.sinks import (
    FolderNotOwned, materialize_stage, read_markers, write_verified)
from cohortlens.sources.tables import SchemaMismatch, conform, load_code_list, read_tables
from cohortlens.streaming.cohort_stream import (
    distinct_within_batches, read_cohort, start_cohort_stream)
from tests.bags import spark_bag

CONFIG = StudyConfig(care_site="SITE_A", as_of=dt.date(2026, 7, 1))


@pytest.fixture(scope="module")
def small_tables(spark, data_dir):
    return read_tables(spark, str(data_dir / "sf0.001"))


def test_rerun_after_stop_holds_one_complete_run(spark, small_tables):
    out = new_run_dir(spark, "rerun")
    seen: list[str] = []

    def stop_after_three(name: str) -> None:
        seen.append(name)
        if len(seen) == 3:
            raise StudyStopped(name)

    with pytest.raises(StudyStopped):
        run_study(spark, small_tables, CONFIG, out, on_written=stop_after_three)
    done_before = set(read_markers(spark, out))
    assert 3 <= len(done_before) < len(EXTRACTS)
    report = {r.extract: r.rows for r in run_study(spark, small_tables, CONFIG, out).collect()}
    again = {r.extract: r.rows for r in run_study(spark, small_tables, CONFIG, out).collect()}
    assert report == again and set(report) == set(EXTRACTS)
    expected = plan_extracts(small_tables, CONFIG)
    for name in EXTRACTS:
        written = spark.read.parquet(f"{out}/{name}")
        assert spark_bag(written) == spark_bag(expected[name]), name
        assert report[name] == written.count()


def test_resume_with_cohort_done_rebuilds_the_rest_once(spark, small_tables):
    out = new_run_dir(spark, "resume")
    seen: list[str] = []

    def stop_after_cohort(name: str) -> None:
        seen.append(name)
        if "cohort" in seen:
            raise StudyStopped(name)

    with pytest.raises(StudyStopped):
        run_study(spark, small_tables, CONFIG, out, on_written=stop_after_cohort,
                  parallelism=1)
    assert "cohort" in read_markers(spark, out)
    report = {r.extract: r.rows for r in run_study(spark, small_tables, CONFIG, out).collect()}
    expected = plan_extracts(small_tables, CONFIG)
    for name in ("relapses", "cancers", "complications"):
        assert report[name] == expected[name].count(), name


def test_written_folder_is_replaced_not_appended(spark):
    path = f"{new_run_dir(spark, 'replace')}/numbers"
    write_verified(spark.range(10), path, "numbers")
    write_verified(spark.range(3), path, "numbers")
    assert spark.read.parquet(path).count() == 3
    assert read_markers(spark, path.rsplit("/", 1)[0])["numbers"]["rows"] == 3


def test_missing_or_mistyped_column_fails_naming_table_and_column(spark):
    df = spark.createDataFrame([(1, "x")], "PERSON_ID bigint, death_date string")
    with pytest.raises(SchemaMismatch, match="death: column death_date"):
        conform(df, "death")
    with pytest.raises(SchemaMismatch, match="person: required column gender_concept_id"):
        conform(spark.createDataFrame([(1,)], "person_id bigint"), "person")


def test_extra_columns_pass_through_and_names_ignore_case(spark):
    df = spark.createDataFrame([(1, dt.date(2020, 1, 1), 5, "a", "extra")],
                               "Person_Id bigint, DEATH_DATE date, death_type_concept_id bigint,"
                               " cause_source_value string, note string")
    assert conform(df, "death").columns == ["person_id", "death_date", "death_type_concept_id",
                                            "cause_source_value", "note"]


def test_code_list_csv_keeps_every_character(spark):
    # Made-up code list rows with padding, leading zeros, decimals and a null field.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{folder}/lists.csv"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("list_id,code,code_type,code_description\n")
        handle.write('A,204.00,ICD-9,"leukemia, in relapse"\n')
        handle.write("B,0360 ,RV , revenue\n")
        handle.write("C,,ICD-10,\n")
        handle.write('E,0012,LOINC,"two\nlines"\n')
    got = [tuple(r) for r in load_code_list(spark, path).collect()]
    assert got == [("A", "204.00", "ICD-9", "leukemia, in relapse"),
                   ("B", "0360 ", "RV ", " revenue"),
                   ("C", None, "ICD-10", None),
                   ("E", "0012", "LOINC", "two\nlines")]


def test_stream_restart_gives_the_batch_cohort(spark, data_dir):
    root = str(data_dir / "sf0.001")
    tables = read_tables(spark, root)
    expected = spark_bag(plan_extracts(tables, CONFIG)["cohort"])
    conditions = tables["condition_occurrence"]
    work = new_run_dir(spark, "stream-test")
    source = f"{work}/source"
    # Split the rows into shuffled batches, with some rows repeated in a late batch.
    shuffled = conditions.withColumn("_part", F.abs(F.xxhash64("condition_occurrence_id")) % 4)
    for part in range(4):
        (shuffled.where(F.col("_part") == part).drop("_part").coalesce(1)
         .write.mode("append").parquet(source))
    codes = plan_extracts(tables, CONFIG)["index_codes"]

    def run_once():
        query = start_cohort_stream(spark, source, tables["person"], codes, CONFIG.as_of,
                                    CONFIG.min_age, f"{work}/sink", f"{work}/checkpoint",
                                    max_files_per_trigger=1)
        query.awaitTermination()

    run_once()
    conditions.limit(50).coalesce(1).write.mode("append").parquet(source)
    run_once()
    assert spark_bag(read_cohort(spark, f"{work}/sink")) == expected


def test_masked_extracts_join_as_unmasked_ones(spark, small_tables):
    from cohortlens.operators.privacy import mask_all_ids
    out = plan_extracts(small_tables, CONFIG)
    plain = out["cohort"].join(out["visits"], "visit_occurrence_id").count()
    masked = (mask_all_ids(out["cohort"], "k0")
              .join(mask_all_ids(out["visits"], "k0"), "visit_occurrence_id").count())
    assert plain == masked


def test_plans_have_no_cartesian_product_or_python_and_broadcast_code_sets(spark, small_tables):
    out = plan_extracts(small_tables, CONFIG)
    for name, df in out.items():
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan, name
    labs = out["labs"]._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in labs or "BroadcastExchange" in labs


def test_every_person_linked_extract_stays_within_the_cohort(spark, small_tables):
    out = plan_extracts(small_tables, CONFIG)
    persons = {r.person_id for r in out["cohort"].select("person_id").distinct().collect()}
    for name in ("relapses", "comorbidities", "cancers", "deaths", "complications",
                 "demographics", "visits", "treatments"):
        found = {r.person_id for r in out[name].select("person_id").distinct().collect()}
        assert found <= persons, name


def test_repeating_code_list_rows_changes_nothing(spark, small_tables):
    doubled = dict(small_tables, code_list=small_tables["code_list"].unionAll(
        small_tables["code_list"]))
    once, twice = plan_extracts(small_tables, CONFIG), plan_extracts(doubled, CONFIG)
    for name in EXTRACTS:
        assert Counter(spark_bag(once[name])) == Counter(spark_bag(twice[name])), name


def test_stream_state_goes_to_rocksdb_unless_the_session_chose_a_store(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, STATE_STORE_SETTINGS[key][0])
        ensure_state_store(spark)
        assert spark.conf.get(key) == ROCKSDB_STATE_STORE
        spark.conf.set(key, "com.example.ChosenStore")
        ensure_state_store(spark)
        assert spark.conf.get(key) == "com.example.ChosenStore"
    finally:
        spark.conf.set(key, before)


def test_copies_are_thinned_within_batches_before_the_stream_shuffle(spark):
    # Made-up cohort tuples: one tuple repeated 5,000 times, NULLs in every column.
    hot = (1, 10, dt.date(2015, 3, 10), None, "K10", "K10")
    rows = [hot] * 5000 + [(2, None, None, None, None, "K10")] * 3 + [
        (3, 30, dt.date(2016, 1, 1), dt.date(2016, 2, 1), "k10 ", "K10")]
    df = spark.createDataFrame(
        rows, "person_id bigint, visit_occurrence_id bigint, condition_start_date date,"
              " condition_end_date date, condition_source_value string, concept_code string")
    thinned = distinct_within_batches(df.coalesce(1))
    assert Counter(map(tuple, thinned.collect())) == Counter(set(rows))
    spread = distinct_within_batches(df.repartition(4))
    assert set(map(tuple, spread.collect())) == set(rows)
    assert spread.count() <= 4 * len(set(rows))


def test_a_folder_with_files_the_library_did_not_write_is_never_replaced(spark, small_tables):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up file standing for someone else's data in the chosen output folder.
    spark.range(3).write.parquet(f"{folder}/theirs")
    config = StudyConfig(care_site="SITE_A", as_of=dt.date(2026, 7, 1))
    with pytest.raises(FolderNotOwned):
        run_study(spark, small_tables, config, folder)
    with pytest.raises(FolderNotOwned):
        write_verified(spark.range(1), f"{folder}/theirs", "x")
    with pytest.raises(FolderNotOwned):
        materialize_stage(spark.range(1), f"{folder}/theirs")
    assert spark.read.parquet(f"{folder}/theirs").count() == 3


def test_a_stage_is_replaced_by_the_next_store(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    materialize_stage(spark.range(5), f"{folder}/stage")
    assert materialize_stage(spark.range(2), f"{folder}/stage").count() == 2


def test_shuffles_start_from_one_partition_per_input_split_on_default_settings(spark, data_dir):
    keys = ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes",
            INITIAL_PARTITIONS_KEY)
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        tables = read_tables(spark, str(data_dir / "sf0.01"))
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert ensure_shuffle_partitions(spark, list(tables.values())) is None
        spark.conf.set("spark.sql.shuffle.partitions", "200")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
        spark.conf.unset(INITIAL_PARTITIONS_KEY)
        splits = sum(df.rdd.getNumPartitions() for df in tables.values())
        assert splits > 200
        assert ensure_shuffle_partitions(spark, [tables["measurement"]] * 4) is not None
        # A larger run in the same session gets a count of its own.
        assert ensure_shuffle_partitions(spark, list(tables.values())) == splits
        assert spark.conf.get(INITIAL_PARTITIONS_KEY) == str(splits)
        spark.conf.set(INITIAL_PARTITIONS_KEY, "123")
        assert ensure_shuffle_partitions(spark, list(tables.values())) is None
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
