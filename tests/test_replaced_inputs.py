"""Results follow what the input files hold now, whole or in parts, and releases hold no raw id."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.extracts import treatments_with_kind
from cohortlens.operators.privacy import mask_all_ids, pseudonym
from cohortlens.plans import queries as q
from cohortlens.plans.study import input_identity, release_study
from cohortlens.session import new_run_dir
from cohortlens.sources.tables import load_code_list, read_tables
from cohortlens.streaming import cohort_stream
from tests.tiny import D


@pytest.fixture
def folder(data_dir, tmp_path):
    """A copy of the smallest tables that a test may change."""
    copy = shutil.copytree(data_dir / "sf0.001", tmp_path / "tables", copy_function=shutil.copyfile)
    copy.chmod(0o755)
    return copy


def test_a_replaced_code_list_is_seen_in_one_session(spark, folder):
    assert q.codes_index_diagnosis(spark, str(folder)).count() > 0
    before = input_identity(read_tables(spark, str(folder)))
    path = folder / "code_list.parquet"
    rest = spark.read.parquet(str(path)).where("list_id <> 'A'").toPandas()
    rest.to_parquet(path)
    assert q.codes_index_diagnosis(spark, str(folder)).count() == 0
    assert input_identity(read_tables(spark, str(folder))) != before


@pytest.mark.parametrize("few_adults", [True, False])
def test_the_stream_reads_a_folder_of_part_files(spark, data_dir, tmp_path, monkeypatch, few_adults):
    monkeypatch.setattr(cohort_stream, "fits_broadcast", lambda persons: few_adults)

    def unchanged(source, target):
        return None if "condition_occurrence" in source else shutil.copyfile(source, target)

    folder = shutil.copytree(data_dir / "sf0.001", tmp_path / "parts", copy_function=unchanged)
    folder.chmod(0o755)     # copytree also copies that the given folder is read-only
    spark.read.parquet(str(data_dir / "sf0.001" / "condition_occurrence.parquet")).repartition(3).write.parquet(
        str(folder / "condition_occurrence.parquet"))
    want = sorted(map(str, q.cohort_adult_diagnosis(spark, str(folder)).collect()))
    assert want and sorted(map(str, q.cohort_from_condition_stream(spark, str(folder)).collect())) == want


def test_code_lists_are_read_by_header(spark, tmp_path):
    stacked = tmp_path / "stacked.csv"
    stacked.write_text("code,code_description,LIST_ID,code_type\n204.00, spaced ,A,ICD9\n001,,B,RV\n002,\"\",B,RV\n")
    rows = [tuple(r) for r in load_code_list(spark, str(stacked)).select("list_id", "code", "code_description").collect()]
    assert sorted(rows) == [("A", "204.00", " spaced "), ("B", "001", None), ("B", "002", "")]
    single = tmp_path / "single.csv"
    single.write_text("code,code_type,code_description\nC91,ICD10,leukemia\n")
    assert [r.list_id for r in load_code_list(spark, str(single), "C").collect()] == ["C"]
    with pytest.raises(ValueError, match="list_id"):
        load_code_list(spark, str(single))


def test_every_record_id_is_masked(spark):
    raw = spark.createDataFrame([(7, 8, 9, 10, "SITE")], "person_id long, provider_id long, "
                                "visit_detail_id long, drug_concept_id long, care_site_id string")
    row = mask_all_ids(raw, "k0").first()
    # SHA-256 of "k0:person:7", computed outside of this library.
    assert row.person_id == "06b9a13c5bbb9e96387da0feab47ae716a860960efcf34012726f4a4e18a6c5f"
    assert row.drug_concept_id == 10 and row.care_site_id == "SITE"
    assert len(row.provider_id) == len(row.visit_detail_id) == 64
    assert raw.select(pseudonym(F.lit(None).cast("long"), "person", "k0")).first()[0] is None
    with pytest.raises(ValueError, match="badge_id"):
        mask_all_ids(raw.withColumn("badge_id", F.lit(1)), "k0")


def test_treatments_are_masked_by_the_table_they_come_from(spark):
    # A released drug has to join the medications; ids of one number but other tables do not.
    names = "id long, person_id long, concept long, date date, type long, quantity {}, visit long, value string, vocabulary string, source long"
    row = (5, 1, 0, D(2020, 1, 1), 0, None, 100, "x", "v", 6)
    procedures = spark.createDataFrame([row, (*row[:-1], 7), (*row[:-1], 7)], names.format("int"))
    observations = spark.createDataFrame([row, (*row[:-1], 7), (*row[:-1], 8)], names.format("double"))
    drugs = spark.createDataFrame([row], names.format("double"))
    got = treatments_with_kind(procedures, observations, drugs)
    assert {(r.source, r.kind) for r in got.collect()} == {(6, "drug"), (7, "procedure"), (8, "observation")}
    assert got.count() == 3
    masked = mask_all_ids(got.select(F.col("id").alias("procedure_occurrence_id"), "kind"), "k0",
                          {"procedure_occurrence_id": F.col("kind")})
    keys = {r.kind: r.procedure_occurrence_id for r in masked.collect()}
    medication = spark.range(5, 6).select(pseudonym(F.col("id"), "drug", "k0")).first()[0]
    assert keys["drug"] == medication and len(set(keys.values())) == 3


def test_an_incomplete_run_is_not_released(spark):
    with pytest.raises(ValueError, match="not complete"):
        release_study(spark, new_run_dir(spark, "raw"), new_run_dir(spark, "release"), "k0")
