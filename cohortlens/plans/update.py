"""Deliveries brought up to date by redoing only the patients whose records changed.

A delivery keeps a fingerprint of each patient's records. An update compares them with those of
the tables as they are now, runs the request for the patients that differ, and takes everyone
else's rows from the delivery before. It writes a folder of its own and leaves the earlier one as
it is, so a stopped update never mixes two states: its folder isn't complete until all extracts are.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.extracts import repeat_rows, surplus_copies
from cohortlens.operators.relational import key_side, keys_fit_broadcast, restrict
from cohortlens.plans.config import StudyConfig
from cohortlens.plans.study import (
    EXTRACTS, comorbidity_stage, input_identity, run_study, settle, treatment_stage)
from cohortlens.session import ensure_shuffle_partitions, ensure_skew_handling
from cohortlens.sources.sinks import (
    claim_folder, holds_data, materialize_stage, read_markers, write_verified, written_report)


class NotUpdatable(ValueError):
    """The earlier delivery is incomplete, or wasn't made by :func:`deliver` or an update."""


def _digest(rows: DataFrame) -> list:
    """Aggregates that tell one bag of rows from another, in any order."""
    return [F.count("*").alias("rows"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("digest")]


def _fingerprints(tables: dict[str, DataFrame]) -> DataFrame:
    """(person_id, rows, digest) of everything that the tables hold on each person, zip included."""
    zips = tables["address"].select("location_id", "zip")
    linked = tables | {"person": tables["person"].join(zips, "location_id", "left")}
    hashes = [table.select("person_id", F.xxhash64(F.lit(name), *table.columns).alias("hash"))
              for name, table in sorted(linked.items()) if "person_id" in table.columns]
    stacked = reduce(DataFrame.unionByName, hashes)
    return stacked.groupBy("person_id").agg(
        F.count("*").alias("rows"), F.sum(F.col("hash").cast("decimal(38,0)")).alias("digest"))


def _store_state(tables: dict[str, DataFrame], config: StudyConfig, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Fingerprints of persons, and of the parameters, code lists and vocabulary that all persons share."""
    shared = reduce(DataFrame.unionByName, [
        tables[name].agg(*_digest(tables[name])).withColumn("part", F.lit(name)) for name in ("concept", "code_list")
    ]).withColumn("config", F.lit(config.fingerprint()))
    return (materialize_stage(_fingerprints(tables), f"{out_dir}/_stage/persons", owned=True),
            materialize_stage(shared, f"{out_dir}/_stage/shared", owned=True))


def deliver(spark: SparkSession, tables: dict[str, DataFrame], config: StudyConfig, out_dir: str) -> DataFrame:
    """:func:`run_study` into ``out_dir``, kept with what a later update needs to know."""
    config = config.resolved()
    report = run_study(spark, tables, config, out_dir)
    _store_state(tables, config, out_dir)
    return report


def update_delivery(spark: SparkSession, earlier_dir: str, tables: dict[str, DataFrame], config: StudyConfig,
                    out_dir: str, parallelism: int = 4) -> DataFrame:
    """Write the delivery in ``earlier_dir`` as it is by ``tables`` now into ``out_dir``.

    Every extract equals that of a whole run. Rows that came and went are written under
    ``out_dir/_changes/<extract>/added`` and ``removed``; rows are compared whole, repeats counted.
    Returns (extract, rows, added, removed). New parameters, code lists or a new vocabulary redo
    everyone. Events are taken to belong to the patient of their visit.
    """
    config = config.resolved()
    markers = read_markers(spark, earlier_dir)
    if set(EXTRACTS) - set(markers) or not holds_data(spark, f"{earlier_dir}/_stage/shared"):
        raise NotUpdatable(f"{earlier_dir} holds no complete delivery")
    ensure_skew_handling(spark)
    ensure_shuffle_partitions(spark, list(tables.values()))
    claim_folder(spark, out_dir)
    persons, shared = _store_state(tables, config, out_dir)
    before = spark.read.parquet(f"{earlier_dir}/_stage/persons")
    differ = (persons.exceptAll(before)).unionByName(before.exceptAll(persons))
    if not shared.exceptAll(spark.read.parquet(f"{earlier_dir}/_stage/shared")).isEmpty():
        differ = persons.unionByName(before)
    changed = materialize_stage(differ.select("person_id").distinct(), f"{out_dir}/_stage/changed", owned=True)
    small = keys_fit_broadcast(changed.count(), config.max_broadcast_rows, config.max_broadcast_bytes)
    redone_dir = f"{out_dir}/_stage/redone"
    run_study(spark, {name: restrict(table, changed, "person_id", broadcast=small)
                      if "person_id" in table.columns else table for name, table in tables.items()},
              config, redone_dir)
    redone_markers = read_markers(spark, redone_dir)
    fingerprint = f"{config.fingerprint()}-{input_identity(tables)}"

    def kept(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(changed) if small else changed, "person_id", "left_anti").select(rows.columns)

    def update(name: str) -> None:
        old, new = (spark.read.parquet(f"{folder}/{name}") for folder in (earlier_dir, redone_dir))
        own, same_columns = "person_id" in new.columns, old.columns == new.columns
        stage = {"treatments": treatment_stage, "comorbidities": comorbidity_stage}.get(name)
        if stage:     # a release needs the table that each treatment id comes from, and conditions before they are repeated
            past_stage, new_stage = [spark.read.parquet(stage(folder, marks[name]["fingerprint"]))
                                     for folder, marks in ((earlier_dir, markers), (redone_dir, redone_markers))]
            result = materialize_stage(kept(past_stage).unionByName(new_stage) if same_columns else new_stage,
                                       stage(out_dir, fingerprint), owned=True)
            result = result.drop("kind") if name == "treatments" else repeat_rows(result)
        else:
            result = kept(old).unionByName(new) if own and same_columns else new
        write_verified(result, f"{out_dir}/{name}", name, fingerprint=fingerprint, owned=True)
        minus = DataFrame.exceptAll
        if name == "comorbidities" and same_columns:
            old, new, minus = past_stage, new_stage, surplus_copies
        past = old.join(key_side(changed, "person_id", small), "person_id").select(old.columns) if own else old
        for change, one, other in (("added", new, past), ("removed", past, new)):
            write_verified(minus(one, other) if same_columns else one, f"{out_dir}/_changes/{name}/{change}",
                           name, owned=True)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        settle([pool.submit(update, name) for name in EXTRACTS])
    report = written_report(spark, [f"{out_dir}/{name}" for name in EXTRACTS])
    for change in ("added", "removed"):
        counts = written_report(spark, [f"{out_dir}/_changes/{name}/{change}" for name in EXTRACTS])
        report = report.join(counts.withColumnRenamed("rows", change), "extract")
    return report
