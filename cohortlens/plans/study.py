"""The whole data request: code sets, one shared cohort, and every extract as files.

The vocabulary is read once for all five code lists. Condition rows are read once for
the three diagnosis code sets and stored as a stage; the cohort, relapses, cancers and
complications all come from that stage. The cohort is written first and every other
extract reads the written copy, so it is computed once and a lost executor never
recomputes it. Each extract is written with a read-back check and a completion marker,
and a rerun skips the extracts already complete for the same inputs and parameters.
"""

from __future__ import annotations

import hashlib
import threading
from concurrent.futures import FIRST_EXCEPTION, Future, ThreadPoolExecutor, wait
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.codesets import (
    code_set, resolve_codes, treatment_code_set, unresolved_codes, visit_type_codes)
from cohortlens.operators.cohort import (
    BadBirthDate, adult_persons, cohort_adult_diagnosis, cohort_persons, validate_birth_dates)
from cohortlens.operators.extracts import (
    COPIES, counted_comorbidities, diagnoses_of, extract_code_set_diagnoses, extract_comorbidities,
    extract_deaths, extract_demographics, extract_labs, extract_medications, extract_relapses,
    extract_treatments, extract_visits, relapse_codes, relapses_of, repeat_rows, treatments_combined,
    treatments_with_kind)
from cohortlens.operators.privacy import ID_KINDS, generalize_zip, mask_all_ids
from cohortlens.operators.relational import (
    all_fit_broadcast, dedupe_hidden_key, keys_fit_broadcast, restrict, small_side)
from cohortlens.plans.config import StudyConfig
from cohortlens.session import ensure_shuffle_partitions, ensure_skew_handling, shared_work_dir
from cohortlens.sources.schemas import COHORT_COLUMNS, column_names
from cohortlens.sources.sinks import (
    claim_folder, materialize_stage, read_markers, write_verified, written_report)

EXTRACTS = ("index_codes", "cohort", "relapses", "comorbidities", "cancers", "deaths",
            "complications", "demographics", "visits", "medications", "labs", "treatments")


class StudyStopped(RuntimeError):
    """Raised by a progress callback to stop a run part-way."""


@dataclass
class CodeSets:
    """The resolved code sets of one request.

    ``broadcast`` records the one size check made for all of them: when true, every
    code set has at most ``max_broadcast_rows`` rows and ``max_broadcast_bytes``
    estimated bytes, and joins broadcast it.
    """

    resolved: DataFrame
    index: DataFrame
    cancer: DataFrame
    complication: DataFrame
    lab: DataFrame
    treatment: DataFrame
    visit_types: DataFrame
    broadcast: bool


def resolve_study_codes(tables: dict[str, DataFrame], config: StudyConfig) -> CodeSets:
    """Resolve all five lists in one pass over the vocabulary and store the small result.

    The resolved pairs, the treatment set and the visit types are checkpointed and counted
    once, so a later call sees a vocabulary or list that was replaced. Every other code set
    is a filter of the resolved pairs, so the largest count bounds them all.
    """
    shared_work_dir(tables["concept"].sparkSession)
    ids = config.list_ids
    rules = {ids["index"]: config.diagnosis_rules, ids["cancer"]: config.diagnosis_rules,
             ids["complication"]: config.diagnosis_rules, ids["lab"]: config.lab_rules,
             ids["treatment"]: config.treatment_rules}
    resolved = resolve_codes(tables["concept"], tables["code_list"], rules).checkpoint()
    treatment = treatment_code_set(resolved, tables["code_list"], ids["treatment"],
                                   config.pass_through_type).checkpoint()
    visit_types = visit_type_codes(tables["concept"], config.visit_codes,
                                   config.visit_domain).checkpoint()
    small = all_fit_broadcast([resolved, treatment, visit_types], config.max_broadcast_rows,
                              config.max_broadcast_bytes)
    return CodeSets(
        resolved=resolved,
        index=code_set(resolved, ids["index"]),
        cancer=code_set(resolved, ids["cancer"]),
        complication=code_set(resolved, ids["complication"]),
        lab=code_set(resolved, ids["lab"]),
        treatment=treatment,
        visit_types=visit_types,
        broadcast=small,
    )


def tag_diagnoses(conditions: DataFrame, codes: CodeSets, config: StudyConfig) -> DataFrame:
    """Condition rows matching any diagnosis code set, tagged with the set they match.

    One scan of the condition table serves the cohort, relapses, cancers and
    complications. Each row carries the matching concept code and, for index codes,
    the list description used to find relapses.
    """
    def tagged(cs: DataFrame, tag: str, with_description: bool) -> DataFrame:
        desc = F.col("code_description") if with_description else F.lit(None).cast("string")
        return cs.select(F.col("concept_id").alias("condition_source_concept_id"),
                         "concept_code", desc.alias("code_description"),
                         F.lit(tag).alias("code_set"))
    keyword_rows = relapse_codes(codes.index, config.relapse_keyword)
    sets = (tagged(codes.index, "index", False)
            .unionByName(tagged(keyword_rows, "relapse", True))
            .unionByName(tagged(codes.cancer, "cancer", False))
            .unionByName(tagged(codes.complication, "complication", False))
            .distinct())
    keep = COHORT_COLUMNS + ["condition_source_concept_id"]
    return (conditions.select(*keep)
            .join(small_side(sets, codes.broadcast), "condition_source_concept_id", "inner")
            .drop("condition_source_concept_id"))


def _input_files(table: DataFrame) -> DataFrame:
    """One row for each file that ``table`` reads rows from, with a hash of its path, size and time of change."""
    try:
        seen = table.select(*[f"_metadata.file_{part}" for part in ("path", "size", "modification_time")])
    except AnalysisException:     # a table made of several, or of rows in memory, doesn't say where rows come from
        files = table.inputFiles()
        seen = (table.sparkSession.read.format("binaryFile").load(files).select("path", "length", "modificationTime")
                if files else table.sparkSession.range(0))
    return seen.select(F.xxhash64("*").alias("file")).distinct()


def input_identity(tables: dict[str, DataFrame]) -> str:
    """Digest of all input files. Tasks report and count them; no data column is read."""
    counted = [_input_files(table).agg(
        F.lit(name).alias("name"), F.count("*").alias("files"),
        F.sum(F.col("file").cast("decimal(38,0)")).alias("sum")) for name, table in sorted(tables.items())]
    rows = reduce(DataFrame.unionByName, counted).orderBy("name").collect()
    return hashlib.sha256(repr([tuple(row) for row in rows]).encode()).hexdigest()[:16]


class StudyRun:
    """One run of the request into ``out_dir``; see :func:`run_study`."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame], config: StudyConfig,
                 out_dir: str, resume: bool = True,
                 on_written: Callable[[str], None] | None = None,
                 parallelism: int = 4) -> None:
        self.spark = spark
        self.parallelism = parallelism
        self.tables = tables
        self.config = config.resolved()
        self.out_dir = out_dir.rstrip("/")
        self.resume = resume
        self.on_written = on_written
        self.fingerprint = f"{self.config.fingerprint()}-{input_identity(tables)}"
        self._lock = threading.Lock()
        self._markers: dict[str, dict] | None = None
        self.rows: dict[str, int] = {}

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def _complete(self, name: str) -> bool:
        if not self.resume:
            return False
        if self._markers is None:
            self._markers = read_markers(self.spark, self.out_dir)
        marker = self._markers.get(name)
        return marker is not None and marker.get("fingerprint") == self.fingerprint

    def deliver(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write an extract unless already complete; return the written copy."""
        if self._complete(name):
            self.rows[name] = int(self._markers[name]["rows"])
        else:
            result = write_verified(build(), self.path(name), name,
                                    fingerprint=self.fingerprint, owned=True)
            self.rows[name] = result.rows
            if self.on_written is not None:
                with self._lock:
                    self.on_written(name)
        return self.spark.read.parquet(self.path(name))

    def run(self) -> DataFrame:
        ensure_skew_handling(self.spark)
        ensure_shuffle_partitions(self.spark, list(self.tables.values()))
        claim_folder(self.spark, self.out_dir)
        t, cfg = self.tables, self.config
        codes = resolve_study_codes(t, cfg)
        wide = codes.broadcast
        stage = f"{self.out_dir}/_stage/diagnoses-{self.fingerprint}"
        holder: dict[str, DataFrame] = {}

        stage_lock = threading.Lock()

        def tagged() -> DataFrame:
            with stage_lock:
                if "df" not in holder:
                    holder["df"] = materialize_stage(
                        tag_diagnoses(t["condition_occurrence"], codes, cfg), stage,
                        owned=True)
            return holder["df"]

        def of_set(tag: str) -> DataFrame:
            return tagged().where(F.col("code_set") == F.lit(tag))

        def build_cohort() -> DataFrame:
            candidates = of_set("index")
            if cfg.on_bad_birth == "error":
                bad = restrict(validate_birth_dates(t["person"]), candidates, "person_id")
                if bad.limit(1).count() > 0:
                    raise BadBirthDate("a person with a listed diagnosis has no valid birth date")
            adults = restrict(candidates, adult_persons(t["person"], cfg.as_of, cfg.min_age),
                              "person_id")
            return dedupe_hidden_key(adults, COHORT_COLUMNS, "concept_code")

        self._complete("cohort")
        with ThreadPoolExecutor(max_workers=self.parallelism) as pool:
            first = [pool.submit(self.deliver, "index_codes", lambda: codes.index)]
            if not self._complete("cohort"):
                first.append(pool.submit(tagged))
            settle(first)
            cohort = self.deliver("cohort", build_cohort)
            persons = cohort_persons(cohort)
            # Every key set derived from the cohort (persons, index visits, first
            # dates, row counts) has at most as many rows as the cohort, whose row
            # count the write observed, and fixed-width rows: that bound decides
            # broadcasting them.
            small = keys_fit_broadcast(self.rows["cohort"], cfg.max_broadcast_rows,
                                       cfg.max_broadcast_bytes)

            def visits_then_medications() -> None:
                visits = self.deliver("visits", lambda: extract_visits(
                    t["visit_occurrence"], cohort, codes.visit_types, cfg.care_site,
                    broadcast=wide, small_cohort=small))
                small_visits = keys_fit_broadcast(self.rows["visits"],
                                                  cfg.max_broadcast_rows,
                                                  cfg.max_broadcast_bytes)
                self.deliver("medications", lambda: extract_medications(
                    t["drug_exposure"], visits, small_visits))

            def build_treatments() -> DataFrame:
                branches = [extract_treatments(t[table], kind, cohort, codes.treatment,
                                               distinct=False, broadcast=wide,
                                               small_cohort=small)
                            for kind, table in (("procedure", "procedure_occurrence"),
                                                ("observation", "observation"),
                                                ("drug", "drug_exposure"))]
                # A release masks treatment ids by kind, which the extract does not show.
                return materialize_stage(treatments_with_kind(*branches), treatment_stage(
                    self.out_dir, self.fingerprint), owned=True).drop("kind")

            def build_comorbidities() -> DataFrame:
                # A release masks each condition once, before its copies are made.
                return repeat_rows(materialize_stage(
                    counted_comorbidities(t["condition_occurrence"], cohort, small),
                    comorbidity_stage(self.out_dir, self.fingerprint), owned=True))

            jobs = {
                "relapses": lambda: relapses_of(of_set("relapse"), cohort, small),
                "comorbidities": build_comorbidities,
                "cancers": lambda: diagnoses_of(of_set("cancer"), persons, small),
                "deaths": lambda: extract_deaths(t["death"], cohort, small),
                "complications": lambda: diagnoses_of(of_set("complication"), persons,
                                                      small),
                "demographics": lambda: extract_demographics(
                    t["person"], t["payer_plan_period"], t["address"], cohort, small),
                "labs": lambda: extract_labs(t["measurement"], cohort, codes.lab, wide,
                                             small),
                "treatments": build_treatments,
            }
            quarantine = f"{self.out_dir}/quarantine"
            futures = [pool.submit(visits_then_medications),
                       pool.submit(quarantine_unresolved_codes, codes, t["code_list"], cfg,
                                   quarantine, True),
                       pool.submit(quarantine_birth_dates, t["person"], quarantine, True)]
            futures += [pool.submit(self.deliver, name, build) for name, build in jobs.items()]
            settle(futures)
        return written_report(self.spark, [self.path(n) for n in EXTRACTS])


def treatment_stage(out_dir: str, fingerprint: str) -> str:
    return f"{out_dir}/_stage/treatments-{fingerprint}"


def comorbidity_stage(out_dir: str, fingerprint: str) -> str:
    return f"{out_dir}/_stage/comorbidities-{fingerprint}"


def settle(futures: list[Future]) -> None:
    """Wait for the futures; on the first error cancel those not started and re-raise.

    Extracts already being written finish their write, so every folder still holds
    exactly one complete write or none.
    """
    done, _ = wait(futures, return_when=FIRST_EXCEPTION)
    failed = [f for f in futures if f.done() and not f.cancelled() and f.exception()]
    if failed:
        for future in futures:
            future.cancel()
        wait(futures)
        raise failed[0].exception()


def run_study(spark: SparkSession, tables: dict[str, DataFrame], config: StudyConfig,
              out_dir: str, resume: bool = True,
              on_written: Callable[[str], None] | None = None,
              parallelism: int = 4) -> DataFrame:
    """Run the whole request into ``out_dir`` and return (extract, rows) per extract.

    ``out_dir`` is claimed first: it must be new, empty, or an earlier output folder of
    this library, so a mistyped path never loses someone's files. Every extract folder
    is replaced, never appended to, and marked complete only after its read-back check. With
    ``resume`` an extract already complete for the same inputs and parameters is skipped, so
    a run stopped at any point can be started again. ``on_written`` is called with each
    extract name once it is complete.
    Independent extracts are written by up to ``parallelism`` concurrent Spark jobs.
    """
    return StudyRun(spark, tables, config, out_dir, resume, on_written, parallelism).run()


def quarantine_unresolved_codes(codes: CodeSets, code_list: DataFrame, config: StudyConfig,
                                out_dir: str, owned: bool = False) -> DataFrame:
    """Write the listed codes that resolved to nothing to ``out_dir/unresolved_codes``.

    ``owned=True`` says ``out_dir`` lies inside a folder the caller has claimed.
    """
    ids = config.list_ids
    report = unresolved_codes(codes.resolved, code_list, list(ids.values()),
                              {ids["treatment"]: config.pass_through_type})
    path = f"{out_dir}/unresolved_codes"
    write_verified(report, path, "unresolved_codes", owned=owned)
    return code_list.sparkSession.read.parquet(path)


def quarantine_birth_dates(person: DataFrame, out_dir: str, owned: bool = False) -> DataFrame:
    """Write persons whose birth parts form no date to ``out_dir/invalid_birth_dates``.

    ``owned=True`` says ``out_dir`` lies inside a folder the caller has claimed.
    """
    path = f"{out_dir}/invalid_birth_dates"
    write_verified(validate_birth_dates(person), path, "invalid_birth_dates", owned=owned)
    return person.sparkSession.read.parquet(path)


def release_study(spark: SparkSession, raw_dir: str, release_dir: str, secret: str,
                  zip_digits: int = 3, parallelism: int = 4) -> DataFrame:
    """Write a release of a complete run: every id pseudonymised, zips shortened.

    Reads the raw extract folders of :func:`run_study` and writes the release into a
    separate folder; no raw id is written there. Ids of treatments are masked as those of the
    table that they come from, so a drug has one pseudonym in all extracts. Columns that a site
    added to its tables stay behind, whatever they are called. A run with an
    extract that is missing or comes from other inputs than the rest is refused.
    """
    markers = read_markers(spark, raw_dir)
    missing = [name for name in EXTRACTS if name not in markers]
    if missing:
        raise ValueError(f"the run in {raw_dir} is not complete: {', '.join(missing)}")
    if len({markers[name]["fingerprint"] for name in EXTRACTS}) > 1:
        raise ValueError(f"{raw_dir} holds extracts of different runs")

    def release(name: str) -> None:
        if name == "treatments":
            raw = spark.read.parquet(treatment_stage(raw_dir, markers[name]["fingerprint"]))
            masked = mask_all_ids(raw, secret, ID_KINDS | {"procedure_occurrence_id": F.col("kind")}
                                  ).drop("kind")
        elif name == "comorbidities":
            raw = spark.read.parquet(comorbidity_stage(raw_dir, markers[name]["fingerprint"]))
            masked = repeat_rows(mask_all_ids(raw.select(*column_names("condition_occurrence"), COPIES), secret))
        else:
            masked = mask_all_ids(spark.read.parquet(f"{raw_dir}/{name}"), secret)
        if "zip" in masked.columns:
            masked = generalize_zip(masked, "zip", zip_digits)
        write_verified(masked, f"{release_dir}/{name}", name, owned=True)

    claim_folder(spark, release_dir)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        settle([pool.submit(release, name) for name in EXTRACTS])
    return written_report(spark, [f"{release_dir}/{name}" for name in EXTRACTS])


def plan_extracts(tables: dict[str, DataFrame], config: StudyConfig) -> dict[str, DataFrame]:
    """The twelve extracts of a request as lazy DataFrames, without writing anything.

    Useful to inspect or test a request interactively; :func:`run_study` is the durable
    form. Only the code sets are computed at once.
    """
    cfg = config.resolved()
    t = tables
    codes = resolve_study_codes(t, cfg)
    wide = codes.broadcast
    cohort = cohort_adult_diagnosis(t["condition_occurrence"], t["person"], codes.index,
                                    cfg.as_of, cfg.min_age, cfg.on_bad_birth, wide)
    visits = extract_visits(t["visit_occurrence"], cohort, codes.visit_types, cfg.care_site,
                            broadcast=wide)
    branches = [extract_treatments(t[table], kind, cohort, codes.treatment, distinct=False,
                                   broadcast=wide)
                for kind, table in (("procedure", "procedure_occurrence"),
                                    ("observation", "observation"), ("drug", "drug_exposure"))]
    return {
        "index_codes": codes.index,
        "cohort": cohort,
        "relapses": extract_relapses(t["condition_occurrence"], cohort, codes.index,
                                     cfg.relapse_keyword, wide),
        "comorbidities": extract_comorbidities(t["condition_occurrence"], cohort),
        "cancers": extract_code_set_diagnoses(t["condition_occurrence"], cohort, codes.cancer,
                                              wide),
        "deaths": extract_deaths(t["death"], cohort),
        "complications": extract_code_set_diagnoses(t["condition_occurrence"], cohort,
                                                    codes.complication, wide),
        "demographics": extract_demographics(t["person"], t["payer_plan_period"],
                                             t["address"], cohort),
        "visits": visits,
        "medications": extract_medications(t["drug_exposure"], visits),
        "labs": extract_labs(t["measurement"], cohort, codes.lab, wide),
        "treatments": treatments_combined(*branches),
    }
