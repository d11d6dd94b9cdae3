"""Builds small clinical tables from a few hand-written rows.

All rows are made up for the tests. Columns not given are NULL; every table has its
declared schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.schemas import TABLE_SCHEMAS

D = dt.date


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = TABLE_SCHEMAS[name]
    names = [f.name for f in schema.fields]
    for row in rows:
        unknown = set(row) - set(names)
        assert not unknown, f"{name}: unknown columns {unknown}"
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], schema)


def concept(cid: int, code: str, vocab: str, domain: str = "Condition",
            invalid: str | None = None, name: str | None = None) -> dict:
    return {"concept_id": cid, "concept_code": code, "vocabulary_id": vocab,
            "domain_id": domain, "concept_name": name or f"concept {cid}",
            "concept_class_id": "x", "valid_start_date": D(2000, 1, 1),
            "valid_end_date": D(2099, 12, 31), "invalid_reason": invalid}


def person(pid: int, y: int | None = 1970, m: int | None = 1, d: int | None = 1,
           location: int | None = None) -> dict:
    return {"person_id": pid, "gender_concept_id": 8507, "year_of_birth": y,
            "month_of_birth": m, "day_of_birth": d, "location_id": location}


def condition(cid: int, pid: int, source: int | None, start: dt.date | None,
              visit: int | None = None, end: dt.date | None = None,
              value: str = "K10") -> dict:
    return {"condition_occurrence_id": cid, "person_id": pid, "condition_concept_id": 0,
            "condition_type_concept_id": 0, "condition_source_concept_id": source,
            "condition_start_date": start, "condition_end_date": end,
            "visit_occurrence_id": visit, "condition_source_value": value}


def visit(vid: int, pid: int, vtype: int | None, start: dt.date = D(2015, 3, 10)) -> dict:
    ts = dt.datetime.combine(start, dt.time())
    return {"visit_occurrence_id": vid, "person_id": pid, "visit_concept_id": vtype,
            "visit_start_datetime": ts, "visit_end_datetime": ts, "care_site_id": 77}


def code(list_id: str, code_text: str | None, code_type: str | None,
         description: str | None = "listed") -> dict:
    return {"list_id": list_id, "code": code_text, "code_type": code_type,
            "code_description": description}


# The vocabulary most cases share: a diagnosis code in two vocabularies, a cancer and a
# complication code, a lab code, treatment codes, and visit types.
BASE_CONCEPTS = [
    concept(1, "K10", "ICD10"), concept(2, "K10", "ICD10CM"),
    concept(3, "C50", "ICD10"), concept(4, "D20", "ICD10"),
    concept(5, "1234-5", "LOINC", "Measurement"), concept(6, "99213", "CPT4", "Procedure"),
    concept(7, "J9000", "HCPCS", "Procedure"),
    concept(9001, "IP", "Visit", "Visit"), concept(9002, "OP", "Visit", "Visit"),
    concept(9005, "HOME", "Visit", "Visit"),
]
BASE_CODES = [
    code("A", "K10", "ICD-10", "leukemia, in relapse"),
    code("C", "C50", "ICD-10", "cancer"),
    code("D", "D20", "ICD-10", "complication"),
    code("E", "1234-5", "LOINC", "lab"),
    code("B", "99213", "CPT4", "office visit"),
    code("B", "J9000", "HCPC", "chemo"),
    code("B", "0360", "RV", "revenue"),
]


def world(spark: SparkSession, **overrides: list[dict]) -> dict[str, DataFrame]:
    """All twelve tables: the shared vocabulary and lists, otherwise empty unless given."""
    rows = {name: [] for name in TABLE_SCHEMAS}
    rows["concept"] = list(BASE_CONCEPTS)
    rows["code_list"] = list(BASE_CODES)
    rows.update(overrides)
    return {name: table(spark, name, r) for name, r in rows.items()}
