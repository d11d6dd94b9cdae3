"""Declared columns and types of the input tables.

Each table lists the columns the extraction reads, with their Spark types. Inputs may
carry more columns; those pass through untouched. Names compare ignoring case.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _D, _F = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.DoubleType()
_TS = T.TimestampNTZType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "concept": _struct(
        ("concept_id", _L), ("concept_name", _S), ("domain_id", _S), ("vocabulary_id", _S),
        ("concept_class_id", _S), ("standard_concept", _S), ("concept_code", _S),
        ("valid_start_date", _D), ("valid_end_date", _D), ("invalid_reason", _S)),
    "code_list": _struct(
        ("list_id", _S), ("code", _S), ("code_type", _S), ("code_description", _S)),
    "address": _struct(
        ("location_id", _L), ("address_1", _S), ("city", _S), ("state", _S), ("zip", _S),
        ("county", _S)),
    "person": _struct(
        ("person_id", _L), ("gender_concept_id", _L), ("year_of_birth", _I),
        ("month_of_birth", _I), ("day_of_birth", _I), ("race_concept_id", _L),
        ("ethnicity_concept_id", _L), ("location_id", _L), ("person_source_value", _S)),
    "payer_plan_period": _struct(
        ("payer_plan_period_id", _L), ("person_id", _L), ("payer_plan_period_start_date", _D),
        ("payer_plan_period_end_date", _D), ("payer_source_value", _S),
        ("plan_source_value", _S)),
    "death": _struct(
        ("person_id", _L), ("death_date", _D), ("death_type_concept_id", _L),
        ("cause_source_value", _S)),
    "visit_occurrence": _struct(
        ("visit_occurrence_id", _L), ("person_id", _L), ("visit_concept_id", _L),
        ("visit_source_value", _S), ("visit_source_concept_id", _L),
        ("visit_start_datetime", _TS), ("visit_end_datetime", _TS), ("care_site_id", _L),
        ("admitting_concept_id", _L), ("admitting_source_value", _S),
        ("discharge_to_concept_id", _L), ("discharge_to_source_value", _S)),
    "condition_occurrence": _struct(
        ("condition_occurrence_id", _L), ("person_id", _L), ("condition_concept_id", _L),
        ("condition_start_date", _D), ("condition_end_date", _D),
        ("condition_type_concept_id", _L), ("visit_occurrence_id", _L),
        ("condition_source_value", _S), ("condition_source_concept_id", _L),
        ("condition_status_source_value", _S)),
    "measurement": _struct(
        ("measurement_id", _L), ("person_id", _L), ("measurement_concept_id", _L),
        ("measurement_date", _D), ("measurement_type_concept_id", _L),
        ("value_as_number", _F), ("value_as_concept_id", _L), ("unit_concept_id", _L),
        ("range_low", _F), ("range_high", _F), ("visit_occurrence_id", _L),
        ("measurement_source_value", _S), ("measurement_source_concept_id", _L),
        ("unit_source_value", _S), ("value_source_value", _S)),
    "drug_exposure": _struct(
        ("drug_exposure_id", _L), ("person_id", _L), ("drug_concept_id", _L),
        ("drug_exposure_start_date", _D), ("drug_exposure_end_date", _D),
        ("drug_type_concept_id", _L), ("stop_reason", _S), ("refills", _I),
        ("quantity", _F), ("days_supply", _I), ("sig", _S), ("route_concept_id", _L),
        ("lot_number", _S), ("visit_occurrence_id", _L), ("drug_source_value", _S),
        ("drug_source_concept_id", _L), ("route_source_value", _S)),
    "procedure_occurrence": _struct(
        ("procedure_occurrence_id", _L), ("person_id", _L), ("procedure_concept_id", _L),
        ("procedure_date", _D), ("procedure_type_concept_id", _L), ("quantity", _I),
        ("visit_occurrence_id", _L), ("procedure_source_value", _S),
        ("procedure_source_concept_id", _L)),
    "observation": _struct(
        ("observation_id", _L), ("person_id", _L), ("observation_concept_id", _L),
        ("observation_date", _D), ("observation_type_concept_id", _L),
        ("visit_occurrence_id", _L), ("observation_source_value", _S),
        ("observation_source_concept_id", _L), ("value_as_string", _S)),
}

CLINICAL_TABLES = tuple(TABLE_SCHEMAS)

# Optional inputs of the external-zip linkage: an outside patient source and a crosswalk
# from its patient id to person_id.
LINKAGE_SCHEMAS: dict[str, T.StructType] = {
    "external_patient": _struct(("pat_id", _L), ("zip", _S)),
    "id_crosswalk": _struct(("pat_id", _L), ("person_id", _L)),
}


def column_names(table: str) -> list[str]:
    return [f.name for f in TABLE_SCHEMAS[table].fields]


# Output columns of the extracts, in order.
CODE_SET_COLUMNS = ["concept_id", "concept_code", "vocabulary_id", "invalid_reason",
                    "code_description"]
TREATMENT_CODE_COLUMNS = ["concept_id", "concept_code", "concept_name", "vocabulary_id",
                          "code_description"]
COHORT_COLUMNS = ["person_id", "visit_occurrence_id", "condition_start_date",
                  "condition_end_date", "condition_source_value"]
RELAPSE_COLUMNS = ["person_id", "relapse_date", "concept_code", "code_description"]
DEATH_COLUMNS = ["person_id", "death_date"]
DEMOGRAPHIC_COLUMNS = ["person_id", "gender_concept_id", "year_of_birth", "race_concept_id",
                       "ethnicity_concept_id", "zip", "payer_plan_period_id",
                       "payer_source_value", "plan_source_value"]
VISIT_COLUMNS = ["person_id", "visit_occurrence_id", "visit_concept_id", "visit_source_value",
                 "visit_source_concept_id", "visit_start_datetime", "visit_end_datetime",
                 "care_site_id", "admitting_concept_id", "admitting_source_value",
                 "discharge_to_concept_id", "discharge_to_source_value"]
