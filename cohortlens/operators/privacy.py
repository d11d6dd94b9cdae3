"""Pseudonymised ids, generalised zips, and zips linked from an outside source.

Masking replaces an id with the hex SHA-256 of ``secret:kind:id``. The same id and
kind give the same key in every extract, so masked extracts still join; NULL ids stay
NULL. Keys are computed inside the JVM with built-in functions. Masking and zip
generalisation alone do not de-identify an extract: exact dates and free text remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.cohort import cohort_persons
from cohortlens.operators.relational import restrict

# Id columns of the extracts and the kind each one is keyed with.
ID_KINDS: dict[str, str] = {
    "person_id": "person",
    "visit_occurrence_id": "visit",
    "condition_occurrence_id": "condition",
    "drug_exposure_id": "drug",
    "measurement_id": "measurement",
    "procedure_occurrence_id": "procedure",
    "observation_id": "observation",
    "payer_plan_period_id": "payer",
    "provider_id": "provider",
    "visit_detail_id": "visit_detail",
    "location_id": "location",
}
# The requester's label of the site, and names of vocabularies.
NOT_RECORD_IDS = {"care_site_id", "vocabulary_id"}


def pseudonym(col: Column, kind: str | Column, secret: str) -> Column:
    """Lower-case hex SHA-256 of ``secret:kind:`` followed by the id in decimal."""
    return F.sha2(F.concat(F.lit(f"{secret}:"), F.lit(kind), F.lit(":"), col.cast("string")), 256)


def mask_ids(df: DataFrame, columns: dict[str, str | Column], secret: str,
             rename: dict[str, str] | None = None) -> DataFrame:
    """Replace each id column in ``columns`` (name -> kind) with its pseudonym.

    A kind is a text, or a column where it differs from row to row.
    ``rename`` optionally gives the masked columns new names; columns keep their place.
    """
    rename = rename or {}
    out = []
    for name in df.columns:
        if name in columns:
            out.append(pseudonym(F.col(name), columns[name], secret).alias(rename.get(name, name)))
        else:
            out.append(F.col(name))
    return df.select(*out)


def mask_all_ids(df: DataFrame, secret: str, kinds: dict[str, str | Column] = ID_KINDS) -> DataFrame:
    """Mask every id column present in ``df``, each with its own kind.

    Concept ids, vocabulary names and the site label stay. Any other column named like an id is refused, as it
    would be released raw.
    """
    unknown = [c for c in df.columns if c.lower().endswith("_id") and c not in kinds
               and not c.lower().endswith("concept_id") and c not in NOT_RECORD_IDS]
    if unknown:
        raise ValueError(f"no kind is known for the id columns {', '.join(unknown)}")
    return mask_ids(df, {c: kinds[c] for c in df.columns if c in kinds}, secret)


def generalize_zip(df: DataFrame, column: str = "zip", digits: int = 3) -> DataFrame:
    """Keep the first ``digits`` characters of the zip as stored; NULL when ``digits`` is 0."""
    if digits < 0:
        raise ValueError("digits must not be negative")
    short = F.lit(None).cast("string") if digits == 0 else F.substring(F.col(column), 1, digits)
    return df.select(*[short.alias(c) if c == column else F.col(c) for c in df.columns])


def link_external_attribute(external: DataFrame, crosswalk: DataFrame, cohort: DataFrame,
                            attribute: str = "zip") -> DataFrame:
    """Cohort persons' attribute from an outside patient source through an id crosswalk.

    One row per distinct (pat_id, attribute, person_id). The crosswalk is narrowed to
    cohort persons before it meets the outside source, so the large outside table joins
    a side no bigger than the cohort, which adaptive execution can broadcast.
    """
    members = restrict(crosswalk.select("pat_id", "person_id"), cohort_persons(cohort),
                       "person_id")
    linked = external.select("pat_id", attribute).join(members, "pat_id", "inner")
    return linked.select("pat_id", attribute, "person_id").distinct()
