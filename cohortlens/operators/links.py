"""Checks of the links between clinical tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Table -> link column -> the table and id column that it refers to.
_PERSON, _VISIT, _CONCEPT = (
    ("person", "person_id"), ("visit_occurrence", "visit_occurrence_id"), ("concept", "concept_id"))
_EVENTS = {
    "condition_occurrence": "condition_source_concept_id",
    "measurement": "measurement_source_concept_id",
    "drug_exposure": "drug_source_concept_id",
    "procedure_occurrence": "procedure_source_concept_id",
    "observation": "observation_source_concept_id",
}
LINKS: dict[str, dict[str, tuple[str, str]]] = {
    "person": {"location_id": ("address", "location_id")},
    "payer_plan_period": {"person_id": _PERSON},
    "death": {"person_id": _PERSON},
    "visit_occurrence": {"person_id": _PERSON, "visit_concept_id": _CONCEPT},
    **{table: {"person_id": _PERSON, "visit_occurrence_id": _VISIT, source: _CONCEPT}
       for table, source in _EVENTS.items()},
}
KNOWN = -1      # marks an id that exists, among the numbers of links that refer to it


def audit_links(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, link_column, rows, null_links, broken_links) for every link in :data:`LINKS`.

    Each table is read once with all its link columns, and once more for its ids if links refer
    to them. References and known ids are summed up per id in one shuffle, so a heavy patient is
    one row in it and repeated ids count nothing twice. Empty tables give rows of zeros.
    """
    links = [(table, column, target) for table, columns in LINKS.items() for column, target in columns.items()]

    def references(table: str) -> DataFrame:
        return tables[table].select(F.inline(F.array(*[
            F.struct(F.lit(target[0]).alias("target"), F.col(column).cast("bigint").alias("id"),
                     F.lit(number).alias("link"))
            for number, (source, column, target) in enumerate(links) if source == table])))

    known = [tables[table].select(F.lit(table).alias("target"), F.col(column).cast("bigint").alias("id"),
                                  F.lit(KNOWN).alias("link")) for table, column in {target for *_, target in links}]
    per_id = reduce(DataFrame.unionByName, [*map(references, LINKS), *known]).groupBy("target", "id").agg(
        F.bool_or(F.col("link") == KNOWN).alias("known"),
        *[F.count_if(F.col("link") == number).alias(f"link_{number}") for number in range(len(links))])

    def total(number: int, which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col(f"link_{number}"))), F.lit(0))

    return per_id.agg(F.array(*[
        F.struct(F.lit(table).alias("table"), F.lit(column).alias("link_column"),
                 total(number, F.lit(True)).alias("rows"), total(number, F.col("id").isNull()).alias("null_links"),
                 total(number, F.col("id").isNotNull() & ~F.col("known")).alias("broken_links"))
        for number, (table, column, _) in enumerate(links)]).alias("audits")).select(F.inline("audits"))
