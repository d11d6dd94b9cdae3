"""Courses of therapy: treatments of a person that follow each other without a long break."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.extracts import TREATMENT_SOURCES, listed_treatments


def treatment_episodes(events: dict[str, DataFrame], cohort: DataFrame, treatment_codes: DataFrame,
                       longest_break: int = 30, broadcast: bool | None = None,
                       small_cohort: bool = False) -> DataFrame:
    """Each member's listed treatments joined into episodes at most ``longest_break`` days apart.

    ``events`` has the tables named by the kinds of treatment. Procedures and observations last one
    day; a drug lasts until its end date, or one day if that is missing or before its start. One row
    per person and episode, numbered by date, with its first and last day, the number of distinct
    records, and their source concepts in ascending order.

    Records are summed up per person and first day before they are put in order, so a person's
    pass sees days, not records, however many treatments they have.
    """
    def records(kind: str) -> DataFrame:
        ident, _, start, _, _, _, source = TREATMENT_SOURCES[kind]
        listed = listed_treatments(events[kind], kind, cohort, treatment_codes, broadcast, small_cohort)
        end = F.greatest(start, "drug_exposure_end_date") if kind == "drug" else F.col(start)
        return listed.select("person_id", F.lit(kind).alias("kind"), F.col(ident).alias("id"),
                             F.col(start).alias("start"), end.alias("end"), F.col(source).alias("concept_id"))

    days = (reduce(DataFrame.unionByName, map(records, TREATMENT_SOURCES)).distinct()
            .groupBy("person_id", "start").agg(F.max("end").alias("end"), F.count("*").alias("records"),
                                               F.collect_set("concept_id").alias("concept_ids")))
    by_date = Window.partitionBy("person_id").orderBy("start")
    before = F.max("end").over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.datediff("start", before) > longest_break, F.lit(True))
    numbered = days.withColumn("begins", begins.cast("int")).withColumn("episode", F.sum("begins").over(by_date))
    return numbered.groupBy("person_id", F.col("episode").cast("int").alias("episode")).agg(
        F.min("start").alias("start_date"), F.max("end").alias("end_date"), F.sum("records").alias("treatments"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("concept_ids")))).alias("concept_ids"))
