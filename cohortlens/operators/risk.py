"""The risk of a relapse soon after diagnosis, learned from the cohort itself."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import birth_date
from cohortlens.operators.analysis import TIMELINE_EVENTS, dated_events
from cohortlens.operators.cohort import first_index_dates
from cohortlens.operators.relational import key_side, restrict
from cohortlens.session import shared_work_dir

WITHIN_DAYS = 365
FOLDS = 4               # each member is judged by a model that saw only the other folds
CONCEPT_FEATURES = 1 << 12
PENALTY = 0.02          # on squared weights; all features have a similar range


def relapse_risk(person: DataFrame, cohort: DataFrame, relapses: DataFrame, tables: dict[str, DataFrame],
                 as_of: dt.date, small_cohort: bool = False, folds: int = FOLDS) -> DataFrame:
    """(person_id, relapsed, risk): whether each member relapsed within a year, and how likely that was.

    The year starts after the first index date; members without one are left out. ``relapsed`` is null
    while the year isn't over on ``as_of`` and no relapse is recorded yet. ``risk`` comes from a logistic
    regression on what was on record by the first index date. Members are split into folds by id, and
    each fold is judged by a model of the others, so nobody's own later records touch their risk.
    If the others have no known outcome, the risk is one half.
    """
    shared_work_dir(person.sparkSession)
    first = first_index_dates(cohort)
    known = _with_features(_histories(person, first, tables, small_cohort).join(
        _outcomes(first, relapses, as_of), "person_id")).withColumn(
        "fold", F.pmod(F.xxhash64("person_id"), F.lit(folds))).checkpoint()
    return reduce(DataFrame.unionByName, [
        _judged(known.where((F.col("fold") != fold) & F.col("relapsed").isNotNull()), known.where(F.col("fold") == fold))
        for fold in range(folds)])


def _outcomes(first: DataFrame, relapses: DataFrame, as_of: dt.date) -> DataFrame:
    """(person_id, relapsed) of every person with a first index date."""
    days = F.datediff("relapse_date", "first_date")
    relapsed = relapses.join(first, "person_id").where(days.between(1, WITHIN_DAYS)).select("person_id").distinct()
    year_over = F.date_add("first_date", WITHIN_DAYS) <= F.lit(as_of)
    return first.join(relapsed.withColumn("relapsed", F.lit(True)), "person_id", "left").select(
        "person_id", F.coalesce("relapsed", F.when(year_over, F.lit(False))).alias("relapsed"))


def _histories(person: DataFrame, first: DataFrame, tables: dict[str, DataFrame], small_cohort: bool) -> DataFrame:
    """One row per person of ``first``: traits, records of each kind and the concepts seen by that date.

    Repeated records count once. A person's set of concepts is bounded by the vocabulary.
    """
    dates = key_side(first, "person_id", small_cohort)
    records = reduce(DataFrame.unionByName, [
        dated_events({name: table}).join(dates, "person_id").where("date <= first_date")
        .select("person_id", "event", "concept_id", "date") for name, table in tables.items()]).distinct()
    kinds = [TIMELINE_EVENTS[name][0] for name in tables]
    seen = records.groupBy("person_id").agg(
        *[F.count_if(F.col("event") == kind).alias(f"n_{kind}") for kind in kinds],
        F.collect_set(F.concat_ws(":", "event", "concept_id")).alias("concepts"))
    born = birth_date(F.col("year_of_birth"), F.col("month_of_birth"), F.col("day_of_birth"))
    traits = restrict(person, first, "person_id", broadcast=small_cohort).groupBy("person_id").agg(
        F.min(born).alias("born"), *[F.min(f"{trait}_concept_id").alias(trait) for trait in ("gender", "race", "ethnicity")])
    counts = [F.log1p(F.coalesce(f"n_{kind}", F.lit(0))).alias(f"n_{kind}") for kind in kinds]
    return first.join(traits, "person_id", "left").join(seen, "person_id", "left").select(
        "person_id", *counts,
        F.coalesce(F.datediff("first_date", "born") / 36500, F.lit(0.5)).alias("age"),
        (F.datediff("first_date", F.lit(dt.date(2000, 1, 1))) / 3650).alias("decade"),
        F.concat(F.coalesce("concepts", F.array().cast("array<string>")), F.array(*[
            F.concat(F.lit(f"{trait}:"), F.coalesce(F.col(trait).cast("string"), F.lit("unknown")))
            for trait in ("gender", "race", "ethnicity")])).alias("concepts"))


def _with_features(histories: DataFrame) -> DataFrame:
    """(person_id, relapsed, features) of the histories."""
    hashed = HashingTF(numFeatures=CONCEPT_FEATURES, binary=True, inputCol="concepts", outputCol="hashed")
    numbers = [name for name in histories.columns if name not in ("person_id", "relapsed", "concepts")]
    return VectorAssembler(inputCols=[*numbers, "hashed"], outputCol="features").transform(
        hashed.transform(histories)).select("person_id", "relapsed", "features")


def _judged(learnt_from: DataFrame, members: DataFrame) -> DataFrame:
    """(person_id, relapsed, risk) of ``members`` by a model of ``learnt_from``."""
    if learnt_from.isEmpty():
        risk = members.withColumn("risk", F.lit(0.5))
    else:
        model = LogisticRegression(regParam=PENALTY, standardization=False, maxIter=25, tol=1e-4, labelCol="label").fit(
            learnt_from.select("features", F.col("relapsed").cast("double").alias("label")))
        risk = model.transform(members).withColumn("risk", vector_to_array("probability")[1])
    return risk.select("person_id", "relapsed", "risk")
