"""Lab results in one unit per lab, with conversions learned from the results themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.relational import small_side
from cohortlens.session import shared_work_dir

LEAST_VALUES = 100           # in a unit, to learn its conversion
LEAST_RANGES = 10            # results with a reference range, for the ranges to be compared
ACCURACY = 10_000            # of the medians: their rank is right to one part in so many


def _typical(value: Column) -> Column:
    return F.percentile_approx(value, F.lit(0.5), F.lit(ACCURACY))


def unit_factors(results: DataFrame) -> DataFrame:
    """(lab, unit, main_unit, factor) for every unit that a lab's results come in.

    ``results`` has lab, unit, value, range_low and range_high. The main unit of a lab has the most
    results; multiplied by the factor, results in another unit are in the main one. Reference ranges
    state the same limits in each unit, so where both units have them, the factor is the ratio of
    their typical middle; otherwise it is that of the typical value. It is null for units with fewer
    than :data:`LEAST_VALUES` results, or without a positive ratio.
    """
    units = results.where("unit is not null").groupBy("lab", "unit").agg(
        F.count("*").alias("values"), _typical(F.col("value")).alias("value"),
        F.count(F.col("range_low") + F.col("range_high")).alias("ranges"),
        _typical(F.col("range_low") + F.col("range_high")).alias("range"))
    # A lab has a handful of units, whose rows are far fewer than its results.
    main = F.first(F.struct("unit", "value", "ranges", "range")).over(
        Window.partitionBy("lab").orderBy(F.desc("values"), "unit"))
    compared = units.withColumn("main", main)
    by_range = (F.col("ranges") >= LEAST_RANGES) & (F.col("main.ranges") >= LEAST_RANGES) & (F.col("range") != 0)
    ratio = F.when(by_range, F.col("main.range") / F.col("range")).otherwise(
        F.try_divide(F.col("main.value"), F.col("value")))
    return compared.select("lab", "unit", F.col("main.unit").alias("main_unit"), F.when(
        F.col("unit") == F.col("main.unit"), 1.0).when(
            (F.col("values") >= LEAST_VALUES) & (ratio > 0), ratio).alias("factor"))


def labs_in_one_unit(measurements: DataFrame) -> DataFrame:
    """(measurement_id, unit, value): each numeric lab result in the main unit of its lab.

    A lab is a source concept. Units are compared, and written, in lower case without outer spaces.
    The value is null for results without a unit and for units whose conversion isn't known; see
    :func:`unit_factors`. The unit is null where no result of a lab has one. Repeated rows count once.
    """
    shared_work_dir(measurements.sparkSession)
    results = (measurements.where("measurement_source_concept_id is not null and value_as_number is not null")
               .select("measurement_id", F.col("measurement_source_concept_id").alias("lab"),
                       F.lower(F.trim("unit_source_value")).alias("unit"), F.col("value_as_number").alias("value"),
                       "range_low", "range_high")
               .dropDuplicates(["measurement_id"]).checkpoint())
    factors = unit_factors(results).checkpoint()
    main = factors.select("lab", "main_unit").distinct()
    return (results.join(small_side(factors.select("lab", "unit", "factor")), ["lab", "unit"], "left")
            .join(small_side(main), "lab", "left")
            .select("measurement_id", F.col("main_unit").alias("unit"),
                    (F.col("value") * F.col("factor")).alias("value")))
