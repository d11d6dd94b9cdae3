"""The cohort kept up to date from a stream of condition rows.

Condition rows arrive as files, in any order and batch split, and are joined with the
person table and the index code set as static tables. Each distinct
(cohort columns, concept code) tuple is kept once in the streaming state, so late rows
and repeats add nothing; the file sink commits each batch exactly once through its
log, and the checkpoint lets a stopped query restart without loss or repeats. Reading
the sink and dropping the concept code gives the cohort over everything seen so far.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlens.operators.cohort import adult_persons
from cohortlens.operators.relational import fits_broadcast, restrict, small_side
from cohortlens.session import ensure_state_store
from cohortlens.sources.sinks import materialize_stage
from cohortlens.sources.schemas import COHORT_COLUMNS, TABLE_SCHEMAS

KEY_COLUMNS = COHORT_COLUMNS + ["concept_code"]
PERSON_PARTS = 16     # tasks that share one patient's rows where the persons are not broadcast


def distinct_within_batches(df: DataFrame) -> DataFrame:
    """Drop repeated rows inside each Arrow batch of each task, before any shuffle.

    Streaming deduplication has no map-side combine: every copy of a row is shuffled to
    the one task that owns its key. Removing copies within each batch first (Arrow's
    hash grouping, NULLs equal as in ``dropDuplicates``) sends at most one copy per
    batch, so a tuple repeated across a large share of the input cannot load one task.
    The stateful deduplication after it still removes copies across batches and tasks.
    """
    columns = df.columns

    def distinct_batches(batches):
        import pyarrow as pa

        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                yield from (table.group_by(columns, use_threads=False).aggregate([])
                            .select(columns).to_batches())

    return df.mapInArrow(distinct_batches, df.schema)


def rows_of_persons(rows: DataFrame, persons: DataFrame, broadcast: bool) -> DataFrame:
    """Rows whose ``person_id`` is among ``persons``, with a heavy patient spread over tasks.

    Adaptive execution does not split the joins of a stateful stream. Persons too many to
    broadcast are therefore repeated for each of ``PERSON_PARTS`` parts, and every row meets
    them in the part that its hash names.
    """
    if broadcast:
        return restrict(rows, persons, "person_id", broadcast=True)
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(PERSON_PARTS))
    parts = persons.select("person_id", F.explode(
        F.sequence(F.lit(0), F.lit(PERSON_PARTS - 1)).cast("array<bigint>")).alias("part"))
    return restrict(rows.withColumn("part", part), parts, ["person_id", "part"]).drop("part")


def start_cohort_stream(spark: SparkSession, condition_source: str, person: DataFrame,
                        index_codes: DataFrame, as_of: dt.date,
                        min_age: Decimal | int | float, sink_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int = 100, available_now: bool = True,
                        broadcast: bool | None = None,
                        adults_dir: str | None = None) -> StreamingQuery:
    """Start the streaming query that maintains the cohort tuples in ``sink_dir``.

    ``condition_source`` names a folder of Parquet files of condition rows, or a glob that
    matches files or folders of them. With ``available_now`` the query processes what is
    there and stops; otherwise it runs until stopped. Restarting with the same
    ``checkpoint_dir`` resumes where it left off.

    The adult persons are computed once and, with ``adults_dir``, stored there as a
    stage, so each micro-batch joins a narrow stored id list instead of re-deriving it
    from the whole person table. The deduplication state holds every distinct cohort
    tuple seen; it is kept in RocksDB (see :func:`ensure_state_store`), partitioned
    across the shuffle partitions, and copies are first thinned within each task (see
    :func:`distinct_within_batches`).
    """
    ensure_state_store(spark)
    reader = (spark.readStream.schema(TABLE_SCHEMAS["condition_occurrence"])
              .option("maxFilesPerTrigger", max_files_per_trigger))
    stream = reader.parquet(condition_source)
    codes = small_side(
        index_codes.select(F.col("concept_id").alias("condition_source_concept_id"),
                           "concept_code").distinct(), broadcast)
    coded = stream.join(codes, "condition_source_concept_id", "inner")
    adult_ids = adult_persons(person, as_of, min_age)
    if adults_dir is not None:
        adult_ids = materialize_stage(adult_ids, adults_dir)
    adults = rows_of_persons(distinct_within_batches(coded.select(*KEY_COLUMNS)), adult_ids,
                             fits_broadcast(adult_ids))
    tuples = adults.dropDuplicates(KEY_COLUMNS)
    writer = (tuples.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink_dir)


def read_cohort(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The cohort rows committed to ``sink_dir`` so far."""
    return spark.read.parquet(sink_dir).select(*COHORT_COLUMNS)
