"""Writing stages and extracts so that reruns never mix output of two runs.

Each extract goes to its own folder, replacing what was there. While rows are written,
an observation counts them and sums a hash of every row; the folder is then read back
and must give the same count and hash sum, which proves the copy holds the same bag of
rows. Only then is a completion marker written inside the folder (as ``_complete``,
which readers of the data skip). Replacing a folder removes its marker first, so a
run stopped part-way leaves no marker and a restart redoes that extract.

Replacing a folder deletes what was in it, so the library replaces only folders it
wrote: a run first claims its output folder (see :func:`claim_folder`) and then
replaces its own folders inside it; a standalone write replaces a folder only when it
carries the library's marker or holds no data files.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators.relational import hash_sum

MARKER = "_complete"
STAGE_MARKER = "_stage"
OWNER = "_cohortlens"
MARKER_SCHEMA = T.StructType([
    T.StructField("extract", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("bag_hash", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
])


class IncompleteWrite(RuntimeError):
    """A written folder did not read back as the rows that were written."""


class FolderNotOwned(RuntimeError):
    """A folder to be replaced holds data files this library did not write."""


def holds_data(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` exists and holds a data file at any depth.

    Names starting with ``_`` or ``.`` (markers, Spark's in-progress ``_temporary``,
    checksums) are not data; only file names are listed, no content is read.
    """
    try:
        found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load(folder).select("path").limit(1).collect())
    except AnalysisException:
        return False
    return bool(found)


def _has_record(spark: SparkSession, path: str) -> bool:
    try:
        return bool(spark.read.schema("owner string").json(path).limit(1).collect())
    except AnalysisException:
        return False


def claim_folder(spark: SparkSession, folder: str) -> None:
    """Make ``folder`` an output folder of this library, or confirm that it is one.

    A folder that is absent or holds no data files is claimed by writing a small
    ``_cohortlens`` record into it. A folder holding data files without that record
    raises :class:`FolderNotOwned`, so a mistyped path never loses someone's files.
    Inside a claimed folder the library replaces its own extract and stage folders.
    """
    if _has_record(spark, f"{folder}/{OWNER}"):
        return
    if holds_data(spark, folder):
        raise FolderNotOwned(
            f"{folder} holds files this library did not write; choose a new or empty folder")
    (spark.range(1).select(F.lit("cohortlens output").alias("owner")).coalesce(1)
     .write.mode("overwrite").json(f"{folder}/{OWNER}"))


def _check_replaceable(spark: SparkSession, path: str, marker: str) -> None:
    """Refuse to replace ``path`` unless the library wrote it or it holds no data."""
    if _has_record(spark, f"{path}/{marker}") or not holds_data(spark, path):
        return
    raise FolderNotOwned(f"{path} holds files this library did not write; not replacing it")


@dataclass(frozen=True)
class WriteResult:
    extract: str
    rows: int
    bag_hash: str
    path: str


def typed_nulls(df: DataFrame) -> DataFrame:
    """Give untyped NULL columns a concrete type (string) so any format can store them."""
    return df.select(*[F.col(f.name).cast("string").alias(f.name)
                       if isinstance(f.dataType, T.NullType) else F.col(f.name)
                       for f in df.schema.fields])


def _bag_metrics(df: DataFrame) -> list:
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns]) if df.columns else F.lit(0).cast("bigint")
    return [F.count(F.lit(1)).alias("rows"),
            F.coalesce(hash_sum(row_hash), F.lit(0)).cast("string").alias("bag_hash")]


def bag_summary(df: DataFrame) -> tuple[int, str]:
    """Row count and order-independent hash sum of a DataFrame, in one pass."""
    row = df.select(*_bag_metrics(df)).first()
    return int(row["rows"]), str(row["bag_hash"])


def materialize_stage(df: DataFrame, path: str, fmt: str = "parquet",
                      owned: bool = False) -> DataFrame:
    """Store ``df`` durably at ``path``, replacing any earlier copy, and read it back.

    Later jobs read the stored copy, so its lineage is cut and the loss of an executor
    never recomputes the stage. An earlier copy is replaced only when it carries the
    stage marker written after each store, or when ``path`` holds no data files;
    ``owned=True`` says ``path`` lies inside a folder the caller has claimed.
    """
    spark = df.sparkSession
    if not owned:
        _check_replaceable(spark, path, STAGE_MARKER)
    typed_nulls(df).write.mode("overwrite").format(fmt).save(path)
    (spark.range(1).select(F.lit("cohortlens stage").alias("owner")).coalesce(1)
     .write.mode("overwrite").json(f"{path}/{STAGE_MARKER}"))
    return spark.read.format(fmt).load(path)


def write_verified(df: DataFrame, path: str, name: str, fmt: str = "parquet",
                   fingerprint: str = "", owned: bool = False) -> WriteResult:
    """Write ``df`` to ``path`` (replacing it), check the read-back, then mark it complete.

    Without ``owned=True`` (``path`` inside a folder the caller has claimed) an
    existing ``path`` is replaced only when it carries a completion marker or holds no
    data files.
    """
    spark = df.sparkSession
    if not owned:
        _check_replaceable(spark, path, MARKER)
    df = typed_nulls(df)
    observation = Observation(f"written_{name}_{uuid.uuid4().hex[:8]}")
    df.observe(observation, *_bag_metrics(df)).write.mode("overwrite").format(fmt).save(path)
    metrics = observation.get
    rows, bag_hash = int(metrics["rows"]), str(metrics["bag_hash"])
    back_rows, back_hash = bag_summary(spark.read.format(fmt).load(path))
    if (back_rows, back_hash) != (rows, bag_hash):
        raise IncompleteWrite(f"{name}: wrote {rows} rows but read back {back_rows}")
    marker = spark.range(1).select(F.lit(name).alias("extract"), F.lit(rows).alias("rows"),
                                   F.lit(bag_hash).alias("bag_hash"),
                                   F.lit(fingerprint).alias("fingerprint"))
    marker.coalesce(1).write.mode("overwrite").json(f"{path}/{MARKER}")
    return WriteResult(name, rows, bag_hash, path)


def read_markers(spark: SparkSession, out_dir: str) -> dict[str, dict]:
    """Completion markers of every extract folder under ``out_dir``, read in one job.

    Returns extract name -> marker fields; folders without a marker are absent.
    """
    try:
        rows = spark.read.schema(MARKER_SCHEMA).json(f"{out_dir}/*/{MARKER}").collect()
    except AnalysisException:
        return {}
    return {row["extract"]: row.asDict() for row in rows}


def export_extracts(extracts: dict[str, DataFrame], out_dir: str, fmt: str = "parquet",
                    fingerprint: str = "") -> DataFrame:
    """Write each extract to ``out_dir/<name>`` and report (extract, rows) per folder.

    ``out_dir`` is claimed first (see :func:`claim_folder`).
    """
    spark = next(iter(extracts.values())).sparkSession
    claim_folder(spark, out_dir)
    results = [write_verified(df, f"{out_dir}/{name}", name, fmt, fingerprint, owned=True)
               for name, df in extracts.items()]
    return written_report(spark, [r.path for r in results])


def written_report(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(extract, rows) read from the completion markers of the given folders."""
    markers = [f"{p}/{MARKER}" for p in paths]
    return spark.read.schema(MARKER_SCHEMA).json(markers).select("extract", "rows")
