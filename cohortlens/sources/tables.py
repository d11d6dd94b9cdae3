"""Scans of the clinical tables, the vocabulary and the code lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.text import text_in
from cohortlens.sources.schemas import CLINICAL_TABLES, TABLE_SCHEMAS


# Stands for null while delimited text is read; no text holds it, so empty text is kept.
NO_TEXT = "\0"


class SchemaMismatch(ValueError):
    """A required column is missing or has the wrong type."""


def table_path(root: str, table: str) -> str:
    """Where a table lives under a folder: ``<root>/<table>.parquet``."""
    return f"{root.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Lower-case the column names, check the required ones, and put them first.

    A missing or mistyped required column raises :class:`SchemaMismatch` naming the
    table and the column. Extra columns follow the required ones unchanged.
    """
    schema = schema or TABLE_SCHEMAS[table]
    actual = {f.name.lower(): f for f in df.schema.fields}
    if len(actual) != len(df.schema.fields):
        raise SchemaMismatch(f"{table}: column names repeat when case is ignored")
    for field in schema.fields:
        found = actual.get(field.name)
        if found is None:
            raise SchemaMismatch(f"{table}: required column {field.name} is missing")
        if found.dataType != field.dataType:
            raise SchemaMismatch(
                f"{table}: column {field.name} is {found.dataType.simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    required = [F.col(actual[f.name].name).alias(f.name) for f in schema.fields]
    names = {f.name for f in schema.fields}
    extra = [F.col(f.name).alias(f.name.lower()) for f in df.schema.fields
             if f.name.lower() not in names]
    return df.select(*required, *extra)


def scan_clinical_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one clinical table from ``root`` and check its declared columns."""
    return conform(spark.read.parquet(table_path(root, table)), table)


def read_tables(spark: SparkSession, root: str,
                tables: tuple[str, ...] = CLINICAL_TABLES) -> dict[str, DataFrame]:
    """Read and check every clinical table; fails before any extraction runs."""
    out = {}
    for name in tables:
        if name == "code_list":
            out[name] = load_code_list(spark, table_path(root, name))
        else:
            out[name] = scan_clinical_table(spark, root, name)
    return out


def import_code_list(spark: SparkSession, path: str, table: str) -> None:
    """Import a delimited file that holds one code list, without list_id, as a catalog table."""
    fields = T.StructType([f for f in TABLE_SCHEMAS["code_list"].fields if f.name != "list_id"])
    conform(_delimited_text(spark, path), "code_list", fields).write.saveAsTable(table)


def read_catalog_tables(spark: SparkSession, names: dict[str, str],
                        code_lists: dict[str, str]) -> dict[str, DataFrame]:
    """Read and check the tables of a request from a catalog, under a site's own names.

    ``names`` gives the ``schema.table`` that holds each clinical table, ``code_lists`` the one
    that holds each list id. Nothing else is read; names compare ignoring case.
    """
    tables = {name: conform(spark.table(names[name]), name) for name in CLINICAL_TABLES if name != "code_list"}
    lists = [conform(spark.table(table).withColumn("list_id", F.lit(list_id)), "code_list")
             for list_id, table in code_lists.items()]
    return tables | {"code_list": reduce(lambda one, other: one.unionByName(
        other, allowMissingColumns=True), lists)}


def ingest_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with the number of rows read, all counted in one job."""
    counts = [df.groupBy().agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table"), "rows") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def scan_vocabulary(concept: DataFrame, vocabularies: list[str]) -> DataFrame:
    """Concepts of the given vocabularies, compared ignoring case and trailing spaces."""
    return concept.where(text_in(F.col("vocabulary_id"), vocabularies))


def _delimited_text(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read
            .option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .option("nullValue", NO_TEXT)
            .csv(path))


def load_code_list(spark: SparkSession, path: str, list_id: str | None = None) -> DataFrame:
    """Import code lists with every field as text.

    ``.csv`` paths (or folders of them) are delimited text with a header; columns are found
    by name, in any order and case, and a missing one is an error. Every field stays as it
    is written, so ``204.00`` keeps its zeros; an empty field is null and a quoted empty one is
    empty text. Other paths are read as Parquet and must already be text. ``list_id`` keeps one of several stacked lists, or
    names the list of a file that has no such column.
    """
    if path.rstrip("/").lower().endswith(".csv"):
        df = _delimited_text(spark, path)
    else:
        df = spark.read.parquet(path)
    if list_id is not None and "list_id" not in map(str.lower, df.columns):
        df = df.withColumn("list_id", F.lit(list_id))
    df = conform(df, "code_list")
    return df if list_id is None else df.where(F.col("list_id") == F.lit(list_id))
