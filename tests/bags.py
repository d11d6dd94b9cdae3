"""Comparing query results as bags of rows, and running reference SQL in DuckDB."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = ("concept", "code_list", "address", "person", "payer_plan_period", "death",
          "visit_occurrence", "condition_occurrence", "measurement", "drug_exposure",
          "procedure_occurrence", "observation", "external_patient", "id_crosswalk")


def duck(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _fixed(row) -> tuple:
    return tuple(tuple(value) if isinstance(value, list) else value for value in row)


def spark_bag(df: DataFrame) -> Counter:
    return Counter(map(_fixed, df.collect()))


def duck_bag(con: duckdb.DuckDBPyConnection, sql: str) -> Counter:
    return Counter(map(_fixed, con.sql(sql).fetchall()))


def assert_same_bag(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    got, want = spark_bag(df), duck_bag(con, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())} expected;"
                             f" extra {extra}; missing {missing}")
    return sum(got.values())
