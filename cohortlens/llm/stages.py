"""Durable intermediate results in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortlens.session import new_run_dir, shared_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the shared work folder and read back.

    Later steps read the files, so nothing before them is computed again when an executor
    is lost, and the optimizer knows their size.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` checkpointed in the shared folder.

    Spark removes the files once unused if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    shared_work_dir(df.sparkSession)
    return df.checkpoint()
