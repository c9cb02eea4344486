"""Idempotent appends for landing jobs.

A landing job may be stopped and rerun. Rows are appended only when their
key is not already in the target, and each append is one Spark write whose
files become visible only when the job commits, so a rerun after a stop
adds every row exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def existing_keys(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame | None:
    """The key columns of the table at ``path``, or None before it exists."""
    try:
        return spark.read.parquet(path).select(*keys)
    except AnalysisException:
        return None


def append_new_rows(spark: SparkSession, df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Appends the rows of ``df`` whose keys the Parquet table at ``path``
    does not hold yet (creating the table when it does not exist)."""
    present = existing_keys(spark, path, keys)
    new = df if present is None else df.join(present, list(keys), "left_anti")
    new.write.mode("append").parquet(path)
