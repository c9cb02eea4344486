"""Views, SQL and catalog metadata."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def temp_view(df: DataFrame, name: str) -> str:
    """Names a table for SQL in this session (replacing an older view)."""
    df.createOrReplaceTempView(name)
    return name


def global_view(df: DataFrame, name: str, replace: bool = False) -> str:
    """Names a table for every session of the application, under
    ``global_temp``; creating fails if the name exists unless ``replace``."""
    if replace:
        df.createOrReplaceGlobalTempView(name)
    else:
        df.createGlobalTempView(name)
    return f"global_temp.{name}"


def run_sql(spark: SparkSession, text: str, args: Mapping | None = None) -> DataFrame:
    """Runs SQL over registered views; values in ``args`` are bound to
    ``:name`` markers rather than pasted into the text."""
    return spark.sql(text, args=dict(args) if args else None)


def list_tables(spark: SparkSession, db: str | None = None) -> DataFrame:
    """Tables and views of a database (the current one by default) as a
    DataFrame; ``global_temp`` lists application-wide views too."""
    rows = [
        (t.name, t.database, t.tableType, bool(t.isTemporary)) for t in spark.catalog.listTables(db)
    ]
    return spark.createDataFrame(rows, "name string, database string, table_type string, is_temporary boolean")


def describe_schema(df: DataFrame) -> DataFrame:
    """Column names and types of a DataFrame, one row per column."""
    rows = [(f.name, f.dataType.simpleString(), f.nullable) for f in df.schema.fields]
    spark = df.sparkSession
    return spark.createDataFrame(rows, "col_name string, data_type string, nullable boolean").select(
        "col_name", "data_type", F.col("nullable")
    )


def version_path(table: str, folder: str) -> str:
    """A new folder under ``folder`` for one version of a table's files."""
    return f"{folder.rstrip('/')}/{table.replace('.', '_')}-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, table: str, df: DataFrame, folder: str) -> str:
    """Makes ``df`` the contents of ``table``, creating the table if needed.
    Readers see the old rows until all new ones are written."""
    if spark.catalog.tableExists(table):
        replace_table_contents(spark, table, df, folder)
    else:
        df.write.option("path", version_path(table, folder)).saveAsTable(table)
    return table


def replace_table_contents(spark: SparkSession, table: str, df: DataFrame, folder: str) -> str:
    """Makes ``df`` the contents of the unpartitioned external table
    ``table``, in place.

    The rows are written to a new folder under ``folder`` first, and only
    then is the table pointed at that folder, in one catalog operation. A
    job stopped while writing leaves the table on its previous files, so a
    rerun starts from the same table; ``df`` may be computed from the table
    itself. Earlier folders are left for the caller's retention policy.
    """
    target = version_path(table, folder)
    df.write.mode("error").parquet(target)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{target}'")
    spark.catalog.refreshTable(table)
    return target
