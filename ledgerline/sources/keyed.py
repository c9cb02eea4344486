"""Catalog tables whose rows are replaced by key.

A table is split into buckets by a hash of the key. An update writes only the
buckets that hold changed keys, to a new folder, and then points these buckets
at it one by one. A key lives in one bucket, so readers see a key's old rows or
its new ones, never both. An update that was stopped is finished by running it
again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.catalog import version_path

BUCKET = "key_bucket"
BUCKETS_SETTING = "ledgerline.buckets"


def create_keyed_table(spark: SparkSession, table: str, columns: str, folder: str, buckets: int = 64) -> None:
    """Creates an empty table with ``columns`` unless it exists. A bucket is
    written by one task, so take as many as keep each within a few hundred MB."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}, {BUCKET} INT) USING parquet PARTITIONED BY ({BUCKET}) "
        f"LOCATION '{version_path(table, folder)}' TBLPROPERTIES ('{BUCKETS_SETTING}' = '{buckets}')"
    )


def read_keyed_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).drop(BUCKET)


def replace_keys(spark: SparkSession, table: str, key: str, changed: DataFrame, rows: DataFrame, folder: str) -> None:
    """Replaces all rows whose ``key`` is in ``changed`` by ``rows``, which
    hold no other keys. A changed key without rows is gone afterwards."""
    buckets = int(spark.sql(f"SHOW TBLPROPERTIES {table} ('{BUCKETS_SETTING}')").first()["value"])
    bucket: Column = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias(BUCKET)
    touched = [r[0] for r in changed.select(bucket).distinct().collect()]
    if not touched:
        return
    current = spark.table(table).filter(F.col(BUCKET).isin(touched))
    others = current.join(changed.select(key).distinct(), key, "left_anti")
    target = version_path(table, folder)
    merged = others.unionByName(rows.select("*", bucket))
    merged.repartition(BUCKET).write.partitionBy(BUCKET).parquet(target)
    filled = {r[0] for r in spark.read.schema(merged.schema).parquet(target).select(BUCKET).distinct().collect()}
    for one in touched:
        if one in filled:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({BUCKET} = {one}) LOCATION '{target}/{BUCKET}={one}'")
            spark.sql(f"ALTER TABLE {table} PARTITION ({BUCKET} = {one}) SET LOCATION '{target}/{BUCKET}={one}'")
        else:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({BUCKET} = {one})")
    spark.catalog.refreshTable(table)
