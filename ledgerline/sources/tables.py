"""Load the shop's tables from a folder of Parquet files.

Each table is one Parquet dataset named after the table. Readers return
lazy DataFrames, so a report that needs two columns of a table reads only
those two columns, and its filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Where a table's Parquet files are: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# In place of a folder, this and a database name read the tables of that database.
CATALOG = "catalog:"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the shop as a DataFrame, read with its declared schema
    (no schema discovery over file footers on the driver). ``data_dir`` is a
    folder, or ``catalog:`` and the name of a database that holds the tables."""
    if data_dir.startswith(CATALOG):
        return spark.table(f"{data_dir.removeprefix(CATALOG)}.{name}")
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order header export (``shop_orders``)."""
    return read_table(spark, data_dir, "shop_orders")


def order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order lines export."""
    return read_table(spark, data_dir, "order_items")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalogue."""
    return read_table(spark, data_dir, "products")


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category lookup table."""
    return read_table(spark, data_dir, "categories")


def departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The department lookup table."""
    return read_table(spark, data_dir, "departments")


def order_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw landed CSV order lines."""
    return read_table(spark, data_dir, "order_feed_lines")


def order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queued JSON order status messages."""
    return read_table(spark, data_dir, "order_messages")
