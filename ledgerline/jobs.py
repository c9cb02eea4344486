"""Runnable jobs: each takes a session and the folder holding the shop's
tables, runs one report end to end and returns its result DataFrame.

Jobs that publish (CSV folders, catalog tables, database tables) write
under the session's shared checkpoint folder and return what they wrote,
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.graph import checkpointed
from ledgerline.plans import approx as approx_plans
from ledgerline.plans import baskets as basket_plans
from ledgerline.plans import customer_value
from ledgerline.plans import customers as customer_plans
from ledgerline.plans import documents as document_plans
from ledgerline.plans import erasure
from ledgerline.plans import feed as feed_plans
from ledgerline.plans import messages as message_plans
from ledgerline.plans import models as model_plans
from ledgerline.plans import orders as order_plans
from ledgerline.plans import products as product_plans
from ledgerline.plans import quality as quality_plans
from ledgerline.plans import revenue as revenue_plans
from ledgerline.plans import sales as sales_plans
from ledgerline.schemas import ORDER_ITEMS, ORDERS, PRODUCTS
from ledgerline.sources import catalog, files, jdbc, landing, tables
from ledgerline.sources.workspace import fresh_path, unique_name

TOP_PRODUCTS_SCHEMA = "product_id BIGINT, product_name STRING, revenue DECIMAL(28,2)"


def _publish_top_products(
    spark: SparkSession, result: DataFrame, label: str, schema: str, path: str | None, mode: str
) -> DataFrame:
    """Writes a ranked top-k result as one headerless CSV file (into ``path``,
    or a fresh shared folder) and returns the rows read back, in rank order.
    Writing into an existing folder fails unless ``mode='overwrite'``."""
    path = path or fresh_path(spark, label)
    files.write_csv(result.coalesce(1), path, mode=mode)
    back = files.read_csv_exact(spark, path, schema)
    return back.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc())


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and lines of every sold product outside denied orders."""
    return product_plans.product_revenue(
        tables.orders(spark, data_dir), tables.order_items(spark, data_dir), tables.products(spark, data_dir)
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling products, without writing anything."""
    return product_plans.top_products(
        tables.orders(spark, data_dir), tables.order_items(spark, data_dir), tables.products(spark, data_dir)
    )


def top_products_report(
    spark: SparkSession, data_dir: str, path: str | None = None, mode: str = "error"
) -> DataFrame:
    """The ten best-selling products, written as a headerless CSV folder."""
    result = top_products(spark, data_dir)
    return _publish_top_products(spark, result, "top_products_report", TOP_PRODUCTS_SCHEMA, path, mode)


def top_products_sql(spark: SparkSession, data_dir: str, path: str | None = None, mode: str = "error") -> DataFrame:
    """The ten best-selling products from one SQL statement with bound
    parameters, written as a headerless CSV folder."""
    result = product_plans.top_products_sql(
        spark, tables.orders(spark, data_dir), tables.order_items(spark, data_dir), tables.products(spark, data_dir)
    )
    return _publish_top_products(spark, result, "top_products_sql", TOP_PRODUCTS_SCHEMA, path, mode)


def top_products_prefiltered(
    spark: SparkSession, data_dir: str, path: str | None = None, mode: str = "error"
) -> DataFrame:
    """The ten best-selling products with denied orders filtered before the
    SQL step (name column ``product_desc``), written as a headerless CSV folder."""
    result = product_plans.top_products_prefiltered(
        spark, tables.orders(spark, data_dir), tables.order_items(spark, data_dir), tables.products(spark, data_dir)
    )
    schema = "product_id BIGINT, product_desc STRING, revenue DECIMAL(28,2)"
    return _publish_top_products(spark, result, "top_products_prefiltered", schema, path, mode)


def top_products_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` catalogue products with most revenue in each order year."""
    return product_plans.top_products_per_year(
        tables.orders(spark, data_dir), tables.order_items(spark, data_dir), tables.products(spark, data_dir)
    )


def top_products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` catalogue products with most units sold outside denied
    orders; returns (negative quantities) reduce the count."""
    return product_plans.top_products_by_units(
        tables.orders(spark, data_dir), tables.order_items(spark, data_dir), tables.products(spark, data_dir)
    )


def product_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sold catalogue product's revenue rank within its category."""
    return product_plans.product_rank_in_category(
        tables.orders(spark, data_dir), tables.order_items(spark, data_dir), tables.products(spark, data_dir)
    )


def below_list_price_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, lines sold below list price and the total discount."""
    return product_plans.below_list_price_sales(tables.order_items(spark, data_dir), tables.products(spark, data_dir))


def product_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names held by two or more product ids, ignoring case and
    surrounding white space."""
    return product_plans.product_name_collisions(tables.products(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold products in classes A, B and C by their share of revenue."""
    return product_plans.product_abc_classes(*_oi(spark, data_dir))


def _oi(spark, data_dir):
    return tables.orders(spark, data_dir), tables.order_items(spark, data_dir)


# Order counts and lookups


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows per status, largest first, then by status with null last."""
    return order_plans.order_status_counts(tables.orders(spark, data_dir))


def order_status_id_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null order ids per status, largest first (the column is
    ``count``)."""
    return order_plans.order_status_id_counts(tables.orders(spark, data_dir))


def valid_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows per allowed status."""
    return order_plans.valid_order_counts(tables.orders(spark, data_dir))


def status_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts before and after the allowed-status filter, in one pass."""
    return order_plans.status_filter_audit(tables.orders(spark, data_dir))


def yearly_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct allowed orders per order year and status, with or without
    items."""
    return order_plans.yearly_order_counts(tables.orders(spark, data_dir))


def high_value_items_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum of item lines worth at least ``min_subtotal`` in
    allowed orders, per status, sorted by status."""
    return order_plans.high_value_items_by_status(*_oi(spark, data_dir))


def high_value_items_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The high-value report with the order id matched to the item line id
    instead of the line's order id, kept to reproduce older published
    figures that were computed that way."""
    return order_plans.high_value_items_as_written(*_oi(spark, data_dir))


def orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows whose order id has no item line; repeated rows repeat."""
    return order_plans.orders_without_items(*_oi(spark, data_dir))


def orders_without_items_from_csv(spark: SparkSession, orders_path: str, items_path: str) -> DataFrame:
    """Orders without items from headerless CSV exports; only the order id
    and status of orders and the order id of items are parsed."""
    orders = files.read_csv_typed(spark, orders_path, ORDERS).select("order_id", "order_status")
    items = files.read_csv_typed(spark, items_path, ORDER_ITEMS).select("order_item_order_id")
    return order_plans.orders_without_items(orders, items)


def empty_order_counts(spark: SparkSession, data_dir: str, items_dir: str | None = None) -> DataFrame:
    """Orders without items, counted per status (null is a group). The item
    lines may lie in another folder than the orders."""
    return order_plans.empty_order_counts(tables.orders(spark, data_dir), tables.order_items(spark, items_dir or data_dir))


def empty_valid_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowed orders without items, counted per status."""
    return order_plans.empty_valid_order_counts(*_oi(spark, data_dir))


def empty_orders_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty orders found the long way: left join, null-subtotal test, then
    non-null counts of each column per status."""
    return order_plans.empty_orders_as_written(*_oi(spark, data_dir))


def order_revenue(spark: SparkSession, data_dir: str, order_id: int = 2) -> DataFrame:
    """Total item revenue of one order: always one row, null when the order
    has no lines or only null subtotals."""
    return order_plans.order_revenue(tables.order_items(spark, data_dir), order_id)


def order_item_revenue(spark: SparkSession, data_dir: str, order_id: int = 2) -> DataFrame:
    """Revenue per item line id of one order; no rows for an unknown order."""
    return order_plans.order_item_revenue(tables.order_items(spark, data_dir), order_id)


def order_item_count(spark: SparkSession, data_dir: str, order_id: int = 2) -> DataFrame:
    """Number of item lines of one order; no row for an unknown order."""
    return order_plans.order_item_count(tables.order_items(spark, data_dir), order_id)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count, units and amount of every order id found on item lines."""
    return order_plans.order_totals(tables.order_items(spark, data_dir))


def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders have zero, one, two or more item lines."""
    return order_plans.order_size_distribution(*_oi(spark, data_dir))


def average_order_value_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with items and their mean amount per status; each distinct
    (order, status) pair counts once."""
    return order_plans.average_order_value_by_status(*_oi(spark, data_dir))


# Revenue by period, status, category and department


def yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and item revenue per order year and status, for
    allowed orders that have items."""
    return revenue_plans.yearly_revenue(*_oi(spark, data_dir))


def export_yearly_revenue(
    spark: SparkSession,
    data_dir: str,
    url: str,
    properties: dict,
    table: str = "revenue_by_order_status",
    mode: str = "error",
) -> DataFrame:
    """Writes the yearly revenue report to a database table and returns the
    table as the database now holds it. A second write fails unless
    ``mode`` is ``overwrite``."""
    jdbc.write_jdbc(yearly_revenue(spark, data_dir), url, table, properties, mode=mode)
    return jdbc.read_jdbc_table(spark, url, table, properties)


def monthly_revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and item revenue per order month and status."""
    return revenue_plans.monthly_revenue_by_status(*_oi(spark, data_dir))


def daily_revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue of allowed orders with a running total within each
    year."""
    return revenue_plans.daily_revenue_running_total(*_oi(spark, data_dir))


def status_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per order year with one column per known status."""
    return revenue_plans.status_year_pivot(tables.orders(spark, data_dir))


def revenue_rollup_year_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item revenue by year and status, with yearly subtotals and a grand
    total."""
    return revenue_plans.revenue_rollup_year_status(*_oi(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct orders per product category; lines whose product
    or category cannot be resolved form one group with null keys."""
    return revenue_plans.revenue_by_category(
        *_oi(spark, data_dir), tables.products(spark, data_dir), tables.categories(spark, data_dir)
    )


def category_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct orders per order month and product category,
    outside denied orders; unresolved categories form a null group."""
    return revenue_plans.category_revenue_by_month(
        *_oi(spark, data_dir), tables.products(spark, data_dir), tables.categories(spark, data_dir)
    )


def revenue_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct orders per department, through product and
    category; anything unresolved forms one group with null keys."""
    return revenue_plans.revenue_by_department(
        *_oi(spark, data_dir),
        tables.products(spark, data_dir),
        tables.categories(spark, data_dir),
        tables.departments(spark, data_dir),
    )


# Customers


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and first and last order day per customer, outside
    denied orders; customers whose orders have no items get 0.00."""
    return customer_plans.customer_revenue(*_oi(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` customers with most item revenue, ties by customer id."""
    return customer_plans.top_customers(*_oi(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers per first-order year (cohort) and order year."""
    return customer_plans.customer_cohorts(tables.orders(spark, data_dir))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort year (year of a customer's first valid order day), the
    customers, those with two or more distinct orders within ``window_days``
    of their first order day, and the share of repeaters."""
    return customer_plans.repeat_purchase_rate(tables.orders(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency (days since the latest valid order day), frequency (distinct
    orders) and monetary value (item revenue) per customer, all statuses."""
    return customer_plans.customer_rfm(*_oi(spark, data_dir))


# Data quality and publishing


def dedupe_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders table without exact repeated rows (nulls equal nulls)."""
    return quality_plans.dedupe_order_rows(tables.orders(spark, data_dir))


def orders_with_conflicting_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids whose rows disagree on status; a missing status counts as
    one more value."""
    return quality_plans.orders_with_conflicting_status(tables.orders(spark, data_dir))


def status_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw status spelling with its cleaned form and row count."""
    return quality_plans.status_value_audit(tables.orders(spark, data_dir))


def item_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of item lines failing each integrity check, seven rows."""
    return quality_plans.item_integrity_report(
        tables.order_items(spark, data_dir), tables.orders(spark, data_dir), tables.products(spark, data_dir)
    )


def orphan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item lines whose order id is missing from the orders table."""
    return quality_plans.orphan_order_items(tables.order_items(spark, data_dir), tables.orders(spark, data_dir))


def subtotal_mismatch_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item lines whose subtotal is not quantity times unit price, exactly."""
    return quality_plans.subtotal_mismatch_items(tables.order_items(spark, data_dir))


def order_lines_enriched(
    spark: SparkSession, data_dir: str, table: str | None = None, mode: str = "error"
) -> DataFrame:
    """Publishes the denormalised item-line table as a catalog table and
    returns the table. Without a name, a fresh one is made for this run."""
    lines = quality_plans.order_lines_enriched(
        tables.order_items(spark, data_dir), tables.orders(spark, data_dir), tables.products(spark, data_dir)
    )
    name = table or unique_name("order_lines_enriched")
    files.save_as_table(lines, name, mode=mode, path=fresh_path(spark, name))
    return spark.table(name)


def orders_table_by_year(
    spark: SparkSession, data_dir: str, table: str | None = None, mode: str = "error"
) -> DataFrame:
    """Publishes the orders as a catalog table partitioned by order year and
    returns the table read back."""
    rows = quality_plans.orders_by_year(tables.orders(spark, data_dir))
    name = table or unique_name("orders_by_year")
    files.save_as_table(rows, name, mode=mode, partition_by=["order_yyyy"], path=fresh_path(spark, name))
    return spark.table(name).select(*rows.columns)


def publish_clean_sales(
    spark: SparkSession, data_dir: str, table: str | None = None, quarantine: str | None = None, folder: str | None = None
) -> DataFrame:
    """Publishes the item lines that can be trusted as a catalog table, and all
    others with a reason as ``quarantine``; returns the clean table. Existing
    tables keep their old rows until the new ones are written, so a stopped run
    is repaired by running it again. Without names, fresh ones are made."""
    table = table or unique_name("clean_sales")
    folder = folder or fresh_path(spark, table)
    judged = checkpointed(sales_plans.judged_lines(*_oi(spark, data_dir)))
    catalog.publish(spark, quarantine or f"{table}_quarantine", sales_plans.untrusted_lines(judged), folder)
    catalog.publish(spark, table, sales_plans.clean_lines(judged), folder)
    return spark.table(table)


def erase_inactive_customers(
    spark: SparkSession, orders_table: str, lines_table: str, messages_table: str, folder: str, cutoff: str = erasure.CUTOFF
) -> DataFrame:
    """Removes the numbers of customers without an order since ``cutoff`` from
    the catalog tables of orders, landed lines and messages, in place, and
    returns the orders table. New files go under ``folder``; the tables' earlier
    files still hold the numbers and are the caller's to delete.

    Orders and lines tell who is erased. So messages change first and orders
    last: after a stop anywhere, a rerun still finds everyone whose number is
    left somewhere, and ends with the same tables.
    """
    orders, lines, messages = (spark.table(name) for name in (orders_table, lines_table, messages_table))
    # kept, as the tables it comes from change below
    erased = checkpointed(erasure.inactive_customers(orders, lines, cutoff))
    catalog.replace_table_contents(spark, messages_table, erasure.erase_in_messages(messages, erased), folder)
    catalog.replace_table_contents(spark, lines_table, erasure.erase_in_lines(lines, erased), folder)
    catalog.replace_table_contents(spark, orders_table, erasure.erase_in_orders(orders, erased), folder)
    return spark.table(orders_table)


def order_documents(
    spark: SparkSession, data_dir: str, path: str | None = None, mode: str = "error", compression: str = "gzip"
) -> DataFrame:
    """Every order as one JSON document with its item lines and product names,
    written one per line; returns the documents read back.

    Field names repeat on every line, so files are compressed unless
    ``compression`` is ``none``."""
    path = path or fresh_path(spark, "order_documents")
    documents = document_plans.order_documents(*_oi(spark, data_dir), tables.products(spark, data_dir))
    documents.write.mode(mode).json(path, compression=compression)
    return files.read_json(spark, path, document_plans.ORDER_DOCUMENT)


def load_csv_exports(
    spark: SparkSession,
    orders_path: str,
    items_path: str,
    products_path: str,
    database: str,
    folder: str,
    overwrite: bool = False,
) -> str:
    """Loads headerless CSV exports of orders, order items and products into
    typed tables of ``database``, with files under ``folder``, and returns what
    to pass to any job as its ``data_dir`` to run over them.

    Values are taken exactly (see ``files.read_csv_exact``); one that does not
    fit its column stops the load. If one of the tables exists, nothing is
    loaded unless ``overwrite`` is set. Then each table keeps its old rows until
    its new ones are written.
    """
    exports = {"shop_orders": (orders_path, ORDERS), "order_items": (items_path, ORDER_ITEMS), "products": (products_path, PRODUCTS)}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    present = [name for name in exports if spark.catalog.tableExists(f"{database}.{name}")]
    if present and not overwrite:
        raise FileExistsError(f"{database} already has {', '.join(present)}; ask for overwrite to replace them")
    for name, (path, schema) in exports.items():
        catalog.publish(spark, f"{database}.{name}", files.read_csv_exact(spark, path, schema, strict=True), folder)
    return f"{tables.CATALOG}{database}"


# Landed order feed


FEED_KEYS = ("batch_file", "line_no")


def land_order_feed(spark: SparkSession, lines: DataFrame, staging_path: str, quarantine_path: str) -> None:
    """Writes the valid rows of landed lines to the staging table and the
    invalid lines to the quarantine table; rerunning adds nothing twice."""
    landing.append_new_rows(spark, feed_plans.ingest_order_feed(lines), staging_path, FEED_KEYS)
    landing.append_new_rows(spark, feed_plans.order_feed_quarantine(lines), quarantine_path, FEED_KEYS)


def _landed(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    root = fresh_path(spark, "order_feed")
    staging, quarantine = f"{root}/staging", f"{root}/quarantine"
    land_order_feed(spark, tables.order_feed_lines(spark, data_dir), staging, quarantine)
    return staging, quarantine


def ingest_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands the order feed and returns the staging table."""
    staging, _ = _landed(spark, data_dir)
    return spark.read.parquet(staging)


def order_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands the order feed and returns the quarantine table."""
    _, quarantine = _landed(spark, data_dir)
    return spark.read.parquet(quarantine)


def order_feed_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined landed lines counted per batch file and failed rule, to
    spot a source that sends broken files."""
    return feed_plans.order_feed_quarantine_summary(tables.order_feed_lines(spark, data_dir))


def split_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line split at every comma (quotes ignored) and read by
    position: ids only when the piece is exactly an integer, text pieces
    unchanged, missing pieces null."""
    return feed_plans.split_order_lines(tables.order_feed_lines(spark, data_dir))


def status_counts_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts raw lines by their fourth comma-separated piece with SQL,
    after giving the lines an all-string schema built from ``names``."""
    return feed_plans.status_counts_from_lines(spark, tables.order_feed_lines(spark, data_dir))


def merge_order_feed(
    spark: SparkSession, table: str, lines: DataFrame, folder: str, quarantine_path: str | None = None
) -> DataFrame:
    """Merges valid landed order lines into the catalog orders table in
    place (latest line per order wins, new orders are inserted) and, when
    asked, lands the invalid lines in the quarantine table. Applying the
    same lines again leaves the same table."""
    classified = feed_plans.classify_feed_lines(lines)
    if quarantine_path:
        invalid = classified.filter(F.col("kind") == "invalid").select("batch_file", "line_no", "value", "reason")
        landing.append_new_rows(spark, invalid, quarantine_path, FEED_KEYS)
    valid = feed_plans.ingest_order_feed(lines)
    merged = feed_plans.upsert_orders(spark.table(table), valid)
    catalog.replace_table_contents(spark, table, merged, folder)
    return spark.table(table)


def apply_status_messages(spark: SparkSession, table: str, messages: DataFrame, folder: str) -> DataFrame:
    """Sets each order's status in the catalog orders table to its latest
    message status, in place; rerunning with the same messages leaves the
    same table."""
    latest = message_plans.latest_order_status(message_plans.parse_order_messages(messages))
    updated = message_plans.apply_messages_to_orders(spark.table(table), latest)
    catalog.replace_table_contents(spark, table, updated, folder)
    return spark.table(table)


def refresh_orders_and_revenue(
    spark: SparkSession,
    orders_table: str,
    revenue_table: str,
    lines: DataFrame,
    messages: DataFrame,
    items: DataFrame,
    folder: str,
) -> DataFrame:
    """Brings the catalog table of orders up to date from landed lines and then
    from status messages, whose status wins, and replaces the yearly revenue
    table by one over the updated orders. Returns the revenue table.

    Invalid lines and message bodies go to ``quarantine/lines`` and
    ``quarantine/messages`` under ``folder``, each once. The orders switch to
    their new version in one step, the revenue after them; both follow from the
    inputs alone. So after a stop anywhere, running the job again ends with the
    same tables, and so does running it twice.
    """
    quarantine = f"{folder.rstrip('/')}/quarantine"
    landing.append_new_rows(spark, feed_plans.order_feed_quarantine(lines), f"{quarantine}/lines", FEED_KEYS)
    landing.append_new_rows(spark, message_plans.message_quarantine(messages), f"{quarantine}/messages", ["message_id"])
    merged = feed_plans.upsert_orders(spark.table(orders_table), feed_plans.ingest_order_feed(lines))
    latest = message_plans.latest_order_status(message_plans.parse_order_messages(messages))
    catalog.replace_table_contents(spark, orders_table, message_plans.apply_messages_to_orders(merged, latest), folder)
    catalog.publish(spark, revenue_table, revenue_plans.yearly_revenue(spark.table(orders_table), items), folder)
    return spark.table(revenue_table)


def upsert_orders_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders table after merging the valid feed lines."""
    valid = feed_plans.ingest_order_feed(tables.order_feed_lines(spark, data_dir))
    return feed_plans.upsert_orders(tables.orders(spark, data_dir), valid)


# Order status messages (batch forms; ledgerline.streaming has the streams)


def parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid messages with typed fields."""
    return message_plans.parse_order_messages(tables.order_messages(spark, data_dir))


def describe_order_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level fields of the JSON order messages and their types, as
    found when reading the bodies without a schema."""
    return message_plans.describe_json_fields(tables.order_messages(spark, data_dir))


def json_valid_order_counts(
    spark: SparkSession,
    data_dir: str,
    global_view: str = "globalValidOrders",
    replace_global: bool = False,
) -> DataFrame:
    """Counts allowed statuses in the JSON order records, prints the
    inferred record fields and the before/after row counts, and publishes
    the result as the session view ``localValidOrders`` and the application
    view ``global_temp.globalValidOrders``."""
    result, audit = message_plans.json_valid_order_counts(
        spark, tables.order_messages(spark, data_dir), global_view=global_view, replace_global=replace_global
    )
    print("root")
    for name, kind in audit["schema"]:
        print(f" |-- {name}: {kind} (nullable = true)")
    print(f"rows before filter: {audit['rows_before']}, after filter: {audit['rows_after']}")
    return result


def apply_messages_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with their status replaced by the latest message status where
    one exists; rows, repeats and other columns unchanged."""
    latest = message_plans.latest_order_status(parsed_messages(spark, data_dir))
    return message_plans.apply_messages_to_orders(tables.orders(spark, data_dir), latest)


def latest_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status of each order: the update with the greatest event
    time, ties by greatest message id, whatever order they arrived in."""
    return message_plans.latest_order_status(parsed_messages(spark, data_dir))


def message_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages per cleaned status (null is one group)."""
    return message_plans.status_counts(parsed_messages(spark, data_dir))


def hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per cleaned status in each UTC event-time hour, however late
    they arrived."""
    return message_plans.hourly_status_counts(parsed_messages(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that arrived more than ``late_after_seconds`` after their
    event time, with the whole-second delay."""
    return message_plans.late_messages(parsed_messages(spark, data_dir))


def late_message_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of messages that arrive more than an hour late, per UTC hour of
    arrival, to see when a queue falls behind."""
    return message_plans.late_message_share_by_hour(parsed_messages(spark, data_dir))


def daily_status_backlog(
    spark: SparkSession, data_dir: str, first: str = "2021-01-01", last: str = "2023-12-31"
) -> DataFrame:
    """Orders in each status at the end of every day, to see where they pile up."""
    return message_plans.daily_status_backlog(parsed_messages(spark, data_dir), first, last)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often an order moves from one status to a different one, over
    each order's updates in event-time order."""
    return message_plans.status_transitions(parsed_messages(spark, data_dir))


def order_status_history(spark: SparkSession, data_dir: str, table: str | None = None, mode: str = "error") -> DataFrame:
    """When each order entered and left each status, published as a catalog
    table. Without a name, a fresh one is made for this run."""
    name = table or unique_name("order_status_history")
    history = message_plans.order_status_history(parsed_messages(spark, data_dir))
    files.save_as_table(history, name, mode=mode, path=fresh_path(spark, name))
    return spark.table(name)


def approx_distinct_orders_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct orders with messages per UTC event-time hour
    (HyperLogLog++ sketches, merged across tasks)."""
    return message_plans.approx_distinct_orders_hourly(parsed_messages(spark, data_dir))


# Quick looks, approximations and samples


def preview_orders(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` order rows; the scan stops once it has them."""
    return files.preview(tables.orders(spark, data_dir), n)


def approx_distinct_customers_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null customers per order status."""
    return approx_plans.approx_distinct_customers_by_status(tables.orders(spark, data_dir))


def approx_yearly_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct allowed orders per order year and status."""
    return approx_plans.approx_yearly_order_counts(tables.orders(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order amount per status,
    over distinct (order, status) pairs whose order has a non-null amount."""
    return approx_plans.approx_order_value_quantiles(*_oi(spark, data_dir))


def approx_top_products_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products on most item lines, from one pass of per-task
    heavy-hitter summaries; counts are at most N / (capacity + 1) low."""
    return approx_plans.approx_top_products_by_lines(tables.order_items(spark, data_dir))


def sampled_revenue_by_status(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Revenue per order status estimated from a Bernoulli sample of item
    lines (each kept with probability ``fraction``), scaled up by 1 /
    fraction. Sampling happens before the join, so only the sample is
    shuffled."""
    orders, items = _oi(spark, data_dir)
    # repeated lines are drawn one by one, by their place in the table's files
    placed = items.withColumn("place", F.struct("_metadata.file_name", "_metadata.row_index"))
    return approx_plans.sampled_revenue_by_status(orders, placed, seed=seed, row="place")


# Basket analysis


def product_pairs_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered product pairs found together in at least ``min_share`` of
    baskets (and at least two)."""
    return basket_plans.product_pairs_bought_together(tables.order_items(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sets of any size found together in at least ``min_share`` of
    baskets (and at least two)."""
    return basket_plans.frequent_product_sets(tables.order_items(spark, data_dir))


def product_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules 'orders holding these products also hold that one' over the
    frequent product sets, with confidence and lift."""
    return basket_plans.product_association_rules(tables.order_items(spark, data_dir))


def copurchase_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products linked through frequent co-purchase: each product with at
    least one frequent pair, its group's smallest product id and size."""
    return basket_plans.copurchase_product_groups(tables.order_items(spark, data_dir))


# Learned reports


def fraud_order_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's fraud likelihood from a model learned on orders whose
    status is SUSPECTED_FRAUD."""
    return model_plans.fraud_order_classifier(*_oi(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped by k-means on standardised log spend, log order
    count and recency. Segments are numbered by mean spend, highest first,
    and named from that order."""
    return model_plans.customer_segments(*_oi(spark, data_dir))


def customer_value_forecast(spark: SparkSession, data_dir: str, cutoff: str = customer_value.CUTOFF, end: str = customer_value.END) -> DataFrame:
    """What each customer will spend from ``cutoff`` to ``end``, learned from
    earlier orders. Prints the error, where that period is already known."""
    forecast = customer_value.customer_value_forecast(*_oi(spark, data_dir), cutoff, end)
    error = customer_value.forecast_error(forecast, *_oi(spark, data_dir), cutoff, end).first()
    print(f"mean absolute error: {error['mean_absolute_error']}, of the best single amount: {error['single_amount_error']}")
    return forecast


def product_demand_forecast(spark: SparkSession, data_dir: str, cutoff: str = sales_plans.CUTOFF, end: str = sales_plans.END) -> DataFrame:
    """Units that each product will sell from ``cutoff`` to ``end``, to plan
    restocking. Prints the error, where that period is already known."""
    forecast = sales_plans.product_demand_forecast(*_oi(spark, data_dir), tables.products(spark, data_dir), cutoff, end)
    error = sales_plans.demand_error(forecast, *_oi(spark, data_dir), cutoff, end).first()
    print(
        f"mean absolute error: {error['mean_absolute_error']}, of the best single number: {error['single_number_error']}, "
        f"of the last three months repeated: {error['repeated_error']}"
    )
    return forecast


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each customer, products they have not bought: those most similar
    to what they bought, then popular ones."""
    return model_plans.product_recommendations(*_oi(spark, data_dir), tables.products(spark, data_dir))


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of total daily revenue for the ``horizon`` days after the
    last observed day: a linear trend with weekday and month effects, fitted
    to every past day."""
    return model_plans.daily_revenue_forecast(*_oi(spark, data_dir))


def product_category_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted category of every product from its name and description,
    learned from products whose category is a known category."""
    return model_plans.product_category_from_text(tables.products(spark, data_dir), tables.categories(spark, data_dir))
