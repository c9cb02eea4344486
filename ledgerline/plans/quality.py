"""Data-quality reports over the order and item exports, and the
denormalised reporting table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import clean_status, year_prefix
from ledgerline.operators.joins import anti_join
from ledgerline.operators.skew import dimension_join
from ledgerline.plans.pairs import dealt_by_order


def dedupe_order_rows(orders: DataFrame) -> DataFrame:
    """The orders table without exact repeated rows (nulls equal nulls)."""
    return orders.distinct()


def orders_with_conflicting_status(orders: DataFrame) -> DataFrame:
    """Order ids whose rows disagree on status; a missing status counts as
    one more value."""
    grouped = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        (
            F.count_distinct("order_status")
            + F.max(F.when(F.col("order_status").isNull(), 1).otherwise(0))
        ).alias("status_count"),
    )
    return grouped.filter(F.col("status_count") >= 2).select(
        "order_id", "row_count", F.col("status_count").cast("bigint").alias("status_count")
    )


def status_value_audit(orders: DataFrame) -> DataFrame:
    """Every raw status spelling with its cleaned form and row count."""
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select("order_status", clean_status("order_status").alias("clean_status"), "row_count")


ITEM_CHECKS = (
    "unknown_order",
    "unknown_product",
    "null_product",
    "null_subtotal",
    "subtotal_mismatch",
    "non_positive_quantity",
    "repeated_row",
)


def item_integrity_report(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Counts of item lines failing each integrity check, seven rows.

    One pass: lines are flagged against the known order and product ids,
    grouped by their full content (which also finds exact repeats), and the
    groups are summed into every check at once.
    """
    heads, lines = dealt_by_order(orders, items)
    order_ids = heads.select(F.col("order_id").alias("_known_order")).distinct()
    product_ids = products.select(F.col("product_id").alias("_known_product")).distinct()
    by_order = lines.join(order_ids, lines["order_item_order_id"] == order_ids["_known_order"], "left")
    flagged = dimension_join(by_order, product_ids, "order_item_product_id", "_known_product", hot_source=items, regroup="order_item_order_id")
    groups = flagged.groupBy(*items.columns, "_known_order", "_known_product").agg(
        F.count(F.lit(1)).alias("n")
    )
    qty, price, subtotal = (
        F.col("order_item_quantity"),
        F.col("order_item_product_price"),
        F.col("order_item_subtotal"),
    )
    checks = {
        "unknown_order": F.col("_known_order").isNull(),
        "unknown_product": F.col("order_item_product_id").isNotNull() & F.col("_known_product").isNull(),
        "null_product": F.col("order_item_product_id").isNull(),
        "null_subtotal": subtotal.isNull(),
        "subtotal_mismatch": qty.isNotNull() & price.isNotNull() & subtotal.isNotNull() & (subtotal != qty * price),
        "non_positive_quantity": qty <= 0,
    }
    sums = [F.sum(F.when(cond, F.col("n")).otherwise(0)).alias(name) for name, cond in checks.items()]
    sums.append(F.sum(F.col("n") - 1).alias("repeated_row"))
    totals = groups.agg(*sums)
    stacked = ", ".join(f"'{name}', CAST(COALESCE({name}, 0) AS BIGINT)" for name in ITEM_CHECKS)
    return totals.selectExpr(f"stack({len(ITEM_CHECKS)}, {stacked}) AS (`check`, row_count)")


def orphan_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item lines whose order id is missing from the orders table."""
    order_ids = orders.select(F.col("order_id").alias("_known_order")).distinct()
    return anti_join(items, order_ids, items["order_item_order_id"] == order_ids["_known_order"])


def subtotal_mismatch_items(items: DataFrame) -> DataFrame:
    """Item lines whose subtotal is not quantity times unit price, exactly."""
    expected = F.col("order_item_quantity") * F.col("order_item_product_price")
    lines = items.filter(
        F.col("order_item_quantity").isNotNull()
        & F.col("order_item_product_price").isNotNull()
        & F.col("order_item_subtotal").isNotNull()
    ).withColumn("expected", expected)
    return lines.filter(F.col("order_item_subtotal") != F.col("expected")).select(
        "order_item_id",
        "order_item_order_id",
        "order_item_quantity",
        "order_item_product_price",
        "order_item_subtotal",
        F.col("expected").cast("decimal(29,2)").alias("expected"),
        (F.col("order_item_subtotal") - F.col("expected")).cast("decimal(30,2)").alias("difference"),
    )


def order_lines_enriched(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Item lines with their order and product attributes, one row per
    (line, order row) pair; lines of unknown orders are left out."""
    lines = items.select(
        "order_item_id",
        F.col("order_item_order_id").alias("order_id"),
        F.col("order_item_product_id").alias("product_id"),
        F.col("order_item_quantity").alias("quantity"),
        F.col("order_item_subtotal").alias("subtotal"),
    )
    with_orders = lines.join(orders, "order_id", "inner")
    catalogue = products.select(
        F.col("product_id").alias("_catalogue_id"), "product_name", F.col("product_category_id").alias("category_id")
    )
    # One product can carry a large share of all lines: its rows are spread
    # over several tasks instead of meeting the catalogue row in one.
    enriched = dimension_join(
        with_orders, catalogue, "product_id", "_catalogue_id", "left", hot_source=items, hot_column="order_item_product_id"
    )
    return enriched.select(
        "order_item_id",
        "order_id",
        "order_date",
        "order_customer_id",
        "order_status",
        "product_id",
        "product_name",
        "category_id",
        "quantity",
        "subtotal",
    )


def orders_by_year(orders: DataFrame) -> DataFrame:
    """The orders with their order year, ready to publish partitioned by year."""
    return orders.withColumn("order_yyyy", year_prefix("order_date"))


# Reference SQL, used by the tests to check the reports above.

DEDUPE_ORDER_ROWS_SQL = "SELECT DISTINCT order_id, order_date, order_customer_id, order_status FROM shop_orders"

ORDERS_WITH_CONFLICTING_STATUS_SQL = """
SELECT order_id, COUNT(*) AS row_count,
       CAST(COUNT(DISTINCT order_status) + MAX(CASE WHEN order_status IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS status_count
FROM shop_orders GROUP BY order_id
HAVING COUNT(DISTINCT order_status) + MAX(CASE WHEN order_status IS NULL THEN 1 ELSE 0 END) >= 2
"""

STATUS_VALUE_AUDIT_SQL = """
SELECT order_status,
       CASE WHEN TRIM(order_status) = '' THEN NULL ELSE UPPER(TRIM(order_status)) END AS clean_status,
       COUNT(*) AS row_count
FROM shop_orders GROUP BY order_status
"""

ITEM_INTEGRITY_REPORT_SQL = """
SELECT 'unknown_order' AS "check", COUNT(*) AS row_count FROM order_items i
 WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_item_order_id)
UNION ALL
SELECT 'unknown_product', COUNT(*) FROM order_items i
 WHERE i.order_item_product_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.order_item_product_id)
UNION ALL
SELECT 'null_product', COUNT(*) FROM order_items WHERE order_item_product_id IS NULL
UNION ALL
SELECT 'null_subtotal', COUNT(*) FROM order_items WHERE order_item_subtotal IS NULL
UNION ALL
SELECT 'subtotal_mismatch', COUNT(*) FROM order_items
 WHERE order_item_quantity IS NOT NULL AND order_item_product_price IS NOT NULL
   AND order_item_subtotal IS NOT NULL
   AND order_item_subtotal <> order_item_quantity * order_item_product_price
UNION ALL
SELECT 'non_positive_quantity', COUNT(*) FROM order_items WHERE order_item_quantity <= 0
UNION ALL
SELECT 'repeated_row', (SELECT COUNT(*) FROM order_items)
                       - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items) d)
"""

ORPHAN_ORDER_ITEMS_SQL = """
SELECT i.* FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_item_order_id)
"""

SUBTOTAL_MISMATCH_ITEMS_SQL = """
SELECT order_item_id, order_item_order_id, order_item_quantity, order_item_product_price,
       order_item_subtotal,
       CAST(order_item_quantity * order_item_product_price AS DECIMAL(29,2)) AS expected,
       CAST(order_item_subtotal - order_item_quantity * order_item_product_price AS DECIMAL(30,2))
         AS difference
FROM order_items
WHERE order_item_quantity IS NOT NULL AND order_item_product_price IS NOT NULL
  AND order_item_subtotal IS NOT NULL
  AND order_item_subtotal <> order_item_quantity * order_item_product_price
"""

ORDER_LINES_ENRICHED_SQL = """
SELECT i.order_item_id, o.order_id, o.order_date, o.order_customer_id, o.order_status,
       i.order_item_product_id AS product_id, p.product_name, p.product_category_id AS category_id,
       i.order_item_quantity AS quantity, i.order_item_subtotal AS subtotal
FROM order_items i
JOIN shop_orders o ON o.order_id = i.order_item_order_id
LEFT JOIN products p ON p.product_id = i.order_item_product_id
"""

ORDERS_TABLE_BY_YEAR_SQL = """
SELECT order_id, order_date, order_customer_id, order_status, SUBSTRING(order_date, 1, 4) AS order_yyyy
FROM shop_orders
"""
