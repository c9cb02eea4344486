"""Order counts, empty orders and single-order lookups.

Statuses are compared exactly: case and blanks matter, an empty text is its
own value and a missing status forms one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import year_prefix
from ledgerline.operators.aggregates import group_count_column
from ledgerline.operators.filters import is_in
from ledgerline.operators.joins import anti_join
from ledgerline.plans.pairs import money, order_amounts
from ledgerline.schemas import ALLOWED_STATUSES, HIGH_VALUE_SUBTOTAL


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Order rows per status, largest first, then by status with null last."""
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
    return counts.orderBy(F.col("order_count").desc(), F.col("order_status").asc_nulls_last())


def order_status_id_counts(orders: DataFrame) -> DataFrame:
    """Non-null order ids per status, largest first (the column is ``count``)."""
    counts = group_count_column(orders, "order_status", "order_id", "count")
    return counts.orderBy(F.col("count").desc(), F.col("order_status").asc_nulls_last())


def valid_order_counts(orders: DataFrame, allow: Sequence[str] = ALLOWED_STATUSES) -> DataFrame:
    """Order rows per allowed status."""
    return (
        orders.filter(is_in("order_status", allow))
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


def status_filter_audit(orders: DataFrame, allow: Sequence[str] = ALLOWED_STATUSES) -> DataFrame:
    """Row counts before and after the allowed-status filter, in one pass."""
    return orders.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(F.coalesce(is_in("order_status", allow), F.lit(False))).alias("rows_after"),
    )


def yearly_order_counts(orders: DataFrame, allow: Sequence[str] = ALLOWED_STATUSES) -> DataFrame:
    """Distinct allowed orders per order year and status, with or without items."""
    return (
        orders.filter(is_in("order_status", allow))
        .groupBy(year_prefix("order_date").alias("order_yyyy"), "order_status")
        .agg(F.count_distinct("order_id").alias("order_count"))
    )


def _high_value_by_status(orders, items, allow, min_subtotal, item_key: str) -> DataFrame:
    weights = (
        orders.filter(is_in("order_status", allow))
        .groupBy("order_id", "order_status")
        .agg(F.count(F.lit(1)).alias("order_rows"))
    )
    big = items.filter(F.col("order_item_subtotal") >= F.lit(min_subtotal)).select(
        F.col(item_key).alias("pair_key"), "order_item_subtotal"
    )
    pairs = big.join(weights, big["pair_key"] == weights["order_id"], "inner")
    return (
        pairs.groupBy("order_status")
        .agg(
            F.sum("order_rows").alias("total_count"),
            money(F.sum(F.col("order_item_subtotal") * F.col("order_rows"))).alias("total_sum"),
        )
        .orderBy("order_status")
    )


def high_value_items_by_status(
    orders: DataFrame,
    items: DataFrame,
    allow: Sequence[str] = ALLOWED_STATUSES,
    min_subtotal: float = HIGH_VALUE_SUBTOTAL,
) -> DataFrame:
    """Count and sum of item lines worth at least ``min_subtotal`` in allowed
    orders, per status, sorted by status."""
    return _high_value_by_status(orders, items, allow, min_subtotal, "order_item_order_id")


def high_value_items_as_written(
    orders: DataFrame,
    items: DataFrame,
    allow: Sequence[str] = ALLOWED_STATUSES,
    min_subtotal: float = HIGH_VALUE_SUBTOTAL,
) -> DataFrame:
    """The high-value report with the order id matched to the item line id
    instead of the line's order id, kept to reproduce older published
    figures that were computed that way."""
    return _high_value_by_status(orders, items, allow, min_subtotal, "order_item_id")


def _item_order_ids(items: DataFrame) -> DataFrame:
    # One row per order id that has lines; the aggregate collapses an
    # order's lines inside each task before the shuffle.
    return items.select(F.col("order_item_order_id").alias("order_id")).distinct()


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order rows whose order id has no item line; repeated rows repeat."""
    return anti_join(orders.select("order_id", "order_status"), _item_order_ids(items), "order_id")


def empty_order_counts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders without items, counted per status (null is a group)."""
    return (
        orders_without_items(orders, items)
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


def empty_valid_order_counts(
    orders: DataFrame, items: DataFrame, allow: Sequence[str] = ALLOWED_STATUSES
) -> DataFrame:
    """Allowed orders without items, counted per status."""
    return empty_order_counts(orders.filter(is_in("order_status", allow)), items)


def empty_orders_as_written(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Empty orders found the long way: left join, null-subtotal test, then
    non-null counts of each column per status.

    Kept for comparison with figures produced that way. It also counts
    real lines whose subtotal is missing and drops orders without a status;
    ``total_value`` is always 0. ``empty_order_counts`` is the exact form.
    """
    lines = items.select(F.col("order_item_order_id").alias("order_id"), "order_item_subtotal")
    paired = orders.select("order_id", "order_status").join(lines, "order_id", "left")
    kept = paired.filter(F.col("order_item_subtotal").isNull() & F.col("order_status").isNotNull())
    return kept.groupBy("order_status").agg(
        F.count("order_id").alias("order_id"), F.count("order_item_subtotal").alias("total_value")
    )


def order_revenue(items: DataFrame, order_id: int) -> DataFrame:
    """Total item revenue of one order: always one row, null when the order
    has no lines or only null subtotals."""
    lines = items.filter(F.col("order_item_order_id") == F.lit(order_id))
    return lines.agg(money(F.sum("order_item_subtotal")).alias("revenue"))


def order_item_revenue(items: DataFrame, order_id: int) -> DataFrame:
    """Revenue per item line id of one order; no rows for an unknown order."""
    lines = items.filter(F.col("order_item_order_id") == F.lit(order_id))
    return lines.groupBy("order_item_id").agg(money(F.sum("order_item_subtotal")).alias("revenue"))


def order_item_count(items: DataFrame, order_id: int) -> DataFrame:
    """Number of item lines of one order; no row for an unknown order."""
    lines = items.filter(F.col("order_item_order_id") == F.lit(order_id))
    return lines.groupBy(F.col("order_item_order_id").alias("order_id")).agg(
        F.count("order_item_id").alias("item_count")
    )


def order_totals(items: DataFrame) -> DataFrame:
    """Line count, units and amount of every order id found on item lines."""
    return order_amounts(items).select("order_id", "line_count", "units", money("amount").alias("amount"))


def order_size_distribution(orders: DataFrame, items: DataFrame) -> DataFrame:
    """How many orders have zero, one, two or more item lines."""
    ids = orders.select("order_id").distinct()
    sizes = ids.join(order_amounts(items).select("order_id", "line_count"), "order_id", "left")
    return sizes.groupBy(F.coalesce(F.col("line_count"), F.lit(0)).alias("line_count")).agg(
        F.count(F.lit(1)).alias("order_count")
    )


def average_order_value_by_status(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with items and their mean amount per status; each distinct
    (order, status) pair counts once."""
    pairs = orders.select("order_id", "order_status").distinct()
    amounts = order_amounts(items).filter(F.col("amount").isNotNull()).select("order_id", "amount")
    valued = pairs.join(amounts, "order_id", "inner")
    return valued.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("order_count"), F.avg(F.col("amount").cast("double")).alias("avg_order_value")
    )


# Reference SQL, used by the tests to check the reports above (default
# parameters; single-order lookups use order 2).

ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, COUNT(*) AS order_count FROM shop_orders
GROUP BY order_status ORDER BY order_count DESC, order_status ASC NULLS LAST
"""

ORDER_STATUS_ID_COUNTS_SQL = """
SELECT order_status, COUNT(order_id) AS "count" FROM shop_orders
GROUP BY order_status ORDER BY "count" DESC, order_status ASC NULLS LAST
"""

VALID_ORDER_COUNTS_SQL = """
SELECT order_status, COUNT(*) AS order_count FROM shop_orders
WHERE order_status IN ('CLOSED', 'COMPLETE') GROUP BY order_status
"""

STATUS_FILTER_AUDIT_SQL = """
SELECT COUNT(*) AS rows_before,
       COUNT(*) FILTER (WHERE order_status IN ('CLOSED', 'COMPLETE')) AS rows_after
FROM shop_orders
"""

YEARLY_ORDER_COUNTS_SQL = """
SELECT SUBSTRING(order_date, 1, 4) AS order_yyyy, order_status, COUNT(DISTINCT order_id) AS order_count
FROM shop_orders WHERE order_status IN ('CLOSED', 'COMPLETE') GROUP BY 1, 2
"""

HIGH_VALUE_ITEMS_BY_STATUS_SQL = """
SELECT o.order_status, COUNT(*) AS total_count,
       CAST(SUM(i.order_item_subtotal) AS DECIMAL(28,2)) AS total_sum
FROM shop_orders o JOIN order_items i ON i.order_item_order_id = o.order_id
WHERE o.order_status IN ('COMPLETE', 'CLOSED') AND i.order_item_subtotal >= 100.00
GROUP BY o.order_status ORDER BY o.order_status
"""

HIGH_VALUE_ITEMS_AS_WRITTEN_SQL = HIGH_VALUE_ITEMS_BY_STATUS_SQL.replace(
    "i.order_item_order_id = o.order_id", "i.order_item_id = o.order_id"
)

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT o.order_id, o.order_status FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_item_order_id = o.order_id)
"""

EMPTY_ORDER_COUNTS_SQL = """
SELECT o.order_status, COUNT(*) AS order_count FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_item_order_id = o.order_id)
GROUP BY o.order_status
"""

EMPTY_VALID_ORDER_COUNTS_SQL = """
SELECT o.order_status, COUNT(*) AS order_count FROM shop_orders o
WHERE o.order_status IN ('COMPLETE', 'CLOSED')
  AND NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_item_order_id = o.order_id)
GROUP BY o.order_status
"""

EMPTY_ORDERS_AS_WRITTEN_SQL = """
SELECT o.order_status, COUNT(o.order_id) AS order_id, COUNT(i.order_item_subtotal) AS total_value
FROM shop_orders o LEFT JOIN order_items i ON i.order_item_order_id = o.order_id
WHERE i.order_item_subtotal IS NULL AND o.order_status IS NOT NULL
GROUP BY o.order_status
"""

ORDER_REVENUE_SQL = """
SELECT CAST(SUM(order_item_subtotal) AS DECIMAL(28,2)) AS revenue
FROM order_items WHERE order_item_order_id = 2
"""

ORDER_ITEM_REVENUE_SQL = """
SELECT order_item_id, CAST(SUM(order_item_subtotal) AS DECIMAL(28,2)) AS revenue
FROM order_items WHERE order_item_order_id = 2 GROUP BY order_item_id
"""

ORDER_ITEM_COUNT_SQL = """
SELECT order_item_order_id AS order_id, COUNT(order_item_id) AS item_count
FROM order_items WHERE order_item_order_id = 2 GROUP BY order_item_order_id
"""

ORDER_TOTALS_SQL = """
SELECT order_item_order_id AS order_id, COUNT(*) AS line_count,
       CAST(SUM(order_item_quantity) AS BIGINT) AS units,
       CAST(SUM(order_item_subtotal) AS DECIMAL(28,2)) AS amount
FROM order_items GROUP BY order_item_order_id
"""

ORDER_SIZE_DISTRIBUTION_SQL = """
WITH ids AS (SELECT DISTINCT order_id FROM shop_orders),
     n AS (SELECT order_item_order_id AS order_id, COUNT(*) AS c FROM order_items GROUP BY 1)
SELECT COALESCE(n.c, 0) AS line_count, COUNT(*) AS order_count
FROM ids LEFT JOIN n ON n.order_id = ids.order_id GROUP BY 1
"""

AVERAGE_ORDER_VALUE_BY_STATUS_SQL = """
WITH p AS (SELECT DISTINCT order_id, order_status FROM shop_orders),
     a AS (SELECT order_item_order_id AS order_id, SUM(order_item_subtotal) AS amount
           FROM order_items GROUP BY 1 HAVING SUM(order_item_subtotal) IS NOT NULL)
SELECT p.order_status, COUNT(*) AS order_count, AVG(CAST(a.amount AS DOUBLE)) AS avg_order_value
FROM p JOIN a ON a.order_id = p.order_id GROUP BY p.order_status
"""
