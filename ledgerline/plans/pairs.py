"""Building blocks for reports that pair order rows with their item lines.

Order rows can repeat, and every order row pairs with every item line of
the same order id. Rather than materialising those pairs, the order side is
reduced to one row per order id carrying ``order_rows``, the number of its
kept rows; measures of an item line are then multiplied by that weight.
The sums are exact, the join becomes many-to-one, and the aggregate's
output is already partitioned by order id, so the join only shuffles the
item side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.skew import ROWS_PER_TASK
from ledgerline.schemas import MONEY_SUM


def dealt_by_order(orders: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables dealt out by order id over so many tasks that each holds
    about ``ROWS_PER_TASK`` rows, however large the tables are.

    Spark merges small compressed partitions, which can leave millions of
    orders to the hash tables of one task; it keeps the number given here.
    Tables that fit one task stay as they are.
    """
    tasks = (orders.count() + items.count()) // ROWS_PER_TASK + 1
    if tasks == 1:
        return orders, items
    return orders.repartition(tasks, "order_id"), items.repartition(tasks, "order_item_order_id")


def order_weights(orders: DataFrame, keep: Column | None = None, extra_keys: Sequence = ()) -> DataFrame:
    """Kept order rows counted per order id (and any extra keys)."""
    if keep is not None:
        orders = orders.filter(keep)
    return orders.groupBy("order_id", *extra_keys).agg(F.count(F.lit(1)).alias("order_rows"))


def weighted_item_lines(weights: DataFrame, items: DataFrame) -> DataFrame:
    """Item lines of kept orders, with their pair weight and weighted measures.

    Columns: every column of ``weights`` plus the item columns,
    ``w_subtotal`` (subtotal times weight) and ``w_quantity``.
    """
    lines = items.join(weights, items["order_item_order_id"] == weights["order_id"], "inner")
    return lines.withColumns(
        {
            "w_subtotal": F.col("order_item_subtotal") * F.col("order_rows"),
            "w_quantity": F.col("order_item_quantity").cast("bigint") * F.col("order_rows"),
        }
    )


def order_amounts(items: DataFrame) -> DataFrame:
    """One row per order id of the item lines: line count, units and amount.

    ``amount`` and ``units`` ignore nulls and are null when every value of
    the order is null. The partial aggregate inside each task collapses an
    order's lines before the shuffle.
    """
    return items.groupBy(F.col("order_item_order_id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("order_item_quantity").alias("units"),
        F.sum("order_item_subtotal").alias("amount"),
    )


def money(c) -> Column:
    """A money sum at its reporting precision, ``DECIMAL(28,2)``."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(MONEY_SUM)
