"""Orders as nested documents for search or document stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.projections import project, rename_columns
from ledgerline.operators.skew import dimension_join

ORDER_DOCUMENT = """order_id BIGINT, order_date STRING, order_customer_id BIGINT, order_status STRING,
items ARRAY<STRUCT<order_item_id: BIGINT, product_id: BIGINT, product_name: STRING, quantity: INT, subtotal: DECIMAL(18,2)>>"""


def order_documents(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """One document per distinct order row, holding the order's item lines by
    ascending line id with their product names; no lines give an empty list.

    Repeated order rows and repeated lines count once. Lines meet the catalogue
    first and are gathered by order inside each task, so only the lists of
    lines are shuffled.
    """
    names = rename_columns(project(products, "product_id", "product_name"), {"product_id": "_named"})
    named = dimension_join(items, names, "order_item_product_id", "_named")
    line = F.struct(
        "order_item_id",
        F.col("order_item_product_id").alias("product_id"),
        "product_name",
        F.col("order_item_quantity").alias("quantity"),
        F.col("order_item_subtotal").alias("subtotal"),
    )
    lists = named.groupBy(F.col("order_item_order_id").alias("order_id")).agg(F.array_sort(F.collect_set(line)).alias("items"))
    empty = F.array().cast(lists.schema["items"].dataType)
    return orders.distinct().join(lists, "order_id", "left").select(*orders.columns, F.coalesce("items", empty).alias("items"))
