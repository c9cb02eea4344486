"""Product reports: revenue per product, top products, ranks and pricing.

Every revenue figure here pairs kept order rows with the item lines of the
same order id; see ``ledgerline.plans.pairs`` for why the order side is
reduced to a per-order weight first.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import year_prefix
from ledgerline.operators.filters import not_denied
from ledgerline.operators.ordering import rank_desc_within_group, running_total, top_k_per_group
from ledgerline.plans.pairs import dealt_by_order, money, order_weights, weighted_item_lines
from ledgerline.schemas import DENIED_STATUSES


def product_sales(orders: DataFrame, items: DataFrame, deny: Sequence[str] = DENIED_STATUSES) -> DataFrame:
    """Revenue, units and line count per product id over kept pairs.

    One row per product id found on a kept pair, a null id included.
    """
    orders, items = dealt_by_order(orders, items)
    weights = order_weights(orders, not_denied("order_status", deny))
    lines = weighted_item_lines(weights, items)
    return lines.groupBy(F.col("order_item_product_id").alias("product_id")).agg(
        money(F.sum("w_subtotal")).alias("revenue"),
        F.sum("w_quantity").alias("units"),
        F.sum("order_rows").alias("line_count"),
    )


def product_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame, deny: Sequence[str] = DENIED_STATUSES
) -> DataFrame:
    """Revenue, units and lines of every sold product outside denied orders.

    Products missing from the catalogue are kept with a null name.
    """
    sales = product_sales(orders, items, deny).filter(F.col("product_id").isNotNull())
    names = products.select("product_id", "product_name")
    return sales.join(names, "product_id", "left").select(
        "product_id", "product_name", "revenue", "units", "line_count"
    )


def top_products(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    deny: Sequence[str] = DENIED_STATUSES,
    k: int = 10,
) -> DataFrame:
    """The ``k`` catalogue products with most revenue outside denied orders.

    Revenue is aggregated per product before the catalogue join, and the
    limit comes after it, so an unknown product never takes a place. Ties
    go to the smaller product id; a null revenue sorts last.
    """
    sales = product_sales(orders, items, deny).select("product_id", "revenue")
    ranked = sales.join(products.select("product_id", "product_name"), "product_id", "inner")
    return (
        ranked.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc())
        .limit(k)
        .select("product_id", "product_name", "revenue")
    )


# The top-products question as one SQL statement over three views. Repeated
# order rows become one row with a count, so no line is paired twice. The deny
# list and k are bound parameters, never pasted into the text.
TOP_PRODUCTS_STATEMENT = """
WITH kept AS (
  SELECT order_id, COUNT(*) AS order_rows
  FROM orders
  WHERE COALESCE(NOT array_contains(:deny, order_status), TRUE)
  GROUP BY order_id
), sales AS (
  SELECT order_item_product_id AS product_id,
         CAST(SUM(order_item_subtotal * order_rows) AS DECIMAL(28,2)) AS revenue
  FROM order_items
  INNER JOIN kept ON order_id = order_item_order_id
  GROUP BY order_item_product_id
)
SELECT product_id, product_name, revenue
FROM sales INNER JOIN products USING (product_id)
ORDER BY revenue DESC NULLS LAST, product_id
LIMIT :k
"""

# For an ``orders`` view without denied orders; the name column is called
# product_desc.
TOP_PRODUCTS_PREFILTERED_STATEMENT = """
WITH sales AS (
  SELECT order_item_product_id AS product_id,
         CAST(SUM(order_item_subtotal * order_rows) AS DECIMAL(28,2)) AS revenue
  FROM (SELECT order_id AS order_item_order_id, COUNT(*) AS order_rows FROM orders GROUP BY order_id)
  INNER JOIN order_items USING (order_item_order_id)
  GROUP BY order_item_product_id
)
SELECT product_id, product_name AS product_desc, revenue
FROM sales INNER JOIN products USING (product_id)
ORDER BY revenue DESC NULLS LAST, product_id
LIMIT :k
"""


def product_abc_classes(
    orders: DataFrame,
    items: DataFrame,
    deny: Sequence[str] = DENIED_STATUSES,
    a_below: str = "0.80",
    b_below: str = "0.95",
) -> DataFrame:
    """Sold products by their share of revenue: class A makes up the first
    ``a_below`` of it, B what follows up to ``b_below``, C the rest.

    A product's class follows from the share of the products ranked before it,
    compared as exact decimals. Products without positive revenue are left out.
    """
    sales = product_sales(orders, items, deny).select("product_id", "revenue").filter("product_id is not null and revenue > 0")
    ranked = running_total(sales, [F.desc("revenue"), F.asc("product_id")], "revenue", "_so_far")
    total = ranked.agg(F.max("_so_far")).first()[0] or Decimal(0)
    before = F.col("_so_far") - F.col("revenue")
    return ranked.select(
        "product_id",
        "revenue",
        (F.col("_so_far").cast("double") / F.lit(float(total))).alias("cumulative_share"),
        F.when(before < F.lit(total * Decimal(a_below)), "A").when(before < F.lit(total * Decimal(b_below)), "B").otherwise("C").alias("abc_class"),
    )


def register_views(orders: DataFrame, items: DataFrame, products: DataFrame) -> None:
    """Names the three tables ``orders``, ``order_items`` and ``products``
    for SQL in this session."""
    orders.createOrReplaceTempView("orders")
    items.createOrReplaceTempView("order_items")
    products.createOrReplaceTempView("products")


def top_products_sql(
    spark: SparkSession,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    deny: Sequence[str] = DENIED_STATUSES,
    k: int = 10,
) -> DataFrame:
    """``top_products`` answered by one SQL statement with bound parameters."""
    register_views(orders, items, products)
    return spark.sql(TOP_PRODUCTS_STATEMENT, args={"deny": list(deny), "k": int(k)})


def top_products_prefiltered(
    spark: SparkSession,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    deny: Sequence[str] = DENIED_STATUSES,
    k: int = 10,
) -> DataFrame:
    """``top_products`` with denied orders removed before the views are
    registered; the name column is ``product_desc``."""
    kept = orders.filter(not_denied("order_status", deny))
    register_views(kept, items, products)
    return spark.sql(TOP_PRODUCTS_PREFILTERED_STATEMENT, args={"k": int(k)})


def top_products_per_year(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    deny: Sequence[str] = DENIED_STATUSES,
    k: int = 10,
) -> DataFrame:
    """The ``k`` catalogue products with most revenue in each order year.

    Per-year ranking is salted by product id so that a year's products
    are ranked in many small sorts before the final top ``k``.
    """
    keep = not_denied("order_status", deny) & F.col("order_date").isNotNull()
    dated = orders.withColumn("order_yyyy", year_prefix("order_date"))
    dated, items = dealt_by_order(dated, items)
    weights = order_weights(dated, keep, ["order_yyyy"])
    lines = weighted_item_lines(weights, items)
    per_year = lines.groupBy("order_yyyy", F.col("order_item_product_id").alias("product_id")).agg(
        money(F.sum("w_subtotal")).alias("revenue")
    )
    known = per_year.join(products.select("product_id", "product_name"), "product_id", "inner")
    ranked = top_k_per_group(
        known,
        ["order_yyyy"],
        [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()],
        k,
        salt_col="product_id",
    )
    return ranked.select(
        "order_yyyy", F.col("rank").cast("int").alias("rank"), "product_id", "product_name", "revenue"
    )


def top_products_by_units(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    deny: Sequence[str] = DENIED_STATUSES,
    k: int = 10,
) -> DataFrame:
    """The ``k`` catalogue products with most units sold outside denied
    orders; returns (negative quantities) reduce the count."""
    sales = product_sales(orders, items, deny).select("product_id", "units")
    known = sales.join(products.select("product_id", "product_name"), "product_id", "inner")
    return (
        known.orderBy(F.col("units").desc_nulls_last(), F.col("product_id").asc())
        .limit(k)
        .select("product_id", "product_name", "units")
    )


def product_rank_in_category(
    orders: DataFrame, items: DataFrame, products: DataFrame, deny: Sequence[str] = DENIED_STATUSES
) -> DataFrame:
    """Each sold catalogue product's revenue rank within its category.

    Equal revenues share a rank, and a null revenue ranks after all others.
    """
    sales = product_sales(orders, items, deny).select("product_id", "revenue")
    known = sales.join(
        products.select("product_id", F.col("product_category_id").alias("category_id")), "product_id", "inner"
    )
    # A category can hold a large share of the catalogue, so ranks are
    # computed over revenue ranges of each category rather than by sorting
    # a whole category in one task.
    # Ranked products are catalogue products, so the largest category of the
    # catalogue bounds the largest group without recomputing the sales.
    largest = products.groupBy("product_category_id").count().agg(F.max("count")).first()[0] or 0
    ranked = rank_desc_within_group(known, "category_id", "revenue", largest_group=largest)
    return ranked.select("product_id", "category_id", "revenue", "rank")


def below_list_price_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product, lines sold below list price and the total discount.

    Lines are first summed per (product, unit price), which collapses a
    hot product's many lines into a handful of rows before the catalogue
    join; the discount is exact because it is linear in the quantity.
    """
    priced = items.filter(
        F.col("order_item_product_price").isNotNull() & F.col("order_item_quantity").isNotNull()
    )
    per_price = priced.groupBy(
        F.col("order_item_product_id").alias("product_id"), F.col("order_item_product_price").alias("paid")
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum("order_item_quantity").alias("units"))
    listed = products.filter(F.col("product_price").isNotNull()).select("product_id", "product_price")
    below = per_price.join(listed, "product_id", "inner").filter(F.col("paid") < F.col("product_price"))
    return below.groupBy("product_id").agg(
        F.sum("lines").alias("discounted_lines"),
        F.sum((F.col("product_price") - F.col("paid")) * F.col("units")).cast("decimal(38,2)").alias(
            "discount_amount"
        ),
    )


def product_name_collisions(products: DataFrame) -> DataFrame:
    """Product names held by two or more product ids, ignoring case and
    surrounding white space."""
    key = F.lower(F.regexp_replace(F.col("product_name"), r"(?U)^\s+|\s+$", ""))
    named = products.filter(F.col("product_name").isNotNull()).select(
        key.alias("name_key"), "product_id"
    )
    grouped = named.groupBy("name_key").agg(
        F.count_distinct("product_id").alias("product_count"),
        F.sort_array(F.collect_set("product_id")).alias("product_ids"),
    )
    return grouped.filter(F.col("product_count") >= 2)


# Reference SQL, used by the tests to check the reports above.

PRODUCT_REVENUE_SQL = """
SELECT i.order_item_product_id AS product_id, p.product_name,
       CAST(SUM(i.order_item_subtotal) AS DECIMAL(28,2)) AS revenue,
       CAST(SUM(i.order_item_quantity) AS BIGINT) AS units,
       COUNT(*) AS line_count
FROM shop_orders o
JOIN order_items i ON i.order_item_order_id = o.order_id
LEFT JOIN products p ON p.product_id = i.order_item_product_id
WHERE (o.order_status IS NULL OR o.order_status NOT IN ('CANCELED', 'SUSPECTED_FRAUD'))
  AND i.order_item_product_id IS NOT NULL
GROUP BY i.order_item_product_id, p.product_name
"""

TOP_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, CAST(r.revenue AS DECIMAL(28,2)) AS revenue
FROM (SELECT i.order_item_product_id, SUM(i.order_item_subtotal) AS revenue
      FROM shop_orders o JOIN order_items i ON i.order_item_order_id = o.order_id
      WHERE o.order_status IS NULL OR o.order_status NOT IN ('CANCELED', 'SUSPECTED_FRAUD')
      GROUP BY 1) r
JOIN products p ON p.product_id = r.order_item_product_id
ORDER BY r.revenue DESC NULLS LAST, p.product_id
LIMIT 10
"""

TOP_PRODUCTS_PREFILTERED_SQL = TOP_PRODUCTS_SQL.replace(
    "p.product_name, CAST", "p.product_name AS product_desc, CAST"
)

TOP_PRODUCTS_PER_YEAR_SQL = """
WITH per_year AS (
  SELECT SUBSTRING(o.order_date, 1, 4) AS order_yyyy, i.order_item_product_id AS product_id,
         CAST(SUM(i.order_item_subtotal) AS DECIMAL(28,2)) AS revenue
  FROM shop_orders o JOIN order_items i ON i.order_item_order_id = o.order_id
  WHERE (o.order_status IS NULL OR o.order_status NOT IN ('CANCELED', 'SUSPECTED_FRAUD'))
    AND o.order_date IS NOT NULL
  GROUP BY 1, 2),
ranked AS (
  SELECT y.order_yyyy, y.product_id, p.product_name, y.revenue,
         ROW_NUMBER() OVER (PARTITION BY y.order_yyyy
                            ORDER BY y.revenue DESC NULLS LAST, y.product_id) AS rank
  FROM per_year y JOIN products p ON p.product_id = y.product_id)
SELECT order_yyyy, CAST(rank AS INTEGER) AS rank, product_id, product_name, revenue
FROM ranked WHERE rank <= 10
"""

TOP_PRODUCTS_BY_UNITS_SQL = """
SELECT p.product_id, p.product_name, r.units
FROM (SELECT i.order_item_product_id, CAST(SUM(i.order_item_quantity) AS BIGINT) AS units
      FROM shop_orders o JOIN order_items i ON i.order_item_order_id = o.order_id
      WHERE o.order_status IS NULL OR o.order_status NOT IN ('CANCELED', 'SUSPECTED_FRAUD')
      GROUP BY 1) r
JOIN products p ON p.product_id = r.order_item_product_id
ORDER BY r.units DESC NULLS LAST, p.product_id
LIMIT 10
"""

PRODUCT_RANK_IN_CATEGORY_SQL = """
WITH sales AS (
  SELECT i.order_item_product_id AS product_id,
         CAST(SUM(i.order_item_subtotal) AS DECIMAL(28,2)) AS revenue
  FROM shop_orders o JOIN order_items i ON i.order_item_order_id = o.order_id
  WHERE o.order_status IS NULL OR o.order_status NOT IN ('CANCELED', 'SUSPECTED_FRAUD')
  GROUP BY 1)
SELECT s.product_id, p.product_category_id AS category_id, s.revenue,
       CAST(RANK() OVER (PARTITION BY p.product_category_id ORDER BY s.revenue DESC NULLS LAST) AS INTEGER) AS rank
FROM sales s JOIN products p ON p.product_id = s.product_id
"""

BELOW_LIST_PRICE_SALES_SQL = """
SELECT p.product_id, COUNT(*) AS discounted_lines,
       CAST(SUM((p.product_price - i.order_item_product_price) * i.order_item_quantity) AS DECIMAL(38,2))
         AS discount_amount
FROM order_items i JOIN products p ON p.product_id = i.order_item_product_id
WHERE p.product_price IS NOT NULL AND i.order_item_product_price IS NOT NULL
  AND i.order_item_quantity IS NOT NULL AND i.order_item_product_price < p.product_price
GROUP BY p.product_id
"""

PRODUCT_NAME_COLLISIONS_SQL = """
SELECT name_key, COUNT(DISTINCT product_id) AS product_count,
       LIST_SORT(LIST(DISTINCT product_id)) AS product_ids
FROM (SELECT LOWER(REGEXP_REPLACE(product_name, '^\\s+|\\s+$', '', 'g')) AS name_key, product_id
      FROM products WHERE product_name IS NOT NULL)
GROUP BY name_key
HAVING COUNT(DISTINCT product_id) >= 2
"""

PRODUCT_ABC_CLASSES_SQL = """
WITH kept AS (SELECT order_id FROM shop_orders
              WHERE order_status IS NULL OR order_status NOT IN ('CANCELED', 'SUSPECTED_FRAUD')),
     sales AS (SELECT order_item_product_id AS product_id, SUM(order_item_subtotal) AS revenue
               FROM kept JOIN order_items ON order_item_order_id = order_id
               WHERE order_item_product_id IS NOT NULL GROUP BY 1 HAVING SUM(order_item_subtotal) > 0),
     ranked AS (SELECT product_id, revenue, SUM(revenue) OVER (ORDER BY revenue DESC, product_id) AS so_far,
                       SUM(revenue) OVER () AS total FROM sales)
SELECT product_id, CAST(revenue AS DECIMAL(28,2)) AS revenue, CAST(so_far AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN 100 * (so_far - revenue) < 80 * total THEN 'A'
            WHEN 100 * (so_far - revenue) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""
