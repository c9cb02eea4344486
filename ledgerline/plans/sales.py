"""Sold lines that can be trusted, and the demand they lead to expect.

Order exports repeat rows, hold orders with two statuses and lines without an
order. Every item line is judged once: either it is clean and counts in every
sales figure, or it is set aside with a reason.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import clean_status, day_prefix, is_calendar_date
from ledgerline.operators.graph import checkpointed
from ledgerline.schemas import DENIED_STATUSES

CUTOFF = "2023-10-01"
END = "2024-01-01"

# How much less a period counts than the one after it.
DECAYS = (1.0, 0.9, 0.8, 0.6, 0.4, 0.2)


def judged_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every item line once, with its order's day, customer and cleaned status,
    and ``reason``: why the line can't be trusted, or null.

    The rows of an order must agree after cleaning and have a real date.
    Repeated or reordered rows of either table change nothing.
    """
    day = F.when(is_calendar_date(day_prefix("order_date")), F.try_to_date(day_prefix("order_date"), "yyyy-MM-dd"))
    rows = orders.select("order_id", F.struct(day.alias("order_day"), "order_customer_id", clean_status("order_status").alias("order_status")).alias("row"))
    known = rows.groupBy("order_id").agg(F.min("row").alias("least"), F.max("row").alias("most"))
    fields = F.struct(
        F.col("order_item_order_id").alias("order_id"),
        F.col("order_item_product_id").alias("product_id"),
        F.col("order_item_quantity").alias("quantity"),
        F.col("order_item_subtotal").alias("subtotal"),
    )
    lines = items.groupBy("order_item_id").agg(F.min(fields).alias("line")).select("order_item_id", "line.*")
    reason = (
        F.when(F.col("least").isNull(), "unknown_order")
        .when(~F.col("least").eqNullSafe(F.col("most")), "conflicting_order")
        .when(F.col("least.order_day").isNull(), "no_order_date")
        .when(F.col("subtotal").isNull(), "no_subtotal")
    )
    return lines.join(known, "order_id", "left").select(
        "order_item_id", "order_id", "least.*", "product_id", "quantity", "subtotal", reason.alias("reason")
    )


def clean_lines(judged: DataFrame) -> DataFrame:
    """The lines that count as sold."""
    return judged.filter("reason is null").drop("reason")


def untrusted_lines(judged: DataFrame) -> DataFrame:
    """The lines that are set aside, with the reason."""
    return judged.filter("reason is not null").select("order_item_id", "order_id", "product_id", "quantity", "subtotal", "reason")


def _sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    sold = clean_lines(judged_lines(orders, items))
    return sold.filter(F.col("order_status").isNull() | ~F.col("order_status").isin(*DENIED_STATUSES))


def product_demand_forecast(orders: DataFrame, items: DataFrame, products: DataFrame, cutoff: str = CUTOFF, end: str = END) -> DataFrame:
    """Units that each catalogue product is expected to sell from ``cutoff`` to
    ``end``, learned from sales before it; 0 for one never sold.

    The past is cut into periods as long as the one asked for. A forecast is
    the mean of a product's periods, in which older ones count less. How much
    less is learned: of ``DECAYS``, the one that would have forecast the last
    known period best.
    """
    start = datetime.date.fromisoformat(cutoff)
    length = (datetime.date.fromisoformat(end) - start).days
    ago = F.floor((F.datediff(F.lit(start), "order_day") - 1) / length).cast("int")
    past = _sales(orders, items).filter(F.col("order_day") < F.lit(start))
    units = checkpointed(past.groupBy("product_id", ago.alias("ago")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))
    oldest = units.agg(F.max("ago")).first()[0] or 0
    # the oldest period may have begun before the first sale, so it is left out
    periods = max(1, oldest)

    def level(decay: float, newest: int):
        weights = sum(decay**n for n in range(max(1, periods - newest)))
        share = F.when(F.col("ago").between(newest, periods - 1), F.pow(F.lit(decay), F.col("ago") - newest)).otherwise(0.0)
        return F.greatest(F.sum(F.col("units") * share) / weights, F.lit(0.0))

    per_product = units.groupBy("product_id").agg(
        F.sum(F.when(F.col("ago") == 0, F.col("units")).otherwise(0)).alias("last"),
        *[level(decay, 1).alias(f"test{n}") for n, decay in enumerate(DECAYS)],
        *[level(decay, 0).alias(f"next{n}") for n, decay in enumerate(DECAYS)],
    )
    errors = per_product.agg(*[F.sum(F.abs(F.col(f"test{n}") - F.col("last"))) for n in range(len(DECAYS))]).first()
    best = min(range(len(DECAYS)), key=lambda n: errors[n] or 0.0)
    expected = per_product.select("product_id", F.col(f"next{best}").alias("predicted_units"))
    return products.select("product_id").join(expected, "product_id", "left").na.fill(0.0, ["predicted_units"])


def demand_error(forecast: DataFrame, orders: DataFrame, items: DataFrame, cutoff: str = CUTOFF, end: str = END) -> DataFrame:
    """One row: the forecast's mean absolute error on the units sold from
    ``cutoff`` to ``end``, that of the best single number for all products, and
    that of repeating the three months before ``cutoff``."""
    start = datetime.date.fromisoformat(cutoff)
    months = F.add_months(F.lit(start), -3)
    day = F.col("order_day")
    sold = _sales(orders, items).filter((day >= months) & (day < F.lit(datetime.date.fromisoformat(end)))).groupBy("product_id").agg(
        F.sum(F.when(day >= F.lit(start), F.col("quantity"))).alias("sold"), F.sum(F.when(day < F.lit(start), F.col("quantity"))).alias("before")
    )
    both = checkpointed(forecast.join(sold, "product_id", "left").na.fill(0, ["sold", "before"]))
    middle = both.agg(F.percentile_approx("sold", 0.5, 1_000_000)).first()[0] or 0
    return both.agg(
        F.count(F.lit(1)).alias("products"),
        F.avg(F.abs(F.col("predicted_units") - F.col("sold"))).alias("mean_absolute_error"),
        F.avg(F.abs(F.lit(middle) - F.col("sold"))).alias("single_number_error"),
        F.avg(F.abs(F.col("before") - F.col("sold"))).alias("repeated_error"),
    )


# Reference SQL, used by the tests to check the clean lines above.

CLEAN_SALES_SQL = """
WITH cleaned AS (
  SELECT DISTINCT order_id,
         CASE WHEN regexp_full_match(LEFT(order_date, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(LEFT(order_date, 10) AS DATE) END AS order_day,
         order_customer_id,
         CASE WHEN TRIM(order_status) <> '' THEN UPPER(TRIM(order_status)) END AS order_status
  FROM shop_orders),
usable AS (
  SELECT * FROM cleaned
  WHERE order_day IS NOT NULL AND order_id IN (SELECT order_id FROM cleaned GROUP BY order_id HAVING COUNT(*) = 1))
SELECT DISTINCT order_item_id, order_id, order_day, order_customer_id, order_status,
       order_item_product_id AS product_id, order_item_quantity AS quantity, order_item_subtotal AS subtotal
FROM order_items JOIN usable ON order_id = order_item_order_id
WHERE order_item_subtotal IS NOT NULL
"""
