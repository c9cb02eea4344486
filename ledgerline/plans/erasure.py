"""Removes the identity of customers who stopped ordering long ago.

Only the customer's number goes; orders, lines and messages stay, so that no
sales figure changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import day_prefix, is_calendar_date, lenient_long
from ledgerline.operators.skew import dimension_join
from ledgerline.plans.feed import CSV_FIELD, classify_feed_lines, clean_line, ingest_order_feed
from ledgerline.plans.messages import with_customer

CUTOFF = "2022-01-01"

# The first two fields of a line with their commas, and the third.
_FIELD = CSV_FIELD.removeprefix(",")
THIRD_FIELD = f"^({_FIELD},{_FIELD},){_FIELD}"


def inactive_customers(orders: DataFrame, lines: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """``erased_id`` of each customer with an order day, none of them on or
    after ``cutoff``, and no row in ``orders`` without a real date. Valid landed
    lines count as orders too."""
    text = day_prefix("order_date")
    dated = orders.select(F.col("order_customer_id").alias("erased_id"), F.when(is_calendar_date(text), text).alias("day"))
    landed = ingest_order_feed(lines).select(F.col("order_customer_id").alias("erased_id"), F.col("order_date").cast("string").alias("day"))
    seen = dated.unionByName(landed).filter("erased_id is not null").groupBy("erased_id")
    # dates with the year first sort as texts do
    return seen.agg(F.max("day").alias("last"), F.bool_or(F.col("day").isNull()).alias("undated")).filter(
        ~F.col("undated") & (F.col("last") < cutoff)
    ).select("erased_id")


def _unless_erased(rows: DataFrame, customer: str, erased: DataFrame, column: str, instead: Column) -> DataFrame:
    """``rows`` with ``column`` replaced where ``customer`` is erased."""
    kept = [c for c in rows.columns if c != column]
    marked = dimension_join(rows, erased, customer, "erased_id")
    return marked.select(*kept, F.when(F.col("erased_id").isNotNull(), instead).otherwise(F.col(column)).alias(column))


def erase_in_orders(orders: DataFrame, erased: DataFrame) -> DataFrame:
    """Orders without the erased customers' numbers; all else unchanged."""
    nobody = F.lit(None).cast("bigint")
    return _unless_erased(orders, "order_customer_id", erased, "order_customer_id", nobody).select(orders.columns)


def erase_in_lines(lines: DataFrame, erased: DataFrame) -> DataFrame:
    """Landed lines, valid or not, with an empty third field where it holds an
    erased number. The rest of the line stays as it was, to the character."""
    customers = classify_feed_lines(lines).select(*lines.columns, lenient_long("_f3").alias("_customer"))
    value, line = F.col("value"), clean_line(F.col("value"))
    # what cleaning took off: a byte-order mark before the line, returns after it
    mark = F.when(value.startswith("\ufeff"), 1).otherwise(0)
    emptied = F.concat(
        value.substr(F.lit(1), mark), F.regexp_replace(line, THIRD_FIELD, "$1"), value.substr(mark + F.length(line) + 1, F.length(value))
    )
    return _unless_erased(customers, "_customer", erased, "value", emptied).select(lines.columns)


def erase_in_messages(messages: DataFrame, erased: DataFrame) -> DataFrame:
    """Messages with a null ``order_customer_id`` where a valid body holds an
    erased number, as a number or as text. The rest of the body stays as it was,
    to the character; an inner object that repeats the field loses it too."""
    customers = with_customer(messages, "_customer")
    number = F.col("erased_id").cast("string")
    field = F.concat(F.lit(r'("order_customer_id"\s*:\s*)(?:'), number, F.lit(r'(?![0-9.eE])|"0*'), number, F.lit('")'))
    emptied = F.regexp_replace(F.col("value"), field, F.lit("$1null"))
    return _unless_erased(customers, "_customer", erased, "value", emptied).select(messages.columns)
