"""Table layouts and the status lists the reports use by default."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
# Sums of money keep two decimals and ten more integer digits.
MONEY_SUM = DecimalType(28, 2)

ORDERS = StructType(
    [
        StructField("order_id", LongType()),
        StructField("order_date", StringType()),
        StructField("order_customer_id", LongType()),
        StructField("order_status", StringType()),
    ]
)

ORDER_ITEMS = StructType(
    [
        StructField("order_item_id", LongType()),
        StructField("order_item_order_id", LongType()),
        StructField("order_item_product_id", LongType()),
        StructField("order_item_quantity", IntegerType()),
        StructField("order_item_subtotal", MONEY),
        StructField("order_item_product_price", MONEY),
    ]
)

PRODUCTS = StructType(
    [
        StructField("product_id", LongType()),
        StructField("product_category_id", LongType()),
        StructField("product_name", StringType()),
        StructField("product_description", StringType()),
        StructField("product_price", MONEY),
        StructField("product_image", StringType()),
    ]
)

CATEGORIES = StructType(
    [
        StructField("category_id", LongType()),
        StructField("category_department_id", LongType()),
        StructField("category_name", StringType()),
    ]
)

DEPARTMENTS = StructType(
    [
        StructField("department_id", LongType()),
        StructField("department_name", StringType()),
    ]
)

ORDER_FEED_LINES = StructType(
    [
        StructField("batch_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("value", StringType()),
    ]
)

ORDER_MESSAGES = StructType(
    [
        StructField("message_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("value", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "categories": CATEGORIES,
    "departments": DEPARTMENTS,
    "order_feed_lines": ORDER_FEED_LINES,
    "order_messages": ORDER_MESSAGES,
}

# Statuses left out of revenue rankings: canceled and suspected-fraud orders.
DENIED_STATUSES = ("CANCELED", "SUSPECTED_FRAUD")

# Statuses of finished orders, the ones counted as valid sales.
ALLOWED_STATUSES = ("CLOSED", "COMPLETE")

# Every status the shop's order system issues, in its own order.
KNOWN_STATUSES = (
    "COMPLETE",
    "CLOSED",
    "PENDING",
    "PENDING_PAYMENT",
    "PROCESSING",
    "ON_HOLD",
    "PAYMENT_REVIEW",
    "CANCELED",
    "SUSPECTED_FRAUD",
)

# Lines at or above this subtotal count as high-value items.
HIGH_VALUE_SUBTOTAL = 100.00
