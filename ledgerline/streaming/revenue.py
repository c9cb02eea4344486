"""Revenue reports kept current while order item lines arrive as a stream.

Orders are a fixed table joined to the stream. The per-pair weighting of
``ledgerline.plans.pairs`` is reused: orders are reduced to one row per
order id with the number of kept rows, so each arriving item line meets at
most one order row.

The distinct-order count of the yearly report is kept incremental without a
distinct aggregate: a second branch of the same stream passes each
(year, status, order) once through the state store's duplicate removal and
contributes 1, and both branches feed one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import year_prefix
from ledgerline.operators.filters import is_in, not_denied
from ledgerline.plans.pairs import money, order_weights
from ledgerline.schemas import ALLOWED_STATUSES, DENIED_STATUSES
from ledgerline.streaming.common import start, write_version


def yearly_revenue_stream(
    items: DataFrame,
    orders: DataFrame,
    result_path: str,
    checkpoint_path: str,
    allow: Sequence[str] = ALLOWED_STATUSES,
    every: str | None = None,
) -> StreamingQuery:
    """Distinct orders and item revenue per order year and status of allowed
    orders; the result table holds the current totals after each batch."""
    kept = orders.filter(is_in("order_status", allow)).withColumn("order_yyyy", year_prefix("order_date"))
    weights = order_weights(kept, None, ["order_yyyy", "order_status"])
    pairs = items.join(weights, items["order_item_order_id"] == weights["order_id"], "inner")
    revenue = pairs.select(
        "order_yyyy",
        "order_status",
        (F.col("order_item_subtotal") * F.col("order_rows")).alias("amount"),
        F.lit(0).cast("bigint").alias("new_order"),
    )
    firsts = (
        pairs.select("order_yyyy", "order_status", "order_id")
        .dropDuplicates(["order_yyyy", "order_status", "order_id"])
        .select(
            "order_yyyy",
            "order_status",
            F.lit(None).cast(revenue.schema["amount"].dataType).alias("amount"),
            F.lit(1).cast("bigint").alias("new_order"),
        )
    )
    totals = (
        revenue.unionByName(firsts)
        .groupBy("order_yyyy", "order_status")
        .agg(F.sum("new_order").alias("order_count"), money(F.sum("amount")).alias("revenue"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, result_path, batch_id)

    writer = (
    totals.writeStream.outputMode("complete")
    .foreachBatch(handle)
    )
    return start(writer, checkpoint_path, every)


def top_products_stream(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    result_path: str,
    checkpoint_path: str,
    deny: Sequence[str] = DENIED_STATUSES,
    k: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Running revenue per product in streaming state; after each batch the
    result table is replaced by the current top ``k`` catalogue products."""
    weights = order_weights(orders, not_denied("order_status", deny))
    pairs = items.join(weights, items["order_item_order_id"] == weights["order_id"], "inner")
    per_product = pairs.groupBy(F.col("order_item_product_id").alias("product_id")).agg(
        money(F.sum(F.col("order_item_subtotal") * F.col("order_rows"))).alias("revenue")
    )
    names = products.select("product_id", "product_name")

    def handle(batch: DataFrame, batch_id: int) -> None:
        top = (
            batch.join(names, "product_id", "inner")
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc())
            .limit(k)
            .select("product_id", "product_name", "revenue")
        )
        write_version(top, result_path, batch_id)

    writer = (
    per_product.writeStream.outputMode("complete")
    .foreachBatch(handle)
    )
    return start(writer, checkpoint_path, every)
