"""Approximate and sampled reports: distinct counts from HyperLogLog++
sketches, quantiles from Greenwald-Khanna summaries, one-pass heavy hitters
and Bernoulli-sampled revenue estimates. Each trades exactness for a
bounded error and a single pass with small shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import year_prefix
from ledgerline.operators.filters import is_in
from ledgerline.operators.sketches import heavy_hitters
from ledgerline.plans.pairs import order_amounts
from ledgerline.schemas import ALLOWED_STATUSES

# Relative standard deviation of the HyperLogLog++ sketches (about 16k registers).
DISTINCT_RSD = 0.01

# Quantile summaries answer within rank error n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_status(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null customers per order status."""
    return orders.groupBy("order_status").agg(
        F.approx_count_distinct("order_customer_id", rsd).alias("approx_customers")
    )


# Register width of the stored HyperLogLog sketches (2^14 registers, about
# 0.8% standard error; small groups are counted exactly).
SKETCH_LG_K = 14


def daily_customer_sketches(orders: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One mergeable HyperLogLog sketch of customer ids per order status and
    order day. Stored as a table, a day's new sketches are appended and any
    range of days is answered by merging sketches, without rescanning the
    orders."""
    return orders.filter(F.col("order_customer_id").isNotNull()).groupBy(
        "order_status", F.substring("order_date", 1, 10).alias("order_day")
    ).agg(F.hll_sketch_agg("order_customer_id", lg_k).alias("sketch"))


def distinct_customers_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimated distinct customers per status over all the given days,
    by merging the daily sketches."""
    return sketches.groupBy("order_status").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("approx_customers")
    )


def approx_yearly_order_counts(
    orders: DataFrame, allow: Sequence[str] = ALLOWED_STATUSES, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Estimated distinct allowed orders per order year and status."""
    return (
        orders.filter(is_in("order_status", allow))
        .groupBy(year_prefix("order_date").alias("order_yyyy"), "order_status")
        .agg(F.approx_count_distinct("order_id", rsd).alias("approx_orders"))
    )


def approx_order_value_quantiles(
    orders: DataFrame, items: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile order amount per status,
    over distinct (order, status) pairs whose order has a non-null amount."""
    pairs = orders.select("order_id", "order_status").distinct()
    amounts = order_amounts(items).filter(F.col("amount").isNotNull()).select("order_id", "amount")
    valued = pairs.join(amounts, "order_id", "inner")
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return valued.groupBy("order_status").agg(q.alias("q")).select(
        "order_status",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_top_products_by_lines(items: DataFrame, k: int = 10, capacity: int = 2000) -> DataFrame:
    """The products on most item lines, from one pass of per-task
    heavy-hitter summaries; counts are at most N / (capacity + 1) low."""
    counts = heavy_hitters(items, "order_item_product_id", capacity)
    return (
        counts.orderBy(F.col("count").desc(), F.col("value").asc())
        .limit(k)
        .select(F.col("value").alias("product_id"), F.col("count").alias("approx_lines"))
    )


def sampled_revenue_by_status(
    orders: DataFrame, items: DataFrame, fraction: float = 0.01, seed: int = 42, row: str = "order_item_id"
) -> DataFrame:
    """Revenue per order status estimated from a Bernoulli sample of item
    lines (each kept with probability ``fraction``), scaled up by
    1 / fraction. Sampling happens before the join, so only the sample is
    shuffled.

    A hash of the seed and of column ``row`` picks the lines, so a seed gives
    the same sample however the table is split between tasks. Lines that share
    a value of ``row`` are kept or left out together."""
    drawn = F.pmod(F.xxhash64(F.lit(seed), row), F.lit(1 << 53)) < int(fraction * (1 << 53))
    sample = items.filter(drawn).select(
        "order_item_order_id", "order_item_subtotal"
    )
    weights = orders.groupBy("order_id", "order_status").agg(F.count(F.lit(1)).alias("order_rows"))
    pairs = sample.join(weights, sample["order_item_order_id"] == weights["order_id"], "inner")
    return pairs.groupBy("order_status").agg(
        (F.sum(F.col("order_item_subtotal") * F.col("order_rows")).cast("double") / F.lit(fraction)).alias(
            "est_revenue"
        )
    )
