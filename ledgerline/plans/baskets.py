"""Basket analysis: products bought together, frequent product sets,
association rules and groups of co-purchased products.

A basket is the set of distinct products on one order's item lines.
Frequent sets are mined with Spark MLlib's parallel FP-growth, which
partitions conditional FP-trees by item instead of enumerating the pairs
inside each basket, and is exact for the support threshold it is given.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.graph import checkpointed, connected_components

PAIR_MIN_SHARE = 0.0002
SET_MIN_SHARE = 0.001
RULE_MIN_CONFIDENCE = 0.1
MIN_BASKETS = 2


def baskets(items: DataFrame) -> DataFrame:
    """One row per order with at least one product: ``items`` is the sorted
    array of its distinct non-null product ids."""
    return (
        items.filter(F.col("order_item_product_id").isNotNull())
        .groupBy(F.col("order_item_order_id").alias("order_id"))
        .agg(F.array_sort(F.collect_set("order_item_product_id")).alias("items"))
    )


def min_basket_count(basket_count: int, min_share: float, floor: int = MIN_BASKETS) -> int:
    """Smallest support (in baskets) that meets ``min_share`` of all
    baskets and the absolute floor."""
    return max(floor, math.ceil(min_share * basket_count - 1e-9))


def frequent_sets(basket_df: DataFrame, min_count: int, basket_count: int) -> DataFrame:
    """All product sets contained in at least ``min_count`` baskets:
    ``items`` ascending and ``support`` in baskets. They are mined once and
    stored, as reports read them several times."""
    # FP-growth keeps sets with support >= ceil(minSupport * baskets); half a
    # basket below the target keeps that ceiling exact under rounding.
    share = (min_count - 0.5) / basket_count
    model = FPGrowth(itemsCol="items", minSupport=share, minConfidence=1.0).fit(basket_df)
    return checkpointed(model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("support")))


def _counted_baskets(items: DataFrame) -> tuple[DataFrame, int]:
    """The baskets and their number. They are stored, as counting and mining
    read them several times."""
    basket_df = checkpointed(baskets(items))
    return basket_df, basket_df.count()


def product_pairs_bought_together(items: DataFrame, min_share: float = PAIR_MIN_SHARE) -> DataFrame:
    """Unordered product pairs found together in at least ``min_share`` of
    baskets (and at least two)."""
    basket_df, n = _counted_baskets(items)
    if n == 0:
        return items.sparkSession.createDataFrame([], "product_a bigint, product_b bigint, support bigint")
    sets = frequent_sets(basket_df, min_basket_count(n, min_share), n)
    pairs = sets.filter(F.size("items") == 2)
    return pairs.select(
        F.col("items")[0].alias("product_a"), F.col("items")[1].alias("product_b"), F.col("support").cast("bigint")
    )


def frequent_product_sets(items: DataFrame, min_share: float = SET_MIN_SHARE) -> DataFrame:
    """Product sets of any size found together in at least ``min_share`` of
    baskets (and at least two)."""
    basket_df, n = _counted_baskets(items)
    if n == 0:
        return items.sparkSession.createDataFrame([], "items array<bigint>, support bigint")
    return frequent_sets(basket_df, min_basket_count(n, min_share), n).select(
        "items", F.col("support").cast("bigint")
    )


def association_rules(sets: DataFrame, basket_count: int, min_confidence: float = RULE_MIN_CONFIDENCE) -> DataFrame:
    """Rules A -> c for every frequent set S of two or more products and
    every c in S (A = S without c): confidence = support(S) / support(A),
    lift = confidence / (support({c}) / baskets). Supports come from the
    frequent sets by joins on the set itself, so no basket is read again."""
    multi = sets.filter(F.size("items") >= 2)
    split = multi.select(
        F.col("items").alias("whole"),
        F.col("support"),
        F.explode("items").alias("consequent"),
    ).withColumn("antecedent", F.array_except("whole", F.array("consequent")))
    antecedents = sets.select(F.col("items").alias("antecedent"), F.col("support").alias("antecedent_support"))
    singles = sets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("consequent_support")
    )
    rules = split.join(antecedents, "antecedent").join(singles, "consequent")
    confidence = F.col("support") / F.col("antecedent_support")
    lift = confidence / (F.col("consequent_support") / F.lit(basket_count))
    return (
        rules.select(
            "antecedent",
            "consequent",
            F.col("support").cast("bigint").alias("support"),
            confidence.cast("double").alias("confidence"),
            lift.cast("double").alias("lift"),
        )
        .filter(F.col("confidence") >= F.lit(min_confidence))
    )


def product_association_rules(
    items: DataFrame, min_share: float = SET_MIN_SHARE, min_confidence: float = RULE_MIN_CONFIDENCE
) -> DataFrame:
    """Rules 'orders holding these products also hold that one' over the
    frequent product sets, with confidence and lift."""
    basket_df, n = _counted_baskets(items)
    if n == 0:
        return items.sparkSession.createDataFrame(
            [], "antecedent array<bigint>, consequent bigint, support bigint, confidence double, lift double"
        )
    sets = frequent_sets(basket_df, min_basket_count(n, min_share), n)
    return association_rules(sets, n, min_confidence)


def copurchase_product_groups(items: DataFrame, min_share: float = PAIR_MIN_SHARE) -> DataFrame:
    """Products linked through frequent co-purchase: each product with at
    least one frequent pair, its group's smallest product id and size."""
    pairs = product_pairs_bought_together(items, min_share)
    labels = connected_components(pairs.select(F.col("product_a").alias("src"), F.col("product_b").alias("dst")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("product_id"), F.col("component").alias("group_id"), "group_size"
    )


# Reference SQL for the pair report, used by the tests.

PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_item_order_id AS o, order_item_product_id AS p
           FROM order_items WHERE order_item_product_id IS NOT NULL),
     n AS (SELECT COUNT(DISTINCT o) AS baskets FROM b)
SELECT x.p AS product_a, y.p AS product_b, COUNT(*) AS support
FROM b x JOIN b y ON x.o = y.o AND x.p < y.p
GROUP BY 1, 2
HAVING COUNT(*) >= GREATEST(2, (SELECT 0.0002 * baskets FROM n))
"""
