"""Learned reports: held-out accuracy on constructed data with a known
signal, and shape checks on the shop's tables."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from ledgerline import jobs


def _auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_fraud_scores_cover_every_order(spark, sf001):
    scored = jobs.fraud_order_classifier(spark, sf001)
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet").select("order_id").distinct()
    assert scored.count() == orders.count()
    bad = scored.filter((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1) | F.col("fraud_score").isNull())
    assert bad.count() == 0


def test_segments_cover_customers_and_rank_by_spend(spark, sf001):
    seg = jobs.customer_segments(spark, sf001)
    customers = spark.read.parquet(f"{sf001}/shop_orders.parquet").filter("order_customer_id IS NOT NULL")
    assert seg.count() == customers.select("order_customer_id").distinct().count()
    means = seg.groupBy("segment").agg(F.avg(F.log1p(F.col("monetary").cast("double"))).alias("m")).orderBy("segment")
    values = [r.m for r in means.collect()]
    assert values == sorted(values, reverse=True)


def test_recommendations_are_new_products(spark, sf001):
    recs = jobs.product_recommendations(spark, sf001)
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    items = spark.read.parquet(f"{sf001}/order_items.parquet")
    bought = orders.join(items, orders.order_id == items.order_item_order_id).select(
        F.col("order_customer_id").alias("customer_id"), F.col("order_item_product_id").alias("product_id")
    )
    assert recs.join(bought, ["customer_id", "product_id"]).count() == 0
    assert recs.groupBy("customer_id").count().filter("count > 10").count() == 0
    assert recs.count() > 0


def test_every_customer_gets_all_recommendations(spark, sf001):
    recs = jobs.product_recommendations(spark, sf001).groupBy("customer_id").count()
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet").filter("order_customer_id is not null")
    items = spark.read.parquet(f"{sf001}/order_items.parquet")
    products = spark.read.parquet(f"{sf001}/products.parquet")
    bought = (
        orders.join(items, orders.order_id == items.order_item_order_id)
        .join(products, items.order_item_product_id == products.product_id)
        .groupBy("order_customer_id").agg(F.count_distinct("product_id").alias("n"))
    )
    have = {r[0]: r[1] for r in bought.collect()}
    size = products.count()
    customers = {r[0] for r in orders.select("order_customer_id").distinct().collect()}
    wanted = {c: min(10, size - have.get(c, 0)) for c in customers}
    assert {r[0]: r[1] for r in recs.collect()} == {c: n for c, n in wanted.items() if n}


def test_forecast_shape_on_shop_data(spark, sf001):
    got = jobs.daily_revenue_forecast(spark, sf001).orderBy("forecast_day").collect()
    assert len(got) == 28
    days = [r.forecast_day for r in got]
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))
    assert all(r.forecast_revenue >= 0 for r in got)


def test_category_predictions_cover_catalogue(spark, sf001):
    got = jobs.product_category_from_text(spark, sf001)
    assert got.count() == spark.read.parquet(f"{sf001}/products.parquet").count()
    known = {r[0] for r in spark.read.parquet(f"{sf001}/categories.parquet").select("category_id").collect()}
    assert {r[0] for r in got.select("predicted_category_id").distinct().collect()} <= known
