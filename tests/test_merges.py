"""In-place merges into a catalog orders table: same result as the pure
plans, and a rerun leaves the same table."""

from __future__ import annotations

import uuid

from ledgerline import jobs
from ledgerline.plans import feed, messages
from ledgerline.sources import files
from tests.helpers import assert_same_rows


def _orders_table(spark, data_dir, scratch):
    name = f"orders_{uuid.uuid4().hex[:8]}"
    files.save_as_table(spark.read.parquet(f"{data_dir}/shop_orders.parquet"), name, path=f"{scratch}/{name}")
    return name


def test_feed_merge_in_place_and_rerun(spark, odd, scratch):
    name = _orders_table(spark, odd, scratch)
    lines = spark.read.parquet(f"{odd}/order_feed_lines.parquet")
    orders = spark.read.parquet(f"{odd}/shop_orders.parquet")
    expected = [tuple(r) for r in feed.upsert_orders(orders, feed.ingest_order_feed(lines)).collect()]
    quarantine = f"{scratch}/{name}-quarantine"
    first = jobs.merge_order_feed(spark, name, lines, f"{scratch}/{name}-versions", quarantine)
    assert_same_rows(first, expected)
    second = jobs.merge_order_feed(spark, name, lines, f"{scratch}/{name}-versions", quarantine)
    assert_same_rows(second, expected)
    assert spark.read.parquet(quarantine).count() == feed.order_feed_quarantine(lines).count()


def test_message_statuses_applied_in_place_and_rerun(spark, odd, scratch):
    name = _orders_table(spark, odd, scratch)
    msgs = spark.read.parquet(f"{odd}/order_messages.parquet")
    orders = spark.read.parquet(f"{odd}/shop_orders.parquet")
    latest = messages.latest_order_status(messages.parse_order_messages(msgs))
    expected = [tuple(r) for r in messages.apply_messages_to_orders(orders, latest).collect()]
    assert_same_rows(jobs.apply_status_messages(spark, name, msgs, f"{scratch}/{name}-versions"), expected)
    assert_same_rows(jobs.apply_status_messages(spark, name, msgs, f"{scratch}/{name}-versions"), expected)


def test_failed_replacement_leaves_the_table_unchanged(spark, odd, scratch):
    from pyspark.sql import functions as F

    from ledgerline.sources import catalog

    name = _orders_table(spark, odd, scratch)
    before = [tuple(r) for r in spark.table(name).collect()]
    failing = spark.table(name).withColumn(
        "order_status", F.when(F.col("order_id") > 100, F.raise_error(F.lit("stopped"))).otherwise(F.col("order_status"))
    )
    try:
        catalog.replace_table_contents(spark, name, failing, f"{scratch}/{name}-versions")
        raise AssertionError("the replacement should have failed")
    except Exception as err:
        assert "stopped" in str(err)
    assert_same_rows(spark.table(name), before)
