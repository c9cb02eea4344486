"""Order, revenue, customer and data-quality reports against their
reference SQL, on clean and dirty tables."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.plans import orders, quality


def test_unknown_order_lookups(spark, sf001):
    assert [tuple(r) for r in jobs.order_revenue(spark, sf001, order_id=-1).collect()] == [(None,)]
    assert jobs.order_item_revenue(spark, sf001, order_id=-1).count() == 0
    assert jobs.order_item_count(spark, sf001, order_id=-1).count() == 0


def test_item_integrity_has_all_checks(spark, odd):
    rows = {r["check"]: r["row_count"] for r in jobs.item_integrity_report(spark, odd).collect()}
    assert set(rows) == set(quality.ITEM_CHECKS)
    assert rows["repeated_row"] > 0


def test_publishing_fails_twice_unless_overwrite(spark, sf001):
    name = "orders_by_year_twice"
    jobs.orders_table_by_year(spark, sf001, table=name)
    with pytest.raises(Exception):
        jobs.orders_table_by_year(spark, sf001, table=name)
    again = jobs.orders_table_by_year(spark, sf001, table=name, mode="overwrite")
    assert again.count() == spark.read.parquet(f"{sf001}/shop_orders.parquet").count()
