"""Physical plan checks: filters reach the Parquet scan, only needed columns
are read, top-k stays bounded and no Python runs in the hot reports."""

from __future__ import annotations

import pytest

from ledgerline import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "top_products",
        "product_revenue",
        "yearly_revenue",
        "customer_revenue",
        "order_status_counts",
        "orders_without_items",
        "revenue_by_category",
        "item_integrity_report",
        "ingest_order_feed",
        "parsed_messages",
    ],
)
def test_no_python_in_hot_reports(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_status_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.yearly_revenue(spark, sf001))
    assert "PushedFilters: [In(order_status, [CLOSED,COMPLETE])" in plan or "In(order_status" in plan


def test_only_needed_columns_are_read(spark, sf001):
    plan = _plan(jobs.top_products(spark, sf001))
    assert "order_item_quantity" not in plan
    assert "product_description" not in plan
    assert "order_customer_id" not in plan


def test_single_order_lookup_pushes_the_key(spark, sf001):
    plan = _plan(jobs.order_revenue(spark, sf001, order_id=2))
    assert "EqualTo(order_item_order_id,2)" in plan


def test_top_k_is_bounded(spark, sf001):
    for name in ("top_products", "top_products_by_units", "top_customers"):
        assert "TakeOrderedAndProject" in _plan(getattr(jobs, name)(spark, sf001))
