"""Approximate reports checked against exact answers within their bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import orders as order_plans


def _by_key(rows, key_len=1):
    return {tuple(r[:key_len]): r[key_len] for r in rows}


def test_distinct_customers_within_bounds(spark, duck, dataset):
    exact = _by_key(
        duck.rows(
            dataset,
            "SELECT order_status, COUNT(DISTINCT order_customer_id) FROM shop_orders GROUP BY 1",
        )
    )
    approx = _by_key(jobs.approx_distinct_customers_by_status(spark, dataset).collect())
    assert set(exact) == set(approx)
    within4 = 0
    for key, n in exact.items():
        est = approx[key]
        if n < 100:
            assert abs(est - n) <= 2
        else:
            assert abs(est - n) <= 0.08 * n
        within4 += abs(est - n) <= 0.04 * n
    assert within4 >= 0.95 * len(exact)


def test_yearly_order_counts_within_bounds(spark, duck, dataset):
    exact = _by_key(duck.rows(dataset, order_plans.YEARLY_ORDER_COUNTS_SQL), 2)
    approx = _by_key(jobs.approx_yearly_order_counts(spark, dataset).collect(), 2)
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= (2 if n < 100 else 0.05 * n)


def test_order_value_quantiles_rank_error(spark, duck, dataset):
    amounts = duck.rows(
        dataset,
        """WITH p AS (SELECT DISTINCT order_id, order_status FROM shop_orders),
                a AS (SELECT order_item_order_id AS order_id, SUM(order_item_subtotal) AS amount
                      FROM order_items GROUP BY 1 HAVING SUM(order_item_subtotal) IS NOT NULL)
           SELECT p.order_status, CAST(a.amount AS DOUBLE) FROM p JOIN a ON a.order_id = p.order_id""",
    )
    groups: dict = {}
    for status, amount in amounts:
        groups.setdefault(status, []).append(amount)
    result = {r[0]: r[1:] for r in jobs.approx_order_value_quantiles(spark, dataset).collect()}
    assert set(result) == set(groups)
    for status, values in groups.items():
        values.sort()
        n = len(values)
        p50, p90, p99 = result[status]
        assert p50 <= p90 <= p99
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not one of the amounts"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_top_products_by_lines_within_bounds(spark, dataset):
    items = spark.read.parquet(f"{dataset}/order_items.parquet").filter("order_item_product_id IS NOT NULL")
    n = items.count()
    exact = {r[0]: r[1] for r in items.groupBy("order_item_product_id").count().collect()}
    tenth = sorted(exact.values(), reverse=True)[9]
    got = jobs.approx_top_products_by_lines(spark, dataset).collect()
    assert len(got) == 10
    assert [r[1] for r in got] == sorted((r[1] for r in got), reverse=True)
    for pid, est in got:
        assert abs(est - exact[pid]) <= 0.001 * n
    present = {r[0] for r in got}
    for pid, c in exact.items():
        if c > tenth + 0.002 * n:
            assert pid in present


def test_sampled_revenue_is_repeatable_and_close(spark, sf001):
    a = sorted(map(tuple, jobs.sampled_revenue_by_status(spark, sf001, seed=7).collect()), key=str)
    b = sorted(map(tuple, jobs.sampled_revenue_by_status(spark, sf001, seed=7).collect()), key=str)
    assert a == b
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    items = spark.read.parquet(f"{sf001}/order_items.parquet")
    pairs = orders.join(items, orders.order_id == items.order_item_order_id)
    exact = {
        r[0]: (r[1], float(r[2] or 0))
        for r in pairs.groupBy("order_status").agg(F.count(F.lit(1)), F.sum("order_item_subtotal")).collect()
    }
    samples = [dict(a), *(dict(jobs.sampled_revenue_by_status(spark, sf001, seed=seed).collect()) for seed in range(100, 111))]
    # One sample holds some fifty lines of a status here, so a single estimate
    # is often a fifth off; the mean of twelve shows that they are not biased.
    est = {status: sum(sample.get(status, 0) for sample in samples) / len(samples) for status in exact}
    for status, (n, revenue) in exact.items():
        if n >= 5000:
            assert abs(est[status] - revenue) <= 0.2 * revenue


def test_preview_reads_few_rows(spark, sf001):
    rows = jobs.preview_orders(spark, sf001).collect()
    assert len(rows) == 20
    plan = jobs.preview_orders(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CollectLimit" in plan or "GlobalLimit" in plan


@pytest.mark.parametrize("n", [0, 5])
def test_preview_size(spark, sf001, n):
    assert jobs.preview_orders(spark, sf001, n).count() == n


def test_daily_sketches_merge_to_distinct_customers(spark, duck, dataset):
    from ledgerline.plans import approx

    orders = spark.read.parquet(f"{dataset}/shop_orders.parquet")
    sketches = approx.daily_customer_sketches(orders)
    merged = {r[0]: r[1] for r in approx.distinct_customers_from_sketches(sketches).collect()}
    exact = _by_key(
        duck.rows(
            dataset,
            "SELECT order_status, COUNT(DISTINCT order_customer_id) FROM shop_orders "
            "WHERE order_customer_id IS NOT NULL GROUP BY 1",
        )
    )
    assert set(merged) == {k[0] for k in exact}
    for (status,), n in exact.items():
        assert abs(merged[status] - n) <= max(2, 0.04 * n)
