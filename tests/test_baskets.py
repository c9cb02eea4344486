"""Basket analysis against brute-force enumeration on small tables."""

from __future__ import annotations

import itertools
import math

import pyarrow.parquet as pq
import pytest

from ledgerline import jobs
from ledgerline.plans import baskets
from tests.helpers import assert_same_rows


def _baskets(data_dir):
    found: dict = {}
    for row in pq.read_table(f"{data_dir}/order_items.parquet").to_pylist():
        if row["order_item_product_id"] is not None:
            found.setdefault(row["order_item_order_id"], set()).add(row["order_item_product_id"])
    return list(found.values())


def _frequent(all_baskets, share):
    need = max(2, math.ceil(share * len(all_baskets) - 1e-9))
    counts: dict = {}
    frontier = None
    size = 1
    while True:
        level: dict = {}
        for basket in all_baskets:
            for combo in itertools.combinations(sorted(basket), size):
                if frontier is None or all(sub in frontier for sub in itertools.combinations(combo, size - 1)):
                    level[combo] = level.get(combo, 0) + 1
        level = {k: v for k, v in level.items() if v >= need}
        if not level:
            return counts
        counts.update(level)
        frontier = set(level)
        size += 1


def test_pairs_match_reference_sql(spark, duck, dataset):
    assert_same_rows(
        jobs.product_pairs_bought_together(spark, dataset),
        duck.rows(dataset, baskets.PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL),
    )


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_frequent_sets_and_rules_match_brute_force(spark, data_root, name):
    data_dir = f"{data_root}/{name}"
    all_baskets = _baskets(data_dir)
    freq = _frequent(all_baskets, baskets.SET_MIN_SHARE)
    got = jobs.frequent_product_sets(spark, data_dir)
    assert_same_rows(got, [(list(k), v) for k, v in freq.items()])
    n = len(all_baskets)
    rules = []
    for s, sup in freq.items():
        if len(s) < 2:
            continue
        for c in s:
            a = tuple(x for x in s if x != c)
            conf = sup / freq[a]
            if conf >= baskets.RULE_MIN_CONFIDENCE:
                rules.append((list(a), c, sup, conf, conf / (freq[(c,)] / n)))
    assert_same_rows(jobs.product_association_rules(spark, data_dir), rules)


@pytest.mark.parametrize("mine", [baskets.product_pairs_bought_together, baskets.frequent_product_sets, baskets.product_association_rules])
def test_item_lines_are_read_once(spark, mine):
    # Made-up orders, with a repeated line and lines without an order or a product.
    lines = [(o, p) for o in range(30) for p in (1, 2, 3 + o % 4)] + [(1, 1), (None, 1), (None, 2), (5, None), (99, None)]
    items = spark.createDataFrame(lines, "order_item_order_id bigint, order_item_product_id bigint")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    found = mine(items.mapInArrow(counted, items.schema), 0.5).collect()
    assert read.value == len(lines)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept
    if mine is baskets.product_pairs_bought_together:
        assert [tuple(r) for r in found] == [(1, 2, 31)]
    assert mine(items.filter("order_item_product_id is null")).collect() == []


def test_groups_match_union_find(spark, sf001):
    pairs = [tuple(r) for r in jobs.product_pairs_bought_together(spark, sf001).collect()]
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members: dict = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    expected = [(node, min(group), len(group)) for group in members.values() for node in group]
    assert_same_rows(jobs.copurchase_product_groups(spark, sf001), expected)


def test_components_on_a_chain(spark):
    # Made-up edges: a chain 5-4-3 plus a separate pair 10-11.
    edges = spark.createDataFrame([(5, 4), (4, 3), (10, 11)], "src bigint, dst bigint")
    got = baskets.connected_components(edges)
    assert_same_rows(got, [(3, 3), (4, 3), (5, 3), (10, 10), (11, 10)])


def test_components_on_a_long_chain_need_few_rounds(spark):
    # Made-up chain 299-298-...-0: plain label propagation would need 300 rounds.
    edges = spark.createDataFrame([(i + 1, i) for i in range(299)], "src bigint, dst bigint")
    got = baskets.connected_components(edges)
    assert_same_rows(got, [(i, 0) for i in range(300)])
