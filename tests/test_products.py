"""Product reports against their reference SQL, on clean and dirty tables."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.plans import products
from tests.helpers import assert_same_rows

CASES = [
    ("product_revenue", jobs.product_revenue, products.PRODUCT_REVENUE_SQL, False),
    ("top_products", jobs.top_products, products.TOP_PRODUCTS_SQL, True),
    ("top_products_report", jobs.top_products_report, products.TOP_PRODUCTS_SQL, True),
    ("top_products_sql", jobs.top_products_sql, products.TOP_PRODUCTS_SQL, True),
    ("top_products_prefiltered", jobs.top_products_prefiltered, products.TOP_PRODUCTS_PREFILTERED_SQL, True),
    ("top_products_per_year", jobs.top_products_per_year, products.TOP_PRODUCTS_PER_YEAR_SQL, False),
    ("top_products_by_units", jobs.top_products_by_units, products.TOP_PRODUCTS_BY_UNITS_SQL, True),
    ("product_rank_in_category", jobs.product_rank_in_category, products.PRODUCT_RANK_IN_CATEGORY_SQL, False),
    ("below_list_price_sales", jobs.below_list_price_sales, products.BELOW_LIST_PRICE_SALES_SQL, False),
    ("product_name_collisions", jobs.product_name_collisions, products.PRODUCT_NAME_COLLISIONS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, dataset, name, job, sql, ordered):
    assert_same_rows(job(spark, dataset), duck.rows(dataset, sql), ordered=ordered)


def test_top_products_forms_agree(spark, sf001):
    a = jobs.top_products_report(spark, sf001).collect()
    b = jobs.top_products_sql(spark, sf001).collect()
    c = jobs.top_products_prefiltered(spark, sf001).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b] == [tuple(r) for r in c]
    assert len(a) == 10
    assert c[0].__fields__ == ["product_id", "product_desc", "revenue"]


def test_top_products_plan_is_bounded_top_k(spark, sf001):
    plan = jobs.top_products(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_report_folder_fails_twice_unless_overwrite(spark, sf001, scratch):
    import uuid

    path = f"{scratch}/top-{uuid.uuid4().hex[:8]}"
    first = [tuple(r) for r in jobs.top_products_report(spark, sf001, path=path).collect()]
    with pytest.raises(Exception):
        jobs.top_products_report(spark, sf001, path=path)
    again = [tuple(r) for r in jobs.top_products_report(spark, sf001, path=path, mode="overwrite").collect()]
    assert first == again
    lines = spark.read.text(path).collect()
    assert len(lines) == 10 and not lines[0][0].startswith("product_id")
