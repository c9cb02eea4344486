"""Readers, writers, views and column operators: round trips and edge cases
on a small hand-made shop."""

from __future__ import annotations

import decimal
import os
import uuid

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import  projections
from ledgerline.plans import orders as order_plans
from ledgerline.plans import products as product_plans
from ledgerline.schemas import ORDER_ITEMS, ORDERS
from ledgerline.sources import catalog, files
from tests.helpers import assert_same_rows

# A small invented shop: orders 3 and 8 have no items, PENDING is on neither
# status list, item 9 has an unknown product and item 10 an unknown order.
ORDER_LINES = """1,2013-07-25 00:00:00,101,CLOSED
2,2013-07-25 00:00:00,102,COMPLETE
3,2013-12-31 00:00:00,101,COMPLETE
4,2014-01-01 00:00:00,103,COMPLETE
5,2014-02-10 00:00:00,104,CANCELED
6,2014-03-05 00:00:00,105,SUSPECTED_FRAUD
7,2014-04-20 00:00:00,102,PENDING
8,2014-05-01 00:00:00,106,PENDING
"""

ITEM_LINES = """1,2,10,1,299.98,299.98
2,2,11,2,100.00,50.00
3,2,12,1,99.99,99.99
4,1,11,4,200.00,50.00
5,4,13,3,300.00,100.00
6,5,10,2,599.96,299.98
7,6,12,5,499.95,99.99
8,7,12,1,99.99,99.99
9,4,99,1,500.00,500.00
10,42,10,1,299.98,299.98
"""

PRODUCT_LINES = """10,1,Trail Tent
11,1,Camp Stove
12,2,Day Pack
13,2,Day Pack
14,3,Unsold Lamp
"""


@pytest.fixture()
def shop(spark, scratch):
    root = f"{scratch}/shop-{uuid.uuid4().hex[:8]}"
    os.makedirs(root)
    for name, text in (("orders", ORDER_LINES), ("order_items", ITEM_LINES), ("products", PRODUCT_LINES)):
        with open(f"{root}/{name}.csv", "w") as fh:
            fh.write(text)
    orders = files.read_csv_typed(spark, f"{root}/orders.csv", ORDERS)
    items = files.read_csv_typed(spark, f"{root}/order_items.csv", ORDER_ITEMS)
    products = files.read_csv_named(spark, f"{root}/products.csv", ["product_id", "category", "product_name"])
    products = projections.cast_columns(products, {"product_id": "bigint"})
    return root, orders, items, products


def D(x):
    return decimal.Decimal(x)


def test_top_products_on_hand_made_shop(spark, shop):
    _, orders, items, products = shop
    got = product_plans.top_products(orders, items, products)
    expected = [(11, "Camp Stove", D("300.00")), (13, "Day Pack", D("300.00")), (10, "Trail Tent", D("299.98")), (12, "Day Pack", D("199.98"))]
    assert_same_rows(got, expected, ordered=True)
    assert_same_rows(product_plans.top_products(orders, items, products, k=1), expected[:1], ordered=True)


def test_order_reports_on_hand_made_shop(spark, shop):
    _, orders, items, _ = shop
    assert_same_rows(
        order_plans.order_status_counts(orders),
        [("COMPLETE", 3), ("PENDING", 2), ("CANCELED", 1), ("CLOSED", 1), ("SUSPECTED_FRAUD", 1)],
        ordered=True,
    )
    assert_same_rows(order_plans.status_filter_audit(orders), [(8, 4)])
    assert_same_rows(
        order_plans.high_value_items_by_status(orders, items), [("CLOSED", 1, D("200.00")), ("COMPLETE", 4, D("1199.98"))], ordered=True
    )
    assert_same_rows(
        order_plans.high_value_items_as_written(orders, items), [("CLOSED", 1, D("299.98")), ("COMPLETE", 2, D("300.00"))], ordered=True
    )
    assert_same_rows(order_plans.orders_without_items(orders, items), [(3, "COMPLETE"), (8, "PENDING")])
    assert_same_rows(order_plans.order_revenue(items, 2), [(D("499.97"),)])
    assert_same_rows(order_plans.order_revenue(items, 999), [(None,)])
    assert_same_rows(order_plans.order_item_count(items, 2), [(2, 3)])


def test_header_option_drops_first_line(spark, shop):
    root, _, _, _ = shop
    assert files.read_csv_typed(spark, f"{root}/orders.csv", ORDERS, header=True).count() == 7


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up names with commas, quotes, blanks and a line break.
    rows = [(1, 'Lamp, large', D("1.00")), (2, ' spaced ', D("2.50")), (3, 'say "hi"', None), (4, "two\nlines", D("0.01")), (5, None, D("3.00"))]
    df = spark.createDataFrame(rows, "product_id bigint, product_name string, revenue decimal(28,2)")
    path = f"{scratch}/csv-{uuid.uuid4().hex[:8]}"
    files.write_csv(df, path)
    back = files.read_csv_exact(spark, path, "product_id bigint, product_name string, revenue decimal(28,2)")
    assert_same_rows(back, rows)
    with pytest.raises(Exception):
        files.write_csv(df, path)
    files.write_csv(df.limit(1), path, mode="overwrite")
    assert spark.read.csv(path).count() == 1


def test_json_round_trip_and_inference(spark, scratch):
    path = f"{scratch}/json-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([(1, "CLOSED"), (2, None)], "order_id bigint, order_status string").write.json(path)
    back = files.read_json(spark, path)
    assert dict((f.name, f.dataType.simpleString()) for f in back.schema.fields) == {"order_id": "bigint", "order_status": "string"}
    assert_same_rows(back.select("order_id", "order_status"), [(1, "CLOSED"), (2, None)])


def test_text_lines_and_positional_split(spark, shop):
    root, _, _, _ = shop
    lines = files.read_lines(spark, f"{root}/orders.csv")
    assert lines.count() == 8
    split = projections.split_fields(lines, {"order_id": 0, "order_status": 3})
    assert_same_rows(split.filter("order_id = '7'"), [("7", "PENDING")])
    records = files.records_with_schema(lines, ["order_id", "order_date", "order_customer_id", "order_status"])
    assert all(f.dataType.simpleString() == "string" for f in records.schema.fields)
    # A quoted comma is not special to the positional split.
    odd = spark.createDataFrame([('15,3,"Lamp, large"',)], "value string")
    assert projections.split_fields(odd, {"name": 2}).first()[0] == '"Lamp'


def test_lenient_and_strict_casts(spark):
    df = spark.createDataFrame([("x",), ("9",)], "order_id string")
    assert [r[0] for r in projections.cast_columns(df, {"order_id": "bigint"}).collect()] == [None, 9]
    with pytest.raises(Exception):
        projections.cast_columns(df, {"order_id": "bigint"}, strict=True).collect()


def test_short_rows_read_as_nulls(spark, scratch):
    path = f"{scratch}/short-{uuid.uuid4().hex[:8]}.csv"
    with open(path, "w") as fh:
        fh.write("9,2014-01-01\n")
    assert_same_rows(files.read_csv_typed(spark, path, ORDERS), [(9, "2014-01-01", None, None)])


def test_views_and_catalog(spark, shop):
    _, orders, _, _ = shop
    catalog.temp_view(orders, "blocks_orders")
    got = catalog.run_sql(
        spark,
        "SELECT order_status, COUNT(*) AS n FROM blocks_orders WHERE order_id <= :top GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1",
        {"top": 4},
    )
    assert_same_rows(got, [("COMPLETE", 3)])
    name = f"blocks_global_{uuid.uuid4().hex[:6]}"
    catalog.global_view(orders, name)
    with pytest.raises(Exception):
        catalog.global_view(orders, name)
    catalog.global_view(orders, name, replace=True)
    other = spark.newSession()
    assert other.table(f"global_temp.{name}").count() == 8
    assert not other.catalog.tableExists("blocks_orders")
    listed = {r.name for r in catalog.list_tables(spark, "global_temp").collect()}
    assert name in listed and "blocks_orders" in listed
    assert_same_rows(
        catalog.describe_schema(orders),
        [("order_id", "bigint", True), ("order_date", "string", True), ("order_customer_id", "bigint", True), ("order_status", "string", True)],
        ordered=True,
    )


def test_catalog_table_round_trip(spark, shop):
    _, orders, _, _ = shop
    name = f"blocks_table_{uuid.uuid4().hex[:6]}"
    files.save_as_table(orders, name)
    assert_same_rows(spark.table(name), [tuple(r) for r in orders.collect()])
    with pytest.raises(Exception):
        files.save_as_table(orders, name)


def test_new_session_does_not_see_temp_views(spark):
    other: SparkSession = spark.newSession()
    spark.range(1).createOrReplaceTempView("only_here")
    assert not other.catalog.tableExists("only_here")


def test_blank_status_is_kept_by_the_deny_list(spark, shop):
    _, orders, items, products = shop
    blanked = orders.withColumn(
        "order_status", F.when(F.col("order_id") == 7, F.lit(None)).otherwise(F.col("order_status"))
    )
    before = [tuple(r) for r in product_plans.top_products(orders, items, products).collect()]
    after = [tuple(r) for r in product_plans.top_products(blanked, items, products).collect()]
    assert before == after
    counts = {r[0]: r[1] for r in order_plans.order_status_counts(blanked).collect()}
    assert counts[None] == 1


def test_item_without_subtotal_still_counts_as_an_item(spark, shop):
    _, orders, items, _ = shop
    extra = spark.createDataFrame([(11, 3, 10, 1, None, D("299.98"))], items.schema)
    with_extra = items.unionByName(extra)
    assert_same_rows(order_plans.orders_without_items(orders, with_extra), [(8, "PENDING")])
    as_written = {r[0]: r[1] for r in order_plans.empty_orders_as_written(orders, with_extra).collect()}
    assert as_written == {"COMPLETE": 1, "PENDING": 1}


def test_csv_columns_and_inferred_records(spark, shop):
    root, _, _, _ = shop
    cols = files.read_csv_columns(
        spark,
        f"{root}/order_items.csv",
        ["item_id", "order_id", "product_id", "quantity", "subtotal", "price"],
        ["order_id", "subtotal"],
    )
    assert cols.columns == ["order_id", "subtotal"]
    assert dict(cols.dtypes)["order_id"] == "int"
    made = files.records_inferred(spark, [(1, "CLOSED"), (2, "COMPLETE")], ["order_id", "order_status"])
    assert dict(made.dtypes) == {"order_id": "bigint", "order_status": "string"}
    assert files.preview(made, 1).count() == 1


def test_orders_without_items_from_csv_reads_few_columns(spark, shop):
    from ledgerline import jobs

    root, _, _, _ = shop
    got = jobs.orders_without_items_from_csv(spark, f"{root}/orders.csv", f"{root}/order_items.csv")
    assert_same_rows(got, [(3, "COMPLETE"), (8, "PENDING")])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "order_customer_id" not in plan and "order_item_subtotal" not in plan


def test_bucketed_tables_join_without_a_shuffle(spark, shop):
    _, orders, items, _ = shop
    a, b = f"bucket_orders_{uuid.uuid4().hex[:6]}", f"bucket_items_{uuid.uuid4().hex[:6]}"
    files.save_as_table(orders, a, bucket_by=(4, ["order_id"]))
    files.save_as_table(items.withColumnRenamed("order_item_order_id", "order_id"), b, bucket_by=(4, ["order_id"]))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = spark.table(a).join(spark.table(b), "order_id")
        assert joined.count() == 9
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
