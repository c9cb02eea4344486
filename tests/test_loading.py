"""Loading of CSV exports, the refresh of orders and revenue, and order
documents."""

from __future__ import annotations

import uuid
from collections import defaultdict
from pathlib import Path

import pytest

from ledgerline import jobs
from ledgerline.plans import customer_value, messages, products
from ledgerline.sources import catalog, files, tables
from tests.helpers import assert_same_rows, spark_rows

EXPORTS = ("shop_orders", "order_items", "products")


def _exported(spark, data_dir, scratch):
    root = f"{scratch}/exports-{uuid.uuid4().hex[:8]}"
    return root, [files.write_csv(tables.read_table(spark, data_dir, name), f"{root}/{name}") for name in EXPORTS]


def test_reports_are_the_same_over_loaded_exports(spark, dataset, scratch):
    root, paths = _exported(spark, dataset, scratch)
    loaded = jobs.load_csv_exports(spark, *paths, database=f"shop_{uuid.uuid4().hex[:8]}", folder=f"{root}/tables")
    for name in EXPORTS:
        assert_same_rows(tables.read_table(spark, loaded, name), spark_rows(tables.read_table(spark, dataset, name)))
    for job in (jobs.top_products, jobs.yearly_revenue, jobs.empty_order_counts, jobs.product_name_collisions, jobs.customer_revenue):
        assert_same_rows(job(spark, loaded), spark_rows(job(spark, dataset)))


def test_exact_values_and_existing_tables(spark, scratch):
    root = f"{scratch}/exact-{uuid.uuid4().hex[:8]}"
    texts = [None, "", " a ", 'say "hi", then\r\ngo', "\\", '"', "\r", "Käse\n", "null", ","]
    rows = [(n, None, text, text, None, text) for n, text in enumerate(texts)]
    made = spark.createDataFrame(rows, tables.TABLE_SCHEMAS["products"])
    empty = [files.write_csv(spark.createDataFrame([], tables.TABLE_SCHEMAS[n]), f"{root}/{n}") for n in EXPORTS[:2]]
    path = files.write_csv(made, f"{root}/products")
    database = f"shop_{uuid.uuid4().hex[:8]}"
    loaded = jobs.load_csv_exports(spark, *empty, path, database, f"{root}/tables")
    assert_same_rows(tables.products(spark, loaded), rows)
    with pytest.raises(FileExistsError, match="products"):
        jobs.load_csv_exports(spark, *empty, path, database, f"{root}/tables")
    fewer = files.write_csv(made.filter("product_id < 3"), f"{root}/fewer")
    jobs.load_csv_exports(spark, *empty, fewer, database, f"{root}/tables", overwrite=True)
    assert tables.products(spark, loaded).count() == 3
    # a word where a number belongs stops the load and leaves the table as it was
    wrong = files.write_csv(spark.createDataFrame([("x", "1", "n", "d", "2.00", "i")]), f"{root}/wrong")
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        jobs.load_csv_exports(spark, *empty, wrong, database, f"{root}/tables", overwrite=True)
    assert tables.products(spark, loaded).count() == 3


def test_order_documents_hold_every_line_once(spark, dataset, scratch):
    found = jobs.order_documents(spark, dataset, f"{scratch}/documents-{uuid.uuid4().hex[:8]}")
    names = {r["product_id"]: r["product_name"] for r in tables.products(spark, dataset).collect()}
    lines = defaultdict(dict)
    for r in tables.order_items(spark, dataset).collect():
        product = r["order_item_product_id"]
        lines[r["order_item_order_id"]][r["order_item_id"]] = (r["order_item_id"], product, names.get(product), r["order_item_quantity"], r["order_item_subtotal"])
    orders = {tuple(r) for r in tables.orders(spark, dataset).collect()}
    assert_same_rows(found, [(*o, tuple(line for _, line in sorted(lines[o[0]].items()))) for o in orders])


def test_order_documents_are_compressed_unless_asked(spark, sf001, scratch):
    sizes = []
    for options in {}, {"compression": "none"}:
        folder = Path(f"{scratch}/documents-{uuid.uuid4().hex[:8]}")
        jobs.order_documents(spark, sf001, str(folder), **options)
        sizes.append(sum(f.stat().st_size for f in folder.glob("part-*")))
    assert sizes[0] < sizes[1] / 4


def test_large_exports_come_as_many_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "CSV_FILE_ROWS", 100)
    rows = spark.range(0, 1000, 1, 1).selectExpr("id", "concat('line\n', id) AS text")
    path = files.write_csv(rows, f"{scratch}/many-{uuid.uuid4().hex[:8]}")
    assert len([*Path(path).glob("part-*")]) == 10
    assert_same_rows(files.read_csv_exact(spark, path, rows.schema), spark_rows(rows))


def test_status_history(spark, duck, dataset):
    want = duck.rows(dataset, messages.ORDER_STATUS_HISTORY_SQL)
    parsed = messages.parse_order_messages(tables.order_messages(spark, dataset))
    assert_same_rows(messages.order_status_history(parsed), want)
    # orders larger than a task may hold are cut between tasks
    assert_same_rows(messages.order_status_history(parsed, max_key_rows=1), want)


def test_abc_classes(spark, duck, dataset):
    orders, items = tables.orders(spark, dataset), tables.order_items(spark, dataset)
    assert_same_rows(products.product_abc_classes(orders, items), duck.rows(dataset, products.PRODUCT_ABC_CLASSES_SQL))
    assert products.product_abc_classes(orders.filter("false"), items).count() == 0


def test_class_limits_are_exact(spark):
    """Four products of 0.8, 0.15 and twice 0.025 of the revenue lie exactly on
    the limits."""
    orders = spark.createDataFrame([(1, None, 1, "CLOSED")], tables.TABLE_SCHEMAS["shop_orders"])
    amounts = {11: "80.00", 12: "15.00", 13: "2.50", 14: "2.50"}
    lines = spark.createDataFrame([(p, p, amount) for p, amount in amounts.items()], "order_item_id long, order_item_product_id long, amount string")
    lines = lines.selectExpr("order_item_id", "1L as order_item_order_id", "order_item_product_id", "1 as order_item_quantity", "cast(amount as decimal(18,2)) as order_item_subtotal")
    classes = {r["product_id"]: r["abc_class"] for r in products.product_abc_classes(orders, lines).collect()}
    assert classes == {11: "A", 12: "B", 13: "C", 14: "C"}


def test_forecast_beats_a_single_amount_without_seeing_the_period(spark, dataset):
    orders, items = tables.orders(spark, dataset), tables.order_items(spark, dataset)
    forecast = customer_value.customer_value_forecast(orders, items)
    error = customer_value.forecast_error(forecast, orders, items).first()
    assert error["mean_absolute_error"] < 0.8 * error["single_amount_error"]
    earlier = orders.filter("order_date < '2023-07-01'")
    assert_same_rows(customer_value.customer_value_forecast(earlier, items), spark_rows(forecast))
    assert forecast.filter("predicted_revenue is null or isnan(predicted_revenue)").isEmpty()
