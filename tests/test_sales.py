"""Clean sales, the demand forecast and the removal of inactive customers."""

from __future__ import annotations

import json
import re
import uuid

import pytest

from ledgerline import jobs
from ledgerline.plans import erasure, feed, messages, sales
from ledgerline.sources import catalog, tables
from tests.helpers import assert_same_rows, spark_rows


def test_every_line_is_clean_or_set_aside(spark, duck, dataset, scratch):
    name = f"clean_{uuid.uuid4().hex[:8]}"
    for _ in range(2):
        clean = jobs.publish_clean_sales(spark, dataset, name, folder=f"{scratch}/{name}")
        assert_same_rows(clean, duck.rows(dataset, sales.CLEAN_SALES_SQL))
    aside = spark.table(f"{name}_quarantine")
    assert aside.filter("reason is null").isEmpty()
    ids = [r[0] for r in clean.select("order_item_id").unionByName(aside.select("order_item_id")).collect()]
    every = {r[0] for r in tables.order_items(spark, dataset).select("order_item_id").collect()}
    assert len(ids) == len(every) and set(ids) == every


def test_repeats_and_order_of_rows_change_nothing(spark, odd):
    orders, items = tables.orders(spark, odd), tables.order_items(spark, odd)
    again = sales.judged_lines(orders.union(orders).orderBy("order_status"), items.union(items).orderBy("order_item_quantity"))
    assert_same_rows(again, spark_rows(sales.judged_lines(orders, items)))


def test_reasons(spark):
    orders = spark.createDataFrame(
        [(1, "2022-01-01", None, None), (1, "2022-01-01 00:00:00.0", None, " "), (2, "2022-02-30", 5, "CLOSED"), (3, "2022-01-01", 5, "A"), (3, "2022-01-01", None, "A")],
        tables.TABLE_SCHEMAS["shop_orders"],
    )
    items = spark.range(1, 6).selectExpr(
        "id as order_item_id", "if(id = 5, 1, id) as order_item_order_id", "null as order_item_product_id", "-1 as order_item_quantity", "if(id = 5, null, 1.00) as order_item_subtotal"
    )
    found = {r["order_item_id"]: r["reason"] for r in sales.judged_lines(orders, items).collect()}
    assert found == {1: None, 2: "no_order_date", 3: "conflicting_order", 4: "unknown_order", 5: "no_subtotal"}


def test_demand_forecast_beats_plain_guesses_without_seeing_the_period(spark, sf001, odd):
    for folder in (sf001, odd):
        orders, items, products = (read(spark, folder) for read in (tables.orders, tables.order_items, tables.products))
        forecast = sales.product_demand_forecast(orders, items, products)
        wrong = "predicted_units is null or isnan(predicted_units) or predicted_units = double('infinity')"
        assert forecast.count() == products.count() and forecast.filter(wrong).isEmpty()
        late = orders.groupBy("order_id").agg({"order_date": "min"}).filter("`min(order_date)` >= '2023-10-01'")
        earlier = orders.join(late, "order_id", "left_anti")
        assert_same_rows(sales.product_demand_forecast(earlier, items, products), spark_rows(forecast))
        if folder == sf001:
            error = sales.demand_error(forecast, orders, items).first()
            assert error["mean_absolute_error"] < 0.9 * min(error["single_number_error"], error["repeated_error"])
    nothing = sales.product_demand_forecast(orders.filter("false"), items, products)
    assert {r["predicted_units"] for r in nothing.collect()} == {0.0}


def test_messages_by_hour_and_day(spark, duck, dataset):
    parsed = messages.parse_order_messages(tables.order_messages(spark, dataset))
    share = messages.late_message_share_by_hour(parsed)
    assert_same_rows(share, duck.rows(dataset, messages.LATE_MESSAGE_SHARE_SQL))
    assert (share.agg({"late_count": "sum"}).first()[0] or 0) == messages.late_messages(parsed).count()
    assert_same_rows(messages.daily_status_backlog(parsed), duck.rows(dataset, messages.DAILY_STATUS_BACKLOG_SQL))


def _inactive(spark, folder, cutoff):
    """Inactive customers, row by row."""
    days = {}
    for r in tables.orders(spark, folder).collect():
        text = (r["order_date"] or "")[:10]
        days.setdefault(r["order_customer_id"], []).append(text if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else "9999")
    for r in feed.ingest_order_feed(tables.order_feed_lines(spark, folder)).collect():
        days.setdefault(r["order_customer_id"], []).append(str(r["order_date"]))
    return {c for c, found in days.items() if c is not None and max(found) < cutoff}


def test_only_the_customer_field_changes(spark):
    """The lines and messages are made up for this test."""
    erased = spark.createDataFrame([(77,)], "erased_id long")
    lines = {
        "1,2021-01-01,77,CLOSED": "1,2021-01-01,,CLOSED",
        '\ufeff"1,2", 2021-01-01 , "77" ,"a,77"\r\r': '\ufeff"1,2", 2021-01-01 ,,"a,77"\r\r',
        "x,y,0077\r": "x,y,\r",
        "77,77,778,77": "77,77,778,77",
        "77,77": "77,77",
        "": "",
    }
    made = spark.createDataFrame([("f", n, text) for n, text in enumerate(lines)], "batch_file string, line_no int, value string")
    assert [r["value"] for r in erasure.erase_in_lines(made, erased).orderBy("line_no").collect()] == list(lines.values())
    note = json.dumps({"order_customer_id": 77})
    bodies = {
        '{"order_id": 77, "order_customer_id" : 77 , "x": 1.0}': '{"order_id": 77, "order_customer_id" : null , "x": 1.0}',
        '{"order_customer_id":"077"}': '{"order_customer_id":null}',
        '{"order_customer_id":778}': '{"order_customer_id":778}',
        json.dumps({"note": note, "order_customer_id": 77}): json.dumps({"note": note, "order_customer_id": None}),
        '{"order_customer_id":77': '{"order_customer_id":77',
    }
    made = spark.createDataFrame(list(enumerate(bodies)), "message_id long, value string")
    assert [r["value"] for r in erasure.erase_in_messages(made, erased).orderBy("message_id").collect()] == list(bodies.values())
