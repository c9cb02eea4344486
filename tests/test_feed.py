"""Landed order feed: validation and quarantine checked against a
line-by-line parse with Python's csv module, plus positional splitting
against reference SQL."""

from __future__ import annotations

import csv
import datetime
import re

import pyarrow.parquet as pq
import pytest

from ledgerline import jobs
from ledgerline.functions.columns import lenient_long
from ledgerline.plans import feed
from tests.helpers import assert_same_rows


def _long(text):
    if re.fullmatch(r"-?[0-9]+", text):
        v = int(text)
        if -(2**63) <= v < 2**63:
            return v
    return None


def _date(text):
    m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].+)?", text, flags=re.S)
    if not m:
        return None
    try:
        return datetime.date.fromisoformat(m.group(1))
    except ValueError:
        return None


def brute_force_feed(path):
    """Classifies each landed line in plain Python: (valid rows, quarantine keys)."""
    valid, bad, skipped = [], [], []
    for row in pq.read_table(path).to_pylist():
        line = row["value"]
        if line.startswith("\ufeff"):
            line = line[1:]
        line = line.rstrip("\r")
        key = (row["batch_file"], row["line_no"])
        if line == "":
            skipped.append(key)
            continue
        fields = next(csv.reader([line]))
        if fields and fields[0].strip() == "order_id":
            skipped.append(key)
            continue
        fields = [f.strip() for f in fields]
        ok = len(fields) == 4
        ok = ok and _long(fields[0]) is not None
        ok = ok and _date(fields[1]) is not None
        ok = ok and (fields[2] == "" or _long(fields[2]) is not None)
        ok = ok and fields[3] != ""
        if ok:
            cust = None if fields[2] == "" else _long(fields[2])
            valid.append((*key, _long(fields[0]), _date(fields[1]), cust, fields[3].upper()))
        else:
            bad.append(key)
    return valid, bad, skipped


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_ingest_and_quarantine_match_brute_force(spark, data_root, name):
    data_dir = f"{data_root}/{name}"
    valid, bad, skipped = brute_force_feed(f"{data_dir}/order_feed_lines.parquet")
    assert_same_rows(jobs.ingest_order_feed(spark, data_dir), valid)
    quarantined = jobs.order_feed_quarantine(spark, data_dir)
    assert_same_rows(quarantined.select("batch_file", "line_no"), bad)
    total = spark.read.parquet(f"{data_dir}/order_feed_lines.parquet").count()
    assert len(valid) + len(bad) + len(skipped) == total
    assert quarantined.filter("reason IS NULL").count() == 0


def test_landing_twice_adds_nothing(spark, sf001, scratch):
    import uuid

    root = f"{scratch}/landing-{uuid.uuid4().hex[:8]}"
    lines = spark.read.parquet(f"{sf001}/order_feed_lines.parquet")
    jobs.land_order_feed(spark, lines, f"{root}/staging", f"{root}/quarantine")
    first = spark.read.parquet(f"{root}/staging").count()
    jobs.land_order_feed(spark, lines, f"{root}/staging", f"{root}/quarantine")
    assert spark.read.parquet(f"{root}/staging").count() == first


@pytest.mark.parametrize(
    "name,job,sql",
    [
        ("split_order_lines", jobs.split_order_lines, feed.SPLIT_ORDER_LINES_SQL),
        ("status_counts_from_lines", jobs.status_counts_from_lines, feed.STATUS_COUNTS_FROM_LINES_SQL),
    ],
)
def test_positional_readers(spark, duck, dataset, name, job, sql):
    assert_same_rows(job(spark, dataset), duck.rows(dataset, sql))


def test_upsert_latest_line_wins_and_is_idempotent(spark, odd):
    orders = spark.read.parquet(f"{odd}/shop_orders.parquet")
    lines = spark.read.parquet(f"{odd}/order_feed_lines.parquet")
    valid = feed.ingest_order_feed(lines)
    merged = feed.upsert_orders(orders, valid)
    again = feed.upsert_orders(merged, valid)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    # Files applied one by one in name order give the same table.
    files = sorted(r[0] for r in lines.select("batch_file").distinct().collect())
    step = orders
    for f in files:
        step = feed.upsert_orders(step, feed.ingest_order_feed(lines.filter(lines.batch_file == f)))
    assert sorted(map(tuple, step.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)
    ids = valid.select("order_id").distinct()
    replaced = merged.join(ids, "order_id")
    assert replaced.groupBy("order_id").count().filter("count > 1").count() == 0


def test_quarantine_summary_counts_per_file(spark, odd):
    _, bad, _ = brute_force_feed(f"{odd}/order_feed_lines.parquet")
    per_file: dict = {}
    for batch_file, _ in bad:
        per_file[batch_file] = per_file.get(batch_file, 0) + 1
    summary = jobs.order_feed_quarantine_summary(spark, odd)
    got: dict = {}
    for r in summary.collect():
        got[r["batch_file"]] = got.get(r["batch_file"], 0) + r["line_count"]
    assert got == per_file
    assert set(r["reason"] for r in summary.collect()) <= set(feed.QUARANTINE_REASONS)


def test_upsert_matches_brute_force(spark, odd):
    valid, _, _ = brute_force_feed(f"{odd}/order_feed_lines.parquet")
    latest: dict = {}
    for batch_file, line_no, order_id, day, customer, status in valid:
        key = (batch_file, line_no)
        if order_id not in latest or key > latest[order_id][0]:
            latest[order_id] = (key, (order_id, f"{day.isoformat()} 00:00:00.0", customer, status))
    orders = pq.read_table(f"{odd}/shop_orders.parquet").to_pylist()
    expected = [tuple(r.values()) for r in orders if r["order_id"] not in latest]
    expected += [row for _, row in latest.values()]
    got = jobs.upsert_orders_from_feed(spark, odd)
    assert_same_rows(got, expected)


def test_quotes_blanks_and_bare_times(spark):
    """Lines made up for the test: very many quotes, blanks inside quotes and
    a date with a ``T`` but no time."""
    values = [
        '1,2022-01-01,2,' + '"a"' * 100_000, '" 1",2022-01-01,2,"COMPLETE "', '1,2022-01-01,2," "',
        "1,2022-01-01T,2,CLOSED", "1,2022-01-01T05:00,2,CLOSED", "1,2022-01-01,2,CLOSED,5,6,7",
    ]
    lines = spark.createDataFrame([("f", n, v) for n, v in enumerate(values)], "batch_file string, line_no long, value string")
    found = {r["line_no"]: r["reason"] for r in feed.order_feed_quarantine(lines).collect()}
    assert found == {2: "empty_status", 3: "bad_order_date", 5: "field_count"}
    rows = {r["line_no"]: r for r in feed.ingest_order_feed(lines).collect()}
    assert rows[1]["order_id"] == 1 and rows[1]["order_status"] == "COMPLETE" and set(rows) == {0, 1, 4}


def test_integers_end_where_the_text_ends(spark):
    table = spark.createDataFrame([("12",), ("12\r",), ("12\n",)], "t string")
    assert [r[0] for r in table.select(lenient_long("t")).collect()] == [12, None, None]
