"""Order status messages against reference SQL and a plain-Python parse."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import messages
from tests.helpers import assert_same_rows

CASES = [
    ("parsed_messages", jobs.parsed_messages, messages.PARSED_MESSAGES_SQL),
    ("latest_order_status", jobs.latest_order_status, messages.LATEST_ORDER_STATUS_SQL),
    ("apply_messages_to_orders", jobs.apply_messages_to_orders, messages.APPLY_MESSAGES_TO_ORDERS_SQL),
    ("message_status_counts", jobs.message_status_counts, messages.STATUS_COUNTS_SQL),
    ("hourly_status_counts", jobs.hourly_status_counts, messages.HOURLY_STATUS_COUNTS_SQL),
    ("late_messages", jobs.late_messages, messages.LATE_MESSAGES_SQL),
    ("status_transitions", jobs.status_transitions, messages.STATUS_TRANSITIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, dataset, name, job, sql):
    assert_same_rows(job(spark, dataset), duck.rows(dataset, sql))


def _python_kind(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint"
    if isinstance(v, float):
        return "double"
    return "string"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_json_schema_matches_python_parse(spark, data_root, name):
    data_dir = f"{data_root}/{name}"
    kinds: dict[str, set] = {}
    for row in pq.read_table(f"{data_dir}/order_messages.parquet").to_pylist():
        try:
            body = json.loads(row["value"])
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        for key, value in body.items():
            seen = kinds.setdefault(key, set())
            if value is not None:
                seen.add(_python_kind(value))
    expected = []
    for key in sorted(kinds):
        seen = kinds[key]
        if seen == {"bigint"}:
            kind = "bigint"
        elif seen and seen <= {"bigint", "double"}:
            kind = "double"
        elif seen == {"boolean"}:
            kind = "boolean"
        else:
            kind = "string"
        expected.append((key, kind))
    assert_same_rows(jobs.describe_order_json_schema(spark, data_dir), expected, ordered=True)


def test_json_valid_order_counts_views(spark, duck, odd):
    result = jobs.json_valid_order_counts(spark, odd, global_view="validOrdersOnce")
    expected = duck.rows(odd, messages.JSON_VALID_ORDER_COUNTS_SQL)
    assert_same_rows(result, expected)
    assert_same_rows(spark.table("localValidOrders"), expected)
    assert_same_rows(spark.table("global_temp.validOrdersOnce"), expected)
    with pytest.raises(Exception):
        jobs.json_valid_order_counts(spark, odd, global_view="validOrdersOnce")


def test_approx_distinct_orders_hourly_close_to_exact(spark, sf001):
    parsed = jobs.parsed_messages(spark, sf001)
    exact = {
        r[0]: r[1]
        for r in parsed.filter("event_time IS NOT NULL AND order_id IS NOT NULL")
        .selectExpr("date_trunc('hour', event_time) AS h", "order_id")
        .groupBy("h")
        .agg(F.count_distinct("order_id"))
        .collect()
    }
    approx = {r[0]: r[1] for r in jobs.approx_distinct_orders_hourly(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for hour, n in exact.items():
        if n < 50:
            assert abs(approx[hour] - n) <= 2
        else:
            assert abs(approx[hour] - n) <= 0.15 * n


def test_json_audit_counts(spark, duck, odd):
    from ledgerline.plans import messages as plans

    msgs = spark.read.parquet(f"{odd}/order_messages.parquet")
    _, audit = plans.json_valid_order_counts(spark, msgs, global_view="auditOnce", local_view="auditLocal")
    before = duck.rows(odd, "SELECT COUNT(*) FROM order_messages")[0][0]
    after = sum(r[1] for r in duck.rows(odd, messages.JSON_VALID_ORDER_COUNTS_SQL))
    assert (audit["rows_before"], audit["rows_after"]) == (before, after)
    assert [f for f, _ in audit["schema"]] == sorted(f for f, _ in audit["schema"])


def test_transitions_over_split_keys_match_sql(spark, duck, odd):
    from ledgerline.plans import messages as plans

    # A bound of one row per key forces every order through the range-sliced path.
    parsed = jobs.parsed_messages(spark, odd)
    assert_same_rows(plans.status_transitions(parsed, max_key_rows=1), duck.rows(odd, messages.STATUS_TRANSITIONS_SQL))


def test_previous_within_key_on_one_huge_key(spark):
    from pyspark.sql import Window

    from ledgerline.operators.ordering import previous_within_key

    # Made-up rows: key 1 holds most rows, so it spans several range slices.
    rows = [(1 if i % 10 else 2 + i % 7, i, f"s{i % 3}") for i in range(5000)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, v string")
    expected = df.withColumn("previous", F.lag("v").over(Window.partitionBy("k").orderBy("t")))
    got = previous_within_key(df, "k", ["t"], "v", max_key_rows=10)
    assert_same_rows(got.select("k", "t", "v", "previous"), [tuple(r) for r in expected.collect()])


def test_a_body_is_one_json_object_and_nothing_else(spark):
    # Made-up bodies: whole objects, then cut, doubled and trailing text.
    good = ['{"order_id": 1}', ' {"a": {"b": [1, "}"]}}\r\n', "{}", '{"a": 1, "a": 2}']
    bad = ['{"order_id": 1} x}', '{"a": 1} {"a": 2}', '{"a": 1},"b": {}', '{"a": 1}}', '{"a": 1', "[{}]", "3", '"{}"', "", " ", '{"a": 1}]']
    df = spark.createDataFrame([(b,) for b in [*good, *bad]], "value string")
    found = {r["value"] for r in df.filter(messages.is_json_object(F.col("value"))).collect()}
    assert found == set(good)
