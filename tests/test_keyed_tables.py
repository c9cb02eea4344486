"""Tables updated by key, and streams that keep such tables."""

from __future__ import annotations

import datetime
import json
import uuid

import pytest

from ledgerline.schemas import ORDER_MESSAGES
from ledgerline.sources import keyed


def _name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:8]}"


def test_changed_keys_are_replaced_and_the_rest_stays(spark, scratch):
    table = _name("keyed")
    folder = f"{scratch}/{table}"
    keyed.create_keyed_table(spark, table, "k BIGINT, v STRING", folder, buckets=4)

    def replace(keys, rows):
        changed = spark.createDataFrame([(k,) for k in keys], "k long")
        keyed.replace_keys(spark, table, "k", changed, spark.createDataFrame(rows, "k long, v string"), folder)
        return sorted(map(tuple, keyed.read_keyed_table(spark, table).collect()))

    assert replace(range(20), [(k, "a") for k in range(20)]) == [(k, "a") for k in range(20)]
    for _ in range(2):
        assert replace([3, 4, 50], [(3, "b"), (3, "c"), (50, "d")]) == [(0, "a"), (1, "a"), (2, "a"), (3, "b"), (3, "c"), *((k, "a") for k in range(5, 20)), (50, "d")]
    assert replace([], []) and replace([*range(20), 50], []) == []


def _messages(spark, path, rows):
    """Lands messages made up for the test: (id, order, status, hour)."""
    day = datetime.datetime(2023, 5, 1)
    made = []
    for number, order, status, hour in rows:
        event = day + datetime.timedelta(hours=hour)
        made.append((number, event, json.dumps({"order_id": order, "order_status": status, "event_time": event.isoformat() + "Z"})))
    spark.createDataFrame(made, ORDER_MESSAGES).coalesce(1).write.mode("append").parquet(path)
