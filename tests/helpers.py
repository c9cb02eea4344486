"""Comparison helpers: run reference SQL in DuckDB over the same Parquet
tables and compare it with a Spark result, ignoring row order unless asked."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = (
    "shop_orders",
    "order_items",
    "products",
    "categories",
    "departments",
    "order_feed_lines",
    "order_messages",
)


class DuckTables:
    """DuckDB connections with each table of a data folder as a view."""

    def __init__(self):
        self._cons = {}

    def connect(self, data_dir: str):
        if data_dir not in self._cons:
            con = duckdb.connect()
            con.execute("SET TimeZone='UTC'")
            for name in TABLES:
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
            self._cons[data_dir] = con
        return self._cons[data_dir]

    def rows(self, data_dir: str, sql: str) -> list[tuple]:
        return [tuple(r) for r in self.connect(data_dir).execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df) -> list[tuple]:
    return normalize([tuple(r) for r in df.collect()])


def assert_same_rows(spark_df, expected, ordered: bool = False):
    got = spark_rows(spark_df)
    exp = normalize(expected)
    if not ordered:
        got = sorted(got, key=_sort_key)
        exp = sorted(exp, key=_sort_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert _same(g, e), f"{g} != {e}"


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b
