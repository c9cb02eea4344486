"""Row filters. Each is one Catalyst predicate, so it is pushed into the
Parquet scan where the column comes straight from a file."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_in(c, values: Iterable) -> Column:
    """Exact, case-sensitive membership; null never matches."""
    return _col(c).isin(list(values))


def not_denied(c, values: Iterable) -> Column:
    """Rows whose value is missing or not one of ``values``.

    Plain SQL ``NOT IN`` would drop missing values; a missing status is
    not a denied one, so those rows stay.
    """
    col = _col(c)
    return col.isNull() | ~col.isin(list(values))


def filter_in(df: DataFrame, c, values: Iterable) -> DataFrame:
    """Keeps rows whose value is exactly one of ``values``."""
    return df.filter(is_in(c, values))


def filter_not_in(df: DataFrame, c, values: Iterable) -> DataFrame:
    """Drops rows whose value is one of ``values``; keeps missing values."""
    return df.filter(not_denied(c, values))


def filter_expr(df: DataFrame, *predicates: str) -> DataFrame:
    """Applies SQL-text predicates one after another (plain SQL null rules)."""
    for predicate in predicates:
        df = df.where(predicate)
    return df


def filter_at_least(df: DataFrame, c, bound) -> DataFrame:
    """Inclusive lower bound; missing values are dropped."""
    return df.filter(_col(c) >= F.lit(bound))


def filter_equals(df: DataFrame, c, value) -> DataFrame:
    """Rows whose key equals ``value``."""
    return df.filter(_col(c) == F.lit(value))


def filter_null(df: DataFrame, c) -> DataFrame:
    """Rows with a missing value; for floating columns NaN counts as missing."""
    col = _col(c)
    dtype = df.select(col).schema.fields[0].dataType.typeName()
    if dtype in ("float", "double"):
        return df.filter(col.isNull() | F.isnan(col))
    return df.filter(col.isNull())
