"""Joins.

Spark chooses the physical join at run time: a broadcast hash join when
adaptive execution measures one side under
``spark.sql.autoBroadcastJoinThreshold``, otherwise a sort-merge join with
skewed partitions split by adaptive skew handling. ``attach_lookup`` is
for fixed-size lookup tables only and broadcasts them unconditionally.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def inner_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Matching pairs; repeated keys multiply."""
    return left.join(right, on, "inner")


def left_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Matching pairs plus unmatched left rows padded with nulls."""
    return left.join(right, on, "left")


def anti_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Left rows without any match; a true anti join, so right rows with
    missing measures still count as matches."""
    return left.join(right, on, "left_anti")


def semi_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Left rows with at least one match, each kept once."""
    return left.join(right, on, "left_semi")


def join_aggregate(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    aggs: Sequence[Column],
    dim_key: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Aggregates the facts per key first, then attaches dimension columns.

    Aggregating before the join means the join sees one row per key, and
    a hot key is pre-combined on the map side instead of being shuffled
    row by row.
    """
    summary = facts.groupBy(key).agg(*aggs)
    dim_key = dim_key or key
    if dim_key == key:
        return summary.join(dim, key, how)
    return summary.join(dim, summary[key] == dim[dim_key], how).drop(dim[dim_key])


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Joins two summaries on every column name they share, each of which
    appears once. Missing values match each other, so the group of rows without
    a key meets its counterpart."""
    shared = [c for c in left.columns if c in right.columns]
    if not shared:
        raise ValueError("natural_join needs at least one shared column")
    other = right.withColumnsRenamed({c: f"_right_{c}" for c in shared})
    same = reduce(and_, (left[c].eqNullSafe(other[f"_right_{c}"]) for c in shared))
    joined = left.join(other, same, how)
    # in an outer join a key may come from either side
    keys = [F.coalesce(c, f"_right_{c}").alias(c) if f"_right_{c}" in joined.columns else F.col(c) for c in shared]
    return joined.select(*keys, *[c for c in joined.columns if c not in shared and c.removeprefix("_right_") not in shared])


def attach_lookup(
    df: DataFrame, lookup: DataFrame, on: Column | str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Joins a fixed-size lookup table (categories, departments) by
    broadcasting it; its size does not grow with the data."""
    return df.join(F.broadcast(lookup), on, how)

