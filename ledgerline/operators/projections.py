"""Projections: positional splitting, column choice, renaming and casts."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_fields(lines: DataFrame, fields: Mapping[str, int] | Sequence[str], sep: str = ",", column: str = "value") -> DataFrame:
    """Splits each line at every separator, ignoring quotes, and picks
    pieces by 0-based position. ``fields`` maps output names to positions,
    or lists names for positions 0, 1, 2, ...; a missing piece is null."""
    if not isinstance(fields, Mapping):
        fields = {name: i for i, name in enumerate(fields)}
    parts = lines.select(F.split(F.col(column), re.escape(sep)).alias("_parts"))
    return parts.select(*[F.get(F.col("_parts"), i).alias(name) for name, i in fields.items()])


def project(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Keeps the given columns or expressions."""
    return df.select(*cols)


def rename_columns(df: DataFrame, names: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Renames every column by position (a list) or some by name (a mapping)."""
    if isinstance(names, Mapping):
        return df.withColumnsRenamed(dict(names))
    return df.toDF(*names)


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Converts columns to the given types. A value that does not convert
    becomes null, or raises when ``strict``."""
    def convert(name: str, type_name: str) -> Column:
        col = F.col(name)
        return col.cast(type_name) if strict else col.try_cast(type_name)

    return df.withColumns({name: convert(name, t) for name, t in types.items()})
