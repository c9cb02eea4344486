"""Mergeable heavy-hitter summaries (Misra-Gries) for one-pass top-k.

Each task keeps at most ``capacity`` counters for the values it sees, fed
one Arrow batch at a time; the per-task summaries (a few thousand rows
each) are then added up with an ordinary grouped sum. Every reported count
is at most ``N / (capacity + 1)`` below the true count, where N is the
number of rows summarised, and any value occurring more often than that is
guaranteed a counter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def heavy_hitters(df: DataFrame, column: str, capacity: int = 2000) -> DataFrame:
    """Approximate counts of the most frequent non-null integer values of
    ``column``: columns ``value`` and ``count`` (never above the true count,
    at most N / (capacity + 1) below it)."""
    # The task-side functions are closures, so they travel to the Python
    # workers by value and need nothing but pandas there.
    def shrink(counts: pd.Series) -> pd.Series:
        if len(counts) <= capacity:
            return counts
        cut = counts.nlargest(capacity + 1).iloc[-1]
        counts = counts - cut
        return counts[counts > 0]

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            seen = batch[column].astype("int64").value_counts()
            counts = shrink(counts.add(seen, fill_value=0).astype("int64"))
        yield pd.DataFrame({"value": counts.index.astype("int64"), "count": counts.values.astype("int64")})

    schema = StructType([StructField("value", LongType()), StructField("count", LongType())])
    summaries = df.select(column).filter(F.col(column).isNotNull()).mapInPandas(summarize, schema)
    return summaries.groupBy("value").agg(F.sum("count").alias("count"))
