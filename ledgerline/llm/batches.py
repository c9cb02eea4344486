"""Runs a Python function over documents inside Spark tasks, about a megabyte
of text at a time, so that long documents never pile up in a worker."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

#: By module, what empties the cache that it keeps in a worker between tasks.
FORGET: dict[str, Callable[[], None]] = {}


def forget_others(module: str) -> None:
    """Empties the caches that other operators have left in this worker. It
    outlives their tasks, and their caches would add up."""
    for name, forget in FORGET.items():
        if name != module:
            forget()
    pa.default_memory_pool().release_unused()


def map_slices(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: StructType | str) -> DataFrame:
    """``work`` applied to slices of ``df``'s rows. The last column must be
    the text (string or binary); a slice ends where it passes
    ``SLICE_BYTES`` of it."""

    module = work.__module__

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others(module)
        for batch in batches:
            for part in sliced(batch):
                yield work(part)

    return df.mapInArrow(run, schema)


def sliced(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch by the size of its last column."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False)
    bins = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    starts = [0, *(np.flatnonzero(np.diff(bins)) + 1).tolist(), batch.num_rows]
    for a, b in zip(starts, starts[1:]):
        yield batch.slice(a, b - a)


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-case (A-Z only) words between ASCII white space."""
    return (text or b"").lower().split()


class Memo(dict):
    """A dict that computes missing values and starts afresh when full, so a
    long-lived worker stays within its memory."""

    def __init__(self, compute: Callable, most: int):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value
