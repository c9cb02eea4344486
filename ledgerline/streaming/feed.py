"""Continuous ingest of landed CSV order batches.

Each landed file is taken whole, exactly once, in arrival order; the
checkpoint records which files were taken, so a restart continues with the
next file. Rows are classified with the same rules as the batch ingest.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans import feed as plans
from ledgerline.streaming.common import read_batches, start, write_batch


def ingest_order_feed_stream(
    lines: DataFrame,
    staging_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Appends valid rows of each landed file to the staging table and its
    invalid lines to the quarantine table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = plans.classify_feed_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(plans.ingest_order_feed(classified.select("batch_file", "line_no", "value")), staging_path, batch_id)
            write_batch(
                classified.filter(F.col("kind") == "invalid").select("batch_file", "line_no", "value", "reason"),
                quarantine_path,
                batch_id,
            )
        finally:
            classified.unpersist()

    writer = (
    lines.writeStream.foreachBatch(handle)
    )
    return start(writer, checkpoint_path, every)


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """The staged order rows, without the batch folder column."""
    df = read_batches(spark, path)
    return df.drop("batch")
