"""Ranks and previous rows of groups that are too large for one task match a
plain window, whatever other columns are kept."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.ordering import previous_within_key, rank_desc_within_group


def many_rows(spark):
    return spark.range(400_000).select(
        (F.col("id") % 3).alias("key"), F.xxhash64("id").alias("at"), F.col("id").alias("value"), F.sha2(F.col("id").cast("string"), 256).alias("extra")
    )


def test_previous_rows(spark):
    found = previous_within_key(many_rows(spark), "key", ["at"], "value", max_key_rows=1000)
    plain = F.lag("value").over(Window.partitionBy("key").orderBy("at"))
    assert found.filter("extra is not null").count() == 400_000
    assert found.withColumn("plain", plain).filter("not (previous <=> plain)").count() == 0


def test_ranks(spark):
    found = rank_desc_within_group(many_rows(spark).withColumn("at", F.col("at") % 5000), "key", "at", max_group_rows=1000)
    plain = F.rank().over(Window.partitionBy("key").orderBy(F.desc("at")))
    assert found.filter("extra is not null").count() == 400_000
    assert found.withColumn("plain", plain).filter("rank != plain").count() == 0
