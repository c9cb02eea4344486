"""Salted joins give the same rows as plain joins, with the hot key spread."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.operators.skew import hot_keys, salted_join
from tests.helpers import assert_same_rows


def test_hot_keys_find_a_planted_hot_key(spark):
    # Made-up facts: key 7 holds half of all rows.
    facts = spark.range(0, 40000).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("k"))
    assert hot_keys(facts, "k", sample_rows=8000) == [7]


def test_salted_join_matches_plain_join(spark):
    facts = spark.range(0, 20000).select(
        F.col("id").alias("row"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.col("id") % 50).alias("k"),
    )
    dim = spark.range(0, 40).select(F.col("id").alias("dk"), (F.col("id") * 10).alias("attr"))
    for how in ("inner", "left"):
        plain = facts.join(dim, facts["k"] == dim["dk"], how)
        salted = salted_join(facts, dim, "k", "dk", how=how, hot=[7], salts=8)
        assert_same_rows(salted, [tuple(r) for r in plain.collect()])


def test_hot_rows_spread_over_tasks(spark):
    # Force a shuffled join so the spread of the hot key is visible.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        facts = spark.range(0, 8000).select(F.col("id").alias("row"), F.lit(7).alias("k"))
        dim = spark.createDataFrame([(7, "x")], "dk bigint, attr string")
        salted = salted_join(facts, dim, "k", "dk", how="inner", hot=[7], salts=8)
        per_task = salted.groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert len(per_task) > 1
        assert sum(r["count"] for r in per_task) == 8000
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_dimension_join_both_strategies_agree(spark):
    from ledgerline.operators.skew import dimension_join

    facts = spark.range(0, 5000).select(F.col("id").alias("row"), (F.col("id") % 3 * 7).alias("k"))
    dim = spark.range(0, 30).select(F.col("id").alias("dk"), (F.col("id") * 2).alias("attr"))
    small = dimension_join(facts, dim, "k", "dk", "left")
    large = dimension_join(facts, dim, "k", "dk", "left", max_broadcast_rows=10)
    assert_same_rows(large, [tuple(r) for r in small.collect()])
    plan = small._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_rank_within_group_matches_sql_rank(spark):
    from pyspark.sql import Window

    from ledgerline.operators.ordering import rank_desc_within_group

    # Made-up values: one large group with ties and nulls, small groups, a null group.
    rows = []
    for i in range(3000):
        g = 1 if i % 4 else (None if i % 8 == 0 else 2 + i % 3)
        v = None if i % 97 == 0 else (i * 37) % 500
        rows.append((i, g, v))
    df = spark.createDataFrame(rows, "id bigint, g bigint, v bigint")
    expected = df.withColumn(
        "rank", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())).cast("int")
    )
    rows = [tuple(r) for r in expected.collect()]
    got = rank_desc_within_group(df, "g", "v", buckets=16, max_group_rows=100).select("id", "g", "v", "rank")
    assert_same_rows(got, rows)
    plain = rank_desc_within_group(df, "g", "v").select("id", "g", "v", "rank")
    assert_same_rows(plain, rows)


def test_salts_and_bar_follow_partition_count():
    from ledgerline.operators.skew import salts_for, share_bar

    assert share_bar(8) == 0.01
    assert share_bar(4000) == 0.001
    assert salts_for(0.33, 4000) == 2640
    assert salts_for(0.02, 8) == 8
    assert salts_for(0.9, 100_000) == 4096


def test_hot_key_shares_estimate_the_share(spark):
    from ledgerline.operators.skew import hot_key_shares

    # Made-up facts: key 7 holds a third of the rows.
    facts = spark.range(0, 30000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("k"))
    shares = hot_key_shares(facts, "k", sample_rows=30000)
    assert list(shares) == [7] and abs(shares[7] - 1 / 3) < 0.02
