"""Missing keys, very long lines, very large ids, and repeated samples."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators import joins
from ledgerline.operators.sketches import heavy_hitters
from ledgerline.operators.skew import dimension_join, fits_broadcast, salted_join
from ledgerline.plans import feed, messages


def test_quoted_fields_and_a_line_with_a_million_commas(spark):
    fields = {
        '1,2021-02-03,5,"ON_HOLD, LATE"': ["1", "2021-02-03", "5", "ON_HOLD, LATE"],
        '1,2021-02-03,, "say ""no"", then go"': ["1", "2021-02-03", "", 'say "no", then go'],
        ",,,": ["", "", "", ""],
        '1,2021-02-03,5,6" board': ["1", "2021-02-03", "5", '6" board'],
    }
    lines = [("f", n, line) for n, line in enumerate(fields)] + [("f", 90, '"' + "," * 1_000_000 + '",x' * 3), ("f", 91, '","' * 400_000), ("f", 92, "," * 1_000_000)]
    start = time.monotonic()
    found = {r["line_no"]: r for r in feed.classify_feed_lines(spark.createDataFrame(lines, "batch_file string, line_no int, value string")).collect()}
    assert time.monotonic() - start < 30
    for n, want in enumerate(fields.values()):
        assert [found[n][f"_f{i}"] for i in range(1, 5)] == want and found[n]["_n"] == 4
    assert found[92]["reason"] == "field_count"


def test_missing_keys_match_in_a_natural_join_only(spark):
    one = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "k string, x int")
    other = spark.createDataFrame([("a", 10), (None, 20), ("c", 30)], "k string, y int")
    assert sorted(map(tuple, joins.natural_join(one, other).collect()), key=str) == [("a", 1, 10), (None, 2, 20)]
    outer = joins.natural_join(one, other, "full")
    assert outer.columns == ["k", "x", "y"] and {tuple(r) for r in outer.collect()} == {("a", 1, 10), (None, 2, 20), ("b", 3, None), ("c", None, 30)}
    assert joins.inner_join(one, other, "k").count() == 1


def test_rows_without_a_key_are_spread(spark):
    facts = spark.range(9000).select(F.when(F.col("id") % 3 == 0, F.col("id") % 7).alias("k"), "id")
    dim = spark.range(5).select(F.col("id").alias("dk"), (F.col("id") * 10).alias("v"))
    plain = sorted(map(tuple, facts.join(dim, facts["k"] == dim["dk"], "left").collect()), key=str)
    joined = salted_join(facts, dim, "k", "dk", "left", hot=[0], salts=16)
    assert sorted(map(tuple, joined.collect()), key=str) == plain
    largest = dimension_join(facts, dim, "k", "dk", max_broadcast_rows=1)
    assert sorted(map(tuple, largest.collect()), key=str) == plain


def test_a_few_rows_of_long_text_are_not_broadcast(spark):
    texts = spark.createDataFrame([(1, "x" * 1000), (2, None)], "id long, t string")
    assert fits_broadcast(texts) and not fits_broadcast(texts, max_bytes=1000) and not fits_broadcast(texts, max_rows=1)
    assert fits_broadcast(texts.filter("false"))


def test_large_ids_stay_apart_beside_missing_ones(spark):
    ids = [2**60, 2**60 + 1, None] * 50
    found = {r["value"]: r["count"] for r in heavy_hitters(spark.createDataFrame([(i,) for i in ids], "id long").coalesce(1), "id").collect()}
    assert found == {2**60: 50, 2**60 + 1: 50}


def test_text_after_a_body_is_no_part_of_it(spark):
    bodies = ['{"a":1}', ' {"a":1}\n', '{"a":1} x', '{"a":1},"end of body":0} x', '{"a":1', "[1]", "1", ""]
    table = spark.createDataFrame([(b,) for b in bodies], "value string")
    assert [r[0] for r in table.select(messages.is_json_object(F.col("value"))).collect()] == [True, True, *[False] * 6]


def test_a_seed_gives_one_sample_however_files_are_split(spark, sf001):
    found = []
    for size in ("64k", "128m"):
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(sorted(map(tuple, jobs.sampled_revenue_by_status(spark, sf001, seed=3).collect()), key=str))
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1] and found[0]
