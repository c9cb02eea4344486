"""Exact duplicates found by naming blocks of text with integers.

Each text is cut into blocks of a fixed size. The distinct blocks are sorted
and numbered, so equal blocks, and only those, share a name. Then names of
adjacent blocks are paired and the distinct pairs are named in the same way,
until one name is left for each text. Two texts are equal exactly when they
end, after equally many levels, with the same name: no hash decides.

Everything is a DataFrame expression. Blocks are reduced to their distinct
values inside each task before they are shuffled, and the few most frequent
values, which would each fill a task, are joined by broadcast instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.graph import checkpointed

BLOCK_BYTES = 16384
#: The most frequent values that are broadcast; any other value then holds less than this fraction of the rows.
FREQUENT_VALUES = 1000
FREQUENT_FROM = 64

ROW = ["doc_id", "digest"]


def named(rows: DataFrame, value: Column) -> DataFrame:
    """``rows`` with ``name``: a bigint for each distinct ``value``, numbered
    in sorted order (frequent values from -1 downwards)."""
    rows = rows.withColumn("_value", value)
    frequent = (
        rows.groupBy(F.xxhash64("_value").alias("_hash")).count()
        .filter(F.col("count") >= FREQUENT_FROM)
        .orderBy(F.desc("count"), "_hash").limit(FREQUENT_VALUES).collect()
    )
    often = F.xxhash64("_value").isin([r["_hash"] for r in frequent])
    numbered = (
        rows.filter(~often).select(F.col("_value").alias("_key")).distinct()
        .sortWithinPartitions("_key").withColumn("name", F.monotonically_increasing_id())
    )
    rare = rows.filter(~often).join(numbered, F.col("_value") == F.col("_key")).drop("_value", "_key")
    if not frequent:
        return rare
    top = rows.filter(often).select(F.col("_value").alias("_key")).distinct()
    listed = top.agg(F.posexplode(F.array_sort(F.collect_list("_key"))).alias("_at", "_key"))
    listed = listed.select("_key", (-1 - F.col("_at")).cast("bigint").alias("name"))
    common = rows.filter(often).join(F.broadcast(listed), F.col("_value") == F.col("_key")).drop("_value", "_key")
    return rare.unionByName(common)


def text_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per distinct (``doc_id``, text): ``digest`` (SHA-256 of the
    text), how many ``copies`` of the row there are, and the text's identity
    ``level`` and ``name``."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), (F.octet_length("_text") - 1).cast("int")), F.lit(block_bytes))
    blocks = (
        docs.select("doc_id", text.alias("_text"))
        .select("doc_id", F.unhex(F.sha2("_text", 256)).alias("digest"), F.posexplode(F.transform(starts, lambda at: F.substring("_text", at + 1, F.lit(block_bytes)))).alias("pos", "block"))
    )
    level = 0
    left = checkpointed(
        named(blocks, F.col("block")).groupBy(*ROW, "pos").agg(F.count(F.lit(1)).alias("copies"), F.min("name").alias("name"))
    )
    most = left.agg(F.max("pos")).first()[0] or 0
    multi = left.filter("pos > 0").select(*ROW).distinct()
    same = F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.digest") == F.col("b.digest"))
    done = left.alias("a").join(multi.alias("b"), same, "left_anti").select(*ROW, "copies", F.lit(0).alias("level"), "name")
    left = left.alias("a").join(multi.alias("b"), same, "left_semi")
    while most > 0:
        level, most = level + 1, most // 2
        at = F.when(F.col("pos") % 2 == 0, F.col("name")), F.when(F.col("pos") % 2 == 1, F.col("name"))
        pairs = left.groupBy(*ROW, F.floor(F.col("pos") / 2).cast("int").alias("pos")).agg(
            F.max("copies").alias("copies"), F.struct(F.max(at[0]).alias("left"), F.max(at[1]).alias("right")).alias("pair")
        )
        left = checkpointed(named(pairs, F.col("pair")).drop("pair"))
    return done.unionByName(left.select(*ROW, "copies", F.lit(level).alias("level"), "name"))


def exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``keep_id`` (the largest
    ``doc_id`` among rows of equal text), ``group_size`` (rows in that
    group), ``kept`` and ``text_sha256``.

    A null text counts as empty. A null ``doc_id`` stays only if its whole
    group has none. Of rows that repeat both id and text, one stays. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    names = text_names(docs, block_bytes)
    identity = F.struct("level", "name")
    groups = names.groupBy(identity.alias("_group")).agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    joined = names.join(groups, identity == F.col("_group"))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
