"""Turns raw documents into token ids for training: poor and toxic texts go,
then exact copies and near copies, then sources are mixed and the texts are
encoded. Each stage reads what the one before it has written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, exact_copies, near_copies, ordinal_quality, source_mixing
from ledgerline.llm.queries import document_ratings, tokenizer_file
from ledgerline.sources.tables import read_table
from ledgerline.sources.workspace import fresh_path


def key(docs: DataFrame) -> Column:
    """What tells the documents apart: their id, or a longer digest of id and
    text if some have no id or share one."""
    ids = docs.groupBy("doc_id").count()
    if ids.filter("doc_id is null or count > 1").isEmpty():
        return F.col("doc_id")
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("doc_id", "text")]
    return F.unhex(F.md5(F.concat_ws(":", *parts)))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that reach the top grade with a chance of a half or more."""
    ratings = document_ratings(read_table(spark, folder, "labels"))
    return ordinal_quality.selected(docs, ratings, grade=2, whole=True).filter("kept").select("row.*")


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text. Different texts all stay, also without an
    id or under the same one."""
    kept = exact_copies.exact_copies(docs).filter("kept").select(F.col("doc_id").alias("_kept"), F.col("text_sha256").alias("_kept_text"))
    rows = docs.withColumn("_text", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    same = F.col("doc_id").eqNullSafe(F.col("_kept")) & (F.col("_text") == F.col("_kept_text"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text"]).drop("_text")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares most of its five-word runs."""
    own = key(docs)
    kept = near_copies.near_copies(docs.withColumn("doc_id", own)).filter("kept").select(F.col("doc_id").alias("_kept"))
    rows = docs.withColumn("_key", own)
    return rows.join(kept, F.col("_key") == F.col("_kept"), "left_semi").drop("_key")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources uses them."""
    own = key(docs)
    drawn = source_mixing.mixed(docs.withColumn("doc_id", own)).groupBy(F.col("doc_id").alias("_drawn")).agg(F.max("round").alias("_rounds"))
    joined = docs.withColumn("_key", own).join(drawn, F.col("_key") == F.col("_drawn"))
    return joined.withColumn("_round", F.explode(F.sequence(F.lit(1), "_rounds"))).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, tokenizer_file("word_bpe_49k.json").read_text())


STAGES = [
    ("good_quality", good_quality),
    ("without_exact_copies", without_exact_copies),
    ("without_near_copies", without_near_copies),
    ("mixed_sources", mixed_sources),
    ("encoded", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents. Each stage's result is written
    to the shared checkpoint folder and read again by the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
