"""Runs each operator over the tables of a folder: ``(spark, folder)`` to a
DataFrame. Tokenizer files are read from the folder that the environment
variable ``TOKENIZER_DIR`` names."""

from __future__ import annotations

import os
from math import log
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import balanced_shards, bpe, conversation_repair, exact_copies, lattice_scores, near_copies, one_bit_search, ordinal_quality, repeated_passages, secrets, source_divergence, source_mixing, token_counts
from ledgerline.sources.tables import read_table


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def piece_scores(path: Path) -> dict[str, float]:
    """Log-scores of a SentencePiece vocabulary's pieces. A BPE model holds
    ranks, not probabilities; there, frequency is taken to fall with rank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=str(path))
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {model.id_to_piece(i).replace("▁", ""): -log(2 - model.get_score(i)) for i in plain}


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability, learned from nine tenths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    return lattice_scores.lattice_scores(read_table(spark, folder, "documents"), piece_scores(tokenizer_file("piece_bpe_32k.model")), held_out)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json").read_text())


def document_ratings(labels: DataFrame) -> DataFrame:
    """Grades from labels: 0 for toxic, 1 for other poor, 2 for good texts."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected grade, and whether it is good enough."""
    ratings = document_ratings(read_table(spark, folder, "labels"))
    return ordinal_quality.selected(read_table(spark, folder, "documents"), ratings, grade=2)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_copies.near_copies(read_table(spark, folder, "documents"), width=2)


def document_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text."""
    return exact_copies.exact_copies(read_table(spark, folder, "documents"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A training mix of all sources, none repeated more than twice."""
    return source_mixing.mixed(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by place."""
    return secrets.secret_report(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return one_bit_search.nearest(vectors.filter("vec_id % 50 = 0"), vectors)


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that an earlier document already holds."""
    return repeated_passages.repeated_passages(read_table(spark, folder, "documents"))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids and decoded text, as hashes."""
    return bpe.round_trip(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json").read_text())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it: sixteen shards of equally many
    documents, equal texts together as far as they fit."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    placed = balanced_shards.balanced_shards(rows, "digest", shards=16)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far sources of one language differ in their words, and by which."""
    return source_divergence.source_divergence(read_table(spark, folder, "documents"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, its text as a hash."""
    found = conversation_repair.repaired_conversations(turns, conversations)
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return found.withColumn("repaired", F.sha2(F.concat_ws("\n", lines), 256)).withColumnRenamed("repaired", "repaired_sha256")
