"""Near-duplicate documents by an inverted join over MinHash coordinates.

A document's set holds its distinct word shingles. Under a random hash
function, two sets have the same smallest hash with a chance equal to their
Jaccard similarity. Each of ``COORDINATES`` coordinates joins the smallest
hashes of ``JOINED`` functions, so that documents with a few common phrases
hardly ever agree in one, while similar documents agree in at least
``least_matches`` of them. Documents are posted under coordinate-value pairs:

- Prefix: a pair of documents with enough agreements still has one among any
  ``COORDINATES - least_matches + 1`` coordinates, so each document is posted
  only under that many, its rarest. Values that many documents hold by
  chance are left out that way.
- Skip: each posting list has one centre, the document that agrees with most
  others and so has most in common with its group, and a document is first
  compared with the centre it meets most often. Groups found so far are merged and
  skipped, and what is left is compared with all its centres. Only documents that are still
  apart are compared with each other, so a list of thousands of copies costs
  one comparison each, not one for every pair. A parity sketch, one bit for
  each of ``CLASSES`` classes of shingles, gives the least number of shingles
  in which two sets differ, which rules out most pairs beforehand.

Pairs with enough agreements are confirmed on the full shingle sets, and
confirmed links are followed to connected groups. Documents with equal sets
are reduced to one beforehand.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import FORGET, Memo, map_slices, words_of
from ledgerline.operators.graph import checkpointed, connected_components

COORDINATES, JOINED = 24, 3
#: Chance that a pair of documents at the threshold itself is not compared.
MISS = 2e-5
STAR_ROUNDS = 2
CLASSES = 1024

_random = np.random.default_rng(5)
XOR = _random.integers(0, 2**64, (COORDINATES * JOINED, 1), np.uint64)
ODD = _random.integers(0, 2**64, (COORDINATES * JOINED, 1), np.uint64) | np.uint64(1)
PLACES = np.arange(1, COORDINATES + 1, dtype=np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)

word_hash = Memo(xxhash.xxh3_64_intdigest, 200_000)
FORGET[__name__] = word_hash.clear


def least_matches(similarity: float, coordinates: int = COORDINATES, miss: float = MISS) -> int:
    """Agreements that a pair of this similarity has, but for ``miss``."""
    below, agree = 0.0, similarity**JOINED
    for n in range(coordinates + 1):
        below += math.comb(coordinates, n) * agree**n * (1 - agree) ** (coordinates - n)
        if below > miss:
            return max(1, n)
    return coordinates


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a document's shingles."""
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(word_hash.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    count = len(words) - width + 1
    mixed = np.full(count, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i : i + count]) * STEP
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def coordinates_of(hashes: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each coordinate: its number and the smallest values
    under its hash functions."""
    least = np.full(COORDINATES * JOINED, 2**32 - 1, np.uint64)
    for at in range(0, len(hashes), 16384):
        values = ((hashes[at : at + 16384] ^ XOR) * ODD) >> np.uint64(32)
        least = np.minimum(least, values.min(axis=1))
    mixed = PLACES
    for column in least.reshape(COORDINATES, JOINED).T:
        mixed = (mixed ^ column) * STEP
        mixed ^= mixed >> np.uint64(31)
    return mixed.astype(np.int64)


def parities(hashes: np.ndarray) -> np.ndarray:
    """Whether each class has an odd number of the shingles, as packed bits."""
    odd = np.bincount((hashes >> np.uint64(20)).astype(np.int64) % CLASSES, minlength=CLASSES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets), ``keys``
    (the MinHash coordinates) and ``parity`` (of the classes) of every row."""

    def work(rows: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_hashes(words_of(t), width) for t in rows.column("text").to_pylist()]
        return pa.record_batch(
            [
                rows.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                pa.array([coordinates_of(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                pa.array([parities(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "set_id", "keys", "parity"],
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_slices(docs.select("doc_id", F.col("text").cast("binary").alias("text")), work, f"doc_id {kind}, n_shingles long, set_id binary, keys array<long>, parity array<long>")


def postings(sets: DataFrame, matches: int) -> DataFrame:
    """``key``, ``id``: each set under its rarest coordinates, as many as a
    similar set cannot all miss. Values that no other set has are dropped.
    ``met`` counts the agreements of the set with others in all coordinates."""
    every = sets.select("id", F.explode("sketch.keys").alias("key"))
    shared = every.groupBy("key").count().filter("count > 1")
    held = every.join(shared, "key").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("count", "key"))).alias("held"))
    prefix = F.slice("held", F.lit(1), F.greatest(F.size("held") - matches + 1, F.lit(0)))
    met = F.aggregate("held", F.lit(0).cast("long"), lambda total, one: total + one["count"])
    return held.select("id", met.alias("met"), F.explode(prefix).alias("held")).select("held.key", "id", "met")


def may_be_similar(left: str, right: str, percent: int) -> Column:
    """False only for sets that differ in too many shingles: each class with
    an odd number of shingles in just one of the two holds a difference."""
    apart = sum(F.bit_count(F.col(f"{left}.parity")[i].bitwiseXOR(F.col(f"{right}.parity")[i])) for i in range(CLASSES // 64))
    return apart * (100 + percent) <= (F.col(f"{left}.size") + F.col(f"{right}.size")) * (100 - percent)


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets overlap by ``percent``."""

    def shingles(text: bytes) -> set:
        words = words_of(text)
        return set(zip(*(words[i:] for i in range(min(width, len(words))))))

    def similar(rows: pa.RecordBatch) -> pa.RecordBatch:
        keep, last, right = [], None, set()
        for left, text in zip(rows.column("left").to_pylist(), rows.column("right").to_pylist()):
            if text != last:
                last, right = text, shingles(text)
            one = shingles(left)
            both = len(one & right)
            keep.append(100 * both >= percent * (len(one) + len(right) - both))
        return rows.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    joined = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b").select("a", "b", "left", "right")
    return map_slices(joined, similar, f"a {kind}, b {kind}")


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` that can be reached over links,
    its own included) and ``kept`` (it is that document).

    Two documents are linked when their sets of ``width``-word shingles have
    a Jaccard similarity of ``percent`` or more. Words are lower-cased (A-Z)
    and end at ASCII white space; a shorter text is one shingle. Null, empty
    and blank texts have no shingles and are linked with nothing. Rows with
    one ``doc_id`` count as one document; rows without one stand alone.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    matches = least_matches(percent / 100)
    every = checkpointed(signatures(docs, width))
    known = every.filter("n_shingles > 0 and doc_id is not null")
    sets = known.groupBy("set_id").agg(F.min("doc_id").alias("id"), F.first(F.struct("keys", "parity", F.col("n_shingles").alias("size"))).alias("sketch"))
    posted = checkpointed(postings(sets, matches))
    lists = posted.groupBy("key").count().filter("count > 1")
    posted = posted.join(lists.select("key"), "key", "left_semi")
    ids = posted.select(F.col("id").alias("doc_id")).distinct()
    texts = checkpointed(docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(ids, "doc_id", "left_semi"))
    sketches = sets.select("id", "sketch")

    def apart(labels: DataFrame | None) -> DataFrame:
        if labels is None:
            return posted.withColumn("label", F.col("id"))
        found = posted.join(labels, posted["id"] == labels["node"], "left")
        return found.select("key", "id", "met", F.coalesce("component", "id").alias("label"))

    def linked(pairs: DataFrame) -> DataFrame:
        agree = (
            pairs.distinct().join(sketches.toDF("a", "_a"), "a").join(sketches.toDF("b", "_b"), "b")
            .filter(may_be_similar("_a", "_b", percent) & (F.size(F.array_intersect("_a.keys", "_b.keys")) >= matches)).select("a", "b")
        )
        return checkpointed(confirmed(agree, texts, width, percent))

    links, labels = None, None
    for turn in range(STAR_ROUNDS + 1):
        members = apart(labels)
        if turn < STAR_ROUNDS:
            order = F.struct(-F.col("met"), "id") if turn == 0 else F.xxhash64("id", F.lit(turn))
            centres = members.groupBy("key").agg(F.min_by(F.struct("id", "label"), order).alias("centre"), F.min("label").alias("low"), F.max("label").alias("high"))
            met = members.join(centres.filter("low < high"), "key").filter("label != centre.label")
            met = met.groupBy("id", F.col("centre.id").alias("other")).count()
            if turn == 0:  # one comparison settles most documents of a group
                met = met.groupBy("id").agg(F.max_by("other", F.struct("count", "other")).alias("other"))
            pairs = met.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))
        else:
            mixed = members.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
            members = members.join(mixed.select("key"), "key", "left_semi")
            members = checkpointed(members.join(sketches, "id").select("key", "id", "label", F.struct("sketch.parity", "sketch.size").alias("one")))
            other = members.toDF("key", "_id", "_label", "other")
            near = members.join(other, "key").filter("id < _id and label != _label").filter(may_be_similar("one", "other", percent))
            pairs = near.select(F.col("id").alias("a"), F.col("_id").alias("b"))
        new = linked(pairs)
        if links is None or not new.isEmpty():
            links = new if links is None else links.unionByName(new)
            labels = connected_components(links.toDF("src", "dst"))

    own = known.groupBy("set_id").agg(F.min("doc_id").alias("_id"))
    groups = own.join(labels, own["_id"] == labels["node"], "left").select("set_id", F.coalesce("component", "_id").alias("component"))
    found = every.join(groups, "set_id", "left")
    return found.select(
        "doc_id",
        "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
