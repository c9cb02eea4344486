"""Removes passages that earlier documents already hold.

A document is cut into units: its lines, and long lines further at words
that the text itself picks (a word pair whose hash is the smallest among its
neighbours), so a passage pasted into the middle of a line is cut the same
way wherever it stands. A line that is cut is also a unit as a whole. Units
are compared by a digest of their lower-case words. Over the whole corpus, the
earliest occurrence of each digest stays. Later occurrences of a whole line
are removed however short it is, and so are repeated paragraphs, line by line.
Parts of lines are removed where runs of later occurrences make up a passage
of ``min_words`` or more. Offsets are those of the original text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_slices
from ledgerline.llm.near_copies import STEP, word_hash

#: A unit starts where a word pair has the smallest hash of so many pairs on either side.
REACH = 4
MIN_WORDS = 16

UNITS = "array<struct<digest:long,start:int,end:int,at:int,words:int,line:boolean>>"


def digests(hashes: np.ndarray, starts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One digest for each run of words, from their hashes and places in it."""
    place = (np.arange(len(hashes)) - np.repeat(starts, words)).astype(np.uint64)
    mixed = (hashes + place * STEP) * (STEP ^ (place << np.uint64(1)))
    mixed ^= mixed >> np.uint64(32)
    return np.add.reduceat(mixed * STEP, starts).astype(np.int64)


def cut(text: bytes) -> tuple[np.ndarray, ...]:
    """Digest, start, end (code points), first word, number of words, and
    whether it is a whole line, of each unit. Where a line is cut depends on
    nothing outside it."""
    letters = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], (letters > 32) | ((letters < 9) | (letters > 13)) & (letters < 32), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    n = len(edges)
    if not n:
        return (np.empty(0, np.int64),) * 6
    hashes = np.fromiter(map(word_hash.__getitem__, text.lower().split()), np.uint64, n)
    hashes ^= hashes >> np.uint64(31)
    opens = np.append(True, np.diff(np.searchsorted(np.flatnonzero(letters == 10), edges[:, 0])) > 0)
    after = np.where(np.append(opens[1:], True), np.uint64(0), np.append(hashes[1:], np.uint64(0)))
    pairs = ((hashes * STEP) ^ after) * STEP
    spot = np.arange(n) + REACH * np.cumsum(opens)
    padded = np.zeros(spot[-1] + REACH + 1, np.uint64)
    padded[spot] = pairs
    first = np.ones(n, bool)
    for i in range(1, REACH + 1):
        first &= (pairs < padded[spot - i]) & (pairs <= padded[spot + i])
    starts, lines = np.flatnonzero(first | opens), np.flatnonzero(opens)
    words, line_words = np.diff(np.append(starts, n)), np.diff(np.append(lines, n))
    whole = opens[starts] & np.append(opens[starts[1:]], True)
    found = digests(hashes, starts, words)
    if not whole.all():
        more = ~np.isin(lines, starts[whole], assume_unique=True)
        found = np.append(found, digests(hashes, lines, line_words)[more])
        starts, words = np.append(starts, lines[more]), np.append(words, line_words[more])
        whole = np.append(whole, np.ones(more.sum(), bool))
    points = np.append(0, np.cumsum((letters & 0xC0) != 0x80))
    return found, points[edges[starts, 0]], points[edges[starts + words - 1, 1]], starts, words, whole


def units(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its ``units`` for every row."""

    def work(rows: pa.RecordBatch) -> pa.RecordBatch:
        cuts = [cut(t or b"") for t in rows.column("text").to_pylist()]
        offsets = np.cumsum([0, *(len(c[0]) for c in cuts)])
        whole = [np.concatenate(c) for c in zip(*cuts)]
        kinds = ("digest", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("at", pa.int32()), ("words", pa.int32()), ("line", pa.bool_())
        flat = pa.StructArray.from_arrays([pa.array(w).cast(k) for w, (_, k) in zip(whole, kinds)], [n for n, _ in kinds])
        return pa.record_batch([rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)], ["doc_id", "units"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_slices(docs.select("doc_id", F.col("text").cast("binary").alias("text")), work, f"doc_id {kind}, units {UNITS}")


def in_runs(spans: DataFrame) -> DataFrame:
    """``spans`` with ``run``, a number shared by those of a document that
    overlap or follow each other without a word between."""
    order = Window.partitionBy("doc_id").orderBy("at", F.desc("words"))
    reached = F.max(F.col("at") + F.col("words")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("at") <= reached, 0).otherwise(1)
    return spans.withColumn("opens", opens).withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("opens")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The passages to remove: ``doc_id``, ``start`` and ``end`` (code points
    of the original text, the end exclusive), ``words``, and ``kept_id``, the
    document that holds the passage's first unit and keeps it. Passages are
    whole lines of any length, or have ``min_words`` or more.

    The smallest ``doc_id`` keeps a passage, and within one document the
    first place. Rows that share a ``doc_id`` count as one document; those
    without one are left alone. Null and empty texts have no passages. Other
    columns are ignored.
    """
    every = units(docs.filter("doc_id is not null")).select("doc_id", F.explode("units").alias("u")).select("doc_id", "u.*")
    place = F.struct("doc_id", "at")
    earliest = (
        every.groupBy("digest")
        .agg(F.min(place).alias("kept"), F.min(F.when(F.col("line"), place)).alias("kept_line"), F.count(F.lit(1)).alias("times"))
        .filter("times > 1")
    )
    later = (
        every.join(earliest, "digest").filter(place > F.col("kept"))
        .withColumn("line", F.col("line") & (place > F.col("kept_line")))
        .select("doc_id", "at", "words", "start", "end", "line", F.col("kept.doc_id").alias("kept_id"))
        .dropDuplicates(["doc_id", "at", "words", "start", "end", "line"])
    )
    whole = Window.partitionBy("doc_id", "run")
    length = F.max(F.col("at") + F.col("words")) - F.min("at")
    long = F.max(F.col("at") + F.col("words")).over(whole) - F.min("at").over(whole) >= min_words
    removed = in_runs(later).withColumn("long", long).filter("long or line").drop("run", "long")
    return (
        in_runs(removed).groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), length.cast("long").alias("words"), F.min_by("kept_id", F.struct("at", -F.col("words"))).alias("kept_id"))
        .drop("run")
    )


def without_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the remaining text in ``text`` and the removed spans of
    the original in ``removed`` (null where nothing was removed)."""
    removed = repeated_passages(docs, min_words).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed"))
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = F.aggregate(
        "removed",
        state,
        lambda kept, cut: F.struct(
            F.greatest(kept["at"], cut["end"]).alias("at"),
            F.concat(kept["text"], F.substring("text", kept["at"] + 1, F.greatest(cut["start"] - kept["at"], F.lit(0)))).alias("text"),
        ),
        lambda kept: F.concat(kept["text"], F.substring("text", kept["at"] + 1, F.length("text"))),
    )
    joined = docs.drop("removed").join(removed, "doc_id", "left")
    return joined.withColumn("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(rest)).select(*docs.drop("removed").columns, "removed")
