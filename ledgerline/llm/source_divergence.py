"""Shows how far the sources of one language differ in the words they use.

Words are counted for each source where the texts are read. The words of a
language are then numbered in blocks, and each source holds a sorted array of
(word number, count) for every block. A pair of sources is compared block by
block: the shorter array is searched in the longer one, which prices the words
both have, those only one has and those neither has, all by whole numbers. So
no task ever holds the vocabulary of a language or the text of a source.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import sliced
from ledgerline.operators.graph import checkpointed
from ledgerline.operators.ordering import top_k_per_group

#: Documents of a language that a word must occur in to be compared.
LEAST_DOCUMENTS = 10
#: Added to every count, so that an absent word has a share too.
PRIOR = 2
SCALE = 10**9
#: Words with a count of their own that a task holds before it hands them on.
MOST_HELD = 1 << 18
#: A block has up to two to this power words.
BLOCK_BITS = 13

#: Letters in lower case and bytes of other scripts; the rest separates words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_in(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS).split()


def word_counts(docs: DataFrame) -> DataFrame:
    """Partial sums of ``count`` (occurrences) and ``docs`` (documents) by
    ``lang``, ``source`` and ``term``."""

    def held(found: dict, seen: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in found.items():
            docs_with = seen[lang, source]
            size = len(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()), pa.array(list(counts), pa.string()),
                 pa.array(list(counts.values()), pa.int64()), pa.array([docs_with[w] for w in counts], pa.int64())],
                ["lang", "source", "term", "count", "docs"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, seen = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for part in sliced(batch):
                for lang, source, text in zip(*(part.column(c).to_pylist() for c in range(3))):
                    words = words_in(text)
                    found[lang, source].update(words)
                    seen[lang, source].update(set(words))
                if sum(map(len, found.values())) > MOST_HELD:
                    yield from held(found, seen)
                    found.clear()
                    seen.clear()
        yield from held(found, seen)

    return docs.mapInArrow(run, "lang string, source string, term string, count long, docs long")


def shares(counts: np.ndarray, total: int, kept: int) -> np.ndarray:
    """1 + floor(SCALE * (count + PRIOR) / (total + PRIOR * kept)), worked out
    three digits at a time so that no product leaves 64 bits."""
    share, rest, whole = 0, np.asarray(counts, np.int64) + PRIOR, total + PRIOR * kept
    for _ in range(3):
        share, rest = share * 1000 + rest * 1000 // whole, rest * 1000 % whole
    return share + 1


def gap(p, q):
    """How much two shares of one word add to the difference."""
    return (p - q) * (p - q) // (p + q)


def merged(first: tuple, second: tuple, words: int, kept: int) -> int:
    """The difference of two sources over one block of ``words`` words. Each
    source is given as sorted word numbers, their counts, and its total."""
    (ids, counts, total), (other_ids, other_counts, other_total) = sorted((first, second), key=lambda side: len(side[0]))
    p, q = shares(counts, total, kept), shares(other_counts, other_total, kept)
    no_p, no_q = int(shares(0, total, kept)), int(shares(0, other_total, kept))
    at = np.searchsorted(other_ids, ids)
    both = at < len(other_ids)
    both[both] = other_ids[at[both]] == ids[both]
    met = q[at[both]]
    neither = words - len(ids) - len(other_ids) + len(met)
    only_other = gap(no_p, q).sum() - gap(no_p, met).sum()
    return int(gap(p[both], met).sum() + gap(p[~both], no_q).sum() + only_other) + neither * gap(no_p, no_q)


def pair_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``merged`` for each row that holds two sources' arrays of a block."""
    for batch in batches:
        plain = {c: batch[c].to_pylist() for c in ("total", "other_total", "words", "kept")}
        value = []
        for i in range(batch.num_rows):
            ids, counts, other_ids, other_counts = (batch[c][i].values.to_numpy() for c in ("ids", "counts", "other_ids", "other_counts"))
            sides = (ids, counts, plain["total"][i]), (other_ids, other_counts, plain["other_total"][i])
            value.append(merged(*sides, plain["words"][i], plain["kept"][i]))
        yield pa.RecordBatch.from_arrays([batch["lang"], batch["source"], batch["other"], pa.array(value, pa.int64())], ["lang", "source", "other", "value"])


def share(count: str, total: str) -> Column:
    """``shares`` as a column."""
    return F.expr(f"1 + ({SCALE} * cast({count} + {PRIOR} as decimal(20, 0))) div cast({total} + {PRIOR} * kept as decimal(20, 0))")


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, most_terms: int = 10) -> DataFrame:
    """How each source of a language differs from its others and from the
    whole language: ``lang``, ``source``, ``part``, ``item``, ``value``,
    ``rank``.

    Rows of part ``pair`` name another source, with the difference summed over
    all words that ``least_documents`` documents of the language use. Rows of
    part ``term`` name the ``most_terms`` words that the source uses most above
    the language's share. The largest value ranks first, ties by ``item``.

    Null texts, languages and sources count as empty. A source without any
    such word still takes part. Columns other than these three are ignored.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]).withColumn("text", F.col("text").cast("binary"))
    by_source = word_counts(texts).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("of_all"), F.collect_list(F.struct("source", "count")).alias("uses"))
    kept_terms = checkpointed(by_term.filter(F.col("docs") >= least_documents).drop("docs").sortWithinPartitions("lang", "term"))
    # stored rows keep their numbers
    terms = kept_terms.withColumn("id", F.monotonically_increasing_id()).withColumn("block", F.shiftright("id", BLOCK_BITS))

    uses = terms.select("lang", "term", "of_all", "id", "block", F.inline("uses"))
    totals = uses.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    languages = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("of_all").alias("lang_total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = checkpointed(groups.na.fill(0, ["total", "kept", "lang_total"]))

    return (
        source_pairs(groups, terms, uses)
        .unionByName(typical_terms(groups, uses, most_terms))
        .select("lang", "source", "part", "item", "value", F.col("rank").cast("int"))
    )


def source_pairs(groups: DataFrame, terms: DataFrame, uses: DataFrame) -> DataFrame:
    """The difference of every two sources of a language, both ways."""
    arrays = uses.groupBy("lang", "block", "source").agg(F.array_sort(F.collect_list(F.struct("id", "count"))).alias("uses"))
    blocks = terms.groupBy("lang", "block").agg(F.count(F.lit(1)).alias("words"))
    # a source without words in a block still differs there from one with some
    none = F.array().cast("array<bigint>")
    sides = groups.join(blocks, "lang").join(arrays, ["lang", "block", "source"], "left").select(
        "lang", "block", "source", "words", "kept", "total", F.coalesce("uses.id", none).alias("ids"), F.coalesce("uses.count", none).alias("counts")
    )
    others = sides.select("lang", "block", *[F.col(c).alias(f"other_{c}") for c in ("total", "ids", "counts")], F.col("source").alias("other"))
    priced = sides.join(others, ["lang", "block"]).filter("source < other").mapInArrow(pair_tasks, "lang string, source string, other string, value long")
    summed = priced.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("other")), "lang").filter("source < other")
    both_ways = F.inline(F.array(F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item"))))
    valued = pairs.join(summed, ["lang", "source", "other"], "left").select("lang", F.coalesce("value", F.lit(0)).alias("value"), both_ways)
    return ranked(valued, "pair", None)


def typical_terms(groups: DataFrame, uses: DataFrame, most: int) -> DataFrame:
    """The words that a source uses most above its language's share."""
    p_and_q = uses.join(groups, ["lang", "source"]).withColumns({"p": share("count", "total"), "q": share("of_all", "lang_total")})
    valued = p_and_q.filter("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    return ranked(valued, "term", most)


def ranked(valued: DataFrame, part: str, most: int | None) -> DataFrame:
    order = [F.desc("value"), F.asc("item")]
    return top_k_per_group(valued, ["lang", "source"], order, most or 2**31 - 1, salt_col="item" if most else None).withColumn("part", F.lit(part))
