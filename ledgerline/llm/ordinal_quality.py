"""Document quality as an ordinal grade, learned from rated documents.

A cumulative-link model: one weight per hashed text feature gives a document
a single score, shared by all grades, and ordered thresholds cut that score
into grades, so that ``P(grade >= j) = logistic(score - threshold_j)``. That
yields an expected grade and the chance of reaching any grade.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from ledgerline.llm.batches import FORGET, Memo, map_slices, words_of

BUCKETS = 1 << 20
#: The model is fitted on at most so many rated documents, picked by a hash of their ids.
MOST_RATED = 20_000
#: Features keep weight 0 unless found in so many rated documents, whose mean grade is so many standard errors off the overall mean.
LEAST_DOCUMENTS, LEAST_EFFECT = 5, 5.0
PASSES, PENALTY, RATE = 300, 1e-3, 0.05
AGAIN = zlib.crc32(b"\0again") % BUCKETS

bucket = Memo(lambda word: zlib.crc32(word.strip(b".,")) % BUCKETS, 200_000)
FORGET[__name__] = bucket.clear


def features(text: bytes | None) -> list[int]:
    """Buckets of a document's distinct words, and one that tells whether a
    fifth of its words repeat the word before."""
    words = words_of(text)
    found = set(map(bucket.__getitem__, set(words)))
    if 5 * sum(map(bytes.__eq__, words, words[1:])) > len(words):
        found.add(AGAIN)
    return list(found)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(every: np.ndarray, sizes: np.ndarray, grades: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights by bucket and the ``top`` ordered thresholds, by gradient
    steps with momentum on the mean log-likelihood. ``every`` holds the
    features of one document after another, ``sizes`` how many each has."""
    documents = len(sizes)
    seen = np.bincount(every, minlength=BUCKETS)
    offset = np.bincount(every, np.repeat(grades - grades.mean(), sizes), BUCKETS)
    used = np.flatnonzero((seen >= LEAST_DOCUMENTS) & (np.abs(offset) >= LEAST_EFFECT * grades.std() * np.sqrt(seen)))
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))
    columns = place[every]
    rows = np.repeat(np.arange(documents), sizes)[columns >= 0]
    columns = columns[columns >= 0]
    # thresholds are the first one and positive steps, so they stay ordered
    state = np.zeros(len(used) + top)
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, PASSES + 1):
        weights, cuts = state[: len(used)], thresholds(state[len(used) :])
        score = np.bincount(rows, weights[columns], documents)
        above = np.column_stack([np.ones(documents), logistic(score[:, None] - cuts), np.zeros(documents)])
        slope = above * (1 - above)
        at = np.arange(documents), grades
        chance = np.maximum(above[at] - above[grades_next(at)], 1e-9)
        by_score = (slope[at] - slope[grades_next(at)]) / chance
        by_cut = np.zeros((documents, top + 2))
        by_cut[at] -= slope[at] / chance
        by_cut[grades_next(at)] += slope[grades_next(at)] / chance
        cut_slope = by_cut[:, 1:-1].mean(axis=0)
        gradient = np.concatenate([
            np.bincount(columns, by_score[rows], len(used)) / documents - PENALTY * weights,
            np.cumsum(cut_slope[::-1])[::-1] * np.append(1.0, np.exp(state[len(used) + 1 :])),
        ])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        state = state + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = state[: len(used)]
    return weights, thresholds(state[len(used) :])


def grades_next(at: tuple) -> tuple:
    return at[0], at[1] + 1


def thresholds(free: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(free[:1], np.exp(free[1:])))


def rated_sample(docs: DataFrame, ratings: DataFrame, most: int = MOST_RATED) -> DataFrame:
    """``features`` and ``grade`` of at most ``most`` rated documents."""
    rated = ratings.filter("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.max("grade").cast("int").alias("grade"))
    picked = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def work(rows: pa.RecordBatch) -> pa.RecordBatch:
        found = pa.array([features(t) for t in rows.column("text").to_pylist()], pa.list_(pa.int32()))
        return pa.record_batch([rows.column("grade"), found], ["grade", "features"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(picked, "doc_id").select("grade", "text")
    return map_slices(texts, work, "grade int, features array<int>")


def graded(docs: DataFrame, ratings: DataFrame, most: int = MOST_RATED, whole: bool = False) -> DataFrame:
    """``doc_id``, ``expected_grade`` and ``chances`` (of reaching grade 1,
    2, ... up to the highest rated) for every row of ``docs``; when ``whole``,
    the row itself as the struct ``row`` in place of ``doc_id``.

    ``ratings`` has ``doc_id`` and ``grade``, whole numbers from 0; a
    document rated twice has its higher grade. The model is fitted on at most
    ``most`` rated documents and scores every row. Null and empty texts get
    the scores of a document without any telling word. Without two different
    grades there is nothing to learn, and all chances are 1. Other columns
    are ignored.
    """
    sample = rated_sample(docs, ratings, most).toArrow()
    grades = sample["grade"].to_numpy()
    top = int(grades.max(initial=0))
    if len(set(grades.tolist())) > 1:
        model = fit(pc.list_flatten(sample["features"]).to_numpy(), pc.list_value_length(sample["features"]).to_numpy(), grades, top)
    else:
        model = np.zeros(BUCKETS, np.float32), np.full(max(top, 1), -np.inf)
    used = np.flatnonzero(model[0])
    shared = docs.sparkSession.sparkContext.broadcast((dict(zip(used.tolist(), model[0][used].tolist())), model[1]))

    def work(rows: pa.RecordBatch) -> pa.RecordBatch:
        weights, cuts = shared.value
        scores = np.array([sum(weights.get(f, 0.0) for f in features(t)) for t in rows.column("text").to_pylist()])
        chances = np.where(np.isinf(cuts), 1.0, logistic(scores[:, None] - np.maximum(cuts, -1e9)))
        kept = rows if whole else rows.select(["carried"])
        return pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array(chances.sum(axis=1)), pa.array(list(chances), pa.list_(pa.float64()))],
            [*kept.schema.names, "expected_grade", "chances"],
        )

    text = F.col("text").cast("binary").alias("text")
    if not whole:
        rows = docs.select(F.col("doc_id").alias("carried"), text)
        return map_slices(rows, work, result_schema(rows.select("carried"))).withColumnRenamed("carried", "doc_id")
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("carried"), text)
    restored = [F.col("text").cast("string").alias(c) if c == "text" else F.col(f"carried.`{c}`") for c in docs.columns]
    return map_slices(rows, work, result_schema(rows)).select(F.struct(*restored).alias("row"), "expected_grade", "chances")


def result_schema(rows: DataFrame) -> StructType:
    return StructType([*rows.schema.fields, StructField("expected_grade", DoubleType()), StructField("chances", ArrayType(DoubleType()))])


def selected(docs: DataFrame, ratings: DataFrame, grade: int, least_chance: float = 0.5, whole: bool = False) -> DataFrame:
    """``graded`` with ``kept``: the chance of reaching ``grade`` is at least
    ``least_chance``."""
    scores = graded(docs, ratings, whole=whole)
    return scores.withColumn("kept", F.coalesce(F.try_element_at("chances", F.lit(grade)), F.lit(1.0)) >= least_chance)
