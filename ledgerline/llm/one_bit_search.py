"""Nearest neighbours by cosine over randomly rotated one-bit codes.

Unit vectors are turned by one random rotation, and each keeps only the signs
of its coordinates, packed into bits, and one correction scalar: the inner
product of the vector with its own code. From these, the inner product with
a query is estimated without bias, and its error shrinks with the number of
dimensions at a known rate. A vector is compared exactly only if its estimate
plus the error bound reaches the best lower bounds found so far.

Queries and vectors are cut into blocks, and each task compares one block of
queries with one block of vectors, so neither side has to fit anywhere whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Errors beyond this many standard deviations are ignored.
BOUND = 4.0
QUERY_BLOCK, VECTOR_BLOCK = 4096, 16384
#: Queries estimated together within a task.
AT_ONCE = 128
#: Queries whose remaining vectors are multiplied together, and how far such a cosine may be off by rounding.
TOGETHER, ROUNDING = 16, 1e-9


def rotation(dimensions: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix, the same for the same seed."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))[0]


def codes(units: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors and their corrections."""
    turned = units @ turn
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(units.shape[1])


def estimates(queries: np.ndarray, packed: np.ndarray, corrections: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines (a row per query) and their error bounds."""
    d = queries.shape[1]
    signs = np.unpackbits(packed, axis=1, count=d).astype(np.float32) * 2 - 1
    products = (queries @ turn).astype(np.float32) @ signs.T / np.sqrt(d)
    bounds = BOUND * np.sqrt(np.maximum(1 - corrections**2, 0) / max(d - 1, 1)) / corrections
    return products / corrections, bounds + 1e-5


def best_in_block(queries: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of the block for each query, compared
    exactly only where the codes do not rule a vector out. These vectors are
    multiplied with several queries at once, which is exact up to rounding,
    and the few that may be among the best are then scored one by one."""
    left, right = np.stack(queries["vector"]), np.stack(block["vector"])
    ids, turn = block["vec_id"].to_numpy(), rotation(left.shape[1])
    units = left / np.sqrt((left * left).sum(axis=1, keepdims=True))
    norms = np.sqrt((right * right).sum(axis=1))
    packed, corrections = np.stack([np.frombuffer(c, np.uint8) for c in block["code"]]), block["correction"].to_numpy()
    lengths = np.sqrt((left * left).sum(axis=1))
    asked, found, scored = queries["vec_id"].to_numpy(), [], []
    for at in range(0, len(left), AT_ONCE):
        near, slack = estimates(units[at : at + AT_ONCE], packed, corrections, turn)
        # the query itself may be among the best, so one more than k is needed
        reach = np.partition(near - slack, -(k + 1), axis=1)[:, -(k + 1)] if len(ids) > k + 1 else np.full(len(near), -np.inf)
        left_over = (near + slack >= reach[:, None]) & (ids != asked[at : at + AT_ONCE, None])
        for first in range(0, len(near), TOGETHER):
            some = left_over[first : first + TOGETHER]
            columns = np.flatnonzero(some.any(axis=0))
            cosines = units[at + first : at + first + len(some)] @ right[columns].T / norms[columns]
            for i, (mask, row) in enumerate(zip(some[:, columns], cosines), at + first):
                picked = columns[mask][in_reach(row[mask], k)]
                # summed row by row, so that equal vectors get equal scores
                scores = (right[picked] * left[i]).sum(axis=1) / (norms[picked] * lengths[i])
                best = np.lexsort((ids[picked], -scores))[:k]
                found.append(picked[best])
                scored.append(scores[best])
    return pd.DataFrame({"query_id": np.repeat(asked, [*map(len, found)]), "vec_id": ids[np.concatenate(found)], "score": np.concatenate(scored)})


def in_reach(cosines: np.ndarray, k: int) -> np.ndarray:
    """Which cosines may be among the ``k`` largest once rounding is undone.
    Those that are not a number stay."""
    if len(cosines) <= k:
        return np.full(len(cosines), True)
    return ~(-cosines > np.partition(-cosines, k - 1)[k - 1] + ROUNDING)


def indexed(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``vector`` (doubles), ``size``, ``code`` and
    ``correction`` of every usable vector."""
    doubles = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )

    def work(frames):
        for rows in frames:
            for size, part in rows.groupby("size"):
                values = np.stack(part["vector"])
                packed, corrections = codes(values / np.sqrt((values * values).sum(axis=1, keepdims=True)), rotation(size))
                yield part.assign(code=[c.tobytes() for c in packed], correction=corrections)

    schema = "vec_id long, vector array<double>, size int, code binary, correction double"
    return doubles.withColumn("size", F.size("vector")).mapInPandas(work, schema)


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """For each query its ``k`` nearest ``vectors`` by cosine: ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; equal scores go by ``vec_id``.

    Both tables have ``vec_id`` and ``embedding``. A query is not compared
    with vectors of its own id, nor with those of another length. Vectors
    that are null, zero or hold a null or non-finite number take no part.
    Repeated queries count once, and repeated vectors are separate rows.
    Other columns are ignored.
    """
    asked = indexed(queries).groupBy("vec_id").agg(F.min(F.struct("vector", "size")).alias("q")).select("vec_id", "q.vector", "q.size")
    every = indexed(vectors)
    rows, columns = (max(1, -(-df.count() // most)) for df, most in ((queries, QUERY_BLOCK), (vectors, VECTOR_BLOCK)))
    spread = lambda df, own, blocks, other, others: df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
    left = spread(asked, "row", rows, "column", columns).withColumn("row", F.col("row").cast("int")).groupBy("size", "row", "column")
    right = spread(every, "column", columns, "row", rows).withColumn("column", F.col("column").cast("int")).groupBy("size", "row", "column")

    def compare(some: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return best_in_block(some, block, k) if len(some) and len(block) else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = left.cogroup(right).applyInPandas(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
