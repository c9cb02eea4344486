"""Joins that stay balanced when one key holds a large share of the rows.

``hot_keys`` finds the keys that hold at least ``min_share`` of the rows
from a Bernoulli sample of bounded size of the key column. At most
``1 / min_share`` keys can pass that bar, so the list is bounded whatever
the data size and is safe to use as a literal. ``salted_join`` then spreads the fact rows of
each hot key over ``salts`` sub-keys with a deterministic hash (a retried
task reproduces the same split) and replicates only the matching dimension
rows, so no single task receives a hot key's rows alone. Cold keys join
exactly as before.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows sampled to find hot keys; a key with 1% of the rows shows up about
# 10,000 times in a sample of this size.
SAMPLE_ROWS = 1_000_000
MIN_SHARE = 0.01
SALTS = 32
SALTS_MIN = 8


def hot_key_shares(
    df: DataFrame,
    key: str,
    sample_rows: int = SAMPLE_ROWS,
    min_share: float = MIN_SHARE,
    seed: int = 17,
) -> dict:
    """Values of ``key`` holding at least ``min_share`` of the rows, with
    their estimated share, judged from a Bernoulli sample of about
    ``sample_rows`` rows (at most ``1 / min_share`` values are returned).

    The sample size is fixed rather than a fraction of the data, so the
    cost of finding hot keys does not grow with the table: one row count
    and one scan of the key column that keeps a sample of bounded size.
    """
    total = df.count()
    if total == 0:
        return {}
    fraction = min(1.0, sample_rows / total)
    expected = fraction * total
    sample = df.select(F.col(key).alias("k")).filter(F.col("k").isNotNull()).sample(False, fraction, seed)
    top = (
        sample.groupBy("k")
        .count()
        .filter(F.col("count") >= F.lit(min_share * expected))
        .orderBy(F.col("count").desc())
        .limit(int(1 / min_share))
        .collect()
    )
    return {r["k"]: r["count"] / expected for r in top}


def hot_keys(
    df: DataFrame,
    key: str,
    sample_rows: int = SAMPLE_ROWS,
    min_share: float = MIN_SHARE,
    seed: int = 17,
) -> list:
    """The values of ``hot_key_shares``, hottest first."""
    return list(hot_key_shares(df, key, sample_rows, min_share, seed))


def shuffle_partitions(spark) -> int:
    """The session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def share_bar(partitions: int) -> float:
    """A key is hot when it holds more than two partitions' fair share of
    the rows (kept between 0.1% and 1%, so at most 1,000 keys qualify)."""
    return min(MIN_SHARE, max(0.001, 2.0 / partitions))


def salts_for(max_share: float, partitions: int) -> int:
    """Sub-keys for the hottest key so each holds about half a partition's
    fair share; the extra split evens out sub-keys that hash to the same
    partition (between 8 and 4,096)."""
    return int(min(4096, max(SALTS_MIN, math.ceil(2 * max_share * partitions))))


def salted_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "left",
    hot: Sequence | None = None,
    salts: int = SALTS,
    spread: Sequence[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """``facts`` joined to ``dim`` on ``fact_key == dim_key`` (``how`` is
    ``inner`` or ``left``), with hot keys spread over ``salts`` tasks.

    ``dim`` may hold a key more than once; its rows of hot keys are
    replicated ``salts`` times, so a hot key should have few dimension rows.
    ``spread`` names fact columns whose hash picks a row's salt (all fact
    columns by default). The join runs over ``tasks`` tasks, or as many as
    Spark chooses. Output columns are the fact columns followed by the
    dimension columns.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = list(hot) if hot is not None else hot_keys(facts, fact_key)
    spread_cols: list[Column] = [F.col(c) for c in (spread or facts.columns)]
    # rows without a key match nothing, but a left join still deals them out
    is_hot = F.col(fact_key).isNull() | F.col(fact_key).isin(hot)
    salted_facts = facts.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(*spread_cols), F.lit(salts))).otherwise(F.lit(0)).cast("int")
    )
    dim_hot = F.coalesce(F.col(dim_key).isin(hot), F.lit(False))
    salted_dim = dim.withColumn(
        "_dim_salt",
        F.explode(F.when(dim_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    )
    if tasks:
        salted_facts = salted_facts.repartition(tasks, fact_key, "_salt")
        salted_dim = salted_dim.repartition(tasks, dim_key, "_dim_salt")
    cond = (salted_facts[fact_key] == salted_dim[dim_key]) & (salted_facts["_salt"] == salted_dim["_dim_salt"])
    return salted_facts.join(salted_dim, cond, how).drop("_salt", "_dim_salt")


#: Rows that one task holds, on average, where Spark would choose by compressed bytes.
ROWS_PER_TASK = 600_000

# Largest dimension that is broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20


def fits_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether a table has at most ``max_rows`` rows and ``max_bytes`` bytes:
    its texts, and 16 bytes for any other value."""
    size = sum((F.coalesce(F.octet_length(f.name), F.lit(0)) if f.dataType.typeName() in ("string", "binary") else F.lit(0)) + 16 for f in dim.schema)
    found = dim.agg(F.count(F.lit(1)).alias("n"), F.sum(size.cast("long")).alias("bytes")).first()
    return found["n"] <= max_rows and (found["bytes"] or 0) <= max_bytes


def dimension_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "left",
    hot_source: DataFrame | None = None,
    hot_column: str | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    salts: int | None = None,
    regroup: str | None = None,
) -> DataFrame:
    """Joins facts to a dimension, choosing the strategy by the dimension's
    counted size.

    A dimension of at most ``max_broadcast_rows`` rows and
    ``MAX_BROADCAST_BYTES`` is broadcast, which needs no shuffle of the facts and is immune to hot keys. A larger one
    is joined with a shuffle, salted on the hot keys found in
    ``hot_source[hot_column]`` (the facts' key column by default). Both the
    hot-key bar and the number of salts follow the session's shuffle
    partition count, so a key with a third of the rows is cut into about a
    third of the partitions.

    ``regroup`` names a fact column that the caller groups by. After a
    shuffled join the rows are dealt out by it again, and both steps run over
    so many tasks that each holds about ``ROWS_PER_TASK`` rows.
    """
    if fits_broadcast(dim, max_broadcast_rows):
        return facts.join(F.broadcast(dim), facts[fact_key] == dim[dim_key], how)
    source = hot_source if hot_source is not None else facts
    tasks = (source.count() + dim.count()) // ROWS_PER_TASK + 1 if regroup else None
    partitions = max(shuffle_partitions(facts.sparkSession), tasks or 0)
    shares = hot_key_shares(source, hot_column or fact_key, min_share=share_bar(partitions))
    if salts is None:
        salts = salts_for(max(shares.values(), default=0.0), partitions)
    joined = salted_join(facts, dim, fact_key, dim_key, how, hot=list(shares), salts=salts, tasks=tasks)
    return joined.repartition(tasks, regroup) if regroup else joined
