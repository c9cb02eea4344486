"""Sorting, top-k and per-group top-k.

``top_k`` keeps ``orderBy`` and ``limit`` adjacent, which Spark runs as a
bounded heap per task plus one small merge (no full sort). ``top_k_per_group``
ranks inside salted sub-groups first, so a single huge group never lands
in one task's sort; only ``k`` rows per sub-group reach the final ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.graph import checkpointed


def sort_desc(df: DataFrame, c: str) -> DataFrame:
    """Largest first; missing values last."""
    return df.orderBy(F.col(c).desc_nulls_last())


def sort_by_key(df: DataFrame, keys) -> DataFrame:
    """Ascending by key, missing values last."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def sort_by_position(df: DataFrame, position: int, ascending: bool = True) -> DataFrame:
    """Orders by the column at a 1-based output position."""
    col = F.col(df.columns[position - 1])
    return df.orderBy(col.asc_nulls_last() if ascending else col.desc_nulls_last())


def top_k(df: DataFrame, c: str, k: int, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``c``, ties by ``tiebreak`` ascending."""
    return df.orderBy(F.col(c).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in tiebreak]).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_col: str | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of every group under ``order`` (row-number ranks).

    When ``salt_col`` names a column that spreads rows of a group (such as
    the entity id), rows are first ranked inside ``salt_buckets`` sub-groups
    and only each sub-group's top ``k`` survive to the final per-group
    ranking. The result is the same; the widest sort shrinks from the whole
    group to ``k * salt_buckets`` rows.
    """
    group = list(group)
    order = list(order)
    if salt_col is not None:
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets)))
        local = Window.partitionBy(*group, "_salt").orderBy(*order)
        df = (
            salted.withColumn("_local_rank", F.row_number().over(local))
            .filter(F.col("_local_rank") <= k)
            .drop("_salt", "_local_rank")
        )
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


# Largest group that one task ranks with a plain window sort.
MAX_GROUP_ROWS = 2_000_000


def rank_desc_within_group(
    df: DataFrame,
    group: str,
    value: str,
    rank_col: str = "rank",
    buckets: int = 64,
    accuracy: int = 10_000,
    max_group_rows: int = MAX_GROUP_ROWS,
    largest_group: int | None = None,
) -> DataFrame:
    """SQL ``RANK()`` by ``value`` descending (nulls last) within each group,
    without sorting any group larger than ``max_group_rows`` in one task.

    The largest group is counted first (or ``largest_group`` is taken as an
    upper bound for it, saving that pass). When it fits, a plain window ranks
    each group. Otherwise each group's values are cut into about
    ``buckets`` value ranges at approximate quantiles, and a row's rank is
    the number of rows of its group in higher ranges plus its rank inside
    its own range; only a range is sorted by one task. The boundaries only
    balance the work: the ranks are exact whatever they are. A missing
    group is a group of its own.
    """
    v = F.col(value)
    largest = largest_group
    if largest is None:
        largest = df.groupBy(group).count().agg(F.max("count")).first()[0] or 0
    if largest <= max_group_rows:
        w = Window.partitionBy(group).orderBy(v.desc_nulls_last())
        return df.withColumn(rank_col, F.rank().over(w).cast("int"))
    qs = [i / buckets for i in range(1, buckets)]
    # stored, as approximate quantiles may differ if they are computed again
    bounds = checkpointed(
        df.filter(v.isNotNull())
        .groupBy(group)
        .agg(F.array_sort(F.array_distinct(F.percentile_approx(v, qs, accuracy))).alias("_bounds"))
        .withColumnRenamed(group, "_bgroup")
    )
    with_bounds = df.join(bounds, df[group].eqNullSafe(bounds["_bgroup"]), "left").drop("_bgroup")
    bucket = F.when(v.isNull(), F.lit(-1)).otherwise(
        F.size(F.filter(F.coalesce(F.col("_bounds"), F.array()), lambda b: b < v))
    )
    bucketed = with_bounds.withColumn("_bucket", bucket).drop("_bounds")
    sizes = bucketed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(group).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col(group).alias("_ogroup"), F.col("_bucket").alias("_obucket"),
        F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_higher"),
    )
    inside = Window.partitionBy(group, "_bucket").orderBy(v.desc_nulls_last())
    ranked = bucketed.withColumn("_inner", F.rank().over(inside))
    cond = ranked[group].eqNullSafe(offsets["_ogroup"]) & (ranked["_bucket"] == offsets["_obucket"])
    joined = ranked.join(offsets, cond, "inner")
    return joined.withColumn(rank_col, (F.col("_higher") + F.col("_inner")).cast("int")).drop(
        "_ogroup", "_obucket", "_higher", "_inner", "_bucket"
    )


def running_total(df: DataFrame, order: Sequence[Column], value: str, total_col: str = "running_total") -> DataFrame:
    """Adds the sum of ``value`` over all rows up to and including each one,
    under ``order`` (which must order the rows totally).

    Rows are dealt to tasks by consecutive ranges. Each task sums its own
    range, and one row per range carries the sum of those before it.
    """
    # stored, as ranges would fall elsewhere if they were computed again
    ranged = checkpointed(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.sum(value).alias("_sum")).select(
        F.col("_range").alias("_of"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")
    )
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumn(total_col, F.sum(value).over(inside)).join(F.broadcast(starts), F.col("_range") == F.col("_of"))
    return summed.withColumn(total_col, F.col(total_col) + F.col("_start")).drop("_range", "_of", "_start")


def previous_within_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    prev_col: str = "previous",
    max_key_rows: int = MAX_GROUP_ROWS,
    largest_key: int | None = None,
) -> DataFrame:
    """Adds ``prev_col``: ``value`` of the previous row of the same ``key``
    under ``order`` (which must order a key's rows totally), null for a
    key's first row.

    When the largest key fits ``max_key_rows`` this is a plain window lag.
    Otherwise rows are range-partitioned on (key, order), so a huge key is
    cut into consecutive slices over several tasks; the previous row is
    taken inside each slice, and the first row of a slice is given the
    last row of the slice before it when both hold the same key. The patch
    table has one row per partition.
    """
    order_cols = [F.col(c) for c in order]
    largest = largest_key
    if largest is None:
        largest = df.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    if largest <= max_key_rows:
        w = Window.partitionBy(key).orderBy(*order_cols)
        return df.withColumn(prev_col, F.lag(value).over(w))
    spark = df.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    # stored, as slices would fall elsewhere if they were computed again
    ranged = checkpointed(df.repartitionByRange(slices, key, *order).withColumn("_slice", F.spark_partition_id()))
    inside = Window.partitionBy("_slice", key).orderBy(*order_cols)
    local = ranged.withColumns({prev_col: F.lag(value).over(inside), "_first": F.row_number().over(inside) == 1})
    tails = ranged.groupBy("_slice").agg(
        F.max_by(F.struct(F.col(key).alias("k"), F.col(value).alias("v")), F.struct(key, *order)).alias("_tail")
    )
    # One row per non-empty slice: the previous slice's last key and value.
    by_slice = Window.orderBy("_slice")
    patches = tails.select(
        F.col("_slice").alias("_pslice"),
        F.lag("_tail.k").over(by_slice).alias("_pkey"),
        F.lag("_tail.v").over(by_slice).alias("_pvalue"),
    )
    patched = local.join(F.broadcast(patches), local["_slice"] == patches["_pslice"], "left")
    fix = F.col("_first") & (F.col(key) == F.col("_pkey"))
    return patched.withColumn(prev_col, F.when(fix, F.col("_pvalue")).otherwise(F.col(prev_col))).drop(
        "_slice", "_first", "_pslice", "_pkey", "_pvalue"
    )
