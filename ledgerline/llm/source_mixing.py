"""Draws a training mix from sources, with weights between their natural
shares and equal shares.

A source with share ``p`` of all tokens gets the weight ``p ** exponent``,
scaled to a sum of 1. Exponent 1 keeps the natural mix and 0 gives every
source the same weight. The exponent is narrowed down until the mix is as
even as the limit allows: no source is repeated more than so many times, or
the mix reaches a wanted entropy.

The weights are then spent as a budget of tokens. Each source is cut into
blocks; it is repeated whole as often as its budget allows, and the rest is
filled with blocks in a random order. A block holds about a thousandth of its
source, so no source is handled by one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.graph import checkpointed

BLOCKS = 1024
#: The exponent is narrowed down by this factor in each of so many passes over the table of sources.
PARTS, NARROWINGS = 32, 3


def sized(docs: DataFrame, seed: int) -> DataFrame:
    """``doc_id``, ``source`` (wrapped, so that a missing one is a source
    too), ``tokens`` (words), ``place`` (a random number) and ``block``."""
    words = F.array_size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), ""))
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    return docs.select("doc_id", F.struct("source").alias("source"), words.cast("long").alias("tokens"), place.alias("place")).withColumn(
        "block", F.pmod("place", F.lit(BLOCKS)).cast("int")
    )


def exponent(sources: DataFrame, budget_share: float, most_repeats: float | None, entropy: float | None) -> float:
    """The smallest exponent from 0 to 1 at which no source is repeated more
    than ``most_repeats`` times, or the largest that gives an ``entropy`` (in
    bits) at least as high; 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(NARROWINGS):
        tried = [low + (high - low) * i / PARTS for i in range(PARTS + 1)]
        sums = []
        for a in tried:
            power = F.pow("share", F.lit(a))
            sums += [F.sum(power), F.max(power / F.col("share")), F.sum(power * a * F.log2("share"))]
        found = sources.agg(*(c.alias(str(i)) for i, c in enumerate(sums))).first()
        totals = [found[3 * i : 3 * i + 3] for i in range(PARTS + 1)]
        if totals[0][0] is None:
            return 1.0
        if entropy is None:
            fits = [budget_share * steepest / total <= most_repeats for total, steepest, _ in totals]
            first = fits.index(True) if True in fits else PARTS
            low, high = tried[max(first - 1, 0)], tried[first]
        else:
            fits = [math.log2(total) - logs / total >= entropy for total, _, logs in totals]
            last = PARTS - fits[::-1].index(True) if True in fits else 0
            low, high = tried[last], tried[min(last + 1, PARTS)]
    return high if entropy is None else low


def mixed(docs: DataFrame, budget_share: float = 1.0, most_repeats: float = 2.0, entropy: float | None = None, seed: int = 1) -> DataFrame:
    """The drawn mix: one row for each time a document is used, with
    ``doc_id``, ``source``, ``tokens``, ``round`` (1 for the first use) and
    ``turn``, a random order of blocks within the round.

    The budget is ``budget_share`` of all tokens. A source is cut off at the
    document that reaches its budget. A null ``source`` is a source of its
    own; documents without words cost nothing and go with their block.
    Rows that repeat id and text are drawn one by one, and other columns are
    ignored.
    """
    rows = sized(docs, seed)
    blocks = checkpointed(rows.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")))
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("total")).filter("total > 0")
    every = totals.agg(F.sum("total")).first()[0] or 0
    sources = checkpointed(totals.withColumn("share", F.col("total") / F.lit(float(every or 1))))
    a = exponent(sources, budget_share, most_repeats, entropy)
    scale = sources.agg(F.sum(F.pow("share", F.lit(a)))).first()[0] or 1.0
    budget = F.pow("share", F.lit(a)) / scale * (budget_share * every)
    plan = sources.select(F.col("source").alias("_source"), F.floor(budget / F.col("total") + 1e-9).cast("int").alias("whole"), budget.alias("budget"), "total")
    turn = F.xxhash64(F.lit(seed + 1), "source", "block")
    before = Window.partitionBy("source").orderBy("turn", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        blocks.withColumn("turn", turn).withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
        .join(plan, F.col("source") == F.col("_source"))
        .select(F.col("source").alias("_source"), F.col("block").alias("_block"), "turn", "whole", (F.col("budget") - F.col("whole") * F.col("total") - F.col("before")).alias("left"), F.col("tokens").alias("held"))
    )
    placed = rows.join(blocks, (F.col("source") == F.col("_source")) & (F.col("block") == F.col("_block")))
    earlier = Window.partitionBy("source", "block").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = F.sum("tokens").over(earlier) - F.col("tokens")
    rounds = F.col("whole") + F.when(upto < F.col("left") - 0.5, 1).otherwise(0)
    return (
        placed.withColumn("rounds", rounds).filter("rounds > 0")
        .select("doc_id", "source.source", "tokens", F.explode(F.sequence(F.lit(1), "rounds")).alias("round"), "turn")
    )
