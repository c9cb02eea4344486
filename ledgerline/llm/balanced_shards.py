"""Deals rows into shards of equal size that keep linked rows together.

Rows with the same link, such as the same text, are neighbours. They start in
random shards. In each round every linked row looks at where its neighbours
are and asks to move to the shard with most of them. Shards accept no more
rows than they have room for: the chance of a move is cut until no shard would
overflow. Rows without neighbours then fill the shards up to exactly equal
sizes, and links that hold more rows than a shard are cut as rarely as room
allows.

Everything is a DataFrame expression. Neighbours are counted by shard rather
than paired, links with very many rows are spread over several keys, and only
counts between shards reach the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.graph import checkpointed

ROUNDS = 8
#: A link with more than this fraction of all rows is spread over as many keys; there can be no more such links.
SPREAD = 1000
#: A link with less than this fraction of a shard's rows can move as a whole.
SMALL = 0.01


def linked_rows(rows: DataFrame, total: int) -> DataFrame:
    """Rows that share their ``link``: with ``spread``, a part of the link
    that holds few enough rows for one task."""
    sizes = rows.filter("link is not null").groupBy("link").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    large = sizes.filter(F.col("members") * SPREAD > total).select(F.col("link").alias("large"), F.ceil(F.col("members") * SPREAD / total).cast("int").alias("parts"))
    tagged = rows.join(F.broadcast(large), F.col("link") == F.col("large"), "left")
    tagged = tagged.withColumn("spread", F.coalesce(F.pmod(F.xxhash64("id"), F.col("parts")), F.lit(0)).cast("int")).drop("large", "parts")
    parts = F.when(F.col("members") * SPREAD > total, F.ceil(F.col("members") * SPREAD / total)).otherwise(1).cast("int")
    keys = sizes.select("link", F.explode(F.sequence(F.lit(0), parts - 1)).alias("spread"), parts.alias("parts"))
    return tagged.join(keys, ["link", "spread"])


def chances(wishes: dict[tuple[int, int], int], loads: list[int], room: int) -> list[float]:
    """For each shard, the share of rows wishing to enter that may, so that
    none ends with more than ``room`` rows."""
    enter = [1.0] * len(loads)
    asked = [sum(n for (_, to), n in wishes.items() if to == shard) for shard in range(len(loads))]
    for _ in range(100):
        leaving = [sum(n * enter[to] for (at, to), n in wishes.items() if at == shard) for shard in range(len(loads))]
        enter = [min(1.0, max(0.0, (room - load + out) / ask)) if ask else 1.0 for load, out, ask in zip(loads, leaving, asked)]
    return enter


def moved(rows: DataFrame, shards: int, room: int, turn: int) -> tuple[DataFrame, int]:
    """One round: ``rows`` with their new ``shard``, and how many moved."""
    held = rows.groupBy("link", "parts", "shard").agg(F.count(F.lit(1)).alias("n"))
    loads = {r["shard"]: r["n"] for r in held.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    loads = [loads.get(shard, 0) for shard in range(shards)]
    full = [shard for shard, load in enumerate(loads) if load >= room]
    # ties are broken in another order for each link, so no shard is preferred
    standing = F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard")
    neighbours = Window.partitionBy("link")
    best = held.withColumn("own", standing).withColumn("best", F.max(F.when(~F.col("shard").isin(full), standing)).over(neighbours))
    # small links leave a full shard for the place of a neighbour who cannot come
    stuck = F.col("shard").isin(full) & (F.sum("n").over(neighbours) < room * SMALL)
    best = best.withColumn("leaves", (F.col("best") > F.col("own")) | (stuck & F.col("best").isNotNull()))
    wishes = checkpointed(best.filter("leaves").select("link", "parts", "shard", "n", F.col("best.shard").alias("to")))
    asked = {(r["shard"], r["to"]): r["n"] for r in wishes.groupBy("shard", "to").agg(F.sum("n").alias("n")).collect()}
    if not asked:
        return rows, 0
    enter = F.get(F.array(*map(F.lit, chances(asked, loads, room))), F.col("to"))
    offers = wishes.select("link", "shard", "to", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("spread"))
    draw = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(1 << 30)) / (1 << 30)
    after = rows.join(offers, ["link", "spread", "shard"], "left").withColumn("new", F.when(draw < enter, F.col("to")))
    after = checkpointed(after.select(*rows.drop("shard").columns, F.coalesce("new", "shard").alias("shard"), F.col("new").isNotNull().alias("moved")))
    return after.drop("moved"), after.filter("moved").count()


def in_order(rows: DataFrame, group: str, order: list[str]) -> tuple[DataFrame, dict]:
    """``rows`` with ``place``, counted from 0 in each ``group`` by ``order``,
    and the size of each group. Ranges of rows are sorted by separate tasks."""
    ranged = checkpointed(rows.repartitionByRange(group, *order).withColumn("range", F.spark_partition_id()))
    sizes = ranged.groupBy(group, "range").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = checkpointed(sizes.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))))
    inside = F.row_number().over(Window.partitionBy(group, "range").orderBy(*order)) - 1
    placed = ranged.withColumn("place", inside).join(starts.drop("n"), [group, "range"]).withColumn("place", F.col("place") + F.col("start"))
    return placed.drop("range", "start"), {r[group]: r["n"] for r in starts.groupBy(group).agg(F.sum("n").alias("n")).collect()}


def pick(bounds: list[int], value: Column, values: list[int]) -> Column:
    """The entry of ``values`` for the first of ``bounds`` above ``value``."""
    found = F.when(value < bounds[0], values[0])
    for bound, entry in zip(bounds[1:], values[1:]):
        found = found.when(value < bound, entry)
    return found


def balanced_shards(docs: DataFrame, link: str, shards: int = 16, rounds: int = ROUNDS) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the row's place in its
    shard, from 0 without gaps. Shards differ by one row at most, and rows
    with the same value of column ``link`` share a shard as far as they fit.

    A null link links nothing. Repeated rows each get a place of their own.
    Any other columns are kept, save that ``shard`` and ``slot`` are replaced.
    All columns are shuffled, so leave out long texts that the result can do
    without.
    """
    docs = docs.drop("shard", "slot")
    # stored rows keep their numbers
    stored = checkpointed(docs.select(F.struct("*").alias("row"), F.col(link).alias("link"))).withColumn("id", F.monotonically_increasing_id())
    rows = stored.select("id", "link")
    total = stored.count()
    size = [total // shards + (shard < total % shards) for shard in range(shards)]
    start = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    linked = checkpointed(linked_rows(rows, total).withColumn("shard", start))
    for turn in range(rounds):
        linked, changed = moved(linked, shards, size[-1], turn)
        if not changed:
            break

    homes = linked.select(F.col("id").alias("linked_id"), "shard")
    wanted = stored.join(homes, F.col("id") == F.col("linked_id"), "left").withColumn("shard", F.coalesce("shard", F.lit(shards)))
    placed, counts = in_order(wanted.drop("linked_id"), "shard", ["link", "id"])
    # rows beyond a shard's size, and those without neighbours, fill the gaps in turn
    filled = [min(counts.get(shard, 0), size[shard]) for shard in range(shards)]
    spare = [*(counts.get(shard, 0) - filled[shard] for shard in range(shards)), counts.get(shards, 0)]
    gaps = list(accumulate(size[shard] - filled[shard] for shard in range(shards)))
    queue = [before - kept for before, kept in zip([0, *accumulate(spare)], [*filled, 0])]
    every = list(range(1, shards + 2))
    stays = F.col("place") < pick(every, F.col("shard"), [*filled, 0])
    turn_in_queue = F.col("place") + pick(every, F.col("shard"), queue)
    shift = [kept - before for kept, before in zip(filled, [0, *gaps])]
    return placed.withColumn("queue", turn_in_queue).select(
        "row.*",
        F.when(stays, F.col("shard")).otherwise(pick(gaps, F.col("queue"), list(range(shards)))).cast("int").alias("shard"),
        F.when(stays, F.col("place")).otherwise(F.col("queue") + pick(gaps, F.col("queue"), shift)).cast("long").alias("slot"),
    )
