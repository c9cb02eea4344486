"""Repairs broken conversations with the cheapest edits.

A sound conversation may start with a system turn and then alternates between
user and assistant, the assistant having the last word. Turns are kept, given
the other role, deleted or inserted. A depth-first branch-and-bound search
finds the cheapest edits: before it descends, it works out from the last turn
backwards what the remaining turns must cost at least, and it leaves every
branch that can no longer beat the best repair found, or that reaches a turn
no cheaper than an earlier branch did.

Each conversation is one row of the result, so it must fit in memory; there is
no limit on the number of conversations or on repeated ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
BLANKS = " \t\n\x0b\x0c\r"
#: The role that can follow what a repaired conversation ends with; only a system turn may come before.
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Conversations taken out of an Arrow batch at a time.
AT_ONCE = 256

REPAIR = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role: string, text: string>>"


def faults(turns: list[tuple]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate, truncated or none."""
    seen, found = set(), []
    for role, text in turns:
        end = (text or "").rstrip(BLANKS)[-1:]
        if not end:
            found.append("blank")
        elif (role, text) in seen:
            found.append("duplicate")
        else:
            found.append("" if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def edits(turn: tuple, last: str) -> list[tuple]:
    """(letter, cost, new last role) of every edit of a turn, given as initial
    and fault, after a conversation that ends with ``last``."""
    initial, fault = turn
    found = [("D", DELETE, last)]
    if fault in ("blank", "duplicate"):
        return found
    extra = TRUNCATED if fault else 0
    if initial == FOLLOWS[last] or (initial, last) == ("s", ""):
        found.append(("K", extra, initial))
    return [*found, ("R", extra + REROLE, FOLLOWS[last])]


def least_costs(turns: tuple) -> list[dict]:
    """For each turn and each last role before it: the least that the turn and
    those after it can cost."""
    bounds = [{"": 0, "s": 2 * INSERT, "u": INSERT, "a": 0}]
    for turn in reversed(turns):
        after = bounds[-1]
        costs = {last: min(cost + after[to] for _, cost, to in edits(turn, last)) for last in FOLLOWS}
        for _ in FOLLOWS:
            costs = {last: min(cost, INSERT + costs[FOLLOWS[last]]) for last, cost in costs.items()}
        bounds.append(costs)
    return bounds[::-1]


@lru_cache(maxsize=1 << 14)
def cheapest_repair(turns: tuple) -> tuple[int, str]:
    """Cost and letters (Delete, Insert, Keep, Rerole) of the cheapest repair
    of turns given as (initial, fault). Of equally cheap repairs, the one whose
    letters sort first.

    Branches are tried by their least total cost, then by letter. So the first
    repair found with some cost also has the least letters among its equals,
    and later branches must be cheaper to count."""
    bounds = least_costs(turns)
    best, letters, path = None, "", []
    reached: dict[tuple, int] = {}
    stack = [(0, "", 0, 0, "")]
    while stack:
        at, last, cost, depth, letter = stack.pop()
        if best is not None and cost + bounds[at][last] >= best or reached.get((at, last), cost + 1) <= cost:
            continue
        reached[at, last] = cost
        path[depth:] = [letter]
        if at == len(turns) and last in ("", "a"):
            best, letters = cost, "".join(path)
            continue
        steps = [("I", INSERT, FOLLOWS[last], at)]
        if at < len(turns):
            steps += [(*edit, at + 1) for edit in edits(turns[at], last)]
        ranked = sorted(steps, key=lambda s: (s[1] + bounds[s[3]][s[2]], s[0]), reverse=True)
        stack += [(to, role, cost + price, depth + 1, name) for name, price, role, to in ranked]
    return best, letters


def apply_edits(turns: list[tuple], letters: str) -> list[tuple]:
    """The repaired (role, text) turns."""
    left, last, done = iter(turns), "", []
    for letter in letters:
        role, text = (None, "") if letter == "I" else next(left)
        if letter == "D":
            continue
        if letter != "K":
            role = ROLES[FOLLOWS[last]]
        last = role[0]
        done.append((role, text))
    return done


def repair(turns: list[tuple]) -> tuple:
    """The values of ``REPAIR`` for one conversation's (role, text) turns."""
    found = faults(turns)
    initials = [(role or " ")[:1] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, letters = cheapest_repair(tuple(zip(initials, found)))
    return *(found.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters, apply_edits(turns, letters)


def repaired_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (and of ``conversations``, where
    some may have no turns): ``gaps`` (turn numbers missing between the first
    and the last), turns that are ``blank``, ``duplicate`` or ``truncated``,
    ``illegal`` successions of roles, the ``cost`` and letters (``audit``) of
    the cheapest repair, and the ``repaired`` turns.

    Turns are taken by ``turn``, nulls first, then by role and text. A null
    text is blank, a null role fits nowhere, and a null ``conv_id`` is a
    conversation of its own. Blank and duplicate turns must go. A truncated
    turn may stay at a cost. Other columns are ignored.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    grouped = turns.groupBy("conv_id").agg(ordered.alias("turns"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").alias("id")).distinct()
        grouped = ids.join(grouped, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(F.col("id").alias("conv_id"), F.coalesce("turns", F.array()).alias("turns"))
    numbers = F.array_distinct(F.filter("turns.turn", lambda n: n.isNotNull()))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    rows = grouped.select("conv_id", gaps.alias("gaps"), F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, gaps long, {REPAIR}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        types = [*[pa.int64()] * 5, pa.string(), pa.list_(turn)]
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
        for batch in batches:
            for start in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(start, AT_ONCE)
                found = [repair(list(zip(*row))) for row in zip(part["roles"].to_pylist(), part["texts"].to_pylist())]
                made = [pa.array(list(values), kind) for values, kind in zip(zip(*found), types)]
                yield pa.RecordBatch.from_arrays([part["conv_id"], part["gaps"], *made], names)

    return rows.mapInArrow(run, schema)
