"""Finds secrets in texts: strings of known shapes, and strings that look
random by the entropy of their characters.

Known shapes are regular expressions. Beyond them, every long run of key
characters is a candidate: a window slides over it, and the Shannon entropy
of the window's characters is kept up to date from the counts of the one
character that leaves and the one that enters. A candidate is reported when
a window passes the threshold of its character class (hexadecimal digits or
mixed letters and digits). Windows that overlap a harmless part, such as a date
in a path, are skipped; what stands before and after it is judged by itself.

All of it is built from column functions, so no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, the group whose length counts, and its least length.
SHAPES = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]{16,}", 0, 16),
)
RANDOM = "random"
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Long candidates are searched in stretches, so that each step of the window costs the same. They overlap, so every window lies whole in one of them.
STRETCH = 128
STRETCHES = f"(?=(.{{1,{STRETCH + WINDOW - 1}}})).{{1,{STRETCH}}}"
#: Least bits a character in some window. Twenty random characters have about 3.2 as hexadecimal digits and 4.0 as letters and digits; words run together stay below.
HEX_BITS, MIXED_BITS = 3.0, 3.7
#: Candidates, or what harmless parts leave of them, without both a letter and a digit, and UUIDs.
ALLOWED = (
    r"^[^0-9]*$",
    r"^[^A-Za-z]*$",
    r"^[/_=-]*[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}[/_=-]*$",
)
#: Dates in names and paths, and runs that count up or repeat.
HARMLESS = (
    r"(19|20)[0-9]{2}[-_/][0-9]{2}[-_/][0-9]{2}",
    r"(?i)0123456789|abcdefghij|example|placeholder|x{6}",
)


def spans(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches, left to right: array of (``start``, ``end``, ``found``)
    in code points, ``found`` being the given group."""
    between = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.zip_with(whole, part, lambda w, p: F.struct(w.alias("whole"), p.alias("part")))
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    placed = F.aggregate(
        F.zip_with(F.slice(between, 1, F.size(between) - 1), steps, lambda gap, m: F.struct(F.length(gap).alias("gap"), m.alias("m"))),
        F.struct(F.lit(0).alias("at"), none.alias("out")),
        lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + F.length(x["m"]["whole"])).alias("at"),
            F.concat(
                acc["out"],
                F.array(F.struct((acc["at"] + x["gap"]).alias("start"), (acc["at"] + x["gap"] + F.length(x["m"]["whole"])).alias("end"), x["m"]["part"].alias("found"))),
            ).alias("out"),
        ),
        lambda acc: acc["out"],
    )
    return F.when(F.size(between) > 1, placed).otherwise(none)


def most_bits(candidate: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits a character, over all windows.

    With counts ``c`` in a window of ``w`` characters it is
    ``log2(w) - sum(c * log2(c)) / w``; only that sum changes, by two counts,
    from one window to the next."""

    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))

    def count(text: Column, letter: Column) -> Column:
        return (F.length(text) - F.length(F.replace(text, letter, F.lit("")))).cast("double")

    first = F.substring(candidate, 1, window)
    letters = F.array_distinct(F.split(first, ""))
    start = F.aggregate(letters, F.lit(0.0), lambda total, letter: total + F.when(letter == "", 0.0).otherwise(weight(count(first, letter))))

    def slide(state: Column, at: Column) -> Column:
        inside = F.substring(candidate, at, F.lit(window))
        leaves, enters = F.substring(candidate, at, F.lit(1)), F.substring(candidate, at + window, F.lit(1))
        gone = count(inside, leaves)
        there = count(inside, enters)
        total = state["total"] + F.when(leaves == enters, 0.0).otherwise(weight(gone - 1) - weight(gone) + weight(there + 1) - weight(there))
        return F.struct(total.alias("total"), F.least(state["least"], total).alias("least"))

    moves = F.when(F.length(candidate) > window, F.sequence(F.lit(1), F.length(candidate) - window)).otherwise(F.array().cast("array<int>"))
    least = F.aggregate(moves, F.struct(start.alias("total"), start.alias("least")), slide, lambda state: state["least"])
    return F.log2(F.lit(float(window))) - least / window


def looks_random(candidate: Column, allowed: Sequence[str] = ALLOWED, harmless: Sequence[str] = HARMLESS) -> Column:
    """Whether some window of the candidate that overlaps no ``harmless``
    part passes its class's threshold. Pieces between such parts that match
    ``allowed`` do not count."""

    def random(piece: Column) -> Column:
        known = F.length(piece) < WINDOW
        for pattern in allowed:
            known = known | piece.rlike(pattern)
        bits = F.when(piece.rlike("^([0-9a-f]+|[0-9A-F]+)$"), HEX_BITS).otherwise(MIXED_BITS)
        stretches = F.regexp_extract_all(piece, F.lit(STRETCHES), F.lit(1))
        return F.when(known, False).otherwise(F.exists(stretches, lambda s: F.when(F.length(s) < WINDOW, False).otherwise(most_bits(s) >= bits)))

    pieces = F.split(candidate, "|".join(f"(?:{pattern})" for pattern in harmless), -1) if harmless else F.array(candidate)
    return F.exists(pieces, random)


def at_least(found: Column, least: int) -> Column:
    """The spans whose ``found`` part has at least so many characters."""
    return F.filter(found, lambda s: F.length(s["found"]) >= least)


def labelled(found: Column, kind: str, order: int) -> Column:
    """Spans with their kind and its place in the order of kinds."""
    return F.transform(
        found, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"))
    )


def of_kind(secrets: Column, kind: str) -> Column:
    return F.filter(secrets, lambda s: s["kind"] == kind)


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED, harmless: Sequence[str] = HARMLESS) -> DataFrame:
    """``doc_id`` and ``secrets`` for every row of ``docs``: array of
    (``start``, ``order``, ``end``, ``kind``), sorted, offsets in code points
    with an exclusive end.

    Null and empty texts have none. Random-looking strings that overlap a
    known shape are not listed again. Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern, group, least in SHAPES:
        rows = rows.withColumn(kind, at_least(spans(F.col("text"), pattern, group), least))
    candidates = F.filter(spans(F.col("text"), CANDIDATE), lambda s: looks_random(s["found"], allowed, harmless))
    rows = rows.withColumn(RANDOM, candidates).drop("text")
    shaped = F.concat(*(F.col(kind) for kind, *_ in SHAPES))
    rows = rows.withColumn(
        RANDOM, F.filter(RANDOM, lambda r: ~F.exists(shaped, lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])))
    )
    listed = [labelled(F.col(kind), kind, order) for order, kind in enumerate([*(k for k, *_ in SHAPES), RANDOM])]
    return rows.select("doc_id", F.array_sort(F.concat(*listed)).alias("secrets"))


def digest(secrets: Column) -> Column:
    """``kind:start:end`` of each secret, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each known shape, a hash of
    those alone, and all ``spans`` as text."""
    found = find_secrets(docs)
    base = F.filter("secrets", lambda s: s["kind"] != RANDOM)
    return found.select(
        "doc_id",
        *(F.size(of_kind(F.col("secrets"), kind)).cast("long").alias(f"n_{kind}") for kind, *_ in SHAPES),
        F.sha2(digest(base), 256).alias("base_sha256"),
        digest(F.col("secrets")).alias("spans"),
    )
