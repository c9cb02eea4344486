"""Small documents made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu") for b in ("ren", "sta", "vol", "gi") for c in ("", "s", "ed", "ment", "or")]


def running_text(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Null ids and texts, blanks, repeated rows, a very long text, other
    scripts, and texts that differ in one place."""
    long = running_text(1, 60_000)
    base = running_text(2, 120)
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one two"), (5, "one two"), (5, "another text of the same id"),
        (None, "one two"), (None, None), (6, long), (7, long), (8, long[:-1] + "x"), (9, base), (10, base + " end"),
        (11, base.upper()), (12, "Ünï çödé 漢字 😀 <|endoftext|> [UNK] x"), (13, "a" * 5000), (14, "\x0b\x0c\r\nx y z"),
        (15, "two  blanks   and\n\nlines \n"), (16, running_text(3, 40)), (17, running_text(3, 40) + " " + running_text(4, 4)),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The rows as a table whose other columns have names that operators may
    use themselves."""
    extra = ("name", "key", "id", "row", "word", "label", "kept", "digest", "tokens", "component", "level", "ids")
    schema = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in extra)
    rows = [(i, t, None if n % 5 == 0 else f"s{n % 2}", *extra) for n, (i, t) in enumerate(odd_rows)]
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("false")


@pytest.fixture(scope="session")
def documents(spark, dataset):
    return spark.read.parquet(f"{dataset}/documents.parquet")
