"""Token counts per document without tokenising whole texts.

A byte-level BPE tokenizer cuts text into pre-tokens and encodes each one by
itself, so a document's token count is the sum of its pre-tokens' lengths.
Lengths come from two tiers inside each task: a broadcast table of frequent
pre-tokens, and a per-worker cache of everything else, filled by encoding
each miss once. Pre-tokens are never shuffled.

The frequent table holds the vocabulary's own strings. They are what the
tokenizer's makers found frequent, so the table needs no pass over the data
and has at most as many entries as the vocabulary.
"""

from __future__ import annotations

import functools
import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.batches import FORGET, Memo, map_slices

CACHE_ENTRIES = 400_000
NOT_ALONE = float("nan")


def frequent_lengths(definition: str) -> dict[str, int]:
    """Token counts of the vocabulary's strings, taken as pre-tokens."""
    tokenizer = Tokenizer.from_str(definition)
    return {piece: len(tokenizer.model.tokenize(piece)) for piece in tokenizer.get_vocab(with_added_tokens=False)}


class LengthTable:
    """Counts tokens through the two tiers. Texts are cut at single blanks: a
    blank always belongs to the word after it, so each piece between blanks
    has the same tokens wherever it stands, and whole pieces are cached."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.frequent: dict[str, int] = {}
        self.missed = Memo(lambda piece: len(self.tokenizer.model.tokenize(piece)), CACHE_ENTRIES)
        self.after_blank = Memo(self._after_blank, CACHE_ENTRIES)

    def _pre_tokens(self, text: str) -> int:
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return sum(self.frequent.get(piece) or self.missed[piece] for piece, _ in pieces)

    def _after_blank(self, chunk: str) -> float:
        if not chunk or chunk[0].isspace() or chunk[-1].isspace():
            return NOT_ALONE  # white space runs depend on what follows them
        return self._pre_tokens(" " + chunk)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        first, *rest = text.split(" ")
        total = sum(map(self.after_blank.__getitem__, rest))
        if total != total or first[-1:].isspace():
            return self._pre_tokens(text)
        return int(total) + (self._pre_tokens(first) if first else 0)


@functools.lru_cache(maxsize=1)
def length_table(definition: str) -> LengthTable:
    """The worker's table, which keeps its cache from task to task."""
    return LengthTable(definition)


FORGET[__name__] = length_table.cache_clear


def token_counts(docs: DataFrame, definition: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens) for every row of ``docs``.

    ``definition`` is the text of a byte-level BPE ``tokenizer.json``
    without a normaliser. Null and empty texts have no tokens; special
    strings inside a text count as the library counts them. Repeated rows
    each get a row; other columns are ignored.
    """
    settings = json.loads(definition)
    if settings["normalizer"] or settings["pre_tokenizer"]["type"] != "ByteLevel" or settings["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError("token_counts takes byte-level BPE files without a normaliser or prefix blank")
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent_lengths(definition)))

    def work(rows: pa.RecordBatch) -> pa.RecordBatch:
        definition, frequent = shared.value
        table = length_table(definition)
        table.frequent = frequent
        count = table.count
        counts = pa.array([count(t.as_py()) for t in rows.column("text")], pa.int64())
        return pa.record_batch([rows.column("doc_id"), rows.column("n_bytes"), counts], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "text")
    return map_slices(rows, work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
