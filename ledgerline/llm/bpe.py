"""Byte-pair encoding and decoding of documents by walking a trie of words.

The encoding of every prefix of a word is fixed by one state: the token it
ends with. If prefix ``p`` ends with token ``t``, its encoding is that of
``p`` without ``t``, followed by ``t``; and ``t`` is the only vocabulary
entry ending there that may follow the last token of the shorter prefix. So
states are passed down the trie of a batch's distinct words, depth first, and
a prefix that many words share is encoded once, and only if one of them
needs its state. Reading the words in sorted
order visits the trie in exactly that order, with the path to the current
word as the only thing in memory.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.batches import FORGET, Memo, map_slices

CACHE_ENTRIES = 150_000
#: Letters of a prefix whose state may wait until it is needed; those of longer ones are found in order, without recursion.
DEEPEST = 200
#: Last letters by which the longest token that may end a prefix is looked up.
TAIL = 4

#: Printable ASCII and the accented letters of Latin-1: text that can be lower-cased and cut into words as a whole.
PLAIN = "!-~À-ÖØ-öø-ÿ"
PLAIN_WORDS = re.compile("'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^ a-z0-9ß-öø-ÿ]+")
OTHER = re.compile(f"[^{PLAIN}]")
#: Pieces between blanks that hold any other character.
OTHER_PIECES = re.compile(f"(?<![^ ])((?:[{PLAIN}]*+[^ {PLAIN}][^ ]*+ ?)++)")


class WordTrie:
    """Encodes words with a BPE vocabulary and its ranked merges; ``ending``
    marks tokens that close a word."""

    def __init__(self, vocab: dict[str, int], merges: list, ending: str = ""):
        self.vocab, self.ending = {token: i.to_bytes(4, "little") for token, i in vocab.items()}, ending
        self.rank = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(merges)}
        self.longest: dict[str, int] = {}
        for token in vocab:
            tail = TAIL + (len(ending) if token.endswith(ending) else 0)
            if len(token) >= tail:
                self.longest[token[-tail:]] = max(len(token), self.longest.get(token[-tail:], 0))
        self.made = {a + b: (i, a, b) for (a, b), i in self.rank.items()}
        self.whole = Memo(lambda token: self.merge(self.symbols(token)) == [token], 150_000)
        self.fits = Memo(self.stay_apart if len(self.made) == len(self.rank) else self.merge_apart, 150_000)

    def symbols(self, token: str) -> list[str]:
        letters = token.removesuffix(self.ending) if self.ending else token
        return [*letters[:-1], letters[-1] + token[len(letters):]] if letters else []

    def merge_apart(self, pair: tuple[str, str]) -> bool:
        """Whether the letters of two tokens (the first may be empty) merge
        into just these tokens."""
        return self.merge([*self.symbols(pair[0]), *self.symbols(pair[1])]) == [t for t in pair if t]

    def stay_apart(self, pair: tuple[str, str]) -> bool:
        """The same where each token is made by one merge only, and the first
        is known to encode itself: undoes the merges of both, latest first,
        and looks for an earlier one across the gap."""
        before, token = pair
        if not (before and self.whole[token]):
            return self.whole[token]
        rank, letter, limit = self.rank, (-1, "", ""), len(self.rank)
        left, right = self.made.get(before, letter), self.made.get(token, letter)
        while rank.get((before, token), limit) >= limit:
            if left[0] > right[0]:
                limit, before = left[0], left[2]
                left = self.made.get(before, letter)
            elif right[0] >= 0:
                # of equal merges, the one further left comes first
                limit, token = right[0] + 1, right[1]
                right = self.made.get(token, letter)
            else:
                return True
        return False

    def merge(self, parts: list[str]) -> list[str]:
        """The textbook loop, for single tokens and pairs of tokens only."""
        while len(parts) > 1:
            best = min(zip(parts, parts[1:]), key=lambda pair: self.rank.get(pair, len(self.rank)))
            if best not in self.rank:
                break
            out: list[str] = []
            for part in parts:
                if out and (out[-1], part) == best and not joined:
                    out[-1] += part
                    joined = True
                else:
                    out.append(part)
                    joined = False
            parts = out
        return parts

    def last_token(self, text: str, end: int, states: list[str | None], mark: int = 0) -> str:
        """The token that ends the encoding of the first ``end`` letters of
        ``text``, of which the last ``mark`` are the ending of a whole word.
        Fills in the states of shorter prefixes that it needs."""
        vocab, fits, tail = self.vocab, self.fits, TAIL + mark
        most = self.longest.get(text[end - tail : end], tail - 1) if end >= tail else end
        for start in range(max(0, end - most), end - mark):
            token = text[start:end]
            if token in vocab:
                if (before := states[start]) is None:
                    before = states[start] = self.last_token(text, start, states)
                if fits[before, token]:
                    return token
        raise ValueError(f"the vocabulary cannot encode {text[:end]!r}")

    def encode(self, words: set[str]) -> dict[str, bytes]:
        """Token ids of each word, as little-endian 32-bit integers."""
        found: dict[str, bytes] = {}
        vocab, path, states = self.vocab, "", [""]
        for word in sorted(words):
            keep = 0
            for old, new in zip(path, word):
                if old != new:
                    break
                keep += 1
            states[keep + 1 :] = [None] * (len(word) - keep - 1)
            for n in range(DEEPEST, len(word)):
                if states[n] is None:
                    states[n] = self.last_token(word, n, states)
            path = word[:-1]
            whole = word + self.ending
            token = self.last_token(whole, len(whole), states, len(self.ending))
            at, ids = len(whole), [vocab[token]]
            while token := states[at := at - len(token)]:
                ids.append(vocab[token])
            found[word] = b"".join(ids[::-1])
        return found


class Codec:
    """Encodes and decodes whole texts. Texts are cut into lower-case words,
    or at blanks and line breaks where only the tokenizer's own rules tell the
    words. No token crosses these cuts, and a worker keeps the encoding of
    each distinct piece."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        model = settings["model"]
        self.tokenizer = Tokenizer.from_str(definition)
        self.trie = WordTrie(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.strings = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.plain = True
        sample = "".join(c for c in map(chr, range(256)) if re.match(f"[{PLAIN}]", c))
        self.spelling = str.maketrans({c: "".join(self.own_words(c)) for c in sample.lower()})
        sample = f"{sample} {sample[::-1]} aBcDe,. Été's they'll've !'re I'm'D'T 1234a_b--É"
        self.plain = [w for piece in self.cut(sample) for w in self.split(piece)] == [w for piece in sample.split(" ") for w in self.own_words(piece)]

    def cut(self, text: str) -> list[str]:
        """The pieces of a text without line breaks and special strings."""
        if not self.plain:
            return text.split(" ")
        pieces: list[str] = []
        for n, part in enumerate(OTHER_PIECES.split(text)):
            pieces += part.split(" ") if n % 2 else PLAIN_WORDS.findall(part.lower())
        return pieces

    def split(self, piece: str) -> list[str]:
        """The words of a piece, spelled as in the vocabulary."""
        if self.plain and piece and not OTHER.search(piece):
            return [piece if piece.isascii() else piece.translate(self.spelling)]
        return self.own_words(piece)

    def own_words(self, piece: str) -> list[str]:
        """The same by the tokenizer's own rules."""
        normal = self.tokenizer.normalizer
        return [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal.normalize_str(piece) if normal else piece)]

    def learn(self, pieces: list[list[str]]) -> None:
        """Encodes every piece that is not known yet. When too many are
        known, only those in use stay."""
        used = set().union(*pieces)
        if len(self.pieces) > CACHE_ENTRIES:
            self.pieces = {piece: self.pieces[piece] for piece in used & self.pieces.keys()}
            self.words.clear()
        self.pieces |= {token: i.to_bytes(4, "little") for token, i in self.special.items()}
        found = {piece: self.split(piece) for piece in used - self.pieces.keys()}
        self.words |= self.trie.encode({w for words in found.values() for w in words} - self.words.keys())
        for piece, words in found.items():
            self.pieces[piece] = b"".join([self.words[w] for w in words])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids as little-endian 32-bit integers, one string of bytes a text."""
        parts = [[[p] if p in self.special else self.cut(p) for p in self._spans(t.replace("\n", " "))] for t in texts]
        self.learn([pieces for text in parts for pieces in text])
        return [b"".join([b"".join(map(self.pieces.__getitem__, pieces)) for pieces in text]) for text in parts]

    def _spans(self, text: str) -> list[str]:
        """The text, cut around special strings, which are single tokens."""
        parts = [text]
        for token in self.special:
            if token in text:
                parts = [
                    x for part in parts
                    for x in ([part] if part in self.special else [y for p in part.split(token) for y in (token, p)][1:])
                ]
        return parts

    def decode(self, ids: bytes) -> str:
        """Token strings joined by blanks, as the library joins the tokens of
        a file that names no decoder."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=1)
def codec(definition: str) -> Codec:
    """The worker's codec, which keeps its cache from task to task."""
    return Codec(definition)


FORGET[__name__] = codec.cache_clear


def joins_with_blanks(definition: str) -> None:
    if json.loads(definition)["decoder"]:
        raise ValueError("decoding joins tokens with blanks; this file names another decoder")


def encode(docs: DataFrame, definition: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (binary: little-endian unsigned 32-bit token
    ids) for every row; when ``decoded``, also the ``text`` that the ids give.
    Null and empty texts have no ids.

    ``definition`` is the text of a BPE ``tokenizer.json`` whose
    pre-tokenizer drops white space. Repeated rows each get a row; other
    columns are ignored.
    """
    if decoded:
        joins_with_blanks(definition)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def work(rows: pa.RecordBatch) -> pa.RecordBatch:
        own = codec(shared.value)
        found = own.encode([t or "" for t in rows.column("text").to_pylist()])
        columns = {"doc_id": rows.column("doc_id"), "ids": pa.array(found, pa.binary())}
        if decoded:
            columns["text"] = pa.array(map(own.decode, found), pa.string())
        return pa.record_batch(columns)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary"
    return map_slices(docs.select("doc_id", "text"), work, schema + ", text string" * decoded)


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` with the decoded ``text`` beside its ``ids``; null ids
    give an empty text."""
    joins_with_blanks(definition)
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def work(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = [codec(shared.value).decode(ids or b"") for ids in rows.column("ids").to_pylist()]
        return pa.record_batch([rows.column("doc_id"), rows.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return map_slices(encoded.select("doc_id", "ids"), work, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids binary, text string")


def round_trip(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of
    every document: encoded, then decoded again from its ids."""
    return encode(docs, definition, decoded=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
