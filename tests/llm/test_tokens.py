"""Token counts, encodings and lattice scores against the tokenizers library
and brute force."""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.bpe import Codec, WordTrie, decode, encode, round_trip
from ledgerline.llm.lattice_scores import END, Lattice, expected_uses, forward, lattice_scores, start_scores
from ledgerline.llm.queries import piece_scores
from ledgerline.llm.token_counts import token_counts

PIECES = {p: -n / 2 for n, p in enumerate(["a", "b", "ab", "ren", "ka", "lo", "ment", "sta", "s", "ed"], 1)}


@cache
def definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def plain_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.fixture(params=["sf0.01", "odd", None])
def docs(request, spark, data_root, odd_docs):
    return spark.read.parquet(f"{data_root}/{request.param}/documents.parquet") if request.param else odd_docs


def rows_of(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]


def test_token_counts_match_the_library(docs):
    tokenizer = plain_tokenizer("byte_bpe_50k.json")
    counts = [(i, len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False).ids)) for i, t in rows_of(docs)]
    assert Counter(map(tuple, token_counts(docs, definition("byte_bpe_50k.json")).collect())) == Counter((*c, c[2] > 512) for c in counts)


def test_only_needed_prefixes_are_encoded():
    model = json.loads(definition("word_bpe_49k.json"))["model"]
    trie = WordTrie(model["vocab"], model["merges"], "</w>")
    assert trie.encode({"international"}) == {"international": model["vocab"]["international</w>"].to_bytes(4, "little")}
    assert set(trie.fits) == {("", "international</w>")}


def test_tokens_stay_apart_when_their_letters_merge_into_them():
    model = json.loads(definition("word_bpe_49k.json"))["model"]
    trie = WordTrie(model["vocab"], model["merges"], "</w>")
    tokens = [*model["vocab"]][::97]
    pairs = [(a, b) for a in tokens[::9] if not a.endswith("</w>") for b in [a, *tokens]]
    found = [trie.stay_apart(pair) for pair in pairs]
    assert found == [trie.merge_apart(pair) for pair in pairs]
    assert {*found} == {True, False}


def test_only_lengths_that_a_token_can_have_are_tried():
    model, tried = json.loads(definition("word_bpe_49k.json"))["model"], []

    class Tokens(dict):
        def __contains__(self, token):
            tried.append(token)
            return super().__contains__(token)

    trie = WordTrie(model["vocab"], model["merges"], "</w>")
    trie.vocab = Tokens(trie.vocab)
    trie.encode({"qzxv" * 40})
    assert len(tried) < 4 * 160


def test_plain_text_is_cut_without_the_library(monkeypatch):
    # Made-up text with every kind of word, some of them beside characters that need the tokenizer's rules.
    tokenizer, codec, asked = plain_tokenizer("word_bpe_49k.json"), Codec(definition("word_bpe_49k.json")), []
    own_words = codec.own_words
    monkeypatch.setattr(codec, "own_words", lambda piece: asked.append(piece) or own_words(piece))
    plain = "Don't  They'LL 'tis it's!'s ÉTÉ, straße_12--x\nÑandú's <b>1,000</b> "
    mixed = f"{plain}…the  a\tb \u0130x e\u0301t {plain}\u00b5 x\u00b2 漢字, Привет, мир \u00d7 {plain}<|endoftext|>{plain}"
    for text in (plain, mixed, mixed[::-1]):
        ids = [*memoryview(codec.encode([text])[0]).cast("I")]
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert text != plain or not asked
    assert not {"don", "the", "été"} & {*asked} and "漢字," in asked


def test_known_words_in_use_stay_when_too_many_are_known(monkeypatch):
    monkeypatch.setattr("ledgerline.llm.bpe.CACHE_ENTRIES", 20)
    codec = Codec(definition("word_bpe_49k.json"))
    first = codec.encode(["the " + " ".join(f"x{a}y" for a in "abcdefghijklmnopqrstuvw")])
    encoded, encode_words = [], codec.trie.encode
    monkeypatch.setattr(codec.trie, "encode", lambda words: encoded.extend(words) or encode_words(words))
    assert codec.encode(["the xay new"])[0][:8] == first[0][:8]
    assert encoded == ["new"] and "xby" not in codec.pieces


def test_very_long_words_match_the_library():
    model, tokenizer = json.loads(definition("word_bpe_49k.json"))["model"], plain_tokenizer("word_bpe_49k.json")
    words = {"ab" * 1500, "ab" * 1500 + "the", "ab" * 90 + "internation" * 200}
    for word, ids in WordTrie(model["vocab"], model["merges"], "</w>").encode(words).items():
        assert [*memoryview(ids).cast("I")] == tokenizer.encode(word, add_special_tokens=False).ids


def test_encodings_match_the_library(docs):
    tokenizer = plain_tokenizer("word_bpe_49k.json")

    def expected(doc_id, text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        raw = b"".join(i.to_bytes(4, "little") for i in ids)
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        return doc_id, len(ids), hashlib.sha256(raw).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

    assert Counter(map(tuple, round_trip(docs, definition("word_bpe_49k.json")).collect())) == Counter(expected(*r) for r in rows_of(docs))


def test_tokenizer_corner_cases(spark):
    parts = ["<|endoftext|>", "<|startoftext|>", " ", "  ", "\n", "\t", "\r\n", "'s", "don't", "A.B,c", "x1y22", "😀", "é", "é", "İ", "ß", " ", "​", "漢字かな", "…", "--", "abc", "\x00", " ", "\u0085"]
    texts = [a + b + c for a in parts for b in parts for c in ("", "z", " ", "'ll")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts, words = plain_tokenizer("byte_bpe_50k.json"), plain_tokenizer("word_bpe_49k.json")
    found = {r["doc_id"]: r["n_tokens"] for r in token_counts(docs, definition("byte_bpe_50k.json")).collect()}
    assert [t for i, t in enumerate(texts) if found[i] != len(counts.encode(t, add_special_tokens=False).ids)] == []
    found = {r["doc_id"]: r["ids"] for r in encode(docs, definition("word_bpe_49k.json")).collect()}
    ids = {i: words.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert [texts[i] for i in ids if found[i] != b"".join(n.to_bytes(4, "little") for n in ids[i])] == []


def test_no_rows(no_docs):
    assert token_counts(no_docs, definition("byte_bpe_50k.json")).count() == 0
    assert decode(encode(no_docs, definition("word_bpe_49k.json")), definition("word_bpe_49k.json")).count() == 0
    assert lattice_scores(no_docs, PIECES, F.lit(False)).count() == 0


def test_a_word_is_the_sum_of_its_segmentations():
    scores = start_scores(PIECES)

    def every_cut(word: bytes) -> float:
        return sum(math.exp(scores[word[:n]]) * every_cut(word[n:]) for n in range(1, len(word) + 1) if word[:n] in scores) if word else 1.0

    for word in (b"ababa", b"karens", b"lostament", "é".encode()):
        assert math.isclose(math.exp(forward(word, scores)[-1]), every_cut(word), rel_tol=1e-9)
    assert math.isclose(sum(map(math.exp, scores.values())), 1.0) and END in scores


def test_long_pieces_are_part_of_the_lattice():
    long = ["straightforward", "здравствуйте", "ありがとう"]
    scores = start_scores(dict.fromkeys(long, -1.0))
    for word in map(str.encode, long):
        letters = sum(scores[bytes([b])] for b in word)
        assert forward(word, scores)[-1] >= scores[word] > letters


def test_words_that_begin_alike_share_their_lattice():
    scores, looked_up = start_scores(PIECES), Counter()

    class Steps(dict):
        def get(self, piece):
            looked_up["steps"] += 1
            return super().get(piece)

    words = sorted(b"karenstament" * 5 + b"%03d" % n for n in range(200)) + [b"karen", b"lo", b"lo", b"\xc3\xa9"]
    alone = [expected_uses([word], scores) for word in words]
    expected = {piece: sum(uses.get(piece, 0.0) for uses in alone) for piece in set().union(*alone)}
    last = Lattice(scores)
    assert [forward(word, scores, last)[-1] for word in words] == [forward(word, scores)[-1] for word in words]
    scores.steps = Steps(scores.steps)
    uses = expected_uses(words, scores)
    assert uses.keys() == expected.keys() and all(math.isclose(uses[piece], n, rel_tol=1e-9) for piece, n in expected.items())
    assert looked_up["steps"] < 10 * len(words)


def test_words_seen_once_shape_the_pieces(spark):
    rows = [(n, f"{a}ren{b}") for n, (a, b) in enumerate((a, b) for a in "bcdfg" for b in "klmpt")]
    docs = spark.createDataFrame([*rows, (100, "zrenz"), (101, "zlomz")], "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in lattice_scores(docs, {"ren": -1.0, "lom": -1.0}, F.col("doc_id") >= 100).collect()}
    assert found[100] > found[101] + 1


def test_lattice_scores_beat_smoothed_counts_of_known_words(docs):
    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    found = lattice_scores(docs, piece_scores(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")), held).collect()
    tokens, train = [], Counter()
    for i, text in rows_of(docs):
        words = [*re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower()), END]
        out = zlib.crc32(b"" if i is None else str(i).encode()) % 10 == 0
        tokens.append((i, out, words))
        if not out:
            train.update(words)
    total = sum(train.values())
    base = lambda w: math.log10((train[w] + 0.1) / (total + 0.1 * (len(train) + 1)))
    expected = Counter((i, out, len(w), sum(x in train for x in w), total, round(sum(map(base, w)), 4)) for i, out, w in tokens)
    assert Counter((*r[:5], round(r["base_score"], 4)) for r in found) == expected
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in found)
    # smoothed counts give each of endlessly many unseen words the same chance, so only known words compare
    known = [r for r in found if r["held_out"] and r["n_known"] == r["n_tokens"] > 1]
    assert len(found) < 500 or known and sum(r["score"] for r in known) > sum(r["base_score"] for r in known)


def test_lattice_scores_sum_to_one_over_next_words(spark):
    """Over the words of one and two letters, the probabilities of documents
    of one word stay below 1 and come close to what shorter texts leave."""
    docs = spark.createDataFrame([(1, "a b ab ab a"), (2, "b a"), (3, "a")], "doc_id long, text string")
    letters = [bytes([b]) for b in range(33, 127) if not 65 <= b <= 90]
    asked = [(10 + n, w.decode()) for n, w in enumerate([*letters, *(a + b for a in letters for b in letters)])]
    every = docs.unionByName(spark.createDataFrame(asked, "doc_id long, text string"))
    found = lattice_scores(every, {"a": -1.0, "b": -1.0, "ab": -1.5}, F.col("doc_id") >= 10).filter("held_out").collect()
    end = (3 + 0.1) / (11 + 0.2)
    assert 0.3 * end * (1 - end) < sum(10 ** r["score"] for r in found) < end * (1 - end)


def test_decoding_refuses_other_decoders():
    with pytest.raises(ValueError):
        settings = json.loads(definition("byte_bpe_50k.json"))
        assert settings["decoder"]
        decode(type("Frame", (), {})(), definition("byte_bpe_50k.json"))
