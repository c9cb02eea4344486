"""Log-probability of documents under a subword lattice.

A vocabulary of pieces with unigram scores gives a word one probability for
every way to cut it into pieces. The word's likelihood is the sum over all of
them, found by a forward recursion in log space along the lattice of its
letters; a document's is the product over its words and its end.

The vocabulary is an existing one. Its scores start the fit and are then
adjusted to the distinct training words by expectation-maximisation. A
training word is also a piece of its own, spanning its whole lattice, with a
discounted share of all words; what the discounts leave goes to the smaller
pieces. A word's lattice does not depend on its neighbours, so fitting and
scoring work on the table of distinct words, not on running text. Frequent
words reach the documents by broadcast, all others by a join.

Words repeat within a document more often than their overall share explains.
So each word is drawn from its lattice probability ``p`` mixed with the words
before it: after ``i`` words, of which it was ``k``, its chance is
``(a * p + k) / (a + i)``. The product over a document does not depend on the
order of its words. ``a`` says how little documents repeat themselves; the
mean is taken over a few values of it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import chain
from math import exp, lgamma, log, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_slices, words_of
from ledgerline.operators.graph import checkpointed

#: Stands for the end of a document among words, and for the end of a word among pieces. Words hold no white space.
END = b"\n"
FIT_ROUNDS = 2
#: Among steps, stands for what only begins a piece. Scores are logarithms, so never above 0.
NO_PIECE = 1.0
#: Taken off each training word's count, for words never seen.
DISCOUNT = 0.6
#: Weights of the lattice, in words, against the words a document has used.
LATTICE_WEIGHTS = (300.0, 2_000.0, 50_000.0)
AGAIN = [f"again_{n}" for n in range(len(LATTICE_WEIGHTS))]
SUMS = ["n_tokens", "n_known", "base_score", "score", *AGAIN]
#: The most frequent words, which are broadcast, and the most bytes that one of them may have.
FREQUENT_WORDS, FREQUENT_BYTES = 100_000, 40


class Pieces(dict):
    """Log-probabilities of pieces, of any length. ``steps`` also holds what
    pieces begin with, so a search along a word ends where no piece goes on."""

    def __init__(self, scores: dict[bytes, float]):
        super().__init__(scores)
        self.steps = {piece[:n]: NO_PIECE for piece in scores for n in range(1, len(piece))} | scores


def start_scores(vocabulary: dict[str, float]) -> Pieces:
    """Log-probabilities of lower-case pieces without white space, of all
    single bytes and of the end of a word, from the vocabulary's scores."""
    found: dict[bytes, float] = defaultdict(float)
    for piece, score in vocabulary.items():
        piece = piece.encode().lower()
        if piece and piece.split() == [piece]:
            found[piece] += exp(score)
    least = min(found.values(), default=1.0)
    for byte in range(256):
        found[bytes([byte])] += least
    found[END] = max(found.values())
    return normalised(found)


def normalised(weights: dict[bytes, float]) -> Pieces:
    total = sum(weights.values())
    return Pieces({piece: log(weight / total) for piece, weight in weights.items() if weight > 0})


class Lattice:
    """The lattice of one word after another. What a word begins with in common
    with the word before it is kept, so sorted words take the least work."""

    def __init__(self, scores: Pieces):
        self.step, self.word = scores.steps.get, b""
        #: For each prefix of the word: where the pieces at its end start, with their scores; where pieces
        #: start that may go on; and its log-probability, summed over all its segmentations.
        self.ways: list[list[tuple[int, float]]] = [[]]
        self.open: list[list[int]] = [[]]
        self.alpha = [0.0]

    def shared(self, word: bytes) -> int:
        """How many bytes ``word`` begins with in common with the present one."""
        if word.startswith(self.word):
            return len(self.word)
        return next((n for n, (a, b) in enumerate(zip(word, self.word)) if a != b), len(word))

    def move(self, word: bytes, kept: int) -> None:
        """Goes on to ``word``, keeping the first ``kept`` bytes."""
        step, ways, alpha = self.step, self.ways, self.alpha
        del ways[kept + 1 :], self.open[kept + 1 :], alpha[kept + 1 :]
        starts = self.open[kept]
        for end in range(kept + 1, len(word) + 1):
            pieces, going_on = [], []
            for at in (*starts, end - 1):
                if (score := step(word[at:end])) is not None:
                    going_on.append(at)
                    if score != NO_PIECE:
                        pieces.append((at, score))
            starts = going_on
            ways.append(pieces)
            self.open.append(going_on)
            sums = [alpha[at] + score for at, score in pieces]
            alpha.append(sums[0] if len(sums) == 1 else log_sum(sums))
        self.word = word


def forward(word: bytes, scores: Pieces, found: Lattice | None = None) -> list[float]:
    """Log-probability of each prefix of ``word``, summed over all its
    segmentations. ``found`` may hold the lattice of the word before it."""
    found = found or Lattice(scores)
    found.move(word, found.shared(word))
    return found.alpha


def log_sum(ways: list[float]) -> float:
    most = max(ways)
    return most + log(sum([exp(w - most) for w in ways])) if len(ways) > 1 else most


def expected_uses(words: Iterable[bytes], scores: Pieces) -> dict[bytes, float]:
    """How often each piece is expected in ``words``: walking back from the
    end of each, a prefix's share is dealt out over the pieces that end it."""
    uses: dict[bytes, float] = defaultdict(float)
    found = Lattice(scores)
    #: For each prefix, once needed: those pieces, where they start and their parts of its share.
    parts: list[list[tuple[int, bytes, float]] | None] = [None]
    for word in words:
        kept = found.shared(word)
        found.move(word, kept)
        parts[kept + 1 :] = [None] * (len(word) - kept)
        alpha, share = found.alpha, [0.0] * len(word) + [1.0]
        uses[END] += 1
        for end in range(len(word), 0, -1):
            if (whole := share[end]) > 1e-6:
                if (pieces := parts[end]) is None:
                    pieces = parts[end] = [(at, word[at:end], exp(alpha[at] + score - alpha[end])) for at, score in found.ways[end]]
                for at, piece, part in pieces:
                    share[at] += whole * part
                    uses[piece] += whole * part
    return uses


def corpus_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``times`` it occurs in training documents (0: only in
    others), with ``END`` once for each document."""

    def work(rows: pa.RecordBatch) -> pa.RecordBatch:
        times: Counter = Counter()
        for held_out, text in zip(rows.column("held_out").to_pylist(), rows.column("text").to_pylist()):
            words = [*words_of(text), END]
            if held_out:
                for word in set(words):
                    times[word] += 0
            else:
                times.update(words)
        return pa.record_batch([pa.array(times.keys(), pa.binary()), pa.array(times.values(), pa.int64())], ["word", "times"])

    return map_slices(docs.select("held_out", "text"), work, "word binary, times long").groupBy("word").agg(F.sum("times").alias("times"))


def fitted(words: DataFrame, scores: Pieces) -> Pieces:
    """The scores after ``FIT_ROUNDS`` of expectation-maximisation over every
    training word."""
    context = words.sparkSession.sparkContext
    learned = words.filter((F.col("times") > 0) & (F.col("word") != F.lit(END))).select("word")
    for _ in range(FIT_ROUNDS):
        shared = context.broadcast(scores)

        def work(rows: pa.RecordBatch) -> pa.RecordBatch:
            uses = expected_uses(rows.column("word").to_pylist(), shared.value)
            return pa.record_batch([pa.array(uses.keys(), pa.binary()), pa.array(uses.values(), pa.float64())], ["piece", "uses"])

        uses = map_slices(learned, work, "piece binary, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).collect()
        # every byte stays possible, so every word has a probability
        found = {bytes([b]): 0.1 for b in range(256)} | {END: 0.1}
        for row in uses:
            found[bytes(row["piece"])] = found.get(bytes(row["piece"]), 0.0) + row["uses"]
        scores = normalised(found)
    return scores


def lattice_scores(docs: DataFrame, vocabulary: dict[str, float], held_out: Column) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens``
    (words and the end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (a smoothed word-count model, for
    comparison) and ``score``, both in log10.

    ``vocabulary`` maps pieces to log-probabilities, up to a constant.
    Rows where ``held_out`` holds are scored but not learned from. Null and
    empty texts are only an end. Repeated rows each count and get a row.
    Other columns are ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", held_out.alias("held_out"), F.col("text").cast("binary").alias("text"))
    words = checkpointed(corpus_words(rows).sortWithinPartitions("word"))
    known = F.col("times") > 0
    total, distinct, ends = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count_if(known), F.coalesce(F.sum(F.when(F.col("word") == F.lit(END), F.col("times"))), F.lit(0))).first()
    short = words.filter(known & (F.octet_length("word") <= FREQUENT_BYTES))
    frequent = {bytes(r["word"]): r["times"] for r in short.orderBy(F.desc("times"), "word").limit(FREQUENT_WORDS).toArrow().to_pylist()}
    scores = fitted(words, start_scores(vocabulary))
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(scores)
    last = (ends + 0.1) / (total + 0.2)
    going_on, ending, below = log10(1 - last), log10(last), log10(total + 0.1 * (distinct + 1))
    in_all = max(total - ends, 1)
    for_pieces = DISCOUNT * max(distinct - 1, 1) / in_all if total > ends else 1.0

    def of_words(words: list[bytes], times: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether they are known, their smoothed counts in log10, and their
        natural log-probabilities among words."""
        scores, found = shared.value, []
        last = Lattice(scores)
        for word, n in zip(words, times):
            pieces = log(for_pieces) + forward(word, scores, last)[-1] + scores[END]
            found.append(0.0 if word == END else log_sum([pieces, log((n - DISCOUNT) / in_all)]) if n else pieces)
        counts = np.array(times, np.int64)
        return (counts > 0).astype(np.int32), np.log10(counts + 0.1) - below, np.array(found, np.float64)

    ordered = sorted(frequent)
    places = context.broadcast({word: at for at, word in enumerate(ordered)})
    table = context.broadcast(of_words(ordered, [frequent[word] for word in ordered]))

    def score_words(part: pa.RecordBatch) -> pa.RecordBatch:
        values = of_words(part.column("word").to_pylist(), part.column("times").to_pylist())
        return pa.record_batch([part.column("word"), *map(pa.array, values)], ["word", "known", "base", "score"])

    def look_up(part: pa.RecordBatch) -> pa.RecordBatch:
        """Per document the sums over frequent words, and the other words.
        ``again`` holds what repeats add, for each lattice weight. The first
        of the other words matches none and carries the sums."""
        texts = [[*words_of(text), END] for text in part.column("text").to_pylist()]
        lengths = np.array([len(words) for words in texts])
        tokens = pa.array(chain.from_iterable(texts), pa.binary()).dictionary_encode()
        distinct = tokens.dictionary
        # a document's words side by side, each with how often it occurs
        pairs, n = np.unique(np.repeat(np.arange(len(texts)), lengths) * len(distinct) + tokens.indices.to_numpy(), return_counts=True)
        doc, word = np.divmod(pairs, len(distinct))
        place = np.array([places.value.get(w, -1) for w in distinct.to_pylist()])[word]

        def added(values: np.ndarray, docs: np.ndarray) -> np.ndarray:
            return np.bincount(docs, values, len(texts))

        here, other = place >= 0, place < 0
        known, base, score = (values[place[here]] for values in table.value)
        sums = [added(n[here] * known, doc[here]).astype(np.int64), added(n[here] * base, doc[here]), added(score, doc[here])]
        # each further occurrence of a word, with how many there were before it
        more = n[here] - 1
        before = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
        share, of = np.repeat(np.exp(score), more), np.repeat(doc[here], more)
        new = np.bincount(doc, minlength=len(texts)) - 1
        for a in LATTICE_WEIGHTS:
            start = np.array([lgamma(a) - lgamma(a + length) for length in (lengths - 1).tolist()])
            sums.append(new * log(a) + start + added(np.log(a * share + before), of))
        carriers = pa.array([b"\n%d" % row for row in part.column("row").to_pylist()], pa.binary())
        order = np.argsort(np.concatenate([np.arange(len(texts)), doc[other]]), kind="stable")
        others = pa.StructArray.from_arrays(
            [pa.concat_arrays([carriers, distinct.take(pa.array(word[other]))]).take(pa.array(order)), pa.array(np.concatenate([np.zeros(len(texts), np.int64), n[other]])[order])],
            ["word", "n"],
        )
        ends = np.cumsum(np.bincount(doc[other], minlength=len(texts)) + 1)
        return pa.record_batch(
            [*(part.column(c) for c in ("row", "doc_id", "held_out")), *map(pa.array, (lengths, *sums)), pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), others)],
            ["row", "doc_id", "held_out", *SUMS, "others"],
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = ", ".join(f"{c} double" for c in SUMS[2:])
    looked_up = map_slices(rows, look_up, f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_known long, {fields}, others array<struct<word:binary,n:long>>")
    every = map_slices(words.select("times", "word"), score_words, "word binary, known int, base double, score double")
    n = F.col("o.n")

    def repeats(a: float) -> Column:
        more = F.aggregate(F.sequence(F.lit(1).cast("long"), n - 1), F.lit(0.0), lambda total, k: total + F.log(a * F.exp("score") + k))
        return F.when(n > 1, more).otherwise(0.0)

    found = [F.lit(0), n * F.col("known"), n * F.col("base"), F.col("score"), *(repeats(a) for a in LATTICE_WEIGHTS)]
    spread = looked_up.select("row", "doc_id", "held_out", F.posexplode("others").alias("at", "o"), *SUMS)
    spread = spread.select("row", "doc_id", "held_out", "at", "o", *(F.when(F.col("at") == 0, F.col(c)).alias(f"_{c}") for c in SUMS))
    parts = spread.join(every, F.col("o.word") == F.col("word"), "left").select(
        "row", "doc_id", "held_out", *(F.when(F.col("at") == 0, F.col(f"_{c}")).otherwise(f).alias(c) for c, f in zip(SUMS, found))
    )
    sums = parts.groupBy("row", "doc_id", "held_out").agg(*(F.sum(c).alias(c) for c in SUMS))
    most = F.greatest(*AGAIN)
    mean = most + F.log(sum(F.exp(F.col(c) - most) for c in AGAIN) / len(AGAIN))
    length = (F.col("n_tokens") - 1) * going_on + ending
    return sums.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score",
        (length + (F.col("score") + mean) / log(10)).alias("score"),
    )
