"""Differences between sources against plain integer arithmetic, and shards."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.balanced_shards import balanced_shards, chances
from ledgerline.llm.source_divergence import merged, shares, source_divergence

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_differences(rows, least=10, most=10):
    """The result worked out word by word."""
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        uses[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    found = set()

    def difference(p, q):
        return (p - q) ** 2 // (p + q)

    def ranked(key, part, values, limit):
        order = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))[:limit]
        found.update((*key, part, item, value, rank + 1) for rank, (item, value) in enumerate(order))

    for lang in docs:
        kept = [w for w, n in docs[lang].items() if n >= least]
        sources = {s: {w: c[w] for w in kept} for (of, s), c in uses.items() if of == lang}
        whole = {w: sum(c[w] for c in sources.values()) for w in kept}

        def share(counts):
            total = sum(counts.values()) + 2 * len(kept)
            return {w: 1 + 10**9 * (n + 2) // total for w, n in counts.items()}

        p, q = {s: share(c) for s, c in sources.items()}, share(whole)
        for s in sources:
            ranked((lang, s), "pair", {o: sum(difference(p[s][w], p[o][w]) for w in kept) for o in sources if o != s}, None)
            ranked((lang, s), "term", {w: difference(p[s][w], q[w]) for w in kept if sources[s][w] and p[s][w] > q[w]}, most)
    return found


def test_source_differences(documents):
    rows = [tuple(r) for r in documents.select("lang", "source", "text").collect()]
    assert {tuple(r) for r in source_divergence(documents).collect()} == plain_differences(rows)


def test_source_differences_of_odd_rows(odd_docs, no_docs):
    docs = odd_docs.withColumn("lang", F.when(F.col("doc_id") > 9, "x"))
    rows = [tuple(r) for r in docs.select("lang", "source", "text").collect()]
    for least in (1, 2, 50):
        assert {tuple(r) for r in source_divergence(docs, least).collect()} == plain_differences(rows, least)
    assert source_divergence(no_docs.withColumn("lang", F.lit("x"))).count() == 0


def test_shares_of_very_large_counts_are_exact():
    counts, total, kept = [0, 5, 10**14, 8 * 10**15], 9 * 10**15, 10**6
    assert shares(np.array(counts), total, kept).tolist() == [1 + 10**9 * (n + 2) // (total + 2 * kept) for n in counts]


def test_blocks_without_words_of_a_source():
    some, none = (np.array([3, 7]), np.array([5, 1]), 6), (np.array([], np.int64), np.array([], np.int64), 0)
    p, q = ([1 + 10**9 * (n + 2) // (total + 8) for n in counts] for counts, total in (([5, 1, 0, 0], 6), ([0] * 4, 0)))
    assert merged(some, none, 4, 4) == merged(none, some, 4, 4) == sum((a - b) ** 2 // (a + b) for a, b in zip(p, q))


def placed(result, links):
    """Checks sizes and slots, and returns the number of shards of each link."""
    slots, homes = defaultdict(list), defaultdict(set)
    for r in result:
        slots[r["shard"]].append(r["slot"])
        homes[r[links]].add(r["shard"])
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= (1 if len(slots) > 1 else 0)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return {link: len(shards) for link, shards in homes.items()}


def test_equal_texts_share_a_shard(documents):
    found = balanced_shards(documents.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")), "digest", 8).collect()
    assert len(found) == documents.count()
    assert max(placed(found, "digest").values()) == 1


def test_a_link_larger_than_a_shard_fills_few_of_them(spark):
    links = [0] * 4000 + [1 + n // 3 for n in range(6000)] + [None] * 8000
    rows = spark.createDataFrame([(n, link) for n, link in enumerate(links)], "doc_id long, link long").repartition(5)
    homes = placed(balanced_shards(rows, "link", 10).collect(), "link")
    assert homes.pop(0) <= 5 and homes.pop(None) <= 10
    assert sum(n == 1 for n in homes.values()) > 0.97 * len(homes)


def test_shards_take_no_more_than_they_have_room_for():
    loads, wishes = [90, 100, 80], {(0, 1): 30, (2, 1): 50, (1, 0): 20}
    enter = chances(wishes, loads, room=100)
    after = [loads[s] + sum(n * enter[to] * ((to == s) - (at == s)) for (at, to), n in wishes.items()) for s in range(3)]
    assert 0.79 < enter[0] < 0.81 and 99.9 < max(after) < 100.1


def test_shards_of_odd_rows(odd_docs, odd_rows, no_docs):
    docs = odd_docs.withColumn("shard", F.lit("old")).withColumn("slot", F.lit("old"))
    for shards in (1, 4, 50):
        found = balanced_shards(docs, "text", shards)
        assert found.columns == [*odd_docs.columns, "shard", "slot"]
        rows = found.collect()
        assert len(rows) == len(odd_rows)
        placed(rows, "text")
    assert balanced_shards(no_docs, "text").count() == 0
