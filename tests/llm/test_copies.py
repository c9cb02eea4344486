"""Copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

from ledgerline.llm.exact_copies import exact_copies
from ledgerline.llm.near_copies import near_copies
from ledgerline.llm.repeated_passages import repeated_passages, without_passages
from tests.llm.conftest import running_text


def plain_copies(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        kept = False
        for i in ids:
            stays = i == keep and not kept
            kept |= stays
            out[i, keep, len(ids), stays, hashlib.sha256(text.encode()).hexdigest()] += 1
    return out


def rows_of(docs):
    return [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]


def test_exact_copies_match_a_grouping_by_whole_text(documents, odd_docs):
    assert Counter(map(tuple, exact_copies(documents).collect())) == plain_copies(rows_of(documents))
    assert Counter(map(tuple, exact_copies(odd_docs).collect())) == plain_copies(rows_of(odd_docs))


def test_exact_copies_over_many_levels_of_names(odd_docs):
    short = odd_docs.filter("doc_id is null or doc_id not in (6, 7, 8)")
    assert Counter(map(tuple, exact_copies(short, 64).collect())) == plain_copies(rows_of(short))


def plain_near(rows, width, percent):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        w = min(width, len(words))
        sets[doc_id] = {tuple(words[i : i + w]) for i in range(len(words) - w + 1)} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    distinct = defaultdict(list)
    for i, s in sets.items():
        if s:
            distinct[frozenset(s)].append(i)
    for same in distinct.values():
        for i in same[1:]:
            a, b = sorted((find(i), find(same[0])))
            root[b] = a
    for s, t in combinations(distinct, 2):
        if min(len(s), len(t)) * 100 >= percent * max(len(s), len(t)) and 100 * len(s & t) >= percent * len(s | t):
            a, b = sorted((find(distinct[s][0]), find(distinct[t][0])))
            root[b] = a
    return {(i, len(s), find(i), find(i) == i) for i, s in sets.items()}


def test_near_copies_match_a_comparison_of_all_pairs(documents):
    docs = documents.filter("doc_id is not null").dropDuplicates(["doc_id"]).persist()
    for width in (2, 5):
        assert set(map(tuple, near_copies(docs, width).collect())) == plain_near(rows_of(docs), width, 80)


def test_near_copies_of_odd_rows(odd_docs, odd_rows):
    found = near_copies(odd_docs)
    assert found.count() == len(odd_rows)
    group = {r["doc_id"]: r["component_id"] for r in found.collect() if r["doc_id"] not in (5, None)}
    assert group[6] == group[7] == group[8] == 6
    assert group[9] == group[10] == group[11] == 9
    assert [group[i] for i in (1, 2, 3, 4, 12, 13)] == [1, 2, 3, 4, 12, 13]


def test_chains_and_thousands_of_near_copies_stay_one_group(spark):
    base = running_text(9, 100).split()
    rows = [(i, " ".join([*base[:50], f"v{i}", *base[50:]])) for i in range(3000)]
    chain = running_text(10, 400).split()
    rows += [(10_000 + i, " ".join(chain[4 * i : 4 * i + 200])) for i in range(40)]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 2).groupBy("component_id").count().collect()
    assert {tuple(r) for r in found} == {(0, 3000), (10_000, 40)}


def test_repeated_passages_are_found_and_removed_once(spark):
    passage = running_text(20, 60)
    rows = [(i, f"{running_text(30 + i, 50)} {passage} {running_text(60 + i, 50)}") for i in range(12)]
    rows += [(100 + i, running_text(90 + i, 150)) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in repeated_passages(docs).collect()}
    assert set(found) == set(range(1, 12))
    texts = dict(rows)
    for i, r in found.items():
        cut = texts[i][r["start"] : r["end"]]
        assert r["kept_id"] < i and cut in passage and r["words"] == len(cut.split()) >= 30
    for r in without_passages(docs).collect():
        spans = r["removed"] or []
        rest, at = "", 0
        for a, b in spans:
            rest, at = rest + texts[r["doc_id"]][at:a], b
        assert r["text"] == rest + texts[r["doc_id"]][at:]


def test_later_lines_are_removed_at_any_length(spark):
    short, long = "All prices include tax", running_text(400, 40)
    texts = {i: "\n".join([running_text(200 + i, 30), short, running_text(300 + i, 30), long, f"{running_text(500 + i, 12)} {short} {running_text(600 + i, 12)}", "Ende ä", f"No {i}"]) for i in range(6)}
    texts[6] = f"{short}\n{running_text(700, 20)}\n{short}"
    seen, expected = set(), set()
    for i, text in texts.items():
        at = 0
        for line in text.split("\n"):
            if line in seen:
                expected.add((i, at, at + len(line), len(line.split()), 0))
            seen.add(line)
            at += len(line) + 1
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = [(r["doc_id"], r["start"], r["end"], r["words"], r["kept_id"]) for r in repeated_passages(docs).collect()]
    assert sorted(found) == sorted(expected) and len(expected) == 17


def test_repeated_passages_of_odd_rows(odd_docs, odd_rows):
    kept = without_passages(odd_docs)
    assert kept.count() == len(odd_rows)
    found = {r["doc_id"]: r for r in repeated_passages(odd_docs).collect()}
    assert found[7]["kept_id"] == 6 and found[7]["words"] == 60_000
    assert not {None, 1, 2, 3, 4, 5, 6, 9} & set(found)


def test_no_rows(no_docs):
    assert [f(no_docs).count() for f in (exact_copies, near_copies, repeated_passages, without_passages)] == [0] * 4
