"""Quality grades, source mixing and the corpus pipeline."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm.ordinal_quality import graded, selected
from ledgerline.llm.source_mixing import mixed
from tests.llm.conftest import running_text

TELLING = ["vile", "dull", "fine"]


@pytest.fixture(scope="module")
def rated(spark):
    """Documents whose grade follows from one made-up word in four."""
    chosen = random.Random(4)
    rows = []
    for i in range(1500):
        grade = chosen.randrange(3)
        words = running_text(i, 60).split()
        rows.append((i, " ".join(TELLING[grade] if chosen.random() < 0.25 else w for w in words), grade))
    return spark.createDataFrame(rows, "doc_id long, text string, grade int").persist()


def test_grades_of_held_out_documents(rated):
    ratings = rated.filter("doc_id % 3 > 0").select("doc_id", "grade")
    held_out = graded(rated.drop("grade"), ratings).join(rated, "doc_id").filter("doc_id % 3 = 0").collect()
    assert all(r["chances"][0] >= r["chances"][1] for r in held_out)
    assert sum(round(r["expected_grade"]) == r["grade"] for r in held_out) > 0.95 * len(held_out)


def test_grades_of_odd_rows(spark, rated, odd_docs, odd_rows, no_docs):
    ratings = rated.select("doc_id", "grade")
    assert selected(odd_docs, ratings, 2).count() == len(odd_rows)
    none = spark.createDataFrame([(None, 1), (3, None)], "doc_id long, grade int")
    assert selected(odd_docs, none, 2).filter("kept").count() == len(odd_rows)
    assert selected(no_docs, ratings, 2).count() == 0


def test_mixing_meets_the_repetition_limit_and_the_budget(spark):
    sizes = {"big": 4000, "middle": 800, "small": 100, None: 300}
    rows = [(n, running_text(n, 20), s) for n, s in enumerate(s for s, count in sizes.items() for _ in range(count))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = mixed(docs).collect()
    used = defaultdict(Counter)
    for r in drawn:
        used[r["source"]][r["doc_id"]] += 1
    share = {s: c.total() / len(drawn) for s, c in used.items()}
    assert abs(len(drawn) - len(rows)) < 0.01 * len(rows)
    assert max(used["small"].values()) == 2 and share["small"] > 1.9 * 100 / len(rows)
    assert 100 / len(rows) < share["middle"] * 100 / 800 < share["small"]
    assert all(max(c.values()) - min(c.values()) <= 1 for c in used.values() if len(c) > 1)


def test_mixing_meets_a_target_entropy(spark):
    rows = [(n, "five words in this text", "a" if n < 3600 else "b") for n in range(4000)]
    drawn = mixed(spark.createDataFrame(rows, "doc_id long, text string, source string"), entropy=0.9).groupBy("source").agg(F.sum("tokens")).collect()
    total = sum(r[1] for r in drawn)
    assert abs(-sum(r[1] / total * math.log2(r[1] / total) for r in drawn) - 0.9) < 0.01


def test_mixing_of_odd_rows(odd_docs, no_docs):
    assert {r["source"] for r in mixed(odd_docs).select("source").distinct().collect()} == {None, "s0", "s1"}
    assert mixed(no_docs).count() == 0


def test_pipeline_keeps_one_good_document_of_each_text(spark, dataset):
    docs = spark.read.parquet(f"{dataset}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-2]:
        left = stage(spark, docs, dataset).checkpoint()
        assert left.columns == docs.columns, name
        assert 0 < left.count() <= docs.count(), name
        docs = left
    assert docs.groupBy("text").count().filter("count > 1").count() == 0


def test_exact_copies_leave_different_texts_of_one_id(spark, odd_docs, odd_rows):
    left = corpus_pipeline.without_exact_copies(spark, odd_docs, "")
    keeper = {}
    for doc_id, text in odd_rows:
        ids = keeper.setdefault(text or "", set())
        ids.add(-1 if doc_id is None else doc_id)
    assert left.columns == odd_docs.columns
    found = [(-1 if r["doc_id"] is None else r["doc_id"], r["text"] or "") for r in left.collect()]
    assert sorted(found) == sorted((max(ids), text) for text, ids in keeper.items())


def test_a_source_without_ids_gets_its_budget(spark):
    rows = [(None, running_text(n, 20), "none") for n in range(3000)] + [(None, "the same words", "none")] * 500 + [(n, running_text(n, 20), "some") for n in range(1000)]
    drawn = mixed(spark.createDataFrame(rows, "doc_id long, text string, source string"), most_repeats=1.0)
    tokens = dict(drawn.groupBy("source").agg(F.sum("tokens")).collect())
    assert 0.99 < tokens["none"] / (3000 * 20 + 500 * 3) < 1.01 and 0.99 < tokens["some"] / (1000 * 20) < 1.01


def test_poor_documents_go_whatever_their_ids(spark, rated, monkeypatch):
    """Good and poor texts without an id, and under the same one."""
    labels = rated.select("doc_id", F.lit(0).alias("toxic"), F.col("grade").alias("quality")).filter("quality != 1").withColumn("quality", F.col("quality") / 2)
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: labels)
    docs = rated.drop("grade").join(labels.select("doc_id", "quality"), "doc_id").filter("doc_id > 1200")
    for ids in (F.lit(None).cast("long"), F.lit(7).cast("long")):
        shared = docs.withColumn("doc_id", ids).union(rated.drop("grade").withColumn("quality", F.lit(9)).filter("doc_id <= 1200"))
        left = corpus_pipeline.good_quality(spark, shared, "").filter("quality != 9").groupBy("quality").count()
        kept = dict(left.collect())
        whole = dict(docs.groupBy("quality").count().collect())
        assert kept.get(0.0, 0) < 0.1 * whole[0.0] and kept[1.0] > 0.9 * whole[1.0]


def test_near_copies_go_whatever_their_ids(spark):
    texts = [running_text(n, 60) for n in range(30)]
    rows = [(None if n % 2 else 5, text + end, "x") for n, text in enumerate(texts) for end in ("", " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    left = [r["text"] for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()]
    assert sorted(t.removesuffix(" end") for t in left) == sorted(texts)
    used = corpus_pipeline.mixed_sources(spark, docs.withColumn("source", F.lit("s")), "").groupBy("doc_id", "text").count()
    assert used.count() == len(rows) and used.filter("count > 1").isEmpty()


def test_documents_without_ids_all_stay(spark):
    docs = spark.createDataFrame([(None, running_text(n % 20, 30)) for n in range(40)], "doc_id long, text string")
    assert corpus_pipeline.without_exact_copies(spark, docs, "").count() == 20


def test_pipeline_runs_to_token_ids(spark, dataset):
    found = corpus_pipeline.run(spark, dataset)
    assert found.columns == ["doc_id", "ids"] and found.filter("length(ids) > 0").count() > 0


def test_pipeline_stages_take_no_rows(spark, dataset):
    docs = spark.read.parquet(f"{dataset}/documents.parquet").filter("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, dataset).count() == 0
