"""The corpus pipeline keeps clean documents and drops what each stage is for."""

from __future__ import annotations

import corpus_pipeline as pipeline
from hedonic.llm.tables import saved
from hedonic.storage import read_table


def test_stages(spark, odd):
    docs = read_table(spark, odd, "documents")
    benchmark = [r["text"] for r in read_table(spark, odd, "benchmark").collect() if r["text"]]
    left = docs
    for name, stage in pipeline.STAGES[:-1]:
        before, left = left, saved(stage(spark, left, odd), "test-stage")
        assert left.columns == docs.columns, name
        assert left.join(before, "doc_id", "left_anti").count() == 0 and left.count() > 0.85 * before.count(), name
    assert not any(b in (r["text"] or "") for r in left.collect() for b in benchmark)
    tokens = pipeline.STAGES[-1][1](spark, left, odd)
    assert tokens.count() == left.count()
    want = left.selectExpr("sha2(coalesce(text, ''), 256) as decoded_sha256")
    assert tokens.select("decoded_sha256").exceptAll(want).isEmpty()


def test_columns_named_like_those_of_the_stages(spark, odd):
    names = ["kept_key", "document_key", "row", "key", "score", "terms", "features", "hit", "items", "found", "kept"]
    docs = read_table(spark, odd, "documents").limit(60).selectExpr("*", *(f"'{n}' as {n}" for n in names))
    left = saved(docs, "test-columns")
    for _, stage in pipeline.STAGES[:-1]:
        left = saved(stage(spark, left, odd), "test-stage")
        assert left.columns == docs.columns
    assert left.count() > 0 and {tuple(r[n] for n in names) for r in left.collect()} == {tuple(names)}


def test_rows_that_share_an_id_are_decided_alone(spark, odd):
    passage = max((r["text"] or "" for r in read_table(spark, odd, "benchmark").collect()), key=len)
    rows = [(1, "twice"), (1, "twice"), (2, "clean"), (2, passage), (None, "no id"), (None, passage + " "), (3, "a b"), (3, "a  b")]
    docs = saved(spark.createDataFrame(rows, "doc_id long, text string"), "test-rows")
    stages = dict(pipeline.STAGES)
    left = docs
    for name in ("exact copies", "near copies", "benchmark passages"):
        left = saved(stages[name](spark, left, odd), "test-stage")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in left.collect()) == [(0, "no id"), (1, "twice"), (2, "clean"), (3, "a  b")]
