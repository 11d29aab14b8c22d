"""Toxicity and quality scores: held-out accuracy and odd input."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hedonic.llm import quality, toxicity
from hedonic.llm.labels import in_fold, labelled_texts
from tests.llm.rows import ODD_TEXTS, by_id, documents


def _accuracy(spark, module, texts, truth, label):
    docs, held_out = documents(spark, texts), in_fold(4, 2)
    labels = spark.createDataFrame([(i, y) for i, y in enumerate(truth)] + [(10**9, 1), (0, None)], f"doc_id long, {label} int")
    got = by_id(module.score(docs, module.fit(labelled_texts(docs, labels, label, held_out))))
    assert len(got) == len(texts) and all(0 <= r["score"] <= 1 for r in got.values())
    held = [r["doc_id"] for r in docs.where(held_out).collect() if r["doc_id"] < len(truth)]
    return sum((got[i]["score"] >= 0.3) == bool(truth[i]) for i in held) / len(held)


def test_toxicity_learns_pairs_of_terms(spark):
    """An insult alone or a group alone is harmless here; only both together are toxic."""
    rng = random.Random(1)
    texts, truth = [], []
    for i in range(600):
        insult, group = i % 2, i // 2 % 2
        words = [f"filler{rng.randrange(40)}" for _ in range(10)] + ["rotten"] * insult + ["martians"] * group
        rng.shuffle(words)
        texts.append(" ".join(words))
        truth.append(insult & group)
    assert _accuracy(spark, toxicity, [*texts, *ODD_TEXTS], truth, "toxic") > 0.95


def test_quality_tells_prose_from_noise(spark):
    rng = random.Random(1)
    prose = lambda: " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 200))).capitalize() + "."
    texts = [prose() if i % 3 else prose().upper().replace(" ", "!! ") for i in range(300)]
    assert _accuracy(spark, quality, [*texts, *ODD_TEXTS], [int(i % 3 > 0) for i in range(300)], "quality") > 0.95


def test_without_labels(spark):
    docs = documents(spark, ["a", None])
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for module, label, score in ((toxicity, "toxic", 0.0), (quality, "quality", 1.0)):
        model = module.fit(labelled_texts(docs, labels, label, F.lit(False)))
        assert model is None and {r["score"] for r in module.score(docs, model).collect()} == {score}
