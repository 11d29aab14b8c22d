"""Vocabularies, keep and strict indexing, one-hot blocks, feature assembly and layout."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from hedonic.operators.cleaning import clean_rows
from hedonic.operators.encoding import assemble, encode_categoricals, encode_keep, feature_layout, strict_indexer
from hedonic.operators.vocabulary import category_vocabulary, collect_vocabulary, learn_vocabulary
from hedonic.schema import FeatureSpec
from hedonic.storage import read_table

ONE = FeatureSpec(categorical=("g",), numeric=("x",), label="y", key="k")


def _values(spark, values):
    return spark.createDataFrame([(i, v, 1.0, 1.0) for i, v in enumerate(values)], "k INT, g INT, x DOUBLE, y DOUBLE")


def test_vocabulary_order_and_ties(spark):
    df = _values(spark, [7, 7, 7, 9, 9, 10, 10, 3, None])
    vocab = collect_vocabulary(category_vocabulary(df, ONE), ONE.categorical)
    assert vocab.labels_of("g") == ("7", "10", "9", "3")
    rows = category_vocabulary(df, ONE).orderBy("idx").collect()
    assert [(r["value"], r["n"], r["idx"]) for r in rows] == [("7", 3, 0), ("10", 2, 1), ("9", 2, 2), ("3", 1, 3)]


def test_keep_encoding_sends_null_and_unseen_to_zero_block(spark):
    train = _values(spark, [7, 7, 7, 9, 9, 10, 10, 3])
    vocab = learn_vocabulary(train, ONE)
    probe = _values(spark, [7, 10, 9, 3, 99, None])
    encoded = encode_keep(probe, vocab, ONE).select("k", "g_index", vector_to_array("g_vector").alias("v")).orderBy("k")
    got = [(r["g_index"], r["v"]) for r in encoded.collect()]
    assert got == [
        (0.0, [1.0, 0.0, 0.0, 0.0]),
        (1.0, [0.0, 1.0, 0.0, 0.0]),
        (2.0, [0.0, 0.0, 1.0, 0.0]),
        (3.0, [0.0, 0.0, 0.0, 1.0]),
        (4.0, [0.0, 0.0, 0.0, 0.0]),
        (4.0, [0.0, 0.0, 0.0, 0.0]),
    ]


def test_double_typed_category_is_unseen(spark):
    train = _values(spark, [7, 7, 9])
    vocab = learn_vocabulary(train, ONE)
    probe = spark.createDataFrame([(0, 7.0, 1.0, 1.0)], "k INT, g DOUBLE, x DOUBLE, y DOUBLE")
    assert encode_keep(probe, vocab, ONE).first()["g_index"] == 2.0


def test_strict_encoding_drops_last_and_rejects_null(spark):
    df = _values(spark, [7, 7, 7, 9, 9, 10, 10, 3])
    out = encode_categoricals(df, ONE).select("k", vector_to_array("g_vector").alias("v")).orderBy("k").collect()
    by_value = dict(zip([7, 7, 7, 9, 9, 10, 10, 3], [r["v"] for r in out]))
    assert by_value[7] == [1.0, 0.0, 0.0] and by_value[10] == [0.0, 1.0, 0.0]
    assert by_value[9] == [0.0, 0.0, 1.0] and by_value[3] == [0.0, 0.0, 0.0]
    with pytest.raises(Exception):
        encode_categoricals(_values(spark, [7, None, 9]), ONE).collect()
    with pytest.raises(Exception):
        encode_categoricals(_values(spark, [7, 7]), ONE).select(vector_to_array("g_vector")).collect()


def test_strict_indexer_matches_vocabulary_order(spark, odd):
    sales = read_table(spark, odd, "house_sales").dropna(subset=["grade", "condition", "zipcode"])
    fitted = strict_indexer().fit(sales)
    vocab = learn_vocabulary(sales)
    for model_labels, col in zip(fitted.labelsArray, ("grade", "condition", "zipcode")):
        assert tuple(model_labels) == vocab.labels_of(col)


def test_assembled_features_and_layout(spark, small):
    clean = clean_rows(read_table(spark, small, "house_sales"))
    vocab = learn_vocabulary(clean)
    width = 4 + vocab.total
    layout = feature_layout(spark, vocab).orderBy("position").collect()
    assert len(layout) == width
    assert [r["source_column"] for r in layout[:4]] == ["bedrooms", "bathrooms", "sqft_living", "floors"]
    assert all(r["category_value"] is None for r in layout[:4])
    rows = assemble(clean, vocab).select(
        "bedrooms", "bathrooms", "sqft_living", "floors", "grade", "condition", "zipcode",
        vector_to_array("features").alias("f"),
    ).collect()
    assert len(rows) == clean.count()
    pos = {(r["source_column"], r["category_value"]): r["position"] for r in layout}
    for r in rows:
        f = r["f"]
        assert len(f) == width
        assert f[:4] == [float(r["bedrooms"]), r["bathrooms"], float(r["sqft_living"]), r["floors"]]
        hot = {i for i, v in enumerate(f[4:], start=4) if v != 0.0}
        want = {pos[(c, str(r[c]))] for c in ("grade", "condition", "zipcode") if r[c] is not None}
        assert hot == want


def test_vocabulary_counts_are_monotone(spark, medium):
    clean = clean_rows(read_table(spark, medium, "house_sales"))
    rows = category_vocabulary(clean).collect()
    for col in ("grade", "condition", "zipcode"):
        mine = sorted((r["idx"], r["n"]) for r in rows if r["column_name"] == col)
        assert [i for i, _ in mine] == list(range(len(mine)))
        assert all(a[1] >= b[1] for a, b in zip(mine, mine[1:]))
    hot = clean.groupBy("zipcode").count().orderBy(F.desc("count")).first()
    top = [r for r in rows if r["column_name"] == "zipcode" and r["idx"] == 0][0]
    assert top["value"] == str(hot["zipcode"]) and top["n"] == hot["count"]
