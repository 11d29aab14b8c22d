"""Projections of the two jobs and the struct helpers."""

from __future__ import annotations

from pyspark.sql import functions as F

from hedonic.operators.projections import scoring_projection, struct_flatten, struct_pack, training_projection
from hedonic.schema import listing_schema


def test_projections_drop_and_rename(spark):
    df = spark.createDataFrame([], listing_schema())
    assert training_projection(df).columns == [
        "label", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "condition", "grade",
        "sqft_above", "sqft_basement", "yr_built", "zipcode", "sqft_living15", "sqft_lot15",
    ]
    assert scoring_projection(df).columns[:3] == ["id", "label", "bedrooms"]
    assert len(scoring_projection(df).columns) == 15
    assert training_projection(df.drop("lat", "id")).columns == training_projection(df).columns


def test_struct_pack_and_flatten(spark):
    df = spark.createDataFrame([(1, "a", 2.5)], "k INT, id STRING, prediction DOUBLE")
    packed = df.select("k", struct_pack(F.col("id"), F.col("prediction")).alias("r"))
    assert [f.name for f in packed.schema["r"].dataType.fields] == ["id", "prediction"]
    assert [tuple(r) for r in struct_flatten(packed, "r", ("k",)).collect()] == [(1, "a", 2.5)]
