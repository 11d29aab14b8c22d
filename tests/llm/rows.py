"""Builds small document tables, with odd rows that every operator must bear."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: A null and an empty text, one of white space only, and columns whose names operators use themselves.
ODD_TEXTS = [None, "", " \n\t ", "\x00", "é" * 3]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, score double")


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {r[key]: r for r in df.collect()}
