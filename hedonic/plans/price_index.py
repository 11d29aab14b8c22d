"""A price index from repeated sales of the same houses, which a changing mix of houses does not distort."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.functions.dates import sale_day
from hedonic.storage import read_table


def resale_pairs(sales: DataFrame) -> DataFrame:
    """Successive sales of one house in different quarters, summed per pair of quarters: earlier, later, n and growth.

    growth is the sum of ln(later price / earlier price). A day on which a house
    has several prices is left out. Each house is first reduced to one row per
    day, so rows that repeat a sale cost nothing.
    """
    sold = sales.select("id", sale_day(F.col("date")).alias("day"), "price").where("day is not null and price > 0 and price < double('Infinity')")
    days = sold.groupBy("id", "day").agg(F.min("price").alias("price"), F.max("price").alias("highest")).where("price = highest")
    by_day = Window.partitionBy("id").orderBy("day")
    quarter = F.trunc("day", "quarter")
    pairs = days.select(
        F.lag(quarter).over(by_day).alias("earlier"), quarter.alias("later"), F.log(F.col("price") / F.lag("price").over(by_day)).alias("growth")
    )
    return pairs.where("earlier < later").groupBy("earlier", "later").agg(F.count("*").alias("n"), F.sum("growth").alias("growth"))


def price_levels(pairs: list[tuple[int, int, int, float]], quarters: int) -> np.ndarray:
    """Least-squares log levels of quarters 0, 1, …, where the first is 0; NaN for those that no chain of pairs links to it.

    ``pairs`` holds (earlier, later, n, summed growth).
    """
    weights, growth = np.zeros((quarters, quarters)), np.zeros(quarters)
    for earlier, later, n, total in pairs:
        weights[earlier, later] += n
        weights[later, earlier] += n
        growth[later] += total
        growth[earlier] -= total
    linked = np.arange(quarters) == 0
    for _ in range(quarters):
        linked |= weights[linked].any(axis=0)
    rest = np.flatnonzero(linked)[1:]
    levels = np.where(linked, 0.0, np.nan)
    levels[rest] = np.linalg.solve((np.diag(weights.sum(axis=1)) - weights)[np.ix_(rest, rest)], growth[rest])
    return levels


def index_resales(sales: DataFrame) -> DataFrame:
    """quarter (its first day), n_pairs (with a sale in it) and price_index, which is 100 in the first quarter of any pair."""
    rows = resale_pairs(sales).collect()  # one per pair of quarters
    quarters = sorted({q for r in rows for q in (r["earlier"], r["later"])})
    place = {q: i for i, q in enumerate(quarters)}
    levels = price_levels([(place[r["earlier"]], place[r["later"]], r["n"], r["growth"]) for r in rows], len(quarters)) if rows else []
    counted = [sum(r["n"] for r in rows if q in (r["earlier"], r["later"])) for q in quarters]
    index = [None if np.isnan(level) else float(100 * np.exp(level)) for level in levels]
    return sales.sparkSession.createDataFrame(list(zip(quarters, counted, index)), "quarter DATE, n_pairs BIGINT, price_index DOUBLE")


def resale_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarterly price index of the whole house_sales table."""
    return index_resales(read_table(spark, data_dir, "house_sales"))
