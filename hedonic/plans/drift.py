"""Monitor how far the listings' model inputs drift from the sales that the model learned from.

Both sides are reduced to counts per distinct input value first, so the
distances are computed over value domains, not over rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.operators.cleaning import clean_rows
from hedonic.plans.routing import classify_messages
from hedonic.schema import DEFAULT_SPEC, FeatureSpec
from hedonic.storage import read_table, spread


def utc_month(timestamp: Column) -> Column:
    """First day of the calendar month in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_seconds(timestamp) / 86400).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month").cast("date")


def value_counts(rows: DataFrame, groups: list[str], spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows per group, model input and value: (groups…, input, value, n)."""
    inputs = [F.struct(F.lit(c).alias("input"), F.col(c).cast("double").alias("value")) for c in (*spec.numeric, *spec.categorical)]
    pairs = rows.select(*groups, F.inline(F.array(*inputs)))
    return pairs.groupBy(*groups, "input", "value").agg(F.count(F.lit(1)).alias("n"))


def input_drift(listings: DataFrame, sales: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Distance between each month's listings and all sales, per model input: month, input, n_listings, distance.

    ``listings`` has a month column and the inputs. Numeric inputs compare
    cumulative shares (Kolmogorov-Smirnov), categories the shares themselves
    (total variation), with null as a category. Without sales, distance is null.
    """
    listed = value_counts(listings, ["month"], spec).withColumnRenamed("n", "n_listed").withColumn("n_sold", F.lit(0))
    sold = value_counts(sales, [], spec).withColumnRenamed("n", "n_sold")
    by_input = listed.groupBy("input").agg(F.collect_set("month").alias("months"))  # one row per input, with its months
    sold = sold.join(F.broadcast(by_input), "input").select(
        F.explode("months").alias("month"), "input", "value", F.lit(0).alias("n_listed"), "n_sold"
    )
    counts = listed.unionByName(sold).groupBy("month", "input", "value").agg(F.sum("n_listed").alias("n_listed"), F.sum("n_sold").alias("n_sold"))
    group = Window.partitionBy("month", "input")
    shares = counts.select(
        "month",
        "input",
        "value",
        "n_listed",
        (F.col("n_listed") / F.sum("n_listed").over(group)).alias("listed"),
        F.try_divide("n_sold", F.sum("n_sold").over(group)).alias("sold"),
        F.abs(
            F.sum("n_listed").over(group.orderBy("value")) / F.sum("n_listed").over(group)
            - F.try_divide(F.sum("n_sold").over(group.orderBy("value")), F.sum("n_sold").over(group))
        ).alias("cumulative_gap"),
    )
    distance = F.when(F.col("input").isin(*spec.numeric), F.max("cumulative_gap")).otherwise(F.sum(F.abs(F.col("listed") - F.col("sold"))) / 2)
    return shares.groupBy("month", "input").agg(F.sum("n_listed").alias("n_listings"), distance.alias("distance"))


def input_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the scorable listing records from the clean house sales, per month of broker time."""
    classified = classify_messages(spread(read_table(spark, data_dir, "listing_messages")), ("msg_id", "kafka_ts"))
    listings = classified.where("reason is null").withColumn("month", utc_month(F.col("kafka_ts")))
    return input_drift(listings, clean_rows(read_table(spark, data_dir, "house_sales")))
