"""Value ranges: how far a listing's sale price may lie from its valuation, nine times in ten.

The model is fitted on the fit rows only. Its errors on the validation rows,
which it never saw, tell how wide a range has to be (split conformal
prediction); the holdout rows then tell how often the ranges hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.operators.regression import RIDGE
from hedonic.plans.model import fit_price_model
from hedonic.plans.routing import classify_messages
from hedonic.storage import new_output_path, read_table, spread

#: With fewer errors than this, no range can hold nine times in ten.
LEAST_SALES = 9
#: Errors are counted in bands a thousandth wide before the one band that matters is sorted.
BANDS = 1000


def error_ranks(errors: DataFrame) -> DataFrame:
    """Per zip code, and over all rows under a null zip code: the number of errors and the one that nine in ten stay below.

    ``errors`` has zipcode and error, a number from 0 up. Of n errors, ``reach``
    is the k-th smallest, k being 9 (n + 1) / 10 rounded up; null if n is below
    9. No zip code is sorted as a whole: its errors are counted by band, and only
    the band that holds the k-th is ranked.
    """
    scopes = errors.select(F.explode(F.array_distinct(F.array("zipcode", F.lit(None)))).alias("zipcode"), "error")
    counts = scopes.groupBy("zipcode", "error").agg(F.count("*").alias("n"))
    counts = counts.withColumn("band", F.floor(F.log1p("error") * BANDS))
    scope, ordered = Window.partitionBy("zipcode"), Window.partitionBy("zipcode").orderBy("band")
    bands = counts.groupBy("zipcode", "band").agg(F.sum("n").alias("n")).select(
        "zipcode", "band", "n", F.sum("n").over(ordered).alias("up_to"), F.sum("n").over(scope).alias("n_sales")
    )
    k = F.expr("(9 * (n_sales + 1) + 9) div 10")
    holds = (F.col("up_to") >= F.least(k, "n_sales")) & (F.col("up_to") - F.col("n") < F.least(k, "n_sales"))
    wanted = bands.where(holds).select(
        F.col("zipcode").alias("scope"), F.col("band").alias("wanted_band"), "n_sales", (k - F.col("up_to") + F.col("n")).alias("place")
    )
    inside = counts.join(wanted, F.col("zipcode").eqNullSafe(F.col("scope")) & (F.col("band") == F.col("wanted_band")))
    inside = inside.withColumn("up_to", F.sum("n").over(Window.partitionBy("zipcode").orderBy("error")))
    reach = F.min(F.when((F.col("up_to") >= F.col("place")) & (F.col("n_sales") >= LEAST_SALES), F.col("error")))
    return inside.groupBy("zipcode", "n_sales").agg(reach.alias("reach"))


def with_ranges(scored: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add n_sales, low and high to rows with zipcode and prediction.

    A range rests on the errors of the row's zip code if there are enough of
    them, else on all errors; without enough of those, low and high are null.
    """
    overall = ranks.where("zipcode is null").first()
    n_all, reach_all = (overall["n_sales"], overall["reach"]) if overall else (0, None)
    own = ranks.where(F.col("zipcode").isNotNull() & F.col("reach").isNotNull())
    own = own.select("zipcode", F.col("n_sales").alias("own_sales"), F.col("reach").alias("own_reach"))
    reach = F.coalesce("own_reach", F.lit(reach_all).cast("double"))
    return scored.join(own, "zipcode", "left").select(
        *scored.columns,
        F.coalesce("own_sales", F.lit(n_all).cast("bigint")).alias("n_sales"),
        (F.col("prediction") - reach).alias("low"),
        (F.col("prediction") + reach).alias("high"),
    )


def coverage(ranged: DataFrame) -> DataFrame:
    """Share of sales whose price lies in their range: a row per zip code, and one for all with ``overall`` true."""
    held = F.avg(F.col("price").between(F.col("low"), F.col("high")).cast("double"))
    sets = ranged.rollup("zipcode").agg(F.grouping("zipcode").alias("all"), F.count("*").alias("n_holdout"), held.alias("share_held"))
    return sets.select((F.col("all") == 1).alias("overall"), "zipcode", "n_holdout", "share_held")


def value_ranges_job(sales: DataFrame, messages: DataFrame, out_path: str) -> DataFrame:
    """Give every record that can be scored its range; msg_id, prediction, n_sales, low and high.

    Writes the errors' ranks to ``out_path``/ranks, for later listings, and the
    share of holdout sales that the ranges hold to ``out_path``/coverage.
    """
    spark = sales.sparkSession
    model, data = fit_price_model(sales, *RIDGE, train_sides=("fit",))
    errors = model.predict(data.rows("validation"), ["zipcode", "price"])
    error_ranks(errors.select("zipcode", F.abs(F.col("price") - F.col("prediction")).alias("error"))).write.parquet(f"{out_path}/ranks")
    ranks = spark.read.parquet(f"{out_path}/ranks")
    coverage(with_ranges(model.predict(data.rows("holdout"), ["zipcode", "price"]), ranks)).write.parquet(f"{out_path}/coverage")
    scorable = classify_messages(messages).where("reason is null")
    return with_ranges(model.predict(scorable, ["msg_id", "zipcode"]), ranks).drop("zipcode")


def listing_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value range of each record of the listing topic."""
    messages = spread(read_table(spark, data_dir, "listing_messages"))
    return value_ranges_job(read_table(spark, data_dir, "house_sales"), messages, new_output_path(spark, "value-ranges"))
