"""Comparable sales: the sold houses that are closest to each listing.

Listings are never joined with all sales of their zip code. Sales are first
cut to the best few of each living area, which is all a ranking by area can
use. Each area then looks at its nearest neighbours in one window over the
distinct areas of a zip code, so a zip code with a third of all rows still
costs no more rows than it has different living areas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.functions.dates import sale_day
from hedonic.sources.messages import decoded_messages
from hedonic.storage import new_output_path, read_table, spread

COMPARABLES = 5
_AREA = ("zipcode", "sqft_living")


def best_sales_by_area(sales: DataFrame, n: int = COMPARABLES) -> DataFrame:
    """Per zip code and living area, its ``n`` first sales: latest, then by id and price; repeats count once."""
    sold = (
        sales.where("sqft_living is not null and zipcode is not null and price > 0")
        .select("id", sale_day(F.col("date")).alias("sale_date"), "price", *_AREA)
        .distinct()
    )
    order = Window.partitionBy(*_AREA).orderBy(F.col("sale_date").desc_nulls_last(), "id", "price")
    best = sold.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n)
    sale = F.struct("id", "sale_date", "price", "sqft_living")
    return best.groupBy(*_AREA).agg(F.collect_list(sale).alias("sales"))


def closest_sales(areas: DataFrame, sales: DataFrame, n: int = COMPARABLES) -> DataFrame:
    """For each (zipcode, sqft_living) of ``areas``, the array ``closest`` of its ``n`` closest sales, best first.

    The ``n`` areas with sales on either side of a value hold all its closest
    sales. Values in a zip code without sales are left out.
    """
    by_area = Window.partitionBy("zipcode").orderBy("sqft_living")
    around = best_sales_by_area(sales, n).select(*_AREA, F.flatten(F.collect_list("sales").over(by_area.rowsBetween(-n, n))).alias("near"))
    both = areas.select(*_AREA).distinct().join(around, [*_AREA], "full")
    smallest = F.min_by("near", F.when(F.col("near").isNotNull(), F.col("sqft_living"))).over(Window.partitionBy("zipcode"))
    below = F.last("near", ignorenulls=True).over(by_area.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = F.transform(
        "near",
        lambda s: F.struct(
            F.abs(s["sqft_living"].cast("long") - F.col("sqft_living")).alias("distance"),
            F.coalesce(-F.unix_date(s["sale_date"]), F.lit(2**31 - 1)).alias("latest_first"),
            *[s[c].alias(c) for c in ("id", "price", "sqft_living", "sale_date")],
        ),
    )
    found = both.select(*_AREA, F.coalesce(below, smallest).alias("near")).where("near is not null")
    return found.select(*_AREA, F.slice(F.array_sort(ranked), 1, n).alias("closest"))


def comparable_sales_job(messages: DataFrame, sales: DataFrame, listings_path: str) -> DataFrame:
    """Up to five comparable sales per listing record, by rank.

    The decoded listings' keys are written to ``listings_path``, so that each
    message is decoded once. Records without a living area or zip code have none.
    """
    decoded = decoded_messages(messages).select("msg_id", *_AREA).where("sqft_living is not null and zipcode is not null")
    decoded.write.parquet(listings_path)
    listings = messages.sparkSession.read.parquet(listings_path)
    ranks = listings.join(closest_sales(listings, sales), [*_AREA]).select("msg_id", F.posexplode("closest").alias("place", "sale"))
    return ranks.select(
        "msg_id",
        (F.col("place") + 1).alias("rank"),
        F.col("sale.id").alias("sale_id"),
        F.col("sale.sale_date").alias("sale_date"),
        F.col("sale.price").alias("sale_price"),
        F.col("sale.sqft_living").alias("sale_sqft_living"),
    )


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five sales in its zip code that are closest in living area, for each record of the listing topic."""
    messages = spread(read_table(spark, data_dir, "listing_messages"))
    return comparable_sales_job(messages, read_table(spark, data_dir, "house_sales"), new_output_path(spark, "comparable-listings"))
