"""Watch the listing stream for bargains: price cuts to below the model's valuation.

Records can arrive late, in any order and more than once, so an alert may have
to be corrected. The stream therefore keeps every offer in a table and logs
changes: an alert, or its withdrawal when a late record shows that it was none.
Each micro-batch compares only the listings that it touches, and writes to
folders of its own that a replay of the batch replaces. A restart neither loses
nor repeats anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hedonic.plans.model import PriceModel
from hedonic.plans.routing import classify_messages
from hedonic.storage import path_exists
from hedonic.streaming.scoring import Trigger

OFFERS = (
    "record STRUCT<topic: STRING, kafka_partition: INT, key: STRING, value: STRING>, "
    "kafka_ts TIMESTAMP, msg_id BIGINT, id STRING, price INT, prediction DOUBLE, batch_id BIGINT"
)
ALERT = ("msg_id", "id", "old_price", "new_price", "prediction")
CHANGES = "msg_id BIGINT, id STRING, old_price INT, new_price INT, prediction DOUBLE, withdrawn BOOLEAN, batch_id BIGINT"


def listing_offers(model: PriceModel, messages: DataFrame) -> DataFrame:
    """The scorable records that name a listing and a price, valued by the model; ``record`` is alike for redeliveries."""
    keys = ("msg_id", "kafka_ts", "topic", "kafka_partition", "key")
    priced = classify_messages(messages, keys).where("reason is null and id is not null and price is not null")
    record = F.struct("topic", "kafka_partition", F.sha2("key", 256).alias("key"), F.sha2("raw", 256).alias("value"))
    named = priced.withColumn("record", record).withColumn("id", F.trim("id"))
    return model.predict(named, ["record", "kafka_ts", "msg_id", "id", "price"])


def price_cuts(offers: DataFrame) -> DataFrame:
    """Each offer below both the listing's offer before it and its own valuation.

    Redeliveries count once, at their earliest time. Offers are compared hour by
    hour, then each hour's first one with the last one before that hour, so that a
    listing with very many offers is not sorted by one task.
    """
    first = F.min(F.struct("kafka_ts", "msg_id", "price", "prediction")).alias("offer")
    unique = offers.groupBy("record", "id").agg(first).select("id", "offer.*", F.date_trunc("hour", "offer.kafka_ts").alias("hour"))
    in_hour = Window.partitionBy("id", "hour").orderBy("kafka_ts", "msg_id")
    hourly = unique.withColumn("old_price", F.lag("price").over(in_hour)).withColumn(
        "closing_price", F.last("price").over(in_hour.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    )
    # All but the first offers of an hour have their predecessor already, and are set apart by their msg_id.
    settled = F.when(F.col("old_price").isNotNull(), F.col("msg_id"))
    before = F.lag("closing_price").over(Window.partitionBy("id", settled).orderBy("hour"))
    compared = hourly.withColumn("old_price", F.coalesce("old_price", before)).withColumnRenamed("price", "new_price")
    return compared.where("new_price < old_price and new_price < prediction").select(*ALERT)


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def current_alerts(changes: DataFrame) -> DataFrame:
    """The alerts that stand after all changes."""
    latest = F.max_by(F.struct(*ALERT[1:], "withdrawn"), "batch_id").alias("latest")
    return changes.groupBy("msg_id").agg(latest).select("msg_id", "latest.*").where("not withdrawn").drop("withdrawn")


def read_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    """The alerts that stand now at the output of :func:`start_price_cut_stream`."""
    return current_alerts(_table(spark, f"{out_path}/changes", CHANGES))


def changed_alerts(alerts: DataFrame, published: DataFrame) -> DataFrame:
    """What to publish so that ``published`` becomes ``alerts``: new or corrected ones, and withdrawals."""
    now, old = alerts.withColumn("new", F.struct(*ALERT)), published.withColumn("old", F.struct(*ALERT))
    both = now.select("msg_id", "new").join(old.select("msg_id", "old"), "msg_id", "full").where(~F.col("new").eqNullSafe(F.col("old")))
    return both.select(F.coalesce("new", "old").alias("alert"), F.col("new").isNull().alias("withdrawn")).select("alert.*", "withdrawn")


def start_price_cut_stream(stream: DataFrame, model_path: str, out_path: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Start watching a stream of listing records, or resume from the checkpoint inside ``out_path``.

    Writes all offers to ``out_path``/offers and the changes of alerts to
    ``out_path``/changes, by batch. An offer keeps the valuation of the model that
    was published when the query started.
    """
    model = PriceModel.load(stream.sparkSession, model_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        listing_offers(model, batch).write.mode("overwrite").parquet(f"{out_path}/offers/batch_id={batch_id}")
        offers = _table(spark, f"{out_path}/offers", OFFERS)
        touched = offers.where(F.col("batch_id") == batch_id).select("id").distinct()
        published = current_alerts(_table(spark, f"{out_path}/changes", CHANGES).where(F.col("batch_id") < batch_id))
        changes = changed_alerts(price_cuts(offers.join(touched, "id", "left_semi")), published.join(touched, "id", "left_semi"))
        changes.write.mode("overwrite").parquet(f"{out_path}/changes/batch_id={batch_id}")

    return trigger.apply(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out_path}/checkpoint")).start()
