"""Price-cut alerts equal a plain version, in whatever order records arrive, and across restarts."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hedonic.plans.scoring import train_and_save_ridge
from hedonic.plans.model import PriceModel
from hedonic.sources.messages import MESSAGE_COLUMNS, table_stream
from hedonic.storage import new_output_path, read_table
from hedonic.streaming.price_cuts import price_cuts, read_alerts, start_price_cut_stream
from hedonic.streaming.scoring import DRAIN, run_to_completion
from tests.oracles import decode, reject_reason


@pytest.fixture(scope="module")
def model_path(spark, small):
    path = new_output_path(spark, "test-cuts-model")
    train_and_save_ridge(read_table(spark, small, "house_sales"), path)
    return path


def plain_alerts(records, valuations) -> set:
    """(msg_id, id, old_price, new_price) of every cut to below the valuation."""
    seen, last, alerts = set(), {}, set()
    for r in sorted(records, key=lambda r: (r["kafka_ts"], r["msg_id"])):
        record = (r["topic"], r["kafka_partition"], r["key"], r["value"])
        fields = decode(r["value"])
        if record in seen or reject_reason(r["value"]) or fields["id"] is None or fields["price"] is None:
            continue
        seen.add(record)
        listing, price = fields["id"].strip(" "), fields["price"]
        if listing in last and price < last[listing] and price < valuations[r["msg_id"]]:
            alerts.add((r["msg_id"], listing, last[listing], price))
        last[listing] = price
    return alerts


def with_more_offers(messages):
    """The records, and for each the same listing at other prices, hours and days later, some of them delivered twice."""
    text = F.col("value").cast("string")
    parts = [messages]
    for i, (hours, factor) in enumerate([(1, 7), (1, 3), (30, 5), (900, 2)], start=1):
        price = F.concat(F.lit('"price": '), (F.pmod(F.xxhash64("msg_id"), F.lit(90)) * 1000 * factor).cast("string"))
        later = messages.withColumn("value", F.regexp_replace(text, F.lit(r'"price": ?[0-9]+'), price).cast("binary"))
        later = later.withColumn("kafka_ts", F.col("kafka_ts") + F.expr(f"make_dt_interval(0, {hours}, {i})")).withColumn("msg_id", F.col("msg_id") + i * 10**9)
        parts += [later, later.where("msg_id % 3 = 0").withColumn("msg_id", -F.col("msg_id")).withColumn("kafka_ts", F.col("kafka_ts") - F.expr("interval 2 hours"))]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_any_order_of_arrival_gives_the_same_alerts(spark, request, folder, model_path):
    records = with_more_offers(read_table(spark, request.getfixturevalue(folder), "listing_messages")).collect()
    model = PriceModel.load(spark, model_path)
    from hedonic.plans.routing import replies, route_messages

    valued = replies(route_messages(model, spark.createDataFrame(records, MESSAGE_COLUMNS))).collect()
    want = plain_alerts(records, {r["msg_id"]: r["prediction"] for r in valued})
    random.Random(1).shuffle(records)
    topic, out = new_output_path(spark, "test-cuts-topic"), new_output_path(spark, "test-cuts")
    # Each part arrives while the query is down; the last restart finds nothing new.
    for i in range(4):
        if i < 3:
            spark.createDataFrame(records[i::3], MESSAGE_COLUMNS).coalesce(1).write.mode("append").parquet(topic)
        run_to_completion(start_price_cut_stream(table_stream(spark, topic), model_path, out, DRAIN))
    got = {tuple(r)[:4] for r in read_alerts(spark, out).collect()}
    assert want and got == want
    changes = spark.read.parquet(f"{out}/changes")
    assert changes.where("withdrawn").count() > 0


def test_a_listing_with_many_offers_in_and_across_hours(spark):
    start = dt.datetime(2025, 1, 1)
    prices = [random.Random(i).randrange(100, 200) for i in range(500)]
    rows = [((None, i, None, str(i)), start + dt.timedelta(minutes=7 * i + 300 * (i // 50)), i, "a", p, 150.0) for i, p in enumerate(prices)]
    schema = "record STRUCT<topic: STRING, kafka_partition: INT, key: STRING, value: STRING>, kafka_ts TIMESTAMP, msg_id BIGINT, id STRING, price INT, prediction DOUBLE"
    got = {(r["msg_id"], r["old_price"], r["new_price"]) for r in price_cuts(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(i, prices[i - 1], p) for i, p in enumerate(prices) if i and p < prices[i - 1] and p < 150}


def test_no_records(spark, model_path):
    topic, out = new_output_path(spark, "test-cuts-topic"), new_output_path(spark, "test-cuts")
    spark.createDataFrame([], MESSAGE_COLUMNS).write.parquet(topic)
    run_to_completion(start_price_cut_stream(table_stream(spark, topic), model_path, out, DRAIN))
    assert read_alerts(spark, out).count() == 0
