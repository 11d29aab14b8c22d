"""Comparable sales and input drift equal brute-force versions in plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from hedonic.operators.cleaning import clean_rows
from hedonic.plans.backtest import sale_day
from hedonic.plans.comparables import comparable_sales
from hedonic.plans.drift import input_drift, input_drift_by_month
from hedonic.plans.routing import classify_messages
from hedonic.schema import DEFAULT_SPEC
from hedonic.sources.messages import decoded_messages
from hedonic.storage import read_table


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_closest_sales_of_every_listing(spark, request, folder):
    data = request.getfixturevalue(folder)
    sales = defaultdict(set)
    for r in read_table(spark, data, "house_sales").withColumn("day", sale_day(F.col("date"))).collect():
        if r["sqft_living"] is not None and r["price"] is not None and r["price"] > 0:
            sales[r["zipcode"]].add((r["id"], r["day"], r["price"], r["sqft_living"]))
    want = {}
    for r in decoded_messages(read_table(spark, data, "listing_messages")).collect():
        if r["sqft_living"] is None or r["zipcode"] is None:
            continue
        order = lambda s: (abs(s[3] - r["sqft_living"]), -(s[1] or date.min).toordinal(), s[0], s[2], s[3])
        for rank, sale in enumerate(sorted(sales[r["zipcode"]], key=order)[:5], 1):
            want[r["msg_id"], rank] = sale
    got = comparable_sales(spark, data).collect()
    assert len(got) == len(want) > 0
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want


def test_distances_between_listings_and_sales(spark, odd):
    inputs = [*DEFAULT_SPEC.numeric, *DEFAULT_SPEC.categorical]
    listings = classify_messages(read_table(spark, odd, "listing_messages"), ("kafka_ts",)).where("reason is null")
    months = defaultdict(list)
    for r in listings.select(F.unix_seconds("kafka_ts").alias("at"), *inputs).collect():
        months[datetime.fromtimestamp(r["at"], UTC).date().replace(day=1)].append(r)
    sales = clean_rows(read_table(spark, odd, "house_sales")).select(*inputs).collect()
    got = {(r["month"], r["input"]): r for r in input_drift_by_month(spark, odd).collect()}
    assert len(got) == len(months) * len(inputs)
    for (month, name), row in got.items():
        listed, sold = (Counter(r[name] for r in rows) for rows in (months[month], sales))
        n, m = len(months[month]), len(sales)
        values = set(listed) | set(sold)
        if name in DEFAULT_SPEC.numeric:
            want = max(abs(sum(c for x, c in listed.items() if x <= v) / n - sum(c for x, c in sold.items() if x <= v) / m) for v in values)
        else:
            want = sum(abs(listed[v] / n - sold[v] / m) for v in values) / 2
        assert row["n_listings"] == n and math.isclose(row["distance"], want, abs_tol=1e-9)


def test_equal_inputs_have_no_drift(spark, small):
    sales = clean_rows(read_table(spark, small, "house_sales"))
    rows = input_drift(sales.withColumn("month", F.lit("2025-01-01").cast("date")), sales).collect()
    assert len(rows) == 7 and all(r["distance"] < 1e-12 for r in rows)
    assert all(r["distance"] is None for r in input_drift(sales.withColumn("month", F.lit("2025-01-01").cast("date")), sales.limit(0)).collect())
