"""Value ranges equal ranges computed in plain Python, and the reports beside them add up."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from hedonic.operators.regression import RIDGE
from hedonic.plans.model import fit_price_model
from hedonic.plans.routing import classify_messages
from hedonic.plans.value_ranges import error_ranks, value_ranges_job
from hedonic.storage import new_output_path, read_table


def reach(errors: list[float]) -> float | None:
    """The error that nine in ten stay below, or None for fewer than nine."""
    return sorted(errors)[-(-9 * (len(errors) + 1) // 10) - 1] if len(errors) >= 9 else None


def test_ranks_equal_sorted_errors(spark):
    by_zip = {1: [float(i % 7) for i in range(40)], 2: [5.0] * 9, 3: [1.0] * 8, 4: [i * 1e4 for i in range(19)], None: [2.5, 1e9]}
    rows = [(z, e) for z, errors in by_zip.items() for e in errors]
    got = {r["zipcode"]: (r["n_sales"], r["reach"]) for r in error_ranks(spark.createDataFrame(rows, "zipcode INT, error DOUBLE")).collect()}
    want = {z: (len(e), reach(e)) for z, e in by_zip.items() if z is not None}
    everything = [e for _, e in rows]
    assert got == want | {None: (len(everything), reach(everything))}


@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_ranges_equal_a_plain_version(spark, request, folder):
    data_dir, out = request.getfixturevalue(folder), new_output_path(spark, "test-ranges")
    sales, messages = read_table(spark, data_dir, "house_sales"), read_table(spark, data_dir, "listing_messages")
    got = {r["msg_id"]: r for r in value_ranges_job(sales, messages, out).collect()}

    model, data = fit_price_model(sales, *RIDGE, train_sides=("fit",))
    errors: dict = {}
    for r in model.predict(data.rows("validation"), ["zipcode", "price"]).collect():
        errors.setdefault(r["zipcode"], []).append(abs(r["price"] - r["prediction"]))
    everything = [e for values in errors.values() for e in values]

    def expected(zipcode):
        own = errors.get(zipcode, []) if zipcode is not None else []
        used = own if len(own) >= 9 else everything
        return len(used), reach(used)

    scored = model.predict(classify_messages(messages).where("reason is null"), ["msg_id", "zipcode"]).collect()
    assert len(scored) == len(got) > 0
    for r in scored:
        n, q = expected(r["zipcode"])
        row = got[r["msg_id"]]
        assert (row["prediction"], row["n_sales"]) == (r["prediction"], n)
        if q is None:
            assert row["low"] is None and row["high"] is None
        else:
            assert math.isclose(row["low"], r["prediction"] - q) and math.isclose(row["high"], r["prediction"] + q)

    report = spark.read.parquet(f"{out}/coverage")
    overall = report.where("overall").first()
    held = [(r["price"], r["prediction"], expected(r["zipcode"])[1]) for r in model.predict(data.rows("holdout"), ["zipcode", "price"]).collect()]
    assert overall["n_holdout"] == len(held) == report.where("not overall").agg(F.sum("n_holdout")).first()[0]
    if everything and reach(everything) is not None:
        assert math.isclose(overall["share_held"], sum(abs(p - v) <= q for p, v, q in held) / len(held))


def test_too_few_sales_for_a_range(spark, small):
    sales = read_table(spark, small, "house_sales").limit(12)
    rows = value_ranges_job(sales, read_table(spark, small, "listing_messages"), new_output_path(spark, "test-ranges")).collect()
    assert rows and all(r["low"] is None and r["high"] is None and r["n_sales"] < 9 for r in rows)
