"""Reports built on the price model, checked against row-by-row Python."""

from __future__ import annotations

import math
from collections import defaultdict

from hedonic.plans.valuations import current_valuations, errors_by_zipcode, price_gaps, scored_listings


def test_current_valuation_is_the_latest_record(spark, odd):
    scored = scored_listings(spark, odd)
    rows = scored.collect()
    latest: dict[str, tuple] = {}
    counts: dict[str, int] = defaultdict(int)
    for r in rows:
        if r["id"] is None:
            continue
        counts[r["id"]] += 1
        key = (r["kafka_ts"], r["kafka_partition"], r["kafka_offset"])
        if r["id"] not in latest or key > latest[r["id"]][0]:
            latest[r["id"]] = (key, r["msg_id"], r["prediction"])
    got = {r["id"]: (r["msg_id"], r["prediction"], r["n_records"]) for r in current_valuations(scored).collect()}
    assert got == {k: (v[1], v[2], counts[k]) for k, v in latest.items()}


def test_price_gap_per_zipcode(spark, small):
    scored = scored_listings(spark, small)
    rows = [r for r in scored.collect() if r["price"] is not None]
    groups = defaultdict(list)
    for r in rows:
        groups[r["zipcode"]].append(r)
    got = {r["zipcode"]: r for r in price_gaps(scored).collect()}
    assert set(got) == set(groups)
    for z, members in groups.items():
        g = got[z]
        assert g["n_listings"] == len(members)
        assert math.isclose(g["mean_gap"], sum(m["price"] - m["prediction"] for m in members) / len(members), rel_tol=1e-9, abs_tol=1e-6)


def test_errors_by_zipcode(spark):
    df = spark.createDataFrame([(1, 3.0, 1.0), (1, 1.0, 2.0), (None, 5.0, 5.0)], "zipcode INT, label DOUBLE, prediction DOUBLE")
    got = {r["zipcode"]: (r["n_holdout"], r["rmse"], r["mean_residual"]) for r in errors_by_zipcode(df).collect()}
    assert got[1][0] == 2 and math.isclose(got[1][1], math.sqrt((4 + 1) / 2)) and math.isclose(got[1][2], 0.5)
    assert got[None] == (1, 0.0, 0.0)
