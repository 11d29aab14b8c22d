"""The resale price index against a plain least-squares fit over all pairs."""

from __future__ import annotations

import datetime
import math
import re

import numpy as np
import pytest

from hedonic.plans.price_index import index_resales
from hedonic.storage import read_table
from tests.conftest import DATA_ROOT


def _day(text):
    for pattern, layout in ((r"\d{8}T000000", "%Y%m%dT000000"), (r"\d{4}-\d\d-\d\d", "%Y-%m-%d")):
        if text and re.fullmatch(pattern, text):
            try:
                return datetime.datetime.strptime(text, layout).date()
            except ValueError:
                return None
    return None


def _plain(rows):
    prices = {}
    for house, date, price in rows:
        if _day(date) and price is not None and 0 < price < math.inf:
            prices.setdefault(house, {}).setdefault(_day(date), set()).add(price)
    pairs = []
    for days in prices.values():
        sales = [(d.replace(month=d.month - (d.month - 1) % 3, day=1), min(p)) for d, p in sorted(days.items()) if len(p) == 1]
        pairs += [(a, b, math.log(q / p)) for (a, p), (b, q) in zip(sales, sales[1:]) if a != b]
    quarters = sorted({q for a, b, _ in pairs for q in (a, b)})
    linked = {quarters[0]} if quarters else set()
    for _ in quarters:
        linked |= {q for a, b, _ in pairs if a in linked or b in linked for q in (a, b)}
    design = np.zeros((len(pairs), len(quarters)))
    for i, (a, b, _) in enumerate(pairs):
        design[i, quarters.index(a)], design[i, quarters.index(b)] = -1, 1
    levels = np.linalg.lstsq(design[:, 1:], [g for *_, g in pairs], rcond=None)[0] if pairs else []
    return {q: (sum(q in p[:2] for p in pairs), 100 * math.exp(v) if q in linked else None) for q, v in zip(quarters, [0, *levels])}


def _check(got, want):
    assert {r["quarter"]: r["n_pairs"] for r in got} == {q: n for q, (n, _) in want.items()}
    for r in got:
        index = want[r["quarter"]][1]
        assert (r["price_index"] is None) == (index is None) and (index is None or math.isclose(r["price_index"], index, rel_tol=1e-9))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_index_of_the_sales_table(spark, folder):
    sales = read_table(spark, str(DATA_ROOT / folder), "house_sales")
    want = _plain([(r["id"], r["date"], r["price"]) for r in sales.collect()])
    assert want
    _check(index_resales(sales).collect(), want)


def test_unlinked_quarters_and_days_with_two_prices(spark):
    rows = [("a", "2020-01-05", 100.0), ("a", "2020-04-05", 110.0), ("a", "2020-04-05", 110.0), ("b", "2021-01-01", 50.0), ("b", "20210701T000000", 70.0)]
    rows += [("c", "2020-01-01", 10.0), ("c", "2020-05-01", 20.0), ("c", "2020-05-01", 30.0), ("c", "2020-06-01", 12.0), ("d", "2020-01-01", 5.0), ("d", "x", 9.0)]
    schema = "id STRING, date STRING, price DOUBLE"
    _check(index_resales(spark.createDataFrame(rows, schema)).collect(), _plain(rows))
    assert index_resales(spark.createDataFrame([], schema)).count() == 0
