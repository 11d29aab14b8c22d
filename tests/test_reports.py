"""Reports over the topic and the sales: unseen categories, category matches, rejected training rows."""

from __future__ import annotations

from collections import Counter

import pytest

from hedonic.operators.cleaning import clean_rows, rejected_training_rows
from hedonic.operators.vocabulary import learn_vocabulary
from hedonic.plans.exports import category_match
from hedonic.plans.messages import unseen_categories
from hedonic.sources.csv_files import csv_scan
from hedonic.storage import new_output_path, read_table
from tests import oracles
from tests.conftest import DATA_ROOT

CATEGORIES = ("grade", "condition", "zipcode")


def _payloads(messages):
    return [bytes(r["value"]) if r["value"] is not None else None for r in messages.select("value").collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unseen_categories_match_oracle(spark, folder):
    data = str(DATA_ROOT / folder)
    vocab = learn_vocabulary(clean_rows(read_table(spark, data, "house_sales")))
    messages = read_table(spark, data, "listing_messages")
    got = {(r["column_name"], r["value"]): r["n_records"] for r in unseen_categories(messages, vocab).collect()}
    want: Counter = Counter()
    for raw in _payloads(messages):
        rec = oracles.decode(raw)
        if all(v is None for v in rec.values()):
            continue
        for c in CATEGORIES:
            value = None if rec[c] is None else str(rec[c])
            if value is None or value not in vocab.labels_of(c):
                want[(c, value)] += 1
    assert got == dict(want)


def test_category_match_counts(spark, medium):
    lines = read_table(spark, medium, "sale_exports")
    folder = new_output_path(spark, "test-match")
    (
        lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line").write.partitionBy("file_name").text(folder)
    )
    messages = read_table(spark, medium, "listing_messages")
    got = {r["column_name"]: r for r in category_match(csv_scan(spark, folder), messages).collect()}
    raw = [(r["file_name"], r["line_no"], r["line"]) for r in lines.collect()]
    types = {name: t for _, name, t in oracles.infer_csv_types(raw)}
    names = [oracles.unquote(c) for c in raw[0][2].rstrip("\r").split(",")] if raw[0][1] == 0 else None
    assert names is not None
    vocab = {c: set() for c in CATEGORIES}
    headers = {f: text.rstrip("\r") for f, n, text in raw if n == 0}
    for f, n, text in raw:
        text = text[:-1] if text.endswith("\r") else text
        if text == "" or text == headers[f]:
            continue
        cells = [oracles.unquote(x) for x in text.split(",")]
        for c in CATEGORIES:
            i = names.index(c)
            if i < len(cells) and cells[i] != "":
                v = cells[i]
                vocab[c].add(str(int(v)) if types[c] in ("INT", "BIGINT") else (repr(float(v)) if types[c] == "DOUBLE" else v))
    decoded = [oracles.decode(p) for p in _payloads(messages)]
    for c in CATEGORIES:
        assert got[c]["inferred_type"] == types[c]
        assert got[c]["n_vocab"] == len(vocab[c])
        assert got[c]["n_records_matched"] == sum(1 for rec in decoded if rec[c] is not None and str(rec[c]) in vocab[c])


def test_rejected_training_rows_name_the_first_null(spark, odd):
    sales = read_table(spark, odd, "house_sales")
    got = sorted((r["id"], r["reason"]) for r in rejected_training_rows(sales).collect())
    want = []
    for r in sales.collect():
        for c in ("price", "bedrooms", "bathrooms", "sqft_living", "floors"):
            if r[c] is None:
                want.append((r["id"], c))
                break
    assert got == sorted(want)


def test_membership_join_equals_in_list(spark, medium, monkeypatch):
    from hedonic.operators import vocabulary

    vocab = learn_vocabulary(clean_rows(read_table(spark, medium, "house_sales")))
    messages = read_table(spark, medium, "listing_messages")
    def key(row):
        return tuple((x is None, str(x)) for x in row)

    small = sorted((tuple(r) for r in unseen_categories(messages, vocab).collect()), key=key)
    monkeypatch.setattr(vocabulary, "INLINE_MEMBERSHIP", 0)
    joined = sorted((tuple(r) for r in unseen_categories(messages, vocab).collect()), key=key)
    assert small == joined and small
