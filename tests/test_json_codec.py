"""Listing-message decoding, reject reasons, failure reports and reply encoding."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from hedonic.functions.json_codec import decode_failures, decode_listings, encode_reply
from hedonic.plans.routing import classify_messages
from hedonic.schema import DEFAULT_SPEC, LISTING_COLUMNS
from hedonic.storage import read_table
from tests import oracles

# Made-up listing messages for the test, covering each decoding rule.
EDGE_MESSAGES = [
    b'{"id":"1","date":"2014-10-13","price":5,"bedrooms":3,"bathrooms":1,"x":1}',
    b'{"id":1,"bedrooms":3}',
    b'{"id":"1","date":"20141013T000000","price":5,"bedrooms":3}',
    b'{"id":"1","price":221900.0,"bedrooms":3}',
    b'{"id":"1","price":3000000000,"bedrooms":3}',
    b'{"id":"1","bedrooms":"3","bathrooms":1.5}',
    b'{"ID":"1","bedrooms":3}',
    b"not json",
    b'[{"id":"1"}]',
    b"",
    None,
    b"   \n\t ",
    b'{"id":"1","price":5,"bed',
    b'{"id":"1"}{"id":"2"}',
    b'{"a":1},{"b":2}',
    b"null",
    b"5",
    b'  {"id":" 1 ","bedrooms":2,"bathrooms":1.25,"sqft_living":900,"floors":1.5}\n',
    b'{"id":1.50,"bathrooms":"NaN","date":"2014-1-3"}',
    b'{"id":true,"date":"2014-10-13T00:00:00","grade":7.0}',
    b'{"id":{"a":1},"bathrooms":7.133e+05,"floors":-0,"zipcode":-2147483648}',
    b'{"id":"1","date":"2014-02-30","sqft_living":2147483648}',
    '{"id":"caf\\u00e9 \\"q\\"","remarks":"Straße \\"price\\": 5","price":7}'.encode(),
    b'{"id":"1","bedrooms":3}]garbage}',
    b'{"id":"1","bedrooms":3}]}',
    b'{"id":"1","bedrooms":3}] , [{}',
    b'{"id":"1","bedrooms":3},5',
    b'{"extra":{"id":1.50,"bedrooms":"x"},"id":2.50,"bedrooms":"3"}',
    b'{"id":2.50,"bedrooms":"3","extra":{"id":1.50,"bedrooms":"x"}}',
    b'{"id":"1","id":3.10,"bedrooms":2,"bedrooms":4}',
    b'{"id":"1","bedrooms":"' + b'x\\"' * 20_000 + b'"}',
    b'{"id":"9","date":"2024-11-04","price":706600,"bedrooms":3,"bathrooms":1.75,"sqft_living":2720,'
    b'"sqft_lot":4000,"floors":1.0,"waterfront":0,"view":0,"condition":3,"grade":7,"sqft_above":2720,'
    b'"sqft_basement":0,"yr_built":2002,"yr_renovated":0,"zipcode":93107,"lat":44.7959,"long":-93.5563,'
    b'"sqft_living15":2470,"sqft_lot15":17073}',
]


def _frame(spark, payloads):
    return spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "msg_id BIGINT, value BINARY")


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b


def _check_decode(rows, payloads):
    assert len(rows) == len(payloads)
    for r in rows:
        want = oracles.decode(payloads[r["msg_id"]])
        for c in LISTING_COLUMNS:
            assert _same(r[c], want[c]), (r["msg_id"], c, r[c], want[c], payloads[r["msg_id"]][:200])


def test_decode_edge_cases(spark):
    rows = decode_listings(_frame(spark, EDGE_MESSAGES)).collect()
    _check_decode(rows, EDGE_MESSAGES)


def test_decode_specific_rules(spark):
    rows = {r["msg_id"]: r for r in decode_listings(_frame(spark, EDGE_MESSAGES)).collect()}
    assert rows[0]["bathrooms"] == 1.0 and rows[0]["price"] == 5
    assert rows[1]["id"] == "1"
    assert rows[2]["date"] is None and rows[2]["price"] == 5
    assert rows[3]["price"] is None and rows[4]["price"] is None
    assert rows[5]["bedrooms"] is None and rows[5]["bathrooms"] == 1.5
    assert rows[6]["id"] is None and rows[6]["bedrooms"] == 3
    for i in (7, 8, 9, 10, 12, 13, 14, 15, 16):
        assert all(rows[i][c] is None for c in LISTING_COLUMNS), i
    assert rows[17]["id"] == " 1 "
    assert rows[18]["id"] == "1.50" and rows[18]["bathrooms"] is None and rows[18]["date"] is None
    assert rows[19]["id"] is None and rows[19]["date"] is None and rows[19]["grade"] is None
    assert rows[20]["id"] is None and rows[20]["bathrooms"] == 713300.0 and rows[20]["zipcode"] == -(2**31)
    assert rows[21]["date"] is None and rows[21]["sqft_living"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_oracle_on_tables(spark, folder):
    from tests.conftest import DATA_ROOT

    messages = read_table(spark, str(DATA_ROOT / folder), "listing_messages")
    payloads = {r["msg_id"]: (bytes(r["value"]) if r["value"] is not None else None) for r in messages.select("msg_id", "value").collect()}
    rows = decode_listings(messages).collect()
    assert len(rows) == len(payloads)
    for r in rows:
        want = oracles.decode(payloads[r["msg_id"]])
        for c in LISTING_COLUMNS:
            assert _same(r[c], want[c]), (folder, r["msg_id"], c, r[c], want[c])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reject_reasons_match_oracle(spark, folder):
    from tests.conftest import DATA_ROOT

    messages = read_table(spark, str(DATA_ROOT / folder), "listing_messages")
    payloads = {r["msg_id"]: (bytes(r["value"]) if r["value"] is not None else None) for r in messages.select("msg_id", "value").collect()}
    got = {r["msg_id"]: r["reason"] for r in classify_messages(messages).select("msg_id", "reason").collect()}
    want = {k: oracles.reject_reason(v) for k, v in payloads.items()}
    assert got == want


def test_reject_reasons_edge_cases(spark):
    got = {r["msg_id"]: r["reason"] for r in classify_messages(_frame(spark, EDGE_MESSAGES)).collect()}
    assert got == {i: oracles.reject_reason(p) for i, p in enumerate(EDGE_MESSAGES)}
    assert got[9] == "empty" and got[10] == "empty" and got[11] == "empty"
    assert got[7] == "not_json_object" and got[13] == "not_json_object" and got[15] == "not_json_object"
    assert got[17] is None and got[31] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_failures_match_oracle(spark, folder):
    from tests.conftest import DATA_ROOT

    messages = read_table(spark, str(DATA_ROOT / folder), "listing_messages")
    payloads = {r["msg_id"]: (bytes(r["value"]) if r["value"] is not None else None) for r in messages.select("msg_id", "value").collect()}
    got = sorted((r["msg_id"], r["field"], r["raw"]) for r in decode_failures(messages).collect())
    want = sorted((k, f, raw) for k, v in payloads.items() for f, raw in oracles.decode_failures(v))
    assert got == want


def test_decode_failures_edge_cases(spark):
    got = sorted((r["msg_id"], r["field"], r["raw"]) for r in decode_failures(_frame(spark, EDGE_MESSAGES)).collect())
    assert (3, "price", "221900.0") in got
    assert (4, "price", "3000000000") in got
    assert (5, "bedrooms", '"3"') in got
    assert not any(m == 6 for m, _, _ in got)


def test_encode_reply_formats(spark):
    rows = [("1", 221900.0), (None, 1.5), ("2", 12345678.9), ("3", float("nan")), (None, None), ('q"\\\x01é', 1e-4)]
    df = spark.createDataFrame(rows, "id STRING, prediction DOUBLE")
    got = [r[0] for r in df.select(encode_reply(F.col("id"), F.col("prediction"))).collect()]
    assert got[0] == '{"id":"1","prediction":221900.0}'
    assert got[1] == '{"prediction":1.5}'
    assert got[2] == '{"id":"2","prediction":1.23456789E7}'
    assert got[3] == '{"id":"3","prediction":"NaN"}'
    assert got[4] == "{}"
    assert json.loads(got[5]) == {"id": 'q"\\\x01é', "prediction": 1e-4}
    assert '"prediction":1.0E-4' in got[5]


@pytest.mark.parametrize("only_rejects", [False, True])
def test_each_payload_is_parsed_once(spark, only_rejects):
    messages = _frame(spark, EDGE_MESSAGES)
    classified = classify_messages(messages).select("msg_id", *DEFAULT_SPEC.numeric, "reason")
    if only_rejects:
        classified = classified.where(F.col("reason").isNotNull())
    plan = classified._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(") == 1
