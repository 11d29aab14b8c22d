"""Replayed rejects equal a plain-Python reading of all records."""

from __future__ import annotations

import json
import re

import pytest

from hedonic.functions.lenient_json import decode_leniently
from hedonic.operators.regression import RIDGE
from hedonic.plans.model import fit_price_model
from hedonic.plans.replay import replay_job
from hedonic.schema import DECLARED_TYPES
from hedonic.storage import new_output_path, read_table
from tests.oracles import NUMERIC, FloatLit, IntLit, _reject_constant, reject_reason

INPUTS = [*NUMERIC, "grade", "condition", "zipcode"]
FIELDS = ("id", *INPUTS)
NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def lenient(raw: bytes | None) -> dict:
    """The fields of a payload, read leniently."""
    found = dict.fromkeys(FIELDS)
    try:
        # Objects are kept as tuples of pairs, in the order of the text.
        value = json.loads((raw or b"").decode("utf-8", errors="replace"), parse_int=IntLit, parse_float=FloatLit, parse_constant=_reject_constant, object_pairs_hook=tuple)
    except ValueError:
        return found
    if isinstance(value, list) and len(value) == 1:
        value = value[0]
    if not isinstance(value, tuple):
        return found
    for name in FIELDS:
        same = [v for n, v in value if n == name] or [v for n, v in value if n.lower() == name]
        v = same[-1] if same else None
        written = isinstance(v, (IntLit, FloatLit))
        if name == "id":
            found[name] = str.__str__(v) if isinstance(v, str) else None
        elif written or (isinstance(v, str) and NUMBER.fullmatch(v)):
            number = float(v)
            if DECLARED_TYPES[name] == "DOUBLE":
                found[name] = number
            elif number.is_integer() and -(2**31) <= number < 2**31:
                found[name] = int(number)
    return found


# Made-up payloads for the test.
PAYLOADS = [
    '[{"id": "a", "bedrooms": 3}]', '[{"id": "a"}, {"id": "b"}]', '[[{"id": "a"}]]', "[]", '{"id": "a"} {"id": "b"}',
    '{"ID": "x", "Id": "y", "BEDROOMS": "4", "bathrooms": "2.25"}', '{"id": null, "ID": "x"}', '{"ID": 12.50, "Floors": 1}',
    '{"bedrooms": 3.0, "sqft_living": 2e3, "grade": "7.0", "zipcode": "9.8103e4"}', '{"bedrooms": 3.5, "grade": 1e10, "zipcode": "2147483648"}',
    '{"bedrooms": " 3", "bathrooms": "NaN", "floors": "", "grade": "+7", "zipcode": "098103"}', '{"bedrooms": true, "grade": [7], "zipcode": {"a": 1}}',
    '{"Grade": 7, "grade": "seven", "GRADE": 8}', '{"bedrooms": 1, "bedrooms": "2\\n"}', "", " ", "null", '{"id": "a"', '{"bedrooms": -0.0, "sqft_living": 100.00}',
]


def test_lenient_reading(spark):
    rows = spark.createDataFrame([(i, p.encode()) for i, p in enumerate(PAYLOADS)] + [(99, None)], "msg_id BIGINT, value BINARY")
    got = {r["msg_id"]: r.asDict() for r in decode_leniently(rows, ["msg_id"], FIELDS).collect()}
    assert got == {r["msg_id"]: {"msg_id": r["msg_id"]} | lenient(r["value"]) for r in rows.collect()}


@pytest.mark.parametrize("folder", ["odd", "medium"])
def test_replay_equals_a_plain_version(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    messages = read_table(spark, data_dir, "listing_messages")
    model, _ = fit_price_model(read_table(spark, data_dir, "house_sales"), *RIDGE)
    got = {r["msg_id"]: r for r in replay_job(model, messages, new_output_path(spark, "test-replay")).collect()}

    records = sorted(messages.collect(), key=lambda r: (r["kafka_ts"], r["msg_id"]))
    read = {r["msg_id"]: lenient(r["value"]) for r in records}
    latest: dict = {}
    for fields in read.values():
        if fields["id"] is not None:
            latest.setdefault(fields["id"].strip(" "), {}).update({c: fields[c] for c in INPUTS if fields[c] is not None})
    rejected = {r["msg_id"]: (reject_reason(r["value"]), r["value"]) for r in records if reject_reason(r["value"])}
    assert set(got) == set(rejected)
    filled = []
    for i, (reason, raw) in rejected.items():
        fields = read[i]
        others = latest.get(fields["id"].strip(" "), {}) if fields["id"] is not None else {}
        values = [others.get(c) if fields[c] is None else fields[c] for c in INPUTS]
        row, known = got[i], None not in values[:4]
        assert (row["reason"], row["id"], row["outcome"]) == (reason, fields["id"], "reply" if known else "reject")
        assert (row["prediction"] is not None, row["value"] is not None, row["raw"]) == (known, known, None if known else raw)
        if known:
            filled.append((i, *values))
    schema = "msg_id BIGINT, " + ", ".join(f"{c} {DECLARED_TYPES[c]}" for c in INPUTS)
    scored = model.predict(spark.createDataFrame(filled, schema), ["msg_id"]).collect()
    assert filled and {r["msg_id"]: r["prediction"] for r in scored} == {r[0]: got[r[0]]["prediction"] for r in filled}
