"""Each job that has DuckDB reference SQL returns exactly the rows that SQL returns."""

from __future__ import annotations

import math

import duckdb
import pytest

from hedonic.plans import exports, features, messages
from hedonic.streaming import jobs as stream_jobs
from tests.conftest import DATA_ROOT

PAIRS = [
    (features.validate_training_rows, features.VALIDATE_TRAINING_ROWS_SQL),
    (features.training_projection, features.TRAINING_PROJECTION_SQL),
    (messages.payload_to_text, messages.PAYLOAD_TO_TEXT_SQL),
    (features.category_vocabulary, features.CATEGORY_VOCABULARY_SQL),
    (features.model_feature_layout, features.MODEL_FEATURE_LAYOUT_SQL),
    (features.holdout_split, features.HOLDOUT_SPLIT_SQL),
    (features.three_way_split, features.THREE_WAY_SPLIT_SQL),
    (features.one_hot_encode, features.ONE_HOT_ENCODE_SQL),
    (features.assemble_features, features.ASSEMBLE_FEATURES_SQL),
    (features.category_index_strict, features.CATEGORY_INDEX_STRICT_SQL),
    (features.encode_categoricals, features.ENCODE_CATEGORICALS_SQL),
    (exports.export_line_audit, exports.EXPORT_LINE_AUDIT_SQL),
    (exports.ingest_sale_exports, exports.INGEST_SALE_EXPORTS_SQL),
    (messages.decode_listing_messages, messages.DECODE_LISTING_MESSAGES_SQL),
    (messages.scoring_projection, messages.SCORING_PROJECTION_SQL),
    (messages.quarantine_bad_messages, messages.QUARANTINE_BAD_MESSAGES_SQL),
    (features.category_index_keep, messages.CATEGORY_INDEX_KEEP_SQL),
    (messages.unseen_category_report, messages.UNSEEN_CATEGORY_REPORT_SQL),
    (stream_jobs.stream_decode_listings, messages.DECODE_LISTING_MESSAGES_SQL),
    (stream_jobs.stream_quarantine_messages, messages.QUARANTINE_BAD_MESSAGES_SQL),
    (stream_jobs.stream_record_accounting, messages.RECORD_ACCOUNTING_SQL),
    (messages.encode_replies, messages.ENCODE_REPLIES_SQL),
]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_job_equals_reference_sql(spark, folder, job, sql):
    data = DATA_ROOT / folder
    con = duckdb.connect()
    for p in data.glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    want = sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)
    got = sorted((tuple(_norm(x) for x in r) for r in job(spark, str(data)).collect()), key=_key)
    assert got == want


def test_reply_number_format_matches_spark(spark):
    from pyspark.sql import functions as F

    from hedonic.functions.json_codec import decode_listings, encode_reply

    # Made-up listing messages for the test: prices around the switch to exponent notation.
    prices = [0, 7, 9999999, 10000000, 12000000, 123456789, -12000000, 2147483647]
    payloads = [(i, ('{"id":"h%d","price":%d}' % (i, p)).encode()) for i, p in enumerate(prices)]
    payloads.append((len(prices), b'{"price":5}'))
    payloads.append((len(prices) + 1, b'{"id":"x"}'))
    df = spark.createDataFrame(payloads, "msg_id BIGINT, value BINARY")
    decoded = decode_listings(df)
    got = {r["msg_id"]: r["value"] for r in decoded.select("msg_id", encode_reply(F.col("id"), F.col("price").cast("double")).alias("value")).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE listing_messages(msg_id BIGINT, value BLOB)")
    con.executemany("INSERT INTO listing_messages VALUES (?, ?)", payloads)
    want = {r[0]: r[2] for r in con.execute(messages.ENCODE_REPLIES_SQL).fetchall()}
    assert got == want
    assert got[4] == '{"id":"h4","prediction":1.2E7}' and got[2] == '{"id":"h2","prediction":9999999.0}'
