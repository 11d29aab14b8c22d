"""Jobs over the listing topic read as a table: decoding, reports, quarantine and backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.json_codec import decode_failures, decode_listings, encode_reply
from hedonic.operators.cleaning import clean_rows
from hedonic.operators.projections import scoring_projection as project_for_scoring
from hedonic.operators.vocabulary import Vocabulary, category_pairs, learn_vocabulary, split_by_membership
from hedonic.plans.features import CATEGORY_VOCABULARY_SQL
from hedonic.plans.model import PriceModel
from hedonic.plans.routing import classify_messages, replies, route_messages
from hedonic.plans.scoring import train_and_save_ridge
from hedonic.schema import LISTING_FIELDS
from hedonic.sources.messages import decoded_messages, payload_as_text
from hedonic.storage import new_output_path, read_table, spread


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "listing_messages"))


def payload_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """(msg_id, text): each record's payload as UTF-8 text (a cast; nothing to spread)."""
    return payload_as_text(read_table(spark, data_dir, "listing_messages"))


def decode_listing_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record decoded to the typed 21-field listing; unreadable input gives nulls."""
    return decoded_messages(_messages(spark, data_dir))


def decode_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(msg_id, field, raw): members present with a value that does not decode to the field's type."""
    return decode_failures(_messages(spark, data_dir))


def scoring_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorer's 15 columns of every decoded record (id kept, price renamed to label)."""
    return project_for_scoring(decoded_messages(_messages(spark, data_dir)))


def encode_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """(msg_id, prediction, value): reply JSON for each record, with the decoded price standing in for a prediction."""
    decoded = decoded_messages(_messages(spark, data_dir))
    prediction = F.col("price").cast("double")
    return decoded.select("msg_id", prediction.alias("prediction"), encode_reply(F.col("id"), prediction).alias("value"))


def quarantine_job(messages: DataFrame, out_path: str) -> DataFrame:
    """Write the records that cannot be scored, with reason and raw payload; return (msg_id, reason).

    Classification needs no model, so the quarantine runs on its own as a
    data-quality gate ahead of scoring.
    """
    classified = classify_messages(messages).where(F.col("reason").isNotNull())
    classified.select("msg_id", "reason", "raw").write.parquet(out_path)
    return messages.sparkSession.read.parquet(out_path).select("msg_id", "reason")


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be scored, each with its reason, written to a rejects table."""
    return quarantine_job(_messages(spark, data_dir), new_output_path(spark, "quarantine"))


def unseen_categories(messages: DataFrame, vocab: Vocabulary) -> DataFrame:
    """(column_name, value, n_records): decoded category values missing from the vocabulary.

    Records whose 21 fields are all null are skipped; a null value counts as
    unseen. A small vocabulary is tested inside the scan; a large one is
    broadcast (its size is bounded) and anti-joined.
    """
    decoded = decode_listings(messages, "value", ("msg_id",), with_any=True)
    pairs = category_pairs(decoded, vocab.columns, only_when="_any")
    _, unknown = split_by_membership(pairs, {c: list(vocab.labels_of(c)) for c in vocab.columns})
    return unknown.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_records"))


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values on the topic that the training vocabulary lacks, with record counts."""
    vocab = learn_vocabulary(clean_rows(read_table(spark, data_dir, "house_sales")))
    return unseen_categories(_messages(spark, data_dir), vocab)


def backlog_job(messages: DataFrame, model_path: str, out_path: str) -> DataFrame:
    """Score a whole topic as one batch: one write, partitioned into replies and rejects.

    Returns the replies as written.
    """
    model = PriceModel.load(messages.sparkSession, model_path)
    route_messages(model, messages).write.partitionBy("outcome").parquet(out_path)
    return replies(messages.sparkSession.read.parquet(out_path))


def score_listing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: the replies the scoring stream would write, for the whole topic at once."""
    run = new_output_path(spark, "backlog")
    train_and_save_ridge(read_table(spark, data_dir, "house_sales"), f"{run}/model")
    return backlog_job(_messages(spark, data_dir), f"{run}/model", f"{run}/routed")


# DuckDB reference SQL: the payload bytes decoded as UTF-8.
PAYLOAD_TO_TEXT_SQL = "SELECT msg_id, decode(value) AS text FROM listing_messages"


def decoded_messages_sql() -> str:
    """DuckDB reference SQL: the topic decoded with the same rules (a CTE named ``decoded``)."""
    ints = "('UBIGINT', 'BIGINT')"
    numbers = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"
    fields = []
    for name, type_name in LISTING_FIELDS:
        path = f"'$.\"{name}\"'"
        kind = f"json_type(j, {path})"
        if type_name == "INT":
            fields.append(f"CASE WHEN {kind} IN {ints} THEN TRY_CAST(json_extract(j, {path}) AS INTEGER) END AS {name}")
        elif type_name == "DOUBLE":
            fields.append(f"CASE WHEN {kind} IN {numbers} THEN TRY_CAST(json_extract(j, {path}) AS DOUBLE) END AS {name}")
        elif type_name == "STRING":
            fields.append(
                f"CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string(j, {path}) "
                f"WHEN {kind} IN {numbers} THEN CAST(json_extract(j, {path}) AS VARCHAR) END AS {name}"
            )
        else:
            text = f"json_extract_string(j, {path})"
            fields.append(
                f"CASE WHEN {kind} = 'VARCHAR' AND regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN TRY_CAST({text} AS DATE) END AS {name}"
            )
    return f"""
WITH texts AS (SELECT msg_id, TRY(decode(value)) AS t FROM listing_messages),
objects AS (
    SELECT msg_id, t, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM texts
),
decoded AS (SELECT msg_id, t, j, {", ".join(fields)} FROM objects)
"""


# DuckDB reference SQL for the decoding jobs, over the topic table.
DECODE_LISTING_MESSAGES_SQL = decoded_messages_sql() + f"""
SELECT msg_id, {", ".join(name for name, _ in LISTING_FIELDS)} FROM decoded
"""

SCORING_PROJECTION_SQL = decoded_messages_sql() + """
SELECT msg_id, id, price AS label, bedrooms, bathrooms, sqft_living, sqft_lot, floors, condition, grade,
       sqft_above, sqft_basement, yr_built, zipcode, sqft_living15, sqft_lot15
FROM decoded
"""

QUARANTINE_BAD_MESSAGES_SQL = decoded_messages_sql() + """
SELECT msg_id,
       CASE WHEN t IS NULL OR regexp_full_match(t, '[ \\t\\n\\r]*') THEN 'empty'
            WHEN j IS NULL THEN 'not_json_object'
            ELSE 'missing_feature' END AS reason
FROM decoded
WHERE t IS NULL OR j IS NULL OR bedrooms IS NULL OR bathrooms IS NULL OR sqft_living IS NULL OR floors IS NULL
"""

CATEGORY_INDEX_KEEP_SQL = decoded_messages_sql() + f""",
vocab AS ({CATEGORY_VOCABULARY_SQL}),
sizes AS (SELECT column_name, COUNT(*) AS k FROM vocab GROUP BY column_name)
SELECT d.msg_id,
       CAST(COALESCE(g.idx, (SELECT k FROM sizes WHERE column_name = 'grade')) AS DOUBLE) AS grade_index,
       CAST(COALESCE(n.idx, (SELECT k FROM sizes WHERE column_name = 'condition')) AS DOUBLE) AS condition_index,
       CAST(COALESCE(z.idx, (SELECT k FROM sizes WHERE column_name = 'zipcode')) AS DOUBLE) AS zipcode_index
FROM decoded d
LEFT JOIN vocab g ON g.column_name = 'grade' AND g.value = CAST(d.grade AS VARCHAR)
LEFT JOIN vocab n ON n.column_name = 'condition' AND n.value = CAST(d.condition AS VARCHAR)
LEFT JOIN vocab z ON z.column_name = 'zipcode' AND z.value = CAST(d.zipcode AS VARCHAR)
"""

UNSEEN_CATEGORY_REPORT_SQL = decoded_messages_sql() + f""",
vocab AS ({CATEGORY_VOCABULARY_SQL}),
present AS (
    SELECT * FROM decoded WHERE NOT ({" AND ".join(f"{name} IS NULL" for name, _ in LISTING_FIELDS)})
),
pairs AS (
    SELECT 'grade' AS column_name, CAST(grade AS VARCHAR) AS value FROM present
    UNION ALL SELECT 'condition', CAST(condition AS VARCHAR) FROM present
    UNION ALL SELECT 'zipcode', CAST(zipcode AS VARCHAR) FROM present
)
SELECT p.column_name, p.value, COUNT(*) AS n_records
FROM pairs p LEFT JOIN vocab v ON v.column_name = p.column_name AND v.value = p.value
WHERE v.value IS NULL
GROUP BY p.column_name, p.value
"""

# The scoring stream answers every scorable record and rejects the rest (its accounting law).
RECORD_ACCOUNTING_SQL = decoded_messages_sql() + """
SELECT COUNT(*) AS n_records,
       COUNT(*) FILTER (WHERE j IS NOT NULL AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL
                              AND sqft_living IS NOT NULL AND floors IS NOT NULL) AS n_replies,
       COUNT(*) FILTER (WHERE j IS NULL OR bedrooms IS NULL OR bathrooms IS NULL
                              OR sqft_living IS NULL OR floors IS NULL) AS n_rejects
FROM decoded
"""

# The decoded price stands in for the prediction, so every number is integer-valued: Java's
# double text is "635700.0" below 10^7 and "1.2E7" (shortest mantissa, exponent) from 10^7 up.
_JAVA_DOUBLE_TEXT = """
CASE WHEN abs(p) < 1e7 THEN CAST(p AS VARCHAR)
     ELSE CASE WHEN p < 0 THEN '-' ELSE '' END
          || substr(CAST(CAST(abs(p) AS BIGINT) AS VARCHAR), 1, 1) || '.'
          || COALESCE(NULLIF(rtrim(substr(CAST(CAST(abs(p) AS BIGINT) AS VARCHAR), 2), '0'), ''), '0')
          || 'E' || CAST(length(CAST(CAST(abs(p) AS BIGINT) AS VARCHAR)) - 1 AS VARCHAR) END
"""

ENCODE_REPLIES_SQL = decoded_messages_sql() + f"""
SELECT msg_id, p AS prediction,
       CASE WHEN id IS NULL AND p IS NULL THEN '{{}}'
            WHEN id IS NULL THEN '{{"prediction":' || ({_JAVA_DOUBLE_TEXT}) || '}}'
            WHEN p IS NULL THEN '{{"id":' || to_json(id) || '}}'
            ELSE '{{"id":' || to_json(id) || ',"prediction":' || ({_JAVA_DOUBLE_TEXT}) || '}}' END AS value
FROM (SELECT msg_id, id, CAST(price AS DOUBLE) AS p FROM decoded)
"""
