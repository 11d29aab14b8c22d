"""Jobs that publish the model's inputs: vocabularies, encodings, feature layout and splits.

Each reads the sales table (and, for the keep-mode index, the listing topic)
and returns the table a downstream user or report would consume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.hashing import hash_bucket
from hedonic.operators.cleaning import clean_rows, rejected_training_rows
from hedonic.operators.encoding import (
    assemble,
    encode_categoricals as strict_encode,
    encode_keep,
    feature_layout,
    strict_indexer,
    vectors_as_arrays,
)
from hedonic.operators.projections import training_projection as project_for_training
from hedonic.operators.splitting import HOLDOUT_SALT, DEFAULT_CUT, random_side, three_way_side
from hedonic.operators.vocabulary import category_vocabulary as vocabulary_table
from hedonic.operators.vocabulary import learn_vocabulary
from hedonic.schema import DEFAULT_SPEC
from hedonic.sources.messages import decoded_messages
from hedonic.storage import read_table, spread


def _clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rows(read_table(spark, data_dir, "house_sales"))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(column_name, value, n, idx): each category value of the clean sales, most frequent first."""
    return vocabulary_table(_clean_sales(spark, data_dir))


def model_feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """(position, source_column, category_value) for every position of the feature vector."""
    return feature_layout(spark, learn_vocabulary(_clean_sales(spark, data_dir)))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean sale: the k-wide one-hot blocks of grade, condition and zipcode (null gives zeros)."""
    clean = _clean_sales(spark, data_dir)
    encoded = encode_keep(clean, learn_vocabulary(clean))
    spec = DEFAULT_SPEC
    return vectors_as_arrays(encoded.select(spec.key, *spec.vector_cols), spec.vector_cols)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean sale: the model's feature vector as an array of doubles."""
    clean = _clean_sales(spark, data_dir)
    spec = DEFAULT_SPEC
    assembled = assemble(clean, learn_vocabulary(clean)).select(spec.key, spec.features_col)
    return vectors_as_arrays(assembled, [spec.features_col])


def category_index_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the categories of every decoded listing message with the training vocabulary.

    Null and unseen values get index k of their column; nothing fails.
    """
    vocab = learn_vocabulary(_clean_sales(spark, data_dir))
    messages = decoded_messages(spread(read_table(spark, data_dir, "listing_messages")))
    spec = DEFAULT_SPEC
    return vocab.index(messages, spec).select("msg_id", *spec.index_cols)


def _strict_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    present = F.lit(True)
    for c in DEFAULT_SPEC.categorical:
        present = present & F.col(c).isNotNull()
    return read_table(spark, data_dir, "house_sales").where(present)


def category_index_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and apply strict category indexes on sales with all three categories present."""
    rows = _strict_rows(spark, data_dir)
    spec = DEFAULT_SPEC
    return strict_indexer(spec).fit(rows).transform(rows).select(spec.key, *spec.index_cols)


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly index and one-hot encode the categories in one step (blocks k − 1 wide)."""
    spec = DEFAULT_SPEC
    encoded = strict_encode(_strict_rows(spark, data_dir), spec).select(spec.key, *spec.vector_cols)
    return vectors_as_arrays(encoded, spec.vector_cols)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, bucket, side) of each clean sale under the salted-hash 80/20 split."""
    bucket = hash_bucket(HOLDOUT_SALT, F.col("id"))
    clean = _clean_sales(spark, data_dir).select("id", bucket.alias("bucket"))
    return clean.withColumn(
        "side", F.when(F.col("bucket") >= F.lit(DEFAULT_CUT), F.lit("holdout")).otherwise(F.lit("train"))
    )


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, side) of each clean sale: fit, validation or holdout."""
    return _clean_sales(spark, data_dir).select("id", three_way_side(F.col("id")).alias("side"))


def random_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of an unseeded random 80/20 split of the clean sales, drawn in one pass."""
    sided = _clean_sales(spark, data_dir).select(random_side(0.2).alias("side"))
    return sided.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("side") == F.lit("train"), F.lit(1))).alias("n_train"),
        F.count(F.when(F.col("side") == F.lit("holdout"), F.lit(1))).alias("n_holdout"),
    )


def validate_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, reason): sales the trainer leaves out, with the first required column that is null."""
    return rejected_training_rows(read_table(spark, data_dir, "house_sales"))


def training_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trainer's 14 columns of every sale, with price renamed to label."""
    return project_for_training(read_table(spark, data_dir, "house_sales"))


# DuckDB reference SQL for the jobs above, over the tables registered as views.

_CLEAN_SALES_SQL = """
    SELECT * FROM house_sales
    WHERE price IS NOT NULL AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL
      AND sqft_living IS NOT NULL AND floors IS NOT NULL
"""

_BUCKET_SQL = "CAST(CAST(concat('0x', substr(md5(concat('{salt}', id)), 1, 8)) AS BIGINT) % 100 AS INTEGER)"

VALIDATE_TRAINING_ROWS_SQL = """
SELECT id,
       CASE WHEN price IS NULL THEN 'price'
            WHEN bedrooms IS NULL THEN 'bedrooms'
            WHEN bathrooms IS NULL THEN 'bathrooms'
            WHEN sqft_living IS NULL THEN 'sqft_living'
            ELSE 'floors' END AS reason
FROM house_sales
WHERE price IS NULL OR bedrooms IS NULL OR bathrooms IS NULL OR sqft_living IS NULL OR floors IS NULL
"""

TRAINING_PROJECTION_SQL = """
SELECT price AS label, bedrooms, bathrooms, sqft_living, sqft_lot, floors, condition, grade,
       sqft_above, sqft_basement, yr_built, zipcode, sqft_living15, sqft_lot15
FROM house_sales
"""

CATEGORY_VOCABULARY_SQL = f"""
WITH clean AS ({_CLEAN_SALES_SQL}),
pairs AS (
    SELECT 'grade' AS column_name, CAST(grade AS VARCHAR) AS value FROM clean WHERE grade IS NOT NULL
    UNION ALL SELECT 'condition', CAST(condition AS VARCHAR) FROM clean WHERE condition IS NOT NULL
    UNION ALL SELECT 'zipcode', CAST(zipcode AS VARCHAR) FROM clean WHERE zipcode IS NOT NULL
),
counts AS (SELECT column_name, value, COUNT(*) AS n FROM pairs GROUP BY column_name, value)
SELECT column_name, value, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) - 1 AS INTEGER) AS idx
FROM counts
"""

MODEL_FEATURE_LAYOUT_SQL = f"""
WITH vocab AS ({CATEGORY_VOCABULARY_SQL}),
blocks AS (
    SELECT column_name, value, idx,
           CASE column_name WHEN 'grade' THEN 0 WHEN 'condition' THEN 1 ELSE 2 END AS block
    FROM vocab
),
sizes AS (SELECT block, COUNT(*) AS k FROM blocks GROUP BY block),
offsets AS (
    SELECT block, 4 + COALESCE(SUM(k) OVER (ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
    FROM sizes
)
SELECT 0 AS position, 'bedrooms' AS source_column, CAST(NULL AS VARCHAR) AS category_value
UNION ALL SELECT 1, 'bathrooms', NULL
UNION ALL SELECT 2, 'sqft_living', NULL
UNION ALL SELECT 3, 'floors', NULL
UNION ALL SELECT CAST(o.off + b.idx AS INTEGER), b.column_name, b.value FROM blocks b JOIN offsets o USING (block)
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT id, {_BUCKET_SQL.format(salt='holdout:')} AS bucket,
       CASE WHEN {_BUCKET_SQL.format(salt='holdout:')} >= 80 THEN 'holdout' ELSE 'train' END AS side
FROM ({_CLEAN_SALES_SQL})
"""

THREE_WAY_SPLIT_SQL = f"""
SELECT id,
       CASE WHEN {_BUCKET_SQL.format(salt='holdout:')} >= 80 THEN 'holdout'
            WHEN {_BUCKET_SQL.format(salt='validation:')} >= 80 THEN 'validation'
            ELSE 'fit' END AS side
FROM ({_CLEAN_SALES_SQL})
"""

_ONE_HOT_BLOCKS_SQL = """
WITH clean AS ({clean}),
vocab AS ({vocab}),
sizes AS (SELECT column_name, COUNT(*) AS k FROM vocab GROUP BY column_name)
SELECT c.id,
       c.bedrooms, c.bathrooms, c.sqft_living, c.floors,
       list_transform(range((SELECT k FROM sizes WHERE column_name = 'grade')),
                      lambda i: CASE WHEN i = g.idx THEN 1.0 ELSE 0.0 END) AS grade_vector,
       list_transform(range((SELECT k FROM sizes WHERE column_name = 'condition')),
                      lambda i: CASE WHEN i = n.idx THEN 1.0 ELSE 0.0 END) AS condition_vector,
       list_transform(range((SELECT k FROM sizes WHERE column_name = 'zipcode')),
                      lambda i: CASE WHEN i = z.idx THEN 1.0 ELSE 0.0 END) AS zipcode_vector
FROM clean c
LEFT JOIN vocab g ON g.column_name = 'grade' AND g.value = CAST(c.grade AS VARCHAR)
LEFT JOIN vocab n ON n.column_name = 'condition' AND n.value = CAST(c.condition AS VARCHAR)
LEFT JOIN vocab z ON z.column_name = 'zipcode' AND z.value = CAST(c.zipcode AS VARCHAR)
"""

ONE_HOT_ENCODE_SQL = f"""
SELECT id, CAST(grade_vector AS DOUBLE[]) AS grade_vector, CAST(condition_vector AS DOUBLE[]) AS condition_vector,
       CAST(zipcode_vector AS DOUBLE[]) AS zipcode_vector
FROM ({_ONE_HOT_BLOCKS_SQL.format(clean=_CLEAN_SALES_SQL, vocab=CATEGORY_VOCABULARY_SQL)})
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT id,
       CAST(list_concat([CAST(bedrooms AS DOUBLE), bathrooms, CAST(sqft_living AS DOUBLE), floors],
                        grade_vector, condition_vector, zipcode_vector) AS DOUBLE[]) AS features
FROM ({_ONE_HOT_BLOCKS_SQL.format(clean=_CLEAN_SALES_SQL, vocab=CATEGORY_VOCABULARY_SQL)})
"""

_STRICT_ROWS_SQL = "SELECT * FROM house_sales WHERE grade IS NOT NULL AND condition IS NOT NULL AND zipcode IS NOT NULL"

_STRICT_VOCABULARY_SQL = CATEGORY_VOCABULARY_SQL.replace(_CLEAN_SALES_SQL, _STRICT_ROWS_SQL)

CATEGORY_INDEX_STRICT_SQL = f"""
WITH rows AS ({_STRICT_ROWS_SQL}), vocab AS ({_STRICT_VOCABULARY_SQL})
SELECT r.id, CAST(g.idx AS DOUBLE) AS grade_index, CAST(n.idx AS DOUBLE) AS condition_index,
       CAST(z.idx AS DOUBLE) AS zipcode_index
FROM rows r
JOIN vocab g ON g.column_name = 'grade' AND g.value = CAST(r.grade AS VARCHAR)
JOIN vocab n ON n.column_name = 'condition' AND n.value = CAST(r.condition AS VARCHAR)
JOIN vocab z ON z.column_name = 'zipcode' AND z.value = CAST(r.zipcode AS VARCHAR)
"""

ENCODE_CATEGORICALS_SQL = f"""
WITH rows AS ({_STRICT_ROWS_SQL}), vocab AS ({_STRICT_VOCABULARY_SQL}),
sizes AS (SELECT column_name, COUNT(*) AS k FROM vocab GROUP BY column_name)
SELECT r.id,
       CAST(list_transform(range((SELECT k FROM sizes WHERE column_name = 'grade') - 1),
                           lambda i: CASE WHEN i = g.idx THEN 1.0 ELSE 0.0 END) AS DOUBLE[]) AS grade_vector,
       CAST(list_transform(range((SELECT k FROM sizes WHERE column_name = 'condition') - 1),
                           lambda i: CASE WHEN i = n.idx THEN 1.0 ELSE 0.0 END) AS DOUBLE[]) AS condition_vector,
       CAST(list_transform(range((SELECT k FROM sizes WHERE column_name = 'zipcode') - 1),
                           lambda i: CASE WHEN i = z.idx THEN 1.0 ELSE 0.0 END) AS DOUBLE[]) AS zipcode_vector
FROM rows r
JOIN vocab g ON g.column_name = 'grade' AND g.value = CAST(r.grade AS VARCHAR)
JOIN vocab n ON n.column_name = 'condition' AND n.value = CAST(r.condition AS VARCHAR)
JOIN vocab z ON z.column_name = 'zipcode' AND z.value = CAST(r.zipcode AS VARCHAR)
"""
