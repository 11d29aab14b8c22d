"""Jobs over raw CSV sales export lines: ingest, audit, schema reports and training.

Ingest classifies every line once; the typed sales and the quarantine are
written from that one classification. Training from exports feeds the typed
sales to the same tuning job as the sales table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.operators.tuning import collect_grid
from hedonic.operators.vocabulary import category_pairs
from hedonic.plans.training import train_job
from hedonic.schema import DEFAULT_SPEC, LISTING_FIELDS
from hedonic.sources.csv_files import csv_scan, inferred_schema, schema_drift, type_name
from hedonic.sources.exports import classify_lines, line_audit, quarantined_lines, typed_sales
from hedonic.sources.messages import decoded_messages
from hedonic.storage import new_output_path, read_table


def ingest_job(lines: DataFrame, out_path: str) -> DataFrame:
    """Parse export lines in one pass and write them as one table partitioned by line kind.

    ``kind=valid`` holds the typed sales, ``kind=invalid`` the quarantine (file
    name, line number, reason and the line itself); header and blank lines are
    kept in their own partitions for the audit trail. Returns the typed sales.
    """
    classify_lines(lines).write.partitionBy("kind").parquet(out_path)
    return typed_sales(lines.sparkSession.read.parquet(out_path))


def quarantine_of(spark: SparkSession, out_path: str) -> DataFrame:
    """The malformed lines written by :func:`ingest_job`."""
    return quarantined_lines(spark.read.parquet(out_path))


def ingest_sale_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales from the export lines; headers and blanks skipped, malformed lines quarantined."""
    return ingest_job(read_table(spark, data_dir, "sale_exports"), new_output_path(spark, "ingest-exports"))


def export_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: all lines, headers, blanks, valid and malformed lines."""
    return line_audit(classify_lines(read_table(spark, data_dir, "sale_exports")))


def train_from_exports_job(lines: DataFrame, grid: DataFrame, run: str) -> DataFrame:
    """Ingest export lines, then tune, evaluate and save the price model on the typed sales."""
    sales = ingest_job(lines, f"{run}/lines")
    return train_job(sales, collect_grid(grid), f"{run}/model")


def train_from_sale_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole training path from raw CSV export lines to a saved model and a metrics row."""
    run = new_output_path(spark, "train-from-exports")
    lines = read_table(spark, data_dir, "sale_exports")
    return train_from_exports_job(lines, read_table(spark, data_dir, "tuning_grid"), run)


def inferred_schema_report(spark: SparkSession, csv_folder: str) -> DataFrame:
    """(position, column_name, inferred_type) of CSV files read with a header and inferred types."""
    return inferred_schema(csv_scan(spark, csv_folder))


def schema_drift_report(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Inferred CSV column types against the declared listing message schema."""
    return schema_drift(inferred_schema_report(spark, csv_folder))


def category_match(sales_csv: DataFrame, messages: DataFrame) -> DataFrame:
    """How many message category values a vocabulary learned from inferred-type CSV would match.

    The vocabulary is each column's distinct values, as text of the inferred
    type (a DOUBLE column gives "7.0"). Message values are integer text, so a
    type that drifted to DOUBLE or was read differently matches nothing.
    Message values are counted before they meet the vocabulary, so a hot value
    is one row in the join.
    """
    columns = DEFAULT_SPEC.categorical
    vocab = category_pairs(sales_csv, columns).where(F.col("value").isNotNull()).distinct()
    counts = category_pairs(decoded_messages(messages), columns).groupBy("column_name", "value").count()
    matched = vocab.join(counts, ["column_name", "value"], "left").groupBy("column_name")
    matched = matched.agg(F.count(F.lit(1)).alias("n_vocab"), F.sum("count").alias("n_records_matched"))
    types = [(f.name, type_name(f.dataType)) for f in sales_csv.schema.fields if f.name in columns]
    report = sales_csv.sparkSession.createDataFrame(types, "column_name STRING, inferred_type STRING")
    return report.join(matched, "column_name", "left").na.fill(0)


# DuckDB reference SQL: the export lines classified with the same rules, per file and per valid line.

def _classified_lines_sql() -> str:
    unquote = "lambda c: CASE WHEN regexp_full_match(c, '\".*\"') THEN c[2:-2] ELSE c END"
    picks, checks, values = [], [], []
    for name, _ in LISTING_FIELDS:
        type_name = "DOUBLE" if name == "price" else dict(LISTING_FIELDS)[name]
        picks.append(f"cells[list_position(names, '{name}')] AS c_{name}")
        cell = f"c_{name}"
        if type_name == "STRING":
            value = f"NULLIF({cell}, '')"
        elif type_name == "DATE":
            value = (
                f"CASE WHEN regexp_full_match({cell}, '[0-9]{{8}}T000000') "
                f"THEN CAST(TRY_STRPTIME(substr({cell}, 1, 8), '%Y%m%d') AS DATE) END"
            )
        elif type_name == "INT":
            value = f"CASE WHEN regexp_full_match({cell}, '[+-]?[0-9]+') THEN TRY_CAST({cell} AS INTEGER) END"
        else:
            value = (
                f"CASE WHEN regexp_full_match({cell}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                f"THEN TRY_CAST({cell} AS DOUBLE) END"
            )
        values.append(f"{value} AS {name}")
        checks.append(f"({cell} IS NULL OR {cell} = '' OR ({value}) IS NOT NULL)")
    return f"""
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM sale_exports
),
headers AS (SELECT file_name, text AS header FROM lines WHERE line_no = 0),
split AS (
    SELECT l.file_name, l.line_no, l.text, h.header,
           list_transform(string_split(l.text, ','), {unquote}) AS cells,
           list_transform(string_split(h.header, ','), {unquote}) AS names
    FROM lines l LEFT JOIN headers h USING (file_name)
),
picked AS (SELECT file_name, line_no, text, header, len(cells) AS width, {", ".join(picks)} FROM split),
classified AS (
    SELECT *, {", ".join(values)},
           CASE WHEN text = '' THEN 'blank'
                WHEN text = header THEN 'header'
                WHEN width = {len(LISTING_FIELDS)} AND {" AND ".join(checks)} THEN 'valid'
                ELSE 'invalid' END AS kind
    FROM picked
)
"""


EXPORT_LINE_AUDIT_SQL = _classified_lines_sql() + """
SELECT file_name, COUNT(*) AS n_lines,
       COUNT(*) FILTER (WHERE kind = 'header') AS n_header,
       COUNT(*) FILTER (WHERE kind = 'blank') AS n_blank,
       COUNT(*) FILTER (WHERE kind = 'valid') AS n_valid,
       COUNT(*) FILTER (WHERE kind = 'invalid') AS n_invalid
FROM classified GROUP BY file_name
"""

INGEST_SALE_EXPORTS_SQL = _classified_lines_sql() + f"""
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, {", ".join(name for name, _ in LISTING_FIELDS)}
FROM classified WHERE kind = 'valid'
"""
