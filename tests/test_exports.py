"""CSV export lines: classification, typed sales, quarantine, audit and type inference."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from hedonic.plans.exports import ingest_job, inferred_schema_report, quarantine_of, schema_drift_report
from hedonic.sources.exports import classify_lines, line_audit, quarantined_lines
from hedonic.storage import new_output_path, read_table
from tests import oracles
from tests.conftest import DATA_ROOT

HEADER = '"id","date",price,bedrooms,bathrooms,sqft_living,sqft_lot,floors,waterfront,view,condition,grade,sqft_above,sqft_basement,yr_built,yr_renovated,zipcode,lat,long,sqft_living15,sqft_lot15'
GOOD = '"0012300045","20230102T000000",1.225e+006,3,1.5,910,27440,1.5,0,0,3,8,910,0,1963,0,"93117",45.0016,-93.0804,940,27278'

# Made-up export lines for the test: one file with every kind of line.
EDGE_LINES = [
    ("a.csv", 0, HEADER),
    ("a.csv", 1, GOOD),
    ("a.csv", 2, ""),
    ("a.csv", 3, HEADER),
    ("a.csv", 4, GOOD.replace(",3,1.5,", ",,1.5,")),
    ("a.csv", 5, ",".join(GOOD.split(",")[:20])),
    ("a.csv", 6, GOOD.replace("20230102T000000", "2023-01-02")),
    ("a.csv", 7, GOOD.replace(",1963,", ",19x3,")),
    ("a.csv", 8, GOOD.replace(",910,0,", ",00910,0,")),
    ("b.csv", 0, HEADER + "\r"),
    ("b.csv", 1, GOOD + "\r"),
    ("b.csv", 2, "\r"),
    ("b.csv", 3, GOOD.replace(",3,1.5,", ",99999999999,1.5,") + "\r"),
]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name STRING, line_no INT, line STRING")


def test_classify_edge_lines(spark):
    got = {(r["file_name"], r["line_no"]): r for r in classify_lines(_lines(spark, EDGE_LINES)).collect()}
    kinds = {k: v["kind"] for k, v in got.items()}
    assert kinds[("a.csv", 0)] == "header" and kinds[("a.csv", 3)] == "header" and kinds[("b.csv", 0)] == "header"
    assert kinds[("a.csv", 2)] == "blank" and kinds[("b.csv", 2)] == "blank"
    assert kinds[("a.csv", 1)] == "valid" and kinds[("a.csv", 4)] == "valid" and kinds[("b.csv", 1)] == "valid"
    assert kinds[("a.csv", 8)] == "valid"
    assert got[("a.csv", 5)]["reason"] == "wrong_cell_count"
    assert got[("a.csv", 6)]["reason"] == "bad_date"
    assert got[("a.csv", 7)]["reason"] == "bad_yr_built"
    assert got[("b.csv", 3)]["reason"] == "bad_bedrooms"
    row = got[("a.csv", 1)]
    assert row["id"] == "0012300045" and row["date"] == dt.date(2023, 1, 2)
    assert row["price"] == 1225000.0 and row["zipcode"] == 93117
    assert got[("a.csv", 4)]["bedrooms"] is None
    assert got[("a.csv", 8)]["sqft_above"] == 910


def test_lines_of_a_file_without_header_are_quarantined(spark):
    # Made-up export files for the test: one starts with data, one lacks its first line.
    rows = [("c.csv", 0, GOOD), ("c.csv", 1, GOOD), ("c.csv", 2, ""), ("d.csv", 1, GOOD), ("a.csv", 0, HEADER), ("a.csv", 1, GOOD)]
    got = {(r["file_name"], r["line_no"]): (r["kind"], r["reason"]) for r in classify_lines(_lines(spark, rows)).collect()}
    assert got == {
        ("c.csv", 0): ("invalid", "no_header"),
        ("c.csv", 1): ("invalid", "no_header"),
        ("c.csv", 2): ("blank", None),
        ("d.csv", 1): ("invalid", "no_header"),
        ("a.csv", 0): ("header", None),
        ("a.csv", 1): ("valid", None),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_classify_matches_oracle(spark, folder):
    lines = read_table(spark, str(DATA_ROOT / folder), "sale_exports")
    raw = [(r["file_name"], r["line_no"], r["line"]) for r in lines.collect()]
    want = {(d["file_name"], d["line_no"]): d for d in oracles.classify_export_lines(raw)}
    got = {(r["file_name"], r["line_no"]): r.asDict() for r in classify_lines(lines).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g["kind"] == w["kind"], (k, g["kind"], w["kind"], g["line"])
        if w["kind"] == "valid":
            for name, _ in oracles.LISTING_FIELDS:
                a, b = g[name], w[name]
                assert a == b or (isinstance(a, float) and math.isclose(a, b, rel_tol=0, abs_tol=0)), (k, name, a, b)


def test_audit_law_and_counts(spark, medium):
    lines = read_table(spark, medium, "sale_exports")
    raw = [(r["file_name"], r["line_no"], r["line"]) for r in lines.collect()]
    want: dict[str, dict[str, int]] = {}
    for d in oracles.classify_export_lines(raw):
        c = want.setdefault(d["file_name"], {"n_lines": 0, "n_header": 0, "n_blank": 0, "n_valid": 0, "n_invalid": 0})
        c["n_lines"] += 1
        c[f"n_{d['kind']}"] += 1
    got = {r["file_name"]: {k: r[k] for k in ("n_lines", "n_header", "n_blank", "n_valid", "n_invalid")} for r in line_audit(classify_lines(lines)).collect()}
    assert got == want
    for c in got.values():
        assert c["n_lines"] == c["n_header"] + c["n_blank"] + c["n_valid"] + c["n_invalid"]


def test_ingest_writes_sales_and_quarantine(spark):
    run = new_output_path(spark, "test-ingest")
    sales = ingest_job(_lines(spark, EDGE_LINES), run)
    assert sales.count() == 4
    quarantine = quarantine_of(spark, run)
    assert sorted(r["reason"] for r in quarantine.collect()) == ["bad_bedrooms", "bad_date", "bad_yr_built", "wrong_cell_count"]
    assert set(quarantine.columns) >= {"file_name", "line_no", "reason", "line"}
    assert quarantined_lines(classify_lines(_lines(spark, EDGE_LINES))).count() == 4


def _write_files(spark, lines_df):
    folder = new_output_path(spark, "test-csv")
    (
        lines_df.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write.partitionBy("file_name")
        .text(folder)
    )
    return folder


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_inference_matches_rules(spark, folder):
    lines = read_table(spark, str(DATA_ROOT / folder), "sale_exports")
    raw = [(r["file_name"], r["line_no"], r["line"]) for r in lines.collect()]
    got = [tuple(r) for r in inferred_schema_report(spark, _write_files(spark, lines)).orderBy("position").collect()]
    assert got == oracles.infer_csv_types(raw)


def test_schema_drift_flags_inferred_types(spark, medium):
    lines = read_table(spark, medium, "sale_exports")
    report = {r["column_name"]: r for r in schema_drift_report(spark, _write_files(spark, lines)).collect()}
    assert len(report) == 21
    assert report["date"]["inferred_type"] == "STRING" and report["date"]["same"] is False
    assert report["price"]["declared_type"] == "INT" and report["price"]["same"] is False
    assert report["grade"]["same"] is True


def test_repeated_header_rows_are_dropped(spark):
    from hedonic.sources.csv_files import csv_scan

    folder = new_output_path(spark, "test-repeated-header")
    # Made-up CSV export for the test: a header repeated inside the file, and a text zip code column.
    text = '"id","grade",zipcode\n"1",7,"a1"\n"id","grade",zipcode\n"2",8,"b2"\n'
    spark.createDataFrame([(text,)], "value STRING").coalesce(1).write.text(folder)
    assert sorted(tuple(r) for r in csv_scan(spark, folder).collect()) == [(1, 7, "a1"), (2, 8, "b2")]
