"""The ridge jobs against the ridge model solved independently in DuckDB SQL (floats to 1e-9)."""

from __future__ import annotations

import math

import duckdb
import pytest

from hedonic.plans import scoring, training, valuations
from tests.conftest import DATA_ROOT

PAIRS = [
    (training.ridge_fit, training.RIDGE_FIT_SQL),
    (training.holdout_residuals, training.HOLDOUT_RESIDUALS_SQL),
    (training.holdout_metrics, training.HOLDOUT_METRICS_SQL),
    (training.holdout_r2, training.HOLDOUT_R2_SQL),
    (training.holdout_rmse, training.HOLDOUT_RMSE_SQL),
    (scoring.batch_score_sales, scoring.BATCH_SCORE_SALES_SQL),
    (scoring.preview_scored_sales, scoring.PREVIEW_SCORED_SALES_SQL),
    (scoring.model_save_reload, scoring.MODEL_SAVE_RELOAD_SQL),
    (valuations.holdout_error_by_zipcode, valuations.HOLDOUT_ERROR_BY_ZIPCODE_SQL),
]


def _order(row):
    """Column by column: numbers by value, everything else (text, integers, nulls) by its text."""
    return tuple((1, x) if isinstance(x, float) else (0, str(x)) for x in row)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_job_equals_duckdb_ridge(spark, folder, job, sql):
    data = DATA_ROOT / folder
    con = duckdb.connect()
    con.execute(f"CREATE VIEW house_sales AS SELECT * FROM read_parquet('{data / 'house_sales.parquet'}')")
    want = sorted((tuple(r) for r in con.execute(sql).fetchall()), key=_order)
    got = sorted((tuple(r) for r in job(spark, str(data)).collect()), key=_order)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
