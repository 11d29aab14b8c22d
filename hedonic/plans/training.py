"""Training jobs: fit, tune, evaluate and save the price model.

Every job reads the sales table, keeps the clean rows (label and numeric inputs
present), learns the category vocabularies on all of them, and splits them by
a salted hash of the house id into fit (about 64%), validation (16%) and
holdout (20%) rows. "Training rows" are fit plus validation.

The data is summarized once per job into per-side moments; every candidate
is then solved and scored on the driver from those moments. Jobs that return
per-row predictions score the rows with the model's pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.operators.evaluation import Scores, regression_metrics
from hedonic.operators.regression import ELASTIC_NET, LASSO, RIDGE
from hedonic.operators.tuning import GridPoint, best_index, collect_grid
from hedonic.plans.features import MODEL_FEATURE_LAYOUT_SQL
from hedonic.plans.model import TRAIN, TrainingData, fit_price_model, prepare_training, read_metrics
from hedonic.schema import DEFAULT_SPEC, FeatureSpec
from hedonic.sources.csv_files import ingest_sales_csv
from hedonic.storage import new_output_path, published_version, read_table

METRICS_SCHEMA = (
    "reg_param DOUBLE, elastic_net_param DOUBLE, n_train BIGINT, n_holdout BIGINT, "
    "holdout_r2 DOUBLE, holdout_rmse DOUBLE"
)
# A grid of well-separated ridge penalties, for checking model selection.
SEPARATED_RIDGE_GRID = [GridPoint(0, 1.0, 0.0), GridPoint(1, 5000.0, 0.0), GridPoint(2, 50000.0, 0.0)]


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "house_sales")


def _grid(spark: SparkSession, data_dir: str) -> list[GridPoint]:
    return collect_grid(read_table(spark, data_dir, "tuning_grid"))


def holdout_predictions(
    sales: DataFrame, setting: tuple[float, float], spec: FeatureSpec = DEFAULT_SPEC, extra: tuple[str, ...] = ()
) -> DataFrame:
    """(id, label, prediction, extra…) for holdout rows, from a model fitted on the training rows."""
    model, data = fit_price_model(sales, setting[0], setting[1], spec, TRAIN)
    rows = data.rows("holdout").withColumn("label", F.col(spec.label).cast("double"))
    return model.predict(rows, [spec.key, "label", *extra])


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of the ridge model (λ = 1, α = 0), one row per feature position."""
    model, _ = fit_price_model(_sales(spark, data_dir), *RIDGE)
    return model.coefficients(spark)


def lasso_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout predictions (id, prediction) of the lasso model (λ = 1, α = 1)."""
    return holdout_predictions(_sales(spark, data_dir), LASSO).select("id", "prediction")


def elastic_net_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout predictions (id, prediction) of the elastic-net model (λ = 0.5, α = 0.5)."""
    return holdout_predictions(_sales(spark, data_dir), ELASTIC_NET).select("id", "prediction")


def holdout_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each holdout sale with label, ridge prediction and residual = label − prediction."""
    scored = holdout_predictions(_sales(spark, data_dir), RIDGE)
    return scored.select("id", "label", "prediction", (F.col("label") - F.col("prediction")).alias("residual"))


def holdout_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """R² of the ridge model on the holdout rows."""
    return regression_metrics(holdout_predictions(_sales(spark, data_dir), RIDGE)).select("r2")


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the ridge model on the holdout rows, in dollars."""
    return regression_metrics(holdout_predictions(_sales(spark, data_dir), RIDGE)).select("rmse")


def holdout_metrics_job(sales: DataFrame, out_path: str) -> DataFrame:
    """Write the ridge model's holdout count, R² and RMSE as a one-row table and read it back."""
    metrics = regression_metrics(holdout_predictions(sales, RIDGE)).select(
        F.col("n").alias("n_holdout"), "r2", "rmse"
    )
    metrics.write.parquet(out_path)
    return sales.sparkSession.read.parquet(out_path)


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored metrics row: n_holdout, r2, rmse of the ridge model."""
    return holdout_metrics_job(_sales(spark, data_dir), new_output_path(spark, "holdout-metrics"))


def parameter_sweep_job(sales: DataFrame, grid: list[GridPoint]) -> DataFrame:
    """Fit every grid point on the fit rows; report each model's RMSE over the fit rows."""
    data = prepare_training(sales)
    scores = data.evaluate(data.fit_grid(grid, ("fit",)), "fit")
    rows = [(p.grid_point, p.reg_param, p.elastic_net_param, s.rmse) for p, s in zip(grid, scores)]
    return sales.sparkSession.createDataFrame(
        rows, "grid_point INT, reg_param DOUBLE, elastic_net_param DOUBLE, fit_rmse DOUBLE"
    )


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """One elastic-net model per tuning-grid point, fitted on the fit rows, with its fit RMSE."""
    return parameter_sweep_job(_sales(spark, data_dir), _grid(spark, data_dir))


def validation_scores_job(sales: DataFrame, grid: list[GridPoint]) -> DataFrame:
    """Validation R² of every grid point fitted on the fit rows, as the tuner ranks them."""
    data = prepare_training(sales)
    scores = data.evaluate(data.fit_grid(grid, ("fit",)), "validation")
    rows = [(p.grid_point, s.r2) for p, s in zip(grid, scores)]
    return sales.sparkSession.createDataFrame(rows, "grid_point INT, validation_r2 DOUBLE")


def train_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation R² for each tuning-grid point."""
    return validation_scores_job(_sales(spark, data_dir), _grid(spark, data_dir))


def grid_holdout_job(sales: DataFrame, grid: list[GridPoint]) -> DataFrame:
    """Holdout R² and RMSE of every grid point fitted on all training rows."""
    data = prepare_training(sales)
    scores = data.evaluate(data.fit_grid(grid, TRAIN), "holdout")
    rows = [(p.grid_point, s.r2, s.rmse) for p, s in zip(grid, scores)]
    return sales.sparkSession.createDataFrame(rows, "grid_point INT, holdout_r2 DOUBLE, holdout_rmse DOUBLE")


def grid_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout metrics of every tuning-grid point refitted on the training rows."""
    return grid_holdout_job(_sales(spark, data_dir), _grid(spark, data_dir))


def select_and_refit(data: TrainingData, grid: list[GridPoint]):
    """Fit the grid on fit rows, pick the best validation R², refit it on fit plus validation rows.

    Returns (chosen point, its validation R², refitted model, its holdout scores).
    """
    validation = data.evaluate(data.fit_grid(grid, ("fit",)), "validation")
    best = best_index(grid, [s.r2 for s in validation])
    point = grid[best]
    model = data.fit(point.reg_param, point.elastic_net_param, TRAIN)
    holdout = data.evaluate([model.fit], "holdout")[0]
    return point, validation[best].r2, model, holdout


def best_model_selection_job(sales: DataFrame, grid: list[GridPoint]) -> DataFrame:
    """The winning setting, its validation R² and the holdout R² of its refit."""
    data = prepare_training(sales)
    point, validation_r2, _, holdout = select_and_refit(data, grid)
    return sales.sparkSession.createDataFrame(
        [(point.reg_param, point.elastic_net_param, validation_r2, holdout.r2)],
        "reg_param DOUBLE, elastic_net_param DOUBLE, validation_r2 DOUBLE, holdout_r2 DOUBLE",
    )


def best_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model selection over well-separated ridge penalties (λ = 1, 5,000, 50,000)."""
    return best_model_selection_job(_sales(spark, data_dir), SEPARATED_RIDGE_GRID)


def metrics_table(data: TrainingData, setting: tuple[float, float], holdout: Scores) -> DataFrame:
    """The one-row table that is published with a model: its setting, numbers of sales, and errors on the holdout."""
    row = (*setting, data.count(*TRAIN), holdout.n, holdout.r2, holdout.rmse)
    return data.sided.sparkSession.createDataFrame([row], METRICS_SCHEMA)


def train_job(
    sales: DataFrame,
    grid: list[GridPoint],
    model_path: str,
    overwrite: bool = False,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Tune over ``grid``, refit the winner, and publish the model together with its metrics row.

    With ``overwrite``, both replace those of an earlier run at once.

    Returns the metrics table as published: chosen reg_param and elastic_net_param,
    n_train (fit plus validation rows), n_holdout, holdout_r2, holdout_rmse.
    """
    spark = sales.sparkSession
    if not overwrite and published_version(spark, model_path):
        raise FileExistsError(f"there is a model at {model_path}; pass overwrite=True to replace it")
    data = prepare_training(sales, spec)
    point, _, model, holdout = select_and_refit(data, grid)
    metrics = metrics_table(data, (point.reg_param, point.elastic_net_param), holdout)
    model.save(spark, model_path, overwrite=overwrite, metrics=metrics)
    return read_metrics(spark, model_path)


def train_from_csv_job(
    spark: SparkSession, folder: str, grid: list[GridPoint], model_path: str, overwrite: bool = False
) -> DataFrame:
    """Train on all sales CSV files of a folder, leaving malformed lines out; see :func:`train_job`.

    Run again with ``overwrite`` when files have arrived, it retrains in place.
    """
    sales = ingest_sales_csv(spark, folder, new_output_path(spark, "csv-sales"))
    return train_job(sales, grid, model_path, overwrite)


def train_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, tune over the 72-point grid, evaluate on the holdout and save the price model."""
    run = new_output_path(spark, "train-price-model")
    return train_job(_sales(spark, data_dir), _grid(spark, data_dir), f"{run}/model")



# DuckDB reference SQL: the ridge model (λ = 1, α = 0) solved independently of Spark, as CTEs
# (clean rows, vocabulary, unpivoted features, correlation system, Gauss-Jordan elimination),
# then the holdout jobs on top of it.

def ridge_model_sql(reg_param: float = 1.0) -> str:
    """CTEs ending in ``coef(source_column, category_value, position, beta)`` and ``intercept(b)``."""
    bucket = "CAST(CAST(concat('0x', substr(md5(concat('holdout:', id)), 1, 8)) AS BIGINT) % 100 AS INTEGER)"
    numeric = ["bedrooms", "bathrooms", "sqft_living", "floors"]
    unpivot = " UNION ALL ".join(
        [f"SELECT rid, {i} AS pos, CAST({c} AS DOUBLE) AS x FROM train" for i, c in enumerate(numeric)]
        + [
            f"SELECT t.rid, l.position, 1.0 FROM train t JOIN layout l "
            f"ON l.source_column = '{c}' AND l.category_value = CAST(t.{c} AS VARCHAR)"
            for c in ("grade", "condition", "zipcode")
        ]
    )
    return f"""
WITH clean AS (
    SELECT *, row_number() OVER () AS rid, {bucket} AS bucket FROM house_sales
    WHERE price IS NOT NULL AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL
      AND sqft_living IS NOT NULL AND floors IS NOT NULL
),
train AS (SELECT * FROM clean WHERE bucket < 80),
holdout AS (SELECT * FROM clean WHERE bucket >= 80),
layout AS ({MODEL_FEATURE_LAYOUT_SQL}),
xs AS ({unpivot}),
size AS (SELECT COUNT(*) AS n, AVG(price) AS ybar, sqrt(var_pop(price)) AS sy FROM train),
stats AS (
    SELECT l.position AS pos,
           COALESCE(SUM(x.x), 0) / (SELECT n FROM size) AS mu,
           COALESCE(SUM(x.x * x.x), 0) / (SELECT n FROM size) AS m2
    FROM layout l LEFT JOIN xs x ON x.pos = l.position GROUP BY l.position
),
live AS (
    SELECT pos, mu, sqrt(m2 - mu * mu) AS sd, CAST(row_number() OVER (ORDER BY pos) - 1 AS INTEGER) AS k
    FROM stats WHERE m2 - mu * mu > 1e-12 * (1 + m2)
),
pairs AS (SELECT a.pos AS i, b.pos AS j, SUM(a.x * b.x) AS sxx FROM xs a JOIN xs b USING (rid) GROUP BY a.pos, b.pos),
label_pairs AS (SELECT x.pos, SUM(x.x * t.price) AS sxy FROM xs x JOIN train t USING (rid) GROUP BY x.pos),
system AS (
    SELECT a.k AS i, b.k AS j,
           (COALESCE(p.sxx, 0) / (SELECT n FROM size) - a.mu * b.mu) / (a.sd * b.sd)
           + CASE WHEN a.k = b.k THEN {float(reg_param)!r} / (SELECT sy FROM size) ELSE 0 END AS v
    FROM live a CROSS JOIN live b LEFT JOIN pairs p ON p.i = a.pos AND p.j = b.pos
    UNION ALL
    SELECT a.k, (SELECT COUNT(*) FROM live),
           (COALESCE(q.sxy, 0) / (SELECT n FROM size) - a.mu * (SELECT ybar FROM size)) / a.sd
    FROM live a LEFT JOIN label_pairs q ON q.pos = a.pos
),
solved AS (
    WITH RECURSIVE gj(step, i, j, v) AS (
        SELECT 0, i, j, v FROM system
        UNION ALL
        SELECT step + 1, i, j, CASE WHEN i = step THEN v / pv ELSE v - cv * (rv / pv) END
        FROM (
            SELECT step, i, j, v,
                   max(CASE WHEN i = step AND j = step THEN v END) OVER () AS pv,
                   max(CASE WHEN i = step THEN v END) OVER (PARTITION BY j) AS rv,
                   max(CASE WHEN j = step THEN v END) OVER (PARTITION BY i) AS cv
            FROM gj
        ) WHERE step < (SELECT COUNT(*) FROM live)
    )
    SELECT i AS k, v AS w FROM gj WHERE step = (SELECT COUNT(*) FROM live) AND j = (SELECT COUNT(*) FROM live)
),
coef AS (
    SELECT l.source_column, l.category_value, l.position, COALESCE(s.w / v.sd, 0.0) AS beta, COALESCE(v.mu, 0.0) AS mu
    FROM layout l LEFT JOIN live v ON v.pos = l.position LEFT JOIN solved s ON s.k = v.k
),
intercept AS (SELECT (SELECT ybar FROM size) - SUM(beta * mu) AS b FROM coef)
"""


def scored_rows_sql(rows: str) -> str:
    """SELECT list scoring the rows of CTE ``rows`` with ``coef`` and ``intercept`` (r.* kept)."""
    numeric = ["bedrooms", "bathrooms", "sqft_living", "floors"]
    terms = " + ".join(
        f"CAST(r.{c} AS DOUBLE) * (SELECT beta FROM coef WHERE position = {i})" for i, c in enumerate(numeric)
    )
    joins = " ".join(
        f"LEFT JOIN coef c_{c} ON c_{c}.source_column = '{c}' AND c_{c}.category_value = CAST(r.{c} AS VARCHAR)"
        for c in ("grade", "condition", "zipcode")
    )
    return (
        f"SELECT r.*, (SELECT b FROM intercept) + {terms} + COALESCE(c_grade.beta, 0) "
        f"+ COALESCE(c_condition.beta, 0) + COALESCE(c_zipcode.beta, 0) AS prediction FROM {rows} r {joins}"
    )


RIDGE_FIT_SQL = ridge_model_sql() + """
SELECT position, source_column, category_value, beta AS coefficient FROM coef
UNION ALL SELECT -1, 'intercept', NULL, b FROM intercept
"""

HOLDOUT_RESIDUALS_SQL = ridge_model_sql() + f"""
SELECT id, price AS label, prediction, price - prediction AS residual FROM ({scored_rows_sql("holdout")})
"""

HOLDOUT_METRICS_SQL = ridge_model_sql() + f"""
SELECT COUNT(*) AS n_holdout,
       1 - SUM((price - prediction) * (price - prediction)) / (var_pop(price) * COUNT(*)) AS r2,
       sqrt(AVG((price - prediction) * (price - prediction))) AS rmse
FROM ({scored_rows_sql("holdout")})
"""

HOLDOUT_R2_SQL = f"SELECT r2 FROM ({HOLDOUT_METRICS_SQL})"

HOLDOUT_RMSE_SQL = f"SELECT rmse FROM ({HOLDOUT_METRICS_SQL})"
