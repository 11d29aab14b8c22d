"""The linear price predictor: coefficients, their table, and the scoring expression.

A fitted model is an intercept and one weight per feature position (see
:mod:`hedonic.operators.elastic_net` for how they are found). Scoring does
not build feature vectors: because each category block is one-hot, the dot
product is the sum of the numeric terms plus one weight looked up per
category index. That is a plain SQL expression, so it runs inside
whole-stage code generation and is stored with the pipeline as a
``SQLTransformer`` stage.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession

from hedonic.operators.elastic_net import LinearFit
from hedonic.operators.encoding import layout_rows
from hedonic.operators.vocabulary import Vocabulary
from hedonic.schema import DEFAULT_SPEC, FeatureSpec

RIDGE = (1.0, 0.0)
LASSO = (1.0, 1.0)
ELASTIC_NET = (0.5, 0.5)
NULL_INPUT_ERROR = "a numeric model input is null; route such records to the rejects or fix them upstream"
COEFFICIENT_COLUMNS = "position INT, source_column STRING, category_value STRING, coefficient DOUBLE"


def _literal(x: float) -> str:
    """A SQL double literal that reads back as exactly ``x``."""
    return f"{float(x)!r}D"


def input_parts(fit: LinearFit, vocab: Vocabulary, spec: FeatureSpec = DEFAULT_SPEC) -> dict[str, str]:
    """SQL for what each model input adds to a prediction, over the numeric inputs and the ``<col>_index`` columns.

    Index k (null or unseen category) selects an appended 0.0, so such values
    add nothing.
    """
    weights = fit.coefficients
    parts = {c: f"CAST(`{c}` AS DOUBLE) * {_literal(weights[j])}" for j, c in enumerate(spec.numeric)}
    offset = len(spec.numeric)
    for c in spec.categorical:
        k = vocab.size(c)
        block = ", ".join(_literal(w) for w in weights[offset : offset + k])
        lookup = f"array({block + ', ' if block else ''}0.0D)"
        parts[c] = f"element_at({lookup}, CAST(`{spec.index_col(c)}` AS INT) + 1)"
        offset += k
    return parts


def predictor_expression(fit: LinearFit, vocab: Vocabulary, spec: FeatureSpec = DEFAULT_SPEC) -> str:
    """SQL for ``b + x·β``: the intercept and the parts of all inputs."""
    return " + ".join([_literal(fit.intercept), *input_parts(fit, vocab, spec).values()])


def predictor_sql(fit: LinearFit, vocab: Vocabulary, spec: FeatureSpec = DEFAULT_SPEC) -> str:
    """SQLTransformer statement adding ``prediction = b + x·β`` to ``__THIS__``.

    A null numeric input raises, as feature assembly would.
    """
    missing = " OR ".join(f"`{c}` IS NULL" for c in spec.numeric)
    return (
        f"SELECT *, CASE WHEN {missing} THEN raise_error('{NULL_INPUT_ERROR}') "
        f"ELSE {predictor_expression(fit, vocab, spec)} END AS `{spec.prediction_col}` FROM __THIS__"
    )


def predictor_stage(fit: LinearFit, vocab: Vocabulary, spec: FeatureSpec = DEFAULT_SPEC) -> SQLTransformer:
    return SQLTransformer(statement=predictor_sql(fit, vocab, spec))


def coefficient_rows(
    fit: LinearFit, vocab: Vocabulary, spec: FeatureSpec = DEFAULT_SPEC
) -> list[tuple[int, str, str | None, float]]:
    """(position, source_column, category_value, coefficient); position −1 is the intercept."""
    layout = layout_rows(vocab, spec)
    if len(layout) != len(fit.coefficients):
        raise ValueError(f"model has {len(fit.coefficients)} weights but the layout has {len(layout)} positions")
    rows = [(-1, "intercept", None, float(fit.intercept))]
    rows += [(p, c, v, float(w)) for (p, c, v), w in zip(layout, fit.coefficients)]
    return rows


def coefficient_table(
    spark: SparkSession, fit: LinearFit, vocab: Vocabulary, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """The fitted intercept and weights, one row per feature position, as a table."""
    return spark.createDataFrame(coefficient_rows(fit, vocab, spec), COEFFICIENT_COLUMNS)


def fit_from_rows(rows: list) -> LinearFit:
    """Rebuild a fit from coefficient-table rows."""
    by_position = sorted((int(r["position"]), float(r["coefficient"])) for r in rows)
    intercept = [w for p, w in by_position if p == -1]
    weights = np.array([w for p, w in by_position if p >= 0])
    return LinearFit(intercept[0] if intercept else 0.0, weights)
