"""Grid search for the regression penalty, with a fixed validation split.

Every grid point is solved exactly from the moments of the fit rows, and
scored from the moments of the evaluation rows, on the driver; the data is
summarized once, so a 72-point grid costs no more passes over the rows than a
single fit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from hedonic.operators.elastic_net import LinearFit, scores, solve
from hedonic.operators.evaluation import Scores
from hedonic.operators.moments import Moments


@dataclass(frozen=True)
class GridPoint:
    grid_point: int
    reg_param: float
    elastic_net_param: float


def collect_grid(grid: DataFrame) -> list[GridPoint]:
    """Read a (grid_point, reg_param, elastic_net_param) table, one row per setting to try."""
    rows = grid.select("grid_point", "reg_param", "elastic_net_param").orderBy("grid_point").collect()
    return [GridPoint(int(r[0]), float(r[1]), float(r[2])) for r in rows]


def fit_grid(train: Moments, grid: list[GridPoint]) -> list[LinearFit]:
    """The exact fit of every grid point, in grid order.

    Points sharing α are solved from the largest λ down, each warm-started
    from the previous solution, so the L1 search only adjusts a nearby
    active set.
    """
    fits: dict[int, LinearFit] = {}
    for alpha in sorted({p.elastic_net_param for p in grid}):
        previous = None
        for i in sorted((i for i, p in enumerate(grid) if p.elastic_net_param == alpha), key=lambda i: -grid[i].reg_param):
            previous = solve(train, grid[i].reg_param, alpha, previous)
            fits[i] = previous
    return [fits[i] for i in range(len(grid))]


def evaluate_grid(fits: list[LinearFit], rows: Moments) -> list[Scores]:
    """Scores of every fit over the rows summarized by ``rows``."""
    return [scores(f, rows) for f in fits]


def best_index(grid: list[GridPoint], values: list[float]) -> int:
    """Highest value wins; ties go to the smaller λ, then the smaller α, then the lower point."""
    order = sorted(
        range(len(grid)),
        key=lambda i: (-values[i], grid[i].reg_param, grid[i].elastic_net_param, grid[i].grid_point),
    )
    return order[0]
