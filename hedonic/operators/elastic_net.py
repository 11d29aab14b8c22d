"""Exact elastic-net least squares from sufficient statistics.

The model minimizes

    (1/2n) Σ(y − b − x·β)² + λα Σ|σⱼβⱼ| + λ(1−α)/(2σy) Σ(σⱼβⱼ)²

with population deviations σ of the training rows, an unpenalized intercept b
and βⱼ = 0 for constant features; this is the objective of Spark ML's
``LinearRegression`` with standardization. In standardized coordinates
wⱼ = σⱼβⱼ it reads ½wᵀGw − cᵀw + ½l₂‖w‖² + l₁‖w‖₁, with G the feature
correlation matrix, c the feature–label covariances over σ, l₁ = λα and
l₂ = λ(1−α)/σy, so it is solved on the driver from the moments, exactly and in
the same way at every width.

The values of the widest categorical column exclude each other, so with the
intercept as an unknown of its own their part of the matrix is diagonal: given
the few other unknowns, each value's best weight is one soft-thresholded
quotient. Putting these in leaves a small convex, piecewise quadratic problem in
the others. Each step solves the current piece by feature-sign search (an
active-set method), then moves to the lowest point on the way there; it ends
when that solution lies in the piece it was computed for.

Full one-hot blocks are collinear with the intercept, which leaves the
objective nearly flat along some directions; iterative solvers stop early
there and move the predictions of rows with unseen categories by a percent.
The active-set solution is exact up to floating point.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from hedonic.operators.evaluation import Scores
from hedonic.operators.moments import Moments


_TINY_RIDGE = 1e-9


@dataclass(frozen=True)
class LinearFit:
    """prediction = intercept + features · coefficients."""

    intercept: float
    coefficients: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.intercept + x @ self.coefficients


def _objective(a: np.ndarray, c: np.ndarray, l1: np.ndarray, w: np.ndarray) -> float:
    return 0.5 * w @ a @ w - c @ w + l1 @ np.abs(w)


def _feature_sign(
    a: np.ndarray, c: np.ndarray, l1: np.ndarray, start: np.ndarray | None = None, max_steps: int = 100_000
) -> np.ndarray:
    """Minimize ½wᵀAw − cᵀw + l1ᵀ|w| for symmetric positive definite A (feature-sign search).

    ``start`` warm-starts the search (its non-zeros form the first active set).
    """
    d = len(c)
    w = np.zeros(d) if start is None else start.astype(float).copy()
    active = w != 0.0
    slack = float(l1.max(initial=0.0)) * 1e-10 + 1e-14 * max(1.0, float(np.abs(c).max(initial=0.0)))
    steps = 0
    while steps < max_steps:
        grad = a @ w - c
        on = np.flatnonzero(active)
        settled = np.all(np.abs(grad[on] + l1[on] * np.sign(w[on])) <= slack * 1e3) if on.size else True
        theta = np.sign(w)
        if settled:
            outside = np.flatnonzero(~active & (np.abs(grad) > l1 + slack))
            if outside.size == 0:
                return w
            i = outside[np.argmax(np.abs(grad[outside]) - l1[outside])]
            active[i] = True
            theta[i] = -np.sign(grad[i])
        # Solve for the current signs; when the path crosses zero, stop at the best crossing and repeat.
        while steps < max_steps:
            steps += 1
            nz = np.flatnonzero(active)
            a_nz = a[np.ix_(nz, nz)]
            rhs = c[nz] - l1[nz] * theta[nz]
            try:
                target = np.linalg.solve(a_nz, rhs)
            except np.linalg.LinAlgError:
                target = np.linalg.lstsq(a_nz, rhs, rcond=None)[0]
            origin = w[nz]
            candidates = [target]
            for j in range(nz.size):
                if origin[j] != 0.0 and np.sign(target[j]) != np.sign(origin[j]):
                    t = origin[j] / (origin[j] - target[j])
                    point = origin + t * (target - origin)
                    point[j] = 0.0
                    candidates.append(point)
            values = []
            for point in candidates:
                trial = np.zeros(d)
                trial[nz] = point
                values.append(_objective(a, c, l1, trial))
            pick = int(np.argmin(values))
            w = np.zeros(d)
            w[nz] = candidates[pick]
            active = w != 0.0
            theta = np.sign(w)
            if pick == 0 and np.all(np.sign(target) == theta[nz]):
                break
            if not active.any():
                break
    return w


@dataclass(frozen=True)
class _Split:
    """½xᵀAx − cᵀx + l1ᵀ|x| over the small unknowns x, plus xᵀBz + ½zᵀDz − gᵀz + k‖z‖₁ over the wide block z."""

    a: np.ndarray
    c: np.ndarray
    l1: np.ndarray
    b: np.ndarray
    diagonal: np.ndarray
    g: np.ndarray
    k: float

    def wide(self, pull: np.ndarray) -> np.ndarray:
        """The best z where ``pull`` = g − Bᵀx."""
        return np.sign(pull) * np.maximum(np.abs(pull) - self.k, 0.0) / self.diagonal

    def slope(self, x: np.ndarray, step: np.ndarray, pull: np.ndarray, pull_step: np.ndarray, t: float) -> float:
        """Derivative at x + t·step along the step, with the best z everywhere."""
        at = x + t * step
        return step @ (self.a @ at - self.c + self.l1 * np.sign(at)) - pull_step @ self.wide(pull + t * pull_step)

    def minimize(self, x: np.ndarray, max_steps: int = 10_000) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(max_steps):
            pull = self.g - self.b.T @ x
            signs = np.where(np.abs(pull) > self.k, np.sign(pull), 0.0)
            scaled = self.b * (np.abs(signs) / self.diagonal)
            piece = self.a - scaled @ self.b.T
            target = _feature_sign((piece + piece.T) / 2.0, self.c - scaled @ (self.g - self.k * signs), self.l1, x)
            step = target - x
            pull_step = -(self.b.T @ step)
            reached = pull + pull_step
            if np.array_equal(signs, np.where(np.abs(reached) > self.k, np.sign(reached), 0.0)):
                return target, self.wide(reached)
            low, high = 0.0, 1.0
            if self.slope(x, step, pull, pull_step, high) > 0.0:
                while high - low > 1e-15 * high:
                    middle = (low + high) / 2.0
                    if middle in (low, high):
                        break
                    if self.slope(x, step, pull, pull_step, middle) > 0.0:
                        high = middle
                    else:
                        low = middle
            if np.array_equal(x + high * step, x):
                break
            x = x + high * step
        return x, self.wide(self.g - self.b.T @ x)


def solve(m: Moments, reg_param: float, elastic_net_param: float, start: LinearFit | None = None) -> LinearFit:
    """The exact minimizer for one (λ, α) from the moments of the training rows.

    ``start`` (a fit for a nearby setting on the same rows) warm-starts the L1 search.
    """
    d = m.d
    if m.n == 0:
        raise ValueError("cannot fit a model on zero rows")
    sx, sy = m.std[:d], m.std[d]
    beta = np.zeros(d)
    small = m.rest[:-1]
    live = np.flatnonzero(sx[small] > 0)
    wide = np.flatnonzero(sx[m.wide.start : m.wide.stop] > 0)
    small, block = small[live], wide + m.wide.start
    if sy > 0 and small.size + block.size:
        l1 = reg_param * elastic_net_param
        # A ridge far below any penalty in use keeps the systems positive definite where one-hot
        # blocks are exactly collinear; L1 kinks pin the solution, so it does not move.
        l2 = reg_param * (1.0 - elastic_net_param) / sy + (_TINY_RIDGE if l1 or not reg_param else 0.0)
        a = np.eye(1 + small.size)
        a[1:, 1:] = m.core[np.ix_(live, live)] / np.outer(sx[small], sx[small]) + l2 * np.eye(small.size)
        b = np.vstack([m.share[wide] / sx[block], m.cross[np.ix_(live, wide)] / np.outer(sx[small], sx[block])])
        split = _Split(
            a=a,
            c=np.append(0.0, m.core[live, -1] / sx[small]),
            l1=np.append(0.0, np.full(small.size, l1)),
            b=b,
            diagonal=1.0 / (1.0 - m.share[wide]) + l2,
            g=m.cross[-1, wide] / sx[block],
            k=l1,
        )
        x = np.zeros(1 + small.size)
        if start is not None:
            x = np.append(-m.share[wide] @ start.coefficients[block], start.coefficients[small] * sx[small])
        x, z = split.minimize(x)
        beta[small], beta[block] = x[1:] / sx[small], z / sx[block]
    return LinearFit(float(m.mean[d] - beta @ m.mean[:d]), beta)


def scores(fit: LinearFit, m: Moments) -> Scores:
    """Count, squared error and total sum of squares of a model over rows summarized by ``m``."""
    d = m.d
    theta = np.append(-fit.coefficients, 1.0)
    residual_mean = m.mean[d] - fit.intercept - fit.coefficients @ m.mean[:d]
    sse = m.n * (m.variance_of(theta) + residual_mean**2)
    sst = m.n * m.std[d] ** 2
    return Scores(m.n, float(sse), float(sst))
