"""Sufficient statistics of the price model: count, means and covariance of (features, label).

Least squares with any elastic-net penalty depends on the training rows only
through these moments. The features are numeric inputs plus one one-hot block
per categorical column, so every entry of their Gram matrix is a plain sum:

* numeric × numeric (and × label): sums of products over all rows;
* numeric × one-hot value v of column c: the sum of the numeric over rows with c = v;
* value v of c × value w of another column c': the number of rows with (c, c') = (v, w);
* a value with itself: its count; two values of one column: zero.

The rows are first grouped by side and all categorical columns, then that small
result is rolled up with ``GROUPING SETS``: by side; by side and each categorical
column; and by side and each pair of them. Both are partial aggregations, so a
hot category (a zip code with a third of the rows) is pre-summed inside every
task, and the result has one row per category value or value pair per side,
bounded by the vocabulary and not by the data. The same pass also yields the
category counts that order the vocabulary.

The widest categorical block is never stored as a matrix: its values exclude each
other, so their covariances follow from their shares. Memory grows with the
number of its values, not with their square.

Moments of disjoint row sets combine exactly, so training rows (fit plus
validation) need no extra pass once each side is summarized.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.operators.vocabulary import Vocabulary
from hedonic.schema import DEFAULT_SPEC, FeatureSpec

# A variance below this share of the squared mean is rounding error of the sums.
CONSTANT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariances of the columns (x_1 … x_d, y).

    ``wide`` is the range of one one-hot block. ``core`` holds the covariances of
    all other columns, the label last, and ``cross`` theirs with the block.
    """

    n: int
    mean: np.ndarray
    wide: range
    core: np.ndarray
    cross: np.ndarray

    @property
    def d(self) -> int:
        return len(self.mean) - 1

    @property
    def rest(self) -> np.ndarray:
        """Positions of the columns outside the wide block, the label last."""
        return np.delete(np.arange(self.d + 1), self.wide)

    @property
    def share(self) -> np.ndarray:
        """Share of the rows that hold each value of the wide block."""
        return self.mean[self.wide.start : self.wide.stop]

    @property
    def cov(self) -> np.ndarray:
        """The whole covariance matrix, for inspection; it has (d + 1)² entries."""
        out = np.empty((self.d + 1, self.d + 1))
        out[np.ix_(self.rest, self.rest)] = self.core
        out[np.ix_(self.rest, self.wide)] = self.cross
        out[np.ix_(self.wide, self.rest)] = self.cross.T
        out[np.ix_(self.wide, self.wide)] = np.diag(self.share) - np.outer(self.share, self.share)
        return out

    @property
    def std(self) -> np.ndarray:
        """Population deviations; exactly 0 for a constant column, whose variance is only rounding error."""
        variance = np.empty(self.d + 1)
        variance[self.rest] = np.diag(self.core)
        variance[self.wide] = self.share * (1.0 - self.share)
        return np.sqrt(np.where(variance > CONSTANT_TOLERANCE * np.square(self.mean), variance, 0.0))

    def variance_of(self, weights: np.ndarray) -> float:
        """Variance of the weighted sum of the columns (x, y)."""
        core, wide = weights[self.rest], weights[self.wide.start : self.wide.stop]
        within = self.share @ np.square(wide) - (self.share @ wide) ** 2
        return max(core @ self.core @ core + 2.0 * core @ self.cross @ wide + within, 0.0)

    def combine(self, other: "Moments") -> "Moments":
        """Moments of the union of two disjoint row sets."""
        n = self.n + other.n
        if self.n == 0:
            return other
        if other.n == 0:
            return self
        delta = other.mean - self.mean
        between = self.n * other.n / n**2 * delta[self.rest]
        core = (self.n * self.core + other.n * other.core) / n + np.outer(between, delta[self.rest])
        cross = (self.n * self.cross + other.n * other.cross) / n + np.outer(between, delta[self.wide.start : self.wide.stop])
        return Moments(n, self.mean + delta * (other.n / n), self.wide, core, cross)


def _sum_name(i: int, j: int | None = None) -> str:
    return f"_s{i}" if j is None else f"_p{i}_{j}"


def grouped_sums(rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, by: str = "side") -> DataFrame:
    """Counts, sums and sums of products of the numeric inputs and label, per grouping set.

    Grouping sets: (by), (by, c) for each categorical c, (by, c, c') for each
    pair. Category values are grouped as text, as the indexers see them.
    """
    cats = list(spec.categorical)
    base = rows.select(
        F.col(by).alias("_by"),
        *[F.col(c).cast("string").alias(c) for c in cats],
        *[F.col(c).cast("double").alias(f"_v{i}") for i, c in enumerate([*spec.numeric, spec.label])],
    )
    m = len(spec.numeric) + 1
    v = [F.col(f"_v{i}") for i in range(m)]
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.sum(v[i]).alias(_sum_name(i)) for i in range(m)]
    aggs += [F.sum(v[i] * v[j]).alias(_sum_name(i, j)) for i in range(m) for j in range(i, m)]
    cells = base.groupBy("_by", *cats).agg(*aggs)
    totals = [F.sum(c).alias(c) for c in cells.columns if c not in ("_by", *cats)]
    flags = [F.grouping(c).alias(f"_g_{c}") for c in cats]
    sets = [["_by"]] + [["_by", c] for c in cats] + [["_by", a, b] for a, b in combinations(cats, 2)]
    return cells.groupingSets(sets, "_by", *cats).agg(*totals, *flags)


def _vocabulary(rows: list, spec: FeatureSpec) -> Vocabulary:
    labels = []
    for c in spec.categorical:
        totals: dict[str, int] = {}
        for r in rows:
            if r[f"_g_{c}"] == 0 and all(r[f"_g_{o}"] == 1 for o in spec.categorical if o != c) and r[c] is not None:
                totals[r[c]] = totals.get(r[c], 0) + int(r["_n"])
        labels.append(tuple(v for v, _ in sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))))
    return Vocabulary(tuple(spec.categorical), tuple(labels))


def side_moments(rows: list, vocab: Vocabulary, spec: FeatureSpec) -> Moments:
    """Moments of one side from its aggregate rows (uncentered sums, centered on the driver)."""
    cats = list(spec.categorical)
    n_num = len(spec.numeric)
    m = n_num + 1
    offsets, pos = {}, n_num
    for c in cats:
        offsets[c] = pos
        pos += vocab.size(c)
    d = pos
    widest = max(cats, key=vocab.size, default=None)
    wide = range(offsets[widest], offsets[widest] + vocab.size(widest)) if cats else range(d, d)
    index = {c: {v: i for i, v in enumerate(vocab.labels_of(c))} for c in cats}
    place = np.delete(np.arange(d + 1), wide)
    core_slot = {int(p): i for i, p in enumerate(place)}
    slot = [core_slot[i] for i in [*range(n_num), d]]
    total = np.zeros(d + 1)
    core = np.zeros((len(place), len(place)))
    cross = np.zeros((len(place), len(wide)))
    n = 0

    def position(c: str, value):
        i = index[c].get(value) if value is not None else None
        return None if i is None else offsets[c] + i

    for r in rows:
        grouped = [c for c in cats if r[f"_g_{c}"] == 0]
        if not grouped:
            n = int(r["_n"])
            for i in range(m):
                total[place[slot[i]]] = r[_sum_name(i)] or 0.0
                for j in range(i, m):
                    core[slot[i], slot[j]] = core[slot[j], slot[i]] = r[_sum_name(i, j)] or 0.0
            continue
        found = [position(c, r[c]) for c in grouped]
        if None in found:
            continue
        count = float(r["_n"])
        if len(found) == 1:
            p = found[0]
            total[p] = count
            sums = [r[_sum_name(i)] or 0.0 for i in range(m)]
            if p in wide:
                cross[slot, p - wide.start] = sums
            else:
                q = core_slot[p]
                core[q, q] = count
                core[q, slot] = core[slot, q] = sums
        else:
            p, q = sorted(found, key=lambda x: x in wide)
            if q in wide:
                cross[core_slot[p], q - wide.start] = count
            else:
                core[core_slot[p], core_slot[q]] = core[core_slot[q], core_slot[p]] = count
    if n == 0:
        return Moments(0, total, wide, core, cross)
    mean = total / n
    core = core / n - np.outer(mean[place], mean[place])
    cross = cross / n - np.outer(mean[place], mean[wide.start : wide.stop])
    return Moments(n, mean, wide, core, cross)


def training_moments(
    rows: DataFrame, sides: tuple[str, ...], spec: FeatureSpec = DEFAULT_SPEC, vocab: Vocabulary | None = None
) -> tuple[Vocabulary, dict[str, Moments]]:
    """The vocabulary (learned from all ``rows`` unless given) and the moments of each side, in one pass."""
    collected = grouped_sums(rows, spec).collect()
    vocab = vocab or _vocabulary(collected, spec)
    by_side: dict[str, list] = {}
    for r in collected:
        by_side.setdefault(r["_by"], []).append(r)
    return vocab, {s: side_moments(by_side.get(s, []), vocab, spec) for s in sides}
