"""Score documents for quality with a regularised quadratic discriminant.

A text is described by a few statistics of its characters, words and lines,
transformed to be nearly normal. Each class has its own mean and covariance,
shrunk towards a diagonal; the score is the posterior chance of good quality,
from the difference of the two log densities. Moments are summed on the
executors, so any number of labelled documents can be learned from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.batches import map_columns
from hedonic.llm.labels import in_fold, labelled_texts
from hedonic.storage import read_table

#: Groups of ASCII characters whose shares describe a text; bytes of other characters form one more group.
CHARACTER_GROUPS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:'\"()-?", "!", "#$%&*", "|<>{}[]/\\=_~^+@`")
#: Weight of the diagonal of the pooled covariance in each class covariance.
SHRINKAGE = 0.1
THRESHOLD = 0.3

_GROUP_OF_BYTE = np.zeros((256, len(CHARACTER_GROUPS) + 1))
_GROUP_OF_BYTE[128:, -1] = 1
for _i, _group in enumerate(CHARACTER_GROUPS):
    _GROUP_OF_BYTE[list(_group.encode()), _i] = 1


def statistics(text: str) -> np.ndarray:
    """The transformed statistics of one text; an empty text has those of no characters, words or lines."""
    content = text.encode()
    shares = np.bincount(np.frombuffer(content, dtype=np.uint8), minlength=256) @ _GROUP_OF_BYTE / max(1, len(content))
    words, lines = content.lower().split(), content.split(b"\n")
    n_words, distinct = len(words), len(set(words))
    return np.concatenate([
        np.log(shares + 1e-3),
        [
            np.log1p(n_words),
            np.log1p(len(content) / max(1, n_words)),
            np.log((distinct + 1) / (n_words + 1)) / np.log(n_words + 3),
            np.log((len(set(lines)) + 1) / (len(lines) + 1)),
            np.log1p(len(content) / len(lines)),
        ],
    ])


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log weights of the classes 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Posterior chance of class 1 for each row of statistics."""
        density = [
            self.offsets[c] - 0.5 * np.square((rows - self.means[c]) @ self.factors[c].T).sum(axis=1) for c in (0, 1)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def class_moments(labelled: DataFrame) -> dict[int, np.ndarray]:
    """For each label, the sum of z·zᵀ over its documents, where z is a one followed by the statistics."""

    def run(texts: list, labels: list) -> list[list]:
        out: list[list] = [[], [], []]
        rows = np.array([np.concatenate([[1.0], statistics(t)]) for t in texts])
        for label in set(labels):
            own = rows[np.array(labels) == label]
            sums = (own.T @ own).ravel()
            out[0] += [label] * len(sums)
            out[1] += range(len(sums))
            out[2] += sums.tolist()
        return out

    parts = map_columns(labelled.select("text", "label"), run, "label int, cell int, value double")
    moments: dict[int, np.ndarray] = {}
    for row in parts.groupBy("label", "cell").agg(F.sum("value").alias("value")).collect():  # two small matrices
        size = len(statistics("")) + 1
        moments.setdefault(row["label"], np.zeros(size * size))[row["cell"]] = row["value"]
    return {label: m.reshape(size, size) for label, m in moments.items()}


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant | None:
    """Fit both classes to texts with labels 0 and 1; None unless both labels occur."""
    moments = class_moments(labelled)
    if len(moments) < 2:
        return None
    counts = np.array([moments[c][0, 0] for c in (0, 1)])
    means = np.array([moments[c][0, 1:] / counts[c] for c in (0, 1)])
    own = [moments[c][1:, 1:] / counts[c] - np.outer(means[c], means[c]) for c in (0, 1)]
    pooled = np.diag(np.diag((own[0] * counts[0] + own[1] * counts[1]) / counts.sum())) + 1e-4 * np.eye(len(own[0]))
    triangles = [np.linalg.cholesky((1 - shrinkage) * s + shrinkage * pooled) for s in own]
    offsets = np.log(counts / counts.sum()) - [np.log(np.diag(t)).sum() for t in triangles]
    return Discriminant(means, np.array([np.linalg.inv(t) for t in triangles]), offsets)


def score(docs: DataFrame, model: Discriminant | None) -> DataFrame:
    """doc_id and score (0 to 1) of each document; a null text counts as empty.

    Without a model, when no labels were there to learn from, every score is 1.
    """

    def run(doc_ids: list, texts: list) -> list[list]:
        if model is None:
            return [doc_ids, [1.0] * len(doc_ids)]
        return [doc_ids, model.score(np.array([statistics(t or "") for t in texts])).tolist()]

    return map_columns(docs.select("doc_id", "text"), run, "doc_id long, score double")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole documents table with a model learned from the labels of four fifths of the ids."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = in_fold(5, 0)
    scored = score(docs, fit(labelled_texts(docs, labels, "quality", held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
