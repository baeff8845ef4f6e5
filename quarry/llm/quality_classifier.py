"""A text quality classifier: a support vector machine over naive Bayes features.

Each word n-gram counts as present or not, scaled by the logarithm of how much likelier it is in
texts of one class. A linear model is then fitted to these with hinge loss by dual coordinate
descent, and its margins are turned into probabilities on rows it was not fitted to.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm import ngrams


@dataclass
class Model:
    """``weights`` and ``squares`` are each n-gram's part of a text's margin and squared length."""

    weights: np.ndarray
    squares: np.ndarray
    bias: float
    slope: float
    offset: float

    def margins(self, found: np.ndarray, ends: np.ndarray) -> np.ndarray:
        length = np.sqrt(ngrams.row_sums(self.squares[found], ends))
        return ngrams.row_sums(self.weights[found], ends) / np.maximum(length, 1e-9) + self.bias

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def log_count_ratios(counts: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """How much likelier each n-gram is in class 1 than in class 0, as a logarithm; 0 if unseen."""
    zeros, ones = counts.sum(axis=1, dtype=float) + smoothing * counts.shape[1]
    ratios = np.log((counts[1] + smoothing) / (counts[0] + smoothing)) + np.log(zeros / ones)
    ratios[(counts[0] == 0) & (counts[1] == 0)] = 0
    return ratios.astype(np.float32)


def dual_coordinate_descent(features: np.ndarray, values: np.ndarray, ends: np.ndarray, signs: np.ndarray, costs: np.ndarray,
                            size: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """Weights of the linear model with the least squared length plus hinge loss, the bias last.
    One dual variable per row moves at a time, within 0 and the row's cost. Rows have length 1, or
    0 if empty, besides a feature of 1 that all have: the bias."""
    weights, dual, rng = np.zeros(size + 1), np.zeros(len(signs)), np.random.default_rng(seed)
    lengths = 1.0 + (np.diff(ends) > 0)
    for _ in range(rounds):
        largest = 0.0
        for i in rng.permutation(len(signs)):
            at, x = features[ends[i]: ends[i + 1]], values[ends[i]: ends[i + 1]]
            moved = min(max(dual[i] - (signs[i] * (weights[at] @ x + weights[-1]) - 1) / lengths[i], 0.0), costs[i]) - dual[i]
            if moved:
                weights[at] += moved * signs[i] * x
                weights[-1] += moved * signs[i]
                dual[i] += moved
                largest = max(largest, abs(moved))
        if largest < 1e-3:
            break
    return weights


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton's method on the
    log-likelihood with slightly softened labels."""
    ones = labels.sum()
    aims = np.where(labels > 0, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    x, w = np.stack([margins, np.ones_like(margins)]), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (p - aims) + 1e-3 * (w - [1, 0]))
        w = w - np.clip(step, -2, 2)
    return max(float(w[0]), 1e-3), float(w[1])


def fit(labelled: DataFrame, max_rows: int = 10_000, cost: float = 1.0, id_col: str = "doc_id") -> Model:
    """Fits the classifier to ``labelled(doc_id, text, label)`` with labels 0 and 1; null labels are left out.

    N-gram counts cover all rows. The linear model is fitted to a sample of about ``max_rows``
    rows, a quarter of it kept for the probabilities. Without rows, every score is 0.5.
    """
    labelled = labelled.where("label is not null").select(F.col(id_col).alias("key"), "text", F.col("label").cast("int").alias("label"))
    counts = ngrams.class_counts(labelled, pairs=True, fold_case=False, least=3)
    ratios = log_count_ratios(counts)
    total = labelled.count()
    found, ends, labels = ngrams.collect_rows(ngrams.sample(labelled, max_rows, total), True, False, ratios != 0)
    if len(np.unique(labels)) < 2:
        share = float(labels.mean()) if len(labels) else 0.5
        return Model(np.zeros(ngrams.BUCKETS, np.float32), np.zeros(ngrams.BUCKETS, np.float32), 0.0, 1.0, float(np.clip(np.log((share + 1e-3) / (1 - share + 1e-3)), -7, 7)))

    values = ratios[found]
    lengths = np.maximum(np.sqrt(ngrams.row_sums(values ** 2, ends)), 1e-9)
    values /= np.repeat(lengths.astype(np.float32), np.diff(ends))
    fitted = int(0.75 * len(labels))
    shares = np.array([np.mean(labels[:fitted] == 0), np.mean(labels[:fitted] == 1)])
    costs = cost / np.maximum(2 * shares, 1e-3)[labels[:fitted].astype(int)]
    weights = dual_coordinate_descent(found, values, ends[: fitted + 1], 2 * labels[:fitted] - 1, costs, ngrams.BUCKETS)

    model = Model((weights[:-1] * ratios).astype(np.float32), ratios ** 2, float(weights[-1]), 1.0, 0.0)
    model.slope, model.offset = fit_sigmoid(model.margins(found[ends[fitted]:], ends[fitted:] - ends[fitted]), labels[fitted:])
    return model


def score(docs: DataFrame, model: Model, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 in column ``out``; null and empty texts get one too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.probabilities(shared.value.margins(*ngrams.buckets(texts, True, False))))
    return docs.withColumn(out, F.arrow_udf(of_texts, "double")(F.col(text)))


def fold(id_col: Column, folds: int) -> Column:
    """A row's fold by the checksum of its id as text; a null id is in fold 0."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % folds, F.lit(0))
