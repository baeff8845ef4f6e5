"""Toxicity scores from confirmed toxic texts and unlabelled ones only.

Unlabelled texts hold toxic ones too, in a share that the class prior gives. The risk of calling
a clean text toxic is therefore measured on the unlabelled texts less the part that toxic ones
have in it, and is not allowed below zero, as it would be when the model learns single texts by
heart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import ngrams


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def probabilities(self, found: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _sigmoid(ngrams.row_sums(self.weights[found], ends) + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_words(counts: np.ndarray, n_all: int, n_toxic: int, least_deviation: float = 6.0) -> np.ndarray:
    """How much more common each word is in toxic texts, as a logarithm; 0 for words whose excess
    could be chance: under ``least_deviation`` standard deviations or in under 3 toxic texts."""
    expected = n_toxic * (counts[0] + 1) / (n_all + 2)
    clear = (counts[1] - expected > least_deviation * np.sqrt(expected)) & (counts[1] >= 3)
    return np.where(clear, np.log(np.maximum(counts[1], 1) / expected), 0.0)


def fit_non_negative(found: np.ndarray, values: np.ndarray, ends: np.ndarray, toxic: np.ndarray, prior: float, size: int,
                     steps: int = 300, rate: float = 0.05, pull: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias with the least non-negative risk, by gradient steps with momentum.

    A text's loss is the probability of the wrong answer; the risk is ``prior * loss(toxic as toxic)`` plus, if positive,
    ``loss(unlabelled as clean) - prior * loss(toxic as clean)``. While that second part is
    negative the step undoes it instead. Weights start at 1, where each value counts as it is,
    are drawn back there by ``pull``, and don't go below 0.
    """
    weights, mean, spread = np.ones(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    weights[-1] = np.log(prior / (1 - prior))
    of_value = np.repeat(np.arange(len(toxic)), np.diff(ends))
    n_toxic, n_unlabelled = toxic.sum(), (~toxic).sum()
    for step in range(1, steps + 1):
        margin = ngrams.row_sums(values * weights[found], ends) + weights[-1]
        p = _sigmoid(margin)
        steepness = p * (1 - p)
        clean_risk = p[~toxic].mean() - prior * p[toxic].mean()
        clean_slope = np.where(toxic, -prior / n_toxic, 1 / n_unlabelled) * steepness
        toxic_slope = np.where(toxic, -prior / n_toxic, 0.0) * steepness
        slope = toxic_slope + clean_slope if clean_risk >= 0 else -clean_slope
        gradient = np.append(np.bincount(found, values * slope[of_value], minlength=size), slope.sum())
        gradient[:-1] += pull * (weights[:-1] - 1)
        mean += 0.1 * (gradient - mean)
        spread += 0.001 * (gradient ** 2 - spread)
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights[:-1], float(weights[-1])


def fit(texts: DataFrame, prior: float, max_rows: int = 20_000, id_col: str = "doc_id") -> Model:
    """Fits the classifier to ``texts(doc_id, text, label)``: label 1 for confirmed toxic texts, 0 for
    unlabelled ones. ``prior`` is the share of toxic texts among all of them, so the confirmed ones
    count as unlabelled texts too.

    Word counts cover all rows; the weights are fitted to a sample of about ``max_rows`` of either
    kind. Without toxic texts, every score is the prior.
    """
    prior = float(np.clip(prior, 1e-3, 0.5))
    texts = texts.select(F.col(id_col).alias("key"), "text", F.col("label").cast("int").alias("label"))
    sizes = dict(map(tuple, texts.groupBy("label").count().collect()))
    n_all, n_toxic = sum(sizes.values()), sizes.get(1, 0)
    blank = Model(np.zeros(ngrams.BUCKETS, np.float32), float(np.log(prior / (1 - prior))))
    if not n_toxic:
        return blank
    counts = ngrams.class_counts(texts, pairs=False, fold_case=True, least=3)
    scale = telling_words(np.stack([counts.sum(axis=0), counts[1]]), n_all, n_toxic)
    unlabelled = ngrams.sample(texts, max_rows, n_all).withColumn("label", F.lit(0))
    rows = ngrams.sample(texts.where("label = 1"), max_rows, n_toxic).unionByName(unlabelled)
    found, ends, labels = ngrams.collect_rows(rows, False, True, scale != 0)
    if len(np.unique(labels)) < 2:
        return blank
    places, features = np.unique(found, return_inverse=True)
    weights, bias = fit_non_negative(features, scale[found], ends, labels > 0, prior, len(places))
    blank.weights[places] = weights * scale[places]
    return Model(blank.weights, bias)


def score(docs: DataFrame, model: Model, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the probability of a toxic text in column ``out``; null and empty texts get
    one too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.probabilities(*ngrams.buckets(texts, False, True)))
    return docs.withColumn(out, F.arrow_udf(of_texts, "double")(F.col(text)))
