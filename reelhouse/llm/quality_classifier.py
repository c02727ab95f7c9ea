"""Quality classifier learned from trusted good texts and unlabelled web text.

Positive-unlabelled learning: no text is ever labelled bad. Unlabelled text
is a mixture of good and bad, and the good part, known from the trusted texts and the share
``prior`` of good text, is subtracted from its risk. The subtraction can turn negative once
a flexible model overfits; the risk is then corrected upwards instead of followed.

The share itself is estimated too: wherever unlabelled text is rarest compared with good text, it is
nearly all good, so that smallest ratio is the share of good text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.text_stats import learning_rows, matrix

#: Documents that the classifier is fitted on, at most, of each kind.
FIT_LIMIT = 15_000
BINS = 24
#: Share of good texts that a region must hold to tell the share of good text.
MIN_REGION = 0.6


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -60, 60)))


@dataclass(frozen=True)
class Classifier:
    """A weight for each quantile bin of each text statistic."""

    edges: np.ndarray
    weights: np.ndarray

    def cells(self, x: np.ndarray) -> np.ndarray:
        at = [np.searchsorted(self.edges[:, f], x[:, f]) for f in range(x.shape[1])]
        return np.stack(at, axis=1) + np.arange(x.shape[1]) * BINS

    def score(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1, higher for likelier good; 0.5 divides the two."""
        return _sigmoid(self.weights[self.cells(x)].sum(axis=1) + self.weights[-1])


def fit_positive_unlabelled(
    good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05
) -> Classifier:
    """Minimise the non-negative risk of the sigmoid loss by Adam.

    risk = prior * loss(good, +) + max(0, loss(mixed, -) - prior * loss(good, -)).
    Without trusted texts every text scores 0.5.
    """
    both = np.concatenate([good, mixed])
    edges = np.quantile(both, np.linspace(0, 1, BINS + 1)[1:-1], axis=0) if len(both) else np.zeros((BINS - 1, good.shape[1]))
    size = good.shape[1] * BINS + 1
    model = Classifier(edges, np.zeros(size))
    if not len(good) or not len(mixed):
        return model
    at_good, at_mixed, w = model.cells(good), model.cells(mixed), model.weights
    mean, square = np.zeros(size), np.zeros(size)

    def pull(cells: np.ndarray, slopes: np.ndarray) -> np.ndarray:
        found = np.bincount(cells.ravel(), np.repeat(slopes, cells.shape[1]), size)
        found[-1] = slopes.sum()
        return found / len(cells)

    for step in range(1, steps + 1):
        p, u = (_sigmoid(w[c].sum(axis=1) + w[-1]) for c in (at_good, at_mixed))
        bad_risk = u.mean() - prior * p.mean()
        bad = pull(at_mixed, u * (1 - u)) - prior * pull(at_good, p * (1 - p))
        slope = -prior * pull(at_good, p * (1 - p)) + bad if bad_risk >= 0 else -bad
        slope = slope + 1e-4 * w
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model


def good_share(good: np.ndarray, mixed: np.ndarray) -> float:
    """Estimated share of good texts among ``mixed`` ones; 0.5 without texts to go by.

    A first classifier, learned from every other text, orders the rest. These show how much
    rarer mixed texts than good ones are above each score. Both halves are learned from in turn, and once
    more with the share found, which sharpens the order.
    """
    if min(len(good), len(mixed)) < 2:
        return 0.5
    share = 0.5
    for _ in range(3):
        found = []
        for half in (0, 1):
            first = fit_positive_unlabelled(good[half::2], mixed[half::2], share, steps=200)
            of_good, of_mixed = (np.sort(first.score(x[1 - half :: 2])) for x in (good, mixed))
            cuts = np.quantile(of_good, np.linspace(0, 1 - MIN_REGION, 50))
            above = [1 - np.searchsorted(scores, cuts) / len(scores) for scores in (of_good, of_mixed)]
            found.append((above[1] / above[0]).min())
        share = float(np.clip(np.mean(found), 0.05, 0.95))
    return share


def learn_quality(docs: DataFrame, labels: DataFrame, limit: int = FIT_LIMIT) -> Classifier:
    """Learn from documents labelled good and from text without regard to labels.

    ``labels`` has ``doc_id`` and ``quality``; only rows with quality 1 are read. ``docs`` are the texts to
    learn from.
    """
    good, _ = learning_rows(docs, labels.where("quality = 1").select("doc_id", F.col("quality").alias("label")), limit)
    mixed, _ = learning_rows(docs, docs.select("doc_id", F.lit(0).alias("label")), limit, seed=5)
    return fit_positive_unlabelled(good, mixed, good_share(good, mixed))


def quality_score(text: Column, model: Classifier) -> Column:
    """Score of a whole text; null counts as empty."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(matrix(texts)[1]))

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double")(text.cast("binary"))


def classify_quality(docs: DataFrame, model: Classifier) -> DataFrame:
    """One row per document: ``doc_id, score`` and ``predicted``, 1 from a score of 0.5."""
    scored = docs.select("doc_id", quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
