"""Quality rules: boosted trees over document statistics, behind two fixed rules.

A document fails outright when it is too short or mostly repeats itself. All others are
judged by gradient-boosted trees learned from labelled documents. Where more of a
statistic can only speak against a text (symbols, repeats, capitals), the trees are
constrained to never score it higher for more of it. For scoring, all trees lie in three
numpy arrays and a whole batch of documents walks down them one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.text_stats import BASE, FEATURES, learning_rows, matrix

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Labelled documents that the trees are fitted on, at most.
FIT_LIMIT = 20_000
#: Statistics that may only lower a score as they grow.
FALLING = (
    "symbols_per_word",
    "dup_line_share",
    "repeat_share",
    "upper_share",
    "exclamation_per_word",
    "pipes_per_word",
    "stutter_share",
)


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth; node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of a good document for each row of features."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, cut, value in zip(self.feature, self.cut, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray, y: np.ndarray, falling: list[int], trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64
) -> Trees:
    """Boost trees on the logistic loss, splitting at quantiles.

    ``falling`` lists columns along which the score never rises. With labels of one kind
    only, or none, there is nothing to split and every document scores alike, 1 if none.
    """
    mean = float(np.clip(y.mean(), 1e-6, 1 - 1e-6)) if len(y) else 1 - 1e-6
    start, inner = float(np.log(mean / (1 - mean))), 2**depth - 1
    feature, cut = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value = np.zeros((trees, 2 * inner + 1))
    if not len(y) or y.min() == y.max():
        return Trees(feature[:0], cut[:0], value[:0], start)
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(x.shape[1])], axis=1)
    cells = binned + np.arange(x.shape[1]) * bins
    falls = np.isin(np.arange(x.shape[1]), falling)[:, None]
    total = np.full(len(y), start)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for at in range(inner):
            here = np.flatnonzero(node == at)
            sums = [
                np.bincount(cells[here].ravel(), np.repeat(w[here], x.shape[1]), x.shape[1] * bins)
                .reshape(-1, bins)
                .cumsum(axis=1)
                for w in (slope, bend)
            ]
            (g, h), (gs, hs) = (s[:, :-1] for s in sums), (s[:, -1:] for s in sums)
            left = np.clip(g / (h + 1), low[at], high[at])
            right = np.clip((gs - g) / (hs - h + 1), low[at], high[at])
            gain = left * g - left**2 * (h + 1) / 2 + right * (gs - g) - right**2 * (hs - h + 1) / 2
            gain[(falls & (right > left)) | (h < 1) | (hs - h < 1)] = -np.inf
            f, b = np.unravel_index(np.argmax(gain), gain.shape)
            children = [2 * at + 1, 2 * at + 2]
            if not np.isfinite(gain[f, b]):
                whole = np.clip(slope[here].sum() / (bend[here].sum() + 1), low[at], high[at])
                value[tree, children], low[children], high[children] = whole, low[at], high[at]
                node[here] = 2 * at + 1
                continue
            feature[tree, at], cut[tree, at] = f, edges[b, f]
            node[here] = 2 * at + 1 + (binned[here, f] > b)
            value[tree, children] = left[f, b], right[f, b]
            low[children], high[children] = low[at], high[at]
            if falls[f, 0]:
                low[children[0]] = high[children[1]] = (left[f, b] + right[f, b]) / 2
        value[tree] *= rate
        total += value[tree, node]
    return Trees(feature, cut, value, start)


def learn_rules(docs: DataFrame, labels: DataFrame, limit: int = FIT_LIMIT) -> Trees:
    """Trees from ``labels`` (``doc_id``, ``quality`` 0 or 1) of at most about ``limit`` documents."""
    x, y = learning_rows(docs, labels.select("doc_id", F.col("quality").alias("label")), limit)
    return fit_trees(x, y, [FEATURES.index(f) for f in FALLING])


def judged(text: Column, trees: Trees, keep_from: float = 0.5) -> Column:
    """Struct of base counts, ``base_failed``, ``kept`` and ``score`` of a whole text.

    Null and empty texts have no words and fail.
    """
    names = [*BASE, "base_failed", "kept", "score"]

    def judge(texts: pa.Array) -> pa.Array:
        base, features = matrix(texts)
        failed = (base[:, 0] < MIN_WORDS) | (100 * base[:, 4] > MAX_REPEAT_PERCENT * base[:, 0])
        score = trees.score(features)
        columns = [*base.T, failed, ~failed & (score >= keep_from), score]
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=names)

    judge.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    kinds = ["long"] * len(BASE) + ["boolean", "boolean", "double"]
    return F.arrow_udf(judge, ", ".join(map(" ".join, zip(names, kinds, strict=True))))(text.cast("binary"))


def assess_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """One row per document: ``doc_id``, its base counts, ``base_failed``, ``kept`` and ``score``."""
    return docs.select("doc_id", judged(F.col("text"), trees).alias("found")).select("doc_id", "found.*")


def good_documents(docs: DataFrame, trees: Trees) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), judged(docs["text"], trees).alias("found"))
    return rows.where("found.kept").select("row.*")
