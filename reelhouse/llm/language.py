"""Language identification by nearest centroid over letter n-grams.

A text becomes a vector of hashed letter trigrams, weighted by TF-IDF and scaled to length
one. Learning clusters each language's vectors, so one language may have several centroids
(plain prose, capitals, lists). A text takes the language of the centroid with the largest
cosine; one that is further from it than nearly all learning texts were is marked as not
accepted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Texts that centroids are learned from, at most.
FIT_LIMIT = 6_000
CENTROIDS = 4
DIMENSIONS = 4096
#: Share of a centroid's own learning texts that would be rejected.
REJECTED_SHARE = 0.001

#: Letters keep a byte of their own, all else becomes one separator.
_FOLD = np.zeros(256, np.uint32)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def trigrams(text: bytes) -> np.ndarray:
    """Counts of a whole text's hashed trigrams of UTF-8 bytes, regardless of case.

    Latin letters with accents are folded too: their capitals are 32 below in the same block.
    """
    raw = np.frombuffer(text, np.uint8)
    at = _FOLD[raw]
    at[1:][(raw[:-1] == 0xC3) & (raw[1:] < 0x9F)] += 32
    at = np.concatenate([[0], at[(at != 0) | np.concatenate([[True], at[:-1] != 0])], [0]]).astype(np.uint32)
    if len(at) < 3:
        return np.zeros(DIMENSIONS)
    mixed = (at[:-2] * np.uint32(0x9E3779B1)) ^ (at[1:-1] * np.uint32(0x85EBCA77)) ^ (at[2:] * np.uint32(0xC2B2AE3D))
    return np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(20), minlength=DIMENSIONS).astype(np.float32)


def has_letter(text: bytes | None) -> bool:
    return text is not None and (text.upper() != text.lower() or any(map(str.isalpha, text.decode(errors="ignore"))))


@dataclass(frozen=True)
class Languages:
    """Centroids by row, each with its language and the smallest cosine it accepts."""

    names: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    floors: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of the nearest centroid for each row of counts, and its cosine."""
        cosines = weighted(counts, self.weights) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return best, np.clip(cosines[np.arange(len(best)), best], 0, 1)


def weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length one; rows without counts stay zero."""
    found = np.sqrt(counts) * weights
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)


def _clusters(x: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from far-apart first centroids."""
    centroids = x[:1]
    while len(centroids) < min(k, len(x)):
        centroids = np.concatenate([centroids, x[[np.argmin((x @ centroids.T).max(axis=1))]]])
    for _ in range(rounds):
        own = (x @ centroids.T).argmax(axis=1)
        sums = np.stack([x[own == c].sum(axis=0) if (own == c).any() else centroids[c] for c in range(len(centroids))])
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids, (x @ centroids.T).argmax(axis=1)


def fit_centroids(counts: np.ndarray, names: np.ndarray, k: int = CENTROIDS) -> Languages:
    present = (counts > 0).sum(axis=0)
    weights = (np.log((1 + len(counts)) / (1 + present)) + 0.1).astype(np.float32)
    x, found = weighted(counts, weights), ([], [], [])
    for name in sorted(set(names.tolist())):
        own = x[names == name]
        centroids, member = _clusters(own, k)
        for c, centroid in enumerate(centroids):
            near = (own[member == c] @ centroid) if (member == c).any() else np.array([1.0])
            for part, value in zip(found, (name, centroid, np.quantile(near, REJECTED_SHARE)), strict=True):
                part.append(value)
    return Languages(found[0], weights, np.array(found[1]).reshape(-1, DIMENSIONS), np.array(found[2]))


def learn_languages(docs: DataFrame, limit: int = FIT_LIMIT, seed: int = 9) -> Languages:
    """Learn from the ``text`` and ``lang`` of at most about ``limit`` of ``docs``.

    Every language gets an equal part of the limit, so that rare ones are learned as well;
    a hash of the text decides who is drawn. Copies of a text count once per language. Null or
    letterless texts and null languages teach nothing.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    known = known.groupBy("lang", F.xxhash64(F.lit(seed), "text").alias("draw")).agg(F.first("text").alias("text"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    part = limit / max(1, len(sizes))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, part / n)))) if sizes else None
    if share is not None:
        draw = F.pmod("draw", F.lit(1 << 30)) / float(1 << 30)
        known = known.where(draw < F.element_at(share, F.col("lang")))
    counted = known.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(_count, "lang string, n binary")
    rows = counted.toArrow()
    if not len(rows):
        return Languages([], np.ones(DIMENSIONS), np.zeros((0, DIMENSIONS)), np.zeros(0))
    counts = np.frombuffer(b"".join(rows["n"].to_pylist()), np.float32).reshape(-1, DIMENSIONS)
    return fit_centroids(counts, np.array(rows["lang"].to_pylist()))


def _count(batches):
    """Trigram counts of the texts with letters, as 32-bit numbers."""
    for batch in batches:
        known = [(a, t) for a, t in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True) if has_letter(t)]
        packed = [trigrams(t).astype(np.float32).tobytes() for _, t in known]
        yield pa.record_batch({"lang": pa.array([a for a, _ in known], pa.string()), "n": pa.array(packed, pa.binary())})


def language_of(text: Column, languages: Languages) -> Column:
    """Struct of ``lang_pred``, ``score`` (cosine to the nearest centroid) and ``accepted``.

    Null or letterless text is ``und`` with score 0; so is every text when no language
    was learned.
    """

    def identify(texts: pa.Array) -> pa.Array:
        names, scores, accepted = [], [], []
        for start in range(0, len(texts), 256):
            part = texts.slice(start, 256).to_pylist()
            known = [bool(languages.names) and has_letter(t) for t in part]
            counts = np.stack([trigrams(t) if k else np.zeros(DIMENSIONS, np.float32) for t, k in zip(part, known, strict=True)])
            best, cosine = languages.nearest(counts) if languages.names else (np.zeros(len(part), int), np.zeros(len(part)))
            for k, b, c in zip(known, best.tolist(), cosine.tolist(), strict=True):
                names.append(languages.names[b] if k else UNKNOWN)
                scores.append(c if k else 0.0)
                accepted.append(bool(k and c >= languages.floors[b]))
        columns = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())]
        return pa.StructArray.from_arrays(columns, names=["lang_pred", "score", "accepted"])

    identify.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(identify, "lang_pred string, score double, accepted boolean")(text.cast("binary"))


def identify_languages(docs: DataFrame, languages: Languages) -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score, accepted``."""
    return docs.select("doc_id", language_of(F.col("text"), languages).alias("found")).select("doc_id", "found.*")
