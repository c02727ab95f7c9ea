"""Statistics of whole texts, one row of numbers per text, for rules and classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What :func:`base_counts` returns, in order.
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What :func:`features` adds to shares of the base counts, in order.
FEATURES = (
    "words_log",
    "word_length",
    "symbols_per_word",
    "dup_line_share",
    "repeat_share",
    "upper_share",
    "digit_share",
    "punctuation_per_word",
    "exclamation_per_word",
    "pipes_per_word",
    "distinct_share",
    "words_per_line",
    "non_ascii_share",
    "stutter_share",
)
WINDOW_WORDS = 8

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, list(b" \t\n\x0b\x0c\r"))
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_UPPER, _LOWER = (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_PUNCTUATION = (_BYTES > 32) & (_BYTES < 127) & ~_UPPER & ~_LOWER & ~_DIGIT & ~_SYMBOL
#: Bytes that begin a code point.
_STARTS = (_BYTES & 0xC0) != 0x80


def repeated_words(ids: np.ndarray, width: int = WINDOW_WORDS) -> int:
    """Words covered by windows of ``width`` (a power of two) words that occur twice or more.

    Window identities are built by doubling: each step numbers the pairs of shorter windows.
    """
    if len(ids) <= width:
        return 0
    n, step = len(ids), 1
    while step < width:
        pairs = ids[:-step] * np.int64(n) + ids[step:]
        found, ids = np.unique(pairs, return_inverse=True)
        if len(found) == len(pairs):
            return 0
        step *= 2
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def describe(text: bytes | None) -> tuple[list[int], list[float]]:
    """Base counts and features of one whole UTF-8 text; null counts as empty."""
    text = text or b""
    words = text.split()
    n = len(words)
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    at = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars = int(at[_STARTS & ~_SPACE].sum())
    symbols, repeats, doubled = int(at[_SYMBOL].sum()), repeated_words(ids), len(lines) - len(set(lines))
    letters = max(1, int(at[_UPPER | _LOWER].sum()))
    many, per_char = max(1, n), max(1, chars)
    return [n, chars, symbols, doubled, repeats], [
        float(np.log1p(n)),
        chars / many,
        symbols / many,
        doubled / max(1, len(lines)),
        repeats / many,
        int(at[_UPPER].sum()) / letters,
        int(at[_DIGIT].sum()) / per_char,
        int(at[_PUNCTUATION].sum()) / many,
        int(at[33]) / many,
        int(at[124]) / many,
        len(numbers) / many,
        n / max(1, len(lines)),
        int(at[192:].sum()) / per_char,
        int(np.count_nonzero(ids[1:] == ids[:-1])) / many,
    ]


def matrix(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Base counts (long) and features (double) of a column of binary texts."""
    found = [describe(text.as_py()) for text in texts]
    base = np.array([x[0] for x in found], np.int64).reshape(-1, len(BASE))
    return base, np.array([x[1] for x in found]).reshape(-1, len(FEATURES))


def learning_rows(docs: DataFrame, labels: DataFrame, limit: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of about ``limit`` labelled documents at most, for a model's fit.

    ``labels`` has columns ``doc_id`` and ``label``; null labels are left out, and of several for one id
    the greatest counts. A hash of
    the id decides who is drawn, so reruns agree. The draw is small by its limit and is
    therefore sent to where the texts are.
    """
    known = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    share = min(1.0, limit / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(drawn), "doc_id")

    def measure(batches):
        for batch in batches:
            found = pa.FixedSizeListArray.from_arrays(matrix(batch["text"])[1].ravel(), len(FEATURES))
            yield pa.record_batch({"x": found.cast(pa.list_(pa.float64())), "y": batch["label"].cast(pa.float64())})

    found = rows.select("text", "label").mapInArrow(measure, "x array<double>, y double").toArrow()
    x = found["x"].combine_chunks().flatten().to_numpy() if len(found) else np.zeros(0)
    return x.reshape(-1, len(FEATURES)), found["y"].to_numpy()
