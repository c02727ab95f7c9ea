"""How far the vocabularies of a language's sources are from one another.

Texts are counted in columns: Arrow lower-cases them, splits them into terms, encodes the terms as
numbers and counts them by group, batch by batch. Spark adds the partial counts up. The terms
of a language are then dealt to shards, each a table of counts by source and term, and every
shard adds its terms' part to the divergence of each two sources.

A term's share ``p`` in a group is a whole number of billionths, smoothed so that no share is zero. Two
shares differ by ``(p - q)² / (p + q)``, rounded down; a pair of sources differs by the sum over all
terms. Whole numbers make results exact, however the work was split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import written

#: What parts terms: ASCII other than letters.
GAPS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Documents of a language that must hold a term for it to count.
MIN_DOCUMENTS = 10
#: Text counted at once, and counts in one shard's table.
SLICE_BYTES, SHARD_CELLS = 8 << 20, 2_000_000
GROUP = ["lang", "source"]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with at most ``SLICE_BYTES`` of text, or a single longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source: ``(lang, source, term, n, docs)``.

    Every group also gets a row without a term, so that groups without terms are known.
    """
    for batch in batches:
        for part in _slices(batch):
            langs, sources = (pc.fill_null(part[name], "").dictionary_encode() for name in GROUP)
            width = len(sources.dictionary)
            group_of_row = langs.indices.to_numpy().astype(np.int64) * width + sources.indices.to_numpy()
            split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(part["text"], "")), GAPS)
            rows, terms = pc.list_parent_indices(split), pc.list_flatten(split)
            real = pc.not_equal(terms, "")
            rows, terms = rows.filter(real), terms.filter(real).dictionary_encode()
            held = pa.table({"row": rows, "term": terms.indices}).group_by(["row", "term"]).aggregate([([], "count_all")])
            held = held.append_column("group", pa.array(group_of_row[held["row"].to_numpy()], pa.int64()))
            counts = held.group_by(["group", "term"]).aggregate([("count_all", "sum"), ("count_all", "count")])
            groups = np.unique(group_of_row)
            group, none = np.concatenate([counts["group"].to_numpy(), groups]), pa.nulls(len(groups), pa.int32())
            term = pa.concat_arrays([*counts["term"].chunks, none])
            columns = [
                langs.dictionary.take(pa.array(group // width)),
                sources.dictionary.take(pa.array(group % width)),
                terms.dictionary.take(term),
                *(pa.array(np.append(counts[c].to_numpy(), np.zeros(len(groups), np.int64))) for c in ("count_all_sum", "count_all_count")),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[*GROUP, "term", "n", "docs"])


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 2) / (total + 2 * terms))``, exact for totals up to 9e15."""
    rest, whole = counts + 2, total + 2 * terms
    result = np.zeros(np.broadcast(rest, whole).shape, np.int64)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        result = result * 1000 + digits
    return result + 1


def _differ(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(top: int, counted: pa.Table, groups: pa.Table) -> pa.Table:
    """What one shard's terms add to each two sources of a language, and its most telling terms.

    ``groups`` lists all sources of the language with their sizes, ``counted`` the shard's counts.
    """
    order = groups.sort_by("source")
    lang, sources, total = order["lang"][0].as_py(), order["source"].to_numpy(), order["total"].to_numpy()
    kept = order["terms"][0].as_py()
    terms, column = np.unique(counted["term"].to_numpy(), return_inverse=True)
    table = np.zeros((len(sources), len(terms)), np.int64)
    table[np.searchsorted(sources, counted["source"].to_numpy()), column] = counted["n"].to_numpy()
    found: list[tuple[str, str, str, int]] = []
    if len(terms):
        p, q = shares(table, total[:, None], kept), shares(table.sum(axis=0), total.sum(), kept)
        telling = np.where((table > 0) & (p > q), _differ(p, q), -1)
    for a, source in enumerate(sources):
        apart = _differ(p[a + 1 :], p[a]).sum(axis=1) if len(terms) else np.zeros(len(sources) - a - 1, np.int64)
        for other, value in zip(sources[a + 1 :], apart.tolist()):
            found += [(source, "pair", other, value), (other, "pair", source, value)]
        if len(terms):
            best = np.lexsort((np.arange(len(terms)), -telling[a]))[:top]
            found += [(source, "term", terms[t], int(telling[a, t])) for t in best if telling[a, t] >= 0]
    rows = list(zip(*found)) or [()] * 4
    types = [pa.string()] * 3 + [pa.int64()]
    columns = [pa.array(values, kind) for values, kind in zip(rows, types)]
    return pa.table([pa.repeat(pa.scalar(lang), len(columns[0])), *columns], names=["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = 10) -> DataFrame:
    """How each source of a language differs from the others, and by which terms.

    Reads ``text``, ``lang`` and ``source`` of all ``docs``; null counts as empty, which is a language
    or source of its own. A language keeps the terms that at least ``min_documents`` of its rows hold.
    Returns ``lang, source, part, item, value, rank``. Part ``pair`` ranks all other sources of the
    language by their divergence from the source. Part ``term`` ranks the ``top`` terms that are more
    frequent in the source than in the language by what sets them apart. Equal values
    go by item. Sources without terms are compared like any other.

    The pairs grow with the square of a language's sources, so name sources coarsely enough.
    """
    partial = docs.select("text", *GROUP).mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    counts = written(partial.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    in_lang = F.sum("docs").over(Window.partitionBy("lang", "term"))
    kept = written(counts.where("term IS NOT NULL").withColumn("docs", in_lang).where(F.col("docs") >= min_documents).drop("docs"))

    groups = counts.where("term IS NULL").select(*GROUP)
    totals = kept.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    of_lang = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(
        kept.groupBy("lang").agg(F.count_distinct("term").alias("terms")), "lang", "left"
    )
    of_lang = of_lang.na.fill(0, ["terms"]).withColumn(
        "shards", F.greatest(F.lit(1), F.ceil(F.col("sources") * F.col("terms") / SHARD_CELLS)).cast("int")
    )
    sized = groups.join(totals, GROUP, "left").na.fill(0, ["total"]).join(of_lang, "lang")
    everywhere = sized.select(*GROUP, "total", "terms", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"))
    dealt = kept.join(of_lang.select("lang", "shards"), "lang").withColumn("shard", F.pmod(F.hash("term"), "shards"))

    def compare(counted: pa.Table, sources: pa.Table) -> pa.Table:
        return _compare(top, counted, sources)

    added = (
        dealt.select(*GROUP, "term", "n", "shard").groupBy("lang", "shard")
        .cogroup(everywhere.groupBy("lang", "shard"))
        .applyInArrow(compare, "lang string, source string, part string, item string, value long")
    )
    whole = added.groupBy(*GROUP, "part", "item").agg(F.sum("value").alias("value"))
    place = F.row_number().over(Window.partitionBy(*GROUP, "part").orderBy(F.col("value").desc(), "item"))
    return whole.withColumn("rank", place).where((F.col("part") == "pair") | (F.col("rank") <= top))
