"""Drop lines that repeat across documents, reversibly.

A :class:`LineIndex` keeps exact reference tables: which documents hold which line, and per
line how many documents do and which is the latest. Documents can be inserted and deleted
at any time; a line that falls below the threshold through a deletion is kept again. A change
is stored beside the tables, not worked into them, so it costs what it holds. Lines
above the threshold are also held in cuckoo filters, one per shard of the key space; a
change inserts and deletes only the lines that crossed the threshold. Cleaning documents sends
only their line keys past these filters; the few that may repeat are then looked up in the exact
table, so filter errors never reach the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import ASCII_SPACE, LOWER, UPPER, settled

FILTERS = "shard int, filter binary"
MIN_CHARS = 20
MIN_DOCS = 3
#: Lines that one filter is made for; the number of shards follows from it.
SHARD_KEYS = 1 << 17
#: References that one copy of a filter is held against. A shard with more of them, such as
#: that of a line in a third of all documents, has more copies.
COPY_ROWS = 1 << 18
SLOTS = 4


class CuckooFilter:
    """Approximate set of 64-bit hashes that supports deletion.

    Each hash leaves a 16-bit fingerprint in one of two buckets of four slots. Members are
    always found; others are found by mistake about once in 8,000 times.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def sized(cls, n: int) -> CuckooFilter:
        """An empty filter with room for ``n`` hashes at three quarters full."""
        buckets = 1 << max(2, int(np.ceil(np.log2(max(n, 1) / (SLOTS * 0.75)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        room = len(hashes)
        while True:
            made = cls.sized(room)
            if all(map(made.insert, made._fill(hashes).tolist())):
                return made
            room = 2 * room + 1

    def _fill(self, hashes: np.ndarray) -> np.ndarray:
        """Put hashes into their first buckets of an empty filter; returns those without room."""
        mark, first, _ = self._places(hashes)
        order = np.argsort(first)
        at = first[order]
        slot = np.arange(len(at)) - np.searchsorted(at, at)
        fits = slot < SLOTS
        self.table[at[fits], slot[fits]] = mark[order][fits]
        return hashes[order][~fits]

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        h = np.asarray(hashes, np.int64).view(np.uint64)
        mark = ((h >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        mask = np.uint64(len(self.table) - 1)
        first = h & mask
        return mark, first.astype(np.int64), (first ^ self._hop(mark) & mask).astype(np.int64)

    @staticmethod
    def _hop(mark):
        return np.uint64(mark) * np.uint64(0x5BD1E995)

    def insert(self, h: int) -> bool:
        """Add one hash; False when the filter is too full, and has then lost one."""
        mark, first, second = (x[0] for x in self._places(np.array([h])))
        for at in (first, second):
            free = np.flatnonzero(self.table[at] == 0)
            if len(free):
                self.table[at, free[0]] = mark
                return True
        at, mask = int(second), np.uint64(len(self.table) - 1)
        for turn in range(200):
            slot = turn % SLOTS
            mark, self.table[at, slot] = self.table[at, slot], mark
            at = int(np.uint64(at) ^ self._hop(mark) & mask)
            free = np.flatnonzero(self.table[at] == 0)
            if len(free):
                self.table[at, free[0]] = mark
                return True
        return False

    def delete(self, h: int) -> bool:
        """Remove one inserted hash."""
        mark, first, second = (x[0] for x in self._places(np.array([h])))
        for at in (first, second):
            held = np.flatnonzero(self.table[at] == mark)
            if len(held):
                self.table[at, held[0]] = 0
                return True
        return False

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        mark, first, second = self._places(hashes)
        found = self.table[first] == mark[:, None]
        found |= self.table[second] == mark[:, None]
        return found.any(axis=1)


def line_keys(text: Column) -> Column:
    """Key of every line of a text: stripped of ASCII white space, A-Z in lower case."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), _key)


def _key(line: Column) -> Column:
    return F.btrim(F.translate(line, UPPER, LOWER), F.lit(ASCII_SPACE))


def _digest(key: Column) -> Column:
    return F.unhex(F.md5(key))


def _sharded(table: DataFrame, shards: int) -> DataFrame:
    """Adds the 64-bit hash that filters hold and its shard."""
    return table.withColumn("h", F.xxhash64("key")).withColumn(
        "shard", F.pmod(F.shiftright("h", 20), F.lit(shards)).cast("int")
    )


def references(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(key, doc_id)``: each long enough line of each document once, as a 128-bit digest."""
    keys = F.filter(line_keys(F.col("text")), lambda k: F.char_length(k) >= min_chars)
    return docs.select("doc_id", F.explode(F.array_distinct(keys)).alias("line")).select(
        _digest(F.col("line")).alias("key"), "doc_id"
    )


def _counted(refs: DataFrame) -> DataFrame:
    return refs.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))


@dataclass(frozen=True)
class Layers:
    """A table stored as layers of changes, the newest last.

    A change becomes a layer together with those before it that are not more than twice as large. So
    a row is written again only as often as the table doubles, and readers meet few layers.
    merge: makes one row per key of layers' rows, whose column ``layer`` rises with time. sizes: rows of
    each layer; 0 for one that is still to be written, which happens with the first change.
    """

    merge: Callable[[DataFrame], DataFrame]
    tables: tuple[DataFrame, ...]
    sizes: tuple[int, ...]

    def _merged(self, tables: tuple[DataFrame, ...], among: DataFrame | None = None) -> DataFrame:
        rows = reduce(DataFrame.unionByName, (t.withColumn("layer", F.lit(i)) for i, t in enumerate(tables)))
        return self.merge(rows if among is None else rows.join(among, among.columns, "left_semi"))

    def now(self, among: DataFrame | None = None) -> DataFrame:
        """The table after all changes, or its rows with the key values of ``among``."""
        return self.tables[0] if among is None and len(self.tables) == 1 else self._merged(self.tables, among)

    def changed(self, change: DataFrame) -> Layers:
        """With ``change``, a settled table, on top."""
        size, at = change.count(), len(self.tables)
        while at and self.sizes[at - 1] <= 2 * size:
            at -= 1
            size += self.sizes[at]
        if at < len(self.tables):
            change = settled(self._merged((*self.tables[at:], change)))
            size = change.count()
        return replace(self, tables=(*self.tables[:at], change), sizes=(*self.sizes[:at], size))


def _added(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key", "doc_id").agg(F.sum("n").alias("n")).where("n <> 0")


def _newest(key: str, *columns: str) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.groupBy(key).agg(*(F.max_by(c, "layer").alias(c) for c in columns))


def _build(rows: pa.Table) -> pa.Table:
    return _stored(rows["shard"][0], CuckooFilter.holding(rows["h"].to_numpy()))


def _stored(shard: pa.Scalar, made: CuckooFilter | None) -> pa.Table:
    held = pa.array([None if made is None else made.table.tobytes()], pa.binary())
    return pa.table({"shard": pa.array([shard.as_py()], pa.int32()), "filter": held})


def _loaded(filter: pa.Scalar) -> CuckooFilter:
    return CuckooFilter(np.frombuffer(filter.as_py(), np.uint16).reshape(-1, SLOTS))


def _new_filters(common: DataFrame, lines: int) -> dict:
    """Filters over all ``common`` lines, given their number, with the number of shards they need."""
    shards = 1 + lines // SHARD_KEYS
    keys = _sharded(common, shards).select("shard", "h")
    filters = settled(keys.groupBy("shard").applyInArrow(_build, FILTERS))
    return {"filters": Layers(_newest("shard", "filter"), (filters,), (shards,)), "shards": shards, "n_common": lines}


def _update(filters: pa.Table, changes: pa.Table) -> pa.Table:
    """One shard's filter after deletions and insertions; null when it must be built anew."""
    if not len(changes):
        return filters
    shard, add = changes["shard"][0], changes["add"].to_numpy()
    h = changes["h"].to_numpy()
    if not len(filters):
        return _stored(shard, CuckooFilter.holding(h[add]))
    made = CuckooFilter(_loaded(filters["filter"][0]).table.copy())
    done = all([*map(made.delete, h[~add].tolist())]) and all(map(made.insert, h[add].tolist()))
    return _stored(shard, made if done else None)


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys that their shard's filter may hold; each filter's row comes before its keys."""
    held, at = None, None
    for batch in batches:
        filters, shard, h = batch["filter"], batch["shard"].to_numpy(), batch["h"].to_numpy()
        keep = np.zeros(len(shard), bool)
        bounds = [0, *np.flatnonzero(filters.is_valid().to_numpy(zero_copy_only=False)).tolist(), len(shard)]
        for start, end in zip(bounds, bounds[1:]):
            if start == end:
                continue
            if filters[start].is_valid:
                held = _loaded(filters[start])
                at, start = shard[start], start + 1
            if held is not None:
                keep[start:end] = (shard[start:end] == at) & held.contains(h[start:end])
        yield batch.select(["key", "doc_id"]).filter(pa.array(keep))


@dataclass(frozen=True)
class LineIndex:
    """Lines of a growing and shrinking set of documents.

    refs: ``(key, doc_id, n)``, the exact references. counts: ``(key, n_docs, last_doc)``, for
    every key referenced. filters: ``(shard, filter)``, holding the ``n_common`` keys with at least
    ``min_docs`` documents. Changing an index returns a new one; the old one stays valid.
    """

    refs: Layers
    counts: Layers
    filters: Layers
    shards: int
    n_common: int
    min_chars: int = MIN_CHARS
    min_docs: int = MIN_DOCS

    @classmethod
    def of(cls, docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> LineIndex:
        """Index the lines of ``docs`` (columns ``doc_id``, ``text``).

        Rows that share a ``doc_id`` each count as a document.
        """
        refs = references(docs, min_chars)
        counts, common = settled(_counted(refs)), F.col("n_docs") >= min_docs
        size, n_common = counts.agg(F.count("*"), F.count_if(common)).first()
        return cls(
            refs=Layers(_added, (refs.withColumn("n", F.lit(1).cast("long")),), (0,)),
            counts=Layers(_newest("key", "n_docs", "last_doc"), (counts,), (size,)),
            min_chars=min_chars,
            min_docs=min_docs,
            **_new_filters(counts.where(common), n_common),
        )

    def _common(self) -> DataFrame:
        return self.counts.now().where(F.col("n_docs") >= self.min_docs)

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents. One whose id the index holds takes the place of the earlier one, so
        an insertion can be repeated. Those without an id are always added.
        """
        new = references(docs, self.min_chars).withColumn("n", F.lit(1).cast("long"))
        return self._changed(docs.select("doc_id").distinct(), new)

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Remove documents by ``doc_id``; unknown ids and nulls change nothing."""
        return self._changed(doc_ids.select("doc_id").distinct(), None)

    def _changed(self, gone: DataFrame, new: DataFrame | None) -> LineIndex:
        """The index without the documents ``gone`` and with the references ``new``.

        Only lines whose references change are counted anew, and only for lines that lost their
        latest document are the other references looked up.
        """
        moved = self.refs.now(gone).withColumn("n", -F.col("n"))
        moved = settled(_added(moved if new is None else moved.unionByName(new)))
        refs = self.refs.changed(moved)

        came, went = (F.max(F.when(which, F.col("doc_id"))) for which in (F.col("n") > 0, F.col("n") < 0))
        lines = moved.groupBy("key").agg(F.sum("n").alias("more"), came.alias("came"), went.alias("went"))
        known = self.counts.now(moved.select("key")).withColumnsRenamed({"n_docs": "before", "last_doc": "last"})
        lines = settled(lines.join(known, "key", "left").fillna(0, ["before"]))
        left = refs.now(lines.where("went = last").select("key")).groupBy("key").agg(F.max("doc_id").alias("latest"))
        last = F.when(F.col("went") == F.col("last"), F.col("latest")).otherwise(F.greatest("last", "came"))
        counts = lines.join(left, "key", "left").select("key", "before", (F.col("before") + F.col("more")).alias("n_docs"), last.alias("last_doc"))
        counts = settled(counts)
        new_index = replace(self, refs=refs, counts=self.counts.changed(counts.drop("before")))
        return new_index._refiltered(counts)

    def _refiltered(self, counts: DataFrame) -> LineIndex:
        """With filters that follow the changed ``counts``, which also have each line's count ``before``."""
        add = F.col("n_docs") >= self.min_docs
        crossed = counts.where(add != (F.col("before") >= self.min_docs)).withColumn("add", add)
        more = crossed.agg(F.sum(F.when(F.col("add"), 1).otherwise(-1))).first()[0] or 0
        if self.n_common + more > 2 * self.shards * SHARD_KEYS:
            return replace(self, **_new_filters(self._common(), self.n_common + more))
        crossed = _sharded(crossed, self.shards).select("shard", "h", "add")
        held = self.filters.now(crossed.select("shard")).groupBy("shard")
        made = settled(held.cogroup(crossed.groupBy("shard")).applyInArrow(_update, FILTERS))
        full = made.where("filter IS NULL").select("shard")
        if not full.isEmpty():
            again = _sharded(self._common(), self.shards).select("shard", "h").join(full, "shard", "left_semi")
            again = again.groupBy("shard").applyInArrow(_build, FILTERS)
            made = settled(made.where("filter IS NOT NULL").unionAll(again))
        return replace(self, filters=self.filters.changed(made), n_common=self.n_common + more)

    def repeated(self, docs: DataFrame) -> DataFrame:
        """Lines that documents lose: ``(doc_id, drop)`` with an array of line digests.

        A document loses a line that at least ``min_docs`` indexed documents hold, unless it
        is the one with the largest id among them. Documents without an id count among
        them but lose nothing.
        """
        load = _sharded(self.counts.now(), self.shards).groupBy("shard").agg(F.ceil(F.sum("n_docs") / COPY_ROWS).alias("copies"))
        # One small row per shard, so one per SHARD_KEYS common lines.
        keys = _sharded(references(docs, self.min_chars), self.shards).join(F.broadcast(load), "shard")
        keys = keys.withColumns({"copy": F.pmod(F.xxhash64("doc_id"), "copies"), "filter": F.lit(None).cast("binary")})
        columns = ["shard", "copy", "filter", "h", "key", "doc_id"]
        copied = self.filters.now().join(load, "shard").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
        filters = copied.selectExpr("shard", "copy", "filter", "0L AS h", "CAST(NULL AS BINARY) AS key", "0L AS doc_id")
        routed = filters.unionAll(keys.select(columns)).repartition("shard", "copy")
        ordered = routed.sortWithinPartitions("shard", "copy", F.col("filter").isNull())
        maybe = ordered.mapInArrow(_probe, "key binary, doc_id long")
        lost = maybe.join(self._common(), "key").where("doc_id < last_doc")
        return lost.groupBy("doc_id").agg(F.collect_set("key").alias("drop"))

    def _kept(self, docs: DataFrame) -> DataFrame:
        """``row`` (all of a document), ``n_lines``, and ``kept``, the lines that stay."""
        rows = docs.select("doc_id", F.struct(*(docs[c] for c in docs.columns)).alias("row"))
        lost = self.repeated(docs).withColumnRenamed("doc_id", "of_doc")
        lines = F.split(F.coalesce("row.text", F.lit("")), "\n", -1)
        stays = F.when(F.col("drop").isNull(), lines).otherwise(
            F.filter(lines, lambda x: ~F.array_contains("drop", _digest(_key(x))))
        )
        return rows.join(lost, rows["doc_id"] == lost["of_doc"], "left").select(
            "row", F.size(lines).cast("long").alias("n_lines"), stays.alias("kept")
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` without the lines they lose; every column stays and null text stays null."""
        text = F.when(F.col("row.text").isNotNull(), F.array_join("kept", "\n"))
        return self._kept(docs).select(F.col("row").withField("text", text).alias("row")).select("row.*")

    def report(self, docs: DataFrame) -> DataFrame:
        """What cleaning does: ``doc_id, n_lines`` (before), ``n_dropped, kept_sha256``.

        Null text counts as one empty line.
        """
        return self._kept(docs).select(
            "row.doc_id",
            "n_lines",
            (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
            F.sha2(F.array_join("kept", "\n"), 256).alias("kept_sha256"),
        )
