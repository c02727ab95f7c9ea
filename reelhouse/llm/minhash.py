"""Near-duplicate documents through an inverted index of MinHash signatures.

Documents with the same set of 5-word shingles are one class from the start. Each class is
posted under its signature's (coordinate, value) pairs. Two documents similar enough to
link agree, but for a stated chance, in at least ``T`` of the ``K`` coordinates, so
they also share one of the ``K - T + 1`` rarest pairs of either: only those are posted. A
value that nobody else has takes up such a place without being posted, so an ordinary
document is posted nowhere, and one that merely quotes a common passage is not posted
under it.

Classes that share a posting meet in the group of the posting's most typical class.
There, signatures are merged in two parts, skipping whoever can't reach ``T`` after the
first, and what remains is compared on full shingle sets. Members already connected are not
compared again, so a group of thousands of copies costs one comparison each. A group too large for one
task is dealt to blocks, each of which meets the leader alone; only members that don't link with it then
meet the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import Forest, connected_components, settled, sure_matches

WORDS = 5
#: Documents link when 100 * common shingles >= PERCENT * all their shingles.
PERCENT = 85
COORDINATES = 32
#: Chance of missing a link of documents that are just similar enough.
MISS = 2e-5
#: Shingles that one block of a group may hold; larger groups are compared block by block.
BLOCK_SHINGLES = 2_000_000

_draws = np.random.default_rng(7)
_ODD = _draws.integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_XOR = _draws.integers(0, 2**63, COORDINATES, dtype=np.uint64)
_PLACE = _draws.integers(0, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles, A-Z taken as a-z.

    Shorter texts have one shingle of all their words; without words there is none.
    """
    words = (text or b"").lower().split()
    if len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(h) - WORDS + 1
    mixed = sum((h[i : i + n] * _PLACE[i] for i in range(WORDS)), np.zeros(n, np.uint64))
    mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed * _PLACE[0])


def signature(hashes: np.ndarray) -> np.ndarray:
    return (((hashes ^ _XOR[:, None]) * _ODD[:, None]).min(axis=1) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, signed = [], [], []
        for text in batch["text"]:
            found = shingles(text.as_py())
            sizes.append(len(found))
            prints.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            signed.append(signature(found) if len(found) else None)
        columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary())]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(signed, pa.list_(pa.int32()))], names=["doc_id", "n_shingles", "print", "signature"]
        )


def _groups(classes: DataFrame, matches: int) -> DataFrame:
    """``(leader, doc)``: classes that may link share at least one leader."""
    pair = ["c", "value"]
    posted = classes.select("doc", F.posexplode("signature").alias(*pair))
    common = posted.groupBy(*pair).agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("doc")
    places = COORDINATES - matches + 1
    rare = (
        posted.join(common, pair)
        .withColumn("held", F.count("*").over(own))
        .withColumn("place", F.row_number().over(own.orderBy("n", *pair)))
        .where(F.col("place") + (COORDINATES - F.col("held")) <= places)
    )
    rare = settled(rare.select(*pair, "doc", "held"))
    typical = rare.groupBy(*pair).agg(F.max(F.struct("held", (-F.col("doc")).alias("doc"))).alias("top"))
    members = rare.join(typical, pair).select((-F.col("top.doc")).alias("leader"), "doc").distinct()
    return members


def _dealt(members: DataFrame, sizes: DataFrame, block: str) -> DataFrame:
    """``members`` (``leader, doc``) with their number among the group's blocks and the number of ``<block>s``."""
    sized = members.join(sizes, "doc")
    blocks = sized.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias(f"{block}s"))
    return sized.join(blocks, "leader").withColumn(block, F.pmod(F.hash("doc"), f"{block}s")).drop("n_shingles")


def _every(blocks: str) -> Column:
    return F.sequence(F.lit(0), F.col(blocks) - 1)


def _link(group: pa.Table, percent: int, matches: int) -> pa.Table:
    """Links of one task's seekers with all its documents, tested on full shingle sets.

    A document that links lead to already is not compared again.
    """
    leader, docs, seek = group["leader"][0].as_py(), group["doc"].to_numpy(), group["seek"].to_numpy()
    order = np.lexsort((docs, ~seek, docs != leader))
    docs, texts = docs[order], group["text"].take(pa.array(order))
    sets = [shingles(text.as_py()) for text in texts]
    size, signed = np.array([len(x) for x in sets]), np.array([signature(x) for x in sets])
    ids, flat = np.unique(np.concatenate(sets), return_inverse=True)
    sets, marked = np.split(flat, np.cumsum(size)[:-1]), np.zeros(len(ids), bool)
    forest, half, links = Forest(len(docs)), COORDINATES // 2, []
    for x in range(min(int(seek.sum()), len(docs) - 1)):
        rest = slice(x + 1, None)
        able = (signed[rest, :half] == signed[x, :half]).sum(axis=1) >= matches - half
        able &= (100 * np.minimum(size[rest], size[x]) >= percent * np.maximum(size[rest], size[x]))
        near = np.flatnonzero(able) + x + 1
        near = near[(signed[near] == signed[x]).sum(axis=1) >= matches]
        if not len(near):
            continue
        marked[sets[x]] = True
        for y in near.tolist():
            if forest.root(x) != forest.root(y):
                both = int(np.count_nonzero(marked[sets[y]]))
                if 100 * both >= percent * (size[x] + size[y] - both):
                    forest.tie(x, y)
                    links.append((docs[x], docs[y]))
        marked[sets[x]] = False
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _links(members: DataFrame, sizes: DataFrame, texts: DataFrame, percent: int, matches: int) -> DataFrame:
    """Links ``(a, b)`` that connect the similar members of each group."""

    def compare(tasks: DataFrame) -> DataFrame:
        found = tasks.join(texts, "doc").groupBy("leader", "i", "j").applyInArrow(lambda group: _link(group, percent, matches), "a long, b long")
        return settled(found)

    dealt = _dealt(members, sizes, "block")
    leads = F.col("doc") == F.col("leader")
    at = F.explode(F.when(leads, _every("blocks")).otherwise(F.array("block"))).alias("j")
    first = compare(dealt.select("leader", "doc", F.lit(0).alias("i"), at, (leads | (F.col("blocks") == 1)).alias("seek")))

    large = dealt.where((F.col("blocks") > 1) & ~leads)
    known = first.select(F.col("a").alias("leader"), F.col("b").alias("doc"))
    left = settled(_dealt(large.select("leader", "doc").join(known, ["leader", "doc"], "left_anti"), sizes, "part"))
    if left.isEmpty():
        return first
    parts = left.select("leader", "parts").distinct()
    blocks = large.select("leader", "blocks").distinct()
    seekers = left.join(blocks, "leader").select("leader", F.col("part").alias("i"), F.explode(_every("blocks")).alias("j"), "doc", F.lit(True).alias("seek"))
    others = large.join(parts, "leader").select("leader", F.explode(_every("parts")).alias("i"), F.col("block").alias("j"), "doc", F.lit(False))
    return first.unionAll(compare(seekers.unionAll(others).groupBy("leader", "i", "j", "doc").agg(F.max("seek").alias("seek"))))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Groups of near-duplicate documents, one row per row of ``docs``.

    Documents link when they share at least ``percent`` of all their distinct shingles.

    Reads ``doc_id`` and ``text`` (whole). Returns ``doc_id, n_shingles, component_id`` (the
    smallest ``doc_id`` that links lead to, itself included) and ``kept``, true for the one
    document that stands for its component. Null text and text without words have no
    shingles and stay alone. Rows that share a ``doc_id`` count as copies of one document. Rows
    without a ``doc_id`` link with nothing: they are kept and have no ``component_id``.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    described = settled(
        texts.mapInArrow(_describe, "doc_id long, n_shingles long, print binary, signature array<int>")
    )
    first = described.where("print IS NOT NULL AND doc_id IS NOT NULL").groupBy("print").agg(
        F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first")
    )
    classes = settled(
        first.select("print", F.col("first.doc_id").alias("doc"), "first.n_shingles", "first.signature")
    )
    matches = sure_matches(COORDINATES, percent / 100, MISS)
    links = _links(_groups(classes, matches), classes.select("doc", "n_shingles"), texts.withColumnRenamed("doc_id", "doc"), percent, matches)
    joined = connected_components(links).withColumnRenamed("node", "doc")
    found = described.join(classes.select("print", "doc"), "print", "left").join(joined, "doc", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc", "doc_id"))
    kept = F.coalesce(component == F.col("doc_id"), F.lit(True))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"))


def without_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One document of each component, with all its columns.

    Of rows that share the kept ``doc_id`` any one stays; rows without a ``doc_id`` all stay.
    """
    kept = near_duplicates(docs, percent).where("kept").select(F.col("doc_id").alias("of_doc")).distinct()
    rows = docs.select("doc_id", F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    rows = rows.withColumn("nameless", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()))
    return rows.join(kept, rows["doc_id"].eqNullSafe(kept["of_doc"]), "left_semi").dropDuplicates(["doc_id", "nameless"]).select("row.*")
