"""A Merkle manifest of a corpus: one root for all documents, and for each a witness to check it by.

A document's leaf is a digest of its fields. Each source has a tree over its leaves in ``doc_id``
order; the roots of these trees are the leaves of one more tree. In every tree up to ``ARITY``
neighbours become their common digest, level by level.

Digests are appended to a tree one after the other. A subtree that waits for siblings is open and
holds the partial witnesses of all documents below it; when its siblings are complete, they are
added to these witnesses. Large trees are cut into aligned blocks of ``ARITY ** levels`` leaves, each
appended in a task of its own. The blocks' roots are then appended in the same way, and their
witnesses extend those of the documents below. So no task ever holds more than a block.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import written

ARITY = 3
#: Levels that one task builds at a time.
LEVELS = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Siblings of a node on each level from the leaf to the root: digests to its left and right.
WITNESS = "array<struct<left: string, right: string>>"


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document's fields, each as its length in bytes, a colon and its value, or ``-`` if null.

    ``changed`` gives another value for a field, for example its present text.
    """
    fields = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def folded_root(leaf: Column | str, witness: Column | str) -> Column:
    """The root that follows from a leaf and its witness; another leaf gives another root."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, leaf, lambda node, by: F.sha2(F.concat(by["left"], node, by["right"]), 256))


def witness_digest(witness: Column | str) -> Column:
    """Digest of all siblings in a witness, in order."""
    return F.sha2(F.array_join(F.transform(witness, lambda by: F.concat(by["left"], by["right"])), ""), 256)


class OpenTree:
    """A tree that grows by appended digests and keeps a witness for each of them."""

    def __init__(self, levels: int):
        self.witnesses: list[list[tuple[str, str]]] = []
        #: Per level, the waiting nodes of the last run: digest and range of appended digests.
        self.waiting: list[list[tuple[str, range]]] = [[] for _ in range(levels + 1)]

    def append(self, digest: str) -> None:
        at = len(self.witnesses)
        self.witnesses.append([])
        self._add(0, digest, range(at, at + 1))

    def _add(self, level: int, digest: str, below: range) -> None:
        run = self.waiting[level]
        run.append((digest, below))
        if len(run) == ARITY and level + 1 < len(self.waiting):
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.waiting[level] = self.waiting[level], []
        digests = [digest for digest, _ in run]
        for place, (_, below) in enumerate(run):
            siblings = "".join(digests[:place]), "".join(digests[place + 1 :])
            for leaf in below:
                self.witnesses[leaf].append(siblings)
        self._add(level + 1, sha256("".join(digests).encode()).hexdigest(), range(run[0][1].start, run[-1][1].stop))

    def close(self) -> str:
        """Complete what still waits for siblings and return the root."""
        for level in range(len(self.waiting) - 1):
            if self.waiting[level]:
                self._complete(level)
        return self.waiting[-1][0][0]


def _grown(block: pa.Table, most: int) -> tuple[pa.Table, OpenTree, str]:
    """A block's nodes in order, the tree over them and its root.

    A tree of several blocks has ``most`` levels in each, the last and smaller one included.
    """
    block, nodes, levels = block.sort_by("place"), block["nodes"][0].as_py(), 0
    while levels < most and ARITY**levels < nodes:
        levels += 1
    tree = OpenTree(levels)
    for digest in block["digest"].to_pylist():
        tree.append(digest)
    return block, tree, tree.close()


def _block_root(block: pa.Table, levels: int) -> pa.Table:
    """The block as a node of the tree over all blocks."""
    first, _, root = _grown(block, levels)
    columns = [first[name].slice(0, 1) for name in ("tree", "block", "blocks")]
    return pa.table([*columns, pa.array([root])], names=["tree", "place", "nodes", "digest"])


def _extend(block: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """The block's nodes with their witnesses, extended by the witness of the block's root."""
    block, tree, _ = _grown(block, levels)
    further = [(by["left"], by["right"]) for by in above["witness"][0].as_py()]
    ends, siblings = [0], []
    for witness in tree.witnesses:
        siblings += witness
        siblings += further
        ends.append(len(siblings))
    sides = [pa.array([pair[side] for pair in siblings], pa.string()) for side in (0, 1)]
    witnesses = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(sides, ["left", "right"]))
    roots = above["roots"].take(pa.array([0] * len(block)))
    return block.drop_columns(["block", "blocks"]).append_column("witness", witnesses).append_column("roots", roots)


def _placed(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with each one's ``place`` in its ``tree``, from 0, and the tree's number of ``nodes``.

    Rows are sorted over many tasks and counted by tree and task, so the places of a tree that holds
    most rows need no common task.
    """
    spread = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = written(spread.withColumn("at", F.monotonically_increasing_id()))
    rows = rows.withColumn("part", F.shiftright("at", 33))
    runs = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(
        "tree", "part", (F.coalesce(F.sum("held").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("nodes")
    )
    return rows.join(starts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _witnessed(nodes: DataFrame, levels: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` (``tree, place, nodes, digest``) with their ``witness`` and the ``roots`` it leads to.

    ``finish`` takes the root of every tree and returns ``tree, witness, roots``.
    """
    if (nodes.agg(F.max("nodes")).first()[0] or 1) == 1:
        return nodes.join(finish(nodes), "tree")
    size = F.lit(ARITY**levels)
    blocks = nodes.withColumn("block", F.floor(F.col("place") / size)).withColumn("blocks", F.ceil(F.col("nodes") / size))
    each = blocks.groupBy("tree", "block")
    roots = written(each.applyInArrow(lambda block: _block_root(block, levels), "tree string, place long, nodes long, digest string"))
    above = _witnessed(roots, levels, finish).select("tree", F.col("place").alias("block"), "witness", "roots")
    schema = blocks.drop("block", "blocks").withColumns({"witness": F.lit(None).cast(WITNESS), "roots": F.lit(None).cast("array<string>")}).schema
    return each.cogroup(above.groupBy("tree", "block")).applyInArrow(lambda block, top: _extend(block, top, levels), schema)


def build_manifest(docs: DataFrame, *carried: str, levels: int = LEVELS) -> DataFrame:
    """Every document's leaf and witness, with the roots that they lead to.

    Returns ``doc_id, leaf, subroot`` (its source's root), ``root`` (the same for all), ``witness`` and the
    ``carried`` columns of ``docs``. One row per row of ``docs``; the fields of a leaf are read
    whole. Sources follow each other in UTF-8 order, null first; so do ids, and rows that share
    one go by their leaf. A document that is alone in its source is the source's root. A task
    holds ``ARITY ** levels`` documents' digests and witnesses; the roots don't depend on it.
    """
    source = F.coalesce(F.concat(F.lit("+"), "source"), F.lit(""))
    kept = F.struct("doc_id", *carried).alias("row")
    leaves = written(docs.select(source.alias("tree"), leaf_digest().alias("digest"), kept, F.monotonically_increasing_id().alias("stored")))

    def over_all(root: DataFrame) -> DataFrame:
        return root.select("tree", F.array().cast(WITNESS).alias("witness"), F.array("digest").alias("roots"))

    def over_sources(subroots: DataFrame) -> DataFrame:
        top = subroots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("source"))
        found = _witnessed(_placed(top, F.col("source")), levels, over_all)
        return found.select(F.col("source").alias("tree"), "witness", F.concat(F.array("digest"), "roots").alias("roots"))

    placed = _placed(leaves, F.col("row.doc_id"), F.col("digest"), F.col("stored"))
    return _witnessed(placed, levels, over_sources).select(
        "row.doc_id",
        F.col("digest").alias("leaf"),
        F.col("roots")[0].alias("subroot"),
        F.col("roots")[1].alias("root"),
        "witness",
        *(F.col("row")[name].alias(name) for name in carried),
    )
