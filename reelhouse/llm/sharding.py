"""Deal documents to shards down a weighted hash tree.

The tree has three levels: regions hold racks, and racks hold shards. A document starts at the top
and at each level goes to the child with the best draw, a hash of the document and the child scaled
by the child's weight. Draws of different children are independent, so changing one weight only
moves documents into or out of that child; its siblings keep all else, and other racks and
regions are not touched. A node's weight is set, not summed from what lies below it: a new shard
therefore takes documents from its own rack alone, and only into itself.

All of it is column expressions. A document costs one draw per child it passes, not one per shard.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import written

LEVELS = ("region", "rack", "shard")
REGIONS, RACKS = 2, 3
#: Bytes that a document takes in a shard besides its text.
ROW_BYTES = 8

#: The weight of every node by its path, such as ``{(0,): 1.0, (0, 2): 1.0, (0, 2, 5): 1.0}``.
Tree = dict[tuple[int, ...], float]


def even_tree(shards: int, regions: int = REGIONS, racks: int = RACKS) -> Tree:
    """A tree of ``shards`` equal shards, dealt in turn to ``racks`` racks in each region.

    The tree of one more shard has one more leaf and is otherwise the same. Shards are equally
    full when their number is a multiple of all racks.
    """
    tree: Tree = {}
    for shard in range(shards):
        region, rack = shard % regions, shard // regions % racks
        tree |= {(region,): 1.0, (region, rack): 1.0, (region, rack, shard): 1.0}
    return tree


def _draw(key: Column, node: Column, weight: Column) -> Column:
    """Logarithm of a number in (0, 1] from a hash of key and node, over the node's weight.

    Of several nodes, each has the greatest draw with a chance in proportion to its weight.
    """
    unit = (F.xxhash64(key, node).bitwiseAND(F.lit(2**53 - 1)) + 1) / F.lit(float(2**53))
    return F.ln(unit) / weight


def place(key: Column, tree: Tree) -> Column:
    """Where ``key`` goes: an array of its region, rack and shard.

    Nodes without weight get nothing; a region or rack with weight needs a child with weight. A
    null key is a key like any other. The tree is part of the expression, so it may hold
    thousands of shards but not millions.
    """
    weighed = sorted(path for path, weight in tree.items() if weight > 0)
    children: dict[tuple[int, ...], list[tuple[int, ...]]] = {}
    for path in weighed:
        children.setdefault(path[:-1], []).append(path)
    if set(children) != {()} | {path for path in weighed if len(path) < len(LEVELS)}:
        raise ValueError("regions and racks with weight, and no others, need children with weight")

    def name(path: tuple[int, ...]) -> Column:
        return F.lit("/".join(map(str, path)))

    def choices(paths: list[tuple[int, ...]]) -> Column:
        return F.array(*(F.struct(name(p).alias("path"), F.lit(float(tree[p])).alias("weight")) for p in paths))

    below = F.create_map(*chain.from_iterable((name(path), choices(paths)) for path, paths in children.items()))

    def descend(path: Column, _: Column) -> Column:
        draws = F.transform(
            F.element_at(below, path), lambda c: F.struct(_draw(key, c["path"], c["weight"]).alias("draw"), c["path"].alias("path"))
        )
        return F.array_max(draws)["path"]

    return F.split(F.aggregate(F.array(*map(F.lit, LEVELS)), F.lit(""), descend), "/").cast("array<int>")


def shard_plan(docs: DataFrame, tree: Tree, next_tree: Tree | None = None) -> DataFrame:
    """The shard of every document and its slot there.

    Returns one row per row of ``docs`` (``doc_id`` and ``text`` are read): ``doc_id, size`` (UTF-8
    bytes of the text plus a constant), ``text_crc32, region, rack, shard, slot`` and
    ``next_shard``, the document's shard under ``next_tree`` (null without one). Slots count from
    0 in each shard without a gap, in the order in which the rows are stored. Null text counts
    as empty. Rows that share a ``doc_id``, or have none, go to one shard but get slots of
    their own.

    Rows are numbered within the part of the input that they come from, and parts follow each other, so
    neither a full shard nor a repeated ``doc_id`` makes a large task.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = written(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            place(F.col("doc_id"), tree).alias("at"),
            (place(F.col("doc_id"), next_tree)[2] if next_tree else F.lit(None).cast("int")).alias("next_shard"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    shard, part = F.col("at")[2].alias("shard"), F.shiftright("row", 33).alias("part")
    rows = rows.select("*", shard, part)
    held = rows.groupBy("shard", "part").agg(F.count("*").alias("held"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select("shard", "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return rows.withColumn("within", within).join(starts, ["shard", "part"]).select(
        "doc_id",
        "size",
        "text_crc32",
        *(F.col("at")[depth].alias(level) for depth, level in enumerate(LEVELS)),
        (F.col("start") + F.col("within")).alias("slot"),
        "next_shard",
    )


def write_shards(docs: DataFrame, tree: Tree, path: str) -> None:
    """Write whole documents as Parquet files, one folder per region, rack and shard.

    Columns of ``docs`` that are named like a level are replaced. A shard is spread over as many
    files as its size asks for.
    """
    at = place(F.col("doc_id"), tree)
    placed = docs.withColumns({level: at[depth] for depth, level in enumerate(LEVELS)})
    placed.hint("rebalance", "shard").write.partitionBy(*LEVELS).parquet(path)
