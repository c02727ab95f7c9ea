"""Helpers shared by the corpus operators: checkpoints, patterns and components."""

from __future__ import annotations

from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import run_dir, shared_dir

#: A word: everything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
ASCII_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the cluster's shared checkpoint folder and go on from there.

    Later steps read the files, so an executor lost afterwards costs no recomputation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a table in the shared folder and read it from there.

    Like :func:`settled`, for wide or large tables: rows are computed once and later steps read
    only the columns they need.
    """
    path = run_dir(df.sparkSession, "corpus/steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Smallest node reachable from every linked node: ``(node, component)``.

    ``links`` has columns ``a`` and ``b`` (long); repeated rows, self-links and both
    directions are fine, nulls are ignored. Nodes without a link to another node are not
    returned. Each round replaces the links by shorter ones towards the smallest
    neighbour (large-star, then small-star), so long chains need a logarithmic number of
    rounds and a node with millions of neighbours is only ever grouped by partial minima.
    """
    edges = settled(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = _fingerprint(edges)
    if before[0] == 0:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    for _ in range(max_rounds):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
            .alias("e")
        )
        edges = settled(small.select("e.a", "e.b").where("a <> b").distinct())
        after = _fingerprint(edges)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free sum that changes when any link changes."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


class Forest:
    """Disjoint sets over ``0..n-1`` within one task."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, x: int) -> int:
        up = self.up
        while up[x] != x:
            up[x] = up[up[x]]
            x = up[x]
        return x

    def tie(self, x: int, y: int) -> None:
        self.up[self.root(x)] = self.root(y)


def sure_matches(trials: int, chance: float, miss: float) -> int:
    """Most matches to ask for so that at most ``miss`` of true pairs fall short.

    Each of ``trials`` independent comparisons of a true pair matches with ``chance``.
    """
    short = 0.0
    for k in range(trials + 1):
        short += comb(trials, k) * chance**k * (1 - chance) ** (trials - k)
        if short > miss:
            return k
    return trials
