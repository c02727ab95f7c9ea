"""Near-duplicate embedding vectors by counting collisions of one-dimensional projections.

Unit vectors are projected on many random directions and sorted along each. There, a
vector's near duplicates lie within a narrow window around it, while others fall there by
chance. A pair that collides in enough windows is verified by its cosine; the count asked for
is the largest that all but a stated share of true pairs reach.

Vectors are compared within their label. Equal vectors are one class. A label's classes are
dealt over blocks of bounded size, every two blocks meet in one task, and a task returns
per vector only its number of links and a partner that stands for its local component:
a group of thousands of near copies never becomes a list of pairs. The work within one label
grows with the square of its distinct vectors, as collision counting does; sorting limits it
to the pairs that share a window.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import Forest, connected_components, settled, sure_matches

COSINE = 0.98
PROJECTIONS = 48
#: Half width of a window, in standard deviations of a barely linked pair's difference.
WINDOW = 1.0
BLOCK = 2048
MISS = 1e-5


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _collisions(queries: np.ndarray, others: np.ndarray) -> Iterator[np.ndarray]:
    """For each query, how many of its windows each of the other vectors falls into."""
    along = np.random.default_rng(11).standard_normal((PROJECTIONS, others.shape[1]))
    places, centres, width = along @ others.T, along @ queries.T, sqrt(2 - 2 * COSINE) * WINDOW
    order = np.argsort(places, axis=1)
    windows = []
    for line, by_place, centre in zip(places, order, centres, strict=True):
        line = line[by_place]
        windows.append(np.searchsorted(line, [centre - width, centre + width]).T.tolist())
    for bounds in zip(*windows, strict=True):
        within = [by_place[start:end] for by_place, (start, end) in zip(order, bounds, strict=True)]
        yield np.bincount(np.concatenate(within), minlength=len(others))


def _compare(group: pa.Table) -> pa.Table:
    """Links of one pair of blocks: ``vec_id, links`` and ``tied``, a member of its component."""
    block, ids, copies = (group[c].to_numpy() for c in ("block", "vec_id", "copies"))
    i, j = group["i"][0].as_py(), group["j"][0].as_py()
    unit = _unit(np.array(group["embedding"].combine_chunks().flatten(), np.float64).reshape(len(ids), -1))
    enough = sure_matches(PROJECTIONS, erf(WINDOW / sqrt(2)), MISS)
    left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
    links, forest = np.zeros(len(ids), np.int64), Forest(len(ids))
    for x, hits in zip(left.tolist(), _collisions(unit[left], unit[right]), strict=True):
        able = right[hits >= enough]
        if i == j:
            able = able[able > x]
        linked = able[unit[able] @ unit[x] >= COSINE]
        links[x] += copies[linked].sum()
        links[linked] += copies[x]
        for y in {forest.root(y) for y in linked.tolist()}:
            forest.tie(y, x)
    found = np.flatnonzero(links)
    tied = ids[[forest.root(x) for x in found.tolist()]] if len(found) else ids[:0]
    return pa.table({"vec_id": ids[found], "links": links[found], "tied": tied})


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Groups of vectors with nearly the same direction and the same label.

    Reads ``vec_id``, ``embedding`` and ``label``. Returns one row per row: ``vec_id, n_links``
    (other vectors linked directly), ``component_id`` (smallest ``vec_id`` that links lead
    to, itself included) and ``kept``, true for the one that stands for its component.
    Vectors without a label, and vectors that are null, empty, zero or hold a null or
    non-finite number, link with nothing; neither do vectors of different lengths. Equal
    rows are vectors of their own; different vectors that share a ``vec_id`` count as one and
    have all its links. Rows without a ``vec_id`` link with nothing: they are kept and have no
    ``component_id``.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    named = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    usable = F.coalesce(named & finite & F.exists(x, lambda v: v != 0), F.lit(False))
    sound = vectors.select("vec_id", "label", "embedding").where(usable)
    keys = ["label", "same", "same2"]
    sound = sound.withColumns({"same": F.xxhash64("embedding"), "same2": F.xxhash64(F.lit(1), "embedding")})
    classes = settled(
        sound.groupBy(*keys)
        .agg(F.min(F.struct("vec_id", "embedding")).alias("first"), F.count("*").alias("copies"))
        .select(*keys, "first.vec_id", "first.embedding", "copies")
    )
    kind = [F.col("label"), F.size("embedding").alias("dims")]
    sizes = classes.groupBy(*kind).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (
        classes.select(*kind, "vec_id", "embedding", "copies")
        .join(sizes, ["label", "dims"])
        .withColumn("block", F.pmod(F.hash("vec_id"), "blocks"))
    )
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    meets = F.transform(every, lambda j: F.struct(F.least("block", j).alias("i"), F.greatest("block", j).alias("j")))
    tasks = dealt.select("label", "dims", "vec_id", "embedding", "copies", "block", F.explode(meets).alias("task"))
    tasks = tasks.select("label", "dims", "task.i", "task.j", "vec_id", "embedding", "copies", "block")
    compared = tasks.groupBy("label", "dims", "i", "j").applyInArrow(_compare, "vec_id long, links long, tied long")
    compared = settled(compared)
    joined = connected_components(compared.select(F.col("vec_id").alias("a"), F.col("tied").alias("b")))
    linked = compared.groupBy("vec_id").agg(F.sum("links").alias("links"))
    linked = linked.join(joined.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    of_class = classes.drop("embedding").join(linked, "vec_id", "left").withColumnRenamed("vec_id", "first_id")
    component = F.coalesce("component", "first_id", "vec_id")
    members = sound.select("vec_id", *keys).join(of_class, keys)
    alone = vectors.select("vec_id").where(~usable)
    return members.select(
        "vec_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    ).unionAll(alone.select("vec_id", F.lit(0).cast("long"), "vec_id", F.lit(True)))
