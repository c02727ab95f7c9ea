"""Shards of a weighted hash tree: who moves when weights change, and slots without gaps."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import jobs, sharding


def placed(spark, tree, n=20_000):
    return [tuple(r.at) for r in spark.range(n).select(sharding.place(F.col("id"), tree).alias("at")).collect()]


def test_documents_follow_weights(spark):
    tree = sharding.even_tree(12) | {(0,): 3.0, (1, 0): 0.0, (1, 0, 1): 0.0, (1, 0, 7): 0.0}
    at = placed(spark, tree)
    regions, shards = Counter(a[0] for a in at), Counter(at)
    assert abs(regions[0] / len(at) - 0.75) < 0.02
    assert set(shards) == {path for path, weight in tree.items() if len(path) == 3 and weight}
    assert all(abs(n / len(at) - (0.125 if path[0] == 0 else 0.0625)) < 0.01 for path, n in shards.items())


def test_changed_weights_move_documents_within_their_subtree_only(spark):
    before = sharding.even_tree(24)
    rack = (1, 2)
    leaf = next(path for path in before if path[:2] == rack and len(path) == 3)
    for node, parent in ((rack, (1,)), (leaf, rack)):
        was, now = placed(spark, before), placed(spark, before | {node: 2.0})
        moved = [(a, b) for a, b in zip(was, now) if a != b]
        assert moved
        for a, b in moved:
            assert b[: len(node)] == node and a[: len(node)] != node and a[: len(parent)] == parent


@pytest.mark.parametrize("shards", [1, 2, 5, 6, 24, 25, 40])
def test_one_more_shard_only_takes_documents_into_itself(spark, shards):
    was, now = (placed(spark, sharding.even_tree(n), 4000) for n in (shards, shards + 1))
    assert {b[2] for a, b in zip(was, now) if a != b} == {shards}


def test_a_tree_needs_shards_below_every_weight():
    for tree in ({}, {(0,): 1.0}, {(0,): 1.0, (0, 0): 1.0}, sharding.even_tree(3) | {(0, 0): 0.0}):
        with pytest.raises(ValueError):
            sharding.place(F.lit(1), tree)


def test_slots_sizes_and_odd_rows(spark, tmp_path):
    # Repeated and missing ids, null and empty texts, and columns named like the operator's own.
    rows = [(i % 60 if i % 7 else None, [None, "", "é\n", "x" * i][i % 4], i) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(7)
    found = sharding.shard_plan(docs, sharding.even_tree(4)).collect()
    want = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == want
    slots, shards = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        shards[r.doc_id].add((r.region, r.rack, r.shard))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in shards.values())
    assert sharding.shard_plan(docs.limit(0), sharding.even_tree(4)).count() == 0
    sharding.write_shards(docs, sharding.even_tree(4), f"{tmp_path}/shards")
    stored = spark.read.parquet(f"{tmp_path}/shards")
    assert {(r.doc_id, (r.region, r.rack, r.shard)) for r in stored.collect()} == {(i, at) for i, s in shards.items() for at in s}


def test_shard_job_returns_its_columns(spark, tmp_path):
    spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.document_shards(spark, str(tmp_path))
    assert found.columns[:7] == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    assert {(r.doc_id, r["size"], r.law) for r in found.collect()} == {(1, 9, "key"), (2, 8, "key")}
