"""The manifest against trees built one level at a time."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import manifest

# ``row``, ``tree`` and ``place`` clash with names that the operator uses inside.
DOCS = "doc_id long, source string, lang string, n_chars long, text string, row string, tree int, place int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_witnesses_lead_to_the_root(spark, levels):
    rows = [(i, "big", "en", i, f"text\n{i}") for i in range(60)] + [(i, None, None, None, None) for i in (5, None, 3, 4)]
    rows += [(7, "é", "de", 2, "é")] + [(9, "twice", "de", 1, "x")] * 4 + [(1, "", "fr", 0, "")]
    docs = spark.createDataFrame([(*r, "r", 1, 2) for r in rows], DOCS).repartition(5)
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        by_source.setdefault(row[1], []).append(leaf(row))
    subroots = {s: root_of(by_source[s]) for s in sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))}
    root = root_of(list(subroots.values()))

    entries = manifest.build_manifest(docs.withColumn("present", manifest.leaf_digest(text=F.lit("changed"))), "source", "present", levels=levels)
    found = entries.withColumns({"same": manifest.folded_root("leaf", "witness"), "other": manifest.folded_root("present", "witness")}).collect()
    assert sorted(r.leaf for r in found) == sorted(map(leaf, rows))
    for r in found:
        assert (r.subroot, r.root, r.same) == (subroots[r.source], root, root) and r.other != root


def test_empty_and_single(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x", "r", 1, 2)], DOCS)
    (only,) = manifest.build_manifest(docs).collect()
    assert only.leaf == only.subroot == only.root and only.witness == []
    assert manifest.build_manifest(docs.limit(0)).count() == 0
