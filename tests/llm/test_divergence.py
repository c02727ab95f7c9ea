"""Source divergence against a plain count of made-up texts."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelhouse.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain(rows, least, top):
    held, counts, groups, found = defaultdict(Counter), defaultdict(Counter), set(), set()
    for text, lang, source in rows:
        words = TERM.findall((text or "").translate(LOWER))
        group = (lang or "", source or "")
        groups.add(group)
        held[group[0]].update(set(words))
        counts[group].update(words)
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in held[lang].items() if n >= least]
        each = {s: counts[lang, s] for g, s in groups if g == lang}
        both = sum(each.values(), Counter())

        def shares(of):
            total = sum(of[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (of[t] + 2) // total for t in kept}

        p, q = {s: shares(of) for s, of in each.items()}, shares(both)
        for s in each:
            apart = {o: sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept) for o in each if o != s}
            telling = {t: (p[s][t] - q[t]) ** 2 // (p[s][t] + q[t]) for t in kept if each[s][t] and p[s][t] > q[t]}
            for part, values, most in (("pair", apart, None), ("term", telling, top)):
                ranked = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))[:most]
                found |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = ["The", "the", "É", "é", "zeta", "naïve", "日本", "a1b", "x-y", "it's", "K"] + [f"w{c}" for c in string.ascii_letters]
    made = [
        (draw.choice(" \n,.7").join(draw.choices(words, k=draw.randrange(30))), draw.choice(["en", "de", None, ""]), draw.choice("abcdé"))
        for _ in range(500)
    ]
    return made + [(None, None, None), ("", "fr", "a"), ("7 7", "fr", "b"), ("same same", "xx", "only")] + [("tie", "en", None)] * 12


@pytest.mark.parametrize("cells, length", [(divergence.SHARD_CELLS, divergence.SLICE_BYTES), (40, 100)])
def test_divergence_equals_a_plain_count(spark, rows, monkeypatch, cells, length):
    monkeypatch.setattr(divergence, "SHARD_CELLS", cells)
    docs = spark.createDataFrame([(*r, "n", 1) for r in rows], "text string, lang string, source string, term string, n int")
    got = [tuple(r) for r in divergence.source_divergence(docs, min_documents=10, top=5).collect()]
    want = plain(rows, 10, 5)
    assert len(got) == len(want) and set(got) == want
    assert {r[:5] for r in got if r[0] == "fr"} == {("fr", "a", "pair", "b", 0), ("fr", "b", "pair", "a", 0)}
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_for_large_counts():
    draw = random.Random(1)
    for _ in range(200):
        total = draw.randrange(1, 9 * 10**15)
        count, terms = draw.randrange(total), draw.randrange(1, 10**6)
        assert divergence.shares(np.array([count]), np.array([total]), terms)[0] == 1 + 10**9 * (count + 2) // (total + 2 * terms)
