"""Corpus operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from reelhouse.llm import (
    html_text,
    jobs,
    language,
    licences,
    line_dedup,
    minhash,
    mixing,
    pieces,
    quality_classifier,
    quality_rules,
    text_stats,
    vector_dedup,
)
from reelhouse.llm.common import connected_components

# The extra columns clash with names that operators use inside.
DOCS = "doc_id long, text string, lang string, source string, row string, n long, copies int"


def documents(spark, texts, sources=None, langs=None):
    rows = [
        (i, text, langs[i] if langs else "en", sources[i] if sources else "a", "r", i, 1) for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS)


def words(n, seed):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_texts():
    base = words(200, 1)
    near = [" ".join(base[:k] + [f"edit{k}"] + base[k + 1 :]) for k in (3, 90, 150)]
    return [None, "", " \n\t", "one two", "One  TWO", " ".join(base), " ".join(base).upper(), *near, "x " * 40_000, "é中 " * 9]


def test_components_reach_along_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200), (200, 300), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 300: 200}
    assert {k: v for k, v in want.items() if k != v} == {k: v for k, v in got.items() if k != v}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def brute_components(linked, ids):
    up = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    up[a] = up[b] = min(up[a], up[b])
    return up


def test_near_duplicate_documents(spark, odd_texts):
    docs = documents(spark, odd_texts)
    got = {r.doc_id: r for r in minhash.near_duplicates(docs).collect()}
    sets = {}
    for i, text in enumerate(odd_texts):
        w = tuple((text or "").lower().split())
        sets[i] = {w[k : k + 5] for k in range(len(w) - 4)} if len(w) >= 5 else {w} - {()}

    def linked(a, b):
        return bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])

    want = brute_components(linked, list(sets))
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    kept = minhash.without_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in want if want[i] == i}
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_rows_without_an_id_hide_no_links(spark):
    base = words(100, 3)
    text, near = " ".join(base), " ".join(base[:50] + ["edit"] + base[51:])
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (7, near), (None, None)], "doc_id long, text string")
    found = minhash.near_duplicates(docs).select("doc_id", "component_id", "kept").collect()
    want = [(None, None, True)] * 2 + [(5, 5, True)] * 2 + [(7, 5, False)]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert sorted((r.doc_id for r in minhash.without_copies(docs).collect()), key=str) == [5, None, None]
    report = line_dedup.LineIndex.of(docs).report(docs).collect()
    assert [r.n_dropped for r in report if r.doc_id is None] == [0, 0]
    vector = [1.0, 2.0, 3.0]
    vectors = spark.createDataFrame([(None, vector, 1), (3, vector, 1), (4, [1.0, 2.0, 3.01], 1)], "vec_id long, embedding array<double>, label int")
    found = vector_dedup.near_duplicate_vectors(vectors).collect()
    assert sorted(map(tuple, found), key=str) == [(3, 1, 3, True), (4, 1, 3, False), (None, 0, None, True)]


def test_large_groups_are_compared_block_by_block(spark, monkeypatch):
    base = words(120, 2)
    texts = [" ".join(base)] + [" ".join(base[:k] + [f"other{k}"] + base[k + 1 :]) for k in range(6, 110, 4)]
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 400)
    assert {r.component_id for r in minhash.near_duplicates(documents(spark, texts)).collect()} == {0}
    # A chain: its ends are unlike each other, so most members are unlike the leader.
    chain = [" ".join(f"w{k}" for k in range(start, start + 100)) for start in range(0, 120, 4)]
    chain += [f"{text} tail" for text in chain] + [" ".join(base[::-1])]
    found = {r.doc_id: r.component_id for r in minhash.near_duplicates(documents(spark, chain)).collect()}
    assert found == {i: 0 for i in range(60)} | {60: 60}


def test_the_threshold_decides_what_links(spark):
    import corpus_pipeline

    base = words(104, 8)
    docs = documents(spark, [" ".join(base), " ".join(base[:50] + ["one"] + base[51:75] + ["two"] + base[76:])])
    sets = [{tuple(text.split()[i : i + 5]) for i in range(100)} for (text,) in docs.select("text").collect()]
    assert 0.8 <= len(sets[0] & sets[1]) / len(sets[0] | sets[1]) < 0.85
    assert minhash.near_duplicates(docs).where("kept").count() == 2
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [0]


def test_near_duplicate_vectors(spark, monkeypatch):
    draw = np.random.default_rng(0)
    centres = draw.standard_normal((6, 16))
    rows = [(i, (centres[i % 6] + 0.05 * draw.standard_normal(16)).tolist(), i % 2) for i in range(60)]
    rows += [(60, rows[0][1], 0), (61, [2 * x for x in rows[0][1]], 0), (62, rows[0][1], None), (63, None, 0), (64, [0.0] * 16, 0)]
    rows += [(65, [None] + [1.0] * 15, 0), (66, [float("nan")] * 16, 0), (67, [], 0), (68, [1.0, 2.0], 0)]
    monkeypatch.setattr(vector_dedup, "BLOCK", 7)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(vectors).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and i < 62}

    def linked(a, b):
        return a in unit and b in unit and rows[a][2] == rows[b][2] and float(unit[a] @ unit[b]) >= 0.98

    want = brute_components(linked, list(range(69)))
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.n_links == sum(linked(i, j) for j in range(69) if j != i) for i, r in got.items())
    assert vector_dedup.near_duplicate_vectors(vectors.limit(0)).count() == 0


LINE = "This line is long enough to count"


@pytest.fixture(scope="module")
def lined(spark):
    texts = [f"{LINE}\nown 0", f"a\n  {LINE.upper()} \nb", None, "", f"{LINE}\n{LINE}\n", "short\nshort", f"x\n{LINE}", "short"]
    return texts, documents(spark, texts)


def kept_lines(texts, ids):
    held = defaultdict(set)
    for i in ids:
        for line in (texts[i] or "").split("\n"):
            held[line.strip().lower()].add(i)
    drop = {k: max(v) for k, v in held.items() if len(k) >= 20 and len(v) >= 3}
    return {i: [x for x in (texts[i] or "").split("\n") if drop.get(x.strip().lower(), i) == i] for i in ids}


def test_line_dedup_is_exact_and_reversible(spark, lined):
    texts, docs = lined

    def check(index, ids):
        report = {r.doc_id: r for r in index.report(docs.where(docs.doc_id.isin(ids))).collect()}
        for i, lines in kept_lines(texts, ids).items():
            assert report[i].kept_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
            assert report[i].n_lines - report[i].n_dropped == len(lines)

    every = list(range(len(texts)))
    index = line_dedup.LineIndex.of(docs)
    check(index, every)
    assert index.clean(docs).columns == docs.columns
    fewer = index.delete(docs.where("doc_id IN (6, 99)"))
    check(fewer, [i for i in every if i != 6])
    fewest = fewer.delete(docs.where("doc_id = 4"))
    check(fewest, [i for i in every if i not in (4, 6)])
    check(fewest.insert(docs.where("doc_id IN (4, 6)")), every)
    assert line_dedup.LineIndex.of(docs.limit(0)).clean(docs).count() == len(texts)


def test_line_index_equals_a_new_one_after_changes(spark, monkeypatch):
    """Many shards and copies; growing past them makes new filters."""
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 16)
    monkeypatch.setattr(line_dedup, "COPY_ROWS", 8)
    pick = np.random.default_rng(4)
    texts = ["\n".join(f"the line numbered {x} of all" for x in pick.zipf(1.3, 12) % 300) for _ in range(120)]
    docs = documents(spark, texts).cache()

    def drops(index, of):
        return {r.doc_id: r.kept_sha256 for r in index.report(of).collect()}

    first = line_dedup.LineIndex.of(docs.where("doc_id < 40"))
    more = first.insert(docs.where("doc_id BETWEEN 40 AND 59"))
    every = more.insert(docs.where("doc_id >= 60"))
    less = every.delete(docs.where("doc_id % 3 = 0"))
    assert first.shards == more.shards < every.shards == less.shards
    for index, which in ((more, "doc_id < 60"), (every, "true"), (less, "doc_id % 3 > 0")):
        some = docs.where(which)
        kept = kept_lines(texts, [r.doc_id for r in some.select("doc_id").collect()])
        assert drops(index, some) == {i: hashlib.sha256("\n".join(x).encode()).hexdigest() for i, x in kept.items()}


def test_a_small_change_leaves_the_stored_index_alone(spark):
    texts = [f"{LINE}\n" + "\n".join(f"the line numbered {x} of document {i}" for x in range(40)) for i in range(30)]
    docs = documents(spark, texts)
    index = line_dedup.LineIndex.of(docs).delete(docs.where("doc_id = 29"))
    more = index.insert(docs.where("doc_id = 29"))
    assert more.refs.tables[0] is index.refs.tables[0] and more.counts.tables[0] is index.counts.tables[0]
    assert more.refs.sizes == (29 * 41, 41) and more.counts.sizes[1:] == (41,)
    # Many changes leave few layers, and the same counts as an index made at once.
    for i in range(8):
        more = more.delete(docs.where(f"doc_id = {i}"))
    assert len(more.refs.tables) <= 4
    want = line_dedup.LineIndex.of(docs.where("doc_id > 7")).counts.now()
    assert more.counts.now().where("n_docs > 0").exceptAll(want).isEmpty() and more.n_common == 1


def test_inserting_again_replaces_documents(spark):
    first = spark.createDataFrame([(1, LINE), (2, LINE), (None, LINE)], "doc_id long, text string")
    index = line_dedup.LineIndex.of(first)
    again = index.insert(first.where("doc_id IS NOT NULL"))
    assert [tuple(r)[1:] for r in again.counts.now().collect()] == [(3, 2)]
    other = again.insert(spark.createDataFrame([(2, "now a wholly different line"), (None, LINE)], "doc_id long, text string"))
    assert sorted(tuple(r)[1:] for r in other.counts.now().collect()) == [(1, 2), (3, 1)]
    assert other.insert(first.limit(0)).counts.now().count() == other.delete(first.limit(0)).counts.now().count() == 2


def test_cuckoo_filter_finds_members_and_forgets_deleted_ones():
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 4000)
    held = line_dedup.CuckooFilter.holding(hashes[:2000])
    assert held.contains(hashes[:2000]).all() and held.contains(hashes[2000:]).mean() < 0.01
    assert all(map(held.delete, hashes[:1000].tolist()))
    assert held.contains(hashes[1000:2000]).all() and held.contains(hashes[:1000]).mean() < 0.01


def test_mixing_reaches_targets(spark):
    sources = [None if i % 5 == 4 else "abcd"[i % 5] if i % 50 else "tiny" for i in range(3000)]
    docs = documents(spark, [None if i == 7 else "w " * (1 + i % 9) for i in range(3000)], sources)
    rows = mixing.mix_plan(docs).collect()
    sizes, weights = defaultdict(int), {}
    for r in rows:
        sizes[sources[r.doc_id]] += r["size"]
    for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or ""))):
        weights[s] = (5, 2, 1)[k % 3]
    target, free, left = {}, set(sizes), float(sum(sizes.values()))
    while True:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            target |= share
            break
        for s in over:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
        free -= over
    taken = defaultdict(int)
    for r in rows:
        assert r.target == pytest.approx(target[sources[r.doc_id]]) and r.taken <= 3 * r["size"]
        taken[sources[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.03 * target[s] for s in target)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.mix_plan(docs.limit(0)).count() == 0


def test_repeated_words_match_windows():
    draw = random.Random(4)
    for _ in range(200):
        ids = [draw.randrange(3) for _ in range(draw.randrange(40))]
        windows = [tuple(ids[i : i + 8]) for i in range(len(ids) - 7)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert text_stats.repeated_words(np.array(ids, np.int64)) == len(covered)


def test_trees_learn_and_never_rise_along_falling_columns():
    draw = np.random.default_rng(3)
    x = draw.random((3000, 3))
    y = ((x[:, 0] < 0.5) ^ (x[:, 1] > 0.8)).astype(float)
    trees = quality_rules.fit_trees(x, y, falling=[0])
    assert ((trees.score(x) > 0.5) == y).mean() > 0.85
    for row in x[:50]:
        line = np.repeat(row[None], 40, axis=0)
        line[:, 0] = np.linspace(0, 1, 40)
        assert (np.diff(trees.score(line)) <= 1e-12).all()
    assert quality_rules.fit_trees(x[:0], y[:0], [0]).score(x).min() > 0.99


def test_quality_rules_and_classifier_on_held_out_documents(spark, odd_texts):
    folder = scale_dir("sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    scored = [r for r in jobs.document_quality(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in scored]) > 0.95
    docs = documents(spark, odd_texts)
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    trees = quality_rules.learn_rules(docs, nothing)
    found = {r.doc_id: r for r in quality_rules.assess_quality(docs, trees).collect()}
    assert found[0].n_words == 0 and found[0].base_failed and found[5].kept and not found[10].kept
    assert quality_rules.good_documents(docs, trees).columns == docs.columns
    model = quality_classifier.learn_quality(docs, nothing)
    assert {r.score for r in quality_classifier.classify_quality(docs, model).collect()} == {0.5}


def test_languages_on_held_out_documents(spark, odd_texts):
    folder = scale_dir("sf0.01")
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = [r for r in jobs.document_languages(spark, folder).collect() if r.held_out]
    assert np.mean([r.lang_pred == known[r.doc_id] for r in found]) > 0.97
    docs = documents(spark, odd_texts, langs=["en"] * 11 + [None])
    got = [r.lang_pred for r in language.identify_languages(docs, language.learn_languages(docs)).collect()]
    assert got == ["und"] * 3 + ["en"] * 9
    empty = language.learn_languages(docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs, empty).collect()} == {"und"}


def test_licence_phrases_and_notices(spark):
    mit = licences.NOTICES["mit"][2].replace("[", "").replace("]", "")
    texts = [None, "", "All rights, reserved. CC-BY\n(cc by)", mit.upper(), mit[:200], f"x {mit[:300]} added words {mit[300:]} y", "the software"]
    got = licences.scan_licences(documents(spark, texts)).collect()
    assert [r.labels for r in got] == ["", "", "cc-by,reserved", "mit", "", "mit", ""]
    assert (got[2].n_base, got[2].first_word, got[2].last_word, got[2].n_words) == (3, 0, 5, 7)
    assert got[0].first_word is None and got[3].score == 1 and 0 < got[4].score < 0.75
    assert [tuple(n)[:3] for n in got[5].notices] == [("mit", 1, got[5].n_words - 2)]


GPL = """This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}General Public
License as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version."""


@pytest.mark.parametrize(
    "text, labels",
    [
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "cc-by-nc"),
        ("licensed under CC BY-NC-SA 3.0", "cc-by,cc-by-nc-sa"),
        ("licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License", "cc-by-sa"),
        (GPL.format("program", "", 2) + " This program is distributed in the hope that it will be useful", "gpl,gpl-2.0"),
        (GPL.format("program", "", 3) + " This program is distributed in the hope that it will be useful", "gpl,gpl-3.0"),
        (GPL.format("library", "Lesser ", "2.1") + " This library is distributed in the hope that it will be useful", "gpl,lgpl-2.1"),
        ("Licensed under the Apache Software License, Version 1.1", ""),
    ],
)
def test_licences_are_told_apart(text, labels):
    automaton = licences.NoticeAutomaton()
    phrases, matches = automaton.scan(licences.words_of(f"Some file. {text} More text follows here.".encode()))
    found = {automaton.phrases[p][0] for p, _ in phrases} | set(automaton.covered(matches)[0])
    assert ",".join(sorted(found)) == labels


def test_licence_phrases_equal_a_plain_search(spark):
    draw, bits = random.Random(3), ["cc", "by", "CC BY", "cc-by", "general public license", "General", "public", "all", "All rights reserved", "rights", "é"]
    texts = [draw.choice([" ", ", ", "\n"]).join(draw.choices(bits, k=draw.randrange(25))) for _ in range(300)]
    for r in licences.scan_licences(documents(spark, texts)).collect():
        known = licences.words_of(texts[r.doc_id].encode())
        found = [(i, label) for phrase, label in licences.PHRASES.items() for i in range(len(known)) if known[i : i + len(phrase.split())] == phrase.encode().split()]
        starts = [i for i, _ in found]
        assert (r.n_base, r.first_word, r.last_word) == (len(found), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))


def test_pieces_equal_the_public_library(spark):
    import sentencepiece

    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    draw = random.Random(5)
    bits = ["a", "th", "ing", " ", "  ", "\n", ".", "7", "é", "中", "\U0001f600", "\t", "\x00"]
    texts = [None, "", " ", "\n\n x", " " * 40 + "y", "z" * 3000] + ["".join(draw.choices(bits, k=30)) for _ in range(300)]
    for r in pieces.encode_documents(documents(spark, texts), model).collect():
        text = texts[r.doc_id] or ""
        assert r.pieces == library.encode(text) and r.restored and r.n_pieces == len(r.pieces)
    ids = pieces.encode_documents(documents(spark, texts), model).select("doc_id", pieces.piece_text("pieces", model).alias("t"))
    assert all(r.t == (texts[r.doc_id] or "") for r in ids.collect())


@pytest.mark.parametrize("fallback", [True, False])
@pytest.mark.parametrize("collapse", [True, False])
def test_pieces_with_probabilities_equal_the_public_library(spark, fallback, collapse):
    """A small vocabulary written out here, as those at hand have ranked merges."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as format

    draw, proto = random.Random(2), format.ModelProto()
    kinds = format.ModelProto.SentencePiece
    proto.trainer_spec.model_type = format.TrainerSpec.UNIGRAM
    proto.trainer_spec.byte_fallback = fallback
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.remove_extra_whitespaces = collapse
    proto.pieces.add(piece="<unk>", score=0, type=kinds.UNKNOWN)
    for byte in range(256 * fallback):
        proto.pieces.add(piece=f"<0x{byte:02X}>", score=0, type=kinds.BYTE)
    made = {"".join(draw.choices("abc", k=draw.randrange(1, 5))) for _ in range(60)}
    for piece in sorted({"a", "b", pieces.SPACE} | made | {pieces.SPACE + x for x in list(made)[:20]}):
        proto.pieces.add(piece=piece, score=-draw.uniform(1, 12), type=kinds.NORMAL)
    model = proto.SerializeToString()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceTransducer.compiled(model)
    texts = ["", " ", "zz", "a  zé b"] + ["".join(draw.choices("aabbcc  dé\n", k=40)) for _ in range(300)]
    assert [own.encode(t) for t in texts] == [library.encode(t) for t in texts]


def test_repeated_documents_are_encoded_alike(spark):
    docs = documents(spark, ["one text", None, "two"])
    model, docs = pieces.read_model(), docs.unionAll(docs.where("doc_id < 2"))
    once, each = (sorted(map(str, f(docs, model).collect())) for f in (pieces.encode_repeated, pieces.encode_documents))
    assert once == each and len(once) == 5


@pytest.mark.parametrize(
    "html, text",
    [
        (None, None),
        ("", ""),
        ("<p>a<p>b <b>c</b>d<br>e", "a\n\nb cd\ne"),
        ("<ul><li>x<li>y<ol><li>1<li>2</ol></ul>z", "- x\n- y\n  1. 1\n  2. 2\n\nz"),
        ("<table><tr><th>Name<th>Qty<tr><td>Pie<td>3</table>", "Name  Qty\nPie   3"),
        ("<head><title>t</title><body>b &amp; c<script>d</script><i hidden>e</i>", "b & c"),
        ('<p style="display: none">no</p><pre>a\n  b</pre>', "a\n  b"),
        ("<body><svg/>rest <svg class=i /><b>of</b> <svg><path/>no</svg>page<br/>end</body>", "rest of page\nend"),
        ('<div style="visibility:hidden">no <b style="visibility: visible">yes</b> no</div>', "yes"),
        ("<details>no<summary>Title</summary><p>no</p><summary>no</summary></details>a<details open><summary>T</summary>b</details>", "Title\na\nT\nb"),
        ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td colspan=2>wide one<td>f</table>", "a  b      c\n   d      e\nwide one  f"),
        (f"<table><tr><td>{'long words ' * 9}<td>x<tr><td>s<td>y</table>", None),
        ("<div hidden>" + "<div>no" * 2000 + "</div>no" * 2000 + "</div>yes", "yes"),
        ("<div>" * 600 + "<div hidden>" + "<p>no" * 900 + "<b>no" * 900 + "</b>no</div>yes", "yes"),
        ("</td></ul>x<div>" + "<div>" * 3000 + "y", "x\ny"),
    ],
)
def test_visible_text(html, text):
    shown = html_text.visible_text(html)
    if text is None and html:
        # The long cell takes two lines, and the cells beside it stand in line.
        assert [line.find(x) for line, x in zip(shown.split("\n"), ["x", None, "y"]) if x] == [shown.find("x")] * 2
        assert shown.count("words") == 9 and max(map(len, shown.split("\n"))) <= html_text.MAX_WIDTH + 3
    else:
        assert shown == text


def test_pages_are_rendered_by_spark(spark):
    pages = spark.createDataFrame([(1, "<p>a<p>b", "t"), (2, None, "t"), (2, "", "t")], "page_id long, html string, text string")
    assert sorted(map(str, html_text.render_pages(pages).collect())) == sorted(
        ["Row(page_id=1, text='a\\n\\nb')", "Row(page_id=2, text=None)", "Row(page_id=2, text='')"]
    )
    assert html_text.render_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("part", ["<ul><li>a", "<table><tr><td>a", "<blockquote>a", "<div hidden></div><div>a"])
def test_endless_nesting_keeps_all_text_and_stays_small(part):
    text = html_text.visible_text(part * 5000)
    assert text.count("a") == 5000 and len(text) < 5000 * 2 * html_text.MAX_OPEN


def test_jobs_take_odd_tables(spark):
    folder = scale_dir("odd")
    rows = spark.read.parquet(f"{folder}/documents.parquet").count()
    for job in (jobs.repeated_lines, jobs.source_mix, jobs.near_duplicate_documents, jobs.document_quality_rules, jobs.licence_scan):
        assert job(spark, folder).count() == rows


def test_pipeline_keeps_whole_documents(spark):
    import corpus_pipeline

    docs = spark.read.parquet(f"{scale_dir('sf0.001')}/documents.parquet")
    out = corpus_pipeline.run(spark, scale_dir("sf0.001"))
    assert out.where("NOT restored").count() == 0
    assert 0 < out.select("doc_id").distinct().count() < docs.count()


def test_pipeline_stages_take_odd_rows(spark, odd_texts, tmp_path):
    """Nulls, empty and very long texts, copies, a repeated row and one without an id."""
    import corpus_pipeline

    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark, odd_texts)
    base = docs.where("doc_id = 5")
    docs = docs.unionAll(base).unionAll(base.withColumn("doc_id", F.lit(None).cast("long")))
    # Texts 5 and 6 are one line in four documents; only the latest with an id and the one without keep it.
    want = {
        "quality rules": [5, 5, 6, 7, 8, 9, None],
        "line dedup": [5, 5, 6, 7, 8, 9, None],
        "near-duplicate removal": [5, 6, None],
        "source mixing": [5, 6, None],
        "piece encoding": [5, 6, None],
    }
    for name, stage in corpus_pipeline.STAGES:
        before, path = docs.columns, f"{tmp_path}/{name}"
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        assert sorted((r.doc_id for r in docs.select("doc_id").collect()), key=str) == want[name], name
        assert name == "piece encoding" or docs.columns == before
    assert {r.doc_id: r.n_pieces > 0 for r in docs.collect()} == {5: False, 6: True, None: True}


def test_pipeline_takes_an_empty_table(spark, tmp_path):
    import corpus_pipeline

    documents(spark, ["x"]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_merging_looks_up_only_what_changed():
    class Counted(dict):
        looked_up = 0

        def get(self, *args):
            self.looked_up += 1
            return super().get(*args)

        def __contains__(self, key):
            self.looked_up += 1
            return super().__contains__(key)

    machine = pieces.PieceTransducer.compiled(pieces.read_model())
    machine.scores = scores = Counted(machine.scores)
    text = "documentation" * 8
    assert "".join(machine._merged(text)) == text
    assert scores.looked_up < 3 * len(text)


def test_runs_that_start_alike_share_their_work():
    import sentencepiece

    machine, steps = pieces.PieceTransducer.compiled(pieces.read_model()), []
    step = machine._next
    machine._next = lambda character, entered: steps.append(character) or step(character, entered)
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.read_model())
    # Made-up words; the last one is too long to be remembered.
    texts = ["documentation documents", None, "documentations", "documentary " + "xy\u4e00" * 30]
    assert list(machine.encode_all(texts)) == [library.encode(text or "") for text in texts]
    words = [pieces.SPACE + word for text in texts[:3] if text for word in text.split()] + [pieces.SPACE + "documentary"]
    assert len(steps) == len({word[:end] for word in words for end in range(1, len(word) + 1)}) + 91
    assert max(map(len, machine.runs)) < pieces.LONG
