"""Find licence notices and fragments of them in whole texts.

Phrases and licence notices are read into one suffix automaton. Streaming a text's words
through it gives, at every word, the longest piece of any notice that ends there (the
text's matching statistics). Fixed phrases are recognised where such a match ends with them;
longer matches are chained, in the notice's own order and with small gaps, into the span of
a notice that the text covers. Many notices share most of their words, so a span only counts if it
holds the phrases that tell its notice from others.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases whose every occurrence counts, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Versions of the Creative Commons licences, with the word that follows them in notices.
CREATIVE_COMMONS_VERSIONS = {"4.0": "International", "3.0": "Unported"}
#: Creative Commons licences by their abbreviation.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: GNU licences and versions by label.
GNU = {
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "agpl-3.0": ("GNU Affero General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
}


def _creative_commons(code: str, name: str) -> tuple[str, ...]:
    return tuple(
        text
        for version, kind in CREATIVE_COMMONS_VERSIONS.items()
        for text in (
            f"Licensed under [CC {code} {version}]",
            f"This work is licensed under a Creative Commons [{name} {version}] {kind} License",
        )
    )


def _gnu(name: str, version: str) -> tuple[str, ...]:
    whole = (
        f"This {what} is free software: you can redistribute it and/or modify it under the terms of the [{name}] as "
        f"published by the Free Software Foundation, [either version {version} of the License], or (at your option) any "
        f"later version. This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
        "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
        for what in ("program", "library")
    )
    return (f"This work is licensed under the [{name}, version {version}]", *whole)


#: Usual licence notices and statements, by label. Square brackets mark what tells a notice from
#: those of other licences: a text needs each such phrase unbroken.
NOTICES = {
    **{f"cc-{code.lower()}": _creative_commons(code, name) for code, name in CREATIVE_COMMONS.items()},
    **{label: _gnu(*licence) for label, licence in GNU.items()},
    "apache-2.0": (
        "Licensed under the [Apache License, Version 2.0]",
        'Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        'an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for '
        "the specific language governing permissions and limitations under the License.",
    ),
    "bsd": (
        "Licensed under the [BSD License]",
        "[Redistribution and use in source and binary forms], with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution.",
    ),
    "cc0-1.0": (
        "To the extent possible under law, the author has [waived all copyright and related or neighboring rights] to this work",
        "Released under the [CC0 1.0 Universal] Public Domain Dedication",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose [with or without fee is hereby "
        "granted], provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "mit": (
        "Released under the [MIT License]",
        "Licensed under the [MIT License]",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to [deal in the Software without restriction], including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        "Software.",
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
}

#: Words a match needs to be chained, words a chain may skip in the text, and the share of a
#: notice's words that a chain must cover.
MIN_MATCH = 4
MAX_GAP = 12
MIN_COVER = 0.75

#: Digits, a-z and all bytes of non-ASCII characters make words; everything else parts them.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isdigit() or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a whole text with A-Z taken as a-z; null has none."""
    return (text or b"").lower().translate(_WORD_BYTES).split()


def telling_phrases(notice: str) -> list[tuple[int, int]]:
    """First word and word after the end of each phrase in square brackets."""
    found, at = [], 0
    for number, part in enumerate(re.split(r"[\[\]]", notice)):
        size = len(words_of(part.encode()))
        if number % 2:
            found.append((at, at + size))
        at += size
    return found


class NoticeAutomaton:
    """Generalised suffix automaton of word sequences.

    Each state stands for pieces that end at the same places; ``longest`` is the length of
    its longest piece, ``link`` the state of the longest piece that ends at more places.
    """

    def __init__(self, phrases: dict[str, str] = PHRASES, notices: dict[str, tuple[str, ...]] = NOTICES):
        self.longest, self.link, self.next = [0], [-1], [{}]
        self.numbers: dict[bytes, int] = {}
        self.phrases = [(label, len(words_of(phrase.encode()))) for phrase, label in phrases.items()]
        self.notices = [(label, len(words_of(text.encode()))) for label, texts in notices.items() for text in texts]
        self.telling = [telling_phrases(text) for texts in notices.values() for text in texts]
        texts = [*phrases, *(text for texts in notices.values() for text in texts)]
        sequences = [[self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(t.encode())] for t in texts]
        for sequence in sequences:
            self._add(sequence)
        ends = [self._prefixes(sequence) for sequence in sequences]
        order = sorted(range(1, len(self.link)), key=self.longest.__getitem__)
        #: Phrases that end every long enough match of a state, as (phrase, words needed).
        self.ending: list[tuple[tuple[int, int], ...]] = [()] * len(self.link)
        for phrase, end in enumerate(ends[: len(phrases)]):
            self.ending[end[-1]] += ((phrase, self.phrases[phrase][1]),)
        for state in order:
            self.ending[state] += self.ending[self.link[state]]
        #: Where each state's pieces end in the notices: notice -> positions.
        places: list[dict[int, set[int]]] = [defaultdict(set) for _ in self.link]
        for notice, states in enumerate(ends[len(phrases) :]):
            for position, state in enumerate(states, 1):
                places[state][notice].add(position)
        for state in reversed(order):
            for notice, positions in places[state].items():
                places[self.link[state]][notice] |= positions
        self.places = [{notice: sorted(p) for notice, p in found.items()} for found in places]
        self.places[0] = {}

    def _add(self, sequence: list[int]) -> None:
        last = 0
        for word in sequence:
            last = self._extend(last, word)

    def _prefixes(self, sequence: list[int]) -> list[int]:
        """The state of each of a sequence's prefixes, once everything is read in."""
        state, states = 0, []
        for word in sequence:
            state = self.next[state][word]
            states.append(state)
        return states

    def _split(self, state: int, target: int, word: int) -> int:
        """A state of its own for the pieces of ``target`` that continue ``state``."""
        if self.longest[target] == self.longest[state] + 1:
            return target
        copy = self._state(self.longest[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _state(self, longest: int, link: int, following: dict[int, int]) -> int:
        self.longest.append(longest)
        self.link.append(link)
        self.next.append(following)
        return len(self.link) - 1

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, self.next[last][word], word)
        new, state = self._state(self.longest[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, self.next[state][word], word)
        return new

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Stream a text's words.

        Returns the phrases found as (phrase, first word) and the matches that no further
        word prolongs as (word after the end, length, state).
        """
        ids = np.fromiter(map(self.numbers.get, words, [0] * len(words)), np.int64, len(words))
        phrases, matches = [], []
        state = length = 0
        before = -2
        for at in np.flatnonzero(ids).tolist():
            word = int(ids[at])
            held = (before + 1, length, state)
            if at != before + 1:
                state = length = 0
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.longest[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            if held[1] >= MIN_MATCH and length <= held[1]:
                matches.append(held)
            for phrase, needed in self.ending[state]:
                if length >= needed:
                    phrases.append((phrase, at + 1 - needed))
            before = at
        if length >= MIN_MATCH:
            matches.append((before + 1, length, state))
        return phrases, matches

    def covered(self, matches: list[tuple[int, int, int]]) -> tuple[dict[str, tuple[float, int, int]], float]:
        """Spans that cover notices, and the largest share of any notice that a chain of matches covers.

        Each label has its best span: the share covered, the first word and the word after the end.
        """
        # By notice: end in the text and in the notice, words covered, telling phrases met, start.
        chains: dict[int, tuple[int, int, int, int, int]] = {}
        spans: dict[str, tuple[float, int, int]] = {}
        most = 0.0
        for end, length, state in matches:
            for notice, positions in self.places[state].items():
                label, size = self.notices[notice]
                text_end, notice_end, words, met, start = chains.get(notice, (-MAX_GAP - 1, 0, 0, 0, 0))
                later = next((p for p in positions if p > notice_end), None)
                if end - length - text_end <= MAX_GAP and later is not None:
                    words += min(length, later - notice_end, end - text_end)
                else:
                    later, words, met, start = positions[0], length, 0, end - length
                for number, (first, stop) in enumerate(self.telling[notice]):
                    if later - length <= first and stop <= later:
                        met |= 1 << number
                chains[notice] = (end, later, words, met, start)
                share = min(1.0, words / size)
                most = max(most, share)
                if share >= MIN_COVER and met == (1 << len(self.telling[notice])) - 1 and share > spans.get(label, (0.0,))[0]:
                    spans[label] = (share, start, end)
        return spans, most


def licence_marks(text: Column, automaton: NoticeAutomaton | None = None) -> Column:
    """Struct of what a whole text says of licences; null counts as empty.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (number of phrase occurrences and
    where the first and last start, counted from 0); ``base_labels`` and ``labels`` (distinct,
    sorted, joined by commas; the latter with those of covered notices); ``score``, the
    largest share of a notice covered, 1 where a phrase occurs; ``notices``, the span of each
    covered notice as ``label, first_word, last_word, share``.
    """
    automaton = automaton or NoticeAutomaton()
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"]

    def mark(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = words_of(text.as_py())
            phrases, matches = automaton.scan(words)
            spans, most = automaton.covered(matches)
            base = {automaton.phrases[p][0] for p, _ in phrases}
            starts = [start for _, start in phrases]
            notices = [{"label": label, "first_word": a, "last_word": b - 1, "share": share} for label, (share, a, b) in sorted(spans.items())]
            found = (min(starts), max(starts)) if starts else (None, None)
            rows.append((len(words), len(starts), *found, ",".join(sorted(base)), ",".join(sorted(base | set(spans))), 1.0 if base else most, notices))
        span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("share", pa.float64())])
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(span)]
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    mark.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    span = "array<struct<label: string, first_word: long, last_word: long, share: double>>"
    kinds = ["long"] * 4 + ["string"] * 2 + ["double", span]
    return F.arrow_udf(mark, ", ".join(map(" ".join, zip(names, kinds, strict=True))))(text.cast("binary"))


def scan_licences(docs: DataFrame, automaton: NoticeAutomaton | None = None) -> DataFrame:
    """One row per document: ``doc_id`` and its licence marks."""
    return docs.select("doc_id", licence_marks(F.col("text"), automaton).alias("found")).select("doc_id", "found.*")
