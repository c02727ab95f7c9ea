"""Encode texts into the pieces of a SentencePiece vocabulary, and back.

The vocabulary's file is compiled into a weighted transducer of three parts. The normaliser
writes spaces as a visible mark and puts one in front. The piece part reads characters along the
arcs of a tree and writes piece ids. The byte fallback writes a character that no piece holds as
its bytes. Composed with a text, this gives a lattice of pieces between places in the text, and the
encoding is the path of the least total weight (the tropical semiring's shortest path).

In a vocabulary with probabilities a piece weighs its negative log probability. One of ranked
merges leaves two pieces side by side only if merging their own text alone gives just these two: a
step weighs 0 if the two may be neighbours and is infinite if not. Then exactly one path of finite weight leads to
each place, so in both kinds the best path to a place is all that has to be kept of it.

Pieces never reach over the start of a run of spaces or over a line break, so a text is
composed with the transducer run by run. Runs met before are looked up, and new ones that start alike
share the lattice of their common part.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "\u2581"
IMPOSSIBLE = float("inf")
#: What an unknown character weighs more than the least likely piece.
UNKNOWN_WEIGHT = 10.0
#: Runs and neighbour pairs that a worker remembers.
REMEMBERED = 400_000
#: Runs of this length are not remembered.
LONG = 64
#: Characters of texts that are encoded together.
TOGETHER = 2_000_000


@dataclass
class PieceTransducer:
    """Compiled vocabulary.

    ``arcs`` is the tree of pieces: by character, the piece that ends there (or None), its weight and the
    arcs that follow. ``output`` holds the bytes that each id decodes to.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    ranked: bool
    arcs: dict[str, list]
    unknown_weight: float
    byte_ids: list[int]
    unknown: int
    output: list[bytes]
    prefix: bool
    collapse: bool
    run: re.Pattern
    runs: dict[str, tuple[int, ...]] = field(default_factory=dict, repr=False)
    neighbours: dict[tuple[str, str], bool] = field(default_factory=dict, repr=False)

    @classmethod
    def compiled(cls, model: bytes) -> PieceTransducer:
        """Compile a model file's bytes: ranked merges or probabilities, without a character map."""
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        rules = proto.normalizer_spec
        trainer = sentencepiece_model_pb2.TrainerSpec
        if proto.trainer_spec.model_type not in (trainer.BPE, trainer.UNIGRAM):
            raise ValueError("only vocabularies of ranked merges or probabilities are supported")
        if rules.precompiled_charsmap or not rules.escape_whitespaces:
            raise ValueError("normalisers that map characters are not supported")
        ranked = proto.trainer_spec.model_type == trainer.BPE
        ids, scores, byte_ids, unknown, output = {}, {}, [], 0, []
        for i, piece in enumerate(proto.pieces):
            output.append(piece.piece.replace(SPACE, " ").encode())
            if piece.type == kinds.BYTE:
                byte_ids.append(i)
                output[i] = bytes([int(piece.piece[3:5], 16)])
            elif piece.type == kinds.UNKNOWN:
                unknown, output[i] = i, " \u2047 ".encode()
            elif piece.type == kinds.CONTROL:
                output[i] = b""
            else:
                ids[piece.piece], scores[piece.piece] = i, piece.score
        arcs: dict[str, list] = {}
        for piece in ids:
            following = arcs
            for character in piece:
                arc = following.setdefault(character, [None, 0.0, {}])
                following = arc[2]
            arc[:2] = piece, 0.0 if ranked else -scores[piece]
        unknown_weight = 0.0 if ranked else UNKNOWN_WEIGHT - min(scores.values(), default=0.0)
        apart = not any(SPACE in piece.lstrip(SPACE) for piece in ids)
        breaks = "" if any("\n" in piece for piece in ids) else "\n"
        run = f"{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+|\n" if apart else "(?s:.+)"
        return cls(
            ids, scores, ranked, arcs, unknown_weight, byte_ids, unknown, output,
            rules.add_dummy_prefix, rules.remove_extra_whitespaces, re.compile(run),
        )

    def _merged(self, text: str) -> list[str]:
        """Pieces left when neighbours merge while a piece holds both, best rank first, then leftmost."""
        parts, score = list(text), self.scores.get
        able = [score(a + b, -IMPOSSIBLE) for a, b in zip(parts, parts[1:])]
        while able and (best := max(able)) > -IMPOSSIBLE:
            i = able.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            # Only the merged part's own neighbours have changed.
            del able[i]
            if i:
                able[i - 1] = score(parts[i - 1] + parts[i], -IMPOSSIBLE)
            if i < len(able):
                able[i] = score(parts[i] + parts[i + 1], -IMPOSSIBLE)
        return parts

    def _may_follow(self, before: str, piece: str) -> bool:
        """Whether the step between two pieces has a finite weight; ``before`` is "" at the start."""
        known = self.neighbours.get((before, piece))
        if known is None:
            if len(self.neighbours) >= REMEMBERED:
                self.neighbours.clear()
            known = self._merged(before + piece) == ([before, piece] if before else [piece])
            self.neighbours[before, piece] = known
        return known

    def _next(self, character: str, entered: list[tuple]) -> tuple[str, list[tuple]]:
        """The last piece of the best path over ``character``, and the arcs that may be followed from there.

        ``entered`` holds the arcs that follow the text so far, each with the weight of the path to where
        it left the tree's root and the piece before; the root itself comes last, if a path leads here.
        """
        best, last, following, ranked, known = IMPOSSIBLE, "", [], self.ranked, self.neighbours
        for arcs, weight, before in entered:
            arc = arcs.get(character)
            if arc is None:
                continue
            piece, own, after = arc
            if piece is not None and weight + own < best:
                able = not ranked or known.get((before, piece))
                if self._may_follow(before, piece) if able is None else able:
                    best, last = weight + own, piece
            if after:
                following.append((after, weight, before))
        if character not in self.ids and entered and entered[-1][0] is self.arcs:
            _, weight, before = entered[-1]
            if weight + self.unknown_weight < best and (not ranked or self._may_follow(before, character)):
                best, last = weight + self.unknown_weight, character
        if last:
            following.append((self.arcs, best, last))
        return last, following

    def _path(self, last: list[str], size: int) -> tuple[int, ...]:
        """Ids along the path that ends at a place, from the last piece of the path to each place."""
        backwards, known = [], self.ids.get
        while size:
            piece = last[size]
            size -= len(piece)
            found = known(piece)
            if found is None:
                backwards.extend(reversed(self._spelled(piece)))
            else:
                backwards.append(found)
        return tuple(reversed(backwards))

    def _shortest(self, run: str) -> tuple[int, ...]:
        """Ids along the path of least weight through a run."""
        last, entered = [""], [(self.arcs, 0.0, "")]
        for character in run:
            piece, entered = self._next(character, entered)
            last.append(piece)
        return self._path(last, len(run))

    def _remember(self, runs: Iterable[str]) -> None:
        """Look up runs ahead. The best path to a place depends only on the text before it, so in sorted
        order each run goes on from where it parts from the one before."""
        before, last, entered = "", [""], [[(self.arcs, 0.0, "")]]
        for run in sorted(runs):
            shared = 0
            for a, b in zip(run, before):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], entered[shared + 1 :]
            for character in run[shared:]:
                piece, following = self._next(character, entered[-1])
                last.append(piece)
                entered.append(following)
            self.runs[run], before = self._path(last, len(run)), run

    def _spelled(self, character: str) -> list[int]:
        """Ids of a character that no piece holds."""
        return [self.byte_ids[b] for b in character.encode()] if self.byte_ids else [self.unknown]

    def _runs(self, text: str | None) -> list[str]:
        """A text with its spaces marked, cut into runs; null and empty texts have none."""
        if text and self.collapse:
            text = " ".join(filter(None, text.split(" ")))
        return self.run.findall((" " * self.prefix + text).replace(" ", SPACE)) if text else []

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text; null and empty texts have none."""
        [ids] = self.encode_all([text])
        return ids

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[list[int]]:
        """Ids of each text. Texts are taken together up to ``TOGETHER`` characters, to share the work on
        runs that start alike."""
        some, size = [], 0
        for text in texts:
            some.append(self._runs(text))
            size += len(text or "")
            if size >= TOGETHER:
                yield from self._encoded(some)
                some, size = [], 0
        yield from self._encoded(some)

    def _encoded(self, texts: list[list[str]]) -> Iterator[list[int]]:
        known = self.runs
        if len(known) >= REMEMBERED:
            known.clear()
        new = set(chain.from_iterable(texts)).difference(known)
        long = [run for run in new if len(run) >= LONG]
        self._remember(new.difference(long))
        for run in long:
            known[run] = self._shortest(run)
        for runs in texts:
            found = list(chain.from_iterable(map(known.__getitem__, runs)))
            if not self.byte_ids:
                # Unknown characters in a row are one unknown piece.
                found = [i for at, i in enumerate(found) if i != self.unknown or not at or found[at - 1] != i]
            yield found
        for run in long:
            del known[run]

    def decode(self, ids: list[int]) -> str:
        """The text of ids. Bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ") if self.prefix else text


#: Compiled vocabularies of this worker process, by model file; they keep what they remember.
_compiled: dict[bytes, PieceTransducer] = {}


def _transducer(model: bytes) -> PieceTransducer:
    if model not in _compiled:
        _compiled[model] = PieceTransducer.compiled(model)
    return _compiled[model]


def read_model(path: str | None = None) -> bytes:
    """A vocabulary's file, read once where the job starts and sent along with its tasks.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded(text: Column, model: bytes) -> Column:
    """Struct of a whole text's piece ids ``pieces`` and ``restored``; null counts as empty.

    ``restored`` tells whether decoding gives the text back. It is false for texts that hold the
    space mark itself, which decodes to a space, and where a vocabulary drops spaces or has no bytes.
    """

    def encode(texts: pa.Array) -> pa.Array:
        machine, found, ends, restored = _transducer(model), [], [0], []
        values = [value or "" for value in texts.to_pylist()]
        for text, ids in zip(values, machine.encode_all(values), strict=True):
            restored.append(machine.decode(ids) == text)
            found.append(np.array(ids, np.int32))
            ends.append(ends[-1] + len(ids))
        flat = np.concatenate(found) if found else np.zeros(0, np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
        return pa.StructArray.from_arrays([ids, pa.array(restored, pa.bool_())], names=["pieces", "restored"])

    encode.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(encode, "pieces array<int>, restored boolean")(text)


def piece_text(ids: Column, model: bytes) -> Column:
    """The text that an array of piece ids stands for; null for null."""

    def decode(arrays: pa.Array) -> pa.Array:
        machine = _transducer(model)
        return pa.array([None if x is None else machine.decode(x) for x in arrays.to_pylist()], pa.string())

    decode.__annotations__ = {"arrays": pa.Array, "return": pa.Array}
    return F.arrow_udf(decode, "string")(ids)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, pieces, n_pieces, restored``."""
    found = docs.select("doc_id", encoded(F.col("text"), model).alias("found"))
    return found.select("doc_id", "found.pieces", F.size("found.pieces").cast("long").alias("n_pieces"), "found.restored")


def encode_repeated(docs: DataFrame, model: bytes) -> DataFrame:
    """Like :func:`encode_documents`, for a corpus that repeats documents: each is encoded once."""
    once = docs.groupBy("doc_id", "text").agg(F.count("*").cast("int").alias("copies"))
    found = once.select("doc_id", "copies", encoded(F.col("text"), model).alias("found"))
    found = found.select("doc_id", "found.pieces", F.size("found.pieces").cast("long").alias("n_pieces"), "found.restored", "copies")
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies", "copy")
