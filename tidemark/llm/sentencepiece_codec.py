"""SentencePiece encoding and decoding with the pieces of a trained model file.

An Aho-Corasick automaton over all pieces reads a text once. At each position it reports
every piece that ends there (its output links), and each of them relaxes the best score
of that position: a single-pass Viterbi. Models of the *unigram* kind take the highest
sum of piece scores. For models of the *BPE* kind a piece may follow another only if
merging their joint text gives just these two; that leaves the one segmentation which
repeated merging would produce.
"""

from __future__ import annotations

import functools
import math
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import Memo, add_fields, column, returning_memory

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
ROWS_AT_ONCE = 500


@dataclass(frozen=True)
class PieceModel:
    """What encoding needs of a model file; a few megabytes at most."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    usable: tuple[bool, ...]
    byte_ids: tuple[int, ...]
    unknown_id: int
    merges: bool
    leading_space: bool


def read_model(model_file: str) -> PieceModel:
    """Read a SentencePiece model whose normalizer leaves texts as they are."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    proto = pb.ModelProto()
    with open(model_file, "rb") as file:
        proto.ParseFromString(file.read())
    if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
        raise ValueError("models that normalize texts can't restore them exactly")
    kind = pb.ModelProto.SentencePiece
    types = [p.type for p in proto.pieces]
    by_byte = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kind.BYTE}
    return PieceModel(
        pieces=tuple(p.piece for p in proto.pieces),
        scores=tuple(p.score for p in proto.pieces),
        usable=tuple(t in (kind.NORMAL, kind.USER_DEFINED) for t in types),
        byte_ids=tuple(by_byte[f"<0x{b:02X}>"] for b in range(256)) if by_byte else (),
        unknown_id=types.index(kind.UNKNOWN),
        merges=proto.trainer_spec.model_type == pb.TrainerSpec.BPE,
        leading_space=proto.normalizer_spec.add_dummy_prefix,
    )


class Segmenter:
    """Finds the pieces of chunks of text. A chunk is a run of spaces and the word after it."""

    def __init__(self, model: PieceModel):
        import ahocorasick

        self.model = model
        self.ids = {p: i for i, p in enumerate(model.pieces) if model.usable[i]}
        self.scores = {p: model.scores[i] for p, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i, model.scores[i]))
        self.automaton.make_automaton()
        self.unknown_score = min(model.scores) - UNKNOWN_PENALTY
        # No piece goes on with a space after another character, nor holds a line end,
        # so chunks can be segmented one by one; other vocabularies take a text whole.
        apart = not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids)
        self.chunks = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if apart else "(?s).+")
        self.memo = Memo(self.checked_ids)
        self.piece_bytes = _piece_bytes(model)
        self.lossy = False  # whether a chunk was met that its pieces don't give back
        self.pairs: dict[int, bool] = {}  # by left * number of pieces + right
        self.growth = functools.cache(self.grow)  # at most one entry per piece
        self.lengths = array("i", map(len, model.pieces))

    def grow(self, piece: str) -> list[tuple[float, str, str]]:
        """How merging builds a piece from its characters, best-scored neighbours first (the
        leftmost of equals): before each merge its score and the outer parts, left and right.

        The last entry, with a score below all others, holds what no merge joins any more.
        """
        parts, steps = list(piece), []
        while True:
            pairs = [self.scores.get(pair, -math.inf) for pair in map(add, parts, parts[1:])]
            best = max(pairs, default=-math.inf)
            steps.append((best, parts[0], parts[-1]))
            if best == -math.inf:
                return steps
            at = pairs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the joint text gives just these two pieces. ``left`` may be empty.

        Each side grows as it would alone, until a merge across the border is the best one.
        """
        after = self.growth(right)
        if after[-1][1] != right:
            return False
        if not left:
            return True
        before = self.growth(left)
        i = j = 0
        while True:
            (own, _, tail), (other, head, _) = before[i], after[j]
            across = self.scores.get(tail + head)
            if across is not None and across > own and across >= other:
                return False
            if own == other == -math.inf:
                return True
            if own >= other:
                i += 1
            else:
                j += 1

    def may_follow(self, left: int, right: int) -> bool:
        """``stay_apart`` for two piece ids (left -1: start of the chunk), remembered."""
        if len(self.pairs) >= 300_000:
            self.pairs.clear()
        pieces = self.model.pieces
        apart = self.stay_apart(pieces[left] if left >= 0 else "", pieces[right])
        self.pairs[left * len(pieces) + right] = apart
        return apart

    def merge_path(self, chunk: str) -> list[int] | None:
        """Piece ids that merging gives, or None if some characters are no pieces.

        There is one way to reach a position, so the first piece that fits there is taken.
        """
        pairs, width = self.pairs, len(self.model.pieces)
        ending: list[int | None] = [None] * (len(chunk) + 1)  # the piece that ends at a position
        ending[0] = -1
        for last, (length, piece, _) in self.automaton.iter(chunk):
            if ending[last + 1] is None:
                left = ending[last + 1 - length]
                if left is not None:
                    fits = pairs.get(left * width + piece)
                    if fits or fits is None and self.may_follow(left, piece):
                        ending[last + 1] = piece
        found, at = [], len(chunk)
        while at:
            piece = ending[at]
            if piece is None:
                return None
            found.append(piece)
            at -= self.lengths[piece]
        return found[::-1]

    def segment(self, chunk: str) -> list[int]:
        """Piece ids of a chunk. Characters that no piece covers become bytes or unknown."""
        merges = self.model.merges
        if merges and (path := self.merge_path(chunk)) is not None:
            return path
        size = len(chunk)
        best: list[tuple[float, int, int] | None] = [None] * (size + 1)  # score, start, piece
        best[0] = (0.0, 0, -1)
        foreign = [i for i, c in enumerate(chunk) if c not in self.ids]

        def step_over(end: int) -> None:
            # A character that is no piece can be passed on its own, at a penalty.
            while foreign and foreign[0] < end:
                at = foreign.pop(0)
                if best[at + 1] is None and best[at]:
                    best[at + 1] = (best[at][0] + self.unknown_score, at, -1)

        for last, (length, piece, score) in self.automaton.iter(chunk):
            step_over(last)
            start, end = last + 1 - length, last + 1
            before, known = best[start], best[end]
            if before is None or known and (merges or known[0] >= before[0] + score):
                continue
            if merges and not self.may_follow(before[2], piece):
                continue
            best[end] = (before[0] + score, start, piece)
        step_over(size)

        found: list[int] = []
        at = size
        while at:
            _, start, piece = best[at]
            if piece >= 0:
                found.append(piece)
            elif self.model.byte_ids:
                raw = chunk[start:at].encode("utf-8", "surrogatepass")
                found.extend(self.model.byte_ids[b] for b in reversed(raw))
            else:
                found.append(self.model.unknown_id)
            at = start
        return found[::-1]

    def checked_ids(self, chunk: str) -> bytes:
        """Piece ids of a chunk, packed. They are decoded once, when the chunk is segmented."""
        ids = self.segment(chunk)
        if b"".join(map(self.piece_bytes.__getitem__, ids)).decode("utf-8", "replace") != chunk.replace(SPACE, " "):
            self.lossy = True
        return array("i", ids).tobytes()

    def restores(self, text: str, ids: np.ndarray) -> bool:
        """Whether ``ids``, just encoded, give ``text`` back. Chunks that all give themselves back
        leave nothing to check but the character that stands for a space."""
        if not self.lossy:
            return SPACE not in text
        return _decode(ids, self.piece_bytes, self.model.leading_space) == text

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, "i4")
        marked = SPACE * self.model.leading_space + text.replace(" ", SPACE)
        return np.frombuffer(b"".join(map(self.memo.__getitem__, self.chunks.findall(marked))), "i4")


@functools.lru_cache(maxsize=2)
def _segmenter(model: PieceModel) -> Segmenter:
    """One automaton per Python worker and model."""
    return Segmenter(model)


@functools.lru_cache(maxsize=2)
def _piece_bytes(model: PieceModel) -> list[bytes]:
    """What each piece id stands for in a decoded text; control pieces stand for nothing."""
    out = [p.replace(SPACE, " ").encode() if ok else b"" for p, ok in zip(model.pieces, model.usable)]
    out[model.unknown_id] = " ⁇ ".encode()
    for value, i in enumerate(model.byte_ids):
        out[i] = bytes([value])
    return out


def _decode(ids: np.ndarray, piece_bytes: list[bytes], leading_space: bool) -> str:
    text = b"".join(map(piece_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
    return text[1:] if leading_space and text[:1] == " " else text


def encode_pieces(df: DataFrame, model: PieceModel, text: str = "text", verify: bool = False) -> DataFrame:
    """``df`` with ``piece_ids`` (array<int>) of the whole text.

    ``verify`` adds ``restored``: whether decoding the ids gives the text back. It is done in
    the same pass, so that the ids don't travel to a second Python worker.
    A text that holds the character ``▁`` is not: it stands for a space in the pieces.
    A null text has null ids, an empty one an empty list; both count as restored. Columns of
    these names are replaced; all others, and repeated rows, stay as they are.
    """
    names = ["piece_ids", "restored"][: 1 + verify]

    @F.pandas_udf(", ".join(["piece_ids array<int>", "restored boolean"][: 1 + verify]))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # Looked up once: finding them hashes the whole model.
        segmenter = _segmenter(model)
        for batch in returning_memory(batches):
            # Results go back in small parts, so a worker never holds the ids of a whole batch.
            for start in range(0, len(batch), ROWS_AT_ONCE):
                texts = batch.iloc[start : start + ROWS_AT_ONCE]
                ids = [None if t is None else segmenter.encode(t) for t in texts]
                part = pd.DataFrame({"piece_ids": ids})
                if verify:
                    part["restored"] = [t is None or segmenter.restores(t, i) for t, i in zip(texts, ids)]
                yield part

    return add_fields(df, encode(column(text)), names)


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """The text that a column of piece ids stands for; bytes that are no UTF-8 become U+FFFD."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        piece_bytes = _piece_bytes(model)
        for rows in batches:
            yield pd.Series([None if row is None else _decode(row, piece_bytes, model.leading_space)
                             for row in rows], dtype=object)

    return decode(ids)
