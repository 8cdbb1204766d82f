"""Word-piece counts by greedy longest match, without building the pieces.

The vocabulary is a trie whose nodes also carry a failure link and a *popped count*:
when no edge continues the match, the longest pieces of what has been read are closed
(their number is the popped count) and matching goes on at the failure node, which
stands for the rest. Every character is read once, so a word takes linear time however
its pieces overlap.
"""

from __future__ import annotations

import functools
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import Memo, add_fields, column, split_words

WORD_START = "▁"


class PieceCounter:
    """Counts the pieces of words. A piece that begins a word starts with ``WORD_START``."""

    def __init__(self, pieces: Iterable[str]):
        # Node 0 is the root; a match that can't go on at all has no failure node (-1).
        self.edges: list[dict[str, int]] = [{}]
        is_piece = [False]
        for piece in pieces:
            node = 0
            for char in piece:
                if char not in self.edges[node]:
                    self.edges[node][char] = len(self.edges)
                    self.edges.append({})
                    is_piece.append(False)
                node = self.edges[node][char]
            is_piece[node] = node > 0
        self.fail = [-1] * len(self.edges)
        self.popped = [0] * len(self.edges)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for char, child in self.edges[node].items():
                queue.append(child)
                if is_piece[child]:
                    self.fail[child], self.popped[child] = 0, 1
                    continue
                count, rest = self.popped[node], self.fail[node]
                while rest >= 0 and char not in self.edges[rest]:
                    count, rest = count + self.popped[rest], self.fail[rest]
                if rest >= 0:
                    self.fail[child], self.popped[child] = self.edges[rest][char], count
        self.memo = Memo(self.count_word)

    def count_word(self, word: bytes) -> int:
        """Pieces of one word; a word that the vocabulary can't spell is one unknown piece."""
        node, count = 0, 0
        for char in WORD_START + word.decode("utf-8", "surrogatepass"):
            while char not in self.edges[node]:
                if self.fail[node] < 0:
                    return 1
                count, node = count + self.popped[node], self.fail[node]
            node = self.edges[node][char]
        while node:
            if self.fail[node] < 0:
                return 1
            count, node = count + self.popped[node], self.fail[node]
        return count


@functools.lru_cache(maxsize=2)
def _counter(pieces: tuple[str, ...]) -> PieceCounter:
    """One automaton per Python worker and vocabulary."""
    return PieceCounter(pieces)


def read_pieces(model_file: str) -> tuple[str, ...]:
    """The text pieces of a SentencePiece file, without control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return tuple(
        model.id_to_piece(i)
        for i in range(model.vocab_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )


def count_tokens(df: DataFrame, pieces: tuple[str, ...], text: str = "text") -> DataFrame:
    """``df`` with ``n_words`` and ``n_tokens`` (long) of the whole text.

    Null, empty and blank texts have 0 of both. Repeated rows each get their counts; an
    existing column called ``n_words`` or ``n_tokens`` is replaced. The vocabulary
    travels with the function, so its size (a tokenizer's) is the only thing sent out.
    """

    @F.pandas_udf("n_words long, n_tokens long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        per_word = _counter(pieces).memo
        for texts in batches:
            rows = []
            for value in texts:
                words = split_words(value)
                rows.append((len(words), sum(map(per_word.__getitem__, words))))
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens"], dtype="int64")

    return add_fields(df, counts(column(text)), ["n_words", "n_tokens"])
