"""The best texts for each of many queries, by weighted word overlap, exact and in few looks.

How much a word counts in a text (its impact) depends on its number there and on the length of
the text. A text's impacts are folded into a short sketch: words are dealt to slots by hash, and
a slot keeps the largest impact dealt to it. A query's weights times a sketch are never less than
the query's score for that text. So a batch of queries is looked up in all sketches by
one matrix product, and texts are scored exactly in descending order of that bound, until it
falls below the score of the k-th best text found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.text import column, returning_memory
from tidemark.session import checkpoint

SLOTS = 512
QUERIES_AT_ONCE = 1000
QUERY_BYTES_AT_ONCE = 4_000_000
TEXTS_AT_ONCE = 2000
LOOK = 32  # texts scored exactly between two looks at the threshold

# Words are made of ASCII letters and digits and of all other characters beyond ASCII.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, A-Z in lower case (null: none)."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split() if text else []


def weight(n_texts: int, n_with_term: int) -> int:
    """What a word is worth that so many of the texts hold."""
    return math.floor(1000 * math.log((2 * n_texts + 2) / (2 * n_with_term + 1)))


def impacts(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What so many occurrences count in texts of this relative length (100: the mean)."""
    return 1_000_000_000 * times // (1000 * times + 8 * length)


def _batches(queries: Iterable[Row]) -> Iterator[list[Row]]:
    """Queries in groups of bounded number and size; a longer one has a group of its own."""
    group, size = [], 0
    for query in queries:
        own = len(query["text"] or "")
        if group and (len(group) == QUERIES_AT_ONCE or size + own > QUERY_BYTES_AT_ONCE):
            yield group
            group, size = [], 0
        group.append(query)
        size += own
    if group:
        yield group


def _postings(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """(key, n, terms, times): length of each text that has words, and how often it holds those
    in ``number``, as packed integers in ascending order of their numbers."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in returning_memory(batches):
            rows = []
            for key, text in zip(batch["key"], batch["text"]):
                if words := terms(text):
                    found = Counter(map(number.get, words))
                    found.pop(None, None)
                    own = np.array(sorted(found.items()), "<i8").reshape(-1, 2)
                    rows.append((key, len(words), own[:, 0].astype("<i4").tobytes(), own[:, 1].astype("<i4").tobytes()))
            yield pd.DataFrame(rows, columns=["key", "n", "terms", "times"])

    kind = docs.schema["key"].dataType.simpleString()
    return checkpoint(docs.mapInPandas(count, f"key {kind}, n long, terms binary, times binary"))


def _holders(postings: DataFrame, n_terms: int) -> np.ndarray:
    """How many texts hold each term."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["terms"]), "<i4"), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"term": held, "n": total[held]})

    out = np.zeros(n_terms, np.int64)
    # One row for each term of a batch of queries, whose size is bounded.
    for row in postings.select("terms").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row["term"]] = row["n"]
    return out


class Best:
    """The ``k`` best (score, key) seen so far, equal scores by ascending key."""

    def __init__(self, k: int):
        self.k, self.rows = k, []

    @property
    def least(self) -> int:
        """A text with a lower score can't get in."""
        return -self.rows[-1][0] if len(self.rows) == self.k else 1

    def add(self, scores: Iterable[int], keys: Iterable) -> None:
        new = [(-int(s), k is None, k) for s, k in zip(scores, keys) if s >= self.least]
        if new:
            self.rows = sorted(self.rows + new, key=lambda r: r if not r[1] else r[:2])[: self.k]


class Searcher:
    """Scores texts for a batch of queries, each a list of term numbers."""

    def __init__(self, queries: list[list[int]], weights: np.ndarray, n_texts: int, n_words: int, k: int, slots: int):
        self.k, self.n_texts, self.n_words, self.slots = k, n_texts, n_words, slots
        self.slot = np.arange(len(weights)) * 0x9E3779B1 % (1 << 32) * slots >> 32
        self.queries, self.lookup = [], np.zeros((slots, len(queries)))
        for q, query in enumerate(queries):
            own, times = np.unique(np.array(query, np.int64), return_counts=True)
            self.queries.append((own, weights[own] * times))
            np.add.at(self.lookup[:, q], self.slot[own], weights[own] * times)

    def search(self, batch: pd.DataFrame, best: list[Best]) -> None:
        """Take the texts of ``batch`` that belong there into ``best``."""
        held = np.array([len(t) // 4 for t in batch["terms"]])
        text = np.repeat(np.arange(len(batch)), held)
        term = np.frombuffer(b"".join(batch["terms"]), "<i4").astype(np.int64)
        times = np.frombuffer(b"".join(batch["times"]), "<i4").astype(np.int64)
        # In whole numbers of any size: length times number of texts may exceed 64 bits.
        length = np.array([25 + 75 * int(n) * self.n_texts // self.n_words for n in batch["n"]], np.int64)
        impact = impacts(times, length[text])
        sketch = np.zeros(len(batch) * self.slots)
        np.maximum.at(sketch, text * self.slots + self.slot[term], impact.astype(float))
        # All values are whole numbers below 2**53, so the bounds are exact sums.
        bounds = sketch.reshape(len(batch), self.slots) @ self.lookup
        place, keys = text * len(self.slot) + term, batch["key"].tolist()
        for q, (own, weights) in enumerate(self.queries):
            near = np.flatnonzero(bounds[:, q] >= best[q].least)
            near = near[np.argsort(-bounds[near, q], kind="stable")]
            for i in range(0, len(near), LOOK):
                some = near[i : i + LOOK]
                if bounds[some[0], q] < best[q].least:
                    break
                wanted = some[:, None] * len(self.slot) + own
                at = np.minimum(np.searchsorted(place, wanted), len(place) - 1)
                scores = np.where(place[at] == wanted, impact[at], 0) @ weights
                best[q].add(scores, (keys[j] for j in some))


def search_texts(df: DataFrame, queries: DataFrame, k: int = 10, text: str = "text", key: str = "doc_id",
                 query_text: str = "text", query_key: str = "item_id", slots: int = SLOTS) -> DataFrame:
    """(query key, rank, key, score): the ``k`` texts that score highest for each query.

    A score sums weight times impact over the query's words, repeats included. Only scores above
    0 count; equal ones rank by ascending key, a missing key last. Texts and queries without
    words, null ones too, match nothing. Equal rows of ``queries`` count as one query, while
    repeated rows of ``df`` rank one by one. Queries are read in batches of bounded size, and
    all texts are searched for each batch. Other columns are left out.
    """
    spark = df.sparkSession
    docs = df.select(column(key).alias("key"), column(text).alias("text"))
    asked = queries.select(column(query_key).alias("query"), column(query_text).alias("text")).distinct()
    kind = docs.schema["key"].dataType.simpleString()
    names = asked.select("query").schema.add("batch_row", "long")
    found = [spark.createDataFrame([], names).select(
        F.col("query"), F.lit(0).alias("rank"), F.lit(None).cast(kind).alias("key"), F.lit(0).cast("long").alias("score"))]
    for batch in _batches(asked.toLocalIterator()):
        number: dict[bytes, int] = {}
        wanted = [[number.setdefault(t, len(number)) for t in terms(q["text"])] for q in batch]
        postings = _postings(docs, number)
        n_texts, n_words = postings.agg(F.count("*"), F.sum("n")).first()
        if not n_texts or not number:
            continue
        weights = np.array([weight(n_texts, int(n)) for n in _holders(postings, len(number))], np.int64)

        def search(batches: Iterator[pd.DataFrame], wanted=wanted, weights=weights,
                   n_texts=n_texts, n_words=n_words) -> Iterator[pd.DataFrame]:
            searcher = Searcher(wanted, weights, n_texts, n_words, k, slots)
            best = [Best(k) for _ in wanted]
            for rows in batches:
                for i in range(0, len(rows), TEXTS_AT_ONCE):
                    searcher.search(rows.iloc[i : i + TEXTS_AT_ONCE], best)
            out = [(q, own, -score) for q, top in enumerate(best) for score, _, own in top.rows]
            yield pd.DataFrame(out, columns=["batch_row", "key", "score"]).astype({"key": object})

        scored = postings.mapInPandas(search, f"batch_row long, key {kind}, score long")
        order = Window.partitionBy("batch_row").orderBy(F.desc("score"), F.asc_nulls_last("key"))
        best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        asked_rows = spark.createDataFrame([(q["query"], i) for i, q in enumerate(batch)], names)
        found.append(best.join(F.broadcast(asked_rows), "batch_row").select("query", "rank", "key", "score"))
    whole = found[0]
    for part in found[1:]:
        whole = whole.unionByName(part)
    return whole.select(F.col("query").alias(query_key), "rank", F.col("key").alias(key), "score")
