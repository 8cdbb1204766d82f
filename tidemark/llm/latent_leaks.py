"""Benchmark decontamination by latent semantic retrieval.

Passages of the corpus and the benchmark's items become TF-IDF vectors over the words of
the benchmark (no other word can tell an item from another). A randomised singular value
decomposition of all passages, computed where they lie, gives the latent space; passages
near an item in it are candidates. So are those that share runs of words with an item: an
item copied into many texts makes its own words common, and common words weigh little. A
candidate is a leak if it holds most of the item's words in their order, or half of them and
the answer: paraphrases swap words, but have to keep the answer.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import column, returning_memory
from tidemark.session import bounded_rows, checkpoint

MAX_ITEMS = 20_000
COMMON_IN_ITEMS = 0.05  # a word in more of the items than this says little about one
TELLING_SHARE = 1 / 3  # an item with fewer telling words than this is compared by all its words
COMMON_IN_TEXTS = 0.02  # a word in more of the texts than this has its weight cut to
COMMON_WEIGHT = 0.1  # so much of it
PASSAGE_WORDS = 64
WORDS_PER_RUN = 8  # for so many words of an item, a candidate shares one run of three
RANK = 128
NEAR = 0.4
SAME_SHARE = 0.8
PARAPHRASE_SHARE = 0.5
ANSWER_WORDS = 4
TEXTS_AT_ONCE = 200


AROUND = b".,;:!?\"'()[]"


def normal_words(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased and without punctuation around them."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return list(map(bytes.strip, words, repeat(AROUND)))


@dataclass
class Benchmark:
    """Items as lists of term numbers; ``terms`` are all of their words.

    ``items`` holds the words that a text is compared by, ``whole`` all words. Every run of
    three words is in ``runs``, sorted, with its item in ``run_items``.
    """

    ids: list
    terms: dict[bytes, int]
    items: list[list[int]]
    answers: list[list[int]]
    whole: list[list[int]]
    runs: np.ndarray
    run_items: np.ndarray

    @functools.cached_property
    def longest(self) -> int:
        """Words of the longest item."""
        return int(self.lengths.max(initial=0))

    @functools.cached_property
    def lengths(self) -> np.ndarray:
        """Words of each item."""
        return np.array([len(words) for words in self.whole], np.int64)


def word_runs(terms: np.ndarray) -> np.ndarray:
    """A number for each three terms that follow one another."""
    a = np.asarray(terms, np.int64)
    return a[:-2] << 42 ^ a[1:-1] << 21 ^ a[2:]


def read_benchmark(df: DataFrame, text: str = "text", key: str = "item_id",
                   answer: str | None = None) -> Benchmark:
    """Bring an evaluation set to the driver; more than ``MAX_ITEMS`` items are refused.

    Without an answer column an item's last few telling words stand for its answer. Words in
    many different items don't tell; an item made of little else is compared by all its words.
    Only items without any word are left out.
    """
    chosen = [column(key), column(text), *([column(answer)] if answer else [])]
    rows = sorted(bounded_rows(df.select(*chosen), MAX_ITEMS, "the benchmark"), key=str)
    texts = [[w for w in normal_words(r[1]) if w] for r in rows]
    different = set(map(tuple, texts))
    times = Counter(w for words in different for w in set(words))
    most = max(2, COMMON_IN_ITEMS * len(different))
    terms = {w: i for i, w in enumerate(sorted(times))}
    telling = {terms[w] for w, n in times.items() if n <= most}

    def compared(words: list[int], least: float) -> list[int]:
        chosen = [w for w in words if w in telling]
        return chosen if len(chosen) > least * len(words) else words

    kept = [(r, [terms[w] for w in words]) for r, words in zip(rows, texts) if words]
    items = [compared(words, TELLING_SHARE) for _, words in kept]
    given = [compared([terms[w] for w in normal_words(r[2]) if w in terms], 0) if answer else [] for r, _ in kept]
    pairs = [(run, i) for i, (_, words) in enumerate(kept) for run in set(word_runs(words).tolist())]
    runs = np.array(sorted(pairs), np.int64).reshape(-1, 2)
    return Benchmark(
        ids=[r[0] for r, _ in kept], terms=terms, items=items,
        answers=[own or item[-ANSWER_WORDS:] for own, item in zip(given, items)],
        whole=[words for _, words in kept], runs=runs[:, 0].copy(), run_items=runs[:, 1].copy())


def find_terms(df: DataFrame, terms: dict[bytes, int], text: str, key: str) -> DataFrame:
    """(key, places, terms): the benchmark's terms in each text, with their word positions."""

    @F.pandas_udf("places array<int>, terms array<int>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in returning_memory(batches):
            places, found = [], []
            for value in texts:
                words = normal_words(value)
                codes = np.fromiter(map(terms.get, words, repeat(-1)), np.int32, len(words))
                at = np.flatnonzero(codes >= 0).astype(np.int32)
                places.append(at)
                found.append(codes[at])
            yield pd.DataFrame({"places": places, "terms": found})

    # Else a filter on the result would run the search a second time.
    find = find.asNondeterministic()
    return df.select(column(key).alias("key"), find(column(text)).alias("hit")).select("key", "hit.*")


def term_weights(hits: DataFrame, n_terms: int) -> np.ndarray:
    """Inverse document frequencies over all texts, cut for terms that are in many."""
    total = hits.count()
    counts = hits.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").count().collect()
    weights = np.zeros(n_terms, np.float32)
    for term, n in counts:
        weight = math.log((1 + total) / (1 + n)) + 1
        weights[term] = weight if n <= max(10, COMMON_IN_TEXTS * total) else COMMON_WEIGHT * weight
    return weights


def _counted(rows: np.ndarray, terms: np.ndarray, size: int = 64) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(rows, terms, counts): how often each term is in each row, for ``size`` rows at a time.

    ``rows`` numbers the row of each term, rising from 0 without gaps.
    """
    n = int(rows[-1]) + 1 if len(rows) else 0
    for first in range(0, n, size):
        last = min(n, first + size)
        low, high = np.searchsorted(rows, (first, last))
        own, at = np.unique(terms[low:high], return_inverse=True)
        cells = np.bincount((rows[low:high] - first) * len(own) + at, minlength=(last - first) * len(own))
        yield slice(first, last), own, cells.reshape(last - first, len(own)).astype(np.float32)


def _spread(hits: DataFrame, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """A'(A basis), where each row of A is a passage. Each task sums up its own passages and
    the sums, whose size is that of ``basis``, are added up in a tree."""

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, weighted = np.zeros_like(basis), weights[:, None] * basis
        for batch in returning_memory(batches):
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.iloc[i : i + TEXTS_AT_ONCE]
                terms = np.concatenate(rows["terms"].to_list())
                texts = np.repeat(np.arange(len(rows)), rows["terms"].str.len())
                passages = np.concatenate(rows["places"].to_list()) // PASSAGE_WORDS
                pairs = texts.astype(np.int64) << 32 | passages
                for _, own, counts in _counted(np.cumsum(np.diff(pairs, prepend=pairs[0]) != 0), terms):
                    out[own] += counts.T @ (counts @ weighted[own])
        out *= weights[:, None]
        yield pd.DataFrame({"sums": [out.tobytes()]})

    sums = hits.select("places", "terms").mapInPandas(part, "sums binary")
    added = sums.rdd.map(lambda r: np.frombuffer(r[0], np.float32)).treeReduce(np.add, depth=3)
    return added.reshape(basis.shape)


def latent_space(hits: DataFrame, weights: np.ndarray, rank: int = RANK, seed: int = 5) -> np.ndarray:
    """Weighted term vectors (terms, rank) from a randomised SVD of all passages."""
    rng = np.random.default_rng(seed)
    probe = rng.normal(size=(len(weights), min(rank, len(weights)))).astype(np.float32)
    frame, _ = np.linalg.qr(_spread(hits, weights, probe))
    image = _spread(hits, weights, np.ascontiguousarray(frame, np.float32))
    _, turn = np.linalg.eigh(frame.T @ image)
    return (weights[:, None] * (frame @ turn)).astype(np.float32)


def common_length(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, one bit of an integer per element of ``a``."""
    masks: dict[int, int] = {}
    for i, x in enumerate(a):
        masks[x] = masks.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        hit = row & masks.get(x, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def shared_runs(texts: np.ndarray, terms: np.ndarray, bench: Benchmark) -> tuple[np.ndarray, np.ndarray]:
    """(places, items): where texts have runs of an item's words, for items with enough of them.

    ``texts`` numbers the text of each term; a place is an index into both.
    """
    runs = np.where(texts[:-2] == texts[2:], word_runs(terms), -1)
    low, high = np.searchsorted(bench.runs, runs), np.searchsorted(bench.runs, runs, "right")
    n = high - low
    places = np.repeat(np.arange(len(runs)), n)
    if not len(places):
        return places, places
    at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(len(places))
    items, size = bench.run_items[at], len(bench.items)
    # How many different runs of an item each text has.
    text, run = np.divmod(np.unique(texts[places] * len(bench.runs) + at), len(bench.runs))
    pairs, times = np.unique(text * size + bench.run_items[run], return_counts=True)
    enough = pairs[times >= bench.lengths[pairs % size] // WORDS_PER_RUN]
    chosen = np.isin(texts[places] * size + items, enough)
    return places[chosen], items[chosen]


def leaks_in_texts(places: list[np.ndarray], terms: list[np.ndarray], vectors: np.ndarray,
                   near_items: np.ndarray, bench: Benchmark) -> dict[tuple[int, int], tuple[float, float, bool]]:
    """Leaked items of some texts: (text, item), both numbers -> (share of its words, cosine, answer found).

    The texts stand on one line of words, too far apart for a passage or an item to reach two.
    """
    found: dict[tuple[int, int], tuple[float, float, bool]] = {}
    step, most = PASSAGE_WORDS // 2, 2 * bench.longest
    ends = [int(p[-1]) + most + 2 * PASSAGE_WORDS if len(p) else 0 for p in places]
    starts = np.cumsum([0, *ends[:-1]]) // step * step
    texts = np.repeat(np.arange(len(places)), [len(p) for p in places])
    line, terms = np.concatenate(places) + starts[texts], np.concatenate(terms)
    if not len(line):
        return found

    # A passage is two blocks of words, and each block is in two passages.
    new = np.diff(line // step, prepend=-1) != 0
    blocks, first = line[new] // step, starts[texts[new]] // step
    latent = np.zeros((len(blocks) + 1, vectors.shape[1]), np.float32)
    for part, own, counts in _counted(np.cumsum(new) - 1, terms):
        latent[part] = counts @ vectors[own]

    def block(number: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(blocks, number), len(blocks) - 1)
        return latent[np.where(blocks[at] == number, at, -1)]

    run_places, run_items = shared_runs(texts, terms, bench)
    run_blocks = line[run_places] // step
    numbers = np.unique(np.concatenate([blocks, np.maximum(blocks - 1, first)]))
    for i in range(0, len(numbers), 512):
        some = numbers[i : i + 512]
        cosines = _unit(block(some) + block(some + 1)) @ near_items.T
        near = cosines >= NEAR
        here = slice(*np.searchsorted(run_blocks, (some[0], some[-1] + 1)))
        near[np.searchsorted(some, run_blocks[here]), run_items[here]] = True
        known, wide, text = -1, set(), -1
        for passage, item in np.argwhere(near).tolist():
            words, answer = bench.items[item], bench.answers[item]
            start, reach = int(some[passage]) * step, 2 * len(bench.whole[item])
            if passage != known:  # what the longest item could reach from here
                known, text = passage, int(np.searchsorted(starts, start, "right")) - 1
                wide = set(terms[slice(*np.searchsorted(line, (start - most, start + PASSAGE_WORDS + most)))].tolist())
            if sum(map(wide.__contains__, words)) < PARAPHRASE_SHARE * len(words):
                continue
            # The item may begin before the passage or end after it.
            nearby = terms[slice(*np.searchsorted(line, (start - reach, start + PASSAGE_WORDS + reach)))].tolist()
            if sum(map(set(nearby).__contains__, words)) < PARAPHRASE_SHARE * len(words):
                continue
            share = common_length(words, nearby) / len(words)
            answered = common_length(answer, nearby) == len(answer)
            if share >= SAME_SHARE or share >= PARAPHRASE_SHARE and answered:
                found[text, item] = max(found.get((text, item), (0.0, 0.0, False)),
                                        (share, float(cosines[passage, item]), answered))
    return found


def find_leaks(df: DataFrame, bench: Benchmark, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, item, share, cosine, answered): a row for every text and item that it leaks.

    Clean texts, null and empty ones among them, have no row; repeated rows have one each.
    ``item`` is the item's id as a string and ``share`` the part of the words it is compared by
    that the text holds in order.
    """
    schema = df.select(column(key).alias(key)).schema.add("item", "string").add("share", "double") \
        .add("cosine", "double").add("answered", "boolean")
    if not bench.ids:
        return df.sparkSession.createDataFrame([], schema)
    hits = checkpoint(find_terms(df, bench.terms, text, key).where(F.size("terms") > 0))
    weights = term_weights(hits, len(bench.terms))
    if hits.isEmpty():
        return df.sparkSession.createDataFrame([], schema)
    vectors = latent_space(hits, weights)
    near_items = _unit(np.array([vectors[item].sum(0) for item in bench.items]))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in returning_memory(batches):
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.iloc[i : i + TEXTS_AT_ONCE]
                leaks = leaks_in_texts(some["places"].to_list(), some["terms"].to_list(), vectors, near_items, bench)
                rows = [(some["key"].iloc[text], str(bench.ids[item]), *how) for (text, item), how in leaks.items()]
                yield pd.DataFrame(rows, columns=schema.names)

    return hits.mapInPandas(search, schema)
