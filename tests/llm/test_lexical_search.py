"""Ranked search against scoring every text for every query, on made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from tidemark.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k):
    bags = [(i, Counter(words(t))) for i, t in docs if words(t)]
    n_docs, n_all = len(bags), sum(b.total() for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    rows = []
    for item, text in set(items):
        scores = []
        for doc, bag in bags:
            m = 100 - 75 + (75 * bag.total() * n_docs) // n_all
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m)) for t in words(text))
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        rows += [(item, i, s[3], -s[0]) for i, s in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("slots", [4, 512])
def test_search_equals_scoring_everything(spark, slots, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 7)
    pick = random.Random(slots)
    vocabulary = [f"w{int(pick.paretovariate(0.6)) % 400}" for _ in range(900)] + ["Übung", "ÜBUNG", "漢字", "A1-b2", "it's"]
    text = lambda n: " ".join(pick.choices(vocabulary, k=n))
    docs = [(i, text(pick.randint(1, 60))) for i in range(700)] + [(i + 700, "w1 same words") for i in range(30)]
    docs += [(900, None), (901, ""), (902, " .-\n"), (903, text(20_000)), (None, "w1 same words"), (5, docs[5][1])]
    items = [(i, text(pick.randint(1, 40))) for i in range(20)] + [(50, "same"), (51, None), (52, "--"), (53, "nowhere"), (50, "same")]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "2 as `key`").repartition(6)
    found = lexical_search.search_texts(df, spark.createDataFrame(items, "item_id long, text string"), slots=slots)
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(docs, items, 10)


def test_few_texts_are_scored_exactly(spark):
    """The bounds rule out most texts once good ones are known."""
    pick = random.Random(3)
    text = lambda n: " ".join(f"w{pick.randint(0, 5000)}" for _ in range(n))
    looks = []

    class Counting(lexical_search.Best):
        def add(self, scores, keys):
            looks.append(len(scores))
            super().add(scores, keys)

    import numpy as np
    import pandas as pd

    query = list(range(30))
    rows = []
    for i in range(2000):
        own = np.unique(np.array([pick.randint(0, 4999) for _ in range(100)] + (query if i % 100 == 0 else []), "<i4"))
        rows.append((i, 100, own.tobytes(), np.ones(len(own), "<i4").tobytes()))
    searcher = lexical_search.Searcher([query], np.full(5000, 1000), 2000, 200_000, 10, 512)
    searcher.search(pd.DataFrame(rows, columns=["key", "n", "terms", "times"]), [Counting(10)])
    assert sum(looks) <= 200


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search_texts(docs.limit(0), items).collect() == []
    assert lexical_search.search_texts(docs, items.limit(0)).collect() == []
    assert [tuple(r)[:3] for r in lexical_search.search_texts(docs, items).collect()] == [(1, 1, 1)]
