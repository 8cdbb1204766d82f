"""MinHash groups against comparing all pairs, on made-up texts."""

import os
import random

import numpy as np
import pytest

from tidemark.llm import minhash_dedup
from tidemark.llm.repeated_passages import window_hashes
from tidemark.llm.text import split_words


def shingles(text):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(rows):
    """(key, n, component, kept) by comparing every pair."""
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    root = lambda i: i if group[i] == i else root(group[i])
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and min(len(a), len(b)) * 100 >= 85 * max(len(a), len(b)):
                common = len(a & b)
                if 100 * common >= 85 * (len(a) + len(b) - common):
                    group[root(i)] = root(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            least[root(i)] = min(key, least.get(root(i), key))
    found = [(key, len(s), least.get(root(i), key)) for i, ((key, _), s) in enumerate(zip(rows, sets))]
    return sorted(((k, n, c, k == c) for k, n, c in found), key=str)


def edited(words, share, pick):
    return " ".join(w if pick.random() > share else f"new{pick.random()}" for w in words)


def test_groups_equal_comparing_all_pairs(spark):
    pick = random.Random(5)
    text = lambda n: [f"w{pick.randint(0, 3000)}" for _ in range(n)]
    rows, first = [], text(200)
    # Copies of copies, at and around the threshold, and one large group of ever looser copies.
    rows += [edited(first, share, pick) for share in np.linspace(0, 0.05, 150)]
    for _ in range(60):
        words = text(pick.randint(5, 150))
        for _ in range(5):
            rows.append(" ".join(words))
            words[pick.randint(0, len(words) - 1)] = "changed"
    rows += [None, "", " \n", "A", "a", "a b", "a b c d e", "a b c d e f", "A b c d e f", "x " * 5000, "x " * 40]
    rows = list(enumerate(rows))
    pick.shuffle(rows)
    rows += [(None, "a b c d e"), (rows[0][0], rows[0][1]), (rows[1][0], "another text under the same key")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as kept", "2 as `key`").repartition(5)
    assert sorted(map(tuple, minhash_dedup.group_similar(df).collect()), key=str) == plain_groups(rows)


def test_documents_equal_comparing_all_pairs(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, minhash_dedup.group_similar(docs).collect()), key=str) == plain_groups(rows)


def test_signatures_estimate_similarity_and_pairs_meet():
    pick = np.random.default_rng(1)
    far = 0
    for _ in range(300):
        every = pick.integers(0, 1 << 63, 400, np.uint64)
        a, b = minhash_dedup.signatures([np.sort(every[:370]), np.sort(every[30:])])
        far += sum((int(x) >> 15 * p) % (1 << 15) > 0 for x in a ^ b for p in range(4))
    assert far / 300 / 32 == pytest.approx(0.15, abs=0.015)


def test_shingles_are_distinct_and_in_order():
    words = "É A b A b A b A b É a B a b ÄB \x0b c".split(" ")
    runs = [" ".join(words[i:]) for i in range(len(words))]
    for text in [None, "", " \t", "A", "A a A a A a A a", *runs]:
        own = split_words(text, lower=True)
        assert own == [w.lower() for w in split_words(text)]
        every = window_hashes(own, min(5, len(own))) if own else []
        assert minhash_dedup.shingle_set(text, 5).tolist() == sorted(set(map(int, every)))
    top = np.array([0, (1 << 64) - 1, 0, 7], np.uint64)
    assert minhash_dedup.distinct(top).tolist() == [0, 7, (1 << 64) - 1] and not len(minhash_dedup.distinct(top[:0]))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id string, text string")
    assert minhash_dedup.group_similar(empty).collect() == []
    blank = spark.createDataFrame([("a", None), ("b", "")], "doc_id string, text string")
    assert sorted(map(tuple, minhash_dedup.group_similar(blank).collect())) == [("a", 0, "a", True), ("b", 0, "b", True)]
