"""The Merkle manifest against a plain loop over the same rows."""

from hashlib import sha256
from itertools import groupby
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tidemark.llm import merkle_manifest, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(doc, text):
    values = [doc["doc_id"], doc["source"], doc["lang"], doc["n_chars"], text]
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, width=3):
    """The root of ``nodes`` and each node's siblings, as (before, after) by level."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, joined = [], []
        for start in range(0, len(nodes), width):
            run = nodes[start : start + width]
            for k in range(len(run)):
                for i in groups[start + k]:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(h("".join(run)))
            joined.append(sum(groups[start : start + width], []))
        nodes, groups = above, joined
    return nodes[0], paths


def plain_manifest(docs):
    by_source = lambda d: (d["source"] is not None, (d["source"] or "").encode())
    docs = sorted(docs, key=lambda d: (by_source(d), d["doc_id"]))
    trees = [(list(own), *climb([leaf(d, d["text"]) for d in own]))
             for own in (list(g) for _, g in groupby(docs, by_source))]
    root, over = climb([top for _, top, _ in trees])
    rows = []
    for (own, subroot, paths), upper in zip(trees, over):
        for doc, path in zip(own, paths):
            text = doc["text"]
            if text is not None and crc32(str(doc["doc_id"]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            node = leaf(doc, text)
            for before, after in path + upper:
                node = h(before + node + after)
            proof = h("".join(b + a for b, a in path + upper))
            rows.append((doc["doc_id"], leaf(doc, doc["text"]), subroot, root, proof, node, node == root))
    return sorted(rows)


def documents(sizes, start=0):
    """Made-up documents: as many per source as ``sizes`` says, with null and odd values."""
    texts = ["one\ntwo", None, "", "é\n\n", "no break", "\n"]
    docs, number = [], start
    for source, n in sizes.items():
        for _ in range(n):
            docs.append({"doc_id": number * 7919 % 100_003, "text": texts[number % 6], "lang": None if number % 5 else "en",
                         "source": source, "n_chars": None if number % 4 == 0 else number})
            number += 1
    return docs


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 4}, {None: 3, "": 1, "b": 28, "a": 10, "é": 2}, {"hot": 2200, "b": 730, "c": 729},
])
def test_manifest_equals_plain_trees(spark, tmp_path, sizes):
    docs = documents(sizes)
    spark.createDataFrame(docs, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    made = queries.document_manifest(spark, str(tmp_path))
    assert sorted(map(tuple, made.collect())) == plain_manifest(docs)


def test_small_blocks_climb_as_far(spark):
    docs = spark.createDataFrame(documents({"a": 100, None: 5}), SCHEMA)
    digest = merkle_manifest.digest_of(F.col("doc_id"), F.col("text"))
    cut = [merkle_manifest.build_manifest(docs, digest, block_levels=n) for n in (1, 2, 6)]
    rows = [sorted(map(str, made.collect())) for made in cut]
    assert rows[0] == rows[1] == rows[2] and len(rows[0]) == 105
    assert cut[0].where(merkle_manifest.fold(F.col("leaf"), F.col("siblings")) != F.col("root")).isEmpty()


def test_empty_table_missing_keys_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "x", 1), (None, "x", 1), (3, None, 2), (3, None, 2)], "doc_id long, source string, root int")
    digest = merkle_manifest.digest_of(F.col("doc_id"), F.col("root"))
    made = merkle_manifest.build_manifest(docs, digest).collect()
    assert len(made) == 4 and len({r["root"] for r in made}) == 1
    assert merkle_manifest.build_manifest(docs.limit(0), digest).collect() == []
