"""Near-duplicates by shared word shingles, found through MinHash signatures.

A signature holds 32 minima of 14 bits each, in 8 chunks of 4. Two signatures that differ in at
most 15 places have a chunk with one difference at most, so each chunk is looked up four times,
each time without one of its places: all pairs within that distance meet in a bucket. Texts
that share 85% of their shingles are further apart with a chance of 3 in a million.

Candidates are then confirmed on the full shingle sets. Not all pairs of a bucket are tried, for
only the groups matter: first every text is compared with the most central ones of its buckets,
then only those that are still in different groups, and only if their rare shingles allow it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.repeated_passages import window_hashes
from tidemark.llm.text import column, returning_memory, sent_out_if_small, split_words
from tidemark.session import checkpoint

CHUNKS = 8
PLACES = 4  # minima in a chunk
BITS = 14  # of a minimum; the bit above it is free
GUARDS = sum(1 << BITS + (BITS + 1) * p for p in range(PLACES))
MAX_DISTANCE = 2 * CHUNKS - 1
SHINGLES_AT_ONCE = 100_000  # 800 kB: each minimum goes over them anew, so they should stay in the cache
SALT = np.random.default_rng(7).integers(1, 1 << 63, (CHUNKS * PLACES, 2), np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, A-Z in lower case, in ascending order.

    A text with fewer words is one shingle; without words there is none.
    """
    words = split_words(text, lower=True)
    return distinct(window_hashes(words, min(size, len(words)))) if words else np.empty(0, np.uint64)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different values in ascending order; a plain sort takes a fraction of ``np.unique``'s time."""
    hashes = np.sort(hashes)
    return hashes[np.diff(hashes, prepend=~hashes[:1]) != 0]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``CHUNKS`` 64-bit chunks for each set; none may be empty."""
    every = np.concatenate(sets)
    start = np.cumsum([0] + [len(s) for s in sets[:-1]])
    chunks = np.zeros((len(sets), CHUNKS), np.int64)
    for i, (mask, factor) in enumerate(SALT):
        mixed = (every ^ mask) * factor
        mixed ^= mixed >> np.uint64(32)
        mixed *= factor
        first = np.minimum.reduceat(mixed, start)
        least = (first ^ first >> np.uint64(29)).astype(np.int64) & (1 << BITS) - 1
        chunks[:, i // PLACES] |= least << (BITS + 1) * (i % PLACES)
    return chunks


def _sign(df: DataFrame, size: int) -> DataFrame:
    """(key, n, digest, chunks): size, identity and signature of each text's shingle set."""
    import xxhash

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in returning_memory(batches):
            keys, sets, held = [], [], 0
            for i, (key, text) in enumerate(zip(batch["key"], batch["text"]), 1):
                keys.append(key)
                sets.append(shingle_set(text, size))
                held += len(sets[-1])
                if held > SHINGLES_AT_ONCE or i == len(batch):
                    full = [s for s in sets if len(s)]
                    chunks = iter(signatures(full) if full else ())
                    yield pd.DataFrame({
                        "key": pd.Series(keys, dtype=batch["key"].dtype), "n": [len(s) for s in sets],
                        "digest": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                        "chunks": [next(chunks) if len(s) else None for s in sets]})
                    keys, sets, held = [], [], 0

    kind = df.schema["key"].dataType.simpleString()
    return checkpoint(df.mapInPandas(sign, f"key {kind}, n long, digest binary, chunks array<long>"))


def _buckets(sets: DataFrame) -> DataFrame:
    """(number, rest, id): each chunk without each of its places, where a second set has it."""
    rest = lambda c, p: F.get("chunks", F.lit(c)).bitwiseAND(F.lit(~((1 << BITS) - 1 << (BITS + 1) * p)))
    looks = F.array(*(F.struct(F.lit(c * PLACES + p).alias("number"), rest(c, p).alias("rest"))
                      for c in range(CHUNKS) for p in range(PLACES)))
    dealt = sets.select("id", F.inline(looks))
    met = dealt.groupBy("number", "rest").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a != b")
    return checkpoint(dealt.join(met.select("number", "rest"), ["number", "rest"]))


def _differences(chunk: int) -> Column:
    """In how many places of a chunk the signatures of a pair differ. The bit that is free above
    each minimum is set, and stays when 1 is taken from a difference other than 0."""
    off = F.get("chunks_a", F.lit(chunk)).bitwiseXOR(F.get("chunks_b", F.lit(chunk)))
    return F.bit_count((off.bitwiseOR(F.lit(GUARDS)) - (GUARDS >> BITS)).bitwiseAND(F.lit(GUARDS)))


def _near(percent: int) -> Column:
    """Whether sizes and signatures of a pair of sets allow a link."""
    small, large = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    distance = sum((_differences(c) for c in range(1, CHUNKS)), _differences(0))
    return (100 * small >= percent * large) & (distance <= MAX_DISTANCE)


def _first_meeting() -> Column:
    """Whether this is the first of the buckets in which a pair meets."""
    number = F.col("number")
    chunk = F.floor(number / PLACES).cast("int")
    # Equal chunks meet without any of their places, others only without the one that differs.
    first = (number % PLACES == 0) | (F.get("chunks_a", chunk) != F.get("chunks_b", chunk))
    for c in range(CHUNKS - 1):
        first &= (number < PLACES * (c + 1)) | (_differences(c) > 1)
    return first


def _confirmed(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of ids whose sets share at least ``percent`` of all their shingles."""
    side = lambda name: shingles.select(F.col("id").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def group_similar(df: DataFrame, text: str = "text", key: str = "doc_id",
                  shingle_words: int = 5, percent: int = 85) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row of ``df``.

    Texts link if the distinct shingles that they share are at least ``percent`` (85 or more) of
    those that either has. The component is the smallest key that can be reached over links, the
    text's own included, and ``kept`` marks the rows with that key. Texts without words, null
    ones too, link with nothing. Repeated rows stay and share a component; a missing key is
    never a component's smallest, unless no other is there. Other columns are left out.
    """
    if not 85 <= percent <= 100:
        raise ValueError("percent must be between 85 and 100; signatures of 32 places miss pairs below that")
    docs = df.select(column(key).alias("key"), column(text).alias("text"))
    rows = _sign(docs, shingle_words)
    sets = checkpoint(rows.where("n > 0").groupBy("digest").agg(
        F.min("key").alias("first"), F.first("n").alias("n"), F.first("chunks").alias("chunks")
    ).withColumn("id", F.monotonically_increasing_id()))
    links = _links(docs, sets, shingle_words, percent)
    groups = connected_components(links).select(F.col("node").alias("id"), "component")
    linked = sets.select("id", "digest", "first").join(groups, "id")
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    found = sets.select("digest", "first").join(
        linked.join(smallest, "component").select("digest", "component_id"), "digest", "left"
    ).select(F.col("digest").alias("_digest"), F.coalesce("component_id", "first").alias("component_id"))
    return rows.join(found, F.col("digest") == F.col("_digest"), "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"),
        F.col("key").eqNullSafe(F.coalesce("component_id", "key")).alias("kept"))


FIELDS = ("id", "n", "chunks")
ENDS = ("greatest(id_a, id_b) as a", "least(id_a, id_b) as b")


def _links(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of ids that connect all sets which links connect."""
    buckets = _buckets(sets)
    crowd = sets.join(buckets.select("id").distinct(), "id")
    shingles = checkpoint(_shingles(docs, sent_out_if_small(crowd.select("id", "digest", "first")), size))

    # Sets of like size are compared with the most central one of their size and of the next.
    own = shingles.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.min("id").alias("id"), F.max("id").alias("other")).where("id = other")
    own = own.groupBy("id").agg(F.count("*").alias("own"))
    band = F.floor(F.log(F.col("n").cast("double")) / math.log(1.08))
    # Shingles that no other candidate has can't be shared; with too many of them a set has no link.
    known = checkpoint(crowd.join(own, "id", "left").withColumn("own", F.coalesce("own", F.lit(0))).where(
        100 * (F.col("n") - F.col("own")) >= percent * F.col("n")
    ).select(*FIELDS, (F.col("own") / F.col("n")).alias("apart"), band.alias("band")))
    members = buckets.join(known, "id")
    central = members.groupBy("number", "rest", "band").agg(F.min(F.struct("apart", *FIELDS)).alias("hub"))
    stars = members.withColumn("band", F.explode(F.array("band", F.col("band") + 1))).join(central, ["number", "rest", "band"])
    stars = stars.select(*(F.col(f).alias(f"{f}_a") for f in FIELDS), *(F.col("hub")[f].alias(f"{f}_b") for f in FIELDS))
    near = stars.where("id_a != id_b").where(_near(percent)).selectExpr(*ENDS).distinct()
    first = checkpoint(_confirmed(near, shingles, percent))
    return first.union(_confirmed(_left_over(buckets, known, shingles, first, percent), shingles, percent))


def _left_over(buckets: DataFrame, sets: DataFrame, shingles: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that meet in a bucket, are not connected by ``links`` and may be similar.

    For each set, its rare shingles are those that at most a quarter as many sets hold as
    hold its median one. Of two sets, take the one with the lower limit: whatever the other
    shares with it is either not rare or among the rare shingles of both. That bounds
    what they have in common closely, also in a large group of loose copies.
    """
    groups = connected_components(links).select(F.col("node").alias("id"), "component")
    of = sets.join(groups, "id", "left").select(*FIELDS, F.coalesce("component", "id").alias("component"))
    members = buckets.join(of.select("id", "component"), "id")
    # A bucket of one group has nothing left to find.
    mixed = members.groupBy("number", "rest").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    left = checkpoint(buckets.join(mixed.select("number", "rest"), ["number", "rest"]))

    held = shingles.join(left.select("id").distinct(), "id").select("id", F.explode("shingles").alias("shingle"))
    counted = held.join(held.groupBy("shingle").agg(F.count("*").alias("sets")), "shingle")
    by_set = counted.groupBy("id").agg(F.collect_list(F.struct("sets", "shingle")).alias("held"))
    limit = F.greatest(F.lit(1), F.get(F.sort_array("held"), F.floor(F.size("held") / 2).cast("int"))["sets"] / 4)
    rare = F.transform(F.filter("held", lambda s: s["sets"] <= F.col("limit")), lambda s: s["shingle"])
    known = checkpoint(of.join(by_set.withColumn("limit", limit).select("id", "limit", rare.alias("rare")), "id"))

    fields = (*FIELDS, "component", "limit", "rare")
    a, b = (left.join(known, "id").select("number", "rest", *(F.col(f).alias(f"{f}_{s}") for f in fields)) for s in "ab")
    both = F.size(F.array_intersect("rare_a", "rare_b"))
    common = both + F.when(F.col("limit_a") <= F.col("limit_b"), F.col("n_a") - F.size("rare_a")).otherwise(
        F.col("n_b") - F.size("rare_b"))
    return a.join(b, ["number", "rest"]).where(
        (F.col("id_a") > F.col("id_b")) & (F.col("component_a") != F.col("component_b"))
        & _first_meeting() & _near(percent)
        & (100 * common >= percent * (F.col("n_a") + F.col("n_b") - common))).selectExpr(*ENDS).distinct()


def _shingles(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(id, shingles) of the sets in ``wanted`` (id, digest, first), read from their first text."""
    import xxhash

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in returning_memory(batches):
            for i in range(0, len(batch), 500):
                rows = batch.iloc[i : i + 500]
                sets = [shingle_set(t, size) for t in rows["text"]]
                # Rows may share a key without sharing their words.
                same = [xxhash.xxh3_128_digest(s.tobytes()) == bytes(d) for s, d in zip(sets, rows["digest"])]
                yield pd.DataFrame({"id": rows["id"][same], "shingles": [s.view("<i8") for s, ok in zip(sets, same) if ok]})

    texts = docs.join(wanted, F.col("key").eqNullSafe(F.col("first"))).select("id", "digest", "text")
    return texts.mapInPandas(read, "id long, shingles array<long>")
