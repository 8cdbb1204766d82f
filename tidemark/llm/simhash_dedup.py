"""Near-duplicates by SimHash fingerprints, found at the anchors of a covering code.

The anchors are the words of a Hamming code over 63 of the 64 bits: every fingerprint lies
within one bit of an anchor (covering radius 1). Two fingerprints at most ``t`` bits apart
have a midpoint within half of ``t`` of either, and the anchor next to that midpoint is
within the radius plus half the threshold of both. So each distinct fingerprint is copied
to every anchor that near, about 33 for two bits, and compared only with those it meets
there. As many fingerprints meet at an anchor as fit in that distance, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.text import column, returning_memory, split_words
from tidemark.session import checkpoint

SEED = 42
MAX_BITS = 4


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash over word shingles, repeats included (0 for a text without words).

    A-Z are lower-cased. A text shorter than a shingle is one shingle. A bit of the result
    is set if it is set in more than half of the shingles' XXH64 hashes.
    """
    import xxhash

    words = [w.lower() for w in split_words(text)]
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash_column(text: Column, shingle_words: int) -> Column:
    """The fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in returning_memory(batches):
            yield pd.Series(np.array([simhash(t, shingle_words) for t in texts], "<u8").view("<i8"))

    return fingerprint(text)


def anchors(bits: Column, max_bits: int) -> Column:
    """All anchors at which ``bits`` can meet a fingerprint within ``max_bits``.

    Six parity checks spell the number (1 to 63, 0: none) of the bit that separates a
    fingerprint from its code word. Flipping bits first, to get to a midpoint, changes
    that number by the exclusive or of theirs.
    """
    half = -(-max_bits // 2)
    flips = [some for n in range(half + 1) for some in combinations(range(64), n)]
    moves = F.array(*(
        F.struct(_literal(sum(1 << i for i in some)).alias("mask"),
                 F.lit(reduce(xor, ((i + 1) % 64 for i in some), 0)).alias("number"))
        for some in flips))
    bit = F.array(F.lit(0).cast("long"), *(_literal(1 << i) for i in range(63)))
    checks = [_literal(sum(1 << (i - 1) for i in range(1, 64) if i >> c & 1)) for c in range(6)]
    number = sum((F.bit_count(bits.bitwiseAND(m)) % 2 * (1 << c) for c, m in enumerate(checks)), F.lit(0))
    near = F.transform(F.array(number), lambda own: F.transform(
        moves, lambda m: bits.bitwiseXOR(m["mask"]).bitwiseXOR(F.get(bit, own.bitwiseXOR(m["number"])))))
    return F.array_distinct(F.flatten(near))


def _literal(bits: int) -> Column:
    """An unsigned 64-bit pattern as a long."""
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b), a > b: all pairs of the distinct fingerprints in ``prints`` within ``max_bits``."""
    met = (
        prints.select("print", F.explode(anchors(F.col("print"), max_bits)).alias("anchor"))
        .groupBy("anchor").agg(F.collect_list("print").alias("prints"))
        .where(F.size("prints") > 1)
    )
    a, b = F.col("a"), F.col("b")
    return (
        met.select(F.explode("prints").alias("a"), "prints")
        .select("a", F.explode(F.filter("prints", lambda p: (p < a) & (F.bit_count(p.bitwiseXOR(a)) <= max_bits))).alias("b"))
        .select(a, b).distinct()
    )


def group_near_duplicates(df: DataFrame, text: str = "text", key: str = "doc_id",
                          shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``df``.

    Texts link if their fingerprints (16 hex digits) differ in at most ``max_bits`` bits;
    the component is the smallest key that can be reached over links, the text's own
    included. Texts without words (null, empty, blank) have fingerprint zero and link
    like any other. Repeated rows stay and share a component. Other columns are left out.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    rows = checkpoint(
        df.select(column(key).alias("key"), simhash_column(column(text), shingle_words).alias("print"))
    )
    prints = rows.groupBy("print").agg(F.min("key").alias("first"))
    groups = connected_components(near_links(prints, max_bits))
    linked = prints.join(groups.withColumnRenamed("node", "print"), "print")
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    joined = linked.join(smallest, "component").select("print", "smallest")
    firsts = prints.join(joined, "print", "left").select(
        "print", F.coalesce("smallest", "first").alias("component_id"))
    return rows.join(firsts, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
