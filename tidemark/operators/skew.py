"""Seven ways to compute per-key distinct counts over skewed keys.

All strategies return the same rows ``(target_ip, n_requests, n_prefixes)``; they
differ only in how the work is spread. Widths, salt counts and hot keys are
arguments. Salts are a hash of caller-chosen per-row columns (default the row id),
never a random draw, so a retried task reproduces its output exactly.

Because the histogram is counted per (key, value) with map-side partial
aggregation, even the plain strategy never ships a hot key's raw rows to one task;
the salted strategies additionally spread the (key, value) groups of the hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators import aggregate as agg
from tidemark.operators import placement
from tidemark.session import checkpoint

KEY, VALUE = "target_ip", "client_prefix"


def salt_keys(pairs: DataFrame, n_salts: int = 99, source: tuple[str, ...] = ("req_id",),
              hot: Column | None = None) -> DataFrame:
    """Give hot-key rows a salt in 0..n_salts-1 from a hash of ``source``; others get 0."""
    hot = F.col("is_hot") if hot is None else hot
    salt = F.when(hot, F.pmod(F.xxhash64(*source), F.lit(n_salts))).otherwise(F.lit(0)).cast("int")
    return pairs.withColumn("salt", salt)


def salted_counts(salted: DataFrame) -> DataFrame:
    """Partial histogram per (key, salt, value)."""
    return salted.groupBy(KEY, "salt", VALUE).agg(F.count(F.lit(1)).alias("n"))


def resalt_keys(partials: DataFrame, m: int = 9) -> DataFrame:
    """Narrow salts to 0..m-1 and regroup, keeping totals (cold keys stay at salt 0)."""
    return (
        partials.withColumn("salt", F.pmod("salt", F.lit(m)).cast("int"))
        .groupBy(KEY, "salt", VALUE)
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def unsalt_keys(partials: DataFrame) -> DataFrame:
    """Drop the salt and merge partials under the original key."""
    return partials.groupBy(KEY, VALUE).agg(F.sum("n").cast("bigint").alias("n"))


def _final(hist: DataFrame, width: int | None) -> DataFrame:
    """Per-key totals, laid out in ``width`` partitions if given.

    Each task sums up its part of a key before anything is dealt by key, so a hot key
    sends one row per task, not all its values.
    """
    totals = agg.distinct_count(hist, KEY)
    return totals if width is None else totals.repartition(width, KEY)


def plain_agg(pairs: DataFrame, width: int = 4) -> DataFrame:
    """No mitigation beyond partial aggregation; the final merge has ``width`` partitions."""
    return _final(agg.histogram(pairs, KEY, VALUE), width)


def widened_agg(pairs: DataFrame, width: int = 12) -> DataFrame:
    """The hot key's values spread over ``width`` partitions, summed there and then merged."""
    return _final(agg.histogram(pairs, KEY, VALUE).repartition(width, KEY, VALUE), width)


def isolated_agg(pairs: DataFrame, scatter: int = 100, cold_width: int = 3) -> DataFrame:
    """Cold keys aggregate normally; hot rows are scattered over ``scatter`` parts, counted
    per part, merged into one partition; both results are returned together.

    Both branches read one shared partial aggregation (cold rows keep salt 0). The
    branch flag is an aggregate output, so the split cannot be pushed below the
    aggregation: the two branches share its exchange, which Spark reuses, and the
    input is scanned once.
    """
    partial = salt_keys(pairs, scatter).groupBy(KEY, "salt", VALUE).agg(
        F.count(F.lit(1)).alias("n"), F.max("is_hot").alias("_hot")
    )
    cold = _final(unsalt_keys(partial.where(~F.col("_hot"))), cold_width)
    hot = _final(unsalt_keys(partial.where(F.col("_hot"))), 1)
    return cold.unionByName(hot)


def tiered_agg(pairs: DataFrame, fanouts: tuple[int, ...] = (99, 9), width: int = 4) -> DataFrame:
    """Hot rows spread over fanouts[0] salts, narrowed through the later fanouts, then unsalted."""
    partials = salted_counts(salt_keys(pairs, fanouts[0]))
    for m in fanouts[1:]:
        partials = resalt_keys(partials, m)
    return _final(unsalt_keys(partials), width)


def salted_agg(pairs: DataFrame, n_salts: int = 99, width: int = 4) -> DataFrame:
    """Hot rows spread over ``n_salts`` salts in a first aggregation, merged in a second."""
    return _final(unsalt_keys(salted_counts(salt_keys(pairs, n_salts))), width)


def per_key_agg(pairs: DataFrame, fanouts: tuple[int, ...] = (99, 9)) -> DataFrame:
    """Tiered salting whose last merge gives every key its own output partition,
    numbered by ascending key from 0."""
    totals = checkpoint(tiered_agg(pairs, fanouts, width=None))
    return placement.per_key(totals, KEY)


def sticky_agg(pairs: DataFrame, store: placement.BucketStore, fanouts: tuple[int, ...] = (99, 9),
               n: int | None = None) -> DataFrame:
    """Tiered salting whose last merge places each key in its stored bucket; unseen keys
    are added to the store first."""
    totals = checkpoint(tiered_agg(pairs, fanouts, width=None))
    buckets = store.assign(totals.select(KEY), KEY, n)
    n_buckets = store.n_buckets(n)
    return placement.by_column(totals.join(buckets, KEY), n_buckets, "bucket").drop("bucket")
