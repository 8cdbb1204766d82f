"""Keyed aggregations over (key, value) rows: histograms, merges and distinct counts.

Histograms stay as rows ``(key, value, n)``: counting by (key, value) first lets the
map side pre-aggregate, so a key holding a third of all rows still reaches each
reducer as at most one partial row per map task and distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(pairs: DataFrame, key: str = "target_ip", value: str = "client_prefix") -> DataFrame:
    """(key, value, n): how many rows carry each value under each key."""
    return pairs.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))


def merge_histograms(partials: DataFrame, key: str = "target_ip", value: str = "client_prefix") -> DataFrame:
    """Add the counts of equal (key, value) pairs across any number of partial histograms.

    Partials may be rows ``(key, value, n)`` or one ``map<value, n>`` per key in a
    column named ``hist``; maps are exploded to rows first.
    """
    if "hist" in partials.columns:
        partials = partials.select(key, F.explode("hist").alias(value, "n"))
    return partials.groupBy(key, value).agg(F.sum("n").cast("bigint").alias("n"))


def histogram_map(hist: DataFrame, key: str = "target_ip", value: str = "client_prefix") -> DataFrame:
    """One ``map<value, n>`` per key, for consumers that want the map form."""
    return hist.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct(value, "n"))).alias("hist")
    )


def distinct_count(hist: DataFrame, key: str = "target_ip") -> DataFrame:
    """(key, n_requests, n_prefixes) from a histogram: a row count and a sum per key."""
    return hist.groupBy(key).agg(
        F.sum("n").cast("bigint").alias("n_requests"),
        F.count(F.lit(1)).alias("n_prefixes"),
    )


def collect_by_key(pairs: DataFrame, key: str = "target_ip", value: str = "client_prefix") -> DataFrame:
    """(key, values): every row's value under its key, duplicates kept, sorted by code point.

    Rows are first counted per (key, value), so the shuffle carries one row per
    distinct value; the list is expanded from the sorted counts only in the final
    projection that produces the output row itself.
    """
    hist = histogram(pairs, key, value)
    grouped = hist.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(value, "n"))).alias("_h"))
    expanded = F.flatten(F.transform("_h", lambda e: F.array_repeat(e[value], e["n"].cast("int"))))
    return grouped.select(key, expanded.alias("prefixes"))


def distinct_keys(pairs: DataFrame, key: str = "target_ip") -> DataFrame:
    """The distinct keys that occur (one shuffle of at most one row per key and map task)."""
    return pairs.select(key).distinct()
