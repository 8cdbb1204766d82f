"""DNS jobs: per-target prefix statistics, skew strategies, placement and skew profiling.

Each job reads ``dns_lines`` (and where needed ``target_watchlist`` and
``bucket_map``) from a folder of Parquet tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import net
from tidemark.operators import aggregate as agg
from tidemark.operators import dns, placement, sketches, skew, topk
from tidemark.session import checkpoint, fresh_dir
from tidemark.sources import tables
from tidemark.sources.text import read_lines


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every DNS line with its client, target (null when short) and field count."""
    return dns.parse_lines(tables.dns_lines(spark, data_dir))


def watched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose target is exactly a watched target, with ``is_hot``."""
    return dns.keep_watched(parsed_lines(spark, data_dir), tables.target_watchlist(spark, data_dir))


def watched_prefix_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(req_id, log_date, target_ip, client_prefix, is_hot) for every usable watched line."""
    return dns.watched_pairs(tables.dns_lines(spark, data_dir), tables.target_watchlist(spark, data_dir))


def keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with at least 4 fields, keyed by their unchanged field 3."""
    return parsed_lines(spark, data_dir).where(F.col("target_ip").isNotNull())


def scan_delimited_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client (field 0) and target (field 3, null when short) of every line."""
    return parsed_lines(spark, data_dir).select("req_id", "client_ip", "target_ip")


def filter_key_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose target is exactly a watched target."""
    return watched_lines(spark, data_dir).select("req_id", "client_ip", "target_ip")


def split_hot_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched lines tagged with the branch that aggregates them."""
    return watched_lines(spark, data_dir).select(
        "req_id", "target_ip", F.when(F.col("is_hot"), "hot").otherwise("cold").alias("branch")
    )


def project_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched lines reduced to (target, client /24 prefix)."""
    return watched_prefix_pairs(spark, data_dir).select("req_id", "target_ip", "client_prefix")


def ip_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's client field and its prefix up to the last '.'."""
    return parsed_lines(spark, data_dir).select(
        "req_id", "client_ip", net.ip_prefix(F.col("client_ip")).alias("client_prefix")
    )


def collect_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """(target_ip, prefixes): every usable watched line's prefix, duplicates kept, sorted.

    A target's list has to fit into the memory of one task; for counts use
    :func:`histogram_by_key`, which has no such limit."""
    return agg.collect_by_key(watched_prefix_pairs(spark, data_dir))


def histogram_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """(target_ip, client_prefix, n): requests per prefix per watched target."""
    return agg.histogram(watched_prefix_pairs(spark, data_dir))


def daily_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """One partial histogram per log date: (log_date, target_ip, client_prefix, n)."""
    return watched_prefix_pairs(spark, data_dir).groupBy("log_date", "target_ip", "client_prefix").agg(
        F.count(F.lit(1)).alias("n")
    )


def distinct_count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """(target_ip, n_requests, n_prefixes) per watched target."""
    return agg.distinct_count(agg.histogram(watched_prefix_pairs(spark, data_dir)))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched targets that occur among usable lines."""
    return agg.distinct_keys(watched_prefix_pairs(spark, data_dir))


def prefix_count_files(spark: SparkSession, folder: str, watchlist: DataFrame) -> DataFrame:
    """(target_ip, n_requests, n_prefixes) per watched target, from a folder of log files."""
    lines = read_lines(spark, folder, line_sep=None).select(
        F.monotonically_increasing_id().alias("req_id"), F.lit("").alias("log_date"), "line")
    return agg.distinct_count(agg.histogram(dns.watched_pairs(lines, watchlist)))


def new_prefixes_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date and watched target: distinct client prefixes, and how many of them no earlier
    date has, to notice a target that strangers start to contact."""
    pairs = watched_prefix_pairs(spark, data_dir).select("log_date", "target_ip", "client_prefix").distinct()
    first = pairs.groupBy("target_ip", "client_prefix").agg(F.min("log_date").alias("log_date"))
    new = first.groupBy("log_date", "target_ip").agg(F.count(F.lit(1)).alias("n_new_prefixes"))
    every = pairs.groupBy("log_date", "target_ip").agg(F.count(F.lit(1)).alias("n_prefixes"))
    return every.join(new, ["log_date", "target_ip"], "left").select(
        "log_date", "target_ip", "n_prefixes", F.coalesce("n_new_prefixes", F.lit(0)).cast("bigint").alias("n_new_prefixes"))


def dns_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date and reason, lines the prefix jobs cannot use."""
    reasons = dns.malformed_reason(parsed_lines(spark, data_dir)).where(F.col("reason").isNotNull())
    return reasons.groupBy("log_date", "reason").agg(F.count(F.lit(1)).alias("n"))


def _shares(keyed: DataFrame) -> DataFrame:
    """(target_ip, n, share). The grand total is a one-row aggregate of the per-key
    counts, broadcast to every key; no task ever holds all keys."""
    counts = keyed.groupBy("target_ip").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "target_ip", "n", (F.col("n") / F.col("_total")).alias("share")
    )


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each target's line count and share of all lines with at least 4 fields."""
    return _shares(keyed_lines(spark, data_dir))


def detect_hot_keys(spark: SparkSession, data_dir: str, threshold: float = 0.05) -> DataFrame:
    """Targets holding at least ``threshold`` of all lines with at least 4 fields."""
    return _shares(keyed_lines(spark, data_dir)).where(F.col("share") >= threshold)


def top_prefixes_per_target(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per watched target, its ``k`` busiest prefixes with exact counts and 1-based rank."""
    hist = agg.histogram(watched_prefix_pairs(spark, data_dir))
    order = [F.col("n").desc(), F.col("client_prefix").asc()]
    return topk.top_per_group(hist, "target_ip", "client_prefix", k, order).select(
        "target_ip", "client_prefix", "n", "rank"
    )


def approx_distinct_prefixes_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact request counts and sketch-estimated distinct prefixes per watched target."""
    return watched_prefix_pairs(spark, data_dir).groupBy("target_ip").agg(
        F.count(F.lit(1)).alias("n_requests"),
        sketches.approx_distinct("client_prefix").alias("n_prefixes_est"),
    )


def approx_hot_keys(spark: SparkSession, data_dir: str, threshold: float = 0.05) -> DataFrame:
    """Heavy-hitter targets and estimated shares, from one bounded-memory pass."""
    return sketches.heavy_hitters(keyed_lines(spark, data_dir), "target_ip", threshold)


# Skew strategies: all return (target_ip, n_requests, n_prefixes).

def skew_plain_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-target prefix counts, no mitigation beyond partial aggregation, 4 final partitions."""
    return skew.plain_agg(watched_prefix_pairs(spark, data_dir), width=4)


def skew_widened_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-target prefix counts with a 12-partition final shuffle."""
    return skew.widened_agg(watched_prefix_pairs(spark, data_dir), width=12)


def skew_isolated_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-target prefix counts with the hot target scattered over 100 parts apart."""
    return skew.isolated_agg(watched_prefix_pairs(spark, data_dir), scatter=100, cold_width=3)


def skew_tiered_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-target prefix counts with hot rows salted 99 ways, then 9, then unsalted."""
    return skew.tiered_agg(watched_prefix_pairs(spark, data_dir), fanouts=(99, 9), width=4)


def skew_salted_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-target prefix counts with hot rows salted 99 ways, then unsalted."""
    return skew.salted_agg(watched_prefix_pairs(spark, data_dir), n_salts=99, width=4)


def skew_per_key_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-target prefix counts, tiered salting, one output partition per target."""
    return skew.per_key_agg(watched_prefix_pairs(spark, data_dir), fanouts=(99, 9))


def _store(spark: SparkSession, data_dir: str, store_dir: str | None) -> placement.BucketStore:
    """The bucket store at ``store_dir`` (a fresh folder when None); a store that does not
    exist yet starts from the delivered ``bucket_map``."""
    store = placement.BucketStore(spark, store_dir or fresh_dir(spark, "bucket-store"))
    if not store.exists():
        store.seed(tables.bucket_map(spark, data_dir))
    return store


def skew_sticky_agg(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Per-target prefix counts, tiered salting, output placed by the stored bucket map."""
    store = _store(spark, data_dir, store_dir)
    return skew.sticky_agg(watched_prefix_pairs(spark, data_dir), store, fanouts=(99, 9))


def salt_keys(spark: SparkSession, data_dir: str, n_salts: int = 99) -> DataFrame:
    """Usable watched lines with a salt: 0..n_salts-1 for hot targets, 0 otherwise."""
    return skew.salt_keys(watched_prefix_pairs(spark, data_dir), n_salts).select(
        "req_id", "target_ip", "client_prefix", "salt"
    )


# Placement: each returns what is observed on the laid-out rows.

def repartition_hash(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Watched lines hashed by target into ``n`` partitions; rows and partitions per target."""
    watched = watched_lines(spark, data_dir).select("target_ip")
    seen = placement.observe_layout(watched, "target_ip", lambda d: placement.by_hash(d, n, "target_ip"))
    return seen.select("target_ip", "n_rows", "n_partitions")


def repartition_scatter(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Hot-target lines spread over ``n`` partitions by a row-id hash; rows per partition."""
    hot = watched_lines(spark, data_dir).where(F.col("is_hot")).select("req_id")
    laid = placement.scatter(hot, n, "req_id")
    return (
        laid.select(F.spark_partition_id().alias("partition_id"))
        .groupBy("partition_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def repartition_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each watched target in its own partition, numbered by key order; observed placement."""
    watched = watched_lines(spark, data_dir).select("target_ip")
    seen = placement.observe_layout(watched, "target_ip", lambda d: placement.per_key(d, "target_ip"))
    return seen.select("target_ip", "partition_id", "n_rows")


def repartition_key_suffix(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Lines placed by the target's last digit mod ``n``; observed placement per key."""
    keyed = keyed_lines(spark, data_dir).select("target_ip")
    seen = placement.observe_layout(keyed, "target_ip", lambda d: placement.by_key_suffix(d, n, "target_ip"))
    return seen.select("target_ip", "partition_id", "n_rows")


def repartition_sticky(spark: SparkSession, data_dir: str, n: int | None = None,
                       store_dir: str | None = None) -> DataFrame:
    """Watched lines placed by the stored bucket map (extended with new targets)."""
    store = _store(spark, data_dir, store_dir)
    watched = watched_lines(spark, data_dir).select("target_ip")
    buckets = store.assign(watched, "target_ip", n)
    n_buckets = store.n_buckets(n)

    def layout(rows: DataFrame) -> DataFrame:
        return placement.by_column(rows.join(buckets, "target_ip"), n_buckets, "bucket")

    seen = placement.observe_layout(watched, "target_ip", layout)
    return seen.select("target_ip", "partition_id", "n_rows")


def sticky_placement_over_days(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run sticky placement once per log date in date order; return the final map."""
    store = _store(spark, data_dir, store_dir)
    # The distinct (date, key) pairs are computed and checkpointed once; each daily
    # run then reads its date's keys from that, not from the raw lines.
    daily_keys = checkpoint(keyed_lines(spark, data_dir).select("log_date", "target_ip").distinct())
    dates = [r["log_date"] for r in daily_keys.select("log_date").distinct().orderBy("log_date").collect()]
    for day in dates:
        store.assign(daily_keys.where(F.col("log_date") == day), "target_ip")
    return store.read().select("key", "seq", "bucket")


def sticky_bucket_balance(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Per bucket of the sticky placement of watched targets: how many targets and lines
    it holds and its share of all lines, to see when the stored map has drifted out of
    balance (a bucket holding a hot target next to others)."""
    placed = repartition_sticky(spark, data_dir, store_dir=store_dir)
    per_bucket = placed.groupBy(F.col("partition_id").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_targets"), F.sum("n_rows").alias("n_rows"))
    total = per_bucket.agg(F.sum("n_rows").alias("_total"))
    return per_bucket.crossJoin(F.broadcast(total)).select(
        "bucket", "n_targets", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share"))
