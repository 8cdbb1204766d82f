"""Tokenizer, DNS field and prefix rules on hand-written rows, plus placement laws."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark.functions import net
from tidemark.functions.tokens import tokens
from tidemark.operators import dns as dns_ops
from tidemark.operators import placement, skew
from tidemark.operators import aggregate as agg
from tidemark.plans import dns, words


@pytest.mark.parametrize("text,expected", [
    ("", [""]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("a b c", ["a b", "c"]),
    ("a　b", ["a　b"]),
    ("x \n", ["x", "\n"]),
    ("café café", ["café", "café"]),
])
def test_tokens_follow_single_space_split(spark, text, expected):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(tokens(F.col("text")).alias("t")).collect()[0].t == expected


@pytest.mark.parametrize("line,client,target,n", [
    ("", "", None, 1),
    (",,,", None, None, 0),
    ("1.2.3.4,x", "1.2.3.4", None, 2),
    ("1.2.3.4,x,x,host", "1.2.3.4", "host", 4),
    ("1.2.3.4,x,x,9.9.9.9,,,", "1.2.3.4", "9.9.9.9", 4),
    ("1.2.3.4,x,x,,5", "1.2.3.4", "", 5),
    ("1.2.3.4,x,x,,,", "1.2.3.4", None, 3),
    (' 1.2.3.4,t,"a,b",9.9.9.9,A', " 1.2.3.4", 'b"', 6),
])
def test_dns_fields(spark, line, client, target, n):
    df = spark.createDataFrame([(1, "d", line)], "req_id long, log_date string, line string")
    r = dns_ops.parse_lines(df).collect()[0]
    assert (r.client_ip, r.target_ip, r.n_fields) == (client, target, n)


@pytest.mark.parametrize("ip,prefix", [
    ("10.1.2.3", "10.1.2"), (" 10.1.2.3", " 10.1.2"), ("::ffff:10.1.2.3", "::ffff:10.1.2"),
    ("1.2", "1"), ("2001:db8::1", None), ("", None), ("a.", "a"),
])
def test_ip_prefix(spark, ip, prefix):
    df = spark.createDataFrame([(ip,)], "ip string")
    assert df.select(net.ip_prefix(F.col("ip")).alias("p")).collect()[0].p == prefix


def _pairs_frame(spark):
    # Made-up request rows: one hot target with many rows, keys with punctuation.
    rows = []
    for i in range(3000):
        rows.append((i, "hot-1", f"10.{i % 7}.{i % 3}", True))
    for i in range(3000, 3300):
        rows.append((i, "cold-2", f"10.9.{i % 11}", False))
    rows.append((4000, "x,y", "1.1.1", False))
    return spark.createDataFrame(rows, "req_id long, target_ip string, client_prefix string, is_hot boolean")


def test_all_skew_strategies_agree(spark):
    pairs = _pairs_frame(spark)
    exact = {tuple(r) for r in agg.distinct_count(agg.histogram(pairs)).collect()}
    store = placement.BucketStore(spark, placement_store(spark))
    store.seed(spark.createDataFrame([("cold-2", 0, 0, 4)], "key string, seq long, bucket int, n_buckets int"))
    for result in [
        skew.plain_agg(pairs), skew.widened_agg(pairs), skew.isolated_agg(pairs),
        skew.tiered_agg(pairs), skew.salted_agg(pairs, 7), skew.tiered_agg(pairs, (50, 5, 2)),
        skew.per_key_agg(pairs), skew.sticky_agg(pairs, store),
    ]:
        assert {tuple(r) for r in result.collect()} == exact


def placement_store(spark):
    from tidemark.session import fresh_dir
    return fresh_dir(spark, "store-test")


def test_salts_are_repeatable_and_bounded(spark):
    pairs = _pairs_frame(spark)
    a = skew.salt_keys(pairs, 99).collect()
    b = skew.salt_keys(pairs, 99).collect()
    assert a == b
    assert all(0 <= r.salt < 99 for r in a)
    assert all(r.salt == 0 for r in a if not r.is_hot)
    partial = skew.salted_counts(skew.salt_keys(pairs, 99))
    narrowed = skew.resalt_keys(partial, 9)
    assert all(0 <= r.salt < 9 for r in narrowed.collect())
    assert {tuple(r) for r in skew.unsalt_keys(narrowed).collect()} == {
        tuple(r) for r in agg.histogram(pairs).collect()}


def test_per_key_and_suffix_placement_are_exact(spark):
    df = spark.createDataFrame([(k,) for k in ["b", "a", "c", "a", "7", "x9", "", "2001:db8::a"]],
                               "target_ip string")
    seen = {r.target_ip: r.partition_id for r in
            placement.observe(placement.per_key(df, "target_ip"), "target_ip").collect()}
    assert seen == {"": 0, "2001:db8::a": 1, "7": 2, "a": 3, "b": 4, "c": 5, "x9": 6}
    seen = {r.target_ip: r.partition_id for r in
            placement.observe(placement.by_key_suffix(df, 4, "target_ip"), "target_ip").collect()}
    assert seen == {"b": 0, "a": 0, "c": 0, "7": 3, "x9": 1, "": 0, "2001:db8::a": 0}


def test_sticky_store_keeps_known_keys_and_refuses_other_n(spark):
    store = placement.BucketStore(spark, placement_store(spark))
    store.seed(spark.createDataFrame([("k1", 0, 0, 4), ("k2", 1, 1, 4)],
                                     "key string, seq long, bucket int, n_buckets int"))
    keys = spark.createDataFrame([("k3",), ("k2",), ("k0",)], "key string")
    first = {r.key: r.bucket for r in store.assign(keys).collect()}
    assert first == {"k2": 1, "k0": 2, "k3": 3}
    again = {r.key: r.bucket for r in store.assign(keys).collect()}
    assert again == first
    assert store.read().count() == 4
    with pytest.raises(ValueError):
        store.assign(keys, n=5)


def test_dense_index_numbers_rows_in_order(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    got = placement.dense_index(df, ["v"], "i").collect()
    assert sorted((r.v, r.i) for r in got) == [(v, v) for v in range(5000)]


def test_scatter_law(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    rows = dns.repartition_scatter(spark, path).collect()
    hot = dns.watched_lines(spark, path).where(F.col("is_hot")).count()
    assert sum(r.n_rows for r in rows) == hot
    assert max(r.n_rows for r in rows) <= 2 * -(-hot // 100) + 8
    assert all(0 <= r.partition_id < 100 for r in rows)


def test_sticky_over_days_numbers_by_first_date(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    got = {r.key: (r.seq, r.bucket) for r in dns.sticky_placement_over_days(spark, path).collect()}
    seed = {r.key: (r.seq, r.bucket) for r in spark.read.parquet(f"{path}/bucket_map.parquet").collect()}
    for k, v in seed.items():
        assert got[k] == v
    keyed = dns.keyed_lines(spark, path).groupBy("target_ip").agg(F.min("log_date").alias("d")).collect()
    new = sorted((r.d, r.target_ip) for r in keyed if r.target_ip not in seed)
    start = max(s for s, _ in seed.values()) + 1
    for i, (_, key) in enumerate(new):
        assert got[key] == (start + i, (start + i) % 4)


def test_word_count_sums_to_token_count(spark, data_root):
    path = os.path.join(data_root, "odd")
    counts = words.word_count(spark, path)
    n_tokens = words.tokenize_lines(spark, path).count()
    assert counts.agg(F.sum("n")).collect()[0][0] == n_tokens


def test_observing_partial_counts_matches_laying_out_rows(spark):
    # A made-up key column spread over many input splits, one key much hotter.
    df = spark.range(0, 20000, numPartitions=9).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 37).cast("string")))
        .alias("target_ip"))
    for layout in (lambda d: placement.by_hash(d, 10, "target_ip"),
                   lambda d: placement.by_key_suffix(d, 4, "target_ip"),
                   lambda d: placement.per_key(d, "target_ip")):
        direct = {tuple(r) for r in placement.observe(layout(df), "target_ip").collect()}
        partial = {tuple(r) for r in placement.observe_layout(df, "target_ip", layout).collect()}
        assert partial == direct


@pytest.mark.parametrize("line", ["1.2.3.4,x", "localhost,x,x,203.0.113.185"])
def test_strict_mode_fails_on_malformed_lines(spark, line):
    dns_rows = spark.createDataFrame([(1, "d", line)], "req_id long, log_date string, line string")
    watch = spark.createDataFrame([("203.0.113.185", True)], "target_ip string, is_hot boolean")
    assert dns_ops.watched_pairs(dns_rows, watch).count() == 0
    with pytest.raises(Exception):
        dns_ops.watched_pairs(dns_rows, watch, strict=True).collect()


def test_merge_histograms_accepts_maps_and_rows(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    daily = dns.daily_histograms(spark, path)
    exact = {tuple(r) for r in dns.histogram_by_key(spark, path).collect()}
    from_rows = agg.merge_histograms(daily.drop("log_date"))
    maps = daily.groupBy("log_date", "target_ip").agg(
        F.map_from_entries(F.collect_list(F.struct("client_prefix", "n"))).alias("hist"))
    from_maps = agg.merge_histograms(maps.drop("log_date"))
    assert {tuple(r) for r in from_rows.collect()} == exact
    assert {tuple(r) for r in from_maps.collect()} == exact


def test_sticky_bucket_balance_adds_up(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    rows = dns.sticky_bucket_balance(spark, path).collect()
    watched = dns.watched_lines(spark, path).count()
    assert sum(r.n_rows for r in rows) == watched
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-9
    assert sum(r.n_targets for r in rows) == dns.watched_lines(spark, path).select("target_ip").distinct().count()
