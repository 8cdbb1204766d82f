"""Sketch-based queries stay within their stated error bounds of the exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators import validate as V
from tidemark.plans import dns, logs, words


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def path(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_prefixes_estimate(spark, path):
    exact = {r.target_ip: (r.n_requests, r.n_prefixes) for r in dns.distinct_count_by_key(spark, path).collect()}
    est = {r.target_ip: (r.n_requests, r.n_prefixes_est)
           for r in dns.approx_distinct_prefixes_by_target(spark, path).collect()}
    assert set(est) == set(exact)
    for k, (n, d) in exact.items():
        assert est[k][0] == n
        if d < 100:
            assert est[k][1] == d
        else:
            assert abs(est[k][1] - d) <= 0.05 * d


def test_hot_keys_estimate(spark, path):
    shares = {r.target_ip: r.share for r in dns.key_skew_profile(spark, path).collect()}
    got = {r.target_ip: r.share_est for r in dns.approx_hot_keys(spark, path).collect()}
    for k, s in shares.items():
        if s >= 0.05:
            assert k in got
        if s < 0.04:
            assert k not in got
    for k, s in got.items():
        assert abs(s - shares[k]) <= 0.005


def test_word_top_k_estimate(spark, path):
    exact = {r.word: r.n for r in words.word_count(spark, path).collect()}
    total = sum(exact.values())
    ordered = sorted(exact.values(), reverse=True)
    c100 = ordered[min(99, len(ordered) - 1)]
    got = {r.word: r.n_est for r in words.approx_word_top_k(spark, path).collect()}
    assert len(got) <= 100
    for w, n in exact.items():
        if n >= c100 + 0.002 * total:
            assert w in got
        if n < c100 - 0.002 * total:
            assert w not in got
    for w, n in got.items():
        assert abs(n - exact[w]) <= 0.001 * total


def test_distinct_users_estimate(spark, path):
    ok = logs.accepted(spark, path, latest_only=True)
    user = F.try_variant_get(F.try_element_at(V.OBJ, F.lit("user_id")), "$", "string")
    exact = {(r.log_date, r.event_name): (r.n, r.u) for r in ok.groupBy(
        "log_date", F.col("verdict").alias("event_name")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct(user).alias("u")).collect()}
    got = {(r.log_date, r.event_name): (r.n_rows, r.n_users_est)
           for r in logs.approx_distinct_users_per_day(spark, path).collect()}
    assert set(got) == set(exact)
    for k, (n, u) in exact.items():
        assert got[k][0] == n
        assert got[k][1] == u if u < 100 else abs(got[k][1] - u) <= 0.05 * u
