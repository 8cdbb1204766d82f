"""Property tests: random inputs, one Spark job per generated batch."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.tokens import tokens
from tidemark.operators import aggregate as agg
from tidemark.operators import dns as dns_ops
from tidemark.operators import skew

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def split_like_java(s: str, sep: str) -> list[str]:
    """``String.split`` with a one-character literal separator: trailing empties dropped,
    and a string without the separator is returned whole."""
    if sep not in s:
        return [s]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


texts = st.lists(st.text(alphabet=" a\tb 　,.\n", max_size=12), min_size=1, max_size=40)


@SETTINGS
@given(texts)
def test_tokens_match_java_split(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, text string")
    got = dict(df.select("i", tokens(F.col("text")).alias("t")).collect())
    for i, t in enumerate(batch):
        assert got[i] == split_like_java(t, " "), repr(t)


@SETTINGS
@given(texts)
def test_dns_fields_match_java_split(spark, batch):
    df = spark.createDataFrame([(i, "d", t) for i, t in enumerate(batch)], "req_id long, log_date string, line string")
    got = {r.req_id: (r.client_ip, r.target_ip, r.n_fields) for r in dns_ops.parse_lines(df).collect()}
    for i, t in enumerate(batch):
        parts = split_like_java(t, ",")
        want_client = parts[0] if parts else None
        want_target = parts[3] if len(parts) >= 4 else None
        assert got[i][:2] == (want_client, want_target), repr(t)
        assert got[i][2] == len(parts), repr(t)


rows = st.lists(st.tuples(st.sampled_from(["t1", "t-2", "t,3", "t4"]), st.sampled_from(["p1", "p2", "p3", "p 4", ""])),
                min_size=1, max_size=200)


@SETTINGS
@given(rows, st.sets(st.sampled_from(["t1", "t-2", "t,3", "t4"])), st.integers(1, 40), st.integers(1, 9))
def test_skew_strategies_agree(spark, data, hot, n1, n2):
    pairs = spark.createDataFrame(
        [(i, t, p, t in hot) for i, (t, p) in enumerate(data)],
        "req_id long, target_ip string, client_prefix string, is_hot boolean")
    exact = {tuple(r) for r in agg.distinct_count(agg.histogram(pairs)).collect()}
    for result in (skew.plain_agg(pairs, 3), skew.salted_agg(pairs, n1, 2),
                   skew.tiered_agg(pairs, (n1, n2), 5)):
        assert {tuple(r) for r in result.collect()} == exact
