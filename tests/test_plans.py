"""Plan shape: no Python evaluation, no shuffle in validation, exact placement."""

import os
import re

import pytest

from tidemark.operators import validate as V
from tidemark.plans import dns, logs, recharge, words
from tidemark.session import fresh_dir

JOBS = [logs.classify_records, logs.verdict_counts_by_date, logs.unknown_keys_report,
        logs.late_event_rows, logs.scan_json_with_schema, dns.distinct_count_by_key,
        dns.skew_tiered_agg, dns.top_prefixes_per_target, dns.key_skew_profile,
        dns.approx_hot_keys, words.word_count, words.top_words, words.approx_word_top_k]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "odd")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_classification_has_no_exchange(spark, data_root):
    path = os.path.join(data_root, "odd")
    lines = spark.read.parquet(f"{path}/game_log_lines.parquet")
    plan = _plan(V.classify(lines, logs.registry(spark, path)))
    assert "Exchange" not in plan
    assert plan.count("parseJson") == 1


def test_sticky_partitions_equal_stored_buckets(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    store_dir = fresh_dir(spark, "sticky-plan-test")
    seen = {r.target_ip: r.partition_id for r in dns.repartition_sticky(spark, path, store_dir=store_dir).collect()}
    stored = {r.key: r.bucket for r in spark.read.parquet(store_dir).collect()}
    assert seen and all(seen[k] == stored[k] for k in seen)
    again = {r.target_ip: r.partition_id for r in dns.repartition_sticky(spark, path, store_dir=store_dir).collect()}
    assert again == seen
    assert spark.read.parquet(store_dir).count() == len(stored)
    with pytest.raises(ValueError):
        dns.repartition_sticky(spark, path, n=5, store_dir=store_dir)


def test_isolated_branches_scan_the_input_once(spark, data_root):
    df = dns.skew_isolated_agg(spark, os.path.join(data_root, "sf0.01"))
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    # The watch list is a table of its own; the lines are read once.
    assert len(re.findall(r"FileScan parquet \[[^\]]*\bline#", final)) == 1
    assert "ReusedExchange" in final


def test_loads_read_the_rows_of_their_own_date(spark, data_root):
    typed = recharge.typed_deliveries(spark, os.path.join(data_root, "sf0.001"))
    one = typed.where("log_date = '2026-10-04' and attempt = 2")
    files = {r.f for r in one.select("_metadata.file_path").selectExpr("file_path as f").distinct().collect()}
    assert files and all("log_date=2026-10-04/attempt=2/" in f for f in files)
    assert "PartitionFilters: [isnotnull(log_date" in _plan(one)
