"""Inputs that are easy to get wrong: later deliveries, shared names, odd times and paths."""

import os
import time
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tidemark.functions.net import fields
from tidemark.functions.tokens import tokens
from tidemark.operators.sketches import approx_distinct
from tidemark.plans import dns, ingest, logs
from tidemark.session import fresh_dir
from tidemark.sinks.staging import check_date
from tidemark.sources import tables
from tidemark.sources.text import read_lines


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_finished_warehouse_loads_new_dates_and_attempts(spark, folder):
    lines, registry = tables.game_log_lines(spark, folder), logs.registry(spark, folder)
    kept = lines.where(F.col("log_date").isin("2026-10-01", "2026-10-02", "2026-10-04"))
    wh, other = ingest.new_warehouse(spark), ingest.new_warehouse(spark)
    for part in ("log_date = '2026-10-01'", "attempt = 1", "true"):
        ingest.backfill(spark, kept.where(part), registry, wh)
    ingest.backfill(spark, kept, registry, other)
    got = _rows(ingest.table_summary(spark, registry, wh))
    assert got == _rows(ingest.table_summary(spark, registry, other))
    assert {r[1] for r in got} == {"2026-10-01", "2026-10-02", "2026-10-04"}


def test_warehouses_with_the_same_ending_have_their_own_database(spark):
    roots = ["/a/logs-prod", "/b/stats-prod", "s3a://bucket/wh"]
    names = [ingest.new_warehouse(spark, r).database for r in roots]
    assert len(set(names)) == 3 and all(n.replace("_", "").isalnum() for n in names)


def test_event_times_are_compared_in_utc(spark, folder):
    """The events are made up: one on time, one early, one late and one in microseconds."""
    day = date(2026, 10, 1)
    start = (day - date(1970, 1, 1)) // timedelta(seconds=1)
    registry = logs.registry(spark, folder)
    event = registry.names[0]
    value = {"string": '"x"', "int": "1", "long": "1"}
    out = fresh_dir(spark, "events")
    rows = []
    for i, t in enumerate([start, start - 1, start + 86400, start * 1_000_000]):
        parts = {f.name: value.get(f.type, "1.5") for f in registry.fields(event)}
        parts |= {"event_name": f'"{event}"', "event_time": str(t)}
        rows.append((i, str(day), 1, "f", i, "{" + ", ".join(f'"{k}": {v}' for k, v in parts.items()) + "}"))
    spark.createDataFrame(rows, tables.game_log_lines(spark, folder).schema).write.parquet(f"{out}/game_log_lines.parquet")
    tables.schema_registry(spark, folder).write.parquet(f"{out}/schema_registry.parquet")
    accepted = logs.filter_accepted(spark, out).count()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [r[2:] for r in _rows(logs.late_event_rows(spark, out))]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sum(r[0] for r in got) == accepted
    assert [r[1] for r in got] == [1] and got[0][2] == accepted - 2


def test_long_runs_of_separators_take_linear_time(spark):
    df = spark.createDataFrame([(" " * 80_000 + "a", "," * 80_000 + "a")], "t string, l string")
    began = time.monotonic()
    row = df.select(F.size(tokens(F.col("t"))), F.size(fields(F.col("l")))).first()
    assert tuple(row) == (80_001, 80_001) and time.monotonic() - began < 10


def test_sketch_counts_empty_strings(spark):
    df = spark.createDataFrame([("",), ("u1",), (None,)], "u string")
    assert df.agg(approx_distinct("u")).first()[0] == 2.0


def test_dates_with_a_line_end_are_refused():
    with pytest.raises(ValueError):
        check_date("2026-10-01\n")


def test_file_names_are_relative_however_the_folder_is_given(spark):
    root = fresh_dir(spark, "text").removeprefix("file:")
    spark.createDataFrame([("x",)], "value string").coalesce(1).write.text(f"{root}/a b+c")
    names = {read_lines(spark, f"{start}{root}", with_file=True).first().file_name for start in ("", "file:", "file://")}
    assert len(names) == 1 and names.pop().startswith("a b+c/part-")


def test_new_prefixes_add_up_to_all(spark, folder):
    new = dns.new_prefixes_by_date(spark, folder).groupBy("target_ip").agg(F.sum("n_new_prefixes"))
    assert _rows(new) == _rows(dns.distinct_count_by_key(spark, folder).select("target_ip", "n_prefixes"))


def test_keys_are_summed_before_they_are_placed(spark, folder):
    for job in (dns.skew_plain_agg, dns.skew_widened_agg, dns.skew_salted_agg):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        below = plan[plan.index("Exchange") :]
        assert "partial_sum" in below or "partial_count" in below
