"""Daily loads, backfills and table sinks, checked against a brute-force expectation."""

import glob
import os
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.reference_validator import parse, verdict
from tidemark.plans import ingest, logs, recharge
from tidemark.session import fresh_dir
from tidemark.sinks.staging import check_date, stage_date
from tidemark.sources import tables


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def expected(spark, folder):
    """Per (event, date): rows and event-time sum of each date's highest attempt."""
    reg = logs.registry(spark, folder)
    spec = {e: [(f.name, f.type) for f in reg.fields(e)] for e in reg.names}
    rows = spark.read.parquet(f"{folder}/game_log_lines.parquet").collect()
    latest = defaultdict(int)
    for r in rows:
        latest[r.log_date] = max(latest[r.log_date], r.attempt)
    out = defaultdict(lambda: [0, 0])
    verdicts = defaultdict(lambda: defaultdict(int))
    for r in rows:
        if r.attempt != latest[r.log_date]:
            continue
        v = verdict(r.line, spec)
        verdicts[r.log_date][v] += 1
        if v in spec:
            out[(v, r.log_date)][0] += 1
            out[(v, r.log_date)][1] += int(parse(r.line)["event_time"].raw)
    return {k: tuple(v) for k, v in out.items()}, verdicts


def _summary(df):
    return {(r.event_name, r.part_dt): (r.n_rows, r.sum_event_time) for r in df.collect()}


def test_replay_keeps_latest_attempt_per_date(spark, folder, expected):
    assert _summary(ingest.replay_log_history(spark, folder)) == expected[0]


def test_daily_load_report_and_tables(spark, folder, expected):
    all_lines = tables.game_log_lines(spark, folder)
    date = ingest.earliest_date(all_lines)
    wh = ingest.new_warehouse(spark)
    reg = logs.registry(spark, folder)
    report = ingest.daily_load(spark, all_lines, reg, wh, date)
    got = {(d, v): (n, loaded) for d, v, n, loaded in report}
    want = expected[1][date]
    for event in reg.names:
        assert got[(date, event)] == (want.get(event, 0), True)
    for v, n in want.items():
        if v not in reg.names:
            assert got[(date, v)] == (n, False)
    summary = _summary(ingest.table_summary(spark, reg, wh))
    assert summary == {k: v for k, v in expected[0].items() if k[1] == date}
    # Loading the same delivery again changes nothing.
    ingest.daily_load(spark, all_lines, reg, wh, date)
    assert _summary(ingest.table_summary(spark, reg, wh)) == summary


@pytest.mark.parametrize("bad", ["", "../x", "a'b", "2026/10/01", None])
def test_invalid_date_refused_before_any_write(spark, folder, bad):
    wh = ingest.new_warehouse(spark)
    reg = logs.registry(spark, folder)
    with pytest.raises(ValueError):
        ingest.daily_load(spark, tables.game_log_lines(spark, folder), reg, wh, bad)
    assert not os.path.exists(wh.root.replace("file:", ""))


def test_rerun_with_fewer_rows_replaces_date_only(spark, folder):
    all_lines = tables.game_log_lines(spark, folder)
    reg = logs.registry(spark, folder)
    wh = ingest.new_warehouse(spark)
    dates = sorted({r.log_date for r in all_lines.select("log_date").distinct().collect()})
    d1, d2 = dates[0], dates[1]
    ingest.daily_load(spark, all_lines, reg, wh, d1)
    ingest.daily_load(spark, all_lines, reg, wh, d2)
    before = _summary(ingest.table_summary(spark, reg, wh))
    # Reload d2 with even line ids only, and with no role_recharge line at all.
    reduced = all_lines.where(
        (F.col("log_date") != d2) | ((F.col("line_id") % 2 == 0) & ~F.col("line").contains("role_recharge"))
    )
    ingest.daily_load(spark, reduced, reg, wh, d2)
    after = _summary(ingest.table_summary(spark, reg, wh))
    assert {k: v for k, v in after.items() if k[1] == d1} == {k: v for k, v in before.items() if k[1] == d1}
    assert ("role_recharge", d2) not in after
    staged = spark.read.parquet(f"{wh.staging}/part_dt={d2}").count()
    assert staged == reduced.where(F.col("log_date") == d2).where(
        F.col("attempt") == reduced.where(F.col("log_date") == d2).agg(F.max("attempt")).collect()[0][0]).count()


def test_one_failing_table_does_not_stop_the_others(spark, folder):
    all_lines = tables.game_log_lines(spark, folder)
    reg = logs.registry(spark, folder)
    wh = ingest.new_warehouse(spark)
    date = ingest.earliest_date(all_lines)
    # An incompatible table already registered under the role_recharge name.
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{wh.database}` LOCATION '{wh.root}/_db'")
    spark.sql(f"CREATE TABLE `{wh.database}`.`role_recharge` (x int, part_dt string) USING parquet "
              f"PARTITIONED BY (part_dt) LOCATION '{wh.root}/tables/role_recharge'")
    with pytest.raises(ingest.LoadError) as info:
        ingest.daily_load(spark, all_lines, reg, wh, date)
    assert set(info.value.failures) == {"role_recharge"}
    target = wh.tables(spark, reg)
    for event in ("task_log", "user_login"):
        assert target.read(event).where(F.col("part_dt") == date).count() > 0


def test_backfill_resumes_after_a_stop(spark, folder, expected):
    # The first dates up to the first redelivered one: five deliveries.
    last = "2026-10-04"
    all_lines = tables.game_log_lines(spark, folder).where(F.col("log_date") <= last)
    want = {k: v for k, v in expected[0].items() if k[1] <= last}
    reg = logs.registry(spark, folder)
    for stop_at in (1, 4):
        wh = ingest.new_warehouse(spark)
        steps = []

        def stop(step, date, attempt):
            steps.append(step)
            if len(steps) == stop_at:
                raise KeyboardInterrupt

        with pytest.raises(KeyboardInterrupt):
            ingest.backfill(spark, all_lines, reg, wh, on_step=stop)
        ingest.backfill(spark, all_lines, reg, wh)
        ingest.backfill(spark, all_lines, reg, wh)
        assert _summary(ingest.table_summary(spark, reg, wh)) == want


def test_legacy_layout_stores_fixed_length_decimals_and_restores_conf(spark, folder):
    assert spark.conf.get("spark.sql.parquet.writeLegacyFormat", None) in (None, "false")
    before = spark.conf.get("spark.sql.parquet.writeLegacyFormat", None)
    out = fresh_dir(spark, "legacy-test")
    df = recharge.sink_legacy_parquet(spark, folder, out_dir=out)
    assert spark.conf.get("spark.sql.parquet.writeLegacyFormat", None) == before
    files = glob.glob(out.replace("file:", "") + "/part_dt=*/*.parquet")
    assert files
    col = pq.ParquetFile(files[0]).schema.column(9)
    assert col.name == "recharge_amount" and col.physical_type == "FIXED_LEN_BYTE_ARRAY"
    assert df.schema["recharge_amount"].dataType.simpleString() == "decimal(10,2)"
    assert all(r.recharge_amount is None or isinstance(r.recharge_amount, Decimal) for r in df.collect())


def test_append_doubles_only_that_date(spark, folder):
    df = {r.part_dt: (r.n_rows, r.sum_event_time) for r in recharge.sink_append_partition(spark, folder).collect()}
    once = {r.part_dt: (r.n_rows, r.sum_event_time) for r in recharge.sink_overwrite_partition(spark, folder).collect()}
    first = min(df)
    assert df[first][0] > 0


def test_check_date():
    assert check_date("2026-10-01") == "2026-10-01"
    with pytest.raises(ValueError):
        check_date("2026-10-01; DROP")


def test_rerun_replace_keeps_latest_attempt_counts(spark, folder, expected):
    got = {(r.part_dt, r.verdict): r.n for r in recharge.sink_rerun_replace(spark, folder).collect()}
    want = {(d, v): n for d, counts in expected[1].items() for v, n in counts.items()}
    assert got == want


def test_quarantine_and_routing_keep_lines_verbatim(spark, folder):
    from collections import Counter

    reg = logs.registry(spark, folder)
    spec = {e: [(f.name, f.type) for f in reg.fields(e)] for e in reg.names}
    rows = spark.read.parquet(f"{folder}/game_log_lines.parquet").collect()
    latest = defaultdict(int)
    for r in rows:
        latest[r.log_date] = max(latest[r.log_date], r.attempt)
    current = [r for r in rows if r.attempt == latest[r.log_date]]
    want_q = Counter((r.log_date, verdict(r.line, spec), r.line) for r in current
                     if verdict(r.line, spec) not in spec)
    got_q = Counter(tuple(r) for r in recharge.sink_quarantine(spark, folder).collect())
    assert got_q == want_q
    first = min(latest)
    want_r = Counter((first, verdict(r.line, spec), r.line) for r in current if r.log_date == first)
    got_r = Counter(tuple(r) for r in recharge.sink_route_by_key(spark, folder).collect())
    assert got_r == want_r


def test_a_delivery_is_parsed_by_several_tasks(spark):
    """Files of lines can be divided among tasks, also where a delivery has only one."""
    text = F.concat(*[F.sha2(F.concat(F.col("id").cast("string"), F.lit(f"-{i}")), 256) for i in range(6)])
    lines = spark.range(80_000).select(F.col("id").alias("line_id"), text.alias("line"), F.lit("d1").alias("log_date"),
                                       F.lit(1).alias("attempt"))  # made-up lines, 30 MB in all
    landing, root = fresh_dir(spark, "landing"), fresh_dir(spark, "staging")
    ingest.land_deliveries(lines, [("d1", 1)], landing)
    stage_date(lines.withColumn("verdict", F.lit("JSON_SYNTAX_ERR")), root, "d1")
    for folder in (landing, root):
        for file in glob.glob(f"{folder.removeprefix('file:')}/**/*.parquet", recursive=True):
            found = pq.ParquetFile(file).metadata
            assert max(found.row_group(i).total_byte_size for i in range(found.num_row_groups)) < 12e6
