"""Loading scenarios for one event table (``role_recharge`` by default).

The accepted, typed rows of every delivery are computed once and stored by date and
attempt; each scenario then replays its sequence of partition loads from there, so the
raw lines are parsed a single time and every load reads the rows of its own date only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import validate as V
from tidemark.plans import ingest, logs
from tidemark.session import conf_override, fresh_dir
from tidemark.sinks import staging
from tidemark.sinks.staging import check_date
from tidemark.sinks.tables import LEGACY_PARQUET_CONF
from tidemark.sources import tables

EVENT = "role_recharge"


def typed_deliveries(spark: SparkSession, data_dir: str, event: str = EVENT) -> DataFrame:
    """(typed columns..., log_date, attempt) of every accepted ``event`` line, stored in a
    folder for each delivery: filters on log_date and attempt open no other."""
    reg = logs.registry(spark, data_dir)
    ok = logs.classified(spark, data_dir, keep_object=True).where(F.col("verdict") == event)
    path = fresh_dir(spark, "typed")
    ok.select(*V.typed_columns(reg, event), "log_date", "attempt").hint("rebalance", "log_date", "attempt").write.partitionBy(
        "log_date", "attempt").parquet(path)
    schema = reg.struct(event).add("log_date", "string").add("attempt", "integer")
    return spark.read.schema(schema).parquet(path)


def _latest(typed: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Rows of each date's highest attempt, judged over all delivered lines (a later
    attempt without any row of this event still replaces the earlier one)."""
    return logs.latest_deliveries(typed, logs.latest_attempts(all_lines))


def _dates(df: DataFrame) -> list[str]:
    return [r["log_date"] for r in df.select("log_date").distinct().orderBy("log_date").collect()]


def _delivery_dates(all_lines: DataFrame, attempt: int | None = None) -> list[str]:
    src = all_lines if attempt is None else all_lines.where(F.col("attempt") == attempt)
    return _dates(src)


def _fields(spark: SparkSession, data_dir: str, event: str = EVENT) -> list[str]:
    return [f.name for f in logs.registry(spark, data_dir).fields(event)]


def _summary(df: DataFrame) -> DataFrame:
    return df.groupBy("part_dt").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("event_time").cast("bigint")).alias("sum_event_time"),
    )


def sink_create_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """From no table, load each date's latest delivery in date order; the first load
    creates the table. Returns rows and amount total per partition."""
    wh = ingest.new_warehouse(spark, root)
    reg = logs.registry(spark, data_dir)
    target = wh.tables(spark, reg)
    all_lines = tables.game_log_lines(spark, data_dir)
    typed = _latest(typed_deliveries(spark, data_dir), all_lines)
    cols = _fields(spark, data_dir)
    for day in _delivery_dates(all_lines):
        target.overwrite_partition(EVENT, day, typed.where(F.col("log_date") == day).select(*cols))
    return target.read(EVENT).groupBy("part_dt").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("recharge_amount").cast("decimal(20,2)").alias("sum_amount"),
    )


def sink_overwrite_partition(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load attempt 1 of every date, then reload the dates that have attempt 2."""
    wh = ingest.new_warehouse(spark, root)
    target = wh.tables(spark, logs.registry(spark, data_dir))
    typed = typed_deliveries(spark, data_dir)
    all_lines = tables.game_log_lines(spark, data_dir)
    cols = _fields(spark, data_dir)
    for attempt in (1, 2):
        for day in _delivery_dates(all_lines, attempt):
            rows = typed.where((F.col("log_date") == day) & (F.col("attempt") == attempt))
            target.overwrite_partition(EVENT, day, rows.select(*cols))
    return _summary(target.read(EVENT))


def sink_append_partition(spark: SparkSession, data_dir: str, date: str | None = None,
                          root: str | None = None) -> DataFrame:
    """Load attempt 1 of every date, then append attempt 1 of ``date`` (default: earliest) again."""
    wh = ingest.new_warehouse(spark, root)
    target = wh.tables(spark, logs.registry(spark, data_dir))
    typed = typed_deliveries(spark, data_dir)
    all_lines = tables.game_log_lines(spark, data_dir)
    cols = _fields(spark, data_dir)
    days = _delivery_dates(all_lines, 1)
    date = check_date(date or days[0])
    first = typed.where(F.col("attempt") == 1)
    for day in days:
        target.overwrite_partition(EVENT, day, first.where(F.col("log_date") == day).select(*cols))
    target.append_partition(EVENT, date, first.where(F.col("log_date") == date).select(*cols))
    return _summary(target.read(EVENT))


def sink_legacy_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each date's latest typed rows in the Hive-compatible Parquet layout
    (decimals as fixed-length bytes), partitioned by part_dt, and read them back."""
    out_dir = out_dir or fresh_dir(spark, "legacy-parquet")
    cols = _fields(spark, data_dir)
    typed = _latest(typed_deliveries(spark, data_dir), tables.game_log_lines(spark, data_dir))
    rows = typed.select(*cols, F.col("log_date").alias("part_dt"))
    with conf_override(spark, {LEGACY_PARQUET_CONF: "true"}):
        rows.write.mode("errorifexists").partitionBy("part_dt").parquet(out_dir)
    schema = logs.registry(spark, data_dir).table_struct(EVENT)
    return spark.read.schema(schema).parquet(out_dir)


def load_recharge_partition(spark: SparkSession, data_dir: str, date: str | None = None,
                            root: str | None = None) -> DataFrame:
    """Load date D's latest role_recharge lines into partition D in the legacy layout
    and return the partition read back."""
    all_lines = tables.game_log_lines(spark, data_dir)
    date = check_date(date or ingest.earliest_date(all_lines))
    wh = ingest.new_warehouse(spark, root)
    reg = logs.registry(spark, data_dir)
    lines, _ = ingest.delivery(all_lines, date)
    ok = V.classify(lines, reg, keep_object=True).where(F.col("verdict") == EVENT)
    target = wh.tables(spark, reg)
    target.overwrite_partition(EVENT, date, ok.select(*V.typed_columns(reg, EVENT)), legacy=True)
    return target.read(EVENT).where(F.col("part_dt") == date)


def json_strings_to_table(spark: SparkSession, data_dir: str, date: str | None = None,
                          root: str | None = None) -> DataFrame:
    """Type date D's accepted role_recharge JSON strings under the registered schema,
    binding by key name, save them as partition D and return it read back."""
    all_lines = tables.game_log_lines(spark, data_dir)
    date = check_date(date or ingest.earliest_date(all_lines))
    wh = ingest.new_warehouse(spark, root)
    reg = logs.registry(spark, data_dir)
    lines, _ = ingest.delivery(all_lines, date)
    ok = V.classify(lines, reg).where(F.col("verdict") == EVENT)
    typed = ok.select(F.from_json("line", reg.struct(EVENT)).alias("_r")).select("_r.*")
    target = wh.tables(spark, reg)
    target.overwrite_partition(EVENT, date, typed)
    return target.read(EVENT).where(F.col("part_dt") == date)


# Staging scenarios.

def sink_route_by_key(spark: SparkSession, data_dir: str, date: str | None = None,
                      root: str | None = None) -> DataFrame:
    """Stage date D's latest delivery, one output per verdict, and read it back."""
    all_lines = tables.game_log_lines(spark, data_dir)
    date = check_date(date or ingest.earliest_date(all_lines))
    wh = ingest.new_warehouse(spark, root)
    lines, _ = ingest.delivery(all_lines, date)
    ingest.stage_delivery(lines, logs.registry(spark, data_dir), wh, date)
    return staging.read_staged(spark, wh.staging).select("part_dt", "verdict", "line")


def sink_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stage every date's latest delivery and read back the quarantine only."""
    root = root or fresh_dir(spark, "staging")
    staging.stage_all(logs.classified(spark, data_dir, latest_only=True), root)
    return staging.read_quarantine(spark, root).select("part_dt", "verdict", "line")


def sink_rerun_replace(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stage every delivery in (date, attempt) order; a rerun replaces its date. Returns
    staged line counts per (part_dt, verdict)."""
    wh = ingest.new_warehouse(spark, root)
    reg = logs.registry(spark, data_dir)
    all_lines = tables.game_log_lines(spark, data_dir)
    todo = ingest.deliveries(all_lines)
    landed = ingest.land_deliveries(all_lines, todo, fresh_dir(spark, "landing"))
    for date, attempt in todo:
        lines = landed.where((F.col("log_date") == date) & (F.col("attempt") == attempt))
        ingest.stage_delivery(lines, reg, wh, date)
    return staging.read_staged(spark, wh.staging).groupBy("part_dt", "verdict").agg(
        F.count(F.lit(1)).alias("n")
    )
