"""Daily game-log ingestion: classify, stage, quarantine and load event tables.

One daily load of a delivery (date D, attempt A):

1. refuse D unless it matches ``[A-Za-z0-9_-]+``, before anything is written;
2. classify the delivery's lines (one parse per line, no shuffle);
3. stage every line verbatim under ``staging/part_dt=D/verdict=V`` in one write,
   replacing whatever was staged for D before; error verdicts are the quarantine;
4. load each registered event's staged lines into partition D of its table, the
   six loads running as concurrent Spark jobs; an event with no lines empties its
   partition; a failed load does not stop the others;
5. report one row per registered event and per error code present, then raise if
   any load failed.

Session settings are left as found. A backfill runs the daily load over every
delivery in (date, attempt) order and records each finished delivery in a ledger,
so a restarted backfill skips finished deliveries and redoes an unfinished one from
scratch; because every load replaces whole partitions, no partition ever mixes two
deliveries.
"""

from __future__ import annotations

import hashlib
import logging
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import validate as V
from tidemark.operators.registry import Registry
from tidemark.plans import logs
from tidemark.session import fresh_dir, remove_dir
from tidemark.sinks import staging
from tidemark.sinks.staging import check_date
from tidemark.sinks.tables import EventTables
from tidemark.sources import tables
from tidemark.sources.text import read_lines

log = logging.getLogger(__name__)

REPORT_SCHEMA = T.StructType([
    T.StructField("part_dt", T.StringType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("loaded", T.BooleanType()),
])


class LoadError(RuntimeError):
    """Some event tables failed to load; the others were loaded."""

    def __init__(self, failures: dict[str, BaseException], report: list[tuple]):
        names = ", ".join(sorted(failures))
        super().__init__(f"failed to load event tables: {names}")
        self.failures = failures
        self.report = report


@dataclass
class Warehouse:
    """Where one ingestion deployment keeps its staging area, tables and ledger.

    ``fresh`` marks a warehouse whose folder was made in this run: its tables have
    no earlier partitions to adopt.
    """

    root: str
    database: str
    fresh: bool = False
    _tables: dict = field(default_factory=dict, repr=False)

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    def tables(self, spark: SparkSession, registry: Registry) -> EventTables:
        """The warehouse's event tables (one handle per registry, kept for reuse)."""
        key = id(registry)
        if key not in self._tables:
            self._tables[key] = (registry, EventTables(spark, registry, self.database, f"{self.root}/tables",
                                                       adopt_existing=not self.fresh))
        return self._tables[key][1]


def new_warehouse(spark: SparkSession, root: str | None = None, database: str | None = None) -> Warehouse:
    """A warehouse under ``root`` (a fresh folder below the checkpoint root when None).

    Unless named, its database is called after a hash of the whole root, so no two
    warehouses share one.
    """
    fresh = root is None
    root = (root or fresh_dir(spark, "warehouse")).rstrip("/")
    database = database or "tidemark_" + hashlib.sha256(root.encode()).hexdigest()[:20]
    return Warehouse(root, database, fresh=fresh)


def delivery(all_lines: DataFrame, date: str, attempt: int | None = None) -> tuple[DataFrame, int]:
    """The lines of one delivery; without ``attempt``, the date's highest attempt."""
    check_date(date)
    of_date = all_lines.where(F.col("log_date") == date)
    if attempt is None:
        top = of_date.agg(F.max("attempt").alias("a")).collect()[0]["a"]
        attempt = int(top) if top is not None else 1
    return of_date.where(F.col("attempt") == attempt), attempt


def stage_delivery(lines: DataFrame, registry: Registry, wh: Warehouse, date: str) -> dict[str, int]:
    """Classify one delivery by the schemas valid on its date and stage it; return the staged
    line count per verdict.

    The counts are read back from the staged folder (only its partition column, so
    only file metadata is read). Counting while writing would be cheaper but is not
    safe: a stage re-run after a lost executor would count its lines again.
    """
    staging.stage_date(V.classify(lines, registry.on(date)), wh.staging, date)
    staged = staging.read_staged(lines.sparkSession, f"{wh.staging}/part_dt={date}")
    # One row for each event and error code.
    return {r["verdict"]: int(r["count"]) for r in staged.groupBy("verdict").count().collect()}


def load_event(spark: SparkSession, registry: Registry, wh: Warehouse, event: str, date: str,
               mode: str = "overwrite", legacy: bool = False, present: bool = True) -> float:
    """Load event's staged lines of ``date`` into its table partition; return seconds taken.

    ``present=False`` says the delivery had no line of this event: the partition is
    then replaced by nothing, which empties it.
    """
    start = time.monotonic()
    staged = staging.read_staged_folder(spark, wh.staging, date, event, present)
    rows = V.typed_from_lines(staged, registry, event)
    target = wh.tables(spark, registry)
    if mode == "overwrite":
        target.overwrite_partition(event, date, rows, legacy=legacy)
    else:
        target.append_partition(event, date, rows, legacy=legacy)
    return time.monotonic() - start


def load_fan_out(spark: SparkSession, registry: Registry, wh: Warehouse, date: str,
                 counts: dict[str, int], max_parallel: int = 6,
                 timings: dict[str, float] | None = None) -> dict[str, BaseException]:
    """Load every registered event's staged lines of ``date``; return the failures.

    ``counts`` are the staged line counts per verdict (from :func:`stage_delivery`).

    Table creation is serialized (catalog changes), the loads then run as
    concurrent jobs. Each outcome and load time is logged, and load times are
    added to ``timings`` when given.
    """
    target = wh.tables(spark, registry)
    failures: dict[str, BaseException] = {}
    for event in registry.names:
        try:
            target.ensure(event)
        except Exception as exc:  # reported below; the other tables still load
            failures[event] = exc
    pending = [e for e in registry.names if e not in failures]

    def run(event: str) -> tuple[str, float | BaseException]:
        try:
            return event, load_event(spark, registry, wh, event, date,
                                     present=counts.get(event, 0) > 0)
        except Exception as exc:  # reported below; the other tables still load
            return event, exc

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(pending) or 1))) as pool:
        for event, outcome in pool.map(run, pending):
            if isinstance(outcome, BaseException):
                failures[event] = outcome
                log.error("load of %s for %s failed: %s", event, date, outcome)
            else:
                log.info("loaded %s for %s in %.1f s", event, date, outcome)
                if timings is not None:
                    timings[event] = outcome
    return failures


def daily_load(spark: SparkSession, all_lines: DataFrame, registry: Registry, wh: Warehouse,
               date: str, attempt: int | None = None) -> list[tuple]:
    """Run the daily load of one delivery; return the report rows (raises LoadError)."""
    lines, attempt = delivery(all_lines, date, attempt)
    return load_lines(spark, lines, registry, wh, date)


def load_lines(spark: SparkSession, lines: DataFrame, registry: Registry, wh: Warehouse,
               date: str) -> list[tuple]:
    """Stage, quarantine and load ``lines`` (line_id, line) as the delivery of ``date``."""
    check_date(date)
    V.check_registry(registry)
    counts = stage_delivery(lines, registry, wh, date)
    failures = load_fan_out(spark, registry, wh, date, counts)
    report = [(date, e, counts.get(e, 0), True) for e in registry.names]
    report += [(date, v, n, False) for v, n in sorted(counts.items()) if v not in registry.events]
    if failures:
        raise LoadError(failures, report)
    return report


def report_frame(spark: SparkSession, report: list[tuple]) -> DataFrame:
    """The daily-load report rows as a DataFrame."""
    return spark.createDataFrame(report, REPORT_SCHEMA)


def ingest_daily_logs(spark: SparkSession, data_dir: str, date: str | None = None,
                      attempt: int | None = None, root: str | None = None) -> DataFrame:
    """The daily load of one delivery (default: the earliest date, its highest attempt)."""
    all_lines = tables.game_log_lines(spark, data_dir)
    date = date or earliest_date(all_lines)
    wh = new_warehouse(spark, root)
    registry = logs.registry(spark, data_dir)
    return report_frame(spark, daily_load(spark, all_lines, registry, wh, date, attempt))


def earliest_date(all_lines: DataFrame) -> str:
    """The earliest delivered log date."""
    return all_lines.agg(F.min("log_date").alias("d")).collect()[0]["d"]


def deliveries(all_lines: DataFrame) -> list[tuple[str, int]]:
    """All (log_date, attempt) deliveries in ascending order: one per day and redelivery."""
    rows = all_lines.select("log_date", "attempt").distinct().collect()
    return sorted((r["log_date"], int(r["attempt"])) for r in rows)


# Backfill with a durable ledger.

LEDGER_SCHEMA = "log_date string, attempt int, finished_at timestamp"


def finished(spark: SparkSession, wh: Warehouse) -> set[tuple[str, int]]:
    """Deliveries the ledger lists as finished (none when there is no ledger yet)."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.schema(LEDGER_SCHEMA).parquet(wh.ledger).schema
    except AnalysisException:
        return set()
    rows = spark.read.schema(LEDGER_SCHEMA).parquet(wh.ledger).select("log_date", "attempt").distinct().collect()
    return {(r["log_date"], int(r["attempt"])) for r in rows}


def record_finished(spark: SparkSession, wh: Warehouse, date: str, attempt: int) -> None:
    """Append one row to the ledger; a delivery counts as finished once it is there."""
    spark.range(1).select(
        F.lit(date).alias("log_date"), F.lit(attempt).cast("int").alias("attempt"),
        F.current_timestamp().alias("finished_at"),
    ).write.mode("append").parquet(wh.ledger)


LANDED_SCHEMA = "line_id bigint, line string, log_date string, attempt int"


def land_deliveries(all_lines: DataFrame, todo: list[tuple[str, int]], path: str) -> DataFrame:
    """Write the lines of the deliveries ``todo`` once into ``path``, by date and attempt.

    A backfill then reads each delivery's own folder (partition pruning) instead of
    filtering the whole input once per delivery.
    """
    spark = all_lines.sparkSession
    wanted = F.broadcast(spark.createDataFrame(todo, "log_date string, attempt int"))
    (
        all_lines.select("line_id", "line", "log_date", "attempt")
        .join(wanted, ["log_date", "attempt"], "left_semi")
        .hint("rebalance", "log_date", "attempt")
        .write.options(**staging.LINE_FILES)
        .partitionBy("log_date", "attempt")
        .parquet(path)
    )
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


def backfill(spark: SparkSession, all_lines: DataFrame, registry: Registry, wh: Warehouse,
             on_step: Callable[[str, str, int], None] | None = None) -> None:
    """Load every delivery in (date, attempt) order, skipping those the ledger lists.

    Each run lands just the deliveries that are still to do, in a folder of its own that
    it removes at the end, so what arrived since an earlier run is never missed.
    ``on_step(step, date, attempt)`` is called after staging and after the loads of
    each delivery, before it is recorded as finished (for progress reporting).
    """
    done = finished(spark, wh)
    todo = [(check_date(date), attempt) for date, attempt in deliveries(all_lines) if (date, attempt) not in done]
    if not todo:
        return
    landing = f"{wh.root}/landing-{uuid.uuid4().hex}"
    try:
        landed = land_deliveries(all_lines, todo, landing)
        for date, attempt in todo:
            lines = landed.where((F.col("log_date") == date) & (F.col("attempt") == attempt))
            counts = stage_delivery(lines, registry, wh, date)
            if on_step:
                on_step("staged", date, attempt)
            failures = load_fan_out(spark, registry, wh, date, counts)
            if failures:
                report = [(date, e, counts.get(e, 0), True) for e in registry.names]
                raise LoadError(failures, report)
            if on_step:
                on_step("loaded", date, attempt)
            record_finished(spark, wh, date, attempt)
    finally:
        remove_dir(spark, landing)


def ingest_log_folder(spark: SparkSession, folder: str, date: str, registry: Registry,
                      wh: Warehouse) -> list[tuple]:
    """The daily load of a folder of log files: every line below it is delivered for ``date``."""
    check_date(date)
    lines = read_lines(spark, folder, line_sep=None).withColumn("line_id", F.monotonically_increasing_id())
    return load_lines(spark, lines, registry, wh, date)


def stored_counts(spark: SparkSession, registry: Registry, wh: Warehouse) -> DataFrame:
    """(part_dt, verdict, n, loaded): rows in each event table's partitions and quarantined
    lines by date and error code."""
    loaded = table_summary(spark, registry, wh).select(
        "part_dt", F.col("event_name").alias("verdict"), F.col("n_rows").alias("n"), F.lit(True).alias("loaded"))
    staged = staging.read_staged(spark, wh.staging).where(~F.col("verdict").isin(registry.names))
    rejected = staged.groupBy("part_dt", "verdict").agg(F.count(F.lit(1)).alias("n"))
    return loaded.unionByName(rejected.withColumn("loaded", F.lit(False)))


def table_summary(spark: SparkSession, registry: Registry, wh: Warehouse) -> DataFrame:
    """(event_name, part_dt, n_rows, sum_event_time) for every non-empty partition."""
    target = wh.tables(spark, registry)
    parts = []
    for event in registry.names:
        if not target.exists(event):
            continue
        parts.append(
            target.read(event).groupBy("part_dt").agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.sum(F.col("event_time").cast("bigint")).alias("sum_event_time"),
            ).select(F.lit(event).alias("event_name"), "part_dt", "n_rows", "sum_event_time")
        )
    if not parts:
        return spark.createDataFrame([], "event_name string, part_dt string, n_rows bigint, sum_event_time bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def replay_log_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Backfill every delivery from no tables and report the final table contents."""
    wh = new_warehouse(spark, root)
    registry = logs.registry(spark, data_dir)
    backfill(spark, tables.game_log_lines(spark, data_dir), registry, wh)
    return table_summary(spark, registry, wh)


def replay_by_date(spark: SparkSession, all_lines: DataFrame, registry: Registry, field: str,
                   root: str | None = None) -> DataFrame:
    """Backfill under schemas that change from a date on, and report what each date holds.

    (part_dt, verdict, n, n_<field>, sum_event_time): stored rows of each event, those with a
    value in ``field``, a column that only some versions know, and rejected lines by error code.
    """
    wh = new_warehouse(spark, root)
    backfill(spark, all_lines, registry, wh)
    target = wh.tables(spark, registry)
    given = f"n_{field}"
    found = staging.read_quarantine(spark, wh.staging).groupBy("part_dt", "verdict").agg(
        F.count("*").alias("n"), F.lit(0).cast("long").alias(given), F.lit(None).cast("long").alias("sum_event_time"))
    for event in registry.names:
        found = found.unionByName(target.read(event).groupBy("part_dt", F.lit(event).alias("verdict")).agg(
            F.count("*").alias("n"), F.count(field).alias(given), F.sum(F.col("event_time").cast("long")).alias("sum_event_time")))
    return found


def event_table_daily_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """After a full backfill: rows and distinct users per event table and date."""
    wh = new_warehouse(spark, root)
    registry = logs.registry(spark, data_dir)
    backfill(spark, tables.game_log_lines(spark, data_dir), registry, wh)
    target = wh.tables(spark, registry)
    parts = [
        target.read(e).groupBy("part_dt").agg(
            F.count(F.lit(1)).alias("n_rows"), F.countDistinct("user_id").alias("n_users")
        ).select(F.lit(e).alias("event_name"), "part_dt", "n_rows", "n_users")
        for e in registry.names if target.exists(e)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_fan_out_report(spark: SparkSession, data_dir: str, date: str | None = None,
                        root: str | None = None) -> DataFrame:
    """Stage one delivery (the date's highest attempt), fan the loads out, and report
    per registered event the rows and event-time sum now in partition D."""
    all_lines = tables.game_log_lines(spark, data_dir)
    date = date or earliest_date(all_lines)
    wh = new_warehouse(spark, root)
    registry = logs.registry(spark, data_dir)
    lines, _ = delivery(all_lines, date)
    counts = stage_delivery(lines, registry, wh, date)
    failures = load_fan_out(spark, registry, wh, date, counts)
    if failures:
        raise LoadError(failures, [])
    summary = table_summary(spark, registry, wh).where(F.col("part_dt") == date)
    events = spark.createDataFrame([(e,) for e in registry.names], "event_name string")
    return events.join(summary, "event_name", "left").select(
        "event_name",
        F.lit(date).alias("part_dt"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("sum_event_time", F.lit(0)).cast("bigint").alias("sum_event_time"),
    )
