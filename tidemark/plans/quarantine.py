"""Loading quarantined lines that fit once the schemas have grown, without redelivery.

A reload has a name and a folder of its own in the warehouse, and takes steps that can be repeated:

1. judge every quarantined line by the new schemas and keep the outcome in the folder;
2. keep a copy of the table partitions that get new rows, then replace them by that copy and
   the recovered rows;
3. replace the quarantine folders that lose lines by what is left of them;
4. mark the reload as done.

Each step works from what an earlier one has written to its end, never from what it replaces
itself. So a reload that was stopped anywhere is simply run again, and a finished one
changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import validate as V
from tidemark.operators.registry import Registry
from tidemark.plans import ingest, logs
from tidemark.plans.ingest import Warehouse
from tidemark.session import is_written
from tidemark.sinks import staging
from tidemark.sources import tables

JUDGED_SCHEMA = "line_id bigint, line string, verdict string, part_dt string, was string"


def judged_lines(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    """The lines that reload ``name`` found in the quarantine: ``was`` and new ``verdict``."""
    return spark.read.schema(JUDGED_SCHEMA).parquet(_folder(wh, name, "lines"))


def _folder(wh: Warehouse, name: str, part: str) -> str:
    return f"{wh.root}/reloads/{staging.check_date(name)}/{part}"


def reload_lines(spark: SparkSession, wh: Warehouse, registry: Registry, name: str,
                 on_step: Callable[[str], None] = lambda step: None) -> None:
    """Move the quarantined lines that fit the schemas of ``registry`` into the event tables.

    ``registry`` may have fields that the tables lack; rows loaded before get null there and stay
    as they are. ``name`` tells this reload from others, also when it is run again.
    ``on_step`` is called after each step, for progress reporting.
    """
    target = wh.tables(spark, registry)
    for event in registry.names:
        target.add_new_fields(event)
    if is_written(spark, _folder(wh, name, "done")):
        return
    if not is_written(spark, _folder(wh, name, "lines")):
        rejected = staging.read_quarantine(spark, wh.staging).withColumnRenamed("verdict", "was")
        V.classify(rejected, registry).hint("rebalance", "verdict", "part_dt").write.mode("overwrite").options(
            **staging.LINE_FILES).partitionBy("verdict", "part_dt", "was").parquet(_folder(wh, name, "lines"))
    on_step("judged")

    judged = judged_lines(spark, wh, name)
    fits = F.col("verdict").isin(registry.names)
    # One row for each event, date and error code, read from folder names.
    moves = judged.where(fits).select("verdict", "part_dt", "was").distinct().collect()
    for event in sorted({m["verdict"] for m in moves}):
        dates = sorted({m["part_dt"] for m in moves if m["verdict"] == event})
        before = _folder(wh, name, f"before/{event}")
        if not is_written(spark, before):
            target.read(event).where(F.col("part_dt").isin(dates)).write.mode("overwrite").parquet(before)
        recovered = judged.where((F.col("verdict") == event) & F.col("part_dt").isin(dates))
        stored = spark.read.schema(registry.table_struct(event)).parquet(before)
        target.overwrite_partitions(event, stored.unionByName(
            V.typed_from_lines(recovered, registry, event, keep=("part_dt",))))
        on_step(f"loaded {event}")

    for date, was in sorted({(m["part_dt"], m["was"]) for m in moves}):
        left = judged.where(~fits & (F.col("part_dt") == date) & (F.col("was") == was))
        left.select("line_id", "line").write.mode("overwrite").options(**staging.LINE_FILES).parquet(
            f"{wh.staging}/part_dt={date}/verdict={was}")
        on_step(f"cleared {date}")
    spark.range(1).write.mode("overwrite").parquet(_folder(wh, name, "done"))


def reload_summary(spark: SparkSession, wh: Warehouse, registry: Registry, name: str) -> DataFrame:
    """(event_name, part_dt, n_rows, n_recovered) of every partition with rows."""
    recovered = judged_lines(spark, wh, name).where(F.col("verdict").isin(registry.names)).groupBy(
        F.col("verdict").alias("event_name"), "part_dt").agg(F.count("*").alias("n_recovered"))
    return ingest.table_summary(spark, registry, wh).join(recovered, ["event_name", "part_dt"], "left").select(
        "event_name", "part_dt", "n_rows", F.coalesce("n_recovered", F.lit(0)).alias("n_recovered"))


def reload_quarantine(spark: SparkSession, data_dir: str, field: str = "sdk_ver", type: str = "string",
                      root: str | None = None) -> DataFrame:
    """After a client update has added ``field`` to every event: backfill under the old schemas,
    then extend them and load the quarantined lines that fit now."""
    wh = ingest.new_warehouse(spark, root)
    registry = logs.registry(spark, data_dir)
    ingest.backfill(spark, tables.game_log_lines(spark, data_dir), registry, wh)
    grown = registry.with_field(field, type)
    reload_lines(spark, wh, grown, f"new-{field}")
    return reload_summary(spark, wh, grown, f"new-{field}")
