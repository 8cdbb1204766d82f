"""Erasing one user's data from everything that the daily load has stored.

An erasure has a name and a folder of its own in the warehouse, and takes steps that can be
repeated:

1. count what goes and what stays, by date and verdict;
2. copy what stays of the partitions and folders that hold the user;
3. replace each of them by its copy;
4. mark the erasure as done.

No step reads what it replaces. So an erasure that was stopped anywhere is simply run again, and
a finished one changes nothing. No deliveries may be loaded between a stop and the next run.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import validate as V
from tidemark.operators.registry import Registry
from tidemark.plans import ingest, logs
from tidemark.plans.ingest import Warehouse
from tidemark.session import is_written, remove_dir
from tidemark.sinks import staging
from tidemark.sources import tables

log = logging.getLogger(__name__)

COUNTS_SCHEMA = "part_dt string, verdict string, n_erased bigint, n_left bigint"


def _staged_lines(spark: SparkSession, registry: Registry, wh: Warehouse, user_id: str) -> DataFrame:
    """Every staged line with ``erased``: whether it is a record of the user, or a rejected line
    whose text holds the id anywhere."""
    staged = staging.read_staged(spark, wh.staging)
    user = F.from_json("line", "user_id string")["user_id"]
    accepted = F.col("verdict").isin(registry.names)
    return staged.withColumn("erased", F.coalesce(
        F.when(accepted, user == user_id).otherwise(F.contains("line", F.lit(user_id))), F.lit(False)))


def erase_user(spark: SparkSession, registry: Registry, wh: Warehouse, user_id: str, name: str | None = None,
               on_step: Callable[[str], None] = lambda step: None) -> DataFrame:
    """Erase a user from event tables, staged lines and quarantine; return what went and what stayed.

    (part_dt, verdict, n_erased, n_left) counts table rows for events and quarantined lines for
    error codes. Ids compare exactly; partitions without the user are left as they are.

    ``name`` tells this erasure from others, also when it is run again; unless given it is a hash of
    the id. Give a new one to erase the same user again after later deliveries. Folders of
    earlier reloads of the quarantine hold copies of its lines and are not searched.
    ``on_step`` is called after each step, for progress reporting.
    """
    if not user_id:
        raise ValueError("the id of the user to erase is empty")
    name = staging.check_date(name or hashlib.sha256(user_id.encode()).hexdigest()[:20])
    folder = f"{wh.root}/erasures/{name}"
    target = wh.tables(spark, registry)
    events = {event: spark.table(target.ensure(event)) for event in registry.names}
    is_user = F.col("user_id").eqNullSafe(user_id)

    if not is_written(spark, f"{folder}/counts"):
        lines = _staged_lines(spark, registry, wh, user_id)
        found = lines.where(~F.col("verdict").isin(registry.names)).select("part_dt", "verdict", "erased")
        for event, table in events.items():
            found = found.unionByName(table.select("part_dt", F.lit(event).alias("verdict"), is_user.alias("erased")))
        found.groupBy("part_dt", "verdict").agg(
            F.count_if("erased").alias("n_erased"), F.count_if(~F.col("erased")).alias("n_left")
        ).write.mode("overwrite").parquet(f"{folder}/counts")
    on_step("counted")
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{folder}/counts")
    if is_written(spark, f"{folder}/done"):
        return counts

    # One row for each date and verdict that holds the user.
    held = {(r["part_dt"], r["verdict"]) for r in counts.where("n_erased > 0").collect()}
    dates = {verdict: sorted(d for d, v in held if v == verdict) for verdict in sorted({v for _, v in held})}
    copies = {f"{folder}/left/{part}" for part in ["lines", *(event for event in events if event in dates)]}
    old = {path for path in copies if is_written(spark, path)}

    def copied(rows: DataFrame, part: str) -> DataFrame:
        path = f"{folder}/left/{part}"
        if path not in old:
            rows.hint("rebalance", "part_dt").write.mode("overwrite").parquet(path)
        on_step(f"copied {part}")
        return spark.read.schema(rows.schema).parquet(path)

    for event in filter(events.__contains__, dates):
        rows = events[event].where(F.col("part_dt").isin(dates[event]))
        left = copied(rows.where(~is_user), event)
        target.overwrite_partitions(event, left)
        kept = {r["part_dt"] for r in left.select("part_dt").distinct().collect()}
        for date in set(dates[event]) - kept:
            target.overwrite_partition(event, date, left.limit(0))
        on_step(f"erased {event}")
    if dates:
        holding = reduce(or_, ((F.col("verdict") == v) & F.col("part_dt").isin(d) for v, d in dates.items()))
        lines = _staged_lines(spark, registry, wh, user_id).where(holding)
        left = copied(lines.where(~F.col("erased")).drop("erased"), "lines")
        staging.replace_folders(left, wh.staging, held)
        on_step("erased lines")
    spark.range(1).write.mode("overwrite").parquet(f"{folder}/done")

    for path in copies - old:
        remove_dir(spark, path)
    if old:
        log.warning("copies that an earlier, stopped run has made are left; delete them: %s", ", ".join(sorted(old)))
    return counts


def erase_user_data(spark: SparkSession, data_dir: str, user_id: str = "u9000000001",
                    root: str | None = None) -> DataFrame:
    """Load every delivery, then erase one user from all that was stored."""
    if not user_id:
        raise ValueError("the id of the user to erase is empty")
    wh = ingest.new_warehouse(spark, root)
    registry = logs.registry(spark, data_dir)
    ingest.backfill(spark, tables.game_log_lines(spark, data_dir), registry, wh)
    return erase_user(spark, registry, wh, user_id)
