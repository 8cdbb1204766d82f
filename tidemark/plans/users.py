"""Event tables stored by user, for reports that follow users from table to table.

All tables have the same number of buckets, and a user's rows lie in the bucket of that number in
each. Counting by user and joining the tables by user then moves no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import ingest, logs
from tidemark.plans.reports import Tables
from tidemark.sources import tables

BUCKETS = 32


def store_by_user(events: Tables, database: str, location: str, buckets: int = BUCKETS) -> Tables:
    """Store each event table in buckets by user_id as ``<event>_by_user``; return the stored ones.

    A bucket with very many rows is written by several tasks, as several files.
    """
    stored = {}
    for event, rows in events.items():
        name = f"`{database}`.`{event}_by_user`"
        (rows.hint("rebalance", buckets, "user_id").write.mode("overwrite").format("parquet")
         .option("path", f"{location}/{event}_by_user").bucketBy(buckets, "user_id").sortBy("user_id").saveAsTable(name))
        stored[event] = rows.sparkSession.table(name)
    return stored


def funnel_report(by_user: Tables) -> DataFrame:
    """(start_date, n_users, n_with_role, n_payers): of the users who first created a game on a date,
    how many then created a role, and how many of those paid on that day or later."""
    dates = lambda event: by_user[event].groupBy("user_id").agg(F.collect_set("part_dt").alias(event))
    start = by_user["game_create"].groupBy("user_id").agg(F.min("part_dt").alias("start_date"))
    users = start.join(dates("role_create"), "user_id", "left").join(dates("role_recharge"), "user_id", "left")
    with_role = users.withColumn("role_date", F.array_min(F.filter("role_create", lambda d: d >= F.col("start_date"))))
    paid = F.exists("role_recharge", lambda d: d >= F.col("role_date"))
    return with_role.groupBy("start_date").agg(
        F.count("*").alias("n_users"), F.count("role_date").alias("n_with_role"), F.count_if(paid).alias("n_payers"))


def new_user_funnel(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load every delivery, store the tables by user, and report how new users go on."""
    wh = ingest.new_warehouse(spark, root)
    registry = logs.registry(spark, data_dir)
    ingest.backfill(spark, tables.game_log_lines(spark, data_dir), registry, wh)
    target = wh.tables(spark, registry)
    events = {event: spark.table(target.ensure(event)) for event in registry.names}
    return funnel_report(store_by_user(events, wh.database, f"{wh.root}/by-user"))
