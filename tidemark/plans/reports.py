"""Business reports from the loaded event tables.

Each report function takes the event tables (event name -> DataFrame with its ``part_dt``); the
job of the same name without ``report`` loads every delivery first and then reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.asof import with_value_as_of
from tidemark.plans import ingest, logs
from tidemark.sources import tables

MONEY = "decimal(20,2)"
Tables = dict[str, DataFrame]


def loaded_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> Tables:
    """The event tables after a backfill of every delivery."""
    wh = ingest.new_warehouse(spark, root)
    registry = logs.registry(spark, data_dir)
    ingest.backfill(spark, tables.game_log_lines(spark, data_dir), registry, wh)
    target = wh.tables(spark, registry)
    for event in registry.names:
        target.ensure(event)
    return {event: target.read(event) for event in registry.names}


def _all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# At which level players pay

def level_report(events: Tables) -> DataFrame:
    """(level, n_recharges, n_payers, recharge_amount): recharges by the level that the role had
    at that moment, null before its first level-up. Resent rows count once."""
    recharges = events["role_recharge"].distinct().withColumn("event_time", F.col("event_time").cast("long"))
    levels = events["role_level_up"].select("role_id", "event_time", F.col("level_after").cast("long").alias("level"))
    paid = with_value_as_of(recharges.select("role_id", "event_time", "user_id", "recharge_amount"),
                            levels, "role_id", "event_time", "level")
    # Sums by user first: the busiest level may hold most of all rows.
    by_user = paid.groupBy("level", "user_id").agg(F.count("*").alias("n"), F.sum("recharge_amount").alias("amount"))
    return by_user.groupBy("level").agg(
        F.sum("n").alias("n_recharges"), F.count("user_id").alias("n_payers"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("recharge_amount"))


def recharge_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recharges, payers and amount by the level at which players pay."""
    return level_report(loaded_tables(spark, data_dir))


# Who comes back

def retention_report(events: Tables) -> DataFrame:
    """(first_date, active_date, n_users): of the users first seen on a date, how many were active
    on it and on each later one.

    The tables are merged into one set of active dates per user, built before the shuffle; users
    with the same dates are then counted together.
    """
    seen = _all([t.select("user_id", "part_dt") for t in events.values()])
    users = seen.groupBy("user_id").agg(F.sort_array(F.collect_set("part_dt")).alias("dates"))
    alike = users.groupBy("dates").agg(F.count("*").alias("n"))
    days = alike.select(F.get("dates", F.lit(0)).alias("first_date"), F.explode("dates").alias("active_date"), "n")
    return days.groupBy("first_date", "active_date").agg(F.sum("n").alias("n_users"))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by the date they were first seen and the dates on which they came back."""
    return retention_report(loaded_tables(spark, data_dir))


# What happened on each server

def server_report(events: Tables) -> DataFrame:
    """(part_dt, server_id, n_users, n_new_roles, n_payers, recharge_amount) of every server and date.

    Each table is read once and adds the ids that it has to tell apart: users from all tables,
    roles from role_create, payers with their amounts from role_recharge, where resent rows
    count once. Ids are made distinct by key and id together, so no server's rows meet in
    one task.
    """
    no_amount = F.lit(None).cast(MONEY)

    def ids(table: DataFrame, *kinds: tuple[str, str], amount=no_amount) -> DataFrame:
        found = [F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id"),
                          (amount if kind == "payer" else no_amount).alias("amount")) for kind, column in kinds]
        return table.select("part_dt", F.col("server_id").cast("long").alias("server_id"), F.inline(F.array(*found)))

    parts = []
    for event, table in events.items():
        if event == "role_recharge":
            parts.append(ids(table.distinct(), ("user", "user_id"), ("payer", "user_id"),
                             amount=F.col("recharge_amount").cast(MONEY)))
        elif event == "role_create":
            parts.append(ids(table, ("user", "user_id"), ("role", "role_id")))
        else:
            parts.append(ids(table, ("user", "user_id")))
    once = _all(parts).groupBy("part_dt", "server_id", "kind", "id").agg(F.sum("amount").alias("amount"))
    return once.groupBy("part_dt", "server_id").agg(
        F.count_if(F.col("kind") == "user").alias("n_users"),
        F.count_if(F.col("kind") == "role").alias("n_new_roles"),
        F.count_if(F.col("kind") == "payer").alias("n_payers"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("recharge_amount"))


def daily_server_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users, new roles, payers and recharge amount per date and game server."""
    return server_report(loaded_tables(spark, data_dir))


# What a repeated delivery changed

def delivery_changes(lines: DataFrame) -> DataFrame:
    """(log_date, attempt, line, n_before, n_after): texts that a repeated delivery holds more or
    less often than the one before it.

    Every line counts for its own delivery and against the next one of its date, so one sum by
    text gives the difference. Dates that were delivered once are never read.
    """
    attempts: dict[str, list[int]] = {}
    for date, attempt in ingest.deliveries(lines):
        attempts.setdefault(date, []).append(attempt)
    steps = [(date, own, after, side) for date, known in attempts.items() for before, after in zip(known, known[1:])
             for own, side in ((before, 0), (after, 1))]
    spark = lines.sparkSession
    # One row for each delivery and its successor.
    sides = spark.createDataFrame(steps, "log_date string, _own int, _next int, _side int")
    repeated = lines.where(F.col("log_date").isin(sorted({s[0] for s in steps})))
    counted = repeated.join(F.broadcast(sides), "log_date").where(F.col("attempt") == F.col("_own")).groupBy(
        "log_date", F.col("_next").alias("attempt"), "line").agg(
        F.count_if(F.col("_side") == 0).alias("n_before"), F.count_if(F.col("_side") == 1).alias("n_after"))
    return counted.where("n_before != n_after")


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines that repeated deliveries added, dropped or repeated differently."""
    return delivery_changes(tables.game_log_lines(spark, data_dir).select("log_date", "attempt", "line"))
