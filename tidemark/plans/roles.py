"""Reports on game roles: a stored snapshot of every role, and how many are online at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.registry import Registry
from tidemark.operators.running import with_running_total
from tidemark.plans import ingest, logs
from tidemark.plans.ingest import Warehouse
from tidemark.plans.reports import MONEY, Tables, loaded_tables
from tidemark.session import is_written, remove_dir
from tidemark.sinks.staging import check_date
from tidemark.sources import tables

DAY_SECONDS = 86_400


# One current row per role

STATE_SCHEMA = ("role_id string, server struct<at: bigint, id: bigint>, level struct<at: bigint, reached: bigint>, "
                f"amount {MONEY}, last_date string")


def states_of_day(events: Tables, date: str) -> DataFrame:
    """What one date's table rows say about each role, in the form of ``STATE_SCHEMA``.

    Server and level carry the time that they are known from, so states of several dates can be
    merged in any order. Recharges that are equal in every column count once.
    """
    at = F.col("event_time").cast("bigint")
    found = None
    for event, table in events.items():
        if "role_id" not in table.columns:
            continue
        rows = table.where(F.col("part_dt") == date)
        level = amount = F.lit(None)
        if event == "role_level_up":
            level = F.struct(at, F.col("level_after").cast("bigint"))
        if event == "role_recharge":
            rows, amount = rows.distinct(), F.col("recharge_amount")
        part = rows.select(
            "role_id", F.struct(at, F.col("server_id").cast("bigint")).cast("struct<at: bigint, id: bigint>").alias("server"),
            level.cast("struct<at: bigint, reached: bigint>").alias("level"), amount.cast(MONEY).alias("amount"),
            F.col("part_dt").alias("last_date"))
        found = part if found is None else found.unionByName(part)
    return merged_states(found)


def merged_states(states: DataFrame) -> DataFrame:
    """One state per role: its latest server and level (of several at one time the highest), the
    sum of its amounts and its last date."""
    return states.groupBy("role_id").agg(
        F.max("server").alias("server"), F.max("level").alias("level"),
        F.sum("amount").cast(MONEY).alias("amount"), F.max("last_date").alias("last_date"))


class RoleSnapshot:
    """The snapshot of all roles, stored in a warehouse and brought up to date by delivery.

    Each date's states are kept in a folder of their own. A date that is new to the snapshot is
    merged into the version before; a date delivered again replaces its own states, and the
    snapshot is merged anew from those of all dates, which takes back what the replaced
    delivery had said. A version counts once the list of versions names it, so an update
    that was stopped is simply done again and counts nothing twice.
    """

    def __init__(self, spark: SparkSession, registry: Registry, wh: Warehouse):
        self.spark, self.registry, self.wh = spark, registry, wh
        self.root = f"{wh.root}/role-snapshot"
        self.own: list[str] = []  # versions written by this object

    def versions(self) -> list[tuple[int, str]]:
        """(number, date) of every version, one for each delivery."""
        if not is_written(self.spark, f"{self.root}/versions"):
            return []
        known = self.spark.read.schema("number int, log_date string").parquet(f"{self.root}/versions")
        return sorted(map(tuple, known.collect()))

    def _states(self, folder: str) -> DataFrame:
        return self.spark.read.schema(STATE_SCHEMA).parquet(f"{self.root}/{folder}")

    def update(self, date: str) -> None:
        """Take in the event tables' partitions of ``date``, after they were loaded."""
        target = self.wh.tables(self.spark, self.registry)
        events = {event: target.read(event) for event in self.registry.names}
        day = f"days/{check_date(date)}"
        states_of_day(events, date).write.mode("overwrite").parquet(f"{self.root}/{day}")

        known = self.versions()
        number = known[-1][0] + 1 if known else 1
        if date in {d for _, d in known}:
            states = self._states("days/*")
        elif known:
            states = self._states(f"version-{known[-1][0]}").unionByName(self._states(day))
        else:
            states = self._states(day)
        path = f"{self.root}/version-{number}"
        merged_states(states).write.mode("overwrite").parquet(path)
        self.spark.createDataFrame([(number, date)], "number int, log_date string").coalesce(1).write.mode(
            "append").parquet(f"{self.root}/versions")
        # The version before stays for those who are reading it.
        self.own.append(path)
        if len(self.own) > 2:
            remove_dir(self.spark, self.own.pop(0))

    def read(self) -> DataFrame:
        """(role_id, server_id, level, recharge_amount, last_date) of the latest version."""
        known = self.versions()
        states = self._states(f"version-{known[-1][0]}") if known else self.spark.createDataFrame([], STATE_SCHEMA)
        return states.select(
            "role_id", F.col("server.id").alias("server_id"), F.col("level.reached").alias("level"),
            F.coalesce("amount", F.lit(0)).cast(MONEY).alias("recharge_amount"), "last_date")


def backfill_with_snapshot(spark: SparkSession, all_lines: DataFrame, registry: Registry, wh: Warehouse) -> RoleSnapshot:
    """Load every delivery that is still to do and update the snapshot after each.

    A delivery counts as finished only when the snapshot holds it too.
    """
    snapshot = RoleSnapshot(spark, registry, wh)

    def after(step: str, date: str, attempt: int) -> None:
        if step == "loaded":
            snapshot.update(date)

    ingest.backfill(spark, all_lines, registry, wh, on_step=after)
    return snapshot


def role_snapshot(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Server, level, total recharge and last active date of every role, after all deliveries."""
    wh = ingest.new_warehouse(spark, root)
    registry = logs.registry(spark, data_dir)
    return backfill_with_snapshot(spark, tables.game_log_lines(spark, data_dir), registry, wh).read()


# How many roles are online at once

def online_report(logins: DataFrame) -> DataFrame:
    """(server_id, day, n_peak, peak_second): per server and UTC day on which sessions begin, the most
    roles online in a second in which one begins, and the first such second.

    A logout row tells how long its role was online. Counting a role's overlapping sessions
    gives the seconds at which it comes and goes; adding those up by server gives how many are
    online. Both are running totals over time, so no session is repeated for each second or
    day that it lasts, and no busy server or role is held by one task.
    """
    end = F.col("event_time").cast("bigint")
    sessions = logins.where((F.col("op_type") == "logout") & F.col("online_time").between(1, end)).select(
        F.col("server_id").cast("bigint").alias("server_id"), "role_id",
        F.inline(F.array(
            F.struct((end - F.col("online_time")).alias("second"), F.lit(1).alias("open")),
            F.struct(end.alias("second"), F.lit(-1).alias("open")))))
    role = ["server_id", "role_id"]
    steps = sessions.groupBy(*role, "second").agg(
        F.sum("open").alias("step"), F.max(F.col("open") > 0).alias("begins"))
    opened = with_running_total(steps, role, "second", "step", "n_open")
    comes = (F.col("n_open") > 0).cast("int") - (F.col("n_open") > F.col("step")).cast("int")
    changes = opened.groupBy("server_id", "second").agg(F.sum(comes).alias("change"), F.max("begins").alias("begins"))
    online = with_running_total(changes, ["server_id"], "second", "change", "n_online").where("begins")
    best = F.max(F.struct("n_online", (-F.col("second")).alias("earlier")))
    return online.groupBy("server_id", F.expr(f"second div {DAY_SECONDS}").alias("day")).agg(best.alias("best")).select(
        "server_id", "day", F.col("best.n_online").alias("n_peak"), (-F.col("best.earlier")).alias("peak_second"))


def peak_online_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most roles online at the same time per game server and day, and when."""
    return online_report(loaded_tables(spark, data_dir)["user_login"])
