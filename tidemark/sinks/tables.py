"""Date-partitioned event tables.

Each event type has its own Parquet table whose columns are the event's schema
fields in order plus a final string ``part_dt``. Loading a date replaces exactly that
partition (``INSERT OVERWRITE ... PARTITION (part_dt = D) BY NAME``); loading no rows
empties it. Rows are matched to columns by name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.registry import Registry
from tidemark.session import conf_override
from tidemark.sinks.staging import check_date

LEGACY_PARQUET_CONF = "spark.sql.parquet.writeLegacyFormat"


class EventTables:
    """The six (or however many are registered) event tables of one database."""

    def __init__(self, spark: SparkSession, registry: Registry, database: str, location: str,
                 prefix: str = "", adopt_existing: bool = True):
        """``adopt_existing=False`` declares that nothing was written at ``location``
        before (a location made in this run), so there are no partitions to recover."""
        self.spark = spark
        self.registry = registry
        self.database = database
        self.location = location.rstrip("/")
        self.prefix = prefix
        self.adopt_existing = adopt_existing
        self._database_ready = False

    def name(self, event: str) -> str:
        return f"`{self.database}`.`{self.prefix}{event}`"

    def exists(self, event: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{self.prefix}{event}")

    def ensure(self, event: str) -> str:
        """Create the event's table if absent, as Parquet partitioned by string part_dt.

        A table folder left by an earlier session is adopted with its partitions.
        """
        table = self.name(event)
        if self._database_ready and self.exists(event):
            return table
        if not self._database_ready:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}/_db'"
            )
            self._database_ready = True
            if self.exists(event):
                return table
        cols = ", ".join(f"`{f.name}` {f.sql_type}" for f in self.registry.fields(event))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({cols}, part_dt string) USING parquet "
            f"PARTITIONED BY (part_dt) LOCATION '{self.location}/{self.prefix}{event}'"
        )
        if not self.adopt_existing:
            return table
        try:
            self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        except Exception as exc:
            # A brand-new table has no folder yet, hence nothing to recover.
            if "does not exist" not in str(exc):
                raise
        return table

    def _insert(self, event: str, date: str, rows: DataFrame, mode: str, legacy: bool) -> None:
        check_date(date)
        table = self.ensure(event)
        view = f"_rows_{uuid.uuid4().hex}"
        cols = ", ".join(f"`{f.name}`" for f in self.registry.fields(event))
        rows.createOrReplaceTempView(view)
        verb = "INSERT OVERWRITE" if mode == "overwrite" else "INSERT INTO"
        sql = f"{verb} {table} PARTITION (part_dt = '{date}') BY NAME SELECT {cols} FROM {view}"
        try:
            if legacy:
                with conf_override(self.spark, {LEGACY_PARQUET_CONF: "true"}):
                    self.spark.sql(sql)
            else:
                self.spark.sql(sql)
        finally:
            self.spark.catalog.dropTempView(view)

    def overwrite_partition(self, event: str, date: str, rows: DataFrame, legacy: bool = False) -> None:
        """Replace partition ``date`` with ``rows`` (typed schema columns, any order)."""
        self._insert(event, date, rows, "overwrite", legacy)

    def append_partition(self, event: str, date: str, rows: DataFrame, legacy: bool = False) -> None:
        """Add ``rows`` to partition ``date``, keeping what is there."""
        self._insert(event, date, rows, "append", legacy)

    def add_new_fields(self, event: str) -> None:
        """Give the event's table the columns of its schema that it lacks; stored rows have null there."""
        have = {c.lower() for c in self.spark.table(self.ensure(event)).columns}
        new = [f"`{f.name}` {f.sql_type}" for f in self.registry.fields(event) if f.name.lower() not in have]
        if new:
            self.spark.sql(f"ALTER TABLE {self.name(event)} ADD COLUMNS ({', '.join(new)})")

    def overwrite_partitions(self, event: str, rows: DataFrame) -> None:
        """Replace every partition that ``rows`` (schema columns and part_dt) holds, and no other."""
        columns = [*(F.col(f"`{f.name}`") for f in self.registry.fields(event)), "part_dt"]
        with conf_override(self.spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
            rows.select(*columns).hint("rebalance", "part_dt").write.insertInto(self.name(event), overwrite=True)

    def read(self, event: str) -> DataFrame:
        return self.spark.table(self.name(event))
