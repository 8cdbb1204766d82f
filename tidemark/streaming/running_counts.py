"""Running counts that a stream stores batch by batch and that stay quick to read.

Each micro-batch stores its own counts as a part named after it, so no state is kept in the
stream and a repeated batch replaces its part. A compaction adds up all parts so far into
totals named after the last of them. Readers take the newest totals that are written to
their end, and the parts after them: they switch the moment the totals are complete, and
a compaction that stops halfway is never seen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import validate as V
from tidemark.operators.registry import Registry
from tidemark.streaming.jobs import _run

VERDICT_KEYS = "log_date string, attempt int, verdict string"


@dataclass(frozen=True)
class RunningCounts:
    """Counts ``n`` by the columns of ``keys``, kept below ``root``."""

    root: str
    keys: str = VERDICT_KEYS

    def _complete(self, spark: SparkSession, kind: str) -> list[int]:
        """Numbers of the parts or totals that are written to their end."""
        every = spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{kind}/*/_SUCCESS")
        found = every.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(every)
        return sorted(int(f.getPath().getParent().getName()) for f in found or ())

    def sources(self, spark: SparkSession) -> tuple[list[str], int]:
        """The folders that hold the counts now, and the last batch among them (-1: none)."""
        upto = max(self._complete(spark, "totals"), default=-1)
        later = [n for n in self._complete(spark, "parts") if n > upto]
        totals = [f"{self.root}/totals/{upto}"] if upto >= 0 else []
        return totals + [f"{self.root}/parts/{n}" for n in later], max([upto, *later])

    def add(self, counts: DataFrame, batch: int) -> None:
        """Store the counts (keys, n) of one batch; the same batch again replaces them."""
        counts.write.mode("overwrite").parquet(f"{self.root}/parts/{batch}")

    def _sum(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        schema = T.StructType.fromDDL(self.keys)
        if not folders:
            return spark.createDataFrame([], f"{self.keys}, n bigint")
        rows = spark.read.schema(f"{self.keys}, n bigint").parquet(*folders)
        return rows.groupBy(*schema.names).agg(F.sum("n").alias("n"))

    def read(self, spark: SparkSession) -> DataFrame:
        """(keys, n) over all batches stored so far."""
        return self._sum(spark, self.sources(spark)[0])

    def compact(self, spark: SparkSession) -> None:
        """Fold all that is stored into new totals. The parts stay until they are cleaned up,
        but are no longer read."""
        folders, last = self.sources(spark)
        if len(folders) > 1:
            self._sum(spark, folders).write.mode("overwrite").parquet(f"{self.root}/totals/{last}")


def verdict_counts(lines: DataFrame, registry: Registry, store: RunningCounts, checkpoint_dir: str,
                   compact_every: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Add each micro-batch's lines per (log_date, attempt, verdict) to ``store``; fold the
    parts together after every ``compact_every`` batches."""
    def save(batch: DataFrame, number: int) -> None:
        keys = T.StructType.fromDDL(VERDICT_KEYS).names
        store.add(V.classify(batch, registry).groupBy(*keys).agg(F.count("*").alias("n")), number)
        if compact_every and (number + 1) % compact_every == 0:
            store.compact(batch.sparkSession)

    return _run(lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(save), available_now)


def rejected_counts(counts: DataFrame) -> DataFrame:
    """(log_date, verdict, n): rejected lines of each date's highest attempt so far.

    The first line of a higher attempt, accepted or not, puts an end to the counts of the one
    before; lines of a lower attempt that arrive later don't count.
    """
    newest = counts.groupBy("log_date").agg(
        F.max("attempt").alias("newest"), F.collect_list(F.struct("attempt", "verdict", "n")).alias("found"))
    # A few rows for each delivery of a date: its verdicts.
    rows = newest.select("log_date", "newest", F.inline("found")).where("attempt = newest")
    return rows.where(F.col("verdict").isin(list(V.ERROR_CODES))).select("log_date", "verdict", "n")
