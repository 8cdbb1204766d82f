"""Data placement: compute a partition number per row and lay the data out by it.

Every layout is a single exchange. ``repartitionById`` places a row in exactly the
partition its computed id names, so placements that must be exact (one partition per
key, stored buckets, last digit) are not hashed a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions import net
from tidemark.session import checkpoint

PID = "partition_id"


def by_hash(df: DataFrame, n: int, key: str) -> DataFrame:
    """Equal keys land together in one of ``n`` partitions (which one follows the hash)."""
    return df.repartition(n, key)


def scatter(df: DataFrame, n: int, source: str) -> DataFrame:
    """Spread rows over ``n`` partitions whatever their key.

    The partition is a hash of a per-row column (a row id), so a retried task puts
    every row where the first attempt did.
    """
    return df.repartitionById(n, F.pmod(F.xxhash64(source), F.lit(n)).cast("int"))


def by_key_suffix(df: DataFrame, n: int, key: str) -> DataFrame:
    """Partition = (value of the key's last character) mod n, or 0 when it is not a digit."""
    pid = F.coalesce(F.pmod(net.last_digit(F.col(key)), F.lit(n)), F.lit(0))
    return df.repartitionById(n, pid)


def by_column(df: DataFrame, n: int, column: str) -> DataFrame:
    """Place each row in the partition its integer ``column`` names."""
    return df.repartitionById(n, F.col(column).cast("int"))


def observe(laid_out: DataFrame, key: str) -> DataFrame:
    """(key, partition_id, n_rows, n_partitions) as observed on laid-out rows."""
    seen = laid_out.select(key, F.spark_partition_id().alias(PID))
    return seen.groupBy(key).agg(
        F.min(PID).alias(PID),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(PID).cast("int").alias("n_partitions"),
    )


def observe_layout(df: DataFrame, key: str, layout) -> DataFrame:
    """Where the rows of each key land under ``layout``, without moving every row.

    A layout that places by key puts all of a key's rows in one partition; moving a
    key that holds a third of the data into one task just to look at it is what
    skewed placement must avoid. Rows are therefore first counted per (key, input
    split), and those partial counts are laid out by the same function: they land
    where the rows would, since placement depends only on the key. Returns
    (key, partition_id, n_rows, n_partitions).
    """
    partial = (
        df.select(key, F.spark_partition_id().alias("_src"))
        .groupBy(key, "_src")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    seen = layout(partial).select(key, "_n", F.spark_partition_id().alias(PID))
    return seen.groupBy(key).agg(
        F.min(PID).alias(PID),
        F.sum("_n").alias("n_rows"),
        F.countDistinct(PID).cast("int").alias("n_partitions"),
    )


def dense_index(df: DataFrame, order: list[str], name: str = "idx") -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` without gathering them into one task.

    Rows are range-partitioned and sorted, each row takes its position within its
    partition, and a per-partition count (one row per partition) gives the offsets.
    The sorted data is checkpointed so both passes see the same partitioning.
    """
    ordered = checkpoint(df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"),
    ).fillna(0, ["_off"])
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local).cast("bigint"))
        .drop("_pid", "_mid", "_off")
    )


def key_ranks(keys: DataFrame, key: str) -> DataFrame:
    """(key, rank): distinct keys ranked ascending by code point from 0."""
    return dense_index(keys.select(key).distinct(), [key], "rank")


# One partition per key is a layout for a modest number of keys (watched targets,
# tenants); beyond this many keys it is refused rather than planned.
MAX_KEY_PARTITIONS = 100_000


def per_key(df: DataFrame, key: str) -> DataFrame:
    """Give each distinct key its own partition, numbered by the key's rank in key order."""
    ranks = key_ranks(df, key)
    n = ranks.count()
    if n > MAX_KEY_PARTITIONS:
        raise ValueError(f"{n} distinct keys: one partition per key needs at most {MAX_KEY_PARTITIONS}")
    return by_column(df.join(ranks, key), max(n, 1), "rank").drop("rank")


class BucketStore:
    """Sticky key placement kept in a Parquet folder: (key, seq, bucket, n_buckets).

    Known keys keep their bucket forever. New keys, in ascending key order, take the
    next seq values after the largest stored one, and bucket = seq mod n. The store
    assumes one writer at a time; n is fixed when the store is created and a request
    for another n is refused.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    SCHEMA = "key string, seq bigint, bucket int, n_buckets int"

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)

    def exists(self) -> bool:
        from pyspark.errors import AnalysisException

        try:
            self.read()
        except AnalysisException:
            return False
        return True

    def seed(self, initial: DataFrame) -> "BucketStore":
        """Start the store from an existing map (for example the one a previous system kept)."""
        initial.select("key", F.col("seq").cast("bigint"), F.col("bucket").cast("int"),
                       F.col("n_buckets").cast("int")).write.mode("append").parquet(self.path)
        return self

    def _state(self, requested: int | None) -> tuple[int, int]:
        """(bucket count, largest stored seq or -1), read in one aggregation."""
        row = self.read().agg(
            F.min("n_buckets").alias("lo"), F.max("n_buckets").alias("hi"), F.max("seq").alias("top")
        ).collect()[0]
        if row["lo"] is None:
            if requested is None:
                raise ValueError("empty bucket store needs an explicit bucket count")
            return requested, -1
        if row["lo"] != row["hi"]:
            raise ValueError("bucket store holds more than one bucket count")
        stored = int(row["lo"])
        if requested is not None and requested != stored:
            raise ValueError(f"bucket store was built for {stored} buckets, not {requested}")
        return stored, int(row["top"])

    def n_buckets(self, requested: int | None = None) -> int:
        return self._state(requested)[0]

    def assign(self, keys: DataFrame, key: str = "key", n: int | None = None) -> DataFrame:
        """Append unseen keys to the store and return (key, bucket) for all given keys."""
        n, start = self._state(n)
        stored = self.read()
        distinct = keys.select(F.col(key).alias("key")).where(F.col("key").isNotNull()).distinct()
        new = distinct.join(stored.select("key"), "key", "left_anti")
        numbered = dense_index(new, ["key"], "_i")
        added = numbered.select(
            "key",
            (F.lit(start + 1) + F.col("_i")).alias("seq"),
        ).select("key", "seq", F.pmod("seq", F.lit(n)).cast("int").alias("bucket"),
                 F.lit(n).alias("n_buckets"))
        added.write.mode("append").parquet(self.path)
        return self.read().join(distinct, "key").select(F.col("key").alias(key), "bucket")
