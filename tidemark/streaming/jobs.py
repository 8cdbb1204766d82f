"""Structured Streaming versions of the classification, counting and loading jobs.

Every job reads a streaming DataFrame, checkpoints its progress (and state) under
the given checkpoint folder, and writes idempotently: file sinks are exactly-once,
and ``foreachBatch`` outputs go to a folder named after the batch id, overwritten if
a batch is replayed after a failure. A stopped job restarted with the same
checkpoint folder resumes after the last committed batch, without loss or repeats.

Running counts use ``update`` mode: each batch emits the keys whose counts changed,
and the current value of a key is its row from the latest batch that emitted it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import dns, validate as V, words
from tidemark.operators.registry import Registry


def _run(writer, available_now: bool) -> StreamingQuery:
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def write_batches(updates: DataFrame, out_dir: str, checkpoint_dir: str,
                  available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's updated rows to ``<out_dir>/batch_id=<id>`` (replay-safe)."""
    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(save)
    return _run(writer, available_now)


def latest_values(spark: SparkSession, out_dir: str, keys: list[str], schema: str) -> DataFrame:
    """Current value of each key: its row from the latest batch that emitted it."""
    rows = spark.read.schema(schema + ", batch_id bigint").parquet(out_dir)
    others = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in others])


# Jobs

def classify_lines(lines: DataFrame, registry: Registry, out_dir: str, checkpoint_dir: str,
                   available_now: bool = True) -> StreamingQuery:
    """Append (line_id, verdict) for every streamed line to a Parquet folder."""
    verdicts = V.classify(lines, registry).select("line_id", "verdict")
    writer = (verdicts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    return _run(writer, available_now)


def verdict_counts(lines: DataFrame, registry: Registry, out_dir: str, checkpoint_dir: str,
                   available_now: bool = True) -> StreamingQuery:
    """Running line counts per (log_date, attempt, verdict)."""
    counts = V.classify(lines, registry).groupBy("log_date", "attempt", "verdict").agg(
        F.count(F.lit(1)).alias("n"))
    return write_batches(counts, out_dir, checkpoint_dir, available_now)


VERDICT_COUNTS_SCHEMA = "log_date string, attempt int, verdict string, n bigint"


def dns_prefix_counts(dns_lines: DataFrame, watchlist: DataFrame, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Running per-(target, prefix) counts of watched lines; the state holds one entry
    per distinct pair, so distinct prefixes per target stay exact."""
    pairs = dns.watched_pairs(dns_lines, watchlist)
    counts = pairs.groupBy("target_ip", "client_prefix").agg(F.count(F.lit(1)).alias("n"))
    return write_batches(counts, out_dir, checkpoint_dir, available_now)


PREFIX_COUNTS_SCHEMA = "target_ip string, client_prefix string, n bigint"


def per_target(prefix_counts: DataFrame) -> DataFrame:
    """(target_ip, n_requests, n_prefixes) from current per-prefix counts."""
    return prefix_counts.groupBy("target_ip").agg(
        F.sum("n").cast("bigint").alias("n_requests"), F.count(F.lit(1)).alias("n_prefixes"))


def word_counts(chat: DataFrame, out_dir: str, checkpoint_dir: str,
                available_now: bool = True) -> StreamingQuery:
    """Running word counts over streamed chat messages."""
    counts = words.word_count(chat)
    return write_batches(counts, out_dir, checkpoint_dir, available_now)


WORD_COUNTS_SCHEMA = "word string, n bigint"


def event_counts_watermarked(lines: DataFrame, registry: Registry, out_dir: str, checkpoint_dir: str,
                             delay: str = "10 minutes", available_now: bool = True) -> StreamingQuery:
    """Accepted events per type in event-time minute windows, appended once a window is
    closed by the watermark; events later than ``delay`` behind the watermark are dropped.

    Windows are counted per delivery (log_date, attempt), so a date that is delivered
    again isn't counted twice. Event times that aren't within a year before their delivery
    date or on the two days from it (clocks in milliseconds, for example) would move the
    watermark past all real data; those events go to the folder ``<out_dir>-left-out``.
    """
    ok = V.classify(lines, registry, keep_object=True).where(F.col("verdict").isin(registry.names))
    seconds = F.try_variant_get(F.try_element_at(V.OBJ, F.lit("event_time")), "$", "bigint")
    into_day = seconds - F.unix_date(F.to_date("log_date")).cast("bigint") * 86400
    usable = F.coalesce(into_day.between(-366 * 86400, 2 * 86400 - 1), F.lit(False))
    events = ok.select(F.col("verdict").alias("event_name"), "log_date", "attempt", "line_id",
                       seconds.alias("event_time"), usable.alias("usable"))
    left_out = events.where(~F.col("usable")).drop("usable")
    _run(left_out.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{checkpoint_dir}/left-out").option("path", f"{out_dir}-left-out"),
         available_now)
    event_ts = F.when(F.col("usable"), F.timestamp_seconds("event_time"))
    events = events.where("usable").withColumn("event_ts", event_ts)
    counts = (
        events.withWatermark("event_ts", delay)
        .groupBy(F.window("event_ts", "1 minute"), "event_name", "log_date", "attempt")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "event_name", "log_date", "attempt", "n")
    )
    writer = (counts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    return _run(writer, available_now)


def ingest_tables(lines: DataFrame, registry: Registry, root: str, checkpoint_dir: str,
                  available_now: bool = True) -> StreamingQuery:
    """Load streamed lines into per-event tables under ``root``.

    Per batch: rejected lines go to the quarantine, accepted lines to
    ``events/<event>/part_dt=D/attempt=A/batch_id=N``, and the highest attempt seen
    per date to ``attempts/batch_id=N``. Readers (:func:`current_tables`) keep, per
    date, only the rows of the highest attempt seen so far, so a later delivery of a
    date replaces the earlier one and lines of a lower attempt are discarded.
    """
    def save(batch: DataFrame, batch_id: int) -> None:
        # Parsed objects take several times the memory of their lines, so only the lines are kept.
        classified = V.classify(batch, registry).withColumnRenamed("log_date", "part_dt").persist()
        try:
            classified.where(~F.col("verdict").isin(registry.names)).select(
                "part_dt", "verdict", "line_id", "line",
            ).write.mode("overwrite").partitionBy("part_dt", "verdict").parquet(
                f"{root}/quarantine/batch_id={batch_id}")
            classified.groupBy(F.col("part_dt").alias("log_date")).agg(F.max("attempt").alias("attempt")).write.mode(
                "overwrite").parquet(f"{root}/attempts/batch_id={batch_id}")
            for event in registry.names:
                rows = V.typed_from_lines(classified.where(F.col("verdict") == event), registry, event,
                                          keep=("part_dt", "attempt"))
                rows.write.mode("overwrite").partitionBy("part_dt", "attempt").parquet(
                    f"{root}/events/{event}/batch_id={batch_id}")
        finally:
            classified.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(save)
    return _run(writer, available_now)


def current_tables(spark: SparkSession, registry: Registry, root: str) -> dict[str, DataFrame]:
    """Each event table as of now: per date, the rows of the highest attempt seen."""
    attempts = spark.read.schema("log_date string, attempt int, batch_id bigint").parquet(
        f"{root}/attempts").groupBy(F.col("log_date").alias("part_dt")).agg(
        F.max("attempt").alias("attempt"))
    out = {}
    for event in registry.names:
        schema = registry.table_struct(event).add("attempt", T.IntegerType()).add("batch_id", T.LongType())
        rows = spark.read.schema(schema).parquet(f"{root}/events/{event}")
        out[event] = rows.join(attempts, ["part_dt", "attempt"]).drop("attempt", "batch_id")
    return out
