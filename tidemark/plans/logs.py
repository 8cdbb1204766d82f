"""Game-log validation jobs over ``game_log_lines`` and ``schema_registry``.

Every job classifies lines with :mod:`tidemark.operators.validate` and returns a lazy
DataFrame. Filters on the verdict stay above the classification, so each line is
parsed once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import sketches
from tidemark.operators import validate as V
from tidemark.operators.registry import Registry
from tidemark.sources import tables


def registry(spark: SparkSession, data_dir: str) -> Registry:
    """The schema registry delivered with the tables."""
    return Registry.from_table(tables.schema_registry(spark, data_dir))


# The columns the validation jobs use; file name and line number stay behind.
LINE_COLUMNS = ("line_id", "log_date", "attempt", "line")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines (id, date, attempt, text)."""
    return tables.game_log_lines(spark, data_dir).select(*LINE_COLUMNS)


def latest_attempts(all_lines: DataFrame) -> dict[str, int]:
    """Highest attempt per log date: one small aggregation, a row for each calendar day."""
    rows = all_lines.groupBy("log_date").agg(F.max("attempt").alias("a")).collect()
    return {r["log_date"]: int(r["a"]) for r in rows if r["log_date"] is not None}


def latest_deliveries(all_lines: DataFrame, latest: dict[str, int] | None = None) -> DataFrame:
    """The lines of each date's highest attempt.

    The (date, attempt) pairs to keep are a literal set, so this is a filter, not a
    join: no shuffle by date, whatever the broadcast settings, and no date's lines
    ever meet in one task.
    """
    latest = latest_attempts(all_lines) if latest is None else latest
    keep = [f"{d}\t{a}" for d, a in sorted(latest.items())]
    pair = F.concat_ws("\t", F.col("log_date"), F.col("attempt").cast("string"))
    return all_lines.where(pair.isin(keep))


def classified(spark: SparkSession, data_dir: str, latest_only: bool = False,
               distinguish_blank: bool = False, keep_object: bool = False) -> DataFrame:
    """Delivered lines with their verdict; optionally only each date's latest attempt."""
    raw = tables.game_log_lines(spark, data_dir).select(*LINE_COLUMNS)
    src = latest_deliveries(raw) if latest_only else raw
    return V.classify(src, registry(spark, data_dir),
                      distinguish_blank=distinguish_blank, keep_object=keep_object)


def classify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, verdict) for every delivered line."""
    return classified(spark, data_dir).select("line_id", "verdict")


def _with_verdict(spark: SparkSession, data_dir: str, verdict: str, blank: bool = False) -> DataFrame:
    return (
        classified(spark, data_dir, distinguish_blank=blank)
        .where(F.col("verdict") == verdict)
        .select("line_id", "verdict")
    )


def check_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly empty lines, under their own blank-line code."""
    return _with_verdict(spark, data_dir, V.JSON_BLANK_ERR, blank=True)


def check_syntax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not exactly one well-formed JSON object."""
    return _with_verdict(spark, data_dir, V.JSON_SYNTAX_ERR)


def check_event_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects whose event_name is absent, null, not a string or empty."""
    return _with_verdict(spark, data_dir, V.JSON_LACK_EVENT_NAME_ERR)


def check_schema_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects whose event_name is no registered event (exact match)."""
    return _with_verdict(spark, data_dir, V.JSON_LACK_SCHEMA_ERR)


def check_field_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects of a known event with a different number of keys than its schema."""
    return _with_verdict(spark, data_dir, V.JSON_FIELD_NUM_ERR)


def check_field_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects whose last failing field is absent or null."""
    return _with_verdict(spark, data_dir, V.JSON_FIELD_NAME_ERR)


def check_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects whose last failing field has a value of the wrong JSON kind."""
    return _with_verdict(spark, data_dir, V.JSON_FIELD_TYP_ERR)


def filter_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose verdict is a registered event (membership, not a suffix test)."""
    names = registry(spark, data_dir).names
    return classified(spark, data_dir).where(F.col("verdict").isin(names)).select("line_id", "verdict")


def verdict_counts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per (log_date, attempt, verdict)."""
    return classified(spark, data_dir).groupBy("log_date", "attempt", "verdict").agg(
        F.count(F.lit(1)).alias("n")
    )


def unknown_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event, keys that appear but the schema lacks ('extra') and schema keys absent
    from lines ('missing'), with line counts."""
    reg = registry(spark, data_dir)
    objs = V.with_object(lines(spark, data_dir)).where(F.col(V.EVENT).isin(reg.names))
    spec_names = F.try_element_at(
        F.create_map(*[x for n in reg.names
                       for x in (F.lit(n), F.array(*[F.lit(f.name) for f in reg.fields(n)]))]),
        F.col(V.EVENT),
    )
    keys = F.map_keys(V.OBJ)
    extra = F.transform(F.array_except(keys, spec_names), lambda k: F.struct(k.alias("key"), F.lit("extra").alias("kind")))
    missing = F.transform(F.array_except(spec_names, keys), lambda k: F.struct(k.alias("key"), F.lit("missing").alias("kind")))
    rows = objs.select(F.col(V.EVENT).alias("event_name"), F.inline(F.concat(extra, missing)))
    return rows.groupBy("event_name", "key", "kind").agg(F.count(F.lit(1)).alias("n_lines"))


def accepted(spark: SparkSession, data_dir: str, latest_only: bool = False) -> DataFrame:
    """Accepted lines with their parsed object, for typed reads from the same parse."""
    names = registry(spark, data_dir).names
    return classified(spark, data_dir, latest_only=latest_only, keep_object=True).where(
        F.col("verdict").isin(names)
    )


def quarantine_reason_report(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Per date and error class of each date's latest delivery: rejected lines, distinct
    texts and one example line id, read from the stored quarantine."""
    from tidemark.session import fresh_dir
    from tidemark.sinks import staging

    root = quarantine_dir or fresh_dir(spark, "quarantine")
    rejected = classified(spark, data_dir, latest_only=True).where(
        F.col("verdict").isin(list(V.ERROR_CODES))
    )
    staging.stage_all(rejected, root)
    q = staging.read_quarantine(spark, root)
    return q.groupBy(F.col("part_dt").alias("log_date"), "verdict").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("line").alias("n_distinct_texts"),
        F.min("line_id").alias("example_line_id"),
    )


def scan_json_with_schema(spark: SparkSession, data_dir: str, event: str = "role_recharge") -> DataFrame:
    """Accepted lines of ``event`` read into its registered, typed columns by key name."""
    reg = registry(spark, data_dir)
    ok = classified(spark, data_dir).where(F.col("verdict") == event)
    typed = ok.select("line_id", F.from_json("line", reg.struct(event)).alias("_r"))
    return typed.select("line_id", *[F.col(f"_r.`{f.name}`").alias(f.name) for f in reg.fields(event)])


def add_partition_column(spark: SparkSession, data_dir: str, event: str = "role_recharge") -> DataFrame:
    """Typed ``event`` rows of every delivery with part_dt = the row's log date appended."""
    reg = registry(spark, data_dir)
    ok = accepted(spark, data_dir).where(F.col("verdict") == event)
    return ok.select("line_id", *V.typed_columns(reg, event), F.col("log_date").alias("part_dt"))


def late_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date and event, accepted events whose own time falls before or after the date (UTC)."""
    ok = accepted(spark, data_dir, latest_only=True)
    seconds = F.try_variant_get(F.try_element_at(V.OBJ, F.lit("event_time")), "$", "bigint")
    # Whole seconds, so neither the session's time zone nor a time in microseconds matters.
    start = F.unix_date(F.to_date("log_date")).cast("bigint") * 86400
    rows = ok.select("log_date", F.col("verdict").alias("event_name"), (seconds - start).alias("_into_day"))
    return rows.groupBy("log_date", "event_name").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("_into_day") < 0).alias("n_earlier"),
        F.count_if(F.col("_into_day") >= 86400).alias("n_later"),
    )


def duplicate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts delivered more than once within the same delivery."""
    raw = tables.game_log_lines(spark, data_dir)
    # Only texts whose hash repeats are compared, so few lines are shuffled as text.
    raw = raw.select("log_date", "attempt", "line", F.xxhash64("line").alias("_hash"))
    keys = ["log_date", "attempt", "_hash"]
    repeated = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    counts = raw.join(repeated, keys).groupBy("log_date", "attempt", "line").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= 2)


def approx_distinct_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact accepted lines and sketch-estimated distinct users per date and event."""
    ok = accepted(spark, data_dir, latest_only=True)
    user = F.try_variant_get(F.try_element_at(V.OBJ, F.lit("user_id")), "$", "string")
    rows = ok.select("log_date", F.col("verdict").alias("event_name"), user.alias("user_id"))
    return rows.groupBy("log_date", "event_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        sketches.approx_distinct("user_id").alias("n_users_est"),
    )


def reject_rate_by_collector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date and collector (the folder a log file came from), of each date's latest
    delivery: lines, rejected lines and their share, to spot a collector that starts
    emitting bad lines."""
    raw = tables.game_log_lines(spark, data_dir).select(*LINE_COLUMNS, "file_name")
    src = latest_deliveries(raw)
    reg = registry(spark, data_dir)
    rows = V.classify(src, reg).select(
        "log_date", F.element_at(F.split("file_name", "/"), 2).alias("collector"),
        (~F.col("verdict").isin(reg.names)).alias("_rejected"),
    )
    return rows.groupBy("log_date", "collector").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("_rejected").alias("n_rejected"),
    ).withColumn("reject_rate", F.col("n_rejected") / F.col("n_lines"))


def quarantine_growth_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per error class and date of each date's latest delivery: rejected lines, the
    previous date's count for that class and the change, to alert when a class jumps.

    The window runs per error class over its dates only (one row per date), never
    over lines.
    """
    from pyspark.sql.window import Window

    rejected = classified(spark, data_dir, latest_only=True).where(F.col("verdict").isin(list(V.ERROR_CODES)))
    daily = rejected.groupBy("verdict", "log_date").agg(F.count(F.lit(1)).alias("n_rejected"))
    by_date = Window.partitionBy("verdict").orderBy("log_date")
    previous = F.lag("n_rejected").over(by_date)
    return daily.select(
        "verdict", "log_date", "n_rejected",
        previous.alias("n_previous"),
        (F.col("n_rejected") - F.coalesce(previous, F.lit(0))).alias("change"),
    )
