"""DNS request lines: field extraction, the watch-list filter and client prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import net


def parse_lines(dns: DataFrame, keep: tuple[str, ...] = ("req_id", "log_date"),
                strict: bool = False) -> DataFrame:
    """Take the client (field 0) and target (field 3) from raw comma-separated lines.

    ``target_ip`` is null when the line has fewer than 4 fields; ``n_fields`` counts
    fields with trailing empty ones dropped. With ``strict`` a short line fails the
    job instead.
    """
    parts = net.fields(F.col("line"))
    split = dns.select(*keep, "line", parts.alias("_parts"))
    short = F.lit(None).cast("string")
    if strict:
        short = F.raise_error(F.concat(F.lit("DNS line has fewer than 4 fields: "), F.col("line")))
    fields = F.struct(
        net.field(F.col("_parts"), 0).alias("client_ip"),
        F.when(net.has_fields(F.col("_parts"), 4), net.field(F.col("_parts"), 3))
        .otherwise(short).alias("target_ip"),
        F.size("_parts").alias("n_fields"),
    )
    # The fields come out of a one-row generator, so a filter on them (the watch
    # list, say) is evaluated on the split line instead of splitting it again.
    return split.select(*keep, "line", F.inline(F.array(fields)))


def keep_watched(parsed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep lines whose target equals a watched target exactly; add ``is_hot``.

    Near misses (' 198.51.100.23', '198.51.100.230') are dropped: the comparison is
    on the unchanged field.
    """
    flags = watchlist.groupBy("target_ip").agg(F.max(F.coalesce("is_hot", F.lit(False))).alias("is_hot"))
    return parsed.join(flags, "target_ip").select(*parsed.columns, flags["is_hot"])


def with_prefix(watched: DataFrame, strict: bool = False) -> DataFrame:
    """Add the client's /24 prefix and drop lines whose client holds no '.'; with
    ``strict`` such a line fails the job instead."""
    prefix = net.ip_prefix(F.col("client_ip"))
    if strict:
        prefix = F.coalesce(prefix, F.raise_error(F.concat(F.lit("client without '.': "), F.col("client_ip"))))
    return watched.withColumn("client_prefix", prefix).where(F.col("client_prefix").isNotNull())


def watched_pairs(dns: DataFrame, watchlist: DataFrame, strict: bool = False) -> DataFrame:
    """(req_id, log_date, target_ip, client_prefix, is_hot) for every usable watched line.

    With ``strict`` a short line or a watched line whose client has no '.' fails
    the job rather than being skipped.
    """
    pairs = with_prefix(keep_watched(parse_lines(dns, strict=strict), watchlist), strict=strict)
    return pairs.select("req_id", "log_date", "target_ip", "client_prefix", "is_hot")


def malformed_reason(parsed: DataFrame) -> DataFrame:
    """Add ``reason``: why the prefix jobs cannot use a line, by the first that applies."""
    reason = (
        F.when(F.col("line") == "", F.lit("empty"))
        .when(F.col("n_fields") < 4, F.lit("short"))
        .when(F.instr("client_ip", ".") == 0, F.lit("client_no_dot"))
        .when(net.last_digit(F.col("target_ip")).isNull(), F.lit("target_no_digit"))
    )
    return parsed.withColumn("reason", reason)
