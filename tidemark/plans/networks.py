"""Client networks of the watched targets: stored summaries, and the players behind them.

Summaries have a row per date and target. One is a sketch of bounded size (see :mod:`tidemark.operators.sketches`) that stays exact up
to 16,384 networks. Summaries merge, so any range of dates is answered from them
alone, and one can be taken from another to estimate the networks that are new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import dns
from tidemark.operators.sketches import THETA_LG_NOM_ENTRIES as SIZE
from tidemark.plans.reports import Tables, loaded_tables
from tidemark.session import conf_override, fresh_dir
from tidemark.sources import tables

SCHEMA = "target_ip string, n_requests bigint, networks binary, log_date string"


def store_summaries(lines: DataFrame, watchlist: DataFrame, folder: str) -> None:
    """Summarize DNS lines (log_date, line) per date and watched target into ``folder``.

    Dates that are stored again are replaced. A date also keeps a row without target for its
    other lines, so dates without a usable watched line are known too.
    """
    watched = watchlist.select(F.col("target_ip").alias("_watched")).distinct()
    parsed = dns.parse_lines(lines, keep=("log_date",)).join(watched, F.col("target_ip") == F.col("_watched"), "left")
    prefix = dns.net.ip_prefix(F.col("client_ip"))
    target = F.when(prefix.isNotNull(), F.col("_watched"))
    found = parsed.select("log_date", target.alias("target_ip"), F.when(target.isNotNull(), F.concat(F.lit("="), prefix)).alias("_p"))
    summaries = found.groupBy("log_date", "target_ip").agg(
        F.count("*").alias("n_requests"), F.theta_sketch_agg("_p", SIZE).alias("networks"))
    with conf_override(lines.sparkSession, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        summaries.hint("rebalance", "log_date").write.mode("overwrite").partitionBy("log_date").parquet(folder)


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """All stored summaries."""
    return spark.read.schema(SCHEMA).parquet(folder)


def estimates_by_range(summaries: DataFrame, n_dates: int = 7) -> DataFrame:
    """(log_date, target_ip, n_requests, n_prefixes_est) for each date with the ``n_dates - 1`` dates
    stored before it: exact requests, estimated distinct networks."""
    dates = sorted(r["log_date"] for r in summaries.select("log_date").distinct().collect())
    ranges = [(last, own) for i, last in enumerate(dates) for own in dates[max(0, i - n_dates + 1) : i + 1]]
    # A few rows for each calendar date.
    to = summaries.sparkSession.createDataFrame(ranges, "_last string, log_date string")
    spread = summaries.where(F.col("target_ip").isNotNull()).join(F.broadcast(to), "log_date")
    return spread.groupBy(F.col("_last").alias("log_date"), "target_ip").agg(
        F.sum("n_requests").alias("n_requests"), _size(F.theta_union_agg("networks", SIZE)).alias("n_prefixes_est"))


def new_since(summaries: DataFrame, date: str) -> DataFrame:
    """(target_ip, n_new_est): networks seen on ``date`` or later and on no stored date before."""
    by_target = summaries.where(F.col("target_ip").isNotNull()).groupBy("target_ip")
    merged = lambda wanted: F.theta_union_agg(F.when(wanted, F.col("networks")), SIZE)
    both = by_target.agg(merged(F.col("log_date") >= date).alias("now"), merged(F.col("log_date") < date).alias("before"))
    return both.select("target_ip", _size(F.theta_difference("now", "before")).alias("n_new_est"))


def _size(sketch: Column) -> Column:
    return F.theta_sketch_estimate(sketch).cast("double")


def weekly_prefix_estimates(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Store a summary per date and watched target, and estimate each week's client networks from them."""
    folder = folder or fresh_dir(spark, "networks")
    store_summaries(tables.dns_lines(spark, data_dir), tables.target_watchlist(spark, data_dir), folder)
    return estimates_by_range(read_summaries(spark, folder))


def players_report(lines: DataFrame, watchlist: DataFrame, events: Tables) -> DataFrame:
    """(log_date, target_ip, n_users, n_prefixes): players active from a network that contacted a
    watched target on the same date, and how many such networks there are.

    Each network is joined once with the set of its targets, which is no longer than the watch
    list, after both sides were made distinct. Users and networks are then counted together.
    """
    prefix = dns.net.ip_prefix(F.col("client_ip"))
    contacts = dns.with_prefix(dns.keep_watched(dns.parse_lines(lines, keep=("log_date",)), watchlist)).groupBy(
        "log_date", F.col("client_prefix").alias("prefix")).agg(F.collect_set("target_ip").alias("targets"))
    players = None
    for table in events.values():
        if "client_ip" in table.columns:
            part = table.select(F.col("part_dt").alias("log_date"), prefix.alias("prefix"), "user_id").where("prefix is not null")
            players = part if players is None else players.unionByName(part)
    matches = players.distinct().join(contacts, ["log_date", "prefix"]).select(
        "log_date", "prefix", "user_id", F.explode("targets").alias("target_ip"))
    ids = F.inline(F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("id")) for kind in ("user_id", "prefix"))))
    once = matches.select("log_date", "target_ip", ids).distinct()
    return once.groupBy("log_date", "target_ip").agg(
        F.count_if(F.col("kind") == "user_id").alias("n_users"), F.count_if(F.col("kind") == "prefix").alias("n_prefixes"))


def watched_target_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players per date and watched target that were active from a network that contacted it."""
    return players_report(tables.dns_lines(spark, data_dir), tables.target_watchlist(spark, data_dir),
                          loaded_tables(spark, data_dir))
