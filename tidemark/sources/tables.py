"""Readers for the raw tables a deployment delivers as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def game_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered game-log lines: line_id, log_date, attempt, file_name, line_no, line."""
    return read_table(spark, data_dir, "game_log_lines")


def schema_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event schemas, one row per field: event_name, field_pos, field_name, field_type."""
    return read_table(spark, data_dir, "schema_registry")


def dns_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw DNS resolver log lines: req_id, log_date, line."""
    return read_table(spark, data_dir, "dns_lines")


def target_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched DNS targets: target_ip, is_hot, added_on."""
    return read_table(spark, data_dir, "target_watchlist")


def bucket_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored key placement: key, seq, bucket, n_buckets."""
    return read_table(spark, data_dir, "bucket_map")


def chat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat messages: msg_id, sent_at, server_id, channel, role_id, text."""
    return read_table(spark, data_dir, "chat_lines")

