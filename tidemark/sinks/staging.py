"""The staging area: every delivered line, stored verbatim under its date and verdict.

Layout: ``<root>/part_dt=<date>/verdict=<verdict>/part-*.parquet`` holding
``(line_id, line)``. The verdict lives only in the folder name. Error verdicts form
the quarantine: they are kept for inspection and never loaded. Staging a date
replaces everything previously staged for that date and nothing else.

Writes are rebalanced on the folder columns: the adaptive planner then writes about
one file per folder, while still splitting a folder whose rows are too many for one
task (a date where most lines fail, say).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.validate import ERROR_CODES
from tidemark.session import conf_override

_SAFE_DATE = re.compile(r"[A-Za-z0-9_-]+")

STAGED_SCHEMA = "line_id bigint, line string, part_dt string, verdict string"
DATE_FOLDER_SCHEMA = "line_id bigint, line string, verdict string"

# Spark divides a file among tasks only between its row groups. Lines that are read back are parsed,
# which takes far longer than reading, so their files have many row groups: one for each 2 MB.
LINE_FILES = {"parquet.block.size": str(2 << 20)}


def check_date(date: str) -> str:
    """Refuse a partition date that could escape its folder or its SQL literal."""
    if not isinstance(date, str) or not _SAFE_DATE.fullmatch(date):
        raise ValueError(f"invalid partition date {date!r}: expected [A-Za-z0-9_-]+")
    return date


def stage_date(classified: DataFrame, root: str, date: str) -> str:
    """Write one date's classified lines, replacing all of that date's staged output."""
    check_date(date)
    path = f"{root.rstrip('/')}/part_dt={date}"
    (
        classified.select("line_id", "line", "verdict")
        .hint("rebalance", "verdict")
        .write.mode("overwrite")
        .options(**LINE_FILES)
        .partitionBy("verdict")
        .parquet(path)
    )
    return path


def stage_all(classified: DataFrame, root: str, date_col: str = "log_date") -> None:
    """Write several dates at once into a new staging root (no earlier output to replace)."""
    (
        classified.select("line_id", "line", F.col(date_col).alias("part_dt"), "verdict")
        .hint("rebalance", "part_dt", "verdict")
        .write.mode("errorifexists")
        .options(**LINE_FILES)
        .partitionBy("part_dt", "verdict")
        .parquet(root)
    )


def replace_folders(lines: DataFrame, root: str, folders: set[tuple[str, str]]) -> None:
    """Replace the staged ``folders`` (date, verdict) by what ``lines`` (as in ``STAGED_SCHEMA``) hold of
    them; those without any line are emptied, all others stay."""
    with conf_override(lines.sparkSession, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        lines.hint("rebalance", "part_dt", "verdict").write.mode("overwrite").options(**LINE_FILES).partitionBy(
            "part_dt", "verdict").parquet(root)
    kept = {tuple(r) for r in lines.select("part_dt", "verdict").distinct().collect()}
    for date, verdict in folders - kept:
        lines.select("line_id", "line").limit(0).write.mode("overwrite").parquet(
            f"{root}/part_dt={check_date(date)}/verdict={verdict}")


def read_staged(spark: SparkSession, root: str) -> DataFrame:
    """The whole staging area, or one ``part_dt=...`` folder of it; filters on part_dt
    and verdict prune folders."""
    schema = DATE_FOLDER_SCHEMA if "/part_dt=" in root else STAGED_SCHEMA
    return spark.read.schema(schema).parquet(root)


def read_staged_folder(spark: SparkSession, root: str, date: str, verdict: str,
                       present: bool = True) -> DataFrame:
    """One date's lines of one verdict, listing only that folder.

    ``present=False`` (the delivery had no such line, so the folder was never
    written) gives an empty frame of the same schema.
    """
    check_date(date)
    if not present:
        return spark.createDataFrame([], STAGED_SCHEMA)
    path = f"{root.rstrip('/')}/part_dt={date}/verdict={verdict}"
    return spark.read.schema(STAGED_SCHEMA).option("basePath", root).parquet(path)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Only the rejected lines; accepted folders are never opened."""
    return read_staged(spark, root).where(F.col("verdict").isin(list(ERROR_CODES)))
