"""Text folders read as lines."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# What comes before the path in "file:///a", "file:/a" and "hdfs://host/a".
SCHEME = "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _decoded_path(uri: str) -> F.Column:
    """The path in a file URI, %XX escapes decoded ('+' is a literal plus in a path)."""
    path = F.regexp_replace(uri, SCHEME, "")
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, folder: str, with_file: bool = False,
               line_sep: str | None = "\n") -> DataFrame:
    """Every line of every file below ``folder`` (recursively), blank lines included.

    Lines split at ``line_sep`` only, so a carriage return inside a line is kept and no line
    is trimmed or merged; None splits at '\\n', '\\r' and '\\r\\n'. With ``with_file`` the path of the line's file, relative to
    ``folder``, is added as ``file_name``.
    """
    df = spark.read.text(folder, recursiveFileLookup=True, lineSep=line_sep)
    if not with_file:
        return df.select(F.col("value").alias("line"))
    root = re.sub(SCHEME, "", folder).rstrip("/") + "/"
    path = df.select(F.col("value").alias("line"), _decoded_path("_metadata.file_path").alias("_p"))
    start = F.instr(F.col("_p"), F.lit(root)) + F.lit(len(root))
    return path.select(F.col("_p").substr(start, F.length("_p")).alias("file_name"), "line")
