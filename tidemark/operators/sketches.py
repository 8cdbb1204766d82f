"""Bounded-memory estimates: distinct counts and heavy hitters.

* Distinct counts use theta sketches with 2^14 nominal entries: exact while a
  group holds fewer distinct values than that, and about 0.8% relative standard
  error beyond. Sketches merge across partitions, so no group is gathered whole.
* Heavy hitters use the frequent-items sketch behind ``approx_top_k``; with M
  tracked items the count error is at most about 3.5/M of the stream length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THETA_LG_NOM_ENTRIES = 14
TRACKED_ITEMS = 10_000


def approx_distinct(col: str | Column, lg_nom_entries: int = THETA_LG_NOM_ENTRIES) -> Column:
    """Estimated number of distinct non-null values, as a double.

    The sketch passes over empty strings, so every value gets a character in front.
    """
    value = F.col(col) if isinstance(col, str) else col
    marked = F.concat(F.lit("="), value.cast("string"))
    return F.theta_sketch_estimate(F.theta_sketch_agg(marked, lg_nom_entries)).cast("double")


def top_items(df: DataFrame, item: str, k: int, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """(item, n_est, total) for the ``k`` items with the largest estimated counts.

    One aggregation pass; ``total`` is the exact number of non-null items.
    """
    sketch = F.expr(f"approx_top_k(`{item}`, {int(k)}, {int(tracked)})")
    summary = df.agg(sketch.alias("_top"), F.count(item).alias("total"))
    return summary.select(F.explode("_top").alias("_e"), "total").select(
        F.col("_e.item").alias(item), F.col("_e.count").cast("double").alias("n_est"), "total"
    )


def heavy_hitters(df: DataFrame, item: str, threshold: float, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """(item, share_est) for items whose estimated share reaches 90% of ``threshold``.

    The sketch's error (about 3.5/tracked of the total) is far below the 10% margin,
    so every item at or above the threshold is reported and none well below it.
    """
    cut = 0.9 * threshold
    k = int(math.ceil(1.0 / cut)) + 1
    top = top_items(df, item, k, tracked)
    share = (F.col("n_est") / F.col("total")).alias("share_est")
    return top.where(F.col("total") > 0).select(item, share).where(F.col("share_est") >= cut)
