"""Exact top-k reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_n(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based ``rank``.

    ``orderBy().limit()`` runs as a per-partition top-n followed by a merge of at most
    n rows per partition; the rank is then numbered over those n rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_per_group(df: DataFrame, group: str, item: str, k: int, order: list[Column],
                  spread: int = 16) -> DataFrame:
    """Per group, the first ``k`` rows in ``order`` with their 1-based ``rank``.

    A first pass keeps the top k within (group, hash(item) mod spread), so a group
    with very many items is ranked by ``spread`` tasks; the second pass ranks at most
    k * spread candidates per group.
    """
    part = F.pmod(F.xxhash64(item), F.lit(spread))
    local = Window.partitionBy(group, "_part").orderBy(*order)
    candidates = (
        df.withColumn("_part", part)
        .withColumn("_r", F.row_number().over(local))
        .where(F.col("_r") <= k)
        .drop("_r", "_part")
    )
    final = Window.partitionBy(group).orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(final).cast("int"))
        .where(F.col("rank") <= k)
    )
