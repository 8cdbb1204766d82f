"""Running totals over time for keys of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLICE_LENGTH = 3600


def with_running_total(rows: DataFrame, keys: list[str], time: str, amount: str, total: str,
                       slice_length: int = SLICE_LENGTH) -> DataFrame:
    """``rows`` with ``total``: the sum of ``amount`` over all rows of the same keys up to, and
    including, the row's time.

    Times are integers. Rows are added up within slices of ``slice_length``, and what a slice
    starts with comes from one row for each key and slice before it, so a very busy key is
    spread over as many tasks as it has slices.
    """
    sliced = rows.withColumn("_slice", F.expr(f"`{time}` div {int(slice_length)}"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy(*keys, "_slice").agg(F.sum(amount).alias("_sum")).select(
        *(F.col(k).alias(f"_of_{k}") for k in keys), F.col("_slice").alias("_in"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))

    # In this order alone, rows of the same time are added up together.
    so_far = F.sum(amount).over(Window.partitionBy(*keys, "_slice").orderBy(time))
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys),
                  F.col("_slice") == F.col("_in"))
    return sliced.withColumn("_so_far", so_far).join(starts, same).select(
        *rows.columns, (F.col("_start") + F.col("_so_far")).alias(total))
