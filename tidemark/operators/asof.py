"""As-of join: the value that was valid for a key at a given time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLICE_SECONDS = 3600


def with_value_as_of(rows: DataFrame, changes: DataFrame, key: str, time: str, value: str,
                     slice_length: int = SLICE_SECONDS) -> DataFrame:
    """``rows`` with ``value``: that of the key's change with the latest time not after the row's.

    ``changes`` holds (key, time, value). Of several changes at one time the highest value
    counts; a row before the key's first change gets null. Times are integers. No row is paired
    with every change of its key: both tables are sorted together by key and time, and the last
    value is carried forward. That happens within slices of ``slice_length``, and what a
    slice starts with comes from one row for each key and slice before it, so a very busy key
    is spread over as many tasks as it has slices.
    """
    steps = changes.where(F.col(value).isNotNull()).groupBy(key, time).agg(F.max(value).alias("_new"))
    whole = F.struct(*(F.col(c) for c in rows.columns))
    both = rows.select(key, time, whole.alias("_row"), F.lit(None).cast(steps.schema["_new"].dataType).alias("_new")).unionByName(
        steps.select(key, time, F.lit(None).cast(rows.select(whole.alias("_row")).schema["_row"].dataType).alias("_row"), "_new")
    ).withColumn("_slice", F.floor(F.col(time) / slice_length))

    per_slice = both.groupBy(key, "_slice").agg(
        F.max_by("_new", F.when(F.col("_new").isNotNull(), F.col(time))).alias("_last"))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    per_slice = per_slice.select(
        F.col(key).alias("_of"), F.col("_slice").alias("_in"), F.last("_last", ignorenulls=True).over(before).alias("_start"))

    # Changes sort before the rows of the same second.
    so_far = Window.partitionBy(key, "_slice").orderBy(time, F.col("_row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    carried = both.withColumn("_now", F.last("_new", ignorenulls=True).over(so_far)).where(F.col("_row").isNotNull())
    same = (F.col(key).eqNullSafe(F.col("_of"))) & F.col("_slice").eqNullSafe(F.col("_in"))
    found: Column = F.coalesce("_now", "_start").alias(value)
    return carried.join(per_slice, same).select("_row.*", found)
