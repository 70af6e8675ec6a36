"""Running totals over groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, group: list[str], chunk: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over a group's rows up to and including this one.

    Rows of a group are ordered by ``chunk``, then by ``order``. A chunk is summed on
    its own, and the totals of earlier chunks are added from a small table with one
    row per chunk, so the largest sorted unit is a chunk and not a group. ``group``
    columns must not be null.
    """
    keys = [*group, chunk]
    sums = df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.withColumn("_inside", F.sum(value).over(inside))
        .join(offsets, keys)
        .withColumn(out, F.col("_before") + F.col("_inside"))
        .drop("_before", "_inside")
    )
