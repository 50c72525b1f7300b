"""Running totals over groups of any size, without sorting a group in one task.

A row carries a bucket number that grows with its order in the group. Each bucket
is summed on its own; a small table of bucket sums gives every bucket its start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canteiro.sources.tables import stored

ROWS_PER_BUCKET = 100_000
LEAST_BUCKETS = 1024


def bucket_count(rows: int) -> int:
    """Enough buckets that an even spread leaves a bounded number of rows in each."""
    return max(LEAST_BUCKETS, -(-rows // ROWS_PER_BUCKET))


def bucket_starts(df: DataFrame, groups: Sequence[str], bucket: str, amount: Column) -> DataFrame:
    """Per group and bucket: ``_start``, the amounts in the buckets before, and ``_total`` of the group."""
    sums = stored(df.groupBy(*groups, bucket).agg(F.sum(amount).alias("_sum")), "bucket-sums")
    whole = Window.partitionBy(*groups)
    before = whole.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(
        *groups,
        bucket,
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"),
        F.sum("_sum").over(whole).alias("_total"),
    )


def running_total(
    df: DataFrame,
    groups: Sequence[str],
    bucket: str,
    order: Sequence[str],
    amount: Column,
    starts: DataFrame,
    before: str,
    total: str,
) -> DataFrame:
    """Add ``before``, the amounts ahead of the row in its group, and ``total`` of the group.

    ``groups`` and ``bucket`` hold no nulls; ``order`` sorts the rows of a bucket.
    """
    ahead = Window.partitionBy(*groups, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn(before, F.coalesce(F.sum(amount).over(ahead), F.lit(0)))
        .join(starts, [*groups, bucket])
        .withColumn(before, F.col(before) + F.col("_start"))
        .withColumnRenamed("_total", total)
        .drop("_start")
    )
