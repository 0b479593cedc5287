"""Ranking operators.

An unpartitioned ``rank()`` window moves every row into one task.  When the
ranked metric is a two-place percentage it has at most 10,001 distinct
values, so the rank of a value is one plus the number of rows with a larger
value: count rows per value, take a running sum over that bounded table and
join it back by value.  Only the per-value table is small enough to
broadcast, and its size bound is a property of the metric, not of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A percentage rounded to two places lies in 0.00 .. 100.00.
PERCENT_VALUES = 10_001


def rank_desc(df: DataFrame, metric: str, rank_as: str, partition: Sequence[str] = ()) -> DataFrame:
    """SQL ``RANK()`` by descending ``metric`` within ``partition``: ties share a rank, gaps follow."""
    w = Window.partitionBy(*partition).orderBy(F.col(metric).desc_nulls_last())
    return df.withColumn(rank_as, F.rank().over(w))


def rank_desc_bounded(df: DataFrame, metric: str, rank_as: str) -> DataFrame:
    """Global descending ``RANK()`` over a metric with few distinct values (such as percentages).

    Equivalent to ``rank_desc`` without a partition, but the only single-task
    step runs over distinct metric values.  Null metrics rank last, after
    every value, as ``desc_nulls_last`` does.
    """
    counts = df.groupBy(metric).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(metric).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        metric, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(rank_as)
    )
    return df.join(F.broadcast(ranks), df[metric].eqNullSafe(ranks[metric]), "left").drop(ranks[metric])


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence, k: int, rank_as: str, buckets: int = 64, bucket_by: str | None = None
) -> DataFrame:
    """The first ``k`` rows of each ``group`` by ``order``, numbered 1..k in that order.

    A plain ``row_number()`` window over ``group`` sorts each whole group in
    one task, so a group holding a third of the rows would stall the stage.
    Here rows are first spread over ``buckets`` sub-groups by a hash of
    ``bucket_by`` (default: all columns), each sub-group keeps its own top
    ``k``, and only those ``buckets * k`` candidates per group are ranked
    again.  The top ``k`` of a union is always among the top ``k`` of its
    parts, so the result is exact; ``order`` must break every tie for it to
    be deterministic.
    """
    salt = F.pmod(F.xxhash64(*([bucket_by] if bucket_by else df.columns)), F.lit(buckets))
    first = Window.partitionBy(*group, "_bucket").orderBy(*order)
    candidates = (
        df.withColumn("_bucket", salt)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_bucket", "_r")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank_as, F.row_number().over(final).cast("int")).where(F.col(rank_as) <= k)
