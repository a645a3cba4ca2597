"""Gapless sequence numbers without a global sort through one task.

A plain ``row_number()`` over an unpartitioned window moves every row into a
single task.  Instead rows are cut into buckets of consecutive order values;
each bucket is numbered on its own (a partitioned window, so buckets spread
over the cluster), and each bucket's offset is the running total of the
buckets before it.  Only the small table of bucket totals, one row per bucket,
is ordered as a whole.

``weight`` generalises the count: numbering posts by (profile order, edge
position) is the running sum of each profile's edge count, so posts never need
to be exploded before they are numbered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Consecutive order values per bucket.  Order values are unique within a
# partition, so a bucket holds at most this many rows.
DEFAULT_BUCKET_WIDTH = 1 << 16


def running_total(df: DataFrame, order_by: Sequence[str], name: str,
                  partition_by: Sequence[str] = (), bucket_by: Sequence[Column] | None = None,
                  weight: Column | None = None, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``name``: the inclusive running sum of ``weight`` (default 1) in ``order_by`` order.

    The sum restarts for each value of ``partition_by``.  ``bucket_by`` must be
    monotone in ``order_by`` within a partition; by default it is the first
    order column divided by ``bucket_width``.  With unit weights and unique
    order values the result is 1, 2, 3, ... with no gaps or repeats.
    """
    if bucket_by is None:
        bucket_by = [F.floor(F.col(order_by[0]) / F.lit(bucket_width))]
    bucket_names = [f"_bucket{i}" for i in range(len(bucket_by))]
    w = (weight if weight is not None else F.lit(1)).cast("bigint")
    keyed = df.withColumns({**dict(zip(bucket_names, bucket_by)), "_weight": w})

    within = (Window.partitionBy(*partition_by, *bucket_names).orderBy(*order_by)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = keyed.withColumn("_within", F.sum("_weight").over(within))

    # Bucket totals come from the numbered rows, so both branches read the same
    # shuffle of the input instead of computing the input twice.
    totals = numbered.groupBy(*partition_by, *bucket_names).agg(F.max("_within").alias("_total"))
    earlier = (Window.partitionBy(*partition_by).orderBy(*bucket_names)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *partition_by, *bucket_names,
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"),
    )
    return (
        numbered.join(offsets, [*partition_by, *bucket_names])
        .withColumn(name, F.col("_offset") + F.col("_within"))
        .drop(*bucket_names, "_weight", "_within", "_offset")
    )


def gapless_sequence(df: DataFrame, order_by: Sequence[str], name: str = "seq",
                     partition_by: Sequence[str] = (), bucket_by: Sequence[Column] | None = None,
                     bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Number rows 1..N in ``order_by`` order within each ``partition_by`` group."""
    return running_total(df, order_by, name, partition_by=partition_by, bucket_by=bucket_by,
                         bucket_width=bucket_width)
