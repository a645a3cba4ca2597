"""As-of lookups: for each event, the latest observation at or before its time.

A join on the key with a ``time <=`` condition would pair every event with
every earlier observation of its key, and a window over the key would put
all of a busy account's events in one task.  Here both sides are cut into
time buckets:

1. within a (key, bucket), events and observations are merged into one
   time-ordered stream and each event takes the last observation before it
   (a window over one key's bucket only);
2. an event with no earlier observation in its own bucket falls back to the
   last observation of the key's earlier buckets, taken from a small table of
   one row per (key, bucket).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(events: DataFrame, observations: DataFrame, key: str, event_time: str,
                obs_time: str, values: Sequence[str],
                bucket: str | Callable[[Column], Column] = "month") -> DataFrame:
    """Add ``values`` of the latest observation with ``obs_time <= event_time`` (same key).

    ``event_time`` and ``obs_time`` are timestamps and ``bucket`` a
    ``date_trunc`` unit, or they are of any ordered type and ``bucket`` is a
    function that never falls as they grow.  Events without any earlier observation get nulls.
    """
    def b(c: str) -> Column:
        return bucket(F.col(c)) if callable(bucket) else F.date_trunc(bucket, F.col(c))

    obs_struct = F.struct(F.col(obs_time).alias("_at"), *[F.col(v) for v in values])
    obs = observations.select(
        F.col(key), b(obs_time).alias("_bucket"), F.col(obs_time).alias("_t"), F.lit(0).alias("_is_event"),
        obs_struct.alias("_obs"),
    )
    ev_struct = F.struct(*[F.col(c) for c in events.columns])
    ev = events.select(
        F.col(key), b(event_time).alias("_bucket"), F.col(event_time).alias("_t"), F.lit(1).alias("_is_event"),
        ev_struct.alias("_ev"),
    )

    # 1. As-of within the same bucket: observations sort before events at equal time.
    stream = (
        ev.withColumn("_obs", F.lit(None).cast(obs.schema["_obs"].dataType))
        .unionByName(obs.withColumn("_ev", F.lit(None).cast(ev.schema["_ev"].dataType)))
    )
    # Observations at the same time are ordered by their values, so the pick
    # matches the greatest (time, values) used for earlier buckets.
    w = (Window.partitionBy(key, "_bucket").orderBy("_t", "_is_event", F.col("_obs").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = (
        stream.withColumn("_found", F.last("_obs", ignorenulls=True).over(w))
        .where(F.col("_is_event") == 1)
        .select(key, "_bucket", "_ev", "_found")
    )

    # 2. Fallback: the last observation of the key's earlier buckets, carried
    #    forward over every bucket that holds events or observations.
    per_bucket = obs.groupBy(key, "_bucket").agg(F.max("_obs").alias("_last"))
    buckets = ev.select(key, "_bucket").unionByName(obs.select(key, "_bucket")).distinct()
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.join(per_bucket, [key, "_bucket"], "left").select(
        key, "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))

    matched = within.join(carried, [key, "_bucket"], "left")
    match = F.coalesce(F.col("_found"), F.col("_before"))
    return matched.select(
        *[F.col("_ev").getField(c).alias(c) for c in events.columns],
        *[match.getField(v).alias(v) for v in values],
    )


def previous_in_order(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str],
                      bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<value>``: the values of the row before each row in ``order``, per ``key``.

    Like ``lag`` over a window partitioned by ``key``, but the window only
    spans one (key, bucket) slice (``bucket`` must be monotone in ``order``,
    for example the month of a time); the first row of a slice takes the last
    row of the key's earlier slices from a small per-slice table.
    """
    sliced = df.withColumn("_slice", bucket)
    w = Window.partitionBy(key, "_slice").orderBy(*order)
    within = sliced.withColumns({f"_lag_{v}": F.lag(v).over(w) for v in values}).withColumn(
        "_first_in_slice", F.row_number().over(w) == 1)
    packed = F.struct(*[F.col(c) for c in order], *[F.col(v).alias(f"_v_{v}") for v in values])
    last_per_slice = sliced.groupBy(key, "_slice").agg(F.max(packed).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_per_slice.select(key, "_slice", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    joined = within.join(carried, [key, "_slice"], "left")
    return joined.select(
        *df.columns,
        *[F.when(F.col("_first_in_slice"), F.col("_carried").getField(f"_v_{v}"))
          .otherwise(F.col(f"_lag_{v}")).alias(f"{prefix}{v}") for v in values],
    )
