"""Keyed tables maintained by merging new observations into them.

Two forms:

* a current-state table (one row per key, the newest observation, plus the
  first time the key was seen).  The merge is a grouped ``max``/``min`` over
  the union of the table and the new rows, so it is commutative, associative
  and idempotent: merging files in any order, or merging a file twice, gives
  the same table.

* a versioned history (type-2 slowly changing dimension): one row per span of
  consecutive captures with unchanged attributes, with ``valid_from``,
  ``valid_to`` and ``is_current``.  A version keeps the times of its captures in
  ``captured_at`` (an entity is captured once a run), so a late capture splits it
  where it belongs: merging captures in any order, or twice, gives the same
  history as building it from all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_current(current: DataFrame | None, incoming: DataFrame, key: str, order: Sequence[str],
                  values: Sequence[str], at: str = "audit_ts") -> DataFrame:
    """Merge observations into a current-state table.

    ``incoming`` rows carry ``key``, ``at`` and ``values``; the table carries
    ``key``, ``values``, ``first_seen`` and ``last_seen``.  A row replaces the
    stored one when it is greater by ``order`` (``at`` first).
    """
    rows = incoming.where(F.col(at).isNotNull()).select(
        key, *values, F.col(at).alias("first_seen"), F.col(at).alias("last_seen"))
    if current is not None:
        rows = current.select(key, *values, "first_seen", "last_seen").unionByName(rows)
    ranked_order = ["last_seen" if c == at else c for c in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(ranked_order)],
                      *[F.col(c).alias(c) for c in values])
    merged = rows.groupBy(key).agg(F.max(packed).alias("_m"), F.min("first_seen").alias("first_seen"),
                                   F.max("last_seen").alias("last_seen"))
    return merged.select(key, *[F.col("_m").getField(c).alias(c) for c in values], "first_seen", "last_seen")


def versions_from_captures(captures: DataFrame, key: str, attrs: Sequence[str], at: str = "audit_ts") -> DataFrame:
    """Collapse captures (one per key and time) into spans of unchanged ``attrs``.

    A new span starts whenever the attributes differ from the previous
    capture's (nulls equal to nulls).  The window is per key, so its size is
    one entity's number of captures.
    """
    w = Window.partitionBy(key).orderBy(at)
    current = F.struct(*[F.col(a) for a in attrs])
    changed = F.coalesce(~F.lag(current).over(w).eqNullSafe(current), F.lit(True))
    spans = (
        captures.withColumn("_start", changed.cast("int"))
        .withColumn("_span", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(key, "_span")
        .agg(F.max(current).alias("_a"), F.min(at).alias("valid_from"),
             F.sort_array(F.collect_list(at)).alias("captured_at"))
    )
    nxt = Window.partitionBy(key).orderBy("valid_from")
    return spans.select(
        key, *[F.col("_a").getField(a).alias(a) for a in attrs], "valid_from",
        F.lead("valid_from").over(nxt).alias("valid_to"), "captured_at",
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_history(history: DataFrame | None, captures: DataFrame, key: str, attrs: Sequence[str],
                  at: str = "audit_ts") -> DataFrame:
    """Merge new captures into a versioned history table.

    Only keys with new captures are recomputed; the versions of other keys
    are carried over unchanged.  Of captures at one time the one with the
    greatest attributes counts.
    """
    affected = new = captures.select(key, *attrs, at)
    if history is not None:
        touched = new.select(key).distinct()
        stored = history.join(touched, key, "left_semi").select(key, *attrs, F.explode("captured_at").alias(at))
        affected = stored.unionByName(new)
    one_per_time = affected.groupBy(key, at).agg(F.max(F.struct(*attrs)).alias("_a")).select(
        key, at, *[F.col("_a").getField(a).alias(a) for a in attrs])
    recomputed = versions_from_captures(one_per_time, key, attrs, at)
    if history is None:
        return recomputed
    untouched = history.join(touched, key, "left_anti")
    return untouched.unionByName(recomputed.select(*history.columns))
