"""Newest observation per entity.

The same account and post are captured again on every run, so trend work
first keeps one observation per entity.  This is a grouped ``max`` over a
struct whose leading fields are the ordering (capture time, then the
tie-breakers) and whose remaining fields are the values to keep: a single
aggregation with a map-side partial step, so an entity observed on every run
is reduced inside each task before anything is shuffled, unlike a window that
would ship every observation to one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_by(df: DataFrame, key: Sequence[str], order: Sequence[Column | str],
              keep: Sequence[str], extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per ``key``: the ``keep`` values of the row greatest by ``order``.

    Remaining ties are broken by the kept values themselves, so the result is
    deterministic.  Null ordering values sort lowest.  ``extra`` maps output
    names to further aggregates computed in the same aggregation.
    """
    extra = extra or {}
    ordering = [_col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    packed = F.struct(*ordering, *[F.col(c).alias(c) for c in keep])
    return (
        df.groupBy(*key)
        .agg(F.max(packed).alias("_latest"), *[agg.alias(name) for name, agg in extra.items()])
        .select(*key, *[F.col("_latest").getField(c).alias(c) for c in keep], *extra.keys())
    )


def latest_posts(decoded_posts: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Each post's latest observation: greatest capture time, then landed file, then likes.

    Rows whose capture time does not decode never count.
    """
    dated = decoded_posts.where(F.col("audit_ts").isNotNull())
    return latest_by(dated, ["post_unique_code"], ["audit_ts", "landed_file", "like_count"],
                     [c for c in keep if c != "post_unique_code"])


def latest_rows(df: DataFrame, key: Sequence[str], keep: Sequence[str],
                order: Sequence[str] = ("audit_ts", "landed_file")) -> DataFrame:
    """Latest dated row per key by ``order`` (capture time first)."""
    dated = df.where(F.col("audit_ts").isNotNull())
    return latest_by(dated, key, list(order), [c for c in keep if c not in key])
