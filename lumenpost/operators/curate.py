"""Curation of typed landed tables into the L1 shapes.

Curation is stateless, one ``select`` per table, so the same functions serve
batch jobs, mapped loads and streaming micro-batches alike.

* users: drop the capture time; unpartitioned.
* accounts: drop following, country block and business flags; add the
  capture date as ``year``/``month``/``day``.
* posts: drop owner, tagged users and upload epoch; add like and comment
  rates per hundred views and the upload date as ``year``/``month``/``day``.

The comment rate is computed from comments.  ``legacy=True`` reproduces the
original pipeline, whose comment rate was computed from likes and therefore
always equals the like rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lumenpost.functions.posts import date_parts, per_hundred_views, utc_date_of_epoch
from lumenpost.schemas import TYPED

CURATED_USER_COLUMNS = ["id_user", "id_num", "username", "full_name", "external_url"]
CURATED_ACCOUNT_COLUMNS = [
    "id_acc", "user_id", "followers_count", "private", "verified", "profile_pic_url",
    "no_of_posts", "audit_ts", "year", "month", "day",
]
CURATED_POST_COLUMNS = [
    "id_post", "post_unique_code", "post_url", "video", "audio_inclusion", "view_count",
    "comment_count", "like_count", "hashtag", "audit_ts", "performance_view_like",
    "performance_view_comment", "year", "month", "day",
]


def curate_users(users: DataFrame) -> DataFrame:
    return users.select(*CURATED_USER_COLUMNS)


def curate_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.withColumns(date_parts(F.to_date("audit_ts"))).select(*CURATED_ACCOUNT_COLUMNS)


def curate_posts(posts: DataFrame, legacy: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Rates and upload date for each typed post row.

    ``keep`` retains dropped columns (for example ``user_id``, which joins
    posts back to their accounts) after the standard ones.
    """
    like_rate = per_hundred_views("like_count", "view_count")
    comment_rate = like_rate if legacy else per_hundred_views("comment_count", "view_count")
    return (
        posts.withColumns({
            "performance_view_like": like_rate,
            "performance_view_comment": comment_rate,
        })
        .withColumns(date_parts(utc_date_of_epoch("upload_ts")))
        .select(*CURATED_POST_COLUMNS, *keep)
    )


CURATIONS = {"user": curate_users, "user_account": curate_accounts, "account_post": curate_posts}


def curated_schema(spark: SparkSession, table: str) -> StructType:
    """The declared schema of a curated table, date columns included."""
    typed = ", ".join(f"{name} {kind}" for name, kind in TYPED[table].items())
    return CURATIONS[table](spark.createDataFrame([], typed)).schema
