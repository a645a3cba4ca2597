"""Fan parsed profile documents out into the four flat tables.

Input is :func:`lumenpost.sources.profiles.valid_profiles`: one row per
distinct usable capture with the parsed ``user`` struct.  Keys restart in
every extraction run, as the extractor's counters do:

* ``id_user`` = ``id_acc``: rank of ``ord`` among the run's usable captures;
* ``id_bizz``: the same rank among the run's business captures;
* ``id_post``: 1.. over the run's posts by (profile order, edge position).

All numbering goes through :mod:`lumenpost.operators.sequence`, so no run is
ever funnelled through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenpost.functions.posts import POST_URL_BASE, extract_hashtags, post_url
from lumenpost.operators.sequence import running_total
from lumenpost.sources.profiles import post_edges

def _user(field: str) -> Column:
    return F.col("user").getField(field)


def _count(edge: str) -> Column:
    return F.col("user").getField(edge).getField("count")


def number_profiles(profiles: DataFrame, name: str = "profile_no") -> DataFrame:
    """Rank each capture by ``ord`` within its run (1-based, gapless)."""
    return running_total(profiles, ["ord"], name, partition_by=["run_id"])


def users(numbered: DataFrame) -> DataFrame:
    """The ``user`` table: one row per capture (expects ``profile_no``)."""
    return numbered.select(
        "run_id",
        F.col("profile_no").alias("id_user"),
        _user("id").try_cast("bigint").alias("id_num"),
        _user("username").alias("username"),
        _user("full_name").alias("full_name"),
        _user("external_url").alias("external_url"),
        F.col("captured_at").alias("audit_ts"),
    )


def accounts(numbered: DataFrame) -> DataFrame:
    """The ``user_account`` table of counts and flags (expects ``profile_no``)."""
    return numbered.select(
        "run_id",
        F.col("profile_no").alias("id_acc"),
        _user("id").try_cast("bigint").alias("user_id"),
        _count("edge_followed_by").alias("followers_count"),
        _count("edge_follow").alias("following_count"),
        _user("is_private").alias("private"),
        _user("is_verified").alias("verified"),
        _user("profile_pic_url").alias("profile_pic_url"),
        _count("edge_owner_to_timeline_media").alias("no_of_posts"),
        _user("country_block").alias("blocked_in_country"),
        _user("is_business_account").alias("business_account"),
        F.col("captured_at").alias("audit_ts"),
    )


def business_accounts(profiles: DataFrame) -> DataFrame:
    """The ``business_account`` table: business captures, ranked within their run."""
    business = profiles.where(_user("is_business_account"))
    numbered = running_total(business, ["ord"], "id_bizz", partition_by=["run_id"])
    return numbered.select(
        "run_id",
        "id_bizz",
        _user("id").try_cast("bigint").alias("user_id"),
        _user("external_url").alias("bizz_ext_url"),
        _user("business_category_name").alias("business_category"),
        _user("business_contact_method").alias("contact_method"),
        _user("business_address_json").alias("business_address"),
        _user("business_email").alias("email"),
        _user("business_phone_number").alias("phone_number"),
        F.col("captured_at").alias("audit_ts"),
    )


def edge_count() -> Column:
    edges = post_edges()
    return F.when(edges.isNull(), F.lit(0)).otherwise(F.size(edges))


def post_nodes(profiles: DataFrame, *carry: str) -> DataFrame:
    """One row per timeline edge: ``position`` (0-based) and the post ``node``.

    A profile with no edges gives no row.
    """
    return profiles.select(
        *carry, "capture_id", "run_id", "ord", "captured_at",
        _user("id").try_cast("bigint").alias("owner_id"),
        F.posexplode(post_edges()).alias("position", "edge"),
    ).withColumn("node", F.col("edge").getField("node")).drop("edge")


def tagged_usernames(node: Column) -> Column:
    """Tagged usernames in order; null (not ``[]``) when nobody is tagged."""
    edges = node.getField("edge_media_to_tagged_user").getField("edges")
    return F.when(F.size(edges) > 0, F.transform(edges, lambda e: e.getField("node").getField("user").getField("username")))


def first_caption(node: Column) -> Column:
    """Text of the first caption edge; later captions are ignored."""
    return F.get(node.getField("edge_media_to_caption").getField("edges"), 0).getField("node").getField("text")


def caption_hashtags(profiles: DataFrame) -> DataFrame:
    """Each post's hashtag list from its first caption, by the split rule."""
    nodes = post_nodes(profiles)
    n = F.col("node")
    return nodes.select(
        "capture_id",
        F.col("position").cast("int").alias("position"),
        n.getField("shortcode").alias("shortcode"),
        extract_hashtags(first_caption(n)).alias("hashtag"),
    )


def posts(profiles: DataFrame, url_base: str = POST_URL_BASE) -> DataFrame:
    """The ``account_post`` table: one row per timeline edge, keyed per run.

    ``id_post`` = (posts of earlier profiles in the run) + position + 1, where
    the first term is a running sum of edge counts over captures in ``ord``
    order; audio and views are kept only for videos.
    """
    based = running_total(profiles, ["ord"], "_posts_through", partition_by=["run_id"], weight=edge_count())
    based = based.withColumn("_post_base", F.col("_posts_through") - edge_count())
    nodes = post_nodes(based, "_post_base")
    n = F.col("node")
    is_video = n.getField("is_video")
    return nodes.select(
        "run_id",
        (F.col("_post_base") + F.col("position") + 1).alias("id_post"),
        F.col("owner_id").alias("user_id"),
        n.getField("shortcode").alias("post_unique_code"),
        post_url(n.getField("shortcode"), url_base).alias("post_url"),
        is_video.alias("video"),
        F.when(is_video, n.getField("has_audio")).alias("audio_inclusion"),
        tagged_usernames(n).alias("tagged_users"),
        F.when(is_video, n.getField("video_view_count")).alias("view_count"),
        n.getField("edge_media_to_comment").getField("count").alias("comment_count"),
        n.getField("edge_liked_by").getField("count").alias("like_count"),
        extract_hashtags(first_caption(n)).alias("hashtag"),
        n.getField("taken_at_timestamp").alias("upload_ts"),
        F.col("captured_at").alias("audit_ts"),
    )


def post_sequence(profiles: DataFrame) -> DataFrame:
    """Number every post 1..N over the whole input by (run, profile order, position).

    Buckets are (run, block of ``ord`` values); each capture's base is the
    running sum of edge counts before it, so posts are numbered where they
    are exploded and no task ever sees more than one bucket.
    """
    based = running_total(
        profiles, ["run_id", "ord"], "_posts_through",
        bucket_by=[F.col("run_id"), F.floor(F.col("ord") / F.lit(1 << 16))],
        weight=edge_count(),
    )
    based = based.withColumn("_post_base", F.col("_posts_through") - edge_count())
    nodes = post_nodes(based, "_post_base")
    return nodes.select(
        "capture_id",
        F.col("position").cast("int").alias("position"),
        (F.col("_post_base") + F.col("position") + 1).alias("seq"),
    )


def normalize_key(handle: Column) -> Column:
    """Handle text as matched against usernames: trimmed, one leading '@' removed, lower case."""
    trimmed = F.regexp_replace(handle, r"^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+\z", "")
    return F.lower(F.regexp_replace(trimmed, r"^@", ""))


def select_targets(profile_rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Keep captures whose username matches a listed handle; a repeated handle adds no rows.

    ``first_ord`` is the smallest list position among the matching handles.
    The handle list is reduced to one row per normalised handle before the
    join, so the join never multiplies captures.
    """
    handles = targets.groupBy(normalize_key(F.col("handle")).alias("_key")).agg(F.min("ord").alias("first_ord"))
    keyed = profile_rows.withColumn("_key", F.lower(F.col("username")))
    return keyed.join(handles, "_key").select("capture_id", "username", "first_ord")
