"""Schemas of the profile document and of the four extracted tables.

The profile document is parsed with a declared nested schema: no inference
pass over the payloads, and unknown keys (biography, display urls, paging
information) are ignored.  Leaf types follow how each value is used.

The four flat tables exist in two shapes:

* landed (L0): every column is text, as a CSV reader returns it, plus
  ``landed_file``, the L0 file the row came from;
* typed: the same columns with their declared types (``TYPED``).
"""

from __future__ import annotations

from pyspark.sql import types as T

_COUNT = T.StructType([T.StructField("count", T.LongType())])


def _edges(node: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("edges", T.ArrayType(T.StructType([T.StructField("node", node)])))])


POST_NODE = T.StructType([
    T.StructField("shortcode", T.StringType()),
    T.StructField("is_video", T.BooleanType()),
    T.StructField("has_audio", T.BooleanType()),
    T.StructField("video_view_count", T.LongType()),
    T.StructField("edge_media_to_tagged_user", _edges(T.StructType([
        T.StructField("user", T.StructType([T.StructField("username", T.StringType())])),
    ]))),
    T.StructField("edge_media_to_comment", _COUNT),
    T.StructField("edge_liked_by", _COUNT),
    T.StructField("edge_media_to_caption", _edges(T.StructType([T.StructField("text", T.StringType())]))),
    T.StructField("taken_at_timestamp", T.LongType()),
])

PROFILE_USER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("external_url", T.StringType()),
    T.StructField("edge_followed_by", _COUNT),
    T.StructField("edge_follow", _COUNT),
    T.StructField("is_private", T.BooleanType()),
    T.StructField("is_verified", T.BooleanType()),
    T.StructField("profile_pic_url", T.StringType()),
    T.StructField("country_block", T.BooleanType()),
    T.StructField("is_business_account", T.BooleanType()),
    T.StructField("business_category_name", T.StringType()),
    T.StructField("business_contact_method", T.StringType()),
    T.StructField("business_address_json", T.StringType()),
    T.StructField("business_email", T.StringType()),
    T.StructField("business_phone_number", T.StringType()),
    T.StructField("edge_owner_to_timeline_media", T.StructType([
        T.StructField("count", T.LongType()),
        T.StructField("edges", T.ArrayType(T.StructType([T.StructField("node", POST_NODE)]))),
    ])),
])

PROFILE_DOCUMENT = T.StructType([
    T.StructField("graphql", T.StructType([T.StructField("user", PROFILE_USER)])),
])

# Column names and order of the four flat tables, as the extractor writes them.
USER_COLUMNS = ["id_user", "id_num", "username", "full_name", "external_url", "audit_ts"]
USER_ACCOUNT_COLUMNS = [
    "id_acc", "user_id", "followers_count", "following_count", "private", "verified",
    "profile_pic_url", "no_of_posts", "blocked_in_country", "business_account", "audit_ts",
]
BUSINESS_ACCOUNT_COLUMNS = [
    "id_bizz", "user_id", "bizz_ext_url", "business_category", "contact_method",
    "business_address", "email", "phone_number", "audit_ts",
]
ACCOUNT_POST_COLUMNS = [
    "id_post", "user_id", "post_unique_code", "post_url", "video", "audio_inclusion",
    "tagged_users", "view_count", "comment_count", "like_count", "hashtag", "upload_ts", "audit_ts",
]

TABLE_COLUMNS = {
    "user": USER_COLUMNS,
    "user_account": USER_ACCOUNT_COLUMNS,
    "business_account": BUSINESS_ACCOUNT_COLUMNS,
    "account_post": ACCOUNT_POST_COLUMNS,
}

# Declared type of every column of the four tables.
TYPED = {
    "user": {
        "id_user": "bigint", "id_num": "bigint", "username": "string", "full_name": "string",
        "external_url": "string", "audit_ts": "timestamp",
    },
    "user_account": {
        "id_acc": "bigint", "user_id": "bigint", "followers_count": "bigint",
        "following_count": "bigint", "private": "boolean", "verified": "boolean",
        "profile_pic_url": "string", "no_of_posts": "bigint", "blocked_in_country": "boolean",
        "business_account": "boolean", "audit_ts": "timestamp",
    },
    "business_account": {
        "id_bizz": "bigint", "user_id": "bigint", "bizz_ext_url": "string",
        "business_category": "string", "contact_method": "string", "business_address": "string",
        "email": "string", "phone_number": "string", "audit_ts": "timestamp",
    },
    "account_post": {
        "id_post": "bigint", "user_id": "bigint", "post_unique_code": "string", "post_url": "string",
        "video": "boolean", "audio_inclusion": "boolean", "tagged_users": "array<string>",
        "view_count": "bigint", "comment_count": "bigint", "like_count": "bigint",
        "hashtag": "array<string>", "upload_ts": "bigint", "audit_ts": "timestamp",
    },
}

# Columns where the extractor writes NA for "not applicable" (photos, empty captions).
NOT_APPLICABLE_COLUMNS = ("audio_inclusion", "view_count", "hashtag")

# Landed table names in the store, by extracted table name.
LANDED_TABLES = {
    "user": "landed_users",
    "user_account": "landed_accounts",
    "business_account": "landed_business",
    "account_post": "landed_posts",
}


def landed_text_schema(table: str, with_file: bool = True) -> T.StructType:
    """All-text schema of one landed CSV table, optionally with ``landed_file``."""
    names = TABLE_COLUMNS[table] + (["landed_file"] if with_file else [])
    return T.StructType([T.StructField(n, T.StringType()) for n in names])
