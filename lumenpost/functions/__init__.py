"""Column-level building blocks: text decoding and encoding, post fields."""

from lumenpost.functions.posts import (
    distinct_tags,
    epoch_to_timestamp,
    extract_hashtags,
    per_hundred_views,
    post_url,
    strip_white_space,
    utc_date_of_epoch,
)
from lumenpost.functions.text import (
    decode_column,
    decode_fails,
    encode_audit_ts,
    encode_bool,
    encode_list_text,
    is_bad_audit_ts,
    parse_audit_ts,
    parse_bigint,
    parse_bool,
    parse_list_text,
)

__all__ = [
    "decode_column", "decode_fails", "distinct_tags", "encode_audit_ts", "encode_bool",
    "encode_list_text", "epoch_to_timestamp", "extract_hashtags", "is_bad_audit_ts",
    "parse_audit_ts", "parse_bigint", "parse_bool", "parse_list_text", "per_hundred_views",
    "post_url", "strip_white_space", "utc_date_of_epoch",
]
