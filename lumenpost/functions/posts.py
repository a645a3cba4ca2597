"""Column expressions for post fields: hashtags, urls, rates and dates.

The hashtag rule is the extractor's split rule, not the usual ``#\\w+``: each
``#`` starts a tag that runs to the next ``#`` or newline, so a tag can hold
spaces, punctuation and emoji.  Text before the first ``#`` is skipped, each
tag is stripped of surrounding white space, and order, case, repeats and empty
tags are kept.  A caption without ``#`` gives ``[]``; an empty or absent
caption gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from the ends of a tag: tab to carriage return,
# U+001C-U+0020, U+0085 and the Unicode separators (U+200B is not white space).
TAG_WHITE_SPACE = r"[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]"
TAG_PATTERN = r"#([^#\n]*)"
_TAG_TRIM = f"^{TAG_WHITE_SPACE}+|{TAG_WHITE_SPACE}+\\z"

# Base of a post's public address; the shortcode and a closing slash follow it.
POST_URL_BASE = "https://www.instagram.com/p/"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_white_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` removes only spaces)."""
    return F.regexp_replace(_c(col), _TAG_TRIM, "")


def extract_hashtags(caption: Column | str) -> Column:
    """Hashtags of a caption by the split rule; null for an empty or absent caption."""
    c = _c(caption)
    tags = F.regexp_extract_all(c, F.lit(TAG_PATTERN), 1)
    return F.when(F.length(c) > 0, F.transform(tags, strip_white_space))


def distinct_tags(tags: Column | str) -> Column:
    """The distinct non-empty tags of a list, compared as exact text."""
    return F.array_distinct(F.filter(_c(tags), lambda t: F.length(t) > 0))


def post_url(shortcode: Column | str, base: str = POST_URL_BASE) -> Column:
    return F.concat(F.lit(base), _c(shortcode), F.lit("/"))


def per_hundred_views(count: Column | str, views: Column | str) -> Column:
    """``count * 100 / views`` as an unrounded double; null for null or zero views.

    The product is taken in double precision so counts above 2^31 never overflow.
    """
    v = _c(views)
    return F.when(v != 0, _c(count).cast("double") * F.lit(100.0) / v.cast("double"))


def epoch_to_timestamp(seconds: Column | str) -> Column:
    return F.timestamp_seconds(_c(seconds))


def utc_date_of_epoch(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds (the session is pinned to UTC)."""
    return F.to_date(F.timestamp_seconds(_c(seconds)))


def date_parts(date: Column | str) -> dict[str, Column]:
    """Integer ``year``, ``month``, ``day`` of a date, for ``withColumns``."""
    d = _c(date)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}
