"""SQL fragments for writing reference queries in DuckDB's dialect.

The reference queries restate what a job returns directly in SQL over the
stored tables (registered as views under their table names), as an
independent check of the Spark jobs.  These helpers spell the landed-text
decoding rules in that dialect.
"""

from __future__ import annotations

from lumenpost.functions.text import ESCAPE

AUDIT_TS_REGEX = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def big(col: str) -> str:
    """Optional '-' and digits to BIGINT, other text NULL."""
    return f"(CASE WHEN regexp_full_match({col}, '-?[0-9]+') THEN TRY_CAST({col} AS BIGINT) END)"


def boolean(col: str) -> str:
    return f"(CASE {col} WHEN 'True' THEN true WHEN 'False' THEN false END)"


def ts(col: str) -> str:
    """Capture-time text to TIMESTAMP (UTC), NULL when damaged."""
    return f"(CASE WHEN regexp_full_match({col}, '{AUDIT_TS_REGEX}') THEN TRY_CAST({col} AS TIMESTAMP) END)"


def na(col: str) -> str:
    return f"NULLIF({col}, 'NA')"


def epoch_date(col: str) -> str:
    """UTC date of epoch-seconds text."""
    return f"CAST(make_timestamp({big(col)} * 1000000) AS DATE)"


def rate(num: str, views: str) -> str:
    return f"(CAST({num} AS DOUBLE) * 100.0 / NULLIF(CAST({views} AS DOUBLE), 0))"


def epoch_date_expr(col: str) -> str:
    """UTC date of an epoch-seconds BIGINT expression."""
    return f"CAST(make_timestamp({col} * 1000000) AS DATE)"


# Python list literals of strings, decoded in DuckDB: the same element and
# escape patterns as the Spark decoder (lumenpost.functions.text).
_ELEMENT = rf"""'(?:[^'\\\r\n]|{ESCAPE})*'|"(?:[^"\\\r\n]|{ESCAPE})*\""""
_TOKEN = r"\\x[0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}|\\[\s\S]|[^\\]+|\\"
_SIMPLE = [(r"\\", "chr(92)"), (r"\'", "chr(39)"), (r'\"', "chr(34)"), (r"\n", "chr(10)"), (r"\r", "chr(13)"),
           (r"\t", "chr(9)"), (r"\a", "chr(7)"), (r"\b", "chr(8)"), (r"\f", "chr(12)"), (r"\v", "chr(11)")]


def _unescape(inner: str) -> str:
    simple = " ".join(f"WHEN t = $${esc}$$ THEN {ch}" for esc, ch in _SIMPLE)
    token = (f"CASE WHEN left(t, 1) <> chr(92) THEN t "
             f"WHEN regexp_matches(t, $$^\\\\[xuU][0-9a-fA-F]$$) THEN chr(('0x' || substr(t, 3))::BIGINT::INTEGER) "
             f"{simple} ELSE t END")
    return (f"(CASE WHEN strpos({inner}, chr(92)) = 0 THEN {inner} ELSE "
            f"array_to_string(list_transform(regexp_extract_all({inner}, $${_TOKEN}$$), lambda t: {token}), '') END)")


def py_list(col: str) -> str:
    """A Python list literal of strings to VARCHAR[]; other text NULL."""
    shape = (f"replace(regexp_replace(regexp_replace({col}, $${_ELEMENT}$$, chr(1), 'g'), $$\\s+$$, '', 'g'), "
             f"chr(1) || ',', '')")
    elements = f"regexp_extract_all({col}, $${_ELEMENT}$$)"
    return (f"(CASE WHEN {shape} IN ('[]', '[' || chr(1) || ']') THEN "
            f"list_transform({elements}, lambda e: {_unescape('substr(e, 2, length(e) - 2)')}) END)")


def decoded_posts_cte(name: str = "posts") -> str:
    """CTE of the landed posts decoded to their declared types (hashtag and tagged users as lists)."""
    return f"""{name} AS (
  SELECT {big('id_post')} AS id_post, {big('user_id')} AS user_id, post_unique_code, post_url,
         {boolean('video')} AS video, {boolean(na('audio_inclusion'))} AS audio_inclusion,
         {py_list('tagged_users')} AS tagged_users, {big(na('view_count'))} AS view_count,
         {big('comment_count')} AS comment_count, {big('like_count')} AS like_count,
         {py_list(na('hashtag'))} AS hashtag, {big('upload_ts')} AS upload_ts, {ts('audit_ts')} AS audit_ts,
         landed_file
  FROM landed_posts)"""


def latest_posts_cte(source: str = "posts", name: str = "latest") -> str:
    """CTE of each post's latest observation (capture time, then landed file, then likes)."""
    return f"""{name} AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY post_unique_code
      ORDER BY audit_ts DESC, landed_file DESC, like_count DESC NULLS LAST) AS rn
    FROM {source} WHERE audit_ts IS NOT NULL) WHERE rn = 1)"""


def distinct_tags_sql(col: str) -> str:
    """Distinct non-empty tags of a list."""
    return f"list_distinct(list_filter(coalesce({col}, []), lambda x: length(x) > 0))"


def latest_names_cte(name: str = "names") -> str:
    """CTE of each account's username from its landed user row with the greatest capture time."""
    return f"""{name} AS (
  SELECT user_id, username FROM (
    SELECT {big('id_num')} AS user_id, username, row_number() OVER (
      PARTITION BY {big('id_num')} ORDER BY {ts('audit_ts')} DESC, landed_file DESC, username DESC NULLS LAST) AS rn
    FROM landed_users WHERE {ts('audit_ts')} IS NOT NULL AND {big('id_num')} IS NOT NULL) WHERE rn = 1)"""
