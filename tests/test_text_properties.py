"""Property tests of the text codecs against Python's own literal rules."""

from __future__ import annotations

import ast
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from lumenpost.functions.posts import extract_hashtags
from lumenpost.functions.text import encode_list_text, parse_bigint, parse_list_text

# Text drawn from all of Unicode except surrogates, with the awkward characters made likely.
AWKWARD = st.sampled_from(list("'\"\\\n\r\t #,[]") + ["\xa0", "​", "\U000e0067", "\x1c", "\x85", " ", "é", "🔥"])
TEXT = st.lists(st.one_of(AWKWARD, st.characters(exclude_categories=("Cs",))), max_size=12).map("".join)
LISTS = st.lists(st.lists(TEXT, max_size=5), min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(LISTS)
def test_list_text_round_trip_matches_python(spark, lists):
    df = spark.createDataFrame([(v,) for v in lists], "v array<string>")
    rows = df.select("v", encode_list_text("v").alias("text")).select(
        "v", "text", parse_list_text("text").alias("back")).collect()
    for r in rows:
        assert r.back == r.v
        assert ast.literal_eval(r.text) == r.v
        # Unassigned code points are written as they are; Python escapes them.
        if not any(unicodedata.category(ch) == "Cn" for item in r.v for ch in item):
            assert r.text == repr(r.v)


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_python_literals_decode(spark, texts):
    literals = [repr(texts[: i % 6]) for i in range(len(texts))]
    df = spark.createDataFrame([(t,) for t in literals], "t string")
    for r in df.select("t", parse_list_text("t").alias("v")).collect():
        assert r.v == ast.literal_eval(r.t)


def test_text_that_is_no_literal_does_not_decode(spark):
    """Made-up damage: broken lines, cut escapes and things that aren't strings."""
    bad = ["['a\nb']", r"['\xZZ']", r"['\x4']", r"['\u12']", r"['\U00110000']", "['a', 1]", "['a'", "['a' 'b']x", "[,]", ""]
    good = [r"['\x41\u00e9']", "['a\\\nb']", r"['\U0001f525', ]", "[]", r'''['it\'s', "é"]''']
    df = spark.createDataFrame([(t,) for t in bad + good], "t string")
    found = {r.t: r.v for r in df.select("t", parse_list_text("t").alias("v")).collect()}
    assert found == {**dict.fromkeys(bad), **{t: ast.literal_eval(t) for t in good}}


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_hashtag_split_matches_python(spark, captions):
    df = spark.createDataFrame([(c,) for c in captions], "c string")
    for r in df.select("c", extract_hashtags("c").alias("h")).collect():
        assert r.h == brute.split_caption(r.c)


@SETTINGS
@given(st.lists(st.one_of(st.integers(min_value=-(2 ** 70), max_value=2 ** 70).map(str), TEXT), min_size=1, max_size=40))
def test_integers_decode_like_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", parse_bigint("t").alias("v")).collect():
        assert r.v == brute.big(r.t)
