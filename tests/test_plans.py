"""Physical plans: pruning reaches the scans and no Python runs per row."""

from __future__ import annotations

import contextlib
import io

import pytest

from lumenpost.plans import landed as L
from lumenpost.plans import quality as Q
from lumenpost.plans import trends as T


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_day_read_prunes_partitions(spark, tiny):
    text = plan(L.posts_on_day(spark, tiny))
    assert "PartitionFilters: [isnotnull(year" in text and "(day#" in text


def test_follower_growth_reads_only_needed_columns(spark, tiny):
    text = plan(T.follower_growth(spark, tiny))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("profile_pic_url" not in s and "following_count" not in s for s in schemas)


@pytest.mark.parametrize("query", [
     L.decode_landed_posts, L.curate_posts_legacy, Q.quality_report,
    T.trending_hashtags_daily, T.latest_post_observation, T.account_daily_engagement, T.hashtag_cooccurrence,
])
def test_no_python_evaluation(spark, tiny, query):
    text = plan(query(spark, tiny))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text
