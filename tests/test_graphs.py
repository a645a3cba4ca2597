"""Graph jobs against union-find and a plain power iteration."""

from __future__ import annotations

import random
from collections import defaultdict

import brute
import pytest
from table_checks import assert_same_rows
from lumenpost.operators.graph import connected_components, pagerank, rank_step
from lumenpost.plans import graphs as G


def test_tag_edges(spark, small):
    assert_same_rows(G.tag_edges(spark, small), sorted(brute.tag_edges(small)))


def test_tagged_user_components(spark, small):
    assert_same_rows(G.tagged_user_components(spark, small), brute.components(brute.tag_edges(small)))


def test_components_of_long_chain_and_stars(spark):
    # A chain of 40 vertices, two stars and an isolated pair, with repeats and a self-loop.
    chain = [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(39)]
    stars = [("s0", f"s{i}") for i in range(1, 8)] + [(f"t{i}", "t0") for i in range(1, 5)]
    rows = chain + stars + [("p", "q"), ("q", "p"), ("p", "p")]
    df = spark.createDataFrame(rows, "src string, dst string")
    labels = connected_components(df)
    expected = [(v, c) for v, c, _ in brute.components({(a, b) for a, b in rows if a != b})]
    assert_same_rows(labels, expected)


def test_tagged_user_rank_close_to_fixed_point(spark, small):
    expected = brute.pagerank(brute.tag_edges(small))
    got = {r.username: r.score for r in G.tagged_user_rank(spark, small).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v, s in expected.items():
        assert abs(got[v] - s) <= 1e-3 * s


def test_rank_iterations_add_two_joins_each(spark):
    weighted = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "src string, dst string, w double")
    vertices = spark.createDataFrame([("a",), ("b",)], "vertex string")
    scores = vertices.selectExpr("vertex", "1.0D AS score")
    for _ in range(5):
        scores = rank_step(scores, weighted, vertices, 0.85)
    plan = scores._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 10


def test_rank_of_empty_and_unconverged_graphs(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "d"), ("a", "a")], "src string, dst string")
    assert pagerank(edges.limit(0)).count() == 0
    with pytest.raises(RuntimeError):
        pagerank(edges, max_iterations=5)


def test_planted_topics_joined_by_a_few_tags_come_apart(spark):
    """Made-up posts on four themes; one tag is in use everywhere, and some posts mix two themes."""
    pick = random.Random(2)
    themes = [[f"{name}{i}" for i in range(12)] for name in ("art", "bike", "cook", "dance")]
    posts = [pick.sample(pick.choice(themes), 4) + ["love"] * pick.choice([0, 1]) for _ in range(800)]
    posts += [pick.sample(themes[i % 4], 2) + pick.sample(themes[(i + 1) % 4], 2) for i in range(60)]
    rows = spark.createDataFrame([(str(i), tag) for i, tags in enumerate(posts) for tag in tags], "post_unique_code string, tag string")
    topics = {r.tag: r.topic for r in G.hashtag_topics(rows).collect()}
    assert [{topics[tag] for tag in theme} for theme in themes] == [{"art0"}, {"bike0"}, {"cook0"}, {"dance0"}]


def test_hashtag_clusters_are_named_by_their_least_tag(spark, small):
    topics = G.hashtag_clusters(spark, small).collect()
    members = defaultdict(set)
    for r in topics:
        members[r.topic].add(r.tag)
        assert r.posts >= 3
    assert all(topic == min(tags) for topic, tags in members.items())
    assert all(r.tags == len(members[r.topic]) for r in topics) and len({r.tag for r in topics}) == len(topics)
