"""Graphs derived from the landed posts: who tags whom, and which hashtags go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenpost.functions.posts import distinct_tags
from lumenpost.operators.communities import communities
from lumenpost.operators.graph import connected_components, pagerank
from lumenpost.operators.pairs import co_occurring_pairs
from lumenpost.plans.landed import decoded
from lumenpost.plans.reference_sql import decoded_posts_cte, latest_names_cte
from lumenpost.plans.trends import latest_post_rows, latest_usernames


def tag_edges(spark: SparkSession, root: str) -> DataFrame:
    """Directed edges owner username -> tagged username, distinct, without self-tags.

    The owner's name is taken from the owner's latest landed user row; posts
    of owners without one are skipped.
    """
    posts = decoded(spark, root, "account_post").where(F.size("tagged_users") > 0)
    owners = latest_usernames(spark, root).where(F.col("username").isNotNull())
    tagged = posts.select("user_id", F.explode("tagged_users").alias("dst")).where(
        F.col("dst").isNotNull()).distinct()
    return (
        tagged.join(owners, "user_id")
        .select(F.col("username").alias("src"), "dst")
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def tagged_user_components(spark: SparkSession, root: str) -> DataFrame:
    """Communities of accounts connected by tagging (direction ignored)."""
    labels = connected_components(tag_edges(spark, root), "src", "dst")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("vertex").alias("username"), "component", "size")


def tagged_user_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of accounts in the directed tagging graph (damping 0.85)."""
    ranks = pagerank(tag_edges(spark, root), "src", "dst", damping=0.85)
    return ranks.select(F.col("vertex").alias("username"), "score")


def hashtag_topics(post_tags: DataFrame, min_posts: int = 3) -> DataFrame:
    """Group the tags in ``post_unique_code, tag`` into topics: ``tag, topic, tags, posts``.

    Tags are linked when at least ``min_posts`` posts carry both, by the share of
    their posts that they have together, so that a tag used everywhere binds
    weakly.  Topics are the communities of these links, named by their least tag:
    a few tags shared by two topics don't join them.
    """
    tag_posts = post_tags.groupBy("tag").agg(F.count(F.lit(1)).alias("posts"))
    pairs = co_occurring_pairs(post_tags, "post_unique_code", "tag", min_posts)
    posts_a, posts_b = (tag_posts.select(F.col("tag").alias(f"item_{x}"), F.col("posts").alias(f"posts_{x}")) for x in "ab")
    links = pairs.join(posts_a, "item_a").join(posts_b, "item_b").select(
        "item_a", "item_b", (F.col("groups") / F.sqrt(F.col("posts_a") * F.col("posts_b"))).alias("weight"))
    labels = communities(links, "item_a", "item_b", "weight")
    sizes = labels.groupBy("community").agg(F.count(F.lit(1)).alias("tags"))
    return labels.join(sizes, "community").join(tag_posts.withColumnRenamed("tag", "vertex"), "vertex").select(
        F.col("vertex").alias("tag"), F.col("community").alias("topic"), "tags", "posts")


def hashtag_clusters(spark: SparkSession, root: str, min_posts: int = 3) -> DataFrame:
    """Topics of hashtags by their joint use in posts, each at its latest observation."""
    latest = latest_post_rows(spark, root, ["hashtag"])
    return hashtag_topics(latest.select("post_unique_code", F.explode(distinct_tags("hashtag")).alias("tag")), min_posts)


# --- reference SQL (DuckDB) ------------------------------------------------------

TAG_EDGES_SQL = f"""WITH {decoded_posts_cte()}, {latest_names_cte()},
tag_edges AS (
  SELECT DISTINCT n.username AS src, t.dst
  FROM (SELECT user_id, unnest(tagged_users) AS dst FROM posts) t JOIN names n ON n.user_id = t.user_id
  WHERE n.username IS NOT NULL AND t.dst IS NOT NULL AND n.username <> t.dst)"""

# Reachability by recursion: a plain restatement for small graphs, not a method for large ones.
TAGGED_USER_COMPONENTS_SQL = f"""
{TAG_EDGES_SQL.replace('WITH ', 'WITH RECURSIVE ', 1)},
undirected AS (SELECT src AS a, dst AS b FROM tag_edges UNION SELECT dst, src FROM tag_edges),
reach(v, r) AS (
  SELECT a, a FROM undirected
  UNION
  SELECT u.b, reach.r FROM reach JOIN undirected u ON u.a = reach.v),
labels AS (SELECT v AS username, min(r) AS component FROM reach GROUP BY v)
SELECT username, component, count(*) OVER (PARTITION BY component) AS size FROM labels
"""
