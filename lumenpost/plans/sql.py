"""User-written Spark SQL over the curated tables, and export to a relational database.

:func:`sql_transform` registers the curated tables as temporary views and runs
SQL text against them, so cleaning, derived columns and filters can be written
as SQL and still run as one optimised Spark plan (filters and column pruning
reach the Parquet scans).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenpost.functions.text import encode_list_text
from lumenpost.operators.curate import curate_accounts, curate_posts, curate_users
from lumenpost.plans.landed import decoded
from lumenpost.sources.sinks import write_jdbc


def curated_views(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Curated posts (keeping ``user_id``), accounts and users of the landed tables."""
    return {
        "posts": curate_posts(decoded(spark, root, "account_post"), keep=("user_id",)),
        "accounts": curate_accounts(decoded(spark, root, "user_account")),
        "users": curate_users(decoded(spark, root, "user")),
    }


def sql_transform(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Run SQL text against ``tables`` registered as temporary views under their keys."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


# Example of the SQL a user writes: well-performing videos of public accounts,
# with the account's handle and a cleaned caption-tag count.
ENGAGING_VIDEOS_SQL = """
WITH handles AS (
  SELECT id_num AS user_id, max_by(username, id_user) AS username FROM users GROUP BY id_num
), public_accounts AS (
  SELECT DISTINCT user_id FROM accounts WHERE NOT private
)
SELECT p.post_unique_code, h.username, p.year, p.month, p.day,
       p.like_count, p.view_count, round(p.performance_view_like, 3) AS like_rate,
       size(filter(coalesce(p.hashtag, array()), t -> length(t) > 0)) AS tags
FROM posts p
JOIN public_accounts a ON a.user_id = p.user_id
LEFT JOIN handles h ON h.user_id = p.user_id
WHERE p.video AND p.view_count > 0 AND p.performance_view_like >= 10
"""


def ad_hoc_sql_filter(spark: SparkSession, root: str, query: str = ENGAGING_VIDEOS_SQL) -> DataFrame:
    """Clean, derive and filter the curated tables with SQL text (by default, engaging videos)."""
    return sql_transform(spark, curated_views(spark, root), query)


def export_posts(curated_posts: DataFrame, url: str, table: str, properties: dict | None = None,
                 mode: str = "append", connections: int | None = None) -> None:
    """Load curated posts into a database table, the hashtag array as list text (``hashtag_text``).

    ``connections`` bounds how many tasks write at once.  Appending twice
    loads the rows twice.
    """
    cols = [encode_list_text("hashtag").alias("hashtag_text") if c == "hashtag" else c
            for c in curated_posts.columns]
    write_jdbc(curated_posts.select(*cols), url, table, mode=mode, properties=properties,
               num_partitions=connections)
