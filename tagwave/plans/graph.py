"""Jobs over the hashtag co-use graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.operators import graph as gr
from tagwave.operators import posts as po
from tagwave.plans import sqlparts as sp
from tagwave.session import prepare
from tagwave.sources.tables import read_table


def _tag_sets(spark: SparkSession, base: str) -> DataFrame:
    posts = po.unique_posts(read_table(spark, base, "statuses"), ["hashtags"])
    return posts.select(F.array_distinct(F.transform("hashtags", lambda t: F.upper(t))).alias("tags"))


def tag_cooccurrence(spark: SparkSession, base: str, min_posts: int = 2) -> DataFrame:
    """Pairs of different tags used in the same post, by number of posts."""
    prepare(spark)
    return gr.edge_weights(_tag_sets(spark, base), min_posts)


TAG_COOCCURRENCE_SQL = sp.TAGS + """, sets AS (SELECT DISTINCT post_id, hashtag FROM tags)
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS posts
FROM sets a JOIN sets b ON a.post_id = b.post_id AND a.hashtag < b.hashtag
GROUP BY ALL HAVING count(*) >= 2"""


def tag_clusters(spark: SparkSession, base: str, min_posts: int = 3) -> DataFrame:
    """Connected groups of tags linked by co-use in at least min_posts posts."""
    prepare(spark)
    edges = gr.edge_weights(_tag_sets(spark, base), min_posts)
    labels = gr.connected_components(edges)
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster").select(F.col("node").alias("hashtag"), "cluster", "size")


TAG_CLUSTERS_SQL = sp.TAGS.replace("WITH posts AS", "WITH RECURSIVE posts AS", 1) + """, sets AS (SELECT DISTINCT post_id, hashtag FROM tags
), edges AS (
  SELECT a.hashtag AS x, b.hashtag AS y FROM sets a JOIN sets b ON a.post_id = b.post_id AND a.hashtag < b.hashtag
  GROUP BY ALL HAVING count(*) >= 3
), links AS (SELECT x, y FROM edges UNION SELECT y, x FROM edges
), reach AS (
  SELECT x AS node, x AS other FROM links
  UNION
  SELECT r.node, l.y FROM reach r JOIN links l ON l.x = r.other
), comp AS (SELECT node, min(other) AS cluster FROM reach GROUP BY node)
SELECT node AS hashtag, cluster, count(*) OVER (PARTITION BY cluster) AS size FROM comp"""


def tag_centrality(spark: SparkSession, base: str, min_posts: int = 2) -> DataFrame:
    """PageRank of tags in the co-use graph (edges of at least min_posts posts)."""
    prepare(spark)
    edges = gr.edge_weights(_tag_sets(spark, base), min_posts)
    return gr.pagerank(edges).select(F.col("node").alias("hashtag"), "score")
