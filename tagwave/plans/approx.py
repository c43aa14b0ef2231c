"""Approximate jobs: bounded memory per group, whatever the number of tags.

Distinct counts use HyperLogLog sketches, heavy hitters and top tags the
frequent-items sketch behind ``approx_top_k``, quantiles
``percentile_approx``. All are mergeable aggregates: each task builds
partial sketches and only sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.functions import timebins
from tagwave.operators import posts as po
from tagwave.session import prepare
from tagwave.sources import topic as tp
from tagwave.sources.tables import read_table

HLL_LG_K = 14          # 16K registers: about 0.8% relative standard error
TRACKED_ITEMS = 10_000  # frequent-items map size: error about 3.5 / 10,000 of the group's rows


def approx_distinct_tags(spark: SparkSession, base: str, length_s: int = 60, slide_s: int = 30) -> DataFrame:
    """Estimated distinct tags and exact occurrences per sliding window."""
    prepare(spark)
    tags = po.post_tags(read_table(spark, base, "statuses"))
    w = F.window("ts", f"{length_s} seconds", f"{slide_s} seconds")
    out = tags.groupBy(w.alias("window")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("hashtag", HLL_LG_K)).alias("distinct_est"),
        F.count(F.lit(1)).alias("tags"))
    return out.select(F.col("window.end").alias("window_end"), "distinct_est", "tags")


def approx_tag_reach(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct authors and exact occurrences of every tag."""
    prepare(spark)
    tags = po.post_tags(read_table(spark, base, "statuses"), keep=["user_id"])
    return tags.groupBy("hashtag").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).alias("users"),
        F.count(F.lit(1)).alias("cnt"))


def approx_tags_per_post_quantiles(spark: SparkSession, base: str,
                                   qs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate median, 90th and 99th percentile of tags per post, per hour."""
    prepare(spark)
    posts = po.unique_posts(read_table(spark, base, "statuses"), ["ts", "hashtags"])
    n = F.when(F.col("hashtags").isNull(), 0).otherwise(F.size("hashtags"))
    per_hour = posts.groupBy(timebins.floor_time(F.col("ts"), 3600).alias("hour")).agg(
        F.percentile_approx(n, [float(q) for q in qs], 10_000).alias("values"),
        F.count(F.lit(1)).alias("posts"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("values").alias("value"))
    return (per_hour.select("hour", "posts", F.inline(pairs))
                    .select("hour", "q", F.col("value").cast("int").alias("value"), "posts"))


def approx_heavy_hitters(spark: SparkSession, base: str, share: float = 0.01, candidates: int = 1000) -> DataFrame:
    """Per hour, tags holding at least ``share`` of all occurrences.

    A tag is kept when its estimate reaches three quarters of the share,
    which the sketch error keeps well inside the required band (every tag
    at the share is kept, none under half of it).
    """
    prepare(spark)
    tags = po.post_tags(read_table(spark, base, "statuses"))
    hour = timebins.floor_time(F.col("ts"), 3600).alias("hour")
    per_hour = tags.groupBy(hour).agg(
        F.expr(f"approx_top_k(hashtag, {int(candidates)}, {TRACKED_ITEMS})").alias("top"),
        F.count(F.lit(1)).alias("n"))
    rows = per_hour.select("hour", "n", F.explode("top").alias("t"))
    return (rows.where(F.col("t.count") >= F.lit(0.75 * share) * F.col("n"))
                .select("hour", F.col("t.item").alias("hashtag"), F.col("t.count").cast("long").alias("est")))


def approx_trending(spark: SparkSession, base: str, length_s: int = 60, slide_s: int = 30, k: int = 10) -> DataFrame:
    """Sliding-window top k of the trend topic from a frequent-items sketch
    per window, for tag cardinalities too high for exact counts."""
    prepare(spark)
    tags = tp.topic_tags(read_table(spark, base, "topic_records"))
    w = F.window("ts", f"{length_s} seconds", f"{slide_s} seconds")
    per_window = tags.groupBy(w.alias("window")).agg(
        F.expr(f"approx_top_k(hashtag, {int(k)}, {TRACKED_ITEMS})").alias("top"))
    rows = per_window.select(F.col("window.end").alias("window_end"), F.explode("top").alias("t"))
    return rows.select("window_end", F.col("t.item").alias("hashtag"), F.col("t.count").cast("long").alias("est"))
