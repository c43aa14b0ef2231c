"""Why and when hashtags stand out: snapshots of tags that have just burst,
and the words that set a tag's posts apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.functions import text as tx
from tagwave.functions import timebins
from tagwave.operators import posts as po
from tagwave.operators import ranking, snapshots, windows
from tagwave.plans import sqlparts as sp
from tagwave.plans.trends import TAG_BURST_SCORES_SQL, tag_burst_scores
from tagwave.session import materialize, prepare
from tagwave.sources import topic as tp
from tagwave.sources.tables import read_table


def burst_tag_snapshots(spark: SparkSession, base: str, label: str = "india", length_s: int = 60,
                        slide_s: int = 30, k: int = 10) -> DataFrame:
    """Trending snapshots of those tags only that burst in the last whole
    minute before a window's end, so that a spike shows before it reaches the
    general list. Bursts are found in posts, windows count the trend topic."""
    prepare(spark)
    tags = tp.topic_tags(read_table(spark, base, "topic_records"))
    counts = windows.window_counts(tags, length_s, slide_s).select("window_end", "hashtag", "cnt")
    minute = timebins.floor_time(F.col("window_end"), 60) - F.expr("INTERVAL 60 SECONDS")
    bursts = tag_burst_scores(spark, base).select("minute", "hashtag")
    chosen = materialize(counts.withColumn("minute", minute).join(bursts, ["minute", "hashtag"]).drop("minute"))
    totals = chosen.groupBy("window_end").agg(F.count(F.lit(1)).alias("total"))
    return snapshots.assemble(ranking.top_k(chosen, ["window_end"], k), totals).select(
        "window_end", F.lit(label).alias("keyword"), "hashtags", "counts", "entries", "total")


BURST_TAG_SNAPSHOTS_SQL = sp.TOKENS + f""", bursts AS (SELECT minute, hashtag FROM ({TAG_BURST_SCORES_SQL})
), counts AS (
  SELECT (us // 30000000 + k) * 30000000 AS end_us, hashtag, count(*) AS cnt
  FROM tags, (VALUES (1), (2)) hop(k) GROUP BY ALL
), ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY end_us ORDER BY cnt DESC, hashtag) AS rnk,
         count(*) OVER (PARTITION BY end_us) AS total
  FROM counts c SEMI JOIN bursts b
  ON b.hashtag = c.hashtag AND b.minute = make_timestamp(end_us // 60000000 * 60000000 - 60000000)
)
SELECT make_timestamp(end_us) AS window_end, 'india' AS keyword, list(hashtag ORDER BY rnk) AS hashtags,
       map_from_entries(list((hashtag, cnt) ORDER BY rnk)) AS counts,
       list({{'hashtag': hashtag, 'count': cnt}} ORDER BY rnk) AS entries, max(total) AS total
FROM ranked WHERE rnk <= 10 GROUP BY end_us"""


def context_words(text: Column) -> Column:
    """The different words of a lower-cased text, without tags, names and links."""
    pieces = F.filter(F.split(F.lower(text), "[ \t\r\n]+"), lambda p: ~(
        p.startswith("#") | p.startswith("@") | p.contains("://")))
    return F.array_distinct(F.regexp_extract_all(F.array_join(pieces, " "), F.lit(f"[{tx.WORD_CHARS}]+"), 0))


def tag_context(spark: SparkSession, base: str, k: int = 10, min_posts: int = 2) -> DataFrame:
    """The words that most set a tag's posts apart: the share of the tag's
    posts that hold a word, less its share of all posts.

    Pairs of tag and word are counted once for all posts. Shares are compared
    as whole numbers over the common denominator, so ties are exact.
    """
    prepare(spark)
    statuses = read_table(spark, base, "statuses").where("text IS NOT NULL")
    posts = materialize(po.unique_posts(statuses, ["text", "hashtags"]).select(
        context_words(F.col("text")).alias("words"),
        F.array_distinct(F.transform("hashtags", tx.normalize_tag)).alias("tags")))
    total = posts.count()
    by_tag = posts.select(F.explode("tags").alias("hashtag")).groupBy("hashtag").agg(F.count(F.lit(1)).alias("of_tag"))
    by_word = posts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("of_word"))
    pairs = (posts.select(F.explode("tags").alias("hashtag"), "words").select("hashtag", F.explode("words").alias("word"))
                  .groupBy("hashtag", "word").agg(F.count(F.lit(1)).alias("posts")).where(F.col("posts") >= min_posts))
    n, of_tag, of_word = (F.col(c).cast("decimal(19,0)") for c in ("posts", "of_tag", "of_word"))
    scored = pairs.join(by_tag, "hashtag").join(by_word, "word").withColumn(
        "lead", n * F.lit(total).cast("decimal(19,0)") - of_word * of_tag).where("lead > 0")
    top = ranking.top_k(scored, ["hashtag"], k, [F.col("lead").desc(), F.col("word").asc()])
    return top.select("hashtag", "rnk", "word", "posts",
                      (F.col("posts") / F.col("of_tag") - F.col("of_word") / F.lit(total)).alias("score"))


TAG_CONTEXT_SQL = r"""WITH posts AS (
  SELECT post_id, list_distinct(regexp_extract_all(array_to_string(list_filter(
           string_split_regex(lower(text), '[ \t\r\n]+'),
           lambda p: NOT (starts_with(p, '#') OR starts_with(p, '@') OR contains(p, '://'))), ' '),
           '[\p{L}\p{M}\p{N}_]+')) AS words,
         list_distinct(list_transform(hashtags, lambda t: upper(replace(t, 'ß', 'SS')))) AS tags
  FROM (SELECT * FROM statuses WHERE text IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1)
), tagged AS (SELECT post_id, unnest(tags) AS hashtag FROM posts
), worded AS (SELECT post_id, unnest(words) AS word FROM posts
), t AS (SELECT hashtag, count(*) AS of_tag FROM tagged GROUP BY 1
), w AS (SELECT word, count(*) AS of_word FROM worded GROUP BY 1
), scored AS (
  SELECT hashtag, word, posts, of_tag, of_word, (SELECT count(*) FROM posts) AS total
  FROM (SELECT hashtag, word, count(*) AS posts FROM tagged JOIN worded USING (post_id) GROUP BY 1, 2)
       JOIN t USING (hashtag) JOIN w USING (word)
  WHERE posts >= 2
)
SELECT hashtag, rnk, word, posts, posts / of_tag - of_word / total AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY hashtag ORDER BY posts * total - of_word * of_tag DESC, word) AS rnk
  FROM scored WHERE posts * total > of_word * of_tag)
WHERE rnk <= 10"""
