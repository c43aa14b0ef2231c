"""Jobs over the post table: filtering, hashtag rows, de-duplication,
record keys, and per-tag, per-author and per-minute summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwave.functions import text as tx
from tagwave.functions import timebins
from tagwave.operators import keys as ky
from tagwave.operators import posts as po
from tagwave.operators import ranking
from tagwave.plans import sqlparts as sp
from tagwave.session import prepare
from tagwave.sources.tables import read_table

INDIA = r"regexp_matches(lower(text), '(^|[^\p{L}\p{M}\p{N}_])india($|[^\p{L}\p{M}\p{N}_])')"


def keyword_filter(spark: SparkSession, base: str, keywords: str = "india") -> DataFrame:
    """Rows of the post table whose text mentions any keyword as a whole term."""
    prepare(spark)
    return po.track(read_table(spark, base, "statuses"), keywords)


KEYWORD_FILTER_SQL = "SELECT * FROM statuses WHERE " + INDIA


def hashtag_explode(spark: SparkSession, base: str) -> DataFrame:
    """One row per hashtag entity of every stored row, case and form kept."""
    prepare(spark)
    s = read_table(spark, base, "statuses")
    return s.select("post_id", "ts", F.posexplode("hashtags").alias("pos", "hashtag"))


HASHTAG_EXPLODE_SQL = """SELECT post_id, ts, pos::INT AS pos, hashtag FROM (
  SELECT post_id, ts, unnest(hashtags) AS hashtag, unnest(range(0, len(hashtags))) AS pos FROM statuses)"""


def hashtag_extract(spark: SparkSession, base: str) -> DataFrame:
    """Hashtags written in each stored row's text, in text order."""
    prepare(spark)
    s = read_table(spark, base, "statuses")
    return s.select("post_id", F.posexplode(tx.extract_hashtags(F.col("text"))).alias("pos", "hashtag"))


TEXT_TAGS = r"regexp_extract_all(text, '(^|[^\p{L}\p{M}\p{N}_&])#([\p{L}\p{M}\p{N}_]*\p{L}[\p{L}\p{M}\p{N}_]*)', 2)"

HASHTAG_EXTRACT_SQL = f"""SELECT post_id, pos::INT AS pos, hashtag FROM (
  SELECT post_id, unnest(t) AS hashtag, unnest(range(0, len(t))) AS pos
  FROM (SELECT post_id, {TEXT_TAGS} AS t FROM statuses WHERE text IS NOT NULL))"""


def post_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per post: the earliest received copy."""
    prepare(spark)
    return po.unique_posts(read_table(spark, base, "statuses"))


POST_DEDUP_SQL = sp.POSTS + " SELECT post_id, ts, user_id, text, hashtags, lang, received_at FROM posts"


def sequence_keys(spark: SparkSession, base: str) -> DataFrame:
    """Number every hashtag record densely from '0' in (ts, post_id, pos) order."""
    prepare(spark)
    s = read_table(spark, base, "statuses")
    records = s.select("post_id", "ts", F.posexplode("hashtags").alias("pos", "value"))
    keyed = ky.dense_keys(records, ["ts", "post_id", "pos"])
    return keyed.select(F.col("key").cast("string").alias("key"), "post_id", "ts", "pos", "value")


SEQUENCE_KEYS_SQL = """SELECT (row_number() OVER (ORDER BY ts, post_id, pos) - 1)::VARCHAR AS key,
       post_id, ts, pos::INT AS pos, value
FROM (SELECT post_id, ts, unnest(hashtags) AS value, unnest(range(0, len(hashtags))) AS pos FROM statuses)"""


def _multiset_minus(a, b):
    """Elements of a not matched by an element of b, repeats counted, sorted."""
    def surplus(x):
        extra = F.size(F.filter(a, lambda y: y == x)) - F.size(F.filter(b, lambda y: y == x))
        return F.array_repeat(x, F.greatest(extra, F.lit(0)))
    return F.array_sort(F.flatten(F.transform(F.array_distinct(a), surplus)))


def entity_text_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Posts whose hashtag entities and written hashtags differ as multisets."""
    prepare(spark)
    posts = po.unique_posts(read_table(spark, base, "statuses"), ["text", "hashtags"])
    posts = posts.where(F.col("hashtags").isNotNull() & F.col("text").isNotNull())
    written = tx.extract_hashtags(F.col("text"))
    out = posts.select("post_id",
                       _multiset_minus(F.col("hashtags"), written).alias("missing"),
                       _multiset_minus(written, F.col("hashtags")).alias("extra"))
    return out.where((F.size("missing") > 0) | (F.size("extra") > 0))


ENTITY_TEXT_MISMATCH_SQL = sp.POSTS + f""", p AS (
  SELECT post_id, hashtags, {TEXT_TAGS} AS written FROM posts
  WHERE hashtags IS NOT NULL AND text IS NOT NULL
), ec AS (SELECT post_id, t, count(*) AS n FROM (SELECT post_id, unnest(hashtags) AS t FROM p) GROUP BY ALL
), tc AS (SELECT post_id, t, count(*) AS n FROM (SELECT post_id, unnest(written) AS t FROM p) GROUP BY ALL
), d AS (
  SELECT coalesce(ec.post_id, tc.post_id) AS post_id, coalesce(ec.t, tc.t) AS t,
         coalesce(ec.n, 0) - coalesce(tc.n, 0) AS d
  FROM ec FULL JOIN tc ON ec.post_id = tc.post_id AND ec.t = tc.t
)
SELECT post_id,
       list_sort(flatten(list(CASE WHEN d > 0 THEN list_resize([t], d, t) ELSE [] END))) AS missing,
       list_sort(flatten(list(CASE WHEN d < 0 THEN list_resize([t], -d, t) ELSE [] END))) AS extra
FROM d GROUP BY post_id HAVING bool_or(d <> 0)"""


def tag_case_variants(spark: SparkSession, base: str) -> DataFrame:
    """Raw spellings that collapse into one upper-cased tag, with counts."""
    prepare(spark)
    tags = po.post_tags(read_table(spark, base, "statuses"), keep=["post_id"])
    spellings = tags.groupBy("hashtag", "raw").agg(F.count(F.lit(1)).alias("n"))
    grouped = spellings.groupBy("hashtag").agg(F.array_sort(F.collect_list("raw")).alias("variants"),
                                                F.sum("n").alias("cnt"))
    return grouped.where(F.size("variants") >= 2).select("hashtag", "variants", "cnt")


TAG_CASE_VARIANTS_SQL = sp.TAGS + """
SELECT hashtag, list_sort(list(DISTINCT raw)) AS variants, count(*) AS cnt
FROM tags GROUP BY hashtag HAVING count(DISTINCT raw) >= 2"""


def _author_rollup(tags: DataFrame, keys: list[str]) -> DataFrame:
    """cnt, users and posts per key, without a multi-distinct aggregate.

    Occurrences fold to (key, user, post), then to (key, user), then to
    key; each step is a partial aggregate, so a hot tag collapses before
    every shuffle.
    """
    per_post = tags.groupBy(*keys, "user_id", "post_id").agg(F.count(F.lit(1)).alias("n"))
    per_user = per_post.groupBy(*keys, "user_id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("p"))
    return per_user.groupBy(*keys).agg(F.sum("n").alias("cnt"), F.count(F.lit(1)).alias("users"),
                                       F.sum("p").alias("posts"))


def hourly_tag_totals(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences, distinct authors and posts of every tag per hour."""
    prepare(spark)
    tags = po.post_tags(read_table(spark, base, "statuses"), keep=["post_id", "user_id", "ts"])
    tags = tags.withColumn("hour", timebins.floor_time(F.col("ts"), 3600))
    return _author_rollup(tags, ["hour", "hashtag"]).select("hour", "hashtag", "cnt", "users", "posts")


HOURLY_TAG_TOTALS_SQL = sp.TAGS + """
SELECT make_timestamp(us // 3600000000 * 3600000000) AS hour, hashtag, count(*) AS cnt,
       count(DISTINCT user_id) AS users, count(DISTINCT post_id) AS posts
FROM tags GROUP BY ALL"""


def tag_reach(spark: SparkSession, base: str) -> DataFrame:
    """Distinct authors, posts, occurrences and share of all occurrences per tag."""
    prepare(spark)
    tags = po.post_tags(read_table(spark, base, "statuses"), keep=["post_id", "user_id"])
    rolled = _author_rollup(tags, ["hashtag"])
    total = rolled.agg(F.sum("cnt")).scalar()
    return rolled.select("hashtag", "users", "posts", "cnt", (F.col("cnt") / total).cast("double").alias("share"))


TAG_REACH_SQL = sp.TAGS + """
SELECT hashtag, count(DISTINCT user_id) AS users, count(DISTINCT post_id) AS posts, count(*) AS cnt,
       count(*) / sum(count(*)) OVER () AS share
FROM tags GROUP BY hashtag"""


def top_posters(spark: SparkSession, base: str, keywords: str = "india", k: int = 100) -> DataFrame:
    """The k authors with most keyword posts, with their tag counts.

    A global top-k is a ``TakeOrderedAndProject``: every task keeps its own
    k best and only those meet in the last task.
    """
    prepare(spark)
    posts = po.tracked_posts(read_table(spark, base, "statuses"), keywords, ["user_id", "hashtags"])
    per_user = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("posts"),
                                            F.sum(F.when(F.col("hashtags").isNull(), 0).otherwise(F.size("hashtags"))).cast("long")
                                            .alias("tags"))
    best = per_user.orderBy(F.col("posts").desc(), F.col("user_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("posts").desc(), F.col("user_id").asc())).cast("long")
    return best.select(rank.alias("rnk"), "user_id", "posts", "tags")


TOP_POSTERS_SQL = sp.POSTS + f"""
SELECT rnk, user_id, posts, tags FROM (
  SELECT row_number() OVER (ORDER BY posts DESC, user_id) AS rnk, * FROM (
    SELECT user_id, count(*) AS posts, sum(coalesce(len(hashtags), 0)) AS tags
    FROM posts WHERE {INDIA} GROUP BY user_id))
WHERE rnk <= 100"""


def rule_keywords(spark: SparkSession, base: str) -> DataFrame:
    """(keyword): the different lower-cased words of every rule's keyword list."""
    words = F.explode(F.split(F.lower("keywords"), " +"))
    return read_table(spark, base, "track_rules").select(words.alias("keyword")).where("keyword != ''").distinct()


def _keyword_posts(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    posts = po.unique_posts(read_table(spark, base, "statuses"), [*columns, "text"])
    return po.match_posts(posts, rule_keywords(spark, base), columns)


def keyword_volume(spark: SparkSession, base: str) -> DataFrame:
    """Posts and distinct authors per minute and tracked keyword."""
    prepare(spark)
    posts = _keyword_posts(spark, base, ["ts", "user_id"])
    posts = posts.withColumn("minute", timebins.floor_time(F.col("ts"), 60))
    per_user = posts.groupBy("minute", "keyword", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("minute", "keyword").agg(F.sum("n").alias("posts"),
                                                      F.count(F.lit(1)).alias("users"))


KEYWORD_VOLUME_SQL = sp.POSTS + ", " + sp.RULE_KEYWORDS + f"""
SELECT make_timestamp(epoch_us(p.ts) // 60000000 * 60000000) AS minute, k.w AS keyword,
       count(*) AS posts, count(DISTINCT p.user_id) AS users
FROM posts p JOIN keywords k ON {sp.KEYWORD_JOIN}
GROUP BY ALL"""


def keyword_top_tags(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k most used tags of posts mentioning each tracked keyword."""
    prepare(spark)
    posts = _keyword_posts(spark, base, ["hashtags"])
    tags = po.explode_tags(posts, keep=["keyword"])
    counts = tags.groupBy("keyword", "hashtag").agg(F.count(F.lit(1)).alias("cnt"))
    return ranking.top_k(counts, ["keyword"], k).select("keyword", "rnk", "hashtag", "cnt")


KEYWORD_TOP_TAGS_SQL = sp.POSTS + ", " + sp.RULE_KEYWORDS + f""", counts AS (
  SELECT k.w AS keyword, upper(replace(unnest(p.hashtags), 'ß', 'SS')) AS hashtag
  FROM posts p JOIN keywords k ON {sp.KEYWORD_JOIN}
)
SELECT keyword, rnk, hashtag, cnt FROM (
  SELECT keyword, hashtag, count(*) AS cnt,
         row_number() OVER (PARTITION BY keyword ORDER BY count(*) DESC, hashtag) AS rnk
  FROM counts GROUP BY keyword, hashtag) WHERE rnk <= 20"""


def untagged_share(spark: SparkSession, base: str) -> DataFrame:
    """Per minute, posts and the share of them without a hashtag entity."""
    prepare(spark)
    posts = po.unique_posts(read_table(spark, base, "statuses"), ["ts", "hashtags"])
    untagged = F.when(F.col("hashtags").isNull() | (F.size("hashtags") == 0), 1).otherwise(0)
    out = (posts.groupBy(timebins.floor_time(F.col("ts"), 60).alias("minute"))
                .agg(F.count(F.lit(1)).alias("posts"), F.sum(untagged).cast("long").alias("untagged")))
    return out.withColumn("share", (F.col("untagged") / F.col("posts")).cast("double"))


UNTAGGED_SHARE_SQL = sp.POSTS + """
SELECT make_timestamp(epoch_us(ts) // 60000000 * 60000000) AS minute, count(*) AS posts,
       count(*) FILTER (WHERE hashtags IS NULL OR len(hashtags) = 0) AS untagged,
       (count(*) FILTER (WHERE hashtags IS NULL OR len(hashtags) = 0)) / count(*) AS share
FROM posts GROUP BY ALL"""


def lang_top_tags(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per language, the k most used tags and its share of tagged posts."""
    prepare(spark)
    posts = po.unique_posts(read_table(spark, base, "statuses"), ["lang", "hashtags"])
    tagged = posts.where(F.size("hashtags") > 0)
    per_lang = tagged.groupBy("lang").agg(F.count(F.lit(1)).alias("tagged"))
    total = per_lang.agg(F.sum("tagged")).scalar()
    shares = per_lang.select(F.col("lang").alias("share_lang"),
                             (F.col("tagged") / total).cast("double").alias("share"))
    counts = po.explode_tags(tagged, keep=["lang"]).groupBy("lang", "hashtag").agg(
        F.count(F.lit(1)).alias("cnt"))
    top = ranking.top_k(counts, ["lang"], k)
    joined = top.join(shares, top["lang"].eqNullSafe(shares["share_lang"]))
    return joined.select("lang", "rnk", "hashtag", "cnt", "share")


LANG_TOP_TAGS_SQL = sp.POSTS + """, tagged AS (SELECT * FROM posts WHERE len(hashtags) > 0
), shares AS (SELECT lang, count(*) / sum(count(*)) OVER () AS share FROM tagged GROUP BY lang
), counts AS (
  SELECT lang, hashtag, count(*) AS cnt,
         row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, hashtag) AS rnk
  FROM (SELECT lang, upper(replace(unnest(hashtags), 'ß', 'SS')) AS hashtag FROM tagged) GROUP BY lang, hashtag
)
SELECT c.lang, rnk, hashtag, cnt, share FROM counts c JOIN shares s ON c.lang IS NOT DISTINCT FROM s.lang
WHERE rnk <= 10"""


def tag_originators(spark: SparkSession, base: str, follow_s: int = 3600) -> DataFrame:
    """Who used each tag first, and how many other authors followed in the
    first hour.

    Occurrences fold to one row per (tag, author) with the author's first
    use, so a hot tag shrinks to its distinct authors before the join with
    the per-tag first use; adaptive execution splits a skewed tag.
    """
    prepare(spark)
    tags = po.post_tags(read_table(spark, base, "statuses"), keep=["post_id", "user_id", "ts"])
    per_user = tags.groupBy("hashtag", "user_id").agg(F.min(F.struct("ts", "post_id")).alias("m"))
    first = per_user.groupBy("hashtag").agg(
        F.min(F.struct(F.col("m.ts").alias("ts"), F.col("m.post_id").alias("post_id"),
                       F.col("user_id"))).alias("f"))
    first = first.select("hashtag", F.col("f.ts").alias("first_ts"), F.col("f.user_id").alias("first_user"))
    horizon = F.col("first_ts") + F.expr(f"INTERVAL {int(follow_s)} SECONDS")
    followers = (per_user.join(first, "hashtag")
                 .where((F.col("user_id") != F.col("first_user")) & (F.col("m.ts") < horizon))
                 .groupBy("hashtag").agg(F.count(F.lit(1)).alias("followers")))
    return (first.join(followers, "hashtag", "left")
                 .select("hashtag", "first_ts", "first_user",
                         F.coalesce("followers", F.lit(0)).cast("long").alias("followers")))


TAG_ORIGINATORS_SQL = sp.TAGS + """, first AS (
  SELECT hashtag, us AS first_us, user_id AS first_user FROM tags
  QUALIFY row_number() OVER (PARTITION BY hashtag ORDER BY us, post_id) = 1
)
SELECT f.hashtag, make_timestamp(f.first_us) AS first_ts, f.first_user,
       count(DISTINCT t.user_id) FILTER (WHERE t.user_id <> f.first_user AND t.us < f.first_us + 3600000000)
         AS followers
FROM first f JOIN tags t USING (hashtag) GROUP BY ALL"""


def late_rows_report(spark: SparkSession, base: str, late_s: int = 60) -> DataFrame:
    """Per minute of post time: posts, posts later than a minute, worst delay."""
    prepare(spark)
    posts = po.unique_posts(read_table(spark, base, "statuses"), ["ts", "received_at"])
    delay = timebins.seconds_between(F.col("received_at"), F.col("ts"))
    return (posts.withColumn("delay", delay)
                 .groupBy(timebins.floor_time(F.col("ts"), 60).alias("minute"))
                 .agg(F.count(F.lit(1)).alias("posts"),
                      F.count(F.when(F.col("delay") > late_s, 1)).alias("late"),
                      F.max("delay").alias("max_delay_s")))


LATE_ROWS_REPORT_SQL = sp.POSTS + """
SELECT make_timestamp(epoch_us(ts) // 60000000 * 60000000) AS minute, count(*) AS posts,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 60000000) AS late,
       max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay_s
FROM posts GROUP BY ALL"""


def repeated_text_users(spark: SparkSession, base: str, min_posts: int = 3) -> DataFrame:
    """Authors posting the same normalised text at least ``min_posts`` times."""
    prepare(spark)
    posts = po.unique_posts(read_table(spark, base, "statuses"), ["user_id", "ts", "text"])
    posts = posts.where(F.col("text").isNotNull() & (F.col("text") != ""))
    form = F.trim(F.regexp_replace(F.lower(F.col("text")), r"[ \t\n\x0B\f\r]+", " "))
    grouped = (posts.groupBy("user_id", form.alias("text_form"))
                    .agg(F.count(F.lit(1)).alias("posts"), F.min("ts").alias("first_ts"),
                         F.max("ts").alias("last_ts")))
    return grouped.where(F.col("posts") >= min_posts)


REPEATED_TEXT_USERS_SQL = sp.POSTS + r"""
SELECT user_id, trim(regexp_replace(lower(text), '[ \t\n\x0B\f\r]+', ' ', 'g')) AS text_form,
       count(*) AS posts, min(ts) AS first_ts, max(ts) AS last_ts
FROM posts WHERE text IS NOT NULL AND text <> ''
GROUP BY ALL HAVING count(*) >= 3"""
