"""Jobs over captured feed lines: typed posts, message routing, the ingest
that publishes one keyed record per hashtag, notice counts and the effect of
deletion notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.functions import text as tx
from tagwave.plans import sqlparts as sp
from tagwave.session import prepare, run_folder
from tagwave.sources import feed as fd
from tagwave.sources.tables import read_table
from tagwave.streaming.capture import CaptureTrends, FeedIngest


def post_source(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Typed posts of every post line. Broken lines are stored under
    ``out``/quarantine, or else in a new folder; notices are left out."""
    prepare(spark)
    parsed = fd.parse(read_table(spark, base, "feed_lines"))
    fd.quarantine(parsed).write.parquet(f"{out or run_folder(spark, 'posts')}/quarantine")
    return fd.posts(parsed).select("line_no", "post_id", "ts", "user_id", "text", "hashtags")


# Kind of a feed line in DuckDB terms.
_KIND = """CASE WHEN NOT coalesce(json_valid(line), false) OR json_type(line) <> 'OBJECT' THEN 'error'
     WHEN list_contains(json_keys(line), 'delete') THEN 'delete'
     WHEN list_contains(json_keys(line), 'limit') THEN 'limit'
     WHEN list_contains(json_keys(line), 'scrub_geo') THEN 'scrub_geo'
     WHEN list_contains(json_keys(line), 'warning') THEN 'stall'
     WHEN json_type(line, '$.id') IN ('UBIGINT', 'BIGINT') THEN 'post'
     ELSE 'error' END"""

_FEED_POSTS = f"""WITH lines AS (SELECT *, {_KIND} AS kind FROM feed_lines
), fposts AS (
  SELECT line_no, captured_at, (line->>'$.id')::BIGINT AS post_id,
         CASE WHEN regexp_full_match(line->>'$.timestamp_ms', '[0-9]+')
              THEN make_timestamp((line->>'$.timestamp_ms')::BIGINT * 1000) END AS ts,
         (line->>'$.user.id')::BIGINT AS user_id, line->>'$.text' AS text,
         CASE WHEN coalesce(json_type(line, '$.entities'), 'NULL') = 'NULL' THEN NULL
              ELSE coalesce(json_extract_string(line, '$.entities.hashtags[*].text'), []::VARCHAR[]) END AS hashtags,
         coalesce(json_type(line, '$.entities'), 'NULL') = 'NULL' AS no_entities
  FROM lines WHERE kind = 'post'
)"""

POST_SOURCE_SQL = _FEED_POSTS + """
SELECT line_no, post_id, ts, user_id, text, hashtags FROM fposts"""


def message_routing(spark: SparkSession, base: str) -> DataFrame:
    """Kind and notice fields of every captured line."""
    prepare(spark)
    return fd.route(fd.parse(read_table(spark, base, "feed_lines")))


MESSAGE_ROUTING_SQL = f"""WITH lines AS (SELECT *, {_KIND} AS kind FROM feed_lines)
SELECT line_no, kind,
       CASE kind WHEN 'delete' THEN (line->>'$.delete.status.id')::BIGINT
                 WHEN 'scrub_geo' THEN (line->>'$.scrub_geo.up_to_status_id')::BIGINT END AS status_id,
       CASE kind WHEN 'delete' THEN (line->>'$.delete.status.user_id')::BIGINT
                 WHEN 'scrub_geo' THEN (line->>'$.scrub_geo.user_id')::BIGINT END AS user_id,
       CASE kind WHEN 'limit' THEN (line->>'$.limit.track')::BIGINT END AS track,
       CASE kind WHEN 'stall' THEN line->>'$.warning.code' END AS code
FROM lines"""


def feed_ingest(spark: SparkSession, base: str, keywords: str = "india", out: str | None = None) -> DataFrame:
    """The ingest as a batch: keyed records numbered in (ts, post_id, pos) order.

    ``out``, or else a new folder, also receives the notices and the broken lines.
    """
    prepare(spark)
    job = FeedIngest(spark, out or run_folder(spark, "ingest"), keywords)
    job.tables.init()
    job.take(read_table(spark, base, "feed_lines"), 0)
    return job.result()


FEED_INGEST_SQL = _FEED_POSTS + r""", recs AS (
  SELECT post_id, ts, unnest(tags) AS value, unnest(range(0, len(tags)))::INT AS pos
  FROM (SELECT *, CASE WHEN no_entities
                  THEN regexp_extract_all(text, '(^|[^\p{L}\p{M}\p{N}_&])#([\p{L}\p{M}\p{N}_]*\p{L}[\p{L}\p{M}\p{N}_]*)', 2)
                  ELSE hashtags END AS tags
        FROM fposts
        WHERE regexp_matches(lower(text), '(^|[^\p{L}\p{M}\p{N}_])india($|[^\p{L}\p{M}\p{N}_])'))
)
SELECT (row_number() OVER (ORDER BY ts NULLS FIRST, post_id, pos) - 1)::VARCHAR AS key, value, post_id, ts, pos
FROM recs"""


def capture_trending(spark: SparkSession, base: str, keywords: str = "india", label: str = "india",
                     print_report: bool = True) -> DataFrame:
    """From the feed capture to stored snapshots in one run: records of keyword
    posts at the time of their capture, then the top ten of every window."""
    prepare(spark)
    job = CaptureTrends(spark, run_folder(spark, "capture"), keywords, label, print_report)
    job.run(read_table(spark, base, "feed_lines"))
    return job.snapshots()


CAPTURE_TRENDING_SQL = _FEED_POSTS + r""", tags AS (
  SELECT epoch_us(captured_at) AS us, upper(replace(token, 'ß', 'SS')) AS hashtag
  FROM (SELECT captured_at, unnest(CASE WHEN v <> '' AND rtrim(v, ' ') = '' THEN []::VARCHAR[]
                                        ELSE string_split(rtrim(v, ' '), ' ') END) AS token
        FROM (SELECT captured_at, unnest(CASE WHEN no_entities
                THEN regexp_extract_all(text, '(^|[^\p{L}\p{M}\p{N}_&])#([\p{L}\p{M}\p{N}_]*\p{L}[\p{L}\p{M}\p{N}_]*)', 2)
                ELSE hashtags END) AS v
              FROM fposts WHERE regexp_matches(lower(text), '(^|[^\p{L}\p{M}\p{N}_])india($|[^\p{L}\p{M}\p{N}_])'))
        WHERE v IS NOT NULL)
)""" + sp.SNAPSHOTS_OF_TAGS


def notice_summary(spark: SparkSession, base: str) -> DataFrame:
    """Lines per minute of capture and kind, and the largest limit count."""
    prepare(spark)
    parsed = fd.parse(read_table(spark, base, "feed_lines"))
    return fd.message_counts(parsed)


NOTICE_SUMMARY_SQL = f"""WITH lines AS (SELECT *, {_KIND} AS kind FROM feed_lines)
SELECT make_timestamp(epoch_us(captured_at) // 60000000 * 60000000) AS minute, kind, count(*) AS lines,
       max(CASE WHEN kind = 'limit' THEN (line->>'$.limit.track')::BIGINT END) AS max_track
FROM lines GROUP BY ALL"""


def deletion_retraction(spark: SparkSession, base: str) -> DataFrame:
    """Tag totals of the capture before and after removing deleted posts."""
    prepare(spark)
    parsed = fd.parse(read_table(spark, base, "feed_lines"))
    typed = fd.posts(parsed)
    first = typed.groupBy("post_id").agg(F.min_by(F.col("hashtags"), F.col("line_no")).alias("hashtags"))
    deleted = (parsed.where(F.col("kind") == "delete")
                     .select(F.col("msg.delete.status.id").alias("post_id"))
                     .where(F.col("post_id").isNotNull()).distinct()
                     .withColumn("deleted", F.lit(True)))
    flagged = first.join(deleted, "post_id", "left")
    tags = flagged.select(F.coalesce("deleted", F.lit(False)).alias("deleted"),
                          F.explode("hashtags").alias("raw"))
    return (tags.groupBy(tx.normalize_tag(F.col("raw")).alias("hashtag"))
                .agg(F.count(F.lit(1)).alias("before"),
                     F.count(F.when(~F.col("deleted"), 1)).alias("after")))


DELETION_RETRACTION_SQL = _FEED_POSTS + """, firsts AS (
  SELECT * FROM fposts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY line_no) = 1
), deleted AS (
  SELECT DISTINCT (line->>'$.delete.status.id')::BIGINT AS post_id FROM lines WHERE kind = 'delete'
)
SELECT upper(replace(raw, 'ß', 'SS')) AS hashtag, count(*) AS before,
       count(*) FILTER (WHERE post_id NOT IN (SELECT post_id FROM deleted WHERE post_id IS NOT NULL)) AS after
FROM (SELECT post_id, unnest(hashtags) AS raw FROM firsts) GROUP BY 1"""
