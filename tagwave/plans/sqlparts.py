"""SQL fragments shared by the DuckDB statements of several jobs.

Timestamps are handled as epoch microseconds and returned with
``make_timestamp`` so that results do not depend on a session time zone.
DuckDB's ``upper`` does not map 'ß' to 'SS' as Spark does, so the fragments
replace it first.
"""

# Unique posts: the earliest received copy of each post id.
POSTS = """WITH posts AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
)"""

# Whole-term keyword test on lower-cased text; {kw} is the lower-cased keyword.
MENTIONS = r"regexp_matches(lower({text}), '(^|[^\p{{L}}\p{{M}}\p{{N}}_])' || {kw} || '($|[^\p{{L}}\p{{M}}\p{{N}}_])')"

# Upper-casing with the full mapping of 'ß'.
UPPER = "upper(replace({x}, 'ß', 'SS'))"

# Normalised tags of unique posts.
TAGS = POSTS + """, tags AS (
  SELECT post_id, user_id, text, lang, raw, epoch_us(ts) AS us, upper(replace(raw, 'ß', 'SS')) AS hashtag
  FROM (SELECT *, unnest(hashtags) AS raw FROM posts)
)"""

# Same, restricted to posts mentioning 'india'.
INDIA_TAGS = POSTS + r""", tags AS (
  SELECT post_id, user_id, epoch_us(ts) AS us, upper(replace(raw, 'ß', 'SS')) AS hashtag
  FROM (SELECT *, unnest(hashtags) AS raw FROM posts
        WHERE regexp_matches(lower(text), '(^|[^\p{L}\p{M}\p{N}_])india($|[^\p{L}\p{M}\p{N}_])'))
)"""

# Trend-topic tokens: records once per (topic, partition, offset), values
# split at single spaces with trailing empty pieces dropped, upper-cased.
TOKENS = """WITH records AS (
  SELECT * FROM topic_records WHERE topic = 'trend_tags'
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1
), tokens AS (
  SELECT "partition", "offset", epoch_us("timestamp") AS us, unnest(pieces) AS token,
         unnest(range(0, len(pieces))) AS idx
  FROM (SELECT *, CASE WHEN v <> '' AND rtrim(v, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(v, ' '), ' ') END AS pieces
        FROM (SELECT *, decode(value) AS v FROM records) WHERE v IS NOT NULL)
), tags AS (
  SELECT us, upper(replace(token, 'ß', 'SS')) AS hashtag FROM tokens
)"""

# Distinct lower-cased keywords of all rules.
RULE_KEYWORDS = """keywords AS (
  SELECT DISTINCT w FROM (SELECT unnest(string_split_regex(lower(keywords), ' +')) AS w FROM track_rules)
  WHERE w <> ''
)"""

# Whole-term test of post text against a keyword column k.w. A keyword of
# word characters only matches exactly when it equals one of the text's
# maximal word runs, which avoids compiling a pattern per row; any other
# keyword falls back to the pattern.
KEYWORD_JOIN = r"""(list_contains(regexp_extract_all(lower(p.text), '[\p{L}\p{M}\p{N}_]+'), k.w)
  OR (NOT regexp_full_match(k.w, '[\p{L}\p{M}\p{N}_]+')
      AND regexp_matches(lower(p.text), '(^|[^\p{L}\p{M}\p{N}_])' || regexp_escape(k.w) || '($|[^\p{L}\p{M}\p{N}_])')))"""

# Snapshots per window from ``tags`` (us, hashtag), the top ten of 60 seconds every 30.
SNAPSHOT_CTE = """, counts AS (
  SELECT (us // 30000000 + k) * 30000000 AS end_us, hashtag, count(*) AS cnt
  FROM tags, (VALUES (1), (2)) hop(k) GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY end_us ORDER BY cnt DESC, hashtag) AS rnk FROM counts
), totals AS (SELECT end_us, count(*) AS total FROM counts GROUP BY end_us
), span AS (SELECT unnest(range(min(end_us), max(end_us) + 1, 30000000)) AS end_us FROM counts
), snap AS (
  SELECT end_us, list(hashtag ORDER BY rnk) AS hashtags,
         map_from_entries(list((hashtag, cnt) ORDER BY rnk)) AS counts,
         list({'hashtag': hashtag, 'count': cnt} ORDER BY rnk) AS entries
  FROM ranked WHERE rnk <= 10 GROUP BY end_us
), snapshots AS (
  SELECT 'india|60|' || (s.end_us // 1000000)::VARCHAR AS snapshot_id, s.end_us,
         make_timestamp(s.end_us) AS window_end, 'india' AS keyword,
         coalesce(hashtags, []::VARCHAR[]) AS hashtags, coalesce(counts, MAP {}::MAP(VARCHAR, BIGINT)) AS counts,
         coalesce(entries, []::STRUCT(hashtag VARCHAR, count BIGINT)[]) AS entries,
         coalesce(total, 0) AS total
  FROM span s LEFT JOIN snap USING (end_us) LEFT JOIN totals USING (end_us)
)"""
SNAPSHOTS_OF_TAGS = SNAPSHOT_CTE + """
SELECT snapshot_id, window_end, keyword, hashtags, counts, entries, total FROM snapshots"""
