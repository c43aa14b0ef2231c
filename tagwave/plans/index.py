"""Jobs over the stored snapshot documents: current versions, flattened
rows, term and exact lookups, validation, rank history, upsert of fresh
snapshots and reconciliation with snapshots recomputed from the topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.functions import text as tx
from tagwave.functions.timebins import updated_date
from tagwave.plans.topic import _SNAPSHOT_CTE, computed_snapshots
from tagwave.session import prepare, run_folder
from tagwave.sources import documents as dc
from tagwave.sources.search import SearchIndex
from tagwave.sources.tables import read_table

FIELDS = {"TrendingKeyword": "keyword", "hashtags": "hashtags", "UpdatedDate": "updated_date"}


def _current_docs(spark: SparkSession, base: str) -> DataFrame:
    return dc.parse(dc.current(read_table(spark, base, "index_documents")))


def latest_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Current version of each stored document, parsed into columns."""
    prepare(spark)
    return _current_docs(spark, base).select("doc_id", "seq_no", "keyword", "hashtags", "counts",
                                             "updated_date", "versions")


# Current documents with parsed fields, in DuckDB terms.
_DOCS = """WITH cur AS (
  SELECT doc_id, seq_no, source, count(*) OVER (PARTITION BY doc_id) AS versions FROM index_documents
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY seq_no DESC) = 1
), docs AS (
  SELECT doc_id, seq_no, versions, source,
         CASE WHEN json_valid(source) THEN source->>'$.TrendingKeyword' END AS keyword,
         CASE WHEN json_valid(source) AND json_type(source, '$.hashtags') = 'ARRAY'
              THEN CAST(json_extract(source, '$.hashtags') AS VARCHAR[]) END AS hashtags,
         CASE WHEN NOT json_valid(source) THEN NULL
              WHEN json_type(source, '$.hashTaglists') = 'OBJECT'
              THEN CAST(json_extract(source, '$.hashTaglists') AS MAP(VARCHAR, BIGINT))
              WHEN json_type(source, '$.hashTaglists') = 'ARRAY'
              THEN map_from_entries(CAST(json_extract(source, '$.hashTaglists')
                                         AS STRUCT(hashtag VARCHAR, count BIGINT)[])) END AS counts,
         CASE WHEN json_valid(source) THEN source->>'$.UpdatedDate' END AS updated_date
  FROM cur
)"""

LATEST_SNAPSHOTS_SQL = _DOCS + """
SELECT doc_id, seq_no, keyword, hashtags, counts, updated_date, versions FROM docs"""


def stored_snapshot_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per current document and tag of its count map."""
    prepare(spark)
    docs = _current_docs(spark, base)
    rows = docs.select("doc_id", "keyword", "updated_date", "hashtags",
                       F.explode("counts").alias("hashtag", "count"))
    rnk = F.array_position(F.col("hashtags"), F.col("hashtag")).cast("int")
    return rows.select("doc_id", "keyword", "updated_date", "hashtag", "count",
                       F.when(rnk > 0, rnk).alias("rnk"))


STORED_SNAPSHOT_ROWS_SQL = _DOCS + """
SELECT doc_id, keyword, updated_date, e.key AS hashtag, e.value AS count,
       nullif(list_position(hashtags, e.key), 0)::INT AS rnk
FROM (SELECT *, unnest(map_entries(counts)) AS e FROM docs)"""


def _field_values(field: str) -> Column:
    col = F.col(FIELDS[field])
    return col if field == "hashtags" else F.array(col)


def snapshot_term_lookup(spark: SparkSession, base: str, field: str = "hashtags",
                         q: str = "RiNo") -> DataFrame:
    """Current documents where a value of the field holds the word q, in any case."""
    prepare(spark)
    word = q.lower()
    docs = _current_docs(spark, base)
    hit = F.exists(_field_values(field), lambda v: F.array_contains(tx.terms(v), word))
    return docs.where(F.coalesce(hit, F.lit(False))).select("doc_id", "seq_no")


SNAPSHOT_TERM_LOOKUP_SQL = _DOCS + r"""
SELECT doc_id, seq_no FROM docs
WHERE len(list_filter(hashtags, lambda v: list_contains(regexp_extract_all(lower(v), '[\p{L}\p{M}\p{N}]+'), 'rino'))) > 0"""


def snapshot_exact_lookup(spark: SparkSession, base: str, field: str = "hashtags",
                          q: str = "RINO", max_chars: int = 256) -> DataFrame:
    """Current documents where a value of the field equals q exactly; values
    longer than ``max_chars`` never match, as in an exact-value index."""
    prepare(spark)
    docs = _current_docs(spark, base)
    hit = F.exists(_field_values(field), lambda v: (v == F.lit(q)) & (F.length(v) <= max_chars))
    return docs.where(F.coalesce(hit, F.lit(False))).select("doc_id", "seq_no")


SNAPSHOT_EXACT_LOOKUP_SQL = _DOCS + """
SELECT doc_id, seq_no FROM docs
WHERE len(list_filter(hashtags, lambda v: v = 'RINO' AND length(v) <= 256)) > 0"""


def validate(docs: DataFrame, max_chars: int = 256) -> DataFrame:
    """The broken rules of each parsed document, in a fixed order."""
    keys = F.map_keys(F.coalesce(F.col("counts"), F.create_map().cast("map<string,bigint>")))
    listed = F.coalesce(F.col("hashtags"), F.array().cast("array<string>"))
    mismatch = F.size(F.array_except(F.array_distinct(keys), listed)) + \
        F.size(F.array_except(F.array_distinct(listed), keys)) > 0
    long_tag = F.exists(F.concat(keys, listed), lambda t: F.length(t) > max_chars)
    bad_date = ~F.coalesce(F.col("updated_date").rlike(dc.DATE_SHAPE), F.lit(False))
    checks = [("blank", F.col("keyword").isNull()),
              ("entries_shape", F.coalesce(F.col("entries_shape"), F.lit(False))),
              ("mismatch", mismatch), ("long_tag", long_tag), ("bad_date", bad_date)]
    found = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks]), lambda x: x.isNotNull())
    problems = F.when(~F.col("is_object"), F.array(F.lit("not_json"))).otherwise(found)
    return docs.withColumn("problems", problems)


def snapshot_validation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every stored document version that breaks a rule, with the rules. These
    documents are stored as they are, with the rules, under
    ``out``/quarantine, or else in a new folder."""
    prepare(spark)
    checked = validate(dc.parse(read_table(spark, base, "index_documents"))).where(F.size("problems") > 0)
    folder = f"{out or run_folder(spark, 'validation')}/quarantine"
    checked = checked.select("doc_id", "seq_no", "indexed_at", "source", "problems")
    checked.write.parquet(folder)
    return spark.read.schema(checked.schema).parquet(folder).select("seq_no", "doc_id", "problems")


SNAPSHOT_VALIDATION_SQL = r"""WITH d AS (
  SELECT seq_no, doc_id,
         coalesce(json_valid(source) AND json_type(source) = 'OBJECT', false) AS is_object,
         source->>'$.TrendingKeyword' AS keyword,
         json_type(source, '$.hashTaglists') AS lt,
         CASE WHEN json_type(source, '$.hashTaglists') = 'OBJECT' THEN json_keys(source, '$.hashTaglists')
              WHEN json_type(source, '$.hashTaglists') = 'ARRAY'
              THEN list_filter(json_extract_string(source, '$.hashTaglists[*].hashtag'), lambda x: x IS NOT NULL)
              ELSE []::VARCHAR[] END AS keys,
         CASE WHEN json_type(source, '$.hashtags') = 'ARRAY'
              THEN CAST(json_extract(source, '$.hashtags') AS VARCHAR[]) ELSE []::VARCHAR[] END AS listed,
         source->>'$.UpdatedDate' AS updated_date
  FROM index_documents
), p AS (
  SELECT seq_no, doc_id,
         CASE WHEN NOT is_object THEN ['not_json'] ELSE list_filter([
           CASE WHEN keyword IS NULL THEN 'blank' END,
           CASE WHEN lt = 'ARRAY' THEN 'entries_shape' END,
           CASE WHEN list_sort(list_distinct(keys)) <> list_sort(list_distinct(listed)) THEN 'mismatch' END,
           CASE WHEN len(list_filter(list_concat(keys, listed), lambda t: length(t) > 256)) > 0 THEN 'long_tag' END,
           CASE WHEN NOT coalesce(regexp_full_match(updated_date,
             '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [A-Za-z][A-Za-z0-9:+_/-]* [0-9]{4}'), false)
                THEN 'bad_date' END], lambda x: x IS NOT NULL) END AS problems
  FROM d
)
SELECT seq_no, doc_id, problems FROM p WHERE len(problems) > 0"""


def tag_rank_history(spark: SparkSession, base: str) -> DataFrame:
    """Rank and count of every listed tag in every current document, with
    the document's keyword and time, as a time series per tag."""
    prepare(spark)
    docs = _current_docs(spark, base).where(F.col("hashtags").isNotNull())
    rows = docs.select("doc_id", F.lower("keyword").alias("keyword"),
                       dc.updated_time(F.col("updated_date")).alias("updated"), "counts",
                       F.posexplode("hashtags").alias("pos", "hashtag"))
    return rows.select("doc_id", "keyword", "updated", "hashtag", (F.col("pos") + 1).cast("int").alias("rnk"),
                       F.try_element_at("counts", F.col("hashtag")).alias("cnt"))


TAG_RANK_HISTORY_SQL = _DOCS + """
SELECT doc_id, lower(keyword) AS keyword,
       CASE WHEN regexp_full_match(updated_date,
         '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [A-Za-z][A-Za-z0-9:+_/-]* [0-9]{4}')
            THEN make_timestamp(split_part(updated_date, ' ', 6)::INT,
                 list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                               split_part(updated_date, ' ', 2)),
                 split_part(updated_date, ' ', 3)::INT, split_part(split_part(updated_date, ' ', 4), ':', 1)::INT,
                 split_part(split_part(updated_date, ' ', 4), ':', 2)::INT,
                 split_part(split_part(updated_date, ' ', 4), ':', 3)::DOUBLE) END AS updated,
       hashtag, rnk::INT AS rnk, counts[hashtag] AS cnt
FROM (SELECT *, unnest(hashtags) AS hashtag, unnest(range(1, len(hashtags) + 1)) AS rnk
      FROM docs WHERE hashtags IS NOT NULL)"""


def merge_documents(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Current stored documents with fresh ones replacing the same ids.

    Both sides carry (doc_id, keyword, hashtags, counts, updated_date); the
    result adds origin 'new' or 'stored'. Running it again with the same
    fresh documents gives the same set.
    """
    cols = ["doc_id", "keyword", "hashtags", "counts", "updated_date"]
    kept = stored.select(*cols).join(fresh.select("doc_id"), "doc_id", "left_anti")
    return (kept.withColumn("origin", F.lit("stored"))
                .unionByName(fresh.select(*cols).withColumn("origin", F.lit("new"))))


def fresh_documents(spark: SparkSession, base: str, label: str = "india") -> DataFrame:
    """Snapshots recomputed from the trend topic, in stored-document fields."""
    snaps = computed_snapshots(spark, base, label)
    return snaps.select(F.col("snapshot_id").alias("doc_id"), "keyword", "hashtags", "counts",
                        updated_date(F.col("window_end")).alias("updated_date"))


def snapshot_upsert(spark: SparkSession, base: str, label: str = "india", out: str | None = None) -> DataFrame:
    """Merge freshly computed snapshots into the stored documents, and store
    the merged ones under ``out``/documents, or else in a new folder."""
    prepare(spark)
    merged = merge_documents(_current_docs(spark, base), fresh_documents(spark, base, label))
    folder = f"{out or run_folder(spark, 'upsert')}/documents"
    merged.write.parquet(folder)
    return spark.read.schema(merged.schema).parquet(folder)


SNAPSHOT_UPSERT_SQL = _DOCS.replace("WITH cur AS", _SNAPSHOT_CTE + ", cur AS") + """
SELECT doc_id, keyword, hashtags, counts, updated_date, 'stored' AS origin FROM docs
WHERE doc_id NOT IN (SELECT snapshot_id FROM snapshots)
UNION ALL
SELECT snapshot_id, keyword, hashtags, counts, strftime(window_end, '%a %b %d %H:%M:%S UTC %Y'), 'new'
FROM snapshots"""


def _sorted_entries(m: Column) -> Column:
    return F.array_sort(F.map_entries(m))


def snapshot_reconcile(spark: SparkSession, base: str, label: str = "india", length_s: int = 60) -> DataFrame:
    """Stored documents with a deterministic id against the snapshot
    recomputed from the topic for the same window."""
    prepare(spark)
    pattern = "^" + label.replace("|", r"\|") + r"\|" + str(int(length_s)) + r"\|[0-9]+$"
    stored = _current_docs(spark, base).where(F.col("doc_id").rlike(pattern))
    fresh = computed_snapshots(spark, base, label, length_s).select(
        F.col("snapshot_id").alias("doc_id"), F.col("hashtags").alias("f_tags"),
        F.col("counts").alias("f_counts"), F.lit(True).alias("found"))
    joined = stored.join(fresh, "doc_id", "left")
    same = ((F.col("hashtags") == F.col("f_tags")) &
            (_sorted_entries(F.col("counts")) == _sorted_entries(F.col("f_counts"))))
    return joined.select("doc_id", F.coalesce(same, F.lit(False)).alias("match"),
                         F.col("found").isNull().alias("missing"))


SNAPSHOT_RECONCILE_SQL = _DOCS.replace("WITH cur AS", _SNAPSHOT_CTE + ", cur AS") + r"""
SELECT d.doc_id,
       coalesce(d.hashtags = s.hashtags AND list_sort(map_entries(d.counts)) = list_sort(map_entries(s.counts)),
                false) AS match,
       s.snapshot_id IS NULL AS missing
FROM docs d LEFT JOIN snapshots s ON s.snapshot_id = d.doc_id
WHERE regexp_full_match(d.doc_id, 'india\|60\|[0-9]+')"""


def snapshot_search_index(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Build the stored search index of the documents under ``out``, or else
    in a new folder, and return its rows."""
    prepare(spark)
    found = SearchIndex(spark, out or run_folder(spark, "search"))
    found.update(read_table(spark, base, "index_documents"))
    return found.rows()


SNAPSHOT_SEARCH_INDEX_SQL = _DOCS + r""", fields AS (
  SELECT doc_id, seq_no, 'TrendingKeyword' AS field, keyword AS v FROM objects
  UNION ALL SELECT doc_id, seq_no, 'UpdatedDate', updated_date FROM objects
  UNION ALL SELECT doc_id, seq_no, 'hashtags', unnest(hashtags) FROM objects
  UNION ALL SELECT doc_id, seq_no, 'hashTaglists.hashtag', unnest(map_keys(counts)) FROM objects
)
SELECT DISTINCT field, unnest(regexp_extract_all(lower(v), '[\p{L}\p{M}\p{N}]+')) AS term, doc_id, seq_no FROM fields WHERE v IS NOT NULL
UNION ALL
SELECT DISTINCT field || '.keyword', v, doc_id, seq_no FROM fields WHERE length(v) <= 256""".replace(
    ", fields AS", ", objects AS (SELECT * FROM docs WHERE json_valid(source) AND json_type(source) = 'OBJECT'), fields AS", 1)


def tag_entries(raw: Column, listed: Column) -> Column:
    """The raw JSON of hashTaglists, an object or a list, as a list of
    {hashtag, count}: in the order of ``listed``, then other tags by code
    point. A tag stored twice keeps its greatest count; null stays null."""
    as_object = F.transform(F.map_entries(F.from_json(raw, dc.COUNT_MAP)),
                            lambda e: F.struct(e["key"].alias("hashtag"), e["value"].alias("count")))
    entries = F.filter(F.when(F.ltrim(raw).startswith("{"), as_object).otherwise(F.from_json(raw, dc.ENTRY_LIST)),
                       lambda e: e["hashtag"].isNotNull())

    def placed(tag: Column) -> Column:
        place = F.coalesce(F.array_position(listed, tag), F.lit(0))
        most = F.array_max(F.transform(F.filter(entries, lambda e: e["hashtag"] == tag), lambda e: e["count"]))
        return F.struct((place == 0).alias("other"), place.alias("place"), tag.alias("hashtag"), most.alias("count"))

    ordered = F.array_sort(F.transform(F.array_distinct(F.transform(entries, lambda e: e["hashtag"])), placed))
    return F.transform(ordered, lambda e: F.struct(e["hashtag"].alias("hashtag"), e["count"].alias("count")))


def reindex(stored: DataFrame, length_s: int = 60) -> tuple[DataFrame, DataFrame]:
    """Stored documents (doc_id, seq_no, source) as (moved, aside).

    ``moved`` has one document per keyword and window, under an id made from
    both, from the version written last. ``aside`` has the current documents
    that name no keyword or window, with the reason. Moving the moved
    documents again changes nothing.
    """
    docs = (dc.parse(dc.current(stored)).withColumn("ended", dc.updated_time(F.col("updated_date")))
              .withColumn("keyword", F.lower("keyword"))
              .withColumn("reason", F.when(~F.col("is_object"), "not a JSON object")
                                     .when(F.col("keyword").isNull(), "no keyword")
                                     .when(F.col("ended").isNull(), "no date")))
    raw = F.from_json("source", dc.SOURCE)["hashTaglists"]
    last = docs.where("reason IS NULL").groupBy("keyword", "ended").agg(
        F.max_by(F.struct("source", "hashtags", "updated_date"), "seq_no").alias("doc"), F.max("seq_no").alias("seq_no"))
    moved = last.select("keyword", "ended", "seq_no", "doc.*").select(
        F.concat_ws("|", "keyword", F.lit(length_s), F.unix_seconds("ended")).alias("doc_id"), "seq_no",
        F.col("keyword").alias("TrendingKeyword"), tag_entries(raw, F.col("hashtags")).alias("hashTaglists"),
        "hashtags", F.col("updated_date").alias("UpdatedDate"))
    return moved, docs.where("reason IS NOT NULL").select("doc_id", "seq_no", "source", "reason")


def snapshot_reindex(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Move stored snapshots to one document per keyword and window, all of
    one shape. They are written to ``out``/documents, and what can't be moved
    to ``out``/quarantine with the reason; without ``out``, in a new folder."""
    prepare(spark)
    folder = out or run_folder(spark, "reindex")
    moved, aside = reindex(read_table(spark, base, "index_documents"))
    moved.write.parquet(f"{folder}/documents")
    aside.write.parquet(f"{folder}/quarantine")
    return spark.read.schema(moved.schema).parquet(f"{folder}/documents").drop("seq_no")


SNAPSHOT_REINDEX_SQL = _DOCS + r""", dated AS (
  SELECT seq_no, lower(keyword) AS keyword, hashtags, counts, updated_date,
         try_strptime(regexp_replace(updated_date, ' [A-Za-z][A-Za-z0-9:+_/-]* ([0-9]{4})$', ' \1'),
                      '%a %b %d %H:%M:%S %Y') AS ended
  FROM docs WHERE json_valid(source) AND json_type(source) = 'OBJECT'
), last AS (
  SELECT * FROM dated WHERE keyword IS NOT NULL AND ended IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY keyword, ended ORDER BY seq_no DESC) = 1
)
SELECT keyword || '|60|' || (epoch_us(ended) // 1000000)::VARCHAR AS doc_id, keyword AS TrendingKeyword,
       list_transform(list_sort(list_transform(map_entries(counts), lambda e: {
         'other': coalesce(list_position(hashtags, e.key), 0) = 0, 'place': coalesce(list_position(hashtags, e.key), 0),
         'hashtag': e.key, 'count': e.value})), lambda e: {'hashtag': e.hashtag, 'count': e.count}) AS hashTaglists,
       hashtags, updated_date AS UpdatedDate
FROM last"""
