"""Stored snapshot documents: current versions and parsed fields.

A document's ``hashTaglists`` is usually an object of tag to count but may
be a list of {hashtag, count} entries; both read as one map. A stored
document id can be written several times; the highest ``seq_no`` is the
current version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SOURCE = T.StructType([
    T.StructField("TrendingKeyword", T.StringType()),
    T.StructField("hashTaglists", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("UpdatedDate", T.StringType()),
])
COUNT_MAP = T.MapType(T.StringType(), T.LongType())
ENTRY_LIST = T.ArrayType(T.StructType([T.StructField("hashtag", T.StringType()),
                                       T.StructField("count", T.LongType())]))

# Shape of a text date such as 'Mon May 06 00:01:00 UTC 2024'
# (pattern EEE MMM dd HH:mm:ss zzz yyyy).
DATE_SHAPE = (r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
              r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [A-Za-z][A-Za-z0-9:+_/-]* [0-9]{4}$")
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def one_value(text: Column) -> Column:
    """Whether the text is one JSON value with nothing after it. The JSON
    functions stop reading at the value's end."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def current(docs: DataFrame) -> DataFrame:
    """One row per doc_id: the version with the highest seq_no, and the
    number of stored versions."""
    best = F.max_by(F.struct("seq_no", "source"), F.col("seq_no")).alias("c")
    return (docs.groupBy("doc_id").agg(best, F.count(F.lit(1)).alias("versions"))
                .select("doc_id", "c.seq_no", "c.source", "versions"))


def _first_per_tag(entries: Column) -> Column:
    """Entries with a repeated tag keep their first occurrence only."""
    tags = F.transform(entries, lambda e: e["hashtag"])
    return F.filter(entries, lambda e, i: F.array_position(tags, e["hashtag"]) == i + 1)


def counts_of(raw: Column) -> Column:
    """Tag-to-count map from the raw JSON of hashTaglists, either shape."""
    trimmed = F.ltrim(raw)
    as_object = F.from_json(raw, COUNT_MAP)
    entries = _first_per_tag(F.filter(F.from_json(raw, ENTRY_LIST), lambda e: e["hashtag"].isNotNull()))
    as_list = F.map_from_entries(F.transform(entries, lambda e: F.struct(e["hashtag"], e["count"])))
    return (F.when(trimmed.startswith("{"), as_object)
             .when(trimmed.startswith("["), as_list))


def parse(docs: DataFrame, source_col: str = "source") -> DataFrame:
    """Add the document fields: keyword, hashtags, counts, updated_date, and
    ``is_object`` / ``entries_shape`` describing the raw JSON."""
    src = F.from_json(F.col(source_col), SOURCE)
    raw = F.col("_src.hashTaglists")
    return (docs.withColumn("_src", src)
                .withColumn("keyword", F.col("_src.TrendingKeyword"))
                .withColumn("hashtags", F.col("_src.hashtags"))
                .withColumn("counts", counts_of(raw))
                .withColumn("updated_date", F.col("_src.UpdatedDate"))
                .withColumn("is_object", one_value(F.col(source_col)) & F.json_object_keys(F.col(source_col)).isNotNull())
                .withColumn("entries_shape", F.ltrim(raw).startswith("["))
                .drop("_src"))


def updated_time(text: Column) -> Column:
    """Parse a text date 'EEE MMM dd HH:mm:ss zzz yyyy' as a UTC timestamp."""
    parts = F.regexp_extract_all(text, F.lit(r"[A-Za-z]+|[0-9]+"), 0)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.element_at(parts, 2))
    ok = text.rlike(DATE_SHAPE)
    stamp = F.make_timestamp(F.element_at(parts, -1).cast("int"), month.cast("int"),
                             F.element_at(parts, 3).cast("int"), F.element_at(parts, 4).cast("int"),
                             F.element_at(parts, 5).cast("int"), F.element_at(parts, 6).cast("decimal(16,6)"),
                             F.lit("UTC"))
    return F.when(ok, stamp)
