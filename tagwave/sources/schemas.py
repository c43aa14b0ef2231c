"""Declared schemas of every input and output record shape.

Streams need a schema up front, and declaring it for batch reads as well
keeps both paths identical and stops a drifting file from changing types.
"""

from pyspark.sql import types as T

STATUSES = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("lang", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

POST_LABELS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("annotator_id", T.IntegerType()),
    T.StructField("labeled_at", T.TimestampType()),
])

FEED_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

SENT_LOG = T.StructType([
    T.StructField("send_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("acked", T.BooleanType()),
])

INDEX_DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("seq_no", T.LongType()),
    T.StructField("indexed_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

TRACK_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("keywords", T.StringType()),
    T.StructField("window_seconds", T.IntegerType()),
    T.StructField("slide_seconds", T.IntegerType()),
    T.StructField("top_k", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("updated_at", T.TimestampType()),
])

TABLES = {
    "statuses": STATUSES,
    "post_labels": POST_LABELS,
    "feed_lines": FEED_LINES,
    "topic_records": TOPIC_RECORDS,
    "sent_log": SENT_LOG,
    "index_documents": INDEX_DOCUMENTS,
    "track_rules": TRACK_RULES,
}

# One message of the streaming feed, as captured line by line. Field names
# follow the feed's public JSON format; every kind of message shares one
# schema and is told apart by which top-level field is present.
FEED_MESSAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp_ms", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", T.StructType([T.StructField("id", T.LongType())])),
    T.StructField("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(T.StructType([
            T.StructField("text", T.StringType()),
        ]))),
    ])),
    T.StructField("delete", T.StructType([
        T.StructField("status", T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("user_id", T.LongType()),
        ])),
    ])),
    T.StructField("limit", T.StructType([T.StructField("track", T.LongType())])),
    T.StructField("scrub_geo", T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("up_to_status_id", T.LongType()),
    ])),
    T.StructField("warning", T.StructType([
        T.StructField("code", T.StringType()),
        T.StructField("message", T.StringType()),
    ])),
])

# A stored trend snapshot, one row per window.
SNAPSHOT = T.StructType([
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("counts", T.MapType(T.StringType(), T.LongType())),
    T.StructField("entries", T.ArrayType(T.StructType([
        T.StructField("hashtag", T.StringType()),
        T.StructField("count", T.LongType()),
    ]))),
    T.StructField("total", T.LongType()),
])
