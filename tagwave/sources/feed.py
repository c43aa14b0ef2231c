"""Captured feed lines: parse, route by message kind, and turn posts into
typed rows.

Every line is parsed once with the declared message schema. Its kind
follows from which top-level keys the JSON object has: deletion, limit,
geo-scrub and stall notices are told apart from posts, and anything that is
not a JSON object is an error kept for quarantine with its line number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwave.functions import text as tx
from tagwave.functions import timebins
from tagwave.sources import documents, schemas

KINDS = ("post", "delete", "limit", "scrub_geo", "stall", "error")


def dealt(lines: DataFrame) -> DataFrame:
    """The lines spread over all tasks. A stored file may be a single block,
    which one task would have to parse alone."""
    return lines.repartition(lines.sparkSession.sparkContext.defaultParallelism, "line_no")


def parse(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``msg`` (the parsed message), ``keys`` (its top-level keys, null
    when the line is not a JSON object) and ``kind``."""
    keys = F.when(documents.one_value(F.col(line_col)), F.json_object_keys(F.col(line_col)))
    msg = F.from_json(F.col(line_col), schemas.FEED_MESSAGE, {"mode": "PERMISSIVE"})

    def has(key: str):
        return F.array_contains(F.col("keys"), key)

    numeric_id = F.col("msg.id").isNotNull()
    kind = (F.when(F.col("keys").isNull(), "error")
             .when(has("delete"), "delete")
             .when(has("limit"), "limit")
             .when(has("scrub_geo"), "scrub_geo")
             .when(has("warning"), "stall")
             .when(numeric_id, "post")
             .otherwise("error"))
    return lines.withColumn("keys", keys).withColumn("msg", msg).withColumn("kind", kind)


def route(parsed: DataFrame) -> DataFrame:
    """Notice fields of every routed line; null where the kind has none."""
    kind = F.col("kind")
    status_id = (F.when(kind == "delete", F.col("msg.delete.status.id"))
                  .when(kind == "scrub_geo", F.col("msg.scrub_geo.up_to_status_id")))
    user_id = (F.when(kind == "delete", F.col("msg.delete.status.user_id"))
                .when(kind == "scrub_geo", F.col("msg.scrub_geo.user_id")))
    return parsed.select("line_no", "kind", status_id.alias("status_id"), user_id.alias("user_id"),
                         F.when(kind == "limit", F.col("msg.limit.track")).alias("track"),
                         F.when(kind == "stall", F.col("msg.warning.code")).alias("code"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Lines that are not usable messages, with their line number."""
    return parsed.where(F.col("kind") == "error").select("line_no", "line")


def epoch_millis(text: Column) -> Column:
    """A string of epoch milliseconds as a timestamp; null if not numeric."""
    return F.when(text.rlike("^[0-9]+$"), F.timestamp_millis(text.try_cast("long")))


def posts(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed posts of the post lines: entity tags in order, null when the
    message has no entities. Columns of the lines in ``keep`` stay."""
    p = parsed.where(F.col("kind") == "post")
    return p.select("line_no", *keep,
                    F.col("msg.id").alias("post_id"),
                    epoch_millis(F.col("msg.timestamp_ms")).alias("ts"),
                    F.col("msg.user.id").alias("user_id"),
                    F.col("msg.text").alias("text"),
                    F.transform(F.col("msg.entities.hashtags"), lambda h: h["text"]).alias("hashtags"),
                    F.col("msg.entities").isNull().alias("no_entities"))


def publishable_tags(typed: DataFrame) -> Column:
    """Entity tags; tags written in the text only when entities are absent."""
    return F.when(F.col("no_entities"), tx.extract_hashtags(F.col("text"))).otherwise(F.col("hashtags"))


def hashtag_records(parsed: DataFrame, keywords: str = "india") -> DataFrame:
    """One record per hashtag of each keyword post, before keys are given:
    value is the tag as written, pos its place in the post."""
    typed = posts(parsed, ["captured_at"])
    typed = typed.where(tx.mentions(F.col("text"), keywords))
    return typed.select("post_id", "ts", "captured_at", F.posexplode(publishable_tags(typed)).alias("pos", "value"))


def message_counts(parsed: DataFrame) -> DataFrame:
    """Lines per minute of capture and kind, and the largest limit count."""
    minute = timebins.floor_time(F.col("captured_at"), 60).alias("minute")
    track = F.when(F.col("kind") == "limit", F.col("msg.limit.track"))
    return parsed.groupBy(minute, "kind").agg(F.count(F.lit(1)).alias("lines"), F.max(track).alias("max_track"))
