"""Posts: de-duplication, keyword filtering and hashtag explosion."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwave.functions import text as tx

POST_COLUMNS = ("post_id", "ts", "user_id", "text", "hashtags", "lang", "received_at")


def unique_posts(statuses: DataFrame, columns: Sequence[str] = POST_COLUMNS) -> DataFrame:
    """One row per post_id: the copy with the earliest received_at.

    Copies that share post_id and received_at are identical, so any of them
    will do. ``row_number() == 1`` lets Spark keep one row per post in each
    task before the shuffle (a partial group limit), so redelivered copies
    of a hot post collapse on the map side. Only the requested columns are
    read.
    """
    values = [c for c in columns if c != "post_id"]
    first = Window.partitionBy("post_id").orderBy("received_at")
    return (statuses.select("post_id", *values, *([] if "received_at" in values else ["received_at"]))
                    .withColumn("_n", F.row_number().over(first))
                    .where(F.col("_n") == 1)
                    .select("post_id", *values))


def track(posts: DataFrame, keywords: str | Iterable[str], text_col: str = "text") -> DataFrame:
    """Keep the posts whose text mentions any keyword as a whole term."""
    return posts.where(tx.mentions(F.col(text_col), keywords))


def tracked_posts(statuses: DataFrame, keywords: str | Iterable[str], columns: Sequence[str]) -> DataFrame:
    """The unique posts that mention any keyword, with the given columns.

    Whether a copy matches is found before copies are compared, so the text
    itself is not shuffled. The earliest copy decides.
    """
    flagged = statuses.withColumn("_match", tx.mentions(F.col("text"), keywords))
    return unique_posts(flagged, [*columns, "_match"]).where("_match").drop("_match")


def match_posts(posts: DataFrame, keywords: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every post of ``posts`` (post_id, text, ...) with every row of
    ``keywords`` (keyword, ...) whose keyword it mentions.

    A join on the words of the text, so there can be any number of keywords.
    """
    keyed = posts.select("post_id", *columns, "text", F.explode(tx.match_keys(F.col("text"))).alias("_key"))
    return (keyed.join(keywords.withColumn("_key", tx.match_key(F.col("keyword"))), "_key")
                 .where(tx.mentions_keyword(F.col("text"), F.col("keyword"))).drop("_key", "text"))


def explode_tags(posts: DataFrame, keep: Sequence[str] = ("post_id", "ts"),
                 tags_col: str = "hashtags") -> DataFrame:
    """One row per hashtag entity, repeats kept, with its 0-based position.

    ``raw`` is the entity as stored; ``hashtag`` is it upper-cased. A null
    or empty array gives no row.
    """
    return (posts
            .select(*keep, F.posexplode(tags_col).alias("pos", "raw"))
            .withColumn("hashtag", tx.normalize_tag(F.col("raw"))))


def post_tags(statuses: DataFrame, keep: Sequence[str] = ("post_id", "ts"),
              keywords: str | Iterable[str] | None = None) -> DataFrame:
    """Normalised hashtags of the unique posts, optionally of keyword posts only."""
    needed = [c for c in dict.fromkeys([*keep, "hashtags"]) if c != "post_id"]
    posts = tracked_posts(statuses, keywords, needed) if keywords else unique_posts(statuses, needed)
    return explode_tags(posts, keep)
