"""Topic records: read, de-duplicate, decode, tokenise and publish.

A topic record has the shape a Kafka consumer sees (key, value, topic,
partition, offset, timestamp, timestampType). The same functions work on a
live Kafka stream, a batch read of one, or a folder of captured records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwave.functions import text as tx

RECORD_ID = ["topic", "partition", "offset"]


def unique_records(records: DataFrame, topic: str | None = None,
                   columns: tuple[str, ...] = ("key", "value", "timestamp", "timestampType")) -> DataFrame:
    """Records of one topic, once per (topic, partition, offset).

    Rows sharing that id are exact copies from an overlapping capture, so a
    hash ``distinct`` over the id and the needed columns removes them
    (``dropDuplicates`` would keep the other columns with a sort-based
    aggregate). The topic filter runs first and reaches the scan.
    """
    if topic is not None:
        records = records.where(F.col("topic") == F.lit(topic))
    return records.select(*RECORD_ID, *columns).distinct()


def decode(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep the record time and the value as UTF-8 text, and further binary
    columns likewise; null stays null."""
    return records.select("topic", "partition", "offset", *(F.col(c).cast("string").alias(c) for c in (*keep, "value")),
                          F.col("timestamp").alias("ts"))


def tokens(decoded: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "ts")) -> DataFrame:
    """Upper-cased tokens of each value with their 0-based position."""
    return (decoded.select(*keep, F.posexplode(tx.split_tokens(F.col("value"))).alias("idx", "raw"))
                   .select(*keep, "idx", tx.normalize_tag(F.col("raw")).alias("hashtag")))


def topic_tags(records: DataFrame, topic: str = "trend_tags") -> DataFrame:
    """(ts, hashtag) rows of a topic, the input of the trending jobs."""
    return tokens(decode(unique_records(records, topic, ("value", "timestamp"))), keep=("ts",))


def to_topic(df: DataFrame, topic: str, key: str = "key", value: str = "value") -> DataFrame:
    """Shape rows as records to publish: string key and value as bytes."""
    return df.select(F.col(key).cast("string").cast("binary").alias("key"),
                     F.col(value).cast("string").cast("binary").alias("value"),
                     F.lit(topic).alias("topic"))


def write_topic(records: DataFrame, fmt: str = "kafka", path: str | None = None,
                options: dict[str, str] | None = None, mode: str = "append") -> None:
    """Publish records: to Kafka (``kafka.bootstrap.servers`` in options,
    ``kafka.acks`` defaults to ``all``) or, for replay, to files."""
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("kafka.acks", "all")
    writer = records.write.format(fmt).options(**opts).mode(mode)
    writer.save(path) if path else writer.save()


def read_topic(spark, fmt: str = "kafka", path: str | None = None,
               options: dict[str, str] | None = None, stream: bool = False) -> DataFrame:
    """Read topic records from Kafka (``subscribe`` and
    ``kafka.bootstrap.servers`` in options, earliest offsets by default) or
    from captured files of the same schema."""
    from tagwave.sources import schemas

    opts = dict(options or {})
    reader = spark.readStream if stream else spark.read
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        return reader.format("kafka").options(**opts).load()
    reader = reader.format(fmt).schema(schemas.TOPIC_RECORDS).options(**opts)
    return reader.load(path)
