"""Jobs that audit the loss-check pipeline: the producer's log against
the records that reached the loss-check topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.functions import timebins
from tagwave.operators import audit
from tagwave.session import prepare
from tagwave.sources import topic as tp
from tagwave.sources.tables import read_table

LOSS_TOPIC = "loss_check"


def received_records(spark: SparkSession, base: str, topic: str = LOSS_TOPIC) -> DataFrame:
    """Loss-check records once each, key and value as text."""
    recs = tp.unique_records(read_table(spark, base, "topic_records"), topic)
    return recs.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                       F.col("timestamp").alias("ts"))


def delivery_audit(spark: SparkSession, base: str, topic: str = LOSS_TOPIC) -> DataFrame:
    """Per key: rows sent, rows received and whether any were lost or duplicated."""
    prepare(spark)
    sent = read_table(spark, base, "sent_log").where(F.col("topic") == topic).select("key")
    return audit.reconcile(sent, received_records(spark, base, topic).select("key"))


_RECEIVED = """WITH received AS (
  SELECT decode(key) AS key, decode(value) AS value, "timestamp" AS ts FROM topic_records
  WHERE topic = 'loss_check'
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
)"""

DELIVERY_AUDIT_SQL = _RECEIVED + """, s AS (SELECT key, count(*) AS n FROM sent_log WHERE topic = 'loss_check' GROUP BY key
), r AS (SELECT key, count(*) AS n FROM received GROUP BY key)
SELECT coalesce(s.key, r.key) AS key, coalesce(s.n, 0) AS sent, coalesce(r.n, 0) AS received,
       CASE WHEN coalesce(s.n, 0) = coalesce(r.n, 0) THEN 'ok' WHEN coalesce(s.n, 0) = 0 THEN 'unexpected'
            WHEN coalesce(r.n, 0) < s.n THEN 'lost' ELSE 'duplicated' END AS status
FROM s FULL JOIN r ON s.key IS NOT DISTINCT FROM r.key"""


def ack_consistency(spark: SparkSession, base: str, topic: str = LOSS_TOPIC) -> DataFrame:
    """Producer log rows by acknowledgement and by whether they arrived."""
    prepare(spark)
    arrived = (received_records(spark, base, topic).select("key", "value").distinct()
               .withColumn("arrived", F.lit(True)))
    sent = read_table(spark, base, "sent_log").select("key", "value", "acked")
    flagged = sent.join(arrived, ["key", "value"], "left")
    return (flagged.groupBy("acked", F.coalesce("arrived", F.lit(False)).alias("arrived"))
                   .agg(F.count(F.lit(1)).alias("rows")))


ACK_CONSISTENCY_SQL = _RECEIVED + """
SELECT acked, EXISTS (SELECT 1 FROM received r WHERE r.key = s.key AND r.value = s.value) AS arrived,
       count(*) AS rows
FROM sent_log s GROUP BY ALL"""


def delivery_latency(spark: SparkSession, base: str, topic: str = LOSS_TOPIC) -> DataFrame:
    """Per minute of sending: records paired with an arrival, mean and worst
    delay in seconds (the earliest arrival of a key and value counts)."""
    prepare(spark)
    first = (received_records(spark, base, topic).groupBy("key", "value")
             .agg(F.min("ts").alias("arrived_at")))
    sent = read_table(spark, base, "sent_log").select("key", "value", "sent_at")
    paired = sent.join(first, ["key", "value"])
    latency = timebins.seconds_between(F.col("arrived_at"), F.col("sent_at"))
    return (paired.withColumn("latency", latency)
                  .groupBy(timebins.floor_time(F.col("sent_at"), 60).alias("minute"))
                  .agg(F.count(F.lit(1)).alias("paired"), F.avg("latency").alias("avg_s"),
                       F.max("latency").alias("max_s")))


DELIVERY_LATENCY_SQL = _RECEIVED + """, first AS (SELECT key, value, min(ts) AS arrived_at FROM received GROUP BY ALL)
SELECT make_timestamp(epoch_us(s.sent_at) // 60000000 * 60000000) AS minute, count(*) AS paired,
       avg((epoch_us(f.arrived_at) - epoch_us(s.sent_at)) / 1e6) AS avg_s,
       max((epoch_us(f.arrived_at) - epoch_us(s.sent_at)) / 1e6) AS max_s
FROM sent_log s JOIN first f ON f.key = s.key AND f.value = s.value
GROUP BY 1"""
