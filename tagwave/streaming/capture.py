"""From captured feed lines to keyed hashtag records and stored trends.

Both jobs take lines in numbered batches. Everything that a batch stores goes
to that batch's part of each table, so a batch that is tried again after a
failure leaves every row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagwave.operators import keys
from tagwave.sources import feed as fd
from tagwave.streaming.batches import BatchTables
from tagwave.streaming.trending import WindowTrends

RECORDS = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
                        T.StructField("post_id", T.LongType()), T.StructField("ts", T.TimestampType()),
                        T.StructField("pos", T.IntegerType()), T.StructField("captured_at", T.TimestampType())])
SIZES = T.StructType([T.StructField("records", T.LongType())])
QUARANTINE = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])
ROUTED = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("kind", T.StringType()),
                       T.StructField("status_id", T.LongType()), T.StructField("user_id", T.LongType()),
                       T.StructField("track", T.LongType()), T.StructField("code", T.StringType())])


class FeedIngest:
    """Feed lines in, one keyed record per hashtag of each keyword post out.

    Keys continue across batches and restarts: batch N starts after the
    records that batches before N published, so a retried batch gives the
    same keys. Broken lines go to a quarantine table and notices to their own
    table; a batch's lines are parsed once for all of them.
    """

    def __init__(self, spark: SparkSession, out: str, keywords: str = "india"):
        self.keywords = keywords
        self.tables = BatchTables(spark, out, {"records": RECORDS, "sizes": SIZES,
                                               "quarantine": QUARANTINE, "notices": ROUTED})

    def start(self, lines: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        self.tables.init()
        return (lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.take)
                     .trigger(**(trigger or {"availableNow": True})).start())

    def take(self, lines: DataFrame, batch_id: int) -> None:
        parsed = fd.parse(fd.dealt(lines)).drop("keys").persist()
        try:
            self.tables.write("quarantine", fd.quarantine(parsed), batch_id)
            routed = fd.route(parsed)
            self.tables.write("notices", routed.where(~F.col("kind").isin("post", "error")), batch_id)
            start = self.tables.read("sizes", before=batch_id).agg(F.sum("records")).first()[0] or 0
            keyed = keys.dense_keys(fd.hashtag_records(parsed, self.keywords), ["ts", "post_id", "pos"], start=int(start))
            self.tables.write("records", keyed.withColumn("key", F.col("key").cast("string")), batch_id)
        finally:
            parsed.unpersist()
        written = self.tables.batch("records", batch_id)
        self.tables.write("sizes", written.agg(F.count(F.lit(1)).alias("records")), batch_id)

    def result(self) -> DataFrame:
        return self.tables.read("records").drop("batch_id", "captured_at")


class CaptureTrends:
    """Captured lines in, published records and stored snapshots out.

    A run takes in the next lines of the capture. It counts once all its
    outputs are stored: what it left behind if it failed is replaced by the
    next try and not read before. Windows that two runs share are published
    again with the records of both.
    """

    RUNS = T.StructType([T.StructField("finished_at", T.TimestampType())])

    def __init__(self, spark: SparkSession, out: str, keywords: str = "india", label: str = "india",
                 print_report: bool = False):
        self.ingest = FeedIngest(spark, f"{out}/ingest", keywords)
        self.trends = WindowTrends(spark, f"{out}/trends", label, delay_s=0, print_report=print_report)
        self.runs = BatchTables(spark, out, {"runs": self.RUNS})
        self.spark = spark

    def run(self, lines: DataFrame) -> None:
        for tables in (self.runs, self.ingest.tables, self.trends.tables, self.trends.read):
            tables.init()
        number = self.runs.last_batch("runs") + 1
        self.ingest.take(lines, number)
        records = self.ingest.tables.batch("records", number).select(
            F.lit("trend_tags").alias("topic"), F.lit(0).alias("partition"), F.col("key").cast("long").alias("offset"),
            F.col("value").cast("binary").alias("value"), F.col("captured_at").alias("timestamp"))
        self.trends.take(records, number)
        self.trends.finish()
        self.runs.write("runs", self.spark.range(1).select(F.current_timestamp().alias("finished_at")), number)

    def stored(self, name: str) -> DataFrame:
        """The ``records``, ``notices`` or ``quarantine`` lines of all finished runs."""
        return self.ingest.tables.read(name, upto=self.runs.last_batch("runs")).drop("batch_id")

    def snapshots(self) -> DataFrame:
        """The latest snapshot of every window, from finished runs."""
        return self.trends.snapshots(self.runs.last_batch("runs"))
