"""The trending job as a stream: snapshots published once a window closes.

Every micro-batch counts the tags of the records that no earlier batch has
read and stores these partial counts, split by the time of their windows. It
then moves the event-time progress on (the latest window start seen, less a
delay) and publishes the snapshots of the windows that closed. A record for a
window that was already published is reported as late and the window's
snapshot is published again under the same id, so the latest version per id is
always complete. ``finish`` closes every remaining window once the input is
exhausted.

A batch reads back only the counts of the windows that it publishes, one row
of progress and the ranges of offsets read, so its work doesn't grow with the
age of the stream.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagwave.operators import ranking, snapshots, windows
from tagwave.sources import schemas
from tagwave.sources import topic as tp
from tagwave.streaming.batches import BatchTables
from tagwave.streaming.reader import ReadOffsets

COUNTS = T.StructType([T.StructField("window_end", T.TimestampType()),
                       T.StructField("hashtag", T.StringType()),
                       T.StructField("cnt", T.LongType())])
#: Seconds since the epoch: the first and last window end published, and the last one seen.
PROGRESS = T.StructType([T.StructField(name, T.LongType()) for name in ("first", "published", "latest")])
SNAPSHOT_COLS = ["snapshot_id", "window_end", "keyword", "hashtags", "counts", "entries", "total"]
#: Windows whose counts are stored together, by their end.
SLOT_S = 600


class WindowTrends:
    """Configuration and output tables of one windowed trending stream."""

    def __init__(self, spark: SparkSession, out: str, label: str = "india", length_s: int = 60,
                 slide_s: int = 30, k: int = 10, delay_s: int = 120, print_report: bool = False):
        self.spark = spark
        self.out = out.rstrip("/")
        self.label, self.length_s, self.slide_s, self.k = label, length_s, slide_s, k
        self.delay_s = delay_s
        self.print_report = print_report
        self.read = ReadOffsets(spark, f"{self.out}/read")
        self.tables = BatchTables(spark, f"{self.out}/tables", {
            "counts": COUNTS, "progress": PROGRESS, "late": COUNTS, "snapshots": schemas.SNAPSHOT,
            "closing": schemas.SNAPSHOT}, slots={"counts": F.floor(F.unix_seconds("window_end") / SLOT_S)})

    # -- stream -----------------------------------------------------------
    def start(self, records: DataFrame, topic: str, checkpoint: str,
              trigger: dict | None = None) -> StreamingQuery:
        self.tables.init()
        self.read.init()
        # a batch can't leave out columns any more once the stream has read them
        return (records.where(F.col("topic") == topic).select(*tp.RECORD_ID, "value", "timestamp").writeStream
                       .option("checkpointLocation", checkpoint).foreachBatch(self.take)
                       .trigger(**(trigger or {"availableNow": True})).start())

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Count a batch of topic records and publish the windows that close."""
        records = self.read.unread(batch, batch_id).persist()
        tags = tp.tokens(tp.decode(records), keep=("ts",))
        counts = windows.window_counts(tags, self.length_s, self.slide_s).select(*COUNTS.names).persist()
        try:
            self.tables.write("counts", counts, batch_id)
            self._publish_closed(counts, batch_id)
            self.read.add(records, batch_id)
        finally:
            counts.unpersist()
            records.unpersist()

    # -- publishing -------------------------------------------------------
    def _publish_closed(self, changed: DataFrame, batch_id: int) -> None:
        """Publish the windows that this batch closes or changes after they were published."""
        past = self.tables.batch("progress", batch_id - 1).first()
        first, published, latest = past or (None, None, None)
        low, high = changed.agg(F.unix_seconds(F.min("window_end")), F.unix_seconds(F.max("window_end"))).first()
        if low is not None:
            latest = max(high, latest or high)
        closed = None if latest is None else latest - self.length_s - self.delay_s
        late = changed.limit(0)
        spans = []
        if published is None:
            first = min(x for x in (first, low) if x is not None) if low is not None else first
            if first is not None and first <= closed:
                spans, published = [(first, closed)], closed
        else:
            end = F.unix_seconds("window_end")
            late = changed.where((end >= first) & (end <= published))
            if low is not None and low < first:
                spans, first = [(low, first - 1)], low
            if closed > published:
                spans, published = [*spans, (published + 1, closed)], closed
        self.tables.write("late", late, batch_id)
        self._publish("snapshots", batch_id, spans, late.select("window_end").distinct())
        now = zip((first, published, latest), PROGRESS.names, strict=True)
        self.tables.write("progress", self.spark.range(1).select(*(F.lit(v).cast("long").alias(n) for v, n in now)), batch_id)

    def finish(self) -> None:
        """Publish every window still open: the input is exhausted for now.

        These snapshots lie beside those of the stream's batches, under the
        last batch's number, so a stream that goes on later replaces none of
        them until it publishes the same window."""
        last = self.tables.last_batch("progress")
        first, published, latest = self.tables.batch("progress", last).first() or (None, None, None)
        if latest is not None:
            self._publish("closing", last, [(first if published is None else published + 1, latest)])

    def _publish(self, table: str, batch_id: int, spans: Iterable[tuple[int, int]], also: DataFrame | None = None) -> None:
        """Store the snapshots of all windows that end in the spans (seconds, both ends included) and in ``also``."""
        due, slots = also, set()
        if also is not None:
            slots = {r[0] for r in also.select(F.floor(F.unix_seconds("window_end") / SLOT_S)).distinct().collect()}
        for low, high in spans:
            low = -(-low // self.slide_s) * self.slide_s
            ends = self.spark.range(low, high + 1, self.slide_s).select(F.timestamp_seconds("id").alias("window_end"))
            due = ends if due is None else due.unionByName(ends)
            slots.update(range(low // SLOT_S, high // SLOT_S + 1))
        counts = self.tables.read("counts", upto=batch_id, slots=slots).join(due, "window_end", "left_semi")
        counts = counts.groupBy("window_end", "hashtag").agg(F.sum("cnt").alias("cnt"))
        top = ranking.top_k(counts, ["window_end"], self.k)
        totals = (due.join(counts.groupBy("window_end").agg(F.count(F.lit(1)).alias("total")),
                           "window_end", "left")
                     .select("window_end", F.coalesce("total", F.lit(0)).cast("long").alias("total")))
        snaps = snapshots.assemble(top, totals)
        snaps = snaps.select(
            snapshots.snapshot_id(self.label, self.length_s, F.col("window_end")).alias("snapshot_id"),
            "window_end", F.lit(self.label).alias("keyword"),
            F.coalesce("hashtags", snapshots._empty("tags")).alias("hashtags"),
            F.coalesce("counts", snapshots._empty("counts")).alias("counts"),
            F.coalesce("entries", snapshots._empty("entries")).alias("entries"), "total")
        self.tables.write(table, snaps, batch_id)
        if self.print_report:
            snapshots.print_report(snapshots.report(self.tables.batch(table, batch_id), self.length_s))

    # -- results ----------------------------------------------------------
    def snapshots(self, upto: int | None = None) -> DataFrame:
        """The latest published snapshot of every window, of all batches or those up to one."""
        written = self.tables.read("snapshots", upto=upto).unionByName(self.tables.read("closing", upto=upto))
        latest = F.max_by(F.struct(*SNAPSHOT_COLS), "batch_id").alias("s")
        return written.groupBy("snapshot_id").agg(latest).select("s.*")

    def late_rows(self) -> DataFrame:
        """(window, tag) counts that arrived after the window was published."""
        return self.tables.read("late")
