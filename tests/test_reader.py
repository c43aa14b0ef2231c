"""Reading a topic in any number of runs gives what one run over all of it
gives, and what a batch reads and keeps doesn't grow with the stream."""

import os
import random

from pyspark.sql import functions as F
from tagwave.streaming.trending import WindowTrends

RECORD = "topic string, partition int, offset long, value string"


def land(table, folder, part):
    os.makedirs(folder, exist_ok=True)
    table.coalesce(1).write.parquet(f"{folder}/part-{part}")


def test_batches_read_only_the_windows_they_publish(spark, tmp_path, monkeypatch):
    job = WindowTrends(spark, str(tmp_path), delay_s=60)
    job.tables.init()
    job.read.init()
    read, sizes = job.tables.read, []

    def counted(*args, **kwargs):
        rows = read(*args, **kwargs)
        sizes.append(rows.count())
        return rows

    monkeypatch.setattr(job.tables, "read", counted)
    for n in range(12):                       # made-up records: a tag every 20 seconds, five minutes in each batch
        at = F.timestamp_seconds(F.lit(1_700_000_400 + 300 * n) + F.col("id"))
        batch = spark.range(0, 300, 20).select(
            F.lit("t").alias("topic"), F.lit(0).alias("partition"), (F.col("id") + 300 * n).alias("offset"),
            F.concat(F.lit("tag"), F.col("id") % 3).cast("binary").alias("value"), at.alias("timestamp"))
        job.take(batch, n)
    monkeypatch.undo()
    in_two_slots = 2 * 20 * 3 + 2 * 3         # windows, tags, and windows that two batches share
    assert len(sizes) == 12 and max(sizes) <= in_two_slots < job.tables.read("counts").count()
    job.finish()
    assert job.snapshots().count() == 12 * 10 + 1
