"""What jobs store and print besides the rows they return."""

import pytest
from pyspark.sql import functions as F

from tagwave.plans import feed, index
from tagwave.session import run_folder
from tagwave.sources import feed as fd
from tagwave.sources.tables import read_table
from tagwave.streaming.capture import CaptureTrends, FeedIngest
from tests import oracle


def test_broken_lines_notices_and_records_are_stored(spark):
    base, out = oracle.data_dir("sf0.001"), run_folder(spark, "steps")
    kinds = feed.message_routing(spark, base)
    broken = oracle.spark_rows(kinds.where("kind = 'error'").select("line_no"))
    feed.post_source(spark, base, f"{out}/a")
    assert broken and oracle.spark_rows(spark.read.parquet(f"{out}/a/quarantine").select("line_no")) == broken
    feed.feed_ingest(spark, base, out=f"{out}/b")
    assert oracle.spark_rows(spark.read.parquet(f"{out}/b/quarantine").select("line_no")) == broken
    notices = spark.read.parquet(f"{out}/b/notices").select(*kinds.columns)
    assert oracle.spark_rows(notices) == oracle.spark_rows(kinds.where("kind NOT IN ('post', 'error')"))


def test_a_failed_capture_run_leaves_every_row_once(spark):
    base = oracle.data_dir("sf0.001")
    lines, out = read_table(spark, base, "feed_lines"), run_folder(spark, "capture")
    half = lines.agg(F.expr("percentile(line_no, 0.5)")).first()[0]
    job = CaptureTrends(spark, out)
    job.run(lines.where(F.col("line_no") <= half))
    before = oracle.spark_rows(job.snapshots())
    take = job.trends.take

    def fail(records, number):
        take(records, number)
        raise RuntimeError("stopped between two outputs")

    job.trends.take = fail
    with pytest.raises(RuntimeError, match="between two"):
        job.run(lines.where(F.col("line_no") > half))
    assert oracle.spark_rows(job.snapshots()) == before
    job = CaptureTrends(spark, out)
    job.run(lines.where(F.col("line_no") > half))
    assert oracle.spark_rows(job.snapshots()) == oracle.spark_rows(feed.capture_trending(spark, base))
    whole = feed.feed_ingest(spark, base).select("value", "post_id", "ts", "pos")
    assert oracle.spark_rows(job.stored("records").select(*whole.columns)) == oracle.spark_rows(whole)
    assert job.stored("records").select("key").distinct().count() == whole.count()


def test_feed_lines_of_one_block_are_parsed_by_all_tasks(spark, monkeypatch, tmp_path):
    # made-up lines, stored in one block that a single task reads
    lines = spark.range(4000).select(F.col("id").alias("line_no"), F.current_timestamp().alias("captured_at"),
                                     F.lit('{"limit": {"track": 1}}').alias("line")).coalesce(1)
    used, parse = [], fd.parse
    monkeypatch.setattr(fd, "parse", lambda x: used.append(x) or parse(x))
    ingest = FeedIngest(spark, str(tmp_path))
    ingest.tables.init()
    ingest.take(lines, 0)
    sizes = [r["count"] for r in used[0].groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) < 2 * min(sizes)
    assert ingest.tables.batch("notices", 0).count() == 4000
