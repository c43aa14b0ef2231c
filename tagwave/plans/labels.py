"""Hand-labelled sentiment: one agreed label per post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.session import prepare
from tagwave.sources.tables import read_table


def consensus(labels: DataFrame) -> DataFrame:
    """Most frequent label per post; a tie goes to the label given last,
    then to the smallest annotator id. ``agreed`` when all labels agree."""
    per_label = labels.groupBy("post_id", "sentiment").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct("labeled_at", (-F.col("annotator_id").cast("long")).alias("neg_annotator"))).alias("last"))
    return per_label.groupBy("post_id").agg(
        F.max_by("sentiment", F.struct("n", "last")).alias("sentiment"),
        F.sum("n").alias("labels"),
        (F.count(F.lit(1)) == 1).alias("agreed"))


def label_consensus(spark: SparkSession, base: str) -> DataFrame:
    """One agreed sentiment label per labelled post."""
    prepare(spark)
    return consensus(read_table(spark, base, "post_labels")).select("post_id", "sentiment", "labels", "agreed")


LABEL_CONSENSUS_SQL = """WITH per AS (
  SELECT post_id, sentiment, count(*) AS n, max(labeled_at) AS last_at,
         min(annotator_id) FILTER (WHERE labeled_at = (SELECT max(l2.labeled_at) FROM post_labels l2
                                   WHERE l2.post_id = l.post_id AND l2.sentiment = l.sentiment)) AS first_ann
  FROM post_labels l GROUP BY post_id, sentiment
)
SELECT post_id,
       arg_max(sentiment, (n, last_at, -first_ann)) AS sentiment,
       sum(n) AS labels, count(*) = 1 AS agreed
FROM per GROUP BY post_id"""
