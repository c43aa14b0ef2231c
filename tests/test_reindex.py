"""Stored snapshots moved to one shape and one id per keyword and window."""

import json

import pytest
from pyspark.sql import functions as F

from tagwave.plans import index
from tagwave.session import run_folder
from tests import oracle

DATE = "Mon May 06 00:01:00 UTC 2024"


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_moved_documents_match_sql(spark, data_set):
    base = oracle.data_dir(data_set)
    oracle.assert_same(index.snapshot_reindex(spark, base), oracle.duck(base), index.SNAPSHOT_REINDEX_SQL, "reindex")


def test_shapes_order_and_documents_set_aside(spark):
    # documents made up for this test
    def doc(keyword, tags, listed, date=DATE):
        return json.dumps({"TrendingKeyword": keyword, "hashTaglists": tags, "hashtags": listed, "UpdatedDate": date})

    twice = [{"hashtag": "B", "count": 2}, {"hashtag": "z", "count": 1}, {"hashtag": "B", "count": 7}, {"hashtag": "A", "count": 3}]
    rows = [("a", 1, doc("India", {"OLD": 1}, ["OLD"])), ("b", 2, doc("INDIA", twice, ["z"])), ("c", 3, doc("x", {}, [])),
            ("d", 4, doc("y", None, None)), ("e", 5, "broken {"), ("f", 6, doc(None, {}, [])), ("g", 7, doc("k", {}, [], "yesterday"))]
    moved, aside = index.reindex(spark.createDataFrame(rows, "doc_id string, seq_no long, source string"))
    found = {r.doc_id: r for r in moved.collect()}
    assert sorted(found) == ["india|60|1714953660", "x|60|1714953660", "y|60|1714953660"]
    assert [tuple(e) for e in found["india|60|1714953660"].hashTaglists] == [("z", 1), ("A", 3), ("B", 7)]
    assert found["x|60|1714953660"].hashTaglists == [] and found["y|60|1714953660"].hashTaglists is None
    assert {(r.doc_id, r.reason) for r in aside.collect()} == {("e", "not a JSON object"), ("f", "no keyword"), ("g", "no date")}


def test_moving_again_changes_nothing(spark):
    out = run_folder(spark, "reindex")
    index.snapshot_reindex(spark, oracle.data_dir("sf0.001"), out)
    moved = spark.read.parquet(f"{out}/documents")
    fields = F.struct("TrendingKeyword", "hashTaglists", "hashtags", "UpdatedDate")
    again, aside = index.reindex(moved.select("doc_id", "seq_no", F.to_json(fields).alias("source")))
    assert oracle.spark_rows(again) == oracle.spark_rows(moved) and aside.isEmpty()
