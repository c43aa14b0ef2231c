import os

import corpus_pipeline
from pyspark.sql.types import LongType, StringType, StructField, StructType

SCHEMA = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), StructField("lang", StringType()),
                     StructField("source", StringType()), StructField("n_chars", LongType())])


def test_every_stage_takes_odd_and_empty_documents(spark):
    prose = " ".join(f"w{i * 7919 % 1009}" for i in range(300))
    rows = [(1, prose, None, None, None), (2, prose + " more", "en", "a", 5), (3, None, None, "a", 0), (4, "", "", "", 0),
            (5, prose[::-1], "en", "b", 1), (5, prose[::-1], "en", "b", 1), (6, "é" * 20000, "fr", "b", 1)]
    for table in (rows, []):
        docs = spark.createDataFrame(table, SCHEMA)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, docs, "")
            assert found.columns == docs.columns, name
            assert found.count() <= 2 * len(table)
        assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == len(table)


def test_source_mix_keeps_rows_without_an_id(spark):
    rows = [(None, "some words", "en", None, 10), (None, "more words", "en", "a", 10), (1, "two words", "en", "a", 9)]
    found = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {r.text for r in found} == {"some words", "more words", "two words"}


def test_pipeline_keeps_one_of_each_group(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = corpus_pipeline.run(spark, tables)
    assert found.columns == ["doc_id", "source", "n_tokens", "token_ids"]
    assert found.count() > 50
    assert found.where("n_tokens = 0").count() < 0.2 * found.count()
