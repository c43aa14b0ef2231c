"""A stored search index of snapshot documents, laid out by term.

The index holds one row per field, term and document. Rows are stored by a
hash of field and term, so a lookup reads one small part of the index and no
document. When a newer version of a document comes, the terms that it no
longer holds are marked as gone in their parts; the last word on a document's
term is that of its highest version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagwave.functions import text as tx
from tagwave.sources import documents as dc
from tagwave.streaming.batches import BatchTables

#: Longer values have no exact form.
MAX_CHARS = 256
PARTS = 64
TERMS = T.StructType([T.StructField("field", T.StringType()), T.StructField("term", T.StringType()),
                      T.StructField("doc_id", T.StringType()), T.StructField("seq_no", T.LongType()),
                      T.StructField("held", T.BooleanType())])
VERSIONS = T.StructType([T.StructField("doc_id", T.StringType()), T.StructField("seq_no", T.LongType()),
                         T.StructField("source", T.StringType())])


def document_terms(docs: DataFrame) -> DataFrame:
    """field, term, doc_id, seq_no of documents (doc_id, seq_no, source): the
    lower-cased words of every field, and under ``<field>.keyword`` its whole
    values. A document that is no JSON object has none."""
    raw = F.col("src.hashTaglists")
    listed = F.transform(F.from_json(raw, "array<struct<hashtag:string>>"), lambda e: e["hashtag"])
    none = F.array().cast("array<string>")
    values = {"TrendingKeyword": F.array("src.TrendingKeyword"), "hashtags": F.coalesce("src.hashtags", none),
              "UpdatedDate": F.array("src.UpdatedDate"),
              "hashTaglists.hashtag": F.coalesce(F.when(F.ltrim(raw).startswith("["), listed).otherwise(
                  F.json_object_keys(raw)), none)}
    parsed = docs.where(dc.one_value(F.col("source")) & F.json_object_keys("source").isNotNull()).withColumn(
        "src", F.from_json("source", dc.SOURCE))
    fields = F.array(*(F.struct(F.lit(name).alias("field"), F.array_compact(v).alias("held")) for name, v in values.items()))
    held = parsed.select("doc_id", "seq_no", F.inline(fields))
    words = held.select("field", F.explode(F.flatten(F.transform("held", tx.terms))).alias("term"), "doc_id", "seq_no")
    exact = held.select(F.concat("field", F.lit(".keyword")).alias("field"), F.explode("held").alias("term"), "doc_id",
                        "seq_no").where(F.length("term") <= MAX_CHARS)
    return words.unionByName(exact).distinct()


class SearchIndex:
    """The index as stored under a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = BatchTables(spark, folder, {"terms": TERMS, "versions": VERSIONS}, slots={
            "terms": F.pmod(F.xxhash64("field", "term"), F.lit(PARTS)),
            "versions": F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))})

    def update(self, docs: DataFrame) -> None:
        """Take in stored document versions (doc_id, seq_no, source). Of each
        document the highest version counts, whatever came before. An update
        that failed is made again by the next one."""
        self.tables.init()
        number = self.tables.last_batch("versions") + 1
        known = self.tables.latest_by("versions", ["doc_id"], "seq_no", before=number)
        new = dc.current(docs).join(known.select("doc_id", F.col("seq_no").alias("old")), "doc_id", "left").where(
            "old IS NULL OR seq_no > old").select(*VERSIONS.names).persist()
        try:
            replaced = known.join(new.select("doc_id", F.col("seq_no").alias("by")), "doc_id")
            gone = document_terms(replaced).drop("seq_no").join(replaced.select("doc_id", F.col("by").alias("seq_no")), "doc_id")
            held = document_terms(new)
            gone = gone.join(held, ["field", "term", "doc_id"], "left_anti")
            self.tables.write("terms", held.withColumn("held", F.lit(True)).unionByName(
                gone.withColumn("held", F.lit(False))), number)
            self.tables.write("versions", new, number)
        finally:
            new.unpersist()

    def rows(self) -> DataFrame:
        """The whole index: field, term, doc_id, seq_no."""
        return self._held(None)

    def lookup(self, field: str, term: str) -> DataFrame:
        """Documents (doc_id, seq_no) that hold a term. Words are given in
        lower case, whole values as they are, with the field ``<field>.keyword``."""
        spark = self.tables.spark
        part = spark.range(1).select(F.pmod(F.xxhash64(F.lit(field), F.lit(term)), F.lit(PARTS))).first()[0]
        found = self._held([part], (F.col("field") == field) & (F.col("term") == term))
        return found.select("doc_id", "seq_no")

    def _held(self, parts: list[int] | None, which: Column | None = None) -> DataFrame:
        rows = self.tables.latest_by("terms", ["field", "term", "doc_id"], "seq_no", slots=parts, where=which,
                                     before=self.tables.last_batch("versions") + 1)
        return rows.where("held").drop("held")
