"""From raw documents to token ids, in five stages.

Every stage takes the session, the documents that the one before it kept, and
the folder of the tables. ``run`` writes each stage's result to the shared
folder and reads it back, so a lost executor never sends the work back to
the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.llm import bpe, mixing, near_duplicates, repetition, suffix_dedup
from tagwave.llm.settings import tokenizer_file
from tagwave.llm.words import word_count
from tagwave.session import run_folder
from tagwave.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules; those without text never do."""
    m = F.col("measures")
    return repetition.measure(docs.select(COLUMNS)).where(
        ~repetition.fails_base(m) & ~repetition.repetitive(m)).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document of smallest id of every group of near copies. Rows that
    share an id stay or go together; rows without an id stay."""
    groups = near_duplicates.near_duplicate_groups(docs)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.select(COLUMNS).join(copies, "doc_id", "left_anti").select(COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the passages that an earlier one holds. What a cut
    leaves of a character goes too, as replacement characters do; documents may end up empty."""
    rest = suffix_dedup.remove_repeats(docs, carry=("doc_id", "lang", "source"))
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    return rest.select("carried.*", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document as many times as the mix of sources takes it. Rows without
    an id are sampled too, those of one source alike."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    copies = mixing.mix(sized).where("copies > 0").groupBy(
        F.col("doc_id").alias("id"), F.col("source").alias("of")).agg(F.max("copies").cast("int").alias("copies"))
    return (docs.select(COLUMNS).join(copies, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("of")))
                .withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(COLUMNS))


def encode_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs.select("doc_id", "source", "text"), tokenizer_file("byte_bpe_50k.tiktoken")).select(
        "doc_id", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs, folder = spark.read.parquet(table_path(tables, "documents")), run_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
