"""Batch readers for the tables a job works on.

Every reader takes the folder that holds the tables and applies the
declared schema, so the scan reads only the columns a job selects and
pushes its filters into Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwave.sources import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table by name with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of one table as a stream."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)
