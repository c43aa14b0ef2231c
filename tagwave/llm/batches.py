"""Helpers for operators that work on Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType


#: Text that Spark hands to a Python worker at a time. Workers hold a few copies of a batch.
BATCH_BYTES = 16 << 20


def bound(docs: DataFrame) -> DataFrame:
    """Keep the session's Arrow batches to ``BATCH_BYTES``, however long the texts are."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs


def texts(batch: pa.RecordBatch, name: str) -> list[str]:
    """The strings of a column, null as the empty text."""
    return [x or "" for x in batch.column(name).to_pylist()]


def by_length(items: Iterable[str], most: int) -> Iterator[list[str]]:
    """Consecutive texts in groups that end once they hold ``most`` characters."""
    group, held = [], 0
    for item in items:
        group.append(item)
        held += len(item)
        if held >= most:
            yield group
            group, held = [], 0
    if group:
        yield group


def list_array(flat: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Consecutive pieces of ``flat`` with the given sizes as a list column."""
    ends = np.zeros(len(sizes) + 1, dtype=np.int32)
    np.cumsum(sizes, out=ends[1:])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def with_column(docs: DataFrame, field: StructField,
                make: Callable[[], Callable[[pa.RecordBatch], pa.Array]]) -> DataFrame:
    """``docs`` with one more column, computed from whole Arrow batches.

    ``make`` runs once per task and returns the function of a batch. A column
    of the same name, in any case, is replaced.
    """
    kept = [f for f in docs.schema.fields if f.name.lower() != field.name.lower()]
    places = [i for i, f in enumerate(docs.schema.fields) if f.name.lower() != field.name.lower()]
    schema = StructType([*kept, field])
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in places), compute(batch)], names=names)

    return bound(docs).mapInArrow(run, schema)
