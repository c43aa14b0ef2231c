"""Dense, ordered record keys without a single-partition sort.

A global ``row_number`` would pull every row into one task. Instead the
rows are range-partitioned on the ordering columns (Spark samples the
bounds, so partitions are balanced), sorted within each partition and
numbered locally; a table with one row per partition gives each partition
its starting offset. The numbered rows are checkpointed first so that the
offsets and the local numbers come from the same materialised partitions,
even if an executor is lost and a stage recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwave.session import checkpoint_root


def dense_keys(df: DataFrame, order: Sequence[str | Column], key_col: str = "key",
               start: int | Column = 0, partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... (plus ``start``) in the given order.

    Rows equal in every ordering column take adjacent numbers in either
    order. ``key_col`` is a BIGINT; callers cast it to text if needed.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.col("_pid").cast("long"), 33)))
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    begin = start if isinstance(start, Column) else F.lit(int(start))
    return (ranged.join(F.broadcast(offsets), "_pid")
                  .withColumn(key_col, (begin + F.col("_off") + F.col("_local")).cast("long"))
                  .drop("_pid", "_local", "_off"))
