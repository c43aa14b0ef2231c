"""Delivery checks: what a producer sent against what a topic received."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def status(sent: Column, received: Column) -> Column:
    """'ok' when the counts agree, 'unexpected' when nothing was sent,
    'lost' when fewer arrived and 'duplicated' when more arrived."""
    return (F.when(sent == received, "ok")
             .when(sent == 0, "unexpected")
             .when(received < sent, "lost")
             .otherwise("duplicated"))


def reconcile(sent: DataFrame, received: DataFrame, key: str = "key") -> DataFrame:
    """Per key on either side: sent and received row counts and a status.

    Each side is counted per key first (a partial aggregate), so the full
    outer join sees one row per key and side. A null key is a key of its
    own.
    """
    s = sent.groupBy(key).agg(F.count(F.lit(1)).alias("sent")).withColumnRenamed(key, "_sk")
    r = received.groupBy(key).agg(F.count(F.lit(1)).alias("received")).withColumnRenamed(key, "_rk")
    joined = s.join(r, F.col("_sk").eqNullSafe(F.col("_rk")), "full_outer")
    n_sent = F.coalesce("sent", F.lit(0)).cast("long")
    n_recv = F.coalesce("received", F.lit(0)).cast("long")
    return joined.select(F.coalesce("_sk", "_rk").alias(key), n_sent.alias("sent"), n_recv.alias("received"),
                         status(n_sent, n_recv).alias("status"))
