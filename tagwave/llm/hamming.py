"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments, and an index lists the codes of a block by the
value of each segment. Two codes that differ in few bits differ in very few
of some segment, so a search looks up its own segments first, then all values
one bit away, then two bits. After radius r in each of m segments, every code
within m * (r + 1) - 1 bits has been met; the search ends when its k-th best
distance is no more than that.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwave.sources.tables import table_path

BITS, SEGMENT = 64, 16
SEGMENTS = BITS // SEGMENT
#: Codes in a block, and queries that are put to a block together.
BLOCK_CODES, QUERY_CODES = 200_000, 20_000
#: Values at each distance from zero.
_MASKS = [np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT), r)], dtype=np.int64)
          for r in range(SEGMENT + 1)]


def encode(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", seed: int = 11) -> DataFrame:
    """(vec_id, code): on which side of 64 random planes each vector lies.
    Rows without a key or vector, or with a null in it, are left out."""
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in rows:
            codes = []
            for x in batch.column(1).to_pylist():
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng(seed).standard_normal((BITS, len(x)))
                codes.append(np.packbits(planes[len(x)] @ np.array(x, dtype=float) > 0).view("<i8")[0])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int64())], names=["vec_id", "code"])

    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)").mapInArrow(
        run, "vec_id bigint, code bigint")


class Index:
    """The codes of a block, by the value of each segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.orders, self.starts = [], []
        for s in range(SEGMENTS):
            values = self.segment(codes, s)
            self.orders.append(np.argsort(values, kind="stable"))
            self.starts.append(np.searchsorted(values[self.orders[-1]], np.arange((1 << SEGMENT) + 1)))

    @staticmethod
    def segment(codes: np.ndarray, place: int) -> np.ndarray:
        return (codes >> np.uint64(place * SEGMENT) & np.uint64((1 << SEGMENT) - 1)).astype(np.int64)

    def nearest(self, code: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(places, distances) of all codes up to the k-th best distance."""
        met, distances = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for radius in range(SEGMENT + 1):
            new = [met]
            for s in range(SEGMENTS):
                probes = self.segment(np.array([code]), s)[0] ^ _MASKS[radius]
                starts, counts = self.starts[s][probes], np.diff(self.starts[s])[probes]
                steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                new.append(self.orders[s][np.repeat(starts, counts) + steps])
            met = np.unique(np.concatenate(new))
            distances = np.bitwise_count(self.codes[met] ^ code).astype(np.int64)
            covered = SEGMENTS * (radius + 1) - 1
            if (distances <= covered).sum() >= min(k, len(self.codes)):
                break
        if len(met) > k:
            near = distances <= np.partition(distances, k - 1)[k - 1]
            met, distances = met[near], distances[near]
        return met, distances


def search(queries: DataFrame, codes: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, distance): the k nearest codes of every query,
    by distance and then id, without the query's own id.

    Both tables have vec_id and code. Equal codes share one entry of the
    index, which keeps the k + 1 smallest ids, as no more can be returned;
    likewise equal queries are searched once. Repeated ids count once.
    """
    ranked = Window.partitionBy("code").orderBy("vec_id")
    entries = (codes.select("vec_id", "code").distinct().withColumn("place", F.row_number().over(ranked))
                    .where(F.col("place") <= k + 1).groupBy("code").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    asked = queries.select("code").distinct()
    blocks = max(1, -(-entries.count() // BLOCK_CODES))
    parts = max(1, -(-asked.count() // QUERY_CODES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spread = lambda n: F.pmod(F.xxhash64("code"), F.lit(n)).cast("int")
    left = entries.select(spread(blocks).alias("block"), every(parts).alias("part"), "code", "ids")
    right = asked.select(every(blocks).alias("block"), spread(parts).alias("part"), "code")

    def look(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = {"code": [], "distance": [], "ids": []}
        if block.num_rows:
            index = Index(block["code"].to_numpy().astype(np.int64).view(np.uint64))
            ids = block["ids"]
            for code in asked["code"].to_pylist():
                places, distances = index.nearest(np.int64(code).view(np.uint64), k + 1)
                found["code"] += [code] * len(places)
                found["distance"] += distances.tolist()
                found["ids"] += ids.take(pa.array(places)).to_pylist()
        return pa.table(found, schema=pa.schema([("code", pa.int64()), ("distance", pa.int64()),
                                                 ("ids", pa.list_(pa.int64()))]))

    near = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(
        look, "code bigint, distance bigint, ids array<bigint>")
    # the best k + 1 of all blocks, once for each different query code
    best = (near.select("code", "distance", F.explode("ids").alias("vec_id"))
                .withColumn("rank", F.row_number().over(Window.partitionBy("code").orderBy("distance", "vec_id")))
                .where(F.col("rank") <= k + 1)
                .groupBy("code").agg(F.sort_array(F.collect_list(F.struct("distance", "vec_id"))).alias("found")))
    own = queries.select(F.col("vec_id").alias("query_id"), "code").distinct().join(best, "code")
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    return own.select("query_id", F.posexplode(others).alias("rank", "f")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "f.vec_id", "f.distance")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest codes of every vector whose id is divisible by 100."""
    codes = encode(spark.read.parquet(table_path(tables, "embeddings")))
    return search(codes.where("vec_id % 100 = 0"), codes)
