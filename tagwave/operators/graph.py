"""The hashtag co-use graph: edges from posts, connected components and a
random-walk ranking, as iterated joins and aggregates.

Iterations run as Spark jobs driven by a loop over rounds (never over
rows); the state of each round is checkpointed so lineage stays short and a
lost executor does not replay earlier rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tagwave.session import materialize


def post_pairs(tag_sets: DataFrame, col: str = "tags") -> DataFrame:
    """Unordered pairs (tag_a < tag_b) of each post's distinct tags.

    Pairs are generated inside each row with array functions; their number
    is bounded by the square of one post's tags, which its length bounds.
    """
    s = F.array_sort(F.array_distinct(F.col(col)))
    n = F.size(s)
    idx = F.sequence(F.lit(0), n - 1)
    pairs = F.flatten(F.transform(idx, lambda i: F.transform(
        F.slice(s, i + 2, n), lambda b: F.struct(F.element_at(s, i + 1).alias("tag_a"), b.alias("tag_b")))))
    return (tag_sets.where(F.size(col) >= 2)
                    .select(F.explode(pairs).alias("p")).select("p.tag_a", "p.tag_b"))


def edge_weights(tag_sets: DataFrame, min_posts: int) -> DataFrame:
    """(tag_a, tag_b, posts) for pairs used together in at least min_posts posts."""
    counted = post_pairs(tag_sets).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))
    return counted.where(F.col("posts") >= min_posts)


def both_ways(edges: DataFrame, weight: str | None = None) -> DataFrame:
    """Directed copies (src, dst[, w]) of undirected edges."""
    extra = [F.col(weight).alias("w")] if weight else []
    fwd = edges.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"), *extra)
    back = edges.select(F.col("tag_b").alias("src"), F.col("tag_a").alias("dst"), *extra)
    return fwd.unionByName(back)


def _stars(links: DataFrame) -> DataFrame:
    """Links (big, small) of the same components, joined inside each partition:
    every node is linked to the smallest one that the partition's links lead to."""
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict = {}

        def root(node):
            while (up := parent.setdefault(node, node)) != node:
                parent[node] = node = parent[up]
            return node

        for batch in rows:
            for big, small in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                x, y = root(big), root(small)
                parent[max(x, y)] = min(x, y)
        nodes = [n for n in parent if parent[n] != n]
        for k in range(0, len(nodes), 100_000):
            part = nodes[k:k + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, kind), pa.array([root(n) for n in part], kind)],
                                             names=["big", "small"])

    kind = to_arrow_type(links.schema["big"].dataType)
    return links.mapInArrow(run, links.schema)


def _are_stars(links: DataFrame) -> bool:
    """Whether each node has one link to a smaller node, which has none."""
    ends = links.select(F.col("big").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("small").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up + down > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, cluster) of every node of ``edges`` (tag_a, tag_b): the smallest
    node of its component.

    Star contraction: in turns, every node links its larger neighbours, then
    its smaller ones, to the smallest node it knows, until each component is
    a star around its smallest node. Long chains halve with each turn. The
    minimum is found by an aggregate and joined back, so a node with very
    many neighbours is never held by one task. Before each turn, the links of
    every partition are joined by union-find, which settles small graphs at once.
    """
    a, b = F.col("tag_a"), F.col("tag_b")
    links = materialize(_stars(edges.where(a != b).select(
        F.greatest(a, b).alias("big"), F.least(a, b).alias("small")).distinct()))
    while not _are_stars(links):
        around = links.select(F.col("big").alias("node"), F.col("small").alias("other")).unionByName(
            links.select(F.col("small").alias("node"), F.col("big").alias("other")))
        least = around.groupBy("node").agg(F.min("other").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        large = (around.join(least, "node").where(F.col("other") > F.col("node"))
                       .select(F.col("other").alias("big"), F.col("least").alias("small")))
        large = materialize(large)
        least = large.groupBy("big").agg(F.min("small").alias("least"))
        small = large.join(least, "big").select(F.col("small").alias("big"), F.col("least").alias("small"))
        links = materialize(_stars(small.where(F.col("big") != F.col("small")).unionByName(
            least.select("big", F.col("least").alias("small"))).distinct()))
    return links.select(F.col("big").alias("node"), F.col("small").alias("cluster")).unionByName(
        links.select(F.col("small").alias("node"), F.col("small").alias("cluster")).distinct())


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_rounds: int = 1000) -> DataFrame:
    """(node, score) of the weighted undirected graph: the fixed point of
    s(a) = (1-d)/N + d * sum over neighbours b of s(b) w(a,b) / W(b)."""
    links = both_ways(edges, "posts")
    out_w = links.groupBy("src").agg(F.sum("w").alias("total_w"))
    moves = materialize(links.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("total_w")).alias("p")))
    nodes = moves.select(F.col("src").alias("node")).distinct()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(0.0))
    scores = materialize(nodes.withColumn("score", F.lit(1.0 / n)))
    base = (1.0 - damping) / n
    for _ in range(max_rounds):
        flow = (moves.join(scores.withColumnRenamed("node", "src"), "src")
                     .groupBy(F.col("dst").alias("node"))
                     .agg(F.sum(F.col("p") * F.col("score")).alias("inflow")))
        nxt = materialize(nodes.join(flow, "node", "left").select(
            "node", (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score")))
        delta = (nxt.join(scores.withColumnRenamed("score", "old"), "node")
                    .agg(F.max(F.abs(F.col("score") - F.col("old")))).first()[0])
        scores = nxt
        if delta is not None and delta < tol:
            return scores
    raise RuntimeError(f"the ranking still moves by {delta} after {max_rounds} rounds")
