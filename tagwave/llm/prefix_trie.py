"""The trie of shared conversation openings.

Conversations that begin with the same turns share a path from the root of a
trie; every node is one distinct sequence of first turns. The trie shows which
openings repeat and how much text need be read only once if work on a common
opening is shared, as with a cache of prompts.

A turn is coded in 20 bytes, so a conversation becomes a short binary path and
its text isn't moved any further. The paths are sorted over ranges. All paths
through a node lie next to each other, so a node either lies in one range or is
an opening that the last path before a border has in common with the first one
after it. These openings form the skeleton, a small trie that every task knows.
Each range finishes all other nodes by one walk over its sorted paths and sends
partial sums for the skeleton, which are then added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.session import materialize, run_folder

#: Bytes of a turn in a path: four for its characters, sixteen of a digest.
CODE = 20
#: Ids of a skeleton node's conversations that travel in one row.
IDS_PER_ROW = 50_000
ROWS_PER_BATCH = 10_000


def ordered_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                          text: str = "text") -> DataFrame:
    """One row per conversation: conv_id and turns (role, text), ordered by
    turn, null first. A null role or text becomes empty; turns of the same
    number follow by role, then text."""
    said = F.struct(F.col(turn).isNotNull().alias("numbered"), F.col(turn).alias("turn"),
                    F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return turns.groupBy(F.col(key).alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def path(turns: Column) -> Column:
    """The turns as one binary value. Its order puts a sequence before its continuations."""
    def code(t: Column) -> Column:
        whole = F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"])
        return F.concat(F.lpad(F.hex(F.length(t["text"])), 8, "0"), F.substring(F.sha2(whole, 256), 1, 32))

    return F.unhex(F.array_join(F.transform(turns, code), ""))


def skeleton_of(borders: Iterable[tuple[bytes, bytes]]) -> list[bytes]:
    """The root and all openings that both paths of a border begin with, shortest first."""
    nodes = {b""}
    for before, after in borders:
        shared = len(commonprefix([before, after])) // CODE
        nodes.update(before[:CODE * depth] for depth in range(1, shared + 1))
    return sorted(nodes, key=lambda n: (len(n), n))


class Node:
    """A node while the walk is inside it."""

    def __init__(self, code: bytes, number: int | None):
        self.code, self.number = code, number           # number: its place in the skeleton
        self.first, self.members, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends = hashlib.sha256() if number is None else []
        self.ended = 0
        self.finished: list[tuple] = []                   # children that wait for the smallest id of this node


#: ``skeleton`` numbers a skeleton node that a row adds to, ``under`` one that is the parent of a finished node.
NODE_COLUMNS = {"skeleton": ("int", pa.int32()), "under": ("int", pa.int32()), "conv_id": ("long", pa.int64()),
                "depth": ("long", pa.int64()), "parent_conv_id": ("long", pa.int64()), "n_convs": ("long", pa.int64()),
                "n_children": ("long", pa.int64()), "n_leaves": ("long", pa.int64()), "saved_tokens": ("long", pa.int64()),
                "ends": ("binary", pa.binary()), "shard": ("int", pa.int32()), "piece": ("int", pa.int32())}


def walk(rows: Iterable[tuple[int, bytes]], skeleton: dict[bytes, int], shard: int) -> Iterator[tuple]:
    """Rows of ``NODE_COLUMNS`` from (id, path) in the order of path and id."""
    open_nodes = [Node(b"", 0)]

    def pieces(node: Node) -> tuple:
        ids, node.ends = node.ends, []
        return (node.number, None, None, None, None, 0, 0, 0, 0, ",".join(map(str, ids)).encode(), shard, node.ended)

    def close() -> Iterator[tuple]:
        node, depth = open_nodes.pop(), len(open_nodes)
        parent = open_nodes[-1] if open_nodes else None
        if node.number is None:
            node.leaves += node.children == 0
            node.saved += (node.members - 1) * int.from_bytes(node.code[:4])
            for child in node.finished:
                yield (None, None, *child[:2], node.first, *child[2:], None, None)
            done = (node.first, depth, node.members, node.children, node.leaves, node.saved, node.ends.digest())
            if parent.number is None:
                parent.finished.append(done)
            else:
                yield (None, parent.number, *done[:2], None, *done[2:], None, None)
            parent.children += 1
        else:
            if node.ends:
                yield pieces(node)
            yield (node.number, None, node.first, depth, None, node.members, node.children, node.leaves, node.saved,
                   None, shard, None)
        if parent:
            parent.first = node.first if parent.first is None else min(parent.first, node.first)
            parent.members += node.members
            parent.leaves += node.leaves
            parent.saved += node.saved

    for conv, whole in rows:
        shared = 0
        while shared + 1 < len(open_nodes) and whole[CODE * shared:CODE * (shared + 1)] == open_nodes[shared + 1].code:
            shared += 1
        while len(open_nodes) > shared + 1:
            yield from close()
        for start in range(CODE * shared, len(whole), CODE):
            known = open_nodes[-1].number is not None
            open_nodes.append(Node(whole[start:start + CODE], skeleton.get(whole[:start + CODE]) if known else None))
        node = open_nodes[-1]
        node.first = conv if node.first is None else min(node.first, conv)
        node.members += 1
        if node.number is None:
            node.ends.update(f",{conv}".encode() if node.ended else str(conv).encode())
        else:
            node.ends.append(conv)
        node.ended += 1
        if node.number is not None and len(node.ends) >= IDS_PER_ROW:
            yield pieces(node)
    if open_nodes[0].members or len(open_nodes) > 1:
        while open_nodes:
            yield from close()


def _in_batches(rows: Iterator[tuple], columns: dict) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_PER_BATCH:
            yield _batch(held, columns)
            held = []
    if held:
        yield _batch(held, columns)


def _batch(rows: list[tuple], columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, (_, kind) in zip(zip(*rows, strict=True), columns.values(), strict=True)],
        names=list(columns))


def _schema(columns: dict) -> str:
    return ", ".join(f"{name} {kind}" for name, (kind, _) in columns.items())


_END_COLUMNS = {"skeleton": ("int", pa.int32()), "all_ends": ("binary", pa.binary())}


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per skeleton node from its pieces, which arrive in order."""
    def rows() -> Iterator[tuple]:
        current, digest = None, None
        for batch in batches:
            for number, ends in zip(*(batch.column(i).to_pylist() for i in range(2)), strict=True):
                if number == current:
                    digest.update(b",")
                else:
                    if digest:
                        yield current, digest.digest()
                    current, digest = number, hashlib.sha256()
                digest.update(ends)
        if digest:
            yield current, digest.digest()

    return _in_batches(rows(), _END_COLUMNS)


def _finish_skeleton(spark: SparkSession, nodes: list[bytes], parts: DataFrame) -> DataFrame:
    """Whole rows of the skeleton nodes, with their number, from the ranges' partial sums."""
    number = {node: i for i, node in enumerate(nodes)}
    parent = [number[node[:-CODE]] if node else None for node in nodes]
    above = [[number[node[:CODE * d]] for d in range(len(node) // CODE + 1)] for node in nodes]
    inner = [0] * len(nodes)
    for p in parent[1:]:
        inner[p] += 1
    frame = spark.createDataFrame(
        [(i, parent[i], len(node) // CODE, int.from_bytes(node[-CODE:][:4]), inner[i], above[i])
         for i, node in enumerate(nodes)],
        "skeleton int, parent int, depth long, chars long, inner_children long, above array<int>")
    sums = parts.where("ends IS NULL").groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    ends = parts.where("ends IS NOT NULL").select("skeleton", "ends", "shard", "piece").repartition(
        "skeleton").sortWithinPartitions("skeleton", "shard", "piece").select("skeleton", "ends").mapInArrow(
        _digests, _schema(_END_COLUMNS))
    whole = frame.join(sums, "skeleton").withColumn("n_children", F.col("n_children") + F.col("inner_children")).join(
        ends, "skeleton", "left")
    own = whole.select(F.explode("above").alias("skeleton"), (F.col("n_children") == 0).cast("long").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")).groupBy("skeleton").agg(
        F.sum("leaf").alias("own_leaves"), F.sum("saved").alias("own_saved"))
    parents = whole.select(F.col("skeleton").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return whole.join(own, "skeleton").join(parents, "parent", "left").select(
        "skeleton", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("n_leaves") + F.col("own_leaves")).alias("n_leaves"),
        (F.col("saved_tokens") + F.col("own_saved")).alias("saved_tokens"), F.col("all_ends").alias("ends"))


def prefix_nodes(conversations: DataFrame, n_ranges: int | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (depth 0) on.

    ``conversations`` holds conv_id (whole numbers) and turns, an array of
    (role, text); it may be empty. Columns: conv_id, the smallest id of the
    conversations that begin so (the members); depth; parent_conv_id, that of
    the sequence one turn shorter (null for the root); n_convs, the members;
    n_children; n_leaves, nodes without children in the subtree, itself
    included; saved_tokens, characters of last turns over the subtree, counted
    once for every member but one; ends_sha256, digest of the ids of members
    without further turns, in order and joined by commas.

    Null turns are none. Rows without an id are left out, repeated ones count
    as often as they stand there, and no rows give no nodes. The driver
    receives two paths for each range. There are as many ranges as shuffle
    partitions unless ``n_ranges`` is given. A conversation's path lies in one
    task's memory.
    """
    spark = conversations.sparkSession
    none = F.from_json(F.lit("[]"), "array<struct<role:string,text:string>>")
    paths = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), path(F.coalesce("turns", none)).alias("path"))
    n_ranges = n_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = materialize(paths.repartitionByRange(n_ranges, "path", "conv_id").sortWithinPartitions("path", "conv_id"))
    numbered = ranges.withColumn("shard", F.spark_partition_id())
    ends = numbered.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("shard").collect()
    nodes = skeleton_of((bytes(a.last), bytes(b.first)) for a, b in zip(ends, ends[1:]))
    skeleton = {node: i for i, node in enumerate(nodes)}

    def nodes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None or not first.num_rows:
            return iter(())

        def rows() -> Iterator[tuple[int, bytes]]:
            batch = first
            while batch is not None:
                yield from zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                batch = next(batches, None)

        return _in_batches(walk(rows(), skeleton, first.column(2)[0].as_py()), NODE_COLUMNS)

    folder = run_folder(spark, "prefix-trie")
    numbered.mapInArrow(nodes_of, _schema(NODE_COLUMNS)).write.parquet(folder)
    found = spark.read.schema(_schema(NODE_COLUMNS)).parquet(folder)
    top = materialize(_finish_skeleton(spark, nodes, found.where("skeleton IS NOT NULL")))
    inside = found.where("skeleton IS NULL").drop("skeleton", "shard", "piece").join(
        top.select(F.col("skeleton").alias("under"), F.col("conv_id").alias("top_conv_id")), "under", "left")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    return inside.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id")).select(columns).unionByName(
        top.select(columns)).select(*columns[:-1], F.when(F.col("ends").isNull(), F.sha2(F.lit(""), 256)).otherwise(
            F.lower(F.hex("ends"))).alias("ends_sha256"))


def opening_nodes(turns: DataFrame) -> DataFrame:
    """``prefix_nodes`` of a table with one row per turn (conv_id, turn, role, text)."""
    return prefix_nodes(ordered_conversations(turns))
