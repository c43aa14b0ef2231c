"""Token-id files: the ids of a corpus in document order, packed in blocks.

The file is a Parquet table; each row is one segment of consecutive
documents of one shard:

========== ==============================================================
shard      order of the shard; documents of a lower shard come first
segment    order of the segment inside its shard
doc_ids    the segment's documents, ascending
sizes      ids of each document, its end id included
n_tokens   ids in the segment
starts     byte offset in ``data`` at which each block of 1,024 ids begins
data       the blocks
========== ==============================================================

A block holds its smallest id (4 bytes), the bit width (1), the number of
exceptions (2), a blank byte, then the differences from the smallest id
packed at that width in 64-bit words, then the exceptions: their places
(2 bytes each) and the bits above the width (4 bytes each). The width fits
nine in ten differences of the block; larger ones are exceptions. All
numbers are little-endian. ``starts`` lets a reader decode any block alone.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwave.llm import batches
from tagwave.llm.settings import tokenizer_file
from tagwave.session import run_folder
from tagwave.sources.tables import table_path

BLOCK = 1024
#: Share of a block's differences that its bit width has to fit.
FITTING = 0.9
SEGMENT_TOKENS = 1_000_000
#: Pieces of text whose ids a Python worker remembers; beyond it, it starts over.
REMEMBERED = 1_000_000
#: Pieces that the tokenizer is given at a time.
TOGETHER = 2_000

FILE_SCHEMA = ("shard int, segment int, doc_ids array<bigint>, sizes array<bigint>, n_tokens bigint, "
               "starts array<bigint>, data binary")


def pack(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The blocks of ``ids`` and the byte offset of each."""
    count = -(-len(ids) // BLOCK)
    if not count:
        return b"", np.zeros(0, dtype=np.int64)
    values = np.full(count * BLOCK, ids[-1], dtype=np.uint64)
    values[:len(ids)] = ids
    values = values.reshape(count, BLOCK)
    least = values.min(axis=1)
    values = values - least[:, None]
    place = int(FITTING * (BLOCK - 1))
    widths = np.ceil(np.log2(np.partition(values, place, axis=1)[:, place].astype(float) + 1)).astype(np.int64)
    blocks: list[bytes] = [b""] * count
    for width in np.unique(widths).tolist():
        chosen = np.flatnonzero(widths == width)
        part = values[chosen]
        above = part >> np.uint64(width)
        packed = _pack_words(part & np.uint64((1 << width) - 1), width)
        for row, block in enumerate(chosen.tolist()):
            outliers = np.flatnonzero(above[row])
            head = np.array([least[block], width | len(outliers) << 8], dtype="<u4")
            blocks[block] = b"".join((head.tobytes(), packed[row].tobytes(), outliers.astype("<u2").tobytes(),
                                      above[row, outliers].astype("<u4").tobytes()))
    return b"".join(blocks), np.cumsum([0, *map(len, blocks[:-1])])


def _pack_words(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of BLOCK values as rows of 64-bit words; value i of every 64 goes to bits i * width onwards."""
    lanes = values.reshape(len(values), BLOCK // 64, 64)
    words = np.zeros((len(values), BLOCK // 64, width), dtype="<u8")
    for lane in range(64 if width else 0):
        word, shift = divmod(lane * width, 64)
        words[:, :, word] |= lanes[:, :, lane] << np.uint64(shift)
        if shift + width > 64:
            words[:, :, word + 1] |= lanes[:, :, lane] >> np.uint64(64 - shift)
    return words


def unpack(data: bytes, starts: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` ids of the blocks that begin at ``starts``."""
    values = np.zeros((len(starts), BLOCK), dtype=np.uint64)
    heads = [np.frombuffer(data, dtype="<u4", count=2, offset=at) for at in starts.tolist()]
    widths = np.array([int(h[1]) & 255 for h in heads], dtype=np.int64)
    for width in np.unique(widths).tolist():
        chosen = np.flatnonzero(widths == width)
        size = BLOCK // 64 * width
        words = np.stack([np.frombuffer(data, "<u8", size, int(starts[b]) + 8) for b in chosen])
        values[chosen] = _unpack_words(words.reshape(len(chosen), BLOCK // 64, width), width)
        for block in chosen.tolist():
            outliers, at = int(heads[block][1]) >> 8, int(starts[block]) + 8 + 8 * size
            places = np.frombuffer(data, "<u2", outliers, at)
            values[block, places] |= np.frombuffer(data, "<u4", outliers, at + 2 * outliers).astype(
                np.uint64) << np.uint64(width)
        values[chosen] += np.array([heads[b][0] for b in chosen], dtype=np.uint64)[:, None]
    return values.reshape(-1)[:count].astype("<u4")


def _unpack_words(words: np.ndarray, width: int) -> np.ndarray:
    lanes = np.zeros((len(words), BLOCK // 64, 64), dtype=np.uint64)
    for lane in range(64 if width else 0):
        word, shift = divmod(lane * width, 64)
        lanes[:, :, lane] = words[:, :, word] >> np.uint64(shift)
        if shift + width > 64:
            lanes[:, :, lane] |= words[:, :, word + 1] << np.uint64(64 - shift)
    return (lanes & np.uint64((1 << width) - 1)).reshape(len(words), BLOCK)


class PieceTokenizer:
    """Encodes texts with a byte-level tokenizer file, each different piece
    once. Pieces end before a blank or line break that a non-space character
    follows, where the tokenizer cuts too."""

    CUT = re.compile(r" (?=\S)")
    #: Where spaces follow each other, only the last one begins a piece, which takes a closer look.
    SPACES_MEET = re.compile(r"[ \n](?!\S)")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"      # Spark runs the tasks in parallel
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        #: Bytes that each id stands for: byte-level tokens have one character per byte.
        self.sizes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit integers, without special tokens."""
        for group in batches.by_length(texts, 1_000_000):
            cut = [self._pieces(t) for t in group]
            openings = self._ids([pieces.pop(0) for pieces in cut], lambda part: self.tokenizer.encode_batch_fast(
                [part], is_pretokenized=True, add_special_tokens=False))
            if len(self.known) > REMEMBERED:
                self.known = {}
            new = list(set().union(*cut).difference(self.known))
            # all begin where the tokenizer cuts, so they are encoded as one text
            self.known.update(zip(new, self._ids([p if p[0] == "\n" else " " + p for p in new], lambda part: (
                self.tokenizer.encode_batch_fast(["".join(part)], add_special_tokens=False))), strict=True))
            known = self.known.__getitem__
            for opening, pieces in zip(openings, cut, strict=True):
                yield opening + b"".join(map(known, pieces))

    def _pieces(self, text: str) -> list[str]:
        """The pieces of a text; all but the first lack their blank if they begin with one."""
        if self.SPACES_MEET.search(text):
            return self.CUT.split(text)
        return text.replace("\n", " \n").split(" ")

    def _ids(self, pieces: list[str], encode: Callable[[list[str]], list]) -> list[bytes]:
        """Ids of each piece. The tokenizer takes many pieces at a time, which is several times
        cheaper than one by one; the bytes that ids stand for tell where a piece's ids end."""
        found = []
        for at in range(0, len(pieces), TOGETHER):
            part = pieces[at:at + TOGETHER]
            [encoded] = encode(part)
            ids = np.array(encoded.ids, dtype="<u4")
            ends = np.cumsum([len(p.encode("utf-8", "surrogatepass")) for p in part])
            cuts = (4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends, side="right")).tolist()
            data = ids.tobytes()
            found += [data[a:b] for a, b in zip([0, *cuts], cuts)]
        return found


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> PieceTokenizer:
    return PieceTokenizer(path)


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id",
          text: str = "text") -> None:
    """Write the ids of every document to ``folder``, in ascending key order.

    Each document's ids are followed by ``end_id``; null and empty texts give
    that id alone. Rows that share a key follow each other; a null key comes
    first, as the smallest 64-bit integer. Other columns are ignored.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def segments(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, segment = TaskContext.get().partitionId(), 0
        encoder = _tokenizer(tokenizer)
        keys, parts, held = [], [], 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), dtype="<u4")
            data, starts = pack(ids)
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "segment": pa.array([segment], pa.int32()),
                "doc_ids": pa.array([keys], pa.list_(pa.int64())),
                "sizes": pa.array([[len(p) // 4 for p in parts]], pa.list_(pa.int64())),
                "n_tokens": pa.array([len(ids)], pa.int64()),
                "starts": pa.array([starts.tolist()], pa.list_(pa.int64())), "data": pa.array([data], pa.binary())})

        for batch in rows:
            for k, ids in zip(batch.column(0).to_pylist(), encoder.encode(batches.texts(batch, "text")), strict=True):
                keys.append(k)
                parts.append(ids + end)
                held += len(parts[-1]) // 4
                if held >= SEGMENT_TOKENS:
                    yield close()
                    keys, parts, held, segment = [], [], 0, segment + 1
        if keys:
            yield close()

    ordered = (batches.bound(docs).select(F.coalesce(F.col(key).cast("long"), F.lit(-2**63)).alias("key"), F.col(text).alias("text"))
                   .repartitionByRange("key").sortWithinPartitions("key"))
    ordered.mapInArrow(segments, FILE_SCHEMA).write.mode("errorifexists").parquet(folder)


def read(spark: SparkSession, folder: str, columns: str, of: Callable[[np.ndarray], dict]) -> DataFrame:
    """One row per document of a token-id folder: doc_id, start (ids before
    it), n_tokens, and the columns that ``of`` makes from its ids. ``columns``
    declares those columns."""
    files = spark.read.schema(FILE_SCHEMA).parquet(folder)
    # the running total of a shard's segments, on top of the shards before it
    totals = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    earlier = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))
    inside = files.select("shard", "segment", (F.sum("n_tokens").over(
        Window.partitionBy("shard").orderBy("segment")) - F.col("n_tokens")).alias("segment_start"))
    offsets = inside.join(earlier, "shard").select(
        "shard", "segment", (F.col("shard_start") + F.col("segment_start")).alias("start"))

    def documents(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for row in range(batch.num_rows):
                doc_ids, sizes, starts, data, start = (batch.column(c)[row] for c in (
                    "doc_ids", "sizes", "starts", "data", "start"))
                sizes = np.array(sizes.as_py(), dtype=np.int64)
                ends = np.cumsum(sizes)
                ids = unpack(data.as_py(), np.array(starts.as_py(), dtype=np.int64), int(ends[-1]))
                made = [of(ids[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids.as_py(), pa.int64()), "start": pa.array(start.as_py() + ends - sizes),
                    "n_tokens": pa.array(sizes)} | {k: pa.array([m[k] for m in made]) for k in made[0]})

    return (files.join(offsets, ["shard", "segment"]).select("doc_ids", "sizes", "starts", "data", "start")
                 .mapInArrow(documents, f"doc_id bigint, start bigint, n_tokens bigint, {columns}"))


def file_contents(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token ids and list what the files hold: each
    document's place, length and checksum."""
    folder = f"{run_folder(spark, 'token-files')}/ids"
    docs = spark.read.parquet(table_path(tables, "documents"))
    write(docs, folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read(spark, folder, "ids_crc32 bigint", lambda ids: {"ids_crc32": zlib.crc32(ids.tobytes())})
