"""Byte-level BPE encoding and decoding with a published rank file.

A task treats the different words of its documents as one corpus. An index
from token pairs to the positions where they stand lets every merge of the
vocabulary be replayed over that corpus in rank order; a merge touches only
its two neighbours. Words already encoded by the same Python worker are
looked up, so a frequent word is merged once, not once per occurrence.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from tagwave.llm import batches
from tagwave.llm.settings import tokenizer_file
from tagwave.sources.tables import table_path

#: How text is cut into words before merging; the pattern published with the rank files.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Above every token id.
SPAN = 1 << 32

#: Marks of positions that hold no token: between words, and merged into a neighbour.
GAP, GONE = -1, -2

#: Bytes above which a word is encoded by itself.
LONG_WORD = 500

#: Pieces of text whose ids a Python worker remembers; beyond it, it starts over.
REMEMBERED = 800_000

#: Characters of text encoded at a time, which bounds the memory of the pair index.
GROUP_CHARS = 8_000_000


class MergeReplay:
    """Encodes sets of words by replaying merges over all of them at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        merges = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    merges[left * SPAN + right] = rank
        #: The merged token of every pair that merges, by left id * SPAN + right id.
        self.merges = merges
        self.pairs = np.array(sorted(merges), dtype=np.int64)
        self.pair_ranks = np.array([merges[p] for p in self.pairs.tolist()], dtype=np.int64)

    def encode(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each word."""
        short = [w for w in words if len(w) <= LONG_WORD]
        ids = dict(zip(short, self._encode_together(short), strict=True))
        return [ids[w] if w in ids else self._encode_alone(w) for w in words]

    def _encode_together(self, words: list[bytes]) -> list[np.ndarray]:
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        starts = np.cumsum(sizes + 1) - sizes          # one gap before each word and one at the end
        tokens = np.full(int(sizes.sum()) + len(words) + 1, GAP, dtype=np.int64)
        word = np.repeat(np.arange(len(words)), sizes + 1)
        inside = np.ones(len(tokens), dtype=bool)
        inside[starts - 1] = inside[-1] = False
        tokens[inside] = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        self._replay(tokens, word)
        live = tokens >= 0
        before = np.append(0, np.cumsum(live))[np.append(starts, len(tokens))].tolist()
        ids = tokens[live].astype("<u4")
        return [ids[a:b] for a, b in zip(before[:-1], before[1:], strict=True)]

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges to, or -1."""
        pairs = left * SPAN + right
        slots = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.pairs[slots] == pairs), self.pair_ranks[slots], -1)

    def _replay(self, tokens: np.ndarray, word: np.ndarray) -> None:
        """Apply all merges in rank order. Of the places of one merge inside a
        word, the leftmost goes first; the others wait for what it makes possible."""
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def enter(places: np.ndarray, ranks: np.ndarray) -> None:
            found = ranks >= 0
            places, ranks = places[found], ranks[found]
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)] if len(ranks) else [0]
            for a, b, rank in zip(cuts, cuts[1:], ranks[cuts[:-1]].tolist()):
                if rank in index:
                    index[rank].append(places[a:b])
                else:
                    index[rank] = [places[a:b]]
                    heappush(waiting, rank)

        after, before = np.arange(1, len(tokens) + 1), np.arange(-1, len(tokens) - 1)
        enter(np.arange(len(tokens) - 1), self._merge_of(tokens[:-1], tokens[1:]))
        while waiting:
            rank = heappop(waiting)
            at = np.unique(np.concatenate(index.pop(rank)))
            at = at[tokens[at] >= 0]
            at = at[self._merge_of(tokens[at], tokens[after[at]]) == rank]
            if not len(at):
                continue
            leftmost = np.append(True, word[at[1:]] != word[at[:-1]])
            if not leftmost.all():
                index[rank] = [at[~leftmost]]
                heappush(waiting, rank)
                at = at[leftmost]
            gone = after[at]
            tokens[at], tokens[gone] = rank, GONE
            leader, follower = before[at], after[gone]
            after[at], before[follower] = follower, at
            enter(np.append(leader, at),
                  self._merge_of(np.append(tokens[leader], tokens[at]), np.append(tokens[at], tokens[follower])))

    def _encode_alone(self, word: bytes) -> np.ndarray:
        """One very long word, whose merges mostly repeat inside it: the places
        of the index are taken one by one, by rank and then from the left."""
        tokens = [*self.byte_ids[np.frombuffer(word, dtype=np.uint8)].tolist(), GAP]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        merge = lambda a, b: self.merges.get(tokens[a] * SPAN + tokens[b]) if min(tokens[a], tokens[b]) >= 0 else None
        index = [(rank, at) for at in range(len(word) - 1) if (rank := merge(at, at + 1)) is not None]
        heapify(index)
        while index:
            rank, at = heappop(index)
            gone = after[at]
            if tokens[at] < 0 or merge(at, gone) != rank:
                continue
            tokens[at], tokens[gone] = rank, GONE
            after[at] = follower = after[gone]
            before[follower] = at
            for a, b in ((before[at], at), (at, follower)):
                if a >= 0 and (new := merge(a, b)) is not None:
                    heappush(index, (new, a))
        return np.array([t for t in tokens if t >= 0], dtype="<u4")


class Encoder:
    """Encodes texts; remembers the ids of the pieces it has met.

    A piece is the text between two blanks that a non-space character
    follows. A word of the pattern never crosses such a cut, and the cut
    does not change the words on either side, so pieces are encoded apart.
    """

    CUT = re.compile(r" (?=\S)")

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.replay = MergeReplay(ranks)
        self.pattern = regex.compile(pattern)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        for group in batches.by_length(texts, GROUP_CHARS):
            cut = [self.CUT.split(t) for t in group]
            if len(self.known) > REMEMBERED:
                self.known = {}
            self.learn({p for first, *rest in cut for p in rest if p not in self.known})
            known = self.known.__getitem__
            openings = self.ids({first for first, *_ in cut})
            for first, *rest in cut:
                yield openings[first] + b"".join(map(known, rest))

    def learn(self, pieces: set[str]) -> None:
        ids = self.ids({" " + p for p in pieces})
        self.known.update((p, ids[" " + p]) for p in pieces)

    def ids(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of each piece. Each different word is merged once; a word that was a piece before is known."""
        words = {p: self.pattern.findall(p) for p in pieces}
        ids, corpus = {}, []
        for w in set(chain.from_iterable(words.values())):
            known = self.known.get(w[1:]) if w[0] == " " else None
            if known is None:
                corpus.append(w)
            else:
                ids[w] = known
        merged = self.replay.encode([w.encode("utf-8", "surrogatepass") for w in corpus])
        ids.update((w, x.tobytes()) for w, x in zip(corpus, merged, strict=True))
        return {p: ids[ws[0]] if len(ws) == 1 else b"".join([ids[w] for w in ws]) for p, ws in words.items()}


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoder(path: str, pattern: str) -> Encoder:
    return Encoder(read_ranks(path), pattern)


def encode(docs: DataFrame, ranks: str, pattern: str = WORD_PATTERN, text: str = "text",
           out: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in the list column ``out``.

    ``ranks`` is the path of a rank file that every executor can open. Null
    and empty texts give an empty list. An existing column ``out`` is
    replaced; rows are neither added nor dropped.
    """
    def make():
        encoder = _encoder(ranks, pattern)

        def run(batch: pa.RecordBatch) -> pa.Array:
            ids = list(encoder.encode(batches.texts(batch, text)))
            return batches.list_array(np.frombuffer(b"".join(ids), dtype="<i4"),
                                      np.array([len(x) // 4 for x in ids], dtype=np.int32))
        return run

    return batches.with_column(docs, StructField(out, ArrayType(IntegerType(), False)), make)


def decode(docs: DataFrame, ranks: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the list column ``ids`` stands for.

    A null list gives empty bytes. An id outside the vocabulary is an error.
    """
    def make():
        table = _encoder(ranks, WORD_PATTERN).replay.token_bytes

        def run(batch: pa.RecordBatch) -> pa.Array:
            return pa.array([b"".join(map(table.__getitem__, x or ())) for x in _lists(batch.column(ids))],
                            type=pa.binary())
        return run

    return batches.with_column(docs, StructField(out, BinaryType()), make)


def _lists(column: pa.ListArray):
    """The lists of a column as Python lists, one at a time."""
    values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        yield values[a:b].tolist()


def digests(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, ids_sha256, decoded_sha256) of every document: it is encoded, and its ids are decoded again.

    ``ids_sha256`` is the digest of the decimal ids joined by blanks, ``decoded_sha256`` that of the decoded bytes;
    a text that came through whole has the digest of its own UTF-8 bytes. Null texts count as empty. The ids stay
    where they are made: only their digests travel.
    """
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks, WORD_PATTERN)
        table = encoder.replay.token_bytes
        for batch in rows:
            counts, of_ids, of_bytes = [], [], []
            for packed in encoder.encode(batches.texts(batch, "text")):
                ids = np.frombuffer(packed, dtype="<u4").tolist()
                counts.append(len(ids))
                of_ids.append(sha256(" ".join(map(str, ids)).encode()).hexdigest())
                of_bytes.append(sha256(b"".join(map(table.__getitem__, ids))).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
                                              pa.array(of_bytes, pa.string())], names=schema.names)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = StructType([StructField(key, rows.schema["key"].dataType), StructField("n_tokens", LongType()),
                         StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())])
    return batches.bound(rows).mapInArrow(run, schema)


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: token count and digests of its ids and of the decoded bytes."""
    return digests(spark.read.parquet(table_path(tables, "documents")), tokenizer_file("byte_bpe_50k.tiktoken"))
