"""Removing long byte strings that repeat across documents.

Every string of ``LENGTH`` bytes that also starts in a document of smaller id
is removed from the others. The repeats are found in the merged order of the
corpus's suffixes, sparsely:

1. Of the short strings inside each window of ``LENGTH`` bytes, the one of
   smallest hash is the window's anchor. Equal windows have equal anchors at
   the same place, so only the suffixes at anchors need sorting.
2. Anchors that stand in one document alone are dropped. Each batch of
   documents sends its different anchors once, dealt out by hash.
3. The suffixes of the others are sorted in each batch, front-coded and sent
   as runs to the task that merges their range. Windows are equal where the
   prefixes shared in the merged order and the bytes before the anchor are.

Whatever repeats inside a batch is settled there: only its first holder is
sent on, so a passage in very many documents adds one suffix per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tagwave.llm import batches, suffix_merge
from tagwave.llm.words import Rolling, mixed
from tagwave.sources.tables import table_path

LENGTH = 50
#: Bytes of an anchor string, and how many of them a window holds.
ANCHOR = 20
INSIDE = LENGTH - ANCHOR + 1
LEFT = INSIDE - 1
#: A suffix's key: eight bytes for the anchor string, then the bytes after it.
KEY = 8 + LENGTH - ANCHOR
#: Characters of text looked at together: few enough for the processor's cache.
GROUP_CHARS = 400_000


class Anchors:
    """The anchors of several documents and the windows that belong to each."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        self.begins = np.cumsum(sizes) - sizes
        total = len(self.data)
        self.at = self.doc = self.first = self.last = np.zeros(0, dtype=np.int64)
        self.hashes = np.zeros(0, dtype=np.uint64)
        if total < LENGTH:
            return
        starts = np.arange(total - ANCHOR + 1)
        hashes = Rolling(self.data).of(starts, starts + ANCHOR)
        # the smallest upper half wins, then the leftmost place
        least = (hashes & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)
        span = 1
        while 2 * span <= INSIDE:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        least = np.minimum(least[:len(least) - (INSIDE - span)], least[INSIDE - span:]) if span < INSIDE else least
        counts = np.maximum(sizes - LENGTH + 1, 0)
        doc = np.repeat(np.arange(len(texts)), counts)
        windows = np.arange(len(doc)) + np.repeat(self.begins - np.cumsum(counts) + counts, counts)
        owner = (least[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (doc[1:] != doc[:-1]))[:len(doc)])
        self.at, self.doc = owner[new], doc[new]
        self.first, self.last = windows[new], windows[np.append(new, len(windows))[1:] - 1]
        self.hashes = mixed(hashes[self.at])            # the smallest of many are no longer spread evenly

    def keep(self, chosen: np.ndarray) -> None:
        self.at, self.doc, self.first, self.last, self.hashes = (
            x[chosen] for x in (self.at, self.doc, self.first, self.last, self.hashes))

    def keys(self) -> np.ndarray:
        """Sort keys of the suffixes at the anchors."""
        padded = np.concatenate([self.data, np.zeros(LENGTH, dtype=np.uint8)])
        after = padded[self.at[:, None] + np.arange(ANCHOR, LENGTH)]
        return np.concatenate([self.hashes.astype(">u8").view(np.uint8).reshape(-1, 8), after], axis=1)

    def before(self) -> np.ndarray:
        """The bytes before each anchor."""
        padded = np.concatenate([np.zeros(LEFT, dtype=np.uint8), self.data])
        return padded[self.at[:, None] + np.arange(LEFT)]


def _marks(hashes: np.ndarray) -> np.ndarray:
    """48 bits of each hash."""
    return (hashes >> np.uint64(16)).astype(np.int64)


def _by_doc(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(documents, values in order of document, number for each)."""
    order = np.argsort(ids, kind="stable")
    docs, counts = np.unique(ids, return_counts=True)
    return docs, values[order], counts


def _with_company(marks: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which entries have a mark that stands in more than one document."""
    order = np.lexsort((docs, marks))
    marks, docs = marks[order], docs[order]
    starts = np.flatnonzero(np.append(True, marks[1:] != marks[:-1])[:len(marks)])
    ends = np.append(starts[1:], len(marks)) - 1
    shared = np.empty(len(marks), dtype=bool)
    shared[order] = np.repeat(docs[starts] != docs[ends], ends - starts + 1)
    return shared


def shared_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """(doc_id, marks): the anchors of each document that other documents hold as well."""
    def send(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            ids = np.array(batch.column(0).to_pylist(), dtype=np.int64)
            marks, holders, done = [], [], 0
            for group in batches.by_length(batches.texts(batch, "text"), GROUP_CHARS):
                found = Anchors([t.encode("utf-8", "surrogatepass") for t in group])
                marks.append(_marks(found.hashes))
                holders.append(ids[done:done + len(group)][found.doc])
                done += len(group)
            marks, holders = np.concatenate(marks), np.concatenate(holders)
            order = np.lexsort((marks, holders))
            marks, holders = marks[order], holders[order]
            new = np.append(True, (marks[1:] != marks[:-1]) | (holders[1:] != holders[:-1]))[:len(marks)]
            marks, holders = marks[new], holders[new]
            shared = _with_company(marks, holders)
            # what is shared inside the batch is known; one holder tells the others' batches
            firsts = np.zeros(len(marks), dtype=bool)
            firsts[np.unique(marks, return_index=True)[1]] = True
            found, lists, counts = _by_doc(holders[shared], marks[shared])
            yield _rows(bucket=pa.array(found % buckets), doc_id=pa.array(found),
                        marks=batches.list_array(lists, counts), packed=pa.nulls(len(found), pa.binary()),
                        docs=pa.nulls(len(found), pa.binary()))
            marks, holders = marks[firsts], holders[firsts]
            _, places, counts = _by_doc(marks % buckets, np.arange(len(marks)))
            parts = np.split(places, np.cumsum(counts)[:-1]) if len(places) else []
            yield _rows(bucket=pa.array([int(marks[p[0]] % buckets) for p in parts], pa.int64()),
                        doc_id=pa.nulls(len(parts), pa.int64()), marks=pa.nulls(len(parts), pa.list_(pa.int64())),
                        packed=pa.array([marks[p].view(np.uint8).reshape(-1, 8)[:, :6].tobytes() for p in parts],
                                        pa.binary()),
                        docs=pa.array([holders[p].tobytes() for p in parts], pa.binary()))

    def compare(table: pa.Table) -> pa.Table:
        known = table.filter(pa.compute.is_valid(table["doc_id"])).select(["doc_id", "marks"])
        sent = table.filter(pa.compute.is_null(table["doc_id"]))
        packed = np.frombuffer(b"".join(sent["packed"].to_pylist()), dtype=np.uint8).reshape(-1, 6)
        marks = np.zeros((len(packed), 8), dtype=np.uint8)
        marks[:, :6] = packed
        marks = marks.view("<i8").reshape(-1)
        holders = np.frombuffer(b"".join(sent["docs"].to_pylist()), dtype=np.int64)
        shared = _with_company(marks, holders)
        found, lists, counts = _by_doc(holders[shared], marks[shared])
        new = pa.table({"doc_id": pa.array(found), "marks": batches.list_array(lists, counts)})
        return pa.concat_tables([known, new.cast(known.schema)])

    sent = docs.mapInArrow(send, "bucket bigint, doc_id bigint, marks array<bigint>, packed binary, docs binary")
    return sent.groupBy("bucket").applyInArrow(compare, "doc_id bigint, marks array<bigint>")


def _rows(**columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _ranges(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The range of hashes that each falls into, in order."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _spans(holders: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """(documents, spans of each), overlapping spans joined. A span holds its
    begin in the upper half of a 64-bit integer and its end in the lower."""
    docs, number = np.unique(holders, return_inverse=True)
    order = np.lexsort((begins, number))
    number, begins, ends = number[order], begins[order], ends[order]
    reach = np.maximum.accumulate(number << 32 | ends) if len(number) else number
    new = np.append(True, (number << 32 | begins)[1:] > reach[:-1])[:len(number)]
    last = np.append(new[1:], True)[:len(number)]
    joined = begins[new] << 32 | (reach[last] & 0xFFFFFFFF)
    return docs, batches.list_array(joined, np.bincount(number[new], minlength=len(docs)))


def repeated_spans(marked: DataFrame, buckets: int) -> DataFrame:
    """(doc_id, spans): bytes covered by strings that a document of smaller id
    holds too. ``marked`` has doc_id, text and the marks of its shared anchors.
    A document can have several rows.
    """
    def send(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            ids, done, parts = np.array(batch.column(0).to_pylist(), dtype=np.int64), 0, []
            for group in batches.by_length(batches.texts(batch, "text"), GROUP_CHARS):
                found = Anchors([t.encode("utf-8", "surrogatepass") for t in group])
                _keep_marked(found, batch.column(2).slice(done, len(group)))
                context = mixed(Rolling(found.data).of(found.first, found.last + LENGTH)
                                + (found.at - found.first).astype(np.uint64))
                parts.append((context, ids[done:done + len(group)][found.doc], found.keys(), found.before(),
                              found.at - found.begins[found.doc], found.at - found.last, found.at - found.first))
                done += len(group)
            context, *columns = (np.concatenate(x) for x in zip(*parts, strict=True))
            # where anchors agree on all their windows, those of the smallest document go on; the others are repeats
            holders = columns[0]
            order = np.lexsort((holders, context))
            new = np.append(True, context[order][1:] != context[order][:-1])[:len(order)]
            least = np.empty_like(holders)
            least[order] = holders[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            repeat = holders > least
            holders, _, _, at, low, high = (x[repeat] for x in columns)
            found, spans = _spans(holders, at - high, at - low + LENGTH)
            yield _rows(bucket=pa.array(found % buckets), doc_id=pa.array(found), spans=spans,
                        run=pa.nulls(len(found), pa.list_(pa.binary())))
            yield from _runs(*(x[~repeat] for x in columns), buckets)

    def combine(table: pa.Table) -> pa.Table:
        known = table.filter(pa.compute.is_valid(table["doc_id"])).select(["doc_id", "spans"])
        sent = table["run"].drop_null().to_pylist()
        if not sent:
            return known
        runs, rest = [], []
        for run in sent:
            shared, own, *others = map(zstandard.decompress, run)
            shared = np.frombuffer(shared, dtype=np.uint8)
            runs.append((suffix_merge.front_decode(shared, np.frombuffer(own, dtype=np.uint8), KEY), shared))
            rest.append([np.frombuffer(x, dtype=kind) for x, kind in zip(others, _RUN_TYPES, strict=True)])
        order, shared = suffix_merge.merge(runs)
        before, holders, at, low, high = (np.concatenate(x) for x in zip(*rest, strict=True))
        holders, at = holders[order], at[order].astype(np.int64)
        late, back = _late_windows(np.where(shared >= 8, shared - 8 + ANCHOR, 0), before.reshape(-1, LEFT)[order],
                                   holders, low[order], high[order])
        begins = at[late] - back
        docs, spans = _spans(holders[late], begins, begins + LENGTH)
        return pa.concat_tables([known, pa.table({"doc_id": docs, "spans": spans}).cast(known.schema)])

    return (marked.select("doc_id", "text", "marks")
                  .mapInArrow(send, "bucket bigint, doc_id bigint, spans array<bigint>, run array<binary>")
                  .groupBy("bucket").applyInArrow(combine, "doc_id bigint, spans array<bigint>"))


def _keep_marked(found: Anchors, marks: pa.ListArray) -> None:
    """Keep the anchors that the list of their document names."""
    sizes = np.diff(marks.offsets.to_numpy())
    doc = np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64)
    named = mixed(marks.flatten().to_numpy(zero_copy_only=False).astype(np.uint64) ^ mixed(doc))
    found.keep(np.isin(mixed(_marks(found.hashes).astype(np.uint64) ^ mixed(found.doc.astype(np.uint64))), named))


#: Of the bytes before the anchors, documents, places, and the least and most bytes before the anchor in a window.
_RUN_TYPES = (np.uint8, np.int64, np.uint32, np.uint8, np.uint8)


def _runs(holders, keys, before, at, low, high, buckets: int) -> Iterator[pa.RecordBatch]:
    """Sorted, front-coded runs of suffixes, one for each range of hashes."""
    order = np.argsort(np.ascontiguousarray(keys).view(f"S{KEY}").reshape(-1), kind="stable")
    keys = keys[order]
    bucket = _ranges(np.ascontiguousarray(keys[:, :8]).view(">u8").reshape(-1).astype(np.uint64), buckets)
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))[:len(bucket)].tolist()
    for a, b in zip(cuts, [*cuts[1:], len(bucket)], strict=True):
        part = order[a:b]
        columns = (before[part], holders[part], at[part], low[part], high[part])
        run = [*suffix_merge.front_code(keys[a:b]), *(x.astype(kind) for x, kind in zip(columns, _RUN_TYPES, strict=True))]
        yield _rows(bucket=pa.array([int(bucket[a])]), doc_id=pa.nulls(1, pa.int64()),
                    spans=pa.nulls(1, pa.list_(pa.int64())),
                    run=pa.array([[zstandard.compress(x.tobytes()) for x in run]], pa.list_(pa.binary())))


def _late_windows(shared: np.ndarray, before: np.ndarray, holders: np.ndarray, low: np.ndarray,
                  high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(suffix, bytes before it) of every window that a document of smaller id holds too.

    ``shared`` is the prefix each suffix shares with the one above. A window
    that starts ``back`` bytes before its anchor equals another when these
    bytes are the same and the suffixes share the rest of the length.
    """
    rows, backs = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    left = np.zeros(len(holders), dtype=np.uint64)
    for back in range(LEFT + 1):
        if back:
            left = mixed(left + before[:, LEFT - back].astype(np.uint64) + np.uint64(1))
        chosen = np.flatnonzero((low <= back) & (back <= high))
        if not len(chosen):
            continue
        right = np.cumsum(shared < LENGTH - back)[chosen].astype(np.uint64)
        same = mixed(mixed(left[chosen] + np.uint64(LENGTH << 32)) + right)
        order = np.argsort(same, kind="stable")
        chosen, same = chosen[order], same[order]
        starts = np.flatnonzero(np.append(True, same[1:] != same[:-1]))
        least = np.repeat(np.minimum.reduceat(holders[chosen], starts), np.diff(np.append(starts, len(same))))
        rows.append(chosen[holders[chosen] > least])
        backs.append(np.full(len(rows[-1]), back))
    return np.concatenate(rows), np.concatenate(backs)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept, carried) of every document.

    ``kept`` holds the UTF-8 bytes of the text without those covered by a
    string of ``LENGTH`` bytes that also starts in a document of smaller id;
    a cut can fall inside a character. Strings are judged on the input. Null
    and empty texts have no bytes. Rows that share an id are copies of one
    document and never cost each other anything; a null id is the smallest.
    The struct ``carried`` has the columns named in ``carry``; others are ignored.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    carried = batches.bound(docs).select(F.coalesce(F.col(key).cast("long"), F.lit(-2**63)).alias("doc_id"), F.col(text).alias("text"),
                          F.struct(F.lit(0).alias("_"), *carry).alias("carried"))
    texts = carried.select("doc_id", "text")
    marks = (shared_anchors(texts, buckets).groupBy("doc_id")
             .agg(F.flatten(F.collect_list("marks")).alias("marks")))
    spans = (repeated_spans(texts.join(marks, "doc_id"), buckets).groupBy("doc_id")
             .agg(F.flatten(F.collect_list("spans")).alias("spans")))

    schema = StructType([StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")]
                        + [StructField("kept", BinaryType())])
    whole = carried.join(spans, "doc_id", "left")
    return batches.with_column(whole, StructField("cut", schema), lambda: _cut).select("doc_id", "cut.*", "carried")


def _cut(batch: pa.RecordBatch) -> pa.Array:
    """The columns ``text`` without the bytes of ``spans``, and how much went."""
    sizes, removed, runs, kept = [], [], [], []
    for data, found in zip(batches.texts(batch, "text"), batch.column("spans"), strict=True):
        data = data.encode("utf-8", "surrogatepass")
        at, count, rest = 0, 0, []
        for begin, end in sorted((s >> 32, s & 0xFFFFFFFF) for s in found.as_py() or ()):
            if begin > at or not count:
                rest.append(data[at:begin])
                count += 1
            at = max(at, end)
        kept.append(b"".join([*rest, data[at:]]))
        sizes.append(len(data))
        removed.append(len(data) - len(kept[-1]))
        runs.append(count)
    return pa.StructArray.from_arrays([*(pa.array(x, pa.int64()) for x in (sizes, removed, runs)),
                                       pa.array(kept, pa.binary())], names=["n_bytes", "n_removed", "n_spans", "kept"])


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats earlier ones, with a digest of what is left."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))
