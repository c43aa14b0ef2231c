"""Fuzzy passages that documents share, found by collinear chaining.

Short word sequences picked evenly from every document are its seeds; runs of
neighbouring seeds are keys too. Each key leads to the first document that
holds it, so the candidates grow with the text and not with the square of a
passage's copies. Seeds that lie in no passage found so lead on to all earlier
documents that hold them, as the first one may hold a mere excerpt. Seeds of
very many documents are lengthened by the seeds that follow until few hold
them, or until they make a passage by themselves.

The words of two candidates are then compared in full. Places where the same
few words stand in both are chained if they follow each other in both; a gap
costs as much as its lengths differ, and a Fenwick tree gives the best chain to
continue. Where a chain is interrupted too long, a new passage begins. Words
between the places of a chain, and beyond its ends, are aligned one by one, and
the longest stretches that agree well enough are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tagwave.llm import batches
from tagwave.llm.words import mixed, sequences, words_of
from tagwave.session import materialize, stored
from tagwave.sources.tables import table_path

SEED_WORDS = 5
#: Of so many neighbouring sequences, the one of smallest hash is a seed.
PICK = 8
#: Neighbouring seeds that make a run.
RUN = 4
#: Keys that must lead from one document to another before the two are compared.
LEADS = 2
#: Documents that hold a seed up to which it leads to all of them; other seeds are lengthened.
CROWD = 16
#: Equal words that make a place for chains; their codes fill 64 bits.
ANCHOR = 4
#: Within equal text, so many words lie between two places of a chain.
STEP = 5
#: Pairs of places of one word sequence up to which all are tried; more are paired in order.
ALL_PAIRS = 64
#: Words that a chain may leave out between two places, and what each word of difference in length costs.
MAX_GAP, GAP_COST = 30, 0.5
#: Words aligned at a time beyond the ends of a chain.
REACH = 12
MIN_WORDS, SIMILAR = 50, 0.75


def picked(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, key, first word) of the seeds of several texts and of every
    other run of them. Keys have 48 bits, which is enough for candidates and
    takes less room; those of runs are odd."""
    doc, hashes = sequences(words_of(texts, lower=True), SEED_WORDS)
    if not len(doc):
        return doc, doc, doc
    order = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    ends = np.searchsorted(doc, doc, side="right")
    least = order.copy()
    for step in range(1, PICK):         # windows are cut off at the document's end
        after = np.minimum(np.arange(len(order)) + step, ends - 1)
        least = np.minimum(least, order[after])
    chosen = np.unique((least & np.uint64(0xFFFFFFFF)).astype(np.int64))
    at = (chosen - np.searchsorted(doc, doc[chosen])).astype(np.int64)
    doc, hashes = doc[chosen], hashes[chosen]
    count = max(0, len(doc) - RUN + 1)
    runs = np.zeros(count, dtype=np.uint64)
    for k in range(RUN):
        runs = mixed(runs + hashes[k:k + count])
    kept = (doc[:count] == doc[len(doc) - count:]) & (runs >> np.uint64(63) == 0)
    seeds, runs = (hashes >> np.uint64(17)) << np.uint64(1), (runs[kept] >> np.uint64(16)) | np.uint64(1)
    return (np.concatenate([doc, doc[:count][kept]]), np.concatenate([seeds, runs]).view(np.int64),
            np.concatenate([at, at[:count][kept]]))


def keys(docs: DataFrame) -> DataFrame:
    """(key, doc_id, at): which document holds which seeds and runs, and at which word."""
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            ids, done = np.array(batch.column(0).to_pylist(), dtype=np.int64), 0
            for group in batches.by_length(batches.texts(batch, "text"), 500_000):
                doc, found, at = picked(group)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(ids[done:done + len(group)][doc]), pa.array(at)],
                                                 names=["key", "doc_id", "at"])
                done += len(group)

    return docs.mapInArrow(run, "key bigint, doc_id bigint, at bigint")


def further_pairs(seeds: DataFrame) -> DataFrame:
    """(doc_id, source_id) of documents and earlier ones that share seeds
    which no passage explains yet.

    ``seeds`` has the key, doc_id, at and ``open`` (unexplained) of every seed
    that several documents hold. A key of more than ``CROWD`` documents leads to
    its first document only and is lengthened by the last crowded one that begins within ``PICK`` words:
    if there is none, a key follows that leads to all who hold both. Keys as long as a
    passage need no more, as whoever holds them first holds a passage.
    """
    rows, leads, length = seeds.withColumn("end", F.col("at") + SEED_WORDS), None, 1
    while True:
        # only keys that an unexplained place shares with an earlier document matter
        about = rows.groupBy("key").agg(F.count_distinct("doc_id").alias("holders"), F.min("doc_id").alias("first"),
                                        F.max(F.when(F.col("open"), F.col("doc_id"))).alias("last")).where("first < last")
        rows = stored(rows.join(about.drop("last"), "key"), "shared-seeds")
        few = rows.where(F.col("holders") <= CROWD)
        sources = few.select("key", F.col("doc_id").alias("source_id")).distinct()
        crowded = rows.where(F.col("holders") > CROWD)
        led = few.where("open").join(sources, "key").select("doc_id", "source_id", "at").unionByName(
            crowded.where("open").select("doc_id", F.col("first").alias("source_id"), "at")).where("source_id < doc_id")
        led = led.withColumn("length", F.lit(length))
        leads = led if leads is None else leads.unionByName(led)
        if crowded.isEmpty():
            break
        follows = Window.partitionBy("doc_id").orderBy("at").rangeBetween(1, PICK)
        rows = (crowded.where(F.col("end") - F.col("at") < MIN_WORDS)
                       .withColumn("next", F.last(F.struct("key", "end", "open")).over(follows)).where("next.end > end")
                       .select(F.xxhash64("key", "next.key").alias("key"), "doc_id", "at", F.col("next.end").alias("end"),
                               (F.col("open") | F.col("next.open")).alias("open")))
        length += 1
    return leads.groupBy("doc_id", "source_id").agg(F.countDistinct("at").alias("places"), F.max("length").alias("length")).where(
        F.col("places") + F.col("length") > LEADS).select("doc_id", "source_id")


def coded(texts: list[str]) -> list[bytes]:
    """The words of each text as numbers of 16 bits."""
    words = words_of(texts, lower=True)
    codes, ends = (words.hashes >> np.uint64(48)).astype(np.uint16), np.cumsum(words.counts)
    return [codes[end - count:end].tobytes() for end, count in zip(ends, words.counts)]


class Fenwick:
    """Highest (score, match) among all places up to a given one."""

    def __init__(self, size: int):
        self.best = [(0.0, -1)] * (size + 1)

    def add(self, place: int, value: tuple[float, int]) -> None:
        while place < len(self.best):
            if value > self.best[place]:
                self.best[place] = value
            place += place & -place

    def up_to(self, place: int) -> tuple[float, int]:
        found = (0.0, -1)
        while place:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def chains(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Chains of matches (word here, word there), each rising in both.

    With a = here and b = there, continuing a chain costs GAP_COST for every
    word by which the gaps differ. Seen from the side on which b - a has grown
    that is linear in b - a, so two trees, one for each side, hold the best
    chains by diagonal.
    """
    matches = sorted(set(matches))
    found, run = [], []
    for match in matches:               # a long gap here ends every chain
        if run and match[0] - run[-1][0] > MAX_GAP:
            found += _chains(run)
            run = []
        run.append(match)
    return found + (_chains(run) if run else [])


def _chains(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    diagonals = {d: i + 1 for i, d in enumerate(sorted({b - a for a, b in matches}))}
    low, high = Fenwick(len(diagonals)), Fenwick(len(diagonals))
    scores, before = [], []
    for i, (a, b) in enumerate(matches):
        d = b - a
        place = diagonals[d]
        options = ((low.up_to(place), -GAP_COST * d), (high.up_to(len(diagonals) + 1 - place), GAP_COST * d))
        best, link = 1.0, -1
        for (value, other), shift in options:
            if other >= 0 and matches[other][0] < a and 0 < b - matches[other][1] <= 2 * MAX_GAP and value + shift + 1 > best:
                best, link = value + shift + 1, other
        scores.append(best)
        before.append(link)
        low.add(place, (best + GAP_COST * d, i))
        high.add(len(diagonals) + 1 - place, (best - GAP_COST * d, i))
    out, used = [], set()
    for i in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(matches[i])
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


def anchors(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int]]:
    """Places (word in x, word in y) at which both hold the same ``ANCHOR``
    words: the ends of every equal stretch, and some between them."""
    def grams(codes: np.ndarray) -> np.ndarray:
        count = len(codes) - ANCHOR + 1
        return sum(codes[k:k + count].astype(np.uint64) << np.uint64(16 * k) for k in range(ANCHOR))

    if min(len(x), len(y)) < ANCHOR:
        return []
    here, there = grams(x), grams(y)
    order = np.argsort(there, kind="stable")
    ordered = there[order]
    low, high = np.searchsorted(ordered, here), np.searchsorted(ordered, here, side="right")
    a = np.flatnonzero(high > low)
    if not len(a):
        return []
    low, count = low[a], (high - low)[a]
    _, group, times = np.unique(here[a], return_inverse=True, return_counts=True)
    by_group = np.argsort(group, kind="stable")
    turn = np.empty(len(a), dtype=np.int64)
    turn[by_group] = np.arange(len(a)) - np.repeat(np.cumsum(times) - times, times)
    every = count * times[group] <= ALL_PAIRS
    tries = np.where(every, count, 1)
    nth = np.arange(tries.sum()) - np.repeat(np.cumsum(tries) - tries, tries)
    nth = np.where(np.repeat(every, tries), nth, np.repeat(turn % count, tries))
    a, b = np.repeat(a, tries), order[np.repeat(low, tries) + nth]
    by_diagonal = np.lexsort((a, b - a))
    a, b = a[by_diagonal], b[by_diagonal]
    starts = np.concatenate([[True], (np.diff(a) != 1) | (np.diff(b) != 1)])
    place = np.arange(len(a)) - np.maximum.accumulate(np.where(starts, np.arange(len(a)), 0))
    kept = (place % STEP == 0) | np.append(starts[1:], True)
    return list(zip(a[kept].tolist(), b[kept].tolist()))


def word_path(x: list[int], y: list[int], whole: bool) -> list[tuple[int, int, bool]]:
    """Steps (words of x passed, words of y passed, equal) of the best alignment:
    of all words, or else of the beginnings that agree best."""
    rows, best = [list(range(0, -len(y) - 1, -1))], (0, 0, 0)
    for i, word in enumerate(x, 1):
        last, row, left = rows[-1], [-i], -i
        for j, other in enumerate(y):
            left = max(last[j] + (1 if word == other else -1), last[j + 1] - 1, left - 1)
            row.append(left)
            if left > best[0]:
                best = (left, i, j + 1)
        rows.append(row)
    i, j = (len(x), len(y)) if whole else best[1:]
    steps = []
    while i or j:
        equal = bool(i and j) and x[i - 1] == y[j - 1]
        steps.append((i, j, equal))
        if i and j and rows[i][j] == rows[i - 1][j - 1] + (1 if equal else -1):
            i, j = i - 1, j - 1
        else:
            steps[-1] = (i, j, False)
            i, j = (i - 1, j) if i and rows[i][j] == rows[i - 1][j] - 1 else (i, j - 1)
    return steps[::-1]


def beyond(x: list[int], y: list[int]) -> list[tuple[int, int, bool]]:
    """Steps by which an alignment goes on into x and y."""
    steps, i, j = [], 0, 0
    while more := word_path(x[i:i + REACH], y[j:j + REACH], False):
        steps += [(i + a, j + b, equal) for a, b, equal in more]
        i, j = steps[-1][:2]
    return steps


def aligned(chain: list[tuple[int, int]], x: list[int], y: list[int]) -> list[tuple[int, int, bool]]:
    """Steps (end in x, end in y, equal) of a chain's alignment, word by word."""
    (a, b), steps = chain[0], []
    before = beyond(x[:a][::-1], y[:b][::-1])
    # seen from the front, a step ends where the one after it began
    for (i, j, equal), (k, m, _) in zip(before[::-1], [*before[-2::-1], (0, 0, True)]):
        steps.append((a - k, b - m, equal))
    for c, d in [*chain[1:], (chain[-1][0] + ANCHOR, chain[-1][1] + ANCHOR)]:
        if c - a == d - b:
            steps += [(a + k + 1, b + k + 1, x[a + k] == y[b + k]) for k in range(c - a)]
        else:
            steps += [(a + i, b + j, equal) for i, j, equal in word_path(x[a:c], y[b:d], True)]
        a, b = c, d
    return steps + [(a + i, b + j, equal) for i, j, equal in beyond(x[a:], y[b:])]


def alike(steps: list[tuple[int, int, bool]]) -> Iterator[tuple[int, int, int]]:
    """(start in x, end in x, start in y) of the longest stretches of an
    alignment that are long enough and agree well enough."""
    todo = [steps]
    while todo:
        steps = todo.pop()
        if len(steps) < MIN_WORDS:
            continue
        level = np.concatenate([[0.0], np.cumsum([equal - SIMILAR for _, _, equal in steps])])
        # the longest stretch over which the level does not fall: the lowest level so far against the highest to come
        lowest, highest = np.minimum.accumulate(level), np.maximum.accumulate(level[::-1])[::-1]
        ends = np.searchsorted(-highest, -(lowest - 1e-9), side="right") - 1
        first = int(np.argmax(ends - np.arange(len(level))))
        last = int(ends[first])
        while first < last and not steps[first][2]:
            first += 1
        while first < last and not steps[last - 1][2]:
            last -= 1
        if last - first < MIN_WORDS:
            continue
        if steps[last - 1][0] - steps[first][0] + 1 >= MIN_WORDS:
            yield steps[first][0] - 1, steps[last - 1][0], steps[first][1] - 1
        todo += [steps[:first], steps[last:]]


def compare(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int]]:
    """(start in x, end in x, start in y) of the passages that two documents share."""
    found: list[tuple[int, int, int]] = []
    if min(len(x), len(y)) < MIN_WORDS * SIMILAR:
        return found
    here, there = x.tolist(), y.tolist()
    for chain in sorted(chains(anchors(x, y)), key=lambda c: c[0][0] - c[-1][0]):
        if not any(start <= chain[0][0] and chain[-1][0] < end for start, end, _ in found):
            found += alike(aligned(chain, here, there))
    found.sort(key=lambda p: p[0] - p[1])
    return [p for i, p in enumerate(found) if not any(q[0] <= p[0] and p[1] <= q[1] for q in found[:i])]


PASSAGE = StructType([StructField(n, LongType()) for n in ("start", "end", "source_id", "source_start")])


def shared_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, passages) of every document with an id.

    A passage has its first word and end in the document, an earlier
    document that holds it too, and its first word there. Passages have 50
    words or more and agree to 75 %. Null, empty and short texts have none.
    Rows that share an id are one document.
    """
    texts = batches.bound(docs).select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    # each key's documents in order: the first one is known without a second shuffle, and no group is held in memory
    in_order = Window.partitionBy("key").orderBy("doc_id")
    met = stored(keys(texts).withColumns({"source_id": F.first("doc_id").over(in_order), "next": F.lead("doc_id").over(in_order)})
                            .where("source_id < doc_id OR doc_id < next").drop("next"), "shared-keys")
    pairs = (met.where("source_id < doc_id").groupBy("doc_id", "source_id").agg(F.count(F.lit(1)).alias("leads"))
                .where(F.col("leads") >= LEADS).select("doc_id", "source_id"))
    found = materialize(_compared(texts, pairs))
    spans = found.groupBy("doc_id").agg(F.flatten(F.collect_list("passages")).alias("passages"))
    explained = F.exists("passages", lambda p: (p["start"] <= F.col("at")) & (F.col("at") < p["end"]))
    seeds = met.where("key % 2 = 0").join(spans, "doc_id", "left").select(
        "key", "doc_id", "at", (~F.coalesce(explained, F.lit(False))).alias("open"))
    further = materialize(further_pairs(seeds).join(pairs, ["doc_id", "source_id"], "left_anti"))
    found = found.unionByName(_compared(texts, further)).groupBy("doc_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("passages")))).alias("passages"))
    return texts.select("doc_id").distinct().join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("passages", F.array().cast(ArrayType(PASSAGE))).alias("passages"))


def _compared(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """(doc_id, passages) of each pair (doc_id, source_id) of documents that shares passages."""
    words = batches.with_column(texts, StructField("words", BinaryType()), lambda: lambda batch: pa.array(
        [c for g in batches.by_length(batches.texts(batch, "text"), 500_000) for c in coded(g)], pa.binary())).select("doc_id", "words")
    sources = words.select(F.col("doc_id").alias("source_id"), F.col("words").alias("source_words"))
    candidates = pairs.join(sources, "source_id").join(words, "doc_id")

    def link(batch: pa.RecordBatch) -> pa.Array:
        rows = []
        for own, source, other in zip(*(batch.column(n).to_pylist() for n in ("words", "source_id", "source_words")), strict=True):
            found = compare(np.frombuffer(own, np.uint16), np.frombuffer(other, np.uint16))
            rows.append([{"start": a, "end": b, "source_id": source, "source_start": c} for a, b, c in found])
        return pa.array(rows, pa.list_(pa.struct([(f.name, pa.int64()) for f in PASSAGE.fields])))

    return (batches.with_column(candidates, StructField("passages", ArrayType(PASSAGE)), lambda: link)
                   .where(F.size("passages") > 0).select("doc_id", "passages"))


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """The passages that each document shares with earlier ones."""
    found = shared_passages(spark.read.parquet(table_path(tables, "documents")))
    return found.select("doc_id", F.size("passages").cast("long").alias("n_passages"),
                        F.array_distinct("passages.source_id").alias("source_ids"), "passages")
