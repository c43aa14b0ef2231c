"""Periodic runs: stretches in which a text repeats the same words over and over.

A run is a longest stretch of words that repeats with some period at least
twice, such as a looping generator leaves behind. For every period p, places
that are multiples of p form a grid. A run of period p holds two neighbouring
grid places with equal words, so the run follows from how far the words agree
before and after such a pair. Over all periods these are only about n log n pairs.

How far words agree from two places on is answered without reading them all.
Only suffixes that start at a difference cover are sorted: places whose
remainders by 13 are 0, 1, 3 or 9. Any two places reach such a pair after at
most 12 equal steps. From there the answer is the smallest common prefix of
neighbours between the two in sorted order, which a sparse table knows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tagwave.llm import batches
from tagwave.sources.tables import table_path

#: A run has at least this many words, and at least two periods.
MIN_WORDS = 12
#: Every difference of two places modulo 13 is one of two members of the cover.
MODULUS, COVER = 13, (0, 1, 3, 9)
#: Bytes of text and pairs of places that a task looks at together.
GROUP_BYTES, PAIRS = 4 << 20, 1 << 20

_STEPS = np.array([[min((a - i) % MODULUS for a in COVER if (a + j) % MODULUS in COVER) for j in range(MODULUS)]
                   for i in range(MODULUS)])


class Extensions:
    """How many words agree from two places on. Every text in ``words`` ends
    with a number of its own, so that an answer never leaves a text."""

    def __init__(self, words: np.ndarray):
        self.words = words
        total = len(words)
        at = np.flatnonzero(np.isin(np.arange(total) % MODULUS, COVER))
        self.sample = np.full(total + MODULUS, len(at))              # place -> number of the sample
        self.sample[at] = np.arange(len(at))
        levels, order = self._sort(at)
        self.rank = levels[-1]
        self.smallest = [self._common(at[order[:-1]], at[order[1:]], levels)]
        while 2 << len(self.smallest) - 1 < len(at):
            below, width = self.smallest[-1], 1 << len(self.smallest) - 1
            self.smallest.append(np.minimum(below[:-width], below[width:]))

    def _sort(self, at: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Ranks of the samples by their first 13, 26, 52, ... words, until all differ, and their order."""
        padded = np.append(self.words, np.zeros(MODULUS, dtype=self.words.dtype)).astype(">u4")
        blocks = np.lib.stride_tricks.sliding_window_view(padded, MODULUS)[at]
        keys = np.ascontiguousarray(blocks).view(f"V{4 * MODULUS}").ravel()
        levels, width = [], MODULUS
        while True:
            order = np.argsort(keys, kind="stable")
            ranked = keys[order]
            rank = np.zeros(len(at) + 1, dtype=np.int64)             # the last one is that of places beyond the end
            rank[order] = np.cumsum(np.append(True, ranked[1:] != ranked[:-1]))
            levels.append(rank)
            if rank.max() == len(at):
                return levels, order
            following = self.sample[np.minimum(at + width, len(self.sample) - 1)]
            keys = rank[:-1] * np.int64(len(at) + 1) + rank[following]
            width *= 2

    def _common(self, a: np.ndarray, b: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common prefixes of pairs of samples, by halving steps over the ranks."""
        length = np.zeros(len(a), dtype=np.int64)
        for level in range(len(levels) - 1, -1, -1):
            rank = levels[level]
            same = rank[self.sample[a + length]] == rank[self.sample[b + length]]
            length[same] += MODULUS << level
        return length + self._compare(a + length, b + length, np.full(len(a), MODULUS))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words agree, read one by one, up to ``most``."""
        length, going = np.zeros(len(a), dtype=np.int64), np.arange(len(a))
        for step in range(MODULUS):
            going = going[most[going] > step]
            going = going[self.words[a[going] + step] == self.words[b[going] + step]]
            length[going] += 1
        return length

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For pairs of different places, how many words from there on are the same."""
        steps = _STEPS[a % MODULUS, (b - a) % MODULUS]
        length = self._compare(a, b, steps)
        far = np.flatnonzero(length == steps)
        x, y = (self.rank[self.sample[place[far] + steps[far]]] - 1 for place in (a, b))
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            here = level == k
            table = self.smallest[k]
            length[far[here]] += np.minimum(table[low[here]], table[high[here] - (1 << k)])
        return length


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The runs of each text, given as numbers of its words from 1 on: rows of
    start, length and period, in the order of start and period."""
    by_size = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in by_size], dtype=np.int64)
    used = int((sizes >= MIN_WORDS).sum())
    empty = np.zeros((0, 3), dtype=np.int64)
    if not used:
        return [empty] * len(texts)
    by_size, sizes = by_size[:used], sizes[:used]
    border = max(int(texts[i].max()) for i in by_size) + 1
    words = np.concatenate([[border], *(np.append(texts[i], border + 1 + k) for k, i in enumerate(by_size))])
    starts = 1 + np.append(0, np.cumsum(sizes + 1))
    total, after, before = len(words), Extensions(words), Extensions(words[::-1])

    def runs_at(places: np.ndarray, periods: np.ndarray) -> np.ndarray:
        back = before(total - places, total - places - periods)
        length = back + after(places, places + periods) + periods
        whole = length >= np.maximum(MIN_WORDS, 2 * periods)
        return np.stack([places - back, length, periods], axis=1)[whole]

    def shortest_period(runs: np.ndarray) -> np.ndarray:
        runs = runs[np.lexsort(runs.T[::-1])]
        return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))] if len(runs) else runs

    found, places, periods, held = empty, [], [], 0
    for period in range(1, int(sizes[0]) // 2 + 1):
        end = starts[np.searchsorted(-sizes, -2 * period, side="right")]      # of the texts that are long enough
        grid = words[period:end:period]
        equal = period * (1 + np.flatnonzero(grid[1:] == grid[:-1]))
        places.append(equal)
        periods.append(np.full(len(equal), period))
        held += len(equal)
        if held >= PAIRS or period == sizes[0] // 2:
            found = shortest_period(np.concatenate([found, runs_at(np.concatenate(places), np.concatenate(periods))]))
            places, periods, held = [], [], 0
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    edges = np.searchsorted(found[:, 0], starts)
    out = [empty] * len(texts)
    for k, i in enumerate(by_size):
        out[i] = found[edges[k]:edges[k + 1]] - [starts[k], 0, 0]
    return out


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by blanks, without those that repeat the first period of a run."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(compress(words, (np.cumsum(change[:-1]) == 0).tolist()))


def _groups(column: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of consecutive texts, in groups of about GROUP_BYTES."""
    group, held = [], 0
    for value in column:
        text = value.as_py() or b""
        group.append(text.split())                    # at ASCII white space
        held += len(text)
        if held >= GROUP_BYTES:
            yield group
            group, held = [], 0
    yield group


_RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
_FOUND = StructType([StructField("runs", ArrayType(_RUN)), StructField("collapsed", BinaryType())])


def _runs_and_rest(column: pa.Array) -> pa.Array:
    sizes, rows, rest = [0], [np.zeros((0, 3), dtype=np.int64)], []
    for group in _groups(column):
        known: dict[bytes, int] = {}
        numbered = [np.array([known.setdefault(w, len(known) + 1) for w in words], dtype=np.int64) for words in group]
        for words, runs in zip(group, find_runs(numbered), strict=True):
            sizes.append(len(runs))
            rows.append(runs)
            rest.append(collapse(words, runs))
    columns = np.concatenate(rows).T
    runs = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=_RUN.names)
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), runs), pa.array(rest, pa.binary())],
        names=_FOUND.names)


def periodic_runs(docs: DataFrame, text: str = "text", out: str = "repetition") -> DataFrame:
    """``docs`` with the struct ``out``: ``runs``, an array of (start, length,
    period) in words from 0, and ``collapsed``, the words of the text joined by
    blanks, each run cut to its first period.

    Words are what stands between ASCII white space. A null text has none. Rows
    are treated one by one, repeated ones too; an existing column ``out`` is
    replaced. A text has to fit into a task's memory several times.
    """
    raw = "_bytes_of_" + text
    found = batches.with_column(docs.withColumn(raw, F.col(text).cast("binary")), StructField(out, _FOUND),
                                lambda: lambda batch: _runs_and_rest(batch.column(raw))).drop(raw)
    return found.withColumn(out, F.struct(F.col(out)["runs"].alias("runs"),
                                          F.col(out)["collapsed"].cast("string").alias("collapsed")))


def summarize(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_runs, the longest run (start, length,
    period, exponent_milli, its length in thousandths of a period; the first of
    equally long ones; null without a run) and digests of the list of runs and
    of the collapsed text."""
    found = periodic_runs(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")))
    runs = F.col("repetition.runs")
    best = F.array_min(F.transform(runs, lambda r: F.struct((-r["length"]).alias("less"), r["start"], r["period"])))
    listed = F.array_join(F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("best", best).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), F.col("best.start").alias("start"),
        (-F.col("best.less")).alias("length"), F.col("best.period").alias("period"),
        F.floor(-1000 * F.col("best.less") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.when(F.size(runs) > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2(F.col("repetition.collapsed"), 256).alias("collapsed_sha256"))


def document_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Periodic runs of every document."""
    return summarize(spark.read.parquet(table_path(tables, "documents")))
