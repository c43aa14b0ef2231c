"""Quality rules on repetition inside a document.

The suffixes of a document's word sequence are sorted. Neighbours in that
order with a long common prefix are the two ends of a repeated passage, and
the longest common prefix of a suffix with either neighbour is the longest
passage at that place that stands elsewhere too. The union of these passages
says how much of a document is repetition.

Many documents are sorted at once: the document is the first key, so that a
suffix only meets those of its own document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tagwave.llm import batches
from tagwave.llm.words import SPACES, Words, mixed, words_of
from tagwave.sources.tables import table_path

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Highest percentage of words in three-word windows that occur again.
MAX_REPEAT_PERCENT = 50
#: Repeated passages count from this many words.
PASSAGE_WORDS = 10
#: Highest shares of a document's words in repeated passages, and in the longest of them.
MAX_COVERED, MAX_LONGEST = 0.5, 0.35


def suffix_order(words: Words) -> np.ndarray:
    """Places of all words in the order of the suffixes that start there, document by document.

    Words are ordered by their hashes. ``rank`` is the place in the order at
    which a suffix's group begins; groups that agree on their first words are
    split by the rank of what follows, and twice as many words count each time.
    """
    total = len(words.hashes)
    ends = np.repeat(np.cumsum(words.counts), words.counts)
    keys = mixed(words.hashes ^ mixed(words.doc.astype(np.uint64) + np.uint64(1)))
    rank, active, length = np.zeros(total, dtype=np.int64), np.arange(total), 0
    while len(active):
        if length:
            following = active + length
            inside = following < ends[active]
            keys = rank[active] * np.int64(total + 1) + np.where(inside, rank[np.where(inside, following, 0)] + 1, 0)
        order = np.argsort(keys, kind="stable")
        keys, active = keys[order], active[order]
        places, old = np.arange(len(active)), rank[active]
        starts_group = np.append(True, old[1:] != old[:-1])
        starts_run = np.append(True, keys[1:] != keys[:-1])
        group = np.maximum.accumulate(np.where(starts_group, places, 0))
        run = np.maximum.accumulate(np.where(starts_run, places, 0))
        rank[active] = old + run - group
        alone = starts_run & np.append(starts_run[1:], True)
        active, length = active[~alone], max(1, 2 * length)
    order = np.empty(total, dtype=np.int64)
    order[rank] = np.arange(total)
    return order


def repeats(words: Words, at_least: int) -> np.ndarray:
    """For each word, how many words from there on also stand elsewhere in its
    document: the longest common prefix with a neighbour in suffix order. Less
    than ``at_least`` is not measured and given as 0."""
    total = len(words.hashes)
    longest = np.zeros(total, dtype=np.int64)
    order = suffix_order(words)
    room = np.repeat(np.cumsum(words.counts), words.counts) - np.arange(total)
    sums = np.zeros(total + 1, dtype=np.uint64)
    np.cumsum(mixed(words.hashes) * _powers(total), out=sums[1:])
    backwards = _powers(total + 1)[::-1]

    def equal(a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether as many words from a on as from b on are the same."""
        return (sums[a + length] - sums[a]) * backwards[a] == (sums[b + length] - sums[b]) * backwards[b]

    a, b, doc = order[:-1], order[1:], words.doc
    fits = (doc[a] == doc[b]) & (np.minimum(room[a], room[b]) >= at_least)
    a, b = a[fits], b[fits]
    same = equal(a, b, np.full(len(a), at_least))
    a, b = a[same], b[same]
    low, high = np.full(len(a), at_least), np.minimum(room[a], room[b])
    while (low < high).any():
        middle = (low + high + 1) // 2
        reached = equal(a, b, middle)
        low, high = np.where(reached, middle, low), np.where(reached, high, middle - 1)
    np.maximum.at(longest, a, low)
    np.maximum.at(longest, b, low)
    return longest


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(max(count - 1, 0), 0x9E3779B97F4A7C15, dtype=np.uint64)))[:count]


def covered(lengths: np.ndarray) -> np.ndarray:
    """Which words lie in the union of the passages that start at each word."""
    change = np.zeros(len(lengths) + 1, dtype=np.int64)
    starts = np.flatnonzero(lengths)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths[starts], -1)
    return np.cumsum(change[:-1]) > 0


def _measures(texts: list[str]) -> dict[str, np.ndarray]:
    words = words_of(texts)
    lengths, places = repeats(words, 3), words.doc
    long = np.where(lengths >= PASSAGE_WORDS, lengths, 0)
    longest = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(longest, places, long)
    spaces = [chr(c) for c in SPACES]
    lines = [[line for line in t.split("\n") if line.strip(" \t\x0b\x0c\r")] for t in texts]
    per_text = {
        "word_chars": [len(t) - sum(map(t.count, spaces)) for t in texts],
        "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
        "n_dup_lines": [len(x) - len(set(x)) for x in lines],
    }
    in_windows = covered(np.minimum(lengths, 3))
    return {"n_words": words.counts} | {k: np.array(v, dtype=np.int64) for k, v in per_text.items()} | {
        "n_repeat_words": np.bincount(places[in_windows], minlength=len(texts)),
        "n_passage_words": np.bincount(places[covered(long)], minlength=len(texts)), "longest_passage": longest}


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_passage_words",
            "longest_passage")


def measure(docs: DataFrame, text: str = "text", out: str = "measures") -> DataFrame:
    """``docs`` with the struct ``out`` of ``MEASURES`` of each text; an
    existing column of that name is replaced."""
    def run(batch: pa.RecordBatch) -> pa.Array:
        groups = [_measures(g) for g in batches.by_length(batches.texts(batch, text), 2_000_000)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.zeros(0, int), *(g[m] for g in groups)]), pa.int64()) for m in MEASURES],
            names=list(MEASURES))

    return batches.with_column(docs, StructField(out, StructType([StructField(m, LongType()) for m in MEASURES])),
                               lambda: run)


def fails_base(m: Column) -> Column:
    """Fewer than 50 words, or over half of them in three-word windows that occur again."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def repetitive(m: Column) -> Column:
    """Repeated passages cover over half of the text, or one of them over 35 %."""
    return (m["n_passage_words"] > MAX_COVERED * m["n_words"]) | (m["longest_passage"] > MAX_LONGEST * m["n_words"])


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures and verdict of every document: doc_id, the columns of
    ``MEASURES``, base_failed and kept.

    A document stays unless it fails the base rule or is repetitive. A null
    text has no words and fails. Rows are judged one by one, repeated ones
    too; columns other than key and text are ignored.
    """
    m = F.col("measures")
    return measure(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))).select(
        "doc_id", "measures.*", fails_base(m).alias("base_failed"), (~fails_base(m) & ~repetitive(m)).alias("kept"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Repetition measures of every document and whether to keep it."""
    return judge(spark.read.parquet(table_path(tables, "documents")))
