"""Near-duplicate documents by SuperMinHash signatures.

Two documents are linked when their sets of word sequences overlap by at
least a given share. Each element of a set walks through the places of the
signature in an order of its own and offers its step number plus a random
fraction; a place keeps the smallest offer. No element can win after every
place holds an offer of an earlier step, so long documents stop after the
first step.

Signatures are cut into bands; documents that agree on a band are compared
on their full sets, always against a few pivots of the band's documents and
never all with all. Verified links are contracted to components, and a band
whose documents already belong together is settled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwave.llm import batches
from tagwave.llm.words import mixed, sequences, words_of
from tagwave.operators.graph import connected_components
from tagwave.session import materialize
from tagwave.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
#: Bands and places in each: two sets with 75 % overlap miss each other once in 200,000 times.
BANDS, ROWS = 32, 4
PLACES = BANDS * ROWS
#: Two bits of every place go into a pocket sketch of four 64-bit numbers. Sets with 75 % overlap differ in
#: 24 of its 128 places on average, and in more than 46 once in a million times.
POCKET, MOST_DIFFERENT = 4, 46
#: From this many documents on in one of their bands, documents are compared by parities first.
CROWD = 16
#: Bits of a set's parities.
PARITIES = 1024
_FRACTION = np.uint64(48)
_UNSET = np.uint64(2**64 - 1)


def shingle_sets(texts: list[str], length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(document, element) of every text's set, by document: different
    sequences of ``length`` words with A-Z taken as a-z, as 48-bit hashes."""
    doc, hashes = sequences(words_of(texts, lower=True), length)
    keys = np.sort((doc.astype(np.uint64) << _FRACTION) | (hashes >> np.uint64(16)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return (keys >> _FRACTION).astype(np.int64), keys & np.uint64((1 << 48) - 1)


def signatures(doc: np.ndarray, elements: np.ndarray, count: int) -> np.ndarray:
    """SuperMinHash signatures of ``count`` sets; places of empty sets stay unset."""
    best = np.full(count * PLACES, _UNSET, dtype=np.uint64)
    order = None
    for step in range(PLACES):
        draw = mixed(elements * np.uint64(PLACES) + np.uint64(step + 1))
        swap = step + ((draw >> _FRACTION) * np.uint64(PLACES - step) >> np.uint64(16)).astype(np.int64)
        if step == 0:
            first_swap = place = swap
        else:
            if order is None:           # the walk so far of the elements that still take part
                order = np.tile(np.arange(PLACES, dtype=np.uint8), (len(elements), 1))
                rows = np.arange(len(elements))
                order[rows, first_swap], order[:, 0] = 0, first_swap
            place = order[rows, swap].astype(np.int64)
            order[rows, swap] = order[:, step]
            order[:, step] = place
        offer = (np.uint64(step) << _FRACTION) | (draw & np.uint64((1 << 48) - 1))
        np.minimum.at(best, doc * PLACES + place, offer)
        unfinished = (best.reshape(count, PLACES) == _UNSET).any(axis=1)[doc]
        if not unfinished.any():
            break
        if not unfinished.all():
            doc, elements = doc[unfinished], elements[unfinished]
            if order is None:
                first_swap = first_swap[unfinished]
            else:
                order, rows = order[unfinished], np.arange(len(doc))
    return best.reshape(count, PLACES)


def pockets(places: np.ndarray) -> np.ndarray:
    """The pocket sketches of signatures."""
    bits = (mixed(places) & np.uint64(3)).reshape(len(places), POCKET, -1)
    return (bits << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)


def different(a: str, b: str) -> Column:
    """In how many places the pocket sketches of two columns differ."""
    marks = F.lit(0x5555555555555555)
    total = F.lit(0)
    for k in range(POCKET):
        changed = F.col(a)[k].bitwiseXOR(F.col(b)[k])
        total = total + F.bit_count(changed.bitwiseOR(F.shiftrightunsigned(changed, 1)).bitwiseAND(marks))
    return total


def sketch(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, set_id, bands, pocket) of every document.

    ``set_id`` is equal for equal sets; ``bands`` has a number for each band
    of the signature. A document without words has neither.
    """
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            ids, done = batch.column(0), 0
            for group in batches.by_length(batches.texts(batch, "text"), 500_000):
                doc, elements = shingle_sets(group)
                sizes = np.bincount(doc, minlength=len(group))
                sums = np.zeros((2, len(group)), dtype=np.uint64)
                for k in range(2):
                    np.add.at(sums[k], doc, mixed(elements + np.uint64(k << 50)))
                bands = np.zeros((len(group), BANDS), dtype=np.uint64)
                places = signatures(doc, elements, len(group))
                for r, values in enumerate(np.moveaxis(places.reshape(-1, BANDS, ROWS), 2, 0)):
                    bands += mixed(values + np.uint64(r))
                bands = mixed(bands + np.arange(BANDS, dtype=np.uint64))
                empty = sizes == 0
                set_ids = [None if e else f"{a:x}-{b:x}" for a, b, e in zip(*sums.tolist(), empty.tolist(), strict=True)]
                lists = batches.list_array(bands[~empty].reshape(-1).view(np.int64), np.where(empty, 0, BANDS))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(done, len(group)), pa.array(sizes.astype(np.int64)), pa.array(set_ids, pa.string()),
                     lists, batches.list_array(pockets(places).reshape(-1).view(np.int64), np.full(len(group), POCKET))],
                    names=["doc_id", "n_shingles", "set_id", "bands", "pocket"])
                done += len(group)

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id bigint, n_shingles bigint, set_id string, bands array<bigint>, pocket array<bigint>")


def parities(doc: np.ndarray, elements: np.ndarray, count: int) -> np.ndarray:
    """For each set, whether an odd number of its elements falls on each of
    PARITIES bits. Two sets differ in at least as many elements as bits."""
    bit = (mixed(elements) % np.uint64(PARITIES)).astype(np.int64)
    odd = np.bincount(doc * PARITIES + bit, minlength=count * PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def apart(a: Column, b: Column) -> Column:
    """The least number of elements in which two sets differ, from their parities."""
    return reduce(add, (F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(PARITIES // 64)))


def full_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, elements, parities) of documents (doc_id, text), for exact comparison."""
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            done = 0
            for group in batches.by_length(batches.texts(batch, "text"), 500_000):
                doc, elements = shingle_sets(group)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(group)),
                     batches.list_array(elements.view(np.int64), np.bincount(doc, minlength=len(group))),
                     batches.list_array(parities(doc, elements, len(group)), np.full(len(group), PARITIES // 64))],
                    names=["doc_id", "elements", "parities"])
                done += len(group)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, elements array<bigint>, parities array<bigint>")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    ``component_id`` is the smallest doc_id that can be reached over links,
    the document itself included. Documents without words are linked with
    nothing. Rows that repeat a key are one document each, in one component
    if their texts are similar; a null key is never the smallest. Columns
    other than key and text are ignored.
    """
    texts = batches.bound(docs).select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = materialize(sketch(texts))
    # documents with equal sets are one class, which its smallest id stands for
    classes = materialize(sketches.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"),
        F.first("pocket").alias("pocket")))
    banded = classes.where("doc_id is not null").select(
        "doc_id", "n", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    together = materialize(banded.join(shared, "band"))
    # documents that meet the most others come first: an original before its altered copies
    order = together.groupBy("doc_id").agg((-F.sum("members")).alias("met")).select(
        "doc_id", F.struct("met", "doc_id").alias("place"))
    involved = together.select("doc_id").distinct()
    # a repeated id may carry several texts; the class of its smallest set stands for it
    sets = materialize(full_sets(texts.join(involved, "doc_id")).dropDuplicates(["doc_id"]))
    crowded = together.where(F.col("members") >= CROWD).select("doc_id").distinct()
    about = order.join(classes.select("doc_id", "pocket"), "doc_id").join(
        sets.select("doc_id", "parities").join(crowded, "doc_id"), "doc_id", "left")
    members = materialize(together.drop("members").join(about, "doc_id"))
    components = _verified_components(members, sets.drop("parities"))
    return (sketches.join(classes.select("set_id", F.col("doc_id").alias("class_id")), "set_id", "left")
                    .join(components.select(F.col("node").alias("class_id"), "cluster"), "class_id", "left")
                    .select("doc_id", "n_shingles", F.coalesce("cluster", "class_id", "doc_id").alias("component_id")))


def _verified_components(members: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, cluster) of every document that is linked with another one of its bands.

    Each turn compares a band's documents with its next pivots, more each
    time, and drops these: all their pairs are known. Bands whose
    documents are in one component need no further comparison. Pivots are
    taken by ``place``, so that one of them links most of a large group.
    """
    components, pivots = None, 1
    while True:
        ranked = members.withColumn("turn", F.row_number().over(Window.partitionBy("band").orderBy("place")))
        chosen = ranked.where(F.col("turn") <= pivots)
        known = "label" in members.columns
        # similar sets differ in a limited share of their elements; parities are null outside crowds
        near = (100 + SIMILAR_PERCENT) * apart(F.col("m.parities"), F.col("p.parities")) <= (
            100 - SIMILAR_PERCENT) * (F.col("m.n") + F.col("p.n"))
        pairs = (members.alias("m").join(chosen.alias("p"), "band")
                 .where("m.place > p.place" + (" and m.label != p.label" if known else ""))
                 .where(f"100 * least(m.n, p.n) >= {SIMILAR_PERCENT} * greatest(m.n, p.n)")
                 .where(F.coalesce(near, F.lit(True)))
                 .where(different("m.pocket", "p.pocket") <= MOST_DIFFERENT)
                 .select(F.col("p.doc_id").alias("tag_a"), F.col("m.doc_id").alias("tag_b")).distinct())
        one = pairs.join(sets.withColumnRenamed("elements", "of_b"), F.col("tag_b") == F.col("doc_id")).drop("doc_id")
        both = one.join(sets.withColumnRenamed("elements", "of_a"), F.col("tag_a") == F.col("doc_id"))
        common = F.size(F.array_intersect("of_a", "of_b"))
        similar = both.where(100 * common >= SIMILAR_PERCENT * (F.size("of_a") + F.size("of_b") - common))
        found = similar.select("tag_a", "tag_b")
        components = connected_components(found if components is None else found.unionByName(
            components.select(F.col("cluster").alias("tag_a"), F.col("node").alias("tag_b"))))
        labels = components.select(F.col("node").alias("doc_id"), F.col("cluster").alias("label"))
        rest = (ranked.where(F.col("turn") > pivots).select(
            "band", "doc_id", "n", "place", "pocket", "parities").join(labels, "doc_id", "left")
                      .withColumn("label", F.coalesce("label", "doc_id")))
        open_bands = rest.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where(
            "low != high").select("band")
        members = materialize(rest.join(open_bands, "band"))
        if members.isEmpty():
            return components
        pivots *= 8


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's group of near copies, and whether it is the one to keep."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return near_duplicate_groups(docs).withColumn("kept", F.col("doc_id") == F.col("component_id"))
