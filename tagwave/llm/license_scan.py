"""License scans: which passages of a text state a license.

Fixed phrases are found word by word. Longer notices vary in wording, so they
are found as sets of words: a template matches a block of text that holds at
least a given share of its different words. For a template of m words, the
blocks of a text are the stretches of 2m words that start at every m-th word,
so that any m neighbouring words lie in one block.

All blocks that match are found, though few are compared. The words of all
templates have one common order, the rarest of the corpus first. A block that
misses the first words of a template in this order can no longer hold enough
of it, so only blocks around such a word are looked at, and of these only the
ones whose number and order of known words leave room for enough common ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from tagwave.llm import batches
from tagwave.sources.tables import table_path

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: (label, notice); a label may have several notices.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
            "to this work"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("reserved", "No part of this publication may be reproduced, stored or transmitted in any form or by any means "
                 "without the prior written permission of the publisher"),
)
#: Share of a template's different words that a block must hold.
CONTAINED = 0.8

#: Letters and digits of ASCII in lower case and all bytes of other characters as they are, the rest as blanks.
_WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())


def words_in(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or b"").translate(_WORD_BYTES).split()


class Template:
    """A notice as a set of words, given by their places in the common order."""

    def __init__(self, label: str, words: Sequence[bytes], order: Mapping[bytes, int], share: float):
        self.label, self.length = label, len(words)
        self.words = sorted({order[w] for w in words})
        self.places = {w: i for i, w in enumerate(self.words)}
        self.needed = max(1, math.ceil(share * len(self.words) - 1e-9))

    @property
    def prefix(self) -> list[int]:
        """Words of which every matching block holds at least one."""
        return self.words[:len(self.words) - self.needed + 1]

    def common(self, held: Sequence[int]) -> int:
        """How many of its words are among those of a block, or 0 where they can't be enough.
        ``held`` is in the common order."""
        if len(held) < self.needed:
            return 0
        for j, word in enumerate(held):
            if word in self.places:
                if min(len(self.words) - self.places[word], len(held) - j) < self.needed:
                    return 0
                break
        return sum(word in self.places for word in held)


class Scanner:
    """Finds phrases and templates in the words of one text."""

    def __init__(self, phrases: Mapping[str, str], templates: Sequence[tuple[str, str]], seen: Mapping[bytes, int],
                 share: float):
        cut = [(label, words_in(text.encode())) for label, text in templates]
        known = {w for _, words in cut for w in words}
        self.order = {w: i for i, w in enumerate(sorted(known, key=lambda w: (seen.get(w, 0), w)))}
        self.templates = [Template(label, words, self.order, share) for label, words in cut if words]
        self.phrases: dict[bytes, list[tuple[str, list[bytes]]]] = {}
        for phrase, label in phrases.items():
            words = words_in(phrase.encode())
            self.phrases.setdefault(words[0], []).append((label, words))
        by_word = {i: w for w, i in self.order.items()}
        self.holders: dict[bytes, list[int]] = {}
        for k, template in enumerate(self.templates):
            for word in template.prefix:
                self.holders.setdefault(by_word[word], []).append(k)
        self.telling = set(self.phrases) | set(self.holders)

    def scan(self, text: bytes | None) -> dict:
        words = words_in(text)
        phrases, near = [], set()
        for i, word in enumerate(words):
            if word in self.telling:
                phrases += [{"label": label, "word": i} for label, phrase in self.phrases.get(word, ())
                            if words[i:i + len(phrase)] == phrase]
                for k in self.holders.get(word, ()):
                    block = i // self.templates[k].length
                    near.update({(k, block), (k, max(block - 1, 0))})
        notices = []
        for k, block in sorted(near):
            template = self.templates[k]
            first = block * template.length
            inside = words[first:first + 2 * template.length]
            common = template.common(sorted({self.order[w] for w in inside if w in self.order}))
            if common >= template.needed:
                notices.append({"label": template.label, "word": first, "n_words": len(inside),
                                "share": common / len(template.words)})
        return {"n_words": len(words), "phrases": phrases, "notices": notices}


_PHRASE = StructType([StructField("label", StringType()), StructField("word", LongType())])
_NOTICE = StructType([*_PHRASE.fields, StructField("n_words", LongType()), StructField("share", DoubleType())])
FOUND = StructType([StructField("n_words", LongType()), StructField("phrases", ArrayType(_PHRASE)),
                    StructField("notices", ArrayType(_NOTICE))])
_ARROW = pa.struct([
    ("n_words", pa.int64()), ("phrases", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
    ("notices", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("n_words", pa.int64()),
                                    ("share", pa.float64())])))])


def occurrences(texts: DataFrame, known: set[bytes]) -> dict[bytes, int]:
    """How often each of the known words stands in all texts."""
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            seen = Counter()
            for text in part.column(0):
                seen.update(filter(known.__contains__, words_in(text.as_py())))
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())],
                                             names=["word", "n"])

    rows = batches.bound(texts).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in rows.collect()}


def find_licenses(docs: DataFrame, text: str = "text", out: str = "licenses", phrases: Mapping[str, str] = PHRASES,
                  templates: Sequence[tuple[str, str]] = TEMPLATES, share: float = CONTAINED) -> DataFrame:
    """``docs`` with the struct ``out``: the number of words, every place of a
    phrase (``phrases``: label, word) and every block that holds ``share`` of a
    template (``notices``: label, first word, n_words, share held).

    Words are numbered from 0. A null text is empty and holds nothing. Rows
    are scanned one by one, repeated ones too; an existing column ``out`` is
    replaced. The driver receives one number for each word of the templates.
    """
    texts = docs.select(F.col(text).cast("binary").alias("text"))
    known = {w for _, notice in templates for w in words_in(notice.encode())}
    scanner = Scanner(phrases, templates, occurrences(texts, known), share)
    raw = "_bytes_of_" + text

    def run(batch: pa.RecordBatch) -> pa.Array:
        return pa.array([scanner.scan(t.as_py()) for t in batch.column(raw)], _ARROW)

    return batches.with_column(docs.withColumn(raw, F.col(text).cast("binary")), StructField(out, FOUND),
                               lambda: run).drop(raw)


def summarize(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, places of phrases (n_base,
    first_word, last_word; the last two null without any), the labels of
    phrases (base_labels) and of phrases and templates (labels), each
    different, sorted and joined by commas, and score: 1 with a phrase, else
    the largest share of a template in one block, 0 without a match."""
    found = find_licenses(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")))
    phrases, notices = F.col("licenses.phrases"), F.col("licenses.notices")

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "licenses.n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["word"]).alias("first_word"), F.array_max(phrases["word"]).alias("last_word"),
        joined(phrases["label"]).alias("base_labels"),
        joined(F.concat(phrases["label"], notices["label"])).alias("labels"),
        F.when(F.size(phrases) > 0, 1.0).otherwise(F.coalesce(F.array_max(notices["share"]), F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License statements of every document."""
    return summarize(spark.read.parquet(table_path(tables, "documents")))
