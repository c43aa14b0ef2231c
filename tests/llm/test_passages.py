import os
import random

import numpy as np

from tagwave.llm import passages
from tagwave.session import stored

RND = random.Random(8)
VOCABULARY = [f"w{i}" for i in range(3000)]


def prose(n):
    return [RND.choice(VOCABULARY) for _ in range(n)]


def edited(words, every):
    """Replaces, drops or doubles one word in ``every``."""
    out = []
    for i, w in enumerate(words):
        out += [[w], ["new"], [], [w, w]][0 if i % every else RND.randrange(1, 4)]
    return out


def test_chains_follow_the_diagonal_over_gaps():
    matches = [(i, i + 40) for i in range(0, 60, 4)] + [(i, i + 43) for i in range(64, 120, 4)] + [(10, 900), (30, 5)]
    longest = max(passages.chains(matches), key=len)
    assert longest == sorted(set(matches) - {(10, 900), (30, 5)})


def test_fuzzy_passages_are_found_and_clean_documents_are_not(spark):
    passage = prose(120)
    rows = [(1, prose(80) + passage + prose(50)), (2, prose(200)), (3, prose(10) + edited(passage, 25) + prose(70)),
            (4, passage), (5, prose(60) + passage[:30] + prose(60))]
    rows = [(k, " ".join(w), None) for k, w in rows] + [(6, None, None), (7, "", None), (8, "few words", None), (4, " ".join(passage), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, passages string")
    found = {r.doc_id: r.passages for r in passages.shared_passages(docs).collect()}
    assert sorted(found) == list(range(1, 9))
    assert {k for k, v in found.items() if v} == {3, 4}
    assert {p.source_id for p in found[3] + found[4]} == {1}
    assert sum(p.end - p.start for p in found[4]) > 100
    assert passages.shared_passages(docs.limit(0)).count() == 0


def test_passages_are_found_though_earlier_documents_hold_excerpts(spark):
    passage = prose(100)
    halves = prose(30) + passage[4:52] + prose(30), prose(30) + passage[48:96] + prose(30)
    rows = [(1, prose(40) + passage[30:70] + prose(40)), (2, prose(50) + passage + prose(20)), (3, prose(10) + passage + prose(60)),
            (4, halves[0]), (5, halves[1])]
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in rows], "doc_id long, text string")
    found = {r.doc_id: [tuple(p) for p in r.passages] for r in passages.shared_passages(docs).collect()}
    assert found == {1: [], 2: [], 3: [(10, 110, 2, 50)], 4: [], 5: []}


def test_words_are_aligned_one_by_one():
    def compared(*documents):
        return passages.compare(*(np.frombuffer(c, np.uint16) for c in passages.coded([" ".join(d) for d in documents])))

    for _ in range(20):
        passage = prose(120)
        for every, change in ((20, lambda w: [w, "new"]), (20, lambda w: []), (10, lambda w: ["new"])):
            changed = [v for i, w in enumerate(passage) for v in (change(w) if i % every == every // 2 else [w])]
            assert compared(prose(70) + changed + prose(40), prose(30) + passage + prose(90)) == [(70, 70 + len(changed), 30)]
        for length in (49, 50, 51):
            found = compared(["a", *passage[:length], "b"], ["c", *passage[:length], "d"])
            assert found == ([(1, 1 + length, 1)] if length >= 50 else [])


def test_passages_are_found_though_earlier_documents_hold_all_their_parts(spark):
    passage = prose(100)
    parts = [(k, prose(30) + passage[at:at + 40] + prose(30)) for k, at in enumerate(range(0, 70, 10))]
    for copies in (1, passages.CROWD + 4):      # parts that few documents hold, and parts that very many do
        rows = [(k * 100 + n, prose(9) + words + prose(9)) for k, words in parts for n in range(copies)]
        rows += [(1000, prose(50) + passage + prose(20)), (1001, prose(10) + passage + prose(60))]
        docs = spark.createDataFrame([(k, " ".join(w)) for k, w in rows], "doc_id long, text string")
        found = {r.doc_id: [tuple(p) for p in r.passages] for r in passages.shared_passages(docs).collect()}
        assert found[1001] == [(10, 110, 1000, 50)]


def test_stored_keys_take_less_room_than_rows(spark):
    rows = spark.range(100_000).selectExpr("id div 3 AS key", "id AS doc_id", "id % 90 AS at")
    kept = stored(rows, "test-keys")
    assert kept.columns == rows.columns and kept.exceptAll(rows).isEmpty() and kept.count() == 100_000
    assert sum(os.path.getsize(f.removeprefix("file://")) for f in kept.inputFiles()) < 100_000 * 3 * 8 / 2
