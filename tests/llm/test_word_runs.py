import hashlib
import os
import random

import numpy as np

from tagwave.llm import word_runs as wr
from tagwave.sources.tables import table_path
from tests.llm import brute


def runs_of(words):
    """All runs by comparing the words one by one for every period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        equal = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, same in enumerate(equal):
            if not same:
                length = i - start + period
                if i > start and length >= max(12, 2 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def expected_row(text):
    words = brute.WORD.findall(text or "")
    runs = runs_of(words)
    best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    rest = " ".join(w for i, w in enumerate(words) if i not in gone)
    listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
    return (len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(rest.encode()).hexdigest())


def test_random_periodic_sequences():
    rng = random.Random(1)
    texts = []
    for _ in range(400):
        words = [rng.randrange(1, rng.choice([2, 3, 4, 40])) for _ in range(rng.randrange(150))]
        period = rng.randrange(1, 40)
        for i in range(len(words) // 3 + period, len(words)):
            words[i] = words[i - period]
        texts.append(words)
    found = wr.find_runs([np.array(t, dtype=np.int64) for t in texts])
    assert [[tuple(r) for r in runs.tolist()] for runs in found] == [runs_of(t) for t in texts]


def test_small_groups_of_pairs_change_nothing(monkeypatch):
    texts = [np.array(([1, 2, 1, 2, 3] * 30)[:n], dtype=np.int64) for n in (150, 13, 11, 0, 90)]
    whole = wr.find_runs(texts)
    monkeypatch.setattr(wr, "PAIRS", 3)
    assert all((a == b).all() for a, b in zip(whole, wr.find_runs(texts), strict=True))


def test_documents(spark):
    docs = spark.read.parquet(table_path(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents"))
    odd = [(-1, None), (-2, ""), (-3, " \t\n"), (-4, "a " * 500), (-5, "x y z " * 9 + "tail"), (-6, "é\x0bü " * 6),
           (-7, ("one two three " * 5 + "end ") * 4)]
    docs = docs.select("doc_id", "text").where("length(text) < 6000").unionByName(
        spark.createDataFrame(odd, "doc_id long, text string"))
    expected = {r.doc_id: expected_row(r.text) for r in docs.collect()}
    assert {r.doc_id: tuple(r)[1:] for r in wr.summarize(docs.repartition(3)).collect()} == expected


def test_repeated_rows_clashing_columns_and_empty_tables(spark):
    rows = [(1, "go on " * 9, "x", 1), (1, "go on " * 9, "x", 1), (None, "once", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repetition string, start int")
    found = wr.periodic_runs(docs)
    assert found.columns == ["doc_id", "text", "start", "repetition"]
    assert sorted(r.repetition.collapsed for r in found.collect()) == ["go on", "go on", "once"]
    assert wr.summarize(docs).count() == 3 and wr.summarize(docs.limit(0)).count() == 0
