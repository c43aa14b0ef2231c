import os

import pytest

from tagwave.llm import mixing
from tagwave.sources.tables import table_path


def targets(sizes, share=1.5, most=2, weights=(5, 2, 1)):
    """Share by weight again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, full, out = share * sum(sizes.values()), set(), {}
    while True:
        open_ = [s for s in names if s not in full]
        total = sum(weight[s] for s in open_)
        out |= {s: left * weight[s] / total for s in open_}
        over = [s for s in open_ if out[s] > most * sizes[s]]
        if not over:
            return out
        for s in over:
            full.add(s)
            out[s] = most * sizes[s]
            left -= out[s]


def check(rows, biggest):
    sizes, taken, target = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert target == pytest.approx(targets(sizes))
    for s in sizes:
        assert abs(taken[s] - target[s]) <= biggest


def test_targets_and_sample(spark):
    docs = spark.read.parquet(table_path(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents"))
    sized = docs.selectExpr("doc_id", "source", "n_chars as size")
    rows = mixing.mix(sized).collect()
    assert len(rows) == docs.count()
    check(rows, max(r.size for r in rows))
    again = mixing.mix(sized.repartition(7)).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in rows)


def test_null_sources_empty_documents_and_repeated_rows(spark):
    rows = [(i, s, 10) for i in range(60) for s in (None, "a", "é", "b")] + [(1, None, 0), (2, "none", None), (3, "a", 10)]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, source string, size int, target int")
    found = mixing.mix(docs).collect()
    assert len(found) == len(rows)
    check(found, 20)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_equal_chances_within_a_source(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "if(id % 4 = 0, 'a', 'b') as source", "1 as size")
    copies = {r.doc_id: r.copies for r in mixing.mix(docs).collect()}
    rest = [copies[i] for i in range(4000) if i % 4]
    low, high = rest[:1500], rest[1500:]
    assert abs(sum(low) / len(low) - sum(high) / len(high)) < 0.06


def test_rows_that_share_an_id_give_the_same_mix_in_any_order(spark):
    rows = [(i % 40, "ab"[i % 2], 1 + i * 7 % 50) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixes = [sorted(tuple(r) for r in mixing.mix(docs.repartition(n, "size")).collect()) for n in (1, 7)]
    assert mixes[0] == mixes[1]
