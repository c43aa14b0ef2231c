import os

from tagwave.llm import hamming
from tagwave.sources.tables import table_path


def all_pairs(queries, codes, k):
    out = set()
    for q, code in queries:
        near = sorted((((code ^ c) & (2**64 - 1)).bit_count(), v) for v, c in codes if v != q)[:k]
        out |= {(q, i + 1, v, d) for i, (d, v) in enumerate(near)}
    return out


def test_search_equals_comparison_with_all_codes(spark):
    vectors = spark.read.parquet(table_path(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "embeddings"))
    codes = hamming.encode(vectors).cache()
    queries = codes.where("vec_id % 100 = 0")
    found = {tuple(r) for r in hamming.search(queries, codes).collect()}
    assert found == all_pairs(set(map(tuple, queries.collect())), set(map(tuple, codes.collect())), 10)


def test_ties_copies_and_odd_rows(spark):
    rows = [(i, 7) for i in range(50)] + [(100 + i, (1 << i) - 1) for i in range(64)] + [(3, 7), (200, -1)]
    codes = spark.createDataFrame(rows, "vec_id long, code long")
    queries = codes.where("vec_id in (3, 100, 200)")
    found = {tuple(r) for r in hamming.search(queries, codes, 5).collect()}
    assert found == all_pairs({r for r in rows if r[0] in (3, 100, 200)}, set(rows), 5)
    assert hamming.search(queries, codes.limit(0)).count() == hamming.search(queries.limit(0), codes).count() == 0
    odd = spark.createDataFrame([(1, None), (2, [None, 1.0]), (None, [1.0]), (4, []), (5, [1.0, 2.0])],
                                "vec_id long, embedding array<float>")
    assert {r.vec_id for r in hamming.encode(odd).collect()} == {4, 5}
