import os
import random

from tagwave.llm import suffix_dedup
from tagwave.sources.tables import table_path
from tests.llm import brute


def removed(docs):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
            for r in suffix_dedup.remove_repeats(docs).collect()}


def test_documents_lose_what_earlier_ones_hold(spark):
    docs = spark.read.parquet(table_path(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents"))
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert removed(docs.repartition(5)) == brute.repeated_bytes(rows)


def test_odd_texts(spark):
    rnd = random.Random(4)
    passages = ["".join(rnd.choice("ab é\0") for _ in range(n)) for n in (49, 50, 51, 75, 130, 400)]
    rows = [(1, None), (2, ""), (3, "x" * 49), (4, "x" * 50), (5, "x" * 700), (6, "x" * 49 + "y")]
    rows += [(10 + i, "".join(rnd.choice(["", "q", "é", "--"]) + rnd.choice(passages)[rnd.randrange(9):]
                              for _ in range(rnd.randrange(1, 7)))) for i in range(150)]
    rnd.shuffle(rows)
    docs = spark.createDataFrame([(k, t, 0) for k, t in rows], "doc_id long, text string, n_bytes int").repartition(7)
    assert removed(docs) == brute.repeated_bytes(rows)


def test_empty_tables_and_copies_of_a_row(spark):
    docs = spark.createDataFrame([(1, "z" * 90), (1, "z" * 90), (None, "y" * 60)], "doc_id long, text string")
    assert removed(docs.limit(0)) == {}
    assert {v[1] for v in removed(docs).values()} == {0}
