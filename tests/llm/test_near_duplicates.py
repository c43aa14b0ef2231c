import os
import random

import pytest

from tagwave.llm import near_duplicates
from tagwave.sources.tables import table_path
from tests.llm import brute


def groups(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}


def test_groups_equal_all_pairs_comparison(spark):
    docs = spark.read.parquet(table_path(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents"))
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == brute.near_groups(rows)


def test_odd_texts_and_chains_of_edits(spark):
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    text, rows = [rnd.choice(words) for _ in range(80)], []
    for doc in range(60, 100):              # each text is near the one before, not near the first
        rows.append((doc, " ".join(text)))
        text[rnd.randrange(80)] = rnd.choice(words)
    rows += [(1, None), (2, ""), (3, " \n\t"), (4, "Two words"), (5, "two WORDS"), (6, "É x"), (7, "é x"),
             (8, "a b c d e"), (9, "a b c d e a b c d e"), (10, "a\x0bb\x0cc d\re")]
    assert groups(spark, rows) == brute.near_groups(rows)


def test_a_crowd_just_below_the_threshold(spark):
    rnd = random.Random(8)
    original = [f"w{i}" for i in range(200)]
    rows = [(0, " ".join(original))]
    for doc in range(1, 90):                # made-up copies with so many edits that about half are still similar
        words = list(original)
        for place in rnd.sample(range(200), rnd.randrange(3, 9)):
            words[place] = f"x{doc}.{place}" if doc % 3 else "y"
        rows.append((doc, " ".join(words)))
    found, expected = groups(spark, rows), brute.near_groups(rows)
    assert found == expected and 20 < sum(c == 0 for _, c in expected.values()) < 80


@pytest.mark.parametrize("rows", [[], [(1, None)], [(7, "same text here"), (7, "same text here")]])
def test_empty_and_repeated_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(found) == len(rows)
    assert all(r.component_id == r.doc_id for r in found)
