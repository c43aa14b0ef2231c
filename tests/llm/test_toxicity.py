import itertools
import os

import numpy as np
import pytest

from tagwave.llm import toxicity


def slow_kernel(a, b):
    """All common subsequences, weighted by the letters that they span in both words."""
    def spans(w):
        for places in itertools.combinations(range(len(w)), toxicity.LETTERS):
            yield "".join(w[i] for i in places), toxicity.DECAY ** (places[-1] - places[0] + 1)
    return sum(x * y for s, x in spans(a) for t, y in spans(b) if s == t)


def test_kernel_equals_listing_all_subsequences():
    words, others = ["idiot", "idxiot", "thing", "aaaaa", "ab"], ["idiot", "into", "aaa"]
    found = toxicity.kernel(words, others)
    assert found == pytest.approx(np.array([[slow_kernel(a, b) for b in others] for a in words]), rel=1e-4)
    assert toxicity.own_kernel(words) == pytest.approx([slow_kernel(a, a) for a in words], rel=1e-4)


def test_held_out_documents(spark):      # a few hundred toxic texts to learn from, many of them with near copies
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(tables + "/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, tables).where("held_out").join(labels, "doc_id").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits > 0.7 * sum(r.toxic for r in rows)
    assert hits > 0.5 * sum(r.predicted for r in rows)


def test_gaps_odd_texts_and_single_class(spark):
    texts = [f"the {w} of it was here" for w in ("morning", "evening", "garden", "station")] * 10 + ["you utter moron"] * 10
    machine = toxicity.fit(texts, np.repeat([0, 1], [40, 10]))
    clean, gapped = machine.score(["a quiet garden", "what a mo-r*on"])
    assert clean < toxicity.THRESHOLD <= gapped
    docs = spark.createDataFrame([(None, 1.0), ("", None), ("x" * 50000, 0.0), ("MORON", 0.0)], "text string, Score double")
    assert [0 <= r.score <= 1 for r in toxicity.score(docs, machine).collect()] == [True] * 4
    assert toxicity.score(docs.limit(0), machine).count() == 0
    assert (toxicity.fit(["a b", "c"], np.array([0, 0])).score(["a", ""]) < toxicity.THRESHOLD).all()


def test_insults_of_a_rare_language_are_learned():      # all insults here are made up for the test
    common = [a + b + c for a in ("blor", "grut", "snif", "whum") for b in ("ka", "pi", "zo") for c in ("ddle", "rnx", "msk")]
    clean = [f"the {w} of it was here" for w in ("morning", "evening", "garden", "station")] * 40 + ["vaya manzana"] * 20
    toxic = [f"the {w} of it was here" for w in common for _ in range(8)] + ["vaya tayejuque"] * 3
    machine = toxicity.fit(clean + toxic, np.repeat([0, 1], [len(clean), len(toxic)]))
    assert machine.score(["vaya tayejuques"])[0] >= toxicity.THRESHOLD > machine.score(["a quiet garden"])[0]
    assert "tayejuque" in machine.landmarks
