import os
from collections import Counter

from tagwave.llm import repetition
from tagwave.llm.words import words_of
from tagwave.sources.tables import table_path
from tests.llm import brute


def measures(text):
    text = text or ""
    words = brute.WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if brute.WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(repeated))


def longest_repeats(words):
    """At each word, the longest run that also starts elsewhere, by trying all pairs."""
    best = [0] * len(words)
    for i in range(len(words)):
        for j in range(len(words)):
            n = 0
            while i != j and max(i, j) + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            best[i] = max(best[i], n)
    return best


ODD = [(1, None), (2, ""), (3, "one"), (4, "a b c " * 40), (5, "x" * 5000), (6, "\n\n \n a\n a\na\n"),
       (7, " ".join(map(str, range(200)))), (8, "é ü\x0b# $\x0c% é ü # $ %"), (9, "a " * 3000)]


def test_repeats_equal_comparison_of_all_pairs():
    texts = ["", "a b a b a b c a b", "x", "q w e r t q w e r z q w e", "a a a a a a a"]
    found = repetition.repeats(words_of(texts), 1).tolist()
    assert found == [n for t in texts for n in longest_repeats(t.split())]


def test_base_measures(spark):
    docs = spark.read.parquet(table_path(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents"))
    docs = docs.select("doc_id", "text").unionByName(
        spark.createDataFrame([(-k, t) for k, t in ODD], "doc_id long, text string"))
    expected = {r.doc_id: measures(r.text) for r in docs.collect()}
    found = {r.doc_id: tuple(r[1:6]) for r in repetition.judge(docs).collect()}
    assert found == expected


def test_verdict(spark):
    prose = " ".join(f"w{i * 7919 % 1009}" for i in range(300))
    passage = " ".join(f"p{i}" for i in range(120))
    rows = [(1, prose), (2, f"{passage} {prose[:400]} {passage}"), (3, "too short"), (4, None), (4, prose)]
    docs = spark.createDataFrame([(k, t, False) for k, t in rows], "doc_id long, text string, kept boolean")
    found = sorted((r.doc_id, r.kept) for r in repetition.judge(docs).collect())
    assert found == [(1, True), (2, False), (3, False), (4, False), (4, True)]
    assert repetition.judge(docs.limit(0)).count() == 0
