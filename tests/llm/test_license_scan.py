import os
import random
import re

from tagwave.llm import license_scan as ls
from tagwave.sources.tables import table_path

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {ord(c): ord(c.lower()) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def phrase_places(text):
    words = words_of(text)
    return sorted((i, label) for phrase, label in ls.PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split())


def matching_blocks(text, templates, share):
    """Every block of every template, compared whole."""
    words, found = words_of(text), set()
    for label, notice in templates:
        m, wanted = len(words_of(notice)), set(words_of(notice))
        for first in range(0, len(words), m):
            common = len(wanted & set(words[first:first + 2 * m]))
            if common >= share * len(wanted) - 1e-9:
                found.add((label, first, round(common / len(wanted), 9)))
    return found


def test_phrases_and_words_of_real_texts(spark):
    docs = spark.read.parquet(table_path(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents"))
    odd = [(-1, None), (-2, ""), (-3, "CC-BY cc by_CC,by"), (-4, "all rights\nreserved é all rights réserved"),
           (-5, "general public licenses General\tPublic License")]
    docs = docs.select("doc_id", "text").unionByName(spark.createDataFrame(odd, "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = ls.summarize(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        places = phrase_places(texts[r.doc_id])
        assert (r.n_words, r.n_base) == (len(words_of(texts[r.doc_id])), len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert sum(r.n_base for r in rows) > 10


def test_blocks_equal_comparison_of_all(spark):
    rng = random.Random(5)
    common = [w for _, notice in ls.TEMPLATES for w in words_of(notice)]
    texts = [" ".join(rng.choice(common) if rng.random() < 0.9 else "other" for _ in range(rng.randrange(120)))
             for _ in range(150)]
    for _, notice in ls.TEMPLATES:             # notices with a changed word, inside other text
        words = notice.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append("before it " * rng.randrange(9) + " ".join(words) + " after it" * 9)
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(5)
    for share in (0.5, 0.8, 1.0):
        rows = ls.find_licenses(docs, share=share).collect()
        found = {r.id: {(n.label, n.word, round(n.share, 9)) for n in r.licenses.notices} for r in rows}
        expected = {i: matching_blocks(t, ls.TEMPLATES, share) for i, t in enumerate(texts)}
        assert found == expected and any(expected.values())


def test_reworded_notice_repeated_rows_and_clashing_columns(spark):
    notice = "This work was licensed under the GNU General Public Licence, version 3"
    rows = [(1, notice, "x", 7), (1, notice, "x", 7), (2, "nothing of the kind", None, 7), (None, None, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licenses string, n_words int")
    found = sorted(((r.doc_id or 0, r.base_labels, r.labels, round(r.score, 2)) for r in ls.summarize(docs).collect()))
    assert found == [(0, "", "", 0.0), (1, "", "gpl", 0.83), (1, "", "gpl", 0.83), (2, "", "", 0.0)]
    assert ls.find_licenses(docs).columns == ["doc_id", "text", "n_words", "licenses"]
    assert ls.summarize(docs.limit(0)).count() == 0
