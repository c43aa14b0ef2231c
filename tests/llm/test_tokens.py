import os
import zlib
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tagwave.llm import bpe, token_files
from tagwave.llm.settings import tokenizer_file
from tagwave.session import run_folder
from tagwave.sources.tables import table_path

ODD = [None, "", " ", "  a  b\n\n c \t d", "a" * 3000, "abab" * 900, "日本語 テキスト 🎉🎉", "x   y ​z", "a \x1cb\x1d \x1e",
       "don't  'll x's", "<|endoftext|> x", "\n", "x \n", "ÉÈ" * 300]


@pytest.fixture(scope="module")
def docs(spark):
    table = spark.read.parquet(table_path(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents"))
    return table.select("doc_id", "text").unionByName(
        spark.createDataFrame([(-k - 1, t) for k, t in enumerate(ODD)], "doc_id long, text string")).cache()


def test_bpe_equals_the_library_and_decodes_back(spark, docs):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bpe.WORD_PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.token_ids == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_digests_are_those_of_the_librarys_ids_and_of_the_text(spark, docs):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bpe.WORD_PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = bpe.digests(docs, path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == sha256(texts[r.doc_id].encode()).hexdigest()


def test_bpe_replaces_a_column_of_the_same_name_and_takes_empty_tables(spark, docs):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    clash = docs.selectExpr("text as Token_IDs", "text", "doc_id").limit(3)
    assert bpe.encode(clash, path).columns == ["text", "doc_id", "token_ids"]
    assert bpe.encode(docs.limit(0), path).count() == 0


def test_blocks_keep_every_id():
    rnd = np.random.default_rng(3)
    for ids in (np.zeros(0), np.array([7]), np.full(5000, 9), rnd.integers(0, 2**32, 3000), np.arange(1024),
                np.where(rnd.random(9000) < 0.02, 2**32 - 1, rnd.integers(100, 130, 9000))):
        ids = ids.astype("<u4")
        data, starts = token_files.pack(ids)
        assert token_files.unpack(data, starts, len(ids)).tolist() == ids.tolist()
        if len(ids) > 2048:             # one block by itself
            assert token_files.unpack(data, starts[1:2], 1024).tolist() == ids[1024:2048].tolist()


def test_token_files_hold_all_documents_in_order(spark, docs):
    folder = run_folder(spark, "test-tokens") + "/ids"
    path = tokenizer_file("byte_bpe_50k.json")
    token_files.write(docs.repartition(5), folder, path, end_id=2)
    found = token_files.read(spark, folder, "crc bigint", lambda ids: {"crc": zlib.crc32(ids.tobytes())}).collect()
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    start, expected = 0, []
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 2]
        expected.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found)) == expected


def test_pieces_give_the_librarys_ids_whatever_spaces_lie_between_words():
    path = tokenizer_file("byte_bpe_50k.json")
    library, rnd = Tokenizer.from_file(path), np.random.default_rng(5)
    parts = ["ab", "Éa", "'s", "7", ".,", " ", " ", "\n", "\t", "\xa0", "\x1c"]
    texts = ["".join(rnd.choice(parts, rnd.integers(1, 12))) for _ in range(3000)]
    found = list(token_files.PieceTokenizer(path).encode(texts))
    assert found == [np.array(library.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]


def test_a_word_at_the_start_of_a_line_is_encoded_once():
    encoder = token_files.PieceTokenizer(tokenizer_file("byte_bpe_50k.json"))
    list(encoder.encode([f"x word{a}.\nline{b}" for a in range(20) for b in range(20)]))
    assert len(encoder.known) == 40


def test_token_files_of_an_empty_table(spark, docs):
    folder = run_folder(spark, "test-tokens") + "/ids"
    token_files.write(docs.limit(0), folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    assert token_files.read(spark, folder, "n bigint", lambda ids: {"n": len(ids)}).count() == 0
