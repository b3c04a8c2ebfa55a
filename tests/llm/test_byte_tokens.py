"""Byte-level tokens against the public library for rank files.  All texts are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from statframe.llm import byte_tokens

ODD = [None, "", " ", "a", " \n\t ", "x" * 50_000, "word " * 20_000, "don't DON'T we'll", "<|endoftext|> a", "a   b",
       "!\x1c \x1c!", "漢字かな 한국어", "👩‍👩‍👧 é \U00010ffff", "1234567 ½ Ⅷ", "a  b   c\n\n d", "\r\n \r\n", "a", "word"]


@pytest.fixture(scope="module")
def ranks():
    return byte_tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(6)
    mixed = ["".join(chr(pick.choice([32, 10, 97, pick.randrange(32, 127), pick.randrange(0, 0x3000), pick.randrange(0xE000, 0x30000)]))
                     for _ in range(pick.randint(0, 200))) for _ in range(300)]
    return ODD + mixed


def test_ids_spans_and_bytes(spark, ranks, library, texts):
    rows = spark.createDataFrame([(k, t, "x", k) for k, t in enumerate(texts)], "doc_id long, text string, ids string, decoded long")
    coded = byte_tokens.encode_texts(rows, ranks, keep=["doc_id", "ids", "decoded"], spans=True)
    back = byte_tokens.decode_ids(coded, ranks)
    assert back.columns == ["doc_id", "ids", "spans", "decoded"]
    found = {r.doc_id: r for r in back.collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        text, r = text or "", found[k]
        assert r.ids == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
        for token, span in zip(r.ids, r.spans):  # a token lies within the characters that it names
            assert library.decode_single_token_bytes(token) in text[span.start:span.stop].encode()
        assert [s.start for s in r.spans] == sorted(s.start for s in r.spans)


def test_decoding_parts_of_characters(spark, ranks, library):
    ids = library.encode_ordinary("漢")
    assert len(ids) > 1
    rows = spark.createDataFrame([(1, ids), (2, ids[:1]), (3, None), (4, []), (5, [10**6, None, -1, *ids])], "k int, tokens array<int>")
    found = dict(byte_tokens.decode_ids(rows, ranks, "tokens").select("k", "decoded").collect())
    assert bytes(found[1]).decode() == "漢" == bytes(found[5]).decode()
    assert bytes(found[2]) == library.decode_bytes(ids[:1]) and found[3] is None and found[4] == b""


def test_documents_round_trip(spark, library, texts, tmp_path):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows.unionByName(rows.where("doc_id < 5")).write.parquet(f"{tmp_path}/documents.parquet")
    found = byte_tokens.document_bytes_round_trip(spark, str(tmp_path))
    assert found.count() == len(texts) + 5
    for r in found.collect():
        ids = library.encode_ordinary(texts[r.doc_id] or "")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_empty_table(spark, ranks):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert byte_tokens.decode_ids(byte_tokens.encode_texts(none, ranks, spans=True), ranks).where(F.col("ids").isNotNull()).count() == 0
