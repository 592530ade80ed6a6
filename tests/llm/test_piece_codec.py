"""Encoding and decoding by pieces equals the sentencepiece library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from omnilens.llm.piece_codec import PieceCodec, piece_digests_query, piece_ids, piece_round_trip, piece_text

ODD = ["", " ", "a", "      ", "    " * 60 + "x  ", "é漢\0x", "<s>▁▁x</s> <0x0A>", "a" * 5000, "\n\n\t ab", "�", "don't 12345 _x_ «é».”"]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def own(model) -> PieceCodec:
    return PieceCodec(model)


def ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def test_encoding_of_random_texts(own, library):
    random.seed(1)
    signs = [*"abcdeinorst  \n▁é漢字ABC0123.,'-", "the", "ing", "    "]
    texts = ODD + ["".join(random.choices(signs, k=random.randint(0, 40))) for _ in range(5000)]
    assert [ids(x) for x in own.encode(texts)] == library.encode(texts)


def test_merging_alone_gives_the_same_pieces(own):
    for word in ("▁tokenisation", "▁▁▁▁▁ab", "unhappinesses", "▁Straßenbahnen"):
        pieces, _ = own.pieces([word])
        assert [own.texts[i] for i in pieces] == own.merged(word)


def test_decoding_of_any_ids(own, library):
    random.seed(2)
    for _ in range(5000):
        some = [random.choice([random.randrange(32000), random.randrange(260), 1, 2, 28705]) for _ in range(random.randint(0, 8))]
        assert own.decode(np.array(some, "<u4").tobytes()) == library.decode(some)


def test_rows_of_a_table(spark, model, library):
    rows = [(1, None, 5), (2, "two  words", 5), (2, "two  words", 5), (None, "no id", 5), *((i + 10, t, 5) for i, t in enumerate(ODD))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = sorted(((r.doc_id or -1, ids(r.ids), r.decoded) for r in piece_round_trip(docs, model).collect()), key=str)
    want = [(i or -1, library.encode(t or "", add_bos=True, add_eos=True)) for i, t, _ in rows]
    assert got == sorted(((i, x, library.decode(x)) for i, x in want), key=str)
    assert piece_round_trip(docs.where("false"), model).count() == 0
    plain = docs.select("text", piece_ids(docs.text, model, begin=False, end=False).alias("own"))
    for row in plain.select("text", "own", piece_text(plain.own, model).alias("back")).collect():
        assert (ids(row.own), row.back) == (library.encode(row.text or ""), (row.text or "").replace("▁", " "))


def test_stored_documents_come_back(spark, sf0001, library):
    rows = {r.doc_id: r for r in piece_digests_query(spark, sf0001).collect()}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    assert len(rows) == len(docs)
    assert all(rows[d.doc_id].n_tokens == len(library.encode(d.text or "")) + 2 for d in docs)
