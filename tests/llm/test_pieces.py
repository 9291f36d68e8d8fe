"""Piece ids against the sentencepiece library, the suffix order against a plain sort, and round trips."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wattline.llm import pieces

ODD = [
    None, "", "a  b", " a", "a ", "a\nb\tc", "é ﬁ Ａ", "   x", "日本語", "\xa0x", "<s> <unk> <0x41>", "aaaaaaaaaaa " + "ab" * 30 + "\n" + "=" * 77,
    "x" * 3000, " " * 40 + "y", "🙂🙂", "The quick brown fox; don't 12345.678", "same", "same", "a\x00b",
]


def test_suffixes_are_in_order():
    text = np.random.default_rng(1).integers(1, 4, 500)
    found = pieces.sorted_suffixes(text, 500)
    assert found.tolist() == sorted(range(500), key=lambda i: text[i:].tolist())


def test_ids_match_the_library_and_texts_come_back(spark, make_docs, documents):
    model = pieces.default_model()
    library = SentencePieceProcessor(model_file=model)
    docs = make_docs(list(enumerate(ODD, start=10**6)), extra="ids row").select("text").union(documents.select("text"))
    found = docs.select("text", pieces.encode(F.col("text"), model).alias("ids"))
    for r in found.select("*", pieces.decode(F.col("ids"), model).alias("back")).collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode(r["text"] or "")
        assert r["back"] == (r["text"] or "")
    assert make_docs([]).select(pieces.encode(F.col("text"), model)).collect() == []


def test_checked_encoding_gives_the_same_ids(spark, make_docs):
    model = pieces.default_model()
    library = SentencePieceProcessor(model_file=model)
    docs = make_docs(list(enumerate([*ODD, "x" * 70_000, "same, same. same"] * 2)))
    rows = docs.select("text", pieces.encode_checked(F.col("text"), model).alias("found")).select("text", "found.*").collect()
    assert len(rows) == 2 * len(ODD) + 4
    for r in rows:
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode(r["text"] or "")
        assert r["restored"]
