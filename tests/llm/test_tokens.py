"""Token ids, token files and packing against the tokenizers library itself."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattline.llm import packing, token_store, tokens

ODD_TEXTS = [
    " a b", "a  b", "a \n b", "x\n\ny", "\n", "a\n", " ", "tab\tb c", "don't we'll 's", "<|endoftext|> hi",
    "a\x1cb c", "日本 語　x", "", "x" * 5000 + " y", "a\r\nb c d", "🙂 🙂🙂", "﻿a b", "word, word. (word) 1,5 é.", None,
]


@pytest.fixture(scope="module")
def encoder():
    return tokens.TextEncoder(tokens.default_tokenizer(), cached_words=500)


def _expected(encoder, text):
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_cached_words_give_the_ids_of_the_whole_text(encoder, documents):
    for text in ODD_TEXTS + [r["text"] for r in documents.collect()]:
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == _expected(encoder, text)


def test_marks_after_words_take_no_room_in_the_cache():
    fresh = tokens.TextEncoder(tokens.default_tokenizer())
    text = "Word, word. word; word! word: (word) word? word"
    assert np.frombuffer(fresh.ids(text), "<u4").tolist() == _expected(fresh, text)
    assert set(fresh.first) == {"Word"} and set(fresh.later) == {"word", "(word)"}


def test_plain_letters_go_to_the_model_as_they_are(monkeypatch):
    written = []

    class Letters(dict):
        def __missing__(self, code):
            written.append(chr(code))
            return tokens.BYTE_LETTERS.get(code, code)

    fresh = tokens.TextEncoder(tokens.default_tokenizer())
    monkeypatch.setattr(tokens, "BYTE_LETTERS", Letters(tokens.BYTE_LETTERS))
    assert np.frombuffer(fresh.ids("some plain words née"), "<u4").tolist() == _expected(fresh, "some plain words née")
    assert "p" not in written and "n" in written


def test_added_tokens_keep_their_own_ids(encoder):
    fresh = Tokenizer.from_file(tokens.default_tokenizer())
    for text in ["a <|endoftext|> b", "a<|endoftext|>\n\nb  c", "<|endoftext|>", "a <|endoftext| > b"]:
        ids = fresh.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == ids
        assert (fresh.token_to_id("<|endoftext|>") in ids) == ("<|endoftext|>" in text)


def test_ranks_round_trip():
    for values in ([], [0], [255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], range(1001)):
        ranks = np.array(values, "<u4")
        control, data = token_store.encode_ranks(ranks)
        assert token_store.decode_ranks(control, data, len(ranks)).tolist() == ranks.tolist()


def test_files_hold_every_text_in_order(spark, encoder, make_docs, documents, scratch):
    docs = make_docs(list(enumerate(ODD_TEXTS, start=10_000)), extra="shard ids start").select("doc_id", "text")
    docs = docs.union(documents.select("doc_id", "text"))
    token_store.write(docs, f"{scratch}/ids", tokens.default_tokenizer(), block_tokens=5000)
    rows = sorted(token_store.read(spark, f"{scratch}/ids").collect())
    start = 0
    for row, doc in zip(rows, sorted(docs.collect()), strict=True):
        ids = [*_expected(encoder, doc["text"]), 2]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc["doc_id"], start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_files_of_no_or_repeated_documents(spark, make_docs, scratch):
    token_store.write(make_docs([]), f"{scratch}/none", tokens.default_tokenizer())
    assert token_store.read(spark, f"{scratch}/none").collect() == []
    token_store.write(make_docs([(1, "a"), (1, "a"), (None, "b")]), f"{scratch}/same", tokens.default_tokenizer())
    assert sorted(r["start"] for r in token_store.read(spark, f"{scratch}/same").collect()) == [0, 2, 4]


def test_pieces_cover_documents_and_sequences_have_no_gaps(encoder, make_docs, documents):
    docs = make_docs([(-1, None), (-2, ""), (-3, "a b c " * 3000), (-4, "same"), (-5, "same")], extra="part length rank")
    docs = docs.select("doc_id", "text").union(documents.select("doc_id", "text"))
    pieces = packing.cut(docs, tokens.default_tokenizer()).withColumn("crc", F.crc32("ids"))
    rows = packing.pack(pieces).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert by_doc.keys() == texts.keys()
    for i, found in by_doc.items():
        ids = np.array([*_expected(encoder, texts[i]), 0], "<u4")
        found.sort(key=lambda r: r["piece"])
        assert [r["piece"] for r in found] == list(range(len(found)))
        assert b"".join(bytes(r["ids"]) for r in found) == ids.tobytes()
        assert all(r["length"] == 2048 for r in found[1:]) and len(found) == -(-len(ids) // 2048)
        assert all(r["crc"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) for r in found)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(r["length"] for r in rows)
    assert len(by_sequence) <= 1.03 * -(-total // 2048) + 1


def test_packing_nothing_and_rows_that_repeat(spark, make_docs):
    assert packing.pack(packing.cut(make_docs([]), tokens.default_tokenizer())).collect() == []
    same = packing.cut(make_docs([(1, "x y"), (1, "x y"), (None, "z")]), tokens.default_tokenizer())
    assert sorted(r["offset"] for r in packing.pack(same).collect()) == [0, 3, 6]


def _check_plan(sizes, capacity, most):
    places, given = defaultdict(list), Counter()
    for size, first, last, sequence, each, place in packing.plan_places(sizes, capacity):
        given[size] += last - first
        for i in range(last - first):
            places[sequence + i // each].append((place + i % each * size, size))
    assert given == Counter(sizes) and len(places) <= most
    for found in places.values():
        found.sort()
        assert [p for p, _ in found] == [sum(s for _, s in found[:i]) for i in range(len(found))]
        assert sum(s for _, s in found) <= capacity


def test_plans_are_close_to_the_fewest_sequences():
    _check_plan({6: 300, 4: 300}, 10, 300)
    _check_plan({51: 100, 27: 100, 26: 100, 23: 200}, 100, 152)
    _check_plan({51: 1000, 27: 1000, 26: 1000, 23: 2000}, 100, 1500)
    _check_plan({2048: 5, 1: 3}, 2048, 6)
    _check_plan({s: 40 for s in range(300, 1400)}, 2048, 1.02 * sum(40 * s for s in range(300, 1400)) / 2048)
