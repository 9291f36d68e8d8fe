"""Repeated passages against a plain search of every window."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from wattline.llm import substrings
from wattline.llm.fm_index import FMIndex


def _plain(rows, window):
    """What stays of each text when every window is looked up by itself."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    first = {}
    for (doc, _), found in zip(rows, words):
        for i in range(len(found) - window + 1 if doc is not None else 0):
            seen = tuple(found[i : i + window])
            first[seen] = min(doc, first.get(seen, doc))
    out = []
    for (doc, _), found in zip(rows, words):
        gone = set()
        for i in range(len(found) - window + 1 if doc is not None else 0):
            if first[tuple(found[i : i + window])] < doc:
                gone.update(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(found) if i not in gone)
        out.append((doc, len(found), len(gone), kept))
    return sorted(out, key=str)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_backward_search_finds_the_ranges_of_a_plain_search():
    rng = np.random.default_rng(1)
    text = np.concatenate([np.append(rng.integers(1, 4, n), 0) for n in rng.integers(0, 30, 40)])
    index = FMIndex(text)
    suffixes = [text[i : i + list(text[i:]).index(0)].tolist() for i in range(len(text))]
    ordered = [suffixes[i] for i in index.order]
    assert ordered == sorted(suffixes)
    at = np.array([i for i in range(len(text)) if len(suffixes[i]) >= 3])
    low, high = index.ranges(at, 3)
    for i, a, b in zip(at, low, high):
        same = [k for k, s in enumerate(ordered) if s[:3] == suffixes[i][:3]]
        assert same == list(range(a, b)) or (b - a == 1 and a <= same[-1])


@pytest.mark.parametrize("seed", range(3))
def test_random_passages(make_docs, small_batches, monkeypatch, seed):
    monkeypatch.setattr(substrings, "SHARD_CHARS", 1000)
    rng = random.Random(seed)
    passages = [" ".join(rng.choice("abcdé") for _ in range(rng.randint(3, 30))) for _ in range(12)]
    rows = [(i, rng.choice([" ", "\n", "  \t"]).join(rng.choices(passages, k=rng.randint(0, 5)))) for i in range(60)]
    rng.shuffle(rows)
    rows += [(61, None), (62, " \n"), (None, passages[0] * 2), (-5, rows[0][1]), (7, passages[1] + " " + passages[2]), rows[3]]
    window = (13, 6, 3)[seed]
    assert _rows(substrings.remove_repeats(make_docs(rows, extra="doc mark first texts spans"), window)) == _plain(rows, window)


def test_whole_documents(documents):
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    found = _rows(substrings.remove_repeats(documents))
    assert found == _plain(rows, 13) and any(r[2] for r in found)


def test_one_long_text_of_one_word_and_no_rows(make_docs):
    rows = [(2, "same " * 50_000), (1, "same " * 13), (3, "x")]
    assert [r[1:3] for r in _rows(substrings.remove_repeats(make_docs(rows)))] == [(13, 0), (50_000, 50_000), (1, 0)]
    assert substrings.remove_repeats(make_docs([])).collect() == []
