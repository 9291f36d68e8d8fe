"""Importance resampling against a version that hashes every feature by itself."""

from __future__ import annotations

import math
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from wattline.llm import resampling


def _features(text, longest):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _plain(docs, target, percent, longest, fewest, buckets, seed):
    def counts(texts):
        n = [0] * buckets
        for text in texts:
            for feature in _features(text, longest)[1]:
                n[crc32(feature.encode()) % buckets] += 1
        return n

    source, wanted = counts(t for _, t in docs), counts(target)
    gains = [
        math.floor(1000 * math.log((t + 1) * (sum(source) + buckets) / ((s + 1) * (sum(wanted) + buckets))))
        for s, t in zip(source, wanted)
    ]
    rows, drawable = [], []
    for doc, text in docs:
        n_words, found = _features(text, longest)
        weight = sum(gains[crc32(f.encode()) % buckets] for f in found) // len(found) if found else 0
        h = int(sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
        if n_words >= fewest:
            drawable.append(rows[-1])
    drawable.sort(key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(drawable[: len(drawable) * percent // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=str)


def test_crcs_of_runs_follow_from_two_prefixes():
    rng = np.random.default_rng(0)
    texts = [[rng.bytes(int(n)) for n in rng.integers(1, 200, rng.integers(0, 9))] for _ in range(40)]
    for n, found in enumerate(resampling._split_features(texts, 3), 1):
        for words, crcs in zip(texts, found):
            assert crcs.tolist() == [crc32(b" ".join(words[i : i + n])) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 2])
def test_documents_and_odd_rows(spark, make_docs, documents, data_root, small_batches, longest):
    benchmark = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet")
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    rows += [(-1, None), (-2, ""), (-3, "ÀÉ x1_Y2\x7fz" * 30), (None, "word " * 30), (-4, "a" * 70_000), (-3, "again " * 20), (-3, "again " * 20)]
    found = resampling.resample(make_docs(rows, extra="doc features score rank"), benchmark, longest=longest, percent=30)
    target = [r["text"] for r in benchmark.collect()]
    assert sorted((tuple(r) for r in found.collect()), key=str) == _plain(rows, target, 30, longest, 20, 10_000, 2024)


def test_no_documents_or_no_target(make_docs):
    some, none = make_docs([(1, "a b"), (2, "c " * 25)]), make_docs([])
    assert resampling.resample(none, some).collect() == []
    assert [r["rank"] for r in resampling.resample(some, none, percent=100).orderBy("doc_id").collect()] == [None, 1]
