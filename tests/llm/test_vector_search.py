"""Top-k search against every inner product."""

from __future__ import annotations

import numpy as np
import pytest

from wattline.llm import vector_search


def _plain(queries, vectors, k):
    found = []
    for i, q in queries:
        scores = sorted((-int(np.dot(q, v)), j) for j, v in vectors if j != i and len(v) == len(q))[:k]
        found += [(i, n, j, -s) for n, (s, j) in enumerate(scores, start=1)]
    return found


@pytest.mark.parametrize("spread", [0, 3, 200])
def test_trees_find_the_best(spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-300, 300, (12, 8))
    vectors = (centres[rng.integers(0, 12, 3000)] + rng.integers(-spread, spread + 1, (3000, 8))).astype(float)
    ids = rng.permutation(3000)
    best = vector_search.search(vectors[:200], ids[:200], vectors, ids, 5)
    expected = _plain(list(zip(ids[:200].tolist(), vectors[:200])), list(zip(ids.tolist(), vectors)), 5)
    assert [(q, n + 1, int(best.found[i, n]), int(best.scores[i, n])) for i, q in enumerate(ids[:200]) for n in range(5)] == expected


def test_tables_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTORS", 100)
    monkeypatch.setattr(vector_search, "QUERIES", 7)
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.integers(-9, 9, 3 if i % 10 else 2)]) for i in range(400)] + [(900, [2.0**40] * 3)]
    odd = [(1000, None), (1001, [1.0, None, 2.0]), (1002, [float("nan")] * 3), (1003, [float("inf")] * 3), (None, [1.0] * 3), (1004, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>").selectExpr("*", "'x' AS rank", "1 AS length")
    found = sorted(tuple(r) for r in vector_search.top_k(df.where("vec_id % 50 = 0"), df).collect())
    assert found == _plain([r for r in rows if r[0] % 50 == 0], rows, 5)
    assert vector_search.top_k(df.where("vec_id < 0"), df).collect() == vector_search.top_k(df, df.where("vec_id < 0")).collect() == []


def test_repeated_rows_and_large_scores(spark):
    rows = [(50, [2.0, 1.0]), (50, [2.0, 1.0])] + [(i, [float(i), 1.0]) for i in range(1, 8)] * 2
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = sorted(tuple(r)[:3] for r in vector_search.top_k(df.where("vec_id = 50"), df).collect())
    assert found == [(50, n, 8 - n) for n in range(1, 6)]
    # One apart beyond 2**53, where doubles no longer hold every whole number.
    big = spark.createDataFrame([(0, [2.0**30, 1.0]), (1, [2.0**30, 0.0]), (2, [2.0**30, 1.0]), (3, [-(2.0**30), 0.0])], df.schema)
    found = [tuple(r) for r in vector_search.top_k(big.where("vec_id = 0"), big).orderBy("rank").collect()]
    assert found == [(0, 1, 2, 2**60 + 1), (0, 2, 1, 2**60), (0, 3, 3, -(2**60))]
