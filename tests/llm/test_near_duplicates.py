"""Near-duplicate groups against all pairs compared in plain Python, and components against a search."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np

from wattline.llm import graph, near_duplicates


def _plain_groups(rows, width, percent):
    sets = {}
    for i, text in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))}
        sets[i] = runs if words else set()
    low = {i: i for i in sets}

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    order = sorted(sets)
    for n, a in enumerate(order):
        for b in order[:n]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                low[y] = x
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def _found(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in df.collect()}


def test_groups_match_all_pairs(documents):
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    assert _found(near_duplicates.groups(documents, 3, 85)) == _plain_groups(rows, 3, 85)


def test_chains_of_edits_and_odd_rows(make_docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 40)
    draw = random.Random(5)
    text = [f"w{draw.randrange(10**6)}" for _ in range(60)]
    rows = [(1000, None), (1001, ""), (1002, " \n "), (1003, "Été"), (1004, "été"), (1005, "A b"), (1006, "a  B\n")]
    for i in range(300):
        if i % 3 == 0:
            text = [*text]
            text[draw.randrange(60)] = f"x{i}"
        rows.append((i, " ".join(text).upper() if i % 2 else " ".join(text)))
    assert _found(near_duplicates.groups(make_docs(rows, extra="doc node bucket"), 3, 85)) == _plain_groups(rows, 3, 85)


def test_empty_repeated_and_keyless_rows(make_docs):
    assert near_duplicates.groups(make_docs([])).collect() == []
    rows = near_duplicates.groups(make_docs([(2, "a b"), (2, "a b"), (None, "a b"), (7, "a b"), (9, "c")])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in rows) == [
        (0, 0, True), (2, 2, True), (2, 2, True), (7, 2, False), (9, 9, True)
    ]


def test_similar_members_of_a_crowded_bucket_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 100)
    draw = np.random.default_rng(4)
    signatures = draw.integers(0, 2**16, (400, near_duplicates.HASHES)).astype("<u2")
    signatures[200:, :110] = signatures[:200, :110]
    rows = [(i, 50, x.tobytes(), [7]) for i, x in enumerate(signatures)]
    single = spark.createDataFrame(rows, "doc long, n_shingles long, signature binary, bands array<long>")
    found = {tuple(sorted(r)) for r in near_duplicates._neighbours(single, 85).collect()}
    assert found == {(i, i + 200) for i in range(200)}


def test_no_task_holds_a_large_neighbourhood(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 100)
    members = spark.range(3000).selectExpr("id AS doc", "IF(id < 2000, 0, id div 4) AS component")
    dealt = near_duplicates._dealt(near_duplicates._placed(members), 3000).collect()
    tasks, met = defaultdict(int), defaultdict(set)
    for r in dealt:
        tasks[r["task"]] += 1
        met[r["pair"]].add(r["own"])
    assert max(tasks.values()) <= 300
    assert sum(len(blocks) == 2 for blocks in met.values()) == 20 * 19 / 2


def test_components_match_a_search(spark):
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(200, 300)] + [(draw.randrange(200), draw.randrange(200)) for _ in range(120)]
    found = {r["node"]: r["component"] for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    beside = defaultdict(set)
    for a, b in links:
        if a != b:
            beside[a].add(b)
            beside[b].add(a)
    expected = {}
    for start in sorted(beside):
        queue = [start]
        while queue:
            node = queue.pop()
            if node not in expected:
                expected[node] = start
                queue += beside[node]
    assert found == expected
