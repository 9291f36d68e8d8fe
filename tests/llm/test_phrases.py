"""Collocations against plain counting, and the trie by itself."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from wattline.llm import phrases

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _plain(rows, most, least, longest, covered):
    """``rows`` are (group, text) pairs; every rule is applied word by word."""
    counts, total = defaultdict(Counter), Counter()
    for group, text in rows:
        group = "und" if group is None else group
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(str.maketrans(UPPER, LOWER))):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[group] += len(words)
            for n in range(1, longest + 1):
                counts[group].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for group, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = defaultdict(int)
        for p, a in candidates.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inner[p[i : i + n]] = max(a, inner[p[i : i + n]])
        found = []
        for p, a in candidates.items():
            if p in inner and 100 * inner[p] >= covered * a:
                continue
            cuts = [(1000 * a * total[group] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min(cuts)
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1):
            out.append((group, rank, phrase.decode(), -a, l, r, total[group], -score))
    return sorted(out)


def _rows(rng, n):
    words = ["the", "The", "of", "é", "É", "new", "york", "a-b", "x", "日本"]
    marks = [" ", "  ", "\t", " ", ". ", "\n", ",", "\r\n", "!? "]
    return [
        (rng.choice(["en", "fr", None, "und"]), "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 60))))
        for _ in range(n)
    ]


@pytest.mark.parametrize("covered", [100, 60])
def test_random_texts(spark, small_batches, covered):
    rows = _rows(random.Random(covered), 150) + [("en", None), ("en", ""), ("en", "...")] + [("fr", "New York. New York")] * 9
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "'clash' AS phrase", "1 AS n", "2 AS a")
    found = phrases.collocations(docs, most=40, least=5, longest=4, covered=covered, full=150 if covered == 100 else 4)
    assert sorted(tuple(r) for r in found.collect()) == _plain(rows, 40, 5, 4, covered)


def test_a_full_bit_field_misses_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BITS", 64)
    rows = _rows(random.Random(5), 80)
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), least=4)
    assert sorted(tuple(r) for r in found.collect()) == _plain(rows, 2000, 4, 5, 100)


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_the_trie_bursts_and_spills_sorted_runs():
    rng, trie, expected = random.Random(3), phrases.HatTrie(burst=8), Counter()
    for _ in range(4000):
        phrase = b"".join(rng.randint(1, 6).to_bytes(4, "big") for _ in range(rng.randint(1, 5)))
        expected[phrase] += 2
        trie.add([(phrase, 2)])
    assert any(type(child) is phrases._Node for child in trie.root.values()) and trie.size == len(expected)
    found = Counter()
    for run in [*trie.spill(keep=500), *trie.spill()]:
        assert run == sorted(run) and len({p[:4] for p, _ in run}) == 1
        found.update(dict(run))
    assert found == expected and trie.size == 0 and not trie.root
