"""Line dedup: what goes is a repeat, first copies stay, and shifted passages are found."""

from __future__ import annotations

import random

from wattline.llm import line_dedup


def _lines(draw, n, words):
    return [" ".join(f"w{draw.randrange(10**6)}" for _ in range(words)) for _ in range(n)]


def _texts(df):
    return {r["doc_id"]: r["text"] for r in df.collect()}


def test_shifted_passages_go_and_first_copies_stay(make_docs):
    draw = random.Random(1)
    passage, long = _lines(draw, 60, 6), _lines(draw, 1, 55)
    own = {i: _lines(draw, 7 + i, 8) for i in range(1, 6)}
    rows = [(i, "\n".join([*own[i][: i + 1], *passage, *own[i][i + 1 :], *long])) for i in own]
    found = _texts(line_dedup.remove_repeats(make_docs(rows, extra="key chunks cuts")))
    assert found[1] == rows[0][1]
    for i in range(2, 6):
        left = found[i].split("\n")
        assert [x for x in left if x in own[i]] == own[i] and long[0] not in left
        assert len([x for x in left if x in passage]) <= 16


def test_short_passages_go_with_all_their_lines(make_docs):
    draw, rows, left = random.Random(4), [], {}
    for i in range(0, 60, 2):
        passage, own = _lines(draw, 2 + i % 5, 27), _lines(draw, 4, 27)
        rows += [(i, "\n".join([own[0], *passage, own[1]])), (i + 1, "\n\n".join([own[2], *passage, own[3]]))]
        left |= {i: rows[-2][1], i + 1: f"{own[2]}\n\n{own[3]}"}
    assert _texts(line_dedup.remove_repeats(make_docs(rows))) == left


def test_the_first_copy_stays_where_copies_overlap(make_docs):
    found = line_dedup.remove_repeats(make_docs([(1, "\n".join(["a b"] * 100))])).collect()
    assert [(r["text"], r["removed_chunks"]) for r in found] == [("\n".join(["a b"] * 25), 75)]


def test_texts_without_repeats_are_unchanged(make_docs):
    odd = ["", "\n", "\n\n a \n", "one line", "x\x01y\r\nz", "tail\n", "é " * 30_000, None]
    rows = [(i, t) for i, t in enumerate(odd)] + [(None, "no key\n" * 30), (50, "Licence A of this work.\nown 1"), (51, "Licence A of this work.\nown 2")]
    result = line_dedup.remove_repeats(make_docs(rows)).collect()
    assert sorted((r["text"] or "", r["doc_id"] or -1) for r in result) == sorted((t or "", i or -1) for i, t in rows)


def test_copies_empty_and_repeated_rows(make_docs):
    text = "\n".join(_lines(random.Random(2), 3, 60))
    found = line_dedup.remove_repeats(make_docs([(3, text), (3, text), (4, text), (5, f"{text}\n{text}")])).collect()
    assert sorted((r["doc_id"], r["text"], r["removed_chunks"]) for r in found) == [(3, text, 0), (3, text, 0), (4, "", 3), (5, "", 6)]
    assert line_dedup.remove_repeats(make_docs([])).collect() == []


def test_only_chunks_of_other_places_go(documents):
    before, after = _texts(documents), _texts(line_dedup.remove_repeats(documents))
    assert before.keys() == after.keys()
    lines = [x for t in after.values() for x in t.split("\n") if x.count(" ") >= 49]
    assert len(lines) == len(set(lines)) and {x for t in before.values() for x in t.split("\n") if x.count(" ") >= 49} == set(lines)


def test_extra_columns_may_have_any_name(make_docs):
    passage = "\n".join("a line of ten words that is the same everywhere " + w for w in "one two three four five six".split())
    names = "_text _key _removed key text_ lines"
    docs = make_docs([(1, passage), (2, "own\n" + passage)], names)
    found = line_dedup.remove_repeats(docs)
    assert found.columns == [*docs.columns, "removed_chunks"]
    rows = {r.doc_id: r for r in found.collect()}
    assert rows[1].text == passage and rows[2].text == "own" and all(rows[2][name] == "clash" for name in names.split())
