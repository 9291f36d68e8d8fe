"""Fingerprints against a plain-Python edit, exact shingle sets and merging."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from wattline.llm import fingerprints


def _edited(rows):
    """Descending ids; the second half of each text gives way to the start of the next."""
    order = sorted(rows, key=lambda r: -r[0])
    out = {}
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        half = len(text) // 2
        out[i] = text[: len(text) - half] + following[:half]
    return out


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_edited_texts_match_a_plain_edit(documents):
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_next(documents).collect()}
    expected = _edited([(r["doc_id"], r["text"]) for r in documents.collect()])
    assert {i: r["edited_sha256"] for i, r in rows.items()} == {i: _sha(t) for i, t in expected.items()}


def test_odd_rows(make_docs):
    long = "word " * 50_000 + "🙂é"
    docs = make_docs([(5, None), (4, ""), (3, "a b"), (9, long), (-2, "   "), (7, long)], extra="slice borrowed text_ sketch")
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_next(docs).collect()}
    expected = _edited([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert {i: r["edited_sha256"] for i, r in rows.items()} == {i: _sha(t) for i, t in expected.items()}
    assert rows[9]["fingerprint"] == rows[7]["fingerprint"] != "" and rows[9]["near_next"] == 1
    assert rows[5]["fingerprint"] == "" and rows[5]["n_chars"] == 0 and rows[5]["near_next"] == 1
    assert rows[3]["near_next"] == 0 and rows[9]["n_chars"] == 250_002


def test_empty_lone_and_repeated_rows(make_docs):
    assert fingerprints.compare_with_next(make_docs([]).where("doc_id > 0")).collect() == []
    (lone,) = fingerprints.compare_with_next(make_docs([(1, "one two")])).collect()
    assert lone["edited_sha256"] == _sha("one one") and lone["near_next"] == 1
    repeated = make_docs([(1, "one two three"), (1, "one two three"), (None, "x"), (None, "x")])
    assert fingerprints.compare_with_next(repeated).count() == 4


def test_slices_cover_many_rows(spark):
    docs = spark.range(3000).selectExpr("id * id AS doc_id", "concat('w', id, ' of it') AS text")
    rows = {r["doc_id"]: r["edited_sha256"] for r in fingerprints.compare_with_next(docs).collect()}
    expected = _edited([(i * i, f"w{i} of it") for i in range(3000)])
    assert rows == {i: _sha(t) for i, t in expected.items()}


def test_resemblance_is_close_to_the_exact_share(spark):
    a = " ".join(f"a{i}" for i in range(8000))
    b = " ".join(f"a{i}" for i in range(4000)) + " " + " ".join(f"b{i}" for i in range(4000))
    df = spark.createDataFrame([(a, b, f"{a} {b}")], "a string, b string, both string")
    for c in "ab":
        df = fingerprints.with_fingerprint(df, c, f"{c}_print")
    row = df.select(
        fingerprints.resemblance(F.col("a_print"), F.col("b_print")).alias("near"),
        fingerprints.containment(F.col("b_print"), F.col("a_print")).alias("inside"),
        F.size("a_print").alias("n"),
        F.size(fingerprints.merge(F.col("a_print"), F.col("b_print"))).alias("merged"),
    ).first()
    assert abs(row["near"] - 1 / 3) < 0.05 and abs(row["inside"] - 0.5) < 0.05
    assert abs(row["n"] - 1000) < 120 and abs(row["merged"] - 1500) < 150
