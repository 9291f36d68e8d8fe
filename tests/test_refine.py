"""The refine steps against plain-Python versions of the same rules."""

from __future__ import annotations

import json
import math
import os

import bruteforce as bf
import pytest
from pyspark.sql import functions as F

from wattline.functions.messages import lenient_int
from wattline.operators import refine
from wattline.plans import refine_jobs
from wattline.sources import tables


def _close(a, b):
    if isinstance(a, float) and isinstance(b, (int, float)) and b is not None:
        return abs(a - b) <= 1e-9 * max(1.0, abs(b))
    return a == b


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def test_gold_matches_bruteforce(spark, tables_dir):
    expected = bf.gold_rows(os.path.join(tables_dir, "energy_messages.parquet"))
    got = refine_jobs.gold(spark, tables_dir).collect()
    assert len(got) == len(expected)
    by_key = {}
    for key, row in expected.items():
        k = (key[0], key[1], key[2], 0 if key[3] is None else key[3])
        by_key[k] = row
    for r in got:
        e = by_key[(r.country, r.year, r.event_type, r.related_id)]
        for c, v in r.asDict().items():
            if c != "ingestion_time":
                assert _close(v, e[c]), (c, v, e[c])


def test_flatten_drop_fill_counts(spark, tables_dir):
    flat = bf.flat_records(os.path.join(tables_dir, "energy_messages.parquet"))
    kept = [r for r in flat if r["country"] is not None and r["year"] is not None]
    assert refine_jobs.flatten_messages(spark, tables_dir).count() == len(flat)
    assert refine_jobs.drop_missing_keys(spark, tables_dir).count() == len(kept)
    filled = refine_jobs.fill_measures(spark, tables_dir)
    assert filled.count() == len(kept)
    nulls = filled.select(*[F.count(F.when(F.col(m).isNull() | F.isnan(m), 1)).alias(m) for m in bf.FILLED]).first()
    assert all(v == 0 for v in nulls)


def test_rejected_reasons(spark, tables_dir):
    expected = bf.rejected(os.path.join(tables_dir, "energy_messages.parquet"))
    got = {(r.msg_partition, r.msg_offset): r.reason for r in refine_jobs.rejected_messages(spark, tables_dir).collect()}
    assert got == expected


def test_dedup_summary_laws(spark, tables_dir):
    summary = refine_jobs.dedup_events(spark, tables_dir)
    n_in = refine_jobs.fill_measures(spark, tables_dir).count()
    total = summary.agg(F.sum("n_records")).first()[0]
    assert total == n_in
    silver = bf.silver_rows(os.path.join(tables_dir, "energy_messages.parquet"))
    survivors = {(r.msg_partition, r.msg_offset) for r in summary.collect()}
    assert survivors == {(s["msg_partition"], s["msg_offset"]) for s in silver.values()}


def test_payload_fields_keep_number_text(spark, tables_dir):
    expected = bf.raw_leaf_texts(os.path.join(tables_dir, "energy_messages.parquet"))
    got = refine_jobs.payload_fields(spark, tables_dir).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r.msg_partition, r.msg_offset)]
        for f in bf.PAYLOAD:
            assert r[f] == e[f], (f, r[f], e[f])


def test_envelope_parse_data_json(spark, tables_dir):
    path = os.path.join(tables_dir, "energy_messages.parquet")
    got = refine_jobs.envelope_parse(spark, tables_dir).collect()
    flat = {(r["msg_partition"], r["msg_offset"]): r for r in bf.flat_records(path)}
    assert len(got) == len(flat)
    for r in got:
        e = flat[(r.msg_partition, r.msg_offset)]
        assert (r.event_timestamp, r.user_id, r.event_type, r.related_id) == (
            e["event_timestamp"], e["user_id"], e["event_type"], e["related_id"])
        if r.data_json is not None:
            data = json.loads(r.data_json)
            original = json.loads(e["raw_message"])["data"]
            for k, v in original.items():
                w = data[k]
                if isinstance(v, float) and math.isnan(v):
                    assert isinstance(w, float) and math.isnan(w)
                else:
                    assert w == v, (k, w, v)


@pytest.mark.parametrize(
    "text,value",
    [("1995", 1995), ("1995.0", 1995), ("1995.4", 1995), (" 1995 ", 1995), ("-0.5", 0), ("+7", 7),
     ("", None), ("abc", None), ("2e3", None), ("n/a", None), ("NaN", None), ("99999999999", None), ("1995.", None)],
)
def test_lenient_int(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(lenient_int(F.col("t")).alias("y")).first().y
    assert got == value


def test_lenient_cast_query(spark, tables_dir):
    rows = refine_jobs.lenient_cast(spark, tables_dir).collect()
    assert len({r.year_text for r in rows}) == len(rows)
    for r in rows:
        assert r.year == bf.lenient_int(r.year_text)


def test_layer_counts(spark, sf001):
    got = {r.layer: r.n_rows for r in refine_jobs.layer_counts(spark, sf001).collect()}
    raw = tables.messages(spark, sf001).count()
    silver = len(bf.silver_rows(os.path.join(sf001, "energy_messages.parquet")))
    assert got == {"bronze": raw, "silver": silver, "gold": silver}


def test_rejected_raw_text_replaces_bad_bytes(spark, sf001):
    import pyarrow.parquet as pq

    raw = {(r["msg_partition"], r["msg_offset"]): r["value"]
           for r in pq.read_table(os.path.join(sf001, "energy_messages.parquet")).to_pylist()}
    rows = refine_jobs.rejected_messages(spark, sf001).collect()
    assert any("�" in (r.raw_message or "") for r in rows)
    for r in rows:
        assert r.raw_message == bf.decode(raw[(r.msg_partition, r.msg_offset)])


def test_bronze_text_matches_python_decoding(spark, sf0001):
    import pyarrow.parquet as pq

    from wattline.streaming import jobs

    want = sorted((bf.decode(r["value"]) or "") for r in pq.read_table(
        os.path.join(sf0001, "energy_messages.parquet")).to_pylist())
    got = sorted((r.raw_message or "") for r in jobs.bronze_ingest(spark, sf0001).collect())
    assert got == want
