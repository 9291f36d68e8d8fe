"""Publishing: the zero fill, the envelope, the publisher's count and reconciliation."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from wattline.operators import publish
from wattline.plans import publishing
from wattline.sources import tables, topic


def test_zero_fill_leaves_no_nulls_and_is_idempotent(spark, odd_dir):
    panel = tables.panel(spark, odd_dir)
    once = publish.zero_fill(panel)
    assert once.columns == panel.columns
    assert once.count() == panel.count()
    nulls = once.select(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in once.columns]).first()
    assert all(v == 0 for v in nulls)
    twice = publish.zero_fill(once)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_zero_fill_values(spark):
    df = spark.createDataFrame(
        [(None, None, None, float("nan")), (" Åland ", 1995, "X", -2.5)], "country string, year bigint, iso_code string, gdp double"
    )
    rows = publish.zero_fill(df).collect()
    assert tuple(rows[0]) == ("0", 0, "0", 0.0)
    assert tuple(rows[1]) == (" Åland ", 1995, "X", -2.5)


def test_envelope_is_json_of_the_row(spark, sf0001):
    rows = publishing.envelope_wrap(spark, sf0001).collect()
    panel = publish.zero_fill(tables.panel(spark, sf0001)).collect()
    assert len(rows) == len(panel)
    for r in rows:
        m = json.loads(r.message)
        assert (m["timestamp"], m["user_id"], m["event_type"], m["related_id"]) == (
            r.event_timestamp, r.user_id, r.event_type, r.related_id)
        assert 1000 <= r.user_id <= 9999 and 100 <= r.related_id <= 999
        assert r.event_type in publish.EVENT_TYPES
        assert m["data"]["country"] == r.country and m["data"]["year"] == r.year
        assert len(m["data"]) == 25


def test_envelope_key_depends_only_on_content(spark):
    df = spark.createDataFrame([("A", 2000, 1.0), ("A", 2000, 1.0), ("B", 2000, 1.0)], "country string, year bigint, gdp double")
    rows = publish.wrap_envelope(df).collect()
    assert (rows[0].user_id, rows[0].event_type, rows[0].related_id) == (rows[1].user_id, rows[1].event_type, rows[1].related_id)


def test_publish_count_and_round_trip(spark, sf0001, scratch):
    panel = tables.panel(spark, sf0001)
    n = publishing.publish_panel(spark, panel, scratch)
    assert n == panel.count()
    written = topic.read_batch(spark, scratch)
    assert written.count() == n
    assert written.select("msg_partition", "msg_offset").distinct().count() == n
    texts = [r.v for r in written.select(F.col("value").cast("string").alias("v")).collect()]
    countries = [json.loads(t)["data"]["country"] for t in texts]
    panel_countries = pq.read_table(f"{sf0001}/energy_panel.parquet").column("country").to_pylist()
    # A missing text cell is published as the JSON number 0.
    assert countries.count(0) == panel_countries.count(None)
    assert sorted(c for c in countries if c != 0) == sorted(c for c in panel_countries if c is not None)


def test_publish_query_reports_count(spark, sf0001):
    rows = publishing.publish_panel_messages(spark, sf0001).collect()
    assert {r.n_published for r in rows} == {len(rows)}


def test_missing_text_published_as_number(spark, scratch):
    df = spark.createDataFrame([(None, 2000, None, None)], "country string, year bigint, iso_code string, gdp double")
    publishing.publish_panel(spark, df, scratch)
    (text,) = [r.v for r in topic.read_batch(spark, scratch).select(F.col("value").cast("string").alias("v")).collect()]
    data = json.loads(text)["data"]
    assert data == {"country": 0, "year": 2000, "iso_code": 0, "gdp": 0.0}


def test_panel_csv_round_trip_with_inferred_types(spark, sf0001, scratch):
    from wattline.sources import csv_files

    panel = publishing.panel_scan(spark, sf0001)
    path = f"{scratch}/panel_csv"
    csv_files.write_csv(panel, path)
    back = csv_files.read_csv(spark, path)
    assert back.columns == panel.columns
    assert dict(back.dtypes)["population"] == "double"
    assert sorted(map(tuple, back.select(*panel.columns).collect()), key=repr) == sorted(
        map(tuple, panel.collect()), key=repr)
