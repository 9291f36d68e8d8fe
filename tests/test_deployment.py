"""One lasting deployment: refreshes, panel editions, live monitors, and the fields that messages carry."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wattline.operators import publish, refine
from wattline.plans import refine_jobs
from wattline.sources import csv_files, tables, topic
from wattline.streaming import deployment, jobs, medallion, monitors
from wattline.streaming.medallion import Layout


def _years(gold):
    found = defaultdict(list)
    for year, intensity in gold.select("year", "carbon_intensity_elec").collect():
        found[year].append(intensity)
    return {year: (len(v), pytest.approx(sum(v) / len(v))) for year, v in found.items()}


def test_refresh_compares_gold_before_and_after(spark, sf0001):
    cutoff = F.lit(dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc))
    messages = tables.messages(spark, sf0001)
    before = _years(refine.gold_from_messages(messages.where(F.col("publish_time") < cutoff)))
    after = _years(refine.gold_from_messages(messages))
    found = jobs.gold_refresh(spark, sf0001).collect()
    assert {r["year"]: (r["n_after"], r["mean_after"]) for r in found} == after
    assert {r["year"]: (r["n_before"], r["mean_before"]) for r in found} == {y: before.get(y, (0, None)) for y in after}


def test_a_refresh_refines_only_new_messages(spark, sf0001, scratch):
    records, layout = tables.messages(spark, sf0001), Layout(os.path.join(scratch, "deploy"))
    landing, new = os.path.join(scratch, "landing"), F.col("msg_offset") % 50 == 0
    topic.publish(records.where(~new).coalesce(1), landing)
    deployment.refresh(spark, landing, layout)
    topic.publish(records.where(new).coalesce(1), landing)
    deployment.refresh(spark, landing, layout)
    silver = spark.read.schema(medallion.SILVER_SCHEMA).parquet(layout.silver)
    by_batch = dict(silver.groupBy("micro_batch").count().collect())
    assert set(by_batch) == {0, 1} and by_batch[1] <= records.where(new).count()
    exports = os.listdir(layout.path("refreshes"))
    sizes = {csv_files.read_csv(spark, layout.path("refreshes", e, "gold-csv"), medallion.GOLD_SCHEMA).count() for e in exports}
    assert sizes == {by_batch[0], by_batch[0] + by_batch[1]}


def test_an_edition_loads_sound_rows_once(spark, scratch):
    """A made-up edition with repeated lines, contradictions, missing cells and odd text."""
    columns = [c.split()[0] for c in publish.PANEL_SCHEMA.split(", ")]

    def row(country, year, gdp, iso="X"):
        values = dict.fromkeys(columns) | {"country": country, "year": year, "gdp": gdp, "iso_code": iso}
        return tuple(values[c] for c in columns)

    rows = [
        row(' "Ærø", A\n', 2000, 5.0), row(' "Ærø", A\n', 2000, 5.0), row("B", 2000, 1.0), row("B", 2000, 2.0),
        row("B", 2001, 1.0), row("C", 2000, None), row("C", 2000, 0.0), row("", 2002, 3.0), row("0", 2002, 3.0),
        row("D", 2003, 1.0, "D"), row("D", 2003, 1.0, "E"), row("E", None, float("nan")),
    ]
    path, layout = os.path.join(scratch, "edition"), Layout(os.path.join(scratch, "deploy"))
    csv_files.write_csv(spark.createDataFrame(rows, publish.PANEL_SCHEMA), path)
    expected = [("0", 2002, 3.0), ("B", 2001, 1.0), ("C", 2000, 0.0), ("E", 0, 0.0), (' "Ærø", A\n', 2000, 5.0)]
    for load in (1, 2):
        assert deployment.load_edition(spark, path, layout) == 8
        found = medallion.read_gold(spark, layout).select("country", "year", "gdp").collect()
        assert sorted(map(tuple, found)) == sorted(expected)
        assert medallion.read_bronze(spark, layout).count() == 8 * load
    assert spark.read.parquet(layout.path("quarantine")).groupBy("country").count().count() == 2


def test_monitors_of_a_topic_without_valid_messages(spark, scratch):
    junk = spark.createDataFrame([(0, 0, dt.datetime(2024, 1, 1), bytearray(b"junk"))], topic.RECORD_SCHEMA)
    junk.write.parquet(f"{scratch}/energy_messages.parquet")
    assert dict(jobs.streaming_layer_counts(spark, scratch).collect()) == {"bronze": 1, "silver": 0, "gold": 0}
    assert jobs.streaming_yearly_mean(spark, scratch).collect() == []


def test_each_drop_of_messages_updates_the_live_counts(spark, sf0001, scratch):
    records, landing, layout = tables.messages(spark, sf0001), os.path.join(scratch, "landing"), Layout(os.path.join(scratch, "deploy"))
    medallion.ensure_tables(spark, layout)
    queries = [monitors.start_layer_count(spark, layout, layer, False) for layer in ("bronze", "gold")]
    found = []
    for i in range(3):
        topic.publish(records.where(F.col("msg_offset") % 3 == i).coalesce(1), landing)
        medallion.run_medallion(spark, landing, layout)
        for q in queries:
            q.processAllAvailable()
        found.append(dict(monitors.read_layer_counts(spark, layout).collect()))
    for q in queries:
        q.stop()
    assert found[0]["gold"] < found[1]["gold"] < found[2]["gold"] == medallion.read_gold(spark, layout).count()
    assert found[2]["bronze"] == records.count()
