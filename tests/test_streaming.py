"""The streaming job against the batch refinement, across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from wattline.operators import refine
from wattline.plans import dashboard_jobs, refine_jobs
from wattline.sources import tables, topic
from wattline.streaming import jobs, medallion, monitors
from wattline.streaming.medallion import Layout

_NO_CLOCK = [c for c in refine.GOLD_COLUMNS if c != "ingestion_time"]


def _rows(df, cols=_NO_CLOCK):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_stream_equals_batch(spark, sf001):
    assert _rows(jobs.gold_enrich(spark, sf001)) == _rows(refine_jobs.gold(spark, sf001))


def test_bronze_keeps_every_record(spark, sf001):
    bronze = jobs.bronze_ingest(spark, sf001)
    assert bronze.columns == ["raw_message", "ingestion_time"]
    assert bronze.count() == tables.messages(spark, sf001).count()


@pytest.mark.parametrize("broadcast_keys", [1_000_000, 0])
def test_many_micro_batches_equal_batch(spark, sf0001, scratch, broadcast_keys):
    """Records land in publish-time order, one file per drop, one file per micro-batch.

    Both dedup probes are covered: broadcast batch keys, and the shuffled anti-join.
    """
    records = tables.messages(spark, sf0001)
    landing = os.path.join(scratch, "landing")
    bounds = [dt.datetime(2024, m, 1, tzinfo=dt.timezone.utc) for m in (1, 3, 5, 7, 9, 11)] + [None]
    lo = None
    for hi in bounds:
        part = records
        if lo is not None:
            part = part.where(F.col("publish_time") >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col("publish_time") < F.lit(hi))
        topic.publish(part.coalesce(1), landing)
        lo = hi
    layout = Layout(os.path.join(scratch, "deploy"))
    medallion.run_medallion(spark, landing, layout, options={"maxFilesPerTrigger": 1}, files_per_batch=1,
                            broadcast_keys=broadcast_keys)
    silver = spark.read.schema(medallion.SILVER_SCHEMA).parquet(layout.silver)
    assert silver.select("micro_batch").distinct().count() > 1
    assert _rows(medallion.read_gold(spark, layout)) == _rows(refine_jobs.gold(spark, sf0001))


def test_restart_equals_one_run(spark, sf001):
    assert _rows(jobs.medallion_restart(spark, sf001)) == _rows(refine_jobs.gold(spark, sf001))


def test_rerun_adds_nothing(spark, sf0001, scratch):
    layout = Layout(scratch)
    source, options = jobs._source(sf0001)
    medallion.run_medallion(spark, source, layout, options=options)
    before = monitors.table_counts(spark, layout)
    medallion.run_medallion(spark, source, layout, options=options)
    assert monitors.table_counts(spark, layout) == before


def test_streaming_monitors(spark, sf0001):
    counts = {r.layer: r.n_rows for r in jobs.streaming_layer_counts(spark, sf0001).collect()}
    assert counts == {r.layer: r.n_rows for r in refine_jobs.layer_counts(spark, sf0001).collect()}
    got = {r.year: r.mean_carbon_intensity for r in jobs.streaming_yearly_mean(spark, sf0001).collect()}
    want = {r.year: r.mean_carbon_intensity for r in dashboard_jobs.yearly_mean_intensity(spark, sf0001).collect()}
    assert got.keys() == want.keys()
    for y in want:
        assert got[y] == pytest.approx(want[y], rel=1e-9)


def test_layer_scan_layers(spark, sf0001):
    assert jobs.layer_scan(spark, sf0001, "silver").columns == list(refine.SILVER_COLUMNS)
    assert jobs.layer_scan(spark, sf0001).columns == list(refine.GOLD_COLUMNS)


def test_ansi_off_same_result(spark, sf0001):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = _rows(jobs.gold_enrich(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert off == _rows(refine_jobs.gold(spark, sf0001))


def test_replayed_batch_rewrites_the_same_rows(spark, sf0001, scratch):
    """A micro-batch replayed after a failure (same id, same input) leaves silver and gold unchanged."""
    layout = Layout(scratch)
    source, options = jobs._source(sf0001)
    medallion.run_medallion(spark, source, layout, options=options)
    silver_before = _rows(medallion.read_silver(spark, layout), [c for c in refine.SILVER_COLUMNS if c != "ingestion_time"])
    gold_before = _rows(medallion.read_gold(spark, layout))
    bronze = spark.read.schema(medallion.BRONZE_SCHEMA).parquet(layout.bronze)
    medallion.SilverMerge(layout)(bronze, 0)
    silver = spark.read.schema(medallion.SILVER_SCHEMA).parquet(layout.silver)
    medallion.GoldMerge(layout)(silver.select("micro_batch"), 0)
    medallion.GoldMerge(layout)(silver.select("micro_batch"), 1)
    assert _rows(medallion.read_silver(spark, layout), [c for c in refine.SILVER_COLUMNS if c != "ingestion_time"]) == silver_before
    assert _rows(medallion.read_gold(spark, layout)) == gold_before


def test_monitors_do_not_count_rewritten_partitions_twice(spark, sf0001, scratch):
    layout = Layout(scratch)
    source, options = jobs._source(sf0001)
    medallion.run_medallion(spark, source, layout, options=options)
    first = {r.layer: r.n_rows for r in monitors.run_layer_counts(spark, layout).collect()}
    means = {r.year: r.mean_carbon_intensity for r in monitors.run_yearly_mean(spark, layout).collect()}
    silver = spark.read.schema(medallion.SILVER_SCHEMA).parquet(layout.silver)
    medallion.GoldMerge(layout)(silver.select("micro_batch"), 7)
    again = {r.layer: r.n_rows for r in monitors.run_layer_counts(spark, layout).collect()}
    means_again = {r.year: r.mean_carbon_intensity for r in monitors.run_yearly_mean(spark, layout).collect()}
    assert again == first == monitors.table_counts(spark, layout)
    assert means_again == means


def test_continuous_mode_keeps_layers_current(spark, sf0001, scratch):
    """All layers run at once on the default trigger while records keep landing, each drop as one file."""
    records = tables.messages(spark, sf0001)
    landing = os.path.join(scratch, "landing")
    cutoff = F.lit(dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc))
    topic.publish(records.where(F.col("publish_time") < cutoff).coalesce(1), landing)
    layout = Layout(os.path.join(scratch, "deploy"))
    queries = medallion.start_medallion(spark, landing, layout)
    try:
        for q in queries:
            q.processAllAvailable()
        topic.publish(records.where(F.col("publish_time") >= cutoff).coalesce(1), landing)
        for _ in range(2):
            for q in queries:
                q.processAllAvailable()
        assert all(q.isActive for q in queries)
        assert _rows(medallion.read_gold(spark, layout)) == _rows(refine_jobs.gold(spark, sf0001))
    finally:
        for q in queries:
            q.stop()


def test_topic_without_valid_messages_gives_empty_tables(spark, scratch):
    rows = [(i, 0, dt.datetime(2024, 1, 1), bytearray(b"junk")) for i in range(3)]
    records = spark.createDataFrame(rows, "msg_offset long, msg_partition int, publish_time timestamp, value binary")
    topic.publish(records, os.path.join(scratch, "landing"))
    layout = Layout(os.path.join(scratch, "deploy"))
    medallion.run_medallion(spark, os.path.join(scratch, "landing"), layout, console=True)
    counts = [medallion.read_layer(spark, layout, layer).count() for layer in ("bronze", "silver", "gold")]
    assert counts == [3, 0, 0]


def test_console_view_prints_every_row_in_pages(spark, capsys, monkeypatch):
    """Made-up rows, among them a missing name and one with a line break."""
    rows = [(i, {3: None, 4: "a\nb"}.get(i, f"Aland {i}"), i / 2) for i in range(25)]
    batch = spark.createDataFrame(rows, "id int, country string, ratio double")
    pages = []
    fetch = type(batch).toLocalIterator
    monkeypatch.setattr(type(batch), "toLocalIterator", lambda df: pages.append(df.rdd.glom().map(len).collect()) or fetch(df))
    medallion.ConsoleView(page=10)(batch, 7)
    assert len(pages) == 1 and sum(pages[0]) == 25 and max(pages[0]) <= 13
    head, table = capsys.readouterr().out.split("Batch: 7\n")
    lines = table.strip().split("\n")
    assert len({len(x) for x in lines[1:]}) == 1
    cells = [tuple(c.strip() for c in x.split("|")[1:-1]) for x in lines if x.startswith("|")]
    assert cells[0] == ("id", "country", "ratio")
    assert sorted(cells[1:]) == sorted((str(i), {3: "NULL", 4: "a\\nb"}.get(i, f"Aland {i}"), str(i / 2)) for i in range(25))
    medallion.ConsoleView(rows=5)(batch, 8)
    out = capsys.readouterr().out
    assert out.count("\n|") == 6 and "only showing top 5 rows" in out


def test_medallion_stream_prints_all_of_gold(spark, sf0001, capsys):
    gold = jobs.medallion_stream(spark, sf0001)
    printed = [x for x in capsys.readouterr().out.split("\n") if x.startswith("|")]
    assert len(printed) - 1 == gold.count() > 20
    assert all(x.count("|") == len(refine.GOLD_COLUMNS) + 1 for x in printed)


def test_large_micro_batches_are_not_broadcast(spark, scratch, monkeypatch):
    """Made-up messages, each with a key of its own; the second batch repeats half of the first."""
    sent = []
    broadcast = F.broadcast
    monkeypatch.setattr(F, "broadcast", lambda df: sent.append(df) or broadcast(df))
    message = F.format_string('{"event_type": "update", "related_id": %d, "data": {"country": "Aland", "year": 2000}}', "id")

    def batch(start, end):
        ids = spark.range(start, end)
        return ids.select(F.col("id").alias("msg_offset"), F.lit(0).alias("msg_partition"),
                          F.current_timestamp().alias("publish_time"), message.alias("raw_message"))

    layout = Layout(scratch)
    merge = medallion.SilverMerge(layout)
    merge(batch(0, 120_000), 0)
    merge(batch(60_000, 180_000), 1)
    assert not sent
    merge(batch(179_990, 180_010), 2)
    assert len(sent) == 1
    silver = medallion.read_silver(spark, layout)
    assert silver.count() == silver.select("related_id").distinct().count() == 180_010


def test_topic_in_a_remote_store_is_a_file_or_a_folder(spark, sf0001, scratch):
    want = tables.messages(spark, sf0001)
    want.repartition(2).write.parquet(os.path.join(scratch, "energy_messages.parquet"))
    for folder in (sf0001, scratch):
        assert jobs.bronze_ingest(spark, f"file://{folder}").count() == want.count()
