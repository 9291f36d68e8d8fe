"""The table of admitted keys and the table of newest figures."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wattline.operators import refine
from wattline.sources import tables, topic
from wattline.streaming import figures, jobs, medallion
from wattline.streaming.keyed_table import KeyedTable
from wattline.streaming.medallion import Layout


def _numbers(spark, start, n):
    return spark.range(start, start + n).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), F.lit("x").alias("v"))


def test_a_lookup_reads_about_as_much_when_the_table_has_grown(spark, scratch):
    table = KeyedTable(scratch, _numbers(spark, 0, 1).schema, ("k",), rows_per_folder=50)
    few, read, start = _numbers(spark, 0, 3), [], 0
    for batch, n in enumerate([500, 4500, 1]):
        table.add(_numbers(spark, start, n), batch)
        start += n
        found = table.earlier(few, batch + 1)
        assert {r["k"] for r in few.collect()} <= {r["k"] for r in found.collect()}
        read.append(found.count())
    assert read[1] <= 3 * 50 * 1.6 and start == table.rows(spark).count() == 5001


def test_a_replayed_batch_changes_nothing(spark, scratch):
    table = KeyedTable(scratch, _numbers(spark, 0, 1).schema, ("k",), rows_per_folder=5)
    for batch in (0, 1, 1, 2, 2):
        table.add(_numbers(spark, 10 * batch, 10), batch)
        assert table.earlier(_numbers(spark, 0, 30), batch).count() == 10 * batch
    assert table.rows(spark).count() == 30


def test_admitted_keys_are_rebuilt_from_silver(spark, sf0001, scratch):
    """Tables from before the keys were kept have only silver."""
    records = tables.messages(spark, sf0001)
    landing, layout = os.path.join(scratch, "landing"), Layout(os.path.join(scratch, "deploy"))
    topic.publish(records.coalesce(1), landing)
    medallion.run_medallion(spark, landing, layout)
    bronze = spark.read.schema(medallion.BRONZE_SCHEMA).parquet(layout.bronze)
    moved = Layout(os.path.join(scratch, "moved"))
    spark.read.schema(medallion.SILVER_SCHEMA).parquet(layout.silver).write.partitionBy("micro_batch").parquet(moved.silver)
    n = medallion.read_silver(spark, moved).count()
    medallion.SilverMerge(moved, keys_per_folder=100)(bronze, 1)
    assert medallion.read_silver(spark, moved).count() == n


def _newest(records):
    """Plain Python: the newest record of each country and year."""
    best = {}
    for r in refine.admit(refine.parse_records(records)).collect():
        stamp = r["event_timestamp"]
        order = (stamp is not None, (stamp or "").encode(), r["publish_time"], r["msg_partition"], r["msg_offset"])
        key = (r["country"], r["year"])
        if key not in best or order > best[key][0]:
            best[key] = (order, (stamp, r["gdp"], r["carbon_intensity_elec"], r["energy_per_gdp"] or 0.0))
    return {k: v for k, (_, v) in best.items()}


def _figures(df):
    found = df.select("country", "year", "event_timestamp", "gdp", "carbon_intensity_elec", "energy_per_gdp").collect()
    assert len({(r[0], r[1]) for r in found}) == len(found)
    return {(r[0], r[1]): tuple(r[2:]) for r in found}


def test_newest_figures(spark, sf0001):
    found = jobs.current_figures(spark, sf0001)
    assert found.columns == list(figures.COLUMNS)
    assert _figures(found) == _newest(tables.messages(spark, sf0001))


@pytest.mark.parametrize("seed", [1, 2])
def test_arrival_order_and_restarts_do_not_matter(spark, sf0001, scratch, seed):
    records = tables.messages(spark, sf0001)
    landing, layout = os.path.join(scratch, "landing"), Layout(os.path.join(scratch, "deploy"))
    part = F.pmod(F.xxhash64(F.lit(seed), "msg_offset"), F.lit(3))
    for drop in ([0], [1, 0], [2]):
        for i in drop:
            topic.publish(records.where(part == i).coalesce(1), landing)
        medallion.start_bronze(spark, landing, layout).awaitTermination()
        figures.start_figures(spark, layout, files_per_batch=1, rows_per_folder=300).awaitTermination()
    assert _figures(figures.read_figures(spark, layout)) == _newest(records)
