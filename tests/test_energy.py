"""Electricity by source, drivers of emissions, publishing only changes, and estimates for missing intensities."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest

from wattline.operators import energy, models, publish, refine
from wattline.plans import publishing
from wattline.sources import topic

UTC = dt.timezone.utc
COLUMNS = [c.split()[0] for c in publish.PANEL_SCHEMA.split(", ")]


def _panel(spark, rows):
    return spark.createDataFrame([tuple((dict.fromkeys(COLUMNS) | r)[c] for c in COLUMNS) for r in rows], publish.PANEL_SCHEMA)


def _records(spark, messages):
    """Made-up topic records from (clock text, payload) pairs, one offset each."""
    rows = [
        (i, 0, dt.datetime(2024, 1, 1, tzinfo=UTC), payload if isinstance(payload, bytes) else json.dumps(
            {"timestamp": clock, "user_id": 1000, "event_type": "emissions_log", "related_id": 100, "data": payload}).encode())
        for i, (clock, payload) in enumerate(messages)
    ]
    return spark.createDataFrame(rows, topic.RECORD_SCHEMA)


def test_the_mix_comes_from_the_newest_record_alone(spark):
    records = _records(spark, [
        ("2024-02-01", {"country": "A", "year": 2000, "electricity_generation": 8, "coal_electricity": "2", "solar_electricity": None}),
        ("2024-01-01", {"country": "A", "year": 2000, "electricity_generation": 9, "wind_electricity": 5}),
        ("2024-01-01", {"country": "B", "year": "2001.0", "gas_electricity": 3.5, "oil_electricity": float("nan")}),
        ("2024-01-01", {"country": None, "year": 2000, "gas_electricity": 1}),
        ("", b"junk"),
    ])
    found = energy.electricity_mix(refine.newest_measures(records, energy.MIX_MEASURES)).collect()
    mix = {(r.country, r.year, r.source): (r.generation, r.share) for r in found}
    expected = {("A", 2000, s): (0.0, 0.0) for s in energy.SOURCES} | {("B", 2001, s): (0.0, None) for s in energy.SOURCES}
    expected |= {("A", 2000, "coal"): (2.0, 0.25), ("B", 2001, "gas"): (3.5, None)}
    assert len(found) == 18 and mix == expected


def test_drivers_add_up_to_the_change(spark):
    def row(country, year, e, p, g, w):
        return {"country": country, "year": year, "greenhouse_gas_emissions": e, "population": p, "gdp": g, "electricity_generation": w}

    rows = [
        row("A", 2000, 10.0, 5.0, 100.0, 20.0), row("A", 2001, 12.0, 6.0, 90.0, 30.0), row("A", 2001, 12.0, 6.0, 90.0, 30.0),
        row("A", 2002, 12.0, 5.0, 95.0, 31.0), row("A", 2004, 9.0, 5.0, 95.0, 31.0),
        row("B", 2000, 1.0, 1.0, 1.0, 1.0), row("B", 2001, 2.0, 1.0, 1.0, 1.0), row("B", 2001, 2.0, 1.0, None, 1.0),
        row("C", 2000, 0.0, 1.0, 1.0, 1.0), row("C", 2001, 2.0, 1.0, 1.0, 1.0), row("C", 2002, 2.0, 1.0, float("nan"), 1.0),
        row(None, 2000, 1.0, 1.0, 1.0, 1.0), row(None, 2001, 1.0, 1.0, 1.0, 1.0), row("D", None, 1.0, 1.0, 1.0, 1.0),
    ]
    found = {(r.country, r.year): r for r in energy.emission_drivers(_panel(spark, rows)).collect()}
    assert set(found) == {("A", 2001), ("A", 2002)}
    for r in found.values():
        assert sum(r[3:]) == pytest.approx(r.change)
    mean = 2 / math.log(12 / 10)
    effects = [mean * math.log(x) for x in (6 / 5, (90 / 6) / (100 / 5), (30 / 90) / (20 / 100), (12 / 30) / (10 / 20))]
    assert list(found["A", 2001][3:]) == pytest.approx(effects)
    assert found["A", 2002].change == 0 and found["A", 2002].population_effect == pytest.approx(12 * math.log(5 / 6))
    assert energy.emission_drivers(_panel(spark, rows[:1])).count() == 0


def test_only_changes_are_published_and_only_once(spark, scratch):
    panel = _panel(spark, [
        {"country": "A", "year": 2000, "gdp": 1.5}, {"country": "A", "year": 2000, "gdp": 1.5}, {"country": "A", "year": 2001, "gdp": 2.0},
        {"country": "A", "year": 2002, "gdp": 1.0}, {"country": "A", "year": 2002, "gdp": 2.0},
        {"country": " Æ \"x\"", "year": 2000, "iso_code": "Æ"}, {"year": 2000, "gdp": 7.0}, {"country": "B", "gdp": float("nan")},
    ])
    records = _records(spark, [
        ("2024-02-01", {"country": "A", "year": 2000, "gdp": 1.5}), ("2024-01-01", {"country": "A", "year": 2000, "gdp": 9}),
        ("2024-02-01", {"country": "A", "year": 2001, "gdp": 3, "wind_electricity": 1}), ("2024-02-01", {"country": "Z", "year": 2001}),
    ])
    landing = os.path.join(scratch, "landing")
    changes, n = publishing.publish_changes(spark, panel, records, os.path.join(scratch, "first"), landing)
    found = {(r.country, r.year): (r.status, r.n_changed) for r in changes.collect()}
    new = ("new", None)
    assert found == {("A", 2001): ("changed", 2), (' Æ "x"', 2000): new, ("0", 2000): new, ("B", 0): new} and n == 4
    assert spark.read.parquet(os.path.join(scratch, "first", "quarantine")).count() == 2
    sent = topic.read_batch(spark, landing)
    texts = {r.message for r in changes.collect()}
    assert {bytes(r.value).decode() for r in sent.collect()} == texts
    nameless = next(m for m in map(json.loads, texts) if m["data"]["gdp"] == 7)
    assert nameless["data"]["country"] == 0 and set(nameless["data"]) == set(COLUMNS)
    again, n = publishing.publish_changes(spark, panel, records.union(sent), os.path.join(scratch, "second"), landing)
    assert (again.count(), n) == (0, 0)


def _gold(spark, labels):
    rows = [(f"C{i % 7}", 1990 + i % 30, "emissions_log", i, float(i % 11), 0.1 * (i % 5), 0.2, 3.0, label) for i, label in enumerate(labels)]
    names = [*refine.EVENT_KEY, *models.FEATURES[1:], models.LABEL]
    return models.training_frame(spark.createDataFrame(rows, names))


def test_missing_labels_are_estimated_by_the_best_model(spark):
    labels = [0.0 if i % 4 == 0 else 100.0 + 3 * (i % 11) + (i % 30) for i in range(240)]
    filled, results, best = models.fill_missing(_gold(spark, labels))
    rows = {r.related_id: r for r in filled.collect()}
    assert len(rows) == 240 and len(results) == 5 and best is not None
    assert {r.model for r in rows.values()} == {models.best(results)}
    for i, label in enumerate(labels):
        assert rows[i].observed == (label or None) and (rows[i].estimate is None) == bool(label)
    # The label is linear in the features, so the best model finds it.
    assert all(r.estimate == pytest.approx(100 + 3 * (i % 11) + i % 30, abs=0.1) for i, r in rows.items() if i % 4 == 0)


def test_without_known_labels_nothing_is_estimated(spark):
    filled, results, best = models.fill_missing(_gold(spark, [0.0, 0.0]))
    assert [(r.observed, r.estimate, r.model) for r in filled.collect()] == [(None, None, None)] * 2
    assert results == [] and best is None


def test_the_earlier_model_wins_a_tie():
    nan = float("nan")
    assert models.best([("a", 1, 1, nan), ("b", 1, 1, 0.5), ("c", 1, 1, 0.5), ("d", 1, 1, None)]) == "b"
    assert models.best([("a", 1, 1, nan)]) is None
