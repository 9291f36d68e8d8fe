"""Hand-written messages covering the refine rules, with ANSI mode on and off.

All values are invented for the test.
"""

from __future__ import annotations

import copy
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from wattline.operators import refine
from wattline.plans import refine_jobs

BASE = {
    "timestamp": "2024-01-01 00:00:00.000001", "user_id": 1000, "event_type": "emissions_log", "related_id": 100,
    "data": {"country": "A", "year": 2000, "population": 10, "gdp": 1000, "energy_per_capita": 50,
             "energy_per_gdp": 0.5, "electricity_generation": 200, "renewables_electricity": 50,
             "fossil_electricity": 100, "carbon_intensity_elec": 400},
}


def _msg(**data_changes):
    m = copy.deepcopy(BASE)
    for k, v in data_changes.items():
        if v is _ABSENT:
            m["data"].pop(k)
        else:
            m["data"][k] = v
    return m


_ABSENT = object()


def _frame(spark, texts):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, 0, t0 + dt.timedelta(seconds=i), None if t is None else t.encode("utf-8") if isinstance(t, str) else t)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "msg_offset bigint, msg_partition int, publish_time timestamp, value binary")


def _gold(spark, texts):
    return refine.gold_from_messages(_frame(spark, texts)).collect()


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def test_base_indicators(spark, ansi):
    (g,) = _gold(spark, [json.dumps(BASE)])
    assert (g.renewable_ratio, g.fossil_ratio, g.gdp_per_capita, g.energy_efficiency_score, g.carbon_risk_score) == (
        0.25, 0.5, 100.0, 20.0, 200.0)


@pytest.mark.parametrize("gen", [0, None])
def test_zero_generation(spark, ansi, gen):
    (g,) = _gold(spark, [json.dumps(_msg(electricity_generation=gen))])
    assert (g.renewable_ratio, g.fossil_ratio, g.carbon_risk_score) == (0.0, 0.0, 0.0)


def test_zero_population_and_energy(spark, ansi):
    (g,) = _gold(spark, [json.dumps(_msg(population=0, energy_per_capita=0))])
    assert (g.gdp_per_capita, g.energy_efficiency_score) == (0.0, 0.0)


def test_no_clamping(spark, ansi):
    (g,) = _gold(spark, [json.dumps(_msg(renewables_electricity=300))])
    assert g.renewable_ratio == 1.5


def test_energy_per_gdp_null_in_silver_zero_in_gold(spark, ansi):
    df = _frame(spark, [json.dumps(_msg(energy_per_gdp=None))])
    (s,) = refine.silver_from_messages(df).collect()
    (g,) = refine.gold_from_messages(df).collect()
    assert s.energy_per_gdp is None and g.energy_per_gdp == 0.0


@pytest.mark.parametrize("change", [{"country": None}, {"year": None}, {"country": _ABSENT}, {"year": _ABSENT},
                                    {"year": "abc"}, {"year": "2e3"}, {"year": ""}])
def test_dropped(spark, ansi, change):
    assert _gold(spark, [json.dumps(_msg(**change))]) == []


@pytest.mark.parametrize("year,expected", [(2000.0, 2000), ("2000.7", 2000), ("2000", 2000)])
def test_year_forms(spark, ansi, year, expected):
    (g,) = _gold(spark, [json.dumps(_msg(year=year))])
    assert g.year == expected


def test_zero_keys_kept(spark, ansi):
    (g,) = _gold(spark, [json.dumps(_msg(country=0, year=0))])
    assert (g.country, g.year) == ("0", 0)


@pytest.mark.parametrize("gdp,expected", [("12.5", 12.5), ("abc", 0.0)])
def test_gdp_text(spark, ansi, gdp, expected):
    (g,) = _gold(spark, [json.dumps(_msg(gdp=gdp))])
    assert g.gdp == expected


def test_bare_nan_keeps_row(spark, ansi):
    text = json.dumps(_msg(gdp=float("nan")))
    assert "NaN" in text
    (g,) = _gold(spark, [text])
    assert g.gdp == 0.0 and g.country == "A"


def test_bad_user_id(spark, ansi):
    m = copy.deepcopy(BASE)
    m["user_id"] = "oops"
    df = _frame(spark, [json.dumps(m)])
    (s,) = refine.silver_from_messages(df).collect()
    (g,) = refine.gold_from_messages(df).collect()
    assert s.user_id is None and g.user_id == 0


def test_extra_field_ignored(spark, ansi):
    (g,) = _gold(spark, [json.dumps(_msg(extra_field=1))])
    assert g.country == "A"


@pytest.mark.parametrize("text", ['{"timestamp": "x", "data": {"country": "A"', "not json", "", None, b"\xff\xfe{"])
def test_malformed_dropped(spark, ansi, text):
    assert _gold(spark, [text]) == []


def test_duplicates(spark, ansi):
    first = json.dumps(BASE)
    later = json.dumps(_msg(gdp=2000))
    other = copy.deepcopy(BASE)
    other["related_id"] = 101
    rows = _gold(spark, [first, first, later, json.dumps(other)])
    assert len(rows) == 2
    assert {r.related_id: r.gdp for r in rows} == {100: 1000.0, 101: 1000.0}


def test_empty_input(spark, ansi):
    assert _gold(spark, []) == []


def test_no_python_in_refine_plan(spark):
    plan = refine.gold_from_messages(_frame(spark, [json.dumps(BASE)]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("from_json") == 2  # the second one only runs where the first failed


def test_fields_keep_their_types_and_places(spark):
    """Made-up messages: ids in quotes, payloads that are text or a list, names outside the payload, and odd numbers."""
    texts = [
        '{"user_id": "1234", "related_id": 7, "data": {"country": "X", "year": 2000, "gdp": "12d"}}',
        '{"user_id": 1234, "event_type": "t", "data": "text"}',
        '{"user_id": 1234, "event_type": "t", "data": [1, 2]}',
        '{"year": 1900, "data": {"country": "X", "year": "2001", "gdp": "Infinity", "population": "1e3"}}',
    ]
    rows = [(i, 0, bytearray(t.encode())) for i, t in enumerate(texts)]
    messages = spark.createDataFrame(rows, "msg_offset long, msg_partition long, value binary").withColumn("publish_time", F.current_timestamp())
    found = refine.parse_records(messages).orderBy("msg_offset").collect()
    assert [(r["user_id"], r["related_id"], r["country"], r["year"], r["gdp"], r["is_object"]) for r in found] == [
        (None, 7, "X", 2000, None, True), (1234, None, None, None, None, True), (1234, None, None, None, None, True),
        (None, None, "X", 2001, None, True),
    ]
    assert found[1]["event_type"] == "t" and found[3]["population"] == 1000.0


def test_only_text_and_numbers_are_keys(spark, ansi):
    """Made-up payload keys of every JSON type."""
    countries = ['true', '{"a": 1}', '["x"]', "null", "NaN", '"NaN"', '""', "0", "12.5", '"a\\u00f8"']
    years = ["10000000.0", "1995.9", "-0.5", '"1995.4"', '"2e3"', "true", "[1]", "NaN", "99999999999", "1995"]
    texts = ['{"data": {"country": %s, "year": %s}}' % pair for pair in zip(countries, years)]
    found = refine.parse_records(_frame(spark, texts)).orderBy("msg_offset").collect()
    assert [r["country"] for r in found] == [None, None, None, None, None, "NaN", "", "0", "12.5", "a\u00f8"]
    assert [r["year"] for r in found] == [10_000_000, 1995, 0, 1995, None, None, None, None, None, 1995]


def _written(spark, texts, scratch, job):
    _frame(spark, texts).write.parquet(f"{scratch}/energy_messages.parquet")
    return job(spark, scratch).orderBy("msg_offset").collect()


def test_envelopes_with_mistyped_fields_and_quoted_nan(spark, ansi, scratch):
    """Made-up envelopes: text fields that hold numbers or lists, and NaN as a token and as text."""
    texts = [
        '{"timestamp": ["x"], "event_type": 5, "data": {"a": "NaN", "b": NaN, "c": "x: NaN,", "d": [NaN]}}',
        '{"timestamp": "t", "event_type": NaN, "data": "NaN"}',
    ]
    a, b = _written(spark, texts, scratch, refine_jobs.envelope_parse)
    assert (a["event_timestamp"], a["event_type"], b["event_timestamp"], b["event_type"]) == (None, None, "t", None)
    assert a["data_json"] == '{"a":"NaN","b":NaN,"c":"x: NaN,","d":[NaN]}'


def test_numbers_keep_their_text_beside_braces(spark, ansi, scratch):
    """Made-up payloads with braces in text, nested objects, and numbers in several notations."""
    texts = [
        '{"year": 1, "data": {"country": "a}{\\"1", "x": {"gdp": 2}, "gdp": 7086998387.0, "population": -1.50e+3, "year": "2e3"}}',
        '{"data": {"gdp": NaN, "population": "NaN", "year": null}}',
    ]
    a, b = _written(spark, texts, scratch, refine_jobs.payload_fields)
    assert (a["country"], a["gdp"], a["population"], a["year"]) == ('a}{"1', "7086998387.0", "-1.50e+3", "2e3")
    assert (b["gdp"], b["population"], b["year"]) == (None, "NaN", None)
