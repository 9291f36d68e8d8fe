"""Plain-Python versions of the refine rules, used to check the Spark jobs.

They read the same Parquet files with pyarrow and apply the documented rules
record by record, so a mismatch points at the Spark implementation.
"""

from __future__ import annotations

import json
import math
import re

import pyarrow.parquet as pq

PAYLOAD = ["country", "year", "population", "gdp", "energy_per_capita", "energy_per_gdp",
           "electricity_generation", "renewables_electricity", "fossil_electricity", "carbon_intensity_elec"]
MEASURES = PAYLOAD[2:]
FILLED = [m for m in MEASURES if m != "energy_per_gdp"]
_INT_TEXT = re.compile(r"^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$")


def decode(value):
    return None if value is None else value.decode("utf-8", "replace")


def parse(text):
    """The envelope as a dict, or None when the text is not a JSON object."""
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def leaf_text(value):
    """A payload leaf as text: strings as is, numbers as text, NaN and null missing."""
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    return json.dumps(value)


def lenient_int(text):
    if text is None:
        return None
    m = _INT_TEXT.match(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def lenient_double(text):
    if text is None:
        return None
    try:
        v = float(text)
    except ValueError:
        return None
    return None if math.isnan(v) else v


def strict_int(value):
    if isinstance(value, bool) or not isinstance(value, int):
        return None
    return value if -(2**31) <= value < 2**31 else None


def flat_records(path):
    """One dict per distinct record, with the flat typed fields and parse flags."""
    rows = pq.read_table(path).to_pylist()
    seen = {}
    for r in rows:
        rid = (r["msg_partition"], r["msg_offset"])
        if rid in seen:
            continue
        text = decode(r["value"])
        env = parse(text)
        data = env.get("data") if env else None
        data = data if isinstance(data, dict) else {}
        rec = {
            "msg_partition": r["msg_partition"], "msg_offset": r["msg_offset"], "publish_time": r["publish_time"],
            "raw_message": text, "is_object": env is not None,
            "event_timestamp": leaf_text(env.get("timestamp")) if env else None,
            "user_id": strict_int(env.get("user_id")) if env else None,
            "event_type": leaf_text(env.get("event_type")) if env else None,
            "related_id": strict_int(env.get("related_id")) if env else None,
            "country": leaf_text(data.get("country")),
            "year": lenient_int(leaf_text(data.get("year"))),
        }
        for m in MEASURES:
            rec[m] = lenient_double(leaf_text(data.get(m)))
        seen[rid] = rec
    return list(seen.values())


def silver_rows(path):
    """Silver as dicts keyed by (country, year, event_type, related_id)."""
    best = {}
    for rec in flat_records(path):
        if rec["country"] is None or rec["year"] is None:
            continue
        for m in FILLED:
            if rec[m] is None:
                rec[m] = 0.0
        key = (rec["country"], rec["year"], rec["event_type"], rec["related_id"])
        order = (rec["publish_time"], rec["msg_partition"], rec["msg_offset"])
        if key not in best or order < best[key][0]:
            best[key] = (order, rec)
    return {k: v[1] for k, v in best.items()}


def _div(a, b):
    return None if b == 0 else a / b


def gold_rows(path):
    out = {}
    for key, s in silver_rows(path).items():
        g = dict(s)
        g["renewable_ratio"] = _div(s["renewables_electricity"], s["electricity_generation"])
        g["fossil_ratio"] = _div(s["fossil_electricity"], s["electricity_generation"])
        g["gdp_per_capita"] = _div(s["gdp"], s["population"])
        g["energy_efficiency_score"] = _div(s["gdp"], s["energy_per_capita"])
        g["carbon_risk_score"] = None if g["fossil_ratio"] is None else s["carbon_intensity_elec"] * g["fossil_ratio"]
        for c in ("user_id", "related_id", "energy_per_gdp", "renewable_ratio", "fossil_ratio", "gdp_per_capita",
                  "energy_efficiency_score", "carbon_risk_score"):
            if g[c] is None or (isinstance(g[c], float) and math.isnan(g[c])):
                g[c] = 0 if c in ("user_id", "related_id") else 0.0
        out[key] = g
    return out


def raw_leaf_texts(path):
    """Payload leaves as written: numbers keep their literal text; NaN and null are missing."""
    out = {}
    for r in pq.read_table(path).to_pylist():
        rid = (r["msg_partition"], r["msg_offset"])
        text = decode(r["value"])
        try:
            obj = json.loads(text, parse_float=str, parse_int=str, parse_constant=lambda c: None) if text else None
        except ValueError:
            obj = None
        data = obj.get("data") if isinstance(obj, dict) else None
        data = data if isinstance(data, dict) else {}
        row = {}
        for f in PAYLOAD:
            v = data.get(f)
            row[f] = v if v is None or isinstance(v, str) else json.dumps(v)
        out[rid] = row
    return out


def rejected(path):
    """Distinct records silver drops, with their reason."""
    out = {}
    for rec in flat_records(path):
        rid = (rec["msg_partition"], rec["msg_offset"])
        if not rec["is_object"]:
            out[rid] = "not_json"
        elif rec["country"] is None:
            out[rid] = "missing_country"
        elif rec["year"] is None:
            out[rid] = "missing_year"
    return out
