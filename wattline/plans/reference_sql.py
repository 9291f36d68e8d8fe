"""DuckDB reference SQL for the jobs in this package, used to test them.

Each constant computes the same result as the job of the same name, written
independently in DuckDB SQL over the input tables registered as views under
their own names. Only results that SQL can state exactly have an entry: jobs
that add wall-clock times or train models have none.

The message rules are restated here in SQL: a value counts as a JSON object
when DuckDB's parser says so; payload leaves are read as text (a bare NaN is
missing); years take the integer part of decimal text; measures are numbers
or numeric text; the earliest record (publish time, partition, offset) of
each (country, year, event_type, related_id) wins.
"""

from __future__ import annotations

# Payload fields and measures of the refine job, in silver order.
_PAYLOAD = ("country", "year", "population", "gdp", "energy_per_capita", "energy_per_gdp",
            "electricity_generation", "renewables_electricity", "fossil_electricity", "carbon_intensity_elec")
_MEASURES = _PAYLOAD[2:]
_FILLED = tuple(m for m in _MEASURES if m != "energy_per_gdp")


def _leaf(field: str) -> str:
    path = f"'$.data.{field}'"
    return (f"CASE WHEN json_type(j, {path}) = 'DOUBLE' AND isnan(TRY_CAST(json_extract_string(j, {path}) AS DOUBLE)) "
            f"THEN NULL ELSE json_extract_string(j, {path}) END")


def _int_field(field: str) -> str:
    path = f"'$.{field}'"
    return (f"CASE WHEN json_type(j, {path}) IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(json_extract_string(j, {path}) AS INTEGER) END")


def _measure(field: str) -> str:
    v = f"TRY_CAST({_leaf(field)} AS DOUBLE)"
    return f"CASE WHEN NOT isnan({v}) THEN {v} END"


_YEAR = (f"TRY_CAST(NULLIF(regexp_extract({_leaf('year')}, '^\\s*([+-]?[0-9]+)(\\.[0-9]+)?\\s*$', 1), '') AS INTEGER)")

# Distinct records with their typed envelope and payload fields.
FLAT_CTE = f"""
WITH texts AS (
  SELECT DISTINCT ON (msg_partition, msg_offset) msg_partition, msg_offset, publish_time, TRY(decode(value)) AS txt
  FROM energy_messages
),
objects AS (
  SELECT msg_partition, msg_offset, publish_time, txt,
         CASE WHEN TRY(json_type(txt)) = 'OBJECT' THEN txt END AS j
  FROM texts
),
flat AS (
  SELECT msg_partition, msg_offset, publish_time,
         json_extract_string(j, '$.timestamp') AS event_timestamp,
         {_int_field('user_id')} AS user_id,
         json_extract_string(j, '$.event_type') AS event_type,
         {_int_field('related_id')} AS related_id,
         {_leaf('country')} AS country,
         {_YEAR} AS year,
         {', '.join(f'{_measure(m)} AS {m}' for m in _MEASURES)},
         j IS NOT NULL AS is_object
  FROM objects
),
kept AS (
  SELECT * FROM flat WHERE country IS NOT NULL AND year IS NOT NULL
),
filled AS (
  SELECT msg_partition, msg_offset, publish_time, event_timestamp, user_id, event_type, related_id, country, year,
         {', '.join(f'COALESCE({m}, 0.0) AS {m}' if m in _FILLED else m for m in _MEASURES)}
  FROM kept
),
silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY country, year, event_type, related_id
                                 ORDER BY publish_time, msg_partition, msg_offset) AS rn
    FROM filled
  ) WHERE rn = 1
),
indicators AS (
  SELECT *,
    CASE WHEN electricity_generation <> 0 THEN renewables_electricity / electricity_generation END AS renewable_ratio,
    CASE WHEN electricity_generation <> 0 THEN fossil_electricity / electricity_generation END AS fossil_ratio,
    CASE WHEN population <> 0 THEN gdp / population END AS gdp_per_capita,
    CASE WHEN energy_per_capita <> 0 THEN gdp / energy_per_capita END AS energy_efficiency_score,
    carbon_intensity_elec * (CASE WHEN electricity_generation <> 0 THEN fossil_electricity / electricity_generation END)
      AS carbon_risk_score
  FROM silver
),
gold AS (
  SELECT event_timestamp, COALESCE(user_id, 0) AS user_id, event_type, COALESCE(related_id, 0) AS related_id,
         country, year,
         {', '.join(f'CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}' for c in (*_MEASURES, 'renewable_ratio', 'fossil_ratio', 'gdp_per_capita', 'energy_efficiency_score', 'carbon_risk_score'))}
  FROM indicators
)
"""

_FLAT_COLUMNS = ("msg_partition, msg_offset, publish_time, event_timestamp, user_id, event_type, related_id, "
                 "country, year, " + ", ".join(_MEASURES))

FLATTEN_MESSAGES = FLAT_CTE + f"SELECT {_FLAT_COLUMNS} FROM flat"

DROP_MISSING_KEYS = FLAT_CTE + f"SELECT {_FLAT_COLUMNS} FROM kept"

FILL_MEASURES = FLAT_CTE + "SELECT * FROM filled"

DEDUP_EVENTS = FLAT_CTE + """
SELECT country, year, event_type, related_id,
       arg_min(msg_partition, (publish_time, msg_partition, msg_offset)) AS msg_partition,
       arg_min(msg_offset, (publish_time, msg_partition, msg_offset)) AS msg_offset,
       count(*) AS n_records
FROM filled GROUP BY ALL
"""

ENERGY_INDICATORS = FLAT_CTE + """
SELECT country, year, event_type, related_id, renewable_ratio, fossil_ratio, gdp_per_capita,
       energy_efficiency_score, carbon_risk_score
FROM indicators
"""

REJECTED_REASONS = FLAT_CTE + """
SELECT msg_partition, msg_offset, publish_time,
       CASE WHEN NOT is_object THEN 'not_json' WHEN country IS NULL THEN 'missing_country' ELSE 'missing_year' END AS reason
FROM flat WHERE NOT is_object OR country IS NULL OR year IS NULL
"""

LAYER_COUNTS = FLAT_CTE + """
SELECT 'bronze' AS layer, (SELECT count(*) FROM energy_messages) AS n_rows
UNION ALL SELECT 'silver', (SELECT count(*) FROM silver)
UNION ALL SELECT 'gold', (SELECT count(*) FROM gold)
"""

LENIENT_CAST = FLAT_CTE.replace("flat AS (", "years AS (SELECT DISTINCT " + _leaf("year") + " AS year_text FROM objects),\nflat AS (", 1) + """
SELECT year_text, TRY_CAST(NULLIF(regexp_extract(year_text, '^\\s*([+-]?[0-9]+)(\\.[0-9]+)?\\s*$', 1), '') AS INTEGER) AS year
FROM years WHERE year_text IS NOT NULL
"""

YEARLY_MEAN_INTENSITY = FLAT_CTE + "SELECT year, avg(carbon_intensity_elec) AS mean_carbon_intensity FROM gold GROUP BY year"

SUMMARY_STATS = FLAT_CTE + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM gold"
    for c in ("gdp_per_capita", "renewable_ratio", "carbon_intensity_elec")
)

YEAR_BOUNDS = FLAT_CTE + "SELECT min(year) AS min_year, max(year) AS max_year FROM gold"

COUNTRY_LIST = FLAT_CTE + """
SELECT country, CAST(row_number() OVER (ORDER BY country COLLATE "C") AS INTEGER) AS position
FROM (SELECT DISTINCT country FROM gold)
"""


def _histogram(source: str, value: str, bins: int, group: str | None) -> str:
    g = f"{group}, " if group else ""
    on = f"USING ({group})" if group else "ON TRUE"
    return f"""
, vals AS (SELECT {g}{value} AS v FROM {source} WHERE {value} IS NOT NULL),
bounds AS (
  SELECT {g}CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM vals {"GROUP BY " + group if group else "HAVING count(*) > 0"}
),
edges AS (SELECT {g}lo, (hi - lo) / {bins} AS w FROM bounds),
binned AS (
  SELECT {g}LEAST(CAST(floor((v - lo) / w) AS BIGINT) + 1, {bins}) AS bin FROM vals JOIN edges {on}
),
counts AS (SELECT {g}bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (SELECT {g}lo, w, CAST(b AS INTEGER) AS bin FROM edges, range(1, {bins} + 1) t(b))
SELECT {g}grid.bin, lo + (grid.bin - 1) * w AS bin_lo, lo + grid.bin * w AS bin_hi, COALESCE(n, 0) AS n
FROM grid LEFT JOIN counts USING ({g}bin)
"""


RENEWABLE_HISTOGRAM = FLAT_CTE + _histogram("gold", "renewable_ratio", 30, None)


def _density(source: str, value: str, hist_bins: int, group: str | None) -> str:
    g = f"{group}, " if group else ""
    on = f"USING ({group})" if group else "ON TRUE"
    return f"""
, vals AS (SELECT {g}{value} AS v FROM {source} WHERE {value} IS NOT NULL),
st AS (
  SELECT {g}count(*) AS n, stddev_samp(v) AS s, min(v) AS mn, max(v) AS mx FROM vals {"GROUP BY " + group if group else ""}
),
ok AS (SELECT {g}n, mn, mx, s * pow(n, -0.2) AS h FROM st WHERE n >= 2 AND s > 0),
pts AS (SELECT {g}n, mn, mx, h, CAST(k AS INTEGER) AS point, mn + (k - 1) * (mx - mn) / 199 AS x
        FROM ok, range(1, 201) t(k)),
dens AS (
  SELECT {g}point, any_value(x) AS x, any_value(n) AS n, any_value(mn) AS mn, any_value(mx) AS mx,
         sum(exp(-((x - v) / h) * ((x - v) / h) / 2)) / (any_value(n) * any_value(h) * sqrt(2 * pi())) AS density
  FROM pts JOIN vals {on} GROUP BY {g}point
)
SELECT {g}point, x, density, density * n * (mx - mn) / {hist_bins} AS scaled FROM dens
"""


RENEWABLE_DENSITY = FLAT_CTE + _density("gold", "renewable_ratio", 30, None)

_CORR_COLUMNS = ("year", "gdp_per_capita", "renewable_ratio", "fossil_ratio", "energy_efficiency_score",
                 "carbon_intensity_elec")

FEATURE_CORRELATION = FLAT_CTE + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    + ("CASE WHEN stddev_samp(CAST(" + a + " AS DOUBLE)) > 0 THEN 1.0 END"
       if a == b else
       f"CASE WHEN stddev_samp(CAST({a} AS DOUBLE)) > 0 AND stddev_samp(CAST({b} AS DOUBLE)) > 0 "
       f"THEN covar_samp(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) / "
       f"(stddev_samp(CAST({a} AS DOUBLE)) * stddev_samp(CAST({b} AS DOUBLE))) END")
    + " AS r FROM gold"
    for a in _CORR_COLUMNS for b in _CORR_COLUMNS
)

_SELECTION = "SELECT * FROM gold WHERE country IN ('Turkey', 'Germany', 'United States')"

COUNTRY_TREND = FLAT_CTE + f"SELECT country, year, carbon_intensity_elec FROM ({_SELECTION})"

INCOME_VS_EFFICIENCY = FLAT_CTE + (
    f"SELECT country, gdp_per_capita, energy_efficiency_score, population FROM ({_SELECTION})")

SELECTION_COUNT = FLAT_CTE + f"SELECT count(*) AS n_rows FROM ({_SELECTION})"

COUNTRY_RENEWABLE_HISTOGRAM = FLAT_CTE + f"""
, sel AS ({_SELECTION}),
vals AS (SELECT country, renewable_ratio AS v FROM sel),
bounds AS (
  SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM vals HAVING count(*) > 0
),
edges AS (SELECT lo, (hi - lo) / 30 AS w FROM bounds),
binned AS (SELECT country, LEAST(CAST(floor((v - lo) / w) AS BIGINT) + 1, 30) AS bin FROM vals, edges),
counts AS (SELECT country, bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (SELECT country, lo, w, CAST(b AS INTEGER) AS bin FROM (SELECT DISTINCT country FROM vals), edges, range(1, 31) t(b))
SELECT country, grid.bin, lo + (grid.bin - 1) * w AS bin_lo, lo + grid.bin * w AS bin_hi, COALESCE(n, 0) AS n
FROM grid LEFT JOIN counts USING (country, bin)
"""

PUBLISH_RECONCILIATION = FLAT_CTE + """
, panel_pairs AS (
  SELECT country, CAST(year AS INTEGER) AS year, count(*) AS n_panel_rows FROM energy_panel
  WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY ALL
),
message_pairs AS (
  SELECT country, year, count(*) AS n_messages, count(DISTINCT (event_type, related_id)) AS n_keys
  FROM kept GROUP BY ALL
)
SELECT country, year, COALESCE(n_panel_rows, 0) AS n_panel_rows, COALESCE(n_messages, 0) AS n_messages,
       COALESCE(n_keys, 0) AS n_keys
FROM panel_pairs FULL OUTER JOIN message_pairs USING (country, year)
"""

PUBLISHED_COUNT = "SELECT count(*) AS n_messages FROM energy_panel"

PANEL_SCAN = "SELECT country, CAST(year AS INTEGER) AS year, " + ", ".join(
    f"CAST({m} AS DOUBLE) AS {m}" for m in _MEASURES) + " FROM energy_panel"

# The run store -------------------------------------------------------------

_RESULTS_CTE = """
WITH latest AS (
  SELECT run_id, metric_key, arg_max(value, (logged_at, step)) AS value
  FROM run_metrics GROUP BY ALL
),
results AS (
  SELECT r.run_id, r.run_name AS Model, r.start_time,
         max(CASE WHEN l.metric_key = 'RMSE' THEN l.value END) AS RMSE,
         max(CASE WHEN l.metric_key = 'MAE' THEN l.value END) AS MAE,
         max(CASE WHEN l.metric_key = 'R2' THEN l.value END) AS R2
  FROM tracked_runs r LEFT JOIN latest l USING (run_id)
  WHERE r.status = 'FINISHED' AND r.experiment_name = 'World_Energy_Prediction'
  GROUP BY r.run_id, r.run_name, r.start_time
)
"""

MELT_METRICS = _RESULTS_CTE + """
SELECT run_id, Model, 'RMSE' AS Metric, RMSE AS Score FROM results
UNION ALL SELECT run_id, Model, 'MAE', MAE FROM results
UNION ALL SELECT run_id, Model, 'R2', R2 FROM results
"""

ERROR_METRICS = _RESULTS_CTE + """
SELECT run_id, Model, 'RMSE' AS Metric, RMSE AS Score FROM results
UNION ALL SELECT run_id, Model, 'MAE', MAE FROM results
"""

MODEL_LEADERBOARD = _RESULTS_CTE + """
SELECT run_id, Model, R2,
       CAST(row_number() OVER (
         ORDER BY CASE WHEN R2 IS NULL OR isnan(R2) THEN 1 ELSE 0 END,
                  CASE WHEN R2 IS NULL OR isnan(R2) THEN NULL ELSE R2 END DESC NULLS LAST,
                  start_time, run_id) AS INTEGER) AS rank
FROM results
"""

BEST_MODEL = """
WITH latest AS (
  SELECT run_id, arg_max(value, (logged_at, step)) AS R2 FROM run_metrics WHERE metric_key = 'R2' GROUP BY run_id
),
cand AS (
  SELECT r.experiment_name, r.run_id, r.run_name AS Model, r.start_time, l.R2
  FROM tracked_runs r JOIN latest l USING (run_id)
  WHERE r.status = 'FINISHED' AND l.R2 IS NOT NULL AND NOT isnan(l.R2)
)
SELECT experiment_name, run_id, Model, R2 FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_name ORDER BY R2 DESC, start_time, run_id) AS rn FROM cand
) WHERE rn = 1
"""

RUN_HISTORY = """
SELECT experiment_name, run_name AS Model, count(*) AS n_runs,
       count(*) FILTER (WHERE status = 'FINISHED') AS n_finished,
       count(*) FILTER (WHERE status = 'FAILED') AS n_failed,
       count(*) FILTER (WHERE status = 'RUNNING') AS n_running,
       max(start_time) AS last_start,
       max(end_time) FILTER (WHERE status = 'FINISHED') AS last_finished_end
FROM tracked_runs GROUP BY ALL
"""

REGRESSION_METRICS = """
WITH p AS (
  SELECT run_id, label, prediction, label - prediction AS e,
         avg(CASE WHEN prediction IS NOT NULL THEN label END) OVER (PARTITION BY run_id) AS mean_label
  FROM prediction_log
)
SELECT run_id, count(prediction) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       1 - sum(e * e) / NULLIF(sum(CASE WHEN prediction IS NOT NULL THEN (label - mean_label) * (label - mean_label) END), 0)
         AS r2
FROM p GROUP BY run_id
"""

ACTUAL_VS_PREDICTED = """
WITH latest AS (
  SELECT run_id, arg_max(value, (logged_at, step)) AS R2 FROM run_metrics WHERE metric_key = 'R2' GROUP BY run_id
),
cand AS (
  SELECT r.run_id, r.start_time, l.R2
  FROM tracked_runs r JOIN latest l USING (run_id)
  WHERE r.status = 'FINISHED' AND r.experiment_name = 'World_Energy_Prediction'
    AND l.R2 IS NOT NULL AND NOT isnan(l.R2)
),
best AS (SELECT run_id FROM cand ORDER BY R2 DESC, start_time, run_id LIMIT 1)
SELECT p.run_id, p.label, p.prediction FROM prediction_log p JOIN best USING (run_id)
"""

RESIDUALS = "SELECT run_id, country, year, label, prediction, label - prediction AS residual FROM prediction_log"

LABEL_RANGE = "SELECT run_id, min(label) AS lo, max(label) AS hi FROM prediction_log GROUP BY run_id"

_RESIDUALS_CTE = "WITH res AS (SELECT run_id, label - prediction AS residual FROM prediction_log WHERE prediction IS NOT NULL)"

RESIDUAL_DISTRIBUTION = _RESIDUALS_CTE + _histogram("res", "residual", 40, "run_id")

RESIDUAL_DENSITY = _RESIDUALS_CTE + _density("res", "residual", 40, "run_id")


def by_query() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "flatten_messages": FLATTEN_MESSAGES,
        "drop_missing_keys": DROP_MISSING_KEYS,
        "fill_measures": FILL_MEASURES,
        "dedup_events": DEDUP_EVENTS,
        "energy_indicators": ENERGY_INDICATORS,
        "layer_counts": LAYER_COUNTS,
        "lenient_cast": LENIENT_CAST,
        "yearly_mean_intensity": YEARLY_MEAN_INTENSITY,
        "summary_stats": SUMMARY_STATS,
        "year_bounds": YEAR_BOUNDS,
        "country_list": COUNTRY_LIST,
        "renewable_histogram": RENEWABLE_HISTOGRAM,
        "renewable_density": RENEWABLE_DENSITY,
        "feature_correlation": FEATURE_CORRELATION,
        "country_trend": COUNTRY_TREND,
        "income_vs_efficiency": INCOME_VS_EFFICIENCY,
        "selection_count": SELECTION_COUNT,
        "country_renewable_histogram": COUNTRY_RENEWABLE_HISTOGRAM,
        "publish_reconciliation": PUBLISH_RECONCILIATION,
        "published_count": PUBLISHED_COUNT,
        "panel_scan": PANEL_SCAN,
        "melt_metrics": MELT_METRICS,
        "error_metrics": ERROR_METRICS,
        "model_leaderboard": MODEL_LEADERBOARD,
        "best_model": BEST_MODEL,
        "run_history": RUN_HISTORY,
        "regression_metrics": REGRESSION_METRICS,
        "actual_vs_predicted": ACTUAL_VS_PREDICTED,
        "residuals": RESIDUALS,
        "label_range": LABEL_RANGE,
        "residual_distribution": RESIDUAL_DISTRIBUTION,
        "residual_density": RESIDUAL_DENSITY,
    }
