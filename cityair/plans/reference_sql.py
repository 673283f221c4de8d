"""Reference SQL (DuckDB dialect) for queries whose results are fully determined.

Each statement reads the landed tables as views named after them (raw_city_data,
city_day, ...) and states what the matching job in `jobs` returns, as an independent
check of the DataFrame plans. Shared steps are written once as common table
expressions and combined per query.
"""

from __future__ import annotations

# Reading fields: wire name, kind (s=string, i=int, d=double) and column name.
_FIELDS = [
    ("city", "s", "city"), ("timestamp", "s", "timestamp"), ("latitude", "d", "latitude"),
    ("longitude", "d", "longitude"), ("temperature", "d", "temperature"), ("humidity", "i", "humidity"),
    ("pressure", "i", "pressure"), ("windSpeed", "d", "wind_speed"), ("cloudPercentage", "i", "cloud_percentage"),
    ("weatherDescription", "s", "weather_description"), ("aqi", "i", "aqi"), ("pm25", "d", "pm25"),
    ("pm10", "d", "pm10"), ("no2", "d", "no2"), ("o3", "d", "o3"), ("so2", "d", "so2"), ("co", "d", "co"),
    ("source", "s", "source"), ("apiVersion", "s", "api_version"), ("openAqPm25", "d", "open_aq_pm25"),
    ("openAqPm10", "d", "open_aq_pm10"), ("validationStatus", "s", "validation_status"),
    ("dataConfidenceScore", "d", "data_confidence_score"),
]


def _field(wire: str, kind: str) -> str:
    t = f"json_type(msg_value, '$.{wire}')"
    raw = f"json_extract(msg_value, '$.{wire}')::VARCHAR"
    if kind == "i":
        return f"CASE WHEN ok AND {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({raw} AS INTEGER) END"
    if kind == "d":
        return f"CASE WHEN ok AND {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({raw} AS DOUBLE) END"
    return (f"CASE WHEN ok AND {t} = 'VARCHAR' THEN json_extract_string(msg_value, '$.{wire}') "
            f"WHEN ok AND {t} NOT IN ('NULL', 'VARCHAR') THEN {raw} END")


_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})$"

#: The reading time that a message's own timestamp gives; null if it gives none.
_INSTANT = (
    f"CASE WHEN regexp_matches(timestamp, '{_ISO}') THEN timezone('UTC', TRY_CAST(regexp_replace(timestamp, "
    r"'^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(Z|[+-])', '\1:00\2') AS TIMESTAMPTZ)) "
    r"WHEN regexp_matches(timestamp, '^\d+$') THEN make_timestamp(TRY_CAST(timestamp AS BIGINT) * 1000) END"
)

DECODED_CTE = (
    "valid AS (SELECT msg_seq, timezone('UTC', arrived_at) AS arrived_at, "
    "CASE WHEN json_valid(msg_value) THEN msg_value END AS msg_value FROM raw_city_data),\n"
    "msgs AS (SELECT *, COALESCE(json_type(msg_value) = 'OBJECT', false) AS ok FROM valid),\n"
    "fields AS (SELECT msg_seq, arrived_at, "
    + ", ".join(f"{_field(w, k)} AS {c}" for w, k, c in _FIELDS)
    + " FROM msgs),\n"
    "decoded AS (SELECT msg_seq, arrived_at, city, "
    r"NULLIF(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), '') AS city_key, timestamp, "
    f"COALESCE({_INSTANT}, arrived_at) AS ts, "
    + ", ".join(c for _, _, c in _FIELDS[2:])
    + " FROM fields)"
)

PREPARED_CTE = (
    "prepared AS (SELECT * REPLACE (COALESCE(aqi, 0) AS aqi, "
    "CASE WHEN validation_status IS NULL OR validation_status = '' THEN 'UNAVAILABLE' ELSE validation_status END "
    "AS validation_status, CASE WHEN data_confidence_score IS NULL OR data_confidence_score <= 0 THEN 0.5 "
    "ELSE round_even(least(data_confidence_score, 1.0) * 100, 0) / 100 + 0.0 END AS data_confidence_score), "
    "COALESCE(pm25, 0.0) AS pm25_scored FROM decoded WHERE city_key IS NOT NULL)"
)

_NUM = r"CASE WHEN regexp_matches(trim({c}), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(trim({c}) AS {t}) END"

HISTORY_CTE = (
    "cells AS (SELECT file_name, COALESCE(city, location) AS city, obs_date, aqi, COALESCE(pm2_5, pm25) AS pm25, pm10, "
    "COALESCE(temperature, temp) AS temperature, humidity FROM city_day),\n"
    "typed AS (SELECT file_name, trim(city) AS city, "
    r"CASE WHEN regexp_matches(trim(obs_date), '^\d{4}-\d{2}-\d{2}$') THEN CAST(TRY_STRPTIME(trim(obs_date), '%Y-%m-%d') AS DATE) END AS obs_date, "
    + ", ".join(_NUM.format(c=c, t="DOUBLE") + f" AS {c}" for c in ("aqi", "pm25", "pm10", "temperature", "humidity"))
    + ", " + ", ".join(_NUM.format(c=c, t="DECIMAL(24,6)") + f" AS x_{c}" for c in ("aqi", "pm25", "pm10", "temperature", "humidity"))
    + " FROM cells),\n"
    "clean AS (SELECT * FROM typed WHERE city IS NOT NULL AND trim(city) <> '' AND obs_date IS NOT NULL "
    "AND aqi >= 0 AND pm25 >= 0 AND pm10 >= 0)"
)


def _display(key: str) -> str:
    title = (f"array_to_string(list_transform(string_split({key}, ' '), lambda w: upper(w[1:1]) || w[2:]), ' ')")
    return (f"CASE WHEN {key} IS NULL THEN 'Unknown' WHEN {key} = 'ncr' THEN 'NCR' "
            f"WHEN {key} = 'bengaluru' THEN 'Bengaluru' WHEN {key} = 'bangalore' THEN 'Bangalore' ELSE {title} END")


_HKEY = r"NULLIF(lower(trim(regexp_replace(split_part({c}, ',', 1), '\s+', ' ', 'g'))), '')"

BASELINES_CTE = (
    "keyed AS (SELECT *, " + _HKEY.format(c="city") + " AS city_key FROM clean),\n"
    "baselines AS (SELECT city_key, " + _display("city_key") + " AS city, "
    "CAST(round(avg(x_aqi), 1) AS DOUBLE) AS average_aqi, CAST(round(avg(x_pm25), 1) AS DOUBLE) AS average_pm25, "
    "CAST(round(avg(x_pm10), 1) AS DOUBLE) AS average_pm10, min(aqi) AS min_aqi, max(aqi) AS max_aqi, "
    "COALESCE(CAST(round(avg(x_temperature), 1) AS DOUBLE), 0.0) AS temperature_average, "
    "COALESCE(CAST(round(avg(x_humidity), 1) AS DOUBLE), 0.0) AS humidity_average, count(*) AS record_count "
    "FROM keyed WHERE city_key IS NOT NULL GROUP BY city_key)"
)

_W = "PARTITION BY city_key ORDER BY ts, msg_seq"

STATS_CTE = (
    "stats AS (SELECT p.*, b.average_aqi AS baseline_aqi, "
    "CASE WHEN b.average_aqi > 0 THEN round_even((p.aqi - b.average_aqi) / b.average_aqi * 100 * 10, 0) / 10 + 0.0 "
    "ELSE 0.0 END AS aqi_deviation_percent, "
    f"count(*) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS window_size, "
    f"sum(p.aqi) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS w_sum, "
    f"avg(p.aqi) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS w_recent, "
    f"avg(p.aqi) OVER (w ROWS BETWEEN 9 PRECEDING AND 5 PRECEDING) AS w_previous, "
    f"lag(p.aqi, 9) OVER w AS past_aqi, lag(p.aqi, 4) OVER w AS lagged_aqi "
    f"FROM prepared p LEFT JOIN baselines b USING (city_key) WINDOW w AS ({_W})),\n"
    "rolled AS (SELECT *, CASE WHEN window_size >= 3 THEN round_even(w_sum / window_size * 10, 0) / 10 + 0.0 END "
    "AS rolling_aqi_average FROM stats),\n"
    "scored AS (SELECT *, "
    "CASE WHEN window_size < 10 THEN 'STABLE' WHEN w_recent > w_previous + 5 THEN 'RISING' "
    "WHEN w_recent < w_previous - 5 THEN 'FALLING' ELSE 'STABLE' END AS aqi_trend, "
    "COALESCE(rolling_aqi_average > 0 AND aqi > 1.3 * rolling_aqi_average, false) AS anomaly, "
    "CASE WHEN rolling_aqi_average > 0 THEN (aqi - rolling_aqi_average) / rolling_aqi_average * 100 ELSE 0.0 END "
    "AS trend_delta_percent, "
    "CASE WHEN past_aqi > 0 THEN round_even((aqi - past_aqi) / past_aqi * 100 * 10, 0) / 10 + 0.0 END AS aqi_time_change_pct, "
    "CASE WHEN window_size >= 5 THEN aqi - lagged_aqi END AS co_moving_delta, "
    "CASE WHEN greatest(aqi, 0) <= 50 THEN 0.0 WHEN greatest(aqi, 0) <= 100 THEN 10.0 WHEN greatest(aqi, 0) <= 150 THEN 20.0 "
    "WHEN greatest(aqi, 0) <= 200 THEN 30.0 WHEN greatest(aqi, 0) <= 300 THEN 45.0 ELSE 60.0 END AS aqi_penalty, "
    "CASE WHEN greatest(pm25_scored, 0) > 60 THEN 20.0 WHEN greatest(pm25_scored, 0) > 35 THEN 10.0 ELSE 0.0 END AS pm25_penalty, "
    "CASE WHEN temperature > 35 THEN 5.0 ELSE 0.0 END AS temperature_penalty, "
    "CASE WHEN humidity > 80 THEN 5.0 ELSE 0.0 END AS humidity_penalty, "
    "CASE WHEN greatest(aqi, 0) > 200 THEN 'SEVERE' WHEN greatest(aqi, 0) > 150 THEN 'HIGH_RISK' "
    "WHEN greatest(aqi, 0) > 100 THEN 'ELEVATED' ELSE 'NORMAL' END AS risk_level, "
    "greatest(aqi, 0) / 300.0 AS i_aqi, greatest(pm25_scored, 0) / 100.0 AS i_pm, "
    "greatest(COALESCE(temperature, 0), 0) / 50.0 AS i_t, greatest(COALESCE(humidity, 0), 0) / 100.0 AS i_h FROM rolled),\n"
    "enriched AS (SELECT *, least(greatest(100.0 - aqi_penalty - pm25_penalty - temperature_penalty - humidity_penalty, 0.0), 100.0) "
    "AS city_health_score, CASE WHEN i_aqi >= greatest(i_aqi, i_pm, i_t, i_h) THEN 'AQI' "
    "WHEN i_pm >= greatest(i_aqi, i_pm, i_t, i_h) THEN 'PM2.5' WHEN i_t >= greatest(i_aqi, i_pm, i_t, i_h) THEN 'temperature' "
    "ELSE 'humidity' END AS primary_driver FROM scored)"
)

SNAPSHOT_CTE = (
    "snapshot AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city_key ORDER BY ts DESC, msg_seq DESC) AS rn "
    "FROM enriched) WHERE rn = 1)"
)


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_READINGS = (DECODED_CTE, PREPARED_CTE, HISTORY_CTE, BASELINES_CTE, STATS_CTE)

DECODE_READINGS = _with(DECODED_CTE) + "SELECT * FROM decoded"
PREPARE_READINGS = _with(DECODED_CTE, PREPARED_CTE) + (
    "SELECT msg_seq, city_key, ts, aqi, pm25, pm25_scored, validation_status, data_confidence_score FROM prepared")
CLEAN_HISTORY = _with(HISTORY_CTE) + (
    "SELECT file_name, city, obs_date, aqi, pm25, pm10, temperature, humidity FROM clean")
NORMALIZE_CITIES = _with("raw AS (SELECT DISTINCT COALESCE(city, location) AS raw_city FROM city_day "
                         "WHERE COALESCE(city, location) IS NOT NULL)",
                         "k AS (SELECT raw_city, " + _HKEY.format(c="raw_city") + " AS city_key FROM raw)") + (
    "SELECT raw_city, city_key, " + _display("city_key") + " AS display_name FROM k")
BUILD_CITY_BASELINES = _with(HISTORY_CTE, BASELINES_CTE) + "SELECT * FROM baselines"
ROLLING_AVERAGE = _with(*_READINGS) + "SELECT msg_seq, city_key, CAST(window_size AS INTEGER) AS window_size, rolling_aqi_average FROM rolled"
_E = _with(*_READINGS)
AQI_TREND = _E + "SELECT msg_seq, city_key, aqi_trend FROM enriched"
DETECT_ANOMALIES = _E + "SELECT msg_seq, city_key, anomaly, trend_delta_percent FROM enriched"
AQI_CHANGE = _E + "SELECT msg_seq, city_key, aqi_time_change_pct FROM enriched"
BASELINE_DEVIATION = _E + "SELECT msg_seq, city_key, baseline_aqi, aqi_deviation_percent FROM enriched"
HEALTH_SCORE = _E + ("SELECT msg_seq, city_key, aqi_penalty, pm25_penalty, temperature_penalty, humidity_penalty, "
                     "city_health_score FROM enriched")
PRIMARY_DRIVER = _E + "SELECT msg_seq, city_key, primary_driver FROM enriched"
RISK_LEVEL = _E + "SELECT msg_seq, city_key, risk_level FROM enriched"
CONDITION_BANDS = _E + (
    "SELECT msg_seq, city_key, CASE WHEN aqi IS NULL THEN NULL WHEN aqi <= 50 THEN 'Good' WHEN aqi <= 100 THEN 'Moderate' "
    "WHEN aqi <= 150 THEN 'Unhealthy-S' WHEN aqi <= 200 THEN 'Unhealthy' WHEN aqi <= 300 THEN 'Very Unhealthy' "
    "ELSE 'Hazardous' END AS aqi_band, CASE WHEN COALESCE(city_health_score, 0) >= 75 THEN 'excellent' "
    "WHEN COALESCE(city_health_score, 0) >= 50 THEN 'good' WHEN COALESCE(city_health_score, 0) >= 25 THEN 'warning' "
    "ELSE 'critical' END AS score_band FROM enriched")
RECENT_SERIES = _E + (
    "SELECT city_key, CAST(least(n, 50) - rk + 1 AS INTEGER) AS position, msg_seq, ts, aqi, pm25, "
    "pm10, temperature, humidity, city_health_score, risk_level FROM (SELECT *, row_number() OVER "
    "(PARTITION BY city_key ORDER BY ts DESC, msg_seq DESC) AS rk, count(*) OVER (PARTITION BY city_key) AS n FROM enriched) "
    "WHERE rk <= 50")

_S = _with(*_READINGS, SNAPSHOT_CTE)
LATEST_PER_CITY = _S + (
    "SELECT city_key, msg_seq, city, ts, latitude, longitude, aqi, pm25, pm10, temperature, humidity, wind_speed, "
    "data_confidence_score, validation_status, baseline_aqi, aqi_deviation_percent, rolling_aqi_average, aqi_trend, "
    "anomaly, city_health_score, risk_level, primary_driver, aqi_time_change_pct FROM snapshot")
RANK_CITIES = _S + (
    "SELECT CAST(row_number() OVER (ORDER BY city_health_score, city_key) AS INTEGER) AS rank, city_key, "
    "city_health_score, aqi, risk_level, aqi_trend, data_confidence_score FROM snapshot "
    "WHERE city_health_score IS NOT NULL")
STRESS_NOW = _S + (
    "SELECT CAST(row_number() OVER (ORDER BY city_health_score, city_key) AS INTEGER) AS rank, city_key, "
    "city_health_score, risk_level, aqi, baseline_aqi, aqi_deviation_percent, rolling_aqi_average, anomaly "
    "FROM snapshot WHERE city_health_score IS NOT NULL")
TOP_RISK_CITY = _S + (
    "SELECT city_key, city_health_score, aqi, risk_level FROM snapshot WHERE city_health_score IS NOT NULL "
    "ORDER BY city_health_score, city_key LIMIT 1")
MOST_IMPROVED_CITY = _S + (
    "SELECT city_key, aqi_deviation_percent, aqi, aqi_trend FROM snapshot WHERE aqi_trend = 'FALLING' "
    "AND aqi_deviation_percent IS NOT NULL ORDER BY aqi_deviation_percent, city_key LIMIT 1")
NETWORK_STATS = _S + (
    "SELECT CAST(count(*) AS INTEGER) AS city_count, "
    "round_even(COALESCE(avg(aqi), 0) * 10, 0) / 10 + 0.0 AS avg_aqi, "
    "round_even(COALESCE(avg(city_health_score), 0) * 10, 0) / 10 + 0.0 AS avg_health_score, "
    "round_even(COALESCE(avg(pm25), 0) * 10, 0) / 10 + 0.0 AS avg_pm25, "
    "CASE WHEN count(aqi) >= 2 THEN round_even(stddev_pop(aqi) * 10, 0) / 10 + 0.0 ELSE 0.0 END AS aqi_spread "
    "FROM snapshot")
TREND_CONSENSUS = _S + (
    "SELECT city_count, rising, falling, CASE WHEN rising > 0.6 * city_count THEN 'MOSTLY_RISING' "
    "WHEN falling > 0.6 * city_count THEN 'MOSTLY_FALLING' ELSE 'MIXED' END AS consensus FROM ("
    "SELECT CAST(count(*) AS INTEGER) AS city_count, CAST(count(*) FILTER (WHERE aqi_trend = 'RISING') AS INTEGER) AS rising, "
    "CAST(count(*) FILTER (WHERE aqi_trend = 'FALLING') AS INTEGER) AS falling FROM snapshot)")
DASHBOARD_SUMMARY = _S + (
    "SELECT CAST(count(*) AS INTEGER) AS cities_monitored, "
    "COALESCE(floor(avg(COALESCE(city_health_score, 0)) * 10 + 0.5) / 10, 0.0) AS average_health_score, "
    "count(*) FILTER (WHERE risk_level = 'HIGH_RISK') AS high_risk_cities, "
    "count(*) FILTER (WHERE risk_level = 'ELEVATED') AS elevated_cities FROM snapshot")
NETWORK_OVERVIEW = _S + (
    "SELECT CAST(floor(avg(COALESCE(aqi, 0)) + 0.5) AS BIGINT) AS avg_aqi, "
    "CAST(floor(avg(COALESCE(city_health_score, 0)) + 0.5) AS BIGINT) AS avg_score, "
    "CAST(count(*) AS INTEGER) AS total_cities, "
    "CAST(count(*) FILTER (WHERE risk_level IN ('HIGH_RISK', 'SEVERE')) AS INTEGER) AS high_risk "
    "FROM snapshot HAVING count(*) > 0")
CO_MOVING_PAIRS = _S + (
    ", movers AS (SELECT city_key, co_moving_delta AS delta, CASE WHEN co_moving_delta > 10 THEN 'BOTH_RISING' "
    "WHEN co_moving_delta < -10 THEN 'BOTH_FALLING' END AS direction FROM snapshot WHERE co_moving_delta IS NOT NULL) "
    "SELECT a.city_key AS city1, b.city_key AS city2, a.direction, CAST(a.delta AS INTEGER) AS delta1, "
    "CAST(b.delta AS INTEGER) AS delta2 FROM movers a JOIN movers b ON a.direction = b.direction "
    "AND a.city_key < b.city_key WHERE a.direction IS NOT NULL")
BASELINE_LOOKUP = _with(HISTORY_CTE, BASELINES_CTE) + (
    ", req AS (SELECT DISTINCT NULLIF(lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')), '') AS request_key "
    "FROM compare_requests WHERE city IS NOT NULL AND regexp_replace(city, '\\s+', '', 'g') <> '') "
    "SELECT r.request_key, b.city_key IS NOT NULL AS has_baseline, b.city, b.average_aqi, b.average_pm25, "
    "b.average_pm10, b.min_aqi, b.max_aqi, b.record_count FROM req r LEFT JOIN baselines b ON r.request_key = b.city_key")
VALID_REGISTRY = (
    "SELECT trimmed AS name, lower(trimmed) AS city_key, latitude, longitude FROM (SELECT "
    "regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS trimmed, latitude, longitude FROM city_registry) "
    "WHERE trimmed <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL")

SEARCH_CITIES = _with(DECODED_CTE, "cities AS (SELECT DISTINCT city_key FROM decoded WHERE city_key IS NOT NULL)") + (
    "SELECT t.term_id, c.city_key FROM search_terms t JOIN cities c ON t.term IS NULL "
    "OR regexp_replace(t.term, '\\s+', '', 'g') = '' OR contains(c.city_key, lower(t.term))")

_PM = ("CASE WHEN json_type(b, '$.current.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
       "THEN TRY_CAST(json_extract(b, '$.current.{f}')::VARCHAR AS DOUBLE) END")
FLATTEN_SECONDARY = _with(
    "valid AS (SELECT fetch_id, timezone('UTC', fetched_at) AS fetched_at, latitude, longitude, "
    "CASE WHEN json_valid(body) THEN body END AS b FROM secondary_responses)",
    "parsed AS (SELECT fetch_id, fetched_at, floor(latitude * 100 + 0.5) / 100 AS lat_key, "
    "floor(longitude * 100 + 0.5) / 100 AS lon_key, " + _PM.format(f="pm2_5") + " AS pm25, "
    + _PM.format(f="pm10") + " AS pm10, json_type(b) = 'OBJECT' AND json_type(b, '$.current') = 'OBJECT' AS ok "
    "FROM valid)") + (
    "SELECT fetch_id, fetched_at, lat_key, lon_key, pm25, pm10, printf('open-meteo@%.2f,%.2f', lat_key, lon_key) "
    "AS label FROM parsed WHERE ok AND (pm25 IS NOT NULL OR pm10 IS NOT NULL)")

_HAVERSINE = ("2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a))")
NEAREST_CITY = _with(*_READINGS, SNAPSHOT_CTE,
    "reg AS (" + VALID_REGISTRY + ")",
    "pairs AS (SELECT p.point_id, r.city_key, pow(sin(radians(r.latitude - p.latitude) / 2), 2) + "
    "cos(radians(p.latitude)) * cos(radians(r.latitude)) * pow(sin(radians(r.longitude - p.longitude) / 2), 2) AS a "
    "FROM user_points p, reg r WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL)",
    "best AS (SELECT point_id, arg_min(city_key, (d, city_key)) AS city_key, min(d) AS d FROM "
    "(SELECT point_id, city_key, " + _HAVERSINE + " AS d FROM pairs) GROUP BY point_id)") + (
    "SELECT b.point_id, b.city_key, CAST(floor(b.d + 0.5) AS BIGINT) AS distance_km, s.aqi, s.risk_level "
    "FROM best b LEFT JOIN snapshot s ON s.city_key = b.city_key")

def _typed(path: str, kind: str) -> str:
    t = f"json_type(b, '{path}')"
    raw = f"json_extract(b, '{path}')::VARCHAR"
    if kind == "i":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({raw} AS INTEGER) END"
    if kind == "l":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({raw} AS BIGINT) END"
    return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({raw} AS DOUBLE) END"


FLATTEN_WEATHER = _with(
    "valid AS (SELECT poll_id, city, timezone('UTC', polled_at) AS polled_at, "
    "CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b FROM weather_responses)") + (
    "SELECT poll_id, city, polled_at, "
    "CASE WHEN json_type(b, '$.coord') = 'OBJECT' THEN " + _typed("$.coord.lat", "d") + " ELSE 0.0 END AS latitude, "
    "CASE WHEN json_type(b, '$.coord') = 'OBJECT' THEN " + _typed("$.coord.lon", "d") + " ELSE 0.0 END AS longitude, "
    + _typed("$.main.temp", "d") + " AS temperature, " + _typed("$.main.humidity", "i") + " AS humidity, "
    + _typed("$.main.pressure", "i") + " AS pressure, " + _typed("$.wind.speed", "d") + " AS wind_speed, "
    + _typed("$.clouds.all", "i") + " AS cloud_percentage, "
    "CASE WHEN json_type(b, '$.weather') = 'ARRAY' AND json_array_length(b, '$.weather') > 0 "
    "THEN json_extract_string(b, '$.weather[0].description') ELSE 'unknown' END AS weather_description, "
    "make_timestamp(" + _typed("$.dt", "l") + " * 1000000) AS provider_time FROM valid WHERE b IS NOT NULL")

# Query name -> reference SQL.
AUDIT_READINGS = _with(
    DECODED_CTE,
    "checked AS (SELECT d.*, m.ok, " + _INSTANT + " AS own_time, r.msg_value IS NOT NULL AND r.msg_seq > min(r.msg_seq) "
    "OVER (PARTITION BY r.msg_key, r.msg_value) AS again FROM decoded d JOIN msgs m USING (msg_seq) JOIN raw_city_data r USING (msg_seq))",
    "faults AS (SELECT msg_seq, city_key, unnest([CASE WHEN NOT ok THEN 'UNREADABLE' END, CASE WHEN again THEN 'REPEATED' END, "
    "CASE WHEN ok AND city_key IS NULL THEN 'NO_CITY' END, CASE WHEN ok AND own_time IS NULL THEN 'NO_TIME' END, "
    "CASE WHEN ok AND (aqi + pm25 + pm10 + temperature + humidity + pressure + wind_speed) IS NULL THEN 'INCOMPLETE' END, "
    "CASE WHEN aqi < 0 OR aqi > 500 THEN 'AQI_RANGE' END, CASE WHEN pm10 > 0 AND pm25 > 1.1::DOUBLE * pm10 THEN 'PM_RATIO' END, "
    "CASE WHEN temperature < -40 OR temperature > 55 THEN 'TEMPERATURE_RANGE' END, "
    "CASE WHEN humidity < 0 OR humidity > 100 THEN 'HUMIDITY_RANGE' END]) AS fault FROM checked)") + (
    "SELECT msg_seq, fault, city_key, city_key IS NULL AS quarantined FROM faults WHERE fault IS NOT NULL")

FIND_OUTAGES = _with(
    DECODED_CTE, "reg AS (" + VALID_REGISTRY + ")",
    "seen AS (SELECT city_key, ts, lead(ts) OVER (PARTITION BY city_key ORDER BY ts) AS following FROM decoded "
    "WHERE city_key IS NOT NULL AND ts <= TIMESTAMP '2026-03-23')",
    "silences AS (SELECT *, epoch_us(COALESCE(following, TIMESTAMP '2026-03-23')) - epoch_us(ts) AS us FROM seen)") + (
    "SELECT city_key, CASE WHEN following IS NULL THEN 'SILENT' ELSE 'GAP' END AS state, ts AS started_at, following AS ended_at, "
    "us // 1000000 AS silent_seconds FROM silences WHERE us > 3600000000 "
    "UNION ALL SELECT DISTINCT city_key, 'NEVER', NULL::TIMESTAMP, NULL::TIMESTAMP, NULL::BIGINT FROM reg "
    "WHERE city_key NOT IN (SELECT city_key FROM seen)")

REFERENCE_SQL = {
    "audit_readings": AUDIT_READINGS,
    "find_outages": FIND_OUTAGES,
    "decode_readings": DECODE_READINGS,
    "prepare_readings": PREPARE_READINGS,
    "clean_history": CLEAN_HISTORY,
    "normalize_cities": NORMALIZE_CITIES,
    "build_city_baselines": BUILD_CITY_BASELINES,
    "baseline_lookup": BASELINE_LOOKUP,
    "baseline_deviation": BASELINE_DEVIATION,
    "rolling_average": ROLLING_AVERAGE,
    "aqi_trend": AQI_TREND,
    "detect_anomalies": DETECT_ANOMALIES,
    "aqi_change": AQI_CHANGE,
    "health_score": HEALTH_SCORE,
    "primary_driver": PRIMARY_DRIVER,
    "risk_level": RISK_LEVEL,
    "condition_bands": CONDITION_BANDS,
    "recent_series": RECENT_SERIES,
    "latest_per_city": LATEST_PER_CITY,
    "rank_cities": RANK_CITIES,
    "stress_now": STRESS_NOW,
    "top_risk_city": TOP_RISK_CITY,
    "most_improved_city": MOST_IMPROVED_CITY,
    "network_stats": NETWORK_STATS,
    "trend_consensus": TREND_CONSENSUS,
    "dashboard_summary": DASHBOARD_SUMMARY,
    "network_overview": NETWORK_OVERVIEW,
    "co_moving_pairs": CO_MOVING_PAIRS,
    "valid_registry": VALID_REGISTRY,
    "search_cities": SEARCH_CITIES,
    "flatten_secondary": FLATTEN_SECONDARY,
    "nearest_city": NEAREST_CITY,
    "flatten_weather": FLATTEN_WEATHER,
}
