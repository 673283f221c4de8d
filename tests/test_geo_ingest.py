"""Nearest city, secondary as-of join and search against brute-force versions."""

import math

import numpy as np
import pytest
from cityair.operators.ingest import attach_secondary, cross_validate_columns, signal_confidence_expr, unify_readings
from cityair.operators.views import search_cities
from cityair.plans.pipeline import CityData
from cityair.sources.providers import flatten_secondary, valid_registry


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def test_attach_secondary_matches_brute_force(spark, sf01):
    data = CityData(spark, sf01)
    unified = unify_readings(data.table("weather_responses"), data.table("pollution_responses"))
    sec = flatten_secondary(data.table("secondary_responses"))
    got = {r["poll_id"]: r["fetch_id"] for r in attach_secondary(unified, sec).collect()}
    polls = unified.select("poll_id", "ts", "req_lat", "req_lon").toPandas()
    fetches = sec.select("fetch_id", "fetched_at", "lat_key", "lon_key").toPandas()
    assert len(got) == len(polls)
    matched = 0
    for p in polls.itertuples():
        lat, lon = math.floor(p.req_lat * 100 + 0.5) / 100, math.floor(p.req_lon * 100 + 0.5) / 100
        age = (p.ts - fetches.fetched_at).dt.total_seconds()
        c = fetches[(fetches.lat_key == lat) & (fetches.lon_key == lon) & (age >= 0) & (age < 300)]
        want = None
        if len(c):
            want = int(c.sort_values(["fetched_at", "fetch_id"]).iloc[-1].fetch_id)
            matched += 1
        assert got[p.poll_id] == want
    assert matched > 100


def test_cross_validation_vectors(spark):
    rows = [(1, 100.0, None, 110.0, None), (2, 100.0, None, 130.0, None), (3, 100.0, None, 200.0, None),
            (4, 100.0, None, None, None)]
    df = spark.createDataFrame(rows, "poll_id long, pm25 double, pm10 double, open_aq_pm25 double, open_aq_pm10 double")
    df = df.selectExpr("*", "150 as aqi", "cast(null as double) as temperature", "cast(null as int) as humidity",
                       "cast(null as int) as pressure", "cast(null as double) as wind_speed")
    got = {r["poll_id"]: (r["validation_status"], r["data_confidence_score"]) for r in cross_validate_columns(df).collect()}
    assert got[1] == ("MATCH", 0.93) and got[2] == ("MINOR_DEVIATION", 0.8) and got[3] == ("MAJOR_DEVIATION", 0.4)
    assert got[4][0] == "UNAVAILABLE"


def test_signal_confidence_vectors(spark):
    full = spark.createDataFrame([(100, 20.0, 30.0, 20.0, 50, 1000, 3.0)],
                                 "aqi int, pm25 double, pm10 double, temperature double, humidity int, pressure int, wind_speed double")
    empty = spark.createDataFrame([(None, None, None, None, None, None, None)], full.schema)
    assert full.select(signal_confidence_expr()).collect()[0][0] == 0.85
    assert empty.select(signal_confidence_expr()).collect()[0][0] == 0.45


def test_search_matches_brute_force(spark):
    cities = spark.createDataFrame([("new jycido",), ("tinody",), ("port buneby",), ("zürich",)], "city_key string")
    # Made-up search box entries, including blank ones and a leading space.
    terms = [(1, "ybo"), (2, "JYCI"), (3, " bun"), (4, ""), (5, "   "), (6, None), (7, "zz"), (8, "ZÜR"), (9, "y")]
    df = spark.createDataFrame(terms, "term_id long, term string")
    got = sorted(tuple(r) for r in search_cities(df, cities).collect())
    keys = [r[0] for r in cities.collect()]
    want = []
    for tid, term in terms:
        for k in keys:
            if term is None or term.strip() == "" or term.lower() in k:
                want.append((tid, k))
    assert got == sorted(want)
