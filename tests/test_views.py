"""Dashboard views, stored-log figures and jobs over small made-up tables, with answers worked out by hand."""

import json
from datetime import date, timedelta

from pyspark.sql import functions as F

from cityair.operators import alerts as A
from cityair.operators import baselines as B
from cityair.operators import network as N
from cityair.operators import views as V
from cityair.plans import jobs
from helpers import T0, raw_messages


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def at(minute):
    return T0 + timedelta(minutes=minute)


def plain(minute):
    return at(minute).replace(tzinfo=None)


def test_aqi_change_points(spark):
    aqis = [("a", 0, 5), ("a", 1, 5), ("a", 2, None), ("a", 3, 0), ("a", 4, 5), ("a", 5, 6), ("a", 1500, 6), ("a", 1501, 5), ("b", 0, 0)]
    enriched = spark.createDataFrame([(c, at(m), i, q) for i, (c, m, q) in enumerate(aqis)], "city_key string, ts timestamp, msg_seq long, aqi int")
    assert rows(V.aqi_change_points(enriched).select("city_key", "position", "msg_seq", "aqi"), "position") == [("a", 1, 0, 5), ("a", 2, 5, 6), ("a", 3, 7, 5)]


def test_list_cities(spark):
    baselines = spark.createDataFrame([("delhi", "Delhi"), ("agra", "Agra")], "city_key string, city string")
    live = spark.createDataFrame([("oslo",), ("oslo",), ("agra",)], "city_key string")
    got = rows(B.list_cities(baselines, live).select("source", "position", "city"), "source", "position")
    assert got == [("baseline", 1, "Agra"), ("baseline", 2, "Delhi"), ("live", 1, "agra"), ("live", 2, "oslo")]


def test_record_counts(spark):
    log = spark.createDataFrame([("oslo",), ("oslo",), ("bergen",)], "city string")
    got = rows(N.record_counts(log, log.distinct(), spark.range(130)), "kind", "city")
    assert got == [("city_readings", "bergen", 1), ("city_readings", "oslo", 2), ("live_cities", None, 2), ("recent_alerts", None, 100)]


def test_urgent_alerts_and_summary(spark):
    alerts = spark.createDataFrame([
        ("x", 1, "oslo", 210, "HIGH_RISK", "NEW_ALERT", at(0)), ("y", 2, "oslo", 120, "ELEVATED", "UPDATE", at(5)),
        ("z", 3, "agra", 400, "SEVERE", "NEW_ALERT", at(9)), ("w", 4, "oslo", 220, "HIGH_RISK", "NEW_ALERT", at(30)),
    ], "id string, msg_seq long, city string, aqi int, risk_level string, alert_type string, recorded_at timestamp")
    urgent = rows(A.urgent_alerts(alerts), "msg_seq")
    assert [r[0] for r in urgent] == ["x", "z", "w"] and urgent[1][-1] == "AGRA: AQI 400, SEVERE"
    got = rows(V.alert_summary(alerts), "city", "alert_type")
    assert got == [("agra", "NEW_ALERT", 1, plain(9), plain(9)), ("oslo", "NEW_ALERT", 2, plain(0), plain(30)), ("oslo", "UPDATE", 1, plain(5), plain(5))]


def test_city_daily_rollup(spark):
    day = date(2026, 3, 10)
    log = spark.createDataFrame([
        ("oslo", day, 50, 90.0, "NORMAL", False), ("oslo", day, 181, 40.5, "ELEVATED", True), ("oslo", day, None, None, None, None),
        ("oslo", day + timedelta(days=1), 300, 5.0, "SEVERE", False),
    ], "city string, recorded_date date, aqi int, city_health_score double, risk_level string, anomaly boolean")
    assert rows(V.city_daily_rollup(log), "recorded_date") == [
        ("oslo", day, 3, 115.5, 50, 181, 65.3, 1, 1, 0, 0, 1),
        ("oslo", day + timedelta(days=1), 1, 300.0, 300, 300, 5.0, 0, 0, 0, 1, 0)]


HISTORY = "file_name string, city string, location string, obs_date string, aqi string, pm2_5 string, pm25 string, pm10 string, temperature string, temp string, humidity string"


def save(df, folder, name):
    df.write.parquet(str(folder / f"{name}.parquet"))


def test_dashboard_feed_and_report_jobs(spark, tmp_path):
    readings = [("Oslo", 0, 50), ("Oslo", 1, 350), ("Agra", 2, 40), ("Bergen", 3, 60)]
    save(raw_messages(spark, [{"city": c, "minute": m, "aqi": q} for c, m, q in readings]), tmp_path, "raw_city_data")
    save(spark.createDataFrame([], HISTORY), tmp_path, "city_day")
    (board,) = jobs.city_dashboard(spark, str(tmp_path)).collect()
    assert board["cities_monitored"] == 3 and [c["city_key"] for c in board["cities"]] == ["agra", "bergen", "oslo"]
    assert [(a["city"], a["aqi"], a["alert_state"]) for a in board["recent_alerts"]] == [("oslo", 350, "ESCALATED")]
    feed = rows(jobs.update_feed(spark, str(tmp_path)).select("city", "msg_seq", "kind"), "msg_seq", "seq_in_reading")
    assert feed == [("Oslo", 1000, "update"), ("Oslo", 1001, "alert"), ("Oslo", 1001, "update"), ("Agra", 1002, "update"), ("Bergen", 1003, "update")]
    (report,) = jobs.network_report(spark, str(tmp_path)).collect()
    assert report["city_count"] == 3 and report["rankings"][0]["city"] == "oslo"
    assert jobs.city_history(spark, str(tmp_path), city="Agra").count() == 1


def test_alerts_from_polls(spark, tmp_path):
    landed = "poll_id long, city string, polled_at timestamp, latitude double, longitude double, body string"
    weather = json.dumps({"coord": {"lat": 60.0, "lon": 11.0}, "main": {"temp": 20.0, "humidity": 50, "pressure": 1000}})
    sample = lambda level: json.dumps({"list": [{"main": {"aqi": level}, "components": {"pm2_5": 10.0, "pm10": 20.0}, "dt": 1773100800}]})
    save(spark.createDataFrame([(i, "Oslo ", at(i), 60.0, 11.0, weather) for i in range(3)], landed), tmp_path, "weather_responses")
    save(spark.createDataFrame([(i, "Oslo", at(i), 60.0, 11.0, sample(a)) for i, a in enumerate([1, 5, 5])], landed), tmp_path, "pollution_responses")
    save(spark.createDataFrame([], "fetch_id long, latitude double, longitude double, fetched_at timestamp, body string"), tmp_path, "secondary_responses")
    save(spark.createDataFrame([], HISTORY), tmp_path, "city_day")
    got = jobs.alerts_from_polls(spark, str(tmp_path)).select("poll_id", "city", "recorded_at", "aqi", "risk_level", "alert_state")
    assert rows(got.where(F.col("poll_id") < 2), "poll_id") == [(1, "oslo", plain(1), 350, "SEVERE", "ESCALATED")]


def test_user_digests(spark):
    located = spark.createDataFrame([(1, "oslo", 3), (2, "oslo", 40), (3, "silent", 1)], "point_id long, city_key string, distance_km long")
    readings = [("oslo", 0, 100), ("oslo", 5, 180), ("oslo", 6, 180), ("oslo", 1440, 0), ("bergen", 0, 10)]
    enriched = spark.createDataFrame([(c, at(m), q) for c, m, q in readings], "city_key string, ts timestamp, aqi int")
    alerts = spark.createDataFrame([("oslo", at(5), "HIGH_RISK"), ("oslo", at(1439), "SEVERE"), ("oslo", at(1440), "ELEVATED")],
                                   "city string, recorded_at timestamp, risk_level string")
    first, second = T0.date(), T0.date() + timedelta(days=1)
    busy = ("oslo", 3, 460 / 3, 180, plain(5), 2, plain(1439))
    calm = ("oslo", 1, 0.0, 0, plain(1440), 0, None)
    got = rows(V.user_digests(located, enriched, alerts), "point_id", "digest_date")
    assert got == [(p, day, kind[0], km, *kind[1:]) for p, km in ((1, 3), (2, 40)) for day, kind in ((first, busy), (second, calm))]


def test_yearly_change(spark):
    days = [("Oslo, Norway", "2025-03-01", 100.0, 10.0), ("oslo", "2025-03-01", 50.0, 20.0), (" OSLO ", "2026-03-31", 60.0, 30.0),
            ("oslo", "2026-04-01", 1.0, 1.0), ("bergen", "2025-01-02", 0.0, 1.0), ("bergen", "2026-01-02", 5.0, 1.0), ("bergen", "2027-02-02", 5.0, 1.0)]
    history = spark.createDataFrame([(c, date.fromisoformat(d), a, p) for c, d, a, p in days], "city string, obs_date date, aqi double, pm25 double")
    assert rows(B.yearly_change(history), "city_key") == [
        ("bergen", date(2026, 1, 1), 1, 1, 5.0, 0.0, None, 1.0, 1.0), ("oslo", date(2026, 3, 1), 1, 2, 60.0, 75.0, -20.0, 30.0, 15.0)]


def test_digests_and_yearly_change_jobs(spark, sf001):
    digests = jobs.user_digests(spark, sf001)
    assert digests.count() == digests.select("point_id", "digest_date").distinct().count() > 0
    months = jobs.yearly_change(spark, sf001).collect()
    assert months and all(m["days"] > 0 and m["previous_days"] > 0 for m in months)
