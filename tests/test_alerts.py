"""Alert decisions: specification vectors and a sequential model on random sequences."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from cityair.operators.alerts import alert_records, decide_alerts, recent_alerts, city_alerts, alert_history
from cityair.settings import Settings
from helpers import T0
from models import alert_model, risk_of

SCHEMA = "city_key string, ts timestamp, msg_seq long, risk_level string, aqi int, aqi_deviation_percent double, aqi_trend string, anomaly boolean, city_health_score double, primary_driver string, alert_message string, city string"


def frame(spark, rows):
    data = [(r["city"], T0 + timedelta(seconds=r["t"]), r["seq"], r["risk"], r["aqi"], r["dev"], r["trend"],
             r["anomaly"], 50.0, "AQI", "msg", r["city"]) for r in rows]
    return spark.createDataFrame(data, SCHEMA)


def reading(city, seq, minute, aqi, dev=0.0, trend="STABLE", anomaly=False):
    return {"city": city, "seq": seq, "t": minute * 60, "aqi": aqi, "risk": risk_of(aqi), "dev": dev,
            "trend": trend, "anomaly": anomaly}


def types(spark, rows, settings=Settings()):
    out = decide_alerts(frame(spark, rows), settings).orderBy("ts", "msg_seq").collect()
    return [r["alert_type"] for r in out]


def test_cooldown_vector(spark):
    rows = [reading("c", i, m, 250) for i, m in enumerate([0, 6, 10, 16, 20])]
    assert types(spark, rows) == ["ESCALATION", None, "ESCALATION", None, "ESCALATION"]


def test_recovery_vectors(spark):
    assert types(spark, [reading("c", 0, 0, 250), reading("c", 1, 1, 100)]) == ["ESCALATION", "RECOVERY"]
    assert types(spark, [reading("c", 0, 0, 250), reading("c", 1, 1, 150), reading("c", 2, 2, 100)]) == [
        "ESCALATION", None, None]


def test_update_needs_deviation_above_twenty(spark):
    assert types(spark, [reading("c", 0, 0, 180, dev=20.0), reading("c", 1, 30, 180, dev=20.1)]) == [None, "UPDATE"]


@pytest.mark.parametrize("bucket_seconds", [86400, 7200, 420])
def test_long_steady_runs_match_sequential_model(spark, bucket_seconds):
    """Cities whose air stays bad for days are one run each, followed over many buckets."""
    rng = random.Random(bucket_seconds)
    cities = {}
    for c in range(4):
        minutes = [rng.choice([0, 0.5, 3, 7.77, 9.99]) for _ in range(1500)]
        cities[c] = [reading(f"city{c}", 10_000 * c + i, sum(minutes[:i + 1]), 250) for i in range(1500)]
    settings = Settings(sequence_bucket_seconds=bucket_seconds)
    got = {r["msg_seq"]: r["alert_type"] for r in decide_alerts(frame(spark, sum(cities.values(), [])), settings).collect()}
    for rows in cities.values():
        assert [got[r["seq"]] for r in rows] == alert_model(rows)


def random_city(rng, city, n):
    rows, minute = [], 0.0
    aqi = rng.choice([90, 160, 250])
    for i in range(n):
        minute += rng.choice([0.5, 1, 2, 4, 7, 9.99, 10, 11, 30, 600])
        if rng.random() < 0.3:
            aqi = rng.choice([50, 110, 119, 121, 160, 180, 201, 250, 300])
        rows.append({"city": city, "seq": rng.randrange(10**12), "t": round(minute * 60, 3), "aqi": aqi,
                     "risk": risk_of(aqi), "dev": rng.choice([0.0, 10.4, 20.0, 20.1, 35.5, -3.5]),
                     "trend": rng.choice(["STABLE", "RISING"]), "anomaly": rng.random() < 0.15})
    return rows


@pytest.mark.parametrize("bucket_seconds", [86400, 3600, 300])
def test_decisions_match_sequential_model(spark, bucket_seconds):
    rng = random.Random(bucket_seconds)
    rows = []
    for c in range(12):
        rows += random_city(rng, f"city{c}", rng.randrange(1, 200))
    settings = Settings(sequence_bucket_seconds=bucket_seconds)
    got = {r["msg_seq"]: r["alert_type"] for r in decide_alerts(frame(spark, rows), settings).collect()}
    by_city = defaultdict(list)
    for r in rows:
        by_city[r["city"]].append(r)
    emitted = 0
    for city_rows in by_city.values():
        city_rows.sort(key=lambda r: (r["t"], r["seq"]))
        for r, want in zip(city_rows, alert_model(city_rows)):
            assert got[r["seq"]] == want, (r, want)
            emitted += want is not None
    assert emitted > 50


def test_records_views(spark):
    rows = [reading("c", i, m, 250) for i, m in enumerate([0, 10, 20, 30])] + [reading("d", 10 + i, i * 15, 300) for i in range(30)]
    alerts = alert_records(decide_alerts(frame(spark, rows)))
    rec = alerts.collect()
    assert len(rec) == 34 and len({r["id"] for r in rec}) == 34
    assert {r["alert_state"] for r in rec} == {"ESCALATED"}
    assert all(r["message"].startswith("[ESCALATION]") for r in rec)
    again = {r["id"] for r in alert_records(decide_alerts(frame(spark, rows))).collect()}
    assert again == {r["id"] for r in rec}
    top = recent_alerts(alerts, 5).collect()
    assert [r["position"] for r in top] == [1, 2, 3, 4, 5] and top[0]["msg_seq"] == 39
    assert recent_alerts(alerts, 0).count() == 0
    assert recent_alerts(alerts, 500).count() == 34
    per_city = city_alerts(alerts).collect()
    assert sum(1 for r in per_city if r["city"] == "d") == 20 and sum(1 for r in per_city if r["city"] == "c") == 4
    hist = alert_history(alerts, ["SEVERE"]).orderBy("position").collect()
    assert [r["position"] for r in hist] == list(range(1, 35))
    assert [r["msg_seq"] for r in hist][:2] == [39, 38]
    assert alert_history(alerts, [], city=" C ").count() == 4


def test_decisions_on_real_readings_match_model(spark, sf01):
    """Whole sf0.01 readings, with per-city buckets small enough to cut busy cities into many pieces."""
    from cityair.operators.enrich import enrich_full
    from cityair.plans.pipeline import CityData

    settings = Settings(rows_per_bucket=25)
    data = CityData(spark, sf01, settings)
    enriched = enrich_full(data.decoded, data.baselines, settings)
    got = decide_alerts(enriched, settings).select(
        "msg_seq", "city_key", "ts", "aqi", "risk_level", "aqi_deviation_percent", "aqi_trend", "anomaly",
        "alert_type").collect()
    by_city = defaultdict(list)
    for r in got:
        by_city[r["city_key"]].append(r)
    emitted = 0
    for rows in by_city.values():
        rows.sort(key=lambda r: (r["ts"], r["msg_seq"]))
        model_rows = [{"t": r["ts"].timestamp(), "aqi": r["aqi"], "risk": r["risk_level"], "dev": r["aqi_deviation_percent"],
                       "trend": r["aqi_trend"], "anomaly": r["anomaly"]} for r in rows]
        for r, want in zip(rows, alert_model(model_rows)):
            assert r["alert_type"] == want, r
            emitted += want is not None
    assert emitted > 100
