"""Rolling windows, trend, anomaly and change: vectors and a sequential model."""

from collections import defaultdict

import pytest

from cityair.operators.enrich import enrich_full, rolling_statistics, prepare_readings
from cityair.plans.pipeline import CityData
from cityair.settings import Settings
from cityair.sources.readings import decode_readings
from helpers import empty_baselines, raw_messages
from models import window_model


def stats_for(spark, aqis, settings=Settings()):
    raw = raw_messages(spark, [{"aqi": a, "minute": i} for i, a in enumerate(aqis)])
    df = rolling_statistics(prepare_readings(decode_readings(raw)), settings)
    return [r for r in df.orderBy("ts", "msg_seq").collect()]


def test_rolling_mean_vectors(spark):
    rows = stats_for(spark, [100, 100, 200])
    assert [r["rolling_aqi_average"] for r in rows] == [None, None, 133.3]
    assert [r["anomaly"] for r in rows] == [False, False, True]
    assert stats_for(spark, [100, 100, 100, 101])[-1]["rolling_aqi_average"] == 100.2


def test_trend_and_change_vectors(spark):
    rising = stats_for(spark, [100] * 5 + [106] * 5)[-1]
    assert (rising["aqi_trend"], rising["aqi_time_change_pct"]) == ("RISING", 6.0)
    stable = stats_for(spark, [100] * 5 + [105] * 5)[-1]
    assert (stable["aqi_trend"], stable["aqi_time_change_pct"]) == ("STABLE", 5.0)


def test_null_aqi_counts_as_zero(spark):
    rows = stats_for(spark, [None, 100, 100])
    assert rows[0]["aqi"] == 0 and rows[-1]["rolling_aqi_average"] == 66.7


@pytest.mark.parametrize("bucket_seconds,rows_per_bucket", [(86400, 200_000), (600, 200_000), (60, 200_000), (86400, 25)])
def test_windows_match_sequential_model(spark, sf01, bucket_seconds, rows_per_bucket):
    """Whole sf0.01 readings; small buckets (fixed, or sized per city from its busiest day)
    force windows to reach across many bucket edges."""
    settings = Settings(sequence_bucket_seconds=bucket_seconds, rows_per_bucket=rows_per_bucket)
    data = CityData(spark, sf01, settings)
    got = enrich_full(data.decoded, data.baselines, settings).select(
        "msg_seq", "city_key", "ts", "aqi", "window_size", "rolling_aqi_average", "aqi_trend", "anomaly",
        "aqi_time_change_pct").collect()
    by_city = defaultdict(list)
    for r in got:
        by_city[r["city_key"]].append(r)
    checked = 0
    for rows in by_city.values():
        rows.sort(key=lambda r: (r["ts"], r["msg_seq"]))
        model = window_model([r["aqi"] for r in rows])
        for r, m in zip(rows, model):
            assert (min(r["window_size"], 10), r["rolling_aqi_average"], r["aqi_trend"], r["anomaly"],
                    r["aqi_time_change_pct"]) == m, r
            checked += 1
    assert checked == len(got) > 1000


def test_enriched_defaults_and_baseline(spark):
    raw = raw_messages(spark, [
        {"aqi": 150, "pm25": 29.15, "temperature": 27.4, "humidity": 62, "status": None, "confidence": None},
        {"aqi": None, "pm25": None, "status": "", "confidence": 1.7},
        {"city": "   ", "aqi": 10},
    ])
    base = spark.createDataFrame([("testville", 146.8)], "city_key string, average_aqi double")
    rows = enrich_full(decode_readings(raw), base).orderBy("msg_seq").collect()
    assert len(rows) == 2
    a, b = rows
    assert (a["aqi_deviation_percent"], a["city_health_score"], a["primary_driver"], a["risk_level"]) == (
        2.2, 80.0, "humidity", "ELEVATED")
    assert (a["validation_status"], a["data_confidence_score"]) == ("UNAVAILABLE", 0.5)
    assert (b["aqi"], b["pm25"], b["validation_status"], b["data_confidence_score"]) == (0, None, "UNAVAILABLE", 1.0)
    assert b["aqi_deviation_percent"] == -100.0


def test_missing_baseline_gives_zero_deviation(spark):
    raw = raw_messages(spark, [{"aqi": 80}])
    row = enrich_full(decode_readings(raw), empty_baselines(spark)).collect()[0]
    assert row["baseline_aqi"] is None and row["aqi_deviation_percent"] == 0.0
