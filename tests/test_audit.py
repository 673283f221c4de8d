"""Message faults, outages, episodes, source agreement, renewed baselines and repaired logs."""

from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from cityair.functions.timeparse import utc_timestamp
from cityair.operators import audit as AU
from cityair.operators import baselines as B
from cityair.operators.episodes import pollution_episodes
from cityair.operators.ingest import source_agreement
from cityair.plans.pipeline import CityData
from cityair.sinks import logs as L
from cityair.sources.readings import decode_readings
from helpers import T0, raw_messages


def test_faults_of_made_up_messages(spark):
    good = {"aqi": 50, "minute": 0}
    raw = raw_messages(spark, [
        good, good, {"aqi": 501, "pm25": 30.0, "minute": 2}, {"aqi": None, "temperature": 60.0, "humidity": 101, "minute": 3},
        {"city": " ", "aqi": 1, "minute": 4}, {"aqi": 1, "timestamp": "N/A", "minute": 5},
        {"raw": '{"city": "Testville"', "minute": 6}, {"raw": '{"city": "Testville"', "minute": 7}, {"raw": None, "minute": 8},
        {"raw": None, "minute": 9}, {"city": "Other", "raw": '{"city": "Testville"', "minute": 10}])
    faults = AU.audit_readings(raw)
    got = {}
    for r in faults.collect():
        got.setdefault(r["msg_seq"] - 1000, set()).add(r["fault"])
        assert r["quarantined"] == (r["msg_seq"] in {1004, 1006, 1007, 1008, 1009, 1010})
    assert got == {1: {"REPEATED"}, 2: {"AQI_RANGE", "PM_RATIO"}, 3: {"INCOMPLETE", "TEMPERATURE_RANGE", "HUMIDITY_RANGE"},
                   4: {"NO_CITY"}, 5: {"NO_TIME"}, 6: {"UNREADABLE"}, 7: {"UNREADABLE", "REPEATED"}, 8: {"UNREADABLE"},
                   9: {"UNREADABLE"}, 10: {"UNREADABLE"}}
    kept = AU.quarantined_messages(raw, faults)
    assert kept.exceptAll(raw.where("msg_seq IN (1004, 1006, 1007, 1008, 1009, 1010)")).count() == 0 and kept.count() == 6


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_outages_match_a_walk_over_each_city(spark, folder, request):
    data = CityData(spark, request.getfixturevalue(folder))
    as_of, silence = "2026-03-20T12:00:00Z", timedelta(minutes=20)
    got = AU.find_outages(data.decoded, data.registry, utc_timestamp(as_of), silence)
    got = {tuple(r) for r in got.withColumns({c: F.unix_micros(c) for c in ("started_at", "ended_at")}).collect()}
    rows = data.decoded.where("city_key IS NOT NULL").where(F.col("ts") <= utc_timestamp(as_of)).select(
        "city_key", F.unix_micros("ts")).collect()
    end = spark.range(1).select(F.unix_micros(utc_timestamp(as_of))).first()[0]
    want, longest = set(), silence.total_seconds() * 1e6
    for city, times in groupby(sorted(tuple(r) for r in rows), key=lambda r: r[0]):
        times = [t for _, t in times]
        want |= {(city, "GAP", a, b, (b - a) // 10**6) for a, b in zip(times, times[1:]) if b - a > longest}
        if end - times[-1] > longest:
            want.add((city, "SILENT", times[-1], None, (end - times[-1]) // 10**6))
    seen = {city for city, _ in rows}
    want |= {(r["city_key"], "NEVER", None, None, None) for r in data.registry.collect() if r["city_key"] not in seen}
    assert got == want and {state for _, state, *_ in got} >= {"GAP", "SILENT"}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_episodes_match_a_walk_over_each_city(spark, folder, request):
    decided = CityData(spark, request.getfixturevalue(folder)).decided
    columns = ["city_key", "episode", "started_at", "ended_at", "cleared_at", "readings", "severe_readings", "peak_aqi",
               "mean_aqi", "alerts", "first_alert_at"]
    result = pollution_episodes(decided)
    assert result.columns == columns
    want = set()
    rows = decided.select("city_key", "ts", "msg_seq", "risk_level", "aqi", "alert_type").collect()
    for city, readings in groupby(sorted(rows, key=lambda r: r[:3]), key=lambda r: r["city_key"]):
        runs = [(high, list(run)) for high, run in groupby(readings, key=lambda r: r["risk_level"] in ("HIGH_RISK", "SEVERE"))]
        number = 0
        for (high, run), (_, after) in zip(runs, [*runs[1:], (None, [])]):
            if high:
                number += 1
                aqis, alerts = [r["aqi"] for r in run], [r["ts"] for r in run if r["alert_type"]]
                want.add((city, number, run[0]["ts"], run[-1]["ts"], after[0]["ts"] if after else None, len(run),
                          sum(r["risk_level"] == "SEVERE" for r in run), max(aqis), round(sum(aqis) / len(run), 6),
                          len(alerts), min(alerts, default=None)))
    assert {tuple(r) for r in result.withColumn("mean_aqi", F.round("mean_aqi", 6)).collect()} == want and want


def test_agreement_of_sources(spark):
    polls = [(" Oslo", 10.0, 12.0, None, 5.0, "MINOR_DEVIATION", 20.0, 0.9), ("OSLO ", 0.0, 3.0, 8.0, 7.0, "MATCH", 12.5, 0.8),
             ("oslo", 5.0, None, None, None, "UNAVAILABLE", None, 0.7), (" ", 1.0, 2.0, 1.0, 2.0, "MAJOR_DEVIATION", 100.0, 0.4)]
    df = spark.createDataFrame(polls, "city string, pm25 double, open_aq_pm25 double, pm10 double, open_aq_pm10 double, "
                                      "validation_status string, deviation_percent double, data_confidence_score double")
    [row] = source_agreement(df).collect()
    assert tuple(row)[:6] == ("oslo", 3, 1, 1, 0, 1)
    assert tuple(row)[6:] == pytest.approx((16.25, 2.5, -1.0, 0.8))


def test_finished_days_join_the_history_once(spark):
    day = T0.date()
    history = spark.createDataFrame(
        [("a.csv", "Oslo, Norway", day, 100.0, 10.0, 20.0, None, 50.0), ("a.csv", "Bergen", date(2026, 1, 1), 40.0, 4.0, 8.0, 5.0, 60.0)],
        "file_name string, city string, obs_date date, aqi double, pm25 double, pm10 double, temperature double, humidity double")
    readings = decode_readings(raw_messages(spark, [
        {"city": "oslo", "aqi": 10, "minute": 0},  # Oslo has a row for this day
        {"city": " OSLO", "aqi": 50, "minute": 1440}, {"city": "oslo", "aqi": 51, "minute": 1500}, {"city": "oslo", "aqi": -1, "minute": 1501},
        {"city": "Turku", "aqi": 7, "minute": 1440}, {"city": "Turku", "aqi": 9, "minute": 2880}]))  # the last day is not over
    as_of = utc_timestamp("2026-03-12T10:00:00Z")
    days = B.finished_days(readings, history, as_of)
    assert {(r["city"], r["obs_date"], r["aqi"]) for r in days.collect()} == {
        ("oslo", day + timedelta(days=1), 50.5), ("turku", day + timedelta(days=1), 7.0)}
    got = {r["city_key"]: r for r in B.renewed_baselines(history, days).collect()}
    assert [got[c]["days_added"] for c in ("bergen", "oslo", "turku")] == [0, 1, 1]
    assert (got["oslo"]["previous_average_aqi"], got["oslo"]["average_aqi"], got["oslo"]["record_count"]) == (100.0, 75.3, 2)
    assert got["turku"]["previous_average_aqi"] is None and got["bergen"]["average_aqi"] == 40.0
    assert B.finished_days(readings, history.unionByName(days), as_of).count() == 0


def test_repair_corrects_the_log_once(spark, sf001, tmp_path):
    right = CityData(spark, sf001).metrics_log
    off = F.col("msg_seq") % 7 == 0
    path = str(tmp_path / "log")
    L.append_batch(right.withColumn("anomaly", F.when(off, ~F.col("anomaly")).otherwise(F.col("anomaly"))), path, 3)
    repaired = L.repair_metrics(spark, path, right)
    assert repaired.count() == right.where(off).count() > 0
    stored = L.read_log(spark, path, L.METRICS_LOG).select(right.columns)
    assert stored.exceptAll(right).count() == 0 and right.exceptAll(stored).count() == 0
    assert L.repair_metrics(spark, path, right).count() == 0
