"""Replays of alerting under other settings, and hourly forecasts, against walks over the rows."""

from datetime import timedelta
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from cityair.operators.alert_tuning import tune_alerts
from cityair.operators.forecast import forecast_aqi
from cityair.plans.pipeline import CityData
from helpers import T0
from models import HIGH, alert_model

KINDS = ["RECOVERY", "ANOMALY", "ESCALATION", "UPDATE"]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_replays_match_a_walk_over_each_city(spark, folder, request):
    data = CityData(spark, request.getfixturevalue(folder))
    columns = ["city_key", "ts", "msg_seq", "aqi", "risk_level", "aqi_deviation_percent", "aqi_trend", "anomaly"]
    rows = sorted(data.enriched_saved.select(*columns).collect(), key=lambda r: r[:3])
    cities = [[{"t": r[1].timestamp(), "aqi": r[3], "risk": r[4], "dev": r[5], "trend": r[6], "anomaly": r[7]} for r in readings]
              for _, readings in groupby(rows, key=lambda r: r[0])]
    want = {}
    for minutes, on_change in product((5, 10, 30, 60), (True, False)):
        counts, episodes, delays = dict.fromkeys(KINDS, 0), 0, []
        for readings in cities:
            kinds = alert_model(readings, 60 * minutes, on_change)
            for kind in filter(None, kinds):
                counts[kind] += 1
            for high, run in groupby(zip(readings, kinds), key=lambda pair: pair[0]["risk"] in HIGH):
                run = list(run)
                alerted = [r["t"] for r, kind in run if kind]
                if high:
                    episodes += 1
                    delays += [alerted[0] - run[0][0]["t"]] if alerted else []
        want[minutes, on_change] = [sum(counts.values()), *counts.values(), episodes, len(delays), sum(delays) / len(delays) if delays else None]
    got = {(r[0], r[1]): list(r[2:]) for r in tune_alerts(data.enriched_saved).collect()}
    assert got.keys() == want.keys()
    for choice, figures in want.items():
        assert got[choice][:-1] == figures[:-1] and got[choice][-1] == pytest.approx(figures[-1]), choice
    assert got[10, True][0] == data.alerts.count()


def test_replays_without_readings_have_all_eight_rows(spark, sf001):
    rows = tune_alerts(CityData(spark, sf001).enriched_saved.limit(0)).collect()
    assert len(rows) == 8 and all(list(r)[2:] == [0] * 7 + [None] for r in rows)


READINGS = "city_key string, ts timestamp, aqi int"


def test_forecast_rows(spark):
    def at(hours):
        return T0 + timedelta(hours=hours)

    readings = spark.createDataFrame(
        [("a", at(0.1), 100), ("a", at(0.9), 200), ("a", at(0.9), 200), ("a", at(3), 50), ("a", at(9), 501), ("a", at(9), None), (None, at(1), 7),
         ("b", at(5.5), 0)], READINGS)
    got = {(r["city_key"], r["hour"]): r for r in forecast_aqi(readings).withColumn("hour", F.unix_seconds("hour")).collect()}
    start = int(T0.timestamp())
    assert got.keys() == {("a", start + 3 * 3600), ("a", start + 4 * 3600), ("b", start + 6 * 3600)}
    first, coming, zero = (got[k] for k in sorted(got))
    assert first["previous_aqi"] == pytest.approx(500 / 3) and first["actual_aqi"] == 50
    assert coming["previous_aqi"] == 50 and coming["actual_aqi"] is None and 50 < coming["predicted_aqi"] < 325 / 3
    assert zero["predicted_aqi"] == 0
    assert forecast_aqi(readings.limit(0)).count() == 0


def test_forecasts_beat_the_previous_hour_and_never_change(spark, sf01):
    readings = CityData(spark, sf01).decoded.select("city_key", "ts", "aqi")
    rows = forecast_aqi(readings).collect()
    past = [r for r in rows if r["actual_aqi"] is not None]
    error = sum(abs(r["predicted_aqi"] - r["actual_aqi"]) for r in past)
    assert len(past) > 200 and error < sum(abs(r["previous_aqi"] - r["actual_aqi"]) for r in past)
    assert all(0 <= r["predicted_aqi"] <= 500 for r in rows)
    cut = sorted(r["hour"] for r in past)[len(past) // 2]
    earlier = {(r["city_key"], r["hour"]): r["predicted_aqi"]
               for r in forecast_aqi(readings.where(F.col("ts") < F.lit(cut))).collect()}
    same = [r for r in rows if r["hour"] <= cut and (r["city_key"], r["hour"]) in earlier]
    assert len(same) > 100 and all(earlier[r["city_key"], r["hour"]] == pytest.approx(r["predicted_aqi"], abs=1e-9) for r in same)
