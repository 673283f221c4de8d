"""Builders for small made-up inputs used across tests."""

import json
from datetime import datetime, timedelta, timezone

T0 = datetime(2026, 3, 10, 0, 0, tzinfo=timezone.utc)


def iso(t: datetime) -> str:
    return t.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"


def raw_messages(spark, readings):
    """readings: list of dicts with city, minute (offset from T0), aqi and optional fields.

    Each becomes a raw topic message with a JSON value; msg_seq follows list order.
    """
    rows = []
    for i, r in enumerate(readings):
        t = T0 + timedelta(minutes=r.get("minute", i))
        value = {
            "city": r.get("city", "Testville"), "timestamp": r.get("timestamp", iso(t)),
            "latitude": 10.0, "longitude": 20.0, "temperature": r.get("temperature", 20.0),
            "humidity": r.get("humidity", 50), "pressure": 1010, "windSpeed": 3.0, "cloudPercentage": 10,
            "weatherDescription": "clear", "aqi": r.get("aqi"), "pm25": r.get("pm25", 10.0), "pm10": r.get("pm10", 20.0),
            "no2": 1.0, "o3": 1.0, "so2": 1.0, "co": 1.0, "source": "openweather", "apiVersion": "2.5",
            "openAqPm25": None, "openAqPm10": None, "validationStatus": r.get("status", "UNAVAILABLE"),
            "dataConfidenceScore": r.get("confidence", 0.8),
        }
        rows.append((r.get("seq", 1000 + i), 0, value["city"].lower() if value["city"] else "unknown",
                     r.get("raw", json.dumps(value)), t + timedelta(seconds=1)))
    return spark.createDataFrame(rows, "msg_seq long, msg_partition int, msg_key string, msg_value string, arrived_at timestamp")


def empty_baselines(spark):
    return spark.createDataFrame([], "city_key string, average_aqi double")
