"""Decoding raw messages: type mismatches, bad JSON and reading times."""

import json

from cityair.sources.providers import flatten_weather
from cityair.sources.readings import decode_readings
from helpers import T0, raw_messages


def decode_values(spark, values):
    rows = [(i, 0, "k", v, T0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "msg_seq long, msg_partition int, msg_key string, msg_value string, arrived_at timestamp")
    return {r["msg_seq"]: r for r in decode_readings(df).collect()}


def test_types_and_bad_values(spark):
    got = decode_values(spark, [
        json.dumps({"city": " Köln\t", "aqi": 12.5, "pm25": 3, "humidity": 40, "extra": {"x": 1}}),
        '{"city": "Truncated", "aqi": 5',
        "[1, 2]",
        None,
        json.dumps({"city": "", "aqi": 7, "weatherDescription": 12}),
    ])
    a = got[0]
    assert (a["city_key"], a["aqi"], a["pm25"], a["humidity"]) == ("köln", None, 3.0, 40)
    assert all(got[i]["city"] is None and got[i]["aqi"] is None for i in (1, 2, 3))
    assert got[4]["city_key"] is None and got[4]["weather_description"] == "12" and got[4]["aqi"] == 7


def test_reading_time_forms(spark):
    forms = ["2026-03-02T10:15:30.123Z", "2026-03-02T15:45:30+05:30", 1772446530123, "2026-03-02", "N/A", None,
             "2026-03-02T10:15Z"]
    got = decode_values(spark, [json.dumps({"city": "c", "timestamp": f}) for f in forms])
    ts = [got[i]["ts"].isoformat() for i in range(len(forms))]
    arrival = T0.replace(tzinfo=None).isoformat()
    assert ts[0] == "2026-03-02T10:15:30.123000"
    assert ts[1] == "2026-03-02T10:15:30"
    assert ts[2] == "2026-03-02T10:15:30.123000"
    assert ts[3] == ts[4] == ts[5] == arrival
    assert ts[6] == "2026-03-02T10:15:00"


def test_json_rules(spark):
    # Messages corrupted on purpose for this test.
    got = decode_values(spark, [
        '{"city": "a", "aqi": 5} stray',
        '{"city": "a", "aqi": 5}, {"city": "b"}',
        '{"city": "a", "aqi": 5, "aqi": 6}',
        '{"city": {"name": "a"}, "source": [1], "apiVersion": "[x]", "aqi": 5, "pm25": "NaN", "pm10": "Infinity"}',
        ' {"city": "O\'Fallon", "aqi": 5} \n',
        '{"city": "a", "aqi": 5}}',
        '{"city": "N\'Djamena",\n "aqi": 5,\t"aqi": 7}',
        "{'city': 'a', 'aqi': 5}",
        '[{"city": "a", "aqi": 5}]',
        '{"city": "a", "aqi": 5, "pm25": NaN}',
        '{"city": "a", "aqi": [5',
        '{"city": "a", "aqi": 5}], [{"aqi": 6}',
    ])
    assert [got[i]["aqi"] for i in range(12)] == [None, None, 6, 5, 5, None, 7, None, None, None, None, None]
    assert [got[i]["city"] for i in range(12)] == [None, None, "a", None, "O'Fallon", None, "N'Djamena", None, None, None, None, None]
    assert (got[3]["source"], got[3]["api_version"], got[3]["pm25"], got[3]["pm10"]) == (None, "[x]", None, None)


def test_weather_coordinates(spark):
    bodies = ['{"main": {"temp": 1}}', '{"coord": {"lon": 2.0}}', '{"coord": {"lon": 2, "lat": 3}}', '{"coord": {"lon": 2}} stray', None]
    landed = spark.createDataFrame([(i, "c", T0, b) for i, b in enumerate(bodies)], "poll_id long, city string, polled_at timestamp, body string")
    got = {r["poll_id"]: (r["latitude"], r["longitude"]) for r in flatten_weather(landed).collect()}
    assert got == {0: (0.0, 0.0), 1: (None, 2.0), 2: (3.0, 2.0)}


def test_a_filter_on_a_field_does_not_parse_messages_again(spark, capsys):
    raw = raw_messages(spark, [{"aqi": 50}, {"aqi": 60, "city": None}])
    readings = decode_readings(raw.repartition(2)).where("city_key is not null")
    assert readings.count() == 1
    readings.explain()
    assert capsys.readouterr().out.count("from_json") == 1
