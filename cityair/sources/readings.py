"""Raw reading messages: decode the JSON value of each topic message into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityair.functions.jsontext import json_number, json_object, json_scalar_text
from cityair.functions.text import city_key
from cityair.functions.timeparse import parse_instant

# Wire name, Spark type and column name of each reading field.
READING_FIELDS = [
    ("city", T.StringType(), "city"),
    ("timestamp", T.StringType(), "timestamp"),
    ("latitude", T.DoubleType(), "latitude"),
    ("longitude", T.DoubleType(), "longitude"),
    ("temperature", T.DoubleType(), "temperature"),
    ("humidity", T.IntegerType(), "humidity"),
    ("pressure", T.IntegerType(), "pressure"),
    ("windSpeed", T.DoubleType(), "wind_speed"),
    ("cloudPercentage", T.IntegerType(), "cloud_percentage"),
    ("weatherDescription", T.StringType(), "weather_description"),
    ("aqi", T.IntegerType(), "aqi"),
    ("pm25", T.DoubleType(), "pm25"),
    ("pm10", T.DoubleType(), "pm10"),
    ("no2", T.DoubleType(), "no2"),
    ("o3", T.DoubleType(), "o3"),
    ("so2", T.DoubleType(), "so2"),
    ("co", T.DoubleType(), "co"),
    ("source", T.StringType(), "source"),
    ("apiVersion", T.StringType(), "api_version"),
    ("openAqPm25", T.DoubleType(), "open_aq_pm25"),
    ("openAqPm10", T.DoubleType(), "open_aq_pm10"),
    ("validationStatus", T.StringType(), "validation_status"),
    ("dataConfidenceScore", T.DoubleType(), "data_confidence_score"),
]

READING_WIRE_SCHEMA = T.StructType([T.StructField(w, t, True) for w, t, _ in READING_FIELDS])
READING_COLUMNS = [c for _, _, c in READING_FIELDS]


def decode_readings(raw: DataFrame, keep: list[str] | None = None, readable: str | None = None) -> DataFrame:
    """One typed row per raw topic message (msg_seq, msg_value, arrived_at); repeats and columns named in `keep` are kept.

    Fields whose JSON value does not fit the declared type are null; a value that is not a
    JSON object leaves every field null. The reading time is the message's ISO instant,
    else its epoch milliseconds, else the arrival time. `readable` names a further column, which
    says whether the value is a JSON object.
    """
    keep = keep or []
    # Filters on fields stay behind `explode`. Elsewhere Spark would move them before it, and parse every message for them once more.
    message = F.explode(F.array(json_object(F.col("msg_value"), READING_WIRE_SCHEMA))).alias("r")
    parsed = raw.select("msg_seq", "arrived_at", "msg_value", *keep, message)
    if readable:
        parsed, keep = parsed.withColumn(readable, F.col("r").isNotNull()), [*keep, readable]
    fitting = {T.DoubleType(): lambda v, w: json_number(v), T.StringType(): lambda v, w: json_scalar_text(v, F.col("msg_value"), w)}
    fields = [fitting.get(t, lambda v, w: v)(F.col(f"r.{w}"), w).alias(c) for w, t, c in READING_FIELDS]
    out = parsed.select("msg_seq", "arrived_at", *keep, *fields)
    return out.select(
        "msg_seq",
        "arrived_at",
        "city",
        city_key(F.col("city")).alias("city_key"),
        "timestamp",
        parse_instant(F.col("timestamp"), F.col("arrived_at")).alias("ts"),
        *READING_COLUMNS[2:],
        *keep,
    )
