"""Landed provider responses: weather, air pollution and secondary particulate data.

Each landed row carries the raw JSON body of one provider response. The flatteners
decode bodies with declared schemas and keep only the fields the product uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityair.functions.jsontext import json_object
from cityair.functions.rounding import half_up

_COORD = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])

WEATHER_SCHEMA = T.StructType([
    T.StructField("coord", _COORD),
    T.StructField("weather", T.ArrayType(T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("main", T.StringType()),
        T.StructField("description", T.StringType()),
    ]))),
    T.StructField("main", T.StructType([
        T.StructField("temp", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("pressure", T.IntegerType()),
    ])),
    T.StructField("wind", T.StructType([T.StructField("speed", T.DoubleType())])),
    T.StructField("clouds", T.StructType([T.StructField("all", T.IntegerType())])),
    T.StructField("dt", T.LongType()),
    T.StructField("name", T.StringType()),
])

POLLUTION_SCHEMA = T.StructType([
    T.StructField("coord", _COORD),
    T.StructField("list", T.ArrayType(T.StructType([
        T.StructField("dt", T.LongType()),
        T.StructField("main", T.StructType([T.StructField("aqi", T.IntegerType())])),
        T.StructField("components", T.StructType([
            T.StructField(n, T.DoubleType()) for n in ("co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3")
        ])),
    ]))),
])

SECONDARY_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("current", T.StructType([
        T.StructField("time", T.StringType()),
        T.StructField("interval", T.IntegerType()),
        T.StructField("pm2_5", T.DoubleType()),
        T.StructField("pm10", T.DoubleType()),
    ])),
])

SECONDARY_SOURCE = "open-meteo"


def flatten_weather(landed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row of weather fields per landed weather row with a parsable JSON object body.

    Columns named in `keep` are carried through unchanged.
    """
    extra = list(keep or [])
    parsed = landed.select("poll_id", "city", "polled_at", *extra, json_object(F.col("body"), WEATHER_SCHEMA).alias("w"))
    parsed = parsed.filter(F.col("w").isNotNull())
    first = F.get(F.col("w.weather"), 0)
    return parsed.select(
        "poll_id",
        "city",
        "polled_at",
        F.when(F.col("w.coord").isNull(), 0.0).otherwise(F.col("w.coord.lat")).alias("latitude"),
        F.when(F.col("w.coord").isNull(), 0.0).otherwise(F.col("w.coord.lon")).alias("longitude"),
        F.col("w.main.temp").alias("temperature"),
        F.col("w.main.humidity").alias("humidity"),
        F.col("w.main.pressure").alias("pressure"),
        F.col("w.wind.speed").alias("wind_speed"),
        F.col("w.clouds.all").alias("cloud_percentage"),
        F.when(F.size(F.col("w.weather")) > 0, first.getField("description"))
        .otherwise(F.lit("unknown"))
        .alias("weather_description"),
        F.timestamp_seconds(F.col("w.dt")).alias("provider_time"),
        *extra,
    )


def flatten_pollution(landed: DataFrame) -> DataFrame:
    """The first sample of each landed pollution response; an empty or missing list gives no row."""
    parsed = landed.select("poll_id", "city", "polled_at", json_object(F.col("body"), POLLUTION_SCHEMA).alias("p"))
    parsed = parsed.filter(F.size(F.col("p.list")) > 0)
    first = F.get(F.col("p.list"), 0)
    comp = first.getField("components")
    return parsed.select(
        "poll_id",
        "city",
        "polled_at",
        first.getField("main").getField("aqi").alias("aqi_level"),
        comp.getField("pm2_5").alias("pm25"),
        comp.getField("pm10").alias("pm10"),
        comp.getField("no2").alias("no2"),
        comp.getField("o3").alias("o3"),
        comp.getField("so2").alias("so2"),
        comp.getField("co").alias("co"),
        F.timestamp_seconds(first.getField("dt")).alias("sample_time"),
    )


def location_key(lat: F.Column, lon: F.Column) -> list[F.Column]:
    """Two-decimal half-up coordinates used to match readings with secondary data."""
    return [half_up(lat, 2).alias("lat_key"), half_up(lon, 2).alias("lon_key")]


def flatten_secondary(landed: DataFrame) -> DataFrame:
    """Secondary PM2.5/PM10 per fetch with a location key; unusable bodies give no row."""
    parsed = landed.select(
        "fetch_id", "fetched_at", "latitude", "longitude", json_object(F.col("body"), SECONDARY_SCHEMA).alias("s")
    )
    usable = F.col("s.current").isNotNull() & (
        F.col("s.current.pm2_5").isNotNull() | F.col("s.current.pm10").isNotNull()
    )
    keyed = parsed.filter(usable).select(
        "fetch_id",
        "fetched_at",
        *location_key(F.col("latitude"), F.col("longitude")),
        F.col("s.current.pm2_5").alias("pm25"),
        F.col("s.current.pm10").alias("pm10"),
    )
    return keyed.withColumn(
        "label", F.format_string("%s@%.2f,%.2f", F.lit(SECONDARY_SOURCE), F.col("lat_key"), F.col("lon_key"))
    )


def valid_registry(registry: DataFrame) -> DataFrame:
    """Registry rows with a non-blank name and both coordinates; repeated names kept."""
    name = F.regexp_replace(F.col("name"), r"^\s+|\s+$", "")
    return registry.filter(
        (name != F.lit("")) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(
        name.alias("name"),
        F.lower(name).alias("city_key"),
        "latitude",
        "longitude",
    )
