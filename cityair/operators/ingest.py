"""From landed provider responses to validated raw readings.

A poll's weather and pollution responses are joined on poll_id; the newest secondary
particulate measurement for the same rounded location taken less than five minutes
before the poll is attached with a bucketed as-of join; primary and secondary PM values
are cross-checked into a validation status and a confidence score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityair.functions.rounding import half_up
from cityair.functions.scoring import rescale_provider_aqi
from cityair.functions.text import city_key
from cityair.sources.providers import flatten_pollution, flatten_secondary, flatten_weather, location_key
from cityair.settings import DEFAULT, Settings

SOURCE = "openweather"
API_VERSION = "2.5"
INGESTED_COLUMNS = [
    "poll_id", "city", "ts", "latitude", "longitude", "temperature", "humidity", "pressure", "wind_speed",
    "cloud_percentage", "weather_description", "aqi", "pm25", "pm10", "no2", "o3", "so2", "co", "source",
    "api_version", "open_aq_pm25", "open_aq_pm10", "validation_status", "data_confidence_score",
]
# Deviation thresholds (percent) for the validation status; above the last is a major deviation.
MATCH_MAX, MINOR_MAX = 15.0, 40.0
MIN_CONFIDENCE, CONFIDENCE_SPAN = 0.4, 150.0


def rescale_aqi(pollution: DataFrame) -> DataFrame:
    return pollution.select("poll_id", "aqi_level", rescale_provider_aqi(F.col("aqi_level")).alias("aqi"))


def unify_readings(weather_landed: DataFrame, pollution_landed: DataFrame) -> DataFrame:
    """One reading per poll present on both sides; repeated landings count once.

    Both sides are de-duplicated on poll_id and joined on it, so the join reuses the
    de-duplication's partitioning. The requested coordinates are kept as req_lat/req_lon.
    """
    weather = weather_landed.dropDuplicates(["poll_id"])
    pollution = pollution_landed.dropDuplicates(["poll_id"])
    requested = weather.withColumn("req_lat", F.col("latitude")).withColumn("req_lon", F.col("longitude"))
    w = flatten_weather(requested, keep=["req_lat", "req_lon"])
    p = flatten_pollution(pollution).drop("city", "polled_at")
    joined = w.join(p, "poll_id")
    return joined.select(
        "poll_id",
        F.regexp_replace(F.col("city"), r"^\s+|\s+$", "").alias("city"),
        F.col("polled_at").alias("ts"),
        "latitude", "longitude", "temperature", "humidity", "pressure", "wind_speed", "cloud_percentage",
        "weather_description",
        rescale_provider_aqi(F.col("aqi_level")).alias("aqi"),
        "pm25", "pm10", "no2", "o3", "so2", "co",
        F.lit(SOURCE).alias("source"), F.lit(API_VERSION).alias("api_version"),
        "req_lat", "req_lon",
    )


def with_secondary(readings: DataFrame, secondary: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every reading with the newest secondary fetch at its location with 0 <= age < max age, or nulls.

    Time is cut into buckets as long as the maximum age; each fetch is offered to its own
    bucket and the next, so a reading only meets fetches of its location from two
    buckets, and the equi-join stays bounded however busy a location is. Readings go through
    the join whole, so that they are read once.
    """
    age_us = settings.secondary_max_age_seconds * 1_000_000

    def bucket(c):
        return F.floor(F.unix_micros(c) / F.lit(age_us)).cast("bigint")

    probes = readings.select("poll_id", "ts", F.struct(*readings.columns).alias("_r"), *location_key(F.col("req_lat"), F.col("req_lon"))).withColumn(
        "_b", bucket(F.col("ts")))
    offers = secondary.select(
        "fetch_id", "fetched_at", "lat_key", "lon_key", "pm25", "pm10",
        F.explode(F.array(bucket(F.col("fetched_at")), bucket(F.col("fetched_at")) + 1)).alias("_b"))
    age = F.unix_micros(F.col("ts")) - F.unix_micros(F.col("fetched_at"))
    cond = [probes["lat_key"] == offers["lat_key"], probes["lon_key"] == offers["lon_key"], probes["_b"] == offers["_b"],
            age >= 0, age < age_us]
    matched = probes.join(offers, cond, "left")
    best = matched.groupBy("poll_id").agg(
        F.any_value("_r").alias("_r"),
        F.max_by(F.struct("fetch_id", "pm25", "pm10"), F.struct("fetched_at", "fetch_id")).alias("_m"))
    return best.select("_r.*", F.col("_m.fetch_id").alias("fetch_id"),
                       F.col("_m.pm25").alias("open_aq_pm25"), F.col("_m.pm10").alias("open_aq_pm10"))


def attach_secondary(readings: DataFrame, secondary: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per reading, the secondary measurement that `with_secondary` finds."""
    return with_secondary(readings.select("poll_id", "ts", "req_lat", "req_lon"), secondary, settings).select(
        "poll_id", "fetch_id", "open_aq_pm25", "open_aq_pm10")


def signal_confidence_expr() -> F.Column:
    fields = ["aqi", "pm25", "pm10", "temperature", "humidity", "pressure", "wind_speed"]
    completeness = sum((F.col(c).isNotNull().cast("double") for c in fields), F.lit(0.0)) / F.lit(float(len(fields)))
    aqi, pm25, pm10, temp, hum = (F.col(c) for c in ("aqi", "pm25", "pm10", "temperature", "humidity"))
    checks = [
        F.when(aqi.isNotNull(), F.when((aqi >= 0) & (aqi <= 500), 1.0).otherwise(0.3)),
        F.when(pm25.isNotNull() & pm10.isNotNull() & (pm10 > 0), F.when(pm25 <= 1.1 * pm10, 1.0).otherwise(0.5)),
        F.when(temp.isNotNull(), F.when((temp >= -40) & (temp <= 55), 1.0).otherwise(0.3)),
        F.when(hum.isNotNull(), F.when((hum >= 0) & (hum <= 100), 1.0).otherwise(0.4)),
    ]
    total = completeness + sum((F.coalesce(c, F.lit(0.0)) for c in checks), F.lit(0.0))
    count = F.lit(1.0) + sum((c.isNotNull().cast("double") for c in checks), F.lit(0.0))
    return half_up(F.lit(0.45) + F.lit(0.40) * total / count, 2)


def signal_confidence(unified: DataFrame) -> DataFrame:
    return unified.select("poll_id", signal_confidence_expr().alias("confidence"))


def cross_validate_columns(df: DataFrame) -> DataFrame:
    """Adds deviation_percent, validation_status and data_confidence_score."""
    def gap(primary, secondary):
        p, s = F.col(primary), F.col(secondary)
        return F.when(p.isNotNull() & s.isNotNull() & (p > 0), F.abs(p - s) / p * F.lit(100.0))

    g1, g2 = gap("pm25", "open_aq_pm25"), gap("pm10", "open_aq_pm10")
    n = g1.isNotNull().cast("int") + g2.isNotNull().cast("int")
    d = F.when(n > 0, (F.coalesce(g1, F.lit(0.0)) + F.coalesce(g2, F.lit(0.0))) / n)
    out = df.withColumn("deviation_percent", d)
    dev = F.col("deviation_percent")
    status = (F.when(dev.isNull(), F.lit("UNAVAILABLE")).when(dev <= MATCH_MAX, F.lit("MATCH"))
              .when(dev <= MINOR_MAX, F.lit("MINOR_DEVIATION")).otherwise(F.lit("MAJOR_DEVIATION")))
    conf = F.when(dev.isNull(), signal_confidence_expr()).otherwise(
        half_up(F.greatest(F.lit(MIN_CONFIDENCE), F.lit(1.0) - dev / F.lit(CONFIDENCE_SPAN)), 2))
    return out.withColumn("validation_status", status).withColumn("data_confidence_score", conf)


def validated_polls(weather_landed: DataFrame, pollution_landed: DataFrame, secondary_landed: DataFrame,
                    settings: Settings = DEFAULT) -> DataFrame:
    """Unified readings with their secondary values, deviation, status and confidence; each table is read once."""
    unified = unify_readings(weather_landed, pollution_landed)
    return cross_validate_columns(with_secondary(unified, flatten_secondary(secondary_landed), settings))


def source_agreement(validated: DataFrame) -> DataFrame:
    """Per city, how far the secondary source is from the primary one over all its polls; blank cities are left out.

    A bias is positive where the secondary source reads higher.
    """
    status = F.col("validation_status")
    return validated.withColumn("city_key", city_key(F.col("city"))).where("city_key IS NOT NULL").groupBy("city_key").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(status == "MATCH").alias("matches"),
        F.count_if(status == "MINOR_DEVIATION").alias("minor_deviations"),
        F.count_if(status == "MAJOR_DEVIATION").alias("major_deviations"),
        F.count_if(status == "UNAVAILABLE").alias("unavailable"),
        F.avg("deviation_percent").alias("mean_deviation_percent"),
        F.avg(F.col("open_aq_pm25") - F.col("pm25")).alias("pm25_bias"),
        F.avg(F.col("open_aq_pm10") - F.col("pm10")).alias("pm10_bias"),
        F.avg("data_confidence_score").alias("mean_confidence"))
