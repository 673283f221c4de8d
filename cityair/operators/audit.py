"""Checks on what arrived: faults of single messages, and cities that fell silent."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityair.sources.readings import decode_readings

#: Without one of these, a reading is incomplete.
MEASURED = ["aqi", "pm25", "pm10", "temperature", "humidity", "pressure", "wind_speed"]


def audit_readings(raw: DataFrame) -> DataFrame:
    """One row per raw message and fault; messages without a fault give none.

    A message that is no JSON object or names no city is quarantined. A message repeats another one unless its msg_seq
    is the smallest of its key and value. Copies shrink to that one before any shuffle, so their number does no harm.
    """
    def outside(column: str, low: float, high: float) -> Column:
        return ~F.col(column).between(low, high)

    no_city = F.col("city_key").isNull()
    of_values = {
        "NO_CITY": no_city,
        "NO_TIME": F.col("ts").isNull(),
        "INCOMPLETE": F.greatest(*[F.col(c).isNull() for c in MEASURED]),
        "AQI_RANGE": outside("aqi", 0, 500),
        "PM_RATIO": (F.col("pm10") > 0) & (F.col("pm25") > F.lit(1.1) * F.col("pm10")),
        "TEMPERATURE_RANGE": outside("temperature", -40, 55),
        "HUMIDITY_RANGE": outside("humidity", 0, 100),
    }
    found = F.array_compact(F.array(*[F.when(fault, F.lit(name)) for name, fault in of_values.items()]))
    # Without an arrival time to fall back on, only the message's own timestamp gives a reading time.
    marked = raw.withColumn("arrived_at", F.lit(None).cast("timestamp"))
    checked = decode_readings(marked, keep=["msg_value"], readable="readable").select(
        "msg_seq", "city_key", no_city.alias("quarantined"), F.col("msg_value").isNotNull().alias("valued"),
        F.when(F.col("readable"), found).otherwise(F.array(F.lit("UNREADABLE"))).alias("faults"))
    first = raw.groupBy("msg_key", F.unhex(F.sha2("msg_value", 256)).alias("digest")).agg(F.min("msg_seq").alias("msg_seq"))
    repeated = F.col("valued") & F.col("is_first").isNull()
    return checked.join(first.select("msg_seq", F.lit(True).alias("is_first")), "msg_seq", "left").select(
        "msg_seq", F.explode(F.when(repeated, F.array_append("faults", "REPEATED")).otherwise(F.col("faults"))).alias("fault"),
        "city_key", "quarantined")


def quarantined_messages(raw: DataFrame, faults: DataFrame) -> DataFrame:
    """The raw messages that `audit_readings` quarantined, unchanged and once each."""
    return raw.join(faults.where("quarantined").select("msg_seq").distinct(), "msg_seq", "left_semi").select(raw.columns)


def find_outages(decoded: DataFrame, registry: DataFrame, as_of: Column, silence: timedelta = timedelta(hours=1)) -> DataFrame:
    """Silences longer than `silence` up to `as_of`: gaps between readings, cities silent now, and registered
    cities that never reported.

    Two readings in one stretch of time as long as `silence` have no outage between them. So readings shrink to the
    first and last of each city and stretch before any are compared, however many a city sends.
    """
    micros = silence // timedelta(microseconds=1)
    at = F.unix_micros("ts")
    stretches = decoded.where(F.col("city_key").isNotNull() & (F.col("ts") <= as_of)).groupBy(
        "city_key", F.floor(at / F.lit(micros)).alias("stretch")).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    following = F.lead("first").over(Window.partitionBy("city_key").orderBy("stretch"))
    length = F.unix_micros(F.coalesce("ended_at", as_of)) - F.unix_micros("started_at")
    silent = stretches.select("city_key", F.col("last").alias("started_at"), following.alias("ended_at")).where(length > micros).select(
        "city_key", F.when(F.col("ended_at").isNull(), "SILENT").otherwise("GAP").alias("state"), "started_at", "ended_at",
        F.floor(length / 1_000_000).alias("silent_seconds"))
    never = registry.select("city_key").distinct().join(stretches.select("city_key").distinct(), "city_key", "left_anti")
    return silent.unionByName(never.withColumn("state", F.lit("NEVER")), allowMissingColumns=True)
