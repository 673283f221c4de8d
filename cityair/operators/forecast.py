"""Forecasts of each city's air quality for the coming hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityair.sinks.scratch import save_table

HOUR = 3600
#: Hours with readings whose mean a city's air tends back to.
USUAL_HOURS = 24
#: How far it does so within an hour, until forecasts can be compared with what came, and how many squared AQI points that guess is worth.
FIRST_PULL, FIRST_PULL_WEIGHT = 0.3, 10_000.0


def forecast_aqi(readings: DataFrame) -> DataFrame:
    """Per city and UTC hour with readings after its first, and for the hour after its last: forecast, previous and actual mean AQI.

    The forecast starts from the latest earlier hour and moves part of the way to the mean of the last day. How large
    a part would have been best is learned from all cities' earlier hours alone, so a forecast never changes once its hour
    has begun. Readings without a city or with an AQI outside 0 to 500 are left out; repeated ones count.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / F.lit(HOUR)) * HOUR)
    hourly = readings.where("city_key IS NOT NULL AND ts IS NOT NULL AND aqi BETWEEN 0 AND 500").groupBy(
        "city_key", hour.alias("hour")).agg(F.avg("aqi").alias("actual_aqi"))
    in_order = Window.partitionBy("city_key").orderBy("hour")
    known = F.struct("hour", "actual_aqi")
    coming = F.struct((F.col("hour") + F.expr(f"INTERVAL {HOUR} SECONDS")).alias("hour"), F.lit(None).cast("double").alias("actual_aqi"))
    hours = hourly.withColumn("last", F.lead("hour").over(in_order).isNull()).select(
        "city_key", F.inline(F.when(F.col("last"), F.array(known, coming)).otherwise(F.array(known))))
    known_hours = save_table(hours.select(
        "*", F.lag("actual_aqi").over(in_order).alias("previous_aqi"),
        F.avg("actual_aqi").over(in_order.rowsBetween(-USUAL_HOURS, -1)).alias("usual_aqi")).where("previous_aqi IS NOT NULL"), "city-hours")

    # Least squares of the change on the distance from usual. This table has one row per hour of the record, whatever the number of cities.
    away, change = F.col("usual_aqi") - F.col("previous_aqi"), F.col("actual_aqi") - F.col("previous_aqi")
    sums = known_hours.groupBy("hour").agg(F.sum(away * change).alias("moved"), F.sum(F.when(change.isNotNull(), away * away)).alias("away"))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    pull = (F.coalesce(F.sum("moved").over(before), F.lit(0.0)) + FIRST_PULL * FIRST_PULL_WEIGHT) / (
        F.coalesce(F.sum("away").over(before), F.lit(0.0)) + FIRST_PULL_WEIGHT)
    learned = sums.select("hour", F.greatest(F.lit(0.0), F.least(F.lit(1.0), pull)).alias("pull"))
    # Between two values from 0 to 500, so within that range itself.
    return known_hours.join(learned, "hour").select(
        "city_key", "hour", (F.col("previous_aqi") + F.col("pull") * away).alias("predicted_aqi"), "previous_aqi", "actual_aqi")
