"""Per-city history baselines and comparisons against them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityair.functions.rounding import half_up, half_up_decimal
from cityair.functions.text import city_key, display_name, history_city_key, is_blank
from cityair.functions.timeparse import utc_date

BASELINE_COLUMNS = [
    "city_key", "city", "average_aqi", "average_pm25", "average_pm10", "min_aqi", "max_aqi",
    "temperature_average", "humidity_average", "record_count",
]

#: Finished days of live readings, as history rows.
HISTORY_DAYS = "file_name string, city string, obs_date date, aqi double, pm25 double, pm10 double, temperature double, humidity double"

# Exact decimal type for history sums: cells carry a few decimals, and summing decimals
# keeps means (and their half-up rounding) independent of partitioning.
_EXACT = "decimal(30,6)"


def exact_mean(value: Column) -> Column:
    """The mean, rounded half up to one decimal. With values too large for decimals, which have no fraction, a mean of doubles."""
    exact = value.try_cast(_EXACT)
    return F.when(F.count(value) == F.count(exact), half_up_decimal(F.avg(exact), 1)).otherwise(F.avg(value.cast("double")))


def normalize_cities(resolved: DataFrame) -> DataFrame:
    """One row per distinct city spelling of the history with its key and display name."""
    raw = resolved.select(F.col("city").alias("raw_city")).filter(F.col("raw_city").isNotNull()).distinct()
    key = history_city_key(F.col("raw_city"))
    return raw.select("raw_city", key.alias("city_key"), display_name(key).alias("display_name"))


def city_baselines(cleaned: DataFrame) -> DataFrame:
    """One baseline row per city key from validated history rows (repeats count each time).

    One partial and one final aggregate: the shuffle carries one partial row per city per
    task, so a city with a huge history costs no more shuffle than a small one.
    """
    keyed = cleaned.withColumn("city_key", history_city_key(F.col("city"))).filter(F.col("city_key").isNotNull())
    return keyed.groupBy("city_key").agg(
        display_name(F.col("city_key")).alias("city"),
        exact_mean(F.col("aqi")).alias("average_aqi"),
        exact_mean(F.col("pm25")).alias("average_pm25"),
        exact_mean(F.col("pm10")).alias("average_pm10"),
        F.min("aqi").alias("min_aqi"),
        F.max("aqi").alias("max_aqi"),
        F.coalesce(exact_mean(F.col("temperature")), F.lit(0.0)).alias("temperature_average"),
        F.coalesce(exact_mean(F.col("humidity")), F.lit(0.0)).alias("humidity_average"),
        F.count(F.lit(1)).alias("record_count"),
    ).select(*BASELINE_COLUMNS)


def finished_days(decoded: DataFrame, history: DataFrame, as_of: Column) -> DataFrame:
    """Live readings as history rows: each city's means per UTC day before that of `as_of`.

    Days for which the city already has a history row are left out, so adding the result again adds nothing.
    """
    usable = F.col("city_key").isNotNull() & (F.col("aqi") >= 0) & (F.col("pm25") >= 0) & (F.col("pm10") >= 0)
    columns = ["aqi", "pm25", "pm10", "temperature", "humidity"]
    readings = decoded.where(usable).select(
        history_city_key(F.col("city")).alias("city"), utc_date(F.col("ts")).alias("obs_date"), *columns)
    days = readings.where(F.col("city").isNotNull() & (F.col("obs_date") < utc_date(as_of))).groupBy("city", "obs_date").agg(
        *[exact_mean(F.col(c)).alias(c) for c in columns])
    known = history.select(history_city_key(F.col("city")).alias("city"), "obs_date").distinct()
    return days.join(known, ["city", "obs_date"], "left_anti").select(F.lit("live readings").alias("file_name"), *days.columns)


def renewed_baselines(history: DataFrame, days: DataFrame) -> DataFrame:
    """Baselines over history and new days together, with each city's previous mean AQI and its number of new days."""
    previous = city_baselines(history).select("city_key", F.col("average_aqi").alias("previous_average_aqi"))
    added = days.groupBy(F.col("city").alias("city_key")).agg(F.count(F.lit(1)).alias("days_added"))
    renewed = city_baselines(history.unionByName(days)).join(previous, "city_key", "left").join(added, "city_key", "left")
    return renewed.select("city_key", "city", "previous_average_aqi", *BASELINE_COLUMNS[2:],
                          F.coalesce("days_added", F.lit(0)).alias("days_added"))


def yearly_change(history: DataFrame) -> DataFrame:
    """Each city's months that can be compared with the same month a year before: days, means and the change of AQI in percent."""
    months = history.where(history_city_key(F.col("city")).isNotNull()).groupBy(
        history_city_key(F.col("city")).alias("city_key"), F.trunc("obs_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("aqi").alias("mean_aqi"), F.avg("pm25").alias("mean_pm25"))
    before = months.select("city_key", F.add_months("month", 12).alias("month"), *[F.col(c).alias(f"previous_{c}") for c in ("days", "mean_aqi", "mean_pm25")])
    previous = F.col("previous_mean_aqi")
    change = F.when(previous != 0, (F.col("mean_aqi") - previous) / previous * 100)
    return months.join(before, ["city_key", "month"]).select(
        "city_key", "month", "days", "previous_days", "mean_aqi", "previous_mean_aqi", change.alias("aqi_change_percent"), "mean_pm25", "previous_mean_pm25")


def write_baselines(baselines: DataFrame, path: str) -> None:
    """Replace the stored baseline table (a rerun replaces, never appends)."""
    baselines.write.mode("overwrite").parquet(path)


def compare_to_baseline(requests: DataFrame, baselines: DataFrame) -> DataFrame:
    """Classify each request's AQI against its city's baseline by absolute percent deviation."""
    accepted = requests.filter(
        ~is_blank(F.col("city"))
        & F.col("current_aqi").isNotNull()
        & F.col("current_pm25").isNotNull()
        & F.col("current_pm10").isNotNull()
    ).withColumn("_key", city_key(F.col("city")))
    b = baselines.select(
        F.col("city_key").alias("_key"),
        F.col("average_aqi").alias("_avg_aqi"),
        F.col("average_pm25").alias("_avg_pm25"),
        F.col("average_pm10").alias("_avg_pm10"),
    )
    joined = accepted.join(b, "_key", "left")
    known = F.col("_avg_aqi").isNotNull()
    deviation = F.when(F.col("_avg_aqi") == 0, F.lit(0.0)).otherwise(
        (F.col("current_aqi") - F.col("_avg_aqi")) / F.col("_avg_aqi") * F.lit(100.0)
    )
    absdev = F.abs(deviation)
    risk = (
        F.when(~known, F.lit("UNKNOWN"))
        .when(absdev <= 20, F.lit("NORMAL"))
        .when(absdev <= 50, F.lit("ELEVATED"))
        .otherwise(F.lit("HIGH_RISK"))
    )
    rounded = half_up(deviation, 1)

    def if_known(c):
        return F.when(known, c)

    joined = joined.withColumn("risk_level", risk).withColumn("_dev", rounded)
    sign = F.when(F.col("_dev") >= 0, F.lit("above")).otherwise(F.lit("below"))
    message = (
        F.when(F.col("risk_level") == "UNKNOWN", F.lit("No historical baseline is available for this city."))
        .when(F.col("risk_level") == "NORMAL", F.lit("AQI is within the normal range of the city's history."))
        .otherwise(F.concat(
            F.when(F.col("risk_level") == "HIGH_RISK", F.lit("High risk: AQI is ")).otherwise(F.lit("Elevated: AQI is ")),
            F.format_string("%.1f", F.abs(F.col("_dev"))), F.lit("% "), sign, F.lit(" the historical baseline.")))
    )
    return joined.select(
        "request_id",
        "city",
        if_known(F.col("current_aqi")).alias("current_aqi"),
        if_known(F.col("_avg_aqi")).alias("baseline_aqi"),
        if_known(F.col("_dev")).alias("aqi_deviation_percent"),
        if_known(F.col("current_pm25")).alias("pm25_current"),
        if_known(F.col("_avg_pm25")).alias("pm25_baseline"),
        if_known(F.col("current_pm10")).alias("pm10_current"),
        if_known(F.col("_avg_pm10")).alias("pm10_baseline"),
        "risk_level",
        message.alias("alert_message"),
        F.current_timestamp().alias("answered_at"),
    )


def baseline_lookup(requests: DataFrame, baselines: DataFrame) -> DataFrame:
    """Distinct requested city keys with their baseline, or a flag that there is none."""
    keys = requests.filter(~is_blank(F.col("city"))).select(city_key(F.col("city")).alias("request_key")).distinct()
    b = baselines.select(
        F.col("city_key").alias("request_key"), "city", "average_aqi", "average_pm25", "average_pm10",
        "min_aqi", "max_aqi", "record_count", F.lit(True).alias("has_baseline"),
    )
    out = keys.join(b, "request_key", "left")
    return out.select(
        "request_key",
        F.coalesce(F.col("has_baseline"), F.lit(False)).alias("has_baseline"),
        "city", "average_aqi", "average_pm25", "average_pm10", "min_aqi", "max_aqi", "record_count",
    )


def list_cities(baselines: DataFrame, live_keys: DataFrame) -> DataFrame:
    """Cities with a baseline (display names) and cities seen live (keys), each sorted ignoring case.

    Both lists hold one row per city, so the numbering window runs on city-sized data.
    """
    names = baselines.select(F.lit("baseline").alias("source"), F.col("city")).unionByName(
        live_keys.select(F.lit("live").alias("source"), F.col("city_key").alias("city")).distinct()
    )
    w = Window.partitionBy("source").orderBy(F.lower("city"), "city")
    return names.withColumn("position", F.row_number().over(w))
