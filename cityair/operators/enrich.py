"""Reading enrichment: defaults, baseline deviation, rolling statistics and scores.

All rolling rules read one per-city window of the last `rolling_window` readings in
(ts, seq) order. They are computed together by a single window operator over a
(city, time bucket) partitioning with halo rows (see `sequence`), so the whole
enrichment is one shuffle of the readings plus a small join to the baselines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityair.functions import scoring as S
from cityair.functions.rounding import half_even
from cityair.operators.sequence import BUCKET_US, bucket_sizes, drop_halo, keyed_window, size_buckets, with_halo
from cityair.settings import DEFAULT, Settings

ENRICHED_COLUMNS = [
    "msg_seq", "city_key", "city", "ts", "latitude", "longitude", "temperature", "humidity", "pressure",
    "wind_speed", "cloud_percentage", "weather_description", "aqi", "pm25", "pm10", "open_aq_pm25",
    "open_aq_pm10", "validation_status", "data_confidence_score", "baseline_aqi", "aqi_deviation_percent",
    "rolling_aqi_average", "aqi_trend", "anomaly", "city_health_score", "risk_level", "primary_driver",
    "alert_message", "recommendation", "aqi_time_change_pct",
]


def prepare_readings(decoded: DataFrame, seq: str = "msg_seq") -> DataFrame:
    """Drop readings without a city key and apply the scoring defaults.

    aqi null becomes 0 (and enters the windows); pm25_scored is pm25 with null as 0;
    an empty status is UNAVAILABLE; confidence is normalised.
    """
    return (
        decoded.filter(F.col("city_key").isNotNull())
        .withColumn("aqi", F.coalesce(F.col("aqi"), F.lit(0)).cast("int"))
        .withColumn("pm25_scored", F.coalesce(F.col("pm25"), F.lit(0.0)))
        .withColumn("validation_status", S.validation_or_unavailable(F.col("validation_status")))
        .withColumn("data_confidence_score", S.normalized_confidence(F.col("data_confidence_score")))
    )


def attach_baseline(prepared: DataFrame, baselines: DataFrame) -> DataFrame:
    """Left-join each reading to its city's baseline AQI and add the percent deviation.

    The baseline side has one row per city; the planner (or adaptive execution, from
    runtime sizes) broadcasts it, so the skewed reading side is never shuffled for it.
    """
    b = baselines.select("city_key", F.col("average_aqi").alias("baseline_aqi"))
    joined = prepared.join(b, "city_key", "left")
    base = F.col("baseline_aqi")
    dev = F.when(
        base.isNotNull() & (base > 0),
        half_even((F.col("aqi") - base) / base * F.lit(100.0), 1),
    ).otherwise(F.lit(0.0))
    return joined.withColumn("aqi_deviation_percent", dev)


def window_aggregates(prepared: DataFrame, settings: Settings = DEFAULT, seq: str = "msg_seq",
                      sizes: DataFrame | None = None) -> DataFrame:
    """Raw per-reading window figures over the city's readings in (ts, seq) order.

    window_size, w_sum (sum of the window's AQIs), w_recent and w_previous (means of
    the two trend halves), past_aqi (change_lag back), lagged_aqi (co_moving_lag back)
    and prev_aqi (the previous reading's AQI). One window operator computes them all.
    `sizes` (city_key, bucket_us) sets each city's bucket length; by default it is
    estimated from the readings themselves.
    """
    n = settings.rolling_window
    half = settings.trend_half
    lookback = max(n - 1, settings.change_lag, settings.co_moving_lag)
    order = ["ts", seq]
    if sizes is None:
        sizes = bucket_sizes(prepared, "city_key", "ts", settings.rows_per_bucket, settings.sequence_bucket_seconds)
    sized = size_buckets(prepared, "city_key", sizes, settings.sequence_bucket_seconds)
    framed = with_halo(sized, "city_key", order, "ts", lookback, F.col(BUCKET_US), ["aqi"])
    w = keyed_window("city_key", order)
    full = w.rowsBetween(-(n - 1), 0)
    stats = (
        framed.withColumn("window_size", F.count(F.lit(1)).over(full).cast("int"))
        .withColumn("w_sum", F.sum("aqi").over(full))
        .withColumn("w_recent", F.avg("aqi").over(w.rowsBetween(-(half - 1), 0)))
        .withColumn("w_previous", F.avg("aqi").over(w.rowsBetween(-(n - 1), -half)))
        .withColumn("past_aqi", F.lag("aqi", settings.change_lag).over(w))
        .withColumn("prev_aqi", F.lag("aqi", 1).over(w))
        .withColumn("lagged_aqi", F.lag("aqi", settings.co_moving_lag).over(w))
    )
    return drop_halo(stats)


def derive_rolling(stats: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rolling mean, trend, anomaly, percent changes and co-moving delta from window figures."""
    n = settings.rolling_window
    mean = F.col("w_sum") / F.col("window_size")
    rolling = F.when(F.col("window_size") >= settings.min_rolling_readings, half_even(mean, 1))
    stats = stats.withColumn("rolling_aqi_average", rolling)
    r = F.col("rolling_aqi_average")
    usable = r.isNotNull() & (r > 0)
    margin = F.lit(settings.trend_margin)
    trend = (
        F.when(F.col("window_size") < n, F.lit("STABLE"))
        .when(F.col("w_recent") > F.col("w_previous") + margin, F.lit("RISING"))
        .when(F.col("w_recent") < F.col("w_previous") - margin, F.lit("FALLING"))
        .otherwise(F.lit("STABLE"))
    )
    past = F.col("past_aqi")
    return (
        stats.withColumn("aqi_trend", trend)
        .withColumn("anomaly", F.when(usable, F.col("aqi") > F.lit(settings.anomaly_factor) * r).otherwise(F.lit(False)))
        .withColumn("trend_delta_percent",
                    F.when(usable, (F.col("aqi") - r) / r * F.lit(100.0)).otherwise(F.lit(0.0)))
        .withColumn("aqi_time_change_pct",
                    F.when(past.isNotNull() & (past > 0), half_even((F.col("aqi") - past) / past * F.lit(100.0), 1)))
        .withColumn("co_moving_delta",
                    F.when(F.col("window_size") >= settings.co_moving_lag + 1, F.col("aqi") - F.col("lagged_aqi")))
        .drop("w_sum", "w_recent", "w_previous", "past_aqi", "lagged_aqi")
    )


def rolling_statistics(prepared: DataFrame, settings: Settings = DEFAULT, seq: str = "msg_seq",
                       sizes: DataFrame | None = None) -> DataFrame:
    """Per-reading window statistics over the city's last readings in (ts, seq) order.

    Adds window_size, rolling_aqi_average, aqi_trend, trend_delta_percent, anomaly,
    aqi_time_change_pct, and the helper columns prev_aqi (previous reading's AQI) and
    co_moving_delta (AQI minus the one `co_moving_lag` readings back, with enough readings).
    """
    return derive_rolling(window_aggregates(prepared, settings, seq, sizes), settings)


def score_readings(df: DataFrame) -> DataFrame:
    """Health score, risk, driver and texts; pure per-row expressions."""
    aqi, pm, temp, hum = F.col("aqi"), F.col("pm25_scored"), F.col("temperature"), F.col("humidity")
    scored = (
        df.withColumn("aqi_penalty", S.aqi_penalty(aqi))
        .withColumn("pm25_penalty", S.pm25_penalty(pm))
        .withColumn("temperature_penalty", S.temperature_penalty(temp))
        .withColumn("humidity_penalty", S.humidity_penalty(hum))
        .withColumn("city_health_score", S.health_score_from_penalties(
            F.col("aqi_penalty"), F.col("pm25_penalty"), F.col("temperature_penalty"), F.col("humidity_penalty")))
        .withColumn("risk_level", S.risk_level(aqi))
        .withColumn("primary_driver", S.primary_driver(aqi, pm, temp, hum))
    )
    return scored.withColumn(
        "alert_message",
        S.context_message(F.col("city"), F.col("risk_level"), F.col("aqi_deviation_percent"),
                          F.col("trend_delta_percent"), F.col("anomaly"), F.col("primary_driver"),
                          F.col("validation_status")),
    ).withColumn(
        "recommendation", S.recommendation(F.col("risk_level"), F.col("aqi_trend"), F.col("primary_driver"), aqi)
    )


def enrich_full(decoded: DataFrame, baselines: DataFrame, settings: Settings = DEFAULT,
                seq: str = "msg_seq", sizes: DataFrame | None = None) -> DataFrame:
    """Enriched readings with every helper column (penalties, window size, lag helpers)."""
    prepared = prepare_readings(decoded, seq)
    with_stats = rolling_statistics(prepared, settings, seq, sizes)
    return score_readings(attach_baseline(with_stats, baselines))


def enrich(decoded: DataFrame, baselines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The enriched record of every decoded reading with a city."""
    return enrich_full(decoded, baselines, settings).select(*ENRICHED_COLUMNS)
