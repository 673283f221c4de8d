"""Dashboard views over enriched readings and the stored metrics log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityair.functions import scoring as S
from cityair.functions.rounding import half_up
from cityair.functions.timeparse import utc_date
from cityair.operators.ordering import positions, top_k_per_key
from cityair.operators.sequence import drop_halo, keyed_window, with_halo
from cityair.settings import DEFAULT, Settings

# Named history ranges and their length in hours; anything else means 6 hours.
RANGE_HOURS = {"1h": 1, "6h": 6, "12h": 12, "24h": 24, "48h": 48, "7d": 168}
DEFAULT_RANGE_HOURS = 6

#: Pieces that the cities are dealt to for search terms that match all of them.
BLANK_PIECES = 32


def condition_bands(enriched: DataFrame) -> DataFrame:
    return enriched.select("msg_seq", "city_key", S.aqi_band(F.col("aqi")).alias("aqi_band"),
                           S.score_band(F.col("city_health_score")).alias("score_band"))


def recent_series(enriched: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each city's last readings, numbered from the oldest kept."""
    newest = [F.col("ts").desc(), F.col("msg_seq").desc()]
    top = top_k_per_key(enriched, "city_key", newest, settings.series_length, "ts",
                        settings.sequence_bucket_seconds, oldest_first=True)
    return top.select("city_key", F.col("position").cast("int"), "msg_seq", "ts", "aqi", "pm25", "pm10",
                      "temperature", "humidity", "city_health_score", "risk_level")


def aqi_change_points(enriched: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Chart points: non-zero AQIs that differ from the previous kept point; last ones kept."""
    order = ["ts", "msg_seq"]
    nonzero = enriched.filter(F.col("aqi").isNotNull() & (F.col("aqi") != 0)).select("city_key", "ts", "msg_seq", "aqi")
    framed = with_halo(nonzero, "city_key", order, "ts", 1, settings.sequence_bucket_seconds, ["aqi"])
    prev = F.lag("aqi", 1).over(keyed_window("city_key", order))
    points = drop_halo(framed.withColumn("_prev", prev)).filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("aqi")))
    newest = [F.col("ts").desc(), F.col("msg_seq").desc()]
    top = top_k_per_key(points, "city_key", newest, settings.series_length, "ts",
                        settings.sequence_bucket_seconds, oldest_first=True)
    return top.select("city_key", F.col("position").cast("int"), "msg_seq", "ts", "aqi")


def range_hours(name: str | None) -> int:
    return RANGE_HOURS.get((name or "").strip().lower(), DEFAULT_RANGE_HOURS)


def _city(city) -> Column:
    return F.lit(city.strip().lower()) if isinstance(city, str) else city


def history_range(metrics_log: DataFrame, city, range_name: str | None, as_of: Column) -> DataFrame:
    """One city's stored rows with as_of - range <= recorded_at <= as_of, newest first.

    `as_of` is a timestamp column expression. The predicate on recorded_date lets a
    date-partitioned log skip every partition outside the range.
    """
    start = as_of - F.make_dt_interval(hours=F.lit(range_hours(range_name)))
    rows = metrics_log.filter(
        (F.col("city") == _city(city))
        & (F.col("recorded_date") >= utc_date(start)) & (F.col("recorded_date") <= utc_date(as_of))
        & (F.col("recorded_at") >= start) & (F.col("recorded_at") <= as_of)
    )
    return positions(rows, [F.col("recorded_at").desc(), F.col("msg_seq").desc()]).select(
        "position", "msg_seq", "city", "recorded_at", "aqi", "pm25", "city_health_score", "risk_level")


def city_history(metrics_log: DataFrame, city, limit: int | None = None) -> DataFrame:
    """All, or the newest N, stored rows of one city, newest first."""
    rows = metrics_log.filter(F.col("city") == _city(city))
    newest = [F.col("recorded_at").desc(), F.col("msg_seq").desc()]
    if limit is not None:
        rows = rows.orderBy(*newest).limit(max(0, limit))
    return positions(rows, newest).select(
        "position", "msg_seq", "city", "recorded_at", "aqi", "city_health_score", "risk_level")


def search_cities(terms: DataFrame, city_keys: DataFrame) -> DataFrame:
    """Term-to-city matches by case-insensitive substring, as an equi-join.

    Every city key is expanded into its distinct substrings (plus the empty string);
    a lower-cased term matches a city exactly when it equals one of them. A blank term
    is mapped to the empty string and so matches every city: these are dealt to pieces, and each
    blank term is copied to all of them, so that no task gets every city and blank term.
    """
    k = F.col("city_key")
    n = F.length(k)
    subs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.transform(F.sequence(i, F.greatest(n, i)), lambda j: F.substring(k, i, j - i + 1)),
    ))
    piece = F.when(F.col("_sub") == "", F.pmod(F.xxhash64("city_key"), F.lit(BLANK_PIECES)).cast("int")).otherwise(0)
    index = city_keys.select("city_key").distinct().select(
        "city_key", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), subs))).alias("_sub")).withColumn("_piece", piece)
    blank = F.col("term").isNull() | (F.regexp_replace(F.col("term"), r"\s+", "") == "")
    probes = terms.select("term_id", F.when(blank, F.lit("")).otherwise(F.lower(F.col("term"))).alias("_sub")).withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), F.when(F.col("_sub") == "", BLANK_PIECES - 1).otherwise(0))))
    return probes.join(index, ["_sub", "_piece"]).select("term_id", "city_key")


def city_daily_rollup(metrics_log: DataFrame) -> DataFrame:
    """Per city and UTC day: readings, AQI mean/min/max, mean score, readings per risk level, anomalies.

    One partial-plus-final aggregate on (city, recorded_date); a date filter on the log
    prunes partitions before any work.
    """
    risk = F.col("risk_level")
    return metrics_log.groupBy("city", "recorded_date").agg(
        F.count(F.lit(1)).alias("readings"),
        half_up(F.avg("aqi"), 1).alias("avg_aqi"),
        F.min("aqi").alias("min_aqi"),
        F.max("aqi").alias("max_aqi"),
        half_up(F.avg("city_health_score"), 1).alias("avg_health_score"),
        F.count_if(risk == "NORMAL").alias("normal_readings"),
        F.count_if(risk == "ELEVATED").alias("elevated_readings"),
        F.count_if(risk == "HIGH_RISK").alias("high_risk_readings"),
        F.count_if(risk == "SEVERE").alias("severe_readings"),
        F.count_if(F.col("anomaly")).alias("anomalies"),
    )


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Per city and alert type: number of alerts and the first and last alert time."""
    return alerts.groupBy("city", "alert_type").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("recorded_at").alias("first_alert_at"),
        F.max("recorded_at").alias("last_alert_at"),
    )


def user_digests(located: DataFrame, enriched: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per located point and UTC date: the air in its city that day and the urgent alerts sent there.

    Readings and alerts shrink to one row per city and day before they meet the points.
    """
    air = enriched.groupBy("city_key", utc_date(F.col("ts")).alias("digest_date")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("aqi").alias("mean_aqi"), F.max("aqi").alias("peak_aqi"),
        F.max_by("ts", F.struct("aqi", -F.unix_micros("ts"))).alias("peak_at"))
    urgent = alerts.filter(F.col("risk_level").isin(*S.HIGH_RISKS)).groupBy(
        F.col("city").alias("city_key"), utc_date(F.col("recorded_at")).alias("digest_date")).agg(
        F.count(F.lit(1)).alias("urgent_alerts"), F.max("recorded_at").alias("last_urgent_at"))
    days = air.join(urgent, ["city_key", "digest_date"], "left").fillna(0, ["urgent_alerts"])
    return located.join(days, "city_key").select("point_id", "digest_date", "city_key", "distance_km", *days.columns[2:])
