"""Multi-city comparisons over the live snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityair.settings import DEFAULT, Settings

COMPARE_COLUMNS = [
    "aqi", "pm25", "pm10", "temperature", "humidity", "wind_speed", "city_health_score", "risk_level", "aqi_trend",
    "aqi_deviation_percent", "data_confidence_score", "validation_status", "primary_driver", "baseline_aqi",
    "latitude", "longitude",
]

# Ranked comparison metrics: name and whether a lower value is better (None: not ranked).
METRICS = [
    ("aqi", True), ("city_health_score", False), ("pm25", True), ("pm10", True),
    ("temperature", None), ("humidity", None), ("wind_speed", None), ("data_confidence_score", False),
]
# Radar profile metrics and their full-scale values.
PROFILE_MAXIMA = [("aqi", 500.0), ("city_health_score", 100.0), ("pm25", 300.0), ("humidity", 100.0), ("wind_speed", 20.0)]
BAR_METRICS = ["aqi", "city_health_score", "pm25"]


def _pieces(cities: F.Column) -> F.Column:
    """Comma-separated pieces with trailing empty pieces dropped."""
    parts = F.split(cities, ",", -1)
    from_end = F.array_position(F.transform(F.reverse(parts), lambda x: x != F.lit("")), True)
    keep = F.when(from_end > 0, F.size(parts) - from_end + 1).otherwise(F.lit(0))
    return F.when(keep > 0, F.slice(parts, 1, keep)).otherwise(F.array().cast("array<string>"))


def compare_cities(lists: DataFrame, snapshot: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Side-by-side snapshot values for each request of 2..5 names, with best and worst by score."""
    pieces = lists.withColumn("_p", _pieces(F.col("cities")))
    n = F.size("_p")
    bad = F.col("cities").isNull() | (n < settings.compare_min_cities) | (n > settings.compare_max_cities)
    errors = pieces.filter(bad).select("request_id", F.lit(None).cast("int").alias("position"), F.lit(True).alias("error"))
    named = pieces.filter(~bad).select(
        "request_id", F.posexplode("_p").alias("_i", "_name")
    ).withColumn("city_key", F.lower(F.trim(F.col("_name"))))
    snap = snapshot.select("city_key", *COMPARE_COLUMNS)
    matched = named.join(snap, "city_key")
    w = Window.partitionBy("request_id").orderBy("_i")
    score = F.coalesce(F.col("city_health_score"), F.lit(0.0))
    whole = Window.partitionBy("request_id")
    ranked = (
        matched.withColumn("position", F.row_number().over(w).cast("int"))
        .withColumn("_score", score)
        .withColumn("_best", F.min_by("position", F.struct(-F.col("_score"), F.col("position"))).over(whole))
        .withColumn("_worst", F.min_by("position", F.struct(F.col("_score"), F.col("position"))).over(whole))
    )
    rows = ranked.select(
        "request_id", "position", F.lit(False).alias("error"), "city_key", *COMPARE_COLUMNS,
        (F.col("position") == F.col("_best")).alias("is_best"),
        (F.col("position") == F.col("_worst")).alias("is_worst"),
    )
    return rows.unionByName(errors, allowMissingColumns=True)


def selection(lists: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per request: distinct non-blank lower-cased names in order of first appearance, the first six."""
    parts = F.transform(F.split(F.coalesce(F.col("cities"), F.lit("")), ",", -1), lambda x: F.lower(F.trim(x)))
    chosen = F.slice(F.array_distinct(F.filter(parts, lambda x: x != F.lit(""))), 1, settings.selection_max_cities)
    return lists.select("request_id", F.posexplode(chosen).alias("sel_index", "city_key"))


def metric_best_worst(lists: DataFrame, snapshot: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Best and worst selected city per ranked metric (ties: low end earliest, high end latest)."""
    sel = selection(lists, settings)
    snap = snapshot.select("city_key", *[m for m, _ in METRICS])
    vals = sel.join(snap, "city_key", "left")
    stack = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m, _ in METRICS
    ])).alias("_m")
    long = vals.select("request_id", "sel_index", "city_key", stack).select(
        "request_id", "sel_index", "city_key", "_m.metric", "_m.value")
    present = F.col("value").isNotNull()
    agg = long.groupBy("request_id", "metric").agg(
        F.count("value").alias("_n"),
        F.min_by(F.when(present, F.col("city_key")),
                 F.when(present, F.struct(F.col("value"), F.col("sel_index")))).alias("_low"),
        F.max_by(F.when(present, F.col("city_key")),
                 F.when(present, F.struct(F.col("value"), F.col("sel_index")))).alias("_high"),
    )
    lower_better = [m for m, low in METRICS if low is True]
    higher_better = [m for m, low in METRICS if low is False]
    ranked = F.col("_n") >= 2
    best = (F.when(ranked & F.col("metric").isin(*lower_better), F.col("_low"))
            .when(ranked & F.col("metric").isin(*higher_better), F.col("_high")))
    worst = (F.when(ranked & F.col("metric").isin(*lower_better), F.col("_high"))
             .when(ranked & F.col("metric").isin(*higher_better), F.col("_low")))
    every = lists.select("request_id", F.explode(F.array(*[F.lit(m) for m, _ in METRICS])).alias("metric"))
    return every.join(agg, ["request_id", "metric"], "left").select(
        "request_id", "metric", best.alias("best_city"), worst.alias("worst_city"))


def comparison_profile(lists: DataFrame, snapshot: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per selected city and profile metric: value scaled to its full-scale maximum, capped at 100."""
    sel = selection(lists, settings)
    snap = snapshot.select("city_key", *[m for m, _ in PROFILE_MAXIMA])
    vals = sel.join(snap, "city_key", "left")
    stack = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias("value"),
                 F.lit(mx).alias("maximum")) for m, mx in PROFILE_MAXIMA
    ])).alias("_m")
    long = vals.select("request_id", "city_key", stack)
    value = F.col("_m.value")
    return long.select(
        "request_id", "city_key", F.col("_m.metric").alias("metric"),
        F.when(F.col("_m.metric").isin(*BAR_METRICS), value).alias("raw_value"),
        F.least(F.lit(100.0), value / F.col("_m.maximum") * F.lit(100.0)).alias("scaled"),
    )
