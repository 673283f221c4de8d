"""The live snapshot (latest reading per city) and the cross-city views built on it.

The snapshot has one row per city, whatever the number of readings: it is a single
partial-plus-final aggregate (`max_by` over (ts, seq)), so a busy city costs one partial
row per task. Everything else in this module reads the snapshot.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityair.functions import scoring as S
from cityair.functions.rounding import half_even, half_up
from cityair.settings import DEFAULT, Settings

SNAPSHOT_COLUMNS = [
    "city_key", "msg_seq", "city", "ts", "latitude", "longitude", "aqi", "pm25", "pm10", "temperature",
    "humidity", "wind_speed", "data_confidence_score", "validation_status", "baseline_aqi",
    "aqi_deviation_percent", "rolling_aqi_average", "aqi_trend", "anomaly", "city_health_score", "risk_level",
    "primary_driver", "aqi_time_change_pct",
]
#: Pieces that the cities moving in one direction are dealt to when they are paired.
PAIR_PIECES = 32
#: A report of more pairs of cities is kept and published in parts of about so many.
PAIRS_PER_PART = 250_000


def latest_per_city(enriched: DataFrame, columns: list[str] | None = None, seq: str = "msg_seq") -> DataFrame:
    """The last whole row of every city by (ts, seq); cities never expire."""
    cols = [c for c in (columns or SNAPSHOT_COLUMNS) if c != "city_key"]
    latest = enriched.groupBy("city_key").agg(
        F.max_by(F.struct(*cols), F.struct("ts", seq)).alias("_r"))
    return latest.select("city_key", *[F.col(f"_r.{c}").alias(c) for c in cols])


def _rank_order():
    return [F.col("city_health_score").asc(), F.col("city_key").asc()]


def rank_cities(snapshot: DataFrame) -> DataFrame:
    """Cities by health score ascending (rank 1 is the most stressed), ties by key.

    The snapshot has one row per city, so one ordered window over it is city-sized work.
    """
    scored = snapshot.filter(F.col("city_health_score").isNotNull())
    return scored.withColumn("rank", F.row_number().over(Window.orderBy(*_rank_order())).cast("int"))


def top_risk_city(snapshot: DataFrame) -> DataFrame:
    return (snapshot.filter(F.col("city_health_score").isNotNull()).orderBy(*_rank_order()).limit(1)
            .select("city_key", "city_health_score", "aqi", "risk_level"))


def most_improved_city(snapshot: DataFrame) -> DataFrame:
    return (snapshot.filter((F.col("aqi_trend") == "FALLING") & F.col("aqi_deviation_percent").isNotNull())
            .orderBy(F.col("aqi_deviation_percent").asc(), F.col("city_key").asc()).limit(1)
            .select("city_key", "aqi_deviation_percent", "aqi", "aqi_trend"))


def _stats_columns():
    def mean_or_zero(c):
        return half_even(F.coalesce(F.avg(c), F.lit(0.0)), 1)

    spread = F.when(F.count("aqi") >= 2, half_even(F.stddev_pop(F.col("aqi").cast("double")), 1)).otherwise(F.lit(0.0))
    return [
        F.count(F.lit(1)).cast("int").alias("city_count"),
        mean_or_zero("aqi").alias("avg_aqi"),
        mean_or_zero("city_health_score").alias("avg_health_score"),
        mean_or_zero("pm25").alias("avg_pm25"),
        spread.alias("aqi_spread"),
    ]


def network_stats(snapshot: DataFrame) -> DataFrame:
    return snapshot.agg(*_stats_columns())


def _consensus(rising, falling, count):
    return (F.when(rising > F.lit(0.6) * count, F.lit("MOSTLY_RISING"))
            .when(falling > F.lit(0.6) * count, F.lit("MOSTLY_FALLING"))
            .otherwise(F.lit("MIXED")))


def trend_consensus(snapshot: DataFrame) -> DataFrame:
    trend = F.coalesce(F.col("aqi_trend"), F.lit("STABLE"))
    counted = snapshot.agg(
        F.count(F.lit(1)).cast("int").alias("city_count"),
        F.count_if(trend == "RISING").cast("int").alias("rising"),
        F.count_if(trend == "FALLING").cast("int").alias("falling"),
    )
    return counted.withColumn("consensus", _consensus(F.col("rising"), F.col("falling"), F.col("city_count")))


def _event_columns(settings: Settings):
    anomalous = F.sort_array(F.collect_list(F.when(F.col("anomaly"), F.col("city_key"))))
    high = F.sort_array(F.collect_list(F.when(F.col("risk_level").isin(*S.HIGH_RISKS), F.col("city_key"))))
    return [anomalous.alias("anomalous_cities"), high.alias("high_risk_cities")]


def _event_flag(settings: Settings):
    return ((F.size("anomalous_cities") >= settings.min_anomalous_for_event)
            | (F.size("high_risk_cities") >= settings.min_high_risk_for_event))


def regional_event(snapshot: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return snapshot.agg(*_event_columns(settings)).withColumn("regional_event", _event_flag(settings))


def co_moving_pairs(enriched_full: DataFrame, settings: Settings = DEFAULT, seq: str = "msg_seq") -> DataFrame:
    """Pairs of cities whose last-five-readings AQI change is large in the same direction.

    Each city contributes its delta from its latest reading (one row per city); the pairs
    are an equi-join on direction, so only cities moving the same way meet. First cities are dealt
    to pieces and second ones copied to each, which spreads the two directions over many tasks. Their number is given, as
    Spark would otherwise join the few cities in a single task, however many pairs they make.
    """
    last = enriched_full.groupBy("city_key").agg(
        F.max_by(F.col("co_moving_delta"), F.struct("ts", seq)).alias("delta"))
    th = settings.co_moving_threshold
    movers = last.filter(F.col("delta").isNotNull()).withColumn(
        "direction",
        F.when(F.col("delta") > th, F.lit("BOTH_RISING")).when(F.col("delta") < -th, F.lit("BOTH_FALLING")),
    ).filter(F.col("direction").isNotNull())
    piece = F.pmod(F.xxhash64("city_key"), F.lit(PAIR_PIECES)).cast("int").alias("piece")
    a = movers.select(F.col("city_key").alias("city1"), F.col("delta").alias("delta1"), "direction", piece)
    b = movers.select(F.col("city_key").alias("city2"), F.col("delta").alias("delta2"), "direction",
                      F.explode(F.sequence(F.lit(0), F.lit(PAIR_PIECES - 1))).alias("piece"))
    a, b = (side.repartition(PAIR_PIECES, "direction", "piece") for side in (a, b))
    pairs = a.join(b, ["direction", "piece"]).filter(F.col("city1") < F.col("city2"))
    return pairs.select("city1", "city2", "direction", F.col("delta1").cast("int"), F.col("delta2").cast("int"))


def report_parts(pairs: DataFrame) -> int:
    """The number of parts for a report with these pairs, which should be a stored table."""
    return max(1, ceil(pairs.count() / PAIRS_PER_PART))


def network_report(snapshot: DataFrame, pairs: DataFrame, settings: Settings = DEFAULT, parts: int = 1) -> DataFrame:
    """One report row over the snapshot (none below the minimum city count).

    The number of pairs can grow with the square of that of cities. In several `parts`, at most so many rows share the pairs, dealt out by
    their first cities, and are alike in all else. So no task holds all pairs; `whole_report` puts them together.
    """
    ranking_entry = F.when(
        F.col("city_health_score").isNotNull(),
        F.struct(F.col("city_health_score").alias("s"), F.col("city_key").alias("k"),
                 F.col("aqi").alias("a"), F.col("risk_level").alias("r")),
    )
    trend = F.coalesce(F.col("aqi_trend"), F.lit("STABLE"))
    pair = F.struct("city1", "city2", "direction", "delta1", "delta2").alias("pair")
    dealt = pairs.select(F.pmod(F.xxhash64("city1"), F.lit(parts)).alias("part"), pair)
    none = snapshot.sparkSession.range(1).select(F.col("id").alias("part"), F.lit(None).cast(dealt.schema["pair"].dataType).alias("pair"))
    pair_lists = dealt.unionByName(none).repartition(parts, "part").groupBy("part").agg(
        F.sort_array(F.collect_list("pair")).alias("correlated_pairs"))
    row = snapshot.agg(
        *_stats_columns(),
        F.count_if(trend == "RISING").alias("_rising"),
        F.count_if(trend == "FALLING").alias("_falling"),
        *_event_columns(settings),
        F.sort_array(F.collect_list(ranking_entry)).alias("_ranked"),
    ).filter(F.col("city_count") >= settings.min_report_cities)
    rankings = F.transform(
        F.col("_ranked"),
        lambda e, i: F.struct((i + 1).cast("int").alias("rank"), e["k"].alias("city"), e["s"].alias("health_score"),
                              e["a"].alias("aqi"), e["r"].alias("risk_level")),
    )
    consensus = _consensus(F.col("_rising"), F.col("_falling"), F.col("city_count"))
    row = row.select(
        "city_count",
        rankings.alias("rankings"),
        F.struct("avg_aqi", "avg_health_score", "avg_pm25", "aqi_spread", consensus.alias("trend_consensus")).alias("network_stats"),
        _event_flag(settings).alias("regional_event"),
        "anomalous_cities",
        "high_risk_cities",
        pairs.select(pair).agg(F.min("pair")).scalar().alias("_first_pair"),
    ).withColumn("insight", _insight()).drop("_first_pair")
    return pair_lists.crossJoin(F.broadcast(row)).select(*row.columns[:-1], "correlated_pairs", "insight")


def whole_report(parts: DataFrame) -> DataFrame:
    """The report in one row, from its parts."""
    pairs = F.sort_array(F.flatten(F.collect_list("correlated_pairs"))).alias("correlated_pairs")
    same = {c: F.first(c).alias(c) for c in parts.columns}
    return parts.agg(*({**same, "correlated_pairs": pairs}).values()).where(F.col("city_count").isNotNull())


def _insight():
    """What a reader of the report should know first: where the network stands, its extremes, and what needs attention."""
    ranked, stats = F.col("rankings"), F.col("network_stats")
    low, high = F.get(ranked, 0), F.get(ranked, F.size(ranked) - 1)
    moving = F.when(stats["trend_consensus"] == "MOSTLY_RISING", "AQI is going up in most of").when(
        stats["trend_consensus"] == "MOSTLY_FALLING", "AQI is going down in most of").otherwise("There is no common AQI trend in")
    state = F.format_string("%s %d cities, whose levels spread by %.1f.", moving, F.col("city_count"), stats["aqi_spread"])
    scores = F.when(F.size(ranked) > 0, F.format_string(
        "Health scores range over %.1f points, from %.1f in %s to %.1f in %s.", high["health_score"] - low["health_score"],
        low["health_score"], low["city"], high["health_score"], high["city"]))
    affected = F.array_join(F.array_union("anomalous_cities", "high_risk_cities"), ", ")
    watch = F.when(F.col("regional_event"), F.concat(F.lit("Several cities need watching at once: "), affected, F.lit(".")))
    pair = F.col("_first_pair")
    together = F.when(pair.isNotNull(), F.format_string(
        "Air got %s at the same time in %s and %s.", F.when(pair["direction"] == "BOTH_RISING", "worse").otherwise("better"), pair["city1"], pair["city2"]))
    return F.concat_ws(" ", state, scores, watch, together)


def dashboard_summary(snapshot: DataFrame) -> DataFrame:
    """Cities, mean score (null as 0) and counts of exactly HIGH_RISK and exactly ELEVATED."""
    return snapshot.agg(
        F.count(F.lit(1)).cast("int").alias("cities_monitored"),
        F.coalesce(half_up(F.avg(F.coalesce("city_health_score", F.lit(0.0))), 1), F.lit(0.0)).alias("average_health_score"),
        F.count_if(F.col("risk_level") == "HIGH_RISK").alias("high_risk_cities"),
        F.count_if(F.col("risk_level") == "ELEVATED").alias("elevated_cities"),
    )


def network_overview(snapshot: DataFrame) -> DataFrame:
    """Whole-number mean AQI and score, city count and HIGH_RISK-or-worse count; no row if empty."""
    agg = snapshot.agg(
        half_up(F.avg(F.coalesce(F.col("aqi").cast("double"), F.lit(0.0))), 0).cast("bigint").alias("avg_aqi"),
        half_up(F.avg(F.coalesce("city_health_score", F.lit(0.0))), 0).cast("bigint").alias("avg_score"),
        F.count(F.lit(1)).cast("int").alias("total_cities"),
        F.count_if(F.col("risk_level").isin(*S.HIGH_RISKS)).cast("int").alias("high_risk"),
    )
    return agg.filter(F.col("total_cities") > 0)


def record_counts(metrics_log: DataFrame, snapshot: DataFrame, alerts: DataFrame,
                  settings: Settings = DEFAULT) -> DataFrame:
    per_city = metrics_log.groupBy("city").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("city_readings").alias("kind"), "city", "n")
    live = snapshot.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("live_cities").alias("kind"), F.lit(None).cast("string").alias("city"), "n")
    held = alerts.agg(F.least(F.count(F.lit(1)), F.lit(settings.recent_alerts_held).cast("bigint")).alias("n")).select(
        F.lit("recent_alerts").alias("kind"), F.lit(None).cast("string").alias("city"), "n")
    return per_city.unionByName(live).unionByName(held)


def city_insights(snapshot: DataFrame, max_insights: int = 5) -> DataFrame:
    """Up to five insights per city in a fixed order of kinds."""
    most = snapshot.agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.col("city_key"), F.struct(F.coalesce("city_health_score", F.lit(100.0)), F.col("city_key"))).alias("k"),
        F.min_by(F.coalesce("city_health_score", F.lit(100.0)),
                 F.struct(F.coalesce("city_health_score", F.lit(100.0)), F.col("city_key"))).alias("s"),
    )
    with_most = snapshot.select(
        "*",
        most.select("n").scalar().alias("_n_cities"),
        most.select("k").scalar().alias("_stressed_key"),
        most.select("s").scalar().alias("_stressed_score"),
    )
    n_cities, stressed_key, stressed_score = F.col("_n_cities"), F.col("_stressed_key"), F.col("_stressed_score")
    mean = F.col("rolling_aqi_average")
    r = F.when(mean == 0, F.lit(1.0)).otherwise(mean)
    gap = F.abs(F.col("aqi") - r) / r * F.lit(100.0)
    dev = F.col("aqi_deviation_percent")

    def item(kind, cond, text):
        return F.when(cond, F.struct(F.lit(kind).alias("kind"), text.alias("text")))

    items = F.array(
        item("deviation", F.col("baseline_aqi").isNotNull() & dev.isNotNull(),
             F.format_string("%+.1f%% against the usual AQI here, which is %.1f", dev, F.col("baseline_aqi"))),
        item("trend_gap", r.isNotNull() & F.col("aqi").isNotNull() & (gap > 2),
             F.format_string("Latest AQI %d, mean of recent readings %.1f: %.1f%% apart", F.col("aqi"), mean, gap)),
        item("driver", F.col("primary_driver").isNotNull(),
             F.concat(F.lit("Weighs most on the health score: "), F.col("primary_driver"))),
        item("validation", F.col("validation_status").isNotNull() & (F.col("validation_status") != "UNAVAILABLE"),
             F.concat(F.lit("Agreement of the two particulate sources: "), F.col("validation_status"))),
        item("change", F.abs(F.col("aqi_time_change_pct")) > 10,
             F.format_string("%+.1f%% AQI since the tenth-last reading", F.col("aqi_time_change_pct"))),
        item("most_stressed", (n_cities > 1) & (stressed_key != F.col("city_key")),
             F.format_string("Lowest health score of all cities: %.1f in %s", stressed_score, stressed_key)),
    )
    kept = F.slice(F.filter(items, lambda x: x.isNotNull()), 1, max_insights)
    return with_most.select("city_key", F.posexplode(kept).alias("position", "item")).select(
        "city_key", (F.col("position") + 1).cast("int").alias("position"),
        F.col("item.kind").alias("kind"), F.col("item.text").alias("text"))
