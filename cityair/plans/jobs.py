"""Runnable jobs: one function per product query, each taking (spark, data_dir).

`data_dir` is a folder of landed tables (`<table>.parquet`). Every job returns a
DataFrame and leaves execution to the caller (show, write, count, ...).

Jobs that keep something between runs take `store`, a folder for it: logs of metrics and alerts, renewed baselines and the days
they rest on. Run again, they add nothing twice. Without a store they work on a new one.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityair.functions import scoring as S
from cityair.functions.timeparse import utc_timestamp
from cityair.operators import alert_tuning as AT
from cityair.operators import alerts as A
from cityair.operators import audit as AU
from cityair.operators import baselines as B
from cityair.operators import compare as C
from cityair.operators import enrich as E
from cityair.operators import episodes as EP
from cityair.operators import forecast as FC
from cityair.operators import geo as G
from cityair.operators import ingest as I
from cityair.operators import network as N
from cityair.operators import views as V
from cityair.plans.pipeline import CityData
from cityair.sinks.scratch import new_scratch, save_table
from cityair.sinks import logs as L
from cityair.sinks import topics as TP
from cityair.sources import history as H
from cityair.sources import providers as P
from cityair.streaming import baselines_stream as BS

# Default "now" of the stored-log views and of retention.
DEFAULT_AS_OF = "2026-03-23T00:00:00Z"


def _data(spark, data_dir) -> CityData:
    return CityData(spark, data_dir)


# History and baselines.

def read_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).history_cells


def baselines_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """City baselines straight from a folder of history CSV files, each with its own header."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(data_dir).select("path")
    return B.city_baselines(H.clean_history(H.read_history_csv(spark, [f.path for f in files.collect()])))


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).clean_history


def normalize_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.normalize_cities(_data(spark, data_dir).history_cells)


def build_city_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baselines written to a baseline table (replaced on rerun) and read back."""
    d = _data(spark, data_dir)
    path = new_scratch(spark, "baselines")
    B.write_baselines(d.baselines, path)
    return spark.read.parquet(path).select(*B.BASELINE_COLUMNS)


def renew_baselines(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Adds the live readings' finished days to the stored ones and stores a new version of the baselines."""
    d = _data(spark, data_dir)
    store = store or new_scratch(spark, "store")
    stored = L.read_if_stored(spark, f"{store}/live-days", B.HISTORY_DAYS)
    history = d.clean_history if stored is None else d.clean_history.unionByName(stored)
    days = save_table(B.finished_days(d.decoded, history, utc_timestamp(as_of)), "finished-days")
    renewed = save_table(B.renewed_baselines(history, days), "renewed-baselines")
    days.write.mode("append").parquet(f"{store}/live-days")
    BS.store_version(renewed.select(B.BASELINE_COLUMNS), f"{store}/baselines", BS.newest_version(spark, f"{store}/baselines") + 1)
    return renewed


def yearly_change(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whether each city's air was better or worse than in the same month a year before, by history and finished live days."""
    d = _data(spark, data_dir)
    return B.yearly_change(d.clean_history.unionByName(B.finished_days(d.decoded, d.clean_history, utc_timestamp(as_of))))


def compare_to_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return B.compare_to_baseline(d.table("compare_requests"), d.baselines_for_join)


def baseline_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return B.baseline_lookup(d.table("compare_requests"), d.baselines)


def list_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return B.list_cities(d.baselines, d.live_keys)


# Readings and enrichment.

def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).decoded


def audit_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faults of raw messages; unusable messages are also written to a quarantine table."""
    raw = _data(spark, data_dir).table("raw_city_data")
    faults = save_table(AU.audit_readings(raw), "faults")
    AU.quarantined_messages(raw, faults).write.parquet(new_scratch(spark, "quarantine"))
    return faults


def find_outages(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, silence_minutes: int = 60) -> DataFrame:
    d = _data(spark, data_dir)
    return AU.find_outages(d.decoded, d.registry, utc_timestamp(as_of), timedelta(minutes=float(silence_minutes)))


def prepare_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.prepare_readings(_data(spark, data_dir).decoded).select(
        "msg_seq", "city_key", "ts", "aqi", "pm25", "pm25_scored", "validation_status", "data_confidence_score")


def baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return E.attach_baseline(E.prepare_readings(d.decoded), d.baselines_for_join).select(
        "msg_seq", "city_key", "baseline_aqi", "aqi_deviation_percent")


def _stats(spark, data_dir) -> DataFrame:
    d = _data(spark, data_dir)
    return E.rolling_statistics(E.prepare_readings(d.readings), d.settings, sizes=d.bucket_sizes)


def rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stats(spark, data_dir).select("msg_seq", "city_key", "window_size", "rolling_aqi_average")


def aqi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stats(spark, data_dir).select("msg_seq", "city_key", "aqi_trend")


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stats(spark, data_dir).select("msg_seq", "city_key", "anomaly", "trend_delta_percent")


def aqi_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stats(spark, data_dir).select("msg_seq", "city_key", "aqi_time_change_pct")


def _scored(spark, data_dir) -> DataFrame:
    prepared = E.prepare_readings(_data(spark, data_dir).decoded)
    aqi, pm, t, h = F.col("aqi"), F.col("pm25_scored"), F.col("temperature"), F.col("humidity")
    return prepared.select(
        "msg_seq", "city_key",
        S.aqi_penalty(aqi).alias("aqi_penalty"), S.pm25_penalty(pm).alias("pm25_penalty"),
        S.temperature_penalty(t).alias("temperature_penalty"), S.humidity_penalty(h).alias("humidity_penalty"),
        S.health_score(aqi, pm, t, h).alias("city_health_score"),
        S.primary_driver(aqi, pm, t, h).alias("primary_driver"),
        S.risk_level(aqi).alias("risk_level"),
    )


def health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir).select("msg_seq", "city_key", "aqi_penalty", "pm25_penalty", "temperature_penalty",
                                           "humidity_penalty", "city_health_score")


def primary_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir).select("msg_seq", "city_key", "primary_driver")


def risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir).select("msg_seq", "city_key", "risk_level")


def context_message(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).enriched.select("msg_seq", "city_key", "risk_level", "aqi_deviation_percent",
                                                   "alert_message")


def recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).enriched.select("msg_seq", "city_key", "risk_level", "aqi_trend", "primary_driver",
                                                   "recommendation")


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched readings, also sent to the intelligence and alert topics and appended to the metrics log."""
    enriched = _data(spark, data_dir).enriched_saved.select(*E.ENRICHED_COLUMNS)
    root = new_scratch(spark, "enrichment")
    TP.write_topic_rows(TP.route_enriched(enriched), TP.ENRICHED_TOPICS, f"{root}/topics", 0)
    L.append_batch(L.metrics_log_rows(enriched), f"{root}/metrics-log", 0)
    return enriched


def condition_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.condition_bands(_data(spark, data_dir).enriched)


def route_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows routed to the intelligence and alert topics, written as topic files and read back."""
    path = new_scratch(spark, "topics")
    rows = TP.route_enriched(_data(spark, data_dir).enriched_saved)
    TP.write_topic_rows(rows, TP.ENRICHED_TOPICS, path, 0)
    return spark.read.parquet(path).select("msg_seq", "topic", "key", "value")


def read_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.read_enriched(TP.route_enriched(_data(spark, data_dir).enriched))


def _stored_metrics(spark, data_dir, store, write: bool = False) -> DataFrame:
    """The store's metrics log, first written if asked to or if there is no store."""
    path = f"{store or new_scratch(spark, 'store')}/metrics"
    if write or not store:
        L.append_batch(_data(spark, data_dir).metrics_log, path, 0)
    return L.read_log(spark, path, L.METRICS_LOG)


def write_metrics(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Enriched rows appended to a date-partitioned metrics log and read back."""
    return _stored_metrics(spark, data_dir, store, write=True).select(*L.METRICS_LOG_COLUMNS)


def forecast_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's AQI forecast for the coming hour, beside all its past forecasts and what came."""
    return FC.forecast_aqi(_data(spark, data_dir).decoded)


# Alerts.

def alert_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).decided.select("msg_seq", "city_key", "ts", "candidate", "alert_type")


def _stored_alerts(spark, data_dir, store, write: bool = False) -> DataFrame:
    """The store's alert log, first written if asked to or if there is no store."""
    path = f"{store or new_scratch(spark, 'store')}/alerts"
    if write or not store:
        L.append_batch(L.alert_log_rows(_data(spark, data_dir).alerts), path, 0)
    return L.read_log(spark, path, L.ALERT_LOG)


def raise_alerts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Alerts appended to a date-partitioned alert log and read back."""
    return _stored_alerts(spark, data_dir, store, write=True).select(*A.ALERT_COLUMNS)


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of unhealthy air per city, with the alerts they raised."""
    return EP.pollution_episodes(_data(spark, data_dir).decided)


def tune_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts sent and episodes missed under other cooldowns, with and without alerts on every change."""
    return AT.tune_alerts(_data(spark, data_dir).enriched_saved)


def urgent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.urgent_alerts(_data(spark, data_dir).alerts)


def recent_alerts(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    return A.recent_alerts(_data(spark, data_dir).alerts, int(limit))


def city_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.city_alerts(_data(spark, data_dir).alerts)


def alert_history(spark: SparkSession, data_dir: str, levels: str | None = None, city: str | None = None, store: str | None = None) -> DataFrame:
    """Stored alerts at the comma-separated risk levels (by default the two highest), of one city or all."""
    return A.alert_history(_stored_alerts(spark, data_dir, store), levels.split(",") if levels else None, city)


def update_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed envelopes, written to the feed topic in order per city and read back."""
    d = _data(spark, data_dir)
    path = new_scratch(spark, "feed")
    TP.write_feed(TP.update_feed(d.enriched_saved.select(*E.ENRICHED_COLUMNS), save_table(d.alerts, "alerts")), path, 0)
    return spark.read.parquet(path).select("msg_seq", "seq_in_reading", "kind", "city", "data", "sent_at")


def apply_retention(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Expires old rows of the store's metrics and alert logs; without a store, of logs written for it."""
    if not store:
        store = new_scratch(spark, "store")
        d = _data(spark, data_dir)
        L.append_batch(L.metrics_log_rows(d.enriched_saved), f"{store}/metrics", 0)
        L.append_batch(L.alert_log_rows(d.alerts), f"{store}/alerts", 0)
    return L.apply_retention(spark, {"metrics": f"{store}/metrics", "alerts": f"{store}/alerts"}, utc_timestamp(as_of))


# Snapshot and network views.

def latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).snapshot


def rank_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.rank_cities(_data(spark, data_dir).snapshot).select(
        "rank", "city_key", "city_health_score", "aqi", "risk_level", "aqi_trend", "data_confidence_score")


def stress_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which cities are under most stress now, and how far each is from its historical normal."""
    return N.rank_cities(_data(spark, data_dir).snapshot).select(
        "rank", "city_key", "city_health_score", "risk_level", "aqi", "baseline_aqi", "aqi_deviation_percent",
        "rolling_aqi_average", "anomaly")


def top_risk_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.top_risk_city(_data(spark, data_dir).snapshot)


def most_improved_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.most_improved_city(_data(spark, data_dir).snapshot)


def network_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.network_stats(_data(spark, data_dir).snapshot)


def trend_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.trend_consensus(_data(spark, data_dir).snapshot)


def regional_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.regional_event(_data(spark, data_dir).snapshot)


def co_moving_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.co_moving_pairs(_data(spark, data_dir).snapshot_full)


def network_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-city report, also published to its topic, as several messages if it has very many pairs."""
    d = _data(spark, data_dir)
    pairs = save_table(N.co_moving_pairs(d.snapshot_full), "co-moving-pairs")
    report = save_table(N.network_report(d.snapshot_full, pairs, parts=N.report_parts(pairs)), "network-report")
    TP.write_topic_rows(TP.network_event(report), TP.NETWORK_TOPICS, new_scratch(spark, "cross-city"), 0)
    return N.whole_report(report)


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.dashboard_summary(_data(spark, data_dir).snapshot)


def network_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.network_overview(_data(spark, data_dir).snapshot)


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    saved = d.enriched_saved
    return N.record_counts(L.metrics_log_rows(saved), N.latest_per_city(saved), d.alerts)


def city_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.city_insights(_data(spark, data_dir).snapshot)


def city_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard answer as one row: summary figures, all snapshot rows and the ten newest alerts."""
    d = _data(spark, data_dir)
    summary = N.dashboard_summary(d.snapshot)
    cities = d.snapshot.agg(F.sort_array(F.collect_list(F.struct(*d.snapshot.columns))).alias("c")).select("c").scalar()
    newest = A.recent_alerts(d.alerts, limit=10).agg(
        F.sort_array(F.collect_list(F.struct("position", "id", "city", "recorded_at", "risk_level", "aqi",
                                             "alert_type", "alert_state"))).alias("a")).select("a").scalar()
    return summary.select("*", cities.alias("cities"), F.coalesce(newest, F.array()).alias("recent_alerts"))


def recent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.recent_series(_data(spark, data_dir).enriched)


def aqi_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.aqi_change_points(_data(spark, data_dir).enriched)


def _busiest_city(log: DataFrame):
    counts = log.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min_by("city", F.struct(-F.col("n"), F.col("city")))).scalar()


def history_range(spark: SparkSession, data_dir: str, city: str | None = None, range_name: str = "7d",
                  as_of: str = DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Stored readings of a city (the busiest one, if none is given) in a range of time up to `as_of`."""
    log = _stored_metrics(spark, data_dir, store)
    return V.history_range(log, city or _busiest_city(log), range_name, utc_timestamp(as_of))


def city_history(spark: SparkSession, data_dir: str, city: str | None = None, store: str | None = None) -> DataFrame:
    """All stored readings of a city (the busiest one, if none is given), newest first."""
    log = _stored_metrics(spark, data_dir, store)
    return V.city_history(log, city or _busiest_city(log))


def city_daily_rollup(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Daily per-city figures from the stored metrics log."""
    return V.city_daily_rollup(_stored_metrics(spark, data_dir, store))


def alert_summary(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Alert counts and first/last times per city and alert type."""
    return V.alert_summary(_stored_alerts(spark, data_dir, store))


def search_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return V.search_cities(d.table("search_terms"), d.snapshot.select("city_key"))


def compare_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return C.compare_cities(d.table("compare_lists"), d.snapshot)


def metric_best_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return C.metric_best_worst(d.table("compare_lists"), d.snapshot)


def comparison_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return C.comparison_profile(d.table("compare_lists"), d.snapshot)


def nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return G.nearest_city(d.table("user_points"), d.registry, d.snapshot)


def user_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """A daily digest for every user location: the air in its nearest city and the urgent alerts sent there."""
    d = _data(spark, data_dir)
    return V.user_digests(G.locate_points(d.table("user_points"), d.registry), d.enriched_saved, d.alerts)


def city_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return G.city_map_points(d.snapshot, d.registry)


# Provider polls.

def flatten_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.flatten_weather(_data(spark, data_dir).table("weather_responses"))


def flatten_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.flatten_pollution(_data(spark, data_dir).table("pollution_responses"))


def flatten_secondary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.flatten_secondary(_data(spark, data_dir).table("secondary_responses"))


def valid_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).registry


def rescale_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.rescale_aqi(P.flatten_pollution(_data(spark, data_dir).table("pollution_responses")))


def unify_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return I.unify_readings(d.table("weather_responses"), d.table("pollution_responses")).drop("req_lat", "req_lon")


def attach_secondary(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    unified = I.unify_readings(d.table("weather_responses"), d.table("pollution_responses"))
    return I.attach_secondary(unified, P.flatten_secondary(d.table("secondary_responses")))


def signal_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return I.signal_confidence(I.unify_readings(d.table("weather_responses"), d.table("pollution_responses")))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).validated_polls.select(
        "poll_id", "deviation_percent", "validation_status", "data_confidence_score")


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the primary and secondary sources agree, city by city."""
    return I.source_agreement(_data(spark, data_dir).validated_polls)


def ingest_provider_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated readings from provider polls, also published to the raw, weather, pollution and validation topics."""
    ingested = save_table(_data(spark, data_dir).ingested, "ingested")
    TP.write_topic_rows(TP.route_raw(ingested), TP.RAW_TOPICS, new_scratch(spark, "raw-topics"), 0)
    return ingested


def route_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested readings routed to the raw, weather, pollution and validation topics as topic files."""
    path = new_scratch(spark, "raw-topics")
    rows = TP.route_raw(save_table(_data(spark, data_dir).ingested, "ingested"))
    TP.write_topic_rows(rows, TP.RAW_TOPICS, path, 0)
    return spark.read.parquet(path).select("poll_id", "topic", "key", "value", "city_header")


def alerts_from_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses -> ingested readings -> enrichment with baselines -> stored alerts.

    Each stage is written as a table (overwritten on rerun) and the next stage reads it, so
    any stage can be rerun alone without duplicates.
    """
    d = _data(spark, data_dir)
    root = new_scratch(spark, "polls")
    d.ingested_as_readings().withColumnRenamed("poll_id", "msg_seq").write.mode("overwrite").parquet(f"{root}/raw")
    readings = spark.read.parquet(f"{root}/raw")
    E.enrich_full(readings, d.baselines_for_join, d.settings).write.mode("overwrite").parquet(f"{root}/enriched")
    enriched = spark.read.parquet(f"{root}/enriched")
    L.append_batch(L.alert_log_rows(A.raise_alerts(enriched, d.settings)), f"{root}/alerts", 0)
    alerts = L.read_log(spark, f"{root}/alerts", L.ALERT_LOG)
    return alerts.withColumnRenamed("msg_seq", "poll_id").select(
        "id", "poll_id", "city", "recorded_at", "risk_level", "aqi", "city_health_score", "primary_driver",
        "alert_type", "alert_state")
