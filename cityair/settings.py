"""Thresholds and tuning values shared by every job.

All rules read their constants from one frozen object so that batch and streaming
jobs agree, and so that a deployment can change a threshold in one place.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    # Per-city rolling window of readings (current one included).
    rolling_window: int = 10
    # Readings needed before a rolling mean is reported.
    min_rolling_readings: int = 3
    # Size of each half of the trend comparison (recent vs. previous readings).
    trend_half: int = 5
    # AQI points the recent mean must move to count as rising or falling.
    trend_margin: float = 5.0
    # An AQI above this multiple of the rolling mean is an anomaly.
    anomaly_factor: float = 1.3
    # The percent change compares against the reading this many positions back.
    change_lag: int = 9
    # Co-moving cities compare the last AQI with the one this many readings back.
    co_moving_lag: int = 4
    co_moving_threshold: float = 10.0
    # Alerting.
    alert_cooldown_seconds: int = 600
    # Whether a changed situation may raise an alert before the cooldown is over.
    alert_on_change: bool = True
    recovery_aqi: int = 120
    escalation_aqi: int = 200
    update_aqi: int = 150
    update_deviation: float = 20.0
    # Secondary measurements are reused while younger than this.
    secondary_max_age_seconds: int = 300
    # Stored logs keep this many days.
    retention_days: int = 7
    # Alerts held for the recent list.
    recent_alerts_held: int = 100
    # Alerts kept per city in the per-city list.
    city_alerts_held: int = 20
    # Readings kept per city in the recent series and chart points.
    series_length: int = 50
    # Ordered per-city windows are split into time buckets so that a very busy city is
    # spread over many tasks; each bucket borrows the few readings it needs from before
    # its start. A city's bucket length is chosen so that its busiest day splits into
    # buckets of about `rows_per_bucket` readings, and is at most this many seconds.
    sequence_bucket_seconds: int = 86400
    rows_per_bucket: int = 200_000
    # Streams take at most about this many readings in one micro-batch, so that the readings of
    # one city in it, which are put in order in memory, are bounded too.
    stream_rows_per_batch: int = 500_000
    # Regional event thresholds.
    min_anomalous_for_event: int = 2
    min_high_risk_for_event: int = 3
    # Network reports need at least this many cities.
    min_report_cities: int = 3
    # Comparison limits.
    compare_min_cities: int = 2
    compare_max_cities: int = 5
    selection_max_cities: int = 6
    # Earth radius for great-circle distances, in km.
    earth_radius_km: float = 6371.0


DEFAULT = Settings()
