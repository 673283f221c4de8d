"""How alerting would have gone under other settings, replayed over recorded readings."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityair.operators.alerts import emitted_candidates, flag_candidates, gate_columns
from cityair.operators.episodes import episode_readings
from cityair.settings import DEFAULT, Settings
from cityair.sinks.scratch import save_table

COOLDOWN_MINUTES = (5, 10, 30, 60)
ALERT_COUNTS = {"recoveries": "RECOVERY", "anomalies": "ANOMALY", "escalations": "ESCALATION", "updates": "UPDATE"}


def tune_alerts(enriched: DataFrame, cooldown_minutes: tuple[int, ...] = COOLDOWN_MINUTES, settings: Settings = DEFAULT) -> DataFrame:
    """One row per cooldown and per choice of whether a changed situation may break it.

    It tells how many alerts each setting sends, how many episodes of unhealthy air it catches and how late. Which readings match an
    alert rule and which belong to an episode is the same for every setting, so both are found once; only the few
    candidates go through the gate again.
    """
    spark = enriched.sparkSession
    episodes = save_table(episode_readings(enriched).where("high").select("city_key", "episode", "msg_seq", "ts"), "episode-readings")
    begun = episodes.groupBy("city_key", "episode").agg(F.min("ts").alias("started_at"))
    flagged = flag_candidates(enriched, "msg_seq", settings).where("candidate")
    candidates = save_table(
        flagged.select(*gate_columns(flagged)).join(episodes.select("msg_seq", "episode"), "msg_seq", "left"), "alert-candidates")
    gate = candidates.select(*gate_columns(candidates))
    kinds = candidates.select("msg_seq", "city_key", "episode", "ts", "_kind")

    choices = [(minutes, change) for minutes in cooldown_minutes for change in (True, False)]
    sent = [emitted_candidates(gate, "msg_seq", replace(settings, alert_cooldown_seconds=60 * minutes, alert_on_change=change))
            .select("msg_seq", F.lit(minutes).alias("cooldown_minutes"), F.lit(change).alias("repeat_on_change"))
            for minutes, change in choices]
    choice = ["cooldown_minutes", "repeat_on_change"]
    by_episode = reduce(DataFrame.unionByName, sent).join(kinds, "msg_seq").groupBy(*choice, "city_key", "episode").agg(
        *[F.count_if(F.col("_kind") == kind).alias(name) for name, kind in ALERT_COUNTS.items()], F.min("ts").alias("first_at"))
    # Alerts outside episodes have no episode number, so they find no start and count for no delay.
    delay = (F.unix_micros("first_at") - F.unix_micros("started_at")) / F.lit(1_000_000)
    found = by_episode.join(begun, ["city_key", "episode"], "left").groupBy(*choice).agg(
        *[F.sum(name).alias(name) for name in ALERT_COUNTS], F.count("started_at").alias("episodes_alerted"),
        F.avg(delay).alias("mean_delay_seconds"))
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ALERT_COUNTS]
    asked = spark.createDataFrame(choices, "cooldown_minutes int, repeat_on_change boolean")
    return asked.join(found, choice, "left").select(
        *choice, sum((F.coalesce(name, F.lit(0)) for name in ALERT_COUNTS), F.lit(0)).cast("bigint").alias("alerts"), *counts,
        begun.agg(F.count(F.lit(1))).scalar().alias("episodes"), F.coalesce("episodes_alerted", F.lit(0)).alias("episodes_alerted"),
        "mean_delay_seconds")
