"""Topic messages as rows (topic, key, value), for Kafka or for files with the same columns.

Values are JSON objects with camelCase wire names; timestamps are written with
microseconds and an offset so that decoding gives back the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityair.functions import scoring as S
from cityair.functions.jsontext import json_object
from cityair.functions.timeparse import iso_text
from cityair.operators.enrich import ENRICHED_COLUMNS
from cityair.sources.readings import READING_FIELDS

RAW_TOPIC = "raw-city-data"
WEATHER_TOPIC = "weather-raw-events"
POLLUTION_TOPIC = "pollution-raw-events"
VALIDATION_TOPIC = "openaq-validation-events"
INTELLIGENCE_TOPIC = "city-intelligence-events"
ALERT_TOPIC = "city-alert-events"
CROSS_CITY_TOPIC = "cross-city-events"
CROSS_CITY_KEY = "cross-city"
FEED_TOPIC = "city-updates"
#: The topics that each kind of message is routed to.
RAW_TOPICS = (RAW_TOPIC, WEATHER_TOPIC, POLLUTION_TOPIC, VALIDATION_TOPIC)
ENRICHED_TOPICS = (INTELLIGENCE_TOPIC, ALERT_TOPIC)
NETWORK_TOPICS = (CROSS_CITY_TOPIC,)

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_READ_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def camel(name: str) -> str:
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def _named(pairs: list[tuple[str, F.Column]]) -> F.Column:
    """A struct with explicit field names (names do not depend on column aliases)."""
    args = []
    for name, value in pairs:
        args += [F.lit(name), value]
    return F.named_struct(*args)


def to_wire_json(columns: list[str]) -> F.Column:
    return F.to_json(_named([(camel(c), F.col(c)) for c in columns]), JSON_OPTIONS)


def _enriched_types() -> dict[str, T.DataType]:
    types = {c: t for _, t, c in READING_FIELDS}
    types.update({
        "msg_seq": T.LongType(), "city_key": T.StringType(), "ts": T.TimestampType(),
        "baseline_aqi": T.DoubleType(), "aqi_deviation_percent": T.DoubleType(),
        "rolling_aqi_average": T.DoubleType(), "aqi_trend": T.StringType(), "anomaly": T.BooleanType(),
        "city_health_score": T.DoubleType(), "risk_level": T.StringType(), "primary_driver": T.StringType(),
        "alert_message": T.StringType(), "recommendation": T.StringType(), "aqi_time_change_pct": T.DoubleType(),
    })
    return types


ENRICHED_WIRE_SCHEMA = T.StructType([T.StructField(camel(c), _enriched_types()[c]) for c in ENRICHED_COLUMNS])


def route_raw(ingested: DataFrame) -> DataFrame:
    """Each ingested reading to the raw, weather and pollution topics, and to validation when checked."""
    fields = [(w, iso_text(F.col("ts")) if c == "timestamp" else F.col(c)) for w, _, c in READING_FIELDS]
    value = F.to_json(_named(fields), JSON_OPTIONS)
    checked = F.col("validation_status").isNotNull() & (F.col("validation_status") != "UNAVAILABLE")
    topics = F.array(F.lit(RAW_TOPIC), F.lit(WEATHER_TOPIC), F.lit(POLLUTION_TOPIC),
                     F.when(checked, F.lit(VALIDATION_TOPIC)))
    key = F.coalesce(F.lower(F.col("city")), F.lit("unknown"))
    routed = ingested.select("poll_id", key.alias("key"), value.alias("value"), "city",
                             F.explode(F.array_compact(topics)).alias("topic"))
    return routed.select("poll_id", "topic", "key", "value",
                         F.when(F.col("topic") == RAW_TOPIC, F.col("city")).alias("city_header"))


def route_enriched(enriched: DataFrame) -> DataFrame:
    """Every enriched row to the intelligence topic; risky or anomalous rows also to the alert topic."""
    alerting = F.col("risk_level").isin(*S.ALERTING_RISKS) | F.coalesce(F.col("anomaly"), F.lit(False))
    topics = F.array(F.lit(INTELLIGENCE_TOPIC), F.when(alerting, F.lit(ALERT_TOPIC)))
    return enriched.select(
        "msg_seq", F.explode(F.array_compact(topics)).alias("topic"), F.col("city").alias("key"),
        to_wire_json(ENRICHED_COLUMNS).alias("value"),
    )


def read_enriched(topic_rows: DataFrame) -> DataFrame:
    """Decode intelligence-topic messages for alerting; bad JSON or a null city is dropped."""
    rows = topic_rows.filter(F.col("topic") == INTELLIGENCE_TOPIC).select(
        json_object(F.col("value"), ENRICHED_WIRE_SCHEMA, _READ_OPTIONS).alias("e"))
    rows = rows.filter(F.col("e").isNotNull() & F.col("e.city").isNotNull())
    cols = ["msg_seq", "city", "ts", "aqi", "aqi_deviation_percent", "aqi_trend", "anomaly", "city_health_score",
            "risk_level", "primary_driver"]
    out = rows.select(*[F.col(f"e.{camel(c)}").alias(c) for c in cols])
    return out.withColumn("risk_level", F.coalesce(F.col("risk_level"), F.lit(S.NORMAL)))


def decode_enriched(topic_rows: DataFrame) -> DataFrame:
    """All enriched columns back from intelligence-topic messages."""
    rows = topic_rows.filter(F.col("topic") == INTELLIGENCE_TOPIC).select(
        json_object(F.col("value"), ENRICHED_WIRE_SCHEMA, _READ_OPTIONS).alias("e")).filter(F.col("e").isNotNull())
    return rows.select(*[F.col(f"e.{camel(c)}").alias(c) for c in ENRICHED_COLUMNS])


ALERT_WIRE = ["id", "city", "recorded_at", "risk_level", "message", "aqi", "city_health_score", "primary_driver",
              "alert_type", "alert_state"]


def update_feed(enriched: DataFrame, alerts: DataFrame) -> DataFrame:
    """Feed envelopes: an update per enriched reading, preceded by its alert when one was raised.

    Alerts that bring their reading's city as given, as `reading_city`, need no join with the readings.
    """
    updates = enriched.select(
        "msg_seq", F.lit(1).alias("seq_in_reading"), F.lit("update").alias("kind"), "city",
        to_wire_json(ENRICHED_COLUMNS).alias("data"), "ts")
    if "reading_city" not in alerts.columns:
        alerts = alerts.join(enriched.select("msg_seq", F.col("city").alias("reading_city")), "msg_seq")
    alert_rows = alerts.select(
        "msg_seq", F.lit(0).alias("seq_in_reading"), F.lit("alert").alias("kind"),
        F.col("reading_city").alias("city"), to_wire_json(ALERT_WIRE).alias("data"), F.col("recorded_at").alias("ts"))
    return updates.unionByName(alert_rows).select(
        "msg_seq", "seq_in_reading", "kind", "city", "data", F.current_timestamp().alias("sent_at"), "ts")


def network_event(report: DataFrame) -> DataFrame:
    """The cross-city report as a topic row under its one key; no row without a report."""
    return report.select(F.lit(CROSS_CITY_TOPIC).alias("topic"), F.lit(CROSS_CITY_KEY).alias("key"),
                         to_wire_json(report.columns).alias("value"))


def write_feed(feed: DataFrame, path: str, batch_id: int, order: tuple[str, ...] = ("ts", "msg_seq", "seq_in_reading")) -> None:
    """Write feed envelopes so that each city's stand in order, inside files and from file to file.

    A busy city spreads over several files. Rewriting a batch replaces its own files only.
    """
    keys = ["city", *order]
    (feed.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.mode("overwrite").parquet(f"{path}/topic={FEED_TOPIC}/batch_id={batch_id}"))


def write_topic_rows(rows: DataFrame, topics: tuple[str, ...], path: str, batch_id: int) -> None:
    """Append topic rows as files partitioned by topic; rewriting a batch replaces its own files only.

    Each of `topics` is written by itself, as dealing rows out to several would have every task sort all its messages in memory. So
    `rows` should come from a stored table.
    """
    for topic in topics:
        rows.where(F.col("topic") == topic).drop("topic").write.mode("overwrite").parquet(f"{path}/topic={topic}/batch_id={batch_id}")
