"""Stored logs: enriched metrics and alerts, partitioned by UTC date, with retention.

Writes are idempotent per batch: each batch writes its own (date, batch) partitions with
dynamic partition overwrite, so replaying a batch replaces only what it wrote before.
Retention moves no rows. It notes a cutoff for each partition that has expired ones, and readers leave those out; partitions
that a writer adds meanwhile have no such note. Folders of dates before all cutoffs are never read for
rows again and can be left to the storage's own expiry rules.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityair.functions.timeparse import utc_date
from cityair.settings import DEFAULT, Settings
from cityair.sinks.scratch import save_table

METRICS_LOG_COLUMNS = [
    "msg_seq", "city", "recorded_at", "recorded_date", "aqi", "pm25", "pm10", "temperature", "humidity",
    "city_health_score", "risk_level", "aqi_trend", "anomaly", "aqi_deviation_percent", "primary_driver",
]

METRICS_LOG = ("msg_seq bigint, city string, recorded_at timestamp, recorded_date date, aqi int, pm25 double, pm10 double, "
               "temperature double, humidity int, city_health_score double, risk_level string, aqi_trend string, anomaly boolean, "
               "aqi_deviation_percent double, primary_driver string")
ALERT_LOG = ("id string, msg_seq bigint, city string, recorded_at timestamp, risk_level string, message string, aqi int, "
             "city_health_score double, primary_driver string, alert_type string, alert_state string, recorded_date date")


def metrics_log_rows(enriched: DataFrame) -> DataFrame:
    """Stored form of enriched readings: city is the key, recorded_at the reading time."""
    return enriched.select(
        "msg_seq", F.col("city_key").alias("city"), F.col("ts").alias("recorded_at"),
        utc_date(F.col("ts")).alias("recorded_date"), "aqi", "pm25", "pm10", "temperature", "humidity",
        "city_health_score", "risk_level", "aqi_trend", "anomaly", "aqi_deviation_percent", "primary_driver",
    )


def alert_log_rows(alerts: DataFrame) -> DataFrame:
    return alerts.withColumn("recorded_date", utc_date(F.col("recorded_at")))


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch into a date-partitioned log; replaying the batch leaves one copy.

    Rows are gathered by date first, so that the number of files follows the amount of data.
    """
    replace_partitions(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).hint("rebalance", "recorded_date"), path)


def replace_partitions(rows: DataFrame, path: str) -> None:
    """Write rows with recorded_date and batch_id in place of those that their partitions have."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("recorded_date", "batch_id").parquet(f"{path}/rows")


def read_if_stored(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The table at `path`, or None if nothing was stored there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def read_partitions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The log's rows with their partition, without expired ones; the schema is declared, as a log may have no rows."""
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{path}/rows")
    expired = read_if_stored(spark, f"{path}/expired", "recorded_date date, batch_id bigint, cutoff timestamp")
    if expired is None:
        return rows
    newest = expired.groupBy("recorded_date", "batch_id").agg(F.max("cutoff").alias("cutoff"))
    kept = F.col("cutoff").isNull() | (F.col("recorded_at") >= F.col("cutoff"))
    return rows.join(newest, ["recorded_date", "batch_id"], "left").where(kept).select(rows.columns)


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The log's rows that have not expired."""
    return read_partitions(spark, path, schema).drop("batch_id")


def repair_metrics(spark: SparkSession, path: str, right: DataFrame) -> DataFrame:
    """Correct trend and anomaly of stored readings to those in `right`, and return the rows that were wrong.

    For a log whose writer took late readings as they came. Only the partitions of wrong rows are written anew.
    """
    judged = ["aqi_trend", "anomaly"]
    wrong = ~(F.col("stored_aqi_trend").eqNullSafe(F.col("aqi_trend")) & F.col("stored_anomaly").eqNullSafe(F.col("anomaly")))
    stored = read_partitions(spark, path, METRICS_LOG)
    found = save_table(
        stored.select("msg_seq", "city", "recorded_at", *[F.col(c).alias(f"stored_{c}") for c in judged], "recorded_date", "batch_id")
        .join(right.select("msg_seq", *judged), "msg_seq").where(wrong), "corrections")
    if not found.isEmpty():
        new = found.select("msg_seq", F.struct(*judged).alias("new"))
        fixed = {c: F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)) for c in judged}
        touched = stored.join(found.select("recorded_date", "batch_id").distinct(), ["recorded_date", "batch_id"], "left_semi")
        replace_partitions(save_table(touched.join(new, "msg_seq", "left").withColumns(fixed).drop("new"), "corrected-partitions"), path)
    return found.select("msg_seq", "city", "recorded_at", "stored_aqi_trend", "aqi_trend", "stored_anomaly", "anomaly")


def apply_retention(spark: SparkSession, logs: dict[str, str], as_of: Column, settings: Settings = DEFAULT) -> DataFrame:
    """Expire rows with recorded_at < as_of - retention in each named log; report removed and kept.

    Rows exactly at the cutoff stay, and a second run with the same as_of removes nothing. Writers can go on meanwhile: what they add is
    kept, and judged by the next run.
    """
    cutoff = as_of - F.make_dt_interval(days=F.lit(settings.retention_days))
    reports = []
    for name, path in logs.items():
        rows = read_partitions(spark, path, "recorded_at timestamp, recorded_date date")
        expired = F.col("recorded_at") < cutoff
        counts = save_table(rows.groupBy("recorded_date", "batch_id").agg(F.count_if(expired).alias("removed"), F.count_if(~expired).alias("kept")), "retention")
        removed, kept = counts.agg(F.coalesce(F.sum("removed"), F.lit(0)), F.coalesce(F.sum("kept"), F.lit(0))).first()
        if removed:
            counts.where("removed > 0").select("recorded_date", "batch_id", cutoff.alias("cutoff")).coalesce(1).write.mode("append").parquet(f"{path}/expired")
        reports.append((name, removed, kept))
    return spark.createDataFrame(reports, "log string, removed bigint, kept bigint")
