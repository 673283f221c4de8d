"""Episodes of unhealthy air: unbroken runs of a city's readings at high risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityair.functions.scoring import HIGH_RISKS, risk_level
from cityair.operators.sequence import bucket_of


def episode_readings(enriched: DataFrame, extra: tuple[str, ...] = (), bucket_seconds: int = 3600) -> DataFrame:
    """The readings of episodes, and the one that clears each (not `high`), with the episode's number in its city.

    An episode's number is the count of episodes that its city began up to then: counted inside time buckets, with the
    sum of earlier buckets added, so that no task needs all readings of a busy city.
    """
    high = F.col("risk_level").isin(*HIGH_RISKS)
    high_before = risk_level(F.coalesce("prev_aqi", F.lit(0))).isin(*HIGH_RISKS)
    rows = enriched.where(high | high_before).select(
        "city_key", "ts", "msg_seq", "aqi", *extra, high.alias("high"), (F.col("risk_level") == "SEVERE").alias("severe"),
        (high & ~high_before).cast("int").alias("begins"),
        bucket_of(F.col("ts"), bucket_seconds).alias("bucket"))
    so_far = Window.partitionBy("city_key", "bucket").orderBy("ts", "msg_seq").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("city_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begun = rows.groupBy("city_key", "bucket").agg(F.sum("begins").alias("n")).select(
        "city_key", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return rows.withColumn("within", F.sum("begins").over(so_far)).join(begun, ["city_key", "bucket"]).withColumn(
        "episode", F.col("before") + F.col("within"))


def pollution_episodes(decided: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """One row per episode, from readings with `prev_aqi` and their alert decisions."""
    inside = F.col("high")
    alerted = inside & F.col("alert_type").isNotNull()
    return episode_readings(decided, ("alert_type",), bucket_seconds).groupBy("city_key", "episode").agg(
        F.min(F.when(inside, F.col("ts"))).alias("started_at"),
        F.max(F.when(inside, F.col("ts"))).alias("ended_at"),
        F.min(F.when(~inside, F.col("ts"))).alias("cleared_at"),
        F.count_if(inside).alias("readings"),
        F.count_if("severe").alias("severe_readings"),
        F.max(F.when(inside, F.col("aqi"))).alias("peak_aqi"),
        F.avg(F.when(inside, F.col("aqi"))).alias("mean_aqi"),
        F.count_if(alerted).alias("alerts"),
        F.min(F.when(alerted, F.col("ts"))).alias("first_alert_at"))
