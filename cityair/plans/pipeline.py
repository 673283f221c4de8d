"""The product's dataflow over one folder of landed tables.

`CityData` wires sources to operators: raw messages -> decoded readings -> enriched
readings -> alerts and the live snapshot; history files -> baselines; landed provider
responses -> ingested readings. Each property builds its DataFrame once per object, so
jobs that need several views share one plan for the common parts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityair.functions.text import city_key
from cityair.operators import alerts as A
from cityair.operators import baselines as B
from cityair.operators import enrich as E
from cityair.operators import ingest as I
from cityair.operators import network as N
from cityair.operators.sequence import bucket_sizes
from cityair.sinks.scratch import save_table
from cityair.settings import DEFAULT, Settings
from cityair.sinks.logs import metrics_log_rows
from cityair.sources import history as H
from cityair.sources.providers import valid_registry
from cityair.sources.readings import decode_readings
from cityair.sources.tables import dealt_out, read_table


class CityData:
    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # History and baselines.
    @cached_property
    def history_cells(self) -> DataFrame:
        return H.resolve_history_cells(self.table("city_day"))

    @cached_property
    def clean_history(self) -> DataFrame:
        return H.clean_history(self.history_cells)

    @cached_property
    def baselines(self) -> DataFrame:
        return B.city_baselines(self.clean_history)

    @cached_property
    def baselines_for_join(self) -> DataFrame:
        """The baselines as a stored table, whose size in bytes tells the planner whether to broadcast it."""
        return save_table(self.baselines, "baselines")

    # Live readings.
    @cached_property
    def decoded(self) -> DataFrame:
        return decode_readings(self.table("raw_city_data"))

    @cached_property
    def readings(self) -> DataFrame:
        """Decoded readings as a stored table, for windows, which read them more than once: JSON is decoded once."""
        return save_table(decode_readings(dealt_out(self.table("raw_city_data"))), "readings")

    @cached_property
    def bucket_sizes(self) -> DataFrame:
        """Per-city bucket lengths estimated from raw message keys and arrival times.

        The message key is the lower-cased city, so trimmed it is the city key; no JSON is
        decoded for this estimate.
        """
        raw = self.table("raw_city_data").select(
            F.regexp_replace(F.col("msg_key"), r"^\s+|\s+$", "").alias("city_key"), F.col("arrived_at").alias("ts"))
        return bucket_sizes(raw, "city_key", "ts", self.settings.rows_per_bucket, self.settings.sequence_bucket_seconds)

    @cached_property
    def enriched_full(self) -> DataFrame:
        return E.enrich_full(self.readings, self.baselines_for_join, self.settings, sizes=self.bucket_sizes)

    @cached_property
    def enriched(self) -> DataFrame:
        return self.enriched_full.select(*E.ENRICHED_COLUMNS)

    @cached_property
    def enriched_saved(self) -> DataFrame:
        """Enriched readings written once to the shared scratch folder, for jobs that read them
        several times (alert decisions join candidates back to all readings)."""
        return save_table(self.enriched_full, "enriched")

    @cached_property
    def decided(self) -> DataFrame:
        return A.decide_alerts(self.enriched_saved, self.settings)

    @cached_property
    def alerts(self) -> DataFrame:
        return A.alert_records(self.decided)

    @cached_property
    def snapshot_full(self) -> DataFrame:
        """The snapshot with each city's latest co-moving delta as an extra column.

        It has one row per city and feeds several views, so it is saved once.
        """
        return save_table(N.latest_per_city(self.enriched_full, [*N.SNAPSHOT_COLUMNS, "co_moving_delta"]), "snapshot")

    @cached_property
    def snapshot(self) -> DataFrame:
        return self.snapshot_full.select(*N.SNAPSHOT_COLUMNS)

    @cached_property
    def metrics_log(self) -> DataFrame:
        return metrics_log_rows(self.enriched)

    @cached_property
    def live_keys(self) -> DataFrame:
        return self.decoded.filter(F.col("city_key").isNotNull()).select("city_key")

    # Provider polls.
    @cached_property
    def validated_polls(self) -> DataFrame:
        return I.validated_polls(self.table("weather_responses"), self.table("pollution_responses"),
                                 self.table("secondary_responses"), self.settings)

    @cached_property
    def ingested(self) -> DataFrame:
        return self.validated_polls.select(*I.INGESTED_COLUMNS)

    @cached_property
    def registry(self) -> DataFrame:
        return valid_registry(self.table("city_registry"))

    def ingested_as_readings(self) -> DataFrame:
        """Ingested polls in the shape of decoded readings, poll_id in the role of the sequence."""
        return self.ingested.withColumn("city_key", city_key(F.col("city")))
