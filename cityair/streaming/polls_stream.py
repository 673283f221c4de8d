"""Provider responses merged into validated readings as they land.

Weather, pollution and secondary responses come as three streams, each in time order, and any of them may run ahead of the
others. What has been read but may still be needed is held in a table, stored anew with each micro-batch. A poll is
published once all three streams have passed its time: then both its halves, their repeats and every secondary
measurement that may count for it are there. So each poll belongs to one micro-batch, whatever their sizes are, and a replayed
micro-batch writes the same files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityair.operators import ingest as I
from cityair.settings import DEFAULT, Settings
from cityair.sinks import topics as TP
from cityair.sinks.logs import read_if_stored

HELD = "kind string, id bigint, city string, at timestamp, latitude double, longitude double, body string"
WEATHER, POLLUTION, SECONDARY = "weather", "pollution", "secondary"
#: A poll whose halves lie further apart is never complete.
HALVES_APART_SECONDS = 3600


def _responses(table: DataFrame, kind: str) -> DataFrame:
    number, at = ("fetch_id", "fetched_at") if kind == SECONDARY else ("poll_id", "polled_at")
    city = F.lit(None).cast("string") if kind == SECONDARY else F.col("city")
    return table.select(F.lit(kind).alias("kind"), F.col(number).alias("id"), city.alias("city"), F.col(at).alias("at"),
                        "latitude", "longitude", "body").where("at IS NOT NULL")


def _landed(held: DataFrame, kind: str) -> DataFrame:
    """The held responses of one kind, with the columns in which they landed."""
    names = {"id": "fetch_id", "at": "fetched_at"} if kind == SECONDARY else {"id": "poll_id", "at": "polled_at"}
    return held.where(F.col("kind") == kind).drop("kind").withColumnsRenamed(names)


def _passed(held: DataFrame) -> int | None:
    """The time up to which all three streams have been read, in microseconds; None while one of them has brought nothing."""
    newest = held.agg(*[F.max(F.when(F.col("kind") == kind, F.unix_micros("at"))) for kind in (WEATHER, POLLUTION, SECONDARY)]).first()
    return None if None in newest else min(newest)


def _publish(held: DataFrame, root: str, part: int, since: int | None, until: int | None, settings: Settings) -> None:
    """Publish the complete polls whose later half is from `since` on and before `until`, as one part of the readings and topics."""
    weather, pollution = _landed(held, WEATHER), _landed(held, POLLUTION)
    first, second = F.unix_micros(weather["polled_at"]), F.unix_micros(pollution["polled_at"])
    due = weather.join(pollution, "poll_id").where(F.abs(first - second) <= HALVES_APART_SECONDS * 1_000_000).select(
        "poll_id", F.greatest(first, second).alias("complete_at"))
    due = due if since is None else due.where(F.col("complete_at") >= since)
    due = due if until is None else due.where(F.col("complete_at") < until)
    at_an_end = read_if_stored(held.sparkSession, f"{root}/readings", "poll_id bigint, part bigint")
    if at_an_end is not None:
        due = due.join(at_an_end.where((F.col("part") < 0) & (F.col("part") != part)), "poll_id", "left_anti")
    readings = I.validated_polls(weather.join(due, "poll_id", "left_semi"), pollution.join(due, "poll_id", "left_semi"),
                                 _landed(held, SECONDARY), settings).select(*I.INGESTED_COLUMNS)
    path = f"{root}/readings/part={part}"
    readings.write.mode("overwrite").parquet(path)
    TP.write_topic_rows(TP.route_raw(held.sparkSession.read.parquet(path)), TP.RAW_TOPICS, f"{root}/topics", part)


def start_polls(weather: DataFrame, pollution: DataFrame, secondary: DataFrame, root: str, settings: Settings = DEFAULT,
                available_now: bool = True) -> StreamingQuery:
    """Start or resume merging the three streams of landed responses; `root` is the deployment's own folder.

    Responses without a time are left out. Halves are forgotten once all streams are an hour past them.
    """
    landed = _responses(weather, WEATHER).unionByName(_responses(pollution, POLLUTION)).unionByName(_responses(secondary, SECONDARY))
    needed_us = (HALVES_APART_SECONDS + settings.secondary_max_age_seconds) * 1_000_000

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark, since = batch.sparkSession, None
        if batch_id:
            before = spark.read.schema(HELD).parquet(f"{root}/held/batch_id={batch_id - 1}")
            since = _passed(before)
            batch = batch.unionByName(before if since is None else before.where(F.unix_micros("at") >= since - needed_us))
        path = f"{root}/held/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        held = spark.read.schema(HELD).parquet(path)
        until = _passed(held)
        if until is not None and until != since:
            _publish(held, root, batch_id, since, until, settings)

    writer = landed.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def finish_polls(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> None:
    """Publish the complete polls still held, when the streams have ended.

    Should more responses land after all, the stream can be resumed; it publishes none of these polls again.
    """
    batches = read_if_stored(spark, f"{root}/held", f"{HELD}, batch_id bigint")
    last = None if batches is None else batches.agg(F.max("batch_id")).first()[0]
    held = spark.createDataFrame([], HELD) if last is None else spark.read.schema(HELD).parquet(f"{root}/held/batch_id={last}")
    _publish(held, root, -1 - (last or 0), _passed(held), None, settings)


def published_polls(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/readings").select(*I.INGESTED_COLUMNS)
