"""Stored logs, topic rows and retention round trips in a fresh folder."""

from datetime import timedelta

from pyspark.sql import functions as F

from cityair.functions.timeparse import utc_timestamp
from cityair.operators import alerts as A
from cityair.operators.enrich import ENRICHED_COLUMNS, enrich_full
from cityair.sinks import logs as L
from cityair.sinks import topics as TP
from cityair.sinks.scratch import save_table
from cityair.sources.readings import decode_readings
from helpers import T0, empty_baselines, raw_messages


def enriched(spark):
    readings = [{"aqi": a, "minute": m, "city": c} for m, (a, c) in enumerate(
        [(50, " Oslo"), (180, "oslo "), (260, "OSLO"), (90, "Bergen"), (None, "Bergen")])]
    return enrich_full(decode_readings(raw_messages(spark, readings)), empty_baselines(spark)).select(*ENRICHED_COLUMNS)


def test_metrics_log_is_idempotent_per_batch(spark, tmp_path):
    rows = L.metrics_log_rows(enriched(spark))
    path = str(tmp_path / "metrics")
    L.append_batch(rows, path, 7)
    L.append_batch(rows, path, 7)
    L.append_batch(rows.limit(1), path, 8)
    log = L.read_log(spark, path, L.METRICS_LOG)
    assert log.count() == 6 and log.filter("city = 'oslo'").count() == 3


def test_enriched_json_round_trip(spark):
    e = enriched(spark)
    routed = TP.route_enriched(e)
    assert routed.filter(F.col("topic") == TP.ALERT_TOPIC).count() == 2
    back = TP.decode_enriched(routed)
    assert back.exceptAll(e).count() == 0 and e.exceptAll(back).count() == 0
    assert TP.read_enriched(routed).count() == 5


def test_retention_keeps_the_cutoff_and_is_repeatable(spark, tmp_path):
    as_of = "2026-03-17T00:00:00Z"
    cutoff = spark.createDataFrame([(1,)], "x int").select(
        (utc_timestamp(as_of) - F.make_dt_interval(days=F.lit(7))).alias("c")).collect()[0]["c"]
    times = [cutoff - timedelta(microseconds=1), cutoff, cutoff + timedelta(days=1)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "msg_seq long, recorded_at timestamp")
    path, schema = str(tmp_path / "log"), "msg_seq long, recorded_at timestamp, recorded_date date"
    rows = df.withColumn("recorded_date", F.to_date("recorded_at"))
    L.append_batch(rows, path, 0)
    L.append_batch(rows, path, 0)
    retain = lambda: [tuple(r) for r in L.apply_retention(spark, {"metrics": path}, utc_timestamp(as_of)).collect()]
    assert retain() == [("metrics", 1, 2)]
    assert retain() == [("metrics", 0, 2)]
    L.append_batch(rows.where("msg_seq = 0"), path, 1)
    assert L.read_log(spark, path, schema).count() == 3
    assert retain() == [("metrics", 1, 2)]
    assert sorted(r["msg_seq"] for r in L.read_log(spark, path, schema).collect()) == [1, 2]


def test_repair_writes_only_touched_partitions(spark, tmp_path):
    path = str(tmp_path / "metrics")
    times = [T0, T0 + timedelta(days=1), T0 + timedelta(days=1)]
    rows = L.metrics_log_rows(enriched(spark)).limit(3)
    stored = [r.asDict() | {"msg_seq": i, "recorded_at": t, "recorded_date": t.date(), "aqi_trend": "STABLE", "anomaly": False} for i, (r, t) in enumerate(zip(rows.collect(), times))]
    log = spark.createDataFrame(stored, L.METRICS_LOG)
    L.append_batch(log, path, 0)
    files = lambda: {f for f in (tmp_path / "metrics/rows").rglob("*.parquet")}
    before = files()
    right = log.select("msg_seq", F.when(F.col("msg_seq") == 2, "RISING").otherwise("STABLE").alias("aqi_trend"), "anomaly")
    assert [r["msg_seq"] for r in L.repair_metrics(spark, path, right).collect()] == [2]
    assert L.repair_metrics(spark, path, right).count() == 0
    assert {f for f in before & files()} == {f for f in before if str(T0.date()) in str(f)}
    assert sorted((r["msg_seq"], r["aqi_trend"]) for r in L.read_log(spark, path, L.METRICS_LOG).collect()) == [(0, "STABLE"), (1, "STABLE"), (2, "RISING")]


def test_log_without_rows(spark, tmp_path):
    path = str(tmp_path / "log")
    L.append_batch(spark.createDataFrame([], L.ALERT_LOG), path, 0)
    assert L.read_log(spark, path, L.ALERT_LOG).count() == 0
    assert [tuple(r) for r in L.apply_retention(spark, {"alerts": path}, utc_timestamp("2026-03-17T00:00:00Z")).collect()] == [("alerts", 0, 0)]


def test_raw_topic_round_trip(spark, sf001):
    from cityair.plans.pipeline import CityData

    data = CityData(spark, sf001)
    ingested = data.ingested
    routed = TP.route_raw(ingested).filter(F.col("topic") == TP.RAW_TOPIC)
    assert routed.count() == ingested.count()
    as_messages = routed.select(F.col("poll_id").alias("msg_seq"), F.col("value").alias("msg_value"),
                                F.lit(None).cast("timestamp").alias("arrived_at"))
    back = decode_readings(as_messages)
    cols = ["city", "ts", "latitude", "longitude", "temperature", "humidity", "pressure", "wind_speed",
            "cloud_percentage", "weather_description", "aqi", "pm25", "pm10", "no2", "o3", "so2", "co", "source",
            "api_version", "open_aq_pm25", "open_aq_pm10", "validation_status", "data_confidence_score"]
    got = back.select(F.col("msg_seq").alias("poll_id"), *cols)
    want = ingested.select("poll_id", *cols)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_feed_of_alerts_with_their_readings_city_needs_no_join(spark):
    """Made-up readings: the envelopes are those of the join, without one."""
    data = raw_messages(spark, [{"city": " Oslo ", "aqi": 60}, {"city": "Rome", "aqi": 250}, {"city": " Oslo ", "aqi": 260}])
    enriched_rows = save_table(enrich_full(decode_readings(data), empty_baselines(spark)), "readings")
    decided = enriched_rows.withColumn("alert_type", F.when(F.col("aqi") > 200, F.lit("ESCALATION")))
    joined = TP.update_feed(decided, A.alert_records(decided)).drop("sent_at")
    direct = TP.update_feed(decided, A.alert_records(decided, keep=[F.col("city").alias("reading_city")])).drop("sent_at")
    assert sorted(direct.collect()) == sorted(joined.collect()) and direct.where("kind = 'alert'").count() == 2
    assert "Join" not in direct._jdf.queryExecution().optimizedPlan().toString()


def test_messages_are_written_to_topics_without_sorting_them(spark, tmp_path, monkeypatch):
    """Spark sorts rows that one write deals out to several folders, which takes a task's whole messages into memory."""
    writer, dealt = type(spark.range(1).write), []
    monkeypatch.setattr(writer, "partitionBy", lambda self, *columns: dealt.append(columns) or self)
    rows = TP.route_enriched(save_table(enriched(spark), "enriched"))
    for _ in range(2):  # the second write replaces the first
        TP.write_topic_rows(rows, TP.ENRICHED_TOPICS, str(tmp_path), 7)
    stored = spark.read.parquet(str(tmp_path))
    assert not dealt and {r["batch_id"] for r in stored.collect()} == {7}
    assert sorted(stored.select(*rows.columns).collect()) == sorted(rows.collect())
    assert {r["topic"] for r in stored.collect()} == set(TP.ENRICHED_TOPICS)
