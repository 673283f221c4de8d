"""Positions over many rows, streams over both table forms, and single bad values."""

import os
import shutil

from pyspark.sql import functions as F

from cityair.functions.scoring import context_message, recommendation
from cityair.functions.timeparse import parse_instant
from cityair.operators.baselines import city_baselines
from cityair.sources.tables import read_table_stream


def test_stream_of_a_file_and_of_a_folder(spark, sf001, tmp_path):
    file = os.path.join(sf001, "raw_city_data.parquet")
    for name, make in (("file", lambda to: shutil.copy(file, to)), ("folder", lambda to: spark.read.parquet(file).repartition(3).write.parquet(to))):
        os.mkdir(tmp_path / name)
        make(str(tmp_path / name / "raw_city_data.parquet"))
        query = read_table_stream(spark, str(tmp_path / name), "raw_city_data").writeStream.format("memory").queryName(f"{name}_rows").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(f"{name}_rows").count() == spark.read.parquet(file).count()


def test_values_out_of_range(spark):
    times = spark.createDataFrame([("20260323000000000",), ("99999999999999999999",), ("1000",)], "t string")
    late = F.timestamp_seconds(F.lit(5))
    assert [r[0] for r in times.select(F.unix_seconds(parse_instant(F.col("t"), late))).collect()] == [5, 5, 1]
    history = spark.createDataFrame([("a", 1e20, 1.0, 1.0, 1e300, None), ("a", 0.0, 1.0, 1.0, 3.0, None)],
                                    "city string, aqi double, pm25 double, pm10 double, temperature double, humidity double")
    row = city_baselines(history).first()
    assert (row["average_aqi"], row["temperature_average"], row["record_count"]) == (5e19, 5e299, 2)


def test_advice_and_context_texts(spark):
    cases = spark.createDataFrame([(r, t) for r in ("HIGH_RISK", "ELEVATED", "NORMAL") for t in ("RISING", "FALLING", None)], "risk string, trend string")
    texts = [r[0] for r in cases.select(recommendation(F.col("risk"), F.col("trend"), F.lit("PM2.5"), F.lit(160))).collect()]
    assert len(set(texts)) == 9 and all(t.startswith("PM2.5 (AQI 160): ") for t in texts)
    row = spark.range(1).select(
        context_message(F.lit("Testville"), F.lit("HIGH"), F.lit(12.34), F.lit(None).cast("double"), F.lit(True), F.lit("PM10"), F.lit("MATCH")),
        context_message(F.lit(None).cast("string"), F.lit("NORMAL"), F.lit(None).cast("double"), F.lit(-3.0), F.lit(False), F.lit("AQI"), F.lit("UNAVAILABLE"))).first()
    assert row[0] == "Testville: risk high; +12.3% on the long-term mean; sudden jump; set by PM10; a second source confirms it"
    assert row[1] == "Unnamed city: risk normal; -3.0% on the last readings; set by AQI; not checked against a second source"
