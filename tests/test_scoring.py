"""Per-reading rules on the boundary vectors of the specification."""

from pyspark.sql import functions as F

from cityair.functions import scoring as S
from cityair.functions.rounding import half_even, half_up


def one(spark, expr, **cols):
    names = list(cols)
    df = spark.createDataFrame([tuple(cols[n] for n in names)], ", ".join(f"{n} double" for n in names))
    return df.select(expr.alias("x")).collect()[0]["x"]


def test_health_score_vectors(spark):
    c = F.col
    score = S.health_score(c("a"), c("p"), c("t"), c("h"))
    assert one(spark, score, a=50.0, p=35.0, t=35.0, h=80.0) == 100.0
    assert one(spark, score, a=301.0, p=61.0, t=36.0, h=81.0) == 10.0
    assert one(spark, score, a=150.0, p=29.15, t=27.4, h=62.0) == 80.0
    assert one(spark, score, a=None, p=None, t=None, h=None) == 100.0


def test_primary_driver_ties_go_to_aqi(spark):
    c = F.col
    drv = S.primary_driver(c("a"), c("p"), c("t"), c("h"))
    assert one(spark, drv, a=150.0, p=50.0, t=25.0, h=50.0) == "AQI"
    assert one(spark, drv, a=150.0, p=29.15, t=27.4, h=62.0) == "humidity"
    assert one(spark, drv, a=0.0, p=0.0, t=None, h=None) == "AQI"
    assert one(spark, drv, a=-5.0, p=-1.0, t=-10.0, h=1.0) == "humidity"


def test_risk_levels(spark):
    r = S.risk_level(F.col("a"))
    assert [one(spark, r, a=v) for v in (100.0, 101.0, 150.0, 151.0, 200.0, 201.0, None)] == [
        "NORMAL", "ELEVATED", "ELEVATED", "HIGH_RISK", "HIGH_RISK", "SEVERE", "NORMAL"]


def test_bands(spark):
    b = S.aqi_band(F.col("a"))
    assert [one(spark, b, a=v) for v in (50.0, 51.0, 150.0, 200.0, 300.0, 301.0, None)] == [
        "Good", "Moderate", "Unhealthy-S", "Unhealthy", "Very Unhealthy", "Hazardous", None]
    s = S.score_band(F.col("s"))
    assert [one(spark, s, s=v) for v in (75.0, 74.9, 50.0, 25.0, 24.9, None)] == [
        "excellent", "good", "good", "warning", "critical", "critical"]


def test_rescale_provider_levels(spark):
    df = spark.createDataFrame([(1,), (4,), (9,), (None,), (0,)], "l int")
    got = [r[0] for r in df.select(S.rescale_provider_aqi(F.col("l"))).collect()]
    assert got == [50, 250, 0, None, 0]


def test_confidence_normalisation(spark):
    n = S.normalized_confidence(F.col("c"))
    assert [one(spark, n, c=v) for v in (None, 0.0, -1.0, 1.7, 0.456, 0.125)] == [0.5, 0.5, 0.5, 1.0, 0.46, 0.12]


def test_rounding_conventions(spark):
    assert one(spark, half_up(F.col("x"), 1), x=62.25) == 62.3
    assert one(spark, half_even(F.col("x"), 1), x=100.25) == 100.2
    assert one(spark, half_even(F.col("x"), 1), x=-0.04) == 0.0
