"""Snapshot views, cross-city report and comparisons on small made-up snapshots."""

from datetime import timedelta

from pyspark.sql import functions as F

from cityair.operators import compare as C
from cityair.operators import network as N
from helpers import T0

SNAP = ("city_key string, msg_seq long, ts timestamp, aqi int, pm25 double, pm10 double, temperature double, "
        "humidity int, wind_speed double, data_confidence_score double, validation_status string, baseline_aqi double, "
        "aqi_deviation_percent double, rolling_aqi_average double, aqi_trend string, anomaly boolean, "
        "city_health_score double, risk_level string, primary_driver string, aqi_time_change_pct double, "
        "latitude double, longitude double, city string, co_moving_delta int")


def snapshot(spark, rows):
    full = []
    for i, r in enumerate(rows):
        d = dict(city_key=f"c{i}", msg_seq=i, ts=T0 + timedelta(minutes=i), aqi=100, pm25=10.0, pm10=20.0,
                 temperature=20.0, humidity=50, wind_speed=2.0, data_confidence_score=0.8, validation_status="MATCH",
                 baseline_aqi=100.0, aqi_deviation_percent=0.0, rolling_aqi_average=100.0, aqi_trend="STABLE",
                 anomaly=False, city_health_score=80.0, risk_level="NORMAL", primary_driver="AQI",
                 aqi_time_change_pct=None, latitude=0.0, longitude=0.0, city=None, co_moving_delta=None)
        d.update(r)
        full.append(tuple(d[f.split(" ")[0]] for f in SNAP.split(", ")))
    return spark.createDataFrame(full, SNAP)


def test_stats_and_consensus(spark):
    s = snapshot(spark, [dict(aqi=100, aqi_trend="RISING"), dict(aqi=150, aqi_trend="RISING"),
                         dict(aqi=200, aqi_trend="RISING"), dict(aqi=None, aqi_trend="FALLING"), dict(aqi=None, aqi_trend=None)])
    st = N.network_stats(s).collect()[0]
    assert st["aqi_spread"] == 40.8 and st["city_count"] == 5
    tc = N.trend_consensus(s).collect()[0]
    assert (tc["rising"], tc["falling"], tc["consensus"]) == (3, 1, "MIXED")


def test_co_moving_pairs_vector(spark):
    rows = [(f"c{i}", T0, i, d) for i, d in enumerate([11, 20, 10, -11])]
    df = spark.createDataFrame(rows, "city_key string, ts timestamp, msg_seq long, co_moving_delta int")
    got = [tuple(r) for r in N.co_moving_pairs(df).collect()]
    assert got == [("c0", "c1", "BOTH_RISING", 11, 20)]


def test_pairs_of_few_cities_are_made_in_many_tasks(spark):
    """Made-up cities that all move together: their pairs are many, though they themselves would fit into one task."""
    movers = spark.range(200).selectExpr("concat('c', id) city_key", "timestamp_seconds(id) ts", "id msg_seq", "20 co_moving_delta")
    tasks = [r["count"] for r in N.co_moving_pairs(movers).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 200 * 199 // 2 and len(tasks) > 8 and max(tasks) < sum(tasks) / 3


def test_report_gate_and_rankings(spark):
    two = snapshot(spark, [{}, {}])
    empty_pairs = spark.createDataFrame([], "city1 string, city2 string, direction string, delta1 int, delta2 int")
    assert N.network_report(two, empty_pairs).count() == 0
    s = snapshot(spark, [dict(city_health_score=50.0, anomaly=True), dict(city_health_score=50.0, anomaly=True),
                         dict(city_health_score=None), dict(city_health_score=90.0, risk_level="SEVERE")])
    r = N.network_report(s, empty_pairs).collect()[0]
    assert [(x["rank"], x["city"]) for x in r["rankings"]] == [(1, "c0"), (2, "c1"), (3, "c3")]
    assert r["regional_event"] and r["anomalous_cities"] == ["c0", "c1"] and r["high_risk_cities"] == ["c3"]
    assert "c0" in r["insight"] and r["correlated_pairs"] == []
    ranks = N.rank_cities(s).orderBy("rank").collect()
    assert [x["city_key"] for x in ranks] == ["c0", "c1", "c3"]
    assert N.top_risk_city(s).collect()[0]["city_key"] == "c0"


def test_dashboard_counts_leave_severe_out(spark):
    s = snapshot(spark, [dict(risk_level="SEVERE"), dict(risk_level="HIGH_RISK"), dict(risk_level="ELEVATED"),
                         dict(city_health_score=None)])
    d = N.dashboard_summary(s).collect()[0]
    assert (d["cities_monitored"], d["high_risk_cities"], d["elevated_cities"], d["average_health_score"]) == (4, 1, 1, 60.0)
    o = N.network_overview(s).collect()[0]
    assert (o["high_risk"], o["avg_score"], o["total_cities"]) == (2, 60, 4)
    assert N.network_overview(s.limit(0)).count() == 0
    assert N.dashboard_summary(s.limit(0)).collect()[0]["cities_monitored"] == 0


def test_compare_cities_rules(spark):
    s = snapshot(spark, [dict(city_health_score=70.0), dict(city_health_score=None), dict(city_health_score=70.0)])
    lists = spark.createDataFrame(
        [(1, "C0, c1,c2,,"), (2, "c0"), (3, None), (4, "a,b,c,d,e,f"), (5, "x, y"), (6, "c2,c2, C1 ")],
        "request_id long, cities string")
    got = C.compare_cities(lists, s).collect()
    by = {}
    for r in got:
        by.setdefault(r["request_id"], []).append(r)
    assert [r["error"] for r in by[2]] == [True] and [r["error"] for r in by[3]] == [True] and by[4][0]["error"]
    assert 5 not in by
    one = sorted(by[1], key=lambda r: r["position"])
    assert [r["city_key"] for r in one] == ["c0", "c1", "c2"]
    assert [r["is_best"] for r in one] == [True, False, False] and [r["is_worst"] for r in one] == [False, True, False]
    six = sorted(by[6], key=lambda r: r["position"])
    assert [r["city_key"] for r in six] == ["c2", "c2", "c1"]


def test_metric_best_worst_ties(spark):
    s = snapshot(spark, [dict(aqi=50, city_health_score=70.0), dict(aqi=50, city_health_score=70.0),
                         dict(aqi=80, city_health_score=None)])
    lists = spark.createDataFrame([(1, "c0,c1,c2,unknown"), (2, "c2")], "request_id long, cities string")
    got = {(r["request_id"], r["metric"]): (r["best_city"], r["worst_city"]) for r in C.metric_best_worst(lists, s).collect()}
    assert got[(1, "aqi")] == ("c0", "c2")
    assert got[(1, "city_health_score")] == ("c1", "c0")
    assert got[(1, "temperature")] == (None, None)
    assert got[(2, "aqi")] == (None, None)
    assert len(got) == 16


def test_comparison_profile_scaling(spark):
    s = snapshot(spark, [dict(aqi=600, wind_speed=5.0)])
    lists = spark.createDataFrame([(1, "c0, nowhere")], "request_id long, cities string")
    got = {(r["city_key"], r["metric"]): (r["raw_value"], r["scaled"]) for r in C.comparison_profile(lists, s).collect()}
    assert got[("c0", "aqi")] == (600.0, 100.0) and got[("c0", "wind_speed")] == (None, 25.0)
    assert got[("nowhere", "pm25")] == (0.0, 0.0)


def test_city_insights_order_and_limit(spark):
    s = snapshot(spark, [dict(city_health_score=10.0, aqi=200, rolling_aqi_average=100.0, aqi_time_change_pct=50.0),
                         dict(city_health_score=90.0, validation_status="UNAVAILABLE")])
    got = {}
    for r in N.city_insights(s).collect():
        got.setdefault(r["city_key"], []).append((r["position"], r["kind"]))
    assert sorted(got["c0"]) == [(1, "deviation"), (2, "trend_gap"), (3, "driver"), (4, "validation"), (5, "change")]
    assert sorted(got["c1"]) == [(1, "deviation"), (2, "driver"), (3, "most_stressed")]


def test_insight_texts_state_their_figures(spark):
    s = snapshot(spark, [dict(city_health_score=10.0, aqi=0, rolling_aqi_average=0.0, aqi_deviation_percent=-12.5),
                         dict(aqi=120, aqi_time_change_pct=50.0, validation_status=None)])
    got = {(r["city_key"], r["kind"]): r["text"] for r in N.city_insights(s).collect()}
    assert "-12.5%" in got["c0", "deviation"] and "AQI" in got["c0", "driver"] and "MATCH" in got["c0", "validation"]
    assert "100.0% apart" in got["c0", "trend_gap"]  # a mean of 0 counts as 1
    assert "16.7%" not in got["c1", "trend_gap"] and "20.0% apart" in got["c1", "trend_gap"]
    assert "+50.0%" in got["c1", "change"] and "10.0 in c0" in got["c1", "most_stressed"]


def test_report_texts(spark):
    base = [dict(city_health_score=float(20 * i), aqi_trend="RISING", co_moving_delta=15) for i in range(1, 5)]
    calm = snapshot(spark, [dict(r, co_moving_delta=None, aqi_trend="STABLE") for r in base])
    busy = snapshot(spark, [dict(r, anomaly=i < 2, risk_level="SEVERE" if i == 3 else "NORMAL") for i, r in enumerate(base)])
    [text] = [r["insight"] for r in N.network_report(busy, N.co_moving_pairs(busy)).collect()]
    for part in ("going up in most of 4 cities", "over 60.0 points", "20.0 in c0", "80.0 in c3", "at once: c0, c1, c3", "worse at the same time in c0 and c1"):
        assert part in text
    [text] = [r["insight"] for r in N.network_report(calm, N.co_moving_pairs(calm)).collect()]
    assert "no common AQI trend" in text and "at once" not in text and "same time" not in text


def test_report_in_parts_shares_the_pairs_and_is_put_together_again(spark):
    """Made-up cities that all move together: no row of the parts holds all their pairs, and nothing is lost."""
    s = snapshot(spark, [dict(city_health_score=float(i)) for i in range(12)])
    movers = s.select("city_key", "ts", "msg_seq", F.lit(20).alias("co_moving_delta"))
    pairs = N.co_moving_pairs(movers)
    whole, parts = N.network_report(s, pairs), N.network_report(s, pairs, parts=5)
    (want,), shares = whole.collect(), parts.collect()
    assert len(want["correlated_pairs"]) == 66 and want["correlated_pairs"] == sorted(want["correlated_pairs"])
    assert 1 < len(shares) <= 5 and max(len(r["correlated_pairs"]) for r in shares) < 66
    assert {r["insight"] for r in shares} == {want["insight"]}
    assert N.whole_report(parts).collect() == [want]
    assert N.whole_report(N.network_report(s.limit(2), pairs, parts=5)).isEmpty()
