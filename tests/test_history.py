"""History cleaning, city keys and baselines."""


from cityair.operators.baselines import baseline_lookup, city_baselines, compare_to_baseline, normalize_cities
from cityair.plans import jobs
from cityair.sources.history import clean_history, read_history_csv, resolve_history_cells

CELLS = "file_name string, city string, location string, obs_date string, aqi string, pm2_5 string, pm25 string, pm10 string, temperature string, temp string, humidity string"

# Ten daily rows of one city from the product's sample history file.
CITY_ROWS = [
    ("145", "61.2", "89.5", "28.5", "65"), ("152", "65.8", "92.3", "27.8", "62"),
    ("138", "58.4", "85.2", "29.1", "68"), ("155", "68.5", "95.1", "26.9", "70"),
    ("142", "59.7", "87.3", "30.2", "64"), ("148", "62.1", "88.9", "28.3", "66"),
    ("151", "64.2", "91.5", "27.5", "65"), ("140", "57.3", "84.1", "31.0", "63"),
    ("147", "61.5", "89.2", "29.8", "67"), ("150", "63.8", "90.7", "28.1", "64"),
]


def test_baseline_means_are_exact_and_half_up(spark):
    rows = [("a.csv", "Mumbai", None, f"2024-01-{i + 1:02d}", a, p, None, p10, t, None, h)
            for i, (a, p, p10, t, h) in enumerate(CITY_ROWS)]
    b = city_baselines(clean_history(resolve_history_cells(spark.createDataFrame(rows, CELLS)))).collect()[0]
    assert b["city"] == "Mumbai" and b["city_key"] == "mumbai"
    assert (b["average_aqi"], b["min_aqi"], b["max_aqi"], b["record_count"]) == (146.8, 138.0, 155.0, 10)
    assert b["average_pm25"] == 62.3  # exact mean 62.25 rounds up
    assert b["average_pm10"] == 89.4
    assert b["temperature_average"] == 28.7
    assert b["humidity_average"] == 65.4


def test_means_include_very_large_values(spark):
    rows = [("a.csv", "X", None, "2024-01-01", aqi, "1", None, "2", None, None, None) for aqi in ("1" + "0" * 30, "3" + "0" * 30)]
    b = city_baselines(clean_history(resolve_history_cells(spark.createDataFrame(rows, CELLS)))).collect()[0]
    assert (b["average_aqi"], b["average_pm25"], b["record_count"]) == (2e30, 1.0, 2)


def test_dirty_cells_are_dropped_or_nulled(spark):
    rows = [
        ("f.csv", "A", None, "2024-01-01", "NA", "1", None, "1", None, None, None),
        ("f.csv", "A", None, "2024-01-01", " ", "1", None, "1", None, None, None),
        ("f.csv", "A", None, "2024-01-01", "x", "1", None, "1", None, None, None),
        ("f.csv", "A", None, "2024-01-01", "-1", "1", None, "1", None, None, None),
        ("f.csv", "A", None, "2024-01-01", "NaN", "1", None, "1", None, None, None),
        ("f.csv", "A", None, "01/02/2024", "10", "1", None, "1", None, None, None),
        ("f.csv", "A", None, "2024-04-31", "10", "1", None, "1", None, None, None),
        ("f.csv", "  ", None, "2024-01-01", "10", "1", None, "1", None, None, None),
        ("g.csv", None, " B ", " 2024-01-02 ", " 10.0 ", None, "2", "3", None, "na", "NA"),
        ("g.csv", None, " B ", " 2024-01-02 ", " 10.0 ", None, "2", "3", None, "na", "NA"),
    ]
    out = clean_history(resolve_history_cells(spark.createDataFrame(rows, CELLS))).collect()
    assert len(out) == 2  # the repeated line stays repeated
    r = out[0]
    assert (r["city"], str(r["obs_date"]), r["aqi"], r["pm25"], r["temperature"], r["humidity"]) == (
        "B", "2024-01-02", 10.0, 2.0, None, None)


def test_normalized_keys_and_display_names(spark):
    rows = [("f", c, None, None, None, None, None, None, None, None, None)
            for c in (" New   Delhi, India", "ncr", "NCR", "Zürich", ", Nowhere", "bengaluru")]
    got = {r["raw_city"]: (r["city_key"], r["display_name"])
           for r in normalize_cities(resolve_history_cells(spark.createDataFrame(rows, CELLS))).collect()}
    assert got[" New   Delhi, India"] == ("new delhi", "New Delhi")
    assert got["ncr"] == ("ncr", "NCR") and got["NCR"] == ("ncr", "NCR")
    assert got["Zürich"] == ("zürich", "Zürich")
    assert got[", Nowhere"] == (None, "Unknown")
    assert got["bengaluru"] == ("bengaluru", "Bengaluru")


def test_compare_to_baseline_classes(spark):
    base = spark.createDataFrame([("x", 100.0, 50.0, 80.0), ("z", 0.0, 1.0, 1.0)],
                                 "city_key string, average_aqi double, average_pm25 double, average_pm10 double")
    req = spark.createDataFrame(
        [(1, " X ", 120.0, 1.0, 1.0), (2, "x", 150.0, 1.0, 1.0), (3, "x", 151.0, 1.0, 1.0), (4, "x", 40.0, 1.0, 1.0),
         (5, "y", 100.0, 1.0, 1.0), (6, " ", 1.0, 1.0, 1.0), (7, "x", None, 1.0, 1.0), (8, "z", 10.0, 1.0, 1.0)],
        "request_id long, city string, current_aqi double, current_pm25 double, current_pm10 double")
    got = {r["request_id"]: r for r in compare_to_baseline(req, base).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 8]
    assert [got[i]["risk_level"] for i in (1, 2, 3, 4, 5, 8)] == ["NORMAL", "ELEVATED", "HIGH_RISK", "HIGH_RISK", "UNKNOWN", "NORMAL"]
    assert got[4]["aqi_deviation_percent"] == -60.0 and got[8]["aqi_deviation_percent"] == 0.0
    assert got[5]["current_aqi"] is None and got[5]["baseline_aqi"] is None
    assert got[1]["city"] == " X "


def test_baseline_lookup_collapses_spellings(spark):
    base = spark.createDataFrame([("x", "X", 1.0, 1.0, 1.0, 1.0, 1.0, 3)],
                                 "city_key string, city string, average_aqi double, average_pm25 double, average_pm10 double, min_aqi double, max_aqi double, record_count long")
    req = spark.createDataFrame([(1, "X"), (2, " x "), (3, "q"), (4, None), (5, "  ")], "request_id long, city string")
    got = {r["request_key"]: r["has_baseline"] for r in baseline_lookup(req, base).collect()}
    assert got == {"x": True, "q": False}


def test_csv_reader_matches_headers_ignoring_case(spark, tmp_path):
    (tmp_path / "one.csv").write_text("City,Date,AQI,PM2.5,PM10,Temperature,Humidity\nA,2024-01-01,10,1,2,3,4\n")
    (tmp_path / "two.csv").write_text("location,DATE,aqi,pm25,pm10,temp,humidity\nB,2024-01-02,20,5,6,7,8\n")
    df = read_history_csv(spark, [str(tmp_path / "one.csv"), str(tmp_path / "two.csv")])
    got = sorted(tuple(r) for r in df.select("file_name", "city", "obs_date", "pm25", "temperature").collect())
    assert got == [("one.csv", "A", "2024-01-01", "1", "3"), ("two.csv", "B", "2024-01-02", "5", "7")]


def test_missing_history_path_is_an_error(spark, tmp_path):
    import pytest

    with pytest.raises(Exception):
        read_history_csv(spark, [str(tmp_path / "absent.csv")])


def test_baselines_from_a_folder_of_csv_files(spark, tmp_path):
    (tmp_path / "one.csv").write_text("City,Date,AQI,PM2.5,PM10\nOslo,2026-01-01,40,4,8\n")
    (tmp_path / "two.csv").write_text("date,location,pm25,aqi,pm10\n2026-01-02,\"oslo, Norway\",6,NA,9\n2026-01-03,OSLO,6,61,9\n")
    (tmp_path / "notes.txt").write_text("not a history file")
    [row] = jobs.baselines_from_csv(spark, str(tmp_path)).collect()
    assert (row["city_key"], row["average_aqi"], row["average_pm25"], row["record_count"]) == ("oslo", 50.5, 5.0, 2)
