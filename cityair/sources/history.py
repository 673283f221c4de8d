"""Daily history: scan CSV files, resolve header aliases, type and validate rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityair.functions.text import is_blank

# Output column and the header names that may carry it, in order of preference.
HISTORY_ALIASES = {
    "city": ["city", "location"],
    "obs_date": ["date", "obs_date"],
    "aqi": ["aqi"],
    "pm25": ["pm2.5", "pm2_5", "pm25"],
    "pm10": ["pm10"],
    "temperature": ["temperature", "temp"],
    "humidity": ["humidity"],
}
# The same aliases as column names of the landed cell table.
LANDED_ALIASES = {
    "city": ["city", "location"],
    "obs_date": ["obs_date"],
    "aqi": ["aqi"],
    "pm25": ["pm2_5", "pm25"],
    "pm10": ["pm10"],
    "temperature": ["temperature", "temp"],
    "humidity": ["humidity"],
}
HISTORY_COLUMNS = ["file_name", "city", "obs_date", "aqi", "pm25", "pm10", "temperature", "humidity"]

DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)$"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def _resolve(df: DataFrame, aliases: dict[str, list[str]]) -> DataFrame:
    present = {c.lower(): c for c in df.columns}
    cols = [F.col(present["file_name"]).alias("file_name")] if "file_name" in present else [
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name")]
    for out, names in aliases.items():
        found = [F.col(f"`{present[n]}`") for n in names if n in present]
        cols.append((F.coalesce(*found) if found else F.lit(None)).cast("string").alias(out))
    return df.select(*cols)


def resolve_history_cells(cells: DataFrame) -> DataFrame:
    """Landed history cells (one row per data line, text cells) with aliases resolved.

    Rows are neither dropped nor typed; repeated lines stay repeated.
    """
    return _resolve(cells, LANDED_ALIASES)


def read_history_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Scan headered history CSV files as text cells, matching header names ignoring case.

    Files may differ in their headers, so files are grouped by header and each group is
    read with its own header; a missing path raises an error.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        header = tuple(c.strip().lower() for c in spark.read.option("header", True).csv(path).columns)
        groups.setdefault(header, []).append(path)
    parts = []
    for header, group in groups.items():
        df = spark.read.option("header", True).option("inferSchema", False).csv(group)
        df = df.toDF(*[h for h in header])
        df = df.withColumn("file_name", F.element_at(F.split(F.input_file_name(), "/"), -1))
        parts.append(_resolve(df, HISTORY_ALIASES))
    return reduce(DataFrame.unionByName, parts)


def _number(cell: Column) -> Column:
    text = F.trim(cell)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def _date(cell: Column) -> Column:
    text = F.trim(cell)
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def clean_history(resolved: DataFrame) -> DataFrame:
    """Typed history rows usable for baselines; no deduplication.

    Cells are trimmed; blank, NA and non-numeric text become null. A row needs a city,
    a real yyyy-MM-dd date, and AQI, PM2.5 and PM10 all non-negative.
    """
    typed = resolved.select(
        "file_name",
        F.trim(F.col("city")).alias("city"),
        _date(F.col("obs_date")).alias("obs_date"),
        *[_number(F.col(c)).alias(c) for c in ("aqi", "pm25", "pm10", "temperature", "humidity")],
    )
    keep = (~is_blank(F.col("city"))) & F.col("obs_date").isNotNull()
    for c in ("aqi", "pm25", "pm10"):
        keep = keep & (F.col(c) >= F.lit(0.0))
    return typed.filter(keep)
