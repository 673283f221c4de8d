"""Each job with reference SQL equals that SQL run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from cityair.plans import jobs
from cityair.plans.reference_sql import REFERENCE_SQL

TABLES = ["raw_city_data", "city_day", "weather_responses", "pollution_responses", "secondary_responses",
          "city_registry", "compare_requests", "compare_lists", "user_points", "search_terms"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6) + 0.0 if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows(values):
    return sorted((tuple(norm(v) for v in r) for r in values), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_equals_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, path)
    con = duck(path)
    rel = con.sql(REFERENCE_SQL[name])
    assert [c.lower() for c in rel.columns] == df.columns
    got, want = rows(df.collect()), rows(rel.fetchall())
    assert len(got) == len(want)
    assert got == want
