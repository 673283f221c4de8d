"""Ordered per-key windows that stay balanced when one key is very large.

Rules such as "the mean of a city's last ten readings" are row-frame windows over all
readings of a city. Partitioning a window by city alone puts every reading of a busy
city into one task. Here each city's readings are cut into time buckets and the window
is partitioned by (city, bucket); each bucket also receives copies of the last
`lookback` readings before it ("halo" rows), so frames reaching back across a bucket
edge see exactly the rows they would see in one long partition. Halo rows are found
from a small table of bucket tails (at most `lookback` rows per bucket), never from
the full data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityair.sinks.scratch import save_table

BUCKET = "_bucket"
HALO = "_halo"
# Per-key bucket length in microseconds, when buckets are sized per key.
BUCKET_US = "bucket_us"
DAY_US = 86_400_000_000


def bucket_of(ts: Column, bucket_seconds) -> Column:
    """Bucket index of a timestamp; `bucket_seconds` is an int or a column of microseconds (BUCKET_US)."""
    width = bucket_seconds if isinstance(bucket_seconds, Column) else F.lit(bucket_seconds * 1_000_000)
    return F.floor(F.unix_micros(ts) / width).cast("bigint")


def bucket_sizes(source: DataFrame, key: str, ts: str, rows_per_bucket: int, max_seconds: int) -> DataFrame:
    """One row per key with BUCKET_US: a bucket length that splits the key's busiest day into
    buckets of about `rows_per_bucket` rows (at most `max_seconds`, at least a second).

    `source` only estimates each key's density: any frame with the key and a time column
    will do (for example the raw message keys and arrival times, which need no decoding).
    A partial-plus-final aggregate; the result is key-sized.
    """
    per_day = source.groupBy(key, F.floor(F.unix_micros(F.col(ts)) / F.lit(DAY_US)).alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"))
    peak = per_day.groupBy(key).agg(F.max("_n").alias("_peak"))
    width = F.least(F.lit(max_seconds * 1_000_000),
                    F.greatest(F.lit(1_000_000), F.floor(F.lit(DAY_US * rows_per_bucket) / F.col("_peak"))))
    return peak.select(key, width.cast("bigint").alias(BUCKET_US))


def size_buckets(df: DataFrame, key: str, sizes: DataFrame, max_seconds: int) -> DataFrame:
    """Attach BUCKET_US to every row from a key-sized table, stored so that the planner knows its size.

    Keys missing from the table get `max_seconds`, so the length is always a function of
    the key alone, which is all the windows need to be exact.
    """
    joined = df.join(save_table(sizes.select(key, BUCKET_US), "bucket-sizes"), key, "left")
    return joined.withColumn(BUCKET_US, F.coalesce(F.col(BUCKET_US), F.lit(max_seconds * 1_000_000)))


def with_halo(df: DataFrame, key: str, order: list[str], ts: str, lookback: int,
              bucket_seconds, carry: list[str]) -> DataFrame:
    """Rows of `df` tagged with a bucket, plus halo copies of `carry` columns.

    After this, a window partitioned by (key, BUCKET) and ordered by `order` sees, for
    every real row, the same `lookback` preceding rows as a window partitioned by key
    alone. Filter out rows with HALO true after computing window columns. The first
    column of `order` must be `ts` (the bucket is monotone in it). `bucket_seconds` is a
    fixed length, or the BUCKET_US column (microseconds, constant per key).
    """
    rows = df.withColumn(BUCKET, bucket_of(F.col(ts), bucket_seconds)).withColumn(HALO, F.lit(False))
    if lookback <= 0:
        return rows
    # One shuffle of the rows by (key, bucket); the tail ranking and the final window both
    # reuse it, so the input is read and exchanged once.
    rows = rows.repartition(key, BUCKET)
    keep = list(dict.fromkeys([*order, *carry]))
    newest_first = Window.partitionBy(key, BUCKET).orderBy(*[F.col(c).desc() for c in order])
    tails = (
        rows.select(key, BUCKET, *keep)
        .withColumn("_rn", F.row_number().over(newest_first))
        .filter(F.col("_rn") <= lookback)
    )
    by_key = Window.partitionBy(key).orderBy(*order)
    tails = (
        tails.withColumn("_before", F.collect_list(F.struct(*keep)).over(by_key.rowsBetween(-lookback, -1)))
        .withColumn("_first", F.coalesce(F.lag(BUCKET, 1).over(by_key) != F.col(BUCKET), F.lit(True)))
    )
    # The earliest tail row of each bucket carries the rows just before the bucket.
    halo = (
        tails.filter(F.col("_first"))
        .select(key, BUCKET, F.explode("_before").alias("_h"))
        .select(key, BUCKET, *[F.col(f"_h.{c}").alias(c) for c in keep])
        .withColumn(HALO, F.lit(True))
        .repartition(key, BUCKET)
    )
    return rows.unionByName(halo, allowMissingColumns=True)


def keyed_window(key: str, order: list[str]) -> Window:
    return Window.partitionBy(key, BUCKET).orderBy(*order)


def drop_halo(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(HALO)).drop(HALO, BUCKET)
