"""Samples of bounded size on which models are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 1 << 40


def sampled_ids(rows: DataFrame, id_column: str, size: int) -> DataFrame:
    """About `size` distinct ids, or all if there are fewer, chosen by their hash alone; never over twice as many."""
    ids = rows.select(id_column).where(F.col(id_column).isNotNull()).distinct()
    share = min(PARTS, PARTS * size // max(1, ids.count()))
    return ids.where(F.pmod(F.xxhash64(id_column), F.lit(PARTS)) < share).limit(2 * size)
