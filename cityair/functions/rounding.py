"""Rounding rules.

Two conventions appear in the product. Baselines, comparisons and dashboard figures
round half away from zero on the positive side (floor(x * 10^d + 0.5) / 10^d).
Reading statistics round half to even. Both are plain column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(col: Column, digits: int) -> Column:
    """floor(x * 10^d + 0.5) / 10^d; null stays null."""
    scale = float(10**digits)
    return F.floor(col * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def half_even(col: Column, digits: int) -> Column:
    """Round to `digits` decimals with ties to even; negative zero becomes zero."""
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def half_up_decimal(col: Column, digits: int) -> Column:
    """Exact half-up rounding of a decimal column, returned as double."""
    return F.round(col, digits).cast("double")
