"""City name normalisation.

The key of a city is its name with surrounding white space removed and lower-cased.
History files carry looser spellings, so their key also drops a ", Region" suffix and
collapses inner white space. The display name capitalises each word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names whose display spelling is fixed rather than derived by capitalising words.
DISPLAY_EXCEPTIONS = ["NCR", "Bengaluru", "Bangalore"]


def _null_if_empty(col: Column) -> Column:
    return F.when(col != F.lit(""), col)


def city_key(city: Column) -> Column:
    """Trim white space (spaces, tabs, line breaks) at both ends and lower-case; null if empty."""
    stripped = F.regexp_replace(city, r"^\s+|\s+$", "")
    return _null_if_empty(F.lower(stripped))


def history_city_key(city: Column) -> Column:
    """Text before the first comma, white space runs collapsed, trimmed, lower-cased."""
    base = F.substring_index(city, ",", 1)
    collapsed = F.regexp_replace(base, r"\s+", " ")
    stripped = F.regexp_replace(collapsed, r"^ +| +$", "")
    return _null_if_empty(F.lower(stripped))


def display_name(key: Column) -> Column:
    """Capitalise each word of a key; fixed spellings win; an empty key shows as Unknown."""
    col = F.when(key.isNull(), F.lit("Unknown")).otherwise(F.initcap(key))
    for spelling in DISPLAY_EXCEPTIONS:
        col = F.when(key == F.lit(spelling.lower()), F.lit(spelling)).otherwise(col)
    return col


def is_blank(col: Column) -> Column:
    """True when the text is null or has nothing but white space."""
    return col.isNull() | (F.regexp_replace(col, r"\s+", "") == F.lit(""))
