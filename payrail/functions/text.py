"""Text helpers: white-space trimming, blank tests and null-as-empty reads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: spaces, tabs, newlines, carriage returns, form feeds.
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(col: Column) -> Column:
    """Trim all white space at both ends (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_blank(col: Column) -> Column:
    """True for null, '' and text made only of white space."""
    return F.coalesce(strip_space(col) == F.lit(""), F.lit(True))


def or_empty(col: Column) -> Column:
    """Read a missing text value as ''."""
    return F.coalesce(col, F.lit(""))


def map_text(map_col: Column, key: str) -> Column:
    """Value of ``key`` in a string map, null when the map or the key is missing."""
    return F.try_element_at(map_col, F.lit(key))
