"""Deterministic identifiers.

Ids are UUID-shaped SHA-256 digests of a type tag and the natural key, so a rerun
of any job produces the same ids and no coordination is needed between tasks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_from(tag: str, *cols: Column) -> Column:
    """UUID-shaped text (8-4-4-4-12 hex) derived from ``tag`` and the key columns."""
    parts = [F.lit(tag)] + [F.coalesce(c.cast("string"), F.lit("\u0000")) for c in cols]
    h = F.sha2(F.concat_ws("|", *parts), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12))
