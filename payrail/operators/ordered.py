"""Skew-safe ordered scans within a key.

Several jobs need order-dependent values inside a key: a record's position
among its account's records, the previous payment's time, the latest claim
before a request. A window partitioned by the key would send every row of a
hot key (a marketplace account can carry a large share of all rows) to one
task. Instead the rows are range-partitioned on (key, order) into segments,
so a hot key spreads over many consecutive segments of bounded size. Values
are computed inside each (segment, key) group, and a per-(segment, key)
summary, at most one row per segment and key, carries positions and the last
values across segment borders.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT = "_seg"


def segment(df: DataFrame, keys: Sequence[str], order: Sequence[str],
            segments: int | None = None) -> DataFrame:
    """Range-partition rows on (keys, order) and tag each with its segment id."""
    if SEGMENT in df.columns:
        return df
    n = segments or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + [F.col(o).asc_nulls_first() for o in order]
    # Segment ids come from the physical partition, so they are fixed once by a
    # reliable checkpoint: every later branch (and any recomputation after a lost
    # executor) sees the same segments.
    return df.repartitionByRange(n, *sort_cols).withColumn(SEGMENT, F.spark_partition_id()).checkpoint()


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 fills: Mapping[str, tuple[str, bool]] | None = None,
                 position: str | None = "position",
                 segments: int | None = None, maxima: Mapping[str, str] | None = None,
                 sums: Mapping[str, str] | None = None) -> DataFrame:
    """Add order-dependent columns within each key, without a per-key window.

    ``order`` must order the rows of a key totally. ``position`` names the 1-based
    rank of the row within its key. Each ``fills`` entry ``name: (column, inclusive)``
    adds ``name``, the last non-null value of ``column`` among the key's rows up to
    and including the current row (inclusive) or strictly before it (exclusive). Each
    ``maxima`` entry ``name: column`` adds the largest value up to and including the row, each
    ``sums`` entry the sum of a column without nulls.
    Null key values form their own group. The result keeps the segment column so a
    following scan on the same keys and order reuses the partitioning.
    """
    fills, maxima, sums = dict(fills or {}), dict(maxima or {}), dict(sums or {})
    seg = segment(df, keys, order, segments)
    ordering = [F.col(o).asc_nulls_first() for o in order]
    local = Window.partitionBy(SEGMENT, *keys).orderBy(*ordering)
    cols = []
    if position:
        cols.append(F.row_number().over(local).alias("_lpos"))
    for name, (src, inclusive) in fills.items():
        frame = local.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        cols.append(F.last(F.col(src), ignorenulls=True).over(frame).alias(f"_lf_{name}"))
    up_to_here = local.rowsBetween(Window.unboundedPreceding, 0)
    cols += [F.max(src).over(up_to_here).alias(f"_lm_{name}") for name, src in maxima.items()]
    cols += [F.sum(src).over(up_to_here).alias(f"_lt_{name}") for name, src in sums.items()]
    scanned = seg.select("*", *cols)

    order_struct = F.struct(*[F.col(o) for o in order])
    key_alias = {k: f"_k{i}" for i, k in enumerate(keys)}
    aggs = [F.count(F.lit(1)).alias("_cnt")]
    for name, (src, _) in fills.items():
        aggs.append(F.max_by(F.col(src), F.when(F.col(src).isNotNull(), order_struct)).alias(f"_sl_{name}"))
    aggs += [F.max(src).alias(f"_sm_{name}") for name, src in maxima.items()]
    aggs += [F.sum(src).alias(f"_st_{name}") for name, src in sums.items()]
    summary = seg.groupBy(SEGMENT, *keys).agg(*aggs)
    across = Window.partitionBy(*keys).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.coalesce(F.sum("_cnt").over(across), F.lit(0)).alias("_off")]
    for name in fills:
        carried.append(F.last(f"_sl_{name}", ignorenulls=True).over(across).alias(f"_cf_{name}"))
    carried += [F.max(f"_sm_{name}").over(across).alias(f"_cm_{name}") for name in maxima]
    carried += [F.coalesce(F.sum(f"_st_{name}").over(across), F.lit(0)).alias(f"_ct_{name}") for name in sums]
    summary = summary.select(
        F.col(SEGMENT).alias("_sseg"), *[F.col(k).alias(a) for k, a in key_alias.items()], *carried)

    cond = [scanned[SEGMENT] == summary["_sseg"]] + [
        scanned[k].eqNullSafe(summary[a]) for k, a in key_alias.items()]
    joined = scanned.join(summary, cond, "inner")
    out = [F.col(c) for c in df.columns if c != SEGMENT] + [F.col(SEGMENT)]
    if position:
        out.append((F.col("_off") + F.col("_lpos")).alias(position))
    for name in fills:
        out.append(F.coalesce(F.col(f"_lf_{name}"), F.col(f"_cf_{name}")).alias(name))
    out += [F.greatest(f"_lm_{name}", f"_cm_{name}").alias(name) for name in maxima]
    out += [(F.col(f"_lt_{name}") + F.col(f"_ct_{name}")).alias(name) for name in sums]
    return joined.select(*out)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The first row of each key by ``order``, as a partial-then-final aggregate.

    ``min_by(row, order)`` combines map-side, so a hot key costs one row per task
    before the shuffle instead of all of its rows.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    return (df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in rest]), ordering).alias("_first"))
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest]))
