"""Every payment's way through the pipeline, and the stages it should have passed but didn't."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrail.operators.events import good_events
from payrail.operators.ordered import ordered_scan

POSTED_STATES = ("CAPTURED", "SETTLED", "RECONCILED")
BATCHED_STATES = ("SETTLED", "RECONCILED")


def inside_a_window(payments: DataFrame, batches: DataFrame) -> DataFrame:
    """The payment_ids created inside any batch window of their account and currency.

    Windows and payments are read in time order. A payment lies in a window if the latest end
    among the windows that started by then is still to come, so windows may have any length
    and overlap, and no payment meets them one by one.
    """
    key = ["account_id", "currency"]
    starts = batches.select(*key, F.unix_micros("window_start").alias("t"), F.lit(0).alias("kind"),
                            F.lit(None).cast("string").alias("payment_id"), F.unix_micros("window_end").alias("end"))
    points = payments.select(*key, F.unix_micros("created_at").alias("t"), F.lit(1).alias("kind"), "payment_id",
                             F.lit(None).cast("bigint").alias("end"))
    scanned = ordered_scan(starts.unionByName(points), key, ["t", "kind", "payment_id"], position=None, maxima={"open_until": "end"})
    return scanned.where((F.col("kind") == 1) & (F.col("open_until") > F.col("t"))).select("payment_id")


def payment_trace(payments: DataFrame, records: DataFrame, entries: DataFrame, scores: DataFrame,
                  batches: DataFrame) -> DataFrame:
    """One row per payment: its first publication, its ledger legs and its gaps.

    Every other table is reduced to one row per payment before the join, so redelivered
    events, repeated scores and overlapping windows change nothing.
    """
    published = good_events(records).groupBy("payment_id").agg(F.min("published_at").alias("published_at"))
    legs = entries.groupBy("payment_id").agg(
        (F.max((F.col("direction") == "DEBIT").cast("int")) + F.max((F.col("direction") == "CREDIT").cast("int"))).alias("_legs"))
    scored = scores.select("payment_id").distinct().withColumn("_scored", F.lit(True))
    batched = inside_a_window(payments.where(F.col("state").isin(*BATCHED_STATES)), batches).withColumn("_batched", F.lit(True))
    joined = payments.select("payment_id", "state")
    for stage in (published, legs, scored, batched):
        joined = joined.join(stage, "payment_id", "left")
    n_legs = F.coalesce("_legs", F.lit(0))
    gaps = F.array_compact(F.array(
        F.when(F.col("published_at").isNull(), F.lit("not_published")),
        F.when(F.col("state").isin(*POSTED_STATES) & (n_legs < 2), F.lit("not_posted")),
        F.when(F.col("_scored").isNull(), F.lit("not_scored")),
        F.when(F.col("state").isin(*BATCHED_STATES) & F.col("_batched").isNull(), F.lit("not_batched"))))
    return joined.select("payment_id", "state", "published_at", n_legs.alias("legs"), gaps.alias("gaps"))
