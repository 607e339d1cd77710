"""Reports across the pipeline: operational metrics per UTC day, and each payment's way through it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.operators import events, intake, lifecycle, trace
from payrail.sources.tables import read_table


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def operational_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: submissions and their outcome rates, publish latency, relay backlog,
    and payments per lifecycle state (after the transition log) created that day."""
    o = intake.intake_outcomes(_t(spark, base_dir, "payment_requests"), _t(spark, base_dir, "payments"),
                               _t(spark, base_dir, "accounts"))
    day = F.to_date("received_at").alias("day")
    validation = ("route", "invalid_amount", "invalid_currency", "blank_currency", "non_positive_amount",
                  "missing_card_number", "missing_upi_id", "blank_account", "unknown_account",
                  "inactive_account", "invalid_account_status", "unsupported_source", "no_normalizer")
    intake_m = o.groupBy(day).agg(
        F.count(F.lit(1)).alias("submissions"),
        (F.count_if(F.col("outcome") == "accepted") / F.count(F.lit(1))).alias("acceptance_rate"),
        (F.count_if(F.col("reason").isin(*validation)) / F.count(F.lit(1))).alias("validation_failure_rate"),
        (F.count_if(F.col("outcome") == "deduplicated") / F.count(F.lit(1))).alias("dedup_rate"))
    lat = events.publish_latency(_t(spark, base_dir, "topic_records")).select(
        "day", F.col("events").alias("received_events"), F.col("p50_ms").alias("publish_p50_ms"),
        F.col("p99_ms").alias("publish_p99_ms"))
    ob = _t(spark, base_dir, "outbox")
    delay = F.unix_micros("published_at") - F.unix_micros("created_at")
    relay = ob.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("outbox_rows"), F.count_if(F.col("published_at").isNull()).alias("outbox_unpublished"),
        (F.avg(delay) / F.lit(1e6)).alias("relay_mean_delay_s"))
    cur = lifecycle.current_state(_t(spark, base_dir, "transition_commands"), _t(spark, base_dir, "payments"))
    states = ("RECEIVED", "VALIDATED", "AUTHORIZED", "CAPTURED", "SETTLED", "RECONCILED", "FAILED")
    per_state = cur.groupBy(F.to_date("created_at").alias("day")).agg(
        *[F.count_if(F.col("state") == s).alias(f"payments_{s.lower()}") for s in states])
    return (intake_m.join(lat, "day", "full").join(relay, "day", "full").join(per_state, "day", "full"))


def payment_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every booked payment with the stages that should have happened but didn't."""
    return trace.payment_trace(*[_t(spark, base_dir, name) for name in (
        "payments", "topic_records", "ledger_entries", "fraud_scores", "settlement_batches")])
