"""Rebuild transactions that a restored backup lacks from the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrail.functions.masking import mask_card_in_map
from payrail.operators.events import first_good_events
from payrail.operators.ordered import first_per_key
from payrail.operators.trace import inside_a_window


def lost_transactions(stored: DataFrame, records: DataFrame) -> DataFrame:
    """The first good event of each payment that ``stored`` lacks."""
    lost = first_good_events(records).join(stored.select("payment_id"), "payment_id", "left_anti")
    return lost.withColumn("created_at", F.coalesce("created_at", "published_at"))


def with_free_keys(lost: DataFrame, stored: DataFrame) -> DataFrame:
    """Per idempotency key that ``stored`` doesn't hold, the payment whose event came first."""
    free = lost.where("idempotency_key <> ''").join(stored.select("idempotency_key"), "idempotency_key", "left_anti")
    return first_per_key(free, ["idempotency_key"], ["seq"])


def restored_transactions(found: DataFrame, entries: DataFrame, batches: DataFrame) -> DataFrame:
    """Transactions as far along as ledger and settlement batches show, so that none is paid out twice."""
    posted = entries.groupBy("payment_id").agg(
        (F.max(F.col("direction") == "DEBIT") & F.max(F.col("direction") == "CREDIT")).alias("_posted"))
    settled = inside_a_window(found, batches).withColumn("_settled", F.lit(True))
    state = F.when(~F.coalesce("_posted", F.lit(False)), F.lit("VALIDATED")).when(
        F.col("_settled"), F.lit("SETTLED")).otherwise(F.lit("CAPTURED"))
    return found.join(posted, "payment_id", "left").join(settled, "payment_id", "left").select(
        "payment_id", "idempotency_key", "source", "external_txn_id", "account_id", "amount_minor", "currency",
        state.alias("state"), mask_card_in_map(F.col("metadata")).alias("metadata"), "created_at")
