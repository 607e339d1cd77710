"""Lifecycle jobs: transition checks, compare-and-set application, audit, state and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from payrail import schemas
from payrail.functions.masking import card_last4, mask_card_in_map
from payrail.functions.text import map_text
from payrail.operators import lifecycle
from payrail.sources import store
from payrail.sources.tables import read_table

# What the log of applied state changes holds.
CHANGE = StructType([f for f in schemas.TRANSITION_COMMANDS if f.name != "command_at"]
                    + [StructField("created_at", TimestampType())])


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def check_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.check_transitions(_t(spark, base_dir, "transition_commands"))


CHECK_TRANSITIONS_SQL = """
SELECT seq,
       coalesce(from_state || '>' || to_state IN (
         'RECEIVED>VALIDATED', 'RECEIVED>FAILED', 'VALIDATED>AUTHORIZED', 'VALIDATED>CAPTURED',
         'VALIDATED>FAILED', 'AUTHORIZED>CAPTURED', 'AUTHORIZED>FAILED', 'CAPTURED>SETTLED',
         'CAPTURED>FAILED', 'SETTLED>RECONCILED'), false) AS legal,
       CASE WHEN coalesce(from_state || '>' || to_state IN (
         'RECEIVED>VALIDATED', 'RECEIVED>FAILED', 'VALIDATED>AUTHORIZED', 'VALIDATED>CAPTURED',
         'VALIDATED>FAILED', 'AUTHORIZED>CAPTURED', 'AUTHORIZED>FAILED', 'CAPTURED>SETTLED',
         'CAPTURED>FAILED', 'SETTLED>RECONCILED'), false) THEN NULL
            ELSE 'illegal state transition: ' || coalesce(from_state, '') || ' -> ' || coalesce(to_state, '') END AS error
FROM transition_commands
"""


def apply_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    a = lifecycle.apply_transitions(_t(spark, base_dir, "transition_commands"), _t(spark, base_dir, "payments"))
    return a.select("seq", "payment_id", "outcome", "state_after")


def transition_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.transition_audit(_t(spark, base_dir, "transition_commands"), _t(spark, base_dir, "payments"))


def current_payment_state(spark: SparkSession, base_dir: str) -> DataFrame:
    c = lifecycle.current_state(_t(spark, base_dir, "transition_commands"), _t(spark, base_dir, "payments"))
    return c.select("payment_id", "state", "updated_at", "applied_count")


def state_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifecycle.state_counts(_t(spark, base_dir, "transition_commands"), _t(spark, base_dir, "payments"))


def lookup_by_payment_id(spark: SparkSession, base_dir: str) -> DataFrame:
    ids = _t(spark, base_dir, "transition_commands").where(F.col("payment_id").isNotNull()).select("payment_id").distinct()
    return lifecycle.lookup_payments(ids, _t(spark, base_dir, "payments"), "payment_id", [
        "payment_id", "idempotency_key", "account_id", "amount_minor", "currency", "state", "created_at", "updated_at"])


LOOKUP_BY_PAYMENT_ID_SQL = """
SELECT l.payment_id, p.payment_id IS NOT NULL AS found, p.idempotency_key, p.account_id, p.amount_minor,
       p.currency, p.state, p.created_at, p.updated_at
FROM (SELECT DISTINCT payment_id FROM transition_commands WHERE payment_id IS NOT NULL) l
LEFT JOIN payments p ON l.payment_id = p.payment_id
"""


def lookup_by_idempotency_key(spark: SparkSession, base_dir: str) -> DataFrame:
    keys = (_t(spark, base_dir, "payment_requests").where(F.coalesce(F.col("idempotency_key"), F.lit("")) != "")
            .select("idempotency_key").distinct())
    return lifecycle.lookup_payments(keys, _t(spark, base_dir, "payments"), "idempotency_key", [
        "idempotency_key", "payment_id", "account_id", "amount_minor", "currency", "state"])


LOOKUP_BY_IDEMPOTENCY_KEY_SQL = """
SELECT l.idempotency_key, p.payment_id IS NOT NULL AS found, p.payment_id, p.account_id, p.amount_minor,
       p.currency, p.state
FROM (SELECT DISTINCT idempotency_key FROM payment_requests WHERE coalesce(idempotency_key, '') <> '') l
LEFT JOIN payments p ON l.idempotency_key = p.idempotency_key
"""


def payment_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status answers by payment id and by idempotency key, as two equi-joins (no OR join)."""
    payments = _t(spark, base_dir, "payments")
    by_id = lookup_by_payment_id(spark, base_dir).select(
        F.lit("payment_id").alias("lookup_by"), F.col("payment_id").alias("lookup_value"), "found",
        F.when(F.col("found"), F.col("payment_id")).alias("payment_id"), "state", "updated_at")
    keys = (_t(spark, base_dir, "payment_requests").where(F.coalesce(F.col("idempotency_key"), F.lit("")) != "")
            .select("idempotency_key").distinct())
    by_key = lifecycle.lookup_payments(keys, payments, "idempotency_key",
                                       ["idempotency_key", "payment_id", "state", "updated_at"]).select(
        F.lit("idempotency_key").alias("lookup_by"), F.col("idempotency_key").alias("lookup_value"), "found",
        "payment_id", "state", "updated_at")
    return by_id.unionByName(by_key)


PAYMENT_STATUS_SQL = """
SELECT 'payment_id' AS lookup_by, l.v AS lookup_value, p.payment_id IS NOT NULL AS found,
       p.payment_id, p.state, p.updated_at
FROM (SELECT DISTINCT payment_id AS v FROM transition_commands WHERE payment_id IS NOT NULL) l
LEFT JOIN payments p ON l.v = p.payment_id
UNION ALL
SELECT 'idempotency_key', l.v, p.payment_id IS NOT NULL, p.payment_id, p.state, p.updated_at
FROM (SELECT DISTINCT idempotency_key AS v FROM payment_requests WHERE coalesce(idempotency_key, '') <> '') l
LEFT JOIN payments p ON l.v = p.idempotency_key
"""


def mask_card_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _t(spark, base_dir, "payments")
    return p.select("payment_id", card_last4(map_text(F.col("metadata"), "card_number")).alias("card_last4"),
                    mask_card_in_map(F.col("metadata")).alias("metadata"))


def mask_card_numbers_rewrite(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write the payments table with masked card numbers to a new location (replacing the unmasked copy)."""
    p = _t(spark, base_dir, "payments")
    p.withColumn("metadata", mask_card_in_map(F.col("metadata"))).write.mode("errorifexists").parquet(out_path)


def apply_transitions_commit(spark: SparkSession, base_dir: str, store_dir: str, commit_id: str) -> bool:
    """Apply the commands that no earlier run has decided; log outcomes and applied changes in one commit.

    The log is what changes a payment's state: ``stored_states`` reads the table through it.
    """
    commands = _t(spark, base_dir, "transition_commands")
    decided = store.read_records(spark, store_dir, "outcome", commands.select("seq").schema)
    if decided is not None:
        commands = commands.join(decided, "seq", "left_anti")
    outcomes = lifecycle.apply_transitions(commands, stored_states(spark, base_dir, store_dir)).checkpoint()
    changes = outcomes.where("outcome = 'applied'").select(
        "seq", "payment_id", "from_state", "to_state", F.col("command_at").alias("created_at"))
    return store.commit_new(store_dir, commit_id, {"outcome": ["seq"], "transition": ["seq"]},
                            outcome=outcomes.select("seq", "payment_id", "outcome", "state_after"), transition=changes)


def stored_states(spark: SparkSession, base_dir: str, store_dir: str) -> DataFrame:
    """The payments table with the states and times that the committed log gives."""
    payments = _t(spark, base_dir, "payments")
    log = store.read_records(spark, store_dir, "transition", CHANGE)
    if log is None:
        return payments
    last = log.groupBy("payment_id").agg(F.max(F.struct("seq", "to_state", "created_at")).alias("_last"))
    return payments.join(last, "payment_id", "left").withColumns({
        "state": F.coalesce("_last.to_state", "state"), "updated_at": F.coalesce("_last.created_at", "updated_at")}).select(
        *payments.columns)
