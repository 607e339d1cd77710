"""Bring a transaction store that was restored from a backup up to date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail import schemas
from payrail.operators import recovery, settlement
from payrail.sources import store
from payrail.sources.tables import read_table

DEFAULT_BACKUP_AT = dt.datetime(2024, 1, 15)


def _backup(spark: SparkSession, base_dir: str, backup_at: dt.datetime) -> DataFrame:
    return read_table(spark, base_dir, "payments").where(F.col("created_at") < settlement.timestamp_literal(backup_at))


def restore_transactions(spark: SparkSession, base_dir: str, backup_at: dt.datetime = DEFAULT_BACKUP_AT) -> DataFrame:
    """The transactions that a backup made at ``backup_at`` lacks, from the event log, ledger and batches."""
    stored = _backup(spark, base_dir, backup_at)
    found = recovery.with_free_keys(recovery.lost_transactions(stored, read_table(spark, base_dir, "topic_records")), stored)
    return recovery.restored_transactions(found.checkpoint(), read_table(spark, base_dir, "ledger_entries"),
                                          read_table(spark, base_dir, "settlement_batches"))


def restore_transactions_commit(spark: SparkSession, base_dir: str, store_dir: str, commit_id: str,
                                backup_at: dt.datetime = DEFAULT_BACKUP_AT) -> bool:
    """Store what the backup and earlier runs lack, in one commit.

    Record types: 'transaction', 'quarantine' (payments whose key is empty or taken) and 'batch'
    (settled batches whose total differs from their members', where late captures may hide). A
    rerun restores nothing.
    """
    entries, batches = read_table(spark, base_dir, "ledger_entries"), read_table(spark, base_dir, "settlement_batches")
    stored = _backup(spark, base_dir, backup_at)
    earlier = store.read_records(spark, store_dir, "transaction", schemas.PAYMENTS)
    if earlier is not None:
        stored = stored.unionByName(earlier)
    lost = recovery.lost_transactions(stored, read_table(spark, base_dir, "topic_records")).checkpoint()
    found = recovery.with_free_keys(lost, stored).checkpoint()
    new = recovery.restored_transactions(found, entries, batches).checkpoint()
    members = stored.unionByName(new, allowMissingColumns=True)
    return store.commit_new(
        store_dir, commit_id, {"transaction": ["payment_id"], "quarantine": ["payment_id"], "batch": ["batch_id"]},
        transaction=new, batch=settlement.ledger_check(batches, members, entries),
        quarantine=lost.join(new, "payment_id", "left_anti").select("payment_id", "idempotency_key", "account_id", "amount_minor", "currency"))
