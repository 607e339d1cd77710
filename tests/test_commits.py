"""Writing jobs commit once and add nothing on rerun; streams resume after a restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from payrail import schemas
from payrail.plans import intake, lifecycle
from payrail.sources import store


def test_submit_commit_is_rerun_safe(spark, sf_dir):
    store_dir = tempfile.mkdtemp(prefix="payrail-store-")
    assert intake.submit_payments_commit(spark, sf_dir, store_dir, "run-1")
    assert not intake.submit_payments_commit(spark, sf_dir, store_dir, "run-1")
    txns = store.read_records(spark, store_dir, "transaction", schemas.PAYMENTS)
    outbox = store.read_records(spark, store_dir, "outbox", schemas.PAYMENTS)
    accepted = intake.submit_payments(spark, sf_dir).where(F.col("outcome") == "accepted")
    assert txns.count() == accepted.count() == outbox.count()
    assert txns.where(F.col("metadata")["card_number"].rlike("[0-9]{5,}")).count() == 0
    # a second run over the same requests books nothing new
    assert intake.submit_payments_commit(spark, sf_dir, store_dir, "run-2")
    assert store.read_records(spark, store_dir, "transaction", schemas.PAYMENTS).count() == txns.count()
    aside = store.read_records(spark, store_dir, "quarantine", schemas.PAYMENTS)
    assert aside.count() == aside.select("request_id").distinct().count() == intake.submit_payments(spark, sf_dir).where(
        F.col("outcome") == "rejected").count()
    assert aside.where(F.col("metadata")["card_number"].rlike("[0-9]{5,}")).count() == 0


def test_late_dated_requests_settle(spark, sf_dir, tmp_path):
    later = spark.read.parquet(f"{sf_dir}/payment_requests.parquet").withColumn(
        "received_at", F.col("received_at") + F.expr("INTERVAL 400 DAYS"))
    later.write.parquet(f"{tmp_path}/payment_requests.parquet")
    spark.read.parquet(f"{sf_dir}/payments.parquet").where("false").write.parquet(f"{tmp_path}/payments.parquet")
    assert intake.hourly_settlement_from_requests(spark, str(tmp_path)).count() > 0


def kinds(spark, store_dir):
    return {r["record_type"]: r["count"] for r in spark.read.parquet(store_dir).groupBy("record_type").count().collect()}


def test_states_go_on_from_the_log(spark, sf_dir, tmp_path):
    """Commands that arrive in two parts leave the payments as if they had come at once."""
    base, log = f"{tmp_path}/tables", f"{tmp_path}/log"
    commands = spark.read.parquet(f"{sf_dir}/transition_commands.parquet")
    spark.read.parquet(f"{sf_dir}/payments.parquet").write.parquet(f"{base}/payments.parquet")
    middle = commands.approxQuantile("seq", [0.5], 0.0)[0]
    for part in (F.col("seq") <= middle, F.col("seq") > middle):
        commands.where(part).write.mode("append").parquet(f"{base}/transition_commands.parquet")
        lifecycle.apply_transitions_commit(spark, base, log, str(hash(str(part))))
    columns = ["payment_id", "state", "updated_at"]
    got = lifecycle.stored_states(spark, base, log).select(*columns)
    want = lifecycle.current_payment_state(spark, sf_dir).select(*columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
