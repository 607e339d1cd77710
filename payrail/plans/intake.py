"""Intake jobs: from payment submissions (or a raw rail feed) to booked transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from payrail import schemas
from payrail.functions.masking import mask_card_in_map
from payrail.operators import events, intake
from payrail.sources import store
from payrail.sources.tables import read_requests as _read_requests
from payrail.sources.tables import read_table, table_path

# Rails that came after the first two; they name their fields like cards do.
NEW_RAILS = (intake.Normalizer("BANK_TRANSFER", 1), intake.Normalizer("WALLET", 1))


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def read_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submissions from all rails as typed rows, exactly as stored."""
    return _read_requests(spark, table_path(base_dir, "payment_requests"))


def flatten_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return intake.flatten_requests(_t(spark, base_dir, "payment_requests"))


def route_by_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    r = intake.route_by_schema(_t(spark, base_dir, "payment_requests"))
    return r.select("request_id", "route", "reject_reason")


ROUTE_BY_SCHEMA_SQL = """
SELECT request_id,
       CASE WHEN source = 'CARD' AND schema_version = 1 THEN 'CARD_V1'
            WHEN source = 'UPI' AND schema_version = 1 THEN 'UPI_V1' END AS route,
       CASE WHEN source IS NULL OR source NOT IN ('CARD', 'UPI', 'BANK_TRANSFER', 'WALLET')
                 THEN 'unsupported_source'
            WHEN NOT ((source = 'CARD' AND schema_version = 1) OR (source = 'UPI' AND schema_version = 1))
                 THEN 'no_normalizer' END AS reject_reason
FROM payment_requests
"""


def normalize_card(spark: SparkSession, base_dir: str) -> DataFrame:
    return intake.normalize_card(_t(spark, base_dir, "raw_payments"))


def normalize_upi(spark: SparkSession, base_dir: str) -> DataFrame:
    return intake.normalize_upi(_t(spark, base_dir, "raw_payments"))


def normalize_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return intake.normalize_amounts(_t(spark, base_dir, "raw_payments"))


def derive_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return intake.derive_keys(_t(spark, base_dir, "payment_requests")).select("request_id", "effective_key")


DERIVE_KEYS_SQL = """
SELECT request_id,
       CASE WHEN coalesce(idempotency_key, '') <> '' THEN idempotency_key
            ELSE 'derived:' || sha256(
                coalesce(source, '') || '|' ||
                coalesce(CASE WHEN source = 'UPI' THEN metadata['upi_trx_id'] ELSE external_txn_id END, '') || '|' ||
                coalesce(account_id, '') || '|' || CAST(coalesce(amount_minor, 0) AS VARCHAR) || '|' ||
                coalesce(currency, '')) END AS effective_key
FROM payment_requests
"""


def claim_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    k = intake.derive_keys(_t(spark, base_dir, "payment_requests"))
    c = intake.claim_keys(k.select("request_id", "effective_key", "received_at"))
    return c.select("request_id", "effective_key", "claimed", "winner_request_id")


def validate_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return intake.validate_fields(_t(spark, base_dir, "payments")).select("payment_id", "valid", "reject_reason")


def validate_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    v = intake.validate_accounts(_t(spark, base_dir, "payment_requests"), _t(spark, base_dir, "accounts"))
    return v.select("request_id", "account_status", "reject_reason")


VALIDATE_ACCOUNTS_SQL = """
SELECT r.request_id, a.status AS account_status,
       CASE WHEN r.account_id IS NULL OR regexp_replace(r.account_id, '^\\s+|\\s+$', '', 'g') = '' THEN 'blank_account'
            WHEN a.account_id IS NULL THEN 'unknown_account'
            WHEN lower(regexp_replace(coalesce(a.status, ''), '^\\s+|\\s+$', '', 'g')) IN ('1', 'true', 'active', 'enabled') THEN NULL
            WHEN lower(regexp_replace(coalesce(a.status, ''), '^\\s+|\\s+$', '', 'g')) IN ('0', 'false', 'inactive', 'disabled') THEN 'inactive_account'
            ELSE 'invalid_account_status' END AS reject_reason
FROM payment_requests r LEFT JOIN accounts a ON r.account_id = a.account_id
"""


def _outcomes(spark, base_dir, with_accounts=True):
    accounts = _t(spark, base_dir, "accounts") if with_accounts else None
    return intake.intake_outcomes(_t(spark, base_dir, "payment_requests"), _t(spark, base_dir, "payments"), accounts)


def backfill_new_rails(spark: SparkSession, base_dir: str,
                       added: Sequence[intake.Normalizer] = NEW_RAILS) -> DataFrame:
    """Outcomes of the requests that the intake rejected until the ``added`` normalizers were registered."""
    if not added:
        return spark.createDataFrame([], "request_id bigint, source string, outcome string, reason string, payment_id string")
    out = intake.backfill_outcomes(_t(spark, base_dir, "payment_requests"), _t(spark, base_dir, "payments"),
                                   _t(spark, base_dir, "accounts"), added)
    return out.select("request_id", "source", "outcome", "reason", "payment_id")


def submit_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole intake: exactly one outcome per request."""
    return _outcomes(spark, base_dir).select("request_id", "outcome", "reason", "payment_id")


def submit_payments_commit(spark: SparkSession, base_dir: str, store_dir: str, commit_id: str,
                           normalizers: Sequence[intake.Normalizer] = intake.NORMALIZERS) -> bool:
    """Book accepted requests with their outbox rows and quarantine rejects, in one commit.

    The transactions already committed in ``store_dir`` count as booked, and requests
    that an earlier commit booked or rejected are left out, so a rerun adds no rows.
    """
    out = intake.intake_outcomes(_t(spark, base_dir, "payment_requests"), _booked(spark, base_dir, store_dir),
                                 _t(spark, base_dir, "accounts"), normalizers=normalizers)
    return _commit_outcomes(out, store_dir, commit_id, decided=F.lit(True))


def backfill_new_rails_commit(spark: SparkSession, base_dir: str, store_dir: str, commit_id: str,
                              added: Sequence[intake.Normalizer] = NEW_RAILS) -> bool:
    """Book the requests that had no normalizer before the ``added`` ones, in one commit.

    Their earlier rejections for lack of a normalizer stay in the quarantine and don't count
    as decisions; those of an earlier backfill do, so a rerun adds no rows.
    """
    if not added:
        return False
    out = intake.backfill_outcomes(_t(spark, base_dir, "payment_requests"), _booked(spark, base_dir, store_dir),
                                   _t(spark, base_dir, "accounts"), added)
    return _commit_outcomes(out, store_dir, commit_id, decided=~F.col("reason").eqNullSafe("no_normalizer"))


def _booked(spark: SparkSession, base_dir: str, store_dir: str) -> DataFrame:
    """The payments table and the transactions that earlier runs committed."""
    payments = _t(spark, base_dir, "payments")
    prior = store.read_records(spark, store_dir, "transaction", schemas.PAYMENTS)
    return payments if prior is None else payments.unionByName(prior)


def _commit_outcomes(outcomes: DataFrame, store_dir: str, commit_id: str, decided: Column) -> bool:
    """Write the bookings and rejections of requests without a stored record that is ``decided``."""
    out = outcomes.checkpoint()
    records = booking_records(intake.booked_transactions(out), out)
    fields = StructType([*schemas.PAYMENTS.fields, StructField("reason", StringType())])
    for kind in ("transaction", "quarantine"):
        known = store.read_records(out.sparkSession, store_dir, kind, fields)
        if known is not None:
            records = records.join(known.where(decided).select("request_id").distinct(), "request_id", "left_anti")
    return store.write_commit(records, store_dir, commit_id)


def booking_records(txns: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Transactions, their payments.received outbox rows and rejected requests as one dataset."""
    ev = events.received_events(txns).select("payment_id", F.col("payload"))
    t = txns.join(ev, "payment_id")
    tx_rows = t.select(*txns.columns, F.lit("transaction").alias("record_type"),
                       F.lit(None).cast("string").alias("reason"), F.lit(None).cast("string").alias("topic"),
                       F.lit(None).cast("string").alias("payload"))
    ob_rows = t.select(*[F.col(c) for c in txns.columns], F.lit("outbox").alias("record_type"),
                       F.lit(None).cast("string").alias("reason"), F.lit("payments.received").alias("topic"),
                       F.col("payload"))
    rej = outcomes.where(F.col("outcome") == "rejected").select(
        F.col("payment_id"), F.col("effective_key").alias("idempotency_key"), "source", "external_txn_id",
        "account_id", "amount_minor", "currency", F.lit(None).cast("string").alias("state"), "schema_version",
        mask_card_in_map(F.col("metadata")).alias("metadata"), F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"),
        "request_id", F.lit("quarantine").alias("record_type"), "reason",
        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("string").alias("payload"))
    return tx_rows.unionByName(ob_rows).unionByName(rej)


def save_with_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outbox row of every accepted payment, as written with its transaction."""
    txns = intake.booked_transactions(_outcomes(spark, base_dir))
    return txns.select("payment_id", "account_id", F.lit("payments.received").alias("topic"),
                       F.col("account_id").alias("partition_key"), "created_at")


def batch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day of receipt: accepted, deduplicated and rejected counts and payment ids."""
    o = _outcomes(spark, base_dir)
    day = F.to_date("received_at")
    counted = o.groupBy(day.alias("batch_date")).agg(
        F.count_if(F.col("outcome") == "accepted").alias("accepted"),
        F.count_if(F.col("outcome") == "deduplicated").alias("deduplicated"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"))
    ids = (o.where(F.col("outcome").isin("accepted", "deduplicated") & F.col("payment_id").isNotNull())
           .select(day.alias("batch_date"), "payment_id").distinct()
           .groupBy("batch_date").agg(F.array_sort(F.collect_list("payment_id")).alias("payment_ids")))
    return counted.join(ids, "batch_date", "left").select(
        "batch_date", "accepted", "deduplicated", "rejected",
        F.coalesce(F.col("payment_ids"), F.array().cast("array<string>")).alias("payment_ids"))


def rejection_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejections per UTC day and reason, with the sources that sent them and their share."""
    o = _outcomes(spark, base_dir).join(
        _t(spark, base_dir, "payment_requests").select("request_id", F.col("source").alias("raw_source")),
        "request_id")
    day = F.to_date("received_at").alias("day")
    totals = o.groupBy(day).agg(F.count(F.lit(1)).alias("_all"))
    rej = o.where(F.col("outcome") == "rejected").groupBy(day, "reason").agg(
        F.count(F.lit(1)).alias("requests"),
        F.array_sort(F.collect_set(F.coalesce(F.col("raw_source"), F.lit("")))).alias("sources"))
    return rej.join(totals, "day").select("day", "reason", "requests", "sources",
                                          (F.col("requests") / F.col("_all")).alias("share"))


def hourly_settlement_from_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each account is settled per currency and hour, from raw submissions.

    Accepted requests (no account table) are booked with created_at = received_at,
    posted and captured; every hourly window is due.
    """
    from payrail.operators import settlement
    txns = intake.booked_transactions(_outcomes(spark, base_dir, with_accounts=False))
    captured = txns.withColumn("state", F.lit("CAPTURED"))
    g = settlement.captured_groups(settlement.all_captured(captured))
    return g.select("account_id", "currency", "window_start", "window_end",
                    "total_minor", "txn_count")


def insert_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    d = intake.insert_decisions(_t(spark, base_dir, "raw_payments"), _t(spark, base_dir, "payments"))
    return d.select("request_id", "effective_key", "stored", "reason")


def ingest_raw_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    o = intake.ingest_outcomes(_t(spark, base_dir, "raw_payments"), _t(spark, base_dir, "payments"))
    return o.select("request_id", "outcome", "reason", "effective_key")


def ingest_raw_feed_commit(spark: SparkSession, base_dir: str, store_dir: str, commit_id: str) -> bool:
    """Book the accepted rows of the raw feed with their events, and quarantine the others, in one commit.

    Rows that an earlier commit booked or rejected are left out, so a rerun adds nothing.
    """
    out = intake.ingest_outcomes(_t(spark, base_dir, "raw_payments"), _booked(spark, base_dir, store_dir))
    return _commit_outcomes(out, store_dir, commit_id, decided=F.lit(True))


def insert_transactions_commit(spark: SparkSession, base_dir: str, store_dir: str, commit_id: str) -> bool:
    """Append the normalized rows whose key is free; field rules don't apply."""
    rows = intake.insert_decisions(_t(spark, base_dir, "raw_payments"), _booked(spark, base_dir, store_dir)).where("stored")
    new = rows.select(intake.payment_id_for_request(F.col("request_id")).alias("payment_id"), "request_id",
                      F.col("effective_key").alias("idempotency_key"), "source", "external_txn_id", "account_id",
                      "amount_minor", "currency", "state", "schema_version", mask_card_in_map(F.col("metadata")).alias("metadata"),
                      F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
    return store.commit_new(store_dir, commit_id, {"transaction": ["request_id"]}, transaction=new)


def key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client keys reused for different (account, amount, currency) variants."""
    r = _t(spark, base_dir, "payment_requests").where(F.coalesce(F.col("idempotency_key"), F.lit("")) != "")
    g = r.groupBy("idempotency_key").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct(F.struct("account_id", "amount_minor", "currency")).alias("variants"),
        F.countDistinct("account_id").alias("accounts"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"))
    return g.where(F.col("variants") > 1)


KEY_CONFLICTS_SQL = """
SELECT idempotency_key, count(*) AS requests,
       count(DISTINCT (coalesce(account_id, chr(0)), coalesce(CAST(amount_minor AS VARCHAR), chr(0)), coalesce(currency, chr(0)),
                       account_id IS NULL, amount_minor IS NULL, currency IS NULL)) AS variants,
       count(DISTINCT account_id) AS accounts,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM payment_requests
WHERE coalesce(idempotency_key, '') <> ''
GROUP BY idempotency_key
HAVING count(DISTINCT (coalesce(account_id, chr(0)), coalesce(CAST(amount_minor AS VARCHAR), chr(0)), coalesce(currency, chr(0)),
                       account_id IS NULL, amount_minor IS NULL, currency IS NULL)) > 1
"""


def approx_active_accounts(spark: SparkSession, base_dir: str, sketch: bool = False,
                           rsd: float = 0.01) -> DataFrame:
    """Per UTC day: request count and the number of distinct submitting accounts.

    With ``sketch`` the count is a HyperLogLog++ estimate (relative standard error
    ``rsd``), merged map-side; by default it is counted exactly with a two-level
    aggregate, which shuffles only distinct (day, account) pairs.
    """
    r = _t(spark, base_dir, "payment_requests").select(F.to_date("received_at").alias("day"), "account_id")
    if sketch:
        return r.groupBy("day").agg(
            F.count(F.lit(1)).alias("requests"),
            F.approx_count_distinct("account_id", rsd).cast("double").alias("estimated_accounts"))
    per_account = r.groupBy("day", "account_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_account.groupBy("day").agg(
        F.sum("_n").alias("requests"), F.count("account_id").cast("double").alias("estimated_accounts"))
