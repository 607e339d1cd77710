"""Explicit schemas of every table and record the jobs read or write.

Reads never guess types. Payment requests and streams are checked against these schemas first.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampType()
D = T.DoubleType()
B = T.BooleanType()
SMAP = T.MapType(S, S, True)
SARR = T.ArrayType(S, True)


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PAYMENT_REQUESTS = _struct(
    ("request_id", L), ("received_at", TS), ("idempotency_key", S), ("source", S),
    ("external_txn_id", S), ("account_id", S), ("amount_minor", L), ("currency", S),
    ("schema_version", I), ("metadata", SMAP))

RAW_PAYMENTS = _struct(
    ("request_id", L), ("received_at", TS), ("source", S), ("schema_version", I), ("raw", SMAP))

ACCOUNTS = _struct(("account_id", S), ("status", S), ("opened_at", TS))

PAYMENTS = _struct(
    ("payment_id", S), ("idempotency_key", S), ("source", S), ("external_txn_id", S),
    ("account_id", S), ("amount_minor", L), ("currency", S), ("state", S),
    ("schema_version", I), ("metadata", SMAP), ("created_at", TS), ("updated_at", TS),
    ("request_id", L))

TRANSITION_COMMANDS = _struct(
    ("seq", L), ("command_at", TS), ("payment_id", S), ("from_state", S), ("to_state", S))

TOPIC_RECORDS = _struct(
    ("topic", S), ("key", S), ("value", S), ("seq", L), ("published_at", TS))

LEDGER_ENTRIES = _struct(
    ("payment_id", S), ("account", S), ("direction", S), ("amount_minor", L),
    ("currency", S), ("created_at", TS))

FRAUD_SCORES = _struct(
    ("payment_id", S), ("account_id", S), ("score", D), ("risk_level", S), ("signals", SARR),
    ("reviewed_by", S), ("reviewed_at", TS), ("created_at", TS))

SETTLEMENT_BATCHES = _struct(
    ("batch_id", S), ("account_id", S), ("currency", S), ("window_start", TS),
    ("window_end", TS), ("total_minor", L), ("txn_count", I), ("status", S),
    ("created_at", TS))

PAYOUT_CONFIRMATIONS = _struct(
    ("confirmation_id", L), ("payout_id", S), ("batch_id", S), ("status", S),
    ("amount_minor", L), ("currency", S), ("reported_at", TS))

DEAD_LETTERS = _struct(
    ("original_topic", S), ("original_key", S), ("original_payload", S), ("error", S),
    ("attempts", I), ("failed_at", TS), ("consumer_group", S))

OUTBOX = _struct(
    ("seq", L), ("aggregate_id", S), ("topic", S), ("partition_key", S), ("payload", S),
    ("created_at", TS), ("published_at", TS))

TABLES = {
    "payment_requests": PAYMENT_REQUESTS,
    "raw_payments": RAW_PAYMENTS,
    "accounts": ACCOUNTS,
    "payments": PAYMENTS,
    "transition_commands": TRANSITION_COMMANDS,
    "topic_records": TOPIC_RECORDS,
    "ledger_entries": LEDGER_ENTRIES,
    "fraud_scores": FRAUD_SCORES,
    "settlement_batches": SETTLEMENT_BATCHES,
    "payout_confirmations": PAYOUT_CONFIRMATIONS,
    "dead_letters": DEAD_LETTERS,
    "outbox": OUTBOX,
}

# Enumerations, as the pipeline spells them.
SOURCES = ("CARD", "UPI", "BANK_TRANSFER", "WALLET")
STATES = ("RECEIVED", "VALIDATED", "AUTHORIZED", "CAPTURED", "SETTLED", "RECONCILED", "FAILED")
RISK_LEVELS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
BATCH_STATUSES = ("PENDING", "PAYOUT_SENT", "RECONCILED")

# Topics of the event log.
TOPIC_RECEIVED = "payments.received"
TOPIC_SETTLED = "payments.settled"
TOPIC_PAYOUTS = "payouts.requested"
TOPIC_DLQ = "payments.dlq"

# Consumer groups reading payments.received.
LEDGER_CONSUMER = "ledger-consumer"
FRAUD_CONSUMER = "fraud-consumer"
NOTIFICATION_CONSUMER = "notification-consumer"
CONSUMER_GROUPS = (LEDGER_CONSUMER, FRAUD_CONSUMER, NOTIFICATION_CONSUMER)

SETTLED_CONSUMER = "settled-consumer"  # reads payments.settled

CLEARING_ACCOUNT = "clearing_account"
