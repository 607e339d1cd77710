"""Event log: received events, screening, dead letters, notifications, relay and topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrail import schemas
from payrail.functions import jsonio
from payrail.functions.ids import uuid_from
from payrail.functions.timefmt import parse_rfc3339, rfc3339
from payrail.operators.ordered import first_per_key, ordered_scan

EVENT_TYPE_RECEIVED = "payment.received"
EVENT_SCHEMA_VERSION = 1


def received_payload(df: DataFrame) -> Column:
    """The payments.received JSON payload of a stored transaction row."""
    event_id = uuid_from("event", F.col("payment_id"))
    body = F.struct(
        event_id.alias("event_id"), F.lit(EVENT_TYPE_RECEIVED).alias("event_type"),
        F.lit(EVENT_SCHEMA_VERSION).alias("schema_version"), F.col("payment_id"),
        F.col("idempotency_key"), F.col("source"),
        F.when(F.col("external_txn_id") != "", F.col("external_txn_id")).alias("external_txn_id"),
        F.col("account_id"), F.col("amount_minor"), F.col("currency"), F.col("state"),
        rfc3339(F.col("created_at")).alias("created_at"),
        F.when(F.size(F.col("metadata")) > 0, F.col("metadata")).alias("metadata"))
    return F.to_json(body)


def received_events(txns: DataFrame) -> DataFrame:
    """One payments.received record per stored transaction, keyed by account."""
    return txns.select(
        "payment_id", uuid_from("event", F.col("payment_id")).alias("event_id"),
        F.lit(EVENT_TYPE_RECEIVED).alias("event_type"),
        F.lit(EVENT_SCHEMA_VERSION).alias("schema_version"),
        F.col("account_id").alias("key"), received_payload(txns).alias("payload"))


def screen_payload(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``_s``, the screening of a JSON payload column: a struct of ``error`` and
    the typed fields (null unless ok). 'bad_payload' for anything that does not
    decode as a typed event object; 'missing_fields' for an empty payment_id,
    account_id or currency. The amount is not checked here."""
    d = df.select("*", jsonio.decoded(F.col(value_col)).alias("_d"))
    created = parse_rfc3339(F.col("_d.created_at"))
    bad = F.coalesce(F.col("_d.bad"), F.lit(True)) | (F.col("_d.created_at").isNotNull() & created.isNull())
    missing = (F.col("_d.payment_id") == "") | (F.col("_d.account_id") == "") | (F.col("_d.currency") == "")
    error = F.when(bad, F.lit("bad_payload")).when(missing, F.lit("missing_fields"))
    e = d.select("*", error.alias("_error"), created.alias("_created"))
    ok = F.col("_error").isNull()

    def typed(c: Column) -> Column:
        return F.when(ok, c)

    result = F.struct(
        F.col("_error").alias("error"),
        *[typed(F.col(f"_d.{c}")).alias(c) for c in ("payment_id", "account_id", "amount_minor", "currency")],
        typed(F.col("_created")).alias("created_at"),
        *[typed(F.col(f"_d.{c}")).alias(c) for c in ("idempotency_key", "source", "external_txn_id", "state")],
        typed(F.from_json(F.col("_d.metadata"), "map<string,string>")).alias("metadata"))
    return e.select(*df.columns, result.alias("_s"))


def screen_events(records: DataFrame) -> DataFrame:
    """Split payments.received records into typed events and bad records.

    Output: seq, ok, error, payment_id, account_id, amount_minor, currency, created_at,
    plus key, value, published_at and the decoded idempotency_key, source, external_txn_id, state, metadata.
    """
    base = records.where(F.col("topic") == schemas.TOPIC_RECEIVED).select("seq", "key", "value", "published_at")
    s = screen_payload(base, "value")
    return s.select(
        "seq", F.col("_s.error").isNull().alias("ok"), F.col("_s.error").alias("error"),
        *[F.col(f"_s.{c}").alias(c) for c in (
            "payment_id", "account_id", "amount_minor", "currency", "created_at")],
        "key", "value", "published_at",
        *[F.col(f"_s.{c}").alias(c) for c in ("idempotency_key", "source", "external_txn_id", "state", "metadata")])


def screen_settled(records: DataFrame) -> DataFrame:
    """Records of payments.settled with the batch that each reports, or an ``error``."""
    d = records.where(F.col("topic") == schemas.TOPIC_SETTLED).withColumn("_d", jsonio.decoded_settled(F.col("value")))
    start = parse_rfc3339(F.col("_d.window_start"))
    bad = F.col("_d.bad") | (F.col("_d.window_start").isNotNull() & start.isNull())
    missing = (F.col("_d.batch_id") == "") | (F.col("_d.account_id") == "") | (F.col("_d.currency") == "") | start.isNull()
    return d.select("seq", "key", "value", "published_at",
                    F.when(bad, F.lit("bad_payload")).when(missing, F.lit("missing_fields")).alias("error"),
                    F.col("_d.batch_id").alias("batch_id"), F.date_format(start, "yyyy-MM-dd").alias("day"),
                    *[F.col(f"_d.{c}").alias(c) for c in ("currency", "txn_count", "total_minor")])


def good_events(records: DataFrame) -> DataFrame:
    """Screened ok events, every record (redeliveries included)."""
    return screen_events(records).where(F.col("ok"))


def first_good_events(records: DataFrame) -> DataFrame:
    """Per payment_id its lowest-seq good event (redeliveries collapse)."""
    g = good_events(records).drop("ok", "error")
    return first_per_key(g, ["payment_id"], ["seq"])


LEDGER_NON_POSITIVE = "non_positive_amount"


def dead_letters(screened: DataFrame) -> DataFrame:
    """Dead-letter records per failing (record, consumer); non-retryable, tried once."""
    groups = F.array(*[F.lit(g) for g in schemas.CONSUMER_GROUPS])
    failing = screened.where(~F.col("ok")).select("*", F.explode(groups).alias("consumer_group"))
    ledger = screened.where(F.col("ok") & (F.col("amount_minor") <= 0)).select(
        *[c for c in screened.columns if c != "error"], F.lit(LEDGER_NON_POSITIVE).alias("error"),
        F.lit(schemas.LEDGER_CONSUMER).alias("consumer_group"))
    both = failing.unionByName(ledger)
    return both.select(
        "seq", "consumer_group", F.lit(schemas.TOPIC_RECEIVED).alias("original_topic"),
        F.col("key").alias("original_key"), F.col("value").alias("original_payload"), "error",
        F.lit(1).alias("attempts"), F.col("published_at").alias("failed_at"))


def notification_feed(records: DataFrame) -> DataFrame:
    """One notification per payment from its lowest-seq good event."""
    return first_good_events(records).select("payment_id", "account_id", "amount_minor", "currency", "seq")


def _replayable(letters: DataFrame) -> DataFrame:
    s = screen_payload(letters, "original_payload")
    return s.select(*letters.columns, (F.col("_s.error").isNull() & F.col("original_payload").isNotNull())
                    .alias("replayable"))


def replay_summary(letters: DataFrame) -> DataFrame:
    """Dead letters per (consumer_group, error) with how many can be replayed."""
    replayable = F.col("replayable")
    return _replayable(letters).groupBy("consumer_group", "error").agg(
        F.count(F.lit(1)).alias("letters"), F.count_if(replayable).alias("replayable"),
        F.min("failed_at").alias("first_failed_at"), F.max("failed_at").alias("last_failed_at"),
        F.max("attempts").alias("max_attempts"))


def replay_records(letters: DataFrame) -> DataFrame:
    """Replayable dead letters as topic records for the consumer that failed them."""
    return _replayable(letters).where(F.col("replayable")).select(
        F.col("original_topic").alias("topic"), F.col("original_key").alias("key"),
        F.col("original_payload").alias("value"), "consumer_group")


def _good_for(group: Column, screened: str) -> Column:
    """Whether a screened payload is one that a consumer can process."""
    refused = (group == schemas.LEDGER_CONSUMER) & (F.col(f"{screened}.amount_minor") <= 0)
    return F.col(f"{screened}.error").isNull() & ~F.coalesce(refused, F.lit(False))


def named_payment_id(payload: Column) -> Column:
    """The value of the first "payment_id":"..." in a text, even if the text isn't JSON; null if none or empty.

    The name may be in any case, with either kind of quotes and white space around the colon.
    """
    value = F.regexp_extract(payload, r"""(?is)(["'])payment_id\1\s*:\s*(["'].*)""", 2)
    return F.nullif(F.regexp_extract(value, r"""(?s)^(["'])(.*?)\1""", 2), F.lit(""))


def fix_letters(letters: DataFrame, payments: DataFrame) -> DataFrame:
    """What to do with each distinct payload that a consumer gave up on.

    'replay': the payload is good. 'rebuilt': it is broken but names a booked payment, whose
    event replaces it. 'unfixable': neither. Adds ``value``, the payload to send.
    """
    groups = letters.groupBy("consumer_group", "original_payload").agg(F.count(F.lit(1)).alias("letters"))
    screened = screen_payload(groups, "original_payload").select(
        *groups.columns, _good_for(F.col("consumer_group"), "_s").alias("_good"), F.col("_s.payment_id").alias("_own"))
    named = screened.select("*", F.when(F.col("_good"), F.col("_own")).otherwise(
        named_payment_id(F.col("original_payload"))).alias("payment_id")).checkpoint()
    wanted = named.where("NOT _good AND payment_id IS NOT NULL").select("payment_id").distinct()
    booked = received_events(payments.join(wanted, "payment_id", "left_semi")).select("payment_id", "payload")
    events = screen_payload(booked, "payload").withColumnRenamed("_s", "_e")
    rebuilt = ~F.col("_good") & F.coalesce(F.col("payload").isNotNull() & _good_for(F.col("consumer_group"), "_e"), F.lit(False))
    return named.join(events, "payment_id", "left").select(
        "consumer_group", "original_payload", "letters", "payment_id",
        F.when(F.col("_good"), F.lit("replay")).when(rebuilt, F.lit("rebuilt")).otherwise(F.lit("unfixable")).alias("action"),
        F.when(F.col("_good"), F.col("original_payload")).when(rebuilt, F.col("payload")).alias("value"))


def fixed_records(letters: DataFrame, fixes: DataFrame) -> DataFrame:
    """The payloads to send again, to the topic and with the key of their letters, for one consumer."""
    sources = letters.select("consumer_group", F.col("original_payload").alias("_payload"),
                             F.col("original_topic").alias("topic"), F.col("original_key").alias("key")).distinct()
    f = fixes.where("action <> 'unfixable'").select(F.col("consumer_group").alias("_group"), "original_payload", "value")
    return sources.join(f, (F.col("consumer_group") == F.col("_group")) & (F.col("_payload") == F.col("original_payload"))).select(
        uuid_from("replay", F.col("consumer_group"), F.col("topic"), F.col("key"), F.col("value")).alias("record_id"),
        "topic", "key", "value", "consumer_group").distinct()


def letter_records(letters: DataFrame) -> DataFrame:
    """Dead letters as records of the dead-letter topic, with the key of the record that failed."""
    envelope = F.to_json(F.struct("original_topic", "original_key", "original_payload", "error", "attempts",
                                  rfc3339(F.col("failed_at")).alias("failed_at"), "consumer_group"))
    return letters.select(F.concat_ws(":", F.col("seq").cast("string"), "consumer_group").alias("record_id"),
                          F.lit(schemas.TOPIC_DLQ).alias("topic"), F.col("original_key").alias("key"),
                          envelope.alias("value"), F.struct("seq", "consumer_group").alias("position"))


def topic_records(records: DataFrame, topic: str = schemas.TOPIC_RECEIVED) -> DataFrame:
    """All records of one topic as they were logged (redeliveries and nulls kept)."""
    return records.where(F.col("topic") == topic).select("seq", "key", "value", "published_at")


def topic_positions(outbox: DataFrame) -> DataFrame:
    """Outbox rows as keyed topic records with their position within (topic, key)."""
    rows = outbox.select("topic", F.col("partition_key").alias("key"), F.col("payload").alias("value"),
                         F.col("seq").alias("source_seq"))
    return ordered_scan(rows, ["topic", "key"], ["source_seq"], position="position").drop("_seg")


def unpublished(outbox: DataFrame, publish_log: DataFrame | None = None) -> DataFrame:
    """Outbox rows still to publish, in seq order with their rank among them."""
    pending = outbox.where(F.col("published_at").isNull())
    if publish_log is not None:
        pending = pending.join(publish_log.select("seq"), "seq", "left_anti")
    rows = pending.select("seq", "topic", F.col("partition_key").alias("key"), F.col("payload").alias("value"))
    return ordered_scan(rows, [], ["seq"], position="publish_rank").drop("_seg")


def delivery_audit(payments: DataFrame, records: DataFrame) -> DataFrame:
    """Payments booked twice, booked without an event, and events of unknown payments."""
    events = good_events(records).select("payment_id").distinct()
    missing = payments.select("payment_id").join(events, "payment_id", "left_anti").select(
        "payment_id", F.lit("missing_event").alias("issue"))
    ident = ["source", "external_txn_id", "account_id", "amount_minor", "currency"]
    keyed = payments.where(F.coalesce(F.col("external_txn_id"), F.lit("")) != "").select("payment_id", *ident)
    dup_sets = keyed.groupBy(*ident).agg(F.countDistinct("payment_id").alias("_n")).where(F.col("_n") > 1)
    twice = keyed.join(dup_sets, ident, "left_semi").select("payment_id", F.lit("booked_twice").alias("issue"))
    unknown = events.join(payments.select("payment_id"), "payment_id", "left_anti").select(
        "payment_id", F.lit("unknown_payment").alias("issue"))
    return missing.unionByName(twice).unionByName(unknown).distinct()


def lost_payments(payments: DataFrame, records: DataFrame, outbox: DataFrame) -> DataFrame:
    """Booked payments without a good event in the log or an outbox row that waits for the relay.

    ``usable`` tells whether consumers could process their event.
    """
    waiting = outbox.where((F.col("topic") == schemas.TOPIC_RECEIVED) & F.col("published_at").isNull())
    safe = good_events(records).select("payment_id").union(waiting.select("aggregate_id"))
    usable = (F.col("payment_id") != "") & (F.col("account_id") != "") & (F.col("currency") != "")
    return payments.join(safe, "payment_id", "left_anti").withColumn("usable", usable)


def publish_latency(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day of publication: good events and approximate p50 / p99 delay in ms."""
    g = good_events(records)
    delay = (F.unix_micros("published_at") - F.unix_micros("created_at")) / F.lit(1000.0)
    return g.select(F.to_date("published_at").alias("day"), delay.alias("delay_ms")).groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("delay_ms", 0.5, accuracy).cast("double").alias("p50_ms"),
        F.percentile_approx("delay_ms", 0.99, accuracy).cast("double").alias("p99_ms"))


def relay_lag(outbox: DataFrame) -> DataFrame:
    """Outbox backlog and publish delay per UTC hour of creation."""
    delay_us = F.unix_micros("published_at") - F.unix_micros("created_at")
    return outbox.select(F.date_trunc("hour", "created_at").alias("hour_start"), "published_at",
                         delay_us.alias("d")).groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("published_at").isNull()).alias("unpublished"),
        F.max("d").alias("max_delay_us"), (F.avg("d") / F.lit(1e6)).alias("mean_delay_s"))
