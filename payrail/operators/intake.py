"""Intake: flatten, route, normalize, validate, key, claim and book submissions.

Every step is a DataFrame transform. Rejected rows are kept with a reason, never
dropped, so each request ends with exactly one outcome.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrail.functions.amounts import format_amount, parse_amount
from payrail.functions.ids import uuid_from
from payrail.functions.keys import effective_key, request_external_id
from payrail.functions.masking import mask_card_in_map
from payrail.functions.text import is_blank, map_text, or_empty, strip_space
from payrail.operators.claims import DEFAULT_TTL_SECONDS, claim_winners

# ---------------------------------------------------------------- flatten


CORE_FIELDS = ("payment_id", "idempotency_key", "account_id", "external_txn_id", "currency", "state")


def payment_id_for_request(request_id: Column) -> Column:
    """The payment id a request books under; the same on every run."""
    return uuid_from("payment", request_id)


def raw_field_map(payment_id: Column) -> Column:
    """The raw text field map of a submission row.

    Core fields (null as ''), 'amount' as '[-]major.mm' when the amount is present,
    then every metadata entry whose key is not already a core key (core fields win).
    """
    values = {
        "payment_id": payment_id,
        "idempotency_key": or_empty(F.col("idempotency_key")),
        "account_id": or_empty(F.col("account_id")),
        "external_txn_id": or_empty(F.col("external_txn_id")),
        "currency": or_empty(F.col("currency")),
        "state": F.lit("RECEIVED"),
    }
    core = F.map_from_arrays(F.array(*[F.lit(k) for k in CORE_FIELDS]),
                             F.array(*[values[k] for k in CORE_FIELDS]))
    has_amount = F.col("amount_minor").isNotNull()
    core = F.when(~has_amount, core).otherwise(
        F.map_concat(core, F.create_map(F.lit("amount"), format_amount(F.col("amount_minor")))))
    extra = F.map_filter(F.coalesce(F.col("metadata"), F.create_map().cast("map<string,string>")),
                         lambda k, v: ~(k.isin(list(CORE_FIELDS)) | ((k == "amount") & has_amount)))
    return F.map_concat(core, extra)


def flatten_requests(requests: DataFrame) -> DataFrame:
    """Each submission as the raw text field map the rail normalizers read."""
    payment_id = payment_id_for_request(F.col("request_id"))
    return requests.select("request_id", payment_id.alias("payment_id"),
                           F.lit("RECEIVED").alias("state"), raw_field_map(payment_id).alias("raw"))


# ---------------------------------------------------------------- routing

KNOWN_SOURCES = ("CARD", "UPI", "BANK_TRANSFER", "WALLET")


def _raw(raw: Column, key: str) -> Column:
    return or_empty(map_text(raw, key))


def common_fields(raw: Column) -> dict[str, Column]:
    """The canonical text fields of a raw field map whose keys have the common names; missing ones read as ''."""
    return {name: _raw(raw, name) for name in ("idempotency_key", "external_txn_id", "account_id", "currency", "state")}


@dataclass(frozen=True)
class Normalizer:
    """How a rail's submissions of one schema version become canonical transactions.

    ``fields`` builds text columns from the raw field map. It starts from ``common_fields`` and
    replaces those that the rail names differently. The amount is the map's 'amount' on all rails.
    """

    source: str
    schema_version: int
    fields: Callable[[Column], dict[str, Column]] = common_fields

    @property
    def route(self) -> str:
        return f"{self.source}_V{self.schema_version}"

    def matches(self, source: Column, version: Column) -> Column:
        return (source == self.source) & (version == self.schema_version)


CARD = Normalizer("CARD", 1)
UPI = Normalizer("UPI", 1, lambda raw: common_fields(raw) | {"external_txn_id": _raw(raw, "upi_trx_id")})
NORMALIZERS = (CARD, UPI)


def registered(*added: Normalizer, known: Sequence[Normalizer] = NORMALIZERS) -> tuple[Normalizer, ...]:
    """``known`` normalizers and the ``added`` ones; each (source, schema_version) may have one."""
    pairs = [(n.source, n.schema_version) for n in known]
    for n in added:
        if n.source not in KNOWN_SOURCES:
            raise ValueError(f"unknown source {n.source}")
        if (n.source, n.schema_version) in pairs:
            raise ValueError(f"{n.route} has a normalizer already")
        pairs.append((n.source, n.schema_version))
    return (*known, *added)


def _choose(normalizers: Sequence[Normalizer], value: Callable[[Normalizer], Column], otherwise: Column) -> Column:
    """``value`` of the normalizer that a row's source and version select."""
    chosen = otherwise
    for n in reversed(normalizers):
        chosen = F.when(n.matches(F.col("source"), F.col("schema_version")), value(n)).otherwise(chosen)
    return chosen


def route_column(normalizers: Sequence[Normalizer] = NORMALIZERS) -> Column:
    return _choose(normalizers, lambda n: F.lit(n.route), F.lit(None).cast("string"))


def route_reason(normalizers: Sequence[Normalizer] = NORMALIZERS) -> Column:
    return (F.when(~F.coalesce(F.col("source").isin(list(KNOWN_SOURCES)), F.lit(False)), F.lit("unsupported_source"))
            .when(route_column(normalizers).isNull(), F.lit("no_normalizer")))


def route_by_schema(df: DataFrame, normalizers: Sequence[Normalizer] = NORMALIZERS) -> DataFrame:
    """Add ``route`` and ``reject_reason``; exactly one of them is null."""
    reason = route_reason(normalizers)
    return df.select("*", F.when(reason.isNull(), route_column(normalizers)).alias("route"), reason.alias("reject_reason"))


# ---------------------------------------------------------------- normalize

def normalize_raw(raw_rows: DataFrame, normalizer: Normalizer) -> DataFrame:
    """Map the raw field maps of one normalizer's rows to canonical transactions.

    A row whose amount does not parse keeps a null amount and the reason 'invalid_amount'.
    """
    fields = normalizer.fields(F.col("raw"))
    amount = parse_amount(map_text(F.col("raw"), "amount"))
    return raw_rows.where(normalizer.matches(F.col("source"), F.col("schema_version"))).select(
        "request_id", fields["idempotency_key"].alias("idempotency_key"), "source",
        fields["external_txn_id"].alias("external_txn_id"), fields["account_id"].alias("account_id"),
        amount.alias("amount_minor"), fields["currency"].alias("currency"), fields["state"].alias("state"),
        "schema_version", F.col("raw").alias("metadata"),
        F.when(amount.isNull(), F.lit("invalid_amount")).alias("reject_reason"))


def normalize_card(raw_rows: DataFrame) -> DataFrame:
    return normalize_raw(raw_rows, CARD)


def normalize_upi(raw_rows: DataFrame) -> DataFrame:
    return normalize_raw(raw_rows, UPI)


def routed_fields(normalizers: Sequence[Normalizer]) -> list[Column]:
    """The canonical text fields of rows of all rails, so that one scan serves them all.

    Rows without a normalizer are read by the common names.
    """
    built = {n: n.fields(F.col("raw")) for n in normalizers}
    return [_choose(normalizers, lambda n: built[n][name], column).alias(name)
            for name, column in common_fields(F.col("raw")).items()]


def normalize_routed(raw_rows: DataFrame, normalizers: Sequence[Normalizer] = NORMALIZERS) -> DataFrame:
    """Normalize every raw row in one pass."""
    return raw_rows.select(
        "request_id", "received_at", route_column(normalizers).alias("route"), "source", "schema_version",
        *routed_fields(normalizers), parse_amount(map_text(F.col("raw"), "amount")).alias("amount_minor"),
        F.col("raw").alias("metadata"))


def normalize_amounts(raw_rows: DataFrame) -> DataFrame:
    """Decimal amount text to exact minor units, with 'invalid_amount' for bad text."""
    text = map_text(F.col("raw"), "amount")
    amount = parse_amount(text)
    return raw_rows.select("request_id", text.alias("amount_text"), amount.alias("amount_minor"),
                           F.when(amount.isNull(), F.lit("invalid_amount")).alias("reject_reason"))


# ---------------------------------------------------------------- keys and claims

def derive_keys(requests: DataFrame) -> DataFrame:
    """Add ``effective_key``: the client key, or a hash of the identifying fields."""
    external = request_external_id(F.col("source"), F.col("external_txn_id"), F.col("metadata"))
    key = effective_key(F.col("idempotency_key"), F.col("source"), external, F.col("account_id"),
                        F.col("amount_minor"), F.col("currency"))
    return requests.withColumn("effective_key", key)


def canonical_key() -> Column:
    """The effective key of a row in canonical form."""
    return effective_key(*[F.col(c) for c in ("idempotency_key", "source", "external_txn_id", "account_id",
                                              "amount_minor", "currency")])


def claim_keys(keyed: DataFrame, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Decide the TTL claim of every keyed request.

    Input columns: request_id, effective_key, received_at. Output adds ``claimed``
    and ``winner_request_id`` (itself if claimed, else the live winner).
    """
    nodes = keyed.select(F.col("request_id").alias("id"), F.col("effective_key").alias("key"),
                         F.unix_micros("received_at").alias("t"))
    won = claim_winners(nodes, ttl_seconds).select(
        F.col("id").alias("request_id"), "claimed", F.col("winner_id").alias("winner_request_id"))
    return keyed.join(won, "request_id")


def continue_claims(keyed: DataFrame, winners: DataFrame | None, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Claims of new requests that go on from earlier ``winners`` of their keys.

    Both have request_id, effective_key and received_at. Claims once made stay: a request
    that was received before the latest winner of its key is a duplicate of that winner.
    """
    if winners is None:
        return claim_keys(keyed, ttl_seconds)
    at = F.struct("received_at", "request_id")
    latest = winners.groupBy("effective_key").agg(F.max(at).alias("_winner"))
    tagged = keyed.join(latest, "effective_key", "left").withColumn(
        "_late", F.coalesce(at <= F.col("_winner"), F.lit(False))).checkpoint()
    late = tagged.where("_late").select(*keyed.columns, F.lit(False).alias("claimed"),
                                        F.col("_winner.request_id").alias("winner_request_id"))
    new = tagged.where("NOT _late")
    seeds = new.where("_winner IS NOT NULL").select("effective_key", "_winner").distinct().select(
        "_winner.request_id", "effective_key", "_winner.received_at", F.lit(True).alias("_seed"))
    claimed = claim_keys(new.select("request_id", "effective_key", "received_at", F.lit(False).alias("_seed"))
                         .unionByName(seeds), ttl_seconds)
    return claimed.where("NOT _seed").select(*keyed.columns, "claimed", "winner_request_id").unionByName(late)


# ---------------------------------------------------------------- validation

Rule = tuple[str, Callable[[], Column]]


def _metadata_blank(key: str) -> Column:
    return F.col("metadata").isNotNull() & is_blank(map_text(F.col("metadata"), key))


# Field rules of a canonical transaction, first failure wins. Users extend this list.
FIELD_RULES: list[Rule] = [
    ("blank_currency", lambda: is_blank(F.col("currency"))),
    ("non_positive_amount", lambda: F.coalesce(F.col("amount_minor") <= 0, F.lit(True))),
    ("missing_card_number", lambda: (F.col("source") == "CARD") & _metadata_blank("card_number")),
    ("missing_upi_id", lambda: (F.col("source") == "UPI") & _metadata_blank("upi_id")),
]


def first_failure(rules: Sequence[Rule]) -> Column:
    """The reason of the first rule that fails, or null."""
    out = None
    for reason, pred in rules:
        cond = F.coalesce(pred(), F.lit(False))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def validate_fields(txns: DataFrame, rules: Sequence[Rule] = FIELD_RULES) -> DataFrame:
    """Add ``reject_reason`` (first failing field rule) and ``valid``."""
    reason = first_failure(rules)
    return txns.select("*", reason.alias("reject_reason")).withColumn(
        "valid", F.col("reject_reason").isNull())


ACTIVE_STATUSES = ("1", "true", "active", "enabled")
INACTIVE_STATUSES = ("0", "false", "inactive", "disabled")


def account_reason(account_id: Column, status: Column, found: Column) -> Column:
    norm = F.lower(strip_space(status))
    return (F.when(is_blank(account_id), F.lit("blank_account"))
            .when(~found, F.lit("unknown_account"))
            .when(F.coalesce(norm.isin(list(ACTIVE_STATUSES)), F.lit(False)), F.lit(None))
            .when(F.coalesce(norm.isin(list(INACTIVE_STATUSES)), F.lit(False)), F.lit("inactive_account"))
            .otherwise(F.lit("invalid_account_status")))


def with_account_status(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left-join the account status on the exact account id (one row per account)."""
    acc = accounts.select(F.col("account_id").alias("_acct"), F.col("status").alias("account_status"),
                          F.lit(True).alias("_acct_found"))
    return df.join(acc, df["account_id"] == acc["_acct"], "left").drop("_acct")


def validate_accounts(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``account_status`` and ``reject_reason`` from the account table."""
    joined = with_account_status(requests, accounts)
    reason = account_reason(F.col("account_id"), F.col("account_status"),
                            F.coalesce(F.col("_acct_found"), F.lit(False)))
    return joined.select(*requests.columns, "account_status", reason.alias("reject_reason"))


# ---------------------------------------------------------------- whole intake

def normalized_requests(requests: DataFrame, normalizers: Sequence[Normalizer] = NORMALIZERS) -> DataFrame:
    """Requests in canonical form: flattened, routed and normalized, with the raw map as metadata.

    The amount is the request's own; its text form in the map would parse to the same.
    """
    flat = requests.select("request_id", "received_at", "source", "schema_version", "amount_minor",
                           raw_field_map(payment_id_for_request(F.col("request_id"))).alias("raw"))
    return flat.select("request_id", "received_at", "source", "schema_version", "amount_minor",
                       route_reason(normalizers).alias("route_reason"), *routed_fields(normalizers),
                       F.col("raw").alias("metadata"))


def _intake_reason(has_accounts: bool, rules: Sequence[Rule]) -> Column:
    checks = [
        F.col("route_reason"),
        F.when(F.col("amount_minor").isNull(), F.lit("invalid_amount")),
        F.when(F.length("currency") > 3, F.lit("invalid_currency")),
        first_failure(rules),
    ]
    if has_accounts:
        checks.append(account_reason(F.col("account_id"), F.col("account_status"),
                                     F.coalesce(F.col("_acct_found"), F.lit(False))))
    return F.coalesce(*checks)


def intake_outcomes(requests: DataFrame, payments: DataFrame, accounts: DataFrame | None = None,
                    ttl_seconds: int = DEFAULT_TTL_SECONDS, prior_claims: DataFrame | None = None,
                    normalizers: Sequence[Normalizer] = NORMALIZERS, rules: Sequence[Rule] = FIELD_RULES) -> DataFrame:
    """One outcome per request: accepted, deduplicated or rejected (with a reason).

    Validation happens before claiming, so rejected rows claim nothing. Valid rows
    claim their effective key for the TTL; a loser is deduplicated onto the payment
    booked for the key; a later winner of an already booked key is rejected as
    'duplicate_key'; the key's first winner, when the key is not yet booked, is
    accepted under a new deterministic payment id.

    Columns: request_id, outcome, reason, payment_id plus the canonical fields the
    booking step stores (effective_key, source, external_txn_id, account_id,
    amount_minor, currency, schema_version, metadata, received_at) and ``claimed``.

    ``prior_claims`` (effective_key, received_at, request_id) are live winners from
    earlier input (such as earlier micro-batches); claims continue from them.
    """
    n = normalized_requests(requests, normalizers)
    if accounts is not None:
        n = with_account_status(n, accounts)
    n = n.withColumn("reason", _intake_reason(accounts is not None, rules)).withColumn("effective_key", canonical_key())

    valid = n.where(F.col("reason").isNull())
    claimed = continue_claims(valid.select("request_id", "effective_key", "received_at"), prior_claims, ttl_seconds)
    booked = payments.select(F.col("idempotency_key").alias("effective_key"),
                             F.col("payment_id").alias("stored_payment_id"))
    heads = claimed.where(F.col("claimed")).groupBy("effective_key").agg(
        F.min(F.struct("received_at", "request_id")).alias("_h"))
    heads = heads.select("effective_key", F.col("_h.request_id").alias("head_request_id"))
    v = (claimed.join(booked, "effective_key", "left").join(heads, "effective_key", "left"))
    booked_id = F.coalesce(F.col("stored_payment_id"), payment_id_for_request(F.col("head_request_id")))
    is_new = F.col("stored_payment_id").isNull() & (F.col("request_id") == F.col("head_request_id"))
    v = v.select(
        "request_id",
        F.when(~F.col("claimed"), F.lit("deduplicated")).when(is_new, F.lit("accepted"))
        .otherwise(F.lit("rejected")).alias("outcome"),
        F.when(F.col("claimed") & ~is_new, F.lit("duplicate_key")).alias("v_reason"),
        booked_id.alias("v_payment_id"), "claimed", "winner_request_id")

    out = n.join(v, "request_id", "left")
    return out.select(
        "request_id",
        F.coalesce(F.col("outcome"), F.lit("rejected")).alias("outcome"),
        F.coalesce(F.col("reason"), F.col("v_reason")).alias("reason"),
        F.col("v_payment_id").alias("payment_id"),
        "effective_key", "source", "external_txn_id", "account_id", "amount_minor", "currency",
        "schema_version", "metadata", "received_at",
        F.coalesce(F.col("claimed"), F.lit(False)).alias("claimed"))


def booked_transactions(outcomes: DataFrame) -> DataFrame:
    """Accepted outcomes as stored transactions: VALIDATED, card number masked."""
    return outcomes.where(F.col("outcome") == "accepted").select(
        "payment_id", F.col("effective_key").alias("idempotency_key"), "source", "external_txn_id",
        "account_id", "amount_minor", "currency", F.lit("VALIDATED").alias("state"), "schema_version",
        mask_card_in_map(F.col("metadata")).alias("metadata"), F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"), "request_id")


def backfill_outcomes(requests: DataFrame, payments: DataFrame, accounts: DataFrame | None,
                      added: Sequence[Normalizer], normalizers: Sequence[Normalizer] = NORMALIZERS) -> DataFrame:
    """Outcomes, as ``intake_outcomes``, of the requests that only the ``added`` normalizers can read.

    Their keys are claimed among themselves. Keys that ``payments`` holds, or that the intake
    with the known ``normalizers`` books, are booked already. All other requests are left out.
    """
    registered(*added, known=normalizers)
    booked = booked_transactions(intake_outcomes(requests, payments, accounts, normalizers=normalizers))
    keys = ["idempotency_key", "payment_id"]
    waiting = requests.where(F.coalesce(route_column(added).isNotNull(), F.lit(False)))
    return intake_outcomes(waiting, payments.select(*keys).unionByName(booked.select(*keys)).checkpoint(), accounts,
                           normalizers=added)


# ---------------------------------------------------------------- raw feed

def raw_candidates(raw_rows: DataFrame, normalizers: Sequence[Normalizer] = NORMALIZERS) -> DataFrame:
    """Routed and normalized raw rows with their effective key and first failing check."""
    n = normalize_routed(raw_rows, normalizers)
    reason = F.coalesce(
        route_reason(normalizers),
        F.when(F.col("amount_minor").isNull(), F.lit("invalid_amount")),
        first_failure(FIELD_RULES))
    return n.select("*", reason.alias("reason"),
                    F.when(F.col("route").isNotNull(), canonical_key()).alias("effective_key"))


def first_unbooked_per_key(cands: DataFrame, payments: DataFrame) -> DataFrame:
    """Among candidates, the first per effective key by (received_at, request_id)
    whose key is not already stored. Returns request_id, effective_key, stored."""
    booked = payments.select(F.col("idempotency_key").alias("effective_key")).distinct()
    fresh = cands.join(booked, "effective_key", "left_anti")
    first = fresh.groupBy("effective_key").agg(
        F.min(F.struct("received_at", "request_id")).alias("_f"))
    first = first.select(F.col("_f.request_id").alias("request_id"), F.lit(True).alias("stored"))
    return cands.join(first, "request_id", "left").select(
        "request_id", "effective_key", F.coalesce(F.col("stored"), F.lit(False)).alias("stored"))


def ingest_outcomes(raw_rows: DataFrame, payments: DataFrame) -> DataFrame:
    """One outcome per raw row: accepted (first valid, unbooked per key) or rejected."""
    c = raw_candidates(raw_rows)
    valid = c.where(F.col("reason").isNull()).select("request_id", "effective_key", "received_at")
    decided = first_unbooked_per_key(valid, payments).select("request_id", "stored")
    out = c.join(decided, "request_id", "left")
    return out.select(
        "request_id",
        F.when(F.coalesce(F.col("stored"), F.lit(False)), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(~F.coalesce(F.col("stored"), F.lit(False)), F.lit("duplicate_key")).alias("reason"),
        F.when(F.col("stored"), payment_id_for_request(F.col("request_id"))).alias("payment_id"), "effective_key", "source", "external_txn_id", "account_id", "amount_minor", "currency",
        "schema_version", "metadata", "received_at")


def insert_decisions(raw_rows: DataFrame, payments: DataFrame) -> DataFrame:
    """Store decisions for normalized raw rows whose amount parses.

    In (received_at, request_id) order: 'invalid_currency' for currencies longer
    than 3 characters, 'duplicate_key' for keys already stored or held by an earlier
    stored candidate, else stored.
    """
    c = raw_candidates(raw_rows).where(F.col("route").isNotNull() & F.col("amount_minor").isNotNull())
    bad_ccy = F.length(F.col("currency")) > 3
    ok = c.where(~bad_ccy).select("request_id", "effective_key", "received_at")
    decided = first_unbooked_per_key(ok, payments).select("request_id", "stored")
    out = c.join(decided, "request_id", "left")
    stored = F.coalesce(F.col("stored"), F.lit(False))
    return out.select(
        "request_id", "effective_key", stored.alias("stored"),
        F.when(bad_ccy, F.lit("invalid_currency")).when(~stored, F.lit("duplicate_key")).alias("reason"),
        "source", "external_txn_id", "account_id", "amount_minor", "currency", "schema_version",
        "metadata", "received_at", "state")
