"""submit_payments against a sequential pure-Python model of the intake rules."""

import hashlib
import os
import re
from datetime import datetime

import pandas as pd
import pytest

from payrail import schemas
from payrail.operators import intake as ops
from payrail.plans import intake
from payrail.sources import store

_EDGE = re.compile(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$")
KNOWN = {"CARD", "UPI", "BANK_TRANSFER", "WALLET"}


def blank(v):
    return v is None or _EDGE.sub("", v) == ""


def uuid_like(tag, *parts):
    h = hashlib.sha256("|".join([tag, *map(str, parts)]).encode()).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:32]}"


def as_dict(m):
    if m is None:
        return None
    return dict(m) if not isinstance(m, dict) else m


def model(sf_dir, rails=(("CARD", 1), ("UPI", 1)), only_rails=False, also_booked=()):
    req = pd.read_parquet(os.path.join(sf_dir, "payment_requests.parquet"))
    pay = pd.read_parquet(os.path.join(sf_dir, "payments.parquet"))
    acc = pd.read_parquet(os.path.join(sf_dir, "accounts.parquet"))
    status = dict(zip(acc.account_id, acc.status))
    booked = dict(zip(pay.idempotency_key, pay.payment_id)) | dict(also_booked)
    out, valid = {}, []
    for r in req.itertuples(index=False):
        if only_rails and (r.source, r.schema_version) not in rails:
            continue
        meta = as_dict(r.metadata) or {}
        amt = None if pd.isna(r.amount_minor) else int(r.amount_minor)
        cur = r.currency or ""
        if r.source not in KNOWN:
            reason = "unsupported_source"
        elif (r.source, r.schema_version) not in rails:
            reason = "no_normalizer"
        elif amt is None:
            reason = "invalid_amount"
        elif len(cur) > 3:
            reason = "invalid_currency"
        elif blank(cur):
            reason = "blank_currency"
        elif amt <= 0:
            reason = "non_positive_amount"
        elif r.source == "CARD" and blank(meta.get("card_number")):
            reason = "missing_card_number"
        elif r.source == "UPI" and blank(meta.get("upi_id")):
            reason = "missing_upi_id"
        elif blank(r.account_id):
            reason = "blank_account"
        elif r.account_id not in status:
            reason = "unknown_account"
        else:
            s = _EDGE.sub("", status[r.account_id] or "").lower()
            if s in ("1", "true", "active", "enabled"):
                reason = None
            elif s in ("0", "false", "inactive", "disabled"):
                reason = "inactive_account"
            else:
                reason = "invalid_account_status"
        if reason:
            out[r.request_id] = ("rejected", reason, None)
            continue
        if r.idempotency_key:
            key = r.idempotency_key
        else:
            ext = meta.get("upi_trx_id") if r.source == "UPI" else r.external_txn_id
            text = "|".join([r.source or "", ext or "", r.account_id or "", str(amt or 0), cur])
            key = "derived:" + hashlib.sha256(text.encode()).hexdigest()
        valid.append((key, r.received_at.value // 1000, int(r.request_id)))
    winner_t, booked_now = {}, {}
    for key, t, rid in sorted(valid):
        live = key in winner_t and t < winner_t[key] + 300_000_000
        stored = booked.get(key) or booked_now.get(key)
        if live:
            out[rid] = ("deduplicated", None, stored)
            continue
        winner_t[key] = t
        if stored:
            out[rid] = ("rejected", "duplicate_key", stored)
        else:
            booked_now[key] = uuid_like("payment", rid)
            out[rid] = ("accepted", None, booked_now[key])
    return out, booked_now


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_submit_payments_matches_model(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    want, _ = model(sf_dir)
    got = {r.request_id: (r.outcome, r.reason, r.payment_id)
           for r in intake.submit_payments(spark, sf_dir).collect()}
    assert len(got) == len(want)
    diffs = [(k, got[k], want[k]) for k in want if got.get(k) != want[k]]
    assert not diffs, diffs[:5]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_matches_model(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    _, booked = model(sf_dir)
    want, _ = model(sf_dir, rails=(("BANK_TRANSFER", 1), ("WALLET", 1)), only_rails=True, also_booked=booked)
    got = {r.request_id: (r.outcome, r.reason, r.payment_id) for r in intake.backfill_new_rails(spark, sf_dir).collect()}
    assert got == want and {outcome for outcome, _, _ in got.values()} >= {"accepted", "rejected"}


def test_backfill_books_once(spark, sf_dir, tmp_path):
    store_dir = str(tmp_path)
    count = lambda kind: store.read_records(spark, store_dir, kind, schemas.PAYMENTS).count()
    intake.submit_payments_commit(spark, sf_dir, store_dir, "requests")
    before = count("transaction"), count("quarantine")
    outcomes = intake.backfill_new_rails(spark, sf_dir).groupBy("outcome").count().collect()
    found = {r["outcome"]: r["count"] for r in outcomes}
    intake.backfill_new_rails_commit(spark, sf_dir, store_dir, "backfill")
    after = count("transaction"), count("quarantine")
    assert after == (before[0] + found["accepted"], before[1] + found["rejected"]) and count("outbox") == after[0]
    intake.backfill_new_rails_commit(spark, sf_dir, store_dir, "backfill again")
    intake.submit_payments_commit(spark, sf_dir, store_dir, "requests again")
    assert (count("transaction"), count("quarantine")) == after


def test_own_normalizer(spark):
    """A rail with its own field names, by a row made up for the test."""
    rail = ops.Normalizer("WALLET", 7, lambda raw: ops.common_fields(raw) | {
        "account_id": raw["wallet"], "external_txn_id": raw["ref"]})
    row = spark.createDataFrame(
        [(1, datetime(2024, 1, 1), "", "WALLET", "", "", 500, "INR", 7, {"wallet": "acct-1", "ref": "r1"})], schemas.PAYMENT_REQUESTS)
    payments = spark.createDataFrame([], schemas.PAYMENTS)
    assert ops.intake_outcomes(row, payments).first()["reason"] == "no_normalizer"
    booked = ops.booked_transactions(ops.intake_outcomes(row, payments, normalizers=ops.registered(rail))).first()
    assert (booked["account_id"], booked["external_txn_id"], booked["state"]) == ("acct-1", "r1", "VALIDATED")
    for wrong in (ops.Normalizer("CARD", 1), ops.Normalizer("CASH", 1)):
        with pytest.raises(ValueError):
            ops.registered(wrong)
