"""Statements, corrections of the ledger, payouts and lost events, and what their reruns add."""

import datetime as dt
import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from payrail.plans import  recovery
from payrail.sources import store
from payrail.sources.tables import read_table
from tests.test_delivery import RFC3339, decoded, table


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def written(spark, store_dir, kind):
    """All rows of one record type, with every column."""
    return spark.read.option("mergeSchema", "true").parquet(*store.committed_paths(spark, store_dir)).where(F.col("record_type") == kind)


def utc(at):
    """A time without its zone, as UTC."""
    return at if at.tzinfo is None else at.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_lost_transactions_are_restored_once(spark, base, tmp_path):
    backup = table(base, "payments")
    backup = backup[[utc(at) < dt.datetime(2024, 1, 15) for at in backup["created_at"]]]
    known, keys = set(backup["payment_id"]), set(backup["idempotency_key"])
    legs, windows, want = defaultdict(set), defaultdict(list), {}
    for payment, direction in table(base, "ledger_entries")[["payment_id", "direction"]].itertuples(index=False):
        legs[payment].add(direction)
    for account, currency, *window in table(base, "settlement_batches")[["account_id", "currency", "window_start", "window_end"]].itertuples(index=False):
        windows[account, currency].append([utc(at) for at in window])
    records = table(base, "topic_records").query("topic == 'payments.received'").sort_values("seq")
    aside = set()
    for value, published in zip(records["value"], records["published_at"]):
        event = decoded(value)
        if event is None or event[0] in known:
            continue
        known.add(event[0])
        body = {k.lower(): v for k, v in json.loads(value).items()}
        key = body.get("idempotency_key") or ""
        if key in keys or not key:
            aside.add(event[0])
            continue
        keys.add(key)
        at = utc(dt.datetime.fromisoformat(body["created_at"]) if body.get("created_at") else published)
        inside = any(start <= at < end for start, end in windows[event[1:3]])
        state = "VALIDATED" if len(legs[event[0]]) < 2 else "SETTLED" if inside else "CAPTURED"
        want[event[0]] = (key, body.get("external_txn_id") or "", event[3], state)
    rows = recovery.restore_transactions(spark, base).collect()
    assert {r["payment_id"]: (r["idempotency_key"], r["external_txn_id"], r["amount_minor"], r["state"]) for r in rows} == want
    assert len(rows) == len(want) > 0
    for run in ("a", "b"):
        assert recovery.restore_transactions_commit(spark, base, str(tmp_path), run)
    assert written(spark, str(tmp_path), "transaction").count() == len(want)
    assert sorted(r[0] for r in written(spark, str(tmp_path), "quarantine").select("payment_id").collect()) == sorted(aside)


def reported(text):
    """The batch_id, day, currency, payments and total of a good report of a settled batch, else None."""
    try:
        batch = {k.lower(): v for k, v in json.loads(text).items()}
        day = dt.datetime.fromisoformat(batch["window_start"]).astimezone(dt.timezone.utc).date()
    except (TypeError, ValueError, AttributeError, KeyError):
        return None
    texts, numbers = ([batch.get(k) for k in names] for names in (("batch_id", "account_id", "currency"), ("txn_count", "total_minor")))
    typed = all(isinstance(v, str) and v for v in texts) and all(v is None or type(v) is int for v in numbers)
    return (texts[0], day, texts[2], *[v or 0 for v in numbers]) if typed and RFC3339.fullmatch(batch["window_start"]) else None
