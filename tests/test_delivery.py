"""Publishing, consuming, repairing and tracing events, against plain models of the same rules."""

import json
import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from payrail import schemas
from payrail.plans import reports
from payrail.sources import topics

RFC3339 = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)")


def decoded(text):
    """The payment id, account, currency and amount of a good payload, else None."""
    try:
        event = {k.lower(): v for k, v in json.loads(text).items()}
    except (TypeError, ValueError, AttributeError):
        return None
    texts = [event.get(k) for k in ("event_id", "event_type", "payment_id", "idempotency_key", "source",
                                    "external_txn_id", "account_id", "currency", "state", "created_at")]
    numbers = [event.get(k) for k in ("schema_version", "amount_minor")]
    if not all(v is None or isinstance(v, str) for v in texts) or not all(v is None or type(v) is int for v in numbers):
        return None
    if event.get("created_at") is not None and not RFC3339.fullmatch(event["created_at"]):
        return None
    found = event.get("payment_id"), event.get("account_id"), event.get("currency"), event.get("amount_minor") or 0
    return found if all(found[:3]) else None


def table(base, name):
    return pd.read_parquet(f"{base}/{name}.parquet").astype(object).where(lambda d: d.notna(), None)


# ------------------------------------------------------------ publish and consume

def log(spark, log_dir):
    return spark.read.schema(schemas.TOPIC_RECORDS).parquet(log_dir)


def test_consumers_keep_their_own_progress(spark, tmp_path):
    log_dir, state = f"{tmp_path}/log", f"{tmp_path}/state"

    def publish(*values):
        rows = [("payments.received", "k", v, i) for i, v in enumerate(values)]
        topics.publish(spark.createDataFrame(rows, "topic string, key string, value string, position int"), log_dir)

    read = lambda group: sorted(r["value"] for r in topics.consume(spark, log_dir, state, group).collect())
    publish("a", "b")
    assert read("first") == ["a", "b"]
    publish("c")
    assert read("second") == ["a", "b", "c"]
    assert read("first") == ["a", "b", "c"] == read("first")


# ------------------------------------------------------------ repair

def plain_fixes(base):
    payments = {r.payment_id: r for r in table(base, "payments").itertuples()}
    letters = Counter((r.consumer_group, r.original_payload) for r in table(base, "dead_letters").itertuples())
    rows = set()
    for (group, payload), n in letters.items():
        usable = lambda found: bool(found and (group != "ledger-consumer" or found[3] > 0))
        own = decoded(payload)
        if usable(own):
            rows.add((group, payload, n, own[0], "replay"))
            continue
        opening = re.search(r"""(["'])payment_id\1\s*:\s*(["'])""", payload or "", re.I)
        named = None
        if opening:
            rest = payload[opening.end():]
            named = rest[:rest.index(opening[2])] or None if opening[2] in rest else None
        p = payments.get(named)
        rebuilt = p is not None and usable((p.payment_id, p.account_id, p.currency, p.amount_minor)) and p.account_id and p.currency
        rows.add((group, payload, n, named, "rebuilt" if rebuilt else "unfixable"))
    return rows


def test_payment_id_in_broken_text(spark):
    """Broken payloads made up for the test."""
    cases = {'{"payment_id":"p1", "x': "p1", "{'Payment_ID' :\n'p2'": "p2", '"payment_id":""': None, '"payment_id":"p3': None,
             '"payment_id":5,"payment_id":"p4"': "p4", "'payment_id':'open \"payment_id\":\"p5\"": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    from payrail.operators.events import named_payment_id
    assert {r[0]: r[1] for r in df.select("t", named_payment_id(F.col("t"))).collect()} == cases


# ------------------------------------------------------------ trace

@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trace_equals_model(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    published, legs, windows = {}, defaultdict(set), defaultdict(list)
    for r in table(base, "topic_records").itertuples():
        found = decoded(r.value) if r.topic == "payments.received" else None
        if found:
            published[found[0]] = min(published.get(found[0], r.published_at), r.published_at)
    for r in table(base, "ledger_entries").itertuples():
        legs[r.payment_id].add(r.direction)
    for r in table(base, "settlement_batches").itertuples():
        windows[r.account_id, r.currency].append((r.window_start, r.window_end))
    scored = set(table(base, "fraud_scores").payment_id)
    want = {}
    for p in table(base, "payments").itertuples():
        n = len(legs[p.payment_id] & {"DEBIT", "CREDIT"})
        in_window = any(a <= p.created_at < b for a, b in windows[p.account_id, p.currency])
        gaps = [name for name, missing in (
            ("not_published", p.payment_id not in published),
            ("not_posted", p.state in ("CAPTURED", "SETTLED", "RECONCILED") and n < 2),
            ("not_scored", p.payment_id not in scored),
            ("not_batched", p.state in ("SETTLED", "RECONCILED") and not in_window)) if missing]
        at = published.get(p.payment_id)
        want[p.payment_id] = p.state, at and pd.Timestamp(at).tz_localize(None), n, gaps
    got = reports.payment_trace(spark, base).toPandas()
    assert len(got) == len(want)
    got = {r.payment_id: (r.state, None if pd.isna(r.published_at) else r.published_at, r.legs, list(r.gaps)) for r in got.itertuples()}
    assert got == want and {g for *_, gaps in want.values() for g in gaps} == {"not_published", "not_posted", "not_scored", "not_batched"}


# ------------------------------------------------------------ catch-up settlement
