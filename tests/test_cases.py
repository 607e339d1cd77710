"""Boundary cases on small rows built here, including odd ones."""

import datetime as dt

from payrail import schemas
from payrail.operators import claims, events, lifecycle

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def test_derived_key_example(spark):
    from payrail.operators.intake import derive_keys
    df = spark.createDataFrame([(1, "", "CARD", "ext-123", "acct-123", 2500, "USD", None)],
                               "request_id bigint, idempotency_key string, source string, external_txn_id string, "
                               "account_id string, amount_minor bigint, currency string, metadata map<string,string>")
    assert derive_keys(df).first().effective_key == (
        "derived:86c308248887fe95b9aa9a1505836f16fbea653d69842180b57c05dfe4de1b0e")


def _claims(spark, rows, limit):
    df = spark.createDataFrame(rows, "id bigint, key string, t bigint")
    out = claims.claim_winners(df, 300, small_key_limit=limit).collect()
    return {r.id: (r.claimed, r.winner_id) for r in out}


def test_claims_ttl_anchored_at_winner(spark):
    s = 1_000_000
    rows = [(1, "k", 0), (2, "k", 30 * s), (3, "k", 200 * s), (4, "k", 400 * s), (5, "k", 450 * s),
            (6, "b", 0), (7, "b", 300 * s)]
    for limit in (64, 1):  # the fold path and the pointer-doubling path
        got = _claims(spark, rows, limit)
        assert got == {1: (True, 1), 2: (False, 1), 3: (False, 1), 4: (True, 4), 5: (False, 4),
                       6: (True, 6), 7: (True, 7)}


def test_claims_match_sequential_model(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        rows.append((i, f"k{rnd.randint(0, 9)}", rnd.randint(0, 3000) * 1_000_000))
    want = {}
    for key in {r[1] for r in rows}:
        wt = wid = None
        for _, i, t in sorted((r[2], r[0], r[2]) for r in rows if r[1] == key):
            if wt is None or t >= wt + 300_000_000:
                wt, wid = t, i
            want[i] = (wid == i, wid)
    for limit in (64, 8):
        assert _claims(spark, rows, limit) == want


def test_transitions(spark):
    cmds = spark.createDataFrame([
        (1, T0, "p1", "VALIDATED", "CAPTURED"), (2, T0, "p1", "VALIDATED", "CAPTURED"),
        (3, T0, "p1", "CAPTURED", "RECEIVED"), (4, T0, "zz", "VALIDATED", "CAPTURED"),
        (5, T0, "p1", "CAPTURED", "SETTLED"), (6, T0, "p1", None, "SETTLED")],
        "seq bigint, command_at timestamp, payment_id string, from_state string, to_state string")
    pays = spark.createDataFrame([("p1", "VALIDATED", T0)], "payment_id string, state string, updated_at timestamp")
    got = {r.seq: (r.outcome, r.state_after) for r in lifecycle.apply_transitions(cmds, pays).collect()}
    assert got == {1: ("applied", "CAPTURED"), 2: ("stale", "CAPTURED"), 3: ("illegal", "CAPTURED"),
                   4: ("not_found", None), 5: ("applied", "SETTLED"), 6: ("illegal", "SETTLED")}
    err = {r.seq: r.error for r in lifecycle.check_transitions(cmds).collect()}
    assert err[3] == "illegal state transition: CAPTURED -> RECEIVED"
    assert err[6] == "illegal state transition:  -> SETTLED"


def _records(spark, values):
    rows = [(schemas.TOPIC_RECEIVED, "acct-1", v, i, T0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.TOPIC_RECORDS)


def test_screen_events(spark):
    # Payloads made up for the test, covering each way a record can fail.
    good = '{"payment_id":"p1","account_id":"a","amount_minor":5,"currency":"INR","created_at":"2024-01-01T00:00:00.5Z"}'
    values = [good, good + "garbage", "{'payment_id':'p1'}", '{"payment_id":"p1","account_id":"a","amount_minor":"5","currency":"INR"}',
              '{"PAYMENT_ID":"p2","Account_Id":"a","amount_minor":1,"currency":"USD"}',
              '{"payment_id":"","account_id":"a","currency":"USD"}', None, "[1]",
              '{"payment_id":"p3","account_id":"a","currency":"USD","created_at":"yesterday"}',
              '{"payment_id":"p4","account_id":"a","amount_minor":1.5,"currency":"USD"}']
    got = {r.seq: (r.error, r.payment_id) for r in events.screen_events(_records(spark, values)).collect()}
    assert got[0] == (None, "p1")
    assert [got[i][0] for i in (1, 2, 3, 6, 7, 8, 9)] == ["bad_payload"] * 7
    assert got[4] == (None, "p2")
    assert got[5] == ("missing_fields", None)
