"""Fraud jobs: the three rules, combined scores, storage, dedup, review queue, drift, consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrail.operators import events, fraud
from payrail.sources import store
from payrail.sources.tables import read_table


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def fraud_amount_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud.amount_rule(_t(spark, base_dir, "payments"))


FRAUD_AMOUNT_RULE_SQL = """
SELECT payment_id, coalesce(amount_minor > 1000000, false) AS fired,
       CASE WHEN amount_minor > 1000000 THEN 0.4 ELSE 0.0 END AS weight,
       CASE WHEN amount_minor > 1000000 THEN 'amount exceeds threshold' END AS signal
FROM payments
"""


def fraud_new_account_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud.new_account_rule(_t(spark, base_dir, "payments"))


FRAUD_NEW_ACCOUNT_RULE_SQL = """
SELECT payment_id, coalesce(metadata['account_age_days'] = '0' AND amount_minor > 500000, false) AS fired,
       CASE WHEN coalesce(metadata['account_age_days'] = '0' AND amount_minor > 500000, false) THEN 0.3 ELSE 0.0 END AS weight,
       CASE WHEN coalesce(metadata['account_age_days'] = '0' AND amount_minor > 500000, false)
            THEN 'new account with large transaction' END AS signal
FROM payments
"""


def fraud_velocity_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud.velocity_rule(_t(spark, base_dir, "payments"))


FRAUD_VELOCITY_RULE_SQL = """
WITH o AS (
  SELECT payment_id, account_id, epoch_us(created_at) AS t,
         row_number() OVER w AS rn,
         CASE WHEN lag(epoch_us(created_at)) OVER w IS NULL
                OR epoch_us(created_at) - lag(epoch_us(created_at)) OVER w >= 60000000 THEN 1 ELSE 0 END AS brk
  FROM payments WINDOW w AS (PARTITION BY account_id ORDER BY created_at, payment_id)),
s AS (
  SELECT *, max(CASE WHEN brk = 1 THEN rn END) OVER (PARTITION BY account_id ORDER BY t, payment_id
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start_rn
  FROM o)
SELECT payment_id, account_id, CAST(rn - start_rn + 1 AS BIGINT) AS run_count,
       rn - start_rn + 1 > 10 AS fired,
       CASE WHEN rn - start_rn + 1 > 10 THEN 0.5 ELSE 0.0 END AS weight,
       CASE WHEN rn - start_rn + 1 > 10 THEN 'velocity: >10 txns/min for account' END AS signal
FROM s
"""


def score_fraud(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud.score(_t(spark, base_dir, "payments"))


def save_fraud_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud.new_scores(fraud.score(_t(spark, base_dir, "payments")), _t(spark, base_dir, "fraud_scores"))


def save_fraud_scores_commit(spark: SparkSession, base_dir: str, store_dir: str, commit_id: str) -> bool:
    """Append the scores of payments that neither the table nor an earlier commit has scored."""
    return store.commit_new(store_dir, commit_id, {"score": ["payment_id"]}, score=save_fraud_scores(spark, base_dir))


def dedupe_fraud_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud.dedupe_scores(_t(spark, base_dir, "fraud_scores"))


def fraud_review_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    return fraud.review_queue(_t(spark, base_dir, "fraud_scores"))


FRAUD_REVIEW_QUEUE_SQL = """
WITH e AS (
  SELECT payment_id FROM fraud_scores GROUP BY payment_id
  HAVING count(*) FILTER (WHERE risk_level IN ('HIGH', 'CRITICAL')) > 0
     AND count(*) FILTER (WHERE reviewed_by IS NOT NULL) = 0),
f AS (
  SELECT s.payment_id, s.account_id, s.score, s.risk_level, s.created_at,
         row_number() OVER (PARTITION BY s.payment_id ORDER BY s.created_at, s.account_id, s.score, s.risk_level) AS k
  FROM fraud_scores s JOIN e USING (payment_id) WHERE s.risk_level IN ('HIGH', 'CRITICAL'))
SELECT payment_id, account_id, score, risk_level, created_at,
       row_number() OVER (ORDER BY created_at, payment_id) AS queue_rank
FROM f WHERE k = 1
"""


def fraud_score_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    fresh = fraud.score(_t(spark, base_dir, "payments"))
    return fraud.drift(fresh, _t(spark, base_dir, "fraud_scores"))


def fraud_consumer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores for each payment of the received topic (first good event) not yet stored."""
    first = events.first_good_events(_t(spark, base_dir, "topic_records"))
    scored = fraud.score(first.select("payment_id", "account_id", "amount_minor", "metadata", "created_at"))
    return fraud.new_scores(scored, _t(spark, base_dir, "fraud_scores"))
