"""Queries across domains: all scored events, alerts, cross-event features and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import claims as claim_rules
from riskloom.operators import combined
from riskloom.operators import payments as payment_rules
from riskloom.operators import telemetry as device_rules
from riskloom.plans.scoring import SCORE_CLAIMS_SQL, SCORE_TELEMETRY_SQL, SCORE_TRANSACTIONS_SQL
from riskloom.plans.sql_fragments import PAYMENTS_CTE, READINGS_CTE
from riskloom.sources import tables


def scored_frames(spark: SparkSession, base_dir: str, keep_payments=()):
    return (
        claim_rules.score_claims(tables.claims(spark, base_dir)),
        payment_rules.score_transactions(tables.payments(spark, base_dir), keep=keep_payments),
        device_rules.score_telemetry(tables.readings(spark, base_dir)),
    )


def all_scored_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return combined.all_scored(*scored_frames(spark, base_dir))


def alert_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return combined.alert_records(combined.all_scored(*scored_frames(spark, base_dir)))


def cross_event_features(spark: SparkSession, base_dir: str) -> DataFrame:
    c, p, _ = scored_frames(spark, base_dir)
    return combined.cross_event_features(c, p)


def entity_daily_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    c, p, _ = scored_frames(spark, base_dir)
    return combined.entity_daily_risk(c, p)


def fraud_rule_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = payment_rules.score_transactions(tables.payments(spark, base_dir), keep=["is_fraud"])
    return combined.fraud_rule_backtest(scored)


def device_health_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return combined.device_health_report(
        tables.read_table(spark, base_dir, "devices"), tables.readings(spark, base_dir)
    )


_SCORED = f"""sc AS ({SCORE_CLAIMS_SQL}),
st AS ({SCORE_TRANSACTIONS_SQL}),
sd AS ({SCORE_TELEMETRY_SQL})"""

ALL_SCORED_EVENTS_SQL = f"""WITH {_SCORED}
SELECT claim_id AS event_id, 'insurance_claim' AS event_type, user_id AS entity_id, event_timestamp,
  risk_score, composite_risk_score, requires_manual_review, NULL::DOUBLE AS composite_fraud_score,
  NULL::BOOLEAN AS should_block_transaction, NULL::DOUBLE AS composite_anomaly_score,
  NULL::BOOLEAN AS requires_immediate_attention FROM sc
UNION ALL
SELECT transaction_id, 'financial_transaction', user_id, event_timestamp, risk_score, NULL, NULL,
  composite_fraud_score, should_block_transaction, NULL, NULL FROM st
UNION ALL
SELECT telemetry_id, 'iot_telemetry', device_id, event_timestamp, risk_score, NULL, NULL, NULL, NULL,
  composite_anomaly_score, requires_immediate_attention FROM sd"""

ALERT_RECORDS_SQL = f"""WITH a AS ({ALL_SCORED_EVENTS_SQL})
SELECT event_id, 'alert_' || event_id || '_' || entity_id AS alert_id, event_timestamp AS timestamp,
  event_type, entity_id,
  coalesce(composite_risk_score, composite_fraud_score, composite_anomaly_score) AS risk_score,
  CASE WHEN risk_score > 0.9 THEN 'critical' ELSE 'high' END AS alert_level, true AS requires_action
FROM a
WHERE coalesce(composite_risk_score > 0.8 OR composite_fraud_score > 0.8
  OR composite_anomaly_score > 0.8 OR requires_manual_review OR should_block_transaction
  OR requires_immediate_attention, false)"""

CROSS_EVENT_FEATURES_SQL = f"""WITH {_SCORED},
u AS (SELECT user_id, event_timestamp, composite_risk_score AS risk, 'claim' AS source FROM sc
      UNION ALL SELECT user_id, event_timestamp, composite_fraud_score, 'transaction' FROM st),
g AS (SELECT user_id, to_timestamp((epoch_us(event_timestamp) // 3600000000) * 3600) AS window_start,
  count(*) AS total_events_1hr, count(*) FILTER (WHERE source = 'claim') AS claims_1hr,
  count(*) FILTER (WHERE source = 'transaction') AS transactions_1hr, avg(risk) AS avg_risk_1hr,
  max(risk) AS max_risk_1hr
  FROM u WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT user_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, total_events_1hr,
  claims_1hr, transactions_1hr, avg_risk_1hr, max_risk_1hr,
  CASE WHEN claims_1hr > 0 AND transactions_1hr > 10 THEN 0.9 WHEN avg_risk_1hr > 0.7 THEN 0.8
    ELSE 0.1 END::DOUBLE AS cross_event_risk_score
FROM g"""

ENTITY_DAILY_RISK_SQL = f"""WITH {_SCORED},
u AS (SELECT user_id, CAST(event_timestamp AS DATE) AS day, 1 AS c, NULL::INT AS p,
        composite_risk_score AS cr, NULL::DOUBLE AS fr, requires_manual_review AS rev,
        NULL::BOOLEAN AS blk, NULL::BOOLEAN AS ch, NULL::DOUBLE AS amt FROM sc
      UNION ALL
      SELECT user_id, CAST(event_timestamp AS DATE), NULL, 1, NULL, composite_fraud_score, NULL,
        should_block_transaction, requires_additional_auth, amount FROM st)
SELECT user_id, day, count(c) AS claims, count(p) AS payments, max(cr) AS max_claim_risk,
  max(fr) AS max_fraud_score, count(*) FILTER (WHERE rev) AS reviews,
  count(*) FILTER (WHERE blk) AS blocked, count(*) FILTER (WHERE ch) AS challenged,
  sum(amt) AS total_paid
FROM u WHERE user_id IS NOT NULL GROUP BY ALL"""

FRAUD_RULE_BACKTEST_SQL = f"""WITH st AS ({SCORE_TRANSACTIONS_SQL}),
{PAYMENTS_CTE},
l AS (SELECT st.*, p.is_fraud FROM st JOIN payments p USING (transaction_id)
      WHERE p.is_fraud IS NOT NULL),
r AS (
  SELECT 'block' AS rule, coalesce(should_block_transaction, false) AS f, is_fraud FROM l
  UNION ALL SELECT 'auth', coalesce(requires_additional_auth, false), is_fraud FROM l
  UNION ALL SELECT 'block_or_auth', coalesce(should_block_transaction, false)
    OR coalesce(requires_additional_auth, false), is_fraud FROM l),
c AS (SELECT rule, count(*) FILTER (WHERE f AND is_fraud) AS tp,
  count(*) FILTER (WHERE f AND NOT is_fraud) AS fp, count(*) FILTER (WHERE NOT f AND is_fraud) AS fn,
  count(*) FILTER (WHERE NOT f AND NOT is_fraud) AS tn FROM r GROUP BY rule)
SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c"""

DEVICE_HEALTH_REPORT_SQL = f"""WITH {READINGS_CTE},
a AS (SELECT device_id, count(*) AS readings, count(*) FILTER (WHERE is_anomaly) AS anomalies,
      max(event_timestamp) AS last_reading_at FROM readings GROUP BY device_id)
SELECT d.device_id, d.device_type, d.criticality, coalesce(a.readings, 0) AS readings,
  coalesce(a.anomalies, 0) AS anomalies, a.last_reading_at,
  datediff('day', d.last_maintenance, CAST(a.last_reading_at AS DATE))::INTEGER AS overdue_days,
  1.0 - 0.5 * (datediff('day', d.last_maintenance, CAST(a.last_reading_at AS DATE)) / 365.0)
    - 0.3 * (d.operating_hours / 50000.0) AS health
FROM devices d LEFT JOIN a USING (device_id)"""


def merchant_risk_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = payment_rules.score_transactions(tables.payments(spark, base_dir), keep=["is_fraud"])
    return combined.merchant_risk_profile(scored, tables.read_table(spark, base_dir, "watchlist"))


MERCHANT_RISK_PROFILE_SQL = f"""WITH st AS ({SCORE_TRANSACTIONS_SQL}),
{PAYMENTS_CTE},
j AS (SELECT st.*, p.is_fraud,
  to_timestamp((epoch_us(st.event_timestamp) // 604800000000) * 604800) AS window_start
  FROM st JOIN payments p USING (transaction_id) WHERE st.merchant_name IS NOT NULL)
SELECT merchant_name, window_start, window_start + INTERVAL 7 DAY AS window_end,
  count(*) AS payments, count(is_fraud) AS labelled, avg(is_fraud::DOUBLE) AS fraud_rate,
  avg(composite_fraud_score) AS avg_composite_fraud_score,
  count(*) FILTER (WHERE should_block_transaction) AS blocked,
  count(*) FILTER (WHERE requires_additional_auth) AS challenged,
  merchant_name IN (SELECT value FROM watchlist WHERE list_name = 'merchant') AS watchlisted
FROM j GROUP BY merchant_name, window_start"""
