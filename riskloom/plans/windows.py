"""Point-in-time, sliding, session and sequence queries, and training retrieval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import buckets, feature_store, sequences, trailing
from riskloom.operators import payments as payment_rules
from riskloom.plans.sql_fragments import CLAIMS_CTE, PAYMENTS_CTE, READINGS_CTE
from riskloom.session import new_run_dir
from riskloom.sources import tables


def trailing_claim_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return trailing.trailing_claim_features(tables.claims(spark, base_dir))


def trailing_transaction_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return trailing.trailing_transaction_features(tables.payments(spark, base_dir))


def trailing_device_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return trailing.trailing_device_features(tables.readings(spark, base_dir))


def sliding_transaction_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return sequences.sliding_transaction_windows(tables.payments(spark, base_dir))


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return sequences.user_sessions(tables.claims(spark, base_dir), tables.payments(spark, base_dir))


def anomaly_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return sequences.anomaly_runs(tables.readings(spark, base_dir))


AS_OF_COLUMNS = [
    "transaction_count_24hr", "avg_transaction_amount_24hr", "composite_fraud_score",
    "velocity_risk_score", "fraud_probability",
]


def features_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    labels = tables.read_table(spark, base_dir, "fraud_reports").where(
        F.col("confirmed_fraud").isNotNull()
    )
    scored = payment_rules.score_transactions(tables.payments(spark, base_dir))
    out = feature_store.features_as_of(labels, scored, AS_OF_COLUMNS)
    return out.select(
        "report_id", "user_id", "reported_at", F.col("confirmed_fraud").alias("label"),
        F.col("_best.event_timestamp").alias("feature_timestamp"),
        F.col("_best.transaction_id").alias("transaction_id"),
        *[F.col(f"_best.{c}").alias(c) for c in AS_OF_COLUMNS],
    )


def merchant_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the merchant feature table as Parquet partitioned by event date; read it back."""
    out = new_run_dir(spark, "merchant_features")
    table = feature_store.merchant_feature_table(buckets.merchants_24hr(tables.payments(spark, base_dir)))
    table.write.mode("overwrite").partitionBy("event_date").parquet(out)
    return spark.read.parquet(out).select(
        *feature_store.HEADER, *feature_store.FEATURES["merchant_features"]
    )


TRAILING_CLAIM_FEATURES_SQL = f"""WITH {CLAIMS_CTE},
c AS (SELECT * FROM claims WHERE user_id IS NOT NULL),
f AS (SELECT claim_id, user_id, event_timestamp, claim_amount, risk_score,
  count(*) OVER (PARTITION BY user_id ORDER BY event_timestamp
    RANGE BETWEEN INTERVAL '3599999999 microseconds' PRECEDING AND CURRENT ROW) AS count_1h,
  count(*) OVER (PARTITION BY user_id ORDER BY event_timestamp
    RANGE BETWEEN INTERVAL '21599999999 microseconds' PRECEDING AND CURRENT ROW) AS count_6h,
  count(*) OVER w24 AS count_24h, avg(claim_amount) OVER w24 AS avg_24h,
  stddev_samp(claim_amount) OVER w24 AS stddev_24h,
  (SELECT max(p.event_timestamp) FROM c p WHERE p.user_id = c.user_id
     AND p.event_timestamp < c.event_timestamp) AS previous_claim_timestamp
  FROM c WINDOW w24 AS (PARTITION BY user_id ORDER BY event_timestamp
    RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW)),
s AS (SELECT *,
  (epoch(date_trunc('second', event_timestamp)) - epoch(date_trunc('second', previous_claim_timestamp)))
    / 3600.0 AS hours_since_previous,
  0.4::DOUBLE * risk_score
  + 0.2::DOUBLE * (CASE WHEN count_24h > 3 THEN 1.0 WHEN count_24h > 1 THEN 0.6 ELSE 0.1 END)
  + 0.2::DOUBLE * (CASE WHEN count_1h >= 2 THEN 1.0 WHEN count_6h >= 3 THEN 0.8 ELSE 0.0 END)
  + 0.2::DOUBLE * (CASE WHEN abs((claim_amount - avg_24h) / (stddev_24h + 0.001)) > 3 THEN 1.0
      WHEN abs((claim_amount - avg_24h) / (stddev_24h + 0.001)) > 2 THEN 0.7 ELSE 0.0 END)
    AS composite_risk_score FROM f)
SELECT * EXCLUDE (claim_amount, risk_score),
  CASE WHEN composite_risk_score >= 1.0 THEN 'high' WHEN composite_risk_score >= 0.7 THEN 'medium'
    ELSE 'low' END AS risk_category FROM s"""

TRAILING_DEVICE_FEATURES_SQL = f"""WITH {READINGS_CTE},
f AS (SELECT telemetry_id, device_id, event_timestamp,
  count(*) OVER w5 AS count_5m, count(*) FILTER (WHERE is_anomaly) OVER w5 AS anomalies_5m,
  abs(max(sensor_readings['temperature']) OVER w5 - min(sensor_readings['temperature']) OVER w5)
    / (stddev_samp(sensor_readings['temperature']) OVER w5 + 0.001) AS deviation_5m,
  count(*) FILTER (WHERE is_anomaly) OVER w60 AS anomalies_1h,
  avg(packet_loss) OVER w60 AS avg_packet_loss_1h
  FROM readings WHERE device_id IS NOT NULL
  WINDOW w5 AS (PARTITION BY device_id ORDER BY event_timestamp
    RANGE BETWEEN INTERVAL '299999999 microseconds' PRECEDING AND CURRENT ROW),
  w60 AS (PARTITION BY device_id ORDER BY event_timestamp
    RANGE BETWEEN INTERVAL '3599999999 microseconds' PRECEDING AND CURRENT ROW))
SELECT telemetry_id, device_id, event_timestamp, count_5m, anomalies_5m, deviation_5m,
  anomalies_5m / count_5m AS anomaly_score_5m, anomalies_1h, avg_packet_loss_1h FROM f"""

SLIDING_TRANSACTION_WINDOWS_SQL = f"""WITH {PAYMENTS_CTE},
s AS (SELECT *, unnest(generate_series(0, 3)) AS k FROM payments WHERE user_id IS NOT NULL),
w AS (SELECT *, to_timestamp((epoch_us(event_timestamp) // 900000000 - k) * 900) AS window_start
      FROM s)
SELECT user_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
  count(*) AS transaction_count, sum(amount) AS total_amount,
  count(DISTINCT merchant_name) AS distinct_merchants
FROM w GROUP BY ALL"""

USER_SESSIONS_SQL = f"""WITH {CLAIMS_CTE}, {PAYMENTS_CTE},
e AS (SELECT user_id, event_timestamp, risk_score, 1 AS c, NULL::INT AS p, NULL::DOUBLE AS amt
      FROM claims WHERE user_id IS NOT NULL
      UNION ALL SELECT user_id, event_timestamp, risk_score, NULL, 1, amount FROM payments
      WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
        OR event_timestamp - lag(event_timestamp) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY event_timestamp, brk DESC
      ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(event_timestamp) AS session_start,
  max(event_timestamp) + INTERVAL 30 MINUTE AS session_end, count(*) AS events, count(c) AS claims,
  count(p) AS payments, coalesce(sum(amt), 0.0) AS total_paid, max(risk_score) AS max_risk_score
FROM s GROUP BY user_id, sid"""

ANOMALY_RUNS_SQL = f"""WITH {READINGS_CTE},
r AS (SELECT telemetry_id, device_id, event_timestamp, is_anomaly, anomaly_type,
  coalesce(is_anomaly, false) AS a,
  row_number() OVER (PARTITION BY device_id ORDER BY event_timestamp, telemetry_id) AS rn
  FROM readings WHERE device_id IS NOT NULL),
g AS (SELECT *, max(CASE WHEN NOT a THEN rn ELSE 0 END) OVER (PARTITION BY device_id ORDER BY rn
  ROWS UNBOUNDED PRECEDING) AS ln FROM r),
s AS (SELECT g.*, f.event_timestamp AS sts, f.anomaly_type AS sty FROM g
  LEFT JOIN r f ON f.device_id = g.device_id AND f.rn = g.ln + 1)
SELECT telemetry_id, device_id, event_timestamp, is_anomaly,
  CASE WHEN a THEN rn - ln ELSE 0 END::INTEGER AS run_length,
  CASE WHEN a THEN sts END AS run_start, CASE WHEN a THEN sty END AS run_anomaly_type
FROM s"""

TRAILING_TRANSACTION_FEATURES_SQL = f"""WITH {PAYMENTS_CTE},
f AS (SELECT transaction_id, user_id, event_timestamp, amount, risk_score,
  count(*) OVER w1 AS count_1h, count(*) OVER w24 AS count_24h, avg(amount) OVER w24 AS avg_24h,
  stddev_samp(amount) OVER w24 AS stddev_24h, count(DISTINCT location) OVER w24 AS locations_24h,
  CASE WHEN merchant_name IS NOT NULL THEN count(*) OVER (PARTITION BY merchant_name
    ORDER BY event_timestamp RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING
    AND CURRENT ROW) END AS merchant_count_24h,
  max(amount) OVER w7 AS prior_max_7d, avg(amount) OVER w7 AS prior_avg_7d
  FROM payments
  WINDOW w1 AS (PARTITION BY user_id ORDER BY event_timestamp
    RANGE BETWEEN INTERVAL '3599999999 microseconds' PRECEDING AND CURRENT ROW),
  w24 AS (PARTITION BY user_id ORDER BY event_timestamp
    RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW),
  w7 AS (PARTITION BY user_id ORDER BY event_timestamp
    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL '1 microsecond' PRECEDING)),
s AS (SELECT *,
  0.3::DOUBLE * risk_score
  + 0.25::DOUBLE * (CASE WHEN count_1h > 10 THEN 1.0 WHEN count_1h > 5 THEN 0.7
      WHEN count_1h > 2 THEN 0.4 ELSE 0.0 END)
  + 0.2::DOUBLE * (CASE WHEN amount > 2 * prior_max_7d THEN 1.0
      WHEN amount > 5 * prior_avg_7d THEN 0.8 ELSE 0.0 END)
  + 0.1::DOUBLE * (CASE WHEN hour(event_timestamp) BETWEEN 2 AND 5 THEN 0.8
      WHEN hour(event_timestamp) BETWEEN 22 AND 23 THEN 0.4 ELSE 0.0 END)
  + 0.1::DOUBLE * (CASE WHEN merchant_count_24h < 5 THEN 0.6 WHEN merchant_count_24h > 1000 THEN 0.3
      ELSE 0.1 END)
  + 0.05::DOUBLE * (CASE WHEN locations_24h > 5 THEN 0.9 WHEN locations_24h > 3 THEN 0.6 ELSE 0.0 END)
    AS composite_fraud_score
  FROM f WHERE user_id IS NOT NULL)
SELECT * EXCLUDE (amount, risk_score), composite_fraud_score > 0.85 AS should_block_transaction,
  composite_fraud_score > 0.6 AND composite_fraud_score <= 0.85 AS requires_additional_auth FROM s"""


def _features_as_of_sql() -> str:
    from riskloom.plans.scoring import SCORE_TRANSACTIONS_SQL

    cols = ", ".join(f"s.{c}" for c in AS_OF_COLUMNS)
    return f"""WITH st AS ({SCORE_TRANSACTIONS_SQL}),
l AS (SELECT * FROM fraud_reports WHERE confirmed_fraud IS NOT NULL),
j AS (SELECT l.report_id, l.user_id, l.reported_at, l.confirmed_fraud AS label,
  s.event_timestamp AS feature_timestamp, s.transaction_id, {cols}
  FROM l LEFT JOIN st s ON s.user_id = l.user_id AND s.event_timestamp <= l.reported_at
  QUALIFY row_number() OVER (PARTITION BY l.report_id
    ORDER BY s.event_timestamp DESC NULLS LAST, s.transaction_id DESC) = 1)
SELECT * FROM j"""


FEATURES_AS_OF_SQL = _features_as_of_sql()


def fraud_model_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the fraud classifier on earlier payments and score every labelled payment."""
    from riskloom.operators import fraud_model

    scored = payment_rules.score_transactions(
        tables.payments(spark, base_dir), keep=["is_fraud", "is_online"]
    )
    _, out, _ = fraud_model.train_and_score(scored)
    return out
