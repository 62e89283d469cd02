"""Base risk, triage, validation, watch-list and calendar queries over the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import base_risk, quality
from riskloom.plans.sql_fragments import CLAIMS_CTE, PAYMENTS_CTE, READINGS_CTE
from riskloom.sources import tables


def claim_base_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return base_risk.claim_base_risk(
        tables.claims(spark, base_dir),
        tables.read_table(spark, base_dir, "policyholders"),
        tables.read_table(spark, base_dir, "watchlist"),
    ).drop("claim_amount")


def claim_triage(spark: SparkSession, base_dir: str) -> DataFrame:
    return base_risk.claim_triage(base_risk.claim_base_risk(
        tables.claims(spark, base_dir),
        tables.read_table(spark, base_dir, "policyholders"),
        tables.read_table(spark, base_dir, "watchlist"),
    ))


def transaction_base_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return base_risk.transaction_base_risk(
        tables.payments(spark, base_dir),
        tables.read_table(spark, base_dir, "accounts"),
        tables.read_table(spark, base_dir, "category_risk"),
        tables.read_table(spark, base_dir, "watchlist"),
    )


def _with_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return base_risk.sensor_range_deviation(
        tables.readings(spark, base_dir), tables.read_table(spark, base_dir, "sensor_ranges")
    )


def sensor_range_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    return _with_range(spark, base_dir).select(
        "telemetry_id", "device_type", "matched_sensors", "out_of_range_sensors", "range_risk"
    )


def device_base_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return base_risk.device_base_risk(_with_range(spark, base_dir)).drop("maintenance_due")


def device_triage(spark: SparkSession, base_dir: str) -> DataFrame:
    return base_risk.device_triage(base_risk.device_base_risk(_with_range(spark, base_dir)))


def validate_typed_events(spark: SparkSession, base_dir: str) -> DataFrame:
    out = None
    for name in ("claim_events", "payment_events", "device_readings"):
        part = quality.validate_typed(tables.read_table(spark, base_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def watchlist_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.watchlist_hits(
        tables.claims(spark, base_dir), tables.payments(spark, base_dir),
        tables.read_table(spark, base_dir, "watchlist"),
    )


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.calendar_parts(tables.claims(spark, base_dir), "claim_id").unionByName(
        quality.calendar_parts(tables.payments(spark, base_dir), "transaction_id")
    )


CLAIM_BASE_RISK_SQL = f"""WITH {CLAIMS_CTE},
j AS (
  SELECT c.claim_id, c.user_id, c.claim_amount, p.user_id AS pu, p.risk_score AS pr,
    p.claim_history_count AS h, p.location AS loc, p.credit_score AS cs, p.policy_tenure_years AS t,
    hour(c.event_timestamp) AS hr,
    EXISTS (SELECT 1 FROM watchlist w WHERE w.list_name = 'claim_location' AND w.value = p.location)
      AS watched
  FROM claims c LEFT JOIN policyholders p ON p.user_id = c.user_id),
r AS (
  SELECT claim_id, user_id, claim_amount,
    CASE WHEN pu IS NULL OR pr IS NULL OR claim_amount IS NULL OR h IS NULL OR loc IS NULL
      OR cs IS NULL OR t IS NULL THEN NULL ELSE
      pr + 0.2 * least(claim_amount / 50000.0, 1.0) + 0.15 * least(h / 10.0, 1.0)
      + 0.2 * (CASE WHEN watched THEN 1 ELSE 0 END) + 0.1 * (CASE WHEN hr < 6 OR hr > 22 THEN 1 ELSE 0 END)
      + 0.1 * greatest(0.0, (700.0 - cs) / 400.0) + 0.3 * (CASE WHEN t < 1 THEN 1 ELSE 0 END) END::DOUBLE
      AS raw
  FROM j)
SELECT claim_id, user_id, CASE WHEN raw IS NULL THEN NULL ELSE least(greatest(raw, 0.0), 1.0) END
  AS risk_unrounded,
  round(CASE WHEN raw IS NULL THEN NULL ELSE least(greatest(raw, 0.0), 1.0) END, 3) AS base_risk_score
FROM r"""

TRANSACTION_BASE_RISK_SQL = f"""WITH {PAYMENTS_CTE},
j AS (
  SELECT p.transaction_id, p.user_id, p.amount, a.user_id AS au, a.credit_limit AS cl,
    a.avg_monthly_spending AS sp, a.account_age_days AS age, c.category AS cc, c.risk_level AS lvl,
    hour(p.event_timestamp) AS hr, p.is_online,
    EXISTS (SELECT 1 FROM watchlist w WHERE w.list_name = 'country' AND w.value = p.location) AS wc,
    EXISTS (SELECT 1 FROM watchlist w WHERE w.list_name = 'merchant' AND w.value = p.merchant_name)
      AS wm
  FROM payments p LEFT JOIN accounts a ON a.user_id = p.user_id
  LEFT JOIN category_risk c ON c.category = p.category),
r AS (
  SELECT transaction_id, user_id,
    CASE WHEN au IS NULL OR cc IS NULL OR amount IS NULL OR cl IS NULL OR sp IS NULL
      OR lvl NOT IN ('low', 'medium', 'high') THEN NULL ELSE
      (CASE WHEN amount > 0.8 * cl THEN 0.2 WHEN amount > 0.5 * sp THEN 0.1 ELSE 0.0 END)
      + 0.15 * (CASE WHEN wc THEN 1 ELSE 0 END) + 0.2 * (CASE WHEN wm THEN 1 ELSE 0 END)
      + 0.05 * (CASE WHEN hr < 6 OR hr > 22 THEN 1 ELSE 0 END)
      + 0.05 * (CASE WHEN is_online THEN 1 ELSE 0 END) + 0.1 * (CASE WHEN age < 90 THEN 1 ELSE 0 END)
      + (CASE lvl WHEN 'low' THEN 0.0 WHEN 'medium' THEN 0.05 ELSE 0.1 END) END::DOUBLE AS raw
  FROM j)
SELECT transaction_id, user_id,
  CASE WHEN raw IS NOT NULL THEN least(greatest(raw, 0.0), 1.0) END AS risk_unrounded,
  round(CASE WHEN raw IS NOT NULL THEN least(greatest(raw, 0.0), 1.0) END, 3) AS base_risk_score
FROM r"""

SENSOR_RANGE_DEVIATION_SQL = f"""WITH {READINGS_CTE},
ranges AS (SELECT DISTINCT device_type, sensor, normal_min, normal_max FROM sensor_ranges),
e AS (
  SELECT r.telemetry_id, k.key AS sensor, k.value AS v, r.device_type
  FROM readings r, LATERAL (SELECT unnest(map_entries(r.sensor_readings)) AS k) AS u(k)),
d AS (
  SELECT e.telemetry_id,
    CASE WHEN e.v < g.normal_min THEN (g.normal_min - e.v) / (g.normal_max - g.normal_min)
      WHEN e.v > g.normal_max THEN (e.v - g.normal_max) / (g.normal_max - g.normal_min)
      ELSE 0.0 END AS dev
  FROM e JOIN ranges g ON g.device_type = e.device_type AND g.sensor = e.sensor
  WHERE e.v IS NOT NULL),
a AS (SELECT telemetry_id, count(*) AS m, count(*) FILTER (WHERE dev > 0) AS o,
      sum(0.3 * least(dev, 1.0)) AS rr FROM d GROUP BY telemetry_id)
SELECT r.telemetry_id, r.device_type,
  CASE WHEN r.sensor_readings IS NULL THEN NULL ELSE coalesce(a.m, 0) END::INTEGER AS matched_sensors,
  CASE WHEN r.sensor_readings IS NULL THEN NULL ELSE coalesce(a.o, 0) END::INTEGER
    AS out_of_range_sensors,
  CASE WHEN r.sensor_readings IS NULL THEN NULL ELSE coalesce(a.rr, 0.0) END::DOUBLE AS range_risk
FROM readings r LEFT JOIN a USING (telemetry_id)"""

VALIDATE_TYPED_EVENTS_SQL = """WITH v AS (
  SELECT 'claim_events' AS source_table, claim_id AS event_id, event_type, kafka_timestamp,
    list_sort(list_filter([
      CASE WHEN event_timestamp IS NULL THEN 'missing_time' END,
      CASE WHEN user_id IS NULL OR claim_type IS NULL THEN 'missing_field' END,
      CASE WHEN risk_score IS NULL OR NOT (risk_score BETWEEN 0 AND 1) THEN 'bad_risk_score' END,
      CASE WHEN claim_amount IS NULL OR claim_amount <= 0 THEN 'bad_amount' END], lambda x: x IS NOT NULL))
      AS reasons
  FROM claim_events
  UNION ALL
  SELECT 'payment_events', transaction_id, event_type, kafka_timestamp,
    list_sort(list_filter([
      CASE WHEN event_timestamp IS NULL THEN 'missing_time' END,
      CASE WHEN user_id IS NULL THEN 'missing_field' END,
      CASE WHEN risk_score IS NULL OR NOT (risk_score BETWEEN 0 AND 1) THEN 'bad_risk_score' END,
      CASE WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount' END], lambda x: x IS NOT NULL))
  FROM payment_events
  UNION ALL
  SELECT 'device_readings', telemetry_id, event_type, kafka_timestamp,
    list_sort(list_filter([
      CASE WHEN event_timestamp IS NULL THEN 'missing_time' END,
      CASE WHEN device_id IS NULL OR device_type IS NULL OR sensor_readings IS NULL
        THEN 'missing_field' END,
      CASE WHEN risk_score IS NULL OR NOT (risk_score BETWEEN 0 AND 1) THEN 'bad_risk_score' END],
      lambda x: x IS NOT NULL))
  FROM device_readings)
SELECT * FROM v WHERE len(reasons) > 0"""

WATCHLIST_HITS_SQL = f"""WITH {CLAIMS_CTE}, {PAYMENTS_CTE}
SELECT c.claim_id AS event_id, c.event_type, w.list_name, c.user_id AS entity_id, c.event_timestamp,
  w.value AS matched_value
FROM claims c JOIN watchlist w ON w.list_name = 'claim_location' AND w.value = c.location
UNION ALL
SELECT p.transaction_id, p.event_type, w.list_name, p.user_id, p.event_timestamp, w.value
FROM payments p JOIN watchlist w ON w.list_name = 'country' AND w.value = p.location
UNION ALL
SELECT p.transaction_id, p.event_type, w.list_name, p.user_id, p.event_timestamp, w.value
FROM payments p JOIN watchlist w ON w.list_name = 'merchant' AND w.value = p.merchant_name"""

CALENDAR_FEATURES_SQL = f"""WITH {CLAIMS_CTE}, {PAYMENTS_CTE},
u AS (SELECT claim_id AS event_id, event_type, event_timestamp FROM claims
      UNION ALL SELECT transaction_id, event_type, event_timestamp FROM payments)
SELECT event_id, event_type, event_timestamp, hour(event_timestamp)::INTEGER AS hour_of_day,
  (isodow(event_timestamp) - 1)::INTEGER AS day_of_week, isodow(event_timestamp) >= 6 AS is_weekend,
  (month(event_timestamp), day(event_timestamp)) IN ((1, 1), (7, 4), (11, 26), (12, 25)) AS is_holiday
FROM u"""
