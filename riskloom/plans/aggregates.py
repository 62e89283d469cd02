"""Per-entity bucket aggregates: claims, payments, merchants, devices and device types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import buckets
from riskloom.plans.sql_fragments import CLAIMS_CTE, PAYMENTS_CTE, READINGS_CTE, bucket
from riskloom.sources import tables


def claims_1hr(spark: SparkSession, base_dir: str) -> DataFrame:
    return buckets.claims_1hr(tables.claims(spark, base_dir))


def claims_6hr(spark: SparkSession, base_dir: str) -> DataFrame:
    return buckets.claims_6hr(tables.claims(spark, base_dir))


def claims_24hr(spark: SparkSession, base_dir: str) -> DataFrame:
    return buckets.claims_24hr(tables.claims(spark, base_dir))


def transactions_1hr(spark: SparkSession, base_dir: str) -> DataFrame:
    return buckets.transactions_1hr(tables.payments(spark, base_dir))


def transactions_24hr(spark: SparkSession, base_dir: str) -> DataFrame:
    return buckets.transactions_24hr(tables.payments(spark, base_dir))


def transactions_7d(spark: SparkSession, base_dir: str) -> DataFrame:
    return buckets.transactions_7d(tables.payments(spark, base_dir))


def merchants_24hr(spark: SparkSession, base_dir: str) -> DataFrame:
    return buckets.merchants_24hr(tables.payments(spark, base_dir))


def merchants_24hr_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return buckets.merchants_24hr_approx(tables.payments(spark, base_dir))


def devices_5min(spark: SparkSession, base_dir: str) -> DataFrame:
    return buckets.devices_5min(tables.readings(spark, base_dir))


def devices_1hr(spark: SparkSession, base_dir: str) -> DataFrame:
    return buckets.devices_1hr(tables.readings(spark, base_dir))


def devices_24hr(spark: SparkSession, base_dir: str) -> DataFrame:
    return buckets.devices_24hr(tables.readings(spark, base_dir))


def device_types_1hr(spark: SparkSession, base_dir: str) -> DataFrame:
    return buckets.device_types_1hr(tables.readings(spark, base_dir))


def sensor_correlation_5min(spark: SparkSession, base_dir: str) -> DataFrame:
    return buckets.sensor_correlation_5min(tables.readings(spark, base_dir))


def _agg_sql(cte: str, src: str, key: str, seconds: int, measures: str, where: str = "") -> str:
    b = bucket("event_timestamp", seconds)
    cond = f"{key} IS NOT NULL" + (f" AND {where}" if where else "")
    return f"""WITH {cte}
SELECT {key}, {b} AS window_start, {b} + INTERVAL {seconds} SECOND AS window_end,
{measures}
FROM {src} WHERE {cond}
GROUP BY ALL"""


CLAIMS_1HR_SQL = _agg_sql(CLAIMS_CTE, "claims", "user_id", 3600, """
  count(*) AS claim_count_1hr, sum(claim_amount) AS total_claim_amount_1hr,
  avg(claim_amount) AS avg_claim_amount_1hr, max(claim_amount) AS max_claim_amount_1hr,
  stddev_samp(claim_amount) AS stddev_claim_amount_1hr,
  max(event_timestamp) AS last_claim_timestamp_1hr""")

CLAIMS_6HR_SQL = _agg_sql(CLAIMS_CTE, "claims", "user_id", 6 * 3600, """
  count(*) AS claim_count_6hr, sum(claim_amount) AS total_claim_amount_6hr,
  avg(claim_amount) AS avg_claim_amount_6hr,
  count(DISTINCT claim_type) AS distinct_claim_types_6hr""")

CLAIMS_24HR_SQL = _agg_sql(CLAIMS_CTE, "claims", "user_id", 86400, """
  count(*) AS claim_count_24hr, sum(claim_amount) AS total_claim_amount_24hr,
  avg(claim_amount) AS avg_claim_amount_24hr, stddev_samp(claim_amount) AS stddev_claim_amount_24hr,
  max(claim_amount) AS max_claim_amount_24hr, min(claim_amount) AS min_claim_amount_24hr,
  count(DISTINCT location) AS distinct_locations_24hr, max(event_timestamp) AS last_claim_timestamp""")

TRANSACTIONS_1HR_SQL = _agg_sql(PAYMENTS_CTE, "payments", "user_id", 3600, """
  count(*) AS transaction_count_1hr, sum(amount) AS total_amount_1hr,
  avg(amount) AS avg_transaction_amount_1hr, max(amount) AS max_transaction_amount_1hr,
  count(DISTINCT merchant_name) AS distinct_merchants_1hr,
  count(DISTINCT location) AS distinct_locations_1hr,
  count(*) FILTER (WHERE is_online) AS online_transactions_1hr""")

TRANSACTIONS_24HR_SQL = _agg_sql(PAYMENTS_CTE, "payments", "user_id", 86400, """
  count(*) AS transaction_count_24hr, sum(amount) AS total_amount_24hr,
  avg(amount) AS avg_transaction_amount_24hr, stddev_samp(amount) AS stddev_transaction_amount_24hr,
  max(amount) AS max_transaction_amount_24hr, min(amount) AS min_transaction_amount_24hr,
  count(DISTINCT merchant_name) AS distinct_merchants_24hr,
  count(DISTINCT location) AS distinct_locations_24hr,
  count(DISTINCT category) AS distinct_categories_24hr""")

TRANSACTIONS_7D_SQL = _agg_sql(PAYMENTS_CTE, "payments", "user_id", 7 * 86400, """
  count(*) AS transaction_count_7d, avg(amount) AS avg_transaction_amount_7d,
  max(amount) AS max_transaction_amount_7d, count(DISTINCT merchant_name) AS distinct_merchants_7d""")

MERCHANTS_24HR_SQL = _agg_sql(PAYMENTS_CTE, "payments", "merchant_name", 86400, """
  count(*) AS merchant_transaction_count_24hr, avg(amount) AS merchant_avg_amount_24hr,
  count(DISTINCT user_id) AS merchant_unique_users_24hr""")

_TEMP = "sensor_readings['temperature']"

DEVICES_5MIN_SQL = f"""WITH agg AS ({_agg_sql(READINGS_CTE, "readings", "device_id", 300, f'''
  count(*) AS reading_count_5min, count(*) FILTER (WHERE is_anomaly) AS anomaly_count_5min,
  avg(risk_score) AS avg_risk_score_5min, max(risk_score) AS max_risk_score_5min,
  avg({_TEMP}) AS avg_temperature_5min, stddev_samp({_TEMP}) AS stddev_temperature_5min,
  max({_TEMP}) AS max_temperature_5min, min({_TEMP}) AS min_temperature_5min''')})
SELECT *, abs(max_temperature_5min - min_temperature_5min) / (stddev_temperature_5min + 0.001)
    AS sensor_readings_deviation_5min,
  CASE WHEN anomaly_count_5min > 0 THEN anomaly_count_5min / reading_count_5min ELSE 0.0 END
    AS iot_anomaly_score_5min
FROM agg"""

DEVICES_1HR_SQL = _agg_sql(READINGS_CTE, "readings", "device_id", 3600, """
  count(*) AS reading_count_1hr, count(*) FILTER (WHERE is_anomaly) AS anomaly_count_1hr,
  avg(packet_loss) AS avg_packet_loss_1hr, avg(latency_ms) AS avg_latency_1hr,
  max(latency_ms) AS max_latency_1hr""")

DEVICES_24HR_SQL = _agg_sql(READINGS_CTE, "readings", "device_id", 86400, """
  count(*) AS reading_count_24hr, count(*) FILTER (WHERE is_anomaly) AS anomaly_count_24hr,
  avg(risk_score) AS avg_risk_score_24hr, avg(battery_level) AS avg_battery_level_24hr,
  min(battery_level) AS min_battery_level_24hr""")

DEVICE_TYPES_1HR_SQL = _agg_sql(READINGS_CTE, "readings", "device_type", 3600, """
  count(*) AS device_type_count_1hr, avg(risk_score) AS device_type_avg_risk_1hr,
  count(*) FILTER (WHERE is_anomaly) AS device_type_anomalies_1hr""")

SENSOR_CORRELATION_5MIN_SQL = f"""WITH sums AS ({_agg_sql(
    READINGS_CTE, "readings", "device_id", 300, '''
  regr_sxy(sensor_readings['humidity'], sensor_readings['temperature']) AS sxy,
  regr_sxx(sensor_readings['humidity'], sensor_readings['temperature']) AS sxx,
  regr_syy(sensor_readings['humidity'], sensor_readings['temperature']) AS syy''',
    "device_type = 'temperature_sensor'")}),
r AS (SELECT device_id, window_start, window_end,
  CASE WHEN sxx * syy > 0 THEN sxy / sqrt(sxx * syy) END AS temp_humidity_correlation_5min
  FROM sums)
SELECT *, coalesce(abs(temp_humidity_correlation_5min), 1.0) AS correlation_score_5min FROM r"""
