"""Queries over the raw message log: ingest with validation, monitoring, audits, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import monitoring
from riskloom.session import new_run_dir
from riskloom.sources import message_log, schemas, tables


def parsed_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message once, parsed.

    Copies are removed after parsing, so that only the fields a query reads are shuffled, not the
    messages themselves.
    """
    log = tables.read_table(spark, base_dir, "event_log")
    return message_log.distinct_messages(message_log.parse_messages(log))


def ingest_event_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse, validate and route the whole log; land it and return each message's status."""
    out = new_run_dir(spark, "ingest")
    log = message_log.distinct_messages(tables.read_table(spark, base_dir, "event_log"))
    message_log.land_messages(message_log.parse_messages(log), out, batch_id=0)
    return message_log.read_landed(spark, out).select(*message_log.STATUS_COLUMNS)


def batch_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.batch_metrics(parsed_log(spark, base_dir))


def event_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.event_mix(parsed_log(spark, base_dir))


def risk_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.risk_distribution(parsed_log(spark, base_dir))


def domain_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.domain_profile(parsed_log(spark, base_dir))


def ingest_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.ingest_throughput(parsed_log(spark, base_dir))


def throughput_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.throughput_stability(monitoring.ingest_throughput(parsed_log(spark, base_dir)))


def hourly_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.hourly_kpis(parsed_log(spark, base_dir))


def out_of_order_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.out_of_order_audit(parsed_log(spark, base_dir))


def late_event_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.late_event_audit(parsed_log(spark, base_dir))


def duplicate_message_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.duplicate_message_audit(tables.read_table(spark, base_dir, "event_log"))


def encode_event_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every typed row (repeats included) as a keyed JSON message on its domain topic.

    The messages are written as an envelope table, which a producer can send as it stands, and
    returned from there.
    """
    out = None
    for table, event_type in (("claim_events", "insurance_claim"),
                              ("payment_events", "financial_transaction"),
                              ("device_readings", "iot_telemetry")):
        df = tables.read_table(spark, base_dir, table)
        enc = message_log.encode_messages(df, schemas.TOPICS[event_type], tables.EVENT_ID[table])
        out = enc if out is None else out.unionByName(enc)
    path = new_run_dir(spark, "envelopes")
    out.write.parquet(path)
    return spark.read.schema(out.schema).parquet(path)


_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"

# Message parsing stated in DuckDB: one row per message with its fields and reason codes.
PARSED_LOG_CTE = f"""msgs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM event_log),
dec AS (SELECT *, try(decode(value)) AS txt FROM msgs),
rd0 AS (SELECT * EXCLUDE (txt), CASE WHEN json_valid(txt) THEN txt END AS txt FROM dec),
rd AS (SELECT *, coalesce(try(json_type(txt)) = 'OBJECT', false) AS readable FROM rd0),
fx AS (
  SELECT topic, "partition", "offset", "timestamp" AS kafka_timestamp, value, readable, txt,
    CASE WHEN readable THEN json_extract_string(txt, '$.event_type') END AS event_type,
    CASE WHEN readable AND regexp_matches(json_extract_string(txt, '$.timestamp'), '{_ISO}')
      THEN try_cast(rtrim(json_extract_string(txt, '$.timestamp'), 'Z') AS TIMESTAMP) END
      AS event_timestamp,
    CASE WHEN readable THEN json_extract_string(txt, '$.user_id') END AS user_id,
    CASE WHEN readable AND json_type(txt, '$.risk_score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      THEN CAST(json_extract(txt, '$.risk_score') AS DOUBLE) END AS risk_number
  FROM rd),
gx AS (
  SELECT *,
    CASE WHEN event_type = 'iot_telemetry' THEN json_extract_string(txt, '$.device_id')
      ELSE user_id END AS entity_id,
    event_type IN ('insurance_claim', 'financial_transaction', 'iot_telemetry') AS known,
    list_bool_or([coalesce(json_type(txt, '$.' || f), 'NULL') = 'NULL' FOR f IN
      CASE event_type WHEN 'insurance_claim' THEN ['claim_id', 'user_id', 'claim_type', 'claim_amount']
        WHEN 'financial_transaction' THEN ['transaction_id', 'user_id', 'amount']
        WHEN 'iot_telemetry' THEN ['telemetry_id', 'device_id', 'device_type', 'sensor_readings']
        ELSE [] END]) AS missing,
    list_bool_or([coalesce(json_type(txt, '$.' || f), 'NULL') <> 'NULL' AND NOT coalesce(
      json_type(txt, '$.' || f) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      AND CAST(json_extract(txt, '$.' || f) AS DOUBLE) > 0, false)
      FOR f IN ['claim_amount', 'amount']]) AS bad_amt
  FROM fx),
parsed AS (
  SELECT *,
    CASE WHEN NOT readable THEN ['unparseable'] ELSE list_sort(list_filter([
      CASE WHEN bad_amt THEN 'bad_amount' END,
      CASE WHEN risk_number IS NULL OR NOT (risk_number BETWEEN 0 AND 1) THEN 'bad_risk_score' END,
      CASE WHEN coalesce(missing, false) THEN 'missing_field' END,
      CASE WHEN NOT coalesce(known, false) THEN 'unknown_event_type' END,
      CASE WHEN event_timestamp IS NULL THEN 'unparseable' END], lambda x: x IS NOT NULL)) END
      AS reasons
  FROM gx)"""

INGEST_EVENT_LOG_SQL = f"""WITH {PARSED_LOG_CTE}
SELECT topic, "partition", "offset", kafka_timestamp, event_type, event_timestamp, entity_id,
  CASE WHEN len(reasons) = 0 THEN 'valid' ELSE 'rejected' END AS status, reasons
FROM parsed"""

BATCH_METRICS_SQL = f"""WITH {PARSED_LOG_CTE}
SELECT count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
  count(DISTINCT event_type) AS event_types, coalesce(avg(risk_number), 0.0) AS avg_risk_score,
  count(*) FILTER (WHERE risk_number > 0.7) AS high_risk_events
FROM parsed WHERE event_timestamp IS NOT NULL"""

_VALID = f"""WITH {PARSED_LOG_CTE}, valid AS (SELECT * FROM parsed WHERE len(reasons) = 0)"""

EVENT_MIX_SQL = f"""{_VALID}
SELECT event_type, count(*) AS events, count(*) / (SELECT count(*) FROM valid) AS share
FROM valid GROUP BY event_type"""

RISK_DISTRIBUTION_SQL = f"""{_VALID},
b AS (SELECT CASE WHEN risk_number <= 0.3 THEN 'low' WHEN risk_number <= 0.7 THEN 'medium'
        ELSE 'high' END AS band FROM valid),
bands AS (SELECT unnest(['low', 'medium', 'high']) AS band)
SELECT bands.band, count(b.band) AS events,
  coalesce(count(b.band) / nullif((SELECT count(*) FROM valid), 0), 0.0) AS share
FROM bands LEFT JOIN b USING (band) GROUP BY bands.band"""

DOMAIN_PROFILE_SQL = f"""{_VALID}
SELECT event_type, count(*) AS events, avg(risk_number) AS avg_risk,
  count(*) FILTER (WHERE risk_number > 0.7) AS high_risk,
  CASE event_type
    WHEN 'financial_transaction' THEN avg(CASE WHEN json_type(txt, '$.is_fraud') = 'BOOLEAN'
      AND CAST(json_extract(txt, '$.is_fraud') AS BOOLEAN) THEN 1.0 ELSE 0.0 END)
    WHEN 'iot_telemetry' THEN avg(CASE WHEN json_type(txt, '$.is_anomaly') = 'BOOLEAN'
      AND CAST(json_extract(txt, '$.is_anomaly') AS BOOLEAN) THEN 1.0 ELSE 0.0 END) END AS label_rate,
  avg(risk_number) BETWEEN 0.1 AND 0.9 AS mean_plausible
FROM valid GROUP BY event_type"""

INGEST_THROUGHPUT_SQL = f"""WITH {PARSED_LOG_CTE},
g AS (SELECT topic, to_timestamp((epoch_us(kafka_timestamp) // 60000000) * 60) AS window_start,
  count(*) AS messages, sum(coalesce(octet_length(value), 0))::BIGINT AS bytes,
  count(*) FILTER (WHERE len(reasons) = 0) AS ok, count(*) FILTER (WHERE len(reasons) > 0) AS failed
  FROM parsed GROUP BY ALL)
SELECT topic, window_start, messages, bytes, messages / 60.0 AS messages_per_second,
  bytes / 60.0 AS bytes_per_second, bytes / messages AS avg_message_bytes,
  messages / 60.0 / 1000.0 AS target_ratio, ok, failed,
  coalesce(ok / nullif(ok + failed, 0), 0.0) AS success_rate
FROM g"""

THROUGHPUT_STABILITY_SQL = f"""WITH t AS ({INGEST_THROUGHPUT_SQL}),
l AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY topic ORDER BY window_start DESC) <= 10)
SELECT topic, count(*)::INTEGER AS samples, avg(messages_per_second) AS avg_rate,
  CASE WHEN avg(messages_per_second) = 0 THEN 0.0
    ELSE 1 - stddev_pop(messages_per_second) / avg(messages_per_second) END AS stability
FROM l GROUP BY topic"""

HOURLY_KPIS_SQL = f"""{_VALID},
h AS (SELECT to_timestamp((epoch_us(event_timestamp) // 3600000000) * 3600) AS hour_start,
  count(*) AS scores_processed, count(*) FILTER (WHERE risk_number > 0.7) AS high_risk_events,
  count(DISTINCT user_id) AS active_users FROM valid GROUP BY ALL),
j AS (SELECT h.*, p.scores_processed AS ps, p.high_risk_events AS ph, p.active_users AS pu
  FROM h LEFT JOIN h p ON p.hour_start = h.hour_start - INTERVAL 1 HOUR),
c AS (SELECT *,
  CASE WHEN ps <> 0 THEN 100.0 * (scores_processed - ps) / ps END AS scores_change,
  CASE WHEN ph <> 0 THEN 100.0 * (high_risk_events - ph) / ph END AS high_risk_change,
  CASE WHEN pu <> 0 THEN 100.0 * (active_users - pu) / pu END AS users_change FROM j)
SELECT hour_start, scores_processed / 3600.0 AS events_per_second, scores_processed,
  high_risk_events, active_users, scores_change, high_risk_change, users_change,
  CASE WHEN scores_change > 0 THEN 'up' WHEN scores_change < 0 THEN 'down'
    WHEN scores_change = 0 THEN 'stable' END AS trend
FROM c"""

OUT_OF_ORDER_AUDIT_SQL = f"""WITH {PARSED_LOG_CTE},
o AS (SELECT topic, "partition", "offset", event_timestamp,
  lag("offset") OVER w AS previous_offset, lag(event_timestamp) OVER w AS pts
  FROM parsed WHERE event_timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset"))
SELECT topic, "partition", "offset", event_timestamp, previous_offset,
  (epoch_us(event_timestamp) - epoch_us(pts)) / 1e6 AS gap_seconds,
  (epoch_us(event_timestamp) - epoch_us(pts)) < 0 AS is_violation
FROM o"""

LATE_EVENT_AUDIT_SQL = f"""{_VALID},
w AS (SELECT topic, "partition", "offset", event_type, event_timestamp, kafka_timestamp,
  max(event_timestamp) OVER (PARTITION BY event_type ORDER BY kafka_timestamp, topic, "partition",
    "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS watermark
  FROM valid)
SELECT *, (epoch_us(watermark) - epoch_us(event_timestamp)) / 1e6 AS lateness_seconds,
  coalesce(event_timestamp < watermark, false) AS is_late,
  coalesce(to_timestamp((epoch_us(event_timestamp) // 3600000000) * 3600 + 3600) <= watermark, false)
    AS dropped_1hr
FROM w"""

DUPLICATE_MESSAGE_AUDIT_SQL = """WITH m AS (SELECT topic, "partition", "offset", count(*) AS n,
    any_value(value) AS value FROM event_log GROUP BY ALL)
SELECT topic, sum(n)::BIGINT AS log_rows, count(*) AS messages, sum(n)::BIGINT - count(*) AS replayed_rows,
  count(*) FILTER (WHERE value IS NULL) AS tombstones, count(DISTINCT value) AS distinct_values,
  count(*) - count(*) FILTER (WHERE value IS NULL) - count(DISTINCT value) AS retried_messages
FROM m GROUP BY topic"""
