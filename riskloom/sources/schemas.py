"""Declared schemas: the message envelope and the three event payloads.

Payloads are always read with these schemas, never inferred.  ``PAYLOAD`` is the union of the
three domains' fields (no name has two types), so a message is parsed once whatever its type.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import types as T

ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

TOPICS = {
    "insurance_claim": "insurance-claims",
    "financial_transaction": "financial-transactions",
    "iot_telemetry": "iot-telemetry",
}
SCORES_TOPIC = "risk-scores"
ALERTS_TOPIC = "alerts"

S, D, I, B = T.StringType(), T.DoubleType(), T.IntegerType(), T.BooleanType()


def _fields(spec: str, types: dict) -> list[T.StructField]:
    out = []
    for item in spec.split(","):
        name, kind = item.split()
        out.append(T.StructField(name, types[kind]))
    return out


_TYPES = {
    "s": S, "d": D, "i": I, "b": B, "ts": T.TimestampType(), "date": T.DateType(),
    "tags": T.ArrayType(S), "map": T.MapType(S, D),
}

# Typed event tables (as landed), in column order.
CLAIM = T.StructType(_fields(
    "claim_id s, user_id s, event_type s, event_timestamp ts, claim_type s, claim_amount d,"
    "location s, risk_score d, user_age i, user_credit_score i, user_claim_history i,"
    "policy_tenure_years i, claim_description s, adjuster_assigned s,"
    "estimated_processing_days i, weather_conditions s, time_of_day i, day_of_week i,"
    "is_holiday b, fraud_indicators tags, fraud_probability d, priority s,"
    "requires_investigation b, auto_approved b, claim_complexity_score d,"
    "documentation_completeness d, similar_claims_last_30_days i, provider_reputation_score d,"
    "kafka_timestamp ts", _TYPES))

PAYMENT = T.StructType(_fields(
    "transaction_id s, user_id s, event_type s, event_timestamp ts, amount d, category s,"
    "merchant_name s, merchant_category s, location s, payment_method s, is_online b,"
    "is_fraud b, fraud_type s, decline_reason s, authorization_code s, processing_time_ms i,"
    "user_age i, user_income_level s, user_location s, account_age_days i, credit_limit i,"
    "transaction_history_count i, is_weekend b, hour_of_day i, day_of_week i, risk_score d,"
    "kafka_timestamp ts", _TYPES))

READING = T.StructType(_fields(
    "telemetry_id s, device_id s, event_type s, event_timestamp ts, device_type s, location s,"
    "criticality s, risk_score d, firmware_version s, manufacturer s, model s, battery_level i,"
    "network_quality s, operating_hours i, maintenance_due b, is_faulty b, sensor_readings map,"
    "is_anomaly b, anomaly_type s, anomaly_duration i, anomaly_severity s, signal_strength i,"
    "packet_loss d, latency_ms i, data_integrity_score d, cpu_usage d, memory_usage d,"
    "temperature d, uptime_hours i, alert_level s, requires_attention b,"
    "maintenance_required b, last_maintenance date, kafka_timestamp ts", _TYPES))

TYPED = {"claim": CLAIM, "payment": PAYMENT, "reading": READING}


def _payload_fields() -> list[T.StructField]:
    """Union of the payload fields as they appear in JSON (timestamp and dates are text)."""
    seen: dict[str, T.StructField] = {"timestamp": T.StructField("timestamp", S)}
    for schema in (CLAIM, PAYMENT, READING):
        for f in schema.fields:
            if f.name in ("event_timestamp", "kafka_timestamp") or f.name in seen:
                continue
            dtype = S if isinstance(f.dataType, T.DateType) else f.dataType
            seen[f.name] = T.StructField(f.name, dtype)
    return list(seen.values())


PAYLOAD = T.StructType(_payload_fields())

# Typed fields whose JSON value may be present but of the wrong type, read again as raw text
# so that absent or null values can be told apart from wrongly typed ones.  String fields of
# ``PAYLOAD`` already accept any JSON value, so their NULL means absent or null.
PRESENCE_FIELDS = ["claim_amount", "amount", "sensor_readings"]
PRESENCE = T.StructType([T.StructField(n, S) for n in PRESENCE_FIELDS])

# Required fields per routed event type.
REQUIRED = {
    "insurance_claim": ["claim_id", "user_id", "claim_type", "claim_amount"],
    "financial_transaction": ["transaction_id", "user_id", "amount"],
    "iot_telemetry": ["telemetry_id", "device_id", "device_type", "sensor_readings"],
}
#: Payload fields that routing and validation read.
CHECKED = {"timestamp", "event_type", "risk_score", "claim_amount", "amount", *(f for fs in REQUIRED.values() for f in fs)}


def payload(fields: Iterable[str] | None = None) -> T.StructType:
    """``PAYLOAD``, or what is needed of it for the checks and the given fields."""
    if fields is None:
        return PAYLOAD
    wanted = CHECKED | set(fields)
    return T.StructType([f for f in PAYLOAD.fields if f.name in wanted])


ROUTE = {"insurance_claim": "claim", "financial_transaction": "payment", "iot_telemetry": "reading"}
