"""Telemetry scorecard: device bucket features, then the anomaly rules.

Five-minute features (reading and anomaly counts, temperature spread, temperature/humidity
correlation for temperature sensors) and hourly ones (anomalies, packet loss) are attached per
device; the rules turn them into a composite anomaly score, an alert level and a failure horizon.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.rules import ladder, weighted_sum
from riskloom.functions.time import utc_date
from riskloom.operators import buckets

SCORE_COLUMNS = [
    "telemetry_id", "device_id", "device_type", "event_timestamp", "risk_score",
    "reading_count_5min", "anomaly_count_5min", "sensor_readings_deviation_5min",
    "iot_anomaly_score_5min", "anomaly_count_1hr", "avg_packet_loss_1hr", "correlation_score_5min",
    "maintenance_overdue_days", "sensor_deviation_score", "anomaly_frequency_risk",
    "device_health_score", "connectivity_risk", "sensor_correlation_break",
    "composite_anomaly_score", "alert_level", "requires_immediate_attention",
    "predicted_failure_hours",
]


def attach_device_buckets(readings: DataFrame) -> DataFrame:
    five = buckets.devices_5min(readings)
    corr = buckets.sensor_correlation_5min(readings)
    five = five.join(
        corr.select("device_id", "window_start", "temp_humidity_correlation_5min"),
        ["device_id", "window_start"], "left",
    )
    return buckets.attach_buckets(readings, "device_id", "5min", [
        ("5min", five, [
            "reading_count_5min", "anomaly_count_5min", "sensor_readings_deviation_5min",
            "iot_anomaly_score_5min", "temp_humidity_correlation_5min",
        ]),
        ("1h", buckets.devices_1hr(readings), ["anomaly_count_1hr", "avg_packet_loss_1hr"]),
    ])


def health_score(overdue_days: Column, operating_hours: Column) -> Column:
    return (
        F.lit(1.0)
        - F.lit(0.5) * (overdue_days / F.lit(365.0))
        - F.lit(0.3) * (operating_hours / F.lit(50000.0))
    )


def composite(risk, sensor_dev, freq, conn, brk) -> Column:
    return weighted_sum([(0.4, risk), (0.25, sensor_dev), (0.15, freq), (0.1, conn), (0.1, brk)])


def alert_level(score: Column) -> Column:
    return ladder(score, [(">", 0.8, "critical"), (">", 0.6, "high"), (">", 0.3, "medium")], "low")


def failure_hours(score: Column) -> Column:
    return ladder(score, [(">", 0.9, 2), (">", 0.7, 24), (">", 0.5, 168)], 8760).cast("int")


def score_device_rules(df: DataFrame) -> DataFrame:
    """Apply the anomaly rules to rows that already carry their bucket features."""
    is_temp = (F.col("device_type") == F.lit("temperature_sensor")) & F.col("device_id").isNotNull()
    df = df.withColumns({
        "correlation_score_5min": F.when(
            is_temp, F.coalesce(F.abs(F.col("temp_humidity_correlation_5min")), F.lit(1.0))
        ),
        "maintenance_overdue_days": F.datediff(
            utc_date(F.col("event_timestamp")), F.col("last_maintenance")
        ),
    })
    df = df.withColumns({
        "sensor_deviation_score": ladder(
            F.col("sensor_readings_deviation_5min"), [(">", 3, 1.0), (">", 2, 0.7)], 0.0
        ),
        "anomaly_frequency_risk": ladder(
            F.col("anomaly_count_1hr"), [(">", 5, 1.0), (">", 2, 0.6)], 0.0
        ),
        "device_health_score": health_score(
            F.col("maintenance_overdue_days"), F.col("operating_hours")
        ),
        "connectivity_risk": ladder(
            F.col("avg_packet_loss_1hr"), [(">", 0.05, 0.8), (">", 0.02, 0.4)], 0.0
        ),
        "sensor_correlation_break": ladder(
            F.col("correlation_score_5min"), [("<", 0.3, 1.0), ("<", 0.6, 0.5)], 0.0
        ),
    })
    df = df.withColumn("composite_anomaly_score", composite(
        F.col("risk_score"), F.col("sensor_deviation_score"), F.col("anomaly_frequency_risk"),
        F.col("connectivity_risk"), F.col("sensor_correlation_break"),
    ))
    score = F.col("composite_anomaly_score")
    return df.withColumns({
        "alert_level": alert_level(score),
        "requires_immediate_attention": (score > 0.8)
        | ((F.col("criticality") == F.lit("critical")) & (score > 0.5)),
        "predicted_failure_hours": failure_hours(score),
    })


def score_telemetry(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bucket features and anomaly scores, one row per (deduplicated) reading.

    ``keep`` names extra input columns to carry through.
    """
    keep = [c for c in keep if c not in SCORE_COLUMNS]
    return score_device_rules(attach_device_buckets(readings)).select(*SCORE_COLUMNS, *keep)
