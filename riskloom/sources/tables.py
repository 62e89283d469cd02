"""Readers for the typed event tables, profiles and lookups stored as Parquet.

Event tables are delivery logs: a message can be delivered more than once.  ``first_delivery``
keeps one row per event id (the earliest ``kafka_timestamp``), which every operator expects.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EVENT_ID = {
    "claim_events": "claim_id",
    "payment_events": "transaction_id",
    "device_readings": "telemetry_id",
}

# Columns the operators read from each typed table.  Projecting to them before the per-id
# deduplication lets the Parquet scan skip the rest (free text, producer stamps), and gives
# every branch of a plan the same deduplicated input, so its shuffle is shared.
COLUMNS = {
    "claim_events": [
        "claim_id", "user_id", "event_type", "event_timestamp", "claim_type", "claim_amount",
        "location", "risk_score", "kafka_timestamp",
    ],
    "payment_events": [
        "transaction_id", "user_id", "event_type", "event_timestamp", "amount", "category",
        "merchant_name", "location", "is_online", "is_fraud", "risk_score", "kafka_timestamp",
    ],
    "device_readings": [
        "telemetry_id", "device_id", "event_type", "event_timestamp", "device_type",
        "criticality", "risk_score", "battery_level", "network_quality", "operating_hours",
        "maintenance_due", "is_faulty", "sensor_readings", "is_anomaly", "anomaly_type",
        "packet_loss", "latency_ms", "last_maintenance", "kafka_timestamp",
    ],
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def first_delivery(df: DataFrame, id_col: str, order_col: str = "kafka_timestamp") -> DataFrame:
    """One row per ``id_col``: the delivery with the earliest ``order_col``.

    Rows with a NULL ``event_timestamp`` are dropped first.  Among copies delivered at the same
    time, the most complete one (fewest NULL fields) wins, then the earliest event time.
    Implemented as ``min_by`` over a ``groupBy`` so the reduction is partial (map-side) before
    the shuffle; duplicate groups are tiny, so no hot key can form on an event id.
    """
    cols = [c for c in df.columns if c != id_col]
    kept = df.where(F.col("event_timestamp").isNotNull())
    nulls = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    order = F.struct(F.col(order_col), nulls, F.col("event_timestamp"))
    picked = kept.groupBy(id_col).agg(F.min_by(F.struct(*cols), order).alias("_row"))
    return picked.select(id_col, "_row.*").select(*df.columns)


def unique_events(df: DataFrame, table: str) -> DataFrame:
    """The operator columns of a typed event table, one row per event id."""
    return first_delivery(df.select(*COLUMNS[table]), EVENT_ID[table])


def claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated claims with a known event time."""
    return unique_events(read_table(spark, base_dir, "claim_events"), "claim_events")


def payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated card payments with a known event time."""
    return unique_events(read_table(spark, base_dir, "payment_events"), "payment_events")


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated device readings with a known event time."""
    return unique_events(read_table(spark, base_dir, "device_readings"), "device_readings")
