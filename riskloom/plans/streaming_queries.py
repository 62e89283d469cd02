"""Streaming jobs run to the end of a captured log, returning their final tables.

The log is replayed as ordered Parquet files (one slice of broker time per micro-batch) and
each job runs with an ``availableNow`` trigger, which honours the per-trigger file limit, so a
run goes through several micro-batches exactly as a live job would.  In production the same
``start_*`` functions take a Kafka stream and the default 60-second trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import feature_store
from riskloom.session import new_run_dir
from riskloom.sources import message_log, replay, tables
from riskloom.streaming import incremental, jobs

SLICES = 4
AVAILABLE_NOW = {"availableNow": True}


def _replay(spark: SparkSession, base_dir: str, run: str, start) -> None:
    """Run the job that ``start`` makes of a log stream over the log, slice by slice."""
    replay.replay(tables.read_table(spark, base_dir, "event_log"), os.path.join(run, "source"), "timestamp",
                  SLICES, lambda folder: start(jobs.file_log_stream(spark, folder)))


def _feature_job(spark: SparkSession, base_dir: str, domain: str) -> DataFrame:
    run = new_run_dir(spark, f"{jobs.TABLE[domain]}_job")
    root = os.path.join(run, "job")
    _replay(spark, base_dir, run, lambda s: jobs.start_feature_job(s, domain, root, AVAILABLE_NOW))
    table = jobs.TABLE[domain]
    return spark.read.parquet(os.path.join(root, "table")).select(
        *feature_store.HEADER, *feature_store.FEATURES[table]
    )


def claim_feature_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _feature_job(spark, base_dir, "claim")


def transaction_feature_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _feature_job(spark, base_dir, "payment")


def telemetry_feature_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _feature_job(spark, base_dir, "reading")


def monitoring_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "monitoring_job")
    root = os.path.join(run, "job")
    _replay(spark, base_dir, run, lambda s: jobs.start_monitoring_job(s, root, trigger=AVAILABLE_NOW))
    return spark.read.parquet(os.path.join(root, "table")).select(
        F.col("batch_id").cast("bigint").alias("batch_id"), "total_events", "unique_users", "event_types", "avg_risk_score",
        "high_risk_events", "recorded_at", "application", "environment",
    )


def alert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "alert_job")
    root = os.path.join(run, "job")
    _replay(spark, base_dir, run, lambda s: jobs.start_alert_job(s, root, AVAILABLE_NOW))
    return incremental.current_rows(spark, os.path.join(root, "table")).select(
        "alert_id", "timestamp", "event_type", "entity_id", "risk_score", "alert_level",
        "requires_action", "details",
    )


def score_publish_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "score_publish_job")
    root = os.path.join(run, "job")
    _replay(spark, base_dir, run, lambda s: jobs.start_publish_job(s, root, AVAILABLE_NOW))
    return spark.read.parquet(os.path.join(root, "table")).select(
        "topic", "key", "value", "event_id", "event_type"
    )


def run_all_jobs(spark: SparkSession, source_dir: str, root: str, trigger: dict) -> None:
    """Start the three feature jobs, monitoring and alerts together and wait for all."""
    def stream():
        return jobs.file_log_stream(spark, source_dir)

    queries = [
        jobs.start_feature_job(stream(), "claim", os.path.join(root, "claims_features"), trigger),
        jobs.start_feature_job(stream(), "payment", os.path.join(root, "transaction_features"),
                               trigger),
        jobs.start_feature_job(stream(), "reading", os.path.join(root, "iot_features"), trigger),
        jobs.start_monitoring_job(stream(), os.path.join(root, "monitoring"), trigger=trigger),
        jobs.start_alert_job(stream(), os.path.join(root, "alerts"), trigger),
    ]
    try:
        while any(q.isActive for q in queries):
            spark.streams.awaitAnyTermination()  # raises if the query failed
            spark.streams.resetTerminated()
        for q in queries:
            if q.exception() is not None:
                raise q.exception()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


SINKS = ["claims_features", "transaction_features", "iot_features", "alerts"]


def risk_stream_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all jobs over the first half of the log, stop, then resume from checkpoints.

    The second start sees the rest of the log appear in the source folder and continues from
    the committed offsets; the final sink row counts are returned.
    """
    run = new_run_dir(spark, "risk_stream_restart")
    live = os.path.join(run, "live")
    parts = replay.time_slices(tables.read_table(spark, base_dir, "event_log"), "timestamp", SLICES)
    half = len(parts) // 2
    root = os.path.join(run, "jobs")
    for part in parts[:half]:
        replay.append(part, live)
    run_all_jobs(spark, live, root, AVAILABLE_NOW)
    for part in parts[half:]:
        replay.append(part, live)
    run_all_jobs(spark, live, root, AVAILABLE_NOW)
    counts = None
    for sink in SINKS:
        n = incremental.current_rows(spark, os.path.join(root, sink, "table")).agg(
            F.count(F.lit(1)).alias("rows_written")
        ).select(F.lit(sink).alias("sink"), "rows_written")
        counts = n if counts is None else counts.unionByName(n)
    return counts


def online_feature_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest feature row per entity of the three feature tables, keyed table:entity.

    Built from the same rows the feature jobs end with (valid log events, one per event id,
    scored over their buckets), and written keyed by table so a rebuild replaces each record.
    The valid messages are stored first: the scores read them many times over.
    """
    run = new_run_dir(spark, "online_feature_snapshot")
    valid = os.path.join(run, "valid")
    message_log.valid_messages(message_log.parse_messages(
        message_log.distinct_messages(tables.read_table(spark, base_dir, "event_log"))
    )).write.parquet(valid)
    parsed = spark.read.parquet(valid)
    out = None
    for domain, table in jobs.TABLE.items():
        scored = incremental.score_domain(incremental.valid_typed(parsed, domain), domain)
        rows = feature_store.feature_table(
            scored, table, keep=[F.col(incremental.EVENT_ID[domain]).alias("_event_id")]
        )
        recs = feature_store.online_records(table, rows)
        out = recs if out is None else out.unionByName(recs)
    path = os.path.join(run, "online")
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "feature_table"
    ).parquet(path)
    return spark.read.parquet(path).select(
        "feature_table", "entity_id", "online_key", "event_timestamp", "features"
    )


def feature_table_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the payment feature table from an early load, then merge the late batch twice.

    Merging re-scores only the days of the 7-day buckets the batch touches and overwrites
    those ``event_date`` partitions, so the table equals a full recompute and a repeated merge
    changes nothing.
    """
    run = new_run_dir(spark, "feature_table_upsert")
    landing, table_dir = os.path.join(run, "landing"), os.path.join(run, "table")
    payments = tables.read_table(spark, base_dir, "payment_events").where(
        F.col("event_timestamp").isNotNull()
    )
    cut = F.lit("2024-12-23 00:00:00").cast("timestamp")
    first = payments.where(F.col("kafka_timestamp") < cut)
    late = payments.where(~(F.col("kafka_timestamp") < cut))
    merge_payments(spark, first, landing, table_dir, batch_id=0)
    merge_payments(spark, late, landing, table_dir, batch_id=1)
    merge_payments(spark, late, landing, table_dir, batch_id=1)
    return spark.read.parquet(table_dir).select(
        F.col("event_id").alias("transaction_id"), "entity_id", "event_timestamp", "event_date",
        "transaction_count_1hr", "transaction_count_24hr", "avg_transaction_amount_24hr",
        "composite_fraud_score", "should_block_transaction", "requires_additional_auth",
    )


def merge_payments(spark: SparkSession, batch: DataFrame, landing: str, table_dir: str,
                   batch_id: int) -> list:
    """Land a batch of payments and rebuild the feature-table dates its buckets touch."""
    dates = incremental.touched_dates(batch)
    if not dates:
        return []
    incremental.land_typed(batch, landing, batch_id)
    rebuild = incremental.expand_dates(dates, "payment")
    rows = incremental.landed_rows(spark, landing, rebuild, batch.columns)
    scored = incremental.score_domain(rows, "payment")
    table = feature_store.feature_table(
        scored, "transaction_features", keep=[F.col("transaction_id").alias("event_id")]
    )
    incremental.overwrite_dates(table, table_dir)
    return rebuild

