"""Streaming jobs that follow single events and buckets, run to the end of their tables."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import new_run_dir
from riskloom.sources import replay, tables
from riskloom.streaming import closing, sessions, touched

SLICES = 3
AVAILABLE_NOW = {"availableNow": True}


def _run(df: DataFrame, order: str, make):
    """The job that ``make`` builds, after it has read all of ``df`` in arrival order, and its last batch."""
    spark = df.sparkSession
    run = new_run_dir(spark, "stream")
    job, queries = make(os.path.join(run, "job")), []

    def start(folder: str):
        queries.append(job.start(spark.readStream.schema(df.schema).parquet(folder), AVAILABLE_NOW))
        return queries[-1]

    replay.replay(df, os.path.join(run, "source"), order, SLICES, start)
    return job, len(queries) - 1


def _finished(df: DataFrame, order: str, make):
    """As ``_run``, after the job has closed what was still open at the end."""
    job, last = _run(df, order, lambda root: make(df.sparkSession, root))
    job.finish(last)
    return job


def window_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All twelve bucket tables of the message log, a row for each entity, bucket and measure."""
    job = _finished(tables.read_table(spark, base_dir, "event_log"), "timestamp", closing.bucket_tables_job)
    return reduce(DataFrame.union, [closing.measures(job.table(name), name) for name in closing.BUCKET_TABLES])


def claim_final_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every claim's score, written once its day had closed; late claims are left out."""
    job = _finished(tables.read_table(spark, base_dir, "claim_events"), "kafka_timestamp", closing.claim_scores_job)
    return job.table("claim_scores").select(
        "claim_id", "user_id", "event_timestamp", "claim_count_1hr", "claim_count_6hr", "claim_count_24hr",
        "avg_claim_amount_24hr", "claim_frequency_score", "claim_velocity_risk", "amount_deviation_risk",
        "composite_risk_score", "risk_category", "requires_manual_review")


def online_feature_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The online feature store after the message log, updated in every micro-batch."""
    def make(root: str) -> touched.TouchedScores:
        return touched.TouchedScores(spark, root, touched.OnlineStore(spark, root).update)

    job, _ = _run(tables.read_table(spark, base_dir, "event_log"), "timestamp", make)
    return touched.OnlineStore(spark, job.root).records().select(
        "feature_table", "entity_id", "online_key", "event_timestamp", "score", "features")


def alert_publish_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alerts that hold after the message log, as the last messages sent for them."""
    def make(root: str) -> touched.TouchedScores:
        return touched.TouchedScores(spark, root, touched.AlertTopic(spark, root).publish, whole=True)

    job, _ = _run(tables.read_table(spark, base_dir, "event_log"), "timestamp", make)
    return touched.AlertTopic(spark, job.root).alerts()


def streaming_user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's sessions over claims and payments, written once when they had closed."""
    events = sessions.activity(*[tables.read_table(spark, base_dir, t) for t in ("claim_events", "payment_events")])
    return _finished(events, "kafka_timestamp", sessions.SessionJob).sessions()
