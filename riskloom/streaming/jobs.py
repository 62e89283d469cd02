"""Streaming jobs over the message log.

Every job parses the log with the declared payload schemas and runs in ``foreachBatch``: rows
are landed by event date and batch id, then only the days whose buckets the batch touched are
re-scored and written back by ``event_date`` partition.  Writes are partition overwrites keyed
by batch id or date, so a micro-batch replayed after a failure replaces its own output; errors
propagate, so a failed batch is never committed.  Each query has its own checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.time import utc_date, utc_iso
from riskloom.operators import claims as claim_rules
from riskloom.operators import combined, feature_store, monitoring
from riskloom.operators import payments as payment_rules
from riskloom.operators import telemetry as device_rules
from riskloom.session import path_exists
from riskloom.sources import message_log, schemas, tables
from riskloom.streaming import incremental

WATERMARK = "2 minutes"
#: Offsets that share a folder of the monitoring job's record of counted messages.
OFFSET_BLOCK = 100_000_000
DEFAULT_TRIGGER = {"processingTime": "60 seconds"}
TABLE = {"claim": "claims_features", "payment": "transaction_features", "reading": "iot_features"}
EVENT_TYPE = {"claim": "insurance_claim", "payment": "financial_transaction",
              "reading": "iot_telemetry"}


def file_log_stream(spark: SparkSession, source_dir: str):
    """The message log from Parquet envelope files; a micro-batch takes all that are new."""
    return spark.readStream.schema(schemas.ENVELOPE).parquet(source_dir)


def kafka_log_stream(spark: SparkSession, bootstrap_servers: str,
                     topics: list[str] | None = None, options: dict[str, str] | None = None):
    """The message log read from Kafka (needs the Kafka connector on the classpath).

    A micro-batch takes everything that has arrived, and offsets that have expired unread are an
    error.  ``options`` go to the source as they are, such as security settings or a
    ``maxOffsetsPerTrigger`` that keeps up with the topics.
    """
    topics = topics or list(schemas.TOPICS.values())
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "latest")
        .option("failOnDataLoss", "true")
        .options(**(options or {}))
        .load()
        .select("key", "value", "topic", "partition", "offset", "timestamp")
    )


def parsed_stream(envelopes: DataFrame, domains: list[str] | None = None) -> DataFrame:
    """Parse and validate each message; the event-time watermark bounds late rows.

    With ``domains`` only the payload fields that their scores read are parsed.
    """
    fields = None if domains is None else {c for d in domains for c in tables.COLUMNS[incremental.TABLE[d]]}
    return message_log.parse_messages(envelopes, fields).withWatermark("event_timestamp", WATERMARK)


def _start(df: DataFrame, handler, checkpoint: str, trigger: dict, name: str) -> StreamingQuery:
    return (
        df.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


class RescoringJob:
    """Land valid events of ``domains`` per micro-batch and rebuild the touched dates.

    ``outputs`` maps a table folder to a builder taking ``{domain: scored rows}`` (restricted
    to the rebuilt dates) and returning rows with an ``event_date`` column.  With ``alerting``
    each of these rows gets its event's non-NULL fields as JSON in ``details``, and rebuilt dates
    that have no rows left are cleared.
    """

    def __init__(self, spark: SparkSession, domains: list[str], root: str,
                 outputs: dict[str, Callable[[dict[str, DataFrame]], DataFrame | None]],
                 alerting: bool = False):
        self.spark, self.domains, self.root, self.outputs = spark, domains, root, outputs
        self.alerting = alerting

    def landing(self, domain: str) -> str:
        return os.path.join(self.root, "landing", domain)

    def columns(self, domain: str) -> list[str]:
        """What is landed of an event: all of it for alerts, else what the scores read."""
        return incremental.typed_columns(domain) if self.alerting else tables.COLUMNS[incremental.TABLE[domain]]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = message_log.valid_messages(batch).persist()
        try:
            touched: dict[str, list[dt.date]] = {}
            for d, dates in incremental.touched_dates_by_route(batch, self.domains).items():
                typed = incremental.valid_typed(batch, d, self.columns(d))
                incremental.land_typed(typed, self.landing(d), batch_id)
                touched[d] = incremental.expand_dates(dates, d)
            if not touched:
                return
            rebuild = sorted({x for ds in touched.values() for x in ds})
            scored, landed = {}, {}
            for d in self.domains:
                if not path_exists(self.spark, self.landing(d)):
                    continue
                landed[d] = incremental.landed_rows(
                    self.spark, self.landing(d), incremental.expand_dates(rebuild, d), self.columns(d)
                )
                s = incremental.score_domain(landed[d], d)
                scored[d] = s.where(utc_date(F.col("event_timestamp")).isin(rebuild))
            for table_dir, build in self.outputs.items():
                out = build(scored)
                if self.alerting:
                    out = out.persist()
                    try:
                        incremental.overwrite_dates(_with_details(out, landed), table_dir, rebuild)
                    finally:
                        out.unpersist()
                elif out is not None:
                    incremental.overwrite_dates(out, table_dir)
        finally:
            batch.unpersist()


def feature_table_builder(domain: str):
    table = TABLE[domain]
    event_id = incremental.EVENT_ID[domain]

    def build(scored: dict[str, DataFrame]) -> DataFrame | None:
        if domain not in scored:
            return None
        return feature_store.feature_table(
            scored[domain], table, keep=[F.col(event_id).alias("event_id")]
        )

    return build


def start_feature_job(stream: DataFrame, domain: str, root: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Log -> offline feature table of one domain, appended by ``event_date``."""
    table_dir = os.path.join(root, "table")
    job = RescoringJob(stream.sparkSession, [domain], root,
                       {table_dir: feature_table_builder(domain)})
    return _start(parsed_stream(message_log.maybe_of_type(stream, EVENT_TYPE[domain]), [domain]), job,
                  os.path.join(root, "checkpoint"), trigger or DEFAULT_TRIGGER, f"{TABLE[domain]}_job")


def _all_scored(scored: dict[str, DataFrame]) -> DataFrame:
    return combined.all_scored(scored.get("claim"), scored.get("payment"), scored.get("reading"))


def _event_json(domain_cols: list[str]) -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in domain_cols]), {"ignoreNullFields": "true"})


def _with_details(alerts: DataFrame, landed: dict[str, DataFrame]) -> DataFrame:
    """Alerts with their events as JSON text, which is made for these events only."""
    texts = None
    for domain, rows in landed.items():
        event_id, event_type = incremental.EVENT_ID[domain], EVENT_TYPE[domain]
        ids = alerts.where(F.col("event_type") == event_type).select(F.col("event_id").alias(event_id))
        rows = rows.join(ids, event_id, "left_semi").select(
            *tables.COLUMNS[incremental.TABLE[domain]], _event_json(rows.columns).alias("_event"))
        text = tables.first_delivery(rows, event_id).select(
            F.col(event_id).alias("event_id"), F.lit(event_type).alias("event_type"),
            F.concat(F.lit('{"event_data":'), "_event", F.lit("}")).alias("details"))
        texts = text if texts is None else texts.unionByName(text)
    return alerts.join(texts, ["event_id", "event_type"], "left")


def alert_builder(scored: dict[str, DataFrame]) -> DataFrame:
    alerts = combined.alert_records(_all_scored(scored))
    return alerts.select(
        "alert_id", "timestamp", "event_type", "entity_id", "risk_score", "alert_level",
        "requires_action", "event_id", utc_date(F.col("timestamp")).alias("event_date"),
    )


def publish_builder(scored: dict[str, DataFrame]) -> DataFrame:
    rows = _all_scored(scored)
    score = F.coalesce("composite_risk_score", "composite_fraud_score", "composite_anomaly_score")
    value = F.to_json(F.struct(
        F.col("event_id"), F.col("event_type"), F.col("entity_id"),
        utc_iso(F.col("event_timestamp")).alias("event_timestamp"), score.alias("score"),
    ), {"ignoreNullFields": "false"})
    return rows.select(
        F.lit(schemas.SCORES_TOPIC).alias("topic"),
        F.encode(F.col("entity_id"), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
        "event_id", "event_type",
        utc_date(F.col("event_timestamp")).alias("event_date"),
    )


def start_alert_job(stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Log -> alert records (one per qualifying event), rebuilt by event date."""
    job = RescoringJob(stream.sparkSession, ["claim", "payment", "reading"], root,
                       {os.path.join(root, "table"): alert_builder}, alerting=True)
    return _start(parsed_stream(stream), job, os.path.join(root, "checkpoint"),
                  trigger or DEFAULT_TRIGGER, "alerts_job")


def start_publish_job(stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Log -> one risk-scores envelope per scored event, rebuilt by event date."""
    job = RescoringJob(stream.sparkSession, ["claim", "payment", "reading"], root,
                       {os.path.join(root, "table"): publish_builder})
    return _start(parsed_stream(stream, job.domains), job, os.path.join(root, "checkpoint"),
                  trigger or DEFAULT_TRIGGER, "score_publish_job")


def uncounted_messages(messages: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """The messages of a batch that no earlier batch has brought.

    ``folder`` keeps the keys of all messages by blocks of offsets, so that only blocks in which
    the batch has messages are read.  A replayed batch gives the same rows again.
    """
    spark, key = messages.sparkSession, message_log.MESSAGE_KEY
    block = F.expr(f"offset div {OFFSET_BLOCK}")
    touched = [os.path.join(folder, f"block={r.block}") for r in messages.select(block.alias("block")).distinct().collect()]
    touched = [x for x in touched if path_exists(spark, x)]
    if touched:
        known = spark.read.option("basePath", folder).parquet(*touched).where(F.col("batch_id") < batch_id)
        messages = messages.join(known.select(*key), key, "left_anti")
    (
        messages.select(*key, block.alias("block"), F.lit(batch_id).cast("bigint").alias("batch_id"))
        .hint("rebalance", "block").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("block", "batch_id").parquet(folder)
    )
    return messages


def start_monitoring_job(stream: DataFrame, root: str, application: str = "riskloom",
                         environment: str = "production",
                         trigger: dict | None = None) -> StreamingQuery:
    """One metrics row per micro-batch, keyed (and overwritten) by batch id.

    A message counts in the first batch that brings it; later copies don't count.
    """
    table_dir = os.path.join(root, "table")

    def handler(batch: DataFrame, batch_id: int) -> None:
        # What is counted of a message is much smaller than the message, so copies are told apart afterwards.
        found = message_log.parse_messages(batch, ()).select(*message_log.MESSAGE_KEY, *message_log.FINDINGS).persist()
        try:
            msgs = uncounted_messages(message_log.distinct_messages(found), os.path.join(root, "counted"), batch_id)
            row = monitoring.batch_metrics(msgs).select(
                F.lit(batch_id).cast("bigint").alias("batch_id"), "*",
                F.current_timestamp().alias("recorded_at"),
                F.lit(application).alias("application"), F.lit(environment).alias("environment"),
            )
            (
                row.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id").parquet(table_dir)
            )
        finally:
            found.unpersist()

    return _start(stream, handler, os.path.join(root, "checkpoint"),
                  trigger or DEFAULT_TRIGGER, "monitoring_job")
