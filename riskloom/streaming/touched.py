"""Scores kept up to date event by event: online feature records and alert messages.

A new event changes the bucket features of its own user or device only, within the longest bucket
that holds it.  So a micro-batch rescores just the entities it brings events of, in these buckets.
A payment's score also depends on how busy its merchant is that day, but only through a few steps of
its count; users are rescored for that when their merchant crosses such a step.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.time import bucket_start, utc_date, utc_iso
from riskloom.operators import claims, combined, feature_store, payments, telemetry
from riskloom.session import path_exists
from riskloom.sources import message_log, schemas, tables
from riskloom.streaming import incremental
from riskloom.streaming.arrivals import Arrivals, side_by_side
from riskloom.streaming.closing import BROKER_ORDER, TYPED, log_events

ENTITY = {"claim": "user_id", "payment": "user_id", "reading": "device_id"}
LONGEST = {"claim": "24h", "payment": "7d", "reading": "24h"}
SCORE = {"claim": "composite_risk_score", "payment": "composite_fraud_score", "reading": "composite_anomaly_score"}
FEATURE_TABLE = {"claim": "claims_features", "payment": "transaction_features", "reading": "iot_features"}
#: Batches after which the online store is written afresh as a whole.
REWRITE_EVERY = 200


def _dates(rows: DataFrame) -> list[dt.date]:
    """The event dates of ``rows``, at most one value a day."""
    return [r.event_date for r in rows.select("event_date").distinct().collect()]


class TouchedScores:
    """Hands each micro-batch's rescored events to ``output(scored, batch_id)``, by kind."""

    def __init__(self, spark: SparkSession, root: str, output: Callable[[dict[str, DataFrame], int], None], whole: bool = False):
        self.spark, self.root, self.output, self.whole = spark, root, output, whole
        self.arrivals = Arrivals(spark, root, watermarks=False)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ids = {kind: tables.EVENT_ID[table] for kind, table in TYPED.items()}
        with log_events(batch, self.whole) as kinds:
            self.arrivals.take(batch_id, kinds, ids, BROKER_ORDER)
        scored, held = {}, []
        try:
            for kind, rows in zip(TYPED, side_by_side(self._touched, [(kind, batch_id) for kind in TYPED])):
                if rows is not None:
                    held.append(rows.persist())
                    scored[kind] = self._score(kind, rows, batch_id)
            self.output(scored, batch_id)
        finally:
            for df in held:
                df.unpersist()

    def _accepted(self, kind: str, batch_id: int) -> DataFrame | None:
        """All events up to a batch; later ones are there when an old batch is replayed."""
        events = self.arrivals.events(kind)
        return None if events is None else events.where(F.col("batch_id") <= batch_id)

    def _touched(self, kind: str, batch_id: int) -> DataFrame | None:
        """The events that share an entity and its longest bucket with one that the batch brought."""
        events = self._accepted(kind, batch_id)
        if events is None:
            return None
        events = events.withColumn("_span", bucket_start(F.col("event_timestamp"), LONGEST[kind]))
        new = events.where(F.col("batch_id") == batch_id)
        if kind == "payment":
            self._count_merchants(new, batch_id)
            busy = self._merchants(batch_id).where("crossed").select("merchant_name", "event_date")
            customers = events.where(F.col("event_date").isin(_dates(busy)))
            new = new.unionByName(customers.join(busy, ["merchant_name", "event_date"], "left_semi"))
        dates = _dates(new)
        if not dates:
            return None
        touched = events.where(F.col("event_date").isin(incremental.expand_dates(dates, kind)))
        return touched.join(new.select(ENTITY[kind], "_span").distinct(), [ENTITY[kind], "_span"], "left_semi")

    def _count_merchants(self, new: DataFrame, batch_id: int) -> None:
        (new.groupBy("merchant_name", "event_date").count().where("merchant_name is not null")
         .write.mode("overwrite").parquet(os.path.join(self.root, "merchants", f"batch_id={batch_id}")))

    def _merchants(self, batch_id: int) -> DataFrame:
        """Each merchant's payments by day, and whether this batch took them over a step of the risk rule."""
        counts = self.spark.read.parquet(os.path.join(self.root, "merchants")).where(F.col("batch_id") <= batch_id)
        days = counts.groupBy("merchant_name", "event_date").agg(
            F.sum("count").alias("n"), F.sum(F.when(F.col("batch_id") < batch_id, F.col("count"))).alias("old"))
        return days.withColumn("crossed", F.coalesce(payments.merchant_risk(F.col("n")) != payments.merchant_risk(F.col("old")), F.lit(False))
                               & F.col("old").isNotNull())

    def _score(self, kind: str, rows: DataFrame, batch_id: int) -> DataFrame:
        keep = []
        if self.whole:
            fields = F.struct(*[f.name for f in schemas.TYPED[kind].fields])
            rows, keep = rows.withColumn("_event", F.to_json(fields, {"ignoreNullFields": "true"})), ["_event"]
        if kind == "claim":
            return claims.score_claims(rows, keep=keep)
        if kind == "reading":
            return telemetry.score_telemetry(rows, keep=keep)
        days = self._merchants(batch_id).select("merchant_name", F.timestamp_seconds(F.unix_date("event_date").cast("long") * 86400)
                                                .alias("window_start"), F.col("n").alias("merchant_transaction_count_24hr"))
        return payments.score_transactions(rows, keep=keep, merchants=days)

    def start(self, stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return (stream.writeStream.foreachBatch(self)
                .option("checkpointLocation", os.path.join(self.root, "checkpoint"))
                .trigger(**(trigger or {"processingTime": "60 seconds"})).start())


class OnlineStore:
    """The latest features of every entity, by feature table and entity.

    A batch adds new versions of the records it affects and leaves all others alone; readers take
    the version of the latest event, and of that event's versions the last one.  An older event
    that arrives late can therefore refresh its own entity's record but never take it over.  Now
    and then a batch writes the whole store afresh, and older versions are no longer read.
    """

    def __init__(self, spark: SparkSession, root: str, rewrite_every: int = REWRITE_EVERY):
        self.spark, self.folder, self.rewrite_every = spark, os.path.join(root, "store"), rewrite_every

    def update(self, scored: dict[str, DataFrame], batch_id: int) -> None:
        new = None
        for kind, rows in scored.items():
            event_id = F.col(tables.EVENT_ID[TYPED[kind]]).alias("_event_id")
            features = feature_store.feature_table(rows, FEATURE_TABLE[kind], keep=[event_id, F.col(SCORE[kind]).alias("score")])
            records = feature_store.online_records(FEATURE_TABLE[kind], features, keep=["score", "_event_id"])
            new = records if new is None else new.unionByName(records)
        if batch_id and batch_id % self.rewrite_every == 0 and path_exists(self.spark, self.folder):
            old = self._latest(self._versions(batch_id - 1)).drop("batch_id")
            new = old if new is None else self._latest(old.unionByName(new).withColumn("batch_id", F.lit(batch_id))).drop("batch_id")
        if new is not None:
            new.write.mode("overwrite").parquet(os.path.join(self.folder, f"batch_id={batch_id}"))

    def _versions(self, last: int) -> DataFrame:
        return self.spark.read.parquet(self.folder).where(
            F.col("batch_id").between(last // self.rewrite_every * self.rewrite_every, last))

    @staticmethod
    def _latest(versions: DataFrame) -> DataFrame:
        key = ["feature_table", "entity_id"]
        order = F.struct(-F.unix_micros("event_timestamp"), F.col("_event_id"), -F.col("batch_id"))
        rest = F.struct(*[c for c in versions.columns if c not in key])
        return versions.groupBy(*key).agg(F.min_by(rest, order).alias("r")).select(*key, "r.*")

    def records(self) -> DataFrame:
        """The store as it stands."""
        last = self.spark.read.parquet(self.folder).agg(F.max("batch_id")).first()[0]
        return self._latest(self._versions(last)).drop("batch_id", "_event_id")


class AlertTopic:
    """Alerts as messages on the alerts topic, each sent when it is new, has changed or no longer holds.

    Messages lie in an envelope table by event date and batch, which also tells what has been sent.
    A replayed batch gives the same messages and overwrites its own.  With ``kafka`` options, such
    as ``kafka.bootstrap.servers`` and security settings, they are delivered to the broker as well; a
    batch that has been delivered is marked and not sent again.  Only a failure between delivery and
    mark can repeat messages; the last one for an ``alert_id`` always counts.
    """

    def __init__(self, spark: SparkSession, root: str, kafka: dict[str, str] | None = None):
        self.spark, self.root, self.folder, self.kafka = spark, root, os.path.join(root, "messages"), kafka

    def publish(self, scored: dict[str, DataFrame], batch_id: int) -> None:
        if scored:
            now = self._now(scored).persist()
            try:
                self._changed(now, batch_id).write.mode("overwrite").parquet(os.path.join(self.folder, f"batch_id={batch_id}"))
            finally:
                now.unpersist()
        mark = os.path.join(self.root, "delivered", str(batch_id))
        if self.kafka and scored and not path_exists(self.spark, mark):
            sent = self.spark.read.parquet(os.path.join(self.folder, f"batch_id={batch_id}"))
            sent.select("topic", "key", "value").write.format("kafka").options(**self.kafka).save()
            self.spark.range(1).write.parquet(mark)

    def _now(self, scored: dict[str, DataFrame]) -> DataFrame:
        """All rescored events, those that call for an alert with its text."""
        events = combined.all_scored(*[scored.get(kind) for kind in TYPED], keep=["_event"])
        alerts = combined.alert_records(events)
        head = F.to_json(F.struct(
            "alert_id", utc_iso(F.col("timestamp")).alias("timestamp"), "event_type", "entity_id", "risk_score", "alert_level", "requires_action"))
        return events.select("event_id", "event_type", "entity_id", utc_date(F.col("event_timestamp")).alias("event_date")).join(
            alerts.select("event_id", "event_type", "alert_id", F.concat(
                F.substring(head, F.lit(1), F.length(head) - 1), F.lit(',"details":{"event_data":'), "_event", F.lit("}}")).alias("text")),
            ["event_id", "event_type"], "left")

    def _changed(self, now: DataFrame, batch_id: int) -> DataFrame:
        """Messages for the events whose alert is not what was last said of them."""
        before = self._last(batch_id - 1, _dates(now))
        if before is None:
            now = now.where("text is not null")
        else:
            said = F.when(~F.col("withdrawn"), F.decode("value", "UTF-8")).alias("_said")
            now = (now.join(before.select("event_id", "event_type", F.col("alert_id").alias("_sent"), said), ["event_id", "event_type"], "left")
                   .where(~F.col("text").eqNullSafe(F.col("_said"))).withColumn("alert_id", F.coalesce("alert_id", "_sent")))
        value = F.coalesce("text", F.to_json(F.struct("alert_id", F.lit(True).alias("withdrawn"))))
        return now.select(
            F.lit(schemas.ALERTS_TOPIC).alias("topic"), F.encode("entity_id", "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"),
            "alert_id", "event_id", "event_type", "event_date", F.col("text").isNull().alias("withdrawn"))

    def _last(self, batch_id: int, dates: list[dt.date] | None = None) -> DataFrame | None:
        """The last message for each event up to a batch, for events of all or of some dates."""
        if batch_id < 0 or not path_exists(self.spark, self.folder):
            return None
        sent = self.spark.read.parquet(self.folder).where(F.col("batch_id") <= batch_id)
        sent = sent if dates is None else sent.where(F.col("event_date").isin(dates))
        key = ["event_id", "event_type"]
        return sent.groupBy(*key).agg(F.max_by(F.struct(*[c for c in sent.columns if c not in key]), "batch_id").alias("r")).select(*key, "r.*")

    def alerts(self) -> DataFrame:
        """The alerts that hold, each as its last message."""
        body = F.from_json(F.decode("value", "UTF-8"), "risk_score double, alert_level string, entity_id string")
        return self._last(2 ** 62).where("not withdrawn").select(
            "topic", "key", "value", "alert_id", "event_type", body["entity_id"].alias("entity_id"),
            body["risk_score"].alias("risk_score"), body["alert_level"].alias("alert_level"))
