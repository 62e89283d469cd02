"""User sessions kept on a stream: merged while they are open, written once when they have closed.

An event is late when its session could not have stayed open: thirty minutes after it are over at the
watermark it meets.  A session has closed when no event that is still in time could reach it, which
is two such gaps after its last event.  The state between batches is a row for each open session.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.sequences import user_sessions
from riskloom.session import path_exists
from riskloom.streaming.arrivals import Arrivals

SESSION = ("user_id string, session_start timestamp, session_end timestamp, events long, claims long, payments long, "
           "total_paid double, max_risk_score double")
ACTIVITY = "activity"


def activity(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Claims and payments with a user as one table of events."""
    def side(df: DataFrame, source: str, id_col: str, amount) -> DataFrame:
        return df.where("user_id is not null and event_timestamp is not null").select(
            F.concat(F.lit(source), F.lit(":"), id_col).alias("event_key"), F.lit(source).alias("source"), "user_id",
            "event_timestamp", "risk_score", amount.alias("amount"), "kafka_timestamp")

    return side(claims, "claim", "claim_id", F.lit(None).cast("double")).unionByName(
        side(payments, "payment", "transaction_id", F.col("amount")))


def merged(sessions: DataFrame) -> DataFrame:
    """Sessions of the same user joined where one starts before the end of another."""
    by_start = Window.partitionBy("user_id").orderBy("session_start")
    ended = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("session_start") > ended, F.lit(True)).cast("int")
    return (sessions.withColumn("_opens", opens).withColumn("_n", F.sum("_opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("user_id", "_n").agg(
                F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                *[F.sum(c).alias(c) for c in ("events", "claims", "payments", "total_paid")],
                F.max("max_risk_score").alias("max_risk_score")).drop("_n"))


class SessionJob:
    """Keeps sessions from micro-batches of ``activity`` rows, which must come in arrival order."""

    def __init__(self, spark: SparkSession, root: str, gap_minutes: int = 30):
        self.spark, self.root, self.gap = spark, root, gap_minutes
        self.folder, self.arrivals = os.path.join(root, "sessions"), Arrivals(spark, root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            reached = self.arrivals.take(batch_id, {ACTIVITY: batch}, {ACTIVITY: "event_key"}, ["kafka_timestamp"]).get(ACTIVITY)
        finally:
            batch.unpersist()
        gap, events = self.gap * 60_000_000, self.arrivals.events(ACTIVITY)
        sessions = self._open(batch_id - 1)
        if events is not None:
            in_time = F.col("watermark").isNull() | (F.unix_micros("event_timestamp") + gap > F.unix_micros("watermark"))
            new = events.where((F.col("batch_id") == batch_id) & in_time)
            new = user_sessions(new.where("source = 'claim'").withColumnRenamed("event_key", "claim_id"),
                                new.where("source = 'payment'").withColumnRenamed("event_key", "transaction_id"), self.gap)
            sessions = merged(sessions.unionByName(new))
        closed = F.lit(False) if reached is None else F.unix_micros("session_end") + gap <= reached
        self._write(sessions.withColumn("closed", closed), batch_id)

    def finish(self, last_batch: int) -> None:
        """Closes the sessions that are still open, for a stream that has ended."""
        self._write(self._open(last_batch).withColumn("closed", F.lit(True)), last_batch + 1)

    def _write(self, sessions: DataFrame, batch_id: int) -> None:
        sessions.write.mode("overwrite").partitionBy("closed").parquet(os.path.join(self.folder, f"batch_id={batch_id}"))

    def _all(self) -> DataFrame:
        if not path_exists(self.spark, self.folder):
            return self.spark.createDataFrame([], f"{SESSION}, closed boolean, batch_id int")
        return self.spark.read.schema(f"{SESSION}, closed boolean, batch_id int").parquet(self.folder)

    def _open(self, batch_id: int) -> DataFrame:
        return self._all().where((F.col("batch_id") == batch_id) & ~F.col("closed")).drop("closed", "batch_id")

    def sessions(self) -> DataFrame:
        """The sessions that have closed."""
        return self._all().where("closed").drop("closed", "batch_id")

    def start(self, stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return (stream.writeStream.foreachBatch(self)
                .option("checkpointLocation", os.path.join(self.root, "checkpoint"))
                .trigger(**(trigger or {"processingTime": "60 seconds"})).start())
