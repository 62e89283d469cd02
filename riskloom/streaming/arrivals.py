"""The events that a stream has accepted, each with the watermark it met on arrival.

Spark's own watermark moves once per micro-batch, so which late rows it drops depends on where
batches are cut.  Jobs whose results are final need a rule that doesn't: here every event meets the
watermark that the events before it have set, within a batch as well as across batches.

State lies in two places below a job's folder.  ``events/<kind>`` holds accepted events by event
date and batch, ``reached`` the latest event time of each kind after each batch.  A batch reads
only what earlier batches wrote and overwrites its own part, so one that is replayed after a
failure gives the same rows again.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.time import bucket_start, utc_date
from riskloom.session import path_exists
from riskloom.streaming.incremental import land_typed

TOGETHER = 6
DELAY_MICROS = 2 * 60 * 1_000_000


def side_by_side(work: Callable, arguments: Iterable[tuple]) -> list:
    """The results of Spark jobs started together; most are too small to fill a cluster alone."""
    with ThreadPoolExecutor(TOGETHER) as pool:
        started = [pool.submit(work, *each) for each in arguments]
    return [each.result() for each in started]


class Arrivals:
    """Accepts the events of a job's micro-batches, which must come in arrival order."""

    def __init__(self, spark: SparkSession, root: str, delay_micros: int = DELAY_MICROS, watermarks: bool = True):
        """Without ``watermarks`` events are stored without them, for jobs that leave no late event out."""
        self.spark, self.root, self.delay, self.watermarks = spark, root, delay_micros, watermarks

    def reached(self, batch_id: int) -> dict[str, int]:
        """The watermark of each kind after a batch, in microseconds since 1970."""
        path = os.path.join(self.root, "reached", str(batch_id))
        if batch_id < 0 or not path_exists(self.spark, path):
            return {}
        return {r.kind: r.latest - self.delay for r in self.spark.read.parquet(path).collect()}

    def take(self, batch_id: int, kinds: dict[str, DataFrame], ids: dict[str, str], order: Sequence[str]) -> dict[str, int]:
        """Accepts a batch's events of each kind and returns the watermarks reached after it.

        Of events with the same id the first one counts.  As copies repeat the event's own time,
        only accepted events of the same dates are searched for them.  An event's watermark is the
        latest event time among those before it in ``order``, less the delay; events that are equal
        in ``order`` don't count for each other.
        """
        before, after = self.reached(batch_id - 1), {}

        def land(kind: str, events: DataFrame) -> None:
            events = events.where(F.col("event_timestamp").isNotNull())
            seen = events.agg(F.max(F.unix_micros("event_timestamp")).alias("latest"),
                              F.collect_set(utc_date(F.col("event_timestamp"))).alias("dates")).first()
            latest = [x for x in (seen.latest, before[kind] + self.delay if kind in before else None) if x is not None]
            if latest:
                after[kind] = max(latest)
            if seen.latest is not None:
                land_typed(self._new(kind, events, ids[kind], order, before.get(kind), seen.dates, batch_id),
                           self._folder(kind), batch_id)

        side_by_side(land, kinds.items())
        rows = self.spark.createDataFrame(list(after.items()), "kind string, latest long")
        rows.coalesce(1).write.mode("overwrite").parquet(os.path.join(self.root, "reached", str(batch_id)))
        return {kind: latest - self.delay for kind, latest in after.items()}

    def _folder(self, kind: str) -> str:
        return os.path.join(self.root, "events", kind)

    def _new(self, kind: str, events: DataFrame, id_col: str, order: Sequence[str], reached: int | None,
             dates: list[dt.date], batch_id: int) -> DataFrame:
        """The events not accepted before, with their watermarks."""
        if self.watermarks:
            events = self._with_watermarks(events, order, reached)
        nulls = sum((F.col(c).isNull().cast("int") for c in events.columns), F.lit(0))
        first = events.groupBy(id_col).agg(
            F.min_by(F.struct(*[c for c in events.columns if c != id_col]), F.struct(*order, nulls)).alias("row")
        ).select(id_col, "row.*").select(*events.columns)
        known = self.events(kind)
        if known is not None:
            known = known.where(F.col("event_date").isin(dates) & (F.col("batch_id") < batch_id))
            first = first.join(known.select(id_col), id_col, "left_anti")
        return first

    def _with_watermarks(self, events: DataFrame, order: Sequence[str], reached: int | None) -> DataFrame:
        """Adds the watermark that each event meets.

        A window finds the latest event time among those before it in its minute of arrival; the
        minutes before count by their own latest time, which takes one small row for each.
        """
        events = events.withColumn("_minute", bucket_start(F.col("kafka_timestamp"), "1min"))
        minutes = events.groupBy("_minute").agg(F.max("event_timestamp").alias("_peak"))
        earlier = F.max("_peak").over(Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1))
        within = Window.partitionBy("_minute").orderBy(*order)
        before = F.max("event_timestamp").over(within.rowsBetween(Window.unboundedPreceding, -1))
        # Of events that are equal in order, all take what the first of them has before it.
        equals = within.rangeBetween(Window.currentRow, Window.currentRow)
        events = events.withColumn("_before", before).withColumn("_before", F.first("_before").over(equals))
        events = events.join(minutes.select("_minute", earlier.alias("_earlier")), "_minute")
        seen = F.greatest(F.unix_micros("_before"), F.unix_micros("_earlier"),
                          F.lit(None if reached is None else reached + self.delay).cast("long"))
        return events.withColumn("watermark", F.timestamp_micros(seen - self.delay)).drop("_minute", "_before", "_earlier")

    def events(self, kind: str, start: int | None = None, end: int | None = None) -> DataFrame | None:
        """Accepted events whose time lies in ``[start, end)``, in microseconds; None if there are none at all."""
        if not path_exists(self.spark, self._folder(kind)):
            return None
        rows = self.spark.read.parquet(self._folder(kind))
        for bound, inside in ((start, "__ge__"), (end, "__lt__")):
            if bound is not None:
                limit = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=bound)
                rows = rows.where(getattr(F.col("event_timestamp"), inside)(F.lit(limit)))
                rows = rows.where(F.col("event_date") >= limit.date() if bound is start else F.col("event_date") <= limit.date())
        return rows
