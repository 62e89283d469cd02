"""Tables whose rows are written once, when the time bucket that they belong to has closed.

A bucket closes when the watermark reaches its end; from then on every event of it is late and left
out.  So a table is final as far as it goes, each event is read once for each table, and nothing is
computed again for late events.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.time import bucket_end, bucket_start, size_micros
from riskloom.operators import buckets
from riskloom.operators import claims as claim_rules
from riskloom.sources import message_log, tables
from riskloom.streaming.arrivals import Arrivals, side_by_side

BROKER_ORDER = ["kafka_timestamp", *message_log.MESSAGE_KEY]
#: The part of a table that was written when its log had ended.
AT_END = -1


class ClosingTable(NamedTuple):
    """What is made of a kind of events when a bucket of ``size`` closes."""

    kind: str
    size: str
    build: Callable[[DataFrame], DataFrame]


BUCKET_TABLES = {
    "claims_1hr": ClosingTable("claim", "1h", buckets.claims_1hr),
    "claims_6hr": ClosingTable("claim", "6h", buckets.claims_6hr),
    "claims_24hr": ClosingTable("claim", "24h", buckets.claims_24hr),
    "transactions_1hr": ClosingTable("payment", "1h", buckets.transactions_1hr),
    "transactions_24hr": ClosingTable("payment", "24h", buckets.transactions_24hr),
    "transactions_7d": ClosingTable("payment", "7d", buckets.transactions_7d),
    "merchants_24hr": ClosingTable("payment", "24h", buckets.merchants_24hr),
    "devices_5min": ClosingTable("reading", "5min", buckets.devices_5min),
    "devices_1hr": ClosingTable("reading", "1h", buckets.devices_1hr),
    "devices_24hr": ClosingTable("reading", "24h", buckets.devices_24hr),
    "device_types_1hr": ClosingTable("reading", "1h", buckets.device_types_1hr),
    "sensor_correlation_5min": ClosingTable("reading", "5min", buckets.sensor_correlation_5min),
}
CLAIM_SCORES = {"claim_scores": ClosingTable("claim", "24h", claim_rules.score_claims)}

TYPED = {"claim": "claim_events", "payment": "payment_events", "reading": "device_readings"}


@contextmanager
def log_events(batch: DataFrame, whole: bool = False) -> Iterator[dict[str, DataFrame]]:
    """The valid events of message-log envelopes, by kind; ``whole`` keeps the fields that no score needs.

    All kinds are read off one parsed batch, which is kept until the caller is done with them.  It is
    complete before any kind is read: executors that start on different kinds at once would each parse it.
    """
    columns = {kind: None if whole else tables.COLUMNS[table] for kind, table in TYPED.items()}
    fields = None if whole else {c for names in columns.values() for c in names}
    parsed = message_log.valid_messages(message_log.parse_messages(batch, fields)).persist()
    try:
        parsed.count()
        yield {kind: message_log.typed_events(parsed, kind, columns[kind]) for kind in TYPED}
    finally:
        parsed.unpersist()


@contextmanager
def claim_rows(batch: DataFrame) -> Iterator[dict[str, DataFrame]]:
    """The claims of typed claim rows."""
    claims = batch.select(*tables.COLUMNS["claim_events"]).persist()
    try:
        yield {"claim": claims}
    finally:
        claims.unpersist()


class ClosingJob:
    """Keeps closing tables up to date from a stream's micro-batches.

    ``read`` gives a batch's events by kind, ``order`` is the order in which they arrived.  Each
    table lies in ``table/<name>`` below ``root``, in a part for each batch that closed buckets.
    """

    def __init__(self, spark: SparkSession, root: str, outputs: dict[str, ClosingTable],
                 read: Callable[[DataFrame], AbstractContextManager[dict[str, DataFrame]]], order: Sequence[str]):
        self.spark, self.root, self.outputs, self.read, self.order = spark, root, outputs, read, order
        self.arrivals = Arrivals(spark, root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with self.read(batch) as kinds:
            ids = {kind: tables.EVENT_ID[TYPED[kind]] for kind in kinds}
            before = self.arrivals.reached(batch_id - 1)
            after = self.arrivals.take(batch_id, kinds, ids, self.order)
        self._close_all(before, after, batch_id)

    def finish(self, last_batch: int) -> None:
        """Closes all buckets that are still open, for a log that has ended."""
        self._close_all(self.arrivals.reached(last_batch), {}, AT_END)

    def _close_all(self, before: dict[str, int], after: dict[str, int], batch_id: int) -> None:
        """Closes buckets of all tables."""
        side_by_side(self._close, [(name, before.get(table.kind), after.get(table.kind), batch_id)
                                   for name, table in self.outputs.items()])

    def _close(self, name: str, before: int | None, after: int | None, batch_id: int) -> None:
        """Writes the buckets whose end the watermark has passed since ``before``."""
        kind, size, build = self.outputs[name]
        if after is None and batch_id != AT_END:
            return
        width = size_micros(size)
        start, end = (None if x is None else x // width * width for x in (before, after))
        if start is not None and start == end:
            return
        rows = self.arrivals.events(kind, start, end)
        if rows is None:
            return
        closes = bucket_end(bucket_start(F.col("event_timestamp"), size), size)
        in_time = F.col("watermark").isNull() | (closes > F.col("watermark"))
        build(rows.where(in_time)).write.mode("overwrite").parquet(self.path(name, batch_id))

    def path(self, name: str, batch_id: int | None = None) -> str:
        folder = os.path.join(self.root, "table", name)
        return folder if batch_id is None else os.path.join(folder, f"batch_id={batch_id}")

    def table(self, name: str) -> DataFrame:
        """All that a table holds so far."""
        return self.spark.read.parquet(self.path(name)).drop("batch_id")

    def start(self, stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return (stream.writeStream.foreachBatch(self)
                .option("checkpointLocation", os.path.join(self.root, "checkpoint"))
                .trigger(**(trigger or {"processingTime": "60 seconds"})).start())


def bucket_tables_job(spark: SparkSession, root: str) -> ClosingJob:
    """All twelve bucket tables, from a stream of message-log envelopes."""
    return ClosingJob(spark, root, BUCKET_TABLES, log_events, BROKER_ORDER)


def claim_scores_job(spark: SparkSession, root: str) -> ClosingJob:
    """Every claim's score once its day has closed, from a stream of typed claim rows."""
    return ClosingJob(spark, root, CLAIM_SCORES, claim_rows, ["kafka_timestamp"])


def measures(table: DataFrame, name: str) -> DataFrame:
    """A bucket table with a row for each entity, bucket and measure; times become seconds."""
    entity = table.columns[0]

    def value(column: str) -> Column:
        if table.schema[column].dataType.typeName() == "timestamp":
            return F.unix_micros(column) / 1e6
        return F.col(column).cast("double")

    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), value(c).alias("value")) for c in table.columns
                                if c not in (entity, "window_start", "window_end")]))
    return table.select(F.lit(name).alias("table_name"), F.col(entity).alias("entity"), "window_start", "window_end",
                        pairs.alias("m")).select("table_name", "entity", "window_start", "window_end", "m.measure", "m.value")
