"""Watermarked tumbling aggregates maintained by Structured Streaming in append mode.

A row is dropped when its bucket has already closed (bucket end at or before the watermark of
earlier micro-batches); each bucket is emitted once, when the watermark passes its end.
Repeats of an event id are removed by a streaming ``dropDuplicates`` keyed on the id and the
bucket, so the dedup state lives exactly as long as the bucket and is evicted with it.
Distinct counts use ``size(collect_set(...))`` because exact ``count_distinct`` is not
supported on streams; the sets are bounded by the distinct merchants or locations one user
touches in one hour.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators import buckets

WATERMARK = "2 minutes"
#: With this setting on, Spark holds rows against the watermark of the batch before the last one,
#: and a row whose bucket has just closed would still count.
CHAINED = "spark.sql.streaming.statefulOperator.allowMultiple"


def _bucketed(stream: DataFrame, id_col: str, size: str) -> DataFrame:
    df = stream.where(F.col("event_timestamp").isNotNull()).withWatermark(
        "event_timestamp", WATERMARK
    )
    df = df.withColumn("w", F.window("event_timestamp", size))
    return df.dropDuplicates([id_col, "w"])


def transaction_windows(stream: DataFrame) -> DataFrame:
    """Hourly per-user payment aggregates of a payment stream."""
    df = _bucketed(stream, "transaction_id", "1 hour").where(F.col("user_id").isNotNull())
    agg = df.groupBy("user_id", "w").agg(
        F.count(F.lit(1)).alias("transaction_count_1hr"),
        F.sum("amount").alias("total_amount_1hr"),
        F.avg("amount").alias("avg_transaction_amount_1hr"),
        F.max("amount").alias("max_transaction_amount_1hr"),
        F.size(F.collect_set("merchant_name")).cast("bigint").alias("distinct_merchants_1hr"),
        F.size(F.collect_set("location")).cast("bigint").alias("distinct_locations_1hr"),
        F.count_if(F.col("is_online")).alias("online_transactions_1hr"),
    )
    return agg.select(
        "user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        *[c for c in agg.columns if c not in ("user_id", "w")],
    )


def device_windows(stream: DataFrame) -> DataFrame:
    """Five-minute per-device reading aggregates of a telemetry stream."""
    df = _bucketed(stream, "telemetry_id", "5 minutes").where(F.col("device_id").isNotNull())
    agg = df.groupBy("device_id", "w").agg(*buckets.device_5min_measures())
    agg = agg.select(
        "device_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        *[c for c in agg.columns if c not in ("device_id", "w")],
    )
    return buckets.with_device_5min_ratios(agg)


def _start(df: DataFrame, out_root: str, trigger: dict, name: str) -> StreamingQuery:
    conf = df.sparkSession.conf
    before = conf.get(CHAINED)
    conf.set(CHAINED, "false")  # the query keeps the value that it starts with
    try:
        return (
            df.writeStream.queryName(name)
            .outputMode("append")
            .format("parquet")
            .option("path", os.path.join(out_root, "table"))
            .option("checkpointLocation", os.path.join(out_root, "checkpoint"))
            .trigger(**trigger)
            .start()
        )
    finally:
        conf.set(CHAINED, before)


def start_transaction_windows(stream: DataFrame, out_root: str,
                              trigger: dict | None = None) -> StreamingQuery:
    return _start(transaction_windows(stream), out_root,
                  trigger or {"processingTime": "60 seconds"}, "transaction_windows")


def start_device_windows(stream: DataFrame, out_root: str,
                         trigger: dict | None = None) -> StreamingQuery:
    return _start(device_windows(stream), out_root,
                  trigger or {"processingTime": "60 seconds"}, "device_windows")
