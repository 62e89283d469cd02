"""Monitoring over the parsed message log: totals, mixes, throughput, ordering and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.time import bucket_end, bucket_start, seconds_between
from riskloom.operators.sequences import previous_row, running_max_before

HIGH_RISK = 0.7


def batch_metrics(parsed: DataFrame) -> DataFrame:
    """Totals over messages with an event time, whatever their type or status."""
    df = parsed.where(F.col("event_timestamp").isNotNull())
    return df.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("event_type").alias("event_types"),
        F.coalesce(F.avg("risk_number"), F.lit(0.0)).alias("avg_risk_score"),
        F.count_if(F.col("risk_number") > HIGH_RISK).alias("high_risk_events"),
    )


def _valid(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == F.lit("valid"))


def event_mix(parsed: DataFrame) -> DataFrame:
    counts = _valid(parsed).groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    total = F.sum("events").over(Window.partitionBy())
    return counts.select("event_type", "events", (F.col("events") / total).alias("share"))


def risk_distribution(parsed: DataFrame) -> DataFrame:
    """Low [0, 0.3], medium (0.3, 0.7], high (0.7, 1]; always three rows."""
    r = F.col("risk_number")
    one = _valid(parsed).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(r.between(0.0, 0.3)).alias("low"),
        F.count_if((r > 0.3) & (r <= 0.7)).alias("medium"),
        F.count_if((r > 0.7) & (r <= 1.0)).alias("high"),
    )
    rows = F.inline(F.array(*[
        F.struct(F.lit(b).alias("band"), F.col(b).alias("events"), F.col("_n").alias("_n"))
        for b in ("low", "medium", "high")
    ]))
    return one.select(rows).select(
        "band", "events",
        F.coalesce(F.try_divide(F.col("events").cast("double"), F.col("_n")), F.lit(0.0)).alias("share"),
    )


def domain_profile(parsed: DataFrame) -> DataFrame:
    et = F.col("event_type")
    label = (
        F.when(et == "financial_transaction", F.coalesce(F.col("payload.is_fraud"), F.lit(False)))
        .when(et == "iot_telemetry", F.coalesce(F.col("payload.is_anomaly"), F.lit(False)))
    )
    agg = _valid(parsed).groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("risk_number").alias("avg_risk"),
        F.count_if(F.col("risk_number") > HIGH_RISK).alias("high_risk"),
        F.avg(label.cast("double")).alias("label_rate"),
    )
    return agg.withColumn("mean_plausible", F.col("avg_risk").between(0.1, 0.9))


def ingest_throughput(parsed: DataFrame, target_rate: float = 1000.0) -> DataFrame:
    """Per topic and broker-time minute: rates, sizes, target ratio and success rate."""
    agg = parsed.withColumn(
        "window_start", bucket_start(F.col("kafka_timestamp"), "1min")
    ).groupBy("topic", "window_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("bytes"),
        F.count_if(F.col("status") == "valid").alias("ok"),
        F.count_if(F.col("status") == "rejected").alias("failed"),
    )
    mps = F.col("messages") / F.lit(60.0)
    return agg.select(
        "topic", "window_start", "messages", "bytes",
        mps.alias("messages_per_second"),
        (F.col("bytes") / F.lit(60.0)).alias("bytes_per_second"),
        (F.col("bytes") / F.col("messages")).alias("avg_message_bytes"),
        (mps / F.lit(float(target_rate)) if target_rate else F.lit(0.0)).alias("target_ratio"),
        "ok", "failed",
        F.coalesce(
            F.try_divide(F.col("ok").cast("double"), F.col("ok") + F.col("failed")), F.lit(0.0)
        ).alias("success_rate"),
    )


def throughput_stability(throughput: DataFrame, samples: int = 10) -> DataFrame:
    """Mean rate over each topic's last ``samples`` windows and ``1 - stddev_pop / mean``."""
    w = Window.partitionBy("topic").orderBy(F.col("window_start").desc())
    last = throughput.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= samples)
    agg = last.groupBy("topic").agg(
        F.count(F.lit(1)).cast("int").alias("samples"),
        F.avg("messages_per_second").alias("avg_rate"),
        F.stddev_pop("messages_per_second").alias("_sd"),
    )
    return agg.select(
        "topic", "samples", "avg_rate",
        F.when(F.col("avg_rate") == 0, F.lit(0.0))
        .otherwise(F.lit(1.0) - F.col("_sd") / F.col("avg_rate")).alias("stability"),
    )


def hourly_kpis(parsed: DataFrame) -> DataFrame:
    """Dashboard tiles per event hour with percent change from the hour just before."""
    agg = _valid(parsed).withColumn(
        "hour_start", bucket_start(F.col("event_timestamp"), "1h")
    ).groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("scores_processed"),
        F.count_if(F.col("risk_number") > HIGH_RISK).alias("high_risk_events"),
        F.count_distinct("user_id").alias("active_users"),
    )
    # The hourly table has one row per hour with events, so an ordered window over it is
    # bounded by the time span; the previous row only counts when it is the hour just before.
    w = Window.orderBy("hour_start")
    is_prev = F.lag("hour_start").over(w) == F.col("hour_start") - F.expr("INTERVAL 1 HOUR")
    j = agg.withColumns({
        f"_p{c}": F.when(is_prev, F.lag(c).over(w))
        for c in ("scores_processed", "high_risk_events", "active_users")
    }).withColumnsRenamed({
        "_pscores_processed": "_ps", "_phigh_risk_events": "_ph", "_pactive_users": "_pu",
    })

    def change(cur, prv):
        return F.when(F.col(prv) != 0, F.lit(100.0) * (F.col(cur) - F.col(prv)) / F.col(prv))

    sc = change("scores_processed", "_ps")
    return j.select(
        "hour_start",
        (F.col("scores_processed") / F.lit(3600.0)).alias("events_per_second"),
        "scores_processed", "high_risk_events", "active_users",
        sc.alias("scores_change"),
        change("high_risk_events", "_ph").alias("high_risk_change"),
        change("active_users", "_pu").alias("users_change"),
        F.when(sc > 0, "up").when(sc < 0, "down").when(sc == 0, "stable").alias("trend"),
    )


# Offsets per block when walking a log partition in offset order.
OFFSET_BLOCK = 1 << 20


def out_of_order_audit(parsed: DataFrame, offset_block: int = OFFSET_BLOCK) -> DataFrame:
    """Event-time gap to the previous message (offset order) within each log partition."""
    df = parsed.where(F.col("event_timestamp").isNotNull()).select(
        "topic", "partition", "offset", "event_timestamp"
    )
    df = previous_row(
        df, ["topic", "partition"], ["offset"], F.floor(F.col("offset") / F.lit(offset_block)),
        ["event_timestamp"],
    )
    gap = seconds_between(F.col("event_timestamp"), F.col("_prev.event_timestamp"))
    return df.select(
        "topic", "partition", "offset", "event_timestamp",
        F.col("_prev.offset").alias("previous_offset"),
        gap.alias("gap_seconds"),
        (gap < 0).alias("is_violation"),
    )


def duplicate_message_audit(envelopes: DataFrame) -> DataFrame:
    """Per topic: log rows, distinct messages, replays, tombstones and producer retries."""
    per_msg = envelopes.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("value").alias("value")
    )
    agg = per_msg.groupBy("topic").agg(
        F.sum("_rows").cast("bigint").alias("log_rows"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
        F.count_distinct("value").alias("distinct_values"),
    )
    return agg.select(
        "topic", "log_rows", "messages",
        (F.col("log_rows") - F.col("messages")).alias("replayed_rows"),
        "tombstones", "distinct_values",
        (F.col("messages") - F.col("tombstones") - F.col("distinct_values")).alias("retried_messages"),
    )


def late_event_audit(parsed: DataFrame, delay_seconds: int = 120,
                     block: str = "1min") -> DataFrame:
    """Watermark each valid message meets on arrival, per event type, in broker order.

    The watermark is the latest event time among the type's earlier messages minus the delay;
    ``dropped_1hr`` says whether an hourly window holding the event had already closed.
    """
    df = _valid(parsed).select(
        "topic", "partition", "offset", "event_type", "event_timestamp", "kafka_timestamp"
    )
    df = running_max_before(
        df, ["event_type"], ["kafka_timestamp", "topic", "partition", "offset"],
        bucket_start(F.col("kafka_timestamp"), block), "event_timestamp", "_seen",
    )
    wm = F.col("_seen") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    df = df.withColumn("watermark", wm)
    hour_end = bucket_end(bucket_start(F.col("event_timestamp"), "1h"), "1h")
    return df.select(
        "topic", "partition", "offset", "event_type", "event_timestamp", "kafka_timestamp",
        "watermark",
        seconds_between(F.col("watermark"), F.col("event_timestamp")).alias("lateness_seconds"),
        F.coalesce(F.col("event_timestamp") < F.col("watermark"), F.lit(False)).alias("is_late"),
        F.coalesce(hour_end <= F.col("watermark"), F.lit(False)).alias("dropped_1hr"),
    )
