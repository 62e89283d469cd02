"""Ordered-sequence operators that keep every window partition bounded.

A plain ``lag`` over ``partitionBy(entity)`` sends a whole entity (or a whole log partition)
to one task.  ``previous_row`` instead splits each sequence into blocks of a column that grows
with the order (an offset range, a time bucket): rows find their predecessor inside their block
with a window, and the first row of a block takes the last row of the nearest earlier non-empty
block from a per-block summary.  Window partitions are then bounded by the block size and the
summary windows by the number of blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.time import bucket_start


def previous_row(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[str],
    block: Column,
    carry: Sequence[str],
    out: str = "_prev",
) -> DataFrame:
    """Add struct ``out`` holding ``order + carry`` of the previous row in ``order``.

    ``block`` must be non-decreasing along ``order`` within a partition; ``order`` must be a
    total order (ties would make the predecessor ambiguous).  NULL for a sequence's first row.
    The block summary is read off the same (partition, block) window, so the input is
    shuffled once and both uses share that exchange.
    """
    fields = list(dict.fromkeys([*order, *carry]))
    rec = F.struct(*[F.col(c) for c in fields])
    w = Window.partitionBy(*partition, "_blk").orderBy(*[F.col(c) for c in order])
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    inner = df.withColumn("_blk", block).withColumns({
        out: F.lag(rec).over(w),
        "_first": F.row_number().over(w) == 1,
        "_last": F.last(rec).over(whole),
    })
    wb = Window.partitionBy(*partition).orderBy("_blk")
    carried = inner.where("_first").select(
        *partition, "_blk", F.lag("_last").over(wb).alias("_carry")
    )
    joined = inner.join(carried, [*partition, "_blk"], "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("_carry"))).drop(
        "_blk", "_carry", "_first", "_last"
    )


def running_max_before(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over all earlier rows in ``order`` (NULL if none).

    Earlier rows of the same block come from a bounded window; earlier blocks contribute the
    running maximum of their per-block maxima, read off the same window partitioning.
    """
    w = Window.partitionBy(*partition, "_blk").orderBy(*[F.col(c) for c in order])
    inner = df.withColumn("_blk", block).withColumns({
        "_in": F.max(value).over(w.rowsBetween(Window.unboundedPreceding, -1)),
        "_bmax": F.max(value).over(
            w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        "_first": F.row_number().over(w) == 1,
    })
    wb = Window.partitionBy(*partition).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = inner.where("_first").select(
        *partition, "_blk", F.max("_bmax").over(wb).alias("_carry")
    )
    joined = inner.join(carried, [*partition, "_blk"], "left")
    return joined.withColumn(out, F.greatest("_in", "_carry")).drop(
        "_blk", "_in", "_bmax", "_first", "_carry"
    )


def anomaly_runs(readings: DataFrame, block: Column | None = None) -> DataFrame:
    """Per device, the run of consecutive anomalous readings ending at each reading.

    Readings are ordered by (event time, telemetry id).  Each device's sequence is cut into
    blocks (UTC days by default); within a block, row numbers and the latest normal row come
    from bounded windows, and a per-block summary carries the row count, the latest normal
    position and the latest run start across blocks, so a run may span any number of blocks.
    """
    df = readings.where(F.col("device_id").isNotNull()).select(
        "telemetry_id", "device_id", "event_timestamp", "is_anomaly", "anomaly_type"
    )
    anomalous = F.coalesce(F.col("is_anomaly"), F.lit(False))
    df = df.withColumn("_anom", anomalous)
    order = ["event_timestamp", "telemetry_id"]
    blk = block if block is not None else bucket_start(F.col("event_timestamp"), "24h")
    df = previous_row(df, ["device_id"], order, blk, ["_anom"])
    is_start = F.col("_anom") & ~F.coalesce(F.col("_prev._anom"), F.lit(False))
    df = df.withColumns({
        "_blk": blk,
        "_start": F.when(is_start, F.struct(
            F.col("event_timestamp").alias("ts"), F.col("anomaly_type").alias("type")
        )),
    })
    w = Window.partitionBy("device_id", "_blk").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_rn", F.row_number().over(w))
    df = df.withColumns({
        "_last_normal": F.max(F.when(~F.col("_anom"), F.col("_rn"))).over(upto),
        "_run_start": F.last("_start", ignorenulls=True).over(upto),
    })
    summary = df.groupBy("device_id", "_blk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(~F.col("_anom"), F.col("_rn"))).alias("_bnormal"),
        F.max_by(F.col("_start"), F.when(F.col("_start").isNotNull(), F.col("_rn"))).alias("_bstart"),
    )
    before = Window.partitionBy("device_id").orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    summary = summary.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    summary = summary.select(
        "device_id", "_blk", "_offset",
        F.max(F.col("_offset") + F.col("_bnormal")).over(before).alias("_carry_normal"),
        F.last("_bstart", ignorenulls=True).over(before).alias("_carry_start"),
    )
    df = df.join(summary, ["device_id", "_blk"], "left")
    idx = F.col("_offset") + F.col("_rn")
    last_normal = F.coalesce(
        F.col("_offset") + F.col("_last_normal"), F.col("_carry_normal"), F.lit(0)
    )
    run_start = F.coalesce(F.col("_run_start"), F.col("_carry_start"))
    anom = F.col("_anom")
    return df.select(
        "telemetry_id", "device_id", "event_timestamp", "is_anomaly",
        F.when(anom, idx - last_normal).otherwise(F.lit(0)).cast("int").alias("run_length"),
        F.when(anom, run_start["ts"]).alias("run_start"),
        F.when(anom, run_start["type"]).alias("run_anomaly_type"),
    )


def fill_forward(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the latest non-NULL ``value`` at or before each row in ``order``.

    Within a block a bounded window carries it forward; a block without one takes the latest
    value of the earlier blocks from their per-block summaries.
    """
    w = Window.partitionBy(*partition, "_blk").orderBy(*[F.col(c) for c in order])
    inner = df.withColumn("_blk", block).withColumns({
        "_in": F.last(value, ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "_blast": F.last(value, ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        "_first": F.row_number().over(w) == 1,
    })
    wb = Window.partitionBy(*partition).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = inner.where("_first").select(
        *partition, "_blk", F.last("_blast", ignorenulls=True).over(wb).alias("_carry")
    )
    joined = inner.join(carried, [*partition, "_blk"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_in"), F.col("_carry"))).drop(
        "_blk", "_in", "_blast", "_first", "_carry"
    )


def user_sessions(claims: DataFrame, payments: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per user, split where the next event is more than the gap later.

    A session starts at an event whose predecessor is more than ``gap_minutes`` earlier (or
    absent); every event then takes the latest start at or before it.  Both steps walk each
    user's events in UTC-day blocks, so no window partition holds more than one user-day, and
    the sessions themselves come from a ``groupBy`` reduced map-side.
    """
    events = claims.select(
        "user_id", "event_timestamp", "risk_score", F.lit(1).alias("_src"),
        F.col("claim_id").alias("_id"), F.lit(None).cast("double").alias("_amt"),
    ).unionByName(payments.select(
        "user_id", "event_timestamp", "risk_score", F.lit(2).alias("_src"),
        F.col("transaction_id").alias("_id"), F.col("amount").alias("_amt"),
    )).where(F.col("user_id").isNotNull())
    order = ["event_timestamp", "_src", "_id"]
    day = bucket_start(F.col("event_timestamp"), "24h")
    with_prev = previous_row(events, ["user_id"], order, day, [])
    gap = F.unix_micros("event_timestamp") - F.unix_micros(F.col("_prev.event_timestamp"))
    starts = with_prev.withColumn(
        "_start",
        F.when(
            F.col("_prev").isNull() | (gap > F.lit(gap_minutes * 60 * 1_000_000)),
            F.col("event_timestamp"),
        ),
    ).drop("_prev")
    tagged = fill_forward(starts, ["user_id"], order, day, "_start", "session_start")
    agg = tagged.groupBy("user_id", "session_start").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_src") == 1).alias("claims"),
        F.count_if(F.col("_src") == 2).alias("payments"),
        F.coalesce(F.sum("_amt"), F.lit(0.0)).alias("total_paid"),
        F.max("risk_score").alias("max_risk_score"),
        F.max("event_timestamp").alias("_last"),
    )
    return agg.select(
        "user_id", "session_start",
        (F.col("_last") + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")).alias("session_end"),
        "events", "claims", "payments", "total_paid", "max_risk_score",
    )


def sliding_transaction_windows(payments: DataFrame, size: str = "1 hour",
                                slide: str = "15 minutes") -> DataFrame:
    """Per user, payments over windows of ``size`` starting every ``slide`` (epoch-aligned)."""
    agg = payments.where(F.col("user_id").isNotNull()).groupBy(
        "user_id", F.window("event_timestamp", size, slide).alias("w")
    ).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        F.count_distinct("merchant_name").alias("distinct_merchants"),
    )
    return agg.select(
        "user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "transaction_count", "total_amount", "distinct_merchants",
    )
