"""Tumbling-bucket aggregates per entity and the join that attaches them back to events.

Buckets are epoch-aligned in UTC, start inclusive and end exclusive.  Each aggregate is a
``groupBy(key, bucket)`` so Spark reduces map-side before the shuffle: a hot user, merchant or
device type only ever ships one partial row per task and bucket.  Distinct counts use
``count_distinct``, which Spark plans as a two-level aggregation keyed by the distinct value, so
it stays skew-safe as well.

Features are attached with ``attach_buckets``: the aggregates of the nested sizes are joined
into one row per (key, finest bucket) first (aggregate-sized data), then events take a single
left join on (key, finest bucket).  Sizes nest because they are epoch-aligned and each divides
the next.  A NULL key never matches, so it gets NULL features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.time import bucket_end, bucket_start

TS = "event_timestamp"


def bucket_aggregate(
    df: DataFrame, key: str, size: str, measures: Sequence[Column], ts: str = TS
) -> DataFrame:
    """One row per non-NULL ``key`` and bucket of ``size`` holding at least one row."""
    out = (
        df.where(F.col(key).isNotNull())
        .withColumn("window_start", bucket_start(F.col(ts), size))
        .groupBy(key, "window_start")
        .agg(*measures)
    )
    first = [key, "window_start"]
    rest = [c for c in out.columns if c not in first]
    return out.select(*first, bucket_end(F.col("window_start"), size).alias("window_end"), *rest)


def temperature(col: str = "sensor_readings") -> Column:
    """The nested temperature sensor value; a missing key or map reads as NULL."""
    return F.try_element_at(F.col(col), F.lit("temperature"))


def humidity(col: str = "sensor_readings") -> Column:
    return F.try_element_at(F.col(col), F.lit("humidity"))


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are present; NULL for < 2 rows or a constant series.

    ``corr`` raises on a zero variance under ANSI mode, so the ratio is formed with
    ``try_divide`` over the regression sums instead.
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


# ---------------------------------------------------------------- claims, per user

def claims_1hr(claims: DataFrame) -> DataFrame:
    return bucket_aggregate(claims, "user_id", "1h", [
        F.count(F.lit(1)).alias("claim_count_1hr"),
        F.sum("claim_amount").alias("total_claim_amount_1hr"),
        F.avg("claim_amount").alias("avg_claim_amount_1hr"),
        F.max("claim_amount").alias("max_claim_amount_1hr"),
        F.stddev_samp("claim_amount").alias("stddev_claim_amount_1hr"),
        F.max(TS).alias("last_claim_timestamp_1hr"),
    ])


def claims_6hr(claims: DataFrame) -> DataFrame:
    return bucket_aggregate(claims, "user_id", "6h", [
        F.count(F.lit(1)).alias("claim_count_6hr"),
        F.sum("claim_amount").alias("total_claim_amount_6hr"),
        F.avg("claim_amount").alias("avg_claim_amount_6hr"),
        F.count_distinct("claim_type").alias("distinct_claim_types_6hr"),
    ])


def claims_24hr(claims: DataFrame) -> DataFrame:
    return bucket_aggregate(claims, "user_id", "24h", [
        F.count(F.lit(1)).alias("claim_count_24hr"),
        F.sum("claim_amount").alias("total_claim_amount_24hr"),
        F.avg("claim_amount").alias("avg_claim_amount_24hr"),
        F.stddev_samp("claim_amount").alias("stddev_claim_amount_24hr"),
        F.max("claim_amount").alias("max_claim_amount_24hr"),
        F.min("claim_amount").alias("min_claim_amount_24hr"),
        F.count_distinct("location").alias("distinct_locations_24hr"),
        F.max(TS).alias("last_claim_timestamp"),
    ])


# ---------------------------------------------------------------- payments, per user / merchant

def transactions_1hr(payments: DataFrame) -> DataFrame:
    return bucket_aggregate(payments, "user_id", "1h", [
        F.count(F.lit(1)).alias("transaction_count_1hr"),
        F.sum("amount").alias("total_amount_1hr"),
        F.avg("amount").alias("avg_transaction_amount_1hr"),
        F.max("amount").alias("max_transaction_amount_1hr"),
        F.count_distinct("merchant_name").alias("distinct_merchants_1hr"),
        F.count_distinct("location").alias("distinct_locations_1hr"),
        F.count_if(F.col("is_online")).alias("online_transactions_1hr"),
    ])


def transactions_24hr(payments: DataFrame) -> DataFrame:
    return bucket_aggregate(payments, "user_id", "24h", [
        F.count(F.lit(1)).alias("transaction_count_24hr"),
        F.sum("amount").alias("total_amount_24hr"),
        F.avg("amount").alias("avg_transaction_amount_24hr"),
        F.stddev_samp("amount").alias("stddev_transaction_amount_24hr"),
        F.max("amount").alias("max_transaction_amount_24hr"),
        F.min("amount").alias("min_transaction_amount_24hr"),
        F.count_distinct("merchant_name").alias("distinct_merchants_24hr"),
        F.count_distinct("location").alias("distinct_locations_24hr"),
        F.count_distinct("category").alias("distinct_categories_24hr"),
    ])


def transactions_7d(payments: DataFrame) -> DataFrame:
    return bucket_aggregate(payments, "user_id", "7d", [
        F.count(F.lit(1)).alias("transaction_count_7d"),
        F.avg("amount").alias("avg_transaction_amount_7d"),
        F.max("amount").alias("max_transaction_amount_7d"),
        F.count_distinct("merchant_name").alias("distinct_merchants_7d"),
    ])


def merchants_24hr(payments: DataFrame) -> DataFrame:
    """Daily activity per exact merchant name.

    A hot merchant is reduced map-side; the exact distinct-user count is planned as a
    two-level aggregate keyed by (merchant, day, user), so no task holds one merchant's users.
    """
    return bucket_aggregate(payments, "merchant_name", "24h", [
        F.count(F.lit(1)).alias("merchant_transaction_count_24hr"),
        F.avg("amount").alias("merchant_avg_amount_24hr"),
        F.count_distinct("user_id").alias("merchant_unique_users_24hr"),
    ])


def merchants_24hr_approx(payments: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """As ``merchants_24hr`` but with an HLL sketch for the distinct-user count.

    The DataSketches HLL sketch keeps a list of coupons while it is small, so low counts come
    out exact, and with ``lg_config_k = 14`` the relative standard error for large counts is
    about 0.8%.  The sketch is a fixed-size mergeable buffer, so a hot merchant costs no more
    memory than a quiet one and no second aggregation level is needed on a stream.
    """
    return bucket_aggregate(payments, "merchant_name", "24h", [
        F.count(F.lit(1)).alias("merchant_transaction_count_24hr"),
        F.avg("amount").alias("merchant_avg_amount_24hr"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_id"), lg_config_k)).alias(
            "approx_unique_users"
        ),
    ])


# ---------------------------------------------------------------- telemetry, per device / type

def devices_5min(readings: DataFrame) -> DataFrame:
    agg = bucket_aggregate(readings, "device_id", "5min", device_5min_measures())
    return with_device_5min_ratios(agg)


def device_5min_measures() -> list[Column]:
    temp = temperature()
    return [
        F.count(F.lit(1)).alias("reading_count_5min"),
        F.count_if(F.col("is_anomaly")).alias("anomaly_count_5min"),
        F.avg("risk_score").alias("avg_risk_score_5min"),
        F.max("risk_score").alias("max_risk_score_5min"),
        F.avg(temp).alias("avg_temperature_5min"),
        F.stddev_samp(temp).alias("stddev_temperature_5min"),
        F.max(temp).alias("max_temperature_5min"),
        F.min(temp).alias("min_temperature_5min"),
    ]


def with_device_5min_ratios(agg: DataFrame) -> DataFrame:
    """Spread ratio ``abs(max - min) / (stddev + 0.001)`` and the anomaly share."""
    return agg.withColumns({
        "sensor_readings_deviation_5min": F.abs(
            F.col("max_temperature_5min") - F.col("min_temperature_5min")
        ) / (F.col("stddev_temperature_5min") + F.lit(0.001)),
        "iot_anomaly_score_5min": F.when(
            F.col("anomaly_count_5min") > 0,
            F.col("anomaly_count_5min").cast("double") / F.col("reading_count_5min"),
        ).otherwise(F.lit(0.0)),
    })


def devices_1hr(readings: DataFrame) -> DataFrame:
    return bucket_aggregate(readings, "device_id", "1h", [
        F.count(F.lit(1)).alias("reading_count_1hr"),
        F.count_if(F.col("is_anomaly")).alias("anomaly_count_1hr"),
        F.avg("packet_loss").alias("avg_packet_loss_1hr"),
        F.avg("latency_ms").alias("avg_latency_1hr"),
        F.max("latency_ms").alias("max_latency_1hr"),
    ])


def devices_24hr(readings: DataFrame) -> DataFrame:
    return bucket_aggregate(readings, "device_id", "24h", [
        F.count(F.lit(1)).alias("reading_count_24hr"),
        F.count_if(F.col("is_anomaly")).alias("anomaly_count_24hr"),
        F.avg("risk_score").alias("avg_risk_score_24hr"),
        F.avg("battery_level").alias("avg_battery_level_24hr"),
        F.min("battery_level").alias("min_battery_level_24hr"),
    ])


def device_types_1hr(readings: DataFrame) -> DataFrame:
    """Per exact device type: only a handful of keys, so the partial aggregate does the work."""
    return bucket_aggregate(readings, "device_type", "1h", [
        F.count(F.lit(1)).alias("device_type_count_1hr"),
        F.avg("risk_score").alias("device_type_avg_risk_1hr"),
        F.count_if(F.col("is_anomaly")).alias("device_type_anomalies_1hr"),
    ])


def sensor_correlation_5min(readings: DataFrame) -> DataFrame:
    """Temperature/humidity correlation per temperature sensor and five-minute bucket."""
    temps = readings.where(F.col("device_type") == F.lit("temperature_sensor"))
    agg = bucket_aggregate(temps, "device_id", "5min", [
        pearson(temperature(), humidity()).alias("temp_humidity_correlation_5min"),
    ])
    r = F.col("temp_humidity_correlation_5min")
    return agg.withColumn("correlation_score_5min", F.coalesce(F.abs(r), F.lit(1.0)))


# ---------------------------------------------------------------- attaching buckets to events

def attach_buckets(
    events: DataFrame,
    key: str,
    finest: str,
    tables: Sequence[tuple[str, DataFrame, Sequence[str]]],
    ts: str = TS,
) -> DataFrame:
    """Left-join each event to the features of the buckets that hold it.

    ``tables`` lists ``(size, aggregate, columns)``, finest size first.  The aggregates are
    combined per (key, finest bucket) and then joined once to the events; every event keeps
    exactly one row, and a NULL key or time gives NULL features.
    """
    fine_size, fine_agg, fine_cols = tables[0]
    assert fine_size == finest
    feats = fine_agg.select(key, F.col("window_start").alias("_b_" + finest), *fine_cols)
    for size, agg, cols in tables[1:]:
        coarse = agg.select(key, F.col("window_start").alias("_b_" + size), *cols)
        feats = feats.withColumn("_b_" + size, bucket_start(F.col("_b_" + finest), size)).join(
            coarse, [key, "_b_" + size], "inner"
        )
    feats = feats.select(key, "_b_" + finest, *[c for _, _, cols in tables for c in cols])
    keyed = events.withColumn("_b_" + finest, bucket_start(F.col(ts), finest))
    return keyed.join(feats, [key, "_b_" + finest], "left").drop("_b_" + finest)
