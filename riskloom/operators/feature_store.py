"""Feature tables (offline layout), the online snapshot and point-in-time retrieval."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.time import bucket_start, utc_date

HEADER = ["entity_id", "event_timestamp", "created_timestamp", "event_date"]

# Feature columns of each offline table, after the header.
FEATURES = {
    "claims_features": [
        "claim_count_1hr", "claim_count_24hr", "avg_claim_amount_24hr", "composite_risk_score",
        "claim_frequency_score", "requires_manual_review", "risk_category",
    ],
    "transaction_features": [
        "transaction_count_1hr", "transaction_count_24hr", "avg_transaction_amount_24hr",
        "composite_fraud_score", "velocity_risk_score", "fraud_probability",
        "should_block_transaction", "requires_additional_auth",
    ],
    "iot_features": [
        "iot_anomaly_score_5min", "anomaly_count_1hr", "composite_anomaly_score", "alert_level",
        "requires_immediate_attention", "predicted_failure_hours",
    ],
    "merchant_features": [
        "merchant_transaction_count_24hr", "merchant_avg_amount_24hr",
        "merchant_unique_users_24hr",
    ],
}
ENTITY = {
    "claims_features": "user_id",
    "transaction_features": "user_id",
    "iot_features": "device_id",
    "merchant_features": "merchant_name",
}
EVENT_ID = {
    "claims_features": "claim_id",
    "transaction_features": "transaction_id",
    "iot_features": "telemetry_id",
}


def feature_table(scored: DataFrame, table: str, created: Column | None = None,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Shape scored rows into an offline feature table: header columns, then features.

    ``keep`` carries extra columns (such as the event id) after the features.
    """
    created = created if created is not None else F.current_timestamp()
    ts = F.col("event_timestamp")
    return scored.select(
        F.col(ENTITY[table]).alias("entity_id"), ts.alias("event_timestamp"),
        created.alias("created_timestamp"), utc_date(ts).alias("event_date"),
        *FEATURES[table], *keep,
    )


def merchant_feature_table(merchants_24hr: DataFrame, created: Column | None = None) -> DataFrame:
    """Daily merchant activity as a feature table; the bucket start stands for the event time."""
    rows = merchants_24hr.withColumn("event_timestamp", F.col("window_start"))
    return feature_table(rows, "merchant_features", created)


def latest_per_entity(rows: DataFrame, feats: Sequence[str]) -> DataFrame:
    """One row per ``entity_id``: latest ``event_timestamp``, ties to the smallest ``_event_id``."""
    # Order key: newest time first, then smallest id.  ``min_by`` on (-time, id) picks it.
    order = F.struct(F.negative(F.unix_micros("event_timestamp")).alias("t"), F.col("_event_id"))
    best = rows.where(F.col("entity_id").isNotNull()).groupBy("entity_id").agg(
        F.min_by(F.struct("event_timestamp", *feats), order).alias("_row")
    )
    return best.select("entity_id", "_row.*")


def online_records(table: str, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The latest row of each entity as an online record; ``keep`` carries extra columns."""
    feats = FEATURES[table]
    best = latest_per_entity(rows, [*feats, *keep])
    return best.select(
        F.lit(table).alias("feature_table"),
        "entity_id",
        F.concat(F.lit(table + ":"), F.col("entity_id")).alias("online_key"),
        "event_timestamp",
        F.to_json(F.struct(*feats), {"ignoreNullFields": "false"}).alias("features"), *keep,
    )


def features_as_of(labels: DataFrame, features: DataFrame, columns: Sequence[str],
                   label_time: str = "reported_at", block: str = "1h") -> DataFrame:
    """For each label, the same user's newest feature row at or before the label time.

    Ties on time go to the largest ``transaction_id``.  Candidates from the label's own hour
    come from an equi-join on (user, hour) restricted to earlier rows; candidates from earlier
    hours come from an hourly "last row" summary walked with a window per user, whose size is
    the number of active hours, not rows.  The better of the two wins.
    """
    rec = F.struct(F.col("event_timestamp"), F.col("transaction_id"), *[F.col(c) for c in columns])
    order = F.struct(F.col("event_timestamp"), F.col("transaction_id"))
    feats = features.where(F.col("user_id").isNotNull()).withColumn(
        "_h", bucket_start(F.col("event_timestamp"), block)
    )
    labs = labels.withColumn("_h", bucket_start(F.col(label_time), block))
    same = labs.select("report_id", "user_id", "_h", label_time).join(
        feats.select("user_id", "_h", "event_timestamp", "transaction_id", *columns),
        ["user_id", "_h"],
    ).where(F.col("event_timestamp") <= F.col(label_time)).groupBy("report_id").agg(
        F.max_by(rec, order).alias("_same")
    )
    hourly = feats.groupBy("user_id", "_h").agg(F.max_by(rec, order).alias("_last"))
    walk = hourly.select("user_id", "_h", "_last", F.lit(None).cast("string").alias("report_id"),
                         F.lit(1).alias("_kind")).unionByName(
        labs.select("user_id", "_h", "report_id", F.lit(0).alias("_kind")),
        allowMissingColumns=True,
    )
    w = Window.partitionBy("user_id").orderBy("_h", "_kind").rowsBetween(
        Window.unboundedPreceding, 0
    )
    earlier = walk.withColumn("_earlier", F.last("_last", ignorenulls=True).over(w)).where(
        F.col("_kind") == 0
    ).select("report_id", "_earlier")
    out = labs.join(same, "report_id", "left").join(earlier, "report_id", "left")
    best = F.when(F.col("_same").isNotNull(), F.col("_same")).otherwise(F.col("_earlier"))
    return out.withColumn("_best", best)
