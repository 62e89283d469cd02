"""Row-level checks and tags on the typed event tables: validation, watch-list hits, calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.time import day_of_week_monday0, is_holiday, utc_hour
from riskloom.operators.lookups import watch_values


def reason_array(checks: list[tuple[str, Column]]) -> Column:
    """Sorted array of distinct codes whose predicate is true (NULL predicates count as false)."""
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks
    ]))))


def _bad_score(col: Column) -> Column:
    return col.isNull() | ~col.between(0.0, 1.0) | F.isnan(col)


def _bad_amount(col: Column) -> Column:
    return col.isNull() | (col <= 0) | F.isnan(col)


def validate_typed(df: DataFrame, source_table: str) -> DataFrame:
    """Failing rows of one typed table with their sorted reason codes; passing rows vanish."""
    ts_missing = F.col("event_timestamp").isNull()
    if source_table == "claim_events":
        event_id = "claim_id"
        checks = [
            ("missing_time", ts_missing),
            ("missing_field", F.col("user_id").isNull() | F.col("claim_type").isNull()),
            ("bad_risk_score", _bad_score(F.col("risk_score"))),
            ("bad_amount", _bad_amount(F.col("claim_amount"))),
        ]
    elif source_table == "payment_events":
        event_id = "transaction_id"
        checks = [
            ("missing_time", ts_missing),
            ("missing_field", F.col("user_id").isNull()),
            ("bad_risk_score", _bad_score(F.col("risk_score"))),
            ("bad_amount", _bad_amount(F.col("amount"))),
        ]
    elif source_table == "device_readings":
        event_id = "telemetry_id"
        checks = [
            ("missing_time", ts_missing),
            ("missing_field", F.col("device_id").isNull() | F.col("device_type").isNull()
             | F.col("sensor_readings").isNull()),
            ("bad_risk_score", _bad_score(F.col("risk_score"))),
        ]
    else:
        raise ValueError(f"unknown event table {source_table!r}")
    out = df.select(
        F.lit(source_table).alias("source_table"),
        F.col(event_id).alias("event_id"),
        "event_type",
        "kafka_timestamp",
        reason_array(checks).alias("reasons"),
    )
    return out.where(F.size("reasons") > 0)


def watchlist_hits(claims: DataFrame, payments: DataFrame, watchlist: DataFrame) -> DataFrame:
    """One row per event and watch list it touches (exact text match)."""

    def hits(events, id_col, column, list_name):
        values = watch_values(watchlist, list_name).select(
            F.col("value").alias("matched_value")
        )
        return events.join(values, F.col(column) == F.col("matched_value"), "inner").select(
            F.col(id_col).alias("event_id"),
            "event_type",
            F.lit(list_name).alias("list_name"),
            F.col("user_id").alias("entity_id"),
            "event_timestamp",
            "matched_value",
        )

    return (
        hits(claims, "claim_id", "location", "claim_location")
        .unionByName(hits(payments, "transaction_id", "location", "country"))
        .unionByName(hits(payments, "transaction_id", "merchant_name", "merchant"))
    )


def calendar_parts(events: DataFrame, id_col: str) -> DataFrame:
    """Hour, Monday-based weekday, weekend and holiday flags from the UTC event time."""
    ts = F.col("event_timestamp")
    dow = day_of_week_monday0(ts)
    return events.select(
        F.col(id_col).alias("event_id"),
        "event_type",
        "event_timestamp",
        utc_hour(ts).alias("hour_of_day"),
        dow.cast("int").alias("day_of_week"),
        (dow >= 5).alias("is_weekend"),
        is_holiday(ts).alias("is_holiday"),
    )
