"""Payment scorecard: user and merchant bucket features, then the fraud rules.

User features come from the 1 h, 24 h and 7 d buckets (7-day buckets start on Thursday because
they are epoch-aligned); merchant activity from the merchant's 24 h bucket.  The two keys need
two joins of the events; the user-side aggregates are first combined per (user, hour) so each
key costs one event shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.rules import ladder, weighted_sum
from riskloom.functions.time import utc_hour
from riskloom.operators import buckets

# Decision thresholds on the composite fraud score.
BLOCK_ABOVE = 0.85
CHALLENGE_ABOVE = 0.6

SCORE_COLUMNS = [
    "transaction_id", "user_id", "merchant_name", "event_timestamp", "amount", "risk_score",
    "transaction_count_1hr", "transaction_count_24hr", "avg_transaction_amount_24hr",
    "stddev_transaction_amount_24hr", "distinct_locations_24hr", "max_transaction_amount_7d",
    "avg_transaction_amount_7d", "merchant_transaction_count_24hr", "amount_zscore",
    "velocity_risk_score", "amount_spike_risk", "time_pattern_risk", "merchant_risk_score",
    "location_change_risk", "composite_fraud_score", "fraud_probability",
    "should_block_transaction", "requires_additional_auth",
]


def attach_payment_buckets(payments: DataFrame, merchants: DataFrame | None = None) -> DataFrame:
    users = buckets.attach_buckets(payments, "user_id", "1h", [
        ("1h", buckets.transactions_1hr(payments), ["transaction_count_1hr"]),
        ("24h", buckets.transactions_24hr(payments), [
            "transaction_count_24hr", "avg_transaction_amount_24hr",
            "stddev_transaction_amount_24hr", "distinct_locations_24hr",
        ]),
        ("7d", buckets.transactions_7d(payments), [
            "max_transaction_amount_7d", "avg_transaction_amount_7d",
        ]),
    ])
    return buckets.attach_buckets(users, "merchant_name", "24h", [
        ("24h", buckets.merchants_24hr(payments) if merchants is None else merchants,
         ["merchant_transaction_count_24hr"]),
    ])


def velocity_risk(count_1: Column) -> Column:
    return ladder(count_1, [(">", 10, 1.0), (">", 5, 0.7), (">", 2, 0.4)], 0.0)


def spike_risk(amount: Column, max_ref: Column, avg_ref: Column) -> Column:
    return (
        F.when(amount > F.lit(2.0) * max_ref, F.lit(1.0))
        .when(amount > F.lit(5.0) * avg_ref, F.lit(0.8))
        .otherwise(F.lit(0.0))
    )


def time_pattern_risk(ts: Column) -> Column:
    hour = utc_hour(ts)
    return (
        F.when(hour.between(2, 5), F.lit(0.8))
        .when(hour.between(22, 23), F.lit(0.4))
        .otherwise(F.lit(0.0))
    )


def merchant_risk(count_24: Column) -> Column:
    return ladder(count_24, [("<", 5, 0.6), (">", 1000, 0.3)], 0.1)


def location_risk(distinct_24: Column) -> Column:
    return ladder(distinct_24, [(">", 5, 0.9), (">", 3, 0.6)], 0.0)


def composite(risk, velocity, spike, time_risk, merchant, location) -> Column:
    return weighted_sum([
        (0.3, risk), (0.25, velocity), (0.2, spike), (0.1, time_risk), (0.1, merchant),
        (0.05, location),
    ])


def fraud_probability(score: Column) -> Column:
    return ladder(score, [(">", 0.8, 0.95), (">", 0.6, 0.75), (">", 0.4, 0.45)], 0.1)


def decisions(score: Column) -> dict[str, Column]:
    return {
        "fraud_probability": fraud_probability(score),
        "should_block_transaction": score > BLOCK_ABOVE,
        "requires_additional_auth": (score > CHALLENGE_ABOVE) & (score <= BLOCK_ABOVE),
    }


def score_payment_rules(df: DataFrame) -> DataFrame:
    """Apply the fraud rules to rows that already carry their bucket features."""
    df = df.withColumns({
        "amount_zscore": (F.col("amount") - F.col("avg_transaction_amount_24hr"))
        / (F.col("stddev_transaction_amount_24hr") + F.lit(0.001)),
        "velocity_risk_score": velocity_risk(F.col("transaction_count_1hr")),
        "amount_spike_risk": spike_risk(
            F.col("amount"), F.col("max_transaction_amount_7d"), F.col("avg_transaction_amount_7d")
        ),
        "time_pattern_risk": time_pattern_risk(F.col("event_timestamp")),
        "merchant_risk_score": merchant_risk(F.col("merchant_transaction_count_24hr")),
        "location_change_risk": location_risk(F.col("distinct_locations_24hr")),
    })
    df = df.withColumn("composite_fraud_score", composite(
        F.col("risk_score"), F.col("velocity_risk_score"), F.col("amount_spike_risk"),
        F.col("time_pattern_risk"), F.col("merchant_risk_score"), F.col("location_change_risk"),
    ))
    return df.withColumns(decisions(F.col("composite_fraud_score")))


def score_transactions(payments: DataFrame, keep: Sequence[str] = (),
                       merchants: DataFrame | None = None) -> DataFrame:
    """Bucket features and fraud scores, one row per (deduplicated) payment.

    ``keep`` names extra input columns to carry through.  ``merchants`` gives the merchants' daily
    payment counts where ``payments`` holds only some users' payments.
    """
    keep = [c for c in keep if c not in SCORE_COLUMNS]
    return score_payment_rules(attach_payment_buckets(payments, merchants)).select(*SCORE_COLUMNS, *keep)
