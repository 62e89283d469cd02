"""Claim scorecard: bucket features per user, then the claim rules.

``score_claims`` attaches each claim's 1 h, 6 h and 24 h bucket features (the bucket holds the
claim itself and later claims of the same user) and derives the z-score, frequency, velocity
and deviation risks, the weighted composite, its category and the manual-review decision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.rules import ladder, weighted_sum
from riskloom.functions.time import day_of_week_monday0, epoch_seconds, is_night_hour, utc_hour
from riskloom.operators import buckets

# Category thresholds on the composite: high needs the maximum score.
CATEGORY_HIGH = 1.0
CATEGORY_MEDIUM = 0.7

SCORE_COLUMNS = [
    "claim_id", "user_id", "event_timestamp", "claim_amount", "risk_score",
    "claim_count_1hr", "claim_count_6hr", "claim_count_24hr", "avg_claim_amount_24hr",
    "stddev_claim_amount_24hr", "last_claim_timestamp", "claim_amount_zscore",
    "claim_frequency_score", "time_since_last_claim_hours", "is_weekend_claim", "is_night_claim",
    "claim_velocity_risk", "amount_deviation_risk", "composite_risk_score", "risk_category",
    "requires_manual_review", "processing_timestamp",
]


def attach_claim_buckets(claims: DataFrame) -> DataFrame:
    return buckets.attach_buckets(claims, "user_id", "1h", [
        ("1h", buckets.claims_1hr(claims), ["claim_count_1hr"]),
        ("6h", buckets.claims_6hr(claims), ["claim_count_6hr"]),
        ("24h", buckets.claims_24hr(claims), [
            "claim_count_24hr", "avg_claim_amount_24hr", "stddev_claim_amount_24hr",
            "last_claim_timestamp",
        ]),
    ])


def frequency_score(count_24: Column) -> Column:
    return ladder(count_24, [(">", 3, 1.0), (">", 1, 0.6)], 0.1)


def velocity_risk(count_1: Column, count_6: Column) -> Column:
    return (
        F.when(count_1 >= 2, F.lit(1.0)).when(count_6 >= 3, F.lit(0.8)).otherwise(F.lit(0.0))
    )


def deviation_risk(zscore: Column) -> Column:
    return ladder(F.abs(zscore), [(">", 3, 1.0), (">", 2, 0.7)], 0.0)


def zscore(value: Column, mean: Column, stddev: Column) -> Column:
    return (value - mean) / (stddev + F.lit(0.001))


def composite(risk: Column, freq: Column, vel: Column, dev: Column) -> Column:
    return weighted_sum([(0.4, risk), (0.2, freq), (0.2, vel), (0.2, dev)])


def category(score: Column) -> Column:
    return ladder(score, [(">=", CATEGORY_HIGH, "high"), (">=", CATEGORY_MEDIUM, "medium")], "low")


def score_claim_rules(df: DataFrame, processing_time: Column | None = None) -> DataFrame:
    """Apply the claim rules to rows that already carry their bucket features."""
    ts = F.col("event_timestamp")
    hour = utc_hour(ts)
    df = df.withColumns({
        "claim_amount_zscore": zscore(
            F.col("claim_amount"), F.col("avg_claim_amount_24hr"), F.col("stddev_claim_amount_24hr")
        ),
        "claim_frequency_score": frequency_score(F.col("claim_count_24hr")),
        "time_since_last_claim_hours": (
            epoch_seconds(ts) - epoch_seconds(F.col("last_claim_timestamp"))
        ) / F.lit(3600.0),
        "is_weekend_claim": (day_of_week_monday0(ts) >= 5).cast("int"),
        "is_night_claim": is_night_hour(hour).cast("int"),
        "claim_velocity_risk": velocity_risk(F.col("claim_count_1hr"), F.col("claim_count_6hr")),
    })
    df = df.withColumn("amount_deviation_risk", deviation_risk(F.col("claim_amount_zscore")))
    df = df.withColumn("composite_risk_score", composite(
        F.col("risk_score"), F.col("claim_frequency_score"), F.col("claim_velocity_risk"),
        F.col("amount_deviation_risk"),
    ))
    score = F.col("composite_risk_score")
    return df.withColumns({
        "risk_category": category(score),
        "requires_manual_review": (score > 0.8)
        | (F.col("claim_amount") > 50000)
        | (F.col("claim_count_24hr") > 2),
        "processing_timestamp": processing_time if processing_time is not None
        else F.current_timestamp(),
    })


def score_claims(
    claims: DataFrame, processing_time: Column | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Bucket features and claim scores, one row per (deduplicated) claim.

    ``keep`` names extra input columns to carry through.
    """
    keep = [c for c in keep if c not in SCORE_COLUMNS]
    scored = score_claim_rules(attach_claim_buckets(claims), processing_time)
    return scored.select(*SCORE_COLUMNS, *keep)
