"""Base risk rules for events that arrive unscored, and the triage grades derived from them.

Each rule adds weighted indicator terms, clamps to [0, 1] and rounds to three decimals.  A
missing profile or a NULL input yields NULL rather than a clamped value, so an unknown score is
never mistaken for a low or a maximal one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.rules import clamp_unit, flag, lookup, round_half_away
from riskloom.functions.time import utc_hour
from riskloom.operators.lookups import with_watch_flag

# Network quality penalty and criticality multiplier of the device rule.
NETWORK_PENALTY = {"excellent": 0.0, "good": 0.05, "fair": 0.1, "poor": 0.2}
CRITICALITY_FACTOR = {"low": 0.8, "medium": 1.0, "high": 1.2, "critical": 1.5}
# Category term of the payment rule, by the category's risk level.
CATEGORY_TERM = {"low": 0.0, "medium": 0.05, "high": 0.1}


def _night(ts: Column) -> Column:
    hour = utc_hour(ts)
    return (hour < 6) | (hour > 22)


def _null_if_any(value: Column, inputs: list[Column]) -> Column:
    cond = None
    for c in inputs:
        cond = c.isNull() if cond is None else cond | c.isNull()
    return F.when(cond, F.lit(None).cast("double")).otherwise(value)


def claim_base_risk(claims: DataFrame, policyholders: DataFrame, watchlist: DataFrame) -> DataFrame:
    """``claim_id, user_id, claim_amount, risk_unrounded, base_risk_score`` per claim."""
    prof = policyholders.select(
        "user_id",
        F.col("location").alias("_p_location"),
        F.col("credit_score").alias("_p_credit"),
        F.col("claim_history_count").alias("_p_history"),
        F.col("policy_tenure_years").alias("_p_tenure"),
        F.col("risk_score").alias("_p_risk"),
        F.lit(True).alias("_p_found"),
    )
    df = claims.select("claim_id", "user_id", "claim_amount", "event_timestamp").join(
        prof, "user_id", "left"
    )
    df = with_watch_flag(df, "_p_location", watchlist, "claim_location", "_watched")
    amount, history, credit = F.col("claim_amount"), F.col("_p_history"), F.col("_p_credit")
    raw = (
        F.col("_p_risk")
        + F.lit(0.2) * F.least(amount / F.lit(50000.0), F.lit(1.0))
        + F.lit(0.15) * F.least(history / F.lit(10.0), F.lit(1.0))
        + F.lit(0.2) * flag(F.col("_watched"))
        + F.lit(0.1) * flag(_night(F.col("event_timestamp")))
        + F.lit(0.1) * F.greatest(F.lit(0.0), (F.lit(700.0) - credit) / F.lit(400.0))
        + F.lit(0.3) * flag(F.col("_p_tenure") < 1)
    )
    guarded = _null_if_any(raw, [
        F.col("_p_found"), F.col("_p_risk"), amount, history, F.col("_p_location"), credit,
        F.col("_p_tenure"),
    ])
    return df.select(
        "claim_id", "user_id", "claim_amount",
        clamp_unit(guarded).alias("risk_unrounded"),
    ).withColumn("base_risk_score", round_half_away(F.col("risk_unrounded"), 3))


def claim_triage(base: DataFrame) -> DataFrame:
    """Priority and flags from ``risk_unrounded`` (three-valued when it is NULL)."""
    r = F.col("risk_unrounded")
    return base.select(
        "claim_id", "risk_unrounded",
        F.when(r > 0.8, "high").when(r > 0.5, "medium").when(r.isNotNull(), "low").alias("priority"),
        (r > 0.75).alias("requires_investigation"),
        ((r < 0.3) & (F.col("claim_amount") < 5000)).alias("auto_approved"),
    )


def transaction_base_risk(payments: DataFrame, accounts: DataFrame, category_risk: DataFrame,
                          watchlist: DataFrame) -> DataFrame:
    """``transaction_id, user_id, risk_unrounded, base_risk_score`` per payment.

    The fraud label is deliberately not an input: the rule must score unlabeled traffic.
    """
    acct = accounts.select(
        "user_id",
        F.col("account_age_days").alias("_a_age"),
        F.col("credit_limit").alias("_a_limit"),
        F.col("avg_monthly_spending").alias("_a_spend"),
        F.lit(True).alias("_a_found"),
    )
    cats = category_risk.select(
        F.col("category").alias("_c_category"), F.col("risk_level").alias("_c_level")
    )
    df = payments.select(
        "transaction_id", "user_id", "amount", "category", "location", "merchant_name",
        "is_online", "event_timestamp",
    ).join(acct, "user_id", "left")
    df = df.join(cats, F.col("category") == F.col("_c_category"), "left")
    df = with_watch_flag(df, "location", watchlist, "country", "_w_country")
    df = with_watch_flag(df, "merchant_name", watchlist, "merchant", "_w_merchant")
    amount = F.col("amount")
    size = (
        F.when(amount > F.lit(0.8) * F.col("_a_limit"), F.lit(0.2))
        .when(amount > F.lit(0.5) * F.col("_a_spend"), F.lit(0.1))
        .otherwise(F.lit(0.0))
    )
    cat_term = lookup(F.col("_c_level"), CATEGORY_TERM)
    raw = (
        size
        + F.lit(0.15) * flag(F.col("_w_country"))
        + F.lit(0.2) * flag(F.col("_w_merchant"))
        + F.lit(0.05) * flag(_night(F.col("event_timestamp")))
        + F.lit(0.05) * flag(F.col("is_online"))
        + F.lit(0.1) * flag(F.col("_a_age") < 90)
        + cat_term
    )
    guarded = _null_if_any(raw, [
        F.col("_a_found"), F.col("_c_category"), amount, F.col("_a_limit"), F.col("_a_spend"),
        cat_term,
    ])
    return df.select(
        "transaction_id", "user_id", clamp_unit(guarded).alias("risk_unrounded"),
    ).withColumn("base_risk_score", round_half_away(F.col("risk_unrounded"), 3))


def range_maps(sensor_ranges: DataFrame) -> DataFrame:
    """One row per device type with a map sensor -> (normal_min, normal_max)."""
    ranges = sensor_ranges.dropDuplicates(["device_type", "sensor"])
    return ranges.groupBy("device_type").agg(
        F.map_from_entries(F.collect_list(F.struct(
            F.col("sensor"), F.struct(F.col("normal_min").alias("lo"), F.col("normal_max").alias("hi"))
        ))).alias("_ranges")
    )


def sensor_range_deviation(readings: DataFrame, sensor_ranges: DataFrame) -> DataFrame:
    """Range deviation per reading, computed in place with higher-order functions.

    The per-type range map is a lookup of at most a few dozen rows, joined by device type;
    each reading's map is then folded without exploding it, so readings never shuffle.
    """
    maps = range_maps(sensor_ranges).withColumnRenamed("device_type", "_r_type")
    df = readings.join(maps, F.col("device_type") == F.col("_r_type"), "left")
    matched = F.filter(
        F.map_entries(F.col("sensor_readings")),
        lambda e: e["value"].isNotNull()
        & F.coalesce(F.map_contains_key(F.col("_ranges"), e["key"]), F.lit(False)),
    )

    def deviation(e):
        rng = F.element_at(F.col("_ranges"), e["key"])
        lo, hi, v = rng["lo"], rng["hi"], e["value"]
        return (
            F.when(v < lo, (lo - v) / (hi - lo))
            .when(v > hi, (v - hi) / (hi - lo))
            .otherwise(F.lit(0.0))
        )

    devs = F.transform(matched, deviation)
    has_map = F.col("sensor_readings").isNotNull()
    return df.select(
        *[c for c in readings.columns],
        F.when(has_map, F.size(matched)).cast("int").alias("matched_sensors"),
        F.when(has_map, F.size(F.filter(devs, lambda d: d > 0))).cast("int").alias(
            "out_of_range_sensors"
        ),
        F.when(has_map, F.aggregate(
            devs, F.lit(0.0), lambda acc, d: acc + F.lit(0.3) * F.least(d, F.lit(1.0))
        )).alias("range_risk"),
    )


def device_base_risk(with_range: DataFrame) -> DataFrame:
    """Device rule over rows carrying ``range_risk`` (see ``sensor_range_deviation``)."""
    network = lookup(F.col("network_quality"), NETWORK_PENALTY)
    factor = lookup(F.col("criticality"), CRITICALITY_FACTOR)
    raw = (
        F.col("range_risk")
        + F.lit(0.4) * flag(F.col("is_faulty"))
        + F.lit(0.2) * flag(F.col("maintenance_due"))
        + network
        + F.lit(0.15) * flag(F.col("battery_level") < 20)
    ) * factor
    guarded = _null_if_any(raw, [
        F.col("range_risk"), F.col("is_faulty"), F.col("maintenance_due"), network, factor,
    ])
    return with_range.select(
        "telemetry_id", "device_id", "maintenance_due", clamp_unit(guarded).alias("risk_unrounded"),
    ).withColumn("base_risk_score", round_half_away(F.col("risk_unrounded"), 3))


def device_triage(base: DataFrame) -> DataFrame:
    """Severity, source alert level and flags from ``risk_unrounded``; NULL is never critical."""
    r = F.col("risk_unrounded")
    return base.select(
        "telemetry_id", "risk_unrounded",
        F.when(r < 0.3, "low").when(r < 0.6, "medium").when(r < 0.8, "high")
        .when(r.isNotNull(), "critical").alias("anomaly_severity"),
        F.when(r < 0.4, "info").when(r < 0.7, "warning").when(r.isNotNull(), "critical")
        .alias("source_alert_level"),
        (r > 0.7).alias("requires_attention"),
        (F.col("maintenance_due") | (r > 0.8)).alias("maintenance_required"),
    )
