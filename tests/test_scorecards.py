"""Scorecard rules on small hand-built rows: the worked examples and every ladder boundary."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskloom.operators import buckets
from riskloom.operators import claims as claim_rules
from riskloom.operators import payments as payment_rules
from riskloom.operators import telemetry as device_rules

MON = dt.datetime(2024, 1, 15, 10, 50)


def test_claim_rules_worked_example(spark):
    # One pre-aggregated claim row: 5000 against a daily mean of 4500 and spread 500.
    row = spark.createDataFrame(
        [("user1", MON, 5000.0, 0.6, 1, 2, 2, 4500.0, 500.0, MON - dt.timedelta(hours=2))],
        "user_id string, event_timestamp timestamp, claim_amount double, risk_score double,"
        " claim_count_1hr int, claim_count_6hr int, claim_count_24hr int,"
        " avg_claim_amount_24hr double, stddev_claim_amount_24hr double,"
        " last_claim_timestamp timestamp",
    )
    r = claim_rules.score_claim_rules(row).first()
    assert r.claim_amount_zscore == pytest.approx(0.999998, abs=1e-6)
    assert r.claim_frequency_score == 0.6
    assert r.time_since_last_claim_hours == 2.0
    assert (r.is_weekend_claim, r.is_night_claim) == (0, 0)
    assert (r.claim_velocity_risk, r.amount_deviation_risk) == (0.0, 0.0)
    assert r.composite_risk_score == pytest.approx(0.36)
    assert r.risk_category == "low"
    assert r.requires_manual_review is False


def test_transaction_windows_one_bucket(spark):
    rows = [
        ("user1", MON - dt.timedelta(minutes=5 * i), 100.0 + 10 * i, f"merchant_{i % 3}",
         f"location_{i % 2}", i % 2 == 0, "retail")
        for i in range(10)
    ]
    df = spark.createDataFrame(
        rows, "user_id string, event_timestamp timestamp, amount double, merchant_name string,"
        " location string, is_online boolean, category string",
    )
    h = buckets.transactions_1hr(df).first()
    assert (h.transaction_count_1hr, h.total_amount_1hr, h.avg_transaction_amount_1hr) == (
        10, 1450.0, 145.0)
    assert (h.max_transaction_amount_1hr, h.distinct_merchants_1hr, h.distinct_locations_1hr,
            h.online_transactions_1hr) == (190.0, 3, 2, 5)
    d = buckets.transactions_24hr(df).first()
    assert d.min_transaction_amount_24hr == 100.0
    assert d.stddev_transaction_amount_24hr == pytest.approx(30.276504, abs=1e-6)
    m = {r.merchant_name: (r.merchant_transaction_count_24hr, r.merchant_avg_amount_24hr)
         for r in buckets.merchants_24hr(df).collect()}
    assert m == {"merchant_0": (4, 145.0), "merchant_1": (3, 140.0), "merchant_2": (3, 150.0)}


def test_bucket_boundary_belongs_to_later_bucket(spark):
    base = dt.datetime(2024, 1, 15, 10, 20)
    rows = [("user1", base - dt.timedelta(minutes=5 * i), 100.0 + 10 * i) for i in range(10)]
    df = spark.createDataFrame(rows, "user_id string, event_timestamp timestamp, amount double")
    df = df.withColumns({"merchant_name": F.lit("m"), "location": F.lit("l"),
                         "is_online": F.lit(False)})
    got = {r.window_start: r.total_amount_1hr for r in buckets.transactions_1hr(df).collect()}
    assert got == {dt.datetime(2024, 1, 15, 10): 600.0, dt.datetime(2024, 1, 15, 9): 850.0}


def test_seven_day_buckets_start_on_thursday(spark):
    df = spark.createDataFrame([("u", dt.datetime(2024, 12, 11, 12), 1.0, "m")],
                               "user_id string, event_timestamp timestamp, amount double,"
                               " merchant_name string")
    start = buckets.transactions_7d(df).first().window_start
    assert start == dt.datetime(2024, 12, 5) and start.weekday() == 3


def _ladder(spark, col, values, expr):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], f"{col} double")
    return [r[0] for r in df.select(expr(F.col(col))).collect()]


def test_claim_ladders(spark):
    assert _ladder(spark, "c", [None, 1, 2, 3, 4], claim_rules.frequency_score) == [
        0.1, 0.1, 0.6, 0.6, 1.0]
    assert _ladder(spark, "z", [None, 2.0, 2.0001, 3.0, 3.0001, -3.5],
                   claim_rules.deviation_risk) == [0.0, 0.0, 0.7, 0.7, 1.0, 1.0]
    assert _ladder(spark, "s", [None, 0.69, 0.7, 0.99, 1.0], claim_rules.category) == [
        "low", "low", "medium", "medium", "high"]


def test_claim_velocity_and_night(spark):
    df = spark.createDataFrame(
        [(1, 2), (2, 1), (1, 3), (None, None)], "c1 int, c6 int"
    ).select(claim_rules.velocity_risk(F.col("c1"), F.col("c6")).alias("v"))
    assert [r.v for r in df.collect()] == [0.0, 1.0, 0.8, 0.0]


def test_payment_ladders(spark):
    assert _ladder(spark, "n", [None, 2, 3, 5, 6, 10, 11], payment_rules.velocity_risk) == [
        0.0, 0.0, 0.4, 0.4, 0.7, 0.7, 1.0]
    assert _ladder(spark, "m", [None, 4, 5, 1000, 1001], payment_rules.merchant_risk) == [
        0.1, 0.6, 0.1, 0.1, 0.3]
    assert _ladder(spark, "l", [None, 3, 4, 5, 6], payment_rules.location_risk) == [
        0.0, 0.0, 0.6, 0.6, 0.9]
    assert _ladder(spark, "p", [None, 0.4, 0.41, 0.6, 0.61, 0.8, 0.81],
                   payment_rules.fraud_probability) == [0.1, 0.1, 0.45, 0.45, 0.75, 0.75, 0.95]


def test_payment_decisions_are_exclusive(spark):
    df = spark.createDataFrame([(v,) for v in [0.6, 0.6000001, 0.85, 0.8500001, None]], "s double")
    d = payment_rules.decisions(F.col("s"))
    got = [(r.b, r.a) for r in df.select(d["should_block_transaction"].alias("b"),
                                          d["requires_additional_auth"].alias("a")).collect()]
    assert got == [(False, False), (False, True), (False, True), (True, False), (None, None)]


def test_time_pattern_hours(spark):
    hours = [0, 1, 2, 5, 6, 21, 22, 23]
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 15, h, 30),) for h in hours], "t timestamp"
    ).select(payment_rules.time_pattern_risk(F.col("t")).alias("r"))
    assert [r.r for r in df.collect()] == [0.0, 0.0, 0.8, 0.8, 0.0, 0.0, 0.4, 0.4]


def test_device_ladders(spark):
    assert _ladder(spark, "s", [None, 0.3, 0.31, 0.6, 0.61, 0.8, 0.81],
                   device_rules.alert_level) == [
        "low", "low", "medium", "medium", "high", "high", "critical"]
    assert _ladder(spark, "s", [None, 0.5, 0.51, 0.7, 0.71, 0.9, 0.91],
                   device_rules.failure_hours) == [8760, 8760, 168, 168, 24, 24, 2]


def test_composite_sums_left_to_right(spark):
    # 0.4 + 0.2 lands just above 0.6 in doubles; the decision must see that exact value.
    df = spark.createDataFrame([(1.0, 0.8, 0.0, 0.0, 0.0, 0.0)],
                               "r double, v double, s double, t double, m double, l double")
    score = payment_rules.composite(*[F.col(c) for c in "r v s t m l".split()])
    assert df.select(score).first()[0] == 0.3 * 1.0 + 0.25 * 0.8 + 0.2 * 0.0 + 0.1 * 0.0 + 0.1 * 0.0 + 0.05 * 0.0


def test_flat_sensor_series_has_null_correlation(spark):
    t0 = dt.datetime(2024, 1, 15, 10, 0)
    rows = [("d1", "temperature_sensor", t0 + dt.timedelta(seconds=10 * i),
             {"temperature": 21.0, "humidity": 40.0 + i}) for i in range(4)]
    rows.append(("d2", "temperature_sensor", t0, {"temperature": 21.0, "humidity": 45.0}))
    df = spark.createDataFrame(rows, "device_id string, device_type string,"
                               " event_timestamp timestamp, sensor_readings map<string,double>")
    got = {r.device_id: (r.temp_humidity_correlation_5min, r.correlation_score_5min)
           for r in buckets.sensor_correlation_5min(df).collect()}
    assert got == {"d1": (None, 1.0), "d2": (None, 1.0)}
