"""Point-in-time laws: trailing features and as-of retrieval never see the future."""

import datetime as dt
import re
import statistics

from pyspark.sql import functions as F

from riskloom.operators import feature_store, trailing
from riskloom.operators import payments as payment_rules
from riskloom.operators.fraud_model import train_and_score
from riskloom.sources import tables
from tests.compare import assert_frames_close
from tests.conftest import data_dir

CUT = dt.datetime(2024, 12, 20, 12, 0)


def _early(df):
    return df.where(F.col("event_timestamp") <= F.lit(CUT))


def test_later_claims_never_change_a_row(spark):
    claims = tables.claims(spark, data_dir("odd"))
    full = _early(trailing.trailing_claim_features(claims))
    cut = trailing.trailing_claim_features(_early(claims))
    assert_frames_close(full, cut, ["claim_id"])


def test_later_payments_never_change_a_row(spark):
    payments = tables.payments(spark, data_dir("odd"))
    full = _early(trailing.trailing_transaction_features(payments))
    cut = trailing.trailing_transaction_features(_early(payments))
    assert_frames_close(full, cut, ["transaction_id"])


def test_later_readings_never_change_a_row(spark):
    readings = tables.readings(spark, data_dir("odd"))
    full = _early(trailing.trailing_device_features(readings))
    cut = trailing.trailing_device_features(_early(readings))
    assert_frames_close(full, cut, ["telemetry_id"])


def test_payment_frames_hold_what_their_times_say(spark):
    start = dt.datetime(2024, 12, 10)
    hours = [0, 0, 0.5, 1, 1.5, 23.9, 24, 24.5, 25, 47.5, 24 * 7, 24 * 7 + 0.5, 24 * 8, 24 * 8 + 1]
    rows = [(f"t{i:02}", "u" if i % 4 else "v", "m" if i % 5 else None, start + dt.timedelta(hours=h), float(i * i % 7), f"l{i % 3}", 0.1)
            for i, h in enumerate(hours)]
    df = spark.createDataFrame(rows, "transaction_id string, user_id string, merchant_name string, event_timestamp timestamp,"
                                     "amount double, location string, risk_score double")
    out = trailing.trailing_transaction_features(df)
    found = {r.transaction_id: r for r in out.collect()}
    assert len(found) == len(rows)
    for i, user, merchant, at, *_ in rows:
        def held(hours, column, value, at=at):
            return [r for r in rows if r[column] == value and at - dt.timedelta(hours=hours) < r[3] <= at]

        got, day = found[i], held(24, 1, user)
        week = [r[4] for r in rows if r[1] == user and at - dt.timedelta(days=7) <= r[3] < at]
        assert (got.count_1h, got.count_24h, got.locations_24h) == (len(held(1, 1, user)), len(day), len({r[5] for r in day}))
        assert got.merchant_count_24h == (None if merchant is None else len(held(24, 2, merchant)))
        assert abs(got.avg_24h - statistics.mean(r[4] for r in day)) < 1e-9
        assert got.stddev_24h is None if len(day) == 1 else abs(got.stddev_24h - statistics.stdev(r[4] for r in day)) < 1e-9
        assert got.prior_max_7d == max(week, default=None)
        assert got.prior_avg_7d is None if not week else abs(got.prior_avg_7d - statistics.mean(week)) < 1e-9
    # Only the daily summary has frames that are added up again for every row.
    frames = re.findall(r"specifiedwindowframe\(RangeFrame, ([^,]+),", out._jdf.queryExecution().optimizedPlan().toString())
    assert {f for f in frames if not f.startswith("unboundedpreceding")} == {"-6"}


def test_features_as_of_never_after_the_label(spark):
    base = data_dir("sf0.01")
    labels = tables.read_table(spark, base, "fraud_reports").where(
        F.col("confirmed_fraud").isNotNull()
    )
    scored = payment_rules.score_transactions(tables.payments(spark, base))
    out = feature_store.features_as_of(labels, scored, ["composite_fraud_score"])
    assert out.count() == labels.count()
    assert out.where(F.col("_best.event_timestamp") > F.col("reported_at")).count() == 0


def test_fraud_model_beats_chance_on_held_out_payments(spark):
    scored = payment_rules.score_transactions(
        tables.payments(spark, data_dir("sf0.01")), keep=["is_fraud", "is_online"]
    )
    _, out, auc = train_and_score(scored)
    assert auc > 0.75
    assert out.where(F.col("split") == "holdout").count() > 0
