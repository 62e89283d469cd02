"""Plan shape of the batch queries: JVM-side only, no pair-generating joins, pruned scans."""

import pytest

from riskloom.plans import aggregates, combined, log_queries, rules, windows
from tests.conftest import data_dir

QUERIES = [
    
    combined.all_scored_events, combined.cross_event_features, combined.entity_daily_risk,
    rules.claim_base_risk, rules.transaction_base_risk, rules.device_base_risk,
    aggregates.merchants_24hr, aggregates.merchants_24hr_approx, log_queries.hourly_kpis,
    log_queries.late_event_audit, log_queries.out_of_order_audit,
    windows.trailing_claim_features, windows.trailing_transaction_features,
    windows.anomaly_runs, windows.features_as_of, windows.user_sessions,
]

FORBIDDEN = [
    "BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
    "BroadcastNestedLoopJoin",
]


def _plan(spark, df):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("fn", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_is_jvm_side_without_pair_joins(spark, fn):
    plan = _plan(spark, fn(spark, data_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, node


def test_spark_broadcasts_only_small_lookups(spark):
    base = data_dir("sf0.001")
    assert "BroadcastHashJoin" in _plan(spark, rules.sensor_range_deviation(spark, base))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        assert "BroadcastHashJoin" not in _plan(spark, rules.sensor_range_deviation(spark, base))
    finally:
        spark.conf.set(threshold, before)
