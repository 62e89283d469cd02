"""Online records and alert messages: equal to a batch recompute, and touched only where events came."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F
from riskloom.streaming.touched import AlertTopic, OnlineStore, TouchedScores

CUT = "timestamp '2025-01-02 00:00:00Z'"


def _records(df):
    """Records by key, with numbers rounded: sums may be added up in another order."""
    return {r.online_key: (r.event_timestamp, {k: round(v, 9) if isinstance(v, float) else v for k, v in json.loads(r.features).items()})
            for r in df.collect()}


def test_alerts_are_sent_when_new_changed_or_withdrawn(spark):
    topic = AlertTopic(spark, tempfile.mkdtemp(prefix="topic-"))

    def send(batch_id, scores):
        rows = [(i, "u", dt.datetime(2024, 12, 10), 0.5, s, False, "{}") for i, s in scores.items()]
        claims = spark.createDataFrame(rows, "claim_id string, user_id string, event_timestamp timestamp, risk_score double, "
                                             "composite_risk_score double, requires_manual_review boolean, _event string")
        topic.publish({"claim": claims}, batch_id)
        sent = spark.read.parquet(topic.folder).where(F.col("batch_id") == batch_id).collect()
        return {r.event_id: "withdrawn" if r.withdrawn else json.loads(bytes(r.value))["risk_score"] for r in sent}

    assert send(0, {"a": 0.9, "b": 0.85, "c": 0.1}) == {"a": 0.9, "b": 0.85}
    assert send(1, {"a": 0.9, "b": 0.5, "c": 0.1}) == {"b": "withdrawn"}
    assert send(1, {"a": 0.9, "b": 0.5, "c": 0.1}) == {"b": "withdrawn"}
    assert send(2, {"b": 0.5, "c": 0.95}) == {"c": 0.95}
    assert send(3, {"a": 0.99, "b": 0.9}) == {"a": 0.99, "b": 0.9}
    assert {r.alert_id for r in topic.alerts().collect()} == {"alert_a_u", "alert_b_u", "alert_c_u"}
