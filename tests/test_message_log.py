"""Message parsing, validation and encoding on hand-written messages."""

import datetime as dt
import json

from pyspark.sql import functions as F

from riskloom.plans import log_queries
from riskloom.sources import message_log, schemas, tables
from tests.conftest import data_dir

T0 = dt.datetime(2024, 12, 10, 12, 0)


def _log(spark, values):
    rows = [(None, None if v is None else v.encode("utf-8") if isinstance(v, str) else v,
             "insurance-claims", 0, i, T0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.ENVELOPE)


def _claim(**over):
    # Made-up claim payload for the test.
    body = {"timestamp": "2024-12-10T11:59:00.5", "event_type": "insurance_claim",
            "risk_score": 0.4, "claim_id": "c1", "user_id": "u1", "claim_type": "auto",
            "claim_amount": 100.0}
    body.update(over)
    return json.dumps({k: v for k, v in body.items() if v != "__absent__"})


def test_reason_codes(spark):
    # Made-up messages for the test; several are deliberately truncated or corrupted.
    values = [
        _claim(),
        _claim(timestamp="2024-12-10T11:59:00Z"),
        '{"timestamp": "2024-12-10T11:59:00", "event_type": "insurance_claim"',  # truncated
        None,                                                                   # tombstone
        b"\xff\xfe not text",
        _claim(timestamp="not-a-time"),
        _claim(timestamp="1734000000"),
        _claim(risk_score="0.4"),
        _claim(risk_score=1.5),
        _claim(claim_amount=-3),
        _claim(claim_amount="12"),
        _claim(user_id=None),
        _claim(claim_type="__absent__"),
        _claim(event_type="Insurance_Claim"),
        "[1, 2]",
    ]
    got = message_log.parse_messages(_log(spark, values)).orderBy("offset").collect()
    reasons = [r.reasons for r in got]
    assert reasons == [
        [], [], ["unparseable"], ["unparseable"], ["unparseable"], ["unparseable"],
        ["unparseable"], ["bad_risk_score"], ["bad_risk_score"], ["bad_amount"], ["bad_amount"],
        ["missing_field"], ["missing_field"], ["unknown_event_type"], ["unparseable"],
    ]
    assert [r.status for r in got[:2]] == ["valid", "valid"]
    assert got[0].event_timestamp == dt.datetime(2024, 12, 10, 11, 59, 0, 500000)
    assert got[1].event_timestamp == dt.datetime(2024, 12, 10, 11, 59)
    assert got[0].entity_id == "u1"


def test_copies_count_once(spark):
    log = _log(spark, [_claim(), _claim()]).withColumn("offset", F.lit(7).cast("bigint"))
    assert message_log.distinct_messages(log).count() == 1


def test_encode_then_parse_round_trip(spark):
    base = data_dir("odd")
    for table, route, event_type in (("claim_events", "claim", "insurance_claim"),
                                     ("payment_events", "payment", "financial_transaction"),
                                     ("device_readings", "reading", "iot_telemetry")):
        df = tables.read_table(spark, base, table).where(F.col("event_timestamp").isNotNull())
        id_col = tables.EVENT_ID[table]
        enc = message_log.encode_messages(df, schemas.TOPICS[event_type], id_col)
        assert enc.count() == df.count()
        parsed = enc.select(
            "event_id", F.from_json(F.decode("value", "UTF-8"), schemas.PAYLOAD).alias("p")
        )
        cols = [c for c in df.columns if c not in ("event_timestamp", "kafka_timestamp")]
        back = parsed.select(
            "event_id",
            *[(F.to_date(F.col(f"p.{c}")) if c == "last_maintenance" else F.col(f"p.{c}")).alias(c)
              for c in cols if c != id_col],
            F.try_to_timestamp(F.col("p.timestamp")).alias("event_timestamp"),
        )
        orig = df.select(F.col(id_col).alias("event_id"), *[c for c in cols if c != id_col],
                         "event_timestamp")
        key_cols = [c for c in orig.columns if c != "sensor_readings"]
        diff = orig.select(*key_cols).exceptAll(back.select(*key_cols))
        assert diff.count() == 0, table


def test_encode_keys(spark):
    df = spark.createDataFrame(
        [("t1", None, None, T0), ("t2", "u2", None, T0), ("t3", None, "d3", T0)],
        "telemetry_id string, user_id string, device_id string, event_timestamp timestamp",
    )
    keys = {r.event_id: r.key.decode() for r in
            message_log.encode_messages(df, "iot-telemetry", "telemetry_id").collect()}
    assert keys["t2"] == "u2" and keys["t3"] == "d3"
    assert 0 <= int(keys["t1"]) <= 999


def test_landing_same_batch_twice_adds_nothing(spark):
    import tempfile

    parsed = message_log.parse_messages(
        message_log.distinct_messages(tables.read_table(spark, data_dir("sf0.001"), "event_log"))
    )
    out = tempfile.mkdtemp(prefix="land-")
    message_log.land_messages(parsed, out, batch_id=5)
    first = message_log.read_landed(spark, out).count()
    message_log.land_messages(parsed, out, batch_id=5)
    assert message_log.read_landed(spark, out).count() == first == parsed.count()
    quarantined = message_log.read_landed(spark, out, route="quarantine")
    assert quarantined.where(F.col("status") != "rejected").count() == 0
    assert quarantined.where(F.size("reasons") == 0).count() == 0


def test_encoded_messages_stand_in_an_envelope_table(spark):
    base = data_dir("odd")
    found = log_queries.encode_event_messages(spark, base)
    assert found.columns == ["topic", "key", "value", "event_id"]
    assert found.inputFiles() and all("/envelopes-" in f for f in found.inputFiles())
    sent = {r["topic"]: r["count"] for r in found.groupBy("topic").count().collect()}
    assert sent == {
        "insurance-claims": tables.read_table(spark, base, "claim_events").count(),
        "financial-transactions": tables.read_table(spark, base, "payment_events").count(),
        "iot-telemetry": tables.read_table(spark, base, "device_readings").count(),
    }


def test_text_after_the_object_makes_a_message_unreadable(spark):
    claim = ('{"timestamp":"2024-12-10T00:00:00","event_type":"insurance_claim","claim_id":"c","user_id":"u",'
             '"claim_type":"auto","claim_amount":5,"risk_score":0.1}')
    tails = ["", " \n", "]", "] anything", "}", ",{}", ",{}]", " x"]  # made-up damage
    log = spark.createDataFrame([(None, bytearray((claim + t).encode()), "t", 0, i, None) for i, t in enumerate(tails)], schemas.ENVELOPE)
    found = {r.offset: r.status for r in message_log.parse_messages(log).select("offset", "status").collect()}
    assert [found[i] for i in range(len(tails))] == ["valid"] * 2 + ["rejected"] * 6


def test_events_of_a_type_are_found_without_parsing(spark):
    # Made up for the test: the same event type written plainly, escaped, and another one.
    texts = ['{"event_type":"insurance_claim"}', '{"event_type":"\\u0069nsurance_claim"}', '{"event_type":"iot_telemetry"}']
    df = spark.createDataFrame([(t.encode(),) for t in texts], "value binary")
    assert [bytes(r.value).decode() for r in message_log.maybe_of_type(df, "insurance_claim").collect()] == texts[:2]
