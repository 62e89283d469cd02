"""Tables written when their buckets close: final rows, late events, replays and batch boundaries."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from riskloom.functions.time import bucket_end, bucket_start
from riskloom.operators import monitoring
from riskloom.plans import final_results, log_queries
from riskloom.sources import message_log, schemas, tables
from riskloom.streaming import closing
from tests.conftest import data_dir

DAY = dt.datetime(2024, 12, 10)


def _claims(spark, rows):
    """Claim rows from ``(id, hours of the event, hours of its arrival, amount)``."""
    fields = [f.name for f in schemas.CLAIM.fields]
    full = [{"claim_id": i, "user_id": "u", "event_type": "insurance_claim", "claim_amount": a, "risk_score": 0.5,
             "event_timestamp": DAY + dt.timedelta(hours=t), "kafka_timestamp": DAY + dt.timedelta(hours=k)} for i, t, k, a in rows]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in full], schemas.CLAIM)


def _counts(job):
    return {r.claim_id: r.claim_count_24hr for r in job.table("claim_scores").collect()}


def test_a_claim_is_scored_once_when_its_day_has_closed(spark):
    first = [("a", 1, 1, 10.0), ("b", 2, 2, 20.0), ("a", 1, 3, 10.0), ("c", 25, 25, 5.0)]
    # The day has closed when "late" comes; "d" comes in the same batch and opens the next one.
    second = [("b", 2, 26, 20.0), ("late", 3, 27, 1.0), ("d", 49, 49, 7.0), ("e", 26, 49.5, 7.0)]
    found = []
    for batches in ([first, second], [first + second], [[r] for r in first + second]):
        job = closing.claim_scores_job(spark, tempfile.mkdtemp(prefix="closing-"))
        for n, rows in enumerate(batches):
            job(_claims(spark, rows), n)
            if len(batches) == 2:
                job(_claims(spark, rows), n)  # replayed after a failure
                assert _counts(job) == ({"a": 2, "b": 2} if n == 0 else {"a": 2, "b": 2, "c": 1})
        job.finish(len(batches) - 1)
        found.append(_counts(job))
        assert job.table("claim_scores").count() == 4
    assert found == [{"a": 2, "b": 2, "c": 1, "d": 1}] * 3


def test_bucket_tables_hold_what_was_in_time(spark):
    base = data_dir("sf0.001")
    parsed = log_queries.parsed_log(spark, base).persist()
    met = monitoring.late_event_audit(parsed).select(*message_log.MESSAGE_KEY, "watermark")
    found = final_results.window_tables_job(spark, base).withColumn("value", F.round("value", 6)).persist()
    assert found.select("table_name").distinct().count() == len(closing.BUCKET_TABLES)
    for name in ("claims_6hr", "transactions_1hr", "merchants_24hr", "devices_5min"):
        kind, size, build = closing.BUCKET_TABLES[name]
        events = message_log.typed_events(parsed, kind).join(met, message_log.MESSAGE_KEY)
        events = tables.first_delivery(events, tables.EVENT_ID[closing.TYPED[kind]])
        closes = bucket_end(bucket_start(F.col("event_timestamp"), size), size)
        want = closing.measures(build(events.where(F.col("watermark").isNull() | (closes > F.col("watermark")))), name)
        want = want.withColumn("value", F.round("value", 6))
        rows = found.where(F.col("table_name") == name)
        assert rows.count() > 0 and rows.exceptAll(want).count() == 0 and want.exceptAll(rows).count() == 0


def test_a_log_without_valid_events_gives_no_tables(spark):
    job = closing.bucket_tables_job(spark, tempfile.mkdtemp(prefix="closing-"))
    job(spark.createDataFrame([(None, None, "t", 0, 1, DAY)], schemas.ENVELOPE), 0)
    job.finish(0)
    assert job.arrivals.reached(0) == {} and job.arrivals.events("claim") is None


def test_all_kinds_are_read_off_one_parsed_batch(spark):
    with closing.log_events(spark.createDataFrame([], schemas.ENVELOPE)) as kinds:
        plans = [df._jdf.queryExecution().withCachedData().toString() for df in kinds.values()]
    assert len(plans) == 3 and all("InMemoryRelation" in plan for plan in plans)


def test_a_batch_is_parsed_as_a_whole_before_any_kind_is_read(spark):
    def stored():
        return {(i.id(), i.numCachedPartitions() == i.numPartitions()) for i in spark.sparkContext._jsc.sc().getRDDStorageInfo()}

    before = stored()
    with closing.log_events(tables.read_table(spark, data_dir("sf0.001"), "event_log")):
        assert [complete for _, complete in stored() - before] == [True]
