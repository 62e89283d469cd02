"""Streaming jobs: stream equals batch, replays add nothing, restarts resume, late rows drop."""

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from riskloom.operators import buckets, feature_store
from riskloom.plans import log_queries, streaming_queries
from riskloom.sources import message_log, tables
from riskloom.streaming import incremental, jobs, windows
from tests.compare import assert_frames_close
from tests.conftest import data_dir

SMALL = "sf0.001"


def _batch_feature_rows(spark, base, domain):
    parsed = log_queries.parsed_log(spark, base)
    scored = incremental.score_domain(incremental.valid_typed(parsed, domain), domain)
    return feature_store.feature_table(scored, jobs.TABLE[domain]).drop("created_timestamp")


def _same_rows(a, b):
    cols = [c for c in a.columns if c != "created_timestamp"]
    a, b = a.select(*cols), b.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_claim_feature_job_equals_batch(spark):
    base = data_dir(SMALL)
    streamed = streaming_queries.claim_feature_job(spark, base)
    _same_rows(streamed, _batch_feature_rows(spark, base, "claim"))


def test_transaction_feature_job_equals_batch(spark):
    base = data_dir(SMALL)
    streamed = streaming_queries.transaction_feature_job(spark, base)
    _same_rows(streamed, _batch_feature_rows(spark, base, "payment"))


def test_replayed_batch_adds_nothing(spark):
    base = data_dir(SMALL)
    root = tempfile.mkdtemp(prefix="replay-")
    table = os.path.join(root, "table")
    job = jobs.RescoringJob(spark, ["reading"], root,
                            {table: jobs.feature_table_builder("reading")})
    batch = message_log.parse_messages(tables.read_table(spark, base, "event_log"))
    job(batch, 0)
    first = spark.read.parquet(table).count()
    job(batch, 0)
    assert spark.read.parquet(table).count() == first
    _same_rows(spark.read.parquet(table).drop("event_id"), _batch_feature_rows(spark, base, "reading"))


def test_monitoring_totals_match_batch_metrics(spark):
    base = data_dir(SMALL)
    per_batch = streaming_queries.monitoring_metrics_job(spark, base)
    whole = log_queries.batch_metrics(spark, base).first()
    sums = per_batch.agg(F.sum("total_events"), F.sum("high_risk_events")).first()
    assert (sums[0], sums[1]) == (whole.total_events, whole.high_risk_events)
    assert per_batch.select("batch_id").distinct().count() == per_batch.count()


def test_monitoring_counts_a_copy_in_one_batch_only(spark):
    root = tempfile.mkdtemp(prefix="copies-")
    log = tables.read_table(spark, data_dir(SMALL), "event_log")
    keys = log.select(*message_log.MESSAGE_KEY).distinct().orderBy(*message_log.MESSAGE_KEY).limit(50)
    first = log.join(keys, message_log.MESSAGE_KEY).select(*log.columns)
    for part in (first, log):  # the second batch repeats the first one's messages
        part.write.mode("append").parquet(os.path.join(root, "source"))
        jobs.start_monitoring_job(jobs.file_log_stream(spark, os.path.join(root, "source")), os.path.join(root, "job"),
                                  trigger={"availableNow": True}).awaitTermination()
    rows = spark.read.parquet(os.path.join(root, "job", "table"))
    assert rows.count() == 2
    whole = log_queries.batch_metrics(spark, data_dir(SMALL)).first()
    assert rows.agg(F.sum("total_events")).first()[0] == whole.total_events


def test_running_query_drops_a_row_whose_bucket_has_just_closed(spark):
    root = tempfile.mkdtemp(prefix="closed-")
    schema = tables.read_table(spark, data_dir(SMALL), "payment_events").schema
    batches = [[("a", 10, 5), ("b", 12, 0)], [("c", 10, 30), ("d", 12, 10)], [("e", 23, 0)]]  # c comes after its hour
    for i, batch in enumerate(batches):
        rows = spark.createDataFrame([(x, dt.datetime(2024, 1, 1, hour, minute)) for x, hour, minute in batch], "id string, at timestamp")
        made = {"transaction_id": F.col("id"), "user_id": F.lit("u"), "event_timestamp": F.col("at"), "amount": F.lit(1.0)}
        part = rows.select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
        part.coalesce(1).write.mode("append").parquet(os.path.join(root, "source"))
        time.sleep(0.1)  # the source takes files by their age
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(root, "source"))
    query = windows.start_transaction_windows(stream, os.path.join(root, "out"), {"availableNow": True})
    query.awaitTermination()
    rows = spark.read.parquet(os.path.join(root, "out", "table")).collect()
    assert sorted(r.transaction_count_1hr for r in rows) == [1, 2]  # a; b and d


def test_restart_equals_uninterrupted_run(spark):
    base = data_dir(SMALL)
    restarted = {r.sink: r.rows_written
                 for r in streaming_queries.risk_stream_restart(spark, base).collect()}
    root = tempfile.mkdtemp(prefix="once-")
    src = os.path.join(root, "source")
    tables.read_table(spark, base, "event_log").write.parquet(os.path.join(src, "files"))
    streaming_queries.run_all_jobs(spark, os.path.join(src, "files"), os.path.join(root, "jobs"),
                                   {"availableNow": True})
    once = {s: spark.read.parquet(os.path.join(root, "jobs", s, "table")).where("event_id is not null").count()
            for s in streaming_queries.SINKS}
    assert restarted == once


def _payment_stream(spark, root, batches):
    """Write each batch as its own file (oldest first) and open a one-file-per-trigger stream."""
    src = os.path.join(root, "src")
    schema = ("transaction_id string, user_id string, event_timestamp timestamp, amount double,"
              " merchant_name string, location string, is_online boolean,"
              " kafka_timestamp timestamp")
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src), schema


def test_streaming_windows_drop_only_closed_buckets(spark):
    root = tempfile.mkdtemp(prefix="win-")
    t = dt.datetime(2024, 12, 10, 10, 0)
    k = dt.datetime(2024, 12, 10, 12, 0)
    first = [("a", "u1", t + dt.timedelta(minutes=10), 10.0, "m1", "x", True, k),
             ("b", "u1", t + dt.timedelta(minutes=70), 20.0, "m1", "x", False, k),
             ("c", "u2", t + dt.timedelta(minutes=125), 5.0, "m2", "y", None, k)]
    # After the first batch the watermark is 12:05 - 2 min = 12:03: the 10:00 and 11:00
    # buckets close.  "e" (12:01) still lands in the open 12:00 bucket, and "c" repeats.
    second = [("e", "u2", t + dt.timedelta(minutes=121), 7.0, "m3", "y", True, k),
              ("c", "u2", t + dt.timedelta(minutes=125), 5.0, "m2", "y", None, k),
              ("f", "u3", t + dt.timedelta(hours=5), 1.0, "m1", "x", False, k)]
    # Late rows filtered by the watermark carried into the batch: "d" targets the closed
    # 10:00 bucket and is dropped; "g" targets the 15:00 bucket, still open.
    third = [("d", "u1", t + dt.timedelta(minutes=20), 99.0, "m9", "z", True, k),
             ("g", "u3", t + dt.timedelta(hours=5, minutes=1), 2.0, "m1", "x", True, k),
             ("h", "u4", t + dt.timedelta(hours=9), 3.0, "m1", "x", True, k)]
    stream, schema = _payment_stream(spark, root, [first, second, third])
    q = windows.start_transaction_windows(stream, os.path.join(root, "out"), {"availableNow": True})
    q.awaitTermination()
    out = spark.read.parquet(os.path.join(root, "out", "table"))
    assert out.count() == out.select("user_id", "window_start").distinct().count()
    got = {(r.user_id, r.window_start): (r.transaction_count_1hr, r.total_amount_1hr)
           for r in out.collect()}
    assert got[("u1", t)] == (1, 10.0)
    assert got[("u1", t + dt.timedelta(hours=1))] == (1, 20.0)
    assert got[("u2", t + dt.timedelta(hours=2))] == (2, 12.0)
    assert got[("u3", t + dt.timedelta(hours=5))] == (2, 3.0)
    kept = spark.createDataFrame(first + second + third[1:], schema).dropDuplicates(
        ["transaction_id"]
    )
    batch = {(r.user_id, r.window_start): (r.transaction_count_1hr, r.total_amount_1hr)
             for r in buckets.transactions_1hr(kept).collect()}
    assert all(batch[key] == val for key, val in got.items())


def test_streaming_windows_single_batch_equals_batch(spark):
    base = data_dir(SMALL)
    root = tempfile.mkdtemp(prefix="win1-")
    payments = tables.read_table(spark, base, "payment_events")
    # A made-up end-of-log row (NULL key, far-future time) closes every bucket.
    end = spark.range(1).select(*[
        (F.lit(dt.datetime(2100, 1, 1)) if c in ("event_timestamp", "kafka_timestamp")
         else F.lit(None)).cast(payments.schema[c].dataType).alias(c) for c in payments.columns
    ])
    payments.unionByName(end).coalesce(1).write.parquet(os.path.join(root, "src"))
    stream = spark.readStream.schema(payments.schema).parquet(os.path.join(root, "src"))
    q = windows.start_transaction_windows(stream, os.path.join(root, "out"), {"availableNow": True})
    q.awaitTermination()
    streamed = spark.read.parquet(os.path.join(root, "out", "table"))
    expected = buckets.transactions_1hr(tables.payments(spark, base))
    assert_frames_close(streamed, expected, ["user_id", "window_start"])


def test_alerts_are_withdrawn_and_hold_the_whole_event(spark):
    """A date rebuilt without alerts loses the old ones; details have fields that no rule reads."""
    from pyspark.sql import functions as F

    from riskloom.streaming import incremental

    root = tempfile.mkdtemp(prefix="alerts-")
    row = spark.createDataFrame([("a_1", "e_1", 1)], "alert_id string, event_id string, risk int").withColumn(
        "event_date", F.lit("2024-12-10").cast("date"))
    day = row.first().event_date
    incremental.overwrite_dates(row, os.path.join(root, "table"), [day])
    assert incremental.current_rows(spark, os.path.join(root, "table")).count() == 1
    incremental.overwrite_dates(row.limit(0), os.path.join(root, "table"), [day])
    assert incremental.current_rows(spark, os.path.join(root, "table")).count() == 0

    alerts = streaming_queries.alert_job(spark, data_dir(SMALL))
    readings = alerts.where("event_type = 'iot_telemetry'")
    assert readings.where("details like '%\"packet_loss\"%' and details like '%\"criticality\"%'").count() == readings.count()

def test_text_around_the_json_object_is_unreadable(spark):
    from pyspark.sql import functions as F

    from riskloom.sources import message_log

    good = '{"event_type":"x","timestamp":"2024-12-10T00:00:00"}'
    texts = [good, f" {good} ", f"{good} x", f"{good} {good}", f"{good},{good}", good.replace('"', "'"), f"[{good}]", "{}", "1"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "offset long, text string").select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset", F.lit(None).cast("binary").alias("key"),
        F.encode("text", "UTF-8").alias("value"), F.current_timestamp().alias("timestamp"))
    readable = {r.offset for r in message_log.parse_messages(df).where("readable").collect()}
    assert readable == {0, 1, 7}


def test_late_row_for_a_bucket_closed_by_the_batch_before_is_dropped(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from riskloom.streaming import windows

    root = tempfile.mkdtemp(prefix="late-")
    schema = tables.read_table(spark, data_dir(SMALL), "payment_events").schema
    live = os.path.join(root, "files")
    times = [("a", 0, 10), ("b", 5, 0), ("c", 0, 20), ("d", 23, 0), ("e", 23, 50)]
    for name, hour, minute in times:
        given = {"transaction_id": name, "user_id": "u", "event_timestamp": dt.datetime(2024, 12, 10, hour, minute)}
        spark.range(1).select(*[
            F.lit(given.get(f.name)).cast(f.dataType).alias(f.name) for f in schema
        ]).write.mode("append").parquet(live)
        windows.start_transaction_windows(spark.readStream.schema(schema).parquet(live), os.path.join(root, "out"),
                                          {"availableNow": True}).awaitTermination()
    rows = spark.read.parquet(os.path.join(root, "out", "table")).collect()
    assert sorted(r.transaction_count_1hr for r in rows) == [1, 1]
