"""Block-bounded sequence helpers against brute force, with deliberately tiny blocks."""

import datetime as dt
import random

from pyspark.sql import functions as F

from riskloom.operators import sequences

T0 = dt.datetime(2024, 12, 10)


def _readings(spark, n=120, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        dev = rnd.choice(["a", "b", "c"])
        ts = T0 + dt.timedelta(minutes=rnd.randrange(0, 600))
        anomaly = rnd.choice([True, True, False, None])
        rows.append((f"t{i:04d}", dev, ts, anomaly, rnd.choice(["spike", "drift", None])))
    return spark.createDataFrame(
        rows, "telemetry_id string, device_id string, event_timestamp timestamp,"
        " is_anomaly boolean, anomaly_type string"
    )


def _brute_runs(rows):
    out = {}
    by_dev = {}
    for r in rows:
        by_dev.setdefault(r.device_id, []).append(r)
    for seq in by_dev.values():
        seq.sort(key=lambda r: (r.event_timestamp, r.telemetry_id))
        run, start = 0, None
        for r in seq:
            if r.is_anomaly:
                run += 1
                if run == 1:
                    start = r
                out[r.telemetry_id] = (run, start.event_timestamp, start.anomaly_type)
            else:
                run, start = 0, None
                out[r.telemetry_id] = (0, None, None)
    return out


def test_anomaly_runs_cross_blocks(spark):
    df = _readings(spark)
    # 20-minute blocks: many runs cross block boundaries and many blocks are all-anomalous.
    block = F.floor(F.unix_seconds("event_timestamp") / F.lit(1200))
    got = {r.telemetry_id: (r.run_length, r.run_start, r.run_anomaly_type)
           for r in sequences.anomaly_runs(df, block=block).collect()}
    assert got == _brute_runs(df.collect())


def test_previous_row_and_running_max(spark):
    rnd = random.Random(5)
    rows = [("p", i * 3 + rnd.randrange(3), float(rnd.randrange(100))) for i in range(200)]
    df = spark.createDataFrame(rows, "part string, offset long, v double")
    block = F.floor(F.col("offset") / F.lit(17))
    prev = {r.offset: (r._prev.offset if r._prev else None)
            for r in sequences.previous_row(df, ["part"], ["offset"], block, ["v"]).collect()}
    offs = sorted(o for _, o, _ in rows)
    assert prev == {o: (offs[i - 1] if i else None) for i, o in enumerate(offs)}
    rm = {r.offset: r.m for r in sequences.running_max_before(
        df, ["part"], ["offset"], block, "v", "m").collect()}
    vals = dict((o, v) for _, o, v in rows)
    best, exp = None, {}
    for o in offs:
        exp[o] = best
        best = vals[o] if best is None else max(best, vals[o])
    assert rm == exp


def test_fill_forward_across_empty_blocks(spark):
    rows = [("p", i, float(i) if i in (3, 40, 41) else None) for i in range(60)]
    df = spark.createDataFrame(rows, "part string, pos long, v double")
    got = {r.pos: r.f for r in sequences.fill_forward(
        df, ["part"], ["pos"], F.floor(F.col("pos") / F.lit(7)), "v", "f").collect()}
    exp, last = {}, None
    for _, pos, v in rows:
        last = v if v is not None else last
        exp[pos] = last
    assert got == exp


def test_sessions_split_only_beyond_the_gap(spark):
    t0 = dt.datetime(2024, 12, 10, 23, 0)
    claims = spark.createDataFrame(
        [("c1", "u1", t0, 0.2), ("c2", "u1", t0 + dt.timedelta(minutes=30), 0.9)],
        "claim_id string, user_id string, event_timestamp timestamp, risk_score double",
    )
    # Crosses midnight (a block boundary) inside one session, then a 31-minute gap.
    payments = spark.createDataFrame(
        [("p1", "u1", t0 + dt.timedelta(minutes=55), 0.1, 10.0),
         ("p2", "u1", t0 + dt.timedelta(minutes=86), 0.3, 5.0),
         ("p3", "u2", t0, 0.4, None)],
        "transaction_id string, user_id string, event_timestamp timestamp, risk_score double,"
        " amount double",
    )
    got = {(r.user_id, r.session_start): (r.events, r.claims, r.payments, r.total_paid,
                                          r.max_risk_score, r.session_end)
           for r in sequences.user_sessions(claims, payments).collect()}
    assert got == {
        ("u1", t0): (3, 2, 1, 10.0, 0.9, t0 + dt.timedelta(minutes=85)),
        ("u1", t0 + dt.timedelta(minutes=86)): (1, 0, 1, 5.0, 0.3,
                                                 t0 + dt.timedelta(minutes=116)),
        ("u2", t0): (1, 0, 1, 0.0, 0.4, t0 + dt.timedelta(minutes=30)),
    }
