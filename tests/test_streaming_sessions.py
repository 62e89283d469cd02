"""Sessions on a stream against a plain walk over the same events in arrival order."""

import datetime as dt
import random
import tempfile

from riskloom.streaming.sessions import SessionJob

START = dt.datetime(2024, 12, 10)
KIND = ("event_key string, source string, user_id string, event_timestamp timestamp, risk_score double, amount double, "
        "kafka_timestamp timestamp")


def plain_sessions(rows):
    """``(user, start, end, events, paid)`` in minutes; ``rows`` are (key, user, event, arrival, amount)."""
    accepted, seen = [], set()
    for key, user, event, arrival, amount in rows:
        earlier = [r[2] for r in rows if r[3] < arrival]
        if key not in seen and not (earlier and event + 30 <= max(earlier) - 2):
            accepted.append((user, event, amount))
        seen.add(key)
    found = []
    for user, event, amount in sorted(accepted):
        if found and found[-1][0] == user and event - found[-1][2] <= 30:
            found[-1][2:] = [event, found[-1][3] + 1, found[-1][4] + (amount or 0)]
        else:
            found.append([user, event, event, 1, amount or 0])
    return sorted((u, s, e + 30, n, p) for u, s, e, n, p in found)


def test_sessions_equal_a_plain_walk_whatever_the_batches(spark):
    rng = random.Random(8)
    rows, clock = [], 0
    for i in range(160):
        clock += rng.choice((0, 1, 4, 9, 35))
        event = clock - rng.choice((0, 0, 0, 5, 25, 40, 90, 300))
        rows.append((f"k{i}", rng.choice("abc"), event, clock, rng.choice((None, 1.0, 2.5))))
        if rng.random() < 0.1:
            rows.append((*rows[-1][:3], clock + 1, rows[-1][4]))  # the same event again
    rows.sort(key=lambda r: r[3])
    want = plain_sessions(rows)
    assert len(want) < len(rows) / 2
    for cuts in ((40, 90, 91), (120,)):
        job = SessionJob(spark, tempfile.mkdtemp(prefix="sessions-"))
        # Events that arrive together stay in one batch.
        cuts = [next(i for i in range(c, len(rows)) if rows[i][3] != rows[i - 1][3]) for c in cuts]
        emitted = 0
        for n, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
            batch = spark.createDataFrame([
                (k, "claim" if p is None else "payment", u, START + dt.timedelta(minutes=e), 0.5, p, START + dt.timedelta(minutes=t))
                for k, u, e, t, p in rows[a:b]], KIND)
            job(batch, n)
            if n == 1:
                job(batch, n)  # replayed after a failure
            assert job.sessions().count() >= emitted
            emitted = job.sessions().count()
        assert 0 < emitted < len(want)
        job.finish(len(cuts))

        def minutes(t):
            return int((t - START).total_seconds() // 60)

        assert sorted((r.user_id, minutes(r.session_start), minutes(r.session_end), r.events, r.total_paid)
                      for r in job.sessions().collect()) == want
