"""Point-in-time (trailing) features: each row sees only rows in ``(t - size, t]`` of its entity.

Range windows over ``partitionBy(entity)`` would send a hot entity to one task.  Here each row
is windowed inside ``(entity, bucket of the frame's size)``, where the partition also holds a copy of
the previous bucket's rows, moved on by ``size``.  A copy leaves the frames where its new time comes, so
a frame is made of the own rows up to ``t`` and the copies after ``t``.  Both are running aggregates,
which read each row once however many rows a frame holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.time import bucket_start, size_micros
from riskloom.operators import claims as claim_rules
from riskloom.operators import payments as payment_rules
from riskloom.operators.buckets import temperature
from riskloom.operators.sequences import previous_row

TS = "event_timestamp"


def with_earlier(df: DataFrame, span: str, back: str) -> DataFrame:
    """Each row in its own bucket of ``span`` and, as a copy (``_ctx`` true), moved on by ``back``."""
    df = df.withColumn("_ctx", F.explode(F.array(F.lit(False), F.lit(True))))
    moved = F.when(F.col("_ctx"), F.lit(size_micros(back))).otherwise(F.lit(0))
    return df.withColumns({
        "_part": F.timestamp_micros(F.unix_micros(bucket_start(F.col(TS), span)) + moved),
        "_at": F.unix_micros(F.col(TS)) + moved,
    })


class Frame:
    """Aggregates over the frame ``(t - size, t]`` of a key, or ``[t - size, t)`` if ``earlier``."""

    def __init__(self, key: str, earlier: bool = False):
        part, first = Window.partitionBy(key, "_part"), Window.unboundedPreceding
        self.own = part.orderBy("_at").rangeBetween(first, -1 if earlier else 0)
        self.copies = part.orderBy(F.desc("_at")).rangeBetween(first, 0 if earlier else -1)

    def _both(self, aggregate: Callable[[Column], Column], value: Column) -> tuple[Column, Column]:
        return (aggregate(F.when(~F.col("_ctx"), value)).over(self.own),
                aggregate(F.when(F.col("_ctx"), value)).over(self.copies))

    def count(self, value: Column | None = None) -> Column:
        a, b = self._both(F.count, F.lit(1) if value is None else value)
        return a + b

    def total(self, value: Column) -> Column:
        a, b = self._both(F.sum, value)
        return F.coalesce(a + b, a, b)

    def average(self, value: Column) -> Column:
        return F.try_divide(self.total(value), self.count(value))

    def highest(self, value: Column) -> Column:
        return F.greatest(*self._both(F.max, value))

    def lowest(self, value: Column) -> Column:
        return F.least(*self._both(F.min, value))

    def distinct(self, value: Column) -> Column:
        return F.size(F.array_union(*self._both(F.collect_set, value))).cast("bigint")

    def deviation(self, value: Column) -> Column:
        """Sample standard deviation, from the squares around both parts' means."""
        (n1, n2), (mean1, mean2) = self._both(F.count, value), self._both(F.avg, value)
        var1, var2 = self._both(F.var_pop, value)
        # Means of equal values can differ in their last digit.
        apart = F.when(self.lowest(value) == self.highest(value), F.lit(0.0)).otherwise(mean1 - mean2)
        between = F.try_divide(apart * apart * n1 * n2, n1 + n2)
        squares = sum((F.coalesce(x, F.lit(0.0)) for x in (var1 * n1, var2 * n2, between)), F.lit(0.0))
        return F.when(n1 + n2 > 1, F.sqrt(F.try_divide(squares, n1 + n2 - 1)))


def windowed(df: DataFrame, span: str, columns: dict[str, Column], back: str | None = None) -> DataFrame:
    """``df`` with the ``Frame`` aggregates ``columns`` of size ``back``, by default ``span``."""
    rows = with_earlier(df, span, back or span)
    out = rows.select("_ctx", *df.columns, *[c.alias(n) for n, c in columns.items()])
    return out.where(~F.col("_ctx")).drop("_ctx")


def previous_distinct_time(df: DataFrame, key: str, block: str = "24h", ts: str = TS) -> DataFrame:
    """``key, ts, previous``: the latest event time strictly before each distinct time."""
    times = df.where(F.col(key).isNotNull()).select(key, ts).distinct()
    prev = previous_row(times, [key], [ts], bucket_start(F.col(ts), block), [])
    return prev.select(key, ts, F.col(f"_prev.{ts}").alias("previous"))


def trailing_claim_features(claims: DataFrame) -> DataFrame:
    amount, user = F.col("claim_amount"), Frame("user_id")
    df = claims.where(F.col("user_id").isNotNull()).select("claim_id", "user_id", TS, "claim_amount", "risk_score")
    df = windowed(df, "1h", {"count_1h": user.count()})
    df = windowed(df, "6h", {"count_6h": user.count()})
    df = windowed(df, "24h", {
        "count_24h": user.count(), "avg_24h": user.average(amount), "stddev_24h": user.deviation(amount),
    })
    prev = previous_distinct_time(claims, "user_id")
    df = df.join(prev, ["user_id", TS], "left").withColumnRenamed("previous", "previous_claim_timestamp")
    z = claim_rules.zscore(amount, F.col("avg_24h"), F.col("stddev_24h"))
    score = claim_rules.composite(
        F.col("risk_score"), claim_rules.frequency_score(F.col("count_24h")),
        claim_rules.velocity_risk(F.col("count_1h"), F.col("count_6h")),
        claim_rules.deviation_risk(z),
    )
    return df.select(
        "claim_id", "user_id", TS, "count_1h", "count_6h", "count_24h", "avg_24h", "stddev_24h",
        "previous_claim_timestamp",
        ((F.unix_seconds(F.col(TS)) - F.unix_seconds(F.col("previous_claim_timestamp")))
         / F.lit(3600.0)).alias("hours_since_previous"),
        score.alias("composite_risk_score"),
    ).withColumn("risk_category", claim_rules.category(F.col("composite_risk_score")))


def prior_week(rows: DataFrame, payments: DataFrame) -> DataFrame:
    """``rows`` with ``prior_max_7d, prior_avg_7d`` over ``[t - 7 days, t)`` of the user's ``payments``.

    The week is cut into three parts so that no window spans more than two user-days: earlier
    rows of the payment's own UTC day and the tail of the day a week before (both from a frame over
    the day plus a copy of that earlier day), and the six whole days between (from a daily summary
    walked per user, bounded by the number of active days).
    """
    amt, edge = F.col("amount"), Frame("user_id", earlier=True)
    edges = windowed(rows, "24h", {
        "_emax": edge.highest(amt), "_esum": edge.total(amt), "_en": edge.count(amt),
    }, back="7d").withColumn("_day", bucket_start(F.col(TS), "24h"))
    daily = payments.where(F.col("user_id").isNotNull()).groupBy(
        "user_id", bucket_start(F.col(TS), "24h").alias("_day")
    ).agg(
        F.max(amt).alias("_dmax"), F.sum(amt).alias("_dsum"), F.count(amt).alias("_dn")
    ).withColumn("_dnum", F.floor(F.unix_seconds("_day") / F.lit(86400)))
    wd = Window.partitionBy("user_id").orderBy("_dnum").rangeBetween(-6, -1)
    six = daily.select(
        "user_id", "_day",
        F.max("_dmax").over(wd).alias("_mmax"),
        F.sum("_dsum").over(wd).alias("_msum"),
        F.sum("_dn").over(wd).alias("_mn"),
    )
    n = F.col("_en") + F.coalesce(F.col("_mn"), F.lit(0))
    total = F.coalesce(F.col("_esum"), F.lit(0.0)) + F.coalesce(F.col("_msum"), F.lit(0.0))
    return edges.join(six, ["user_id", "_day"], "left").select(
        *rows.columns,
        F.greatest("_emax", "_mmax").alias("prior_max_7d"),
        F.when(n > 0, total / n).alias("prior_avg_7d"),
    )


def trailing_transaction_features(payments: DataFrame) -> DataFrame:
    amount, user = F.col("amount"), Frame("user_id")
    df = payments.select("transaction_id", "user_id", "merchant_name", TS, "amount", "location", "risk_score")
    named = F.col("merchant_name").isNotNull()
    df = windowed(df.where(named), "24h", {"merchant_count_24h": Frame("merchant_name").count()}).unionByName(
        df.where(~named), allowMissingColumns=True
    ).where(F.col("user_id").isNotNull())
    df = windowed(df, "1h", {"count_1h": user.count()})
    df = windowed(df, "24h", {
        "count_24h": user.count(), "avg_24h": user.average(amount), "stddev_24h": user.deviation(amount),
        "locations_24h": user.distinct(F.col("location")),
    })
    df = prior_week(df, payments)
    score = payment_rules.composite(
        F.col("risk_score"),
        payment_rules.velocity_risk(F.col("count_1h")),
        payment_rules.spike_risk(amount, F.col("prior_max_7d"), F.col("prior_avg_7d")),
        payment_rules.time_pattern_risk(F.col(TS)),
        payment_rules.merchant_risk(F.col("merchant_count_24h")),
        payment_rules.location_risk(F.col("locations_24h")),
    )
    df = df.withColumn("composite_fraud_score", score)
    d = payment_rules.decisions(F.col("composite_fraud_score"))
    return df.select(
        "transaction_id", "user_id", TS, "count_1h", "count_24h", "avg_24h", "stddev_24h",
        "locations_24h", "merchant_count_24h", "prior_max_7d", "prior_avg_7d",
        "composite_fraud_score",
        d["should_block_transaction"].alias("should_block_transaction"),
        d["requires_additional_auth"].alias("requires_additional_auth"),
    )


def trailing_device_features(readings: DataFrame) -> DataFrame:
    device = Frame("device_id")
    anomalous = F.when(F.col("is_anomaly"), F.lit(1)).otherwise(F.lit(0))
    temp = F.col("_temperature")
    df = readings.where(F.col("device_id").isNotNull()).select(
        "telemetry_id", "device_id", TS, "is_anomaly", "packet_loss", temperature().alias("_temperature")
    )
    df = windowed(df, "5min", {
        "count_5m": device.count(),
        "anomalies_5m": device.total(anomalous).cast("bigint"),
        "_max": device.highest(temp),
        "_min": device.lowest(temp),
        "_sd": device.deviation(temp),
    })
    df = windowed(df, "1h", {
        "anomalies_1h": device.total(anomalous).cast("bigint"),
        "avg_packet_loss_1h": device.average(F.col("packet_loss")),
    })
    return df.select(
        "telemetry_id", "device_id", TS, "count_5m", "anomalies_5m",
        (F.abs(F.col("_max") - F.col("_min")) / (F.col("_sd") + F.lit(0.001))).alias("deviation_5m"),
        (F.col("anomalies_5m") / F.col("count_5m")).alias("anomaly_score_5m"),
        "anomalies_1h", "avg_packet_loss_1h",
    )

