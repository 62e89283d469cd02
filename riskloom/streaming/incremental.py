"""Incremental re-scoring of date-partitioned event tables.

Bucket features only depend on rows of the same buckets, and every bucket lies inside a set of
whole UTC days: 5 min, 1 h, 6 h and 24 h buckets inside one day, 7-day buckets inside seven.
So when new rows arrive for some dates, re-scoring exactly the days of the buckets they touch,
from all landed rows of those days, gives the same rows as a full recompute; the result
replaces those ``event_date`` partitions and nothing else.  Landing partitions carry a batch
id and are overwritten, so a replayed batch replaces its own rows instead of adding copies.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.time import utc_date
from riskloom.operators import claims as claim_rules
from riskloom.operators import payments as payment_rules
from riskloom.operators import telemetry as device_rules
from riskloom.sources import message_log, schemas, tables
from riskloom.sources.tables import first_delivery

EVENT_ID = {"claim": "claim_id", "payment": "transaction_id", "reading": "telemetry_id"}
TABLE = {"claim": "claim_events", "payment": "payment_events", "reading": "device_readings"}
# Days spanned by the coarsest bucket of each domain's features.
SPAN_DAYS = {"claim": 1, "payment": 7, "reading": 1}
EPOCH = dt.date(1970, 1, 1)


def land_typed(df: DataFrame, landing_dir: str, batch_id: int | str) -> None:
    """Append-or-replace typed rows under ``event_date=/batch_id=`` partitions."""
    (
        df.withColumns({
            "event_date": utc_date(F.col("event_timestamp")),
            "batch_id": F.lit(str(batch_id)),
        })
        .hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date", "batch_id")
        .parquet(landing_dir)
    )


def touched_dates(df: DataFrame) -> list[dt.date]:
    """Distinct UTC event dates of ``df``: at most one value per day, so safe to collect."""
    rows = df.select(utc_date(F.col("event_timestamp")).alias("d")).where(
        F.col("d").isNotNull()
    ).distinct().collect()
    return sorted(r["d"] for r in rows)


def touched_dates_by_route(parsed: DataFrame, routes: list[str]) -> dict[str, list[dt.date]]:
    """UTC event dates of the valid messages of each route, in one small collected result."""
    rows = (
        parsed.where((F.col("status") == F.lit("valid")) & F.col("route").isin(routes))
        .groupBy("route")
        .agg(F.collect_set(utc_date(F.col("event_timestamp"))).alias("dates"))
        .collect()
    )
    return {r["route"]: sorted(r["dates"]) for r in rows if r["dates"]}


def expand_dates(dates: Iterable[dt.date], domain: str) -> list[dt.date]:
    """All days of the coarsest buckets holding ``dates`` (7-day buckets start on Thursday)."""
    span = SPAN_DAYS[domain]
    out = set()
    for d in dates:
        start = (d - EPOCH).days // span * span
        out.update(EPOCH + dt.timedelta(days=start + i) for i in range(span))
    return sorted(out)


def landed_rows(spark: SparkSession, landing_dir: str, dates: list[dt.date],
                schema_cols: list[str]) -> DataFrame:
    """Landed rows of ``dates`` (partition-pruned), one per event id, earliest delivery."""
    df = spark.read.option("basePath", landing_dir).parquet(landing_dir).where(
        F.col("event_date").isin(dates)
    )
    return df.select(*schema_cols)


def score_domain(rows: DataFrame, domain: str, keep: list[str] | None = None) -> DataFrame:
    """Deduplicate by event id (earliest delivery) and score with the domain's scorecard."""
    keep = keep or []
    table = TABLE[domain]
    unique = first_delivery(rows.select(*tables.COLUMNS[table], *keep), tables.EVENT_ID[table])
    if domain == "claim":
        return claim_rules.score_claims(unique, keep=keep)
    if domain == "payment":
        return payment_rules.score_transactions(unique, keep=keep)
    return device_rules.score_telemetry(unique, keep=keep)


def overwrite_dates(df: DataFrame, table_dir: str, dates: Iterable[dt.date] = ()) -> None:
    """Replace the ``event_date`` partitions present in ``df``; other dates stay untouched.

    Each of ``dates`` gets a row that is NULL but for its date, so that a date whose rows have
    all gone is replaced too.  ``current_rows`` leaves these rows out.
    """
    if dates:
        kind = df.schema
        blank = df.sparkSession.createDataFrame([(d,) for d in dates], "event_date date")
        df = df.unionByName(blank.select(*[
            F.col("event_date") if f.name == "event_date" else F.lit(None).cast(f.dataType).alias(f.name)
            for f in kind
        ]))
    (
        df.hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(table_dir)
    )


def current_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of a table whose dates ``overwrite_dates`` has rebuilt."""
    return spark.read.parquet(table_dir).where(F.col("event_id").isNotNull())


def typed_columns(domain: str) -> list[str]:
    return [f.name for f in schemas.TYPED[domain].fields]


def valid_typed(parsed: DataFrame, domain: str, columns: list[str] | None = None) -> DataFrame:
    """Valid messages of one domain, typed, without the message key columns; all or some ``columns``."""
    return message_log.typed_events(parsed, domain, columns).drop(*message_log.MESSAGE_KEY)
