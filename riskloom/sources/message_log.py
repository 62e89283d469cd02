"""The message log: decode, validate, route, land and encode event messages.

A message is one ``(topic, partition, offset)``; broker replays of it are copies.  Parsing is
stateless per row, so it runs identically on a batch DataFrame and on a stream.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.time import utc_date, utc_iso
from riskloom.operators.quality import reason_array
from riskloom.sources import schemas

MESSAGE_KEY = ["topic", "partition", "offset"]

# ISO-8601 date-time, zone-less or with a trailing Z.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"

END_MARK = "end of message"

#: What ``parse_messages`` finds out about a message besides its payload.
FINDINGS = ["event_type", "event_timestamp", "entity_id", "route", "reasons", "status", "user_id", "risk_number"]


def distinct_messages(envelopes: DataFrame) -> DataFrame:
    """One row per message; rows equal in topic, partition and offset are copies."""
    return envelopes.dropDuplicates(MESSAGE_KEY)


def _is_json_number(typed: Column) -> Column:
    return typed.isNotNull() & ~F.isnan(typed) & (F.abs(typed) < F.lit(float("inf")))


def parse_messages(envelopes: DataFrame, fields: Iterable[str] | None = None) -> DataFrame:
    """Decode and validate each message.

    Adds ``kafka_timestamp``, ``readable``, ``event_type``, ``event_timestamp``, ``entity_id``,
    ``route`` (claim, payment, reading or NULL), ``reasons`` (sorted distinct codes),
    ``status`` (valid or rejected), ``user_id`` (as given), ``risk_number`` (the risk score
    when it is a JSON number) and ``payload`` (typed fields of all domains; only ``fields`` and those that
    the checks read, if ``fields`` are given).

    Each message is parsed once, whatever filter follows: Spark would move a filter on a finding
    below the parser and parse again for every field it mentions, but it moves none below ``inline``.
    """
    text, schema = F.col("_text"), schemas.payload(fields)
    strict = {"allowSingleQuotes": "false"}

    def marked(fields: T.StructType, field: str) -> Column:
        """The text in an array before an end mark, which is out of place or missing if text follows the object."""
        return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{field}":"{END_MARK}"}}]')), T.ArrayType(fields), strict)

    def whole(column: str, field: str) -> Column:
        return F.coalesce(F.get(column, F.lit(0)).isNotNull() & (F.size(column) == 2)
                          & (F.get(column, F.lit(1))[field] == END_MARK), F.lit(False))

    # One pass over the JSON text settles most messages; the closer looks below are taken for the others only.
    df = envelopes.withColumn("_text", F.when(F.is_valid_utf8(F.col("value")), F.decode(F.col("value"), "UTF-8")))
    df = df.withColumn("_typed", marked(schema, "event_type"))
    not_a_number = text.contains("NaN") | text.contains("INF") | text.contains("Infinity")  # not JSON, but accepted by from_json
    df = df.withColumn("_clean", whole("_typed", "event_type") & ~F.coalesce(not_a_number, F.lit(False)))
    df = df.withColumn("payload", F.when(F.col("_clean"), F.get("_typed", F.lit(0))).otherwise(F.from_json(text, schema)))
    pay = F.col("payload")
    # A field without a typed value is absent unless its name is in the text, as it is or escaped.
    unsure = ~F.col("_clean") | text.contains("\\u") & reduce(or_, [pay[f].isNull() for f in schemas.PRESENCE_FIELDS])
    for f in schemas.PRESENCE_FIELDS:
        unsure = unsure | pay[f].isNull() & text.contains(f'"{f}"')
    df = df.withColumn("_all", F.when(unsure, marked(schemas.PRESENCE, "amount")))
    # json_object_keys is NULL unless the text starts with a well-formed JSON object.
    df = df.withColumn("_readable", F.when(F.col("_clean"), F.lit(True)).otherwise(
        F.json_object_keys(text).isNotNull() & whole("_all", "amount")))
    readable, raw = F.col("_readable"), F.get("_all", F.lit(0))

    def given(field: str) -> Column:
        """Whether the field has a JSON value other than null, of whatever type."""
        return pay[field].isNotNull() | raw[field].isNotNull() if field in schemas.PRESENCE_FIELDS else pay[field].isNotNull()

    ts_text = pay["timestamp"]
    event_ts = F.when(
        readable & ts_text.rlike(ISO_TIME),
        F.try_to_timestamp(F.concat(F.regexp_replace(ts_text, "Z$", ""), F.lit("Z"))),
    )
    df = df.withColumns({
        "kafka_timestamp": F.col("timestamp"),
        "readable": readable,
        "event_type": F.when(readable, pay["event_type"]),
        "event_timestamp": event_ts,
    })
    et = F.col("event_type")
    route = F.lit(None).cast("string")
    for event_type, name in schemas.ROUTE.items():
        route = F.when(et == F.lit(event_type), F.lit(name)).otherwise(route)
    missing = F.lit(False)
    for event_type, fields in schemas.REQUIRED.items():
        absent = None
        for f in fields:
            a = ~given(f)
            absent = a if absent is None else absent | a
        missing = missing | ((et == F.lit(event_type)) & absent)
    risk = pay["risk_score"]
    risk_ok = _is_json_number(risk) & risk.between(0.0, 1.0)

    def bad_amount(field: str) -> Column:
        v = pay[field]
        return given(field) & ~(_is_json_number(v) & (v > 0))

    checks = [
        ("bad_amount", bad_amount("claim_amount") | bad_amount("amount")),
        ("bad_risk_score", ~risk_ok),
        ("missing_field", missing),
        ("unknown_event_type", route.isNull()),
        ("unparseable", F.col("event_timestamp").isNull()),
    ]
    failed = reduce(or_, [F.coalesce(check, F.lit(False)) for _, check in checks])
    reasons = (F.when(~readable, F.array(F.lit("unparseable"))).when(failed, reason_array(checks))
               .otherwise(F.array().cast("array<string>")))
    df = df.withColumns({
        "route": route,
        "user_id": F.when(readable, pay["user_id"]),
        "entity_id": F.when(readable, F.when(
            et == F.lit("iot_telemetry"), pay["device_id"]
        ).otherwise(pay["user_id"])),
        "reasons": reasons,
        "risk_number": F.when(_is_json_number(risk), risk),
    })
    df = df.withColumn(
        "status", F.when(F.size("reasons") == 0, F.lit("valid")).otherwise(F.lit("rejected"))
    )
    df = df.drop("_text", "_typed", "_clean", "_all", "_readable")
    others = [c for c in df.columns if c not in FINDINGS]
    return df.select(*others, F.inline(F.array(F.struct(*FINDINGS)))).select(*df.columns)


STATUS_COLUMNS = [
    "topic", "partition", "offset", "kafka_timestamp", "event_type", "event_timestamp",
    "entity_id", "status", "reasons",
]


def maybe_of_type(envelopes: DataFrame, event_type: str) -> DataFrame:
    """The messages that can be of an event type, without parsing them.

    JSON text holds the name as it is or with escaped characters, so no message of the type is lost.
    """
    text = F.col("value").cast("string")
    return envelopes.where(text.contains(event_type) | text.contains("\\u"))


def valid_messages(parsed: DataFrame) -> DataFrame:
    """What ``typed_events`` needs of the valid messages."""
    return parsed.where(F.col("status") == F.lit("valid")).select(
        *MESSAGE_KEY, "kafka_timestamp", "event_type", "event_timestamp", "route", "status", "payload")


def typed_events(parsed: DataFrame, route: str, columns: Iterable[str] | None = None) -> DataFrame:
    """The valid messages of one route as a typed event table (claim, payment or reading), or some ``columns`` of it."""
    schema = schemas.TYPED[route]
    df = parsed.where((F.col("route") == F.lit(route)) & (F.col("status") == F.lit("valid")))
    cols = []
    for f in (schema.fields if columns is None else [schema[c] for c in columns]):
        if f.name in ("event_timestamp", "kafka_timestamp", "event_type"):
            cols.append(F.col(f.name))
        elif f.name == "last_maintenance":
            cols.append(F.try_to_date(F.col("payload.last_maintenance")).alias(f.name))
        else:
            cols.append(F.col(f"payload.{f.name}").cast(f.dataType).alias(f.name))
    return df.select(*cols, *MESSAGE_KEY)


def encode_messages(df: DataFrame, topic: str, id_col: str) -> DataFrame:
    """Envelopes for typed rows: keyed by user, else device, else a time-derived 0-999 number.

    ``value`` is the row as JSON without the event and arrival times, plus ``timestamp`` (the
    event time as ISO-8601 UTC text); NULL fields are written as JSON null.
    """
    body_cols = [c for c in df.columns if c not in ("event_timestamp", "kafka_timestamp")]
    iso = utc_iso(F.col("event_timestamp"))
    fallback = F.pmod(F.xxhash64(F.col("event_timestamp")), F.lit(1000)).cast("string")
    key_parts = [F.col(c) for c in ("user_id", "device_id") if c in df.columns] + [fallback]
    value = F.to_json(
        F.struct(iso.alias("timestamp"), *[F.col(c) for c in body_cols]),
        {"ignoreNullFields": "false"},
    )
    return df.select(
        F.lit(topic).alias("topic"),
        F.encode(F.coalesce(*key_parts), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
        F.col(id_col).alias("event_id"),
    )


def land_messages(parsed: DataFrame, out_dir: str, batch_id: int | str) -> None:
    """Write parsed messages under ``out_dir`` partitioned by route, event date and batch.

    Valid messages land under ``route=claim|payment|reading`` with their typed payload;
    rejected ones under ``route=quarantine`` with their raw value and reasons.  Partitions are
    overwritten dynamically, so rewriting the same batch id replaces rather than appends.
    Rows are rebalanced on the partition columns first, so each folder gets a few files and
    AQE splits an oversized date.
    """
    rejected = F.col("status") == F.lit("rejected")
    df = parsed.select(
        *MESSAGE_KEY, "kafka_timestamp", "key",
        F.when(rejected, F.col("value")).alias("value"),
        "event_type", "event_timestamp", "entity_id", "user_id", "status", "reasons",
        "risk_number", "payload",
        F.when(rejected, F.lit("quarantine")).otherwise(F.col("route")).alias("route"),
        utc_date(F.col("event_timestamp")).alias("event_date"),
        F.lit(str(batch_id)).alias("batch_id"),
    )
    (
        df.hint("rebalance", "route", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("route", "event_date", "batch_id")
        .parquet(out_dir)
    )


def read_landed(spark, out_dir: str, route: str | None = None,
                dates: list | None = None) -> DataFrame:
    """Read landed messages back, optionally one route and a set of event dates (pruned)."""
    df = spark.read.option("basePath", out_dir).parquet(out_dir)
    if route is not None:
        df = df.where(F.col("route") == F.lit(route))
    if dates is not None:
        df = df.where(F.col("event_date").isin(list(dates)))
    return df
