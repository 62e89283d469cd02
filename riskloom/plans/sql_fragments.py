"""Shared DuckDB SQL fragments for the independent statements (one delivery per event id)."""

from riskloom.sources.tables import COLUMNS


def _first_delivery(name: str, table: str, id_col: str, columns: list[str]) -> str:
    nulls = " + ".join(f"({c} IS NULL)::INT" for c in columns if c != id_col)
    return f"""{name} AS (
  SELECT * FROM {table} WHERE event_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {id_col}
    ORDER BY kafka_timestamp, {nulls}, event_timestamp) = 1
)"""


CLAIMS_CTE = _first_delivery("claims", "claim_events", "claim_id", COLUMNS["claim_events"])
PAYMENTS_CTE = _first_delivery(
    "payments", "payment_events", "transaction_id", COLUMNS["payment_events"]
)
READINGS_CTE = _first_delivery(
    "readings", "device_readings", "telemetry_id", COLUMNS["device_readings"]
)


def bucket(col: str, seconds: int) -> str:
    """Epoch-aligned bucket start of ``col`` in DuckDB."""
    return f"to_timestamp((epoch_us({col}) // {seconds * 1_000_000}) * {seconds})"
