"""Small lookup tables (watch lists, category risk, sensor ranges) joined to event streams.

The joins are plain ones: Spark broadcasts a lookup that is below its own size threshold, and
shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def watch_values(watchlist: DataFrame, list_name: str) -> DataFrame:
    """Distinct values of one watch list, as a single ``value`` column."""
    return watchlist.where(F.col("list_name") == F.lit(list_name)).select("value").distinct()


def with_watch_flag(events: DataFrame, column: str, watchlist: DataFrame, list_name: str,
                    out: str) -> DataFrame:
    """Add boolean ``out``: ``column`` equals a value of the list exactly (NULL is false)."""
    values = watch_values(watchlist, list_name).select(F.col("value").alias(f"_w_{out}"))
    joined = events.join(values, F.col(column) == F.col(f"_w_{out}"), "left")
    return joined.withColumn(out, F.col(f"_w_{out}").isNotNull()).drop(f"_w_{out}")
