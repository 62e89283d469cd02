"""Column-level building blocks: rule ladders, clamps, rounding, time buckets and calendars."""

from riskloom.functions.rules import (
    clamp_unit,
    flag,
    ladder,
    lookup,
    round_half_away,
    weighted_sum,
)
from riskloom.functions.time import (
    bucket_end,
    bucket_start,
    day_of_week_monday0,
    epoch_seconds,
    is_holiday,
    is_night_hour,
    seconds_between,
)

__all__ = [
    "bucket_end",
    "bucket_start",
    "clamp_unit",
    "day_of_week_monday0",
    "epoch_seconds",
    "flag",
    "is_holiday",
    "is_night_hour",
    "ladder",
    "lookup",
    "round_half_away",
    "seconds_between",
    "weighted_sum",
]
