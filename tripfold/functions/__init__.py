"""Column helpers shared by the booking, payment and ingestion jobs."""

from tripfold.functions.columns import (
    MILLISECOND_EPOCH_THRESHOLD,
    default_with_flag,
    epoch_to_instant,
    first_segment,
    instant_to_utc_wall_clock,
    leg_count,
    local_wall_clock_to_instant,
    normalize_epoch,
    parse_instant,
    split_route,
    to_local_time,
    utc_date,
    utc_hour_start,
)

__all__ = [
    "MILLISECOND_EPOCH_THRESHOLD",
    "default_with_flag", "epoch_to_instant", "first_segment",
    "instant_to_utc_wall_clock", "leg_count", "local_wall_clock_to_instant",
    "normalize_epoch", "parse_instant", "split_route", "to_local_time",
    "utc_date", "utc_hour_start",
]
