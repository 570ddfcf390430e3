"""``Column -> Column`` helpers.

All time helpers are independent of ``spark.sql.session.timeZone``: instants
are built from epoch arithmetic or from strings that carry an explicit
offset, and wall clocks are derived with ``convert_timezone`` from a UTC
wall clock computed by arithmetic.  Nothing here leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw epochs strictly above this value are taken to be milliseconds.
MILLISECOND_EPOCH_THRESHOLD = 100_000_000_000

_OFFSET_SUFFIX = r"(Z|z|[+-]\d{2}(:?\d{2})?)$"


def _ntz_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str, strict: bool = True) -> Column:
    """Instant from ISO-8601 text; a trailing ``Z`` or ``+hh:mm`` is honoured
    and text without an offset means UTC, whatever the session time zone.
    Malformed text raises under ANSI mode when ``strict`` (as a staging cast
    should), else gives NULL."""
    s = _col(text)
    with_offset = F.when(s.rlike(_OFFSET_SUFFIX), s).otherwise(F.concat(s, F.lit("Z")))
    return with_offset.cast("timestamp") if strict else with_offset.try_cast("timestamp")


def epoch_to_instant(seconds: Column | str) -> Column:
    """Instant from epoch seconds."""
    return F.timestamp_seconds(_col(seconds))


def normalize_epoch(raw: Column | str,
                    threshold: int = MILLISECOND_EPOCH_THRESHOLD) -> Column:
    """Epoch seconds from a value that may be in milliseconds: values strictly
    above ``threshold`` are integer-divided by 1000."""
    r = _col(raw)
    return F.when(r > F.lit(threshold), F.call_function("div", r, F.lit(1000))).otherwise(r)


def utc_date(instant: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    days = F.floor(F.unix_seconds(_col(instant)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_start(instant: Column | str) -> Column:
    """The instant truncated to its UTC hour."""
    secs = F.unix_seconds(_col(instant))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def instant_to_utc_wall_clock(instant: Column | str) -> Column:
    """UTC wall clock (``timestamp_ntz``) of an instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), _ntz_epoch())


def to_local_time(instant: Column | str, zone: Column | str) -> Column:
    """Wall clock of an instant in a per-row IANA zone, daylight saving
    honoured.  A NULL zone gives NULL."""
    return F.convert_timezone(F.lit("UTC"), _col(zone), instant_to_utc_wall_clock(instant))


def local_wall_clock_to_instant(wall_clock: Column | str, zone: Column | str) -> Column:
    """Instant of a ``timestamp_ntz`` wall clock read in a per-row zone."""
    utc_ntz = F.convert_timezone(_col(zone), F.lit("UTC"), _col(wall_clock))
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _ntz_epoch(), utc_ntz))


def first_segment(segments: Column | str, field: str) -> Column:
    """Value of ``field`` in the lowest-``seq`` element whose ``field`` is not
    NULL, whatever the stored order; equal ``seq`` resolves to the smallest
    value.  Pure array functions: no explode, no shuffle."""
    candidates = F.filter(_col(segments),
                          lambda s: s["seq"].isNotNull() & s[field].isNotNull())
    keyed = F.transform(candidates,
                        lambda s: F.struct(s["seq"].alias("seq"), s[field].alias("v")))
    return F.array_min(keyed)["v"]


def leg_count(segments: Column | str) -> Column:
    """Number of itinerary legs; 1 for a NULL or empty array."""
    return F.greatest(F.coalesce(F.size(_col(segments)), F.lit(0)), F.lit(1)).cast("bigint")


def split_route(route: Column | str, part: int) -> Column:
    """``part``-th (1-based) ``-``-separated token of a route, ``''`` when absent."""
    return F.split_part(_col(route), F.lit("-"), F.lit(part))


def default_with_flag(value: Column | str, default) -> tuple[Column, Column]:
    """``(filled, was_null)``: the value with NULL replaced by ``default`` and
    a flag recording that it was.  An empty string is not NULL."""
    v = _col(value)
    return F.coalesce(v, F.lit(default)), v.isNull()
