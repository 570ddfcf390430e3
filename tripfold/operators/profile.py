"""Feed profiling: one aggregation over an event table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def profile_feed(events: DataFrame, key: str, conditions: dict[str, Column],
                 ts: Column | None = None) -> DataFrame:
    """One row: event count, distinct keys, how many events meet each named
    condition, and the earliest and latest ``ts``.  Every figure is a partial
    aggregate, so the profile costs one pass and one tiny shuffle."""
    aggs = [F.count(F.lit(1)).alias("events"), F.count_distinct(key).alias("bookings")]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
             for name, cond in conditions.items()]
    if ts is not None:
        aggs += [F.min(ts).alias("first_event_at"), F.max(ts).alias("last_event_at")]
    return events.agg(*aggs)
